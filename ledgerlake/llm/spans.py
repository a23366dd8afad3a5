"""Spans of a text: finding, listing and masking them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Kind, start and end (exclusive) in code points.
Span = tuple[str, int, int]
NAMES = ("kind", "start", "end")


class RunPattern:
    """Leftmost, non-overlapping matches of a pattern that begins with a run of ``chars``.

    Looking for the pattern only where a run begins, or right after a match,
    finds the same and keeps long runs from being tried at every character.
    """

    def __init__(self, chars: str, rest: str):
        self.anywhere = re.compile(rf"{chars}++{rest}")
        self.at_start = re.compile(rf"(?<!{chars}){chars}++{rest}")

    def finditer(self, text: str) -> Iterator[re.Match]:
        at = 0
        while found := (at and self.anywhere.match(text, at)) or self.at_start.search(text, at):
            yield found
            at = found.end()


def apart(spans: list[Span], others: list[Span]) -> list[Span]:
    """``spans`` that do not overlap any of ``others`` or an earlier one."""
    taken, free = sorted((s, e) for _, s, e in others), []
    at, last = 0, 0
    for span in sorted(spans, key=lambda s: s[1:]):
        while at < len(taken) and taken[at][1] <= span[1]:
            at += 1
        # spans of different kinds may nest, so look back one step as well
        if span[1] >= last and not any(s < span[2] and e > span[1] for s, e in taken[max(0, at - 1) : at + 2]):
            free.append(span)
            last = span[2]
    return free


def masked(text: str, spans: list[Span]) -> str:
    """``text`` with every span replaced by its kind in brackets."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


_SPAN = "array<struct<kind: string, start: long, end: long>>"
SPANS = f"struct<base: {_SPAN}, added: {_SPAN}>"


def span_rows(base: list[list[Span]], added: list[list[Span]]) -> pa.Array:
    """Spans per text as a column of type SPANS."""
    rows = [{"base": [dict(zip(NAMES, s)) for s in b], "added": [dict(zip(NAMES, s)) for s in a]} for b, a in zip(base, added)]
    span = pa.list_(pa.struct(list(zip(NAMES, (pa.string(), pa.int64(), pa.int64())))))
    return pa.array(rows, pa.struct([("base", span), ("added", span)]))


def span_list(spans: Column, by: list[str], kinds: list[str]) -> Column:
    """``kind:start:end`` of an array of spans, ordered by the fields ``by``, joined by commas."""
    place = lambda s: {"kind": F.array_position(F.array(*map(F.lit, kinds)), s["kind"]), "start": s["start"]}
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(*(place(s)[b].alias(f"by_{b}") for b in by), s["end"].alias("end"), s["kind"].alias("kind"), s["start"].alias("start"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
