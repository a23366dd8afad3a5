"""Personal data in texts: fixed patterns, and a linear-chain conditional random
field over word shapes that finds further spellings.

The field is trained on a small table of labelled sentences and decodes by
Viterbi, many passages at a time.  It reads the passages around digits, ``@``
and the words "at" and "dot" that stand for signs of an address: all four kinds
of personal data contain one of these.
"""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.spans import SPANS, RunPattern, Span, apart, span_count, span_list, span_rows
from ledgerlake.llm.tables import table, text_or_empty

KINDS = ["email", "ip", "card", "phone"]
LABELS = ["O", *(f"{part}-{kind}" for kind in KINDS for part in "BI")]

EMAIL = RunPattern("[A-Za-z0-9._%+-]", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = RunPattern("[0-9]", r"(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]")

# Made-up sentences from which the field learns; {x} stands for a value of that
# kind, in brackets for a value that is none.
SENTENCES = """
call me on {phone} today|my number is {phone}.|phone: {phone}|the words before {phone} and after|ring {phone}, then wait
write to {email} soon|mail {email}.|contact {email} for more|some words {email} and others
paid with {card} at noon|card number {card}.|the words {card} follow
the host {ip} is down|connect to {ip}.|from {ip} and on
in [year] it was new|the price is [price].|version [version] is out|licensed under Version [version].|see page [number] for it
it took [number] days|on [date] we met|order [code] has left|room [number], floor [number]|chapter [version] says so
a total of [big] rows|between [year] and [year]|at [time] sharp|[number] of [number] were there|follow @someone for news|the ratio [time] holds
""".replace("\n", "|").strip("|").split("|")
EXAMPLES = 900
# Tokens read on both sides of a trigger, and then to the end of the address they are in.
AROUND = 4
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|[^\w\s]|_|\d")
TRIGGER = re.compile(r"[0-9@]|(?<![^\W_])(?:at|dot)(?![^\W_])", re.I)
ADDRESS = re.compile(r"[\w.%+-]*")
# What belongs to an address before and after a part of it; names have up to 64 characters, places 255.
NAME, PLACE = re.compile(r"(?:\w[\w.%+-]*)?$"), re.compile(r"[\w-]*(?:\.[\w-]+)*")
BATCH = 512


def _value(kind: str, rng: random.Random) -> str:
    """A made-up value for a sentence."""
    d = lambda n: "".join(rng.choices("0123456789", k=n))
    name = lambda: "".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(3, 8)))
    return rng.choice({
        "{phone}": [f"({d(3)}) {d(3)}-{d(4)}", f"{d(3)}-{d(3)}-{d(4)}", f"{d(3)}.{d(3)}.{d(4)}", f"0{d(3)} {d(3)} {d(4)}", f"+{d(2)} {d(3)} {d(6)}"],
        "{email}": [f"{name()} @ {name()}.com", f"{name()}.{d(2)} @ {name()}.org", f"{name()}@{name()}.{name()}.com", f"{name()}(at){name()}.com", f"{name()}.{name()}(at){name()}.com", f"{name()} @ {name()}.{name()}.com"],
        "{card}": [f"{d(4)} {d(4)} {d(4)} {d(4)}", f"{d(4)}.{d(4)}.{d(4)}.{d(4)}", d(16)],
        "{ip}": [f"{d(2)}.{d(3)}.{d(2)}.{d(1)}", f"{d(3)}.{d(3)}.{d(1)}.{d(2)}", f"{d(2)} . {d(2)} . {d(3)} . {d(2)}"],
        "[year]": [f"20{d(2)}", f"19{d(2)}"], "[price]": [f"${d(2)}.{d(2)}", f"{d(3)} EUR", f"{d(1)},{d(3)}"], "[version]": [f"{d(1)}.{d(1)}", f"{d(1)}.{d(2)}.{d(1)}"],
        "[number]": [d(1), d(2), d(3)], "[date]": [f"{d(2)}.{d(2)}.20{d(2)}", f"20{d(2)}-{d(2)}-{d(2)}", f"{d(2)}/{d(2)}/{d(4)}"], "[code]": [f"A-{d(6)}", f"{name()}{d(3)}", d(8)],
        "[big]": [f"{d(2)},{d(3)},{d(3)}", d(7)], "[time]": [f"{d(2)}:{d(2)}", f"{d(1)}:{d(1)}"],
    }[kind])


def examples(seed: int = 3) -> list[tuple[list[str], list[int]]]:
    """The labelled table: tokens and label numbers of made-up sentences."""
    rng, rows = random.Random(seed), []
    for i in range(EXAMPLES):
        tokens, labels = [], []
        for part in re.split(r"([{\[][a-z]+[}\]])", SENTENCES[i % len(SENTENCES)]):
            found = TOKEN.findall(_value(part, rng) if part[:1] in ("{", "[") else part)
            tokens += found
            inside = LABELS.index(f"B-{part[1:-1]}") if part[:1] == "{" else 0
            labels += [inside + (inside > 0 and n > 0) for n in range(len(found))]
        rows.append((tokens, labels))
    return rows


def shape(token: str) -> str:
    """Letters as x or X, runs of them as one; digits keep their number up to 5."""
    if token[0].isdigit():
        return "0" * min(len(token), 5) if len(token) < 13 else "0" * 6
    return re.sub(r"(.)\1+", r"\1", "".join("X" if c.isupper() else "x" for c in token)) if token[0].isalpha() else token


class RandomField:
    """A linear-chain conditional random field over the shapes of five neighbouring tokens."""

    OFFSETS = (-2, -1, 0, 1, 2)

    def __init__(self, rows: list[tuple[list[str], list[int]]], rounds: int = 150, rate: float = 0.15, decay: float = 1e-3):
        self.numbers: dict[tuple[int, str], int] = {}
        for tokens, _ in rows:
            for o, s in self._named(tokens):
                self.numbers.setdefault((o, s), len(self.numbers) + 1)
        count = len(LABELS)
        self.weights, self.moves = np.zeros((len(self.numbers) + 1, count)), np.zeros((count, count))
        x, mask = self._batch([t for t, _ in rows])
        gold = np.zeros((*mask.shape, count))
        for i, (_, labels) in enumerate(rows):
            gold[i, np.arange(len(labels)), labels] = 1
        moves = np.einsum("ntk,ntl->kl", gold[:, :-1], gold[:, 1:])
        state = [np.zeros_like(p) for p in (self.weights, self.weights, self.moves, self.moves)]
        for step in range(1, rounds + 1):
            single, pair = self._expected(x, mask)
            slope = np.zeros_like(self.weights)
            np.add.at(slope, x, (gold - single)[:, :, None, :])
            slope[0] = 0
            for i, (p, g) in enumerate(((self.weights, slope), (self.moves, moves - pair))):
                g = g / len(rows) - decay * p
                state[2 * i] = 0.9 * state[2 * i] + 0.1 * g
                state[2 * i + 1] = 0.99 * state[2 * i + 1] + 0.01 * g**2
                p += rate * (state[2 * i] / (1 - 0.9**step)) / (np.sqrt(state[2 * i + 1] / (1 - 0.99**step)) + 1e-8)

    def _named(self, tokens: list[str]) -> list[tuple[int, str]]:
        shapes = ["", "", *map(shape, tokens), "", ""]
        return [(o, shapes[i + 2 + o]) for i in range(len(tokens)) for o in self.OFFSETS]

    def _batch(self, rows: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers (0: unknown) and mask, padded to the longest row."""
        x = np.zeros((len(rows), max(map(len, rows)), len(self.OFFSETS)), int)
        for i, tokens in enumerate(rows):
            x[i, : len(tokens)] = np.array([self.numbers.get(f, 0) for f in self._named(tokens)]).reshape(-1, len(self.OFFSETS))
        return x, np.arange(x.shape[1]) < np.array([len(r) for r in rows])[:, None]

    def _expected(self, x: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label and transition frequencies under the model, by forward and backward sums."""
        emit = np.exp(self.weights[x].sum(axis=2))
        move, length = np.exp(self.moves), x.shape[1]
        ahead, back = np.zeros_like(emit), np.ones_like(emit)
        ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, length):
            a = ahead[:, t - 1] @ move * emit[:, t]
            ahead[:, t] = a / a.sum(axis=1, keepdims=True)
        pairs = np.zeros_like(move)
        for t in range(length - 2, -1, -1):
            b = emit[:, t + 1] * back[:, t + 1]
            joint = ahead[:, t, :, None] * move * b[:, None, :] * mask[:, t + 1, None, None]
            total = joint.sum(axis=(1, 2), keepdims=True)
            pairs += (joint / np.where(total > 0, total, 1)).sum(axis=0)
            b = b @ move.T
            back[:, t] = np.where(mask[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1.0)
        single = ahead * back
        return single / single.sum(axis=2, keepdims=True) * mask[:, :, None], pairs

    def decode(self, rows: list[list[str]]) -> list[list[int]]:
        """The likeliest labels of each row, by Viterbi over batches of similar length."""
        out: list[list[int]] = [[] for _ in rows]
        order = sorted(range(len(rows)), key=lambda i: len(rows[i]))
        while order:
            take = max(1, min(BATCH, 200_000 // max(1, len(rows[order[-1]]))))
            part, order = order[-take:], order[:-take]
            x, mask = self._batch([rows[i] for i in part])
            emit = self.weights[x].sum(axis=2)
            best, came = emit[:, 0], []
            for t in range(1, x.shape[1]):
                paths = best[:, :, None] + self.moves
                came.append(np.where(mask[:, t, None], paths.argmax(axis=1), np.arange(len(LABELS))))
                best = np.where(mask[:, t, None], paths.max(axis=1) + emit[:, t], best)
            at = best.argmax(axis=1)
            labels = [at]
            for step in reversed(came):
                at = step[np.arange(len(part)), at]
                labels.append(at)
            labels = np.array(labels[::-1]).T
            for i, row in zip(part, labels):
                out[i] = row[: len(rows[i])].tolist()
        return out


def is_card(digits: str) -> bool:
    """Whether a number is as long as a card's and ends in the right check digit (Luhn)."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns that pass their checks."""
    found = [("email", *m.span()) for m in EMAIL.finditer(text)] if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if is_card(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def passages(text: str) -> list[list[tuple[str, int, int]]]:
    """Runs of tokens around triggers, with their places."""
    joined = lambda a, b: a[2] == b[1] and ADDRESS.fullmatch(a[0]) and ADDRESS.fullmatch(b[0])
    found, end = [], -1
    for m in TRIGGER.finditer(text):
        if m.start() < end:
            continue
        line = text.rfind("\n", 0, m.start()) + 1
        start = max(line, m.start() - 80, end)
        stop = m.end()
        while near := TRIGGER.search(text, stop, stop + 40):
            stop = near.end()
        end = ADDRESS.match(text, min(stop + 40, len(text))).end()
        tokens = [(t[0], *t.span()) for t in TOKEN.finditer(text, start, end)]
        hits = [i for i, t in enumerate(tokens) if TRIGGER.match(t[0])]
        if hits:
            first, last = max(0, hits[0] - AROUND), min(len(tokens), hits[-1] + AROUND + 1)
            while first and joined(tokens[first - 1], tokens[first]):
                first -= 1
            while last < len(tokens) and joined(tokens[last - 1], tokens[last]):
                last += 1
            found.append(tokens[first:last])
    return found


def labelled_spans(tokens: list[tuple[str, int, int]], labels: list[int]) -> list[Span]:
    spans, last = [], 0
    for (_, start, end), label in zip(tokens, labels):
        if label and (label % 2 or label != last + last % 2):
            spans.append((KINDS[(label - 1) // 2], start, end))
        elif label:
            spans[-1] = (*spans[-1][:2], end)
        last = label
    return spans


def whole(span: Span, text: str) -> Span:
    """The span, if an address, with the characters that run on at its ends."""
    kind, start, end = span
    if kind != "email":
        return span
    name = NAME.search(text, max(0, start - 64), start)
    return kind, name.start(), PLACE.match(text, end, end + 255).end()


def plausible(span: Span, text: str) -> bool:
    """Whole values only: enough digits and no letters, a valid card number, or an address with a place in it."""
    value = text[span[1] : span[2]]
    if span[0] == "email":
        return bool(re.search(r"(@|\bat\b).*\w\.\w", value))
    digits = NOT_DIGIT.sub("", value)
    return not re.search(r"[^\W\d_]", value) and (is_card(digits) if span[0] == "card" else len(digits) >= {"ip": 4, "phone": 9}[span[0]])


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``base`` and ``added`` per row of ``docs``: spans (kind, start, end) of
    the fixed patterns, and those that only the field finds.

    A NULL text has no spans; repeated rows are searched each.
    """
    field = RandomField(examples())

    def search(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        base = [base_spans(t) for t in values]
        places = [(i, p) for i, t in enumerate(values) for p in passages(t)]
        more: list[list[Span]] = [[] for _ in values]
        for (i, tokens), labels in zip(places, field.decode([[t[0] for t in p] for _, p in places])):
            more[i] += [whole(s, values[i]) for s in labelled_spans(tokens, labels) if plausible(s, values[i])]
        return span_rows(base, [apart(m, b) for m, b in zip(more, base)])

    found = F.arrow_udf(search, SPANS)
    return docs.select(key, found(text_or_empty(text)).alias("found")).select(key, "found.*")


def personal_data_report(spark, sf_dir: str) -> DataFrame:
    """Personal data per document: counts and places."""
    found = find_personal_data(table(spark, sf_dir, "documents"))
    counts = [span_count(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS]
    order = ["kind", "start"]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base"), order, KINDS), 256).alias("base_sha256"), span_list(F.concat("base", "added"), order, KINDS).alias("spans"))
