"""Removing passages that an earlier document holds, by super-k-mer partitioning.

A window is a fixed number of consecutive words.  Its minimiser is the smallest
hash among the short word groups in it, so equal windows have equal minimisers
and neighbouring windows mostly share theirs.  Consecutive windows with one
minimiser travel as one piece to the minimiser's bucket, where their windows
are sorted and equal ones meet.

First only a hash of each piece moves.  A piece that an earlier document holds
as a whole is settled by that; the words themselves are needed only in buckets
with different pieces, once for each of them.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.near_duplicates import HASHES, mix
from ledgerlake.llm.tables import join_counted, split_matching, stage, table, text_or_empty

WINDOW = 50
GROUP = 8
# Different pieces of a bucket sorted in one place; the windows of larger buckets are spread by their own hashes.
BLOCK = 1000
# Words over this many bytes travel as their hash.
LONG_WORD = 40
FACTORS = np.random.default_rng(13).integers(1, 2**63, GROUP, dtype="u8") * np.uint64(2) + np.uint64(1)
SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))

RANGES = "array<struct<start: int, end: int>>"
_RANGE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        values, reach = np.minimum(values[:-reach], values[reach:]), 2 * reach
    return np.minimum(values[: len(values) - width + reach], values[width - reach :])


def pieces(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimiser, first and last window (exclusive) of each run of windows with one minimiser.

    Runs longer than a window, which only repeating text has, are cut.
    """
    n = len(words) - window + 1
    if n < 1:
        return np.empty(0, "u8"), np.empty(0, int), np.empty(0, int)
    group = min(GROUP, window)
    groups = mix((np.lib.stride_tricks.sliding_window_view(words, group) * FACTORS[:group]).sum(axis=1, dtype="u8"))
    least = sliding_minimum(groups, window - group + 1)
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    if np.diff(starts, append=n).max() > window:
        starts = np.concatenate([np.arange(a, b, window) for a, b in zip(starts, np.append(starts[1:], n))])
    return least[starts], starts, np.append(starts[1:], n)


def piece_hashes(texts: pa.Array, window: int) -> pa.Array:
    """The pieces of every text: bucket, hash of the words, first and last window."""
    columns, sizes = [], [0]
    for text in texts:
        words = np.array(list(map(HASHES.__getitem__, text.as_py().encode().split())), "u8")
        keys, starts, ends = pieces(words, window)
        content = [xxhash.xxh3_64_intdigest(words[a : b + window - 1].tobytes()) for a, b in zip(starts, ends)]
        columns.append((keys.view("i8"), np.array(content, "u8").view("i8"), starts.astype("i4"), ends.astype("i4")))
        sizes.append(len(keys))
    fields = [np.concatenate(c) for c in zip(*columns)] if columns else [np.empty(0, t) for t in ("i8", "i8", "i4", "i4")]
    found = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["key", "content", "start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), found)


def packed(text: str, spans: list[dict], window: int) -> list[str]:
    """The words of each piece, joined by spaces; a long word as a tab, which no word holds, and its hash."""
    words = text.encode().split()
    short = lambda w: w if len(w) <= LONG_WORD else b"\t" + xxhash.xxh3_128_hexdigest(w).encode()
    return [b" ".join(map(short, words[s["start"] : s["end"] + window - 1])).decode() for s in spans]


def ranges(places: list[int]) -> list[dict]:
    """Runs of consecutive numbers in an ascending list."""
    runs = [[p for _, p in run] for _, run in groupby(enumerate(places), lambda x: x[1] - x[0])]
    return [{"start": r[0], "end": r[-1] + 1} for r in runs]


def windows_of(words: str, window: int) -> list[str]:
    """All windows of a packed piece."""
    words = words.split(" ")
    return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]


def repeated(members: list[dict], window: int) -> list[dict]:
    """Pieces of a bucket with the windows that a piece of an earlier document holds as well."""
    found = sorted((w, m["first"], i, at) for i, m in enumerate(members) for at, w in enumerate(windows_of(m["words"], window)))
    later: dict[int, list[int]] = {}
    for _, same in groupby(found, lambda f: f[0]):
        same = list(same)
        for _, first, i, at in same:
            if first > same[0][1]:
                later.setdefault(i, []).append(at)
    return [{"content": members[i]["content"], "later": ranges(sorted(places))} for i, places in later.items()]


def merged(spans: list[dict], window: int) -> list[dict]:
    """Word ranges that windows cover, touching ones joined."""
    joined = []
    for start, end in sorted((s["start"], s["end"] + window - 1) for s in spans):
        if joined and start <= joined[-1]["end"]:
            joined[-1]["end"] = max(joined[-1]["end"], end)
        else:
            joined.append({"start": start, "end": end})
    return joined


def without(text: str, spans: list[dict]) -> str:
    """``text`` without the words in ``spans`` and the white space behind them."""
    data = np.frombuffer(text.encode(), "u1")
    gap = np.concatenate([[True], SPACE[data]])
    starts = np.append(np.flatnonzero(gap[:-1] & ~gap[1:]), len(data))
    edges = [0, *(int(starts[at]) for s in spans for at in (s["start"], s["end"])), len(data)]
    return b"".join(data[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])).decode()


def later_windows(strings: DataFrame, window: int) -> DataFrame:
    """``key``, ``content`` and the ``later`` windows of pieces (key, content, contents, first,
    words) that share windows with pieces of earlier documents."""

    @F.arrow_udf(f"array<struct<content: long, later: {RANGES}>>")
    def compare(buckets: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("content", pa.int64()), ("later", _RANGE)]))
        return pa.array([repeated(b.as_py(), window) for b in buckets], kind)

    @F.arrow_udf("array<binary>")
    def digests(words: pa.Array) -> pa.Array:
        return pa.array([[xxhash.xxh3_128_digest(w) for w in windows_of(p.as_py(), window)] for p in words], pa.list_(pa.binary()))

    buckets = strings.filter(F.col("contents") <= BLOCK).groupBy("key").agg(F.collect_list(F.struct("content", "first", "words")).alias("members"))
    found = buckets.select("key", F.explode(compare("members")).alias("m")).select("key", "m.*")
    large = strings.filter(F.col("contents") > BLOCK)
    if large.isEmpty():
        return found
    each = stage(large.select("key", "content", "first", F.posexplode(digests("words")).alias("at", "digest")))
    shared = each.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.min("first").alias("earliest"), F.max("first").alias("latest"))
    later = join_counted(each, stage(shared.filter("earliest < latest")), ["digest"]).filter("first > earliest")
    later = later.groupBy("key", "content").agg(F.collect_list(F.struct(F.col("at").alias("start"), (F.col("at") + 1).alias("end"))).alias("later"))
    return found.unionByName(later)


def removed_words(texts: DataFrame, window: int) -> DataFrame:
    """``id``, ``hash`` and the word ranges ``spans`` to remove from ``texts`` (id, hash, text)."""
    hashed = F.arrow_udf(lambda t: piece_hashes(t, window), "array<struct<key: long, content: long, start: int, end: int>>")
    join = F.arrow_udf(lambda spans: pa.array([merged(s.as_py(), window) for s in spans], _RANGE), RANGES)

    @F.arrow_udf("array<string>")
    def pack(text: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([packed(t.as_py(), s.as_py(), window) for t, s in zip(text, spans)], pa.list_(pa.string()))

    found = stage(texts.select("id", "hash", F.explode(hashed("text")).alias("p")).select("id", "hash", "p.*"))
    count = F.count(F.lit(1))
    # Buckets in which two documents meet, and the different pieces there with their first document.
    shared = stage(found.groupBy("key").agg(count.alias("n"), F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").select("key", "n"))
    met = stage(join_counted(found, shared, ["key"]).drop("n"))
    contents = stage(met.groupBy("key", "content").agg(count.alias("n"), F.min(F.struct("id", "hash", "start", "end")).alias("one"), F.max("id").alias("last")))
    differing = stage(contents.groupBy("key").agg(count.alias("contents")).filter("contents > 1"))
    needed = join_counted(contents, differing, ["key"], count="contents")
    spans = F.collect_list(F.struct("key", "content", "contents", "one.start", "one.end")).alias("spans")
    needed = stage(needed.groupBy(F.col("one.id").alias("id"), F.col("one.hash").alias("hash")).agg(spans))
    zipped = F.explode(F.arrays_zip("spans", pack("text", "spans").alias("words"))).alias("p")
    asked, _ = split_matching(texts, needed, ["id", "hash"])
    strings = stage(asked.join(needed, ["id", "hash"]).dropDuplicates(["id", "hash"]).select(F.col("id").alias("first"), zipped).select("first", "p.spans.*", "p.words"))
    later = later_windows(strings, window)

    decided = contents.join(later, ["key", "content"], "left").filter("one.id < last OR later IS NOT NULL")
    decided = stage(decided.select("key", "content", "n", F.col("one.id").alias("first"), "later"))
    places = join_counted(met, decided, ["key", "content"])
    moved = F.transform("later", lambda w: F.struct((w["start"] + F.col("start")).alias("start"), (w["end"] + F.col("start")).alias("end")))
    places = places.select("id", "hash", F.explode(F.when(F.col("id") > F.col("first"), F.array(F.struct("start", "end"))).otherwise(moved)).alias("span"))
    return stage(places.groupBy("id", "hash").agg(F.collect_list("span").alias("spans")).select("id", "hash", join("spans").alias("spans")))


def drop_passages(docs: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the words of passages that a document with a smaller id holds, in a
    struct ``row`` beside ``n_words`` (before) and ``n_removed``.

    A word goes if a run of ``window`` words around it also occurs in such a
    document, as given, whatever is removed there.  Words are separated by ASCII
    white space; what stays keeps its white space.  A NULL or empty text has no
    words and stays.  Rows that repeat an id count as one document; rows
    without an id keep all words.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t.as_py() and without(t.as_py(), s.as_py()) for t, s in zip(texts, spans)], pa.string())

    docs = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.xxhash64(text).alias("hash"))
    whole = F.coalesce(F.col("row")[text], F.lit(""))
    spans = removed_words(docs.filter("id IS NOT NULL").select("id", "hash", whole.alias("text")), window)
    # Only documents that lose words move to their spans.
    found, intact = split_matching(docs, spans, ["id", "hash"])
    found = found.join(spans, ["id", "hash"], "left")
    if intact is not None:
        found = found.unionByName(intact, allowMissingColumns=True)
    changed = F.col("spans").isNotNull()
    kept = F.when(changed, cut(F.when(changed, whole), "spans")).otherwise(F.col("row")[text])
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        F.col("row").withField(f"`{text}`", kept).alias("row"),
        F.regexp_count(whole, F.lit(r"[^ \t-\r]+")).cast("long").alias("n_words"),
        F.coalesce(removed, F.lit(0)).cast("long").alias("n_removed"),
    )


def passage_digests(spark, sf_dir: str) -> DataFrame:
    """Per document: words, words removed, and a digest of the words that stay."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    words = F.btrim(F.regexp_replace(F.coalesce("row.text", F.lit("")), r"[ \t-\r]+", " "), F.lit(" "))
    return drop_passages(docs).select("row.doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
