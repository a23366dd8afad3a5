"""Quality rules: text statistics with fixed limits, and an isolation forest
that finds documents whose statistics are unusual.

Random splits isolate an unusual row after fewer steps than a usual one.  How
short a path may be is calibrated on all documents labelled clean, of which a
fixed share passes.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stage, table, text_or_empty

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Every document that passes the fixed limits helps to grow one of these trees.
TREES = 100
# Splits above a leaf at most, which bounds the forest however many documents there are.
DEPTH = 8
# Decimals of a score, which bound the number of different ones.
DIGITS = 5
# Share of the documents labelled clean that pass the forest.
CLEAN_SHARE = 0.993
SEED = 1
# Odd 64-bit factors for hashing windows.
FACTORS = np.random.default_rng(8).integers(1, 2**63, WINDOW, dtype="u8") * np.uint64(2) + np.uint64(1)

NO_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
ASCII = re.compile("[\0-\x7f]+")

FEATURES = 3
STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of 8 that occurs more than once."""
    if len(words) <= WINDOW:
        return 0
    codes: dict[bytes, int] = {}
    ids = np.array([codes.setdefault(w, len(codes)) for w in words], "u8")
    if len(codes) == len(ids):
        return 0
    windows = np.lib.stride_tricks.sliding_window_view(ids, WINDOW)
    hashes = (windows * FACTORS).sum(axis=1, dtype="u8")
    order = np.argsort(hashes)
    equal = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    a, b = order[equal], order[equal + 1]
    same = (windows[a] == windows[b]).all(axis=1)
    edges = np.zeros(len(ids) + 1, "i8")
    starts = np.unique(np.concatenate([a[same], b[same]]))
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def capitals(text: str) -> int:
    """How many characters are capital letters, of any alphabet."""
    count = len(text.encode().translate(None, NO_CAPITALS))
    return count if text.isascii() else count + sum(map(str.isupper, ASCII.sub("", text)))


def measure(text: str) -> list[float]:
    """STATS, then the features of the forest, which do not depend on length.

    Repetition is not among them: it has its fixed limit, and below that limit
    clean documents repeat lines and passages as well.
    """
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    repeats, repeated = len(lines) - len(set(lines)), repeated_words(words)
    n = max(1, len(words))
    features = [symbols / n, capitals(text) / max(1, len(text)), min(chars / n, 30)]
    return [len(words), chars, symbols, repeats, repeated, *features]


def grow(rows: np.ndarray, rng: np.random.Generator) -> list[tuple[int, float, int, float]]:
    """A tree as nodes (feature or -1, split, left child, path length); the right child follows the left."""
    limit, nodes, todo = min(DEPTH, int(np.ceil(np.log2(max(2, len(rows)))))), [(-1, 0.0, 0, 0.0)], [(0, rows, 0)]
    while todo:
        at, own, depth = todo.pop()
        low, high = own.min(axis=0), own.max(axis=0)
        useful = np.flatnonzero(high > low)
        if depth == limit or not len(useful):
            nodes[at] = (-1, 0.0, at, depth + usual_path(len(own)))
            continue
        feature = int(rng.choice(useful))
        split = rng.uniform(low[feature], high[feature])
        left = own[:, feature] <= split
        nodes[at] = (feature, split, len(nodes), 0.0)
        todo += [(len(nodes), own[left], depth + 1), (len(nodes) + 1, own[~left], depth + 1)]
        nodes += [(-1, 0.0, 0, 0.0)] * 2
    return nodes


def usual_path(n: int) -> float:
    """Mean path length of an unsuccessful search in a tree of ``n`` rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else 1.0


def anomaly(forest: list[list[tuple]], rows: np.ndarray) -> np.ndarray:
    """Isolation score per row: near 1 if paths are short, under 0.5 if they are usual."""
    total = np.zeros(len(rows))
    for tree in forest:
        feature, split, left, path = (np.array(c) for c in zip(*tree))
        at = np.zeros(len(rows), int)
        while (inner := feature[at] >= 0).any():
            go = at[inner]
            at[inner] = left[go] + (rows[inner, feature[go]] > split[go])
        total += path[at]
    return 2.0 ** (-total / len(forest) / usual_path(2**DEPTH))


def base_failed(stats: np.ndarray) -> np.ndarray:
    """Whether the fixed limits reject rows of STATS."""
    return (stats[:, 0] < 20) | (100 * stats[:, 4] > 30 * stats[:, 0])


def apply_rules(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row of ``docs`` in a struct ``row``, with STATS, ``base_failed`` and ``kept``.

    ``labels`` (doc_id, quality 0 or 1) calibrates the forest; without any
    document labelled clean only the fixed limits reject.  NULL texts have no
    words and fail.  Repeated rows are judged each, alike; an empty table gives
    no rows.
    """

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([measure(t.as_py()) for t in texts], pa.list_(pa.float64()))

    def scores(features: np.ndarray, forest: list) -> np.ndarray:
        return anomaly(forest, features).round(DIGITS)

    # Stored before the filter, which would measure each text again.
    found = stage(docs.select(F.col(key).alias("doc_id"), measured(text_or_empty(text)).alias("m")))
    usable = found.filter("m[0] >= 20 AND 100 * m[4] <= 30 * m[0]").select("doc_id", F.slice("m", len(STATS) + 1, FEATURES).alias("f"))
    seed = SEED

    def tree(rows: pd.DataFrame) -> pd.DataFrame:
        own = np.array(sorted(map(tuple, rows.f)))
        nodes = grow(own, np.random.default_rng([seed, int(rows.tree.iloc[0])]))
        return pd.DataFrame({"tree": rows.tree.iloc[0], "nodes": [[list(map(float, n)) for n in nodes]]})

    dealt = usable.select("f", F.pmod(F.xxhash64("doc_id"), F.lit(TREES)).alias("tree"))
    trees = dealt.groupBy("tree").applyInPandas(tree, "tree long, nodes array<array<double>>").collect()
    forest, limit = [[(int(f), s, int(left), path) for f, s, left, path in r.nodes] for r in sorted(trees)], 1.0

    @F.arrow_udf("double")
    def scored(features: pa.Array) -> pa.Array:
        return pa.array(scores(np.array(features.to_pylist(), float).reshape(-1, FEATURES), forest))

    if forest:
        clean = usable.join(labels.filter("quality = 1").select("doc_id"), "doc_id", "left_semi").select(scored("f").alias("s"))
        limit = clean.agg(F.expr(f"percentile_disc({CLEAN_SHARE}) WITHIN GROUP (ORDER BY s)")).first()[0]
        # Without any clean document to go by, only the fixed limits reject.
        forest, limit = (forest, limit) if limit is not None else ([], 1.0)

    kinds = pa.struct([*((c, pa.int64()) for c in STATS), ("base_failed", pa.bool_()), ("kept", pa.bool_())])

    @F.arrow_udf(", ".join(f"{c} long" for c in STATS).join(["struct<", ", base_failed boolean, kept boolean>"]))
    def judged(texts: pa.Array) -> pa.Array:
        found = np.array([measure(t.as_py()) for t in texts], float).reshape(len(texts), -1)
        stats = found[:, : len(STATS)].astype("i8")
        failed = base_failed(stats)
        kept = ~failed & (scores(found[:, len(STATS) :], forest) <= limit if forest else True)
        return pa.StructArray.from_arrays([*map(pa.array, stats.T), pa.array(failed), pa.array(kept)], fields=list(kinds))

    return docs.select(F.struct("*").alias("row"), judged(text_or_empty(text)).alias("v")).select("row", "v.*")


def rule_verdicts(spark, sf_dir: str) -> DataFrame:
    """Per document: its statistics and whether it passes the quality rules."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    return apply_rules(docs, table(spark, sf_dir, "labels")).select("row.doc_id", *STATS, "base_failed", "kept")
