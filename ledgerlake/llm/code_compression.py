"""Compressing vectors to short codes: one codebook per part of the vector, fitted by dual-tree Lloyd.

Vectors become whole numbers and are cut into parts.  The parts of a block of
vectors are stored as a tree of boxes, with each box's number of parts and
their sum; the entries of a codebook form a tree as well.  A round walks both
trees together: a pair of boxes is dropped when another entry is nearer to all
parts of the box in any case.  A box left with one entry is assigned whole, by
its stored sum.  Where several entries stay possible in the smallest boxes,
distances are computed in whole numbers, so every round is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import join_counted, stage, table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
# Vectors whose trees are built in one piece, and parts in a smallest box.
BLOCK, LEAF = 4096, 32
# Larger numbers could overflow in a squared distance.
LIMIT = 2**28


class Tree(NamedTuple):
    """Boxes in heap order (children of i: 2i + 1 and 2i + 2) over points sorted so that a box is a slice."""

    order: np.ndarray
    points: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray

    def slices(self) -> np.ndarray:
        """Start and end of every box among the points."""
        depth = (len(self.low) + 1).bit_length() - 1
        edges = [len(self.points) * np.arange(2**d + 1) // 2**d for d in range(depth)]
        return np.concatenate([np.stack([e[:-1], e[1:]], axis=1) for e in edges])


def build(points: np.ndarray, leaf: int) -> Tree:
    """A tree that halves every box along its widest side until it holds fewer than ``2 * leaf`` points."""
    order, boxes = np.arange(len(points)), []
    depth = max(1, (len(points) // leaf).bit_length())
    for d in range(depth):
        edges = len(points) * np.arange(2**d + 1) // 2**d
        sorted_points = points[order]
        low, high, total = (f.reduceat(sorted_points, edges[:-1]) for f in (np.minimum, np.maximum, np.add))
        boxes.append((low, high, total))
        if d < depth - 1:
            box = np.repeat(np.arange(2**d), np.diff(edges))
            along = sorted_points[np.arange(len(points)), (high - low).argmax(axis=1)[box]]
            order = order[np.lexsort((along, box))]
    return Tree(order, points[order], *map(np.concatenate, zip(*boxes)))


def children(boxes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Index into ``boxes`` and the next boxes down: both children, or the box itself at the bottom."""
    inner = np.repeat(2 * boxes + 1 < size, 2)
    at = np.repeat(np.arange(len(boxes)), 2)
    below = np.where(inner, 2 * boxes[at] + 1 + np.tile([0, 1], len(boxes)), boxes[at])
    keep = inner | (np.tile([0, 1], len(boxes)) == 0)
    return at[keep], below[keep]


def assign(parts: Tree, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of ``book`` for every part, in the order of the tree, ties to the
    lower index; and the number and sum of the parts of each entry."""
    entries = build(book, 1)
    spans, choices = parts.slices(), entries.slices()
    codes = np.zeros(len(parts.points), int)
    counts, sums = np.zeros(len(book), int), np.zeros_like(book)
    box, group = np.zeros(1, int), np.zeros(1, int)
    while len(box):
        low, high, near, far = parts.low[box], parts.high[box], entries.low[group], entries.high[group]
        least = (np.maximum(0, np.maximum(near - high, low - far)) ** 2).sum(axis=1)
        most = (np.maximum(far - low, high - near) ** 2).sum(axis=1)
        best = np.full(len(parts.low), np.iinfo("i8").max)
        np.minimum.at(best, box, most)
        kept = least <= best[box]
        box, group = box[kept], group[kept]
        alone = (np.bincount(box, minlength=len(parts.low))[box] == 1) & (np.diff(choices[group]).ravel() == 1)
        for b, g in zip(box[alone], group[alone]):
            entry = entries.order[choices[g, 0]]
            codes[slice(*spans[b])] = entry
            counts[entry] += spans[b, 1] - spans[b, 0]
            sums[entry] += parts.total[b]
        box, group = box[~alone], group[~alone]
        if (2 * box + 1 >= len(parts.low)).all() and (2 * group + 1 >= len(entries.low)).all():
            break
        at, box = children(box, len(parts.low))
        again, group = children(group[at], len(entries.low))
        box = box[again]
    if len(box):
        possible = np.zeros((len(parts.low), len(book)), bool)
        for b, g in zip(box, group):
            possible[b, entries.order[slice(*choices[g])]] = True
        boxes = np.unique(box)
        rows = np.concatenate([np.arange(*spans[b]) for b in boxes])
        points = parts.points[rows]
        distances = (book**2).sum(axis=1) - 2 * (points @ book.T)
        distances[~np.repeat(possible[boxes], np.diff(spans[boxes]).ravel(), axis=0)] = np.iinfo("i8").max
        codes[rows] = found = distances.argmin(axis=1)
        counts += np.bincount(found, minlength=len(book))
        np.add.at(sums, found, points)
    return codes, counts, sums


def _pack(tree: Tree) -> dict:
    return {name: np.ascontiguousarray(values, "i8").tobytes() for name, values in tree._asdict().items()}


def _unpack(packed: dict, width: int) -> Tree:
    arrays = {name: np.frombuffer(values, "i8") for name, values in packed.items()}
    return Tree(arrays.pop("order"), *(a.reshape(-1, width) for a in arrays.values()))


_TREE = pa.struct([(name, pa.binary()) for name in Tree._fields])


def blocks_of_trees(rows: DataFrame, width: int) -> DataFrame:
    """Blocks of ``rows`` (vector, ...): the other columns as arrays, and ``trees``, one for each part."""
    others = [c for c in rows.columns if c != "vector"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                piece = batch.slice(at, BLOCK)
                vectors = np.floor(SCALE * np.array(piece["vector"].flatten(), float)).reshape(len(piece), PARTS, width)
                if np.abs(vectors).max() >= LIMIT:
                    raise ValueError(f"vector components must be under {LIMIT // SCALE} in size")
                trees = [_pack(build(vectors[:, part].astype("i8"), LEAF)) for part in range(PARTS)]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(piece)], pa.int32()), piece[c]) for c in others]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([trees], pa.list_(_TREE))], [*others, "trees"])

    kinds = [f"{c} array<{rows.schema[c].dataType.simpleString()}>" for c in others]
    return stage(rows.mapInArrow(pack, ", ".join([*kinds, f"trees array<struct<{', '.join(f'{n}: binary' for n in Tree._fields)}>>"])))


def next_books(blocks: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: entries move to the rounded-down mean of their parts, unused ones stay.

    Every task returns one sum per entry, so what comes together does not grow
    with the vectors.
    """
    width = books.shape[2]

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(books.shape[:2], int), np.zeros_like(books)
        for batch in batches:
            for trees in batch["trees"].to_pylist():
                for part, tree in enumerate(trees):
                    _, count, total = assign(_unpack(tree, width), books[part])
                    counts[part] += count
                    sums[part] += total
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["part", "entry", "n", *(f"s{i}" for i in range(width))]
    found = blocks.select("trees").mapInArrow(totals, ", ".join(f"{c} long" for c in names)).groupBy("part", "entry").agg(*[F.sum(c) for c in names[2:]])
    books = books.copy()
    for part, entry, n, *sums in found.collect():
        books[part, entry] = [total // n for total in sums]
    return books


def encoded(blocks: DataFrame, books: np.ndarray, others: list[str]) -> DataFrame:
    """The ``others`` columns of each vector, its ``code`` and the squared ``error``."""
    width = books.shape[2]

    @F.arrow_udf("array<struct<code: string, error: long>>")
    def encode(column: pa.Array) -> pa.Array:
        found = []
        for trees in column.to_pylist():
            codes, errors = [], 0
            for part, packed in enumerate(trees):
                tree = _unpack(packed, width)
                code = np.empty(len(tree.order), "u1")
                code[tree.order] = assign(tree, books[part])[0]
                error = np.empty(len(tree.order), "i8")
                error[tree.order] = ((tree.points - books[part][code[tree.order]]) ** 2).sum(axis=1)
                codes.append(code)
                errors = errors + error
            found.append([{"code": bytes(c).hex(), "error": e} for c, e in zip(np.stack(codes, axis=1), errors.tolist())])
        return pa.array(found, pa.list_(pa.struct([("code", pa.string()), ("error", pa.int64())])))

    rows = blocks.select(F.explode(F.arrays_zip(*others, encode("trees").alias("found"))).alias("row"))
    return rows.select(*[f"row.{c}" for c in others], "row.found.*")


def compress(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", carried: list[str] = []) -> tuple[DataFrame, np.ndarray]:
    """``key``, the ``carried`` columns, ``code`` and ``error`` of every vector, and the codebooks
    (part, entry, position).

    A vector that is NULL, empty or holds a NULL, NaN or infinite component
    takes no part, nor does one whose length differs from that of most.  Rows
    that repeat an id count each.  With fewer vectors than entries the codebooks
    are smaller; an empty table gives no rows and empty codebooks.
    """
    usable = f"size(`{vector}`) > 0 AND forall(`{vector}`, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    others = [key, *carried]
    kept = rows.filter(usable).select(*others, F.col(vector).alias("vector"))
    length = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    if length is None:
        return kept.select(*others, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), np.zeros((PARTS, 0, 0), int)
    width, rest = divmod(length[0], PARTS)
    if rest:
        raise ValueError(f"{length[0]} components cannot be cut into {PARTS} equal parts")
    kept = kept.filter(F.size("vector") == length[0])
    first = np.array([r.vector for r in kept.orderBy(key, "vector").select("vector").limit(ENTRIES).collect()], float)
    books = np.floor(SCALE * first).astype("i8").reshape(-1, PARTS, width).transpose(1, 0, 2)
    blocks = blocks_of_trees(kept, width)
    for _ in range(ROUNDS):
        books = next_books(blocks, books)
    return encoded(blocks, books, others), books


def vector_codes(spark, sf_dir: str) -> DataFrame:
    """The code of every vector in ``embeddings``, its error, the error of all vectors with
    its label, and a digest of the codebooks."""
    found, books = compress(table(spark, sf_dir, "embeddings"), carried=["label"])
    group = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit("")).alias("group")
    found = stage(found.select("vec_id", "code", "error", group))
    errors = stage(found.groupBy("group").agg(F.sum("error").alias("label_error"), F.count(F.lit(1)).alias("n")))
    digest = F.sha2(F.lit(",".join(map(str, books.ravel().tolist()))), 256)
    return join_counted(found, errors, ["group"]).select("vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256"))
