"""Vector codes against plain Lloyd rounds over all distances."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from ledgerlake.llm.code_compression import LEAF, assign, build, compress, vector_codes
from tests.llm.helpers import write_table

SCHEMA = "vec_id long, embedding array<float>, label int, code string, n long"


def expected(rows):
    usable = lambda v: v and all(x is not None and np.isfinite(x) for x in v)
    rows = sorted((r for r in rows if usable(r[1])), key=lambda r: r[:2])
    vectors = np.floor(4096 * np.array([r[1] for r in rows], "f4").astype(float)).astype("i8").reshape(len(rows), 8, -1)
    books = vectors[:16].transpose(1, 0, 2).copy()
    distances = lambda: ((vectors[:, :, None] - books[None]) ** 2).sum(axis=-1)
    for _ in range(6):
        codes = distances().argmin(axis=2)
        for part in range(8):
            for entry in np.unique(codes[:, part]):
                own = vectors[codes[:, part] == entry, part]
                books[part, entry] = own.sum(axis=0) // len(own)
    codes, errors = distances().argmin(axis=2), distances().min(axis=2).sum(axis=1)
    totals = {}
    for row, error in zip(rows, errors.tolist()):
        totals[row[2]] = totals.get(row[2], 0) + error
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return [(r[0], "".join(f"{c:02x}" for c in code), error, totals[r[2]], digest) for r, code, error in zip(rows, codes, errors.tolist())]


@pytest.mark.parametrize("count", [5, 17, 700])
def test_codes_equal_plain_lloyd(spark, tmp_path, count):
    random = np.random.default_rng(count)
    centres = random.normal(size=(9, 16))
    vectors = [(centres[i % 9] + random.normal(scale=0.05, size=16)).astype("f4").tolist() for i in range(count)]
    rows = [(i, v, i % 3 or None, "x", 1) for i, v in enumerate(vectors)]
    # Repeated rows, equal vectors, and vectors that take no part.
    rows += [(2, vectors[2], 2, "x", 1), (-1, vectors[3], 1, "x", 1), (900, None, 1, "x", 1), (901, [], 1, "x", 1)]
    rows += [(902, [None, *vectors[0][1:]], 1, "x", 1), (903, [float("nan"), *vectors[0][1:]], 1, "x", 1), (904, [float("-inf"), *vectors[0][1:]], 1, "x", 1)]
    found = vector_codes(spark, write_table(spark.createDataFrame(rows, SCHEMA), tmp_path, "embeddings"))
    assert found.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_no_vectors(spark, tmp_path):
    assert vector_codes(spark, write_table(spark.createDataFrame([], SCHEMA), tmp_path, "embeddings")).collect() == []


def test_components_out_of_range_are_refused(spark):
    rows = spark.createDataFrame([(1, [1e9] * 8)], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="under 65536 in size"):
        compress(rows)


def test_boxes_are_assigned_by_their_sums():
    # Two far clusters: every box lies near one entry, whose sum must still be that of its points.
    points = np.concatenate([np.arange(400).reshape(-1, 2), 10**6 + np.arange(400).reshape(-1, 2)])
    tree, book = build(points, LEAF), np.array([[0, 0], [10**6, 10**6]])
    codes, counts, sums = assign(tree, book)
    assert (codes == (tree.points[:, 0] >= 10**6)).all() and counts.tolist() == [200, 200]
    assert (sums == [points[:200].sum(axis=0), points[200:].sum(axis=0)]).all()
