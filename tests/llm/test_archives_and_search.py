"""Web archives round trips and exact vector search."""

from __future__ import annotations

import gzip

import numpy as np
import pytest

from ledgerlake.llm import vector_search, warc
from ledgerlake.llm.vector_search import nearest_vectors, top_k
from tests.llm.helpers import write_table


def test_pages_come_back_from_archives(spark, tmp_path):
    html = [None, "", "<p>é\r\n\r\nWARC/1.1\r\n</p>", "long 日本 " * 9000, "<p>same</p>", "<p>same</p>", "ends with LF\n", "\r\r\n\r", "a\r\n" * 20_000, "\r" * 70_000]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://a.example/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "w"))
    rows = {r.page_id: r for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    payloads = [(h or "").encode() for h in html]
    assert {i: r.payload_bytes for i, r in rows.items()} == {i: len(p) for i, p in enumerate(payloads)}
    assert {i: r.digest for i, r in rows.items()} == {i: warc.bare_digest(p) for i, p in enumerate(payloads)}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {1: 0, 5: 4}
    assert all(bytes(r.payload) == payloads[i] for i, r in rows.items() if r.record_type == "response")
    assert not any(r.fault for r in rows.values())


def test_a_missing_segment_is_reported(spark, tmp_path):
    records = [*warc.records_of(1, None, b"x" * 100, None, 0, segment=64)]
    assert len(records) > 2
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(b"\r\n".join([*records[:1], *records[2:], b""])))
    assert warc.read_archives(spark, str(tmp_path)).first().fault == "segments are missing"
    damaged = next(warc.records_of(1, None, b"x" * 100, None, 0)).replace(b"xxx", b"xyx")
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(damaged + b"\r\n"))
    assert warc.read_archives(spark, str(tmp_path / "b.warc.gz")).first().fault == "the payload does not match its digest"
    with pytest.raises(ValueError):
        warc.unframe(b"5\r\nab")


def test_search_equals_brute_force(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-2, 3, 4).astype(float).tolist()) for i in range(300)]
    rows += [(300, None), (320, [1.0, None, 0.0, 0.0]), (340, [float("nan"), 0.0, 0.0, 0.0]), (360, [float("inf"), 0.0, 0.0, 0.0])]
    folder = write_table(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), tmp_path, "embeddings")
    vectors = np.floor(64 * np.array([v for _, v in rows[:300]])).astype(int)
    expected = set()
    for q in range(0, 300, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:20]
        expected |= {(q, rank, i, scores[i]) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in nearest_vectors(spark, folder).collect()} == expected


def test_blocks_meet_in_any_partition(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 20)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 30)
    rows = np.random.default_rng(3).integers(-9, 10, (200, 4))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, vector array<long>")
    scores = rows @ rows.T
    best = {q: [i for i in np.lexsort((np.arange(200), -scores[q])) if i != q][:5] for q in range(200)}
    merged = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merged, "false")
    try:
        found = {tuple(r) for r in top_k(vectors, vectors, 5).collect()}
    finally:
        spark.conf.unset(merged)
    assert found == {(q, rank, i, scores[q, i]) for q, own in best.items() for rank, i in enumerate(own, 1)}


def test_search_with_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [1, 2]), (2, [3, 4])], "vec_id long, vector array<long>")
    assert sorted(map(tuple, top_k(few, few).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert top_k(few.limit(0), few.limit(0)).count() == 0
