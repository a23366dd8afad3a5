"""Line and document deduplication."""

from __future__ import annotations

import random

import numpy as np

from ledgerlake.llm import near_duplicates
from ledgerlake.llm.line_dedup import dedup_lines
from ledgerlake.llm.near_duplicates import duplicate_classes
from tests.llm.helpers import ODD_TEXTS, documents


def test_shared_lines_stay_in_the_first_document(spark):
    texts = ["A shared line here\nown", "x\n  a SHARED line here \nshort\ny", "short\na shared line here", None, "", "twice the same line\ntwice the same line"]
    rows = {r.row.doc_id: r for r in dedup_lines(documents(spark, texts)).collect()}
    assert [rows[i].row.text for i in range(6)] == [texts[0], "x\nshort\ny", "short", None, "", texts[5]]
    assert [(rows[i].n_lines, rows[i].n_dropped) for i in range(6)] == [(2, 0), (4, 1), (2, 1), (1, 0), (1, 0), (2, 0)]
    three = {r.row.doc_id: r.n_dropped for r in dedup_lines(documents(spark, texts[:2]), min_docs=3).collect()}
    assert three == {0: 0, 1: 0}


def test_near_copies_share_a_class(spark, monkeypatch):
    # Small blocks, so that the bucket of the copies is split.
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(1)
    words = lambda n: [f"w{rng.randrange(5000)}" for _ in range(n)]
    base, texts = words(200), []
    for _ in range(40):
        copy = list(base)
        copy[rng.randrange(200)] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(words(200)) for _ in range(20)] + ["a few words", "A  few words", None, "", "two words"]
    classes = {r.doc_id: r.class_id for r in duplicate_classes(documents(spark, texts)).collect()}
    assert {classes[i] for i in range(40)} == {0}
    assert all(classes[i] == i for i in range(40, 60))
    assert [classes[i] for i in range(60, 65)] == [60, 60, 62, 63, 64]


def bucket(spark, texts, signatures):
    """One bucket of all texts, with chosen signatures."""
    rows = spark.createDataFrame([(7, i) for i in range(len(texts))], "key long, id long")
    known = spark.createDataFrame([(i, bytearray(s)) for i, s in enumerate(signatures)], "id long, bytes binary")
    return rows, known, spark.createDataFrame(list(enumerate(texts)), "id long, text string")


def test_refuted_links_are_replaced(spark):
    # The third text seems closest to both copies, but is like neither.
    copy = " ".join(f"w{i}" for i in range(100))
    size = near_duplicates.SIZE
    signatures = [[1] * 10 + [0] * (size - 10), [0] * (size - 10) + [1] * 10, [0] * size]
    found = near_duplicates.duplicate_links(*bucket(spark, [copy, copy + " end", "quite another text with its own words"], signatures))
    assert [tuple(r) for r in found.collect()] == [(0, 1)]


def test_copies_meet_in_a_bucket_of_any_size(spark, monkeypatch):
    # Thirteen pairs of copies, each unlike all others and thus unlike every hub.
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    monkeypatch.setattr(near_duplicates, "HUBS", 1)
    texts = [" ".join(f"w{i // 2}-{n}" for n in range(50)) + " end" * (i % 2) for i in range(26)]
    signatures = [[i // 2] * near_duplicates.SIZE for i in range(26)]
    found = near_duplicates.duplicate_links(*bucket(spark, texts, signatures))
    assert {tuple(r) for r in found.collect()} == {(i, i + 1) for i in range(0, 26, 2)}


def test_repeated_passages_do_not_hide_a_copy():
    words = [f"w{i}" for i in range(104)]
    plain, repeated = (near_duplicates.sketch(" ".join(words + words[-10:] * n)) for n in (0, 30))
    assert set(plain["bands"]) & set(repeated["bands"])
    agree = np.frombuffer(plain["bytes"], "u1") == np.frombuffer(repeated["bytes"], "u1")
    assert agree.mean() >= near_duplicates.SIMILARITY


def test_odd_texts_do_not_crash(spark):
    classes = {r.doc_id: r.class_id for r in duplicate_classes(documents(spark, ODD_TEXTS)).collect()}
    assert classes == {i: 4 if i == 5 else i for i in range(len(ODD_TEXTS))}
    assert duplicate_classes(documents(spark, ODD_TEXTS).limit(0)).count() == 0


def test_classes_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    # Families of texts around the limit: copies of copies, each with more words changed.
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)
    rng, texts = random.Random(3), []
    for family in range(6):
        base = [f"f{family}w{i}" for i in range(120)]
        for _ in range(30):
            copy = list(base)
            for at in rng.sample(range(120), rng.choice([0, 1, 1, 2, 3, 4, 6, 12])):
                copy[at] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    items = [set(near_duplicates.shingles(t)[0].tolist()) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if len(items[i] & items[j]) >= 0.8 * len(items[i] | items[j])]
    found = {r.doc_id: r.class_id for r in duplicate_classes(documents(spark, texts)).collect()}
    assert np.mean([found[i] == found[j] for i, j in links]) > 0.97
    # No class holds more than the links connect.
    label = list(range(len(texts)))
    for _ in texts:
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    assert all(label[i] == label[found[i]] for i in found)


def test_a_bucket_puts_out_fewer_links_than_texts():
    same = np.arange(50, dtype="u8").tobytes()
    rows = [{"id": i, "part": i, "apart": apart, "bytes": bytes(near_duplicates.SIZE), "items": same} for i in range(40) for apart in (False, True)]
    assert len(near_duplicates.connecting_links(rows)) == 39
    different = [r | {"items": np.arange(50 * r["id"], 50 * r["id"] + 50, dtype="u8").tobytes()} for r in rows]
    assert near_duplicates.connecting_links(different) == []
