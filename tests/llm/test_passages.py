"""Passage dedup against all windows in memory."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from ledgerlake.llm import passage_dedup
from ledgerlake.llm.passage_dedup import drop_passages, passage_digests
from tests.llm.helpers import ODD_TEXTS, documents, write_table


def expected(rows, window=50):
    first, words = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in rows}
    starts = lambda i: range(len(words[i]) - window + 1)
    for i in sorted(words):
        for at in starts(i):
            first.setdefault(tuple(words[i][at : at + window]), i)
    for i in words:
        gone = {at + k for at in starts(i) if first[tuple(words[i][at : at + window])] < i for k in range(window)}
        kept = " ".join(w for at, w in enumerate(words[i]) if at not in gone)
        yield i, len(words[i]), len(gone), hashlib.sha256(kept.encode()).hexdigest()


def texts():
    """Made-up texts that share passages of all lengths, whole or cut, in changing surroundings."""
    random = np.random.default_rng(2)
    new = lambda n: [f"w{w}" for w in random.integers(0, 5000, n)]
    passages = [new(n) for n in (49, 50, 51, 90, 300)]
    for i in range(60):
        words = new(random.integers(0, 80))
        for p in random.permutation(len(passages))[: random.integers(0, 4)]:
            cut = random.integers(0, 8, 2)
            words += passages[p][cut[0] : len(passages[p]) - cut[1]] + new(random.integers(0, 30))
        yield "".join(w + random.choice([" ", "\n", "\t \r"]) for w in words)
    yield from ["again and " * 400, "so again and " + "again and " * 200, "é" * 60 + " " + " ".join(passages[3]) + " " + "é" * 60]
    yield from ["x" * 99 + " " + "y" * 50 + " " + " ".join(passages[0])] * 2 + ODD_TEXTS


@pytest.mark.parametrize("block", [1000, 1])
def test_removed_words_equal_a_search_of_all_windows(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(passage_dedup, "BLOCK", block)
    rows = list(enumerate(texts()))
    found = passage_digests(spark, write_table(documents(spark, [t for _, t in rows]), tmp_path, "documents"))
    assert found.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_what_stays_keeps_its_white_space(spark):
    passage = "a\nb  c\td e"
    rows = [(1, passage), (2, f" one\n{passage}\n\ntwo "), (2, f" one\n{passage}\n\ntwo "), (None, passage), (3, None), (4, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.row.doc_id, r.row.text, r.n_removed) for r in drop_passages(docs, window=5).collect()}
    assert found == {(1, passage, 0), (2, " one\ntwo ", 5), (None, passage, 0), (3, None, 0), (4, "", 5)}


def test_no_documents(spark):
    assert drop_passages(documents(spark, [])).collect() == []
