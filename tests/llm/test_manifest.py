"""The Merkle manifest against a tree built in memory."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from ledgerlake.llm import merkle_manifest
from ledgerlake.llm.merkle_manifest import document_proofs
from tests.llm.helpers import write_table

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, tree int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves):
    """Root, and per leaf the digests before and after its ancestor on every level."""
    paths, nodes = [[] for _ in leaves], [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for run in (nodes[k : k + 3] for k in range(0, len(nodes), 3)):
            for j, (_, below) in enumerate(run):
                for i in below:
                    paths[i].append(("".join(d for d, _ in run[:j]), "".join(d for d, _ in run[j + 1 :])))
            above.append((sha(*(d for d, _ in run)), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], paths


def expected(rows):
    value = lambda x: "-" if x is None else f"{len(str(x).encode())}:{x}"
    groups = {}
    for doc_id, source, lang, n_chars, text, *_ in rows:
        leaf = lambda t: sha(*map(value, (doc_id, source, lang, n_chars, t)))
        groups.setdefault(source, []).append((doc_id, leaf(text), leaf(text and text.replace("\n", ""))))
    ordered = [sorted(groups[g]) for g in sorted(groups, key=lambda g: (g is not None, (g or "").encode()))]
    trees = [tree([leaf for _, leaf, _ in group]) for group in ordered]
    root, last = tree([subroot for subroot, _ in trees])
    for group, (subroot, paths), up in zip(ordered, trees, last):
        for (doc_id, leaf, changed), path in zip(group, paths):
            at = changed if zlib.crc32(str(doc_id).encode()) % 2 == 0 else leaf
            for before, after in path + up:
                at = sha(before, at, after)
            yield doc_id, leaf, subroot, root, sha(*(b + a for b, a in path + up)), at, at == root


@pytest.mark.parametrize("depth", [1, 2, 6])
def test_manifest_equals_a_tree_in_memory(spark, tmp_path, monkeypatch, depth):
    prove = merkle_manifest.prove
    monkeypatch.setattr(merkle_manifest, "prove", lambda rows, carried: prove(rows, carried, depth))
    rows = [(i, "hot" if i % 10 else ("b" if i % 20 else None), None, i, f"line\n{i}" if i % 7 else "", "x", 1) for i in range(800)]
    rows += [(9000, "é", None, None, None, None, None), (7, "hot", None, 7, "", "x", 1)]
    folder = write_table(spark.createDataFrame(rows, SCHEMA), tmp_path, "documents")
    found = document_proofs(spark, folder)
    assert found.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(rows))


def test_manifest_of_nothing(spark, tmp_path):
    assert document_proofs(spark, write_table(spark.createDataFrame([], SCHEMA), tmp_path, "documents")).collect() == []
