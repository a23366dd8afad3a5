"""Byte-level BPE and packing against the tokenizer libraries."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.llm.bpe import Codec, StepTable, encode_documents, read_ranks
from ledgerlake.llm.packing import PATTERN, Packer, pack_documents, pack_sizes
from tests.llm.helpers import ODD_TEXTS, VOCABULARY, documents

with open(VOCABULARY) as f:
    RANKS = read_ranks(f.read())
OWN = Codec(RANKS)
LIBRARY = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={})
PARTS = st.sampled_from(["a", "the", "ing", " ", "\n", "'s", "'RE", "é", "日本", "١", "½", "😀", "\x1c", "\x85", "==", "<|endoftext|>", "000"])


@settings(max_examples=300, deadline=None)
@given(st.lists(PARTS, max_size=12).map("".join))
def test_encoding_equals_the_library_and_decodes(text):
    ids = np.frombuffer(OWN.encode(text), "<u4").tolist()
    assert ids == LIBRARY.encode_ordinary(text)
    assert OWN.decode(ids) == text.encode()
    assert "".join(OWN.decode_stream(ids)) == text


def test_texts_encoded_together_equal_the_library():
    """Long pieces, spaces in a row and NULL among short texts, with every word seen twice."""
    random = np.random.default_rng(3)
    letters = ["".join(random.choice(list("etaoinshé"), n)) for n in (63, 64, 65, 1023, 1024, 5000)]
    texts = [*ODD_TEXTS, *letters, "=" * 3000, "a" * 2500, "x\u2003 y\x85 z", "two  spaces " * 50, " ".join(letters)] * 2
    assert Codec(RANKS).encode_all(pa.array(texts, pa.string())).to_pylist() == [LIBRARY.encode_ordinary(t or "") for t in texts]
    assert OWN.encode_all(pa.array([], pa.string())).to_pylist() == []


@given(st.lists(st.integers(0, 300), unique=True))
def test_step_table_keeps_what_it_is_given(keys):
    table = StepTable(4)
    for some in np.array_split(np.array(keys, "i8"), 3):
        table.add(some, some * 2)
    asked = np.arange(301)
    assert table.find(asked).tolist() == [2 * k if k in set(keys) else -1 for k in asked.tolist()]


with open(VOCABULARY.replace(".tiktoken", ".json"), encoding="utf-8") as f:
    PACKER = Packer(f.read())
TOKENIZER = Tokenizer.from_file(VOCABULARY.replace(".tiktoken", ".json"))


@settings(max_examples=300, deadline=None)
@given(st.lists(PARTS, max_size=12).map("".join))
def test_packed_ids_equal_the_tokenizer_library(text):
    assert np.frombuffer(PACKER.pack(text), "<u4").tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_documents_round_trip(spark):
    rows = encode_documents(documents(spark, ODD_TEXTS), VOCABULARY).collect()
    assert {r.doc_id: bytes(r.decoded).decode() for r in rows} == {i: t or "" for i, t in enumerate(ODD_TEXTS)}
    assert encode_documents(documents(spark, ODD_TEXTS).limit(0), VOCABULARY).count() == 0


def test_every_id_is_packed_once_without_gaps(spark):
    texts = [*ODD_TEXTS, *(f"text number {i} " * (i % 40) for i in range(400))]
    rows = pack_documents(documents(spark, texts), VOCABULARY).collect()
    ids = {i: [*LIBRARY.encode_ordinary(t or ""), 1] for i, t in enumerate(texts)}
    packed = {i: [] for i in ids}
    windows = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(packed[r.doc_id]) and r.doc_tokens == len(ids[r.doc_id])
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        packed[r.doc_id] += r.ids
        windows.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert packed == ids
    for places in windows.values():
        ends = np.cumsum([0, *(n for _, n in sorted(places))])
        assert [at for at, _ in sorted(places)] == ends[:-1].tolist() and ends[-1] <= 2048


@given(st.lists(st.integers(1, 100), max_size=60))
def test_windows_hold_everything_within_capacity(sizes):
    packed = pack_sizes(sizes, 100)
    assert sorted(i for items in packed for i in items) == list(range(len(sizes)))
    assert all(sum(sizes[i] for i in items) <= 100 for items in packed)
