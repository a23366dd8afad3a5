"""Byte-level BPE encoding and decoding of whole texts.

The merge table is compiled into a finite-state transducer over bytes.  A
state holds the vocabulary tokens that may be growing at a position, each with
the token before it; states are determinised when first met.  A prefix of a
piece has exactly one encoding, so each step names the one token that ends the
prefix read so far.  A later token starts within the longest token's length of
the last byte read: what all prefixes that end there share is put out.

Many short pieces take each step together, as numpy arrays.
"""

from __future__ import annotations

import base64
import codecs
import json
import os
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import table, text_or_empty

# How a text is cut into pieces before merging; \s is the Unicode White_Space set.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# White space before a space: the only place where a cut before a space could split a piece.
SPACE_RUN = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}] "
# Entries kept by each lazily filled table before it starts afresh.
MAX_STEPS = 500_000
MAX_PAIRS = 500_000
MAX_WORDS = 100_000
# Pieces of at most this many bytes are encoded together; a longer one on its own.
SHORT = 64
# Bytes of a long piece read between two looks at what is certain.
STRIDE = 1024
# Bytes of the texts that are encoded together.
SLICE = 1 << 21
# Tokens that go through the decoder at a time.
BLOCK = 4096
ROOT = 0
# Stands for the token before the first.
START = (1 << 31) - 1
# Above every rank.
NEVER = 1 << 40


class StepTable:
    """Open-addressing hash table from keys to values, both non-negative, read by whole arrays."""

    def __init__(self, capacity: int):
        bits = max(4, int(capacity).bit_length())
        self.shift, self.last = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values, self.count = np.full(1 << bits, -1), np.zeros(1 << bits, "i8"), 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype("u8") * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype("i8")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where it has none."""
        slots = self._slots(keys)
        held = self.keys[slots]
        values = np.where(held == keys, self.values[slots], -1)
        unsure = np.flatnonzero((held != keys) & (held >= 0))
        while len(unsure):
            slots[unsure] = (slots[unsure] + 1) & self.last
            held = self.keys[slots[unsure]]
            right = held == keys[unsure]
            values[unsure[right]] = self.values[slots[unsure[right]]]
            unsure = unsure[~right & (held >= 0)]
        return values

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that the table does not hold; it grows before it is half full."""
        if 2 * (self.count + len(keys)) > len(self.keys):
            used = self.keys >= 0
            keys, values = np.append(self.keys[used], keys), np.append(self.values[used], values)
            self.__init__(4 * len(keys))
        self.count += len(keys)
        slots = self._slots(keys)
        while len(keys):
            free = np.flatnonzero(self.keys[slots] < 0)
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & self.last


class Transducer:
    """Encodes one piece of bytes by ``ranks`` (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.children: dict[int, int] = {}
        self.token: dict[int, int] = {}
        self.bytes_of = {i: t for t, i in ranks.items()}
        nodes = 1
        for token, i in ranks.items():
            node = ROOT
            for byte in token:
                key = node << 8 | byte
                if key not in self.children:
                    self.children[key] = nodes
                    nodes += 1
                node = self.children[key]
            self.token[node] = i
        self.inner = {key >> 8 for key in self.children}
        self.right_edges: dict[int, list[tuple[bytes, int]]] = {}
        self.left_edges: dict[int, list[tuple[bytes, int]]] = {}
        self.neighbours: dict[int, bool] = {}
        self.length = {i: len(t) for t, i in ranks.items()}
        self.lengths = np.zeros(max(self.length) + 1, "i8")
        self.lengths[list(self.length)] = list(self.length.values())
        self.longest = int(self.lengths.max())
        self._forget()

    def merge(self, piece: bytes, below: int = NEVER) -> list[bytes]:
        """Apply the merges ranked under ``below`` one by one, lowest first: the definition."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            pairs = [self.ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            lowest = min(pairs)
            if lowest >= below:
                break
            at = pairs.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _edge(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The parts that lie at one end of ``token`` while it is merged (``side``
        0: left, -1: right), each with the rank of the merge that absorbs it."""
        known = self.right_edges if side else self.left_edges
        if token not in known:
            part, absorbed, edge = self.bytes_of[token], NEVER, []
            while True:
                edge.append((part, absorbed))
                if len(part) == 1:
                    break
                absorbed = self.ranks[part]
                part = self.merge(part, absorbed)[side]
            known[token] = edge
        return known[token]

    def _fits(self, before: int, token: int) -> bool:
        """Can ``token`` follow ``before`` (START: nothing) in an encoding?  It can
        unless some merge across their border comes before both its parts are
        absorbed; of equal ranks the left merge comes first."""
        if before == START:
            fits = len(self.merge(self.bytes_of[token])) == 1
        else:
            rank = self.ranks.get
            alone = self.neighbours.get(START << 32 | token)
            fits = (self._fits(START, token) if alone is None else alone) and not any(
                rank(a + b, NEVER) < a_absorbed and rank(a + b, NEVER) <= b_absorbed
                for a, a_absorbed in self._edge(before, -1)
                for b, b_absorbed in self._edge(token, 0)
                if a + b in self.ranks
            )
        if len(self.neighbours) >= MAX_PAIRS:
            self.neighbours.clear()
        self.neighbours[before << 32 | token] = fits
        return fits

    def _forget(self) -> None:
        """Start with the first state alone: nothing is growing, no token came before.

        A growing token is held as one number: its node, then the token before it.
        """
        self.states = [((), START)]
        self.number = {self.states[0]: 0}
        self.steps = StepTable(2 * MAX_STEPS)

    def _step(self, key: int) -> int:
        """For a shifted state plus a byte: the token that ends here (upper half)
        and the next state, shifted by a byte (lower half)."""
        growing, last = self.states[key >> 8]
        token, grown = None, []
        for entry in (*growing, ROOT << 32 | last):
            node = self.children.get(entry >> 32 << 8 | key & 255)
            if node is None:
                continue
            before = entry & 0xFFFFFFFF
            end = self.token.get(node)
            if token is None and end is not None:
                fits = self.neighbours.get(before << 32 | end)
                if fits or fits is None and self._fits(before, end):
                    token = end
            if node in self.inner:
                grown.append(node << 32 | before)
        state = (tuple(grown), token)
        number = self.number.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
        return token << 32 | number << 8

    def _advance(self, keys: np.ndarray) -> np.ndarray:
        """``_step`` for many keys, each computed when first met."""
        found = self.steps.find(keys)
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new, place = np.unique(keys[missing], return_inverse=True)
            values = np.fromiter(map(self._step, new.tolist()), "i8", len(new))
            self.steps.add(new, values)
            found[missing] = values[place]
        return found

    def encode_short(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of each of ``pieces``, none of them empty: all take a step at a time."""
        if self.steps.count > MAX_STEPS:
            self._forget()
        read = np.frombuffer(b"".join(pieces), "u1")
        sizes = np.fromiter(map(len, pieces), "i8", len(pieces))
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(-sizes, kind="stable")
        longer, begins = -sizes[order], starts[order]
        last, state = np.zeros(len(read), "i8"), np.zeros(len(pieces), "i8")
        for i in range(int(sizes.max(initial=0))):
            at = begins[: np.searchsorted(longer, -i)] + i
            found = self._advance(state[: len(at)] | read[at])
            last[at], state = found >> 32, found & 0xFFFFFFFF
        final, at, begins = np.zeros(len(read), bool), starts + sizes, starts
        while len(at):
            final[at - 1] = True
            at = at - self.lengths[last[at - 1]]
            inside = at > begins
            at, begins = at[inside], begins[inside]
        packed = last[final].astype("<u4").tobytes()
        ends = (4 * np.cumsum(final))[starts + sizes - 1].tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def _certain(self, last: list[int]) -> int:
        """How many bytes of the prefix read so far every longer prefix encodes alike."""
        top = len(last)
        open_ends = set(range(max(0, top - self.longest + 1), top + 1))
        while len(open_ends) > 1:
            if top in open_ends:
                open_ends.remove(top)
                open_ends.add(top - self.length[last[top - 1]])
            top -= 1
        return open_ends.pop()

    def encode(self, piece: bytes) -> Iterator[int]:
        """The ids of a piece of any length, each put out once no later byte can change it."""
        state, last, memo = 0, [], {}
        for n, byte in enumerate(piece, 1):
            if len(memo) > MAX_STEPS:
                memo.clear()
            key = state | byte
            found = memo.get(key)
            if found is None:
                found = memo[key] = int(self._advance(np.array([key]))[0])
            state = found & 0xFFFFFFFF
            last.append(found >> 32)
            if n % STRIDE == 0 or n == len(piece):
                at = certain = len(last) if n == len(piece) else self._certain(last)
                back = []
                while at:
                    back.append(last[at - 1])
                    at -= self.length[back[-1]]
                yield from reversed(back)
                del last[:certain]


class Codec:
    """Encodes and decodes whole texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.vocabulary = [self.transducer.bytes_of.get(i, b"") for i in range(max(ranks.values()) + 1)]
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        """Encode the pieces of new ``words`` together."""
        pieces, ends = [], []
        for word in words:
            if word[1:].isalpha() and word[0] == " ":
                pieces.append(word)
            else:
                pieces += SPLIT.findall(word)
            ends.append(len(pieces))
        read = [p.encode() for p in pieces]
        # A piece that is itself a token stays whole, even where no merges lead to it.
        packed = [None if i is None else struct.pack("<I", i) for i in map(self.transducer.ranks.get, read)]
        short = [n for n, b in enumerate(read) if packed[n] is None and len(b) <= SHORT]
        for n, ids in zip(short, self.transducer.encode_short([read[n] for n in short])):
            packed[n] = ids
        for n, ids in enumerate(packed):
            if ids is None:
                packed[n] = np.fromiter(self.transducer.encode(read[n]), "<u4").tobytes()
        found = (packed[a] if b - a == 1 else b"".join(packed[a:b]) for a, b in zip([0, *ends], ends))
        self.known.update(zip(words, found))

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text; NULL has none.

        No piece spans a space that follows a visible character, so texts are
        cut there, and each word is encoded once, with the space before it.
        """
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype="i8")
        cuts = np.unique([0, *np.searchsorted(sizes, np.arange(SLICE, sizes[-1] if len(sizes) else 0, SLICE)), len(texts)])
        found = [self._encode_slice(pc.fill_null(texts[a:b], "")) for a, b in zip(cuts, cuts[1:])]
        return pa.concat_arrays(found) if found else pa.array([], pa.list_(pa.int32()))

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        spaced = pc.match_substring_regex(texts, SPACE_RUN)
        plain = pc.split_pattern(texts.filter(pc.invert(spaced)), " ")
        starts = np.zeros(len(plain.flatten()), bool)
        starts[plain.offsets.to_numpy()[:-1]] = True
        words = pc.binary_join_element_wise(pc.if_else(pa.array(starts), "", " "), plain.flatten(), "")
        plain = pa.ListArray.from_arrays(plain.offsets, words)
        others = pa.array([SPLIT.findall(t) for t in texts.filter(spaced).to_pylist()], pa.list_(pa.string()))
        order = np.argsort(np.argsort(spaced.to_numpy(zero_copy_only=False), kind="stable"))
        words = pa.concat_arrays([plain, others]).take(pa.array(order))

        distinct = words.flatten().dictionary_encode()
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        keys = distinct.dictionary.to_pylist()
        self._learn([w for w in keys if w not in self.known])
        packed = [self.known[w] for w in keys]
        ends = np.cumsum([0, *map(len, packed)]) // 4
        ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(packed), "<i4")))
        each = ids.take(distinct.indices)
        before = np.append(0, np.cumsum(each.value_lengths().to_numpy()))
        return pa.ListArray.from_arrays(pa.array(before[words.offsets.to_numpy() - words.offsets[0].as_py()], pa.int32()), each.flatten())

    def encode(self, text: str) -> bytes:
        """The ids of one text as little-endian uint32."""
        return self.encode_all(pa.array([text])).flatten().to_numpy().tobytes()

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.vocabulary.__getitem__, ids))

    def decode_stream(self, ids: Iterable[int], block: int = 1) -> Iterator[str]:
        """Text per ``block`` tokens as they arrive; bytes of an unfinished character
        wait in the UTF-8 state machine, invalid bytes become U+FFFD."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for some in batched(ids, block):
            yield machine.decode(self.decode(some))
        yield machine.decode(b"", final=True)


def read_ranks(content: str) -> dict[bytes, int]:
    """Ranks from the content of a ``.tiktoken`` file or of a byte-level BPE ``.json``."""
    if content.lstrip().startswith("{"):
        # The JSON form writes the bytes without a visible character as U+0100 onwards.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}
        model = json.loads(content)
        special = {t["content"] for t in model["added_tokens"]}
        return {bytes(byte_of[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}
    return {base64.b64decode(token): int(rank) for token, rank in map(str.split, content.splitlines())}


def read_added_tokens(content: str) -> dict[str, int]:
    """Ids of the tokens that a byte-level BPE ``.json`` adds to its merges; a ``.tiktoken`` file has none."""
    return {t["content"]: t["id"] for t in json.loads(content)["added_tokens"]} if content.lstrip().startswith("{") else {}


def ship_vocabulary(spark, path: str) -> str:
    """Send the vocabulary file at ``path`` to every executor; returns its name there."""
    spark.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


@lru_cache(maxsize=2)
def codec(name: str) -> Codec:
    """The codec of a shipped vocabulary, built once per Python worker."""
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return Codec(read_ranks(f.read()))


def encode_column(spark, text: Column, vocabulary: str) -> Column:
    """Token ids (array of int) of a text column, without special tokens.

    NULL gives NULL and an empty text an empty array.  ``vocabulary`` is the
    path of a byte-level BPE file.
    """
    name = ship_vocabulary(spark, vocabulary)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(name)
        ids = own.encode_all(texts)
        return pc.if_else(texts.is_valid(), ids, None)

    return encode(text)


def decode_column(spark, ids: Column, vocabulary: str) -> Column:
    """The UTF-8 text (binary) that an array of token ids stands for; NULL gives NULL.

    Bytes that are not UTF-8 become U+FFFD.
    """
    name = ship_vocabulary(spark, vocabulary)

    @F.arrow_udf("binary")
    def decode(lists: pa.Array) -> pa.Array:
        own = codec(name)
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        sizes = lists.value_lengths().to_pylist()
        ends = np.cumsum([n or 0 for n in sizes])
        texts = (None if n is None else own.decode_stream(ids[end - n : end].tolist(), BLOCK) for n, end in zip(sizes, ends))
        return pa.array([None if t is None else "".join(t).encode() for t in texts], pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` and ``decoded`` per row of ``docs``, in one pass without a shuffle.

    A NULL text counts as empty.  Repeated rows are encoded each; other
    columns are left out, whatever their names.
    """
    spark = docs.sparkSession
    encoded = docs.select(key, encode_column(spark, text_or_empty(text), vocabulary).alias("ids"))
    return encoded.withColumn("decoded", decode_column(spark, F.col("ids"), vocabulary))


def token_digests(spark, sf_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Per document: token count and digests of its ids and of the decoded bytes."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_documents(table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
