"""Secrets in texts: fixed patterns, and a character network that judges every
other candidate in its context.

A candidate is a run of key characters with a letter.  The network reads it a
window at a time, with the characters around the window, was trained on made-up
labelled findings, and reports a candidate if the highest calibrated probability
of its windows reaches the threshold that keeps the demanded share of true findings.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.spans import SPANS, Span, apart, masked, span_count, span_list, span_rows
from ledgerlake.llm.tables import table, text_or_empty

KINDS = ["assign", "access", "hex", "other"]
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
# A letter is looked for first, so that numbers and rules cost nothing.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{16,}+")

# Characters of a candidate, and of the text before and after them, that the network reads at once.
INSIDE, BEFORE, AFTER = 40, 16, 8
# Distance of the windows over a candidate, and the least that the last one holds.
STEP, LEAST = 8, 16
WIDTH, FILTERS = 4, 24
FINDINGS = 3000
# Share of true findings that the threshold must keep, measured on findings kept from training.
RECALL = 0.95
BATCH = 2048
# Texts whose candidates are looked at together.
SLICE = 200


def _classes() -> np.ndarray:
    """A class per character code: vowels, other letters by half of the alphabet, digits, signs."""
    codes = np.full(256, 1)
    for number, chars in enumerate(("aeiou", "bcdfghjklm", "npqrstvwxyz", "AEIOU", "BCDFGHJKLM", "NPQRSTVWXYZ", "01234", "56789", "+/=", "_", "-", ":", "\"'", " \n\t", ".,;"), 2):
        codes[[ord(c) for c in chars]] = number
    return codes


CLASSES = _classes()
N_CLASSES = int(CLASSES.max()) + 1


def window(text: str, start: int, end: int) -> np.ndarray:
    """Character classes of (the start of) a candidate between those of its context; 0 fills up."""
    end = min(end, start + INSIDE)
    before, rest = text[max(0, start - BEFORE) : start], text[start : end + AFTER]
    codes = [CLASSES[min(ord(c), 255)] for c in before.rjust(BEFORE, "\0") + rest]
    return np.array(codes + [0] * (BEFORE + INSIDE + AFTER - len(codes)), "i1")


def window_starts(start: int, end: int) -> range:
    """Where the windows over a candidate begin."""
    return range(start, max(start, end - LEAST) + 1, STEP)


def findings(rng: np.random.Generator) -> tuple[list[tuple[str, int, int]], np.ndarray]:
    """Made-up labelled findings: random keys (1), and names, numbers and paths (0)."""
    base62 = list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789")
    syllables = ["ta", "re", "mo", "ing", "er", "con", "ble", "sti", "qu", "ha", "ver", "lo"]
    pick = lambda chars, n: "".join(rng.choice(chars, n))
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 4)))
    onsets, vowels, ends = "b ch d f g h k l m n p r s sch st t th v w z br tr sh".split(), "a e i o u ei ie ea".split(), ["", "", *"n r s t ng ch rb tz ght nth".split()]
    long_word = lambda: "".join(str(rng.choice(part)) for _ in range(int(rng.integers(1, 5))) for part in (onsets, vowels, ends))
    digits = list("0123456789")
    rows, labels = [], []
    for i in range(FINDINGS):
        size = int(rng.integers(18, 45))
        if i % 2:
            value = [pick(base62, size), pick([*base62, "+", "/"], size) + "=", f"sk_{pick(base62, size)}", f"ghp_{pick(base62, size)}", pick([*base62, "-", "_"], size)][i // 2 % 5]
            lead = [f"{word()} ", "Bearer ", "key=", "credentials: ", f"{word()}: '", f"{word()}_{word()}_KEY=".upper(), f"/{word()}/{word()}/"][int(rng.integers(7))]
        else:
            n = pick(digits, int(rng.integers(1, 5)))
            value = [f"{word()}-{word()}-{word()}-{word()}-{n}", f"{word()}/{word()}/{word()}/{word()}{n}", f"2024-{pick(digits, 2)}-{pick(digits, 2)}-{word()}-{word()}", pick(digits, size), f"{word()}_{word()}_{word()}_{n}_{word()}", f"{word()}{word()}{word()}{word()}{n}", "-" * 12 + n + "=" * 9, f"{pick(digits, 4)}-{pick(digits, 4)}-{pick(digits, 4)}-{pick(digits, 4)}"][i // 2 % 8].ljust(16, "0")
            if i // 16 % 2:
                # Names and paths without a number, of which a window may show any part.
                sign = ["", "-", "_", "/"][int(rng.integers(4))]
                value = sign.join(long_word() for _ in range(int(rng.integers(3, 9)))).ljust(16, "e")
                value = [value, value.upper(), value.title()][int(rng.integers(3))]
            lead = [f"{word()} ", f"{word()}: ", "see ", "https://", f"{word()}, "][int(rng.integers(5))]
            cut = int(rng.integers(0, max(1, len(value) - LEAST + 1)))
            lead, value = lead + value[:cut], value[cut:]
        lead, after = f"{word()} {word()} {lead}", ["", f" {word()} {word()}", f". {word()}", f"', {word()}", "\n"][int(rng.integers(5))]
        rows.append((lead + value + after, len(lead), len(lead) + len(value)))
        labels.append(i % 2)
    return rows, np.array(labels)


class CharacterNetwork:
    """Convolution over character classes, mean over places, logistic output."""

    def __init__(self, seed: int = 4, epochs: int = 12, rate: float = 0.01):
        rng = np.random.default_rng(seed)
        rows, labels = findings(rng)
        x, mixed = np.stack([window(*r) for r in rows]), rng.permutation(len(rows))
        kept, train = mixed[: len(rows) // 4], mixed[len(rows) // 4 :]
        self.filters = rng.normal(0, 0.2, (WIDTH * N_CLASSES, FILTERS))
        self.offsets, self.output, self.scale = np.zeros(FILTERS), rng.normal(0, 0.2, FILTERS + 1), (1.0, 0.0)
        parts = [self.filters, self.offsets, self.output]
        moments, step = [(np.zeros_like(p), np.zeros_like(p)) for p in parts], 0
        for _ in range(epochs):
            for at in np.array_split(rng.permutation(train), len(train) // 64):
                step += 1
                for p, (m, v), g in zip(parts, moments, self._slopes(x[at], labels[at])):
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        raw = self._forward(x[kept])[0]
        self.scale = self._calibrated(raw, labels[kept])
        true = np.sort(self.probability(x[kept])[labels[kept] == 1])
        self.threshold = max(0.5, float(true[int((1 - RECALL) * len(true))]))

    @staticmethod
    def _calibrated(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
        """Slope and offset of the logistic curve that fits the raw outputs (Platt scaling)."""
        a, b = 1.0, 0.0
        for _ in range(300):
            error = 1 / (1 + np.exp(-np.clip(a * raw + b, -30, 30))) - labels
            a, b = a - 0.05 * float(np.mean(error * raw)), b - 0.05 * float(np.mean(error))
        return a, b

    def _places(self, x: np.ndarray) -> np.ndarray:
        """One-hot windows of WIDTH neighbouring characters."""
        one_hot = np.eye(N_CLASSES)[x]
        return np.concatenate([one_hot[:, i : x.shape[1] - WIDTH + 1 + i] for i in range(WIDTH)], axis=2)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        total = sum(self.filters[i * N_CLASSES + x[:, i : x.shape[1] - WIDTH + 1 + i].astype(int)] for i in range(WIDTH))
        active = np.maximum(total + self.offsets, 0)
        pooled = active.mean(axis=1) * 4
        return pooled @ self.output[:-1] + self.output[-1], pooled, active

    def _slopes(self, x: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        raw, pooled, active = self._forward(x)
        error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels) / len(x)
        back = (active > 0) * (error[:, None] * self.output[:-1])[:, None, :] * (4 / active.shape[1])
        filters = np.tensordot(self._places(x), back, axes=([0, 1], [0, 1]))
        return filters, back.sum(axis=(0, 1)), np.append(pooled.T @ error, error.sum())

    def probability(self, x: np.ndarray) -> np.ndarray:
        parts = [self._forward(x[i : i + BATCH])[0] for i in range(0, len(x), BATCH)]
        return 1 / (1 + np.exp(-np.clip(self.scale[0] * np.concatenate(parts) + self.scale[1], -30, 30)))


def base_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns that are long enough."""
    found, lower = [], text.lower()
    if any(w in lower for w in WORDS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def scan(texts: list[str], network: CharacterNetwork) -> tuple[list[list[Span]], list[list[Span]]]:
    """Base spans, and those that only the network finds, per text; some texts at a time."""
    found = [scan_some(texts[at : at + SLICE], network) for at in range(0, len(texts), SLICE)]
    return [spans for base, _ in found for spans in base], [spans for _, more in found for spans in more]


def scan_some(texts: list[str], network: CharacterNetwork) -> tuple[list[list[Span]], list[list[Span]]]:
    base = [base_spans(t) for t in texts]
    places = [(i, *m.span()) for i, t in enumerate(texts) for m in CANDIDATE.finditer(t)]
    starts = [window_starts(a, b) for _, a, b in places]
    more: list[list[Span]] = [[] for _ in texts]
    if places:
        likely = network.probability(np.stack([window(texts[i], at, b) for (i, _, b), own in zip(places, starts) for at in own]))
        highest = np.maximum.reduceat(likely, np.cumsum([0, *map(len, starts[:-1])]))
        for (i, a, b), probability in zip(places, highest):
            if probability >= network.threshold:
                more[i].append(("other", a, b))
    return base, [apart(m, b) for m, b in zip(more, base)]


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``base`` and ``added`` per row of ``docs``: spans (kind, start, end) of the
    fixed patterns and of the network.  A NULL text has none; repeated rows are
    searched each."""
    network = CharacterNetwork()
    found = F.arrow_udf(lambda texts: span_rows(*scan(texts.to_pylist(), network)), SPANS)
    return docs.select(key, found(text_or_empty(text)).alias("found")).select(key, "found.*")


def mask_secrets(text: Column) -> Column:
    """The text with each secret replaced by its kind in brackets; NULL stays NULL."""
    network = CharacterNetwork()

    def mask(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        found = zip(*scan([t or "" for t in values], network))
        return pa.array([t and masked(t, [*b, *m]) for t, (b, m) in zip(values, found)], pa.string())

    return F.arrow_udf(mask, "string")(text)


def secret_report(spark, sf_dir: str) -> DataFrame:
    """Secrets per document: counts and places."""
    found = find_secrets(table(spark, sf_dir, "documents"))
    counts = [span_count(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS[:3]]
    order = ["start", "kind"]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("base"), order, KINDS), 256).alias("base_sha256"), span_list(F.concat("base", "added"), order, KINDS).alias("spans"))
