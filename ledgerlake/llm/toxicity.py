"""Toxicity scores: gradient-boosted trees over dense text features, made into
probabilities by isotonic regression on rows that the trees have not seen.

Two lexicons count: a list of common insults, and word beginnings that the
labelled rows show to be typical of toxic texts, which covers other languages
and inflected forms.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.quality_rules import capitals
from ledgerlake.llm.tables import stage, table, text_or_empty

# Insults in English, German, French and Spanish.
INSULTS = """
arsehole ass asshole bastard bitch bullshit clown coward creep cretin crap cunt damned dickhead disgusting dumb dumbass
fool freak fuck garbage idiot imbecile jerk liar loser lunatic moron pathetic pig prick psycho retard scum shit sleaze
slut stupid trash twat ugly vermin whore wimp worthless
arschloch depp dreckig dummkopf hurensohn schlampe schwein trottel wichser
connard salope imbécile crétin ordure abruti
gilipollas cabrón estúpido idiota mierda puta imbécil
""".split()
# Words that address the reader in the same languages.
YOU = "you your yours yourself u ur du dich dir dein ihr euch tu te toi ton vous votre tú tus usted vosotros".split()
# Digits and signs written for letters.
DISGUISE = str.maketrans("013457@$!|", "oieastasil")
# Words between an insult and the person addressed.
NEAR = 6
# Labelled rows, at most about this many, that the model is fitted on.
SAMPLE = 20_000

# Lengths of learned word beginnings, how many toxic rows must hold one, how much
# more frequent it must be there than in other rows, and how many are kept.
STEMS = (4, 5, 6, 7)
STEM_ROWS = 4
STEM_RATIO = 15
STEM_LIMIT = 5000
# Words whose kind a task remembers.
MAX_WORDS = 300_000

INSULT = re.compile(rf"\b(?:{'|'.join(sorted(set(INSULTS)))})(?:e?s)?\b")
INSULT_FORMS = {insult + end for insult in INSULTS for end in ("", "s", "es")}
ADDRESSED = re.compile(rf"\b(?:{'|'.join(YOU)})\b")
DISGUISED = re.compile(r"\b[^\W\d_]+[0-9@$!|*]+[^\W\d_][\w@$!|*]*")
STRETCHED = re.compile(r"([^\W\d_])\1{3,}")


# What a word can hold, as bits of its kind.
LEARNED, INSULTING, DISGUISING, STRETCHING = 1, 2, 4, 8


class WordKinds(dict):
    """The kind of each word: whether it begins with a learned stem, and which
    patterns find something in it.  No pattern spans white space, so a pattern
    needs to read a text only if a word of it has that kind."""

    def __init__(self, stems: frozenset[str] = frozenset()):
        super().__init__()
        self.stems = stems

    def __reduce__(self):
        return WordKinds, (self.stems,)

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        found = LEARNED * (not self.stems.isdisjoint([word[:n] for n in STEMS]))
        if word.isalpha():
            found |= INSULTING * (word in INSULT_FORMS)
        else:
            found |= INSULTING * bool(INSULT.search(word)) | DISGUISING * bool(DISGUISED.search(word))
        if len(word) > 3 and STRETCHED.search(word):
            found |= STRETCHING
        self[word] = found
        return found


def features(text: str, word_kinds: WordKinds) -> list[float]:
    """Lexicon densities, second-person proximity, capitals, punctuation and obfuscation."""
    lower = text.lower()
    kinds = Counter(map(word_kinds.__getitem__, lower.split()))
    present = reduce(or_, kinds, 0)
    hits = [m.span() for m in INSULT.finditer(lower)] if present & INSULTING else []
    disguised = DISGUISED.findall(lower) if present & DISGUISING else []
    stretched = STRETCHED.findall(lower) if present & STRETCHING else []
    hidden = [w for w in disguised if INSULT.fullmatch(w.translate(DISGUISE))]
    near = sum(bool(ADDRESSED.search(" ".join([*lower[max(0, a - 80) : a].split()[-NEAR:], *lower[b : b + 80].split()[:NEAR]]))) for a, b in hits)
    learned = sum(n for kind, n in kinds.items() if kind & LEARNED)
    words, count = max(1, text.count(" ") + text.count("\n") + 1), len(hits) + len(hidden)
    return [
        float(count),
        100 * count / words,
        float(learned),
        100 * learned / words,
        float(len({lower[a:b] for a, b in hits})),
        float(near),
        100 * near / words,
        capitals(text) / max(1, len(text)),
        sum(map(text.count, "!?")) / words,
        sum(map(text.count, ".,;:-")) / words,
        len(disguised) / words,
        (len(hidden) + len(stretched)) / words,
    ]


def learn_stems(known: DataFrame) -> WordKinds:
    """Word beginnings typical of the rows of ``known`` (text, label) with label 1."""

    @F.arrow_udf("array<string>")
    def beginnings(texts: pa.Array) -> pa.Array:
        return pa.array([list({w[:n] for w in set(t.as_py().lower().split()) for n in STEMS if len(w) >= n}) for t in texts], pa.list_(pa.string()))

    total = known.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    if not total[0] or not total[1]:
        return WordKinds()
    found = known.select("label", F.explode(beginnings("text")).alias("stem")).groupBy("stem").agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good"))
    typical = (F.col("bad") >= STEM_ROWS) & (F.col("bad") / total[0] > STEM_RATIO * (F.col("good") + 0.5) / total[1])
    return WordKinds(frozenset(r.stem for r in found.filter(typical).orderBy(F.desc("bad"), "stem").limit(STEM_LIMIT).collect()))


def score_toxicity(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1) per row of ``docs``.

    ``labelled`` (doc_id, toxic 0 or 1) names the rows to learn from; about
    SAMPLE of them are used.  Only the text is scored, and NULL scores as an
    empty one.  If the labels hold a single class, its share is every score.
    """
    labelled = labelled.filter("toxic IN (0, 1)").select(F.col("doc_id").alias("_doc"), F.col("toxic").cast("double").alias("label"))
    some = labelled.filter(F.pmod(F.xxhash64("_doc"), F.lit(max(1, labelled.count() // SAMPLE))) == 0)
    # Few narrow rows by construction, so the texts stay where they are.
    texts = docs.select(F.col(key).alias("_doc"), text_or_empty(text).alias("text")).join(F.broadcast(some), "_doc").select("label", "text", F.pmod(F.xxhash64("_doc", F.lit(5)), F.lit(5)).alias("part"))
    texts = stage(texts)
    # Each step learns from rows that the steps before have not seen.
    stems = learn_stems(texts.filter("part > 2"))

    @F.arrow_udf("array<double>")
    def measured(values: pa.Array) -> pa.Array:
        return pa.array([features(t.as_py(), stems) for t in values], pa.list_(pa.float64()))

    known = stage(texts.filter("part < 3").select("label", "part", measured("text").alias("m"))).withColumn("features", array_to_vector("m"))
    rated = docs.select(key, array_to_vector(measured(text_or_empty(text))).alias("features"))
    seen = known.groupBy(F.col("part") == 0).agg(F.count_distinct("label").alias("classes"), F.avg("label").alias("share")).collect()
    if [r.classes for r in seen] != [2, 2]:
        share = max((r.share for r in seen), default=0.0)
        return rated.select(key, F.lit(share).alias("score"))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(known.filter("part > 0"))
    raw = vector_to_array("probability")[1].alias("raw")
    curve = IsotonicRegression(featuresCol="raw", predictionCol="score").fit(trees.transform(known.filter("part = 0")).select("label", raw))
    return curve.transform(trees.transform(rated).select(key, raw)).select(key, F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("score"))


def toxicity_scores(spark, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out of training."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_toxicity(docs, table(spark, sf_dir, "labels").filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
