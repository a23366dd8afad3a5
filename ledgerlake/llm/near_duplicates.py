"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

Every shingle of a text sends a Poisson process of arrivals at the components
of the signature, the faster the more often the shingle occurs, and a
component keeps the first to arrive.  Two texts agree in a component with the
probability Jaccard similarity of their weighted shingles.  A text's processes
end as soon as no later arrival can be first.  A text that repeats shingles has
a second signature in which all weigh the same: it agrees as often as the
distinct shingles do, which is the similarity that verification applies.

Texts that agree in a band of components meet in a bucket.  A bucket is never
turned into all its pairs: some buckets yield the maximum spanning tree of the
estimated similarities, whose pairs are verified on the texts.  That connects
large groups of copies, which share most buckets.  All buckets are then searched
for likely pairs between texts that are still separate.  Where few pairs for
each text do not settle a bucket, the rest is verified where the texts meet, and
only pairs that connect separate parts leave the task.  Connected documents form
a class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.tables import join_counted, stage, table, text_or_empty

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 6
SIZE = BANDS * ROWS
# Estimates under this are not verified: four standard errors below SIMILARITY.
ESTIMATE = 0.64
# Texts of a bucket compared in one place; larger buckets are split, and their blocks then compared with each other.
BLOCK = 512
# Central texts of a split bucket that all its blocks share.
HUBS = 16
# Likely pairs of a text with other parts of its bucket that are verified before the rest.
NEAREST = 4
# Pairs of one document verified in one place.
SPREAD = 200
MAX_WORDS = 100_000
# One in this many buckets yields a spanning tree.
TREES = 4
FACTORS = np.random.default_rng(5).integers(1, 2**63, max(SHINGLE, ROWS), dtype="u8") * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


HASHES = _WordHashes()


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of five words, and how often each occurs.

    Words are separated by ASCII white space and compared without the case of
    A-Z.  A shorter text is one run; a text without words has none.
    """
    words = np.array(list(map(HASHES.__getitem__, text.encode().lower().split())), "u8")
    if not len(words):
        return words, words
    runs = np.lib.stride_tricks.sliding_window_view(words, min(SHINGLE, len(words)))
    return np.unique(mix((runs * FACTORS[: runs.shape[1]]).sum(axis=1, dtype="u8")), return_counts=True)


def signature(items: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each component the item whose process reaches it first."""
    first, winner = np.full(SIZE, np.inf), np.zeros(SIZE, "u8")
    arrived, turn = np.zeros(len(items)), 0
    while len(items):
        turns = int(np.clip(1.3 * SIZE * np.log(SIZE) / len(items), 1, 600)) + 1
        seeds = np.arange(turn, turn + turns, dtype="u8") * np.uint64(0x9E3779B97F4A7C15)
        random = mix(items + seeds[:, None])
        waits = -np.log(((random >> np.uint64(11)).astype(float) + 1) * 2.0**-53) / weights
        times = arrived + np.cumsum(waits, axis=0)
        at = (mix(random) % np.uint64(SIZE)).astype("i8")
        np.minimum.at(first, at, times)
        won = times == first[at]
        winner[at[won]] = np.broadcast_to(items, times.shape)[won]
        early = times[-1] < first.max()
        items, weights, arrived, turn = items[early], weights[early], times[-1][early], turn + turns
    return winner


def band_keys(found: np.ndarray) -> np.ndarray:
    return mix((found.reshape(BANDS, ROWS) * FACTORS[:ROWS]).sum(axis=1, dtype="u8") + np.arange(BANDS, dtype="u8"))


def sketch(text: str) -> dict | None:
    """Identity of the word sequence, band keys of its signatures, and a byte per component
    of the one without weights."""
    items, weights = shingles(text)
    if not len(items):
        return None
    found = signature(items, np.ones(len(items)))
    bands = band_keys(found)
    if weights.max() > 1:
        bands = np.union1d(bands, band_keys(signature(items, weights)))
    same = b" ".join(text.encode().lower().split())
    return {"words": xxhash.xxh3_128_digest(same), "bands": bands.view("i8"), "bytes": found.astype("u1").tobytes()}


def spanning_tree(ids: list[int], signatures: np.ndarray) -> list[dict]:
    """Links of the maximum spanning tree by estimated similarity, weak ones left out."""
    best, parent = np.full(len(ids), -1.0), np.zeros(len(ids), int)
    outside, at, links = np.ones(len(ids), bool), 0, []
    for _ in range(len(ids) - 1):
        outside[at] = False
        alike = (signatures == signatures[at]).mean(axis=1)
        closer = alike > best
        best[closer], parent[closer] = alike[closer], at
        at = int(np.argmax(np.where(outside, best, -1.0)))
        if best[at] >= ESTIMATE and ids[at] != ids[parent[at]]:
            a, b = ids[at], ids[parent[at]]
            links.append({"a": min(a, b), "b": max(a, b)})
    return links


def _signatures(rows: list[dict]) -> np.ndarray:
    return np.frombuffer(b"".join(r["bytes"] for r in rows), "u1").reshape(len(rows), SIZE)


def tree_links(buckets: pa.Array) -> pa.Array:
    found = [spanning_tree([r["id"] for r in rows], _signatures(rows)) for rows in (b.as_py() for b in buckets)]
    return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def central(buckets: pa.Array) -> pa.Array:
    """The text that agrees most with the others of its block."""
    found = []
    for rows in (b.as_py() for b in buckets):
        signatures = _signatures(rows)
        usual = np.array([np.bincount(column, minlength=256).argmax() for column in signatures.T])
        score = (signatures == usual).mean(axis=1)
        found.append({"id": rows[int(score.argmax())]["id"], "score": float(score.max())})
    return pa.array(found, pa.struct([("id", pa.int64()), ("score", pa.float64())]))


def bucket_sizes(rows: DataFrame) -> DataFrame:
    """Stored (key, n) of the buckets of ``rows`` that hold more than one text."""
    return stage(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))


def bucket_links(rows: DataFrame, counts: DataFrame, signatures: DataFrame) -> DataFrame:
    """Tree links (key, a, b) of all buckets of ``rows`` (key, id), with ``counts`` (key, n)
    and ``signatures`` (id, bytes).

    Signatures join only the rows that share a bucket, which keeps what moves small.
    """
    trees = F.arrow_udf(tree_links, "array<struct<a: long, b: long>>")
    centre = F.arrow_udf(central, "struct<id: long, score: double>")
    members = F.collect_list(F.struct("id", "bytes")).alias("members")
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = join_counted(rows, counts, ["key"]).select("key", F.pmod(F.xxhash64("id"), blocks).alias("block"), "id", "n")
    further = None
    if not counts.filter(F.col("n") > BLOCK).isEmpty():
        centres = placed.filter(F.col("n") > BLOCK).join(signatures, "id").groupBy("key", "block").agg(members)
        centres = stage(centres.select("key", "block", centre("members").alias("c")).select("key", "block", "c.*"))
        rank = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "id"))
        hubs = centres.withColumn("rank", rank).filter(F.col("rank") <= HUBS).select("key", "id")
        placed = placed.drop("n").unionByName(centres.select("key", "block").join(hubs, "key"))
        centres = centres.select("key", "id")
        further = bucket_links(centres, bucket_sizes(centres), signatures)
    grouped = placed.join(signatures, "id").groupBy("key", "block").agg(members)
    links = grouped.select("key", F.explode(trees("members")).alias("l")).select("key", "l.*")
    return links if further is None else links.unionByName(further)


def crossing_links(rows: list[dict]) -> list[dict]:
    """The NEAREST likely pairs of each text ``apart`` with texts of other parts."""
    own, apart = [r for r in rows if not r["apart"]], [r for r in rows if r["apart"]]
    signatures, parts, links = _signatures(own), np.array([r["part"] for r in own]), []
    for row, other in zip(apart, _signatures(apart)):
        alike = np.where(parts == row["part"], 0.0, (signatures == other).mean(axis=1))
        order = np.argsort(-alike, kind="stable")[:NEAREST]
        found = [own[i]["id"] for i in order[alike[order] >= ESTIMATE]]
        links += [{"a": min(i, row["id"]), "b": max(i, row["id"])} for i in found]
    return links


def unsettled(rows: list[dict]) -> list[dict]:
    """The texts that are likely copies of a text of another part, each linked to itself."""
    own, apart = [r for r in rows if not r["apart"]], [r for r in rows if r["apart"]]
    signatures, parts, found = _signatures(own), np.array([r["part"] for r in own]), set()
    for row, other in zip(apart, _signatures(apart)):
        likely = np.flatnonzero((parts != row["part"]) & ((signatures == other).mean(axis=1) >= ESTIMATE))
        if len(likely):
            found |= {row["id"], *(own[i]["id"] for i in likely)}
    return [{"a": i, "b": i} for i in sorted(found)]


def share_enough(left: np.ndarray, right: np.ndarray) -> bool:
    """Whether two sets of shingles are SIMILARITY alike."""
    common = len(np.intersect1d(left, right, assume_unique=True))
    return common >= SIMILARITY * (len(left) + len(right) - common)


def connecting_links(rows: list[dict]) -> list[dict]:
    """Verified pairs that connect separate parts: fewer than there are parts, whatever the pairs."""
    own, apart = [r for r in rows if not r["apart"]], [r for r in rows if r["apart"]]
    items = {r["id"]: np.frombuffer(r["items"], "u8") for r in rows}
    above = {r["part"]: r["part"] for r in rows}

    def part_of(part: int) -> int:
        while above[part] != part:
            above[part] = part = above[above[part]]
        return part

    signatures, links = _signatures(own), []
    for row, other in zip(apart, _signatures(apart)):
        alike = (signatures == other).mean(axis=1)
        for i in np.argsort(-alike, kind="stable")[: np.count_nonzero(alike >= ESTIMATE)]:
            mine, its = part_of(row["part"]), part_of(own[i]["part"])
            if mine != its and share_enough(items[row["id"]], items[own[i]["id"]]):
                above[mine] = its
                links.append({"a": min(own[i]["id"], row["id"]), "b": max(own[i]["id"], row["id"])})
    return links


def separate_links(rows: DataFrame, known: DataFrame, labels: DataFrame, search) -> DataFrame:
    """What ``search`` finds (key, a, b) between parts (``labels``: id, label) of the same bucket of
    ``rows`` (key, id), given what is ``known`` (id, bytes, ...) of the texts.

    Every text outside the largest part of its bucket meets the whole bucket,
    a block of each at a time.
    """

    @F.arrow_udf("array<struct<a: long, b: long>>")
    def crossing(buckets: pa.Array) -> pa.Array:
        found = (b.as_py() for b in buckets)
        return pa.array([search(b) if len({r["apart"] for r in b}) == 2 else [] for b in found], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))

    parts = stage(rows.join(labels, "id", "left").select("key", "id", F.coalesce("label", "id").alias("part")))
    sizes = parts.groupBy("key", "part").agg(F.count(F.lit(1)).alias("size")).groupBy("key")
    sizes = sizes.agg(F.sum("size").alias("n"), F.max("size").alias("most"), F.max_by("part", F.struct("size", "part")).alias("main"))
    placed = join_counted(parts, stage(sizes.filter("most < n")), ["key"])
    blocks, shares = F.ceil(F.col("n") / BLOCK), F.ceil((F.col("n") - F.col("most")) / BLOCK)
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), count - 1))
    own = placed.select("key", "id", "part", F.pmod(F.xxhash64("id"), blocks).alias("block"), each(shares).alias("share"), F.lit(False).alias("apart"))
    apart = placed.filter("part <> main").select("key", "id", "part", each(blocks).alias("block"), F.pmod(F.xxhash64("id"), shares).alias("share"), F.lit(True).alias("apart"))
    members = F.collect_list(F.struct("part", "apart", *known.columns)).alias("members")
    grouped = own.unionByName(apart).join(known, "id").groupBy("key", "block", "share").agg(members)
    return grouped.select("key", F.explode(crossing("members")).alias("l")).select("key", "l.*")


def verified(links: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``links`` whose ``texts`` (id, text) share enough of their distinct shingles.

    ``links`` are stored and distinct.  Each is handled at the end that has more
    of them, whose text is copied so that its links can be spread; the other end
    then has few.
    """

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        found, known, items = [], None, None
        for a, b in zip(left, right):
            if (a := a.as_py()) != known:
                known, items = a, shingles(a)[0]
            found.append(share_enough(items, shingles(b.as_py())[0]))
        return pa.array(found, pa.bool_())

    degrees = stage(links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("n")))
    of = lambda end: degrees.select(F.col("id").alias(end), "n")
    counted = stage(join_counted(links.select("a", "b"), of("a"), ["a"]).withColumnRenamed("n", "n_a"))
    counted = join_counted(counted, of("b"), ["b"])
    turned = F.col("n") > F.col("n_a")
    hub, end = F.when(turned, F.col("b")).otherwise(F.col("a")), F.when(turned, F.col("a")).otherwise(F.col("b"))
    share = F.pmod(F.xxhash64(end), F.ceil(F.greatest("n", "n_a") / SPREAD)).alias("share")
    # Stored, so that its true size is known: where links are few, Spark leaves the texts in place.
    spread = stage(counted.select(hub.alias("hub"), end.alias("end"), share))
    hubs = stage(spread.select("hub", "share").distinct())
    copies = texts.join(hubs, texts.id == hubs.hub).select("hub", "share", F.col("text").alias("left"))
    pairs = spread.join(texts, spread.end == texts.id).select("hub", "end", "share", F.col("text").alias("right")).join(copies, ["hub", "share"])
    return pairs.filter(alike("left", "right")).select(F.least("hub", "end").alias("a"), F.greatest("hub", "end").alias("b")).distinct()


def duplicate_links(rows: DataFrame, signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """Verified links (a, b) that connect whatever the likely pairs of all buckets would connect."""
    counts = bucket_sizes(rows)
    met = stage(join_counted(rows, counts, ["key"]).select("key", "id"))
    some = F.pmod("key", F.lit(TREES)) == 0
    trees = stage(bucket_links(met.filter(some), stage(counts.filter(some)), signatures).select("a", "b").distinct())
    links = stage(verified(trees, texts))
    more = stage(separate_links(met, signatures, components(links), crossing_links).select("a", "b").distinct().join(trees, ["a", "b"], "left_anti"))
    if not more.isEmpty():
        links = stage(links.unionByName(verified(more, texts)))
    labels = components(links)
    rest = stage(separate_links(met, signatures, labels, unsettled).select("key", F.col("a").alias("id")).distinct())
    if rest.isEmpty():
        return links

    @F.arrow_udf("binary")
    def items(values: pa.Array) -> pa.Array:
        return pa.array([shingles(t.as_py())[0].tobytes() for t in values], pa.binary())

    known = stage(texts.join(rest.select("id").distinct(), "id").dropDuplicates(["id"]).select("id", items("text").alias("items")))
    found = separate_links(rest, known.join(signatures, "id"), labels, connecting_links)
    return stage(links.unionByName(found.select("a", "b").distinct()))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``label``, the smallest id connected to it, for every id in ``links`` (a, b).

    Labels spread to neighbours and then jump to the label of their label, so
    the number of rounds grows with the logarithm of the longest chain.
    """
    links = stage(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = stage(links.groupBy(F.col("b").alias("id")).agg(F.count(F.lit(1)).alias("n"), F.col("b").alias("label")))
    while True:
        near = join_counted(links.withColumnRenamed("b", "id"), labels, ["id"]).groupBy(F.col("a").alias("id")).agg(F.min("label").alias("near"))
        moved = stage(labels.join(near, "id").select("id", "n", F.least("label", "near").alias("label"), F.col("label").alias("before")))
        if moved.filter("label <> before").isEmpty():
            return moved.select("id", "label")
        sizes = moved.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
        roots = stage(sizes.join(moved.select(F.col("id").alias("label"), F.col("label").alias("root")), "label"))
        labels = stage(join_counted(moved, roots, ["label"], count="size").select("id", "n", F.col("root").alias("label")))


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``class_id`` per row of ``docs``: documents of a class are near copies,
    directly or through others, and ``class_id`` is the smallest id among them.

    Texts with the same words are one text from the start.  A text without
    words (or NULL) is alone in its class, and so is a row without an id.
    """
    texts = docs.select(F.col(key).cast("long").alias("id"), text_or_empty(text).alias("text"))

    @F.arrow_udf("struct<words: binary, bands: array<long>, bytes: binary>")
    def sketched(values: pa.Array) -> pa.Array:
        kind = pa.struct([("words", pa.binary()), ("bands", pa.list_(pa.int64())), ("bytes", pa.binary())])
        return pa.array([sketch(t.as_py()) for t in values], kind)

    sketches = stage(texts.select("id", sketched("text").alias("s")).select("id", "s.*"))
    same = sketches.filter("words IS NOT NULL AND id IS NOT NULL").groupBy("words")
    distinct = stage(same.agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n"), F.first("bands").alias("bands"), F.first("bytes").alias("bytes")))
    links = duplicate_links(distinct.select(F.explode("bands").alias("key"), "id"), distinct.select("id", "bytes"), texts)
    labels = components(links)
    classes = distinct.join(labels, "id", "left").select("words", "n", F.coalesce("label", "id").alias("class_id"), "label")
    classes = stage(classes.filter("n > 1 OR label IS NOT NULL").drop("label"))
    found = join_counted(sketches.select("id", "words"), classes, ["words"], "left")
    return found.select(F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"))


def document_classes(spark, sf_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(table(spark, sf_dir, "documents"))
