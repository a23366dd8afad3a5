"""A Merkle manifest of a table: a short proof per row that it belongs to the table as it was.

The rows of a group are the leaves of a tree, and the groups' roots those of a
last tree over all groups.  A node is labelled with the interval of leaf ranks
that it covers, so trees need no pointers: an ancestor's interval contains the
node's, and what remains of the parent's interval belongs to the siblings.

Levels are handled in buckets of ``depth``.  Nodes whose intervals lie in the same
interval of the bucket above are hashed in one place: at most 729 of them for a
depth of 6, whatever the size of the group.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.tables import join_counted, stage, table

FANOUT = 3
DEPTH = 6

STEPS = "array<struct<before: string, after: string>>"
_NODE = pa.struct([("level", pa.int32()), ("lo", pa.int64()), ("hi", pa.int64()), ("digest", pa.string())])
_STEP = pa.struct([("before", pa.string()), ("after", pa.string())])


class Node(NamedTuple):
    lo: int
    hi: int
    digest: str


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values, each behind its length in bytes, and ``-`` for NULL."""
    value = lambda c: F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string"))
    return F.sha2(F.concat(*[F.coalesce(value(c), F.lit("-")) for c in columns]), 256)


def levels(nodes: list[Node], n: int, count: int) -> list[list[Node]]:
    """``nodes``, in order, and up to ``count`` levels above them; the root of ``n`` leaves is the last."""
    found = [nodes]
    while len(found) <= count and found[-1][0][:2] != (0, n):
        runs = [found[-1][i : i + FANOUT] for i in range(0, len(found[-1]), FANOUT)]
        found.append([Node(r[0].lo, r[-1].hi, hashlib.sha256("".join(x.digest for x in r).encode()).hexdigest()) for r in runs])
    return found


def sibling_steps(found: list[list[Node]]) -> list[list[dict]]:
    """For each of the lowest nodes, the siblings' digests before and after its ancestor on every level."""
    steps = [[] for _ in found[0]]
    first = found[0][0].lo
    width = found[0][0].hi - first
    for below, above in zip(found, found[1:]):
        at = 0
        for parent in above:
            start = at
            while at < len(below) and below[at].hi <= parent.hi:
                at += 1
            family = below[start:at]
            for node in family:
                step = {"before": "".join(x.digest for x in family if x.hi <= node.lo), "after": "".join(x.digest for x in family if x.lo >= node.hi)}
                for i in range((node.lo - first) // width, -(-(node.hi - first) // width)):
                    steps[i].append(step)
    return steps


def _nodes(members: pa.Scalar) -> list[Node]:
    return [Node(m["lo"], m["hi"], m["digest"]) for m in members.as_py()]


def nodes_above(depth: int):
    """The nodes above those of each bucket, as a function over columns."""

    @F.arrow_udf("array<struct<level: int, lo: long, hi: long, digest: string>>")
    def climb(buckets: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = []
        for members, n in zip(buckets, sizes):
            above = levels(_nodes(members), n.as_py(), depth)[1:]
            rows.append([{"level": level + 1, **node._asdict()} for level, nodes in enumerate(above) for node in nodes])
        return pa.array(rows, pa.list_(_NODE))

    return climb


def steps_inside(depth: int):
    """The steps of each leaf of a bucket up to the bucket's top, as a function over columns."""

    @F.arrow_udf(f"array<{STEPS}>")
    def inside(buckets: pa.Array, sizes: pa.Array) -> pa.Array:
        rows = [sibling_steps(levels(_nodes(members), n.as_py(), depth)) for members, n in zip(buckets, sizes)]
        return pa.array(rows, pa.list_(pa.list_(_STEP)))

    return inside


def powers() -> Column:
    return F.array(*[F.lit(FANOUT**k) for k in range(40)])


def bucket(level: int | Column) -> Column:
    """The interval of ``FANOUT ** level`` leaves that a node begins in."""
    width = F.lit(FANOUT**level) if isinstance(level, int) else F.get(powers(), level)
    return F.call_function("div", F.col("lo"), width).alias("bucket")


def ranked(rows: DataFrame) -> DataFrame:
    """``rows`` (group, id, digest, ...) with ``tree``, a number for the group in the
    order of groups, ``lo``, the row's rank in it, ``hi``, and ``n``, the group's rows.

    The rows are sorted over all tasks and a row's rank is its place in its
    part plus what earlier parts hold of the group, so a group of any size is
    never in one task.
    """
    placed = stage(rows.orderBy("group", "id", "digest").withColumn("place", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("place", 33))
    runs = placed.groupBy("part", "group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    group = Window.partitionBy("group")
    earlier = F.sum("size").over(group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = stage(runs.select(
        F.col("part").alias("run_part"), F.col("group").alias("run_group"), (F.col("first") - F.coalesce(earlier, F.lit(0))).alias("start"),
        F.min("first").over(group).alias("tree"), F.sum("size").over(group).alias("n"),
    ))
    found = placed.join(runs, (F.col("part") == F.col("run_part")) & F.col("group").eqNullSafe(F.col("run_group")))
    rank = F.col("place") - F.col("start")
    return found.select("tree", "n", rank.alias("lo"), (rank + 1).alias("hi"), *rows.columns)


def upper_nodes(leaves: DataFrame, depth: int) -> DataFrame:
    """Stored nodes (tree, n, level, lo, hi, digest) from level ``depth`` up, and every root."""
    climb = nodes_above(depth)
    longest = leaves.agg(F.max("n")).first()[0] or 1
    members = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("members")
    nodes, below, level = None, leaves, 0
    while nodes is None or FANOUT**level < longest:
        grouped = below.groupBy("tree", "n", bucket(level + depth)).agg(members)
        above = grouped.select("tree", "n", F.explode(climb("members", "n")).alias("node")).select("tree", "n", "node.*")
        above = above.withColumn("level", F.col("level") + level)
        if level == 0:
            whole = leaves.filter("n = 1").select("tree", "n", F.lit(0).alias("level"), "lo", "hi", "digest")
            above = above.filter(f"level = {depth} OR hi - lo = n").unionByName(whole)
        above = stage(above)
        nodes = above if nodes is None else nodes.unionByName(above)
        level += depth
        below = above.filter(f"level = {level} AND hi - lo < n")
    return nodes


def steps_above(nodes: DataFrame, depth: int) -> DataFrame:
    """``tree``, ``bucket`` and the ``above`` steps of every block of leaves that is not a whole
    tree, from its top node to the root of the tree."""
    inner = nodes.filter("hi - lo < n").withColumn("bucket", bucket(F.col("level") + 1))
    families = inner.groupBy("tree", "level", "bucket").agg(
        F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"), F.ceil((F.max("hi") - F.min("lo")) / FANOUT**depth).alias("blocks")
    )
    # The block's ancestors below the root: on each level, the node whose interval contains the block.
    height = F.size(F.filter(powers(), lambda width: width < F.col("n")))
    blocks = inner.filter(f"level = {depth}").select("tree", "lo", "hi", F.explode(F.sequence(F.lit(depth), height - 1)).alias("level"))
    attached = join_counted(stage(blocks.withColumn("bucket", bucket(F.col("level") + 1))), stage(families), ["tree", "level", "bucket"], count="blocks")
    side = lambda keep: F.array_join(F.transform(F.filter("children", keep), lambda c: c["digest"]), "")
    step = F.struct("level", side(lambda c: c["hi"] <= F.col("lo")).alias("before"), side(lambda c: c["lo"] >= F.col("hi")).alias("after"))
    found = attached.groupBy("tree", "lo").agg(F.sort_array(F.collect_list(step)).alias("above"))
    return found.select("tree", bucket(depth), F.transform("above", lambda s: F.struct(s["before"].alias("before"), s["after"].alias("after"))).alias("above"))


def with_steps(leaves: DataFrame, nodes: DataFrame, trees: DataFrame, carried: list[str], depth: int) -> DataFrame:
    """Per leaf its ``id``, ``digest``, the ``carried`` columns, and ``subroot``, ``root`` and ``steps`` to the root.

    ``nodes`` are the upper nodes of the leaves' trees, and ``trees`` (tree,
    size, subroot, root, steps) says how each tree's root goes on to the last root.
    """
    above = join_counted(stage(steps_above(nodes, depth)), trees.withColumn("n", F.ceil(F.col("size") / FANOUT**depth)), ["tree"])
    above = above.select("tree", "bucket", "subroot", "root", F.concat("above", "steps").alias("above"))
    small = trees.filter(F.col("size") <= FANOUT**depth).select("tree", F.lit(0).cast("long").alias("bucket"), "subroot", "root", F.col("steps").alias("above"))
    members = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest", "id", *carried))).alias("members")
    grouped = leaves.groupBy("tree", "n", bucket(depth)).agg(members).join(above.unionByName(small), ["tree", "bucket"])
    plain = F.transform("members", lambda m: F.struct(m["lo"].alias("lo"), m["hi"].alias("hi"), m["digest"].alias("digest")))
    each = F.explode(F.arrays_zip(F.col("members").alias("row"), steps_inside(depth)(plain, "n").alias("inside"))).alias("leaf")
    found = grouped.select("subroot", "root", "above", each)
    return found.select("leaf.row.id", "leaf.row.digest", *[f"leaf.row.{c}" for c in carried], "subroot", "root", F.concat("leaf.inside", "above").alias("steps"))


def folded(digest: Column, steps: Column) -> Column:
    """The root that a leaf's ``digest`` and the siblings of its ``steps`` lead to."""
    return F.aggregate(steps, digest, lambda at, s: F.sha2(F.concat(s["before"], at, s["after"]), 256))


def prove(rows: DataFrame, carried: list[str], depth: int = DEPTH) -> DataFrame:
    """Per row of ``rows`` (group, id, digest and the ``carried`` columns): ``id``, ``digest``,
    the ``carried`` columns, ``subroot``, ``root``, and the ``steps`` from the leaf to the root.

    Leaves are ordered by id in their group, groups by their name in bytes,
    both with NULL first; rows that share an id are leaves of their own,
    ordered by digest.  A step holds the siblings' digests on both sides, empty
    where there are none.  An empty table gives no rows.
    """
    leaves = ranked(stage(rows.select("group", "id", "digest", *carried)))
    nodes = upper_nodes(leaves, depth)
    whole = "hi - lo = n"
    trees = ranked(nodes.filter(whole).select(F.lit(0).alias("group"), F.col("tree").alias("id"), "digest", F.col("n").alias("size")))
    top = upper_nodes(trees, depth)
    last = top.filter(whole).select("tree", F.col("n").alias("size"), F.col("digest").alias("subroot"), F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps"))
    trees = with_steps(trees, top, last, ["size"], depth)
    trees = stage(trees.select(F.col("id").alias("tree"), "size", F.col("digest").alias("subroot"), "root", "steps"))
    return with_steps(leaves, nodes, trees, carried, depth)


COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def document_proofs(spark, sf_dir: str) -> DataFrame:
    """The manifest of ``documents`` by source, checked against a copy in which every
    document whose id has an even CRC-32 lost its line breaks."""
    docs = table(spark, sf_dir, "documents")
    columns = {c: F.col(c) for c in COLUMNS}
    joined = row_digest([*(columns | {"text": F.replace("text", F.lit("\n"), F.lit(""))}).values()])
    even = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    rows = docs.select(F.col("source").alias("group"), F.col("doc_id").alias("id"), row_digest([*columns.values()]).alias("digest"), F.when(even, joined).alias("changed"))
    proofs = prove(rows, ["changed"])
    siblings = F.array_join(F.transform("steps", lambda s: F.concat(s["before"], s["after"])), "")
    found = proofs.select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.coalesce("changed", "digest"), F.col("steps")).alias("folded_root"),
    )
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))
