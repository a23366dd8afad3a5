"""Exact top-k search by inner product with vector-approximation files.

Every vector has an approximation that says in which cell of a grid it lies.
Queries meet the vectors in blocks.  A block's cells are scanned first and
bound each score from above; exact vectors are then read in the order of that
bound, until the k-th best score is no lower than the next bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlake.llm.tables import stage, table

# Bits per component of an approximation.
BITS = 4
VECTOR_BLOCK = 1024
QUERY_BLOCK = 4096
# Exact vectors read at a time.
READ = 64


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query id, vector id, score) of the ``k`` best vectors of one block per query,
    ties to the smaller id, never the query itself."""
    low = vectors.min()
    width = max(1, -(-(int(vectors.max()) - int(low) + 1) // 2**BITS))
    cells = (vectors - low) // width
    floor, ceiling = (cells * width + low).astype(float), (cells * width + low + width - 1).astype(float)
    # float bounds are widened by more than their rounding error
    bounds = np.maximum(queries, 0).astype(float) @ ceiling.T + np.minimum(queries, 0).astype(float) @ floor.T
    bounds += 1 + 1e-9 * np.abs(bounds)
    for query, own, bound in zip(queries, query_ids, bounds):
        bound[ids == own] = -np.inf
        order = np.argsort(-bound)
        order = order[: np.count_nonzero(bound > -np.inf)]
        read, scores = 0, np.empty(0, "i8")
        while read < len(order) and (read < k or bound[order[read]] >= np.partition(scores, -k)[-k]):
            scores = np.append(scores, vectors[order[read : read + READ]] @ query)
            read += READ
        best = np.lexsort((ids[order[: len(scores)]], -scores))[:k]
        yield from ((own, ids[order[i]], scores[i]) for i in best)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best vectors.

    Both inputs hold ``vec_id`` and ``vector`` (array of long, one length, no
    NULLs; scores must fit a long).  A query does not meet the row with its own
    id.  With fewer than ``k`` vectors all are returned; ties go to the smaller
    id, and repeated rows count each.  Both sides are split into blocks, so a
    task holds one block of each, however many rows there are.
    """
    n_vectors, n_queries = vectors.count(), queries.count()
    blocks = [max(1, -(-n_vectors // VECTOR_BLOCK)), max(1, -(-n_queries // QUERY_BLOCK))]
    # Both sides hold block numbers as int: equal numbers of other types may go to different partitions.
    block = [F.pmod(F.xxhash64("vec_id", F.lit(side)), F.lit(n)).cast("int").alias(f"b{side}") for side, n in enumerate(blocks)]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(f"b{side}") for side, n in enumerate(blocks)]
    left = vectors.select("vec_id", "vector", block[0], every[1]).groupBy("b0", "b1")
    right = queries.select("vec_id", "vector", every[0], block[1]).groupBy("b0", "b1")

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(asked):
            found = list(search_block(np.stack(asked.vector), asked.vec_id.to_numpy(), np.stack(own.vector), own.vec_id.to_numpy(), k))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")

    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark, sf_dir: str) -> DataFrame:
    """The 20 best matches among all ``embeddings`` for every twentieth vector,
    over components in steps of 1/64."""
    usable = "size(embedding) > 0 AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    steps = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")).cast("long"))
    vectors = stage(table(spark, sf_dir, "embeddings").filter(usable).select("vec_id", steps.alias("vector")))
    return top_k(vectors, vectors.filter("vec_id % 20 = 0"))
