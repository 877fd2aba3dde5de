"""Exact top-k search by inner product with MaxScore bounds."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaar.llm.texts import read

#: Results of each query; scale and every how many-th id is a query.
TOP, SCALE, QUERY_STEP = 5, 256, 50
#: Vectors of a shard and queries of a block at most; a shard has at least ``LEAST_SHARD``.
MOST_SHARD, LEAST_SHARD, BLOCK = 32_768, 1024, 4096
#: Vectors scored in full to get a first threshold, and terms probed at a time.
FIRST, PROBE = 64, 8


def quantized(vector: Column, scale: int = SCALE) -> Column:
    """``floor(scale * x)`` of each component; null for a vector that is null, empty
    or holds a null or non-finite component."""
    def finite(x: Column) -> Column:
        return F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False))

    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(F.forall(vector, finite) & (F.size(vector) > 0), whole)


def matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """One row for each vector; shorter vectors end in zeros."""
    out = np.zeros((len(vectors), width), dtype="int64")
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


class Shard:
    """Postings of one shard: for each term (component) its value in every vector."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, largest_query: int):
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        # Doubles are faster and exact while every partial sum stays below 2**53.
        exact = float(np.abs(rows).max(initial=0)) * float(largest_query) * rows.shape[1] < 2 ** 53
        self.postings = np.ascontiguousarray(rows[order].T.astype("float64" if exact else "int64"))
        self.most, self.least = self.postings.max(axis=1), self.postings.min(axis=1)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best vectors other than the query's own.

        Terms whose bounds together stay below the threshold are non-essential.
        Postings of the others are traversed for all vectors; the rest is probed
        only for vectors that can still reach the threshold.
        """
        query = query.astype(self.postings.dtype)
        others = np.flatnonzero(self.ids != query_id)
        if len(others) <= k:
            return self.best(others, query @ self.postings[:, others], k)
        first = others[:: max(1, len(others) // FIRST)]
        threshold = np.sort(query @ self.postings[:, first])[-k] if len(first) >= k else -np.inf
        bounds = np.maximum(query * self.most, query * self.least)
        terms = np.argsort(-bounds, kind="stable")
        rest = bounds[terms][::-1].cumsum()[::-1]  # of a term and all after it
        essential = max(1, int((rest > threshold).sum()))
        scores = query[terms[:essential]] @ self.postings[terms[:essential]]
        alive = others
        for at in range(essential, len(terms), PROBE):
            alive = alive[scores[alive] + rest[at] >= threshold]
            some = terms[at:at + PROBE]
            scores[alive] += query[some] @ self.postings[np.ix_(some, alive)]
        return self.best(alive, scores[alive], k)

    def best(self, at: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Highest scores first, ties to the smaller id."""
        if len(at) > k:
            cut = np.partition(scores, len(at) - k)[len(at) - k]
            at, scores = at[scores >= cut], scores[scores >= cut]
        order = np.lexsort((self.ids[at], -scores))[:k]
        return self.ids[at[order]], scores[order].astype("int64")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query its ``k`` best vectors.

    Both inputs have ``vec_id`` and ``vector`` (array of long).  Blocks of queries
    meet shards of vectors, each pair in a task of its own; the best of each shard
    are merged.  A query's own ``vec_id`` is no candidate.  Rows with a null id or
    vector take no part, and an empty side gives no rows.
    """
    vectors, queries = (side.where("vec_id IS NOT NULL AND vector IS NOT NULL") for side in (vectors, queries))
    n, n_queries = vectors.count(), queries.count()
    shards = max(1, -(-n // min(MOST_SHARD, max(LEAST_SHARD, n // 32))))
    blocks = max(1, -(-n_queries // BLOCK))

    def copies(side: DataFrame, own: str, parts: int, other: str, count: int) -> DataFrame:
        return side.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))).alias(other))

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        rows = []
        if len(asked) and len(stored):
            width = max(asked["vector"].map(len).max(), stored["vector"].map(len).max())
            wanted = matrix(asked["vector"], width)
            shard = Shard(stored["vec_id"].to_numpy(), matrix(stored["vector"], width), np.abs(wanted).max(initial=0))
            for query_id, query in zip(asked["vec_id"].to_numpy(), wanted):
                ids, scores = shard.top(query_id, query, k)
                rows += [(query_id, i, s) for i, s in zip(ids, scores)]
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"], dtype="int64")

    asked = copies(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    stored = copies(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    found = asked.cogroup(stored).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    vectors = read(spark, base, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    return top_k(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))
