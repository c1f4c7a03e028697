"""Exact top-k search by inner product: branch and bound over vertically stored vectors.

Candidates lie in memory dimension by dimension.  For each query, the inner
product is summed a few dimensions at a time, the heaviest first.  What the
remaining dimensions can still add is at most the product of the two remaining
lengths, so candidates that can no longer reach the best k are dropped and the
survivors packed together before the next dimensions are read.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 4096
DIMENSIONS = 8  # read at a time


def is_complete(vector: Column) -> Column:
    """True for a vector whose components are all present and finite."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, number), F.lit(False))


def best_in_block(query: np.ndarray, columns: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best candidates of one query, best first, ties by id; ``columns`` is dimensions x rows."""
    order = np.argsort(-np.abs(query), kind="stable")
    alive, score = np.arange(len(ids)), np.zeros(len(ids))
    left = (columns * columns).sum(0)
    rest = np.r_[np.cumsum((query[order] ** 2)[::-1])[::-1], 0.0]
    for start in range(0, len(order), DIMENSIONS):
        part = order[start : start + DIMENSIONS]
        values = columns[np.ix_(part, alive)] if len(alive) < len(ids) else columns[part]
        score = score + query[part] @ values
        left = np.maximum(left - (values * values).sum(0), 0.0)
        if len(alive) > k:
            reach = np.sqrt(left * rest[min(start + DIMENSIONS, len(order))]) * (1 + 1e-9) + 1e-6
            bound = np.partition(score - reach, len(alive) - k)[len(alive) - k]
            keep = score + reach >= bound
            alive, score, left = alive[keep], score[keep], left[keep]
    best = np.lexsort((ids[alive], -score))[:k]
    return ids[alive][best], score[best]


def top_k(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """For every query the ``k`` other vectors with the highest inner products: ``query_id``, ``rank``, id, ``score``.

    Vectors are arrays of doubles.  Only vectors of the query's length are
    candidates, and not the row with its own id.  Ties go to the smaller id.
    Missing vectors, and those with missing or non-finite components, take no
    part.  Queries and candidates meet block by block, so that memory is
    bounded at any size; all queries are answered exactly.
    """
    columns = [F.col(id_column).cast("long").alias("id"), F.col(vector).alias("v")]
    rows, asked = (df.where(is_complete(F.col(vector))).select(*columns) for df in (vectors, queries))
    n, m = (max(1, math.ceil(df.count() / size)) for df, size in ((rows, CANDIDATE_BLOCK), (asked, QUERY_BLOCK)))
    across = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    own = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    sides = rows.select("*", F.lit(False).alias("asks"), own(n).alias("c"), across(m).alias("q")).union(
        asked.select("*", F.lit(True).alias("asks"), across(n).alias("c"), own(m).alias("q"))
    )

    def search(table: pa.Table) -> pa.Table:
        asks, ids = table["asks"].to_numpy(), table["id"].to_numpy()
        matrix = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        candidates, names = np.ascontiguousarray(matrix[~asks].T), ids[~asks]
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for query, values in zip(ids[asks].tolist(), matrix[asks]):
            best, score = best_in_block(values, candidates, names, k + int((names == query).sum()))
            other = np.flatnonzero(best != query)[:k]
            found.append((np.full(len(other), query), best[other], score[other]))
        return pa.table({name: np.concatenate([f[i] for f in found]) for i, name in enumerate(("query_id", "other", "score"))})

    found = sides.groupBy("c", "q", F.size("v").alias("length")).applyInArrow(search, "query_id long, other long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "other"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("other").alias(id_column), "score")
