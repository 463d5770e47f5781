"""Blocks of queries against blocks of vectors, for exact and approximate search."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VECTORS_AT_ONCE = 8192
QUERIES_AT_ONCE = 4096
#: One block's queries (ids, matrix and other columns) and vectors (ids, matrix), all of one length.
Search = Callable[[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray], Iterator[pd.DataFrame]]


def is_finite(vector: Column) -> Column:
    """True for vectors with components, none of them null, NaN or infinite."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & sound


def search_blocks(vectors: DataFrame, queries: DataFrame, search: Search, schema: str,
                  n_vectors: int, n_queries: int) -> DataFrame:
    """Run ``search`` on every pair of a block of queries and a block of vectors.

    Both tables have ``id`` and ``vector``; queries may have more columns. Rows are
    dealt to blocks by a hash, so equal vectors spread out and a block's size
    doesn't depend on the data. Only vectors of equal length meet.
    """
    across, down = -(-n_vectors // VECTORS_AT_ONCE) or 1, -(-n_queries // QUERIES_AT_ONCE) or 1
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    size = F.size("vector").alias("size")
    vectors = vectors.select(F.col("id").alias("id"), F.col("vector").alias("vector"), size, dealt(across).alias("x"), every(down).alias("y"))
    queries = queries.select("*", size, dealt(down).alias("y"), every(across).alias("x"))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            found = list(search(left.drop(columns="vector"), np.stack(left["vector"]).astype(np.float64),
                                right["id"].to_numpy(), np.stack(right["vector"]).astype(np.float64)))
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame()

    keys = ("size", "x", "y")
    return queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInPandas(run, schema)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query with their ``rank``, ties to the smaller id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_of_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of each row's k highest finite scores, ties to the smaller id."""
    n = scores.shape[1]
    if n > k:
        least = np.partition(scores, n - k, axis=1)[:, n - k, None]
        rows, columns = np.nonzero((scores >= least) & (scores > -np.inf))
    else:
        rows, columns = np.nonzero(scores > -np.inf)
    order = np.lexsort((ids[columns], -scores[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]
