"""Exact top-k search by distributed histogram selection.

No task ever holds all scores of a query. Every pair is scored in blocks, and
only counts per score range leave a block. The ranges that hold each query's kth
score are cut finer and counted again until they are one score wide. Then the
scores from there up are kept and ties broken by id.
"""

from __future__ import annotations

import heapq
import sys
from collections.abc import Iterator
from functools import partial
from operator import mul

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplefunnel.session import cut_lineage

from .vectors import is_finite, ranked, search_blocks, top_of_rows

BINS = 4096
QUERY_ROWS = 512
#: Whole numbers below this are exact as doubles.
EXACT = 1 << 53
LARGEST, LONG = sys.float_info.max, (1 << 63) - 1


def _scores(asking: pd.DataFrame, queries: np.ndarray, ids: np.ndarray,
            vectors: np.ndarray) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Scores of a few queries at a time; a query's own row, and scores below its range, are minus infinity."""
    for start in range(0, len(asking), QUERY_ROWS):
        rows = asking.iloc[start:start + QUERY_ROWS]
        scores = queries[start:start + QUERY_ROWS] @ vectors.T
        scores[(rows["id"].to_numpy()[:, None] == ids) | (scores < rows["low"].to_numpy()[:, None])] = -np.inf
        yield rows, scores


def _narrow(vectors: DataFrame, queries: DataFrame, width: int, k: int, n: int, n_queries: int) -> DataFrame:
    """Cut each query's range into bins of ``width`` and keep the bin with its kth score.

    A range begins at ``low`` and holds ``span`` scores, of which ``wanted`` still
    count. A block reports its k highest in the range only: with so many above, no
    lower bin can hold the kth.
    """
    def count(asking: pd.DataFrame, asked: np.ndarray, ids: np.ndarray, matrix: np.ndarray) -> Iterator[pd.DataFrame]:
        for rows, scores in _scores(asking, asked, ids, matrix):
            low, span = rows["low"].to_numpy()[:, None], rows["span"].to_numpy()[:, None]
            scores[scores >= low + span] = -np.inf
            if scores.shape[1] > k:
                scores[scores < np.partition(scores, -k, axis=1)[:, -k, None]] = -np.inf
            r, c = np.nonzero(scores > -np.inf)
            bins = ((scores[r, c] - low[r, 0]) // width).astype(np.int64)
            places, counts = np.unique(r * 2 * BINS + bins, return_counts=True)
            yield pd.DataFrame({"query_id": rows["id"].to_numpy()[places // (2 * BINS)],
                                "bin": places % (2 * BINS), "n": counts})

    histogram = (search_blocks(vectors, queries, count, "query_id long, bin long, n long", n, n_queries)
                 .groupBy("query_id", "bin").agg(F.sum("n").alias("n")))
    downwards = Window.partitionBy("query_id").orderBy(F.desc("bin"))
    reached = histogram.withColumn("up_to", F.sum("n").over(downwards)).withColumnRenamed("query_id", "id")
    ranges = queries.select("id", "low", "wanted")
    last = (reached.join(ranges, "id").where("up_to >= wanted").groupBy("id")
            .agg(F.max_by(F.struct("bin", (F.col("up_to") - F.col("n")).alias("above")), "bin").alias("last")))
    return ranges.join(last, "id", "left").select(
        "id", (F.col("low") + F.coalesce("last.bin", F.lit(0)) * width).alias("low"), F.lit(width).cast("long").alias("span"),
        (F.col("wanted") - F.coalesce("last.above", F.lit(0))).alias("wanted"))


def _whole_scores(k: int, asking: pd.DataFrame, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> Iterator[pd.DataFrame]:
    """Each query's k highest scores in a block, in whole numbers of any size: slow, for the few vectors that need it."""
    rows = [[int(x) for x in vector] for vector in vectors]
    for query_id, query in zip(asking["id"], queries):
        query = [int(x) for x in query]
        scores = ((max(-LONG, min(LONG, -sum(map(mul, query, row)))), other) for other, row in zip(ids.tolist(), rows) if other != query_id)
        for score, other in heapq.nsmallest(k, scores):
            yield pd.DataFrame({"query_id": [query_id], "id": [other], "score": [-score]})


def top_k(table: DataFrame, is_query: Column, k: int = 5, scale: int = 256, key: str = "vec_id",
          vector: str = "embedding") -> DataFrame:
    """For each query row, the k highest scores among the other rows: ``query_id``, ``rank``, ``id``, ``score``.

    A component x counts as floor(scale * x), and the score is the inner product of
    these. Null, empty and non-finite vectors and rows with a null key take no part;
    vectors of different lengths don't meet. A query with fewer than k others gets all.
    Very long vectors are scored apart; a score that no long holds becomes the nearest that one does.
    """
    scaled = lambda x: x.cast("double") * scale
    whole = F.transform(F.col(vector), lambda x: F.when(F.abs(scaled(x)) < EXACT, F.floor(scaled(x)).cast("double"))
                        .otherwise(F.greatest(F.least(scaled(x), F.lit(LARGEST)), F.lit(-LARGEST))))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    every = (table.where(is_finite(F.col(vector)) & F.col(key).isNotNull())
             .select(F.col(key).alias("id"), whole.alias("vector"), is_query.alias("asks")).withColumn("square", square))
    # Scores of ordinary vectors are exact in doubles.
    usable = every.where(F.col("square") < EXACT)
    ordinary = F.col("square") < EXACT
    n, n_queries, largest, n_large, n_large_queries = every.agg(
        F.count_if(ordinary), F.count_if(ordinary & F.col("asks")), F.max(F.when(ordinary, F.col("square"))),
        F.count_if(~ordinary), F.count_if(~ordinary & F.col("asks"))).first()
    bound = int(largest or 0) + 1
    vectors, queries = usable.select("id", "vector"), usable.where("asks").select("id", "vector")

    span = 2 * bound + 1
    ranges = queries.select("id", F.lit(-bound).cast("long").alias("low"), F.lit(span).cast("long").alias("span"),
                            F.lit(k).cast("long").alias("wanted"))
    while span > 1:
        span = -(-span // BINS)
        ranges = cut_lineage(_narrow(vectors, queries.join(ranges, "id"), span, k, n, n_queries))

    def keep(asking: pd.DataFrame, asked: np.ndarray, ids: np.ndarray, matrix: np.ndarray) -> Iterator[pd.DataFrame]:
        for rows, scores in _scores(asking, asked, ids, matrix):
            r, c = top_of_rows(scores, ids, k)
            yield pd.DataFrame({"query_id": rows["id"].to_numpy()[r], "id": ids[c], "score": scores[r, c].astype(np.int64)})

    scores = "query_id long, id long, score long"
    found = search_blocks(vectors, queries.join(ranges, "id"), keep, scores, n, n_queries)
    if n_large:
        large = every.where(~ordinary)
        for some, asking, n_some, n_asking in ((large, usable, n_large, n_queries), (every, large, n + n_large, n_large_queries)):
            found = found.unionByName(search_blocks(some.select("id", "vector"), asking.where("asks").select("id", "vector"),
                                                    partial(_whole_scores, k), scores, n_some, n_asking))
    return ranked(found, k).select("query_id", "rank", "id", "score")
