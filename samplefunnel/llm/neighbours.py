"""Approximate nearest neighbours by multiprobe p-stable hashing.

A hash function of the p-stable family projects a vector on a random normal
direction and cuts the line into cells. Several together name a bucket. A query
visits its own bucket and then the perturbed ones, in the order of how likely a
neighbour is to have fallen there: the squared distances from the query's
projections to the bucket's cells add up, and the smallest sum comes first. The
candidates of all tables are merged and ranked by their exact inner product.

The largest inner product becomes the smallest distance once vectors are scaled
below length 1 and get one more component that fills them up to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .vectors import is_finite, ranked, search_blocks, top_of_rows

QUERY_ROWS = 512


@dataclass(frozen=True)
class Hashing:
    """``share`` of a block's vectors is what a query visits in each of the ``tables``,
    and at least ``floor`` vectors. ``width`` is a cell's width times the root of the dimension."""

    tables: int = 5
    functions: int = 6
    width: float = 2.0
    share: float = 0.2
    floor: int = 400
    seed: int = 7


def _fill(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors over ``longest``, and the component that makes their length 1."""
    scaled = vectors / longest
    return np.hstack([scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True)))])


def candidate_scores(queries: np.ndarray, vectors: np.ndarray, longest: float, how: Hashing) -> np.ndarray:
    """Exact inner products where a query visits a vector's bucket in any table, else minus infinity."""
    scores = np.full((len(queries), len(vectors)), -np.inf)
    filled = _fill(vectors, longest)
    lengths = np.sqrt((queries**2).sum(axis=1, keepdims=True))
    points = np.hstack([queries / np.maximum(lengths, 1e-300), np.zeros((len(queries), 1))])
    width = how.width / np.sqrt(filled.shape[1])
    random = np.random.default_rng(how.seed)
    wanted = max(how.share * len(vectors), how.floor)
    for _ in range(how.tables):
        directions = random.standard_normal((filled.shape[1], how.functions)) / np.sqrt(filled.shape[1])
        directions /= np.sqrt((directions**2).sum(axis=0))
        shift = random.uniform(0, width, how.functions)
        cells = np.floor((filled @ directions + shift) / width)
        buckets, bucket_of, sizes = np.unique(cells, axis=0, return_inverse=True, return_counts=True)
        members = np.split(np.argsort(bucket_of.ravel(), kind="stable"), np.cumsum(sizes)[:-1])
        at = points @ directions + shift
        cost = np.zeros((len(queries), len(buckets)))
        for j in range(how.functions):
            low = buckets[:, j] * width
            cost += np.maximum(0, np.maximum(low - at[:, j, None], at[:, j, None] - low - width)) ** 2
        order = np.argsort(cost, axis=1)
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        visits = np.zeros(cost.shape, bool)
        np.put_along_axis(visits, order, before < wanted, axis=1)
        for bucket, inside in enumerate(members):
            rows = np.flatnonzero(visits[:, bucket])
            if len(rows):
                scores[np.ix_(rows, inside)] = queries[rows] @ vectors[inside].T
    return scores


def nearest(table: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding",
            how: Hashing = Hashing()) -> DataFrame:
    """For each query row, its k nearest other rows found: ``query_id``, ``rank``, ``id``, ``score``.

    The score is the inner product in double precision. Null, empty, zero and
    non-finite vectors and rows with a null key take no part; vectors of different
    lengths don't meet. Rows with the query's own key aren't neighbours.
    """
    length = F.aggregate(F.col("vector"), F.lit(0.0), lambda total, x: total + x * x)
    usable = (table.where(is_finite(F.col(vector)) & F.col(key).isNotNull())
              .select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("asks"))
              .where(F.exists("vector", lambda x: x != 0)))
    n, n_queries, longest = usable.agg(F.count("*"), F.count_if("asks"), F.max(F.sqrt(length))).first()

    def search(asking: pd.DataFrame, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> Iterator[pd.DataFrame]:
        asking = asking["id"].to_numpy()
        for start in range(0, len(asking), QUERY_ROWS):
            own = asking[start:start + QUERY_ROWS]
            scores = candidate_scores(queries[start:start + QUERY_ROWS], vectors, longest, how)
            scores[own[:, None] == ids] = -np.inf
            rows, columns = top_of_rows(scores, ids, k)
            yield pd.DataFrame({"query_id": own[rows], "id": ids[columns], "score": scores[rows, columns]})

    found = search_blocks(usable.select("id", "vector"), usable.where("asks").select("id", "vector"), search,
                          "query_id long, id long, score double", n, n_queries)
    return ranked(found, k).select("query_id", "rank", "id", "score")
