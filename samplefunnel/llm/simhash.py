"""Near-duplicate documents by the distance of their SimHash fingerprints.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits differ in at
most that many of their 8 bytes, so the other bytes match at the same place. An
inverted index over positional bytes finds such pairs: its lists are keyed by
several positions at once, chosen so that every pair with the guaranteed number
of matching bytes meets in at least one list. The matches of each pair that
meets are tallied, pairs below the minimum are dropped, and the bits of the
rest are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplefunnel.session import cut_lineage

from .components import connected_components

HASH_SEED = 42
SHINGLES_AT_ONCE = 1 << 17
#: Fingerprints in a list from which on not every pair is made, and in each block of such a list.
LONG_LIST = 64
BLOCK = 4096


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """The SimHash of ``text`` as a signed 64-bit integer; 0 if it has no words.

    Words are runs without ASCII white space, A-Z in lower case. A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, SHINGLES_AT_ONCE):
        stop = min(n, start + SHINGLES_AT_ONCE)
        part = words[start:stop + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if n > 1 or len(part) == shingle_words else [part]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles), "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of each text as a long."""
    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def index_positions(min_matches: int) -> list[tuple[int, ...]]:
    """Sets of ``min_matches - 1`` byte positions of which every set of
    ``min_matches`` positions holds at least one, chosen greedily."""
    open_sets = set(combinations(range(8), min_matches))
    choices = list(combinations(range(8), max(1, min_matches - 1)))
    chosen = []
    while open_sets:
        best = max(choices, key=lambda c: sum(set(c) <= set(s) for s in open_sets))
        chosen.append(best)
        open_sets = {s for s in open_sets if not set(best) <= set(s)}
    return chosen


def _byte(value: Column, i: int) -> Column:
    return F.shiftrightunsigned(value, 8 * i).bitwiseAND(F.lit(255))


def postings(fingerprints: DataFrame, min_matches: int) -> DataFrame:
    """The index: each of the distinct longs in column ``fingerprint`` under the ``list`` of every set of positions."""
    lists = []
    for number, positions in enumerate(index_positions(min_matches)):
        key = F.lit(number).cast("long")
        for i in positions:
            key = key * 256 + _byte(F.col("fingerprint"), i)
        lists.append(key)
    return fingerprints.select("fingerprint", F.explode(F.array(*lists)).alias("list"))


def _pairs(index: DataFrame, max_bits: int) -> DataFrame:
    """All pairs (a < b) that meet in a list, have enough matching bytes, and differ in few enough bits."""
    a, b = index.withColumnRenamed("fingerprint", "a"), index.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    matches = sum(F.when(_byte(differing, i) == 0, 1).otherwise(0) for i in range(8))
    pairs = a.join(b, (a["list"] == b["list"]) & (F.col("a") < F.col("b"))
                   & (matches >= 8 - max_bits) & (F.bit_count(differing) <= max_bits))
    return pairs.select("a", "b")


def _check_bits(max_bits: int) -> None:
    if not 0 <= max_bits <= 7:
        raise ValueError("max_bits must be between 0 and 7: with more, no byte need match")


def close_pairs(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """All pairs (a < b) of the distinct longs in column ``fingerprint`` that
    differ in 1 to ``max_bits`` bits (at most 7)."""
    _check_bits(max_bits)
    return _pairs(postings(fingerprints, 8 - max_bits), max_bits).distinct()


def spanning_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of close fingerprints, one fewer than there are in each group that closeness connects."""
    rest, waiting = values, values[:0]
    ends: list[tuple[np.ndarray, np.ndarray]] = [(rest[:0], rest[:0])]
    while len(rest):
        if not len(waiting):
            waiting, rest = rest[:1], rest[1:]
        at, waiting = waiting[0], waiting[1:]
        differing = rest ^ at
        matches = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = matches >= 8 - max_bits
        near[near] = np.bitwise_count(differing[near].view(np.uint64)) <= max_bits
        found, rest = rest[near], rest[~near]
        ends.append((np.full(len(found), at), found))
        waiting = np.concatenate([waiting, found])
    a, b = map(np.concatenate, zip(*ends))
    return a, b


def close_links(fingerprints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Pairs of close fingerprints that connect the same groups as ``close_pairs``, but not all of them.

    Many near copies of one text share their lists. A list with over ``LONG_LIST`` of them
    gives as many links as it takes to connect them, not every pair. It is cut into blocks,
    and each two blocks are compared in a task of their own.
    """
    _check_bits(max_bits)
    size = F.count(F.lit(1)).over(Window.partitionBy("list"))
    index = postings(fingerprints, 8 - max_bits).withColumn("size", size)
    short = _pairs(index.where(F.col("size") <= LONG_LIST).select("fingerprint", "list"), max_bits)

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("int")
    others = F.filter(F.sequence(F.lit(0), blocks - 1), lambda i: (i != own) | (blocks == 1))
    met = index.where(F.col("size") > LONG_LIST).select("fingerprint", "list", own.alias("own"), F.explode(others).alias("other"))

    def link(block: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(np.sort(block["fingerprint"].to_numpy(np.int64)), max_bits)  # so that lists give the same links
        return pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    long = met.groupBy("list", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two")).applyInPandas(link, "a long, b long")
    return short.unionByName(long).distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it is in.

    Returns one row per row of ``documents``: the key, ``fingerprint`` (long) and
    ``component_id``, the smallest key in the group of documents that links lead
    to. Null and empty texts have fingerprint 0 and are linked like any other.
    Rows with a null key are grouped too, but name a group only if all its keys
    are null. Equal fingerprints are compared once, however many documents have
    them.
    """
    prints = cut_lineage(documents.select(F.col(key), fingerprint_column(F.col(text), shingle_words).alias("fingerprint")))
    classes = prints.groupBy("fingerprint").agg(F.min(key).alias("first_key"))
    groups = connected_components(close_links(classes.select("fingerprint"), max_bits), "a", "b")
    rooted = (classes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    names = rooted.groupBy("root").agg(F.min("first_key").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(key, "fingerprint", "component_id")
