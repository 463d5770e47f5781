"""A reproducible shuffle into shards whose sizes differ by at most one row.

Rows are numbered in the order of a key, and a Feistel network permutes the
numbers. A row's shard and its slot there follow from its number alone, so they
can be computed without the other rows, and the same for every layout of the table.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplefunnel.session import cut_lineage

ROUNDS = 3


def number_rows(df: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Add each row's place (from 0) in the order of the columns ``order``.

    Rows that are equal in them are interchangeable, and may be numbered by
    several tasks. Only one count per task meets in one place.
    """
    row = [F.col("row")[c] for c in order]
    held = df.select(F.struct(*df.columns).alias("row"), F.monotonically_increasing_id().alias("tie"))
    ranged = held.repartitionByRange(*row, "tie").sortWithinPartitions(*row, "tie")
    place = F.monotonically_increasing_id()  # the task's number above 33 bits for the row's
    placed = cut_lineage(ranged.select("row", place.alias("place"))).select(
        "row", F.shiftright("place", 33).alias("task"), F.col("place").bitwiseAND(F.lit((1 << 33) - 1)).alias("within"))
    before = F.coalesce(F.sum("count").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = placed.groupBy("task").count().select("task", before.alias("start"))
    numbered = placed.join(F.broadcast(starts), "task")  # one row for each task
    return numbered.select("row.*", (F.col("start") + F.col("within")).alias(name))


def permute(number: Column, n: int, seed: int = 0) -> Column:
    """The place of ``number`` (0 to n - 1) in a shuffle of n rows.

    The network permutes a rectangle of at least n numbers, larger by less than
    its width. A number that lands outside walks on until it is back inside, which
    takes at most as many steps as there are numbers outside.
    """
    if n < 1:
        return number
    width = isqrt(n - 1) + 1
    height = -(-n // width)

    def network(value: Column) -> Column:
        left, right = F.pmod(value, F.lit(width)), F.call_function("div", value, F.lit(width))
        for i in range(ROUNDS):
            left = F.pmod(left + F.pmod(F.xxhash64(F.lit(seed), F.lit(2 * i), right), F.lit(height * width)), F.lit(width))
            right = F.pmod(right + F.pmod(F.xxhash64(F.lit(seed), F.lit(2 * i + 1), left), F.lit(height * width)), F.lit(height))
        return left + right * width

    first = network(number)
    steps = F.sequence(F.lit(0), F.lit(width * height - n))
    walk = F.aggregate(steps, first, lambda at, _: F.when(at < n, at).otherwise(network(at)))
    return F.when(first < n, first).otherwise(walk)


def assign_shards(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Row counts differ by at most one. ``order`` names the columns that tell rows
    apart; nulls come first. Texts need not be among the columns: shards can be
    assigned to keys and joined to the rest when the shards are written.
    """
    numbered = number_rows(df, order, "shuffled number")
    place = permute(F.col("shuffled number"), numbered.count(), seed)
    placed = numbered.withColumn("shuffled number", place)
    return placed.select(*df.columns, F.pmod("shuffled number", F.lit(shards)).cast("int").alias("shard"),
                         F.call_function("div", F.col("shuffled number"), F.lit(shards)).alias("slot"))
