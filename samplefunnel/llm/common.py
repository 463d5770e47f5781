"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def broadcast_below(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    For stored tables of a few numbers a row only, so that the row bound is a size bound.
    Beyond it the join is an ordinary shuffle join with the same result.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def pass_few_texts(spark: SparkSession, rows: int = 500) -> None:
    """Hand rows to Python ``rows`` at a time from now on in this session.

    Spark's own 10,000 suit narrow rows. With whole texts such a batch is large, and
    each running task holds it several times over, in the JVM and in Python.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
