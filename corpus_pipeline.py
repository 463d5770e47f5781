"""A training corpus from raw documents: filter, remove duplicates, pack.

Each stage takes what the one before it kept. ``run`` writes every stage's result
as Parquet beside the checkpoints and reads it again, so a lost executor costs at
most one stage's work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samplefunnel.llm import language_model, queries, simhash, spans, toxicity
from samplefunnel.llm.common import pass_few_texts, read_table
from samplefunnel.session import shared_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents with a toxicity below one half."""
    pass_few_texts(spark)
    model = spark.sparkContext.broadcast(queries.toxicity_model(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(toxicity.score_column(model, F.col("text"))["score"] < 0.5)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are as surprising to a model of trusted text as trusted text of their language."""
    pass_few_texts(spark)
    return language_model.assess(docs, read_table(spark, sf_dir, "labels")).where("keep").select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep exactly one row of each near-duplicate group.

    It is the one with the smallest id; null ids come last, and of rows that share an
    id any one stays. Rows are told apart by a number stored with them, so that a lost
    executor can't number them anew.
    """
    pass_few_texts(spark)
    folder = f"{shared_folder(spark)}/numbered-{uuid.uuid4().hex}"
    docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    place = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "row")
    groups = simhash.near_duplicates(rows.select(place.alias("place"), "doc.text"), "place")
    first = groups.where("place.row = component_id.row").select("place.row")
    return rows.join(first, "row", "left_semi").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep repeated passages only where they come first. Documents of which nothing is left go."""
    pass_few_texts(spark)
    shortened = spans.remove_repeated_spans(docs)
    kept = shortened.where("removed_runs is null or trim(text) <> ''")
    return kept.withColumn("n_chars", F.when(F.col("removed_runs").isNull(), F.col("n_chars"))
                           .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in sequences of 4096 tokens."""
    pass_few_texts(spark)
    return queries.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the packed pieces."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
