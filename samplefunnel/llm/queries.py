"""The corpus operators applied to the tables of a folder, one function for each job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from samplefunnel.session import cut_lineage

from . import (byte_bpe, html_text, importance, language_model, merge_rounds, neighbours, packing, sharding, simhash,
               source_terms, spans, top_k, toxicity)
from .common import read_table

SHARDS = 24


def vocabulary(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Trained without the fifth of the documents that is held out to measure it."""
    return toxicity.train(documents, labels.where(~held_out()))


def held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, whether it was held out of training, and the offending sentences."""
    documents = read_table(spark, folder, "documents")
    model = spark.sparkContext.broadcast(toxicity_model(documents, read_table(spark, folder, "labels")))
    scored = documents.select("doc_id", held_out().alias("held_out"), toxicity.score_column(model, F.col("text")).alias("t"))
    return scored.select("doc_id", "held_out", F.col("t.score").alias("score"), (F.col("t.score") >= 0.5).cast("int").alias("predicted"),
                         F.col("t.offending").alias("offending"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours found for one vector in 20, by inner product."""
    found = neighbours.nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
    return found.withColumnRenamed("id", "vec_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return read_table(spark, folder, "pages").select("page_id", "url", html_text.visible_text_column(F.col("html")).alias("text"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def pack_documents(documents: DataFrame) -> DataFrame:
    pieces = documents.select("doc_id", F.explode(packing.pieces_column(F.col("text"), vocabulary("word_bpe_49k.json"))).alias("p"))
    # Stored first: packing in the same tasks would hold a second Python process for each.
    return packing.pack(cut_lineage(pieces.select("doc_id", "p.*")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot in a reproducible shuffle; row counts differ by at most one."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    placed = sharding.assign_shards(rows, ["doc_id", "size", "text_crc32"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the text decoded from them."""
    ranks = vocabulary("byte_bpe_multi_50k.tiktoken")
    ids = read_table(spark, folder, "documents").select("doc_id", byte_bpe.encode_column(F.col("text"), ranks).alias("ids"))
    return ids.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(byte_bpe.decode_column(F.col("ids"), ranks), 256).alias("decoded_sha256"))


def highest_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 highest whole-number scores of one vector in 50 against all others."""
    found = top_k.top_k(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.withColumnRenamed("id", "vec_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with repeated passages left only where they come first."""
    return spans.remove_repeated_spans(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's perplexity, the bounds of its language, and whether it is kept."""
    rated = language_model.assess(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"),
                                  ["doc_id", "lang"])
    return rated.select("doc.*", "perplexity", "lowest", "highest", "keep")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight and score, and its rank if it is among the tenth drawn to resemble the benchmark."""
    return importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Per language, how far its sources are from each other and which terms stand out in each."""
    return source_terms.audit(read_table(spark, folder, "documents"))


def merged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids, special tokens in texts included, and of the text decoded from them."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    ids = merge_rounds.add_ids(documents, vocabulary("byte_bpe_50k.json"), decoded="decoded")
    return ids.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))
