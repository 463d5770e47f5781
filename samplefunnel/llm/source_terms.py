"""How the sources of each language differ in their use of words.

Only terms that occur in several documents of a language are compared. They are
found by their beginnings: documents are counted for the first bytes of terms, then
for twice as many, and so on. Beginnings in too few documents are dropped on the
way, and with them all terms that go on from there, before these are shuffled.

The kept terms give every source a distribution. Sources are compared pairwise, and
each with its whole language, to name the terms that stand out.
"""

from __future__ import annotations

import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from samplefunnel.session import cut_lineage, shared_folder

#: Bytes of the shortest beginnings; each further level has twice as many.
FIRST_BYTES = 8
#: Words that a task counts before it hands the counts on, and bytes of a text that are split together.
WORDS_AT_ONCE = 1 << 21
BYTES_AT_ONCE = 1 << 20
#: Rows of term counts that are compared in one task, and cells of a task's table.
COUNTS_AT_ONCE = 200_000
CELLS_AT_ONCE = 1 << 22
#: Probabilities are whole numbers of this many parts.
PARTS = 1_000_000_000

BEGINNINGS = pa.schema({"lang": pa.string(), "level": pa.int32(), "start": pa.binary(), "whole": pa.bool_(), "documents": pa.int64()})
BEGINNING_COLUMNS = "lang string, level int, start binary, whole boolean, documents long"
COUNTS = pa.schema({"lang": pa.string(), "source": pa.string(), "term": pa.string(), "n": pa.int64()})

#: A-Z in lower case; ASCII characters that are no letters become spaces.
TERM_BYTES = bytes(b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a bounded part at a time: runs of letters and of characters beyond ASCII."""
    text = text.translate(TERM_BYTES)
    start = 0
    while (stop := text.find(b" ", start + BYTES_AT_ONCE)) >= 0:
        yield text[start:stop].split()
        start = stop
    yield text[start:].split()


def beginnings(documents: DataFrame) -> DataFrame:
    """In how many documents of a language terms begin in some way: ``lang``, ``level``, ``start``, ``whole``, ``documents``.

    ``start`` has ``FIRST_BYTES`` bytes on level 0, twice as many on the next, and so
    on; ``whole`` marks terms that end there. A task adds up documents as it goes, so a
    beginning has several rows. ``documents`` has ``lang`` and ``text``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, int, bool], Counter[bytes]] = defaultdict(Counter)
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, level, whole), counted in held.items():
                n = len(counted)
                yield pa.record_batch([[lang] * n, [level] * n, list(counted), [whole] * n, list(counted.values())], BEGINNINGS)

        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                different: set[bytes] = set()
                for words in terms(text.encode()):
                    different.update(words)
                size += len(different)
                level, width = 0, FIRST_BYTES
                while different:
                    longer = {word for word in different if len(word) > width}
                    held[lang, level, True].update(different - longer)
                    held[lang, level, False].update({word[:width] for word in longer})
                    different, level, width = longer, level + 1, 2 * width
                if size >= WORDS_AT_ONCE:
                    yield from rows()
                    held.clear()
                    size = 0
        yield from rows()

    return documents.select("lang", "text").mapInArrow(count, BEGINNING_COLUMNS)


def frequent_terms(documents: DataFrame, min_documents: int = 3) -> DataFrame:
    """``lang`` and ``term`` of all terms in at least ``min_documents`` documents of the language.

    Every row of ``documents`` (``lang``, ``text``, neither null) counts as a document.
    """
    spark = documents.sparkSession
    folder = f"{shared_folder(spark)}/beginnings-{uuid.uuid4().hex}"
    beginnings(documents).write.partitionBy("level").parquet(folder)
    stored = spark.read.schema(BEGINNING_COLUMNS).parquet(folder)
    found, longer, level = [], None, 0
    while True:
        counted = stored.where(F.col("level") == level).select("lang", "start", "whole", "documents")
        if longer is not None:  # go on only from beginnings that were kept
            known = F.expr(f"substring(start, 1, {FIRST_BYTES << level - 1})")
            counted = (counted.withColumn("known", known)
                       .join(longer.select("lang", F.col("start").alias("known")), ["lang", "known"], "left_semi"))
        kept = cut_lineage(counted.groupBy("lang", "start", "whole").agg(F.sum("documents").alias("documents"))
                           .where(F.col("documents") >= min_documents))
        found.append(kept.where("whole").select("lang", F.col("start").cast("string").alias("term")))
        longer, level = kept.where("not whole"), level + 1
        if longer.isEmpty():
            break
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every


def term_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n``, its occurrences there. A task adds up its own, so a term has several rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), counted in held.items():
                n = len(counted)
                yield pa.record_batch([[lang] * n, [source] * n, list(counted), list(counted.values())], COUNTS)

        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                for words in terms(text.encode()):
                    held[lang, source].update(words)
                    size += len(words)
                    if size >= WORDS_AT_ONCE:
                        yield from rows()
                        held.clear()
                        size = 0
        yield from rows()

    return documents.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long")


def _share(n: Column, total: Column, vocabulary: Column) -> Column:
    """The probability of a term that occurs ``n`` times in ``total``, in whole parts; every term counts once more."""
    wide = lambda number: number.cast("decimal(20,0)")
    return F.call_function("div", F.lit(PARTS).cast("decimal(10,0)") * wide(n + 1), wide(total + vocabulary)) + 1


def _excess(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def compare_sources(usage: DataFrame, sources: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: how far each source is from every other of its language.

    ``usage`` has ``lang``, ``source``, ``term`` and the term's ``share`` there; ``sources``
    has the share ``unseen`` of terms that a source lacks. Terms are dealt to blocks, each
    of which adds up its own for all pairs.
    """
    blocks = -(-usage.count() // COUNTS_AT_ONCE) or 1
    usage = usage.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)))
    sources = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def add_up(used: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        names = pd.Index(group["source"])
        unseen = group["unseen"].to_numpy(np.int64)
        value = np.zeros((len(names), len(names)), np.int64)
        row, column = pd.factorize(used["term"])[0], names.get_indexer(used["source"])
        order = np.argsort(row, kind="stable")
        row, column, share = row[order], column[order], used["share"].to_numpy(np.int64)[order]
        n_terms, step = (int(row[-1]) + 1 if len(row) else 0), max(1, CELLS_AT_ONCE // len(names))
        for start in range(0, n_terms, step):
            a, b = np.searchsorted(row, [start, start + step])
            table = np.tile(unseen, (min(step, n_terms - start), 1))
            table[row[a:b] - start, column[a:b]] = share[a:b]
            for i in range(len(names)):
                value[i] += ((table[:, i, None] - table) ** 2 // table).sum(axis=0)
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        return pd.DataFrame({"lang": group["lang"].iloc[0], "source": names[one], "item": names[other], "value": value[one, other]})

    keys = ("lang", "block")
    pairs = (usage.select(*keys, "source", "term", "share").groupBy(*keys)
             .cogroup(sources.select(*keys, "source", "unseen").groupBy(*keys))
             .applyInPandas(add_up, "lang string, source string, item string, value long"))
    return pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit(documents: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """Per source of each language, its distance from every other source, and the terms it uses more than the language.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Rows of part
    'pair' name another source, rows of part 'term' one of the ``top_terms`` that stand out
    most. The value is (p - q)^2 / q in whole parts of a billion, summed over all terms for
    a pair; p is the source's share of a term, q that of the other source or the language.
    Ranks count from 1 by falling value, ties to the smaller item. Null texts, languages
    and sources count as empty ones; a source without terms is compared too.
    """
    documents = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    kept = cut_lineage(frequent_terms(documents, min_documents))
    usage = cut_lineage(term_counts(documents).join(kept, ["lang", "term"], "left_semi")
                        .groupBy("lang", "term", "source").agg(F.sum("n").alias("n")))
    vocabulary = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"))
    totals = usage.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    sources = (documents.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(vocabulary, "lang", "left")
               .select("lang", "source", zero("total"), zero("vocabulary")))
    size = F.greatest(F.col("total") + F.col("vocabulary"), F.lit(1))  # 0 only without any term
    sources = cut_lineage(sources.withColumn("unseen", _share(F.lit(0), size, F.lit(0)))
                          .withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang"))))

    in_lang = F.sum("n").over(Window.partitionBy("lang", "term"))
    shares = (usage.withColumn("lang_n", in_lang).join(sources, ["lang", "source"])
              .select("lang", "source", "term", _share(F.col("n"), F.col("total"), F.col("vocabulary")).alias("share"),
                      _share(F.col("lang_n"), F.col("lang_total"), F.col("vocabulary")).alias("lang_share")))
    shares = cut_lineage(shares)
    pairs = compare_sources(shares, sources)
    standing_out = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), _excess(F.col("share"), F.col("lang_share")).alias("value"))

    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(by_value)
    parts = [pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank")),
             standing_out.select("lang", "source", F.lit("term").alias("part"), "item", "value", rank.alias("rank"))
             .where(F.col("rank") <= top_terms)]
    return parts[0].unionByName(parts[1])
