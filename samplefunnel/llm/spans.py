"""Passages that repeat across documents, removed by sliding spans of sentences.

Every run of three consecutive sentences is hashed, and so are one or two that
have ``SHORT_WORDS`` words between them. Runs that occur more than once are found
by one join over the whole corpus; the first stays, and every sentence that any
other covers is taken out of its text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<run:binary,sentence:int,sentences:int>>"
#: Words from which fewer sentences than a whole run count as a passage: so many don't repeat by chance.
SHORT_WORDS = 20
#: A sentence ends with the white space after a full stop, question or exclamation mark, or with a line break.
BREAK = re.compile(r"(?<=[.!?])\s+|\n\s*")


def sentences(text: str | None) -> list[str]:
    """The sentences of a text; joined, they are the text."""
    text = text or ""
    ends = [m.end() for m in BREAK.finditer(text)]
    return [s for s in (text[a:b] for a, b in zip([0, *ends], [*ends, len(text)])) if s]


def find_runs(sizes: list[int], run_sentences: int, min_words: int, short_words: int) -> Iterator[tuple[int, int]]:
    """First sentence and number of sentences of each run to hash, from the words in each sentence.

    A run that shorter ones cover from end to end is left out: where it repeats, they do.
    """
    begin = 1 if sizes and not sizes[0] else 0  # only white space before the text has no words
    ends = [0, *accumulate(sizes)]
    for i in range(begin, len(sizes)):
        for j in range(i + 1, min(i + run_sentences, len(sizes)) + 1):
            whole = j - i == run_sentences or (i == begin and j == len(sizes))
            covered = j - i > 1 and min(ends[j - 1] - ends[i], ends[j] - ends[i + 1]) >= short_words
            if ends[j] - ends[i] >= (min_words if whole else short_words) and not covered:
                yield i, j - i


def runs_column(text: Column, run_sentences: int = 3, min_words: int = 8, short_words: int = SHORT_WORDS) -> Column:
    """The 128-bit hash of each run of sentences, the number of its first sentence and how many it has.

    White space and case don't count. Runs with fewer than ``min_words`` words are
    left out: they repeat by chance. Fewer than ``run_sentences`` sentences are a run
    if they have ``short_words`` words or are the whole text.
    """
    @F.arrow_udf(RUNS)
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            hashes, places, lengths, ends = [], [], [], [0]
            for text in texts:
                words = [s.lower().split() for s in sentences(text.as_py())]
                plain = [" ".join(w) for w in words]
                for start, length in find_runs([len(w) for w in words], run_sentences, min_words, short_words):
                    hashes.append(xxhash.xxh3_128_digest(" ".join(plain[start:start + length]).encode("utf-8", "replace")))
                    places.append(start)
                    lengths.append(length)
                ends.append(len(places))
            found = pa.StructArray.from_arrays(
                [pa.array(hashes, pa.binary()), pa.array(places, pa.int32()), pa.array(lengths, pa.int32())],
                ["run", "sentence", "sentences"])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found)

    return runs(text)


def without_sentences(text: Column, numbers: Column) -> Column:
    """Each text without the sentences of these ``numbers`` (null: none)."""
    @F.pandas_udf("string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, places in batches:
            kept = []
            for text, covered in zip(texts, places):
                if covered is not None and len(covered):
                    covered = set(covered)
                    text = "".join(s for i, s in enumerate(sentences(text)) if i not in covered)
                kept.append(text)
            yield pd.Series(kept, dtype="object")

    return cut(text, numbers)


def remove_repeated_spans(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          run_sentences: int = 3, min_words: int = 8, short_words: int = SHORT_WORDS) -> DataFrame:
    """``documents`` with repeated passages left only where they come first.

    Returns all rows and columns, the text shortened, and ``removed_runs``: the
    first sentences of the repeated runs that were taken out, null if none. First
    is the occurrence with the smallest key, then the smallest place in the text; a
    null key comes before all others. Rows with equal key and text are one document
    delivered again and stay alike. A text of which nothing is left is empty, a null
    text stays null.
    """
    names = documents.columns
    rows = documents.select(F.struct(*names).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"),
                            F.xxhash64(text).alias("version"))
    runs = (rows.select("key", "version", F.explode(runs_column(F.col("text"), run_sentences, min_words, short_words)).alias("r"))
            .select("r.run", F.struct("key", "version", "r.sentence", "r.sentences").alias("at")))
    repeated = runs.groupBy("run").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first <> last")
    later = (runs.join(repeated.select("run", "first"), "run").where("not (at <=> first)")
             .groupBy("at.key", "at.version").agg(F.collect_set(F.struct("at.sentence", "at.sentences")).alias("removed")))
    same = rows["key"].eqNullSafe(later["key"]) & (rows["version"] == later["version"])
    joined = rows.join(later, same, "left").select("row", "text", F.sort_array("removed").alias("removed"))
    covered = F.flatten(F.transform("removed", lambda r: F.sequence(r["sentence"], r["sentence"] + r["sentences"] - 1)))
    shortened = without_sentences(F.col("text"), covered)
    return joined.select(*(shortened.alias(c) if c == text else F.col("row")[c].alias(c) for c in names),
                         F.array_distinct("removed.sentence").alias("removed_runs"))
