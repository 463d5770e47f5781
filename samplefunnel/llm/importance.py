"""Importance resampling: draw the documents whose words are spread as in a target.

Features are runs of words. Each is dealt to a bucket by its CRC-32, and a bucket
gains by being more frequent in the target than in the documents. A document's
weight is the mean gain of its features; Gumbel noise turns the highest weights
into a draw without replacement.

The checksums of all features of many texts are computed together. A checksum is a
constant of its length, XORed with what each byte contributes at its distance from
the end. Contributions come from a table; longer features are cut into blocks of
the table's length, whose sums are folded pairwise.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samplefunnel.session import cut_lineage

from .sharding import number_rows

#: Distances from the end that the table covers. A power of two.
BLOCK = 64
#: Bytes of text whose features are looked at together; a longer text is looked at in parts.
BYTES_AT_ONCE = 1 << 22
SPACE = np.uint8(32)
#: A byte of no word.
GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")


def _byte_table() -> np.ndarray:
    """What each byte counts as: A-Z in lower case, word bytes as themselves, all others as 0.

    Word bytes are letters, digits and all bytes of characters beyond ASCII.
    """
    table = np.arange(256, dtype=np.uint8)
    table[:ord("0")] = table[ord("9") + 1:ord("A")] = table[ord("Z") + 1:ord("a")] = table[ord("z") + 1:128] = 0
    table[ord("A"):ord("Z") + 1] += 32
    return table


def _crc_tables() -> tuple[np.ndarray, np.ndarray]:
    """Contributions by distance and byte, and the checksums of runs of zero bytes."""
    blank = np.array([zlib.crc32(bytes(n)) for n in range(BLOCK + 1)], np.uint32)
    alone = [[zlib.crc32(bytes([b]) + bytes(n)) for b in range(256)] for n in range(BLOCK)]
    return np.array(alone, np.uint32) ^ blank[1:, None], blank


WORD_BYTE = _byte_table()
CONTRIBUTION, BLANK = _crc_tables()


def _shift(table: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Move checksum sums further from the end, by a table of four times 256 values."""
    return (table[0][sums & 255] ^ table[1][sums >> 8 & 255] ^ table[2][sums >> 16 & 255] ^ table[3][sums >> 24])


def _block_shift() -> np.ndarray:
    """The table that moves a sum past one block."""
    one_byte = np.arange(256, dtype=np.uint32)
    past_byte = lambda sums: CONTRIBUTION[0][sums & 255] ^ sums >> 8
    table = np.array([one_byte << 8 * i for i in range(4)], np.uint32)
    for _ in range(BLOCK):
        table = past_byte(table)
    return table


BLOCK_SHIFT = _block_shift()


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``data`` (bytes). Spans may overlap; none may be empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    blocks = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(starts)), blocks)
    first = np.cumsum(blocks) - blocks
    behind = blocks[owner] - 1 - (np.arange(len(owner)) - first[owner])  # blocks between this one and the span's end
    ends = (starts + lengths)[owner] - behind * BLOCK
    sizes = np.minimum(BLOCK, ends - starts[owner])
    offsets = np.cumsum(sizes) - sizes
    place = np.arange(offsets[-1] + sizes[-1])
    distance = np.repeat(offsets + sizes - 1, sizes) - place
    parts = CONTRIBUTION[distance, data[np.repeat(ends - sizes - offsets, sizes) + place]]
    sums = np.bitwise_xor.reduceat(parts, offsets)
    table = BLOCK_SHIFT
    while len(sums) > len(starts):  # join neighbouring blocks of a span, counted from its end
        left = np.flatnonzero(behind % 2 == 1)
        sums[left + 1] ^= _shift(table, sums[left])
        stays = behind % 2 == 0
        sums, behind, table = sums[stays], behind[stays] // 2, _shift(table, table)  # past twice as many bytes
    constants = BLANK[np.minimum(lengths, BLOCK)]
    for length in np.unique(lengths[lengths > BLOCK]).tolist():
        constants[lengths == length] = zlib.crc32(bytes(length))
    return sums ^ constants


def _features(texts: list[bytes], max_words: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the text it is in, and each text's number of words."""
    raw = WORD_BYTE[np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)]
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    inside = raw > 0
    keep = inside.copy()
    keep[1:] |= inside[:-1]  # words, each with one byte behind it
    text = np.repeat(np.arange(len(texts)), lengths)[keep]
    data = np.where(inside, raw, SPACE)[keep]
    stops = np.flatnonzero(data == SPACE)
    starts = np.append(0, stops + 1)[:len(stops)]
    owner = text[starts] if len(starts) else np.zeros(0, np.int64)
    found, owners = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for n in range(1, max_words + 1):
        begin, end = starts[:len(starts) - n + 1], stops[n - 1:]
        same = owner[:len(begin)] == owner[n - 1:]
        begin, end = begin[same], end[same]
        found.append((checksums(data, begin, end - begin) % buckets).astype(np.int64))
        owners.append(owner[:len(same)][same])
    return np.concatenate(found), np.concatenate(owners), np.bincount(owner, minlength=len(texts))


def _parts(text: bytes, max_words: int) -> Iterator[bytes]:
    """A long text in parts cut between words. For features of several words it stays whole."""
    start = 0
    while max_words == 1 and (gap := GAP.search(text, start + BYTES_AT_ONCE)):
        yield text[start:gap.start()]
        start = gap.start()
    yield text[start:]


def _groups(texts: pa.Array, max_words: int) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """The texts in groups of bounded size, with the place of each; parts of a text keep its place."""
    places: list[int] = []
    held: list[bytes] = []
    size = 0
    for place, value in enumerate(texts.cast(pa.binary())):
        for part in _parts(value.as_py() or b"", max_words):
            places.append(place)
            held.append(part)
            size += len(part)
            if size >= BYTES_AT_ONCE:
                yield np.array(places), held
                places, held, size = [], [], 0
    if held:
        yield np.array(places), held


def bucket_counts(texts: DataFrame, text: str = "text", max_words: int = 1, buckets: int = 10_000) -> DataFrame:
    """``bucket`` and ``n``, its features over all texts. Each task adds up its own."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, group in _groups(batch.column(0), max_words):
                total += np.bincount(_features(group, max_words, buckets)[0], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": seen, "n": total[seen]})

    return (texts.select(F.col(text).alias("text")).mapInArrow(count, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """Each bucket's gain in thousandths: the logarithm of how much more frequent it is in the target.

    Both tables are results of ``bucket_counts``. Every bucket counts one feature
    more than it has, so that none is empty. At most ``buckets`` rows reach the driver.
    """
    both = documents.withColumnRenamed("n", "s").join(target.withColumnRenamed("n", "t"), "bucket", "full").toPandas()
    s, t = np.zeros(buckets), np.zeros(buckets)
    s[both["bucket"]], t[both["bucket"]] = both["s"].fillna(0), both["t"].fillna(0)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weight_column(text: Column, gains: np.ndarray, max_words: int = 1) -> Column:
    """Each text's ``n_words``, ``n_features`` and ``weight``: the floored mean gain of its features (none: 0)."""
    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weights(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            words, features, total = np.zeros((3, len(texts)), np.int64)
            for places, group in _groups(texts, max_words):
                found, owner, n_words = _features(group, max_words, len(gains))
                np.add.at(words, places, n_words)
                np.add.at(features, places[owner], 1)
                np.add.at(total, places[owner], gains[found])
            mean = total // np.maximum(features, 1)
            yield pa.StructArray.from_arrays([pa.array(words), pa.array(features), pa.array(mean)],
                                             ["n_words", "n_features", "weight"])

    return weights(text)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Reproducible Gumbel noise in thousandths for each key; a null key counts as an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(uniform)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024, min_words: int = 20,
             max_words: int = 1, buckets: int = 10_000, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, those most like ``target``.

    Returns one row per row of ``documents``: the key, ``n_features``, ``weight``,
    ``score`` (weight and noise) and ``rank``, which counts the drawn documents from
    1 by falling score, ties to the smaller key; it is null for the others. Null texts
    have no words. Rows that share a key have the same noise, and any order among them.
    """
    counted = [bucket_counts(table, text, max_words, buckets) for table in (documents, target)]
    weights = weight_column(F.col(text), bucket_gains(*counted, buckets), max_words)
    weighed = documents.select(F.col(key).alias("key"), weights.alias("w")).select("key", "w.*")
    scored = cut_lineage(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("key"), seed)))
    able = F.col("n_words") >= min_words
    to_draw = scored.where(able).count() * percent // 100
    order = F.when(able, -F.col("score")).otherwise(F.lit(2**62))
    placed = number_rows(scored.withColumn("order", order), ["order", "key"], "place")
    return placed.select(F.col("key").alias(key), "n_features", "weight", "score",
                         F.when(F.col("place") < to_draw, F.col("place") + 1).alias("rank"))
