"""A quality filter: how surprising a text is to a model of trusted text.

The model is an interpolated modified Kneser-Ney n-gram model over words. Its
n-grams are counted, weighted and looked up in Spark, sharded by n-gram, so the
model may grow with the trusted text. Every text gets a perplexity per word, and
every language its own bounds, from quantiles over its trusted texts.

Interpolation makes the log-probability of a text a plain sum. An n-gram that
trusted text lacks has the probability of its ending times the weight that its
beginning leaves to shorter n-grams. So each known n-gram gets one number, what
it adds beyond its parts, and a text's total is the sum over the n-grams it holds.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samplefunnel.session import shared_folder

from .common import broadcast_below

ORDER = 2
#: Words with an id of their own, the most frequent ones of trusted text. Others share an id with words of like shape.
VOCABULARY = 1 << 14
#: Most n-grams (12 bytes each) that are sent to every task; texts are joined with the rest.
FREQUENT = 1 << 21
#: Words of typical text added to every document, so that a few words don't decide.
PRIOR_WORDS = 20
#: Characters of a text that are cut into words together, and n-grams that a task holds before it adds them up.
CHARS_AT_ONCE = 1 << 18
GRAMS_AT_ONCE = 1 << 21

ID_BITS = 20
BEGIN, END, REPEATED, FIRST_SHAPE = 1, 2, 3, 4
LENGTHS = 8
FIRST_SIGN = FIRST_SHAPE + 20 * LENGTHS
FIRST_WORD = FIRST_SHAPE + 25 * LENGTHS


def _kinds() -> np.ndarray:
    """The kind of each byte: 0 space, 1 small letter, 2 capital, 3 digit, 4 beyond ASCII, 5 any other sign."""
    kinds = np.full(256, 5, np.uint8)
    kinds[:33] = 0
    kinds[127] = 0
    kinds[ord("a"):ord("z") + 1] = 1
    kinds[ord("A"):ord("Z") + 1] = 2
    kinds[ord("0"):ord("9") + 1] = 3
    kinds[128:] = 4
    return kinds


def _powers(base: int) -> np.ndarray:
    """Powers of ``base`` modulo 2**64, for every byte that is looked at together."""
    powers = np.full(4 * CHARS_AT_ONCE + 1, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


KIND = _kinds()
BYTE_VALUES = np.random.default_rng(64).integers(1, 1 << 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
UP, DOWN = _powers(BASE), _powers(pow(BASE, -1, 1 << 64))


def _parts(text: str) -> Iterator[str]:
    """The text in parts of bounded length, cut at spaces (a longer run without any is cut where a part ends)."""
    start = 0
    while start < len(text):
        end = start + CHARS_AT_ONCE
        if end < len(text):
            end = text.rfind(" ", start, end) + 1 or end
        yield text[start:end]
        start = end


def words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash and a shape for each word of a text.

    A word is a run of letters and digits or a run of other signs; Chinese, Japanese and
    Korean characters each begin a new one. The shape tells the kinds of the first and
    last byte and the length, in powers of two.
    """
    hashes, shapes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for part in _parts(text):
        data = np.frombuffer(part.encode("utf-8", "replace"), np.uint8)
        kind = KIND[data]
        group = np.minimum(kind, 1) + (kind == 5)
        change = np.flatnonzero(np.diff(group, prepend=0, append=0) | np.append((data >= 0xE3) & (data <= 0xED), False))
        start, end = change[:-1], change[1:]
        in_word = group[start] > 0
        start, end = start[in_word], end[in_word]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_VALUES[data] * UP[:len(data)], dtype=np.uint64)])
        mixed = (sums[end] - sums[start]) * DOWN[start]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(BASE)
        hashes.append((mixed ^ (mixed >> np.uint64(29))).view(np.int64))
        length = np.minimum(np.log2(end - start).astype(np.int64), LENGTHS - 1)
        shapes.append(((kind[start] - 1).astype(np.int64) * 5 + kind[end - 1] - 1) * LENGTHS + length)
    return np.concatenate(hashes), np.concatenate(shapes)


def word_ids(text: str, vocabulary: np.ndarray) -> np.ndarray:
    """The text as ids, by the sorted hashes of the known words.

    A word equal to the one before it, or to the one before that (signs apart), has an
    id of its own: trusted text hardly repeats words so, whether they are known or not.
    """
    hashes, shapes = words(text)
    ids = FIRST_SHAPE + shapes
    again = np.zeros(len(ids), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[2:] |= (hashes[2:] == hashes[:-2]) & (ids[2:] < FIRST_SIGN)
    if len(vocabulary):
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        ids = np.where(vocabulary[place] == hashes, FIRST_WORD + place, ids)
    return np.where(again, REPEATED, ids)


def grams(ids: np.ndarray, length: int, order: int) -> np.ndarray:
    """All n-grams of ``length`` words in a text, each packed into one integer.

    The text stands between begin and end marks. N-grams below the highest order
    include the one that ends with the begin mark, since the first word follows it.
    """
    framed = np.concatenate([np.full(order - 1, BEGIN), ids, [END]]).astype(np.int64)
    first = order - 1 - (length < order)
    n = len(framed) - first
    return sum(framed[first - i:first - i + n] << (ID_BITS * i) for i in range(length))


def _tally(texts: DataFrame, values) -> DataFrame:
    """How often each integer that ``values`` finds in a text occurs (``gram``, ``n``); each task adds up its own first."""
    def total(held: list[np.ndarray]) -> pa.RecordBatch:
        seen, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"gram": seen, "n": n})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0
        for batch in batches:
            for text in batch.column(0):
                held.append(values(text.as_py() or ""))
                size += len(held[-1])
                if size >= GRAMS_AT_ONCE:
                    yield total(held)
                    held, size = [], 0
        if held:
            yield total(held)

    return texts.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again, so that Spark knows its size and can read it after a loss."""
    folder = f"{shared_folder(df.sparkSession)}/language-model-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _level(counts: DataFrame, lower: DataFrame | None, order: int, ids: int) -> tuple[DataFrame, DataFrame]:
    """Probabilities of the seen n-grams of one order, and the weight each context leaves to the lower order.

    ``counts`` has ``gram`` and ``n``. The three discounts follow from how many
    n-grams occur once, twice, three and four times. ``gain`` is the log-probability
    beyond what the context's weight and the lower order give already.
    """
    n1, n2, n3, n4 = counts.agg(*(F.count(F.when(F.col("n") == i, 1)) for i in (1, 2, 3, 4))).first()
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    discount = [min(max(i - (i + 1) * y * after / here, 0.05), i - 0.05) if here else 0.5 * i
                for i, here, after in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    taken = F.when(F.col("n") == 1, discount[0]).when(F.col("n") == 2, discount[1]).otherwise(discount[2])
    seen = counts.select("gram", "n", taken.alias("taken"), F.shiftright("gram", ID_BITS).alias("context"))
    contexts = _stored(seen.groupBy("context").agg(F.sum("n").alias("total"), F.sum("taken").alias("left"))
                       .select("context", "total", (F.col("left") / F.col("total")).alias("back")))
    joined = seen.join(contexts, "context")
    below = F.lit(1 / ids)
    if lower is not None:
        ending = F.col("gram").bitwiseAND((1 << ID_BITS * (order - 1)) - 1)
        joined = joined.withColumn("ending", ending).join(
            lower.select(F.col("gram").alias("ending"), F.col("p").alias("lower_p")), "ending")
        below = F.col("lower_p")
    share = F.col("back") * below
    p = (F.col("n") - F.col("taken")) / F.col("total") + share
    return (joined.select("gram", "n", p.alias("p"), F.log2(p / share).alias("gain")),
            contexts.select(F.col("context").alias("gram"), F.log2("back").alias("back")))


@dataclass
class Model:
    """What every task gets: known words, log-probabilities of single words, and the most frequent n-grams."""

    order: int
    vocabulary: np.ndarray
    single: np.ndarray
    frequent: np.ndarray
    gains: np.ndarray
    usual: float


def fit(texts: DataFrame, order: int = ORDER, vocabulary: int = VOCABULARY,
        frequent: int = FREQUENT) -> tuple[Model, DataFrame]:
    """Train on all texts (the one column of ``texts``).

    Returns the part of the model that every task gets, of bounded size, and the table
    of all other n-grams (``gram``, ``gain``), which may be of any size. The highest
    order uses counts, the lower ones the number of different words seen before an
    n-gram. With no text, all words are alike. ``order`` is 2 or 3.
    """
    common = _tally(texts, lambda text: words(text)[0]).orderBy(F.desc("n"), "gram").limit(vocabulary)
    known = np.sort(np.array([r["gram"] for r in common.select("gram").collect()], np.int64))
    ids = FIRST_WORD + len(known)
    counts = {order: _stored(_tally(texts, lambda text: grams(word_ids(text, known), order, order)))}
    for length in range(order - 1, 0, -1):
        ending = F.col("gram").bitwiseAND((1 << ID_BITS * length) - 1).alias("gram")
        counts[length] = _stored(counts[length + 1].groupBy(ending).agg(F.count("*").alias("n")))

    seen, left = {}, {}
    for length in range(1, order + 1):
        level, left[length - 1] = _level(counts[length], seen.get(length - 1), length, ids)
        seen[length] = _stored(level)
    # A single word that was never seen has the even share that the empty context leaves.
    back = left[0].first()
    single = np.full(ids, (back["back"] if back else 0) - np.log2(ids))
    for row in seen[1].select("gram", F.log2("p").alias("p")).collect():
        single[row["gram"]] = row["p"]
    single[BEGIN] = 0
    for row in left[1].collect():
        single[row["gram"]] += row["back"]

    tables = [seen[order].select("gram", "n", "gain")]
    for length in range(2, order):
        both = seen[length].join(left[length], "gram", "full")
        tables.append(both.select("gram", F.coalesce("n", F.lit(1)).alias("n"),
                                  (F.coalesce("gain", F.lit(0.0)) + F.coalesce("back", F.lit(0.0))).alias("gain")))
    table = tables[0]
    for other in tables[1:]:
        table = _stored(table.unionByName(other))
    # The smallest power of two such that n-grams at least so frequent fit the bound.
    size = F.floor(F.log2("n"))
    least, held = 64, 0
    for power, n in sorted(table.groupBy(size).count().collect(), reverse=True):
        held += n
        if held > frequent:
            break
        least = power
    often = table.where(size >= least).select("gram", F.col("gain").cast("float")).toArrow().sort_by("gram")
    usual = seen[order].agg(F.sum(F.col("n") * F.log2("p")) / F.sum("n")).first()[0]
    model = Model(order, known, single, often["gram"].to_numpy(), often["gain"].to_numpy(),
                  -np.log2(ids) if usual is None else usual)
    return model, table.where(size < least).select("gram", "gain")


def perplexities(texts: DataFrame, model: Model, rare: DataFrame) -> DataFrame:
    """``text_key`` (``xxhash64`` of the text) and ``perplexity`` per word of each different text.

    ``texts`` has the columns ``text_key`` and ``text``. Each text adds up its frequent
    n-grams at once; the others are joined with the ``rare`` ones of the model. A text
    that occurs many times is summed as often and divided by that number.
    """
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = sent.value
        for batch in batches:
            out: list[tuple[np.ndarray, ...]] = []
            for key, text in zip(batch.column(0).to_numpy(), batch.column(1)):
                ids = word_ids(text.as_py() or "", m.vocabulary)
                bits = m.single[grams(ids, 1, m.order)].sum()
                held, times = np.unique(np.concatenate([grams(ids, n, m.order) for n in range(2, m.order + 1)]),
                                        return_counts=True)
                if len(m.frequent):
                    place = np.minimum(np.searchsorted(m.frequent, held), len(m.frequent) - 1)
                    found = m.frequent[place] == held
                    bits += (m.gains[place[found]] * times[found]).sum(dtype=np.float64)
                    held, times = held[~found], times[~found]
                # A text's own row has a negative n-gram, which spreads such rows and meets no other.
                own = np.int64(key) | np.int64(-1 << 63)
                out.append((np.append(held, own), np.full(len(held) + 1, key), np.append(times, len(ids) + 1),
                            np.append(np.zeros(len(held)), bits)))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)],
                                                 ["gram", "text_key", "n", "bits"])

    parts = texts.select("text_key", "text").mapInArrow(look_up, "gram long, text_key long, n long, bits double")
    own = F.col("gram") < 0
    joined = parts.join(rare, "gram", "left").where(own | F.col("gain").isNotNull())
    sums = joined.groupBy("text_key").agg(
        F.sum(F.when(own, F.col("bits")).otherwise(F.col("n") * F.col("gain"))).alias("bits"),
        F.sum(F.when(own, F.col("n"))).alias("words"), F.count(F.when(own, 1)).alias("copies"))
    surprise = -(F.col("bits") / F.col("copies") + model.usual * PRIOR_WORDS)
    return sums.select("text_key", F.pow(2.0, surprise / (F.col("words") / F.col("copies") + PRIOR_WORDS)).alias("perplexity"))


def assess(documents: DataFrame, labels: DataFrame, columns: list[str] | None = None, quantile: float = 0.995,
           margin: float = 1.5, held_out: int = 5) -> DataFrame:
    """Rate every document by a model of all documents whose label ``quality`` is 1.

    ``documents`` has ``doc_id``, ``text`` and ``lang``. Returns one row for each of its
    rows: ``doc`` (a struct of the named columns, by default all), ``perplexity``,
    ``lowest``, ``highest`` and ``keep``. The bounds are quantiles over the trusted
    texts of the language, widened by ``margin``: text may be too odd, and also too
    predictable, as when words repeat. A model knows its own training text too well,
    so one in ``held_out`` trusted texts is left out of it, and the upper bound comes from those.

    A null language is one of its own; languages without such text get the bounds of
    all languages together, and without any, everything is kept. Null and empty texts
    are rated as nearly typical text. Repeated rows are rated alike.
    """
    key = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")
    good = broadcast_below(_stored(labels.where(F.col("quality") == 1).select("doc_id").distinct()))
    trusted = documents.select("doc_id", "text", "lang").join(good, "doc_id", "left_semi")
    left_out = F.pmod("text_key", F.lit(held_out)) == 0
    model, rare = fit(trusted.select(key, "text").where(~left_out).select("text"))
    scores = broadcast_below(_stored(perplexities(documents.select(key, "text"), model, rare)))

    rated = trusted.select("lang", key).join(scores, "text_key")
    unseen = F.when(left_out, F.col("perplexity"))
    bounds = [(F.percentile_approx("perplexity", 1 - quantile, 10_000) / margin).alias("lowest"),
              (F.percentile_approx(unseen, quantile, 10_000) * margin).alias("highest")]
    by_language = _stored(rated.groupBy(F.col("lang").alias("of")).agg(*bounds))
    lowest, highest = rated.agg(*bounds).first()
    rows = documents.select(F.struct(*(F.col(f"`{c}`") for c in columns or documents.columns)).alias("doc"),
                            F.col("lang").alias("language"), key)
    return (rows.join(scores, "text_key").join(by_language, F.col("language").eqNullSafe(F.col("of")), "left")
            .select("doc", "perplexity",
                    F.coalesce("lowest", F.lit(0.0 if lowest is None else lowest)).alias("lowest"),
                    F.coalesce("highest", F.lit(float("inf") if highest is None else highest)).alias("highest"))
            .withColumn("keep", F.col("perplexity").between(F.col("lowest"), F.col("highest"))))
