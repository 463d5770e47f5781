"""The quality model against a plain Kneser-Ney version, and the whole pipeline."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from samplefunnel.llm import language_model as lm

from .test_documents import prose


def plain_model(sequences, order, ids):
    """Probability of a word (last of an n-gram) after the words before it, by the recursive definition."""
    counts = {order: Counter(s[i:i + order] for s in sequences for i in range(len(s) - order + 1))}
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(g[1:] for g in counts[n + 1])
    discounts, contexts = {}, {}
    for n, c in counts.items():
        of = Counter(c.values())
        y = of[1] / (of[1] + 2 * of[2]) if of[1] else 0.5
        discounts[n] = [0] + [min(max(i - (i + 1) * y * of[i + 1] / of[i], 0.05), i - 0.05) if of[i] else 0.5 * i for i in (1, 2, 3)]
        contexts[n] = defaultdict(list)
        for g, k in c.items():
            contexts[n][g[:-1]].append(k)

    def p(gram):
        if not gram:
            return 1 / ids
        n, around = len(gram), contexts[len(gram)].get(gram[:-1])
        if not around:
            return p(gram[1:])
        d, k = discounts[n], counts[n][gram]
        return max(k - d[min(k, 3)], 0) / sum(around) + sum(d[min(k, 3)] for k in around) / sum(around) * p(gram[1:])

    return p


@pytest.mark.parametrize("order,frequent", [(2, 0), (2, 1 << 20), (3, 0), (3, 60)])
def test_perplexities_equal_the_definition(spark, order, frequent):
    texts = [prose(i, 3) for i in range(12)] + [None, "", "ÉTÉ, 12 中文!", prose(1, 3)]
    others = [None, "", "tree", prose(1, 3), prose(1, 3), prose(50, 4) + " qqq ZZZ 77 !!", "the the the the", "中文" * 30]
    model, rare = lm.fit(spark.createDataFrame([(t,) for t in texts], "text string"), order, 30, frequent)
    assert len(model.frequent) <= frequent and len(model.vocabulary) == 30

    def framed(text):
        return (lm.BEGIN,) * (order - 1) + tuple(lm.word_ids(text or "", model.vocabulary).tolist()) + (lm.END,)

    p = plain_model([framed(t) for t in texts], order, lm.FIRST_WORD + 30)

    def bits(text):
        s = framed(text)
        return [-math.log2(p(s[i:i + order])) for i in range(len(s) - order + 1)]

    usual = np.mean([b for t in texts for b in bits(t)])
    rows = spark.createDataFrame(list(enumerate(others)), "i int, text string").withColumn("text_key", F.xxhash64("text"))
    got = {r["i"]: r["perplexity"] for r in rows.join(lm.perplexities(rows, model, rare), "text_key").collect()}
    for i, text in enumerate(others):
        b = bits(text)
        assert math.isclose(got[i], 2 ** ((sum(b) + usual * lm.PRIOR_WORDS) / (len(b) + lm.PRIOR_WORDS)), rel_tol=1e-4), text


def test_words(monkeypatch):
    text = "Été à la mer -- 12 trees,\tand 中文 (x).\n" * 40
    hashes, shapes = lm.words(text)
    plain = re.findall(r"[\u4e00-\u9fff]|[^\W_]+|[^\w\s]+", text)
    assert len(plain) == len(hashes) == len(shapes)
    assert len(set(zip(plain, hashes.tolist()))) == len(set(plain)) == len(set(hashes.tolist()))
    monkeypatch.setattr(lm, "CHARS_AT_ONCE", 50)
    assert all(map(np.array_equal, lm.words(text), (hashes, shapes)))
    assert len(lm.words("x" * 120)[0]) == 3  # a run longer than a part is cut


def fluent(seed, sentences):
    """Prose in which no word follows itself within two words."""
    words = []
    for word in prose(seed, sentences).split():
        if word.strip(".").lower() not in [w.strip(".").lower() for w in words[-2:]]:
            words.append(word)
    return " ".join(words)


def test_filter_keeps_prose_and_rejects_noise(spark):
    random = np.random.default_rng(0)
    noise = ["".join(map(chr, random.integers(33, 127, 600))) for _ in range(5)]  # made-up junk
    noise += [" ".join([word] * 300) for word in fluent(1, 1).split()[:5]]
    rows = [(i, fluent(i, 2 + i % 9), "en" if i % 2 else None, 0.5) for i in range(200)]
    rows += [(500 + i, t, "en", 0.5) for i, t in enumerate(noise)]
    rows += [(600, None, "en", 0.5), (601, "", "xx", 0.5), (602, None, None, None), (None, fluent(3, 5), "en", None), (7, fluent(7, 9), "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, perplexity double")
    labels = spark.createDataFrame([(i, 1) for i in range(0, 200, 3)] + [(500, 0), (None, 1), (0, 1)], "doc_id long, quality int")
    kept = lm.assess(docs, labels).where("keep").select("doc.*")
    assert kept.dtypes == docs.dtypes
    assert sorted(map(str, kept.collect())) == sorted(map(str, docs.where("doc_id is null or doc_id not between 500 and 599").collect()))
    assert lm.assess(docs, labels.limit(0)).where("keep").count() == len(rows)
    assert lm.assess(docs.limit(0), labels).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    import corpus_pipeline

    rows = [(None, prose(1, 9)), (None, prose(2, 9)), (None, prose(3, 9)), (7, prose(3, 9)), (9, prose(3, 9)),
            (4, prose(4, 9)), (4, prose(4, 9)), (4, prose(4, 9)), (4, prose(5, 9)), (None, prose(6, 9)), (None, prose(6, 9))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = [(None, prose(1, 9)), (None, prose(2, 9)), (7, prose(3, 9)), (4, prose(4, 9)), (4, prose(5, 9)), (None, prose(6, 9))]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, want)) and kept.dtypes == docs.dtypes


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pipeline(spark, folder):
    import corpus_pipeline

    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root)
        assert after.columns == docs.columns and after.dtypes == docs.dtypes, name
    packed = corpus_pipeline.run(spark, root)
    assert 0 < packed.select("doc_id").distinct().count() < before
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 4096").count() == 0
