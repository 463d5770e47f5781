"""Toxic documents found from document labels alone, down to the sentence.

Multiple-instance learning: a document is a bag of sentences. Each sentence gets
a probability from the words in it; noisy-or combines them (a document is toxic
unless every sentence is harmless). Only documents carry labels, and training
through the noisy-or moves the blame to the sentences that explain them.

A word is seen as itself and as its first letters, so inflected or unseen forms
of a known stem count too.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from math import exp, expm1, log1p

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHTS = 1 << 18
PREFIXES = (3, 4, 5, 6)
SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*|[.!?\n]+")
WORD = re.compile(r"\w+")
CACHED_WORDS = 150_000
SPANS = "array<struct<start:int,length:int,score:double>>"


def word_features(word: str) -> list[int]:
    """Places in the weight table for a lower-case word and its beginnings."""
    raw = word.encode("utf-8", "replace")
    return [zlib.crc32(raw, 1) % WEIGHTS, *(zlib.crc32(raw[:n]) % WEIGHTS for n in PREFIXES if len(raw) >= n)]


class Model:
    """Feature weights and the bias of a sentence without known words."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias
        self._table, self._words = weights.tolist(), {}

    def __getstate__(self):
        return self.weights, self.bias

    def __setstate__(self, state):
        self.__init__(*state)

    def _learn(self, words: set[str]) -> None:
        for word in words:
            self._words[word] = sum(self._table[f] for f in word_features(word))

    def score(self, text: str | None) -> tuple[float, list[dict]]:
        """The document's probability, and the sentences at 0.5 or more."""
        harmless, found = 0.0, []
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        for m in SENTENCE.finditer(text or ""):
            words = set(WORD.findall(m[0].lower()))
            new = words.difference(self._words)
            if new:
                self._learn(new)
            z = max(-700.0, min(700.0, self.bias + sum(map(self._words.__getitem__, words))))
            harmless -= log1p(exp(z)) if z < 30 else z
            if z >= 0:
                found.append({"start": m.start(), "length": m.end() - m.start(), "score": 1 / (1 + exp(-z))})
        return -expm1(harmless), found


def fit(texts: list[str | None], labels: list[int], steps: int = 150, rate: float = 0.1,
        penalty: float = 2e-4, min_documents: int = 3) -> Model:
    """Gradient descent (Adam) on the log loss of the noisy-or, on one machine.

    Words and beginnings found in fewer than ``min_documents`` documents get no
    weight: they could only explain the one text they are in. ``penalty`` draws
    the other weights to zero.
    """
    numbers: dict[str, int] = {}
    words, sentence_starts, bag_starts, bags = [], [], [], []
    for text, label in zip(texts, labels):
        sentences = [s for s in (set(WORD.findall(m.lower())) for m in SENTENCE.findall(text or "")) if s]
        if sentences:
            bag_starts.append(len(sentence_starts))
            bags.append(label)
            for s in sentences:
                sentence_starts.append(len(words))
                words += [numbers.setdefault(w, len(numbers)) for w in sorted(s)]
    weights, bias = np.zeros(WEIGHTS), -4.0
    if not bags:
        return Model(weights.astype(np.float32), bias)
    words, sentence_starts, bag_starts = map(np.asarray, (words, sentence_starts, bag_starts))
    bags = np.asarray(bags, float)
    per_word = [word_features(w) for w in numbers]
    feature = np.fromiter((f for fs in per_word for f in fs), np.int64)
    owner = np.repeat(np.arange(len(per_word)), [len(fs) for fs in per_word])
    documents_with = np.zeros(WEIGHTS)
    ends = np.append(sentence_starts, len(words))
    for first, last in zip(bag_starts, np.append(bag_starts[1:], len(sentence_starts))):
        used = np.unique(words[ends[first]:ends[last]])
        documents_with[np.unique(np.concatenate([per_word[w] for w in used]))] += 1
    common = documents_with[feature] >= min_documents
    feature, owner = feature[common], owner[common]
    sentence_of = np.repeat(np.arange(len(sentence_starts)), np.diff(np.append(sentence_starts, len(words))))
    bag_of = np.repeat(np.arange(len(bags)), np.diff(np.append(bag_starts, len(sentence_starts))))
    balance = np.where(bags == 1, 0.5 / max(1, bags.sum()), 0.5 / max(1, (1 - bags).sum()))
    mean, square = np.zeros(WEIGHTS + 1), np.zeros(WEIGHTS + 1)
    for step in range(1, steps + 1):
        word_weight = np.bincount(owner, weights[feature], len(per_word))
        z = np.clip(bias + np.add.reduceat(word_weight[words], sentence_starts), -30, 30)
        p = 1 / (1 + np.exp(-z))
        harmless = np.exp(np.add.reduceat(-np.logaddexp(0, z), bag_starts))
        pull = np.where(bags == 1, -harmless / np.maximum(1 - harmless, 1e-6), 1.0) * balance
        slope = pull[bag_of] * p
        by_word = np.bincount(words, slope[sentence_of], len(per_word))
        gradient = np.append(np.bincount(feature, by_word[owner], WEIGHTS), slope.sum())
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
        weights -= move[:-1]
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty / (np.sqrt(square[:-1] / (1 - 0.99**step)) + 1e-7), 0)
        bias -= move[-1]
    return Model(weights.astype(np.float32), float(bias))


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", max_rows: int = 3000, max_chars: int = 20_000) -> Model:
    """Fit on a bounded sample: at most ``max_rows`` documents of each label, none
    longer than ``max_chars``, chosen by a hash of their key.

    Rows with a null key or label are left out.
    """
    usable = labels.where(F.col(key).isNotNull()).select(key, F.col(label).cast("int").alias("label"))
    order = F.xxhash64(key)
    chosen = [usable.where(F.col("label") == value).orderBy(order, key).limit(max_rows) for value in (0, 1)]
    sample = (documents.select(key, F.col(text).alias("text")).where(F.length("text") <= max_chars)
              .join(F.broadcast(chosen[0].unionByName(chosen[1])), key)
              .orderBy(order, key, "text").limit(4 * max_rows).toPandas())
    return fit(sample["text"].tolist(), sample["label"].tolist())


def score_column(model: Broadcast[Model], text: Column) -> Column:
    """``score`` (0 to 1) and ``offending`` (start, length and score of the sentences
    at 0.5 or more, in characters) for each text. Null and empty texts score 0."""
    span = pa.struct({"start": pa.int32(), "length": pa.int32(), "score": pa.float64()})
    result = pa.struct({"score": pa.float64(), "offending": pa.list_(span)})

    @F.arrow_udf(f"score double, offending {SPANS}")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = (model.value.score(t.as_py()) for t in texts)
            yield pa.array([{"score": score, "offending": offending} for score, offending in found], result)

    return scores(text)
