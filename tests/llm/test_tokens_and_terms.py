"""Merge rounds, importance resampling and the source audit against plain versions."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from samplefunnel.llm import importance, merge_rounds, queries, source_terms

SCHEMA = "doc_id long, text string, lang string, source string, rank int, n long, term string, key string"
WORDS = "tree river stone cloud bread light house paper Straße élan musicality responsibilities 中文字符 a b2b".split()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(4)
    rows = [(i, " ".join(random.choice(WORDS, 1 + i % 70)), ("en", "de", None)[i % 3], f"s{i % 5}") for i in range(150)]
    rows += [(200 + i, rows[69][1], "en", "s1") for i in range(20)]
    rows += [(300, None, "en", "s2"), (301, "", "fr", "empty"), (302, "!!! \n 12 _", "fr", None), (303, "Only once here", "fr", "s1"),
             (304, "x" * 70_000 + " end", "en", "s3"), (305, "x" * 70_000 + " END", "en", "s4"), (306, "x" * 70_000 + "y", "en", "s4"),
             (307, "x" * 70_000, "en", "s3"), (308, "x" * 70_000 + "?", "en", "s3"), (309, "x" * 70_000, "en", "s1"),
             (310, "lorem ipsum " * 4000, "en", "s0"), (None, WORDS[0] * 3, "en", "s0"), (311, "<|endoftext|> Grüße \U0001f600\x00", "de", "s0"),
             (303, "Only once here", "fr", "s1")]
    return rows


def table(spark, rows):
    return spark.createDataFrame([(*row, 7, 7, "t", "k") for row in rows], SCHEMA)


@pytest.fixture
def folder(spark, rows, tmp_path):
    """Tables as the queries read them."""
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "Tree stone Tree, bread!"), (2, None), (3, "élan b2b")], "item_id long, text string") \
        .write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_merged_documents_equal_the_library(spark, folder, rows):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for row in rows:
        ids = library.encode(row[1] or "", add_special_tokens=False).ids
        text = library.decode(ids, skip_special_tokens=False)
        want.append((row[0], len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(text.encode()).hexdigest()))
    assert sorted(map(tuple, queries.merged_documents(spark, folder).collect()), key=str) == sorted(want, key=str)


def test_merge_rounds_equal_the_library_on_odd_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, own = Tokenizer.from_file(path), merge_rounds.MergeTokenizer(path)
    random = np.random.default_rng(1)
    letters = [*range(32, 127), *range(0x3B0, 0x3D0), 0x558, 0x20, 0x0A, 0x1C, 0x85, 0x3000, 0x1F600, 0x3FC3B]
    texts = ["".join(map(chr, random.choice(letters, 300))) for _ in range(100)]
    texts += ["", "aaaaaaa aaaa", " <|endoftext|><|endoftext|>\n\n x", "<|endoftext", "ab" * 150_000, "word " * 90_000, "don't  we'LL"]
    for text, ids in zip(texts, own.encode(texts)):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert own.decode(ids) == library.decode(want, skip_special_tokens=False)
    cut = random.integers(0, 50257, 3000)  # ids that end inside characters
    assert own.decode(cut.astype("<u4").tobytes()) == library.decode(cut.tolist(), skip_special_tokens=False)
    assert own.encode([]) == [] and own.encode([None]) == [b""] and own.decode(None) == ""


def test_checksums_of_short_long_and_overlapping_spans():
    random = np.random.default_rng(2)
    data = random.integers(0, 256, 300_000).astype(np.uint8)
    lengths = np.array([1, 2, 63, 64, 65, 127, 128, 129, 1000, 99_999, *random.integers(1, 500, 200)])
    starts = random.integers(0, 200_000, len(lengths))
    want = [zlib.crc32(data[a:a + n].tobytes()) for a, n in zip(starts, lengths)]
    assert importance.checksums(data, starts, lengths).tolist() == want


def plain_resampling(rows, target, longest, buckets, percent=10, min_words=20):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    s, t = (Counter(f for text in texts for f in features(text)[1]) for texts in ([r[1] for r in rows], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    out = []
    for key, text, *_ in rows:
        n_words, found = features(text)
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, found)) // len(found) if found else 0
        out.append([key, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), n_words])
    able = sorted((r for r in out if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return sorted(((*r[:4], ranks.get(r[0])) for r in out), key=str)


def test_resampling_equals_plain_version(spark, folder, rows):
    target = ["Tree stone Tree, bread!", None, "élan b2b"]
    assert sorted(map(tuple, queries.resampled_documents(spark, folder).collect()), key=str) == plain_resampling(rows, target, 1, 10_000)
    pairs = importance.resample(table(spark, rows), table(spark, [(1, t, "", "") for t in target]), percent=50, max_words=2, buckets=97)
    assert sorted(map(tuple, pairs.collect()), key=str) == plain_resampling(rows, target, 2, 97, 50)


def test_long_texts_are_weighed_in_parts(spark, rows, monkeypatch):
    import pyarrow as pa
    whole = list(importance._groups(pa.array([r[1] for r in rows]), 1))
    monkeypatch.setattr(importance, "BYTES_AT_ONCE", 50)
    parts = list(importance._groups(pa.array([r[1] for r in rows]), 1))
    count = lambda groups: sum(np.bincount(importance._features(texts, 1, 97)[0], minlength=97) for _, texts in groups)
    assert len(whole) == 1 and len(parts) > 100 and (count(whole) == count(parts)).all()


def test_resampling_without_rows(spark):
    none = table(spark, [])
    assert importance.resample(none, none).collect() == []
    assert importance.resample(table(spark, [(1, "a b", "", "")]), none, min_words=1, percent=100).first()["rank"] == 1


def plain_audit(rows, min_documents=3, top=200):
    documents, counts, groups = Counter(), defaultdict(Counter), set()
    for _, text, lang, source in rows:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        documents.update((lang or "", w) for w in set(words))
        counts[lang or "", source or ""].update(words)
        groups.add((lang or "", source or ""))
    out = []
    for lang, source in groups:
        kept = [w for (la, w), n in documents.items() if la == lang and n >= min_documents]
        group = {s: counts[lang, s] for la, s in groups if la == lang}

        def share(counted):
            total = sum(counted[w] for w in kept)
            return {w: 1 + 1_000_000_000 * (counted[w] + 1) // (total + len(kept)) for w in kept}

        p, whole = share(group[source]), share(sum(group.values(), Counter()))
        f = lambda a, b: (a - b) * (a - b) // b
        pairs = [(-sum(f(p[w], q[w]) for w in kept), other.encode()) for other in group if other != source for q in [share(group[other])]]
        found = [(-f(p[w], whole[w]), w.encode()) for w in kept if group[source][w] and p[w] > whole[w]]
        for part, items in (("pair", pairs), ("term", found)):
            out += [(lang, source, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(sorted(items))
                    if part == "pair" or i < top]
    return sorted(out)


def test_audit_equals_plain_version(spark, folder, rows, monkeypatch):
    want = plain_audit(rows)
    assert any(len(r[3]) == 70_000 for r in want)
    assert sorted(map(tuple, queries.source_differences(spark, folder).collect())) == want
    monkeypatch.setattr(source_terms, "COUNTS_AT_ONCE", 10)
    monkeypatch.setattr(source_terms, "CELLS_AT_ONCE", 10)
    assert sorted(map(tuple, source_terms.audit(table(spark, rows), 20, 2).collect())) == plain_audit(rows, 20, 2)


def test_audit_without_rows(spark):
    assert source_terms.audit(table(spark, [])).collect() == []
