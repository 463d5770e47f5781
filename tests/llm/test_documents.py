"""Document operators against plain versions, on rows that the tests make."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from samplefunnel.llm import byte_bpe, components, html_text, packing, sharding, simhash, spans, toxicity, word_bpe

SCHEMA = "doc_id long, text string, fingerprint string, length string, row int"
WORDS = "tree river stone cloud bread light house paper music glass chair table winter summer garden engine".split()


def prose(seed, sentences, words=9):
    random = np.random.default_rng(seed)
    return " ".join(" ".join(random.choice(WORDS, words)).capitalize() + "." for _ in range(sentences))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "f", "n", 1) for i, t in rows], SCHEMA)


@pytest.fixture(scope="module")
def odd_rows():
    rows = [(i, prose(i, 1 + i % 9)) for i in range(60)]
    rows += [(100 + i, rows[7][1]) for i in range(30)]
    rows += [(200, None), (201, ""), (202, " \n\t "), (203, "one"), (203, "one"), (None, "no key here"), (None, None),
             (204, "x" * 50_000), (205, prose(5, 4000)), (206, "Grüße \U0001f600 中文\x00\x1c!"), (207, rows[7][1].upper())]
    return rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, odd_rows):
    got = simhash.near_duplicates(table(spark, odd_rows)).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in odd_rows]
    assert sorted(map(str, [(r["doc_id"], r["fingerprint"] % 2**64) for r in got])) == sorted(map(str, prints))
    group = {f: {f} for _, f in prints}
    for a in list(group):
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                both = group[a] | group[b]
                group.update(dict.fromkeys(both, both))
    first = {f: min((i for i, g in prints if g in group[f] and i is not None), default=None) for f in group}
    assert all(r["component_id"] == first[r["fingerprint"] % 2**64] for r in got)


@pytest.mark.parametrize("bits", [1, 4, 7])
def test_close_pairs_loses_none(spark, bits):
    random = np.random.default_rng(bits)
    base = random.integers(0, 2**63, 12).tolist()
    values = {b ^ sum(1 << int(i) for i in random.choice(64, n, replace=False)) for b in base for n in range(9)}
    values = [v - 2**64 if v >= 2**63 else v for v in values]
    got = {tuple(r) for r in simhash.close_pairs(spark.createDataFrame([(v,) for v in values], "fingerprint long"), bits).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= bits}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b")
    want = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {200: 200, 201: 200}
    assert {r["node"]: r["root"] for r in found.collect()} == want and found.count() == len(want)


def test_word_tokenizer_equals_its_library(odd_rows):
    words = word_bpe.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in [t for _, t in odd_rows] + ["It's 5½ <|endoftext|> ΑΣ İx ß", "é ́a x　y\x85z", "x​y"]:
        want = words.whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(words.ids(text), "<u4").tolist() == want


def test_packing(spark, odd_rows):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = table(spark, odd_rows).select("doc_id", F.explode(packing.pieces_column(F.col("text"), vocabulary, 128)).alias("p"))
    rows = packing.pack(pieces.select("doc_id", "p.*"), 128).collect()
    words, want = word_bpe.tokenizer(vocabulary), []
    for i, text in odd_rows:
        ids = words.ids(text) + b"\1\0\0\0"
        want += [(i, at // 512, at // 4, len(ids[at:at + 512]) // 4, zlib.crc32(ids[at:at + 512])) for at in range(0, len(ids), 512)]
    assert sorted(map(str, (tuple(r[:5]) for r in rows))) == sorted(map(str, want))
    bins = defaultdict(list)
    for r in rows:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in bins.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 128
    assert len(bins) <= 1.05 * sum(r["length"] for r in rows) / 128 + 1


def test_packing_where_nothing_fits_together(spark):
    pieces = spark.range(500).select("id", F.lit(70).alias("length"), F.lit(1).alias("bin")).repartition(9)
    packed = packing.pack(pieces, 128, pieces_at_once=40)
    assert packed.count() == 500 and packed.select("sequence_id").distinct().count() == 500


def test_shards_are_even_and_reproducible(spark, odd_rows):
    df = table(spark, odd_rows)
    place = lambda d: sorted(map(str, (tuple(r) for r in sharding.assign_shards(d, ["doc_id", "text"], 7).collect())))
    rows = sharding.assign_shards(df, ["doc_id", "text"], 7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[i]) for i in range(7)]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == len(odd_rows)
    assert place(df) == place(df.repartition(5))
    assert sharding.assign_shards(df.limit(0), ["doc_id"], 7).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 5, 17, 1000, 1025])
def test_permutation(spark, n):
    got = [r[0] for r in spark.range(n).select(sharding.permute(F.col("id"), n)).collect()]
    assert sorted(got) == list(range(n))
    if n >= 1000:
        assert sum(a == b for a, b in enumerate(got)) < 10 and abs(np.corrcoef(range(n), got)[0, 1]) < 0.15


def test_byte_tokenizer_round_trip(spark, odd_rows):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = table(spark, odd_rows).select("text", byte_bpe.encode_column(F.col("text"), ranks).alias("ids"))
    for text, raw, back in ids.select("text", "ids", byte_bpe.decode_column(F.col("ids"), ranks)).collect():
        assert np.frombuffer(raw, "<u4").tolist() == byte_bpe.encoding(ranks).encode_ordinary(text or "")
        assert back == (text or "").encode()


def test_text_parts_give_the_same_ids(odd_rows):
    encoding = byte_bpe.encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    for text in [t or "" for _, t in odd_rows] + ["ab  cd\n\n e's 12   x" * 90, " " * 500 + "x" * 500]:
        assert "".join(byte_bpe.parts(text, 30)) == text
        assert [i for p in byte_bpe.parts(text, 30) for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_repeated_passages_stay_once(spark):
    shared, other = prose(900, 5), prose(901, 4)
    rows = [(5, f"{prose(1, 3)} {shared} {prose(2, 2)}"), (9, f"{shared} {prose(3, 3)}"), (7, f"{prose(4, 2)}\n{shared}"),
            (8, f"{other} {other}"), (10, prose(6, 8)), (11, None), (12, ""), (13, "Yes. No. Yes."), (14, "Yes. No. Yes."),
            (None, "A short text that stands alone here with no key."), (20, prose(7, 1, 12)), (21, prose(7, 1, 12))]
    df = table(spark, rows)
    got = {r["doc_id"]: r["text"] for r in spans.remove_repeated_spans(df).collect()}
    want = dict(rows) | {9: prose(3, 3), 7: f"{prose(4, 2)}\n", 8: f"{other} ", 21: ""}
    assert got == want
    assert spans.remove_repeated_spans(df).columns == [*df.columns, "removed_runs"]
    assert spans.remove_repeated_spans(df.limit(0)).count() == 0


def test_long_passages_of_few_sentences_stay_once(spark):
    first, second = prose(910, 1, 30), prose(911, 1, 25)
    rows = [(1, f"{prose(1, 3)} {first} {second} {prose(2, 2)}"), (2, f"{prose(3, 2)} {first} {second} {prose(4, 3)}"),
            (3, f"{prose(5, 2)} and so {first} {second} {prose(6, 2)}"), (4, f"\n {prose(7, 1, 24)} {prose(8, 1)}"),
            (5, f"{prose(9, 2)} {prose(912, 1)} {prose(10, 2)}"), (6, f"{prose(11, 2)} {prose(912, 1)} {prose(12, 2)}")]
    got = {r["doc_id"]: r["text"] for r in spans.remove_repeated_spans(table(spark, rows)).collect()}
    assert got == dict(rows) | {2: f"{prose(3, 2)} {prose(4, 3)}", 3: f"{prose(5, 2)} and so {first} {prose(6, 2)}"}


def test_toxicity_from_document_labels(spark):
    """The offending word is made up for the test."""
    random = np.random.default_rng(3)
    rows, labels = [], []
    for i in range(300):
        bad = i % 3 == 0
        sentence = f" You are a {random.choice(['grobnik', 'grobnika', 'grobniku'])} {random.choice(WORDS)}." if bad else ""
        rows.append((i, f"{prose(i, 4)}{sentence} {prose(1000 + i, 3)}"))
        labels.append((i, int(bad)))
    df, marks = table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.train(df, marks.where("doc_id % 5 <> 0"))
    for i, text in rows:
        if i % 5 == 0:
            score, found = model.score(text)
            assert (score >= 0.5) == (i % 3 == 0)
            assert all("grobnik" in text[f["start"]:f["start"] + f["length"]] for f in found)
    assert model.score("So you are grobnikom.")[0] >= 0.5
    assert model.score(None) == model.score("") == (0.0, [])
    assert toxicity.train(df.limit(0), marks.limit(0)).score("anything")[0] < 0.5
    scored = df.select(toxicity.score_column(spark.sparkContext.broadcast(model), F.col("text"))["score"].alias("s"))
    assert scored.where("s between 0 and 1").count() == len(rows)


def test_visible_text():
    page = """<!DOCTYPE html><head><title>T</title><style>.x{display:none}</style></head><h1>Big  <i>ti</i>tle</h1>
        <p>One<p>Two &amp;<br>three<span class=x>no</span><ul><li>a<li>b<ol><li>c<li>d</ol></ul>
        <table><tr><th>Name<th>Count<tr><td>Apples<td>3<tr><td colspan=2>all of them</table>
        <pre>  x  y</pre><div hidden>no</div><script>if (a < b) no()</script><p style="visibility: hidden">no"""
    assert html_text.visible_text(page) == "\n".join([
        "Big title", "", "One", "", "Two &", "three", "", "- a", "- b", "  1. c", "  2. d", "", "Name    Count",
        "Apples  3", "all of them", "", "  x  y"])
    assert html_text.visible_text(None) is None and html_text.visible_text("") == ""
    assert html_text.visible_text("a < b <b") == "a < b"
    assert html_text.visible_text("<div>" * 5000 + "deep" + "<table><td>" * 900 + "x").split() == ["deep", "x"]


def test_quotes_count_only_where_a_value_begins():
    page = "<p title=it's>Hello</p><p>World's end</p><p title='a>b' data-x=\"c>d\">last</p><p title = 'x' alt=o'hidden>shown</p>"
    assert html_text.visible_text(page).split("\n") == ["Hello", "", "World's end", "", "last", "", "shown"]


def test_unseen_elements_stay_unseen_at_any_depth():
    deep = "<div>" * 2000
    page = (f"{deep}a<script>var x = '<b>';</script>b<div hidden>no<div>no</div>no</div>c<style>.y{{display:none}}</style>"
            "<span class=y>no<br>no</span>d<p hidden>no<div>e</div><i style='visibility:hidden'>no</i>f") + "</div>" * 2000 + "g"
    assert html_text.visible_text(page).split() == ["abcd", "e", "f", "g"]


def test_many_near_copies_give_few_links(spark, monkeypatch):
    random = np.random.default_rng(3)
    flips = {sum(1 << int(b) for b in random.choice(24, 2, replace=False)) for _ in range(2000)}
    near = {(1 << 40) ^ f for f in flips} | {(5 << 50) ^ 3 << i for i in range(30)}
    values = sorted(near | set(random.integers(0, 2**62, 300).tolist()))
    fingerprints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    every = simhash.close_pairs(fingerprints)
    groups = lambda pairs: sorted(map(tuple, components.connected_components(pairs, "a", "b").collect()))
    want, n_pairs = groups(every), every.count()
    for block in (4096, 40):  # in one block, and in several
        monkeypatch.setattr(simhash, "BLOCK", block)
        links = simhash.close_links(fingerprints)
        assert links.exceptAll(every).count() == 0 and groups(links) == want
        assert links.count() < (n_pairs / 5 if block == 4096 else n_pairs)
