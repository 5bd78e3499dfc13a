"""Source divergence, rearranged texts and exact search against plain versions; all rows are made up for the tests."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm import divergence, fill_in_middle, top_k, utf8

ODD = [None, "", "  \n", "...", "Word", "Ünïcode ÄRGER é", "x" * 40, "日本語の長い文字列です " * 3, "a" * 16 + " " + "a" * 17 + " " + "a" * 8]


def plain_divergence(rows, least):
    def words(text):
        return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        counts[lang or "", source or ""].update(words(text))
        docs[lang or ""].update(set(words(text)))
    found = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        sources = sorted(s for la, s in counts if la == lang)

        def share(count):
            total = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // total for t in kept}
        p = {s: share(counts[lang, s]) for s in sources}
        q = share(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = {o: sum((p[s][t] - p[o][t]) ** 2 // (p[s][t] + p[o][t]) for t in kept) for o in sources if o != s}
            terms = {t: (p[s][t] - q[t]) ** 2 // (p[s][t] + q[t]) for t in kept if counts[lang, s][t] and p[s][t] > q[t]}
            for part, values, most in (("pair", pairs, None), ("term", terms, 10)):
                ranked = sorted(values.items(), key=lambda x: (-x[1], x[0].encode()))[:most]
                found |= {(lang, s, part, item, value, rank) for rank, (item, value) in enumerate(ranked, 1)}
    return found


@pytest.mark.parametrize("size", [8_000_000, 60])
def test_divergence_matches_plain_counts(spark, monkeypatch, size):
    monkeypatch.setattr(utf8, "SLICE_BYTES", size)
    monkeypatch.setattr(divergence, "COUNTS_PER_BLOCK", 40)
    monkeypatch.setattr(divergence, "ENTRIES_AT_ONCE", 20)
    pick = random.Random(1)
    terms = ["a", "bb", "Über", "straßenbahnhaltestelle", "straßenbahnhaltestellen", "eightlet", "ninelette", "日本", "z9z", *(f"w{chr(97 + i)}" for i in range(20))]
    rows = [(" ".join(pick.choices(terms, k=pick.randrange(30))), pick.choice(["en", "fr", None]), pick.choice("stuv"))
            for _ in range(150)] + [(t, lang, source) for t in ODD for lang, source in (("en", "s"), ("xx", None), ("xx", "y"))]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").withColumn("term", F.lit(1)).withColumn("n", F.lit("n"))
    got = {tuple(r) for r in divergence.source_divergence(docs, 3).collect()}
    assert got == plain_divergence(rows, 3)


def test_divergence_of_no_or_wordless_texts(spark):
    none = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(none).count() == 0
    wordless = spark.createDataFrame([("...", "en", "a"), (None, "en", "b"), ("1", "fr", "a")], none.schema)
    assert {tuple(r) for r in divergence.source_divergence(wordless).collect()} == {
        ("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)}


def test_shares_of_very_large_counts_are_exact():
    n, total = 7 * 10 ** 12, 9 * 10 ** 14
    assert divergence.probability(np.array([n]), total, 1000)[0] == 1 + 10 ** 9 * (n + 2) // (total + 2000)


@pytest.mark.parametrize("unit", ["tokens", "characters"])
@pytest.mark.parametrize("size", [8_000_000, 50])
def test_middles_are_cut_and_restored(spark, monkeypatch, unit, size):
    monkeypatch.setattr(utf8, "SLICE_BYTES", size)
    pick = random.Random(2)
    texts = ODD + ["has <S> inside", "<P>", "\U0001F600 é\U0001F600 a  b", "<S"] + [
        "".join(pick.choices("ab \né日\U0001F600", k=pick.randrange(60))) for _ in range(120)] + ["é word " * 20_000]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, form string")
    done = fill_in_middle.fill_in_middle(docs.union(docs.limit(1)), unit)
    assert done.columns == ["doc_id", "text", "n", "form", "prefix_chars", "middle_chars", "output"]
    done = done.withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    assert len(done) == len(texts) + 1
    for r in done:
        text = texts[r.doc_id] or ""
        h = [int(hashlib.sha256(f"42:{r.doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
        units = list(text) if unit == "characters" else re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        one, two = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
        prefix, middle, suffix = ("".join(units[a:b]) for a, b in ((0, one), (one, two), (two, None)))
        if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
            want = ("plain", None, None, text)
        elif h[3] % 100 < 80:
            want = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            want = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == (len(units), *want)
        assert r.restored == text
    assert {r.form for r in done} == {"plain", "spm", "psm"}


def test_places_in_bytes_and_characters_agree():
    text = "a é日b\U0001F600\U0001F600c"
    index = fill_in_middle.ExceptionIndex.of(np.frombuffer(text.encode(), dtype=np.uint8))
    places = np.array([len(text[:i].encode()) for i in range(len(text) + 1)])
    assert index.characters(places).tolist() == list(range(len(text) + 1))
    assert index.bytes(np.arange(len(text) + 1)).tolist() == places.tolist()


@pytest.mark.parametrize("size", [1, 1e5])
def test_search_matches_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(top_k, "NUMBERS_AT_ONCE", 600)
    monkeypatch.setattr(top_k, "PAIRS_AT_ONCE", 500)
    monkeypatch.setattr(top_k, "SAMPLE", 60)
    monkeypatch.setattr(top_k, "SPARSE", 0.6)
    random = np.random.default_rng(3)
    points = random.normal(size=(400, 40)) * size * np.linspace(2, 0.1, 40)
    points[50:90] = points[0]
    rows = [(i, p.tolist(), "x") for i, p in enumerate(points)] + [(7, points[7].tolist(), "x")]
    odd = [(1000, None, "x"), (1100, [], "x"), (1200, [float("nan")] * 40, "x"), (1300, [None] * 40, "x"), (1400, [1e300] * 40, "x"),
           (1500, [float("inf")] * 40, "x"), (None, rows[0][1], "x"), (1600, [1.0, 2.0], "x"), (1601, [-1.0, 0.5], "x"), (1700, [0.0] * 40, "x")]
    data = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    got = defaultdict(list)
    for r in top_k.top_k(data, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.rank, r.vec_id, r.score))
    whole = [(i, [int(np.floor(1024 * x)) for x in p]) for i, p, _ in rows + [odd[-3], odd[-2], odd[-1]]]
    for query, numbers in whole:
        if query % 10 == 0:
            scores = sorted((-sum(a * b for a, b in zip(numbers, other)), i) for i, other in whole if i != query and len(other) == len(numbers))
            assert got.pop(query) == [(rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert not got


def test_search_without_rows_or_queries(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<double>")
    one = spark.createDataFrame([(1, [1.0])], none.schema)
    assert top_k.top_k(none, F.lit(True)).count() == 0
    assert top_k.top_k(one, F.lit(False)).count() == 0
    assert top_k.top_k(one, F.lit(True)).count() == 0
