"""Text operators against brute force, round trips or held-out rows; all texts are made up for the tests."""

import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillroll.llm import decontamination, language_id, licenses, mixing, near_duplicates, toxicity

DOCS = "doc_id long, text string"
ODD = [None, "", "  \n", "...", "word", "Ünïcode Ärger"]


def made_up(seed, count, length=40, words=300):
    pick = random.Random(seed)
    return [" ".join(f"w{pick.randrange(words)}" for _ in range(pick.randrange(1, length))) for _ in range(count)]


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not words:
        return 0
    parts = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark):
    long = " ".join(made_up(1, 30))
    texts = ODD + made_up(2, 40) + [long, long, long + " end", long.replace("w1 ", "w2 ", 1)]
    rows = list(enumerate(texts)) + [(3, texts[3])]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in
           near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, DOCS)).collect()}
    prints = [plain_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    assert got == {i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)}


def test_trie_join_finds_every_close_pair():
    pick = random.Random(3)
    keys = {pick.getrandbits(64) for _ in range(200)}
    keys |= {k ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for k in list(keys)[:100]}
    keys = np.array(sorted(keys), dtype=np.uint64)
    root = np.array([[0, len(keys), 0, len(keys), 0]])
    found = {frozenset(p) for a, b in near_duplicates.close_pairs(keys, root, 63, 3) for p in zip(a.tolist(), b.tolist())}
    want = {frozenset((a, b)) for a in range(len(keys)) for b in range(a)
            if (int(keys[a]) ^ int(keys[b])).bit_count() <= 3}
    assert found == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS + ", lang string, source string")
    items = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert decontamination.contamination(none, items).count() == 0
    assert mixing.mix(none).count() == 0
    assert language_id.predict_languages(none, language_id.fit_profiles(none)).count() == 0


def test_languages_of_unseen_texts(spark):
    words = {"aa": ["kato", "rilo", "mako", "tilo"], "bb": ["schur", "bracht", "gewelt", "nacht"]}
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choices(words[lang], k=12)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows + [(100 + i, t, None) for i, t in enumerate(ODD)], DOCS + ", lang string")
    profiles = language_id.fit_profiles(docs.where("doc_id < 40"))
    got = {r.doc_id: r for r in language_id.predict_languages(docs, profiles).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert [got[100 + i].lang_pred == "und" for i in range(len(ODD))] == [True] * 4 + [False] * 2
    assert all(0 <= r.score <= 1 for r in got.values())


def test_longer_texts_in_other_languages_go(spark):
    # Invented languages; the third one is never learned.
    words = {"aa": ["kato", "rilo", "mako", "tilo"], "bb": ["schur", "bracht", "gewelt", "nacht"], "cc": ["wyzg", "pfuj", "dqyx"]}
    pick = random.Random(4)
    rows = [(i, " ".join(pick.choices(words[lang], k=80)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    odd = [(100, " ".join(pick.choices(words["cc"], k=80)), None), (101, "wyzg pfuj", None), (102, "kato " * 80, None),
           (103, "wyzg" + " 12" * 200, "bb"), (104, None, "aa"), (105, "1 2", None)]
    docs = spark.createDataFrame(rows + odd, DOCS + ", lang string")
    got = language_id.in_learned_languages(docs, language_id.fit_profiles(docs.where("doc_id < 100")))
    assert {r.doc_id for r in got.collect()} == {*range(80), 101, 102, 103}
    assert language_id.in_learned_languages(docs.limit(0), language_id.fit_profiles(docs.limit(0))).count() == 0


def test_text_vectors_do_not_depend_on_pieces(monkeypatch):
    from tillroll.llm import letters
    texts = made_up(5, 5, 200) + ODD
    whole = language_id.text_vectors(texts)
    monkeypatch.setattr(letters, "PIECE", 100)
    # A cut falls between words, where both pieces keep the word's edge.
    cosine = (whole * language_id.text_vectors(texts)).sum(1) / np.maximum((whole ** 2).sum(1), 1)
    assert (cosine[:5] > 0.9).all()


def test_toxicity_of_held_out_texts(spark):
    # Invented stand-ins for insults.
    bad = ["zorkel", "blimfat", "grubnik"]
    pick = random.Random(6)
    rows = []
    for i, text in enumerate(made_up(7, 600)):
        toxic = i % 2
        rows.append((i, f"{text} {pick.choice(bad)} {pick.choice(bad)} w1" if toxic else text, "xx", toxic))
    docs = spark.createDataFrame(rows, DOCS + ", lang string, toxic int")
    model = toxicity.fit(docs.where("doc_id < 400"), docs.where("doc_id < 400").select("doc_id", "toxic"))
    held = toxicity.score_toxicity(docs.where("doc_id >= 400"), model).collect()
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in held) >= 0.95 * len(held)
    odd = model.score(ODD)
    assert ((0 <= odd) & (odd < 0.5)).all()
    # Labels without documents, and texts too long to learn from.
    untrained = toxicity.fit(docs.limit(0), docs.select("doc_id", "toxic"))
    assert toxicity.score_toxicity(docs.limit(3), untrained).where("score < 0.5").count() == 3
    longer = "w1 " * 200_000 + "zorkel blimfat"
    assert model.score([longer, longer[:-15]])[0] >= 0.5 > model.score([longer[:-15]])[0]


def test_toxicity_is_learned_from_every_labelled_text(spark):
    # Invented stand-ins for insults and harmless words; the second of each is missing in the texts that the network starts from.
    ids = spark.range(1200).withColumn("share", language_id.sampled_share(F.col("id"))).collect()
    words = [("ordinal", "plimsel"), ("zorkel", "kramfut")]
    rows = [(r.id, f"{text} {words[r.id % 2][r.share >= 0.3]} w1", "xx", r.id % 2) for r, text in zip(ids, made_up(13, 1200))]
    docs = spark.createDataFrame(rows, DOCS + ", lang string, toxic int").repartition(3)
    model = toxicity.fit(docs, docs.select("doc_id", "toxic"), per_class=100)
    scores = model.score([f"{text} {word}" for text in made_up(14, 50) for word in ("kramfut", "plimsel")])
    assert (scores[::2] >= 0.5).mean() >= 0.9 and (scores[1::2] < 0.5).mean() >= 0.9


@pytest.mark.parametrize("at_once, part", [(200_000, 2000), (20, 13)])
def test_contamination_matches_brute_force(spark, monkeypatch, at_once, part):
    monkeypatch.setattr(decontamination, "FINGERPRINTS_AT_ONCE", at_once)
    monkeypatch.setattr(decontamination, "WORDS_PER_PART", part)
    items = made_up(8, 6, 60) + ["w1 w2 w3", "W5", None, "", " ".join(["same"] * 14)]
    texts = made_up(9, 30, 80) + ODD + [f"w7 {items[0]} w8 {items[1]}", "same " * 30, f"{items[0]} " * 40, items[2][5:], "W1 w2, W3!"]
    words = lambda t: re.findall(r"[0-9a-z\x80-\U0010FFFF]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    want = {}
    for i, text in enumerate(texts):
        own, hit, found = words(text), set(), set()
        for item, other in enumerate(items):
            other = words(other)
            size = min(10, len(other))
            windows = {tuple(other[a:a + size]) for a in range(len(other) - size + 1)} if size else set()
            places = [a for a in range(len(own) - size + 1) if tuple(own[a:a + size]) in windows]
            found |= {item} if places else set()
            hit |= {a + b for a in places for b in range(size)}
        want[i] = (len(own), len(hit), sorted(found), bool(hit))
    got = decontamination.contamination(spark.createDataFrame(list(enumerate(texts)), DOCS),
                                        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()} == want


def test_repeated_passages_and_missing_ids(spark):
    passage = made_up(12, 1, 13)[0] + " one two three four five six seven eight nine ten"
    rows = [(1, f"{passage} " * 4000), (None, passage), (None, "clean"), (2, passage), (2, "clean too")]
    got = decontamination.contamination(spark.createDataFrame(rows, DOCS),
                                        spark.createDataFrame([(5, passage)], "item_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in got) == sorted(
        (i or 0, len(t.split()), 0 if "clean" in t else len(t.split())) for i, t in rows)


def test_raked_weights_meet_all_targets(spark):
    pick = random.Random(10)
    rows = [(i, text, pick.choice(["s1", "s1", "s1", "s2", None]), pick.choice(["en", "en", "fr"]))
            for i, text in enumerate(made_up(11, 500))] + [(1000 + i, t, "s2", "fr") for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows, DOCS + ", source string, lang string").withColumn("topic", F.col("doc_id") % 2)
    targets = {"lang": spark.createDataFrame([("en", 0.3), ("fr", 0.7)], "lang string, target double")}
    mixed = mixing.mix(docs, targets).where("tokens > 0")
    shares = {r.lang: r.s for r in mixed.groupBy("lang").agg(F.sum(F.col("tokens") * F.col("weight")).alias("s")).collect()}
    assert shares == pytest.approx({"en": 0.3, "fr": 0.7}, abs=1e-3)
    assert mixing.mix(docs).count() == len(rows)


def test_mixing_keeps_each_row_once(spark, monkeypatch):
    rows = [(1, "a b c", "s", None), (1, "a b c", "s", None), (None, "d e", None, "fr"), (2, None, "s", "fr")]
    docs = spark.createDataFrame(rows, DOCS + ", source string, lang string") \
        .withColumn("cell_lang", F.lit("x")).withColumn("weight", F.lit("y"))
    for most in (100, 0):
        monkeypatch.setattr(mixing, "CELLS_TO_BROADCAST", most)
        got = mixing.mix(docs)
        assert got.columns == ["doc_id", "text", "source", "lang", "cell_lang", "topic", "tokens", "weight", "probability", "sampled"]
        assert sorted((r.doc_id or 0, r.tokens) for r in got.collect()) == [(0, 2), (1, 3), (1, 3), (2, 0)]


def test_a_tiny_source_does_not_shrink_the_sample(spark):
    rows = [(i, "one two three four five six seven eight nine ten", f"s{i % 4 // 3}", ("en", "fr")[i % 5 // 4]) for i in range(2000)]
    tiny = [(5000, "one two", "s9", "en")]

    def kept(rows, **options):
        docs = spark.createDataFrame(rows, DOCS + ", source string, lang string")
        return {(r.source, r.lang): r.p for r in mixing.mix(docs, **options).groupBy("source", "lang")
                .agg(F.avg("probability").alias("p")).collect()}
    before, after = kept(rows), kept(rows + tiny)
    assert after.pop(("s9", "en")) == 1
    assert after == pytest.approx(before, abs=0.05) and min(before.values()) > 0.5
    half = kept(rows + tiny, share=0.5)
    sizes = {("s0", "en"): 1200, ("s0", "fr"): 300, ("s1", "en"): 400, ("s1", "fr"): 100}
    assert half[("s9", "en")] == 1
    assert sum(half[cell] * n for cell, n in sizes.items()) == pytest.approx(1000, rel=0.01)


def test_license_expressions():
    assert licenses.evaluate("MIT OR GPL-3.0-only AND BSD-3-Clause") == ({"mit", "gpl-3.0-only", "bsd-3-clause"}, True)
    assert licenses.evaluate("(MIT OR GPL-3.0-only) AND GPL-2.0-only")[1] is False
    assert licenses.evaluate("GPL-2.0-only WITH Classpath-exception-2.0") == ({"gpl-2.0-only"}, False)
    assert licenses.evaluate(") AND (") == (set(), False)


def test_license_tags_end_at_foreign_words():
    tag = "SPDX-License-Identifier:"
    assert licenses.scan(f"{tag} MIT and see the file")["labels"] == "mit"
    assert licenses.scan(f"{tag}\tGPL-2.0-only WITH Classpath-exception-2.0 */ OR MIT")["labels"] == "gpl-2.0-only"
    assert licenses.scan(f"{tag} (MIT OR Apache-2.0) isc {tag}\nMIT {tag} whatever")["labels"] == "apache-2.0,mit"
    assert licenses.tagged_expressions(f"{tag} mit " * 50_000) == ["mit"] * 50_000


def test_license_phrases_match_a_plain_search():
    pick = random.Random(13)
    parts = ["mit", "MIT", "license", "apache", "general", "public", "licenses", "é", "x-y", "\n", "4"]
    for _ in range(300):
        text = " ".join(pick.choices(parts, k=pick.randrange(25)))
        words = re.findall(r"[0-9a-z\x80-\U0010FFFF]+", text.lower())
        hits = [(i, label) for i in range(len(words)) for phrase, label in licenses.PHRASES.items()
                if words[i:i + len(phrase.split())] == phrase.split()]
        got = licenses.scan(text)
        assert (got["n_words"], got["n_base"], got["base_labels"]) == (len(words), len(hits), ",".join(sorted({h[1] for h in hits})))
        assert (got["first_word"], got["last_word"]) == ((hits[0][0], hits[-1][0]) if hits else (None, None))


def test_license_scan_of_phrases_and_tags():
    found = licenses.scan("The MIT-License, mit license; mit license.\nGNU General Public License")
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (11, 4, 1, 8)
    assert found["base_labels"] == "gpl,mit"
    tagged = licenses.scan("// SPDX-License-Identifier: Apache-2.0 OR MIT\nint main")
    assert (tagged["labels"], tagged["permissive"], tagged["score"]) == ("apache-2.0,mit", True, 1.0)
    assert licenses.scan("permit license")["n_base"] == 0
    assert [licenses.scan(t)["score"] for t in ODD] == [0] * len(ODD)
