"""Stages of the corpus pipeline over small rows; all texts are made up for the tests."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], DOCS)


def test_one_document_of_each_group_stays(spark):
    one, two, three = ("red boats sail past the old harbour wall", "nobody counted the seven grey geese",
                       "a clock that runs backwards is right twice")
    rows = [(5, one), (2, one), (2, one), (7, two), (8, two), (8, three), (9, three), (None, two), (4, "")]
    docs = documents(spark, rows)
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [
        (0, two), (2, one), (4, ""), (7, two), (8, three), (8, two)]


def test_mix_samples_every_row_once(spark):
    rows = [(i, "some words of a page") for i in range(20)] + [(3, "some words of a page"), (None, "more words"), (30, None)]
    got = corpus_pipeline.sample_mix(spark, documents(spark, rows), "").collect()
    assert sorted(r.doc_id for r in got if r.doc_id is not None) == sorted([*range(20), 3])


def test_leaked_passages_go(spark, tmp_path):
    passage = "what is the name of the river that flows past the castle"
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = documents(spark, [(1, f"it says: {passage.upper()}!"), (2, "the river flows past"), (None, "clean"), (4, None)])
    got = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id or 0 for r in got) == [0, 2, 4]


def test_whole_run_drops_each_kind_of_bad_document(spark, tmp_path):
    pick = random.Random(1)
    # Invented languages and insults.
    words = {"aa": ["kato", "rilo", "mako", "tilo", "sano", "lipo", "noka", "rami"],
             "bb": ["schurn", "brachtel", "gewelt", "nachtig", "krolten", "stumpfer", "zwirgen", "flachten"]}
    insults = ["zorkel", "blimfat", "grubnik"]
    passage = "what is the name of the river that flows past the castle"
    rows = []
    for i in range(600):
        lang = ("aa", "bb")[i % 2]
        text = " ".join(pick.choices(words[lang], k=40)) + f" nr{i} x{i * 7}"
        toxic = i % 3 == 0
        rows.append((i, text + (" " + " ".join(pick.choices(insults, k=3)) if toxic else ""), lang, int(toxic)))
    clean = {i for i, _, _, toxic in rows if not toxic}
    odd = [(1000, None), (1001, "123 ..."), (1002, rows[1][1]), (1003, f"{rows[2][1]} {passage}")]
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, lang, "web", len(t)) for i, t, lang, _ in rows]
                          + [(i, t, None, "web", 0) for i, t in odd], DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, toxic) for i, _, _, toxic in rows], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    got = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in got}
    assert len(kept) == len(got) and not kept & {i for i, _ in odd}
    assert len(kept - clean) <= 10 and len(kept) >= 0.8 * len(clean)
    assert all(r.lang == ("aa", "bb")[r.doc_id % 2] for r in got)
