"""What reports and loads share instead of computing it several times."""

import os

import pytest
from pyspark.sql import functions as F

from tillroll.functions.ids import packed, unpacked
from tillroll.operators import quarantine
from tillroll.operators.validate import unique_by_hash
from tillroll.plans import cohort, funnel, repeat
from tillroll.plans.reports import compute_results
from tillroll.schemas import TABLES


@pytest.mark.parametrize("few", [quarantine.FEW_HASHES, 0])
def test_repeated_rows_collapse(spark, monkeypatch, few):
    monkeypatch.setattr(quarantine, "FEW_HASHES", few)
    rows = spark.createDataFrame([("a", None), ("a", None), (None, "a"), ("b", "c"), ("b", "c"), ("b", "d")], "x string, y string")
    got = quarantine.collapse_repeats(rows, []).collect()
    assert sorted(map(tuple, got), key=str) == sorted([("a", None), (None, "a"), ("b", "c"), ("b", "d")], key=str)


def test_unique_keys_are_told_from_repeated_ones(spark):
    tables = {t: spark.createDataFrame([], s.schema) for t, s in TABLES.items()}
    tables["payments"] = spark.createDataFrame([("o", 1, "card", 1, None), ("o", 1, "voucher", 1, None)], TABLES["payments"].schema)
    tables["category_names"] = spark.createDataFrame([("a", "x"), (None, "x"), (None, "y")], TABLES["category_names"].schema)
    assert unique_by_hash(tables) == {t for t, s in TABLES.items() if s.key} - {"payments"}


def test_analyses_share_the_orders_of_persons(spark, odd_dir, tmp_path):
    results = compute_results(spark, odd_dir, str(tmp_path))
    assert "person_orders" in os.listdir(tmp_path)
    for name, query in {"funnel": funnel.order_funnel_query, "funnel_monthly": funnel.monthly_funnel_query,
                        "cohort_retention": cohort.cohort_retention_query, "repeat_rate": repeat.repeat_rate_query,
                        "repeat_intervals": repeat.repeat_intervals_query}.items():
        assert sorted(map(str, results[name].collect())) == sorted(map(str, query(spark, odd_dir).collect())), name


def test_packed_ids_are_short_and_equal_only_for_equal_text(spark):
    texts = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "0123456789abcdef" * 2 + "\n", "0123456789abcdef", "é", "", "\x00", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", packed(F.col("t")).alias("p"))
    got = rows.select("t", "p", unpacked(F.col("p")).alias("back")).collect()
    assert all(r.t == r.back for r in got) and len({r.p and bytes(r.p) for r in got}) == len(texts)
    assert len(got[0].p) == 16
