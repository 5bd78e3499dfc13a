from decimal import Decimal as D
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.dates import elapsed_seconds
from tillroll.functions.exact import pct, ratio
from tillroll.operators.ordering import global_positions, quantile_score, tie_rank


def _one(spark, expr):
    return spark.range(1).select(expr.alias("v")).first().v


def test_pct_rounds_half_away_from_zero_exactly(spark):
    assert _one(spark, pct(F.lit(23), F.lit(160))) == D("14.38")
    assert _one(spark, pct(F.lit(-23), F.lit(160))) == D("-14.38")
    assert _one(spark, ratio(F.lit(D("100.00")), F.lit(20001), 2)) == D("0.00")
    assert _one(spark, pct(F.lit(1), F.lit(0))) is None
    assert _one(spark, pct(F.lit(None).cast("int"), F.lit(3))) is None


def _reference(n, d, s):
    q = Fraction(n, d) * 10 ** s
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    return D(sign * whole).scaleb(-s)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6)
                          .filter(lambda x: x != 0)), min_size=1, max_size=30))
def test_ratio_matches_exact_fractions(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, d long")
    want = [_reference(n, d, 2) for n, d in pairs]
    got = [r.v for r in df.select(ratio(F.col("n"), F.col("d"), 2).alias("v")).collect()]
    assert got == want
    as_text = [r.v for r in df.select(ratio("n", "d", 2).alias("v")).collect()]
    assert as_text == want


def test_elapsed_seconds_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        df = spark.createDataFrame([("2017-10-15 00:30:00", "2017-10-15 12:00:00")], "a string, b string")
        got = df.select(elapsed_seconds(F.col("a").cast("timestamp_ntz"),
                                        F.col("b").cast("timestamp_ntz")).alias("s")).first().s
        assert got == D("41400")
    finally:
        spark.conf.unset("spark.sql.session.timeZone")


def _values(n, ties):
    # made-up scores: many equal values and some NULLs
    return [(f"id{i:05d}", None if i % 17 == 0 else (i % ties)) for i in range(n)]


@pytest.mark.parametrize("n,ties,parts", [(7, 3, 1), (53, 2, 3), (2000, 5, 8), (1, 1, 2),
                                          (4, 4, 5)])
def test_ntile_matches_spark_window(spark, n, ties, parts):
    df = spark.createDataFrame(_values(n, ties), "id string, v int").repartition(parts)
    order = [F.col("v").desc_nulls_first(), F.col("id").asc()]
    ours = {r.id: r.s for r in quantile_score(df, order, "s").collect()}
    theirs = {r.id: r.s for r in df.select("id", F.ntile(5).over(Window.orderBy(*order))
                                          .alias("s")).collect()}
    assert ours == theirs


@pytest.mark.parametrize("n,ties,parts", [(60, 4, 3), (1500, 2, 8), (1, 1, 1)])
def test_rank_matches_spark_window(spark, n, ties, parts):
    df = spark.createDataFrame(_values(n, ties), "id string, v int").repartition(parts)
    ranked, count = tie_rank(df, "v", [F.col("v").desc_nulls_first()], [F.col("id").asc()])
    ours = {r.id: r.rank for r in ranked.collect()}
    w = Window.orderBy(F.col("v").desc_nulls_first())
    theirs = {r.id: r.rk for r in df.select("id", F.rank().over(w).alias("rk")).collect()}
    assert ours == theirs and count == n


def test_positions_are_a_permutation(spark):
    df = spark.createDataFrame(_values(999, 3), "id string, v int").repartition(7)
    ranked, n = global_positions(df, [F.col("v").asc_nulls_last(), F.col("id").asc()], "p")
    got = sorted((r.p, r.id) for r in ranked.collect())
    assert [p for p, _ in got] == list(range(n))
    expected = sorted(_values(999, 3), key=lambda r: (r[1] is None, r[1] or 0, r[0]))
    assert [i for _, i in got] == [i for i, _ in expected]


def test_bucket_sizes_differ_by_at_most_one(spark):
    df = spark.createDataFrame([(f"u{i}", 1) for i in range(23)], "id string, v int")
    sizes = [r["count"] for r in quantile_score(df, [F.col("v"), F.col("id")], "s")
             .groupBy("s").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 23


def test_a_heavy_tie_spreads_over_partitions(spark):
    # made-up scores: one value held by a third of 6,000 rows
    rows = [(f"id{i:05d}", -1 if i % 3 == 0 else i) for i in range(6000)]
    df = spark.createDataFrame(rows, "id string, v int").repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    try:
        ranked, n = global_positions(df, [F.col("v").asc(), F.col("id").asc()], "p")
        per_part = [r["count"] for r in ranked.where(F.col("v") == -1)
                    .groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert n == 6000 and sum(per_part) == 2000
    assert len(per_part) > 1 and max(per_part) < 2000


def test_ratio_keeps_more_than_six_places(spark):
    got = _one(spark, ratio(F.lit(D("-1.000000")), F.lit(3), 13, 38))
    assert got == D("-0.3333333333333")
    got = _one(spark, ratio("CAST(-1 AS DECIMAL(20,6))", "3", 13, 38))
    assert got == D("-0.3333333333333")


@pytest.mark.parametrize("n,ties,parts", [(1, 1, 1), (90, 3, 4), (1200, 7, 8)])
def test_percent_rank_matches_spark_window(spark, n, ties, parts):
    from tillroll.operators.ordering import global_rank
    df = spark.createDataFrame(_values(n, ties), "id string, v int").repartition(parts)
    ours = {r.id: (r.rank, r.percent_rank) for r in
            global_rank(df, "v", [F.col("v").desc_nulls_first()], [F.col("id").asc()]).collect()}
    w = Window.orderBy(F.col("v").desc_nulls_first())
    theirs = {r.id: (r.rk, r.pr) for r in
              df.select("id", F.rank().over(w).alias("rk"), F.percent_rank().over(w).alias("pr"))
              .collect()}
    assert ours == theirs
