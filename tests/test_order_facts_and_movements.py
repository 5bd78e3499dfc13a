"""The order fact table, segment movements and further analyses against their SQL statements."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck
from tillroll.operators.ordering import group_quantiles, place_within
from tillroll.plans import cohort, cube, delivery, facts, migration, repeat, reviews

CASES = [
    (facts.order_facts_query, facts.ORDER_FACTS_SQL),
    (migration.rfm_segment_migration_query, migration.RFM_SEGMENT_MIGRATION_SQL),
    (cohort.cohort_lifetime_value_query, cohort.COHORT_LIFETIME_VALUE_SQL),
    (delivery.buyer_state_flows_query, delivery.BUYER_STATE_FLOWS_SQL),
    (delivery.seller_handover_delays_query, delivery.SELLER_HANDOVER_DELAYS_SQL),
    (cube.sales_cube_query, cube.SALES_CUBE_SQL),
    (repeat.reorder_curve_query, repeat.REORDER_CURVE_SQL),
    (reviews.review_words_by_score_query, reviews.REVIEW_WORDS_BY_SCORE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck(folder, sql))


def test_joins_on_published_facts_do_not_shuffle_them(spark, small_dir):
    table = facts.order_facts_query(spark, small_dir)
    plan = table.join(table.groupBy("order_id").count(), "order_id").where("count > 1") \
        .hint("merge")._jdf.queryExecution().executedPlan().toString()
    assert "order_id" in plan and "Exchange hashpartitioning" not in plan


def test_words_split_and_count_once_per_review(spark):
    # Made-up review rows.
    rows = [("r1", "o1", 1, "Não, NÃO!", "não-chegou"), ("r1", "o1", 1, None, "épico CHEGOU"), ("r1", "o1", 1, None, "épico CHEGOU"),
            ("r2", "o1", 5, "chegou", ""), ("r3", "o2", None, "chegou", None), ("r2", "o2", 2, None, "9naóx")]
    found = reviews.review_words_by_score(spark.createDataFrame(
        rows, "review_id string, order_id string, review_score smallint, review_comment_title string, review_comment_message string"))
    assert {(r.word, r.low_reviews, r.other_reviews) for r in found.collect()} == {
        ("não", 1, 0), ("chegou", 1, 1), ("épico", 1, 0), ("naóx", 1, 0)}


def test_places_and_quantiles_within_groups(spark):
    rows = [(g, i) for g, n in (("a", 1), ("b", 3), ("c", 13), ("d", 25)) for i in range(n)]
    data = spark.createDataFrame(rows, "g string, i int").repartition(7)
    assert all(r.place == r.i + 1 for r in place_within(data, "g", [F.col("i").asc()]).collect())
    want = data.selectExpr("g", "i", "ntile(5) OVER (PARTITION BY g ORDER BY i DESC) AS part")
    got = group_quantiles(data, ["g"], [F.col("i").desc()], "part")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_recent_buyers_are_at_risk_only_while_observed(spark):
    # Made-up orders: one person returns after two days, one at once, one bought a day before the last order of all.
    orders = [("o1", "c1", 1), ("o2", "c2", 3), ("o3", "c3", 1), ("o4", "c4", 1), ("o5", "c5", 2)]
    purchases = spark.createDataFrame([(o, c, datetime(2018, 1, day)) for o, c, day in orders],
                                      "order_id string, customer_id string, order_purchase_timestamp timestamp_ntz")
    buyers = spark.createDataFrame([("c1", "p1"), ("c2", "p1"), ("c3", "p2"), ("c4", "p2"), ("c5", "p3")],
                                   "customer_id string, customer_unique_id string")
    rows = repeat.reorder_curve(purchases, buyers).orderBy("day").collect()
    assert [(r.day, r.at_risk, r.reordered) for r in rows] == [(0, 3, 1), (1, 2, 0), (2, 1, 1)]
    assert [r.reorder_share for r in rows] == pytest.approx([1 / 3, 1 / 3, 1])
    assert repeat.reorder_curve(purchases.limit(0), buyers).count() == 0


def test_one_order_is_one_row_of_facts(spark):
    day = datetime(2018, 1, 2)
    one = facts.order_facts(
        spark.createDataFrame([("o1", "c1", "delivered", day, day, day), ("o2", "cx", None, None, None, None)],
                              "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp_ntz, "
                              "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz"),
        spark.createDataFrame([("c1", "p1", "SP")], "customer_id string, customer_unique_id string, customer_state string"),
        spark.sql("SELECT 'o1' AS order_id, 's1' AS seller_id, 2.00 AS price, 1.00 AS freight_value FROM range(3) "
                  "UNION ALL SELECT 'o1', NULL, NULL, 1.00"),
        spark.sql("SELECT 'o1' AS order_id, 4.50 AS payment_value FROM range(2)"),
        spark.sql("SELECT 'o1' AS order_id, string(id) AS review_id, smallint(1 + id) AS review_score FROM range(2)"))
    rows = {r.order_id: tuple(r)[5:] for r in one.collect()}
    assert [float(x) for x in rows["o1"]] == [1, 4, 1, 9, 9, 0, 0, 1.5]
    assert [x if x is None else float(x) for x in rows["o2"]] == [None, 0, 0, 0, 0, None, None, None]
