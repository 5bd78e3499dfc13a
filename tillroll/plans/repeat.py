"""Repeat purchasing: the time between a person's consecutive orders.

* :func:`order_gaps` attaches to every dated order the person's previous
  order time and the elapsed days. The previous order is found through global
  positions and an equi-join on ``position - 1``
  (:func:`tillroll.operators.ordering.previous_in_order`), so one person with
  a very large share of all orders is still spread over many tasks.
* :func:`repeat_intervals` summarises the gaps: count, buyers, exact mean,
  exact median, minimum and maximum, in days rounded half away from zero.
* :func:`reorder_curve` is the share of persons who have ordered again by any day after
  their first order, with recent buyers at risk only as long as they were observed.
* :func:`repeat_rate` is the share of persons with more than one order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import elapsed_seconds
from tillroll.functions.exact import pct, ratio
from tillroll.operators.customers import person_orders
from tillroll.operators.ordering import event_gaps, global_positions, place_within
from tillroll.plans import sqltext as q
from tillroll.sources.tables import Tables

DAY_SECONDS = 86400


def order_gaps(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Every dated order with the person's previous order time and the gap in days."""
    return gaps_between(person_orders(purchases, buyers, "order_purchase_timestamp"))


def gaps_between(orders: DataFrame) -> DataFrame:
    """:func:`order_gaps` from orders that already have their person."""
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull()) \
        .select("customer_unique_id", "order_id", "order_purchase_timestamp")
    gaps = event_gaps(dated, "customer_unique_id", "order_purchase_timestamp", "order_id")
    return gaps.select(
        "customer_unique_id", "order_id", "order_purchase_timestamp",
        F.col("prev_order_purchase_timestamp").alias("prev_order_ts"), "days_since_prev")


def gap_seconds(gaps: DataFrame) -> DataFrame:
    """The gaps alone, as exact seconds."""
    return gaps.where(F.col("prev_order_ts").isNotNull()).select(
        "customer_unique_id", "order_id",
        elapsed_seconds("prev_order_ts", "order_purchase_timestamp").alias("seconds"))


def repeat_intervals(gaps: DataFrame) -> DataFrame:
    """One row of gap statistics; every gap weighs once."""
    ranked, n = global_positions(gap_seconds(gaps),
                                 [F.col("seconds").asc(), F.col("order_id").asc()], "__pos")
    lo, hi = (n - 1) // 2, n // 2
    middle = ranked.where(F.col("__pos").isin(sorted({lo, hi}))).agg(
        F.sum(F.when(F.col("__pos") == lo, F.col("seconds")))
        + F.sum(F.when(F.col("__pos") == hi, F.col("seconds")))).scalar()
    stats = ranked.agg(
        F.count(F.lit(1)).alias("repeat_orders"),
        F.count_distinct("customer_unique_id").alias("repeat_buyers"),
        F.sum("seconds").alias("total"),
        F.min("seconds").alias("low"),
        F.max("seconds").alias("high"))
    day = str(DAY_SECONDS)
    return stats.withColumn("middle_sum", middle).select(
        F.col("repeat_orders").cast("bigint"), F.col("repeat_buyers").cast("bigint"),
        ratio("total", f"repeat_orders * {day}", 1)
        .cast("decimal(20,1)").alias("avg_days_between_orders"),
        ratio("middle_sum", f"2 * {day}", 1).cast("decimal(20,1)")
        .alias("median_days_between_orders"),
        ratio("low", day, 1).cast("decimal(20,1)").alias("min_days"),
        ratio("high", day, 1).cast("decimal(20,1)").alias("max_days"))


def approx_repeat_gap_median(gaps: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact gap count and a median with rank error at most 1/accuracy."""
    days = gaps.where(F.col("prev_order_ts").isNotNull())
    return days.agg(
        F.count(F.lit(1)).cast("bigint").alias("repeat_orders"),
        F.percentile_approx("days_since_prev", 0.5, accuracy).cast("double")
        .alias("approx_median_days"))


def repeat_rate(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Share of persons (with any order, dated or not) with more than one order."""
    # Order ids are unique after deduplication, so rows per person are distinct orders.
    per_person = person_orders(purchases, buyers).groupBy("customer_unique_id") \
        .agg(F.count(F.lit(1)).alias("orders"))
    return rate_of_persons(per_person)


def rate_of_persons(per_person: DataFrame) -> DataFrame:
    """:func:`repeat_rate` from the number of ``orders`` of each person."""
    return per_person.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_users"),
        F.count_if(F.col("orders") > 1).cast("bigint").alias("repeat_users")) \
        .withColumn("repeat_rate_pct", pct("`repeat_users`", "`total_users`"))


# ---------------------------------------------------------------- jobs


def _orders(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return (t.rows("purchases", "order_id", "customer_id", "order_purchase_timestamp"),
            t.rows("buyers", "customer_id", "customer_unique_id"))


def order_gaps_query(spark: SparkSession, folder: str) -> DataFrame:
    return order_gaps(*_orders(spark, folder))


def repeat_intervals_query(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_intervals(order_gaps_query(spark, folder))


def approx_repeat_gap_median_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_repeat_gap_median(order_gaps_query(spark, folder))


def repeat_rate_query(spark: SparkSession, folder: str) -> DataFrame:
    return repeat_rate(*_orders(spark, folder))


# ---------------------------------------------------------------- SQL statements

_DATED = f"""
SELECT b.customer_unique_id, p.order_id, p.order_purchase_timestamp
FROM {q.distinct_table('purchases')} p JOIN {q.distinct_table('buyers')} b
  ON p.customer_id = b.customer_id
WHERE p.order_purchase_timestamp IS NOT NULL
"""

ORDER_GAPS_SQL = f"""
WITH o AS ({_DATED}),
l AS (SELECT *, lag(order_purchase_timestamp) OVER (
        PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS prev
      FROM o)
SELECT customer_unique_id, order_id, order_purchase_timestamp, prev AS prev_order_ts,
       CAST(epoch_us(order_purchase_timestamp) - epoch_us(prev) AS DOUBLE) / 86400000000
         AS days_since_prev
FROM l
"""

REPEAT_INTERVALS_SQL = f"""
WITH g AS (SELECT customer_unique_id,
                  epoch_us(order_purchase_timestamp) - epoch_us(prev_order_ts) AS s
           FROM ({ORDER_GAPS_SQL}) WHERE prev_order_ts IS NOT NULL),
m AS (SELECT s, row_number() OVER (ORDER BY s) - 1 AS pos, count(*) OVER () AS n FROM g),
med AS (SELECT sum(s) FILTER (WHERE pos = (n - 1) // 2) + sum(s) FILTER (WHERE pos = n // 2)
          AS ms FROM m),
a AS (SELECT count(*) AS c, count(DISTINCT customer_unique_id) AS buyers, sum(s) AS total,
             min(s) AS lo, max(s) AS hi FROM g)
SELECT CAST(c AS BIGINT) AS repeat_orders, CAST(buyers AS BIGINT) AS repeat_buyers,
       {q.ratio('total', 'c * 86400000000', 1)} AS avg_days_between_orders,
       {q.ratio('ms', '2 * 86400000000', 1)} AS median_days_between_orders,
       {q.ratio('lo', '86400000000', 1)} AS min_days,
       {q.ratio('hi', '86400000000', 1)} AS max_days
FROM a, med
"""

REPEAT_RATE_SQL = f"""
WITH u AS (SELECT b.customer_unique_id, count(DISTINCT p.order_id) AS orders
           FROM {q.distinct_table('purchases')} p JOIN {q.distinct_table('buyers')} b
             ON p.customer_id = b.customer_id GROUP BY 1),
a AS (SELECT count(*) AS total_users, count(*) FILTER (WHERE orders > 1) AS repeat_users FROM u)
SELECT CAST(total_users AS BIGINT) AS total_users, CAST(repeat_users AS BIGINT) AS repeat_users,
       {q.pct('repeat_users', 'total_users')} AS repeat_rate_pct
FROM a
"""


def reorder_curve(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """``day, at_risk, reordered, reorder_share``: who has ordered again by any day after their first order.

    A person with one order is at risk up to the latest order of all, and is not counted as lost before:
    the share is one minus the Kaplan-Meier estimate of not having returned. Only dated orders count.
    """
    dated = person_orders(purchases.where(F.col("order_purchase_timestamp").isNotNull()), buyers, "order_purchase_timestamp")
    placed = place_within(dated, "customer_unique_id", [F.col("order_purchase_timestamp").asc(), F.col("order_id").asc()])
    latest = dated.agg(F.max("order_purchase_timestamp")).scalar()
    waits = placed.where(F.col("place") <= 2).groupBy("customer_unique_id").agg(
        F.min("order_purchase_timestamp").alias("first"), F.max("order_purchase_timestamp").alias("second"),
        F.count(F.lit(1)).alias("orders")) \
        .select((F.col("orders") == 2).alias("ended"), F.floor(
            elapsed_seconds("first", F.when(F.col("orders") == 2, F.col("second")).otherwise(latest)) / 86400).cast("int").alias("day"))
    days = waits.groupBy("day").agg(F.count(F.lit(1)).alias("waits"), F.count_if("ended").alias("reordered"))
    every = days.agg(F.max("day").alias("last")).where(F.col("last").isNotNull()) \
        .select(F.explode(F.sequence(F.lit(0), F.col("last"))).alias("day"))
    # One row per day from here on, so a window over all of them is small.
    onward = Window.partitionBy(F.lit(0)).orderBy("day")
    return every.join(days, "day", "left").fillna(0, ["waits", "reordered"]) \
        .withColumn("at_risk", F.sum("waits").over(onward.rowsBetween(0, Window.unboundedFollowing))) \
        .select("day", "at_risk", "reordered",
                (1 - F.product(1 - F.col("reordered") / F.col("at_risk")).over(onward)).alias("reorder_share"))


def reorder_curve_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reorder_curve(t.rows("purchases", "order_id", "customer_id", "order_purchase_timestamp"),
                         t.rows("buyers", "customer_id", "customer_unique_id"))


REORDER_CURVE_SQL = f"""
WITH o AS (SELECT b.customer_unique_id AS person, p.order_purchase_timestamp AS ts,
                  row_number() OVER (PARTITION BY b.customer_unique_id ORDER BY p.order_purchase_timestamp) AS k,
                  max(p.order_purchase_timestamp) OVER () AS latest
           FROM {q.distinct_table('purchases')} p JOIN {q.distinct_table('buyers')} b USING (customer_id)
           WHERE p.order_purchase_timestamp IS NOT NULL),
w AS (SELECT count(*) = 2 AS ended, (epoch_us(CASE WHEN count(*) = 2 THEN max(ts) ELSE max(latest) END)
                                     - epoch_us(min(ts))) // 86400000000 AS day
      FROM o WHERE k <= 2 GROUP BY person),
d AS (SELECT CAST(unnest(generate_series(0, (SELECT max(day) FROM w))) AS INTEGER) AS day),
r AS (SELECT d.day, (SELECT count(*) FROM w WHERE w.day >= d.day) AS at_risk,
             (SELECT count(*) FROM w WHERE w.day = d.day AND ended) AS reordered FROM d)
SELECT day, at_risk, reordered, 1 - product(1 - reordered / at_risk) OVER (ORDER BY day) AS reorder_share FROM r
"""
