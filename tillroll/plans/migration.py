"""How persons move between RFM segments from one month end to the next.

At every month end each person is scored as if nothing later had happened. A
person's orders are added up by month first, so the running values need one row per
person and month. All months and all three scores are then ranked in one
global sort; no task holds the persons of a whole month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.operators.customers import order_payments, person_orders
from tillroll.operators.ordering import group_quantiles
from tillroll.plans import rfm
from tillroll.plans import sqltext as q
from tillroll.sources.tables import Tables

NOBODY_YET = "none"


def month_end_values(purchases: DataFrame, buyers: DataFrame, payments: DataFrame) -> DataFrame:
    """``customer_unique_id, month_end, recency_days, frequency, monetary`` from a person's first month on."""
    dated = purchases.where(F.col("order_purchase_timestamp").isNotNull())
    monthly = person_orders(dated, buyers, "order_purchase_timestamp") \
        .join(order_payments(payments).select("order_id", "paid"), "order_id", "left") \
        .groupBy("customer_unique_id", month_start("order_purchase_timestamp").alias("month")) \
        .agg(F.max("order_purchase_timestamp").cast("date").alias("last_order"), F.count(F.lit(1)).alias("orders"),
             F.sum("paid").alias("paid")).checkpoint()
    latest = monthly.agg(F.max("month")).scalar()
    # Each month's row stands for the months up to the person's next order.
    person = Window.partitionBy("customer_unique_id").orderBy("month")
    upto = F.coalesce(F.add_months(F.lead("month").over(person), -1), latest)
    return monthly.select(
        "customer_unique_id", "last_order",
        F.sum("orders").over(person).alias("frequency"),
        F.coalesce(F.sum("paid").over(person), F.lit(0)).cast("decimal(38,2)").alias("monetary"),
        F.sequence("month", upto, F.expr("INTERVAL 1 MONTH")).alias("months")) \
        .withColumn("month", F.explode("months")).withColumn("month_end", F.last_day("month")) \
        .select("customer_unique_id", "month_end", F.datediff("month_end", "last_order").alias("recency_days"),
                "frequency", "monetary")


def segment_migration(purchases: DataFrame, buyers: DataFrame, payments: DataFrame) -> DataFrame:
    """``month_end, from_segment, to_segment, persons``; new persons come from ``none``."""
    values = month_end_values(purchases, buyers, payments)
    scores = {"r_score": -F.col("recency_days"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    ranked = values.select("customer_unique_id", "month_end", F.explode(F.map_from_arrays(
        F.array(*map(F.lit, scores)), F.array(*(v.cast("decimal(38,2)") for v in scores.values())))).alias("score", "value"))
    scored = group_quantiles(ranked, ["score", "month_end"], [F.col("value").asc(), F.col("customer_unique_id").asc()], "bucket")
    # Dealt by person once: both steps below find their rows together.
    segments = scored.repartition("customer_unique_id").groupBy("customer_unique_id", "month_end").agg(
        *(F.max(F.when(F.col("score") == name, F.col("bucket"))).alias(name) for name in scores)) \
        .withColumn("to_segment", rfm.segment())
    before = F.lag("to_segment").over(Window.partitionBy("customer_unique_id").orderBy("month_end"))
    return segments.withColumn("from_segment", F.coalesce(before, F.lit(NOBODY_YET))) \
        .groupBy("month_end", "from_segment", "to_segment").agg(F.count(F.lit(1)).alias("persons"))


def rfm_segment_migration_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return segment_migration(t.rows("purchases", "order_id", "customer_id", "order_purchase_timestamp"),
                             t.rows("buyers", "customer_id", "customer_unique_id"),
                             t.rows("payments", "order_id", "payment_sequential", "payment_value"))


_CASE = "CASE " + " ".join(f"WHEN {c} THEN '{n}'" for n, c in rfm.SEGMENT_RULES) + f" ELSE '{rfm.DEFAULT_SEGMENT}' END"

RFM_SEGMENT_MIGRATION_SQL = f"""
WITH pay AS (SELECT order_id, sum(payment_value) AS paid FROM {q.distinct_table('payments')} x GROUP BY 1),
o AS (SELECT b.customer_unique_id AS person, p.order_id, p.order_purchase_timestamp AS ts, pay.paid
      FROM {q.distinct_table('purchases')} p JOIN {q.distinct_table('buyers')} b USING (customer_id)
      LEFT JOIN pay USING (order_id) WHERE p.order_purchase_timestamp IS NOT NULL),
m AS (SELECT CAST(last_day(CAST(unnest(generate_series(date_trunc('month', min(ts)), date_trunc('month', max(ts)),
             INTERVAL 1 MONTH)) AS DATE)) AS DATE) AS month_end FROM o),
v AS (SELECT month_end, person, month_end - CAST(max(ts) AS DATE) AS recency, count(*) AS frequency,
             coalesce(sum(paid), 0) AS monetary
      FROM m JOIN o ON CAST(o.ts AS DATE) <= m.month_end GROUP BY 1, 2),
s AS (SELECT month_end, person,
             ntile(5) OVER (PARTITION BY month_end ORDER BY recency DESC, person) AS r_score,
             ntile(5) OVER (PARTITION BY month_end ORDER BY frequency, person) AS f_score,
             ntile(5) OVER (PARTITION BY month_end ORDER BY monetary, person) AS m_score FROM v),
g AS (SELECT month_end, person, {_CASE} AS segment FROM s),
l AS (SELECT month_end, segment AS to_segment,
             coalesce(lag(segment) OVER (PARTITION BY person ORDER BY month_end), '{NOBODY_YET}') AS from_segment FROM g)
SELECT month_end, from_segment, to_segment, count(*) AS persons FROM l GROUP BY 1, 2, 3
"""
