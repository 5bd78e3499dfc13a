"""Order lifecycle funnels.

* :func:`order_funnel` counts orders reaching each lifecycle stage and the
  conversion rate between stages, in one global aggregate.
* :func:`monthly_funnel` is the delivery rate by purchase month.
* :func:`state_monthly_funnel` splits that by the buyer's state.
* :func:`late_delivery_monthly` is the share of delivered orders that arrived
  after their estimated date.

Stages are counted independently of the status and of each other, so a rate
can exceed 100. All counts are partial aggregates: each task counts its rows
and only one row per group crosses the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import date_diff_days, month_start
from tillroll.functions.exact import exact_mean, pct
from tillroll.plans import sqltext as q
from tillroll.schemas import CANCELED
from tillroll.sources.tables import Tables

FUNNEL_COLUMNS = ("order_purchase_timestamp", "order_approved_at",
                  "order_delivered_carrier_date", "order_delivered_customer_date",
                  "order_status")


def order_funnel(purchases: DataFrame) -> DataFrame:
    """One row: stage counts and conversion rates over distinct orders."""
    counts = purchases.agg(
        F.count(F.lit(1)).alias("purchased"),
        F.count("order_approved_at").alias("approved"),
        F.count("order_delivered_carrier_date").alias("shipped"),
        F.count("order_delivered_customer_date").alias("delivered"),
        F.count_if(F.col("order_status") == F.lit(CANCELED)).alias("canceled"),
    )
    return funnel_rates(counts)


def funnel_rates(counts: DataFrame) -> DataFrame:
    """Adds the five stage rates to a frame of stage counts."""
    c = F.col
    return counts.select(
        *(c(n).cast("bigint").alias(n) for n in
          ("purchased", "approved", "shipped", "delivered", "canceled")),
        pct("approved", "purchased").alias("approve_rate_pct"),
        pct("shipped", "approved").alias("ship_rate_pct"),
        pct("delivered", "shipped").alias("deliver_rate_pct"),
        pct("delivered", "purchased").alias("overall_conversion_pct"),
        pct("canceled", "purchased").alias("cancel_rate_pct"),
    )


def monthly_funnel(purchases: DataFrame) -> DataFrame:
    """Orders and deliveries by purchase month; undated orders form a NULL month."""
    return (purchases
            .groupBy(month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("purchased"),
                 F.count("order_delivered_customer_date").alias("delivered"))
            .select("month", "purchased", "delivered",
                    pct("`delivered`", "`purchased`").alias("delivery_rate_pct"))
            .orderBy(F.col("month").asc_nulls_last()))


def state_monthly_funnel(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Delivery rate by buyer state and purchase month.

    Orders whose customer id has no buyer row drop out (inner join).
    """
    orders = purchases.join(buyers, "customer_id")
    return (orders
            .groupBy("customer_state",
                     month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("purchased"),
                 F.count("order_delivered_customer_date").alias("delivered"))
            .select("customer_state", "month", "purchased", "delivered",
                    pct("`delivered`", "`purchased`").alias("delivery_rate_pct")))


def late_delivery_monthly(purchases: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived after the estimated date, by month."""
    delivered = purchases.where(
        F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull())
    delay = date_diff_days("order_delivered_customer_date", "order_estimated_delivery_date")
    late = delay > 0
    return (delivered
            .groupBy(month_start("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("delivered"),
                 F.count_if(late).alias("late"),
                 F.sum(F.when(late, delay)).alias("delay_total"))
            .select("month", "delivered", "late",
                    pct("`late`", "`delivered`").alias("late_rate_pct"),
                    exact_mean("`delay_total`", "`late`", 1)
                    .cast("decimal(20,1)").alias("avg_delay_days")))


def funnel_stages(funnel: DataFrame) -> DataFrame:
    """The four stage counts of :func:`order_funnel` as ordered rows."""
    return funnel.select(F.inline(F.array(
        *(F.struct(F.lit(i).cast("int").alias("stage_no"), F.lit(name).alias("stage"),
                   F.col(name).cast("bigint").alias("orders"))
          for i, name in enumerate(("purchased", "approved", "shipped", "delivered"), 1)))))


# ---------------------------------------------------------------- jobs


def order_funnel_query(spark: SparkSession, folder: str) -> DataFrame:
    return order_funnel(Tables(spark, folder).rows("purchases", "order_id", *FUNNEL_COLUMNS))


def monthly_funnel_query(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_funnel(Tables(spark, folder).rows(
        "purchases", "order_id", "order_purchase_timestamp", "order_delivered_customer_date"))


def state_monthly_funnel_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return state_monthly_funnel(
        t.rows("purchases", "order_id", "customer_id", "order_purchase_timestamp",
               "order_delivered_customer_date"),
        t.rows("buyers", "customer_id", "customer_state"))


def late_delivery_monthly_query(spark: SparkSession, folder: str) -> DataFrame:
    return late_delivery_monthly(Tables(spark, folder).rows(
        "purchases", "order_id", "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date"))


def funnel_stages_query(spark: SparkSession, folder: str) -> DataFrame:
    return funnel_stages(order_funnel_query(spark, folder))


# ---------------------------------------------------------------- SQL statements

_P = q.distinct_table("purchases")
_B = q.distinct_table("buyers")

ORDER_FUNNEL_SQL = f"""
WITH c AS (
  SELECT count(*) AS purchased, count(order_approved_at) AS approved,
         count(order_delivered_carrier_date) AS shipped,
         count(order_delivered_customer_date) AS delivered,
         count(*) FILTER (WHERE order_status = 'canceled') AS canceled
  FROM {_P} p)
SELECT CAST(purchased AS BIGINT) AS purchased, CAST(approved AS BIGINT) AS approved,
       CAST(shipped AS BIGINT) AS shipped, CAST(delivered AS BIGINT) AS delivered,
       CAST(canceled AS BIGINT) AS canceled,
       {q.pct('approved', 'purchased')} AS approve_rate_pct,
       {q.pct('shipped', 'approved')} AS ship_rate_pct,
       {q.pct('delivered', 'shipped')} AS deliver_rate_pct,
       {q.pct('delivered', 'purchased')} AS overall_conversion_pct,
       {q.pct('canceled', 'purchased')} AS cancel_rate_pct
FROM c
"""

MONTHLY_FUNNEL_SQL = f"""
SELECT month, CAST(purchased AS BIGINT) AS purchased, CAST(delivered AS BIGINT) AS delivered,
       {q.pct('delivered', 'purchased')} AS delivery_rate_pct
FROM (SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
             count(*) AS purchased, count(order_delivered_customer_date) AS delivered
      FROM {_P} p GROUP BY 1)
ORDER BY month ASC NULLS LAST
"""

STATE_MONTHLY_FUNNEL_SQL = f"""
SELECT customer_state, month, CAST(purchased AS BIGINT) AS purchased,
       CAST(delivered AS BIGINT) AS delivered,
       {q.pct('delivered', 'purchased')} AS delivery_rate_pct
FROM (SELECT b.customer_state,
             CAST(date_trunc('month', p.order_purchase_timestamp) AS DATE) AS month,
             count(*) AS purchased, count(p.order_delivered_customer_date) AS delivered
      FROM {_P} p JOIN {_B} b ON p.customer_id = b.customer_id GROUP BY 1, 2)
"""

LATE_DELIVERY_MONTHLY_SQL = f"""
WITH d AS (
  SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
         CAST(order_delivered_customer_date AS DATE)
           - CAST(order_estimated_delivery_date AS DATE) AS delay
  FROM {_P} p
  WHERE order_purchase_timestamp IS NOT NULL AND order_delivered_customer_date IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL),
g AS (
  SELECT month, count(*) AS delivered, count(*) FILTER (WHERE delay > 0) AS late,
         sum(delay) FILTER (WHERE delay > 0) AS delay_total
  FROM d GROUP BY month)
SELECT month, CAST(delivered AS BIGINT) AS delivered, CAST(late AS BIGINT) AS late,
       {q.pct('late', 'delivered')} AS late_rate_pct,
       {q.ratio('delay_total', 'late', 1)} AS avg_delay_days
FROM g
"""

FUNNEL_STAGES_SQL = f"""
WITH f AS ({ORDER_FUNNEL_SQL})
SELECT * FROM (
  SELECT 1 AS stage_no, 'purchased' AS stage, purchased AS orders FROM f
  UNION ALL SELECT 2, 'approved', approved FROM f
  UNION ALL SELECT 3, 'shipped', shipped FROM f
  UNION ALL SELECT 4, 'delivered', delivered FROM f)
ORDER BY stage_no
"""
