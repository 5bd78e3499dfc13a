"""Delivery performance, basket sizes and freight cost by region.

* :func:`state_delivery_performance` - per buyer state: delivered orders,
  exact mean delivery and promised days, late orders and their share.
* :func:`basket_size_distribution` - orders and revenue by number of items
  per order, orders without items included.
* :func:`freight_share_by_state` - freight as a share of item revenue per
  buyer state and purchase month.
* :func:`buyer_state_flows` - orders, items and revenue from seller state to buyer state.
* :func:`seller_handover_delays` - who causes late deliveries: each seller by the shipping
  deadlines of their own items, or the carrier.

All are partial hash aggregates after joins on order and customer ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import date_diff_days, elapsed_seconds, month_start
from tillroll.functions.exact import pct, ratio
from tillroll.operators.categories import item_revenue
from tillroll.plans import sqltext as q
from tillroll.sources.tables import Tables

DAY = 86400


def state_delivery_performance(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders with purchase, delivery and estimated dates, by buyer state."""
    done = purchases.where(F.col("order_purchase_timestamp").isNotNull()
                           & F.col("order_delivered_customer_date").isNotNull()
                           & F.col("order_estimated_delivery_date").isNotNull()) \
        .join(buyers.select("customer_id", "customer_state"), "customer_id")
    late = date_diff_days("order_delivered_customer_date", "order_estimated_delivery_date") > 0
    grouped = done.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered"),
        F.sum(elapsed_seconds("order_purchase_timestamp", "order_delivered_customer_date"))
        .alias("delivery_seconds"),
        F.sum(elapsed_seconds("order_purchase_timestamp", "order_estimated_delivery_date"))
        .alias("estimated_seconds"),
        F.count_if(late).alias("late"))
    return grouped.select(
        "customer_state", F.col("delivered").cast("bigint"),
        ratio("delivery_seconds", f"delivered * {DAY}", 1).cast("decimal(20,1)")
        .alias("avg_delivery_days"),
        ratio("estimated_seconds", f"delivered * {DAY}", 1).cast("decimal(20,1)")
        .alias("avg_estimated_days"),
        F.col("late").cast("bigint"), pct("late", "delivered").alias("late_rate_pct"))


def basket_size_distribution(purchases: DataFrame, items: DataFrame) -> DataFrame:
    """Orders (of purchases) by item count; items of unknown orders are ignored."""
    per_order = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(item_revenue()).alias("gmv"))
    orders = purchases.select("order_id").join(per_order, "order_id", "left") \
        .select(F.coalesce("n", F.lit(0)).cast("int").alias("items_per_order"), "gmv")
    sized = orders.groupBy("items_per_order").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("gmv").cast("decimal(38,2)").alias("gmv"))
    total = sized.agg(F.sum("orders")).scalar()
    return sized.withColumn("all_orders", total).select(
        "items_per_order", F.col("orders").cast("bigint"), "gmv",
        pct("orders", "all_orders").alias("share_pct")).orderBy("items_per_order")


def freight_share_by_state(purchases: DataFrame, buyers: DataFrame,
                           items: DataFrame) -> DataFrame:
    """Freight over price plus freight, for items with both, by state and month."""
    priced = items.where(F.col("price").isNotNull() & F.col("freight_value").isNotNull()) \
        .join(purchases.where(F.col("order_purchase_timestamp").isNotNull())
              .select("order_id", "customer_id",
                      month_start("order_purchase_timestamp").alias("month")), "order_id") \
        .join(buyers.select("customer_id", "customer_state"), "customer_id")
    grouped = priced.groupBy("customer_state", "month").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast("decimal(38,2)").alias("price_total"),
        F.sum("freight_value").cast("decimal(38,2)").alias("freight_total"))
    return grouped.select(
        "customer_state", "month", F.col("items").cast("bigint"), "price_total",
        "freight_total",
        pct("freight_total", "price_total + freight_total").alias("freight_share_pct"))


def buyer_state_flows(items: DataFrame, purchases: DataFrame, buyers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per pair of seller and buyer state; null states are a value of their own."""
    located = items.join(purchases.select("order_id", "customer_id"), "order_id") \
        .join(buyers.select("customer_id", F.col("customer_state").alias("buyer_state")), "customer_id") \
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    # First by order, so that counting distinct orders needs no copy of the rows.
    return located.groupBy("seller_state", "buyer_state", "order_id") \
        .agg(F.count(F.lit(1)).alias("items"), F.sum(item_revenue()).alias("revenue")) \
        .groupBy("seller_state", "buyer_state").agg(
            F.count(F.lit(1)).alias("orders"), F.sum("items").alias("items"),
            F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def seller_handover_delays(items: DataFrame, purchases: DataFrame) -> DataFrame:
    """Late handovers per seller, and late orders by who delayed them."""
    handed = items.where(F.col("seller_id").isNotNull() & F.col("shipping_limit_date").isNotNull()) \
        .join(purchases.where(F.col("order_delivered_carrier_date").isNotNull()), "order_id") \
        .select("seller_id", (F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")).alias("handed_late"),
                F.coalesce(date_diff_days("order_delivered_customer_date", "order_estimated_delivery_date") > 0,
                           F.lit(False)).alias("arrived_late"))
    late, arrived = F.col("handed_late"), F.col("arrived_late")
    return handed.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(late).alias("late_handovers"),
        F.count_if(late & arrived).alias("late_by_seller"), F.count_if(~late & arrived).alias("late_by_carrier")) \
        .select("seller_id", "items", "late_handovers", pct("late_handovers", "items").alias("late_handover_pct"),
                "late_by_seller", "late_by_carrier")


# ---------------------------------------------------------------- jobs


def buyer_state_flows_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return buyer_state_flows(
        t.rows("purchase_items", "order_id", "order_item_id", "seller_id", "price", "freight_value"),
        t.rows("purchases", "order_id", "customer_id"), t.rows("buyers", "customer_id", "customer_state"),
        t.rows("sellers", "seller_id", "seller_state"))


def seller_handover_delays_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return seller_handover_delays(
        t.rows("purchase_items", "order_id", "order_item_id", "seller_id", "shipping_limit_date"),
        t.rows("purchases", "order_id", "order_delivered_carrier_date", "order_delivered_customer_date",
               "order_estimated_delivery_date"))


def state_delivery_performance_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return state_delivery_performance(
        t.rows("purchases", "order_id", "customer_id", "order_purchase_timestamp",
               "order_delivered_customer_date", "order_estimated_delivery_date"),
        t.rows("buyers", "customer_id", "customer_state"))


def basket_size_distribution_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return basket_size_distribution(
        t.rows("purchases", "order_id"),
        t.rows("purchase_items", "order_id", "order_item_id", "price", "freight_value"))


def freight_share_by_state_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return freight_share_by_state(
        t.rows("purchases", "order_id", "customer_id", "order_purchase_timestamp"),
        t.rows("buyers", "customer_id", "customer_state"),
        t.rows("purchase_items", "order_id", "order_item_id", "price", "freight_value"))


# ---------------------------------------------------------------- SQL statements

_P = q.distinct_table("purchases")
_B = q.distinct_table("buyers")
_I = q.distinct_table("purchase_items")

STATE_DELIVERY_PERFORMANCE_SQL = f"""
WITH d AS (
  SELECT b.customer_state,
         epoch_us(p.order_delivered_customer_date) - epoch_us(p.order_purchase_timestamp) AS du,
         epoch_us(p.order_estimated_delivery_date) - epoch_us(p.order_purchase_timestamp) AS eu,
         CAST(p.order_delivered_customer_date AS DATE)
           > CAST(p.order_estimated_delivery_date AS DATE) AS is_late
  FROM {_P} p JOIN {_B} b ON p.customer_id = b.customer_id
  WHERE p.order_purchase_timestamp IS NOT NULL AND p.order_delivered_customer_date IS NOT NULL
    AND p.order_estimated_delivery_date IS NOT NULL),
g AS (SELECT customer_state, count(*) AS n, sum(du) AS du, sum(eu) AS eu,
             count(*) FILTER (WHERE is_late) AS late FROM d GROUP BY 1)
SELECT customer_state, CAST(n AS BIGINT) AS delivered,
       {q.ratio('du', 'n * 86400000000', 1)} AS avg_delivery_days,
       {q.ratio('eu', 'n * 86400000000', 1)} AS avg_estimated_days,
       CAST(late AS BIGINT) AS late, {q.pct('late', 'n')} AS late_rate_pct
FROM g
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH i AS (SELECT order_id, count(*) AS n, sum(price + freight_value) AS gmv
           FROM {_I} x GROUP BY 1),
o AS (SELECT CAST(coalesce(i.n, 0) AS INTEGER) AS k, i.gmv
      FROM (SELECT DISTINCT order_id FROM purchases) p LEFT JOIN i USING (order_id)),
g AS (SELECT k, count(*) AS orders, CAST(sum(gmv) AS DECIMAL(38,2)) AS gmv FROM o GROUP BY 1),
t AS (SELECT sum(orders) AS total FROM g)
SELECT k AS items_per_order, CAST(orders AS BIGINT) AS orders, gmv,
       {q.pct('orders', 'total')} AS share_pct
FROM g, t ORDER BY k
"""

FREIGHT_SHARE_BY_STATE_SQL = f"""
WITH g AS (
  SELECT b.customer_state, CAST(date_trunc('month', p.order_purchase_timestamp) AS DATE) AS month,
         count(*) AS items, CAST(sum(i.price) AS DECIMAL(38,2)) AS price_total,
         CAST(sum(i.freight_value) AS DECIMAL(38,2)) AS freight_total
  FROM {_I} i JOIN {_P} p ON i.order_id = p.order_id
  JOIN {_B} b ON p.customer_id = b.customer_id
  WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL
    AND p.order_purchase_timestamp IS NOT NULL
  GROUP BY 1, 2)
SELECT customer_state, month, CAST(items AS BIGINT) AS items, price_total, freight_total,
       {q.pct(q.cents('freight_total'), q.cents('price_total + freight_total'))}
         AS freight_share_pct
FROM g
"""

BUYER_STATE_FLOWS_SQL = f"""
SELECT s.seller_state, b.customer_state AS buyer_state, count(DISTINCT i.order_id) AS orders, count(*) AS items,
       CAST(sum(i.price + i.freight_value) AS DECIMAL(38,2)) AS revenue
FROM {q.distinct_table('purchase_items')} i JOIN {q.distinct_table('purchases')} p USING (order_id)
JOIN {q.distinct_table('buyers')} b USING (customer_id) LEFT JOIN sellers s ON s.seller_id = i.seller_id
GROUP BY 1, 2
"""

SELLER_HANDOVER_DELAYS_SQL = f"""
WITH h AS (SELECT i.seller_id, p.order_delivered_carrier_date > i.shipping_limit_date AS late,
                  coalesce(CAST(p.order_delivered_customer_date AS DATE) > CAST(p.order_estimated_delivery_date AS DATE),
                           false) AS arrived
           FROM {q.distinct_table('purchase_items')} i JOIN {q.distinct_table('purchases')} p USING (order_id)
           WHERE i.seller_id IS NOT NULL AND i.shipping_limit_date IS NOT NULL
             AND p.order_delivered_carrier_date IS NOT NULL),
g AS (SELECT seller_id, count(*) AS items, count(*) FILTER (WHERE late) AS late_handovers,
             count(*) FILTER (WHERE late AND arrived) AS late_by_seller,
             count(*) FILTER (WHERE NOT late AND arrived) AS late_by_carrier FROM h GROUP BY 1)
SELECT seller_id, items, late_handovers, {q.pct('late_handovers', 'items')} AS late_handover_pct,
       late_by_seller, late_by_carrier
FROM g
"""
