"""Payments: type mix and reconciliation against item totals.

* :func:`payment_type_mix` - rows, orders and value per payment type and each
  type's share of all value.
* :func:`order_revenue_reconciliation` - orders whose payments differ from
  the price plus freight of their items. Items and payments are summed per
  order first; the three per-order frames are then joined on ``order_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.exact import exact_mean, pct
from tillroll.plans import sqltext as q
from tillroll.sources.tables import Tables


def payment_type_mix(payments: DataFrame) -> DataFrame:
    per_type = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum("payment_value").cast("decimal(38,2)").alias("total_value"),
        F.sum("payment_installments").alias("inst_total"),
        F.count("payment_installments").alias("inst_count"))
    # The grand total is a scalar subquery over the per-type rows.
    grand = per_type.agg(F.sum("total_value")).scalar()
    return per_type.withColumn("grand_total", grand).select(
        "payment_type", "payments", "orders", "total_value",
        pct("`total_value`", "`grand_total`").alias("value_share_pct"),
        exact_mean("`inst_total`", "`inst_count`", 2).alias("avg_installments"))


def _money(c: str):
    """A money column with NULL counted as 0."""
    return F.coalesce(F.col(c), F.lit(0))


def order_revenue_reconciliation(purchases: DataFrame, items: DataFrame,
                                 payments: DataFrame) -> DataFrame:
    item_totals = items.groupBy("order_id").agg(
        F.sum(_money("price") + _money("freight_value")).alias("items_total"),
        F.count(F.lit(1)).alias("item_rows"))
    pay_totals = payments.groupBy("order_id").agg(
        F.sum(_money("payment_value")).alias("payments_total"),
        F.count(F.lit(1)).alias("payment_rows"))
    joined = purchases.select("order_id") \
        .join(item_totals, "order_id", "left").join(pay_totals, "order_id", "left")
    zero = F.lit(0)
    out = joined.select(
        "order_id",
        F.coalesce("items_total", zero).cast("decimal(38,2)").alias("items_total"),
        F.coalesce("payments_total", zero).cast("decimal(38,2)").alias("payments_total"),
        F.coalesce("item_rows", zero).cast("bigint").alias("item_rows"),
        F.coalesce("payment_rows", zero).cast("bigint").alias("payment_rows"))
    out = out.withColumn("difference",
                         (F.col("payments_total") - F.col("items_total")).cast("decimal(38,2)"))
    return out.where(F.col("difference") != 0).select(
        "order_id", "items_total", "payments_total", "difference", "item_rows", "payment_rows")


# ---------------------------------------------------------------- jobs


def payment_type_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    return payment_type_mix(Tables(spark, folder).rows("payments"))


def order_revenue_reconciliation_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return order_revenue_reconciliation(
        t.rows("purchases", "order_id"),
        t.rows("purchase_items", "order_id", "order_item_id", "price", "freight_value"),
        t.rows("payments", "order_id", "payment_sequential", "payment_value"))


# ---------------------------------------------------------------- SQL statements

PAYMENT_TYPE_MIX_SQL = f"""
WITH g AS (SELECT payment_type, count(*) AS payments, count(DISTINCT order_id) AS orders,
                  sum(payment_value) AS total_value, sum(payment_installments) AS it,
                  count(payment_installments) AS ic
           FROM {q.distinct_table('payments')} p GROUP BY 1),
t AS (SELECT sum(total_value) AS grand FROM g)
SELECT payment_type, CAST(payments AS BIGINT) AS payments, CAST(orders AS BIGINT) AS orders,
       CAST(total_value AS DECIMAL(38,2)) AS total_value,
       {q.pct(q.cents('total_value'), q.cents('grand'))} AS value_share_pct,
       {q.ratio('it', 'ic', 2)} AS avg_installments
FROM g, t
"""

ORDER_REVENUE_RECONCILIATION_SQL = f"""
WITH i AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS it,
                  count(*) AS ir FROM {q.distinct_table('purchase_items')} x GROUP BY 1),
p AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS pt, count(*) AS pr
      FROM {q.distinct_table('payments')} y GROUP BY 1),
o AS (SELECT DISTINCT order_id FROM purchases),
j AS (SELECT o.order_id, CAST(coalesce(i.it, 0) AS DECIMAL(38,2)) AS items_total,
             CAST(coalesce(p.pt, 0) AS DECIMAL(38,2)) AS payments_total,
             CAST(coalesce(i.ir, 0) AS BIGINT) AS item_rows,
             CAST(coalesce(p.pr, 0) AS BIGINT) AS payment_rows
      FROM o LEFT JOIN i USING (order_id) LEFT JOIN p USING (order_id))
SELECT order_id, items_total, payments_total,
       CAST(payments_total - items_total AS DECIMAL(38,2)) AS difference, item_rows, payment_rows
FROM j WHERE payments_total <> items_total
"""
