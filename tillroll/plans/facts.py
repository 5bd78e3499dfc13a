"""The order fact table: one wide row per order, the base for dashboards and ad-hoc questions.

Items, payments and reviews are summed up per order before they are joined, so
several of them never multiply an order. The published table is bucketed by
``order_id``: a later join or aggregation by order reads it without a shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import elapsed_days
from tillroll.functions.exact import exact_mean
from tillroll.operators.ordering import place_within
from tillroll.plans import sqltext as q
from tillroll.session import scratch_dir
from tillroll.sources.tables import Tables

# A bucket is read by one task; Spark allows up to 100,000 buckets.
ORDERS_PER_BUCKET = 1_000_000
MOST_BUCKETS = 100_000

COLUMNS = ("order_id", "customer_unique_id", "customer_state", "order_status", "order_purchase_timestamp", "order_no",
           "items", "sellers", "items_value", "paid_value", "delivery_days", "late", "avg_review_score")


def order_facts(purchases: DataFrame, buyers: DataFrame, items: DataFrame, payments: DataFrame,
                reviews: DataFrame) -> DataFrame:
    """One row per order with its buyer, items, payments, delivery and reviews.

    ``order_no`` is the order's place among its person's dated orders. Counts and sums are 0
    where an order has nothing to add; the other columns are null where a part is unknown.
    """
    orders = purchases.join(buyers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id", "left")
    dated = orders.where(F.col("order_purchase_timestamp").isNotNull() & F.col("customer_unique_id").isNotNull()) \
        .select("customer_unique_id", "order_purchase_timestamp", "order_id")
    numbers = place_within(dated, "customer_unique_id", [F.col("order_purchase_timestamp").asc(), F.col("order_id").asc()],
                           "order_no").select("order_id", "order_no")
    value = F.col("price") + F.col("freight_value")
    # First by seller, so that counting distinct sellers needs no copy of the rows.
    sold = items.groupBy("order_id", "seller_id").agg(F.count(F.lit(1)).alias("items"), F.sum(value).alias("items_value")) \
        .groupBy("order_id").agg(F.sum("items").alias("items"), F.count("seller_id").alias("sellers"),
                                 F.sum("items_value").alias("items_value"))
    paid = payments.groupBy("order_id").agg(F.sum("payment_value").alias("paid_value"))
    scores = reviews.where(F.col("review_score").isNotNull()).select("order_id", "review_id", "review_score").distinct() \
        .groupBy("order_id").agg(F.sum("review_score").alias("score"), F.count(F.lit(1)).alias("scored"))
    joined = orders.join(numbers, "order_id", "left").join(sold, "order_id", "left") \
        .join(paid, "order_id", "left").join(scores, "order_id", "left")
    delivered = F.col("order_delivered_customer_date")
    return joined.withColumns({
        "items": F.coalesce("items", F.lit(0)).cast("bigint"),
        "sellers": F.coalesce("sellers", F.lit(0)).cast("bigint"),
        "items_value": F.coalesce("items_value", F.lit(0)).cast("decimal(38,2)"),
        "paid_value": F.coalesce("paid_value", F.lit(0)).cast("decimal(38,2)"),
        "delivery_days": elapsed_days("order_purchase_timestamp", delivered),
        "late": delivered.cast("date") > F.col("order_estimated_delivery_date").cast("date"),
        "avg_review_score": exact_mean("`score`", "`scored`", 2).cast("decimal(20,2)"),
    }).select(*COLUMNS)


def publish_by_order(facts: DataFrame, rows: int, folder: str, table: str) -> DataFrame:
    """Write ``facts``, of about ``rows`` rows, to the new folder ``folder`` and let the view ``table`` show it.

    The rows are bucketed by ``order_id``. Readers of the view see the earlier table until
    the new one is written whole; the earlier files stay.
    """
    spark = facts.sparkSession
    stored = f"{table}_{os.path.basename(folder).replace('-', '_')}"
    buckets = min(MOST_BUCKETS, max(2, -(-rows // ORDERS_PER_BUCKET)))
    # Dealt as the buckets are, so each bucket is one file.
    facts.repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id") \
        .option("path", folder).saveAsTable(stored)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {stored}")
    return spark.table(table)


def order_facts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the order facts of the tables in ``folder``."""
    t = Tables(spark, folder)
    purchases = t.rows("purchases", "order_id", "customer_id", "order_status", "order_purchase_timestamp",
                       "order_delivered_customer_date", "order_estimated_delivery_date")
    facts = order_facts(
        purchases,
        t.rows("buyers", "customer_id", "customer_unique_id", "customer_state"),
        t.rows("purchase_items", "order_id", "order_item_id", "seller_id", "price", "freight_value"),
        t.rows("payments", "order_id", "payment_sequential", "payment_value"),
        t.raw("reviews"))
    return publish_by_order(facts, purchases.count(), scratch_dir(spark, "orders"), "order_facts")


ORDER_FACTS_SQL = f"""
WITH o AS (SELECT p.*, b.customer_unique_id, b.customer_state
           FROM {q.distinct_table('purchases')} p LEFT JOIN {q.distinct_table('buyers')} b USING (customer_id)),
n AS (SELECT order_id, row_number() OVER (PARTITION BY customer_unique_id
                                          ORDER BY order_purchase_timestamp, order_id) AS order_no
      FROM o WHERE order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL),
i AS (SELECT order_id, count(*) AS items, count(DISTINCT seller_id) AS sellers, sum(price + freight_value) AS items_value
      FROM {q.distinct_table('purchase_items')} x GROUP BY 1),
y AS (SELECT order_id, sum(payment_value) AS paid_value FROM {q.distinct_table('payments')} x GROUP BY 1),
r AS (SELECT order_id, sum(review_score) AS score, count(*) AS scored
      FROM (SELECT DISTINCT review_id, order_id, review_score FROM reviews WHERE review_score IS NOT NULL) GROUP BY 1)
SELECT order_id, customer_unique_id, customer_state, order_status, order_purchase_timestamp, order_no,
       coalesce(items, 0) AS items, coalesce(sellers, 0) AS sellers,
       CAST(coalesce(items_value, 0) AS DECIMAL(38,2)) AS items_value,
       CAST(coalesce(paid_value, 0) AS DECIMAL(38,2)) AS paid_value,
       (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400000000.0 AS delivery_days,
       CAST(order_delivered_customer_date AS DATE) > CAST(order_estimated_delivery_date AS DATE) AS late,
       {q.ratio('score', 'scored', 2)} AS avg_review_score
FROM o LEFT JOIN n USING (order_id) LEFT JOIN i USING (order_id) LEFT JOIN y USING (order_id) LEFT JOIN r USING (order_id)
"""
