"""Sales by every combination of month, category and buyer state, for dashboards.

Distinct orders and persons do not add up from finer rows to coarser ones, so every
subtotal is counted on its own. For each of the eight breakdowns, the lines of the orders
are summed up by order, by person and by subtotal in turn: each step counts rows of the
step before, so no distinct set is ever held in one place, and a task holds the rows of
one breakdown only.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start
from tillroll.operators.categories import item_revenue, label_items
from tillroll.plans import sqltext as q
from tillroll.plans.category import CATEGORY_LABELS_SQL, live_dated_orders
from tillroll.session import checkpoint_dir, scratch_dir
from tillroll.sources.tables import Tables

DIMENSIONS = {"by_month": "month", "by_category": "category", "by_state": "customer_state"}


def sales_cube(labelled: DataFrame, purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """One row per breakdown and combination of its values; see DIMENSIONS for the flags.

    ``labelled`` has items with their category. A dimension that a row is not broken down by is null
    in it; a null ``customer_state`` under ``by_state`` is a value of its own.
    """
    orders = live_dated_orders(purchases) \
        .select("order_id", "customer_id", month_start("order_purchase_timestamp").alias("month")) \
        .join(buyers.select("customer_id", "customer_unique_id", "customer_state"), "customer_id")
    lines = labelled.join(orders, "order_id") \
        .groupBy("month", "category", "customer_state", "customer_unique_id", "order_id") \
        .agg(F.count(F.lit(1)).alias("items"), F.sum(item_revenue()).alias("revenue"))
    checkpoint_dir(labelled.sparkSession)
    # Written once: every breakdown reads them.
    lines = lines.checkpoint()
    sums = [F.sum("items").alias("items"), F.sum("revenue").alias("revenue")]

    def breakdown(chosen: tuple[bool, ...]) -> DataFrame:
        keys = [name for name, on in zip(DIMENSIONS.values(), chosen) if on]
        totals = lines.groupBy(*keys, "customer_unique_id", "order_id").agg(*sums) \
            .groupBy(*keys, "customer_unique_id").agg(F.count(F.lit(1)).alias("orders"), *sums) \
            .groupBy(*keys).agg(F.sum("orders").alias("orders"), F.count(F.lit(1)).alias("persons"), *sums) \
            .where(F.col("orders").isNotNull())  # without sales there is no grand total either
        return totals.select(
            *(F.lit(on).alias(flag) for flag, on in zip(DIMENSIONS, chosen)),
            *((F.col(name) if on else F.lit(None).cast(lines.schema[name].dataType)).alias(name)
              for name, on in zip(DIMENSIONS.values(), chosen)),
            "orders", "persons", "items", F.col("revenue").cast("decimal(38,2)").alias("revenue"))
    return reduce(DataFrame.union, map(breakdown, product((False, True), repeat=len(DIMENSIONS))))


def sales_cube_query(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cube of the tables in ``folder`` as Parquet and read it back."""
    t = Tables(spark, folder)
    labelled = label_items(
        t.rows("purchase_items", "order_id", "order_item_id", "product_id", "price", "freight_value"),
        t.rows("products", "product_id", "product_category_name"),
        t.rows("category_names", "product_category_name", "product_category_name_english"))
    path = scratch_dir(spark, "sales-cube")
    sales_cube(labelled, t.rows("purchases", "order_id", "customer_id", "order_status", "order_purchase_timestamp"),
               t.rows("buyers", "customer_id", "customer_unique_id", "customer_state")).write.parquet(path)
    return spark.read.parquet(path)


SALES_CUBE_SQL = f"""
WITH l AS ({CATEGORY_LABELS_SQL}),
s AS (SELECT CAST(date_trunc('month', p.order_purchase_timestamp) AS DATE) AS month, l.category, b.customer_state,
             l.order_id, b.customer_unique_id, l.price + l.freight_value AS revenue
      FROM l JOIN {q.distinct_table('purchases')} p ON l.order_id = p.order_id
      JOIN {q.distinct_table('buyers')} b ON b.customer_id = p.customer_id
      WHERE p.order_purchase_timestamp IS NOT NULL AND p.order_status NOT IN ('canceled', 'unavailable'))
SELECT grouping(month) = 0 AS by_month, grouping(category) = 0 AS by_category, grouping(customer_state) = 0 AS by_state,
       month, category, customer_state, count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS persons,
       count(*) AS items, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM s GROUP BY CUBE (month, category, customer_state)
"""
