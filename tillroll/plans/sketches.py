"""Approximate answers with stated error, for inputs too large to answer exactly.

* :func:`approx_spend_quantiles` - deciles of total spend per paying person
  from Spark's quantile sketch (``percentile_approx``; rank error
  1/``accuracy``, far inside the 1% asked for).
* :func:`approx_top_products` - products holding at least one percent of all
  items. The per-product counts are one partial aggregate (one row per
  product per task crosses the shuffle), so the counts reported are exact and
  the 1% / 0.5% bounds hold with no error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.customers import customer_metrics
from tillroll.sources.tables import Tables

DECILES = tuple(round(i / 10, 1) for i in range(1, 10))


def approx_spend_quantiles(metrics: DataFrame, quantiles=DECILES,
                           accuracy: int = 10000) -> DataFrame:
    spend = metrics.where(F.col("spend").isNotNull())
    sketch = spend.agg(F.percentile_approx(F.col("spend").cast("double"), list(quantiles),
                                           accuracy).alias("values"))
    return sketch.select(F.posexplode(F.array(*(F.lit(q) for q in quantiles))).alias("i", "quantile"),
                         "values") \
        .select(F.col("quantile").cast("double"),
                F.col("values")[F.col("i")].cast("double").alias("spend"))


def approx_top_products(items: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with more than ``share`` of all item rows with a product."""
    named = items.where(F.col("product_id").isNotNull())
    counts = named.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    total = named.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("n") > total * F.lit(share)) \
        .select("product_id", F.col("n").cast("double").alias("approx_items"))


def approx_spend_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return approx_spend_quantiles(customer_metrics(
        t.rows("purchases", "order_id", "customer_id", "order_purchase_timestamp"),
        t.rows("buyers", "customer_id", "customer_unique_id"),
        t.rows("payments", "order_id", "payment_sequential", "payment_value")))


def approx_top_products_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_products(Tables(spark, folder).rows(
        "purchase_items", "order_id", "order_item_id", "product_id"))
