"""Products bought together: connected components of the co-purchase graph.

Two products are linked when they appear in the same order. Rather than all
pairs of an order's products, each product is linked to the order's smallest
product id (a star per order); the components are the same and the edge count
stays linear in the number of (order, product) pairs, however large an order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.graph import connected_components
from tillroll.sources.tables import Tables


def copurchase_components(items: DataFrame) -> DataFrame:
    pairs = items.where(F.col("product_id").isNotNull()) \
        .select("order_id", "product_id").distinct()
    hubs = pairs.groupBy("order_id").agg(F.min("product_id").alias("hub"))
    edges = pairs.join(hubs, "order_id").where(F.col("product_id") != F.col("hub")) \
        .select(F.col("product_id").alias("src"), F.col("hub").alias("dst"))
    nodes = pairs.select(F.col("product_id").alias("node")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint"))


def copurchase_components_query(spark: SparkSession, folder: str) -> DataFrame:
    return copurchase_components(Tables(spark, folder).rows(
        "purchase_items", "order_id", "order_item_id", "product_id"))
