"""Readable category labels and period-over-period growth.

A product's category is stored in the source language; a lookup table gives
English names for some of them. The label is the English name, else the
source name, else ``'unknown'``, so two source names sharing an English name
merge into one label.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import pct

UNKNOWN = "unknown"


def product_labels(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """``product_id, category`` for every product.

    The lookup is a left join; adaptive execution broadcasts it when it is
    small at run time and falls back to a sort-merge join otherwise.
    """
    names = category_names.select("product_category_name", "product_category_name_english")
    return (products.select("product_id", "product_category_name")
            .join(names, "product_category_name", "left")
            .select("product_id",
                    F.coalesce("product_category_name_english", "product_category_name",
                               F.lit(UNKNOWN)).alias("category")))


def label_items(items: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Items with their category label; items with a NULL or unknown product drop out."""
    return items.join(product_labels(products, category_names), "product_id")


def item_revenue(price: str = "price", freight: str = "freight_value"):
    """Price plus freight; NULL when either is NULL, so sums skip the item."""
    return F.col(price) + F.col(freight)


def period_growth(df: DataFrame, keys: Sequence[str], period: str, value: str,
                  prev_name: str, growth_name: str) -> DataFrame:
    """Previous observed ``value`` per ``keys`` in ``period`` order and its change.

    Runs on aggregated rows (one per key and period), so a window partitioned
    by the keys holds at most one row per period.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(period).asc())
    prev = F.lag(value).over(w)
    return df.withColumn(prev_name, prev) \
        .withColumn(growth_name, pct(f"`{value}` - `{prev_name}`", f"`{prev_name}`"))
