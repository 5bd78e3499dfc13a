"""Category revenue: weekly trend, all-time leaders, co-purchases and reviews.

* :func:`item_category_labels` - every item with its readable category.
* :func:`category_weekly_gmv` - weekly item revenue per category over live
  dated orders, with the change from the category's previous week with sales.
* :func:`top_categories` - the ten categories with the most all-time revenue.
* :func:`top_category_trend` - the weekly rows of those ten categories.
* :func:`category_pair_counts` - how often two categories share an order.
* :func:`review_score_by_category` - review count, mean and low-score share.

Revenue is ``price + freight_value``; an item with either part NULL adds
nothing. One product can hold a large share of all items: the item-product
join is left to adaptive execution, which splits a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import week_start
from tillroll.functions.exact import exact_mean, pct
from tillroll.operators.categories import item_revenue, label_items, period_growth
from tillroll.plans import sqltext as q
from tillroll.schemas import CANCELED, UNAVAILABLE
from tillroll.sources.tables import Tables

EXCLUDED_STATUSES = (CANCELED, UNAVAILABLE)
WEEKLY_COLUMNS = ("week", "category", "gmv", "items_sold", "prev_week_gmv", "wow_growth_pct")


def live_dated_orders(purchases: DataFrame, exclude=EXCLUDED_STATUSES) -> DataFrame:
    """Orders with a purchase time and a status other than the excluded ones.

    ``NOT IN`` semantics: a NULL status is dropped too.
    """
    return purchases.where(F.col("order_purchase_timestamp").isNotNull()
                           & F.col("order_status").isNotNull()
                           & ~F.col("order_status").isin(*exclude))


def item_category_labels(items: DataFrame, products: DataFrame,
                         category_names: DataFrame) -> DataFrame:
    return label_items(items, products, category_names) \
        .select("order_id", "order_item_id", "product_id", "category")


def category_weekly_gmv(items: DataFrame, purchases: DataFrame, products: DataFrame,
                        category_names: DataFrame) -> DataFrame:
    return weekly_revenue(label_items(items, products, category_names), purchases)


def weekly_revenue(labelled: DataFrame, purchases: DataFrame) -> DataFrame:
    """:func:`category_weekly_gmv` from items that already have their category."""
    orders = live_dated_orders(purchases).select(
        "order_id", week_start("order_purchase_timestamp").alias("week"))
    weekly = labelled.join(orders, "order_id").groupBy("week", "category").agg(
        F.sum(item_revenue()).cast("decimal(38,2)").alias("gmv"),
        F.count(F.lit(1)).cast("bigint").alias("items_sold"))
    grown = period_growth(weekly, ["category"], "week", "gmv", "prev_week_gmv", "wow_growth_pct")
    return grown.select(*WEEKLY_COLUMNS).orderBy(
        F.col("week").asc(), F.col("gmv").desc_nulls_first(), F.col("category").asc())


def top_categories(items: DataFrame, products: DataFrame, category_names: DataFrame,
                   n: int = 10) -> DataFrame:
    return revenue_leaders(label_items(items, products, category_names), n)


def revenue_leaders(labelled: DataFrame, n: int = 10) -> DataFrame:
    """:func:`top_categories` from items that already have their category."""
    totals = labelled.groupBy("category").agg(
        F.count_distinct("order_id").cast("bigint").alias("orders"),
        F.sum(item_revenue()).cast("decimal(38,2)").alias("gmv"))
    return totals.orderBy(F.col("gmv").desc_nulls_first(), F.col("category").asc()).limit(n)


def top_category_trend(weekly: DataFrame, top: DataFrame) -> DataFrame:
    """Weekly rows of the top categories (a semi-join on at most ``n`` labels)."""
    return weekly.join(top.select("category"), "category", "left_semi") \
        .select(*WEEKLY_COLUMNS).orderBy("category", "week")


def category_pair_counts(items: DataFrame, products: DataFrame,
                         category_names: DataFrame) -> DataFrame:
    """Orders containing both categories of a pair, and their items' revenue.

    Items first collapse to one row per (order, category), so the self-join
    on the order multiplies only the distinct labels of one order, a set
    bounded by the number of categories however many items the order has.
    """
    per_order = label_items(items, products, category_names).groupBy("order_id", "category") \
        .agg(F.sum(item_revenue()).alias("gmv"))
    a = per_order.select("order_id", F.col("category").alias("category_a"),
                         F.col("gmv").alias("gmv_a"))
    b = per_order.select("order_id", F.col("category").alias("category_b"),
                         F.col("gmv").alias("gmv_b"))
    pairs = a.join(b, "order_id").where(F.col("category_a") < F.col("category_b"))
    return pairs.groupBy("category_a", "category_b").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        (F.coalesce(F.sum("gmv_a"), F.lit(0)) + F.coalesce(F.sum("gmv_b"), F.lit(0)))
        .alias("gmv_total"),
        (F.count("gmv_a") + F.count("gmv_b")).alias("gmv_parts")) \
        .select("category_a", "category_b", "orders",
                F.when(F.col("gmv_parts") > 0, F.col("gmv_total")).cast("decimal(38,2)")
                .alias("gmv"))


def review_score_by_category(reviews: DataFrame, items: DataFrame, products: DataFrame,
                             category_names: DataFrame) -> DataFrame:
    """Review count, exact mean score and low-score share per category."""
    scored = reviews.where(F.col("review_score").isNotNull()) \
        .select("review_id", "order_id", "review_score").distinct()
    order_categories = label_items(items, products, category_names) \
        .select("order_id", "category").distinct()
    joined = scored.join(order_categories, "order_id")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("review_score").alias("score_total"),
        F.count_if(F.col("review_score") <= 2).alias("low")) \
        .select("category", F.col("reviews").cast("bigint"),
                exact_mean("`score_total`", "`reviews`", 2).alias("avg_score"),
                pct("`low`", "`reviews`").alias("low_score_pct"))


# ---------------------------------------------------------------- jobs

ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "price", "freight_value")


def _catalog(t: Tables):
    return (t.rows("products", "product_id", "product_category_name"),
            t.rows("category_names", "product_category_name", "product_category_name_english"))


def item_category_labels_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return item_category_labels(t.rows("purchase_items", *ITEM_COLUMNS), *_catalog(t))


def category_weekly_gmv_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return category_weekly_gmv(
        t.rows("purchase_items", *ITEM_COLUMNS),
        t.rows("purchases", "order_id", "order_status", "order_purchase_timestamp"),
        *_catalog(t))


def top_categories_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return top_categories(t.rows("purchase_items", *ITEM_COLUMNS), *_catalog(t))


def top_category_trend_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_category_trend(category_weekly_gmv_query(spark, folder),
                              top_categories_query(spark, folder))


def category_pair_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return category_pair_counts(t.rows("purchase_items", *ITEM_COLUMNS), *_catalog(t))


def review_score_by_category_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return review_score_by_category(
        t.raw("reviews"), t.rows("purchase_items", *ITEM_COLUMNS), *_catalog(t))


# ---------------------------------------------------------------- SQL statements

CATEGORY_LABELS_SQL = f"""
SELECT i.*, coalesce(cn.product_category_name_english, pr.product_category_name, 'unknown')
         AS category
FROM {q.distinct_table('purchase_items')} i
JOIN {q.distinct_table('products')} pr ON i.product_id = pr.product_id
LEFT JOIN {q.distinct_table('category_names')} cn
  ON pr.product_category_name = cn.product_category_name
"""

ITEM_CATEGORY_LABELS_SQL = f"""
SELECT order_id, order_item_id, product_id, category FROM ({CATEGORY_LABELS_SQL})
"""

CATEGORY_WEEKLY_GMV_SQL = f"""
WITH l AS ({CATEGORY_LABELS_SQL}),
w AS (SELECT CAST(date_trunc('week', p.order_purchase_timestamp) AS DATE) AS week, l.category,
             CAST(sum(l.price + l.freight_value) AS DECIMAL(38,2)) AS gmv,
             CAST(count(*) AS BIGINT) AS items_sold
      FROM l JOIN {q.distinct_table('purchases')} p ON l.order_id = p.order_id
      WHERE p.order_purchase_timestamp IS NOT NULL
        AND p.order_status NOT IN ('canceled', 'unavailable')
      GROUP BY 1, 2),
g AS (SELECT *, lag(gmv) OVER (PARTITION BY category ORDER BY week) AS prev_week_gmv FROM w)
SELECT week, category, gmv, items_sold, prev_week_gmv,
       {q.pct(q.cents('gmv - prev_week_gmv'), q.cents('prev_week_gmv'))} AS wow_growth_pct
FROM g ORDER BY week, gmv DESC NULLS FIRST, category
"""

TOP_CATEGORIES_SQL = f"""
SELECT category, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(sum(price + freight_value) AS DECIMAL(38,2)) AS gmv
FROM ({CATEGORY_LABELS_SQL}) GROUP BY category
ORDER BY gmv DESC NULLS FIRST, category LIMIT 10
"""

TOP_CATEGORY_TREND_SQL = f"""
SELECT * FROM ({CATEGORY_WEEKLY_GMV_SQL})
WHERE category IN (SELECT category FROM ({TOP_CATEGORIES_SQL}))
ORDER BY category, week
"""

CATEGORY_PAIR_COUNTS_SQL = f"""
WITH oc AS (SELECT order_id, category, sum(price + freight_value) AS gmv
            FROM ({CATEGORY_LABELS_SQL}) GROUP BY 1, 2)
SELECT a.category AS category_a, b.category AS category_b, CAST(count(*) AS BIGINT) AS orders,
       CAST(CASE WHEN count(a.gmv) + count(b.gmv) > 0
                 THEN coalesce(sum(a.gmv), 0) + coalesce(sum(b.gmv), 0) END AS DECIMAL(38,2))
         AS gmv
FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY 1, 2
"""

REVIEW_SCORE_BY_CATEGORY_SQL = f"""
WITH r AS (SELECT DISTINCT review_id, order_id, review_score FROM reviews
           WHERE review_score IS NOT NULL),
oc AS (SELECT DISTINCT order_id, category FROM ({CATEGORY_LABELS_SQL})),
j AS (SELECT oc.category, r.review_score FROM r JOIN oc ON r.order_id = oc.order_id),
g AS (SELECT category, count(*) AS n, sum(review_score) AS total,
             count(*) FILTER (WHERE review_score <= 2) AS low FROM j GROUP BY 1)
SELECT category, CAST(n AS BIGINT) AS reviews, {q.ratio('total', 'n', 2)} AS avg_score,
       {q.pct('low', 'n')} AS low_score_pct
FROM g
"""
