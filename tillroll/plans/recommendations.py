"""Products to recommend to each person, none of which they have bought.

The first places go to the best sellers of the category a person bought most, the
others to the best sellers of the whole shop. Each person skips what they own.
The work grows with the number of orders: no pairs of products or of persons
are formed, and a person who bought much of the catalogue is spread over many tasks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.customers import person_orders
from tillroll.operators.ordering import place_within
from tillroll.plans import sqltext as q
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import Tables

AS_OF = datetime(2018, 4, 1)
PLACES = 10
# Places for the person's own category. The measured hits of later orders fall with more of them.
OWN_CATEGORY = 2
# The list of all products; categories have names, so none is called this.
WHOLE_SHOP = ""


def best_sellers(bought: DataFrame) -> DataFrame:
    """``list, place, product_id``: products by ``items`` sold, in the whole shop and in each category."""
    lists = F.array_compact(F.array(F.lit(WHOLE_SHOP), "category"))
    counted = bought.groupBy("product_id", "category").agg(F.sum("items").alias("items")) \
        .select("product_id", "items", F.explode(lists).alias("list"))
    return place_within(counted, "list", [F.col("items").desc(), F.col("product_id").asc()]) \
        .select("list", "place", "product_id")


def first_not_owned(readers: DataFrame, owned: DataFrame, ranking: DataFrame, places: int) -> DataFrame:
    """``reader, nth, product_id``: for each reader of a list, its first ``places`` products they do not own.

    ``readers`` holds structs ``reader`` of person and list, ``owned`` the ``place`` of each product
    of the list that they own. The nth product not owned stands at place n plus the owned products
    before it, so counts suffice and nobody's list is walked.
    """
    ahead = place_within(owned, "reader", [F.col("place").asc()], "nth_owned") \
        .withColumn("free", F.col("place") - F.col("nth_owned")) \
        .groupBy("reader").agg(F.array(*(F.count_if(F.col("free") < n) for n in range(1, places + 1))).alias("skipped"))
    none = F.array(*(F.lit(0).cast("bigint") for _ in range(places)))
    return readers.join(ahead, "reader", "left") \
        .select("reader", F.posexplode(F.coalesce("skipped", none)).alias("nth", "skip")) \
        .select("reader", "nth", F.col("reader.list").alias("list"), (F.col("nth") + 1 + F.col("skip")).alias("place")) \
        .join(ranking, ["list", "place"]).select("reader", "nth", "product_id")


def recommend(purchases: DataFrame, buyers: DataFrame, items: DataFrame, products: DataFrame,
              as_of: datetime = AS_OF) -> DataFrame:
    """``customer_unique_id, rank, product_id``: ten products for every person with an order before ``as_of``."""
    checkpoint_dir(purchases.sparkSession)
    known = purchases.where(F.col("order_purchase_timestamp") < F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz"))
    orders = person_orders(known, buyers)
    # Written once: persons, best sellers and owned products all come from it.
    sold = orders.join(items.where(F.col("product_id").isNotNull()).select("order_id", "product_id"), "order_id", "left") \
        .join(products.select("product_id", F.nullif("product_category_name", F.lit(WHOLE_SHOP)).alias("category")),
              "product_id", "left") \
        .groupBy("customer_unique_id", "product_id", "category").agg(F.count(F.lit(1)).alias("items")).checkpoint()
    bought = sold.where(F.col("product_id").isNotNull())
    ranking = best_sellers(bought).checkpoint()

    favourite = bought.where(F.col("category").isNotNull()).groupBy("customer_unique_id", "category") \
        .agg(F.sum("items").alias("items")).groupBy("customer_unique_id") \
        .agg(F.min(F.struct(-F.col("items"), F.col("category").alias("list"))).alias("best"))
    own = favourite.select(F.struct("customer_unique_id", "best.list").alias("reader"))
    shop = sold.select(F.struct("customer_unique_id", F.lit(WHOLE_SHOP).alias("list")).alias("reader")).distinct()
    owned = bought.join(ranking, "product_id") \
        .select(F.struct("customer_unique_id", "list").alias("reader"), "place")
    # So many of the whole shop's that ten are left when the category's are among them.
    picks = first_not_owned(own, owned.join(own, "reader", "left_semi"), ranking, OWN_CATEGORY) \
        .select("reader", "product_id", F.col("nth").alias("turn")) \
        .unionByName(first_not_owned(shop, owned.where(F.col("reader.list") == WHOLE_SHOP), ranking, PLACES)
                     .select("reader", "product_id", (F.col("nth") + OWN_CATEGORY).alias("turn")))
    # A person has at most PLACES + OWN_CATEGORY rows here.
    best = Window.partitionBy("customer_unique_id").orderBy("turn")
    return picks.groupBy(F.col("reader.customer_unique_id").alias("customer_unique_id"), "product_id") \
        .agg(F.min("turn").alias("turn")).withColumn("rank", F.row_number().over(best)) \
        .where(F.col("rank") <= PLACES).select("customer_unique_id", "rank", "product_id")


def product_recommendations_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return recommend(t.rows("purchases", "order_id", "customer_id", "order_purchase_timestamp"),
                     t.rows("buyers", "customer_id", "customer_unique_id"),
                     t.rows("purchase_items", "order_id", "order_item_id", "product_id"),
                     t.rows("products", "product_id", "product_category_name"))


# The same choice from every pair of person and product, for small tables.
PRODUCT_RECOMMENDATIONS_SQL = f"""
WITH o AS (SELECT b.customer_unique_id AS person, i.product_id, nullif(g.product_category_name, '') AS category
           FROM {q.distinct_table('purchases')} p JOIN {q.distinct_table('buyers')} b USING (customer_id)
           LEFT JOIN {q.distinct_table('purchase_items')} i ON i.order_id = p.order_id
           LEFT JOIN products g USING (product_id) WHERE p.order_purchase_timestamp < TIMESTAMP '{AS_OF}'),
n AS (SELECT product_id, category, count(*) AS items FROM o WHERE product_id IS NOT NULL GROUP BY 1, 2),
f AS (SELECT person, category FROM o WHERE product_id IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY person ORDER BY count(*) DESC, category) = 1),
a AS (SELECT u.person, n.*, f.category IS NOT DISTINCT FROM n.category AND n.category IS NOT NULL AS own
      FROM (SELECT DISTINCT person FROM o) u CROSS JOIN n LEFT JOIN f USING (person)
      WHERE NOT EXISTS (SELECT 1 FROM o WHERE o.person = u.person AND o.product_id = n.product_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY person, own ORDER BY items DESC, product_id) AS nth FROM a)
SELECT person AS customer_unique_id, CAST(row_number() OVER (PARTITION BY person ORDER BY
         CASE WHEN own AND nth <= {OWN_CATEGORY} THEN nth ELSE {OWN_CATEGORY} + 1 END, items DESC, product_id) AS INTEGER) AS rank,
       product_id
FROM r QUALIFY rank <= {PLACES}
"""
