"""Which persons will order again soon, predicted from what was known at a point in time.

A history is what the tables held before a cut-off: orders purchased earlier, and only
those of their deliveries and reviews that are dated earlier too. The model learns from
histories at earlier cut-offs, whose following days are already known, and is applied to the
history at the date asked for. Nothing dated later than that can change a prediction.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import elapsed_days
from tillroll.operators.customers import order_payments
from tillroll.session import checkpoint_dir
from tillroll.sources.tables import Tables

AS_OF = datetime(2018, 4, 1)
HORIZON_DAYS = 180
# Days before the date asked for at which the model looks back; all are followed by a known horizon.
LOOK_BACKS = (180, 240)

FEATURES = ("recency", "recent", "orders", "several", "rate", "spend", "items", "low_score", "high_score", "late")


def order_histories(purchases: DataFrame, buyers: DataFrame, items: DataFrame, payments: DataFrame,
                    reviews: DataFrame, before: datetime) -> DataFrame:
    """One row per dated order purchased before ``before``, with its person and dated facts."""
    known = purchases.where(F.col("order_purchase_timestamp") < _at(before)) \
        .join(buyers.select("customer_id", "customer_unique_id"), "customer_id")
    sold = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items"))
    scored = reviews.where((F.col("review_creation_date") < _at(before)) & F.col("review_score").isNotNull()) \
        .groupBy("order_id").agg(F.min(F.struct("review_creation_date", "review_score")).alias("r"))
    return known.join(order_payments(payments).select("order_id", "paid"), "order_id", "left") \
        .join(sold, "order_id", "left").join(scored, "order_id", "left") \
        .select("customer_unique_id", F.col("order_purchase_timestamp").alias("purchased"),
                F.col("paid").cast("double").alias("paid"), "items",
                F.col("r.review_creation_date").alias("reviewed"), F.col("r.review_score").alias("score"),
                F.col("order_delivered_customer_date").alias("delivered"),
                F.col("order_estimated_delivery_date").alias("estimated"))


def _at(moment: datetime) -> Column:
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def person_features(histories: DataFrame, cut: datetime) -> DataFrame:
    """FEATURES of every person with an order before ``cut``, from facts dated before it."""
    at = _at(cut)
    reviewed = F.col("reviewed") < at
    late = (F.col("delivered") < at) & (F.col("delivered") > F.col("estimated"))
    per_person = histories.where(F.col("purchased") < at).groupBy("customer_unique_id").agg(
        F.max("purchased").alias("last"), F.min("purchased").alias("first"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("purchased") >= _at(cut - timedelta(days=90))).alias("new"),
        F.sum("paid").alias("paid"), F.sum("items").alias("sold"),
        F.count_if(reviewed & (F.col("score") <= 2)).alias("low"), F.count_if(reviewed & (F.col("score") == 5)).alias("high"),
        F.count_if(late).alias("delays"))
    per_order = {"items": F.coalesce("sold", F.lit(0)), "low_score": F.col("low"), "high_score": F.col("high"),
                 "late": F.col("delays")}
    return per_person.select(
        "customer_unique_id",
        F.log1p(elapsed_days("last", at)).alias("recency"), F.log1p("new").alias("recent"), F.log("n").alias("orders"),
        (F.col("n") > 1).cast("double").alias("several"),
        # Repeat orders per day since the first one, steadied by a month.
        ((F.col("n") - 1) / (elapsed_days("first", at) + 30)).alias("rate"),
        F.log1p(F.coalesce("paid", F.lit(0.0)) / F.col("n")).alias("spend"),
        *((value / F.col("n")).cast("double").alias(name) for name, value in per_order.items()))


def repeat_probabilities(histories: DataFrame, as_of: datetime = AS_OF, horizon: int = HORIZON_DAYS,
                         look_backs: Sequence[int] = LOOK_BACKS) -> DataFrame:
    """``customer_unique_id, p_repeat``: the chance of an order within ``horizon`` days from ``as_of``.

    ``histories`` comes from :func:`order_histories` with the same date. Every look-back must be at least
    ``horizon`` days long. Where no earlier person ordered again, or all did, their share is the prediction.
    """
    if min(look_backs) < horizon:
        raise ValueError("a look-back must leave its whole horizon before as_of")
    checkpoint_dir(histories.sparkSession)
    # Written once: fitting reads it many times.
    histories = histories.where(F.col("purchased") < _at(as_of)).checkpoint()
    train = None
    for days in look_backs:
        cut = as_of - timedelta(days=days)
        again = histories.where((F.col("purchased") >= _at(cut)) & (F.col("purchased") < _at(cut + timedelta(days=horizon)))) \
            .select("customer_unique_id").distinct().withColumn("label", F.lit(1.0))
        rows = person_features(histories, cut).join(again, "customer_unique_id", "left").fillna(0.0, ["label"])
        train = rows if train is None else train.unionByName(rows)
    train = train.checkpoint()
    now = person_features(histories, as_of)
    share, kinds = train.agg(F.avg("label"), F.count_distinct("label")).first()
    if kinds < 2:
        return now.select("customer_unique_id", F.lit(share or 0.0).alias("p_repeat"))
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                             LogisticRegression(maxIter=50, regParam=1e-3)]).fit(train)
    return model.transform(now).select("customer_unique_id", vector_to_array("probability")[1].alias("p_repeat"))


def repeat_purchase_model_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return repeat_probabilities(order_histories(
        t.rows("purchases", "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_customer_date",
               "order_estimated_delivery_date"),
        t.rows("buyers", "customer_id", "customer_unique_id"),
        t.rows("purchase_items", "order_id", "order_item_id"),
        t.rows("payments", "order_id", "payment_sequential", "payment_value"), t.raw("reviews"), AS_OF))


# Whether each person ordered again within the horizon, to measure predictions by.
REPEAT_PURCHASE_LABELS_SQL = f"""
WITH o AS (SELECT b.customer_unique_id, p.order_purchase_timestamp AS ts
           FROM (SELECT DISTINCT * FROM purchases) p JOIN (SELECT DISTINCT * FROM buyers) b USING (customer_id))
SELECT customer_unique_id,
       CAST(count(*) FILTER (WHERE ts >= TIMESTAMP '{AS_OF}' AND ts < TIMESTAMP '{AS_OF}' + INTERVAL {HORIZON_DAYS} DAY) > 0
            AS INTEGER) AS label
FROM o GROUP BY 1 HAVING min(ts) < TIMESTAMP '{AS_OF}'
"""
