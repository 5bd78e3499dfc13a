"""How fast reviews are answered, and which words come with low scores.

:func:`review_answer_lag` - per creation month and score: answered reviews
and the exact mean and maximum days from a review's creation to its first
answer. A review is a (review_id, order_id) pair; when it was answered more
than once, the earliest answer counts (ties broken by creation date, then
score, so the choice is reproducible). Picking that row is a hash aggregate
of a struct minimum per review, not a window.

:func:`review_words_by_score` - for each word of the free text, the reviews with a low
score and the others that contain it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import elapsed_seconds, month_start
from tillroll.functions.exact import pct, ratio
from tillroll.plans import sqltext as q
from tillroll.sources.tables import Tables

DAY = 86400
LOW_SCORE = 2
# A letter and the letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"


def review_answer_lag(reviews: DataFrame) -> DataFrame:
    answered = reviews.where(F.col("review_score").isNotNull()
                             & F.col("review_creation_date").isNotNull()
                             & F.col("review_answer_timestamp").isNotNull())
    first = answered.groupBy("review_id", "order_id").agg(
        F.min(F.struct("review_answer_timestamp", "review_creation_date", "review_score"))
        .alias("r")).select(
        F.col("r.review_answer_timestamp").alias("answered"),
        F.col("r.review_creation_date").alias("created"),
        F.col("r.review_score").alias("review_score"))
    lag = elapsed_seconds("created", "answered")
    grouped = first.groupBy(month_start("created").alias("month"), "review_score").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum(lag).alias("total"), F.max(lag).alias("longest"))
    return grouped.select(
        "month", "review_score", F.col("reviews").cast("bigint"),
        ratio("total", f"reviews * {DAY}", 1).cast("decimal(20,1)").alias("avg_answer_days"),
        ratio("longest", str(DAY), 1).cast("decimal(20,1)").alias("max_answer_days"))


def review_words_by_score(reviews: DataFrame) -> DataFrame:
    """``word, low_reviews, other_reviews, low_share_pct`` for every word of titles and messages.

    A review is a distinct (review_id, order_id, review_score) with the text of all its rows; a word counts
    once in it. Case does not matter, accents do. Null and empty texts hold no words.
    """
    found = F.flatten(F.array(*(F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD), F.lit(0))
                                for c in ("review_comment_title", "review_comment_message"))))
    words = reviews.where(F.col("review_score").isNotNull()).select(
        "review_id", "order_id", (F.col("review_score") <= LOW_SCORE).alias("low"), "review_score",
        F.array_sort(F.array_distinct(F.transform(found, F.lower))).alias("words")).where(F.size("words") > 0)
    # Equal word lists of a review's copies collapse before the shuffle.
    each = words.groupBy("review_id", "order_id", "review_score", "low").agg(F.collect_set("words").alias("lists")) \
        .select("low", F.explode(F.array_distinct(F.flatten("lists"))).alias("word"))
    return each.groupBy("word").agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("other_reviews")) \
        .withColumn("low_share_pct", pct("low_reviews", "low_reviews + other_reviews"))


def review_words_by_score_query(spark: SparkSession, folder: str) -> DataFrame:
    return review_words_by_score(Tables(spark, folder).raw("reviews"))


def review_answer_lag_query(spark: SparkSession, folder: str) -> DataFrame:
    # Repeated rows don't change a review's first answer, so the comments need not be read to find them.
    return review_answer_lag(Tables(spark, folder).raw("reviews"))


REVIEW_ANSWER_LAG_SQL = f"""
WITH r AS (
  SELECT review_id, order_id, review_score, review_creation_date AS created,
         review_answer_timestamp AS answered,
         row_number() OVER (PARTITION BY review_id, order_id
                            ORDER BY review_answer_timestamp, review_creation_date,
                                     review_score) AS k
  FROM {q.distinct_table('reviews')} x
  WHERE review_score IS NOT NULL AND review_creation_date IS NOT NULL
    AND review_answer_timestamp IS NOT NULL),
g AS (SELECT CAST(date_trunc('month', created) AS DATE) AS month, review_score,
             count(*) AS n, sum(epoch_us(answered) - epoch_us(created)) AS total,
             max(epoch_us(answered) - epoch_us(created)) AS longest
      FROM r WHERE k = 1 GROUP BY 1, 2)
SELECT month, review_score, CAST(n AS BIGINT) AS reviews,
       {q.ratio('total', 'n * 86400000000', 1)} AS avg_answer_days,
       {q.ratio('longest', '86400000000', 1)} AS max_answer_days
FROM g
"""

REVIEW_WORDS_BY_SCORE_SQL = f"""
WITH t AS (SELECT review_id, order_id, review_score, unnest([review_comment_title, review_comment_message]) AS text
           FROM reviews WHERE review_score IS NOT NULL),
w AS (SELECT DISTINCT review_id, order_id, review_score,
             lower(unnest(regexp_extract_all(text, '{WORD}'))) AS word FROM t),
g AS (SELECT word, count(*) FILTER (WHERE review_score <= {LOW_SCORE}) AS low_reviews,
             count(*) FILTER (WHERE review_score > {LOW_SCORE}) AS other_reviews FROM w GROUP BY 1)
SELECT word, low_reviews, other_reviews, {q.pct('low_reviews', 'low_reviews + other_reviews')} AS low_share_pct
FROM g
"""
