"""How concentrated spend is among paying persons.

* :func:`customer_spend_rank` ranks every paying person by total spend
  (``RANK`` and ``PERCENT_RANK`` semantics, NULL spend ranking first).
* :func:`gmv_concentration` sums the spend of the top 5, 10, 20 and 50
  percent. A person is in the top p% when ``(rank-1)/(n-1) <= p/100``, so
  ties enter together. That set is exactly "everyone whose spend is at least
  the spend at 0-based position ``floor(p·(n-1)/100)``", so only four order
  statistics are needed, then a single aggregate pass.
* :func:`top_customers` is the 20-person leaderboard. Everyone who outranks a
  leaderboard row is on the leaderboard, so ranking the 20 rows among
  themselves gives their global rank; Spark's top-k keeps only k rows per
  task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.exact import pct
from tillroll.operators.customers import customer_metrics, paying_customers
from tillroll.operators.ordering import global_positions, global_rank
from tillroll.plans import sqltext as q
from tillroll.sources.tables import Tables

CUTS = (5, 10, 20, 50)



def _spend_order():
    return [F.col("spend").desc_nulls_first()]


def _id_order():
    return [F.col("customer_unique_id").asc()]


def cut_position(n: int, cut: int) -> int:
    """Largest 0-based position whose person is inside the top ``cut`` percent."""
    return (cut * (n - 1)) // 100 if n > 0 else 0


def _at_least(threshold, found: bool):
    """Inside a cut: NULL spend (ranked first) always; others when >= the threshold."""
    if not found:
        return F.lit(False)
    if threshold is None:
        return F.col("spend").isNull()
    return F.col("spend").isNull() | (F.col("spend") >= F.lit(threshold))


def customer_spend_rank(paying: DataFrame) -> DataFrame:
    """Rank and percent rank of every paying person by spend."""
    ranked = global_rank(paying.select("customer_unique_id", "spend"), "spend", _spend_order(),
                         _id_order())
    return ranked.select("customer_unique_id", "spend", "rank", "percent_rank")


def gmv_concentration(paying: DataFrame, cuts=CUTS) -> DataFrame:
    """One row: spend in each top cut, total spend and each cut's share."""
    population = paying.select("customer_unique_id", "spend")
    ranked, n = global_positions(population, _spend_order() + _id_order(), "__pos")
    positions = {c: cut_position(n, c) for c in cuts}
    # At most one row per cut reaches the driver: the spend at each cut position.
    picked = {r["__pos"]: r["spend"] for r in
              ranked.where(F.col("__pos").isin(sorted(set(positions.values()))))
              .select("__pos", "spend").collect()}
    inside = {c: _at_least(picked.get(p), p in picked) for c, p in positions.items()}
    sums = ranked.agg(
        *(F.sum(F.when(inside[c], F.col("spend"))).alias(f"top_{c}_pct_gmv") for c in cuts),
        F.sum("spend").alias("total_gmv"))
    return sums.select(
        *(F.col(f"top_{c}_pct_gmv").cast("decimal(38,2)").alias(f"top_{c}_pct_gmv") for c in cuts),
        F.col("total_gmv").cast("decimal(38,2)").alias("total_gmv"),
        *(pct(f"top_{c}_pct_gmv", "total_gmv").alias(f"top_{c}_pct_share")
          for c in cuts))


def top_customers(paying: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` highest spenders with their global rank."""
    top = paying.orderBy(*_spend_order(), *_id_order()).limit(n)
    w = Window.orderBy(*_spend_order())
    return (top.select(F.rank().over(w).cast("int").alias("rank"), "customer_unique_id",
                       F.col("paid_orders").cast("bigint").alias("orders"),
                       F.col("spend").alias("total_spend"))
            .orderBy(F.col("total_spend").desc_nulls_first(), "customer_unique_id"))


def pareto_shares(concentration: DataFrame, cuts=CUTS) -> DataFrame:
    """The cut shares of :func:`gmv_concentration` as ordered rows."""
    return concentration.select(F.inline(F.array(*(
        F.struct(F.lit(f"Top {c}%").alias("bucket"),
                 F.col(f"top_{c}_pct_share").alias("share_pct")) for c in cuts))))


# ---------------------------------------------------------------- jobs


def _paying(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    metrics = customer_metrics(
        t.rows("purchases", "order_id", "customer_id", "order_purchase_timestamp"),
        t.rows("buyers", "customer_id", "customer_unique_id"),
        t.rows("payments", "order_id", "payment_sequential", "payment_value"))
    return paying_customers(metrics)


def customer_metrics_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return customer_metrics(
        t.rows("purchases", "order_id", "customer_id", "order_purchase_timestamp"),
        t.rows("buyers", "customer_id", "customer_unique_id"),
        t.rows("payments", "order_id", "payment_sequential", "payment_value"))


def customer_spend_rank_query(spark: SparkSession, folder: str) -> DataFrame:
    return customer_spend_rank(_paying(spark, folder))


def gmv_concentration_query(spark: SparkSession, folder: str) -> DataFrame:
    return gmv_concentration(_paying(spark, folder))


def top_customers_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_customers(_paying(spark, folder))


def pareto_shares_query(spark: SparkSession, folder: str) -> DataFrame:
    return pareto_shares(gmv_concentration_query(spark, folder))


# ---------------------------------------------------------------- SQL statements

CUSTOMER_METRICS_SQL = f"""
WITH p AS {q.distinct_table('purchases')}, b AS {q.distinct_table('buyers')},
pay AS (SELECT order_id, count(*) AS payment_rows, sum(payment_value) AS paid
        FROM {q.distinct_table('payments')} x GROUP BY order_id)
SELECT b.customer_unique_id,
       max(p.order_purchase_timestamp) AS last_order_ts,
       CAST(count(DISTINCT p.order_id) AS BIGINT) AS orders,
       CAST(count(DISTINCT CASE WHEN pay.payment_rows > 0 THEN p.order_id END) AS BIGINT)
         AS paid_orders,
       count(DISTINCT CASE WHEN pay.payment_rows > 0 THEN p.order_id END) > 0 AS has_payment,
       CAST(sum(pay.paid) AS DECIMAL(38,2)) AS spend
FROM p JOIN b ON p.customer_id = b.customer_id
LEFT JOIN pay ON pay.order_id = p.order_id
GROUP BY b.customer_unique_id
"""

_PAYING = f"(SELECT * FROM ({CUSTOMER_METRICS_SQL}) WHERE has_payment)"

CUSTOMER_SPEND_RANK_SQL = f"""
WITH u AS {_PAYING},
r AS (SELECT customer_unique_id, spend,
             rank() OVER (ORDER BY spend DESC NULLS FIRST) AS rk,
             count(*) OVER () AS n FROM u)
SELECT customer_unique_id, spend, CAST(rk AS BIGINT) AS rank,
       CASE WHEN n = 1 THEN 0.0 ELSE CAST(rk - 1 AS DOUBLE) / (n - 1) END AS percent_rank
FROM r
"""

GMV_CONCENTRATION_SQL = f"""
WITH u AS {_PAYING},
r AS (SELECT spend, rank() OVER (ORDER BY spend DESC NULLS FIRST) AS rk,
             count(*) OVER () AS n FROM u),
s AS (
  SELECT {", ".join(
      f"sum(spend) FILTER (WHERE n = 1 OR 100 * (rk - 1) <= {c} * (n - 1)) AS t{c}"
      for c in CUTS)},
         sum(spend) AS total FROM r)
SELECT {", ".join(f"CAST(t{c} AS DECIMAL(38,2)) AS top_{c}_pct_gmv" for c in CUTS)},
       CAST(total AS DECIMAL(38,2)) AS total_gmv,
       {", ".join(f"{q.pct(q.cents(f't{c}'), q.cents('total'))} AS top_{c}_pct_share"
                  for c in CUTS)}
FROM s
"""

TOP_CUSTOMERS_SQL = f"""
WITH u AS {_PAYING},
r AS (SELECT customer_unique_id, paid_orders, spend,
             rank() OVER (ORDER BY spend DESC NULLS FIRST) AS rk FROM u)
SELECT CAST(rk AS INTEGER) AS rank, customer_unique_id, CAST(paid_orders AS BIGINT) AS orders,
       spend AS total_spend
FROM r ORDER BY spend DESC NULLS FIRST, customer_unique_id LIMIT 20
"""

PARETO_SHARES_SQL = f"""
WITH g AS ({GMV_CONCENTRATION_SQL})
SELECT bucket, share_pct FROM (
  {" UNION ALL ".join(
      f"SELECT {i} AS k, 'Top {c}%' AS bucket, top_{c}_pct_share AS share_pct FROM g"
      for i, c in enumerate(CUTS))})
ORDER BY k
"""
