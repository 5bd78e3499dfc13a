"""Monthly cohorts of first-time buyers.

A person's cohort is the month of their first dated order. The analyses work
on the distinct (person, month) pairs: however many orders one person
places, they become at most one row per month before anything is shuffled by
person, so a very active person cannot overload a task.

* :func:`cohort_retention` - share of each cohort ordering N months later;
* :func:`cohort_matrix` - the same as one row per cohort, one column per offset;
* :func:`cohort_revenue_retention` - payment revenue by cohort and offset,
  relative to the cohort's first month;
* :func:`cohort_lifetime_value` - revenue summed up by month offset, per cohort person;
* :func:`approx_cohort_retention` and :func:`approx_monthly_buyers` - the
  same counts from HyperLogLog sketches, for inputs where exact distinct
  counting is too costly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, months_between_starts
from tillroll.functions.exact import pct, ratio
from tillroll.operators.customers import order_payments, person_orders
from tillroll.plans import sqltext as q
from tillroll.sources.tables import Tables

MATRIX_OFFSETS = 24  # columns '0'..'23' are always present in the matrix


def dated_person_months(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Dated orders with person and purchase month."""
    return _dated_months(person_orders(purchases, buyers, "order_purchase_timestamp"))


def _dated_months(orders: DataFrame) -> DataFrame:
    return orders.where(F.col("order_purchase_timestamp").isNotNull()) \
        .withColumn("month", month_start("order_purchase_timestamp"))


def _with_cohort(person_months: DataFrame) -> DataFrame:
    """Adds the person's earliest month and the months since; needs one row per person and month."""
    earliest = F.min("month").over(Window.partitionBy("customer_unique_id"))
    return person_months.withColumn("cohort_month", earliest) \
        .withColumn("month_number", months_between_starts("month", "cohort_month"))


def _at_start(column: str) -> Column:
    """The cohort's value of ``column`` in its first month."""
    return F.max(F.when(F.col("month_number") == 0, F.col(column))).over(Window.partitionBy("cohort_month"))


def cohort_retention(purchases: DataFrame, buyers: DataFrame) -> DataFrame:
    """Cohort size and retained persons per month offset (sparse)."""
    return retention_of_orders(person_orders(purchases, buyers, "order_purchase_timestamp"))


def retention_of_orders(orders: DataFrame) -> DataFrame:
    """:func:`cohort_retention` from orders that already have their person."""
    pairs = _dated_months(orders).select("customer_unique_id", "month").distinct()
    counts = _with_cohort(pairs).groupBy("cohort_month", "month_number").agg(
        F.count(F.lit(1)).alias("retained_users"))
    return counts.withColumn("cohort_users", _at_start("retained_users")).select(
        "cohort_month", F.col("cohort_users").cast("bigint"), "month_number",
        F.col("retained_users").cast("bigint"),
        pct("`retained_users`", "`cohort_users`").alias("retention_pct"))


def cohort_matrix(retention: DataFrame, offsets: int = MATRIX_OFFSETS) -> DataFrame:
    """One row per cohort, one column per month offset, NULL where inactive.

    Columns '0'..'offsets-1' are always present; a higher observed offset adds
    its own column. Finding it is a one-value aggregate.
    """
    highest = retention.agg(F.max("month_number")).first()[0]
    values = list(range(max(offsets, (highest or 0) + 1)))
    wide = retention.groupBy("cohort_month").pivot("month_number", values) \
        .agg(F.first("retention_pct"))
    return wide.select("cohort_month", *(F.col(str(v)).cast("decimal(20,2)") for v in values)) \
        .orderBy("cohort_month")


def cohort_revenue_retention(purchases: DataFrame, buyers: DataFrame,
                             payments: DataFrame) -> DataFrame:
    """Orders and payment revenue per cohort and month offset."""
    return revenue_of_orders(dated_person_months(purchases, buyers)
                             .join(order_payments(payments).select("order_id", "paid"), "order_id", "left"))


def revenue_of_orders(orders: DataFrame) -> DataFrame:
    """:func:`cohort_revenue_retention` from orders that already have their person and payments."""
    monthly = _dated_months(orders).groupBy("customer_unique_id", "month") \
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("paid").alias("paid"))
    grouped = _with_cohort(monthly).groupBy("cohort_month", "month_number").agg(
        F.sum("orders").alias("orders"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast("decimal(38,2)").alias("revenue"))
    return revenue_shares(grouped)


def revenue_shares(sums: DataFrame) -> DataFrame:
    """Orders and revenue per cohort and month offset, with the share of the first month's revenue."""
    return sums.withColumn("first_revenue", _at_start("revenue")).select(
        "cohort_month", "month_number", F.col("orders").cast("bigint"), "revenue",
        pct("revenue", "first_revenue").alias("revenue_pct_of_first"))


def cohort_lifetime_value(purchases: DataFrame, buyers: DataFrame, payments: DataFrame) -> DataFrame:
    """Revenue of each cohort by months since its first, summed up and per person.

    Every month up to the latest order of all cohorts has a row, also without orders.
    """
    monthly = dated_person_months(purchases, buyers) \
        .join(order_payments(payments).select("order_id", "paid"), "order_id", "left") \
        .groupBy("customer_unique_id", "month").agg(F.sum("paid").alias("paid"))
    sums = _with_cohort(monthly).groupBy("cohort_month", "month_number").agg(
        F.sum("paid").alias("revenue"), F.count(F.lit(1)).alias("persons"))
    last = F.max(F.add_months("cohort_month", F.col("month_number"))).over(Window.partitionBy())
    # One row per cohort and month from here on.
    cohorts = sums.withColumn("last", last).where("month_number = 0").select(
        "cohort_month", F.col("persons").alias("cohort_users"),
        F.explode(F.sequence(F.lit(0), months_between_starts("last", "cohort_month"))).alias("month_number"))
    so_far = Window.partitionBy("cohort_month").orderBy("month_number")
    return cohorts.join(sums.drop("persons"), ["cohort_month", "month_number"], "left") \
        .withColumn("revenue", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)")) \
        .withColumn("cumulative_revenue", F.sum("revenue").over(so_far).cast("decimal(38,2)")) \
        .select("cohort_month", "month_number", F.col("cohort_users").cast("bigint"), "revenue", "cumulative_revenue",
                ratio("cumulative_revenue", "cohort_users", 2, 38).alias("value_per_person"))


def approx_cohort_retention(purchases: DataFrame, buyers: DataFrame,
                            rsd: float = 0.01) -> DataFrame:
    """Cohort retention with HyperLogLog distinct counts of persons."""
    pairs = dated_person_months(purchases, buyers).select("customer_unique_id", "month").distinct()
    counts = _with_cohort(pairs).groupBy("cohort_month", "month_number").agg(
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("retained_users"))
    return counts.withColumn("cohort_users", _at_start("retained_users")).select(
        "cohort_month", "month_number", "cohort_users", "retained_users",
        (F.col("retained_users") * 100.0 / F.col("cohort_users")).alias("retention_pct"))


def approx_monthly_buyers(purchases: DataFrame, buyers: DataFrame,
                          rsd: float = 0.01) -> DataFrame:
    """Exact orders and approximate distinct persons per purchase month."""
    return dated_person_months(purchases, buyers).groupBy("month").agg(
        F.count(F.lit(1)).cast("bigint").alias("orders"),
        F.approx_count_distinct("customer_unique_id", rsd).cast("double").alias("approx_buyers"))


# ---------------------------------------------------------------- jobs


def _orders(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return (t.rows("purchases", "order_id", "customer_id", "order_purchase_timestamp"),
            t.rows("buyers", "customer_id", "customer_unique_id"))


def cohort_retention_query(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(*_orders(spark, folder))


def cohort_matrix_query(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_matrix(cohort_retention_query(spark, folder))


def cohort_revenue_retention_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cohort_revenue_retention(
        *_orders(spark, folder),
        t.rows("payments", "order_id", "payment_sequential", "payment_value"))


def cohort_lifetime_value_query(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return cohort_lifetime_value(
        *_orders(spark, folder),
        t.rows("payments", "order_id", "payment_sequential", "payment_value"))


def approx_cohort_retention_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_cohort_retention(*_orders(spark, folder))


def approx_monthly_buyers_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_monthly_buyers(*_orders(spark, folder))


# ---------------------------------------------------------------- SQL statements

_MONTHS = f"""
SELECT b.customer_unique_id, p.order_id,
       CAST(date_trunc('month', p.order_purchase_timestamp) AS DATE) AS month
FROM {q.distinct_table('purchases')} p JOIN {q.distinct_table('buyers')} b
  ON p.customer_id = b.customer_id
WHERE p.order_purchase_timestamp IS NOT NULL
"""

_OFFSET = ("CAST(12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
           " AS INTEGER)")

COHORT_RETENTION_SQL = f"""
WITH o AS ({_MONTHS}),
c AS (SELECT customer_unique_id, min(month) AS cohort_month FROM o GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY 1),
a AS (SELECT c.cohort_month, {_OFFSET} AS month_number,
             count(DISTINCT o.customer_unique_id) AS retained_users
      FROM o JOIN c USING (customer_unique_id) GROUP BY 1, 2)
SELECT a.cohort_month, CAST(sz.cohort_users AS BIGINT) AS cohort_users, a.month_number,
       CAST(a.retained_users AS BIGINT) AS retained_users,
       {q.pct('a.retained_users', 'sz.cohort_users')} AS retention_pct
FROM a JOIN sz USING (cohort_month)
"""

COHORT_MATRIX_SQL = f"""
WITH r AS ({COHORT_RETENTION_SQL})
SELECT cohort_month, {", ".join(
    f'max(retention_pct) FILTER (WHERE month_number = {i}) AS "{i}"'
    for i in range(MATRIX_OFFSETS))}
FROM r GROUP BY cohort_month ORDER BY cohort_month
"""

COHORT_REVENUE_RETENTION_SQL = f"""
WITH o AS ({_MONTHS}),
c AS (SELECT customer_unique_id, min(month) AS cohort_month FROM o GROUP BY 1),
pay AS (SELECT order_id, sum(payment_value) AS paid
        FROM {q.distinct_table('payments')} x GROUP BY 1),
a AS (SELECT c.cohort_month, {_OFFSET} AS month_number, count(DISTINCT o.order_id) AS orders,
             CAST(coalesce(sum(pay.paid), 0) AS DECIMAL(38,2)) AS revenue
      FROM o JOIN c USING (customer_unique_id) LEFT JOIN pay USING (order_id) GROUP BY 1, 2),
f AS (SELECT cohort_month, revenue AS first_revenue FROM a WHERE month_number = 0)
SELECT a.cohort_month, a.month_number, CAST(a.orders AS BIGINT) AS orders, a.revenue,
       {q.pct(q.cents('a.revenue'), q.cents('f.first_revenue'))} AS revenue_pct_of_first
FROM a LEFT JOIN f USING (cohort_month)
"""

COHORT_LIFETIME_VALUE_SQL = f"""
WITH o AS ({_MONTHS}),
c AS (SELECT customer_unique_id, min(month) AS cohort_month FROM o GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY 1),
pay AS (SELECT order_id, sum(payment_value) AS paid
        FROM {q.distinct_table('payments')} x GROUP BY 1),
a AS (SELECT c.cohort_month, {_OFFSET} AS month_number, sum(pay.paid) AS revenue
      FROM o JOIN c USING (customer_unique_id) LEFT JOIN pay USING (order_id) GROUP BY 1, 2),
grid AS (SELECT cohort_month, cohort_users, CAST(unnest(generate_series(0, (
           SELECT max({_OFFSET}) FROM o))) AS INTEGER) AS month_number FROM sz),
r AS (SELECT cohort_month, month_number, cohort_users, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue
      FROM grid LEFT JOIN a USING (cohort_month, month_number)),
s AS (SELECT *, CAST(sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_number)
                     AS DECIMAL(38,2)) AS cumulative_revenue FROM r)
SELECT cohort_month, month_number, CAST(cohort_users AS BIGINT) AS cohort_users, revenue, cumulative_revenue,
       {q.ratio(q.cents('cumulative_revenue'), '100 * cohort_users', 2, 38)} AS value_per_person
FROM s
"""

APPROX_MONTHLY_BUYERS_EXACT_SQL = f"""
SELECT month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(DISTINCT customer_unique_id) AS DOUBLE) AS approx_buyers
FROM ({_MONTHS}) GROUP BY month
"""
