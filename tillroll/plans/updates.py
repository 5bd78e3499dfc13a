"""Keeping published tables and reports up to date, delivery by delivery.

A delivery holds new and changed rows of some tables. They are merged by key, and only
what they touch is computed again: the months and weeks of the orders concerned, the
persons behind those orders, and the cohorts of these persons. Layout of the folder::

    <root>/<table or report>/version-...      see :mod:`tillroll.sources.merge`
    <root>/release-<utc time>-<random>/_COMPLETE   written last: the version of each table and report

Orders, items and persons are looked up by hashes of the ids concerned, so that what a delivery
shuffles grows with the delivery and not with the tables. A first delivery is computed whole.

Readers take the newest release, so tables and reports switch together. A delivery
that was stopped part-way is invisible; run again, it starts from the last release.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_start, week_start
from tillroll.operators.categories import label_items, period_growth
from tillroll.operators.customers import metrics_of_orders, paid_orders
from tillroll.operators.lookup import Lookup
from tillroll.plans import category, cohort, funnel
from tillroll.schemas import TABLES
from tillroll.session import checkpoint_dir, scratch_dir
from tillroll.sources import fs
from tillroll.sources.merge import BUCKETS, MARKER, bucket_of, merge_batch, publish_parts, read_parts, read_version

RELEASE = "release-"
UPDATED_TABLES = ("buyers", "purchases", "purchase_items", "payments", "products", "category_names")
REPORT_COLUMNS = {
    "monthly_funnel": "month date, purchased bigint, delivered bigint, delivery_rate_pct decimal(20,2)",
    "category_weekly_gmv": "week date, category string, gmv decimal(38,2), items_sold bigint, "
                           "prev_week_gmv decimal(38,2), wow_growth_pct decimal(20,2)",
    "cohort_revenue_retention": "cohort_month date, month_number int, orders bigint, revenue decimal(38,2), "
                                "revenue_pct_of_first decimal(20,2)",
    "customer_metrics": "customer_unique_id string, last_order_ts timestamp_ntz, orders bigint, paid_orders bigint, "
                        "has_payment boolean, spend decimal(38,2)",
}
Tables = dict[str, DataFrame]


def current_release(spark: SparkSession, root: str) -> dict[str, str]:
    """Version folder of each table and report in the newest release; empty before the first."""
    for name in reversed([d for d in fs.list_dirs(spark, root) if d.startswith(RELEASE)]):
        marker = os.path.join(root, name, MARKER)
        if fs.exists(spark, marker):
            return json.loads(fs.read_text(spark, marker))
    return {}


def read_released(spark: SparkSession, root: str, name: str, release: Mapping[str, str] | None = None) -> DataFrame:
    """A table or report of ``release``, by default of the newest one."""
    release = current_release(spark, root) if release is None else release
    folder = os.path.join(root, name)
    schema = TABLES[name].schema if name in TABLES else REPORT_COLUMNS[name]
    return read_parts(spark, folder, read_version(spark, folder, release.get(name)), schema)


def changed_rows(batch: DataFrame, old: DataFrame, key: list[str]) -> DataFrame:
    """Distinct rows of ``batch`` that ``old`` does not hold in the same form."""
    batch = batch.checkpoint()
    return batch.subtract(Lookup(batch, key).near(old).select(*batch.columns))


def _orders_concerned(changed: Tables, tables: Tables) -> DataFrame:
    """Ids of the orders that changed rows of any table belong to."""
    found = [changed[t] for t in ("purchases", "purchase_items", "payments") if t in changed]
    if "buyers" in changed:
        found.append(Lookup(changed["buyers"], ["customer_id"]).rows(tables["purchases"]))
    products = [changed["products"]] if "products" in changed else []
    if "category_names" in changed:
        products.append(tables["products"].join(changed["category_names"], "product_category_name", "left_semi"))
    if products:
        ids = reduce(DataFrame.union, (df.select("product_id") for df in products))
        found.append(Lookup(ids, ["product_id"]).rows(tables["purchase_items"]))
    return reduce(DataFrame.union, (df.select("order_id") for df in found)).distinct()


def _paid_orders(spark: SparkSession, purchases: DataFrame, buyers: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders with person, time and payments but no id, written once for the reports that need them."""
    path = scratch_dir(spark, "orders")
    paid_orders(purchases, buyers, payments).drop("order_id").write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def _orders_of(spark: SparkSession, tables: Tables, persons: DataFrame) -> DataFrame:
    """All orders of ``persons``, with their payments."""
    buyers = Lookup(persons, ["customer_unique_id"]).rows(tables["buyers"]).select("customer_id", "customer_unique_id").checkpoint()
    purchases = Lookup(buyers, ["customer_id"]).near(tables["purchases"]) \
        .select("order_id", "customer_id", "order_purchase_timestamp").checkpoint()
    payments = Lookup(purchases, ["order_id"]).near(tables["payments"])
    return _paid_orders(spark, purchases, buyers, payments)


def _in_periods(df: DataFrame, period: Column, periods: DataFrame, how: str) -> DataFrame:
    """Rows of ``df`` whose period is among ``periods`` (``left_semi``) or not (``left_anti``); NULL is a period."""
    return df.withColumn("__period", period) \
        .join(F.broadcast(periods), F.col("__period").eqNullSafe(F.col("touched")), how).drop("__period")


def _monthly_funnel(stored: DataFrame, touched: DataFrame, tables: Tables) -> DataFrame:
    month = month_start("order_purchase_timestamp")
    months = touched.select(month.alias("touched")).distinct()
    fresh = funnel.monthly_funnel(_in_periods(tables["purchases"], month, months, "left_semi"))
    return _in_periods(stored, F.col("month"), months, "left_anti").unionByName(fresh)


def _category_weekly_gmv(stored: DataFrame, touched: DataFrame, tables: Tables) -> DataFrame:
    """Sums of the touched weeks are computed again; growth also changes in the week after, so it is for all."""
    week = week_start("order_purchase_timestamp")
    weeks = touched.select(week.alias("touched")).distinct()
    purchases = _in_periods(tables["purchases"], week, weeks, "left_semi") \
        .select("order_id", "order_status", "order_purchase_timestamp").checkpoint()
    items = label_items(Lookup(purchases, ["order_id"]).near(tables["purchase_items"]),
                        tables["products"], tables["category_names"])
    sums = ["week", "category", "gmv", "items_sold"]
    weekly = _in_periods(stored, F.col("week"), weeks, "left_anti").select(*sums) \
        .unionByName(category.weekly_revenue(items, purchases).select(*sums))
    return period_growth(weekly, ["category"], "week", "gmv", "prev_week_gmv", "wow_growth_pct") \
        .select(*category.WEEKLY_COLUMNS)


def _cohort_revenue(stored: DataFrame, before: DataFrame, now: DataFrame) -> DataFrame:
    """Takes away what the persons' orders added to their cohorts ``before``, and adds what they do ``now``."""
    def sums(df: DataFrame, sign: int) -> DataFrame:
        return df.select("cohort_month", "month_number", (F.col("orders") * sign).alias("orders"),
                         (F.col("revenue") * sign).cast("decimal(38,2)").alias("revenue"))
    total = sums(stored, 1) \
        .unionByName(sums(cohort.revenue_of_orders(before), -1)) \
        .unionByName(sums(cohort.revenue_of_orders(now), 1)) \
        .groupBy("cohort_month", "month_number") \
        .agg(F.sum("orders").alias("orders"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    return cohort.revenue_shares(total.where("orders > 0"))


def _part_of(period: str) -> Column:
    """A period's bucket: its first day as a number like 20180701, 0 for NULL."""
    return F.coalesce(F.date_format(period, "yyyyMMdd").cast("int"), F.lit(0))


def _replace(spark: SparkSession, root: str, folder: str | None, stored: DataFrame, fresh: DataFrame,
             part: Column, buckets: int, rest: DataFrame | None = None) -> tuple[str | None, int, int, int]:
    """Publish ``fresh`` in place of ``stored``; buckets where both are equal keep their files.

    ``rest`` has the report's other rows, which stay. Returns the version's folder, its rows, the rows
    that are new and those that are gone.
    """
    fresh = fresh.checkpoint()
    new = dict(map(tuple, fresh.subtract(stored).groupBy(part).count().collect()))
    gone = dict(map(tuple, stored.subtract(fresh).groupBy(part).count().collect()))
    touched = new.keys() | gone.keys()
    version = read_version(spark, root, folder)
    if touched:
        kept = {b: place for b, place in (version.parts if version else {}).items() if b not in touched}
        changed = part.isin(list(touched))
        folder = publish_parts(spark, fresh.where(changed), root, part, buckets, kept,
                               None if rest is None else rest.where(changed))
        version = read_version(spark, root, folder)
    return folder, version.rows if version else 0, sum(new.values()), sum(gone.values())


def _release(spark: SparkSession, root: str, release: Mapping[str, str]) -> None:
    fs.write_text(spark, os.path.join(root, f"{RELEASE}{fs.version_stamp()}-{os.urandom(4).hex()}", MARKER),
                  json.dumps(release))


def _first_delivery(spark: SparkSession, root: str, delivery: Mapping[str, DataFrame], buckets: int) -> DataFrame:
    """Publish ``delivery`` and the four reports on it where there is no release yet."""
    release = {}
    for name, rows in delivery.items():
        merged = merge_batch(spark, os.path.join(root, name), rows.select(*TABLES[name].column_names),
                             list(TABLES[name].key), None, buckets)
        if merged.rows_after:
            release[name] = merged.version
    counts = dict.fromkeys(REPORT_COLUMNS, (0, 0, 0))
    if not release:
        return _summary(spark, counts)
    tables = {t: read_released(spark, root, t, release) for t in UPDATED_TABLES}
    known = tables["buyers"].where(F.col("customer_unique_id").isNotNull())
    orders = _paid_orders(spark, tables["purchases"], known, tables["payments"])
    items = label_items(tables["purchase_items"], tables["products"], tables["category_names"])
    reports = {
        "monthly_funnel": (funnel.monthly_funnel(tables["purchases"]), _part_of("month")),
        "category_weekly_gmv": (category.weekly_revenue(items, tables["purchases"]), _part_of("week")),
        "cohort_revenue_retention": (cohort.revenue_of_orders(orders), _part_of("cohort_month")),
        "customer_metrics": (metrics_of_orders(orders), bucket_of(["customer_unique_id"], buckets)),
    }
    for name, (report, part) in reports.items():
        folder = os.path.join(root, name)
        written = publish_parts(spark, report, folder, part, buckets, {})
        rows = read_version(spark, folder, written).rows
        if rows:
            release[name], counts[name] = written, (rows, rows, 0)
    _release(spark, root, release)
    return _summary(spark, counts)


def apply_delivery(spark: SparkSession, root: str, delivery: Mapping[str, DataFrame], buckets: int = BUCKETS) -> DataFrame:
    """Merge the rows of ``delivery`` (table name to rows) and bring the four reports up to date.

    Returns ``report, rows_after, rows_new, rows_gone``, compared with the release before. A delivery
    without new or changed rows publishes nothing. Rows are never deleted; repeated rows count once.
    ``buckets`` is how many parts new tables are dealt to: the more, the less of a large table a small delivery rewrites.
    """
    checkpoint_dir(spark)
    old = current_release(spark, root)
    if not old:
        return _first_delivery(spark, root, delivery, buckets)
    release = dict(old)
    before = {t: read_released(spark, root, t, old) for t in UPDATED_TABLES}
    changed = {}
    for name, rows in delivery.items():
        key = list(TABLES[name].key)
        found = changed_rows(rows.select(*TABLES[name].column_names), before[name], key).checkpoint()
        if not found.isEmpty():
            changed[name] = found
            release[name] = merge_batch(spark, os.path.join(root, name), found, key, old.get(name), buckets,
                                        distinct=True).version
    stored = {r: read_released(spark, root, r, old) for r in REPORT_COLUMNS}
    if release == old:
        return _summary(spark, {r: (df.count(), 0, 0) for r, df in stored.items()})

    tables = {t: before[t] if release.get(t) == old.get(t) else read_released(spark, root, t, release)
              for t in UPDATED_TABLES}
    orders = Lookup(_orders_concerned(changed, tables).checkpoint(), ["order_id"])
    # An order counts where it was and where it is now: its time, its buyer or the buyer's person may have changed.
    images = reduce(DataFrame.union, (orders.rows(state["purchases"]).select("customer_id", "order_purchase_timestamp")
                                      for state in (before, tables))).checkpoint()
    touched = images.select(F.col("order_purchase_timestamp").cast("date").alias("order_purchase_timestamp")).distinct().checkpoint()
    customers = Lookup(images, ["customer_id"])
    persons = reduce(DataFrame.union, (customers.rows(state["buyers"]).select("customer_unique_id")
                                       for state in ([tables] if "buyers" not in changed else [before, tables]))) \
        .distinct().checkpoint()
    orders_now = _orders_of(spark, tables, persons)

    version = read_version(spark, os.path.join(root, "customer_metrics"), old.get("customer_metrics"))
    buckets = version.buckets if version else buckets
    concerned = Lookup(persons, ["customer_unique_id"])
    metrics = concerned.near(stored["customer_metrics"])
    renewed = {
        "monthly_funnel": (stored["monthly_funnel"], _monthly_funnel(stored["monthly_funnel"], touched, tables),
                           _part_of("month")),
        "category_weekly_gmv": (stored["category_weekly_gmv"],
                                _category_weekly_gmv(stored["category_weekly_gmv"], touched, tables), _part_of("week")),
        "cohort_revenue_retention": (stored["cohort_revenue_retention"],
                                     _cohort_revenue(stored["cohort_revenue_retention"],
                                                     _orders_of(spark, before, persons), orders_now),
                                     _part_of("cohort_month")),
        "customer_metrics": (metrics, metrics.join(persons, "customer_unique_id", "left_anti")
                             .unionByName(metrics_of_orders(orders_now)), bucket_of(["customer_unique_id"], buckets)),
    }
    rest = {"customer_metrics": concerned.far(stored["customer_metrics"])}
    counts = {}
    for name, (earlier, fresh, part) in renewed.items():
        written, *counts[name] = _replace(spark, os.path.join(root, name), old.get(name), earlier, fresh, part, buckets,
                                          rest.get(name))
        if written:
            release[name] = written
    _release(spark, root, release)
    return _summary(spark, counts)


def _summary(spark: SparkSession, counts: Mapping[str, tuple[int, int, int]]) -> DataFrame:
    return spark.createDataFrame([(name, *numbers) for name, numbers in counts.items()],
                                 "report string, rows_after bigint, rows_new bigint, rows_gone bigint")
