"""Report outputs: CSV results, the named table bundle and the full run.

The eleven analyses of the report are computed once per run and written as
Parquet to a work folder; every output (CSV results, the bundle sheets, the
chart tables) is then read from those written results, so no analysis runs
twice and the lineage of each output is one scan.

Bounded results (one row per month, segment, week and category, ...) are
written as one CSV part; per-person results keep one part per task.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.ids import packed, unpacked
from tillroll.operators.categories import label_items
from tillroll.operators.customers import metrics_of_orders, paid_orders, paying_customers
from tillroll.plans import category, cohort, concentration, funnel, repeat, rfm
from tillroll.session import scratch_dir
from tillroll.sources import fs
from tillroll.sources.csv import read_written_csv, write_csv
from tillroll.sources.snapshot import has_unique_keys, hashed_ids, load
from tillroll.sources.tables import Tables

# Results whose size grows with the number of persons; written in parts.
UNBOUNDED = frozenset({"rfm_users"})

# Workbook sheets in order: sheet name -> (result, reshaping applied to it).
SHEETS: dict[str, tuple[str, Callable[[DataFrame], DataFrame] | None]] = {
    "Funnel": ("funnel", None),
    "Funnel Monthly": ("funnel_monthly", None),
    "Cohort Retention": ("cohort_retention", cohort.cohort_matrix),
    "RFM Summary": ("rfm_summary", None),
    "RFM Users": ("rfm_users", rfm.rfm_extract),
    "Repeat Intervals": ("repeat_intervals", None),
    "Repeat Rate": ("repeat_rate", None),
    "GMV Concentration": ("gmv_concentration", None),
    "Top 20 Customers": ("gmv_top20", None),
    "Top 10 Categories": ("category_top10", None),
    "Category Weekly GMV": ("category_weekly_gmv", None),
}

BUNDLE_MANIFEST = "_SHEETS.json"


def compute_results(spark: SparkSession, folder: str, work: str) -> dict[str, DataFrame]:
    """Run the eleven analyses once, write them to ``work`` and return the written results.

    What several of them need (orders with their person and payments, customer metrics,
    items with their category) is written first and read from there.
    """
    def written(name: str, df: DataFrame) -> DataFrame:
        path = os.path.join(work, name)
        df.write.mode("errorifexists").parquet(path, compression="zstd")
        return spark.read.parquet(path)

    t = Tables(spark, folder, has_unique_keys(spark, folder), hashed_ids(spark, folder))
    purchases = t.rows("purchases", "order_id", "customer_id", *funnel.FUNNEL_COLUMNS)
    if not t.unique_keys:
        purchases = written("orders", purchases)
    person = packed(F.col("customer_unique_id"))
    orders = written("person_orders", paid_orders(
        purchases, t.rows("buyers", "customer_id", "customer_unique_id").withColumn("customer_unique_id", person),
        t.rows("payments", "order_id", "payment_sequential", "payment_value")))
    metrics = written("customer_metrics", metrics_of_orders(orders).withColumn(
        "customer_unique_id", unpacked(F.col("customer_unique_id"))))
    paying = paying_customers(metrics)
    # Only persons with several orders have days between them; a NULL person is one like any other.
    several = metrics.where(F.col("orders") > 1).select(person.alias("person"))
    repeated = orders.join(several, F.col("customer_unique_id").eqNullSafe(F.col("person")), "left_semi")
    items = written("labelled_items", label_items(
        t.rows("purchase_items", "order_id", "order_item_id", "product_id", "price", "freight_value"),
        t.rows("products", "product_id", "product_category_name"),
        t.rows("category_names", "product_category_name", "product_category_name_english"))
        .select("order_id", "category", "price", "freight_value"))
    users = written("rfm_users", rfm.score_users(rfm.values_from_metrics(purchases, metrics)))
    return {
        "funnel": written("funnel", funnel.order_funnel(purchases)),
        "funnel_monthly": written("funnel_monthly", funnel.monthly_funnel(purchases)),
        "cohort_retention": written("cohort_retention", cohort.retention_of_orders(orders)),
        "rfm_users": users,
        "rfm_summary": written("rfm_summary", rfm.rfm_summary(users)),
        "repeat_intervals": written("repeat_intervals", repeat.repeat_intervals(repeat.gaps_between(repeated))),
        "repeat_rate": written("repeat_rate", repeat.rate_of_persons(metrics)),
        "gmv_concentration": written("gmv_concentration", concentration.gmv_concentration(paying)),
        "gmv_top20": written("gmv_top20", concentration.top_customers(paying)),
        "category_weekly_gmv": written("category_weekly_gmv", category.weekly_revenue(items, purchases)),
        "category_top10": written("category_top10", category.revenue_leaders(items)),
    }


def _slug(sheet: str) -> str:
    return sheet.lower().replace(" ", "_")


def write_bundle(spark: SparkSession, results: dict[str, DataFrame], target: str,
                 fmt: str = "csv") -> list[tuple[str, int]]:
    """Write the eleven sheets as named tables; the manifest is written last."""
    if fmt not in ("csv", "parquet"):
        raise ValueError("format must be 'csv' or 'parquet'")
    counts = []
    for sheet, (source, reshape) in SHEETS.items():
        df = results[source] if reshape is None else reshape(results[source])
        path = os.path.join(target, _slug(sheet))
        if fmt == "csv":
            write_csv(df, path, single_part=True)
            written = read_written_csv(spark, path, df)
        else:
            df.coalesce(1).write.mode("errorifexists").parquet(path)
            written = spark.read.parquet(path)
        counts.append((sheet, written.count()))
    fs.write_text(spark, os.path.join(target, BUNDLE_MANIFEST), json.dumps(
        {"format": fmt, "sheets": {s: _slug(s) for s in SHEETS}, "row_counts": dict(counts)}))
    return counts


def write_report_bundle(spark: SparkSession, folder: str, target: str,
                        fmt: str = "csv") -> DataFrame:
    """Compute the analyses once over ``folder`` and write the bundle to ``target``."""
    results = compute_results(spark, folder, os.path.join(target, "_work"))
    counts = write_bundle(spark, results, os.path.join(target, "sheets"), fmt)
    return spark.createDataFrame(counts, "sheet string, row_count bigint")


def export_csv(spark: SparkSession, df: DataFrame, folder: str, name: str,
               bounded: bool = True) -> DataFrame:
    """Write ``df`` as CSV under ``folder/name`` and read it back with its types."""
    path = os.path.join(folder, name)
    write_csv(df, path, single_part=bounded)
    return read_written_csv(spark, path, df)


def chart_tables(results: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Data behind the four charts, reshaped from the written results."""
    return {
        "funnel_stages": funnel.funnel_stages(results["funnel"]),
        "pareto_shares": concentration.pareto_shares(results["gmv_concentration"]),
        "top_category_trend": category.top_category_trend(results["category_weekly_gmv"],
                                                          results["category_top10"]),
        "cohort_matrix": cohort.cohort_matrix(results["cohort_retention"]),
    }


class RejectedLoad(RuntimeError):
    """Raised before any report when rows of the new tables break a rule."""

    def __init__(self, report: list[tuple]):
        self.violations = {table: violations for table, _, violations, _ in report if violations}
        super().__init__("the load was rejected; rows that break a rule: "
                         + ", ".join(f"{table} ({n})" for table, n in self.violations.items()))


def write_reports(spark: SparkSession, snapshot: str, out: str) -> DataFrame:
    """Run the eleven analyses once over ``snapshot``; write CSVs, bundle and charts to the new folder ``out``.

    Returns ``report, row_count`` for the eleven CSV results.
    """
    results = compute_results(spark, snapshot, os.path.join(out, "results"))
    counts = []
    for name, df in results.items():
        written = export_csv(spark, df, os.path.join(out, "csv"), name,
                             bounded=name not in UNBOUNDED)
        counts.append((name, written.count()))
    write_bundle(spark, results, os.path.join(out, "bundle"), "csv")
    for name, df in chart_tables(results).items():
        export_csv(spark, df, os.path.join(out, "charts"), name)
    return spark.createDataFrame(counts, "report string, row_count bigint")


def loaded_snapshot(spark: SparkSession, src: str, target: str, mode: str, fmt: str = "parquet",
                    files: Mapping[str, str] | None = None) -> str:
    """Folder of the snapshot to report on after a load; a rejected load stops here."""
    result = load(spark, src, target, mode=mode, fmt=fmt, files=files)
    if result.action == "rejected":
        raise RejectedLoad(result.report)
    return result.snapshot


def full_report_run(spark: SparkSession, src: str, target: str, out: str, mode: str = "skip", fmt: str = "parquet",
                    files: Mapping[str, str] | None = None) -> DataFrame:
    """Load (or skip), then :func:`write_reports`.

    A rejected load stops the run, also where an older snapshot exists. ``fmt`` and ``files`` are as in ``load``.
    """
    return write_reports(spark, loaded_snapshot(spark, src, target, mode, fmt, files), out)


REPORTS = "reports-"
DONE = "_COMPLETE"


def publish_reports(spark: SparkSession, snapshot: str, out: str) -> DataFrame:
    """Write the reports on ``snapshot`` to a new folder in ``out``, marked when it is whole."""
    folder = os.path.join(out, f"{REPORTS}{fs.version_stamp()}-{os.urandom(4).hex()}")
    counts = write_reports(spark, snapshot, folder)
    fs.write_text(spark, os.path.join(folder, DONE), snapshot)
    return counts


def refresh(spark: SparkSession, export: str, files: Mapping[str, str], target: str, out: str) -> DataFrame:
    """Replace tables and reports by those of a CSV export whose files have names of their own.

    A run that finds files missing (``MissingInputs``) or rows that break a rule (``RejectedLoad``) writes
    no reports, and the earlier tables and reports stay as they are; :func:`current_reports` names the latest.
    """
    return publish_reports(spark, loaded_snapshot(spark, export, target, "replace", "csv", files), out)


def current_reports(spark: SparkSession, out: str) -> str | None:
    """Folder of the newest whole set of reports, or None."""
    folders = [os.path.join(out, d) for d in fs.list_dirs(spark, out) if d.startswith(REPORTS)]
    return next((f for f in reversed(folders) if fs.exists(spark, os.path.join(f, DONE))), None)


def reported_snapshot(spark: SparkSession, out: str) -> str | None:
    """Folder of the tables that the newest whole set of reports was computed from, or None."""
    folder = current_reports(spark, out)
    return None if folder is None else fs.read_text(spark, os.path.join(folder, DONE))


# ---------------------------------------------------------------- jobs


def write_report_bundle_query(spark: SparkSession, folder: str) -> DataFrame:
    return write_report_bundle(spark, folder, scratch_dir(spark, "bundle"), "csv")


def export_report_csv_query(spark: SparkSession, folder: str) -> DataFrame:
    """Category weekly revenue written as CSV and read back."""
    weekly = category.category_weekly_gmv_query(spark, folder)
    return export_csv(spark, weekly, scratch_dir(spark, "export"), "category_weekly_gmv")
