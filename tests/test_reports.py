from tests.conftest import assert_same_rows, duck
from tillroll.plans import category, reports


def test_export_csv_round_trip(spark, odd_dir):
    got = reports.export_report_csv_query(spark, odd_dir).collect()
    assert_same_rows(got, duck(odd_dir, category.CATEGORY_WEEKLY_GMV_SQL))


def test_bundle_has_eleven_sheets_equal_to_queries(spark, small_dir, tmp_path):
    target = str(tmp_path / "bundle")
    rows = reports.write_report_bundle(spark, small_dir, target, "parquet").collect()
    assert [r.sheet for r in rows] == list(reports.SHEETS)
    counts = {r.sheet: r.row_count for r in rows}
    assert counts["Funnel"] == 1 and counts["Repeat Rate"] == 1
    assert counts["Top 10 Categories"] == category.top_categories_query(spark, small_dir).count()
    weekly = spark.read.parquet(f"{target}/sheets/category_weekly_gmv").collect()
    assert_same_rows(weekly, category.category_weekly_gmv_query(spark, small_dir).collect())


def test_bundle_csv_has_header(spark, small_dir, tmp_path):
    import glob
    target = str(tmp_path / "bundle")
    reports.write_report_bundle(spark, small_dir, target, "csv")
    part = glob.glob(f"{target}/sheets/funnel/*.csv")[0]
    assert open(part).readline().strip().startswith("purchased,approved,shipped")
