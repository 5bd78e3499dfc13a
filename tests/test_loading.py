import pytest

from tests.conftest import assert_same_rows, duck
from tillroll.plans import loading

CASES = [
    (loading.load_row_counts_query, loading.LOAD_ROW_COUNTS_SQL),
    (loading.check_unique_keys_query, loading.CHECK_UNIQUE_KEYS_SQL),
    (loading.check_not_null_query, loading.CHECK_NOT_NULL_SQL),
    (loading.check_references_query, loading.CHECK_REFERENCES_SQL),
    (loading.check_types_query, loading.CHECK_TYPES_SQL),
    (loading.validation_report_query, loading.VALIDATION_REPORT_SQL),
    (loading.dedupe_exact_rows_query, loading.DEDUPE_EXACT_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck(folder, sql))


def test_report_has_all_rules(spark, odd_dir):
    rows = loading.validation_report_query(spark, odd_dir).collect()
    assert len(rows) == 55
    assert len({(r.table_name, r.rule, r.target) for r in rows}) == 55


def test_raw_tables_are_rejected(spark, odd_dir):
    rows = loading.ingest_snapshot_query(spark, odd_dir).collect()
    assert len(rows) == 9
    assert not any(r.published for r in rows)
    assert sum(r.violations for r in rows) > 0


def test_quarantine_keeps_only_valid_rows(spark, odd_dir, tmp_path):
    from tillroll.operators.quarantine import kept_folder, quarantine
    from tillroll.operators.validate import validation_report
    out = str(tmp_path / "q")
    report = quarantine(spark, loading.raw_tables(spark, odd_dir), out).collect()
    for r in report:
        assert r.rows_read == r.repeats + r.kept + r.quarantined
    kept = loading.raw_tables(spark, kept_folder(spark, out))
    assert all(r.violations == 0 for r in validation_report(kept).collect())
