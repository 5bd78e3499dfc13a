"""Physical-plan properties: built-in operators only, no whole-table window."""

import pytest

from tillroll.plans import category, cohort, concentration, funnel, repeat


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    funnel.order_funnel_query, funnel.monthly_funnel_query, cohort.cohort_retention_query,
    repeat.order_gaps_query, concentration.customer_spend_rank_query,
    category.category_weekly_gmv_query, category.top_categories_query,
])
def test_no_python_and_no_single_partition_window(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1]
            # only pre-aggregated rows (one per task) or per-task top-k rows
            assert "partial_" in child or "Limit" in child or "TakeOrdered" in child, child


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    plan = _plan(category.category_weekly_gmv_query(spark, small_dir))
    assert "PushedFilters: [IsNotNull(order_purchase_timestamp)" in plan \
        or "IsNotNull(order_purchase_timestamp)" in plan
    scan = [line for line in plan.splitlines() if "purchases.parquet" in line][0]
    assert "order_approved_at" not in scan
