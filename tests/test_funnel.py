import pytest

from tests.conftest import assert_same_rows, duck
from tillroll.plans import funnel

CASES = [
    (funnel.order_funnel_query, funnel.ORDER_FUNNEL_SQL, True),
    (funnel.monthly_funnel_query, funnel.MONTHLY_FUNNEL_SQL, True),
    (funnel.state_monthly_funnel_query, funnel.STATE_MONTHLY_FUNNEL_SQL, False),
    (funnel.late_delivery_monthly_query, funnel.LATE_DELIVERY_MONTHLY_SQL, False),
    (funnel.funnel_stages_query, funnel.FUNNEL_STAGES_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck(folder, sql), ordered=ordered)


def test_monthly_sums_to_total(spark, odd_dir):
    total = funnel.order_funnel_query(spark, odd_dir).first()
    months = funnel.monthly_funnel_query(spark, odd_dir).collect()
    assert sum(r.purchased for r in months) == total.purchased
    assert sum(r.delivered for r in months) == total.delivered
    assert months[-1].month is None


def test_empty_input_gives_zero_counts_and_null_rates(spark):
    from tillroll.schemas import PURCHASES
    empty = spark.createDataFrame([], PURCHASES.schema)
    row = funnel.order_funnel(empty).first()
    assert (row.purchased, row.canceled) == (0, 0)
    assert row.approve_rate_pct is None and row.cancel_rate_pct is None
    stages = funnel.funnel_stages(funnel.order_funnel(empty)).collect()
    assert [(r.stage_no, r.orders) for r in stages] == [(1, 0), (2, 0), (3, 0), (4, 0)]
