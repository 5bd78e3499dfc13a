import os

import pytest

from tests.conftest import assert_same_rows, duck
from tillroll.plans import cohort, repeat

CASES = [
    (repeat.order_gaps_query, repeat.ORDER_GAPS_SQL, False),
    (repeat.repeat_intervals_query, repeat.REPEAT_INTERVALS_SQL, False),
    (repeat.repeat_rate_query, repeat.REPEAT_RATE_SQL, False),
    (cohort.cohort_retention_query, cohort.COHORT_RETENTION_SQL, False),
    (cohort.cohort_matrix_query, cohort.COHORT_MATRIX_SQL, True),
    (cohort.cohort_revenue_retention_query, cohort.COHORT_REVENUE_RETENTION_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck(folder, sql), ordered=ordered)


def test_approx_monthly_buyers_within_three_percent(spark, mid_dir):
    exact = {r[0]: r for r in duck(mid_dir, cohort.APPROX_MONTHLY_BUYERS_EXACT_SQL)}
    got = cohort.approx_monthly_buyers_query(spark, mid_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[r.month]
        assert r.orders == e[1]
        assert abs(r.approx_buyers - e[2]) <= 0.03 * e[2]


def test_approx_cohort_retention_within_five_percent(spark, mid_dir):
    exact = {(r[0], r[2]): r for r in duck(mid_dir, cohort.COHORT_RETENTION_SQL)}
    got = cohort.approx_cohort_retention_query(spark, mid_dir).collect()
    assert {(r.cohort_month, r.month_number) for r in got} == set(exact)
    for r in got:
        e = exact[(r.cohort_month, r.month_number)]
        assert abs(r.cohort_users - e[1]) <= 0.05 * e[1]
        assert abs(r.retained_users - e[3]) <= 0.05 * e[3]
        assert abs(r.retention_pct - float(e[4])) <= 0.05 * float(e[4])


def test_approx_gap_median_rank_error(spark, mid_dir):
    gaps = sorted(r[4] for r in duck(mid_dir, repeat.ORDER_GAPS_SQL) if r[3] is not None)
    got = repeat.approx_repeat_gap_median_query(spark, mid_dir).first()
    assert got.repeat_orders == len(gaps)
    v = got.approx_median_days
    below = sum(1 for g in gaps if g <= v + 1e-9) / len(gaps)
    above = sum(1 for g in gaps if g >= v - 1e-9) / len(gaps)
    assert below >= 0.49 and above >= 0.49
