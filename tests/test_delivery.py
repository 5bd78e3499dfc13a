import pytest

from tests.conftest import assert_same_rows, duck
from tillroll.plans import delivery

CASES = [
    (delivery.state_delivery_performance_query, delivery.STATE_DELIVERY_PERFORMANCE_SQL, False),
    (delivery.basket_size_distribution_query, delivery.BASKET_SIZE_DISTRIBUTION_SQL, True),
    (delivery.freight_share_by_state_query, delivery.FREIGHT_SHARE_BY_STATE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck(folder, sql), ordered=ordered)


def test_basket_orders_sum_to_all_orders(spark, odd_dir):
    rows = delivery.basket_size_distribution_query(spark, odd_dir).collect()
    total = duck(odd_dir, "SELECT count(DISTINCT order_id) FROM purchases")[0][0]
    assert sum(r.orders for r in rows) == total
    assert rows[0].items_per_order == 0
