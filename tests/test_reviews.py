from datetime import datetime
from decimal import Decimal as D

import pytest

from tests.conftest import assert_same_rows, duck
from tillroll.plans import reviews
from tillroll.schemas import REVIEWS


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(reviews.review_answer_lag_query(spark, folder).collect(),
                     duck(folder, reviews.REVIEW_ANSWER_LAG_SQL))


def test_first_answer_counts(spark):
    # made-up reviews: r1 answered twice, r2 never answered
    day = datetime(2018, 3, 1)
    rows = [("r1", "o1", 5, None, None, day, datetime(2018, 3, 2, 12)),
            ("r1", "o1", 5, None, None, day, datetime(2018, 3, 9)),
            ("r2", "o2", 1, None, None, day, None)]
    df = spark.createDataFrame(rows, REVIEWS.schema)
    got = [tuple(r) for r in reviews.review_answer_lag(df).collect()]
    assert got == [(datetime(2018, 3, 1).date(), 5, 1, D("1.5"), D("1.5"))]
