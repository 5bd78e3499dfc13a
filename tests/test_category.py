import pytest

from tests.conftest import assert_same_rows, duck
from tillroll.plans import category

CASES = [
    (category.item_category_labels_query, category.ITEM_CATEGORY_LABELS_SQL, False),
    (category.category_weekly_gmv_query, category.CATEGORY_WEEKLY_GMV_SQL, True),
    (category.top_categories_query, category.TOP_CATEGORIES_SQL, True),
    (category.top_category_trend_query, category.TOP_CATEGORY_TREND_SQL, True),
    (category.category_pair_counts_query, category.CATEGORY_PAIR_COUNTS_SQL, False),
    (category.review_score_by_category_query, category.REVIEW_SCORE_BY_CATEGORY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=lambda c: getattr(c, "__name__", ""))
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which, job, sql, ordered):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder).collect(), duck(folder, sql), ordered=ordered)


def test_shared_english_name_gives_one_label(spark):
    products = spark.createDataFrame(
        [("p1", "moveis"), ("p2", "moveis_sala"), ("p3", None), ("p4", "sem_traducao")],
        "product_id string, product_category_name string")
    names = spark.createDataFrame(
        [("moveis", "furniture"), ("moveis_sala", "furniture")],
        "product_category_name string, product_category_name_english string")
    items = spark.createDataFrame(
        [("o1", 1, "p1"), ("o1", 2, "p2"), ("o2", 1, "p3"), ("o3", 1, "p4"), ("o4", 1, None)],
        "order_id string, order_item_id int, product_id string")
    got = sorted(tuple(r) for r in category.item_category_labels(items, products, names)
                 .select("order_id", "order_item_id", "category").collect())
    assert got == [("o1", 1, "furniture"), ("o1", 2, "furniture"), ("o2", 1, "unknown"),
                   ("o3", 1, "sem_traducao")]
