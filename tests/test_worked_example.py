"""Nine hand-made orders that exercise the edge cases of every core analysis.

Order oN belongs to customer id cN; persons u1..u7 (u7 has no orders). The
ids, times and amounts are made up for the test.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest

from tillroll.plans import category, cohort, concentration, funnel, repeat
from tillroll.schemas import BUYERS, CATEGORY_NAMES, PAYMENTS, PRODUCTS, PURCHASE_ITEMS, PURCHASES

H = timedelta(hours=1)
ORDERS = [
    # order, person, status, purchased, approved?, carrier?, delivered?
    ("o1", "u1", "delivered", datetime(2017, 12, 31, 22), True, True, True),
    ("o2", "u1", "delivered", datetime(2018, 1, 1, 10), True, True, True),
    ("o3", "u1", "shipped", datetime(2018, 3, 5, 10), True, True, False),
    ("o4", "u2", "delivered", datetime(2018, 1, 2, 9), False, True, True),
    ("o5", "u2", "canceled", datetime(2018, 1, 2, 9), True, False, False),
    ("o6", "u3", "unavailable", datetime(2018, 1, 20, 12), False, False, False),
    ("o7", "u4", None, datetime(2018, 2, 10, 8), True, True, True),
    ("o8", "u5", "created", None, False, False, False),
    ("o9", "u6", "delivered", datetime(2018, 3, 6, 18), False, True, True),
]
PAYS = {"o1": [D("60"), D("40")], "o2": [D("50")], "o3": [D("50")], "o4": [D("120")],
        "o5": [D("80")], "o7": [D("30")], "o8": [None], "o9": [D("70")]}
ITEMS = {"o1": [("p1", "90", "10")], "o2": [("p1", "20", "5"), ("p1", "20", "5")],
         "o3": [("p1", "70", "5")], "o4": [("p2", "0", "0")], "o5": [("p2", "70", "10")],
         "o7": [("p3", "25", "5")], "o8": [("p1", "10", "1")],
         "o9": [("p2", "60", "10"), ("p3", "15", None)]}


@pytest.fixture(scope="module")
def t(spark):
    def y(ts, flag):
        return (ts + H if ts else datetime(2018, 6, 1)) if flag else None
    purchases = spark.createDataFrame(
        [(o, "c" + o[1:], s, ts, y(ts, a), y(ts, c), y(ts, d), None)
         for o, _, s, ts, a, c, d in ORDERS], PURCHASES.schema)
    buyers = spark.createDataFrame(
        [("c" + o[1:], u, None, None, None) for o, u, *_ in ORDERS] + [("c10", "u7", None, None, None)],
        BUYERS.schema)
    payments = spark.createDataFrame(
        [(o, i, None, None, v) for o, vs in PAYS.items() for i, v in enumerate(vs, 1)],
        PAYMENTS.schema)
    items = spark.createDataFrame(
        [(o, i, p, "s1", None, D(pr), D(fr) if fr else None)
         for o, its in ITEMS.items() for i, (p, pr, fr) in enumerate(its, 1)],
        PURCHASE_ITEMS.schema)
    products = spark.createDataFrame(
        [("p1", "moveis") + (None,) * 7, ("p2", "pc_gamer") + (None,) * 7,
         ("p3", None) + (None,) * 7], PRODUCTS.schema)
    names = spark.createDataFrame([("moveis", "furniture")], CATEGORY_NAMES.schema)
    return dict(purchases=purchases, buyers=buyers, payments=payments, items=items,
                products=products, names=names)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_order_funnel(t):
    assert rows(funnel.order_funnel(t["purchases"])) == [
        (9, 5, 6, 5, 1, D("55.56"), D("120.00"), D("83.33"), D("55.56"), D("11.11"))]


def test_monthly_funnel(t):
    assert rows(funnel.monthly_funnel(t["purchases"])) == [
        (date(2017, 12, 1), 1, 1, D("100.00")), (date(2018, 1, 1), 4, 2, D("50.00")),
        (date(2018, 2, 1), 1, 1, D("100.00")), (date(2018, 3, 1), 2, 1, D("50.00")),
        (None, 1, 0, D("0.00"))]


def test_cohort_retention(t):
    got = sorted(rows(cohort.cohort_retention(t["purchases"], t["buyers"])))
    assert got == [
        (date(2017, 12, 1), 1, 0, 1, D("100.00")), (date(2017, 12, 1), 1, 1, 1, D("100.00")),
        (date(2017, 12, 1), 1, 3, 1, D("100.00")), (date(2018, 1, 1), 2, 0, 2, D("100.00")),
        (date(2018, 2, 1), 1, 0, 1, D("100.00")), (date(2018, 3, 1), 1, 0, 1, D("100.00"))]


def test_repeat(t):
    gaps = repeat.order_gaps(t["purchases"], t["buyers"])
    assert rows(repeat.repeat_intervals(gaps)) == [
        (3, 2, D("21.2"), D("0.5"), D("0.0"), D("63.0"))]
    assert rows(repeat.repeat_rate(t["purchases"], t["buyers"])) == [(6, 2, D("33.33"))]


def test_concentration_and_leaderboard(t):
    from tillroll.operators.customers import customer_metrics, paying_customers
    paying = paying_customers(customer_metrics(t["purchases"], t["buyers"], t["payments"]))
    assert rows(concentration.gmv_concentration(paying)) == [
        (None, None, None, D("400.00"), D("500.00"), None, None, None, D("80.00"))]
    assert rows(concentration.top_customers(paying)) == [
        (1, "u5", 1, None), (2, "u1", 3, D("200.00")), (2, "u2", 2, D("200.00")),
        (4, "u6", 1, D("70.00")), (5, "u4", 1, D("30.00"))]
    ranks = {r.customer_unique_id: (r.rank, r.percent_rank)
             for r in concentration.customer_spend_rank(paying).collect()}
    assert ranks == {"u5": (1, 0.0), "u1": (2, 0.25), "u2": (2, 0.25), "u6": (4, 0.75),
                     "u4": (5, 1.0)}


def test_categories(t):
    weekly = category.category_weekly_gmv(t["items"], t["purchases"], t["products"], t["names"])
    assert rows(weekly) == [
        (date(2017, 12, 25), "furniture", D("100.00"), 1, None, None),
        (date(2018, 1, 1), "furniture", D("50.00"), 2, D("100.00"), D("-50.00")),
        (date(2018, 1, 1), "pc_gamer", D("0.00"), 1, None, None),
        (date(2018, 3, 5), "unknown", None, 1, None, None),
        (date(2018, 3, 5), "furniture", D("75.00"), 1, D("50.00"), D("50.00")),
        (date(2018, 3, 5), "pc_gamer", D("70.00"), 1, D("0.00"), None)]
    assert rows(category.top_categories(t["items"], t["products"], t["names"])) == [
        ("furniture", 4, D("236.00")), ("pc_gamer", 3, D("150.00")), ("unknown", 2, D("30.00"))]
