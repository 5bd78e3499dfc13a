"""Deliveries of made-up rows: after each, every report equals its analysis over all rows delivered so far."""

import os
from datetime import datetime
from decimal import Decimal

import pytest

from tillroll.plans import category, cohort, concentration, funnel
from tillroll.plans.updates import  apply_delivery, current_release
from tillroll.schemas import TABLES

ANALYSES = {
    "monthly_funnel": funnel.monthly_funnel_query,
    "category_weekly_gmv": category.category_weekly_gmv_query,
    "cohort_revenue_retention": cohort.cohort_revenue_retention_query,
    "customer_metrics": concentration.customer_metrics_query,
}


def rows(spark, table, *values):
    """Rows given as dicts; columns left out are NULL."""
    return spark.createDataFrame([tuple(v.get(c) for c in TABLES[table].column_names) for v in values],
                                 TABLES[table].schema)


def order(number, when, buyer=None, status="delivered", arrived=None):
    return {"order_id": f"o{number}", "customer_id": buyer or f"c{number}", "order_status": status,
            "order_purchase_timestamp": when, "order_delivered_customer_date": arrived}


def item(number, product, price):
    return {"order_id": f"o{number}", "order_item_id": 1, "product_id": product,
            "price": None if price is None else Decimal(price), "freight_value": Decimal("1.00")}


def payment(number, value):
    return {"order_id": f"o{number}", "payment_sequential": 1, "payment_value": None if value is None else Decimal(value)}


@pytest.fixture
def first(spark):
    january, march = datetime(2018, 1, 10), datetime(2018, 3, 5)
    persons = {1: "ann", 2: "ann", 3: "bob", 4: "cid", 5: "bob"}
    return {
        "buyers": rows(spark, "buyers", *({"customer_id": f"c{n}", "customer_unique_id": p} for n, p in persons.items())),
        "products": rows(spark, "products", {"product_id": "p1", "product_category_name": "casa"}, {"product_id": "p2"}),
        "category_names": rows(spark, "category_names", {"product_category_name": "casa", "product_category_name_english": "home"}),
        "purchases": rows(spark, "purchases", order(1, january), order(1, january), order(2, march), order(3, march), order(4, None)),
        "purchase_items": rows(spark, "purchase_items", item(1, "p1", "10.00"), item(2, "p1", "20.00"), item(3, "p2", None)),
        "payments": rows(spark, "payments", payment(1, "11.00"), payment(3, None)),
    }


def test_an_empty_first_delivery_publishes_nothing(spark, first, tmp_path):
    root = str(tmp_path / "published")
    result = apply_delivery(spark, root, {"purchases": first["purchases"].limit(0)})
    assert [r.rows_after for r in result.collect()] == [0, 0, 0, 0] and current_release(spark, root) == {}
