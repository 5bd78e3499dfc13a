import pytest

from tests.conftest import duck
from tillroll.plans import recommendations


BUYERS = "customer_id string, customer_zip_code_prefix string, customer_city string, customer_state string"
SELLERS = "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string"
PLACES = ("geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
          "geolocation_city string, geolocation_state string")


def test_recommends_only_from_earlier_orders_and_nothing_owned(spark, mid_dir):
    rows = recommendations.product_recommendations_query(spark, mid_dir).collect()
    owned = set(duck(mid_dir, f"""SELECT customer_unique_id, product_id FROM purchases JOIN buyers USING (customer_id)
        JOIN purchase_items USING (order_id) WHERE order_purchase_timestamp < TIMESTAMP '{recommendations.AS_OF}'"""))
    picks = {(r.customer_unique_id, r.product_id) for r in rows}
    assert len(picks) == len(rows) and not picks & owned
    assert {p for _, p in picks} <= {p for _, p in owned}
