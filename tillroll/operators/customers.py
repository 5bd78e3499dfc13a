"""Per-person order and payment metrics.

``customer_id`` is issued per order; the person behind it is
``customer_unique_id``. Payments are summed per order *before* joining, so an
order with several payment rows never multiplies its other facts, and the
joins all run on keys that are unique on at least one side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_payments(payments: DataFrame) -> DataFrame:
    """One row per order with payments: row count and the sum of values.

    ``paid`` is NULL when every value of the order is NULL.
    """
    return payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum("payment_value").alias("paid"))


def person_orders(purchases: DataFrame, buyers: DataFrame, *columns: str) -> DataFrame:
    """Orders with their person; orders whose customer id has no buyer drop out."""
    return purchases.join(buyers.select("customer_id", "customer_unique_id"), "customer_id") \
        .select("customer_unique_id", "order_id", *columns)


def paid_orders(purchases: DataFrame, buyers: DataFrame, payments: DataFrame) -> DataFrame:
    """:func:`person_orders` with purchase time and, where there are payments, their rows and sum."""
    orders = purchases.select("order_id", "customer_id", "order_purchase_timestamp") \
        .join(order_payments(payments), "order_id", "left")
    return person_orders(orders, buyers, "order_purchase_timestamp", "payment_rows", "paid")


def customer_metrics(purchases: DataFrame, buyers: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per person with an order.

    ``last_order_ts`` latest non-NULL purchase time; ``orders`` distinct
    orders; ``paid_orders`` orders with at least one payment row;
    ``has_payment``; ``spend`` the sum of non-NULL payment values (NULL when
    there is none). Order ids are unique after deduplication, so counting
    rows per person counts distinct orders.
    """
    return metrics_of_orders(paid_orders(purchases, buyers, payments))


def metrics_of_orders(orders: DataFrame) -> DataFrame:
    """:func:`customer_metrics` from the orders of :func:`paid_orders`."""
    return (orders.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_order_ts"),
        F.count(F.lit(1)).alias("orders"),
        F.count("payment_rows").alias("paid_orders"),
        F.sum("paid").cast("decimal(38,2)").alias("spend"))
        .select("customer_unique_id", "last_order_ts", "orders", "paid_orders",
                (F.col("paid_orders") > 0).alias("has_payment"), "spend"))


def paying_customers(metrics: DataFrame) -> DataFrame:
    """Persons with at least one payment row, the population of spend rankings."""
    return metrics.where(F.col("has_payment"))
