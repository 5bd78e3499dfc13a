"""Orders whose lifecycle timestamps or status contradict each other.

Each rule is a column predicate; the order's failing rules become rows with
one ``explode`` in a single narrow pass, no shuffle beyond deduplication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans import sqltext as q
from tillroll.schemas import DELIVERED
from tillroll.sources.tables import Tables


def anomaly_rules() -> dict[str, object]:
    """Rule name -> predicate; comparisons are only true where both sides are set."""
    c = F.col
    return {
        "approved_before_purchase": c("order_approved_at") < c("order_purchase_timestamp"),
        "carrier_before_approval": c("order_delivered_carrier_date") < c("order_approved_at"),
        "delivered_before_carrier":
            c("order_delivered_customer_date") < c("order_delivered_carrier_date"),
        "delivered_without_time":
            (c("order_status") == F.lit(DELIVERED)) & c("order_delivered_customer_date").isNull(),
        "delivery_time_not_delivered":
            c("order_delivered_customer_date").isNotNull()
            & ~F.coalesce(c("order_status") == F.lit(DELIVERED), F.lit(False)),
    }


def lifecycle_anomalies(purchases: DataFrame) -> DataFrame:
    rules = anomaly_rules()
    flags = F.array(*(F.when(pred, F.lit(name)) for name, pred in rules.items()))
    return (purchases
            .select("order_id", "order_status", F.explode(flags).alias("anomaly"))
            .where(F.col("anomaly").isNotNull())
            .select("order_id", "anomaly", "order_status"))


def lifecycle_anomalies_query(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle_anomalies(Tables(spark, folder).rows("purchases"))


LIFECYCLE_ANOMALIES_SQL = f"""
WITH p AS {q.distinct_table('purchases')}
SELECT order_id, 'approved_before_purchase' AS anomaly, order_status FROM p
  WHERE order_approved_at < order_purchase_timestamp
UNION ALL SELECT order_id, 'carrier_before_approval', order_status FROM p
  WHERE order_delivered_carrier_date < order_approved_at
UNION ALL SELECT order_id, 'delivered_before_carrier', order_status FROM p
  WHERE order_delivered_customer_date < order_delivered_carrier_date
UNION ALL SELECT order_id, 'delivered_without_time', order_status FROM p
  WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL SELECT order_id, 'delivery_time_not_delivered', order_status FROM p
  WHERE order_delivered_customer_date IS NOT NULL
    AND (order_status IS NULL OR order_status <> 'delivered')
"""
