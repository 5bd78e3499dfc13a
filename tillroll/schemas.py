"""Declared structure of the nine marketplace tables.

Everything the loader, the validators and the analyses need to know about a
table lives here: column types in file order, the primary key, the NOT NULL
columns, text length limits and the six references between tables.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

STR = T.StringType()
INT = T.IntegerType()
SHORT = T.ShortType()
DOUBLE = T.DoubleType()
MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    # Columns whose equal values imply equal rows ("a key whose rows are
    # copies"). Deduplicating on them is the same as deduplicating whole rows,
    # without reading every column.
    copy_key: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]

    @property
    def required(self) -> tuple[str, ...]:
        """Columns that may not be NULL: the declared ones and the key."""
        out = list(self.not_null)
        for c in self.key:
            if c not in out:
                out.append(c)
        return tuple(out)


# Text limits in characters. Ids are 64, zip prefixes 16, cities and category
# names 128, status and payment type 32, states 2 (trailing spaces dropped).
ID, ZIP, CITY, NAME, CODE, STATE = 64, 16, 128, 128, 32, 2

BUYERS = TableSpec(
    "buyers",
    (("customer_id", STR), ("customer_unique_id", STR), ("customer_zip_code_prefix", STR),
     ("customer_city", STR), ("customer_state", STR)),
    key=("customer_id",), not_null=("customer_id", "customer_unique_id"),
    copy_key=("customer_id",),
    max_length={"customer_id": ID, "customer_unique_id": ID, "customer_zip_code_prefix": ZIP,
                "customer_city": CITY, "customer_state": STATE},
)
SELLERS = TableSpec(
    "sellers",
    (("seller_id", STR), ("seller_zip_code_prefix", STR), ("seller_city", STR),
     ("seller_state", STR)),
    key=("seller_id",), not_null=("seller_id",), copy_key=("seller_id",),
    max_length={"seller_id": ID, "seller_zip_code_prefix": ZIP, "seller_city": CITY,
                "seller_state": STATE},
)
PRODUCTS = TableSpec(
    "products",
    (("product_id", STR), ("product_category_name", STR), ("product_name_lenght", INT),
     ("product_description_lenght", INT), ("product_photos_qty", INT), ("product_weight_g", INT),
     ("product_length_cm", INT), ("product_height_cm", INT), ("product_width_cm", INT)),
    key=("product_id",), not_null=("product_id",), copy_key=("product_id",),
    max_length={"product_id": ID, "product_category_name": NAME},
)
CATEGORY_NAMES = TableSpec(
    "category_names",
    (("product_category_name", STR), ("product_category_name_english", STR)),
    key=("product_category_name",), not_null=("product_category_name",),
    copy_key=("product_category_name",),
    max_length={"product_category_name": NAME, "product_category_name_english": NAME},
)
GEOLOCATION = TableSpec(
    "geolocation",
    (("geolocation_zip_code_prefix", STR), ("geolocation_lat", DOUBLE), ("geolocation_lng", DOUBLE),
     ("geolocation_city", STR), ("geolocation_state", STR)),
    max_length={"geolocation_zip_code_prefix": ZIP, "geolocation_city": CITY,
                "geolocation_state": STATE},
)
PURCHASES = TableSpec(
    "purchases",
    (("order_id", STR), ("customer_id", STR), ("order_status", STR),
     ("order_purchase_timestamp", TS), ("order_approved_at", TS),
     ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
     ("order_estimated_delivery_date", TS)),
    key=("order_id",), not_null=("order_id", "customer_id"), copy_key=("order_id",),
    max_length={"order_id": ID, "customer_id": ID, "order_status": CODE},
)
PURCHASE_ITEMS = TableSpec(
    "purchase_items",
    (("order_id", STR), ("order_item_id", INT), ("product_id", STR), ("seller_id", STR),
     ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    key=("order_id", "order_item_id"),
    not_null=("order_id", "order_item_id", "product_id", "seller_id"),
    copy_key=("order_id", "order_item_id"),
    max_length={"order_id": ID, "product_id": ID, "seller_id": ID},
)
PAYMENTS = TableSpec(
    "payments",
    (("order_id", STR), ("payment_sequential", INT), ("payment_type", STR),
     ("payment_installments", INT), ("payment_value", MONEY)),
    key=("order_id", "payment_sequential"), not_null=("order_id", "payment_sequential"),
    copy_key=("order_id", "payment_sequential"),
    max_length={"order_id": ID, "payment_type": CODE},
)
REVIEWS = TableSpec(
    "reviews",
    (("review_id", STR), ("order_id", STR), ("review_score", SHORT),
     ("review_comment_title", STR), ("review_comment_message", STR),
     ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    key=("review_id", "order_id"), not_null=("review_id", "order_id"),
    max_length={"review_id": ID, "order_id": ID},
)

# Parents first, so a load or a quarantine can settle references in order.
TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (BUYERS, SELLERS, PRODUCTS, CATEGORY_NAMES, GEOLOCATION, PURCHASES, PURCHASE_ITEMS,
              PAYMENTS, REVIEWS)
}
TABLE_NAMES: tuple[str, ...] = tuple(TABLES)


@dataclass(frozen=True)
class Reference:
    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# The six declared references between tables.
REFERENCES: tuple[Reference, ...] = (
    Reference("purchases", "customer_id", "buyers", "customer_id"),
    Reference("purchase_items", "order_id", "purchases", "order_id"),
    Reference("purchase_items", "product_id", "products", "product_id"),
    Reference("purchase_items", "seller_id", "sellers", "seller_id"),
    Reference("payments", "order_id", "purchases", "order_id"),
    Reference("reviews", "order_id", "purchases", "order_id"),
)

# Columns whose length limit ignores trailing spaces (fixed-width codes).
TRAILING_SPACE_INSENSITIVE = frozenset(
    {"customer_state", "seller_state", "geolocation_state"})

# Order statuses with a meaning of their own.
CANCELED = "canceled"
UNAVAILABLE = "unavailable"
DELIVERED = "delivered"
