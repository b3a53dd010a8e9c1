"""Declared schemas of the store tables.

Every table is read against its declared schema: a missing column or a column of
another type is an error, never silently cast or inferred.  Timestamps are store
wall-clock times without a zone (``timestamp_ntz``); money is ``decimal(10,2)``.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Spark DDL of each store table; the first column is the table's key, except that
# inventory_alerts has no declared key and store_feed may repeat a seq (copies).
TABLE_DDL: dict[str, str] = {
    "sellers": "id bigint, name string, company string, email string, phone string",
    "shop_products": (
        "product_id bigint, name string, description string, price decimal(10,2), "
        "category string, quantityavailable int, seller_id bigint"),
    "shoppers": (
        "customer_id bigint, name string, email string, phone string, blocked boolean, "
        "lifetime_value decimal(20,2), total_orders bigint, avg_order_value decimal(10,2), "
        "segment string"),
    "shop_orders": (
        "order_id bigint, customer_id bigint, product_id bigint, order_date timestamp_ntz, "
        "total_amount decimal(10,2), status string, shipping_status string, "
        "tracking_number string, last_updated timestamp_ntz"),
    "return_requests": (
        "id bigint, order_id bigint, product_id bigint, customer_id bigint, reason string, "
        "status string, refund_amount decimal(10,2), created_at timestamp_ntz"),
    "payments": (
        "payment_id bigint, order_id bigint, customer_id bigint, amount decimal(10,2), "
        "payment_type string, payment_status string, payment_method string, "
        "payment_date timestamp_ntz"),
    "product_reviews": (
        "review_id bigint, product_id bigint, customer_id bigint, rating int, comment string, "
        "status string, created_at timestamp_ntz"),
    "inventory_alerts": (
        "product_id bigint, alert_type string, alert_status string, created_at timestamp_ntz"),
    "notifications": (
        "notification_id bigint, user_type string, user_id bigint, notification_type string, "
        "message string, is_read boolean, created_at timestamp_ntz"),
    "activity_log": (
        "activity_id bigint, user_type string, user_id bigint, action string, details string, "
        "created_at timestamp_ntz"),
    "coupons": (
        "coupon_id bigint, code string, discount_type string, discount_value decimal(10,2), "
        "min_purchase decimal(10,2), max_discount decimal(10,2), valid_from date, "
        "valid_until date, usage_limit int, used_count int, status string, "
        "created_at timestamp_ntz"),
    "store_feed": (
        "seq bigint, ts timestamp_ntz, kind string, customer_id bigint, product_id bigint, "
        "order_id bigint, return_id bigint, total_amount decimal(10,2), quantity int, "
        "set_status boolean, status string, set_shipping_status boolean, "
        "shipping_status string, set_tracking_number boolean, tracking_number string, "
        "return_status string, stock int"),
}

STORE_TABLES: tuple[str, ...] = tuple(TABLE_DDL)

# The key column of each keyed table (its first column).
TABLE_KEY: dict[str, str] = {
    "sellers": "id",
    "shop_products": "product_id",
    "shoppers": "customer_id",
    "shop_orders": "order_id",
    "return_requests": "id",
    "payments": "payment_id",
    "product_reviews": "review_id",
    "inventory_alerts": "product_id",
    "notifications": "notification_id",
    "activity_log": "activity_id",
    "coupons": "coupon_id",
    "store_feed": "seq",
}

# Tables whose rows have no id of their own; their key column may repeat.
TABLES_WITHOUT_ID = frozenset({"inventory_alerts"})

# The time column a table is naturally ordered by, where it has one.
TABLE_TIME: dict[str, str] = {
    "shop_orders": "order_date",
    "return_requests": "created_at",
    "payments": "payment_date",
    "product_reviews": "created_at",
    "inventory_alerts": "created_at",
    "notifications": "created_at",
    "activity_log": "created_at",
    "coupons": "created_at",
    "store_feed": "ts",
}


_SIMPLE_TYPES: dict[str, DataType] = {
    "bigint": LongType(), "int": IntegerType(), "string": StringType(),
    "boolean": BooleanType(), "date": DateType(), "timestamp_ntz": TimestampNTZType(),
}
_COLUMN = re.compile(r"(\w+) (decimal\((\d+),(\d+)\)|\w+)")


def parse_ddl(ddl: str) -> StructType:
    """Parse the column lists of :data:`TABLE_DDL` (no session needed)."""
    fields = []
    for name, kind, precision, scale in _COLUMN.findall(ddl):
        dtype = DecimalType(int(precision), int(scale)) if precision else _SIMPLE_TYPES[kind]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


def schema_of(table: str) -> StructType:
    """The declared :class:`StructType` of a store table."""
    return parse_ddl(TABLE_DDL[table])


class SchemaMismatch(ValueError):
    """A table does not carry its declared columns and types."""


def check_schema(table: str, actual: StructType) -> None:
    """Raise :class:`SchemaMismatch` unless every declared column is present with its type."""
    declared = schema_of(table)
    found = {f.name.lower(): f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        got = found.get(field.name.lower())
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(
                f"column {field.name} is {got.simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
