"""Admin pages: notification and activity feeds, the audit log, table pages, coupons."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.functions.sequencing import sorted_positions, top_positions
from storeroom.schemas import TABLE_KEY, schema_of
from storeroom.store import Store


def admin_notifications(store: Store, limit: int = 50, user_type: str = "admin") -> DataFrame:
    """The newest notifications for ``user_type`` (exact), read or not."""
    rows = store["notifications"].where(F.col("user_type") == user_type)
    top = top_positions(rows, (F.desc_nulls_last("created_at"), F.asc("notification_id")), limit)
    return top.select(F.col("position").cast("int").alias("position"), "notification_id",
                      "notification_type", "message", "is_read", "created_at").orderBy("position")


def admin_notifications_sql(limit: int = 50, user_type: str = "admin") -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, notification_id) AS INTEGER)
           AS position, notification_id, notification_type, message, is_read, created_at
FROM notifications WHERE user_type = '{user_type}'
ORDER BY created_at DESC NULLS LAST, notification_id LIMIT {int(limit)}
"""


def _audit_order():
    return (F.desc_nulls_last("created_at"), F.asc("activity_id"))


def admin_activity(store: Store, user_type: str = "admin", limit: int = 100) -> DataFrame:
    """The newest activity rows of ``user_type`` (exact)."""
    rows = store["activity_log"].where(F.col("user_type") == user_type)
    top = top_positions(rows, _audit_order(), limit)
    return top.select(F.col("position").cast("int").alias("position"), "activity_id", "user_id",
                      "action", "details", "created_at").orderBy("position")


def admin_activity_sql(user_type: str = "admin", limit: int = 100) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, activity_id) AS INTEGER)
           AS position, activity_id, user_id, action, details, created_at
FROM activity_log WHERE user_type = '{user_type}'
ORDER BY created_at DESC NULLS LAST, activity_id LIMIT {int(limit)}
"""


def audit_log_page(store: Store, page: int = 1, limit: int = 50,
                   user_type: str = "admin") -> DataFrame:
    """One page of the audit log, newest first, with the total number of rows.

    The page is a top-k of ``page * limit`` rows with an offset; the total is a
    separate one-row count joined on.
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive")
    rows = store["activity_log"].where(F.col("user_type") == user_type)
    window = top_positions(rows, _audit_order(), limit, offset=(page - 1) * limit)
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    return window.crossJoin(total).select(
        "position", "activity_id", "user_id", "action", "details", "created_at",
        "total").orderBy("position")


def audit_log_page_sql(page: int = 1, limit: int = 50, user_type: str = "admin") -> str:
    lo, hi = (page - 1) * limit + 1, page * limit
    return f"""
WITH a AS (SELECT row_number() OVER (ORDER BY created_at DESC NULLS LAST, activity_id) AS position,
                  activity_id, user_id, action, details, created_at
           FROM activity_log WHERE user_type = '{user_type}')
SELECT a.*, (SELECT count(*) FROM a) AS total FROM a
WHERE position BETWEEN {lo} AND {hi} ORDER BY position
"""


def table_page(store: Store, table: str, page: int = 1, limit: int = 50) -> DataFrame:
    """A page of any store table in key order, with its row count and page count."""
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be positive")
    df = store[table]
    key = TABLE_KEY[table]
    order = [F.asc_nulls_last(key)] + [F.asc_nulls_last(c) for c in df.columns if c != key]
    window = top_positions(df, order, limit, offset=(page - 1) * limit)
    total = df.agg(F.count(F.lit(1)).alias("total"))
    return window.crossJoin(total).select(
        "position", *df.columns, "total",
        F.ceil(F.col("total") / F.lit(limit)).cast("long").alias("pages")).orderBy("position")


def table_page_sql(table: str, page: int = 1, limit: int = 50) -> str:
    key = TABLE_KEY[table]
    lo, hi = (page - 1) * limit + 1, page * limit
    cols = ", ".join(f.name for f in schema_of(table).fields)
    return f"""
WITH t AS (SELECT row_number() OVER (ORDER BY {key}) AS position, {cols} FROM {table})
SELECT t.*, (SELECT count(*) FROM {table}) AS total,
       CAST(ceil((SELECT count(*) FROM {table}) / {limit}) AS BIGINT) AS pages
FROM t WHERE position BETWEEN {lo} AND {hi} ORDER BY position
"""


def page_count(total: int, limit: int) -> int:
    return math.ceil(total / limit) if limit else 0


def coupon_list(store: Store) -> DataFrame:
    """Every coupon, newest first, numbered; an absent coupon table gives no rows."""
    coupons = store["coupons"]
    ranked = sorted_positions(coupons, (F.desc("created_at"), F.asc("coupon_id")))
    return ranked.select("position", *coupons.columns).orderBy("position")


COUPON_LIST_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, coupon_id) AS position, *
FROM coupons ORDER BY position
"""
