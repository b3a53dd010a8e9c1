"""Housekeeping: stored segments, retention, stock settings, alerts and duplicate accounts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.functions.expressions import MONEY_SUM, spend_segment
from storeroom.operators import accounts, alerts
from storeroom.operators.changes import purge_activity, purge_notifications
from storeroom.operators.views import customer_totals
from storeroom.plans.snapshots import write_snapshot, write_tables
from storeroom.store import Store

MAINTENANCE_AT = datetime(2025, 1, 1, 0, 0, 0)


def refresh_segments(shoppers: DataFrame, orders: DataFrame) -> DataFrame:
    """Rewrite every shopper's stored segment from live spend (no orders gives New)."""
    spend = customer_totals(orders).select("customer_id", "amount_sum")
    joined = shoppers.join(spend, "customer_id", "left")
    new = spend_segment(F.coalesce(F.col("amount_sum"), F.lit(0).cast(MONEY_SUM)))
    return joined.select(*[(new.alias(c) if c == "segment" else F.col(c))
                           for c in shoppers.columns])


def nightly_maintenance(spark: SparkSession, folder: str, as_of=MAINTENANCE_AT,
                        out_folder: str | None = None) -> DataFrame:
    """Recompute stored segments; purge read notifications older than 30 days and
    activity older than 90 days (NULLs keep rows).  Writes the three tables and
    returns ``table_name, rows_before, rows_after, rows_changed``.
    """
    store = Store.read(spark, folder)
    shoppers = refresh_segments(store.shoppers, store.orders)
    notifications = purge_notifications(store["notifications"], as_of, 30)
    activity = purge_activity(store["activity_log"], as_of, 90)
    target = write_tables(spark, "nightly_maintenance", {
        "shoppers": shoppers, "notifications": notifications, "activity_log": activity},
        out_folder)
    after = Store.read(spark, target, ["shoppers", "notifications", "activity_log"])
    changed = (store.shoppers.select("customer_id", F.col("segment").alias("old"))
               .join(after.shoppers.select("customer_id", "segment"), "customer_id")
               .agg(F.count_if(~F.col("old").eqNullSafe(F.col("segment"))).alias("n")))
    shopper_row = (store.shoppers.agg(F.count(F.lit(1)).alias("rows_before"))
                   .crossJoin(after.shoppers.agg(F.count(F.lit(1)).alias("rows_after")))
                   .crossJoin(changed)
                   .select(F.lit("shoppers").alias("table_name"), "rows_before", "rows_after",
                           F.col("n").alias("rows_changed")))
    rows = [shopper_row]
    for name in ("notifications", "activity_log"):
        rows.append(store[name].agg(F.count(F.lit(1)).alias("rows_before"))
                    .crossJoin(after[name].agg(F.count(F.lit(1)).alias("rows_after")))
                    .select(F.lit(name).alias("table_name"), "rows_before", "rows_after",
                            (F.col("rows_before") - F.col("rows_after")).alias("rows_changed")))
    return rows[0].unionByName(rows[1]).unionByName(rows[2])


def nightly_maintenance_sql(as_of=MAINTENANCE_AT) -> str:
    return f"""
WITH s AS (SELECT c.customer_id, c.segment AS old,
                  CASE WHEN coalesce(sum(o.total_amount), 0) >= 50000 THEN 'VIP'
                       WHEN coalesce(sum(o.total_amount), 0) >= 20000 THEN 'Premium'
                       WHEN coalesce(sum(o.total_amount), 0) >= 5000 THEN 'Regular'
                       ELSE 'New' END AS new
           FROM shoppers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
           GROUP BY c.customer_id, c.segment)
SELECT 'shoppers' AS table_name, CAST(count(*) AS BIGINT) AS rows_before,
       CAST(count(*) AS BIGINT) AS rows_after,
       CAST(count(*) FILTER (WHERE old IS DISTINCT FROM new) AS BIGINT) AS rows_changed FROM s
UNION ALL
SELECT 'notifications', count(*), count(*) FILTER (WHERE NOT coalesce(is_read AND
           created_at < TIMESTAMP '{as_of}' - INTERVAL 30 DAY, false)),
       count(*) FILTER (WHERE coalesce(is_read AND
           created_at < TIMESTAMP '{as_of}' - INTERVAL 30 DAY, false)) FROM notifications
UNION ALL
SELECT 'activity_log', count(*), count(*) FILTER (WHERE NOT coalesce(
           created_at < TIMESTAMP '{as_of}' - INTERVAL 90 DAY, false)),
       count(*) FILTER (WHERE coalesce(created_at < TIMESTAMP '{as_of}' - INTERVAL 90 DAY, false))
FROM activity_log
"""


def bulk_stock_setting(spark: SparkSession, folder: str, settings: Sequence[int] = (10, 50),
                       as_of: datetime = MAINTENANCE_AT,
                       out_folder: str | None = None) -> DataFrame:
    """Set the stock of all products to each of ``settings`` in turn, with their alerts.

    Returns ``setting_no, product_id, old_stock, new_stock, transition``.
    """
    store = Store.read(spark, folder)
    reports = []
    for number, stock in enumerate(settings, 1):
        result = alerts.set_all_stock(store, stock, as_of)
        reports.append(result.decisions.select(F.lit(number).alias("setting_no"), "*"))
        store = result.store
    write_snapshot(spark, "bulk_stock_setting", store, out_folder)
    return reduce(DataFrame.unionByName, reports)


def repair_inventory_alerts(spark: SparkSession, folder: str, as_of: datetime = MAINTENANCE_AT,
                            out_folder: str | None = None) -> DataFrame:
    """Bring the alert table in line with current stock; returns the new table."""
    store = Store.read(spark, folder)
    target = write_snapshot(spark, "repair_inventory_alerts", store.replace(
        inventory_alerts=alerts.repair_alerts(store, as_of)), out_folder)
    return Store.read(spark, target)["inventory_alerts"]


def merge_duplicate_shoppers(spark: SparkSession, folder: str,
                             out_folder: str | None = None) -> DataFrame:
    """Merge shopper accounts with the same email address, and all that names them.

    Returns the merged accounts with the rows moved per table.
    """
    result = accounts.merge_duplicate_shoppers(Store.read(spark, folder))
    write_snapshot(spark, "merge_duplicate_shoppers", result.store, out_folder)
    return result.decisions
