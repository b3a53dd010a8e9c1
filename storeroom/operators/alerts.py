"""The low-stock alert table: one stock value for all products, and repairs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.functions.expressions import LOW_STOCK_THRESHOLD, ts_lit
from storeroom.operators.rules import RuleResult, transitions_of
from storeroom.store import Store


def set_all_stock(store: Store, stock: int, as_of: datetime,
                  threshold: int = LOW_STOCK_THRESHOLD) -> RuleResult:
    """Set one stock value for all products and raise or resolve their low-stock alerts.

    A product that falls to the threshold gets its low-stock alerts pending from ``as_of`` on, or a
    new one if it has none; one that rises above it gets them resolved.  Other alerts stay.
    The report has one row per product: product_id, old_stock, new_stock and transition.
    """
    steps = transitions_of(store.products.select(
        "product_id", F.col("quantityavailable").alias("old"), F.lit(stock).alias("new")),
        threshold)
    moved = steps.where("transition is not null").select(
        "product_id", F.lit("low_stock").alias("alert_type"), "transition")
    alerts, low = store["inventory_alerts"], F.col("transition") == "to_low"
    changed = alerts.join(moved, ["product_id", "alert_type"], "left").select(
        "product_id", "alert_type",
        F.when(low, "pending").when(F.col("transition") == "to_ok", "resolved")
        .otherwise(F.col("alert_status")).alias("alert_status"),
        F.when(low, ts_lit(as_of)).otherwise(F.col("created_at")).alias("created_at"))
    new = moved.where(low).join(alerts, ["product_id", "alert_type"], "left_anti").select(
        "product_id", "alert_type", F.lit("pending").alias("alert_status"),
        ts_lit(as_of).alias("created_at"))
    return RuleResult(
        steps.select("product_id", F.col("old").alias("old_stock"), F.col("new").alias("new_stock"),
                     "transition"),
        store.replace(inventory_alerts=changed.unionByName(new),
                      shop_products=store.products.withColumn("quantityavailable", F.lit(stock))))


def repair_alerts(store: Store, as_of: datetime,
                  threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """The alert table in line with current stock, with one row per product and type.

    A low-stock alert is pending while the product's stock is at most ``threshold``, and products
    that lack one get it.  All others, and those of unknown products, are pending if any of their
    old rows was.  An alert that turns pending is dated ``as_of``; others keep their latest date.
    """
    low = F.lit("low_stock").alias("alert_type")
    stock = store.products.select("product_id", low, F.col("quantityavailable").alias("stock"))
    due = stock.where(F.col("stock") <= threshold).select("product_id", "alert_type")
    rows = store["inventory_alerts"].unionByName(due, allowMissingColumns=True)
    merged = rows.groupBy("product_id", "alert_type").agg(
        F.coalesce(F.max(F.lower("alert_status") == "pending"), F.lit(False)).alias("was"),
        F.max("created_at").alias("latest"))
    pending = F.coalesce(F.col("stock") <= threshold, F.col("was"))
    return merged.join(stock, ["product_id", "alert_type"], "left").select(
        "product_id", "alert_type",
        F.when(pending, "pending").otherwise("resolved").alias("alert_status"),
        F.when(pending & ~F.col("was"), ts_lit(as_of)).otherwise(F.col("latest"))
        .alias("created_at"))


def repair_alerts_sql(as_of: datetime, threshold: int = LOW_STOCK_THRESHOLD) -> str:
    return f"""
WITH a AS (SELECT product_id, alert_type, bool_or(lower(alert_status) = 'pending') AS was,
                  max(created_at) AS latest
           FROM inventory_alerts GROUP BY ALL),
n AS (SELECT a.*, CASE WHEN alert_type = 'low_stock' AND quantityavailable IS NOT NULL
                       THEN quantityavailable <= {int(threshold)} ELSE was END AS pending
      FROM a LEFT JOIN shop_products USING (product_id))
SELECT product_id, alert_type, CASE WHEN pending THEN 'pending' ELSE 'resolved' END AS alert_status,
       CASE WHEN pending AND NOT was THEN TIMESTAMP '{as_of}' ELSE latest END AS created_at FROM n
UNION ALL
SELECT product_id, 'low_stock', 'pending', TIMESTAMP '{as_of}' FROM shop_products
WHERE quantityavailable <= {int(threshold)}
  AND product_id NOT IN (SELECT product_id FROM inventory_alerts WHERE alert_type = 'low_stock')
"""
