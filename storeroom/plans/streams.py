"""Stream jobs: run each feed stream over a store folder to the end of its input.

Each job keeps its checkpoint and outputs in one folder under the shared
checkpoint directory; running it again with the same ``out_folder`` resumes from
the checkpoint and lands nothing twice.  After the stream, the derived table
updates (stored shopper totals, alerts, log and notification rows) are written
next to the stream's output.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.operators import rules
from storeroom.plans.snapshots import write_snapshot, write_tables
from storeroom.session import work_folder
from storeroom.store import Store
from storeroom.streaming import feed_streams as fs


def _folder(spark: SparkSession, out_folder: str | None, label: str) -> str:
    return out_folder or work_folder(spark, label)


def _tables_folder(target: str) -> str:
    """A new folder for the tables one run derives (a resumed run writes a new one)."""
    return f"{target}/tables-{uuid.uuid4().hex[:12]}"


def stream_feed_dedup(spark: SparkSession, folder: str, out_folder: str | None = None,
                      max_files: int | None = None) -> DataFrame:
    """Land the change feed as a stream, one row per distinct seq."""
    target = _folder(spark, out_folder, "feed_landing")
    feed = fs.read_table_stream(spark, folder, "store_feed", max_files)
    fs.run_to_end(fs.land_feed(feed, f"{target}/landed", f"{target}/checkpoint"))
    return spark.read.parquet(f"{target}/landed")


def stream_customer_totals(spark: SparkSession, folder: str, out_folder: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Keep customer order totals current from the order table read as a stream;
    then write the stored totals of matching shoppers."""
    target = _folder(spark, out_folder, "customer_totals")
    orders = fs.read_table_stream(spark, folder, "shop_orders", max_files)
    fs.run_to_end(fs.customer_totals_stream(orders, f"{target}/checkpoint"))
    totals = fs.current_customer_totals(spark, f"{target}/checkpoint")
    shoppers = Store.read(spark, folder, ["shoppers"]).shoppers
    joined = shoppers.join(totals.select(
        "customer_id", F.col("total_orders").alias("_n"), F.col("lifetime_value").alias("_v"),
        F.col("avg_order_value").alias("_a")), "customer_id", "left")
    hit = F.col("_n").isNotNull()
    updated = joined.select(*[
        (F.when(hit, F.col(src)).otherwise(F.col(c)).cast(t).alias(c) if src else F.col(c))
        for c, src, t in [(f.name, {"total_orders": "_n", "lifetime_value": "_v",
                                    "avg_order_value": "_a"}.get(f.name), f.dataType)
                          for f in shoppers.schema.fields]])
    write_tables(spark, "customer_totals", {"shoppers": updated}, _tables_folder(target))
    return totals


def stream_stock_alerts(spark: SparkSession, folder: str, out_folder: str | None = None,
                        max_files: int | None = None,
                        tail_size: int = fs.STOCK_TAIL) -> DataFrame:
    """Track stock from the feed's stock updates as a stream; then upsert alerts.

    Products the stream could not place exactly (a message older than the state's
    tail) are recomputed from the whole feed with the batch rule.
    """
    target = _folder(spark, out_folder, "stock_alerts")
    store = Store.read(spark, folder, ["shop_products", "inventory_alerts", "store_feed"])
    feed = fs.read_table_stream(spark, folder, "store_feed", max_files)
    fs.run_to_end(fs.stock_alerts_stream(feed, store.products, f"{target}/log",
                                         f"{target}/checkpoint", tail_size=tail_size))
    streamed = fs.latest_stock_summaries(spark, f"{target}/log")
    stale = streamed.where(F.col("stale")).select("product_id")
    batch = rules.stock_settings(store, rules.stock_update_messages(store.feed).join(
        stale, "product_id", "left_semi")).decisions
    summaries = (streamed.where(~F.col("stale")).drop("stale")
                 .unionByName(batch.select(*[c for c in streamed.columns if c != "stale"])))
    # An alert raised and resolved again within the feed is still an alert row.
    moves = summaries.select("product_id", F.inline(F.array(
        F.struct(F.lit(0.0).alias("_order"), F.col("last_low_ts").alias("ts"),
                 F.when(F.col("last_low_ts").isNotNull(), "to_low").alias("transition")),
        F.struct(F.lit(1.0).alias("_order"), F.col("last_transition_ts").alias("ts"),
                 F.col("last_transition").alias("transition")))))
    alerts = rules.apply_alert_transitions(store["inventory_alerts"], moves)
    write_tables(spark, "stock_alerts", {"inventory_alerts": alerts}, _tables_folder(target))
    return summaries.drop("last_low_ts")


def stream_change_messages(spark: SparkSession, folder: str, out_folder: str | None = None,
                           max_files: int | None = None) -> DataFrame:
    """Produce log and notification rows of order patches and return decisions as a
    stream; then append them to the activity log and notifications."""
    target = _folder(spark, out_folder, "change_messages")
    store = Store.read(spark, folder, ["activity_log", "notifications"])
    feed = fs.read_table_stream(spark, folder, "store_feed", max_files)
    orders, returns = (fs.read_table_stream(spark, folder, name)
                       for name in ("shop_orders", "return_requests"))
    fs.run_to_end(fs.change_messages_stream(feed, orders, returns, f"{target}/messages",
                                            f"{target}/checkpoint"))
    messages = fs.latest_messages(spark, f"{target}/messages")
    ordered = messages.withColumn("_order", F.col("seq").cast("double"))
    logs = ordered.where(F.col("target") == "activity_log").select(
        "user_type", "user_id", F.col("kind").alias("action"), F.col("text").alias("details"),
        "created_at", "_order")
    notices = ordered.where(F.col("target") == "notifications").select(
        "user_type", "user_id", F.col("kind").alias("notification_type"),
        F.col("text").alias("message"), F.lit(False).alias("is_read"), "created_at", "_order")
    write_snapshot(spark, "change_messages", store.add_rows(
        activity_log=rules.new_logs(store, logs),
        notifications=rules.new_notices(store, notices)), _tables_folder(target))
    return messages


def batch_change_messages(store: Store) -> DataFrame:
    """The same rows in one batch, from the feed rules (for comparison)."""
    result = rules.return_decisions(store, rules.return_decision_messages(store.feed),
                                    order_changes=rules.order_patches(store.feed))
    return result.messages.select(
        F.floor(F.col("_order") / 16).cast("long").alias("seq"), "target", "user_type",
        "user_id", "kind", "text", "created_at")

