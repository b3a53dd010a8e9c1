"""Streams equal their batch forms, across micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from storeroom.plans import streams
from storeroom.operators import rules
from storeroom.schemas import schema_of
from storeroom.store import Store, table_path
from storeroom.streaming import feed_streams
from tests.oracle import assert_same, duckdb_store, spark_rows


def _split_feed(spark, folder, parts=4):
    """The feed as several files by seq range, so the stream sees several batches."""
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = spark.read.parquet(table_path(folder, "store_feed"))
    lo, hi = feed.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // parts + 1
    for i in range(parts):
        part = feed.where((F.col("seq") >= lo + i * step) & (F.col("seq") < lo + (i + 1) * step))
        part.coalesce(1).write.mode("append").parquet(os.path.join(src, "store_feed.parquet"))
    for name in ("shop_products", "shop_orders", "return_requests", "inventory_alerts",
                 "activity_log", "notifications", "shoppers"):
        spark.read.parquet(table_path(folder, name)).write.parquet(table_path(src, name))
    return src


def test_feed_dedup_across_batches_and_restart(spark, sf001, scratch):
    src = _split_feed(spark, sf001)
    landed = streams.stream_feed_dedup(spark, src, out_folder=scratch, max_files=1)
    first = landed.count()
    # Restart on the same checkpoint: nothing new arrives, nothing lands twice.
    again = streams.stream_feed_dedup(spark, src, out_folder=scratch, max_files=1)
    feed = spark.read.parquet(table_path(sf001, "store_feed"))
    assert first == again.count() == feed.select("seq").distinct().count()
    assert again.groupBy("seq").count().where("count > 1").count() == 0
    assert again.exceptAll(feed.dropDuplicates(["seq"])).count() == 0


def test_customer_totals_stream_equals_batch(spark, sf001, scratch):
    got = streams.stream_customer_totals(spark, sf001, out_folder=scratch)
    sql = """
    SELECT customer_id, CAST(count(*) AS BIGINT) AS total_orders,
           CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS lifetime_value,
           CAST(coalesce((2 * CAST(sum(total_amount) * 100 AS HUGEINT) + count(total_amount))
                // (2 * nullif(count(total_amount), 0)), 0) / 100 AS DECIMAL(10,2))
               AS avg_order_value
    FROM shop_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"""
    assert_same(got, duckdb_store(sf001), sql)


def test_stock_alert_stream_equals_batch(spark, sf001, scratch):
    src = _split_feed(spark, sf001)
    got = streams.stream_stock_alerts(spark, src, out_folder=scratch, max_files=1)
    store = Store.read(spark, sf001)
    want = rules.stock_settings(store, rules.stock_update_messages(store.feed)).decisions
    cols = ["product_id", "final_stock", "updates", "last_transition", "last_transition_ts"]
    assert sorted(spark_rows(got.select(*cols))) == sorted(spark_rows(want.select(*cols)))


def test_stock_alert_stream_writes_the_alerts_of_the_batch(spark, sf001, scratch):
    streams.stream_stock_alerts(spark, _split_feed(spark, sf001), out_folder=scratch, max_files=1,
                                tail_size=2)
    got = spark.read.parquet(f"{scratch}/tables-*/inventory_alerts.parquet")
    store = Store.read(spark, sf001)
    want = rules.stock_settings(store, rules.stock_update_messages(store.feed)).store
    assert sorted(spark_rows(got), key=_row_key) == sorted(
        spark_rows(want["inventory_alerts"]), key=_row_key)


def test_change_message_stream_equals_batch(spark, sf001, scratch):
    src = _split_feed(spark, sf001)
    got = streams.stream_change_messages(spark, src, out_folder=scratch, max_files=1)
    want = streams.batch_change_messages(Store.read(spark, sf001))
    assert sorted(spark_rows(got), key=_row_key) == sorted(spark_rows(want), key=_row_key)


def _row_key(row):
    return tuple((v is None, str(v)) for v in row)


def _staged_feed(spark, folder, parts=4):
    """Two copies of the split feed: one with the first half of its files, one with all."""
    full = _split_feed(spark, folder, parts)
    half = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed_dir = os.path.join(full, "store_feed.parquet")
    # Files in the order they were written, which is seq order.
    files = sorted((f for f in os.listdir(feed_dir) if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(os.path.join(feed_dir, f)))
    for name in os.listdir(full):
        if name != "store_feed.parquet":
            os.symlink(os.path.join(full, name), os.path.join(half, name))
    os.makedirs(os.path.join(half, "store_feed.parquet"))
    for f in files[: len(files) // 2]:
        os.symlink(os.path.join(full, "store_feed.parquet", f),
                   os.path.join(half, "store_feed.parquet", f))
    return half, full, files[len(files) // 2:]


def _resume_with_rest(half, full, rest):
    for f in rest:
        os.symlink(os.path.join(full, "store_feed.parquet", f),
                   os.path.join(half, "store_feed.parquet", f))


def test_stock_alert_stream_survives_restart(spark, sf001, scratch):
    half, full, rest = _staged_feed(spark, sf001)
    streams.stream_stock_alerts(spark, half, out_folder=scratch, max_files=1).count()
    _resume_with_rest(half, full, rest)
    got = streams.stream_stock_alerts(spark, half, out_folder=scratch, max_files=1)
    store = Store.read(spark, sf001)
    want = rules.stock_settings(store, rules.stock_update_messages(store.feed)).decisions
    cols = ["product_id", "final_stock", "updates", "last_transition", "last_transition_ts"]
    assert sorted(spark_rows(got.select(*cols))) == sorted(spark_rows(want.select(*cols)))


def test_change_message_stream_places_late_messages(spark, sf001, scratch):
    """Feed files arriving newest first: every message is late, the result is still exact."""
    src = _split_feed(spark, sf001)
    feed_dir = os.path.join(src, "store_feed.parquet")
    files = sorted((f for f in os.listdir(feed_dir) if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(os.path.join(feed_dir, f)))
    for offset, f in enumerate(reversed(files)):
        os.utime(os.path.join(feed_dir, f), (1_000_000 + offset, 1_000_000 + offset))
    got = streams.stream_change_messages(spark, src, out_folder=scratch, max_files=1)
    want = streams.batch_change_messages(Store.read(spark, sf001))
    assert sorted(spark_rows(got), key=_row_key) == sorted(spark_rows(want), key=_row_key)


def test_change_message_stream_survives_restart(spark, sf001, scratch):
    half, full, rest = _staged_feed(spark, sf001)
    streams.stream_change_messages(spark, half, out_folder=scratch, max_files=1).count()
    _resume_with_rest(half, full, rest)
    got = streams.stream_change_messages(spark, half, out_folder=scratch, max_files=1)
    want = streams.batch_change_messages(Store.read(spark, sf001))
    assert sorted(spark_rows(got), key=_row_key) == sorted(spark_rows(want), key=_row_key)


def test_change_message_stream_replaces_a_replayed_batch(spark, sf001, scratch):
    """A batch that was written but not committed runs again and doesn't add its rows twice."""
    src = _split_feed(spark, sf001)
    first = spark_rows(streams.stream_change_messages(spark, src, out_folder=scratch, max_files=1))
    log = spark.read.parquet(os.path.join(scratch, "messages"))
    written = log.count()
    commits = os.path.join(scratch, "checkpoint", "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    for name in (last, f".{last}.crc"):  # the commit and its checksum
        os.remove(os.path.join(commits, name))
    again = spark_rows(streams.stream_change_messages(spark, src, out_folder=scratch, max_files=1))
    assert os.path.exists(os.path.join(commits, last))  # it did run again
    assert spark.read.parquet(os.path.join(scratch, "messages")).count() == written
    assert first and sorted(again, key=_row_key) == sorted(first, key=_row_key)


def test_stock_alert_stream_bounded_tail_stays_exact(spark, sf001, scratch):
    """A three-update tail with newest-first files: old messages fall back to the batch rule."""
    src = _split_feed(spark, sf001)
    feed_dir = os.path.join(src, "store_feed.parquet")
    files = sorted((f for f in os.listdir(feed_dir) if f.endswith(".parquet")),
                   key=lambda f: os.path.getmtime(os.path.join(feed_dir, f)))
    for offset, f in enumerate(reversed(files)):
        os.utime(os.path.join(feed_dir, f), (1_000_000 + offset, 1_000_000 + offset))
    got = streams.stream_stock_alerts(spark, src, out_folder=scratch, max_files=1, tail_size=3)
    store = Store.read(spark, sf001)
    want = rules.stock_settings(store, rules.stock_update_messages(store.feed)).decisions
    cols = ["product_id", "final_stock", "updates", "last_transition", "last_transition_ts"]
    assert sorted(spark_rows(got.select(*cols))) == sorted(spark_rows(want.select(*cols)))


def test_stock_alert_stream_small_tail_in_order(spark, sf001, scratch):
    """In seq order a small tail folds old updates into the summary, no recompute needed."""
    src = _split_feed(spark, sf001)
    got = streams.stream_stock_alerts(spark, src, out_folder=scratch, max_files=1, tail_size=2)
    store = Store.read(spark, sf001)
    want = rules.stock_settings(store, rules.stock_update_messages(store.feed)).decisions
    cols = ["product_id", "final_stock", "updates", "last_transition", "last_transition_ts"]
    assert sorted(spark_rows(got.select(*cols))) == sorted(spark_rows(want.select(*cols)))


def test_customer_totals_stream_survives_restart(spark, sf001, scratch):
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    orders = spark.read.parquet(table_path(sf001, "shop_orders"))
    target = os.path.join(src, "shop_orders.parquet")
    orders.where("order_id % 2 = 0").coalesce(1).write.parquet(target)
    spark.read.parquet(table_path(sf001, "shoppers")).write.parquet(table_path(src, "shoppers"))
    streams.stream_customer_totals(spark, src, out_folder=scratch).count()
    # New orders arrive as a new file; the resumed stream adds them to the totals.
    orders.where("order_id % 2 = 1").coalesce(1).write.mode("append").parquet(target)
    got = streams.stream_customer_totals(spark, src, out_folder=scratch)
    want = (orders.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("total_orders")))
    assert sorted(spark_rows(got.select("customer_id", "total_orders"))) == \
        sorted(spark_rows(want))


def test_customer_totals_stay_as_small_as_the_customers(spark, scratch):
    """Many batches leave one row per customer, and a replayed batch adds nothing."""
    source, checkpoint = os.path.join(scratch, "orders"), os.path.join(scratch, "checkpoint")
    for batch in range(4):
        spark.range(batch * 6, batch * 6 + 6).selectExpr(
            "id order_id", "id % 3 customer_id",
            "if(id % 3 = 2, null, cast(id as decimal(10,2))) total_amount",
        ).coalesce(1).write.mode("append").parquet(source)

    def run():
        orders = feed_streams.read_stream_dir(spark, source, "shop_orders", max_files=1)
        feed_streams.run_to_end(feed_streams.customer_totals_stream(orders, checkpoint))
        return sorted(spark_rows(feed_streams.current_customer_totals(spark, checkpoint)))

    first = run()
    assert [row[:2] for row in first] == [(0, 8), (1, 8), (2, 8)]
    assert [float(row[2]) for row in first] == [84.0, 92.0, 0.0]
    commits = os.path.join(checkpoint, "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    assert int(last) >= 3
    for name in (last, f".{last}.crc"):  # the commit and its checksum
        os.remove(os.path.join(commits, name))
    assert run() == first
    assert spark.read.format("statestore").load(checkpoint).count() == 3


def test_change_message_stream_reads_each_order_once(spark, sf001, scratch):
    """Orders and returns enter the state with the first batch; later batches read the feed only."""
    src = _split_feed(spark, sf001)
    feed, orders, returns = (
        feed_streams.read_table_stream(spark, src, name, 1 if name == "store_feed" else None)
        for name in ("store_feed", "shop_orders", "return_requests"))
    query = feed_streams.change_messages_stream(
        feed, orders, returns, os.path.join(scratch, "messages"),
        os.path.join(scratch, "checkpoint"))
    feed_streams.run_to_end(query)
    read = [{source.description.rsplit("/", 1)[-1].split(".")[0]: source.numInputRows
             for source in batch.sources} for batch in query.recentProgress]
    assert len(read) >= 4 and read[0]["shop_orders"] and read[0]["return_requests"]
    assert all(batch["shop_orders"] == batch["return_requests"] == 0 for batch in read[1:])


def test_change_messages_of_orders_and_returns_that_come_later(spark, scratch):
    """A decision counts without its order, and a message waits for an order that isn't there yet."""
    at = datetime(2025, 1, 1)

    def add(table, *rows):
        spark.createDataFrame([{**dict.fromkeys(schema_of(table).names), **row} for row in rows],
                              schema_of(table)).coalesce(1).write.mode("append").parquet(
            os.path.join(scratch, table))

    def run():
        sources = (feed_streams.read_stream_dir(spark, os.path.join(scratch, name), name)
                   for name in ("store_feed", "shop_orders", "return_requests"))
        feed_streams.run_to_end(feed_streams.change_messages_stream(
            *sources, os.path.join(scratch, "messages"), os.path.join(scratch, "checkpoint")))
        rows = feed_streams.latest_messages(spark, os.path.join(scratch, "messages")).collect()
        return sorted((row["seq"], row["kind"]) for row in rows)

    add("store_feed",
        {"seq": 1, "ts": at, "kind": "order_patch", "order_id": 7, "set_status": True,
         "status": "Cancelled"},
        {"seq": 2, "ts": at, "kind": "return_decision", "return_id": 5,
         "return_status": "Approved"})
    add("shop_orders", {"order_id": 8, "order_date": at, "status": "Pending"})
    add("return_requests", {"id": 5, "order_id": 7, "status": "Requested", "created_at": at})
    assert run() == [(2, "return_approved")]
    add("shop_orders", {"order_id": 7, "order_date": at, "status": "Pending",
                        "shipping_status": "Pending"})
    assert run() == [(1, "order_cancelled"), (2, "order_cancelled"), (2, "return_approved"),
                     (2, "shipping_update")]


def test_change_messages_of_neighbouring_orders_share_a_state(spark, scratch):
    """Sixty-four orders take one call of Python; a return without an order still gives messages."""
    at = datetime(2025, 1, 1)
    tables = {
        "store_feed": [{"seq": i, "ts": at, "kind": "order_patch", "order_id": i,
                        "set_shipping_status": True, "shipping_status": "Shipped"}
                       for i in range(64)]
        + [{"seq": 64, "ts": at, "kind": "return_decision", "return_id": 5,
            "return_status": "Rejected"}],
        "shop_orders": [{"order_id": i, "order_date": at, "shipping_status": "Pending"}
                        for i in range(64)],
        "return_requests": [{"id": 5, "status": "Requested", "created_at": at}]}
    for name, rows in tables.items():
        spark.createDataFrame([{**dict.fromkeys(schema_of(name).names), **row} for row in rows],
                              schema_of(name)).coalesce(1).write.parquet(
            os.path.join(scratch, name))
    query = feed_streams.change_messages_stream(
        *(feed_streams.read_stream_dir(spark, os.path.join(scratch, name), name)
          for name in tables), os.path.join(scratch, "messages"),
        os.path.join(scratch, "checkpoint"))
    feed_streams.run_to_end(query)
    states = [operator.numRowsTotal for operator in query.recentProgress[-1].stateOperators
              if operator.operatorName == "applyInPandasWithState"]
    assert states == [1]
    rows = feed_streams.latest_messages(spark, os.path.join(scratch, "messages")).collect()
    assert sorted((row["seq"], row["kind"]) for row in rows) == [
        *((i, "shipping_update") for i in range(64)), (64, "return_rejected")]
