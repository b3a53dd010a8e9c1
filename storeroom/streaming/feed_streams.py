"""Structured Streaming forms of the feed rules.

Every stream reads a folder of Parquet files (new files are new micro-batches),
keeps its progress in a checkpoint on shared storage, and can be stopped and
restarted at any time: file sinks and batch-id-tagged ``foreachBatch`` writes make
each micro-batch land exactly once in the result.

* :func:`land_feed` -- the change feed, redelivered copies dropped by ``seq``.
* :func:`customer_totals_stream` -- per-customer order totals (update mode).
* :func:`stock_alerts_stream` -- per-product stock and low-stock transitions.
* :func:`change_messages_stream` -- log and notification rows of order patches and
  return decisions, with per-order state.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from storeroom.functions.expressions import (
    LOW_STOCK_THRESHOLD,
    MONEY_SUM,
    RETURN_STATUSES,
    half_up_ratio,
)
from storeroom.schemas import schema_of
from storeroom.store import table_paths


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder in whatever file system its scheme names."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return system.exists(at) and system.getFileStatus(at).isDirectory()


def read_table_stream(spark: SparkSession, folder: str, table: str,
                      max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of one store table found in ``folder``.

    Files named ``<table>.parquet`` in ``folder`` itself are picked up, or the part
    files of a ``<table>.parquet`` directory, or of every directory that a snapshot's
    list names for the table.  An absent table has no rows yet.
    """
    def files(path: str) -> DataFrame:
        if _is_folder(spark, path):
            return read_stream_dir(spark, path, table, max_files)
        parent, name = path.rsplit("/", 1)
        reader = spark.readStream.schema(schema_of(table)).option("pathGlobFilter", name)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        return reader.parquet(parent)

    return reduce(DataFrame.unionByName, map(files, table_paths(spark, folder, table)))


def read_stream_dir(spark: SparkSession, path: str, table: str,
                    max_files: int | None = None) -> DataFrame:
    """Stream every Parquet file of a directory holding rows of ``table``."""
    reader = spark.readStream.schema(schema_of(table))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ----------------------------------------------------------------- feed landing


def land_feed(feed: DataFrame, landed_path: str, checkpoint: str,
              available_now: bool = True) -> StreamingQuery:
    """Land the feed in ``landed_path``, one row per distinct ``seq``.

    Deduplication keeps every seq seen in the state store, without a watermark:
    late messages are never dropped.  The file sink's log makes each batch land
    exactly once across restarts.
    """
    writer = (feed.dropDuplicates(["seq"]).writeStream.format("parquet")
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(landed_path)


# ----------------------------------------------------------------- customer totals


def customer_totals_stream(orders: DataFrame, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Keep per-customer order counts and amount sums current.

    The stream's state is the table of totals: up to two rows per customer, for orders
    with and without an amount, which are replaced when an order arrives and read with
    :func:`current_customer_totals`.  Nothing else is written, so storage follows the
    number of customers and a replayed batch changes nothing.  Nothing expires, so late
    orders still count.
    """
    totals = (orders.where(F.col("customer_id").isNotNull())
              .withColumn("has_amount", F.col("total_amount").isNotNull())
              .groupBy("customer_id", "has_amount")
              .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("amount")))
    writer = (totals.writeStream.outputMode("update").format("noop")
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_customer_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Totals per customer after the last finished batch of :func:`customer_totals_stream`."""
    # The state names its columns after the sums and counts it keeps.
    state = spark.read.format("statestore").load(checkpoint).select(
        "key.customer_id", "key.has_amount", F.col("value.count").alias("orders"),
        F.col("value.sum").alias("amount"))
    totals = state.groupBy("customer_id").agg(
        F.sum("orders").alias("total_orders"),
        F.sum(F.when(F.col("has_amount"), F.col("amount"))).alias("amount_sum"),
        F.sum(F.when(F.col("has_amount"), F.col("orders"))).alias("amount_count"))
    return totals.select(
        "customer_id", "total_orders",
        F.coalesce(F.col("amount_sum"), F.lit(0)).cast(MONEY_SUM).alias("lifetime_value"),
        F.coalesce(half_up_ratio("amount_sum", "amount_count", 2), F.lit(0))
        .cast("decimal(10,2)").alias("avg_order_value"))


# ----------------------------------------------------------------- stock alerts

STOCK_STATE = "s0 int, s0_null boolean, body string"
STOCK_OUT = ("product_id long, final_stock int, updates long, last_transition string, "
             "last_transition_ts timestamp_ntz, last_low_ts timestamp_ntz, stale boolean")
# Updates kept per product in state; older ones are folded into a summary.
STOCK_TAIL = 1000


def _transition(old, new, threshold):
    if old is None or new is None:
        return None
    if old > threshold >= new:
        return "to_low"
    if old <= threshold < new:
        return "to_ok"
    return None


def _stock_state_fn(threshold: int, tail_size: int):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState):
        pid = int(key[0])
        if state.exists:
            s0, s0_null, body = state.get
            st = json.loads(body)
        else:
            s0, s0_null, st = None, True, None
        rows = []
        for pdf in batches:
            rows.extend(pdf.to_dict("records"))
        if st is None:
            s0_null = bool(pd.isna(rows[0]["s0"]))
            s0 = None if s0_null else int(rows[0]["s0"])
            # base: stock after the folded part; dropped: updates folded; pre: the
            # folded part's last transition and its time; pre_low: its last fall to low.
            st = {"tail": [], "base": s0, "dropped": 0, "pre": None, "pre_ts": None,
                  "pre_low": None, "stale": False}
        seen = {h[0] for h in st["tail"]}
        oldest = st["tail"][0][0] if st["dropped"] and st["tail"] else None
        for row in rows:
            seq = int(row["seq"])
            if seq in seen:
                continue
            if oldest is not None and seq < oldest:
                # Older than the kept tail: it cannot be placed from state.
                st["stale"] = True
                continue
            seen.add(seq)
            stock = None if pd.isna(row["stock"]) else int(row["stock"])
            st["tail"].append((seq, stock, int(pd.Timestamp(row["ts"]).value // 1000)))
        st["tail"].sort(key=lambda h: h[0])
        while len(st["tail"]) > tail_size:
            seq, stock, ts = st["tail"].pop(0)
            move = _transition(st["base"], stock, threshold)
            if move:
                st["pre"], st["pre_ts"] = move, ts
                st["pre_low"] = ts if move == "to_low" else st["pre_low"]
            st["base"], st["dropped"] = stock, st["dropped"] + 1
        old, last, last_ts, low_ts = st["base"], st["pre"], st["pre_ts"], st["pre_low"]
        for _, stock, ts in st["tail"]:
            move = _transition(old, stock, threshold)
            if move:
                last, last_ts = move, ts
                low_ts = ts if move == "to_low" else low_ts
            old = stock
        state.update((s0, s0_null, json.dumps(st)))
        final = st["tail"][-1][1] if st["tail"] else st["base"]
        yield pd.DataFrame({
            "product_id": [pid], "final_stock": pd.array([final], dtype="Int32"),
            "updates": [st["dropped"] + len(st["tail"])], "last_transition": [last],
            **{name: [pd.NaT if at is None else pd.Timestamp(at, unit="us")]
               for name, at in (("last_transition_ts", last_ts), ("last_low_ts", low_ts))},
            "stale": [st["stale"]]})
    return fn


def stock_alerts_stream(feed: DataFrame, products: DataFrame, log_path: str, checkpoint: str,
                        threshold: int = LOW_STOCK_THRESHOLD, available_now: bool = True,
                        tail_size: int = STOCK_TAIL) -> StreamingQuery:
    """Track stock of known products from the feed's stock updates.

    Per product the state holds the last ``tail_size`` applied ``(seq, stock,
    ts)`` updates and a summary of the older ones, so state stays bounded while
    a redelivered message acts once and a late message within the tail is
    placed at its seq position.  A message older than the tail marks the
    product ``stale``; :func:`storeroom.plans.streams.stream_stock_alerts`
    recomputes stale products exactly from the feed.  Each micro-batch writes
    the changed products' summaries (batch-id tagged) to ``log_path``.
    """
    known = products.select("product_id", F.col("quantityavailable").alias("s0"))
    updates = (feed.where(F.col("kind") == "stock_update")
               .select("seq", "ts", "product_id", "stock")
               .join(known, "product_id"))
    summaries = updates.groupBy("product_id").applyInPandasWithState(
        _stock_state_fn(threshold, tail_size), STOCK_OUT, STOCK_STATE, "update",
        GroupStateTimeout.NoTimeout)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{log_path}/batch_id={batch_id}")

    writer = (summaries.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_stock_summaries(spark: SparkSession, log_path: str) -> DataFrame:
    log = spark.read.parquet(log_path)
    return (log.groupBy("product_id")
            .agg(F.max_by(F.struct("final_stock", "updates", "last_transition",
                                   "last_transition_ts", "last_low_ts", "stale"), "batch_id").alias("s"))
            .select("product_id", "s.*"))


# ----------------------------------------------------------------- change messages

ORDER_BITS = 6  # 64 neighbouring orders share one state, as every call of Python costs its time
MESSAGES = ("array<struct<seq: long, target: string, user_type: string, user_id: long, kind: string,"
            " text: string, created_at: string>>")
_MESSAGE_FIELDS = ("seq", "target", "user_type", "user_id", "kind", "text", "created_at")


def _ne(a, b) -> bool:
    return a is not None and b is not None and a != b


def _replay(order: dict | None, changes: Iterable[dict]) -> list[tuple]:
    """All messages of one order's changes, replayed from its first values in seq order.

    Changes and values lack the fields that are NULL.  ``order`` is None while it is unknown.
    """
    cur = {"status": (order or {}).get("status"), "ship": (order or {}).get("ship")}
    returns: dict[int, str] = {}
    out = []
    for row in sorted(changes, key=lambda r: r["seq"]):
        seq, ts = row["seq"], row.get("ts")
        old_status, old_ship = cur["status"], cur["ship"]
        if row["kind"] == "order_patch":
            if order is None:
                continue
            if row.get("set_status"):
                cur["status"] = row.get("status")
            if row.get("set_shipping_status"):
                cur["ship"] = row.get("shipping_status")
            out.extend(_order_effects(seq, ts, order, old_status, old_ship, cur))
            continue
        status = row.get("return_status")
        if status not in RETURN_STATUSES:
            continue
        rid, customer = row["return_id"], row.get("r_customer_id")
        old = returns.get(rid, row.get("r_status"))
        returns[rid] = status
        if old == "Requested" and status == "Approved":
            if order is not None:
                cur["ship"] = "Returned"
                out.extend(_order_effects(seq, ts, order, old_status, old_ship, cur))
            amount = row.get("refund_amount")
            text = (None if amount is None else
                    f"Your return #{rid} has been approved. Refund: ₹{amount:.2f}")
            out.append((seq, "notifications", "customer", customer, "return_approved", text, ts))
        elif old == "Requested" and status == "Rejected":
            out.append((seq, "notifications", "customer", customer, "return_rejected",
                        f"Your return request #{rid} has been rejected", ts))
    return out


def _messages_fn(key, batches: Iterator[pd.DataFrame], state: GroupState):
    """Keep the change histories of neighbouring orders; emit all messages of those that changed.

    A message that arrives after a higher seq is still replayed at its place, and
    a redelivered seq is kept once, so the latest emission per order is exact.  An order
    is emitted even without messages, as earlier ones may have disappeared.
    """
    known = json.loads(state.get[0]) if state.exists else {}
    touched = {}
    for pdf in batches:
        for name, body in zip(pdf["subject"].tolist(), pdf["change"].tolist(), strict=True):
            change = json.loads(body)
            order = change.pop("order", None)
            kept = touched[name] = known.setdefault(name, {"order": None, "changes": {}})
            if kept["order"] is None:
                kept["order"] = order
            kept["changes"].setdefault(str(change["seq"]), change)
    state.update((json.dumps(known),))
    yield pd.DataFrame({"subject": list(touched), "messages": [
        json.dumps([dict(zip(_MESSAGE_FIELDS, message, strict=True))
                    for message in _replay(kept["order"], kept["changes"].values())])
        for kept in touched.values()]})


def _order_effects(seq, ts, order, old_status, old_ship, cur):
    effects = []
    customer = order.get("customer")
    cancelled = _ne(old_status, "Cancelled") and cur["status"] == "Cancelled"
    returned = _ne(old_ship, "Returned") and cur["ship"] == "Returned"
    if cancelled or returned:
        effects.append((seq, "activity_log", "system", customer, "order_cancelled",
                        f"Order #{order['id']} cancelled/returned", ts))
    if _ne(old_ship, cur["ship"]):
        effects.append((seq, "notifications", "customer", customer, "shipping_update",
                        f"Your order #{order['id']} status: {cur['ship']}", ts))
    return effects


def change_messages_stream(feed: DataFrame, orders: DataFrame, returns: DataFrame,
                           out_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Log and notification rows of the feed's order patches and return decisions.

    ``orders`` and ``returns`` are streams too: the first micro-batch puts their rows into
    the state of two joins, and later ones read only files that are new.  A return decision
    finds its return and thereby its order; all messages then look for their order.  The
    state of each order that has messages (its first values and the changes so far) sees both
    kinds in seq order, so an approval's order change notifies like a patch.  Every
    micro-batch has its own folder in ``out_path``, so a batch that is replayed replaces
    its rows.
    """
    ret = returns.select(F.col("id").alias("return_id"), "order_id",
                         F.col("status").alias("r_status"),
                         F.col("customer_id").alias("r_customer_id"),
                         F.col("refund_amount").cast("double").alias("refund_amount"))
    snap = orders.select("order_id", F.struct(
        F.col("order_id").alias("id"), "status", F.col("shipping_status").alias("ship"),
        F.col("customer_id").alias("customer")).alias("order"))
    ts = F.col("ts").cast("string").alias("ts")
    patches = feed.where(F.col("kind") == "order_patch").select(
        "order_id", "seq", ts, "kind", "set_status", "status", "set_shipping_status",
        "shipping_status")
    decisions = (feed.where(F.col("kind") == "return_decision")
                 .select("return_id", "seq", ts, "kind", "return_status").join(ret, "return_id"))
    # A decision counts for its return even if the order is unknown or comes later.
    changes = (patches.unionByName(decisions, allowMissingColumns=True).join(snap, "order_id")
               .unionByName(decisions, allowMissingColumns=True))
    # Returns without an order are told apart by their own id.
    subject = F.coalesce(F.col("order_id").cast("string"), F.concat(F.lit("return "), "return_id"))
    out = (changes.select(
        F.shiftright(F.coalesce("order_id", "return_id"), ORDER_BITS).alias("neighbours"),
        subject.alias("subject"),
        F.to_json(F.struct(*[c for c in changes.columns if c != "order_id"])).alias("change"))
        .groupBy("neighbours")
        .applyInPandasWithState(_messages_fn, "subject string, messages string", "known string",
                                "append", GroupStateTimeout.NoTimeout)
        .select("subject", F.from_json("messages", MESSAGES).alias("messages")))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = (out.writeStream.outputMode("append").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def latest_messages(spark: SparkSession, out_path: str) -> DataFrame:
    """Each order's messages from the latest micro-batch that touched it."""
    return (spark.read.parquet(out_path).groupBy("subject")
            .agg(F.max_by("messages", "batch_id").alias("messages")).select(F.inline("messages"))
            .withColumn("created_at", F.col("created_at").cast("timestamp_ntz")))
