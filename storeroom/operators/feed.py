"""Applying the whole change feed in seq order, every kind interleaved.

Order and return state does not depend on stock, so the order-change cascade
(patches, and the order changes approved returns cause) runs first and yields
its restocks as stock events.  Stock then depends on every kind at once, so
each product's events -- order requests, checkouts, restocks and absolute
stock settings -- pass through one stock machine in seq order:

* a stock setting starts a new segment whose opening stock is its value;
* an order request is a demand of 1 (admitted while stock is above 0; NULL
  stock admits without change); a checkout is a demand of its quantity
  (refused when it does not fit or stock is NULL); a restock adds 1;
* within a segment, while every demand fits, stock is the opening stock plus a
  running sum, and the first demand that does not fit is found with one
  bucketed running minimum over demand rows; only events from there on are
  replayed in order, in parts if there are many.

New orders from admitted requests and accepted checkouts then get ids in seq
order, with their payments, log rows, alert transitions and refreshed shopper
totals.  Order ids created by this run cannot be known to the feed, so order
patches apply to orders of the snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.functions.expressions import LOW_STOCK_THRESHOLD
from storeroom.functions.sequencing import carry_before, keyed_scan
from storeroom.operators import rules
from storeroom.operators.changes import next_ids
from storeroom.operators.stock import PART_ROWS, replay_stock
from storeroom.store import Store

_HUGE = 1 << 40


def stock_machine(products: DataFrame, events: DataFrame,
                  part_rows: int = PART_ROWS) -> DataFrame:
    """Run stock events ``(product_id, _order, seq, ts, kind, quantity, stock)`` of
    known products.  ``kind`` is request, checkout, restock or set.

    Returns every event with ``accepted`` and ``stock_before`` / ``stock_after``.
    """
    known = products.select("product_id", F.col("quantityavailable").alias("s0"))
    ev = events.join(known, "product_id")
    segmented = keyed_scan(ev, ["product_id"], ["_order"],
                           delta=F.when(F.col("kind") == "set", 1).otherwise(0))
    segmented = segmented.withColumn("seg", F.col("run_sum")).drop("rank", "run_sum", "run_min")
    starts = (segmented.where(F.col("kind") == "set")
              .select("product_id", "seg", F.col("stock").alias("start"))
              .unionByName(known.select("product_id", F.lit(0).cast("long").alias("seg"),
                                        F.col("s0").alias("start"))))
    ev = segmented.join(starts, ["product_id", "seg"]).checkpoint()
    moves = ev.where(F.col("kind") != "set")
    live = moves.where(F.col("start").isNotNull())
    demand = (F.when(F.col("kind") == "request", F.lit(1))
              .when(F.col("kind") == "checkout", F.coalesce(F.col("quantity"), F.lit(_HUGE))))
    delta = F.when(F.col("kind") == "restock", F.lit(1)).otherwise(-demand)
    scanned = keyed_scan(live.withColumn("_delta", delta), ["product_id", "seg"], ["_order"],
                         delta=F.col("_delta"),
                         min_where=F.col("kind") != "restock").checkpoint()
    fits = F.coalesce(F.col("start") + F.col("run_min") >= 0, F.lit(True))
    prefix = scanned.where(fits).select(
        "_order", F.lit(True).alias("accepted"),
        (F.col("start") + F.col("run_sum") - F.col("_delta")).cast("int").alias("stock_before"),
        (F.col("start") + F.col("run_sum")).cast("int").alias("stock_after"))
    rest = scanned.where(~fits)
    first = rest.groupBy("product_id", "seg").agg(F.min("_order").alias("_first"))
    restart = (rest.join(first, ["product_id", "seg"]).where(F.col("_order") == F.col("_first"))
               .select("product_id", "seg",
                       (F.col("start") + F.col("run_sum") - F.col("_delta")).alias("start")))
    need = (F.when(F.col("kind") == "restock", F.lit(-1)).when(F.col("kind") == "request", F.lit(1))
            .otherwise(F.col("quantity")))
    pending = (rest.select("product_id", "seg", "_order", "rank", need.alias("need"),
                           (F.col("kind") == "restock").alias("always"))
               .join(restart, ["product_id", "seg"]))
    replayed = replay_stock(pending, ["product_id", "seg"], "_order", part_rows)
    null_stock = moves.where(F.col("start").isNull()).select(
        "_order", (F.col("kind") != "checkout").alias("accepted"),
        F.lit(None).cast("int").alias("stock_before"), F.lit(None).cast("int").alias("stock_after"))
    outcome = prefix.unionByName(replayed).unionByName(null_stock)
    moved = moves.join(outcome, "_order")
    sets = (ev.where(F.col("kind") == "set")
            .withColumn("accepted", F.lit(True))
            .withColumn("stock_before", F.lit(None).cast("int"))
            .withColumn("stock_after", F.col("stock").cast("int")))
    every = moved.unionByName(sets.select(*moved.columns))
    # The stock before a setting is the stock after the event before it.
    carried = carry_before(every, ["product_id"], "_order",
                           {"prev": (F.lit(True), F.col("stock_after"))})
    prior = F.when(F.col("prev_before").isNotNull(), F.col("prev_before.v")).otherwise(F.col("s0"))
    return (carried.withColumn("stock_before", F.when(F.col("kind") == "set", prior)
                               .otherwise(F.col("stock_before")).cast("int"))
            .drop("prev_before"))


def apply_feed(store: Store, threshold: int = LOW_STOCK_THRESHOLD):
    """Apply the whole feed of ``store``; returns ``(outcomes, new_store, machine)``.

    ``outcomes`` has one row per distinct message: ``seq, kind, outcome``.
    """
    feed = store.feed
    cascade = rules.return_decisions(store, rules.return_decision_messages(feed),
                                     order_changes=rules.order_patches(feed))
    orders_after = cascade.store.orders
    # Restocks of the cascade (orders turned Cancelled or Returned, approved returns).
    restocks = cascade.moves.select(
        "product_id", "_order", F.floor(F.col("_order") / 16).cast("long").alias("seq"), "ts",
        F.lit("restock").alias("kind"), F.lit(None).cast("int").alias("quantity"),
        F.lit(None).cast("int").alias("stock"))
    requests = rules.feed_messages(feed, "order_request")
    checkouts = rules.feed_messages(feed, "checkout")
    settings = rules.feed_messages(feed, "stock_update")
    events = (requests.select("product_id", (F.col("seq").cast("double") * 16).alias("_order"),
                              "seq", "ts", F.lit("request").alias("kind"),
                              F.lit(None).cast("int").alias("quantity"),
                              F.lit(None).cast("int").alias("stock"))
              .unionByName(checkouts.select(
                  "product_id", (F.col("seq").cast("double") * 16).alias("_order"), "seq", "ts",
                  F.lit("checkout").alias("kind"), "quantity",
                  F.lit(None).cast("int").alias("stock")))
              .unionByName(settings.select(
                  "product_id", (F.col("seq").cast("double") * 16).alias("_order"), "seq", "ts",
                  F.lit("set").alias("kind"), F.lit(None).cast("int").alias("quantity"), "stock"))
              .unionByName(restocks))
    machine = stock_machine(store.products, events).checkpoint()

    # Decisions for requests and checkouts (unknown products never enter the machine).
    known = store.products.select("product_id", F.lit(True).alias("_known"), "price")
    judged = machine.where(F.col("kind").isin("request", "checkout")).select(
        "seq", "accepted")
    req = (requests.join(known, "product_id", "left").join(judged, "seq", "left")
           .withColumn("outcome", F.when(F.col("_known").isNull(), F.lit("unknown_product"))
                       .when(F.col("accepted"), F.lit("admitted"))
                       .otherwise(F.lit("out_of_stock"))))
    chk = (checkouts.join(known, "product_id", "left").join(judged, "seq", "left")
           .withColumn("outcome", F.when(F.col("_known").isNull(), F.lit("unknown_product"))
                       .when(F.col("accepted"), F.lit("accepted"))
                       .otherwise(F.lit("insufficient_stock"))))

    # New orders in seq order: admitted requests and accepted checkouts.
    midnight = F.date_trunc("day", F.col("ts")).cast("timestamp_ntz")
    new_rows = (req.where(F.col("outcome") == "admitted").select(
        "seq", "ts", "customer_id", "product_id", F.col("ts").alias("order_date"),
        "total_amount",
        F.lit("Pending").alias("shipping_status"), F.col("ts").alias("last_updated"),
        F.lit(False).alias("_checkout"))
        .unionByName(chk.where(F.col("outcome") == "accepted").select(
            "seq", "ts", "customer_id", F.lit(None).cast("long").alias("product_id"),
            midnight.alias("order_date"),
            (F.col("price") * F.col("quantity")).cast("decimal(10,2)").alias("total_amount"),
            F.lit(None).cast("string").alias("shipping_status"), midnight.alias("last_updated"),
            F.lit(True).alias("_checkout"))))
    new_orders = next_ids(new_rows, orders_after, "order_id", ["seq"], "order_id").checkpoint()
    placed = cascade.store.add_rows(
        shop_orders=new_orders.withColumn("status", F.lit("Pending")))
    pay_rows = new_orders.where(F.col("_checkout")).select(
        "order_id", F.lit(None).cast("long").alias("customer_id"),
        F.col("total_amount").alias("amount"), F.lit(None).cast("string").alias("payment_type"),
        F.lit(None).cast("string").alias("payment_status"),
        F.lit("Credit Card").alias("payment_method"), F.col("order_date").alias("payment_date"),
        "seq")
    payments = next_ids(pay_rows, placed["payments"], "payment_id", ["seq"], "payment_id")
    logs = rules.log_rows(new_orders, "system", "order_placed",
                          F.concat(F.lit("Order #"), F.col("order_id").cast("string"),
                                   F.lit(" placed")),
                          F.col("customer_id"), F.col("ts"), rules.effect_order("seq", 1))
    placed = rules.refresh_totals(placed, new_orders).add_rows(
        payments=payments, activity_log=rules.new_logs(placed, logs))

    final = machine.groupBy("product_id").agg(F.max_by("stock_after", "_order").alias("_final"))
    placed = rules.set_stock(placed, final)
    steps = machine.select("product_id", "_order", "ts", F.col("stock_before").alias("old"),
                           F.col("stock_after").alias("new"))
    # An admitted order leaving stock at or below the threshold upserts a pending
    # alert even when stock was already low; crossings follow the transitions.
    placed_low = machine.where((F.col("kind") == "request") & F.col("accepted")
                               & (F.col("stock_after") <= threshold)).select(
        "product_id", (F.col("_order") + 1).alias("_order"), "ts",
        F.lit("to_low").alias("transition"))
    alert_events = rules.transitions_of(steps, threshold).select(
        "product_id", "_order", "ts", "transition").unionByName(placed_low)
    alerts = rules.apply_alert_transitions(store["inventory_alerts"], alert_events)
    applied_sets = settings.join(store.products.select("product_id"), "product_id", "left_semi")
    outcomes = (req.select("seq", F.lit("order_request").alias("kind"), "outcome")
                .unionByName(chk.select("seq", F.lit("checkout").alias("kind"), "outcome"))
                .unionByName(cascade.decisions.select(
                    "seq", F.lit("return_decision").alias("kind"), "outcome"))
                .unionByName(cascade.order_decisions.where(F.col("step") == 0).select(
                    "seq", F.lit("order_patch").alias("kind"), "outcome"))
                .unionByName(settings.select("seq", F.lit("stock_update").alias("kind"))
                             .join(applied_sets.select("seq", F.lit("applied").alias("_a")),
                                   "seq", "left")
                             .select("seq", "kind", F.coalesce("_a", F.lit("unknown_product"))
                                     .alias("outcome"))))
    return outcomes, placed.replace(inventory_alerts=alerts), machine

