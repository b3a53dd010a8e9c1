"""Business rules over change feeds: orders, checkouts, order edits, returns, stock.

Each rule turns a batch of change messages into new table snapshots and effect
rows (stock moves, alerts, activity log, notifications, payments).  Per-message
decisions, which several outputs reuse, are cut from their lineage with a
reliable ``checkpoint()`` in the session's checkpoint directory.  A batch gives
the same result as applying its messages one at a time in ``seq`` order: every
per-key sequence (an order's edits, a product's stock) is evaluated with the
bucketed scans of :mod:`storeroom.functions.sequencing`, so a hot product or
order is never ranked inside a single task.  Redelivered copies of a message
(equal ``seq``) act once.

The rules:

* :func:`admit_orders` -- order requests against live stock (sale skipped at 0).
* :func:`order_placed_effects` -- stock, alerts, log and totals of orders inserted
  by any other path (imports, inserts).
* :func:`checkout_orders` -- counter checkouts, greedy against stock.
* :func:`order_change_effects` -- order patches: restocks, log, shipping notices.
* :func:`return_decisions` -- return status changes: refunds, returns, restocks.
* :func:`stock_settings` -- absolute stock updates and their alert transitions.
* :func:`apply_alert_transitions` -- low-stock alerts from stock crossings.
* :func:`refresh_customer_totals` -- stored totals of touched shoppers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.functions.expressions import (
    LOW_STOCK_THRESHOLD,
    MONEY_SUM,
    RETURN_STATUSES,
    half_up_ratio,
    ts_lit,
)
from storeroom.functions.sequencing import carry_before, keyed_scan
from storeroom.operators.changes import last_values, next_ids, patch, upsert
from storeroom.operators.stock import PART_ROWS, replay_stock
from storeroom.store import Store

ORDER_PATCH_FIELDS = ("status", "shipping_status", "tracking_number")


def feed_messages(feed: DataFrame, kind: str) -> DataFrame:
    """The messages of one kind, one per distinct ``seq`` (copies are identical)."""
    return feed.where(F.col("kind") == kind).dropDuplicates(["seq"])


# ----------------------------------------------------------------- effect rows


def log_rows(rows: DataFrame, user_type: str, action: str, details: Column,
             user_id: Column, at: Column, order: Column) -> DataFrame:
    """Activity-log rows ``(user_type, user_id, action, details, created_at, _order)``."""
    return rows.select(F.lit(user_type).alias("user_type"), user_id.cast("long").alias("user_id"),
                       F.lit(action).alias("action"), details.alias("details"),
                       at.alias("created_at"), order.alias("_order"))


def notice_rows(rows: DataFrame, user_type: str, kind: str, message: Column,
                user_id: Column, at: Column, order: Column) -> DataFrame:
    """Notification rows ``(user_type, user_id, notification_type, message, is_read, ...)``."""
    return rows.select(F.lit(user_type).alias("user_type"), user_id.cast("long").alias("user_id"),
                       F.lit(kind).alias("notification_type"), message.alias("message"),
                       F.lit(False).alias("is_read"), at.alias("created_at"),
                       order.alias("_order"))


def effect_order(seq: str | Column, step: int) -> Column:
    """Order of nested effects: the causing message's seq, then the step within it."""
    s = F.col(seq) if isinstance(seq, str) else seq
    return (s.cast("double") * F.lit(16.0) + F.lit(float(step)))


def new_logs(store: Store, rows: DataFrame) -> DataFrame:
    """Log rows with fresh ``activity_id`` in effect order."""
    return next_ids(rows, store["activity_log"], "activity_id", ["_order", "details"],
                    "activity_id")


def new_notices(store: Store, rows: DataFrame) -> DataFrame:
    """Notification rows with fresh ``notification_id`` in effect order."""
    return next_ids(rows, store["notifications"], "notification_id", ["_order", "message"],
                    "notification_id")


# ----------------------------------------------------------------- stock and alerts


def apply_stock_moves(products: DataFrame, moves: DataFrame) -> DataFrame:
    """Add per-product ``delta`` sums to stock (NULL stock stays NULL)."""
    totals = moves.groupBy("product_id").agg(F.sum("delta").alias("_delta"))
    joined = products.join(totals, "product_id", "left")
    return joined.select(*[
        (F.when(F.col("_delta").isNotNull(), F.col("quantityavailable") + F.col("_delta"))
         .otherwise(F.col("quantityavailable")).cast("int").alias(c))
        if c == "quantityavailable" else F.col(c) for c in products.columns])


def transitions_of(steps: DataFrame, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Label stock steps ``(old, new)``: to_low (> t to <= t), to_ok (<= t to > t)."""
    t = F.lit(threshold)
    return steps.withColumn(
        "transition",
        F.when((F.col("old") > t) & (F.col("new") <= t), F.lit("to_low"))
        .when((F.col("old") <= t) & (F.col("new") > t), F.lit("to_ok")))


def restock_transitions(products: DataFrame, moves: DataFrame,
                        threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """Alert transitions of +1 restocks ``(product_id, _order, ts)`` per product.

    Stock only rises here, so the one possible crossing is the k-th restock with
    ``s0 + k == threshold + 1`` from ``s0 <= threshold``.
    """
    ranked = keyed_scan(moves, ["product_id"], ["_order"])
    start = products.select("product_id", F.col("quantityavailable").alias("s0"))
    hit = ranked.join(start, "product_id").where(
        F.col("s0").isNotNull() & (F.col("s0") <= threshold)
        & (F.col("s0") + F.col("rank") == threshold + 1))
    return hit.select("product_id", "_order", "ts", F.lit("to_ok").alias("transition"))


def apply_alert_transitions(alerts: DataFrame, transitions: DataFrame) -> DataFrame:
    """Apply per-product low-stock transitions ``(product_id, _order, ts, transition)``.

    The last transition of each product decides: to_low upserts a pending alert
    created at its ts; to_ok resolves the alert and keeps its ``created_at``
    (that of this run's last to_low, or the stored rows' own).
    """
    moves = transitions.where(F.col("transition").isNotNull())
    last = moves.groupBy("product_id").agg(
        F.max_by(F.struct("transition", "ts"), F.col("_order")).alias("_last"),
        F.max_by(F.col("ts"), F.when(F.col("transition") == "to_low", F.col("_order")))
        .alias("_low_ts"))
    kind = F.col("_last.transition")
    fresh = last.where((kind == "to_low") | F.col("_low_ts").isNotNull()).select(
        "product_id", F.lit("low_stock").alias("alert_type"),
        F.when(kind == "to_low", F.lit("pending")).otherwise(F.lit("resolved"))
        .alias("alert_status"),
        F.when(kind == "to_low", F.col("_last.ts")).otherwise(F.col("_low_ts"))
        .alias("created_at"),
        F.lit(0).alias("seq"))
    resolve_only = last.where((kind == "to_ok") & F.col("_low_ts").isNull()).select(
        "product_id", F.lit("low_stock").alias("alert_type"), F.lit(True).alias("_resolve"))
    resolved = alerts.join(resolve_only, ["product_id", "alert_type"], "left").select(
        "product_id", "alert_type",
        F.when(F.col("_resolve"), F.lit("resolved")).otherwise(F.col("alert_status"))
        .alias("alert_status"), "created_at")
    return upsert(resolved, fresh, ["product_id", "alert_type"])


def move_stock(store: Store, moves: DataFrame) -> Store:
    """The store after the stock ``moves (product_id, delta)``."""
    return store.edit_rows("shop_products", moves.select("product_id"),
                           lambda rows: apply_stock_moves(rows, moves))


def set_stock(store: Store, final_stock: DataFrame) -> Store:
    """The store with the stock of ``final_stock (product_id, _final)``."""
    return store.edit_rows("shop_products", final_stock.select("product_id"),
                           lambda rows: _set_stock(rows, final_stock))


# ----------------------------------------------------------------- customer totals


def refresh_totals(store: Store, touched: DataFrame) -> Store:
    """The store with recomputed stored totals of the touched customer ids."""
    orders = store.orders
    return store.edit_rows("shoppers", touched.select("customer_id"),
                           lambda rows: refresh_customer_totals(rows, orders, touched))


def refresh_customer_totals(shoppers: DataFrame, orders: DataFrame,
                            touched: DataFrame) -> DataFrame:
    """Recompute stored totals of the touched customer ids from all their orders.

    ``lifetime_value`` (0 if no amounts), ``total_orders`` and the mean order
    value rounded half-up to 2 places; the stored segment is left alone.
    """
    ids = touched.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    totals = (orders.join(ids, "customer_id", "left_semi").groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("_n"),
                   F.sum("total_amount").alias("_sum"),
                   F.count("total_amount").alias("_cnt"))
              .withColumn("_avg", F.coalesce(half_up_ratio("_sum", "_cnt", 2), F.lit(0))))
    joined = shoppers.join(totals, "customer_id", "left")
    hit = F.col("_n").isNotNull()
    replaced = {
        "lifetime_value": F.coalesce(F.col("_sum"), F.lit(0)).cast(MONEY_SUM),
        "total_orders": F.col("_n"),
        "avg_order_value": F.col("_avg"),
    }
    return joined.select(*[
        (F.when(hit, replaced[f.name]).otherwise(F.col(f.name)) if f.name in replaced
         else F.col(f.name)).cast(f.dataType).alias(f.name) for f in shoppers.schema.fields])


# ----------------------------------------------------------------- order requests


@dataclass
class RuleResult:
    """Decisions of a rule run plus the changed store, which knows the rows that differ."""

    decisions: DataFrame
    store: Store
    # Log and notification rows produced, with the causing seq (order changes, returns).
    messages: DataFrame | None = None
    # Per order change: outcome and effects (returns' cascades).
    order_decisions: DataFrame | None = None
    # Stock moves applied: ``(product_id, _order, ts, delta)``.
    moves: DataFrame | None = None


def admit_orders(store: Store, requests: DataFrame,
                 threshold: int = LOW_STOCK_THRESHOLD) -> RuleResult:
    """Admit order requests ``(seq, ts, customer_id, product_id, total_amount)``.

    A request for an unknown product is ``unknown_product``.  With ``s`` the
    product's stock so far: ``s <= 0`` is ``out_of_stock``; NULL or positive
    stock admits, and positive stock drops by 1.  So, per product in seq order,
    the first ``s0`` requests are admitted when ``s0 > 0``, all when ``s0`` is
    NULL, none when ``s0 <= 0`` -- a per-product rank, no fold needed.

    Effects: admitted requests become Pending orders (ids after the current
    maximum, in seq order, dated ``ts``), stock is lowered, a pending low_stock
    alert is upserted when stock after an order is <= ``threshold``, each order is
    logged by the system, and touched shoppers' stored totals are recomputed.
    """
    products = store.products
    requests = requests.select("seq", "ts", "customer_id", "product_id", "total_amount")
    known = products.select("product_id", F.col("quantityavailable").alias("s0"),
                            F.lit(True).alias("_known"))
    joined = requests.join(known, "product_id", "left")
    ranked = keyed_scan(joined.where(F.col("_known")), ["product_id"], ["seq"])
    unknown = joined.where(F.col("_known").isNull()).withColumn("rank", F.lit(None).cast("long"))
    rows = ranked.unionByName(unknown)
    s0, rank = F.col("s0"), F.col("rank")
    decision = (F.when(F.col("_known").isNull(), F.lit("unknown_product"))
                .when(s0.isNull() | ((s0 > 0) & (rank <= s0)), F.lit("admitted"))
                .otherwise(F.lit("out_of_stock")))
    stock_after = F.when(s0 > 0, s0 - F.least(rank, s0)).otherwise(s0).cast("int")
    decided = rows.withColumn("decision", decision).withColumn(
        "stock_after", F.when(F.col("_known"), stock_after)).checkpoint()
    admitted = next_ids(decided.where(F.col("decision") == "admitted"), store.orders,
                        "order_id", ["seq"], "order_id")
    decisions = decided.join(admitted.select("seq", "order_id"), "seq", "left").select(
        "seq", "decision", "order_id", "stock_after")

    new_orders = admitted.select(
        "order_id", "customer_id", "product_id", F.col("ts").alias("order_date"),
        "total_amount", F.lit("Pending").alias("status"),
        F.lit("Pending").alias("shipping_status"),
        F.lit(None).cast("string").alias("tracking_number"), F.col("ts").alias("last_updated"))
    final_stock = (decided.where(F.col("_known")).groupBy("product_id")
                   .agg(F.max_by("stock_after", "seq").alias("_final")))
    low = admitted.where(F.col("stock_after") <= threshold).select(
        "product_id", F.lit("low_stock").alias("alert_type"),
        F.lit("pending").alias("alert_status"), F.col("ts").alias("created_at"), "seq")
    alerts = upsert(store["inventory_alerts"], low, ["product_id", "alert_type"])
    logs = log_rows(admitted, "system", "order_placed",
                    F.concat(F.lit("Order #"), F.col("order_id").cast("string"), F.lit(" placed")),
                    F.col("customer_id"), F.col("ts"), effect_order("seq", 1))
    new_store = store.add_rows(shop_orders=new_orders, activity_log=new_logs(store, logs))
    new_store = refresh_totals(set_stock(new_store, final_stock), admitted)
    return RuleResult(decisions, new_store.replace(inventory_alerts=alerts))


def _set_stock(products: DataFrame, final_stock: DataFrame) -> DataFrame:
    """Replace stock of the products in ``final_stock (product_id, _final)``."""
    joined = products.join(final_stock.withColumn("_hit", F.lit(True)), "product_id", "left")
    return joined.select(*[
        (F.when(F.col("_hit"), F.col("_final")).otherwise(F.col(c)).cast("int").alias(c)
         if c == "quantityavailable" else F.col(c)) for c in products.columns])


# ----------------------------------------------------------------- checkouts

def checkout_orders(store: Store, checkouts: DataFrame, threshold: int = LOW_STOCK_THRESHOLD,
                    part_rows: int = PART_ROWS) -> RuleResult:
    """Process counter checkouts ``(seq, ts, customer_id, product_id, quantity)`` greedily.

    An unknown product is ``unknown_product``.  With ``s`` the current stock, a
    NULL ``s``, a NULL quantity or ``quantity > s`` is ``insufficient_stock`` and
    uses no stock; otherwise ``accepted`` (quantity <= 0 too) and ``s`` becomes
    ``s - quantity``.

    Exactly, without a fold where possible: per product, as long as every request
    so far fitted, stock is ``s0 - running sum``; the first request that does not
    fit is found with one bucketed running minimum.  Only requests from that
    point on are replayed in order (:func:`storeroom.operators.stock.replay_stock`).

    Effects: accepted checkouts become Pending orders dated midnight of ``ts``
    with no product or shipping status, and 'Credit Card' payments of the total
    dated midnight; stock is lowered; low-stock transitions update alerts.
    """
    products = store.products
    checkouts = checkouts.select("seq", "ts", "customer_id", "product_id", "quantity")
    known = products.select("product_id", F.col("quantityavailable").alias("s0"),
                            F.col("price"), F.lit(True).alias("_known"))
    joined = checkouts.join(known, "product_id", "left")
    live = joined.where(F.col("_known") & F.col("s0").isNotNull())
    # A NULL quantity never fits: give it a demand no stock can meet.
    demand = F.when(F.col("quantity").isNull(), F.lit(1 << 40)).otherwise(F.col("quantity"))
    scanned = keyed_scan(live.withColumn("_demand", demand), ["product_id"], ["seq"],
                         delta=-F.col("_demand")).checkpoint()
    # Before the first misfit every request fitted: stock after = s0 + run_sum.
    fits = (F.col("s0") + F.col("run_min")) >= 0
    prefix = scanned.where(fits).select(
        "seq", F.lit(True).alias("accepted"),
        (F.col("s0") + F.col("run_sum") + F.col("_demand")).cast("int").alias("stock_before"),
        (F.col("s0") + F.col("run_sum")).cast("int").alias("stock_after"))
    rest = scanned.where(~fits)
    first_bad = rest.groupBy("product_id").agg(F.min("seq").alias("_first"))
    start = (scanned.join(first_bad, "product_id")
             .where(F.col("seq") == F.col("_first"))
             .select("product_id",
                     (F.col("s0") + F.col("run_sum") + F.col("_demand")).alias("start")))
    pending = (rest.select("seq", "product_id", "rank", F.col("quantity").alias("need"),
                           F.lit(False).alias("always"))
               .join(start, "product_id"))
    replayed = replay_stock(pending, ["product_id"], "seq", part_rows)
    outcome = prefix.unionByName(replayed)

    rows = joined.join(outcome, "seq", "left")
    decision = (F.when(F.col("_known").isNull(), F.lit("unknown_product"))
                .when(F.coalesce(F.col("accepted"), F.lit(False)), F.lit("accepted"))
                .otherwise(F.lit("insufficient_stock")))
    decided = rows.withColumn("decision", decision).withColumn(
        "stock_after", F.when(F.col("_known") & F.col("s0").isNotNull(),
                              F.col("stock_after"))).checkpoint()
    accepted = next_ids(decided.where(F.col("decision") == "accepted"), store.orders,
                        "order_id", ["seq"], "order_id").withColumn(
        "total_amount", (F.col("price") * F.col("quantity")).cast(MONEY_SUM))
    decisions = decided.join(accepted.select("seq", "order_id", "total_amount"), "seq",
                             "left").select("seq", "decision", "order_id", "total_amount",
                                            F.col("stock_after").cast("int"))

    midnight = F.to_timestamp_ntz(F.date_trunc("day", F.col("ts")))
    new_orders = accepted.select(
        "order_id", "customer_id", F.lit(None).cast("long").alias("product_id"),
        midnight.alias("order_date"), F.col("total_amount").cast("decimal(10,2)"),
        F.lit("Pending").alias("status"), F.lit(None).cast("string").alias("shipping_status"),
        F.lit(None).cast("string").alias("tracking_number"), midnight.alias("last_updated"))
    pay_rows = accepted.select(
        "order_id", F.lit(None).cast("long").alias("customer_id"),
        F.col("total_amount").cast("decimal(10,2)").alias("amount"),
        F.lit(None).cast("string").alias("payment_type"),
        F.lit(None).cast("string").alias("payment_status"),
        F.lit("Credit Card").alias("payment_method"), midnight.alias("payment_date"), "seq")
    payments = next_ids(pay_rows, store["payments"], "payment_id", ["seq"], "payment_id")
    steps = accepted.select("product_id", F.col("stock_before").alias("old"),
                            F.col("stock_after").alias("new"), "ts",
                            effect_order("seq", 1).alias("_order"))
    alerts = apply_alert_transitions(store["inventory_alerts"], transitions_of(steps, threshold))
    final_stock = (accepted.groupBy("product_id")
                   .agg(F.max_by("stock_after", "seq").alias("_final")))
    new_store = set_stock(store.add_rows(shop_orders=new_orders, payments=payments), final_stock)
    return RuleResult(decisions, new_store.replace(inventory_alerts=alerts))


# ----------------------------------------------------------------- order changes


def order_change_effects(store: Store, changes: DataFrame,
                         threshold: int = LOW_STOCK_THRESHOLD) -> RuleResult:
    """Apply order changes and derive their restocks, log rows and shipping notices.

    ``changes`` are ``(seq, step, ts, order_id, set_status, status,
    set_shipping_status, shipping_status, set_tracking_number, tracking_number)``
    in ``(seq, step)`` order.  A change with no flag set is ``empty_patch``, one
    for an unknown order ``unknown_order``; otherwise ``applied``: the flagged
    columns take the new values (NULL included) and ``last_updated = ts``.  Old
    values are those after earlier changes of the same order.

    A change restocks the order's product by 1 (if the product exists) when the
    status turns Cancelled or the shipping status turns Returned (exact; a NULL
    side compares false), logs ``Order #<id> cancelled/returned``, and notifies
    the customer ``Your order #<id> status: <new>`` when both shipping values are
    non-null and differ.
    """
    orders = store.orders
    ordered = changes.select(
        "seq", "step", "ts", "order_id", *[c for f in ORDER_PATCH_FIELDS
                                           for c in (f"set_{f}", f)]
    ).withColumn("_order", effect_order("seq", 0) + F.col("step"))
    flags = [F.coalesce(F.col(f"set_{f}"), F.lit(False)) for f in ORDER_PATCH_FIELDS]
    any_set = flags[0] | flags[1] | flags[2]
    snapshot = orders.select("order_id", F.col("customer_id").alias("o_customer_id"),
                             F.col("product_id").alias("o_product_id"),
                             *[F.col(f).alias(f"snap_{f}") for f in ORDER_PATCH_FIELDS],
                             F.lit(True).alias("_exists"))
    joined = ordered.join(snapshot, "order_id", "left")
    outcome = (F.when(~any_set, F.lit("empty_patch"))
               .when(F.col("_exists").isNull(), F.lit("unknown_order"))
               .otherwise(F.lit("applied")))
    # Everything below reads this batch again and again; orders are joined once.
    marked = joined.withColumn("outcome", outcome).checkpoint()
    applied = marked.where(F.col("outcome") == "applied")
    carried = carry_before(applied, ["order_id"], "_order", {
        f: (F.coalesce(F.col(f"set_{f}"), F.lit(False)), F.col(f)) for f in ORDER_PATCH_FIELDS})
    for f in ORDER_PATCH_FIELDS:
        carried = (carried
                   .withColumn(f"old_{f}", F.when(F.col(f"{f}_before").isNotNull(),
                                                  F.col(f"{f}_before.v"))
                               .otherwise(F.col(f"snap_{f}")))
                   .withColumn(f"new_{f}", F.when(F.coalesce(F.col(f"set_{f}"), F.lit(False)),
                                                  F.col(f)).otherwise(F.col(f"old_{f}"))))
    cancelled = (F.col("old_status") != "Cancelled") & (F.col("new_status") == "Cancelled")
    returned = ((F.col("old_shipping_status") != "Returned")
                & (F.col("new_shipping_status") == "Returned"))
    restocked = F.coalesce(cancelled, F.lit(False)) | F.coalesce(returned, F.lit(False))
    notified = F.coalesce(F.col("old_shipping_status") != F.col("new_shipping_status"),
                          F.lit(False))
    product_ids = store.products.select(F.col("product_id").alias("o_product_id"),
                                        F.lit(True).alias("_product"))
    effects = (carried.withColumn("restocked", restocked).withColumn("notified", notified)
               .join(product_ids, "o_product_id", "left")
               .withColumn("stocked", F.col("restocked") & F.coalesce("_product", F.lit(False)))
               .checkpoint())
    decisions = marked.join(effects.select("seq", "step", "restocked", "notified", "stocked"),
                            ["seq", "step"], "left").select(
        "seq", "step", "order_id", "outcome",
        F.coalesce("restocked", F.lit(False)).alias("restocked"),
        F.coalesce("notified", F.lit(False)).alias("notified"),
        F.coalesce("stocked", F.lit(False)).alias("stocked"))

    reduced = last_values(applied, "order_id", ORDER_PATCH_FIELDS, "_order")
    stamps = applied.groupBy("order_id").agg(F.max_by("ts", "_order").alias("_stamp"))
    patches = reduced.join(stamps, "order_id")
    restocks = (effects.where(F.col("stocked"))
                .select(F.col("o_product_id").alias("product_id"), "_order", "ts",
                        F.lit(1).alias("delta")))
    alerts = apply_alert_transitions(store["inventory_alerts"],
                                     restock_transitions(store.products, restocks, threshold))
    restocked_rows = effects.where(F.col("restocked"))
    logs = log_rows(restocked_rows, "system", "order_cancelled",
                    F.concat(F.lit("Order #"), F.col("order_id").cast("string"),
                             F.lit(" cancelled/returned")),
                    F.col("o_customer_id"), F.col("ts"), F.col("_order"))
    notices = notice_rows(effects.where(F.col("notified")), "customer", "shipping_update",
                          F.concat(F.lit("Your order #"), F.col("order_id").cast("string"),
                                   F.lit(" status: "), F.col("new_shipping_status")),
                          F.col("o_customer_id"), F.col("ts"), F.col("_order"))
    new_store = store.edit_rows(
        "shop_orders", patches.select("order_id"),
        lambda rows: patch(rows, "order_id", patches, ORDER_PATCH_FIELDS,
                           stamp={"last_updated": F.col("_stamp")}))
    new_store = move_stock(new_store, restocks).replace(inventory_alerts=alerts).add_rows(
        activity_log=new_logs(store, logs), notifications=new_notices(store, notices))
    messages = logs.select(F.lit("activity_log").alias("target"), "user_type", "user_id",
                           F.col("action").alias("kind"), F.col("details").alias("text"),
                           "created_at", "_order").unionByName(
        notices.select(F.lit("notifications").alias("target"), "user_type", "user_id",
                       F.col("notification_type").alias("kind"), F.col("message").alias("text"),
                       "created_at", "_order"))
    return RuleResult(decisions, new_store, messages,
                      moves=restocks.select("product_id", "_order", "ts", "delta"))


def order_patches(feed: DataFrame) -> DataFrame:
    """The feed's order patches as order changes (step 0 of their seq)."""
    return feed_messages(feed, "order_patch").select(
        "seq", F.lit(0).alias("step"), "ts", "order_id", "set_status", "status",
        "set_shipping_status", "shipping_status", "set_tracking_number", "tracking_number")


# ----------------------------------------------------------------- returns


def return_request_effects(returns: DataFrame) -> DataFrame:
    """The admin notice and customer log row a new return request triggers.

    One row per return: ``id, admin_message, log_details, customer_id, created_at``.
    """
    return returns.select(
        "id",
        F.concat(F.lit("New return request #"), F.col("id").cast("string"),
                 F.lit(" for order #"), F.col("order_id").cast("string")).alias("admin_message"),
        F.concat(F.lit("Return request #"), F.col("id").cast("string"),
                 F.lit(" created")).alias("log_details"),
        "customer_id", "created_at")


def announce_returns(store: Store, returns: DataFrame) -> RuleResult:
    """Append the admin notice and the customer log row of each of ``returns``.

    The decisions are the rows of :func:`return_request_effects`.
    """
    effects = return_request_effects(returns)
    order = F.col("id").cast("double")
    notices = notice_rows(effects, "admin", "return_request", F.col("admin_message"), F.lit(None),
                          F.col("created_at"), order)
    logs = log_rows(effects, "customer", "return_requested", F.col("log_details"),
                    F.col("customer_id"), F.col("created_at"), order)
    return RuleResult(effects, store.add_rows(notifications=new_notices(store, notices),
                                              activity_log=new_logs(store, logs)))


RETURN_REQUEST_EFFECTS_SQL = """
SELECT id, 'New return request #' || CAST(id AS VARCHAR) || ' for order #' || CAST(order_id AS VARCHAR)
           AS admin_message,
       'Return request #' || CAST(id AS VARCHAR) || ' created' AS log_details,
       customer_id, created_at
FROM return_requests
"""


def insert_returns(store: Store, candidates: DataFrame, as_of) -> RuleResult:
    """Append return requests ``(order_id, product_id, customer_id, reason, status,
    refund_amount)`` with fresh ids (in order_id order) and ``created_at = as_of``,
    then add each new return's admin notice and customer log row."""
    rows = next_ids(candidates, store["return_requests"], "id", ["order_id"], "id").withColumn(
        "created_at", ts_lit(as_of))
    announced = announce_returns(store.add_rows(return_requests=rows), rows)
    report = rows.select("id", "order_id", "product_id", "customer_id", "refund_amount")
    return RuleResult(report, announced.store)


def return_decisions(store: Store, decisions: DataFrame, restock_once: bool = False,
                     order_changes: DataFrame | None = None,
                     threshold: int = LOW_STOCK_THRESHOLD) -> RuleResult:
    """Apply return decisions ``(seq, ts, return_id, return_status)``.

    The status must be exactly one of Requested, Approved, Rejected, Refunded
    (``invalid_status`` otherwise); an unknown return is ``unknown_return``.
    Old status is the one after earlier decisions.  Requested -> Approved
    records a refund payment of ``refund_amount``, restocks the return's product
    by 1, sets the order's shipping status to Returned (an order change at step 1
    of the same seq, which restocks the order's product once more unless it was
    NULL or already Returned; ``restock_once`` drops that second restock), and
    notifies the approval with the amount.  Requested -> Rejected notifies the
    rejection.  Other transitions do nothing.

    ``order_changes`` are further order changes of the same batch (the feed's
    order patches), evaluated together with the returns' own in seq order.
    """
    returns = store["return_requests"]
    decisions = decisions.select("seq", "ts", "return_id", "return_status")
    snap = returns.select(F.col("id").alias("return_id"), F.col("status").alias("snap_status"),
                          F.col("order_id").alias("r_order_id"),
                          F.col("product_id").alias("r_product_id"),
                          F.col("customer_id").alias("r_customer_id"), "refund_amount",
                          F.lit(True).alias("_exists"))
    joined = decisions.join(snap, "return_id", "left")
    valid = F.col("return_status").isin(*RETURN_STATUSES)
    marked = joined.withColumn(
        "outcome", F.when(~F.coalesce(valid, F.lit(False)), F.lit("invalid_status"))
        .when(F.col("_exists").isNull(), F.lit("unknown_return")).otherwise(F.lit("applied"))
    ).checkpoint()
    applied = marked.where(F.col("outcome") == "applied")
    carried = carry_before(applied, ["return_id"], "seq",
                           {"status": (F.lit(True), F.col("return_status"))})
    carried = carried.withColumn("old_status", F.when(F.col("status_before").isNotNull(),
                                                      F.col("status_before.v"))
                                 .otherwise(F.col("snap_status"))).checkpoint()
    approved = carried.where((F.col("old_status") == "Requested")
                             & (F.col("return_status") == "Approved"))
    rejected = carried.where((F.col("old_status") == "Requested")
                             & (F.col("return_status") == "Rejected"))

    # The order side: each approval sets its order's shipping status to Returned.
    own = approved.select(
        "seq", F.lit(1).alias("step"), "ts", F.col("r_order_id").alias("order_id"),
        F.lit(False).alias("set_status"), F.lit(None).cast("string").alias("status"),
        F.lit(True).alias("set_shipping_status"), F.lit("Returned").alias("shipping_status"),
        F.lit(False).alias("set_tracking_number"),
        F.lit(None).cast("string").alias("tracking_number"))
    all_changes = own if order_changes is None else order_changes.unionByName(own)
    new_statuses = last_values(
        applied.select("return_id", "seq", F.lit(True).alias("set_status"),
                       F.col("return_status").alias("status")), "return_id", ["status"])
    new_statuses = new_statuses.withColumnRenamed("return_id", "id")
    store_r = store.edit_rows("return_requests", new_statuses.select("id"),
                              lambda rows: patch(rows, "id", new_statuses, ["status"]))
    cascade = order_change_effects(store_r, all_changes, threshold)
    order_restock = cascade.decisions.where(F.col("step") == 1).select(
        "seq", F.col("stocked").alias("_order_restock"))

    product_ids = store.products.select(F.col("product_id").alias("r_product_id"),
                                        F.lit(True).alias("_product"))
    own_restock = approved.join(product_ids, "r_product_id", "left").select(
        "seq", "ts", F.col("r_product_id").alias("product_id"),
        F.coalesce("_product", F.lit(False)).alias("_own_restock"))
    # The cascade restocked the order's product; the return's own product gets +1 too.
    extra = own_restock.where(F.col("_own_restock")).select(
        "product_id", effect_order("seq", 2).alias("_order"), "ts", F.lit(1).alias("delta"))
    new_store = cascade.store
    moves = cascade.moves.unionByName(extra)
    if restock_once:
        undo = cascade.decisions.where((F.col("step") == 1) & F.col("stocked")).join(
            approved.select("seq", "ts", F.col("r_order_id").alias("order_id")),
            ["seq", "order_id"])
        undo = undo.join(store.orders.select("order_id", "product_id"), "order_id").select(
            "product_id", (F.col("seq").cast("double") * 16 + 1).alias("_order"), "ts",
            F.lit(-1).alias("delta"))
        new_store = move_stock(new_store, undo)
        moves = moves.unionByName(undo)
    new_store = move_stock(new_store, extra)
    alerts = apply_alert_transitions(cascade.store["inventory_alerts"],
                                     restock_transitions(cascade.store.products, extra, threshold))

    refunds = approved.select(
        F.col("r_order_id").alias("order_id"), F.col("r_customer_id").alias("customer_id"),
        F.col("refund_amount").alias("amount"), F.lit("refund").alias("payment_type"),
        F.lit("completed").alias("payment_status"),
        F.lit(None).cast("string").alias("payment_method"), F.col("ts").alias("payment_date"),
        "seq")
    payments = next_ids(refunds, store["payments"], "payment_id", ["seq"], "payment_id")
    approve_note = notice_rows(
        approved, "customer", "return_approved",
        F.concat(F.lit("Your return #"), F.col("return_id").cast("string"),
                 F.lit(" has been approved. Refund: ₹"), F.col("refund_amount").cast("string")),
        F.col("r_customer_id"), F.col("ts"), effect_order("seq", 3))
    reject_note = notice_rows(
        rejected, "customer", "return_rejected",
        F.concat(F.lit("Your return request #"), F.col("return_id").cast("string"),
                 F.lit(" has been rejected")),
        F.col("r_customer_id"), F.col("ts"), effect_order("seq", 3))
    notices = approve_note.unionByName(reject_note)
    notifications = new_notices(cascade.store, notices)

    restocks = (approved.select("seq").join(order_restock, "seq", "left")
                .join(own_restock.select("seq", "_own_restock"), "seq", "left")
                .select("seq", (F.coalesce(F.col("_order_restock"), F.lit(False)).cast("int")
                                * F.lit(0 if restock_once else 1)
                                + F.coalesce(F.col("_own_restock"), F.lit(False)).cast("int"))
                        .alias("restocks"),
                        F.lit(True).alias("_approved")))
    decided = marked.join(restocks, "seq", "left").join(
        approved.select("seq", F.col("refund_amount").alias("_refund")), "seq", "left").select(
        "seq", "return_id", "outcome",
        F.col("_refund").cast("decimal(10,2)").alias("refund_amount"),
        F.coalesce("restocks", F.lit(0)).cast("int").alias("restocks"))
    new_store = new_store.replace(inventory_alerts=alerts).add_rows(
        payments=payments, notifications=notifications)
    messages = cascade.messages.unionByName(
        notices.select(F.lit("notifications").alias("target"), "user_type", "user_id",
                       F.col("notification_type").alias("kind"), F.col("message").alias("text"),
                       "created_at", "_order"))
    return RuleResult(decided, new_store, messages, cascade.decisions, moves)


def return_decision_messages(feed: DataFrame) -> DataFrame:
    return feed_messages(feed, "return_decision").select("seq", "ts", "return_id",
                                                         "return_status")


# ----------------------------------------------------------------- stock settings


def stock_settings(store: Store, updates: DataFrame,
                   threshold: int = LOW_STOCK_THRESHOLD) -> RuleResult:
    """Apply absolute stock settings ``(seq, ts, product_id, stock)`` of known products.

    Each step from old to new stock is labelled (to_low from above ``threshold``
    to at most it, to_ok back; NULL on either side is none); the first old value
    is the stored stock.  One row per product with updates:
    ``product_id, final_stock, updates, last_transition, last_transition_ts,
    last_low_ts`` (when stock last fell to the threshold).  Alerts follow the
    last transition.
    """
    products = store.products
    known = products.select("product_id", F.col("quantityavailable").alias("s0"))
    rows = updates.select("seq", "ts", "product_id", "stock").join(known, "product_id")
    carried = carry_before(rows, ["product_id"], "seq",
                           {"stock": (F.lit(True), F.col("stock"))})
    steps = transitions_of(carried.select(
        "product_id", "seq", "ts", F.col("stock").alias("new"),
        F.when(F.col("stock_before").isNotNull(), F.col("stock_before.v"))
        .otherwise(F.col("s0")).alias("old")), threshold).checkpoint()
    summary = steps.groupBy("product_id").agg(
        F.max_by("new", "seq").cast("int").alias("final_stock"),
        F.count(F.lit(1)).alias("updates"),
        F.max_by(F.struct("transition", "ts"),
                 F.when(F.col("transition").isNotNull(), F.col("seq"))).alias("_last"),
        F.max_by("ts", F.when(F.col("transition") == "to_low", F.col("seq")))
        .alias("last_low_ts"))
    report = summary.select("product_id", "final_stock", "updates",
                            F.col("_last.transition").alias("last_transition"),
                            F.col("_last.ts").alias("last_transition_ts"), "last_low_ts")
    new_store = set_stock(store, summary.select("product_id",
                                                F.col("final_stock").alias("_final")))
    alerts = apply_alert_transitions(store["inventory_alerts"], steps.withColumn(
        "_order", F.col("seq").cast("double")))
    return RuleResult(report, new_store.replace(inventory_alerts=alerts))


def stock_update_messages(feed: DataFrame) -> DataFrame:
    return feed_messages(feed, "stock_update").select("seq", "ts", "product_id", "stock")


def update_tracking(store: Store, updates: DataFrame) -> RuleResult:
    """Courier updates ``(seq, ts, order_id, shipping_status, set_tracking_number,
    tracking_number)``: set shipping status and tracking number (cleared when the
    update omits it) and stamp ``last_updated``; a NULL shipping status is
    rejected.  Unknown orders are ignored.  Order-change effects follow.

    The report has one row per existing order with an applied update:
    ``order_id, shipping_status, tracking_number, last_updated`` after the run.
    """
    valid = updates.where(F.col("shipping_status").isNotNull())
    changes = valid.select(
        "seq", F.lit(0).alias("step"), "ts", "order_id", F.lit(False).alias("set_status"),
        F.lit(None).cast("string").alias("status"), F.lit(True).alias("set_shipping_status"),
        "shipping_status", F.lit(True).alias("set_tracking_number"),
        F.when(F.coalesce(F.col("set_tracking_number"), F.lit(False)), F.col("tracking_number"))
        .alias("tracking_number"))
    result = order_change_effects(store, changes)
    touched = result.decisions.where(F.col("outcome") == "applied").select("order_id").distinct()
    report = result.store.orders.join(touched, "order_id", "left_semi").select(
        "order_id", "shipping_status", "tracking_number", "last_updated")
    return RuleResult(report, result.store, result.messages, result.decisions)


def bulk_order_status(store: Store, ids: DataFrame, status: str, as_of) -> RuleResult:
    """Set one status on the listed orders (repeats act once), stamped ``as_of``.

    Order-change effects follow (a change to Cancelled restocks once and is
    logged).  The report lists ``order_id, product_id, status, last_updated``
    of each listed existing order after the run.
    """
    listed = ids.select("order_id").distinct()
    changes = listed.select(
        F.col("order_id").alias("seq"), F.lit(0).alias("step"), ts_lit(as_of).alias("ts"),
        "order_id", F.lit(True).alias("set_status"), F.lit(status).alias("status"),
        F.lit(False).alias("set_shipping_status"),
        F.lit(None).cast("string").alias("shipping_status"),
        F.lit(False).alias("set_tracking_number"),
        F.lit(None).cast("string").alias("tracking_number"))
    result = order_change_effects(store, changes)
    report = result.store.orders.join(listed, "order_id", "left_semi").select(
        "order_id", "product_id", "status", "last_updated")
    return RuleResult(report, result.store, result.messages, result.decisions)


def order_placed_effects(store: Store, new_orders: DataFrame,
                         threshold: int = LOW_STOCK_THRESHOLD) -> RuleResult:
    """Effects of orders inserted by any path (imports, inserts): stock, alerts, log, totals.

    ``new_orders`` are rows already in the order table's shape.  Per order, stock
    drops by 1 only while it is above 0 -- with ``n`` orders for a product that is
    ``greatest(s - n, 0)`` from a positive ``s``, else ``s`` unchanged.  When stock
    after an order is at most ``threshold`` a pending alert is upserted (even if
    stock was low already), created at the order's date; each order is logged by
    the system; stored totals of the orders' shoppers are recomputed.  The orders
    themselves are appended.
    """
    orders = new_orders.select(*store.orders.columns)
    known = store.products.select("product_id", F.col("quantityavailable").alias("s0"))
    ranked = keyed_scan(orders.where(F.col("product_id").isNotNull()).join(known, "product_id"),
                        ["product_id"], ["order_id"])
    after = F.when(F.col("s0") > 0, F.greatest(F.col("s0") - F.col("rank"), F.lit(0))) \
        .otherwise(F.col("s0"))
    stepped = ranked.withColumn("stock_after", after.cast("int")).checkpoint()
    final = stepped.groupBy("product_id").agg(F.max_by("stock_after", "order_id").alias("_final"))
    low = stepped.where(F.col("stock_after") <= threshold).select(
        "product_id", F.lit("low_stock").alias("alert_type"),
        F.lit("pending").alias("alert_status"), F.col("order_date").alias("created_at"),
        F.col("order_id").alias("seq"))
    logs = log_rows(orders, "system", "order_placed",
                    F.concat(F.lit("Order #"), F.col("order_id").cast("string"), F.lit(" placed")),
                    F.col("customer_id"), F.col("order_date"), F.col("order_id").cast("double"))
    new_store = store.add_rows(shop_orders=orders, activity_log=new_logs(store, logs))
    new_store = refresh_totals(set_stock(new_store, final), orders).replace(
        inventory_alerts=upsert(store["inventory_alerts"], low, ["product_id", "alert_type"]))
    return RuleResult(stepped.select("order_id", "product_id", "stock_after"), new_store)


def checkout_order_effects(store: Store, checkouts: DataFrame) -> RuleResult:
    """Process counter checkouts as :func:`checkout_orders` does, log each accepted one as a placed
    order, and bring its shopper's stored totals up to date.

    The report has one row per shopper with an accepted checkout: new_orders, and total_orders,
    lifetime_value and avg_order_value over all orders.  Segments are left alone.
    """
    result = checkout_orders(store, checkouts)
    accepted = (result.decisions.where(F.col("decision") == "accepted").select("seq", "order_id")
                .join(checkouts.select("seq", "ts", "customer_id"), "seq")).checkpoint()
    logs = log_rows(accepted, "system", "order_placed",
                    F.concat(F.lit("Order #"), F.col("order_id").cast("string"), F.lit(" placed")),
                    F.col("customer_id"), F.col("ts"), effect_order("seq", 1))
    changed = refresh_totals(result.store.add_rows(activity_log=new_logs(store, logs)), accepted)
    touched = (accepted.groupBy("customer_id").agg(F.count(F.lit(1)).alias("new_orders"))
               .join(store.shoppers.select("customer_id"), "customer_id", "left_semi"))
    totals = (changed.orders.join(touched, "customer_id", "left_semi").groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("total_orders"),
                   F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM)
                   .alias("lifetime_value"),
                   F.sum("total_amount").alias("_sum"), F.count("total_amount").alias("_count")))
    report = touched.join(totals, "customer_id").select(
        "customer_id", "new_orders", "total_orders", "lifetime_value",
        F.coalesce(half_up_ratio("_sum", "_count", 2), F.lit(0)).cast(MONEY_SUM)
        .alias("avg_order_value"))
    return RuleResult(report, changed)
