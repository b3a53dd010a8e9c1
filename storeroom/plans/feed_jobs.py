"""Feed jobs: apply the change feed's messages to a store folder.

Each job reads the store, applies one kind of message (or the whole feed), writes
a new snapshot folder under the checkpoint directory and returns its per-message
decisions.  Inputs are never overwritten; files without a changed row stay in use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storeroom.operators import feed, rules
from storeroom.plans.snapshots import write_snapshot, write_tables
from storeroom.session import work_folder
from storeroom.store import Store


def order_intake(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Admit the feed's order requests against stock; write orders, stock, alerts,
    log and refreshed shopper totals.  Returns ``seq, decision, order_id, stock_after``."""
    store = Store.read(spark, folder)
    requests = rules.feed_messages(store.feed, "order_request").select(
        "seq", "ts", "customer_id", "product_id", "total_amount")
    result = rules.admit_orders(store, requests)
    write_snapshot(spark, "order_intake", result.store, out_folder)
    return result.decisions


def checkout_intake(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Process the feed's counter checkouts greedily; write orders, payments, stock
    and alerts.  Returns ``seq, decision, order_id, total_amount, stock_after``."""
    store = Store.read(spark, folder)
    checkouts = rules.feed_messages(store.feed, "checkout").select(
        "seq", "ts", "customer_id", "product_id", "quantity")
    result = rules.checkout_orders(store, checkouts)
    write_snapshot(spark, "checkout_intake", result.store, out_folder)
    return result.decisions


def order_update_cascade(spark: SparkSession, folder: str,
                         out_folder: str | None = None) -> DataFrame:
    """Apply the feed's order patches with their restocks, log rows and notices.

    Returns ``seq, order_id, outcome, restocked, notified``.
    """
    store = Store.read(spark, folder)
    result = rules.order_change_effects(store, rules.order_patches(store.feed))
    write_snapshot(spark, "order_update_cascade", result.store, out_folder)
    return result.decisions.select("seq", "order_id", "outcome", "restocked", "notified")


def return_processing(spark: SparkSession, folder: str, restock_once: bool = False,
                      out_folder: str | None = None) -> DataFrame:
    """Apply the feed's return decisions with refunds, order returns, restocks and notices.

    Returns ``seq, return_id, outcome, refund_amount, restocks``.
    """
    store = Store.read(spark, folder)
    result = rules.return_decisions(store, rules.return_decision_messages(store.feed),
                                    restock_once=restock_once)
    write_snapshot(spark, "return_processing", result.store, out_folder)
    return result.decisions


def stock_update_run(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Apply the feed's absolute stock settings and their low-stock alert transitions.

    Returns ``product_id, final_stock, updates, last_transition, last_transition_ts``.
    """
    store = Store.read(spark, folder)
    result = rules.stock_settings(store, rules.stock_update_messages(store.feed))
    write_snapshot(spark, "stock_update_run", result.store, out_folder)
    return result.decisions.drop("last_low_ts")


def return_request_effects(spark: SparkSession, folder: str,
                           out_folder: str | None = None) -> DataFrame:
    """Append the admin notice and customer log row of every return request.

    Returns ``id, admin_message, log_details, customer_id, created_at``.
    """
    store = Store.read(spark, folder)
    result = rules.announce_returns(store, store["return_requests"])
    write_snapshot(spark, "return_request_effects", result.store, out_folder)
    return result.decisions


def apply_store_feed(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Apply the whole feed in seq order, every kind interleaved, with all cascades.

    Order requests, checkouts, order patches, return decisions and stock
    settings act on stock in one per-product sequence (see
    :mod:`storeroom.operators.feed`).  Writes the changed store and the
    per-message outcomes to a new folder; returns ``seq, kind, outcome``.
    """
    target = out_folder or work_folder(spark, "apply_store_feed")
    outcomes, new_store, _machine = feed.apply_feed(Store.read(spark, folder))
    write_snapshot(spark, "apply_store_feed", new_store, f"{target}/tables")
    write_tables(spark, "apply_store_feed", {"outcomes": outcomes}, f"{target}/report")
    return spark.read.parquet(f"{target}/report/outcomes.parquet")


def checkout_order_effects(spark: SparkSession, folder: str,
                           out_folder: str | None = None) -> DataFrame:
    """Process the feed's counter checkouts with their log rows and shopper totals.

    Returns ``customer_id, new_orders, total_orders, lifetime_value, avg_order_value``.
    """
    store = Store.read(spark, folder)
    checkouts = rules.feed_messages(store.feed, "checkout").select(
        "seq", "ts", "customer_id", "product_id", "quantity")
    result = rules.checkout_order_effects(store, checkouts)
    write_snapshot(spark, "checkout_order_effects", result.store, out_folder)
    return result.decisions
