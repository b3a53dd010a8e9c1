"""Feed rules against a row-at-a-time model that applies messages in seq order.

The model is plain Python over the Parquet rows; Spark must give the same
decisions as applying each message one after another.
"""

from __future__ import annotations

import os
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from storeroom.operators import rules
from storeroom.store import Store

THRESHOLD = 10


def _rows(folder, table):
    return pq.read_table(os.path.join(folder, f"{table}.parquet")).to_pylist()


def _messages(folder, kind):
    seen, out = set(), []
    for r in sorted(_rows(folder, "store_feed"), key=lambda r: r["seq"]):
        if r["kind"] == kind and r["seq"] not in seen:
            seen.add(r["seq"])
            out.append(r)
    return out


def _by_seq(df):
    return {r["seq"]: r.asDict() for r in df.collect()}


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def model_order_intake(folder):
    products = {p["product_id"]: p["quantityavailable"] for p in _rows(folder, "shop_products")}
    next_id = max(o["order_id"] for o in _rows(folder, "shop_orders"))
    out = {}
    for m in _messages(folder, "order_request"):
        pid = m["product_id"]
        if pid not in products:
            out[m["seq"]] = ("unknown_product", None, None)
            continue
        s = products[pid]
        if s is not None and s <= 0:
            out[m["seq"]] = ("out_of_stock", None, s)
            continue
        if s is not None:
            s -= 1
            products[pid] = s
        next_id += 1
        out[m["seq"]] = ("admitted", next_id, s)
    return out


def test_order_intake_matches_model(spark, folder):
    store = Store.read(spark, folder)
    requests = rules.feed_messages(store.feed, "order_request").select(
        "seq", "ts", "customer_id", "product_id", "total_amount")
    got = _by_seq(rules.admit_orders(store, requests).decisions)
    expected = model_order_intake(folder)
    assert set(got) == set(expected)
    for seq, (decision, order_id, stock_after) in expected.items():
        row = got[seq]
        assert (row["decision"], row["order_id"], row["stock_after"]) == \
            (decision, order_id, stock_after), seq


def model_checkout(folder):
    products = {p["product_id"]: [p["quantityavailable"], p["price"]]
                for p in _rows(folder, "shop_products")}
    next_id = max(o["order_id"] for o in _rows(folder, "shop_orders"))
    out = {}
    for m in _messages(folder, "checkout"):
        pid, q = m["product_id"], m["quantity"]
        if pid not in products:
            out[m["seq"]] = ("unknown_product", None, None, None)
            continue
        s, price = products[pid]
        if s is None or q is None or q > s:
            out[m["seq"]] = ("insufficient_stock", None, None, s)
            continue
        s -= q
        products[pid][0] = s
        next_id += 1
        total = None if price is None else (price * q).quantize(Decimal("0.01"))
        out[m["seq"]] = ("accepted", next_id, total, s)
    return out


def test_checkout_matches_model(spark, folder):
    store = Store.read(spark, folder)
    checkouts = rules.feed_messages(store.feed, "checkout").select(
        "seq", "ts", "customer_id", "product_id", "quantity")
    got = _by_seq(rules.checkout_orders(store, checkouts).decisions)
    expected = model_checkout(folder)
    assert set(got) == set(expected)
    for seq, want in expected.items():
        row = got[seq]
        assert (row["decision"], row["order_id"], row["total_amount"], row["stock_after"]) == \
            want, seq


def _ne(a, b):
    return a is not None and b is not None and a != b


def model_order_patches(folder):
    orders = {o["order_id"]: {"status": o["status"], "shipping_status": o["shipping_status"],
                              "tracking_number": o["tracking_number"]}
              for o in _rows(folder, "shop_orders")}
    out = {}
    for m in _messages(folder, "order_patch"):
        flags = [bool(m[f"set_{f}"]) for f in rules.ORDER_PATCH_FIELDS]
        if not any(flags):
            out[m["seq"]] = ("empty_patch", False, False)
            continue
        if m["order_id"] not in orders:
            out[m["seq"]] = ("unknown_order", False, False)
            continue
        cur = orders[m["order_id"]]
        old = dict(cur)
        for f, flag in zip(rules.ORDER_PATCH_FIELDS, flags):
            if flag:
                cur[f] = m[f]
        cancelled = _ne(old["status"], "Cancelled") and cur["status"] == "Cancelled"
        returned = (_ne(old["shipping_status"], "Returned")
                    and cur["shipping_status"] == "Returned")
        notified = _ne(old["shipping_status"], cur["shipping_status"])
        out[m["seq"]] = ("applied", cancelled or returned, notified)
    return out


def test_order_patches_match_model(spark, folder):
    store = Store.read(spark, folder)
    got = _by_seq(rules.order_change_effects(store, rules.order_patches(store.feed)).decisions)
    expected = model_order_patches(folder)
    assert set(got) == set(expected)
    for seq, want in expected.items():
        row = got[seq]
        assert (row["outcome"], row["restocked"], row["notified"]) == want, seq


def model_returns(folder):
    returns = {r["id"]: dict(r) for r in _rows(folder, "return_requests")}
    orders = {o["order_id"]: dict(o) for o in _rows(folder, "shop_orders")}
    products = {p["product_id"] for p in _rows(folder, "shop_products")}
    out = {}
    for m in _messages(folder, "return_decision"):
        status = m["return_status"]
        if status not in rules.RETURN_STATUSES:
            out[m["seq"]] = ("invalid_status", None, 0)
            continue
        ret = returns.get(m["return_id"])
        if ret is None:
            out[m["seq"]] = ("unknown_return", None, 0)
            continue
        old, ret["status"] = ret["status"], status
        refund, restocks = None, 0
        if old == "Requested" and status == "Approved":
            refund = ret["refund_amount"]
            if ret["product_id"] in products:
                restocks += 1
            order = orders.get(ret["order_id"])
            if order is not None:
                if _ne(order["shipping_status"], "Returned") and order["product_id"] in products:
                    restocks += 1
                order["shipping_status"] = "Returned"
        out[m["seq"]] = ("applied", refund, restocks)
    return out


def test_return_decisions_match_model(spark, folder):
    store = Store.read(spark, folder)
    got = _by_seq(rules.return_decisions(store, rules.return_decision_messages(store.feed))
                  .decisions)
    expected = model_returns(folder)
    assert set(got) == set(expected)
    for seq, want in expected.items():
        row = got[seq]
        assert (row["outcome"], row["refund_amount"], row["restocks"]) == want, seq


def model_stock_updates(folder):
    stock = {p["product_id"]: p["quantityavailable"] for p in _rows(folder, "shop_products")}
    out = {}
    for m in _messages(folder, "stock_update"):
        pid = m["product_id"]
        if pid not in stock:
            continue
        old, new = stock[pid], m["stock"]
        stock[pid] = new
        entry = out.setdefault(pid, {"updates": 0, "last": None, "ts": None})
        entry["updates"] += 1
        entry["final"] = new
        if old is not None and new is not None:
            if old > THRESHOLD >= new:
                entry["last"], entry["ts"] = "to_low", m["ts"]
            elif old <= THRESHOLD < new:
                entry["last"], entry["ts"] = "to_ok", m["ts"]
    return out


def test_stock_updates_match_model(spark, folder):
    store = Store.read(spark, folder)
    got = {r["product_id"]: r for r in
           rules.stock_settings(store, rules.stock_update_messages(store.feed)).decisions.collect()}
    expected = model_stock_updates(folder)
    assert set(got) == set(expected)
    for pid, want in expected.items():
        row = got[pid]
        assert (row["final_stock"], row["updates"], row["last_transition"],
                row["last_transition_ts"]) == (want["final"], want["updates"], want["last"],
                                               want["ts"]), pid


def test_checkout_fold_streams_small_batches_in_order(spark, sf001):
    """With three-row Arrow batches each product's fold spans many batches."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    old = spark.conf.get(key)
    spark.conf.set(key, "3")
    try:
        test_checkout_matches_model(spark, sf001)
    finally:
        spark.conf.set(key, old)


def model_whole_feed(folder):
    """Every message of the feed, one at a time in seq order, all kinds interleaved."""
    stock = {p["product_id"]: p["quantityavailable"] for p in _rows(folder, "shop_products")}
    orders = {o["order_id"]: dict(o) for o in _rows(folder, "shop_orders")}
    returns = {r["id"]: dict(r) for r in _rows(folder, "return_requests")}
    seen, outcome = set(), {}

    def restock(pid):
        if pid in stock and stock[pid] is not None:
            stock[pid] += 1

    def change_order(order, status=None, ship=None, set_status=False, set_ship=False):
        old_status, old_ship = order["status"], order["shipping_status"]
        if set_status:
            order["status"] = status
        if set_ship:
            order["shipping_status"] = ship
        if ((_ne(old_status, "Cancelled") and order["status"] == "Cancelled")
                or (_ne(old_ship, "Returned") and order["shipping_status"] == "Returned")):
            restock(order["product_id"])

    for m in sorted(_rows(folder, "store_feed"), key=lambda r: r["seq"]):
        if m["seq"] in seen:
            continue
        seen.add(m["seq"])
        kind, pid = m["kind"], m["product_id"]
        if kind in ("order_request", "checkout"):
            if pid not in stock:
                outcome[m["seq"]] = "unknown_product"
                continue
            s = stock[pid]
            if kind == "order_request":
                if s is not None and s <= 0:
                    outcome[m["seq"]] = "out_of_stock"
                    continue
                if s is not None:
                    stock[pid] = s - 1
                outcome[m["seq"]] = "admitted"
            else:
                q = m["quantity"]
                if s is None or q is None or q > s:
                    outcome[m["seq"]] = "insufficient_stock"
                    continue
                stock[pid] = s - q
                outcome[m["seq"]] = "accepted"
        elif kind == "order_patch":
            flags = [bool(m[f"set_{f}"]) for f in rules.ORDER_PATCH_FIELDS]
            if not any(flags):
                outcome[m["seq"]] = "empty_patch"
            elif m["order_id"] not in orders:
                outcome[m["seq"]] = "unknown_order"
            else:
                change_order(orders[m["order_id"]], m["status"], m["shipping_status"],
                             flags[0], flags[1])
                outcome[m["seq"]] = "applied"
        elif kind == "return_decision":
            status, ret = m["return_status"], returns.get(m["return_id"])
            if status not in rules.RETURN_STATUSES:
                outcome[m["seq"]] = "invalid_status"
            elif ret is None:
                outcome[m["seq"]] = "unknown_return"
            else:
                old, ret["status"] = ret["status"], status
                if old == "Requested" and status == "Approved":
                    if ret["order_id"] in orders:
                        change_order(orders[ret["order_id"]], ship="Returned", set_ship=True)
                    restock(ret["product_id"])
                outcome[m["seq"]] = "applied"
        elif kind == "stock_update":
            if pid in stock:
                stock[pid] = m["stock"]
                outcome[m["seq"]] = "applied"
            else:
                outcome[m["seq"]] = "unknown_product"
    return outcome, stock


def test_whole_feed_matches_model(spark, folder):
    from storeroom.operators import feed

    outcomes, new_store, _ = feed.apply_feed(Store.read(spark, folder))
    got = {r["seq"]: r["outcome"] for r in outcomes.collect()}
    want, stock = model_whole_feed(folder)
    assert got == want
    final = {r["product_id"]: r["quantityavailable"] for r in
             new_store.products.select("product_id", "quantityavailable").collect()}
    assert final == stock


def model_alerts_after_settings(folder):
    """The alert table after applying each stock setting's transition in seq order."""
    stock = {p["product_id"]: p["quantityavailable"] for p in _rows(folder, "shop_products")}
    alerts = [dict(a) for a in _rows(folder, "inventory_alerts")]
    for m in _messages(folder, "stock_update"):
        pid = m["product_id"]
        if pid not in stock:
            continue
        old, new = stock[pid], m["stock"]
        stock[pid] = new
        if old is None or new is None:
            continue
        key = (pid, "low_stock")
        if old > THRESHOLD >= new:
            alerts = [a for a in alerts if (a["product_id"], a["alert_type"]) != key]
            alerts.append({"product_id": pid, "alert_type": "low_stock",
                           "alert_status": "pending", "created_at": m["ts"]})
        elif old <= THRESHOLD < new:
            for a in alerts:
                if (a["product_id"], a["alert_type"]) == key:
                    a["alert_status"] = "resolved"
    return sorted(((a["product_id"] or 0), a["alert_type"] or "", a["alert_status"],
                   str(a["created_at"])) for a in alerts)


def test_alerts_after_settings_match_model(spark, folder):
    store = Store.read(spark, folder)
    result = rules.stock_settings(store, rules.stock_update_messages(store.feed))
    got = sorted(((r["product_id"] or 0), r["alert_type"] or "", r["alert_status"],
                  str(r["created_at"])) for r in result.store["inventory_alerts"].collect())
    assert got == model_alerts_after_settings(folder)


@pytest.fixture()
def small_buckets(monkeypatch):
    """Split every seq range into buckets of about 50 rows, as a large feed would be."""
    from storeroom.functions import sequencing

    monkeypatch.setattr(sequencing, "ROWS_PER_BUCKET", 50)


def test_rules_match_models_with_many_buckets(spark, sf001, small_buckets):
    test_order_intake_matches_model(spark, sf001)
    test_checkout_matches_model(spark, sf001)
    test_order_patches_match_model(spark, sf001)
    test_return_decisions_match_model(spark, sf001)
    test_stock_updates_match_model(spark, sf001)


def test_whole_feed_matches_model_with_many_buckets(spark, sf001, small_buckets):
    test_whole_feed_matches_model(spark, sf001)
