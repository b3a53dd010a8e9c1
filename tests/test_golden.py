"""Golden cases on a small made-up store, and every report on an empty store.

The store below is invented for the tests: four products, five orders, five
shoppers, one seller and one return, with the boundary cases the reports must
get right (midnight month ends, trailing windows, NULL shipping, dangling ids).
"""

from __future__ import annotations

import inspect
from datetime import datetime
from decimal import Decimal

import pytest

from storeroom.operators import catalog, orders, quality, rules, sales
from storeroom.plans import reports
from storeroom.schemas import STORE_TABLES, schema_of
from storeroom.store import Store, empty_table, table_path

AS_OF = datetime(2024, 3, 15, 12, 0, 0)
D = Decimal


def _store(spark) -> Store:
    t = datetime
    rows = {
        "shop_products": [(1, "Linen Shirt", "", D("1200.00"), "Shirts", 11, 1),
                          (2, "Denim Jacket", "", D("4500.00"), "Jackets", 1, 1),
                          (3, "Linen Shirt", "", D("900.00"), "Shirts", 0, None),
                          (4, "Wool Scarf", "", D("600.00"), "Accessories", -2, 99)],
        "shop_orders": [
            (1, 1, 1, t(2024, 3, 15, 9), D("50000.00"), "Pending", "Pending", None, None),
            (2, 2, 2, t(2024, 3, 8), D("20000.00"), "Delivered", "Delivered", None, None),
            (3, 3, 3, t(2024, 2, 29, 18), D("5000.00"), "Cancelled", None, None, None),
            (4, 4, None, t(2024, 2, 29), D("4999.99"), "Pending", None, None, None),
            (5, 99, 1, t(2023, 3, 15, 11), D("100.00"), "Shipped", "Shipped", None, None)],
        "shoppers": [(i, f"Shopper {i}", f"s{i}@example.com", "1", False, None, None, None, None)
                     for i in range(1, 6)],
        "sellers": [(1, "Seller One", "", "one@example.com", "")],
        "return_requests": [(1, 2, 2, 2, "too small", "Requested", D("4500.00"),
                             t(2024, 3, 10))],
    }
    tables = {name: spark.createDataFrame(rows.get(name, []), schema_of(name))
              for name in STORE_TABLES}
    return Store(spark, tables)


def test_dashboard_figures(spark):
    row = sales.dashboard_stats(_store(spark), AS_OF).collect()[0].asDict()
    assert row == {"total_products": 4, "total_orders": 5, "total_revenue": D("80099.99"),
                   "orders_today": 1, "revenue_today": D("50000.00"), "pending_orders": 2,
                   "low_stock_count": 3, "pending_returns": 1}


def test_revenue_windows_have_no_upper_bound(spark):
    row = sales.revenue_summary(_store(spark), AS_OF).collect()[0].asDict()
    assert row == {"today": D("50000.00"), "week": D("70000.00"), "month": D("70000.00"),
                   "total": D("80099.99")}


def test_sales_by_category_counts_every_status(spark):
    rows = {r["category"]: (r["order_count"], r["revenue"])
            for r in sales.sales_by_category(_store(spark)).collect()}
    assert rows == {"Shirts": (3, D("55100.00")), "Jackets": (1, D("20000.00"))}


def test_month_range_ends_at_midnight_of_its_last_day(spark):
    store = _store(spark)
    assert [r["total"] for r in sales.revenue_report(store, "2024-02", "2024-02").collect()] \
        == [D("4999.99")]
    assert [r["total"] for r in sales.revenue_report(store, "2024-02", "2024-02",
                                                     whole_last_day=True).collect()] \
        == [D("9999.99")]
    assert sales.revenue_report(store, None, "2024-02").count() == 0


def test_trailing_months_miss_by_an_hour(spark):
    rows = {r["month"]: r["revenue"] for r in
            sales.trailing_monthly_sales(_store(spark), AS_OF).collect()}
    assert rows == {"2024-02": D("9999.99"), "2024-03": D("70000.00")}


def test_null_shipping_is_its_own_pending_group(spark):
    rows = [(r["shipping_status"], r["from_null"], r["count"]) for r in
            sales.shipping_overview(_store(spark)).collect()]
    assert rows == [("Pending", False, 1), ("Shipped", False, 1), ("Delivered", False, 1),
                    ("Pending", True, 2)]


def test_order_list_and_recent_orders(spark):
    listed = orders.order_list(_store(spark)).collect()
    assert [r["order_id"] for r in listed] == [1, 2, 3, 4, 5]
    assert listed[1]["date"] == "2024-03-08"
    assert [tuple(i) for i in listed[1]["items"]] == [("Denim Jacket", "Jackets", 1, D("4500.00"))]
    assert listed[3]["items"] == []
    recent = orders.recent_orders(_store(spark), 3).collect()
    assert [(r["position"], r["order_id"], r["formatted_date"]) for r in recent] == [
        (1, 1, "2024-03-15 09:00"), (2, 2, "2024-03-08 00:00"), (3, 3, "2024-02-29 18:00")]
    assert recent[0]["customer_name"] == "Shopper 1"


def test_best_sellers_are_per_product_id(spark):
    rows = [(r["name"], r["total_qty"]) for r in catalog.best_sellers(_store(spark)).collect()]
    assert rows == [("Linen Shirt", 2), ("Denim Jacket", 1), ("Linen Shirt", 1)]


def test_out_of_stock_search(spark):
    ids = [r["product_id"] for r in
           catalog.search_products(_store(spark), in_stock=False).collect()]
    assert ids == [3]


def test_health_check_finds_one_of_each(spark):
    rows = {r["type"]: r["count"] for r in quality.data_health_check(
        quality.offending_keys(_store(spark))).collect()}
    assert rows == {"orphaned_products": 1, "orphaned_orders": 1, "negative_stock": 1}


def _feed(spark, rows):
    cols = [f.name for f in schema_of("store_feed").fields]
    full = []
    for r in rows:
        base = dict.fromkeys(cols)
        base.update(r)
        full.append(tuple(base[c] for c in cols))
    return spark.createDataFrame(full, schema_of("store_feed"))


def test_two_requests_for_the_last_unit(spark):
    store = _store(spark)
    reqs = _feed(spark, [{"seq": 1, "ts": AS_OF, "kind": "order_request", "customer_id": 1,
                          "product_id": 2, "total_amount": D("4500.00")},
                         {"seq": 2, "ts": AS_OF, "kind": "order_request", "customer_id": 2,
                          "product_id": 2, "total_amount": D("4500.00")}])
    got = {r["seq"]: r["decision"] for r in rules.admit_orders(
        store, rules.feed_messages(reqs, "order_request")).decisions.collect()}
    assert got == {1: "admitted", 2: "out_of_stock"}


def test_greedy_checkout(spark):
    store = _store(spark)
    feed = _feed(spark, [{"seq": s, "ts": AS_OF, "kind": "checkout", "customer_id": 1,
                          "product_id": 1, "quantity": q} for s, q in ((1, 8), (2, 5), (3, 3))])
    result = rules.checkout_orders(store, rules.feed_messages(feed, "checkout"))
    got = {r["seq"]: (r["decision"], r["total_amount"]) for r in result.decisions.collect()}
    assert got == {1: ("accepted", D("9600.00")), 2: ("insufficient_stock", None),
                   3: ("accepted", D("3600.00"))}
    stock = result.store.products.where("product_id = 1").collect()[0]["quantityavailable"]
    assert stock == 0


@pytest.mark.parametrize("restock_once, stock", [(False, 3), (True, 2)])
def test_approved_return_restocks_twice(spark, restock_once, stock):
    store = _store(spark)
    feed = _feed(spark, [{"seq": 1, "ts": AS_OF, "kind": "return_decision", "return_id": 1,
                          "return_status": "Approved"}])
    result = rules.return_decisions(store, rules.return_decision_messages(feed),
                                    restock_once=restock_once)
    assert result.store.products.where("product_id = 2").collect()[0][
        "quantityavailable"] == stock
    assert result.store["payments"].count() == 1
    kinds = sorted(r["notification_type"] for r in result.store["notifications"].collect())
    assert kinds == ["return_approved", "shipping_update"]


def test_stock_crossings(spark):
    store = _store(spark)
    feed = _feed(spark, [{"seq": s, "ts": datetime(2024, 3, 15, s), "kind": "stock_update",
                          "product_id": 1, "stock": v} for s, v in ((1, 10), (2, 4), (3, 11))])
    result = rules.stock_settings(store, rules.stock_update_messages(feed))
    row = result.decisions.collect()[0]
    assert (row["final_stock"], row["last_transition"]) == (11, "to_ok")
    alert = result.store["inventory_alerts"].collect()
    assert [(a["alert_status"], a["created_at"]) for a in alert] == \
        [("resolved", datetime(2024, 3, 15, 1))]


def test_every_report_runs_on_an_empty_store(spark, scratch):
    for name in STORE_TABLES:
        empty_table(spark, name).write.parquet(table_path(scratch, name))
    for name, job in inspect.getmembers(reports, inspect.isfunction):
        if name.startswith("_") or job.__module__ != reports.__name__:
            continue
        if name == "global_search":
            continue
        job(spark, scratch).collect()
    row = reports.dashboard_stats(spark, scratch).collect()[0]
    assert row["total_orders"] == 0 and row["total_revenue"] == D("0.00")


def test_placed_orders_lower_stock_only_above_zero(spark):
    store = _store(spark)
    placed = spark.createDataFrame(
        [(10 + pid, 1, pid, AS_OF, D("10.00"), "Pending", "Pending", None, AS_OF)
         for pid in (1, 3, 4)], schema_of("shop_orders"))
    result = rules.order_placed_effects(store, placed)
    stock = {r["product_id"]: r["quantityavailable"] for r in result.store.products.collect()}
    assert (stock[1], stock[3], stock[4]) == (10, 0, -2)
    alerts = result.store["inventory_alerts"].collect()
    assert sorted(a["product_id"] for a in alerts if a["alert_status"] == "pending") == [1, 3, 4]
    assert result.store["activity_log"].count() == 3


def test_cancel_and_return_in_one_patch_restocks_once(spark):
    store = _store(spark)
    feed = _feed(spark, [{"seq": 1, "ts": AS_OF, "kind": "order_patch", "order_id": 1,
                          "set_status": True, "status": "Cancelled",
                          "set_shipping_status": True, "shipping_status": "Returned",
                          "set_tracking_number": False}])
    result = rules.order_change_effects(store, rules.order_patches(feed))
    assert result.store.products.where("product_id = 1").collect()[0]["quantityavailable"] == 12
    assert result.store["activity_log"].count() == 1
    assert result.store["notifications"].count() == 1


def test_shipping_from_null_notifies_nobody(spark):
    store = _store(spark)
    feed = _feed(spark, [{"seq": 1, "ts": AS_OF, "kind": "order_patch", "order_id": 4,
                          "set_status": False, "set_shipping_status": True,
                          "shipping_status": "Shipped", "set_tracking_number": False}])
    result = rules.order_change_effects(store, rules.order_patches(feed))
    row = result.decisions.collect()[0]
    assert (row["outcome"], row["notified"]) == ("applied", False)
    assert result.store["notifications"].count() == 0
