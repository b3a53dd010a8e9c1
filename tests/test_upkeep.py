"""Account merges, stock settings, checkout effects and return forecasts. Rows are made up."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from storeroom.operators import accounts, alerts, habits, return_risk, rules
from storeroom.plans import feed_jobs
from storeroom.schemas import STORE_TABLES
from storeroom.sources.compact import same_rows
from storeroom.store import Store, empty_table

NOW = datetime(2025, 1, 1)


def store_of(spark, **rows) -> Store:
    store = Store(spark, {name: empty_table(spark, name) for name in STORE_TABLES})
    return store.add_rows(**{name: spark.createDataFrame(*given) for name, given in rows.items()})


def test_accounts_of_one_address_are_merged(spark):
    store = store_of(
        spark,
        shoppers=([(1, "Zoé@x.example ", "New"), (5, " zoé@X.example", "New"),
                   (3, "zoe@x.example", "VIP"), (4, None, None), (6, " ", None), (7, " ", None)],
                  "customer_id long, email string, segment string"),
        shop_orders=([(1, 5, Decimal(30000)), (2, 1, Decimal(100)), (3, None, None), (4, 3, None)],
                     "order_id long, customer_id long, total_amount decimal(10,2)"),
        payments=([(1, 5), (2, None)], "payment_id long, customer_id long"),
        notifications=([(1, "admin", 5), (2, "customer", 5), (3, None, 5)],
                       "notification_id long, user_type string, user_id long"))
    result = accounts.merge_duplicate_shoppers(store)
    assert [tuple(r) for r in result.decisions.collect()] == [(5, 1, 1, 0, 0, 1)]
    after = result.store
    assert {r["order_id"]: r["customer_id"] for r in after.orders.collect()} == {
        1: 1, 2: 1, 3: None, 4: 3}
    assert {r["notification_id"]: r["user_id"] for r in after["notifications"].collect()} == {
        1: 5, 2: 1, 3: 1}
    kept = {r["customer_id"]: (r["total_orders"], r["segment"]) for r in after.shoppers.collect()}
    assert kept == {1: (2, "Premium"), 3: (None, "VIP"), 4: (None, None), 6: (None, None),
                    7: (None, None)}
    assert accounts.merge_duplicate_shoppers(after).decisions.count() == 0


def test_one_stock_for_all_products(spark):
    old = datetime(2024, 5, 1)
    store = store_of(
        spark,
        shop_products=([(1, 50), (2, 5), (3, None), (4, 11)],
                       "product_id long, quantityavailable int"),
        inventory_alerts=([(1, "low_stock", "resolved", old), (1, "low_stock", "resolved", old),
                           (1, "other", "resolved", old), (2, "low_stock", "pending", old)],
                          "product_id long, alert_type string, alert_status string,"
                          " created_at timestamp_ntz"))
    low = alerts.set_all_stock(store, 10, NOW)
    assert {r["product_id"]: r["transition"] for r in low.decisions.collect()} == {
        1: "to_low", 2: None, 3: None, 4: "to_low"}
    assert sorted(map(tuple, low.store["inventory_alerts"].collect())) == [
        (1, "low_stock", "pending", NOW), (1, "low_stock", "pending", NOW),
        (1, "other", "resolved", old), (2, "low_stock", "pending", old),
        (4, "low_stock", "pending", NOW)]
    high = alerts.set_all_stock(low.store, 50, NOW)
    assert {r["transition"] for r in high.decisions.collect()} == {"to_ok"}
    assert high.store["inventory_alerts"].where("alert_status = 'pending'").count() == 0
    repaired = low.store.replace(inventory_alerts=alerts.repair_alerts(low.store, NOW))
    assert same_rows(repaired["inventory_alerts"], alerts.repair_alerts(repaired, datetime.now()))


@pytest.mark.parametrize("block", [1, 3, 200])
def test_blocks_of_products_change_no_pair(spark, sf0001, block):
    store = Store.read(spark, sf0001)
    assert same_rows(habits.also_bought(store, block=block), habits.also_bought(store))


def test_tasks_follow_the_pairs_of_products(spark, monkeypatch):
    monkeypatch.setattr(habits, "TASK_PAIRS", 100)
    bought = spark.range(60).selectExpr("id % 2 customer_id", "id product_id")
    assert habits.pair_tasks(bought) == 9  # 2 buyers of 30 products make 870 pairs
    assert habits.pair_tasks(bought.limit(0)) == 1


def test_checkouts_reach_log_and_totals(spark, sf0001, scratch):
    before = Store.read(spark, sf0001)
    report = feed_jobs.checkout_order_effects(spark, sf0001, out_folder=scratch).collect()
    after = Store.read(spark, scratch)
    placed = after.orders.count() - before.orders.count()
    assert placed == after["activity_log"].count() - before["activity_log"].count() > 0
    assert 0 < sum(r["new_orders"] for r in report) <= placed
    stored = {r["customer_id"]: r for r in after.shoppers.collect()}
    for row in report:
        shopper = stored[row["customer_id"]]
        assert (shopper["total_orders"], shopper["lifetime_value"], shopper["avg_order_value"]) == (
            row["total_orders"], row["lifetime_value"], row["avg_order_value"])


def test_return_forecast_without_history(spark):
    store = store_of(spark, shop_orders=([(1, NOW)], "order_id long, order_date timestamp_ntz"))
    assert [tuple(r) for r in return_risk.order_return_risk(store, NOW).collect()] == [(1, 0.0)]
    assert rules.feed_messages(store.feed, "checkout").count() == 0
