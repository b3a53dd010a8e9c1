"""Snapshots after a change: files without a changed row stay in use."""

from __future__ import annotations

import os
from urllib.parse import unquote

import pytest

from storeroom.operators import rules
from storeroom.plans import feed_jobs
from storeroom.plans.snapshots import write_snapshot
from storeroom.sources.compact import same_rows
from storeroom.store import Store, table_path


@pytest.fixture()
def by_month(spark, sf0001, scratch) -> str:
    """A store whose orders lie in one file for each of a few spans of time."""
    folder = os.path.join(scratch, "a b%20c")
    for name in Store.read(spark, sf0001).names:
        df = spark.read.parquet(table_path(sf0001, name))
        if name == "shop_orders":
            df = df.repartitionByRange(6, "order_date")
        df.write.parquet(table_path(folder, name))
    return folder


def files(spark, folder: str, table: str) -> set[str]:
    return {unquote(f) for f in Store.read(spark, folder)[table].inputFiles()}


def test_new_orders_leave_all_files_in_use(spark, by_month, scratch):
    out = os.path.join(scratch, "out")
    decisions = feed_jobs.order_intake(spark, by_month, out_folder=out)
    before, after = Store.read(spark, by_month), Store.read(spark, out)
    assert files(spark, by_month, "shop_orders") < files(spark, out, "shop_orders")
    admitted = decisions.where("decision = 'admitted'").count()
    assert admitted > 0
    assert after.orders.count() == before.orders.count() + admitted
    assert same_rows(after.orders.join(before.orders, "order_id", "left_semi"), before.orders)
    assert not after.missing
    assert same_rows(after["coupons"], before["coupons"])


def test_edits_rewrite_only_files_with_an_edited_row(spark, by_month, scratch):
    out, again = os.path.join(scratch, "out"), os.path.join(scratch, "again")
    store = Store.read(spark, by_month)
    ids = store.orders.orderBy("order_date").limit(3).select("order_id")
    result = rules.bulk_order_status(store, ids, "Cancelled", "2025-01-01 00:00:00")
    write_snapshot(spark, "test", result.store, out)
    kept = files(spark, by_month, "shop_orders") & files(spark, out, "shop_orders")
    assert len(kept) == 5
    for name in ("shop_orders", "shop_products", "activity_log"):
        assert same_rows(Store.read(spark, out)[name], result.store[name])
    # A snapshot of a snapshot, with new rows and edits of the same table.
    more = Store.read(spark, out)
    added = more.add_rows(shop_orders=spark.createDataFrame([(10 ** 9,)], "order_id long"))
    edited = rules.bulk_order_status(added, spark.createDataFrame(
        [(10 ** 9,), (ids.first()[0],)], "order_id long"), "Shipped", "2025-01-02 00:00:00")
    write_snapshot(spark, "test", edited.store, again)
    assert same_rows(Store.read(spark, again).orders, edited.store.orders)
    assert kept < files(spark, again, "shop_orders")


def test_absent_tables_stay_absent(spark, by_month, scratch):
    store = Store.read(spark, os.path.join(scratch, "nothing"))
    write_snapshot(spark, "test", store.add_rows(shop_orders=spark.createDataFrame(
        [(1,)], "order_id long")), os.path.join(scratch, "out"))
    new = Store.read(spark, os.path.join(scratch, "out"))
    assert new.orders.count() == 1
    assert "shoppers" in new.missing
