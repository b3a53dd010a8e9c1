"""Change kernels on small made-up tables, including repeated keys and NULL patches."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storeroom.operators import changes
from storeroom.schemas import schema_of

PRODUCTS = [(1, "Linen Shirt", "", 1200, "Shirts", 11, 1),
            (2, "Denim Jacket", None, 4500, "Jackets", 1, 1),
            (3, "Linen Shirt", "x", 900, "Shirts", 0, None)]


def _products(spark):
    rows = [(a, b, c, None if d is None else Decimal(d), e, f, g)
            for a, b, c, d, e, f, g in PRODUCTS]
    return spark.createDataFrame(rows, schema_of("shop_products"))


def test_bulk_update_stock_last_setting_wins(spark):
    settings = spark.createDataFrame([(1, 5, 7), (1, 9, 3), (2, 4, None), (99, 1, 50)],
                                     "product_id long, seq long, stock int")
    got = {r["product_id"]: r["quantityavailable"] for r in
           changes.bulk_update_stock(_products(spark), settings).collect()}
    assert got == {1: 3, 2: None, 3: 0}


def test_bulk_update_stock_one_value(spark):
    got = {r["quantityavailable"] for r in
           changes.bulk_update_stock(_products(spark), value=25).collect()}
    assert got == {25}


def test_patch_keeps_unset_and_sets_null(spark):
    patches = spark.createDataFrame(
        [(1, 1, True, None, False, "ignored"), (1, 2, False, "x", True, "Tops"),
         (2, 1, False, "y", False, "z")],
        "product_id long, seq long, set_description boolean, description string, "
        "set_category boolean, category string")
    reduced = changes.last_values(patches, "product_id", ["description", "category"])
    got = {r["product_id"]: (r["description"], r["category"]) for r in
           changes.patch(_products(spark), "product_id", reduced,
                         ["description", "category"]).collect()}
    assert got == {1: (None, "Tops"), 2: (None, "Jackets"), 3: ("x", "Shirts")}


def test_upsert_replaces_all_matching_rows_and_keeps_null_keys(spark):
    alerts = spark.createDataFrame(
        [(1, "low_stock", "pending", None), (1, "low_stock", "pending", None),
         (None, "low_stock", "resolved", None), (2, "low_stock", "resolved", None)],
        schema_of("inventory_alerts"))
    rows = spark.createDataFrame(
        [(1, "low_stock", "resolved", None, 3), (1, "low_stock", "pending", None, 7),
         (5, "low_stock", "pending", None, 1)],
        "product_id long, alert_type string, alert_status string, created_at timestamp_ntz, "
        "seq long")
    got = sorted((r["product_id"] or 0, r["alert_status"]) for r in
                 changes.upsert(alerts, rows, ["product_id", "alert_type"]).collect())
    assert got == [(0, "resolved"), (1, "pending"), (2, "resolved"), (5, "pending")]


def test_delete_refuses_an_empty_list(spark):
    empty = spark.createDataFrame([], "product_id long")
    with pytest.raises(changes.EmptyChangeList):
        changes.delete_products(_products(spark), empty, _products(spark))


def test_insert_products_checks_and_defaults(spark):
    # Made-up candidates: blank name, NULL category, zero price, and two good rows.
    cands = spark.createDataFrame(
        [(10, "  ", None, 100, "Shirts", None, 0), (11, "Cap", None, 100, None, 3, 0),
         (12, "Cap", None, 0, "Hats", 3, 0), (13, "Cap", None, 50, "Hats", None, 0),
         (14, "Belt", "leather", 70, "Belts", 2, 4)],
        "source_id long, name string, description string, price int, category string, "
        "quantityavailable int, seller_id long").withColumn(
        "price", F.col("price").cast("decimal(10,2)"))
    new, report = changes.insert_products(_products(spark), cands)
    got = {r["source_id"]: (r["new_product_id"], r["reason"], r["description"],
                            r["quantityavailable"], r["seller_id"]) for r in report.collect()}
    assert got == {10: (None, "missing_name", None, None, None),
                   11: (None, "missing_category", None, None, None),
                   12: (None, "invalid_price", None, None, None),
                   13: (4, None, "", 0, None), 14: (5, None, "leather", 2, 4)}
    assert new.count() == 5
