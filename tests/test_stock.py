"""Parallel replay of one hot product against one event at a time. All events are made up."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from storeroom.operators import feed, rules
from storeroom.operators.stock import replay_stock
from storeroom.store import Store, empty_table


def one_by_one(stock: int, events: list[tuple]) -> dict[int, tuple]:
    found = {}
    for place, need, always in events:
        fits = always or (need is not None and need <= stock)
        found[place] = (fits, stock, stock - need if fits else stock)
        stock = found[place][2]
    return found


@pytest.mark.parametrize("part_rows", [60, 10_000])
def test_parts_equal_one_event_at_a_time(spark, part_rows):
    rng = random.Random(part_rows)
    rows, expected = [], {}
    for product, size, start in ((1, 400, 40), (2, 5, 3), (3, 120, -4), (4, 60, 0)):
        events = [(place * 10 + product, *rng.choice([(-1, True), (1, False), (3, False),
                                                      (7, False), (None, False), (-2, False)]))
                  for place in range(size)]
        expected |= one_by_one(start, events)
        rows += [(product, *event, start, i + 1) for i, event in enumerate(events)]
    rng.shuffle(rows)
    found = replay_stock(spark.createDataFrame(
        rows, "product_id long, seq long, need int, always boolean, start int, rank long"),
        ["product_id"], "seq", part_rows).collect()
    assert {r["seq"]: tuple(r)[1:] for r in found} == expected


def test_checkouts_of_a_hot_product(spark):
    rng = random.Random(4)
    store = Store(spark, {name: empty_table(spark, name) for name in (
        "shop_products", "shop_orders", "payments", "inventory_alerts")})
    store = store.add_rows(shop_products=spark.createDataFrame(
        [(1, 300), (2, 4)], "product_id long, quantityavailable int"))
    events = [(i, rng.choice([1, 2, 9, 40, -3, None]), False) for i in range(600)]
    checkouts = spark.createDataFrame(
        [(i, datetime(2025, 1, 1), 1, 1, need) for i, need, _ in events],
        "seq long, ts timestamp_ntz, customer_id long, product_id long, quantity int")
    found = rules.checkout_orders(store, checkouts, part_rows=150).decisions.collect()
    assert {r["seq"]: (r["decision"] == "accepted", r["stock_after"]) for r in found} == {
        i: (fits, after) for i, (fits, _, after) in one_by_one(300, events).items()}


def test_mixed_feed_of_a_hot_product(spark):
    rng = random.Random(9)
    kinds = {"request": 1, "checkout": None, "restock": -1}
    rows, stock, expected = [], 30, {}
    for i in range(500):
        kind = rng.choice([*kinds, "request", "checkout"])
        if i == 250:
            kind, stock = "set", 12
            expected[i] = (True, 12)
            rows.append((1, float(i), i, kind, None, 12))
            continue
        need = rng.randrange(-1, 6) if kind == "checkout" else kinds[kind]
        fits = kind == "restock" or need <= stock
        stock -= need if fits else 0
        expected[i] = (fits, stock)
        rows.append((1, float(i), i, kind, need if kind == "checkout" else None, None))
    events = spark.createDataFrame(rows, "product_id long, _order double, seq long, kind string,"
                                         " quantity int, stock int")
    products = spark.createDataFrame([(1, 30)], "product_id long, quantityavailable int")
    found = feed.stock_machine(products, events, part_rows=120).collect()
    assert {r["seq"]: (r["accepted"], r["stock_after"]) for r in found} == expected
