"""Bucketed scans equal plain windows, with hot keys and many buckets."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from storeroom.functions.sequencing import (
    carry_before,
    keyed_scan,
    ordered_positions,
    sorted_positions,
    with_range_bucket,
)


def _frame(spark, n=3000, seed=7):
    rng = random.Random(seed)
    # One hot key takes about a third of the rows; seq values are sparse and large.
    rows = [(1 if rng.random() < 0.33 else rng.randint(2, 40), i * 7 + 10**12,
             rng.choice([-1, 1, 2, -3]), rng.random() < 0.4, rng.choice(["a", None, "b"]))
            for i in range(n)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "k long, seq long, d int, f boolean, v string")


def test_ordered_positions_equal_row_number(spark):
    df = _frame(spark)
    got = ordered_positions(df, ["seq"], buckets=13).select("seq", "position")
    want = df.select("seq", F.row_number().over(Window.orderBy("seq")).alias("position"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_sorted_positions_equal_row_number(spark):
    df = _frame(spark)
    order = [F.desc_nulls_last("v"), F.asc("seq")]
    got = sorted_positions(df, order, partitions=5).select("seq", "position")
    want = df.select("seq", F.row_number().over(Window.orderBy(*order)).alias("position"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_sorted_positions_of_many_rows_are_whole(spark):
    df = spark.range(200_000).select(F.xxhash64("id").alias("value"), "id", F.lit("x").alias("c"))
    rows = sorted_positions(df, [F.desc("value"), "id"], partitions=8)
    window = Window.orderBy("position")
    bad = (rows.withColumn("before", F.lag("value").over(window))
           .withColumn("place", F.row_number().over(window))
           .where("position <> place or before < value").count())
    assert (rows.count(), bad) == (200_000, 0)


def test_one_huge_value_leaves_the_buckets_even(spark):
    df = spark.range(100_000).union(spark.sql("SELECT 9000000000000000000L"))
    sizes = [r["count"] for r in with_range_bucket(df, "id", 16).groupBy("_seq_bucket").count()
             .collect()]
    assert len(sizes) == 16 and max(sizes) < 10_000


def test_keyed_scan_equals_windows(spark):
    df = _frame(spark)
    got = keyed_scan(df, ["k"], ["seq"], delta="d", buckets=11).select(
        "seq", "rank", "run_sum", "run_min")
    w = Window.partitionBy("k").orderBy("seq")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    want = (df.withColumn("rank", F.row_number().over(w))
            .withColumn("run_sum", F.sum("d").over(run))
            .withColumn("run_min", F.min("run_sum").over(run))
            .select("seq", "rank", "run_sum", "run_min"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_carry_before_equals_window(spark):
    df = _frame(spark)
    got = carry_before(df, ["k"], "seq", {"v": (F.col("f"), F.col("v"))}, buckets=9).select(
        "seq", "v_before")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("seq", F.last(F.when(F.col("f"), F.struct(F.col("v").alias("v"))),
                                   ignorenulls=True).over(w).alias("v_before"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_keyed_scan_masked_minimum(spark):
    df = _frame(spark)
    got = keyed_scan(df, ["k"], ["seq"], delta="d", buckets=7, min_where=F.col("f")).select(
        "seq", "run_min")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    want = (df.withColumn("run_sum", F.sum("d").over(w))
            .withColumn("run_min", F.min(F.when(F.col("f"), F.col("run_sum"))).over(w))
            .select("seq", "run_min"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_deep_pages_equal_top_k(spark, monkeypatch):
    from storeroom.functions import sequencing

    df = _frame(spark)
    order = [F.desc("d"), F.asc("seq")]
    shallow = sequencing.top_positions(df, order, 40, offset=2000).select("seq", "position")
    monkeypatch.setattr(sequencing, "TOP_K_MAX_PLACES", 10)
    deep = sequencing.top_positions(df, order, 40, offset=2000).select("seq", "position")
    assert sorted(shallow.collect()) == sorted(deep.collect())
