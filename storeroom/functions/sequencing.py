"""Positions and running values in sequence order, without one-task windows.

A window with no ``partitionBy`` runs in a single task, and a window partitioned
by product puts every row of a hot product (one product takes a large share of
orders and feed messages) into one task.  These helpers split the ordering
column into contiguous range buckets, aggregate per bucket (a small table whose
size is bounded by the bucket count per key), take the prefix over buckets, and
finish with windows partitioned by ``(key, bucket)`` so that each task sees at
most one bucket's slice of any key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 1_000_000
_BUCKET = "_seq_bucket"


def _bucket_count(rows: int, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    return max(1, math.ceil(rows / ROWS_PER_BUCKET))


def with_range_bucket(df: DataFrame, order_col: str, buckets: int | None = None) -> DataFrame:
    """Add ``_seq_bucket``: ranges of ``order_col`` (monotone in it).

    The ranges have equal width between the column's outer per-milles, and rows beyond those
    fall into the first or last range, so a few far-off values don't squeeze the rest together.
    """
    ends, rows = df.agg(F.percentile_approx(order_col, [0.001, 0.999], 10_000),
                        F.count(F.lit(1))).first()
    lo, hi = ends or (None, None)
    n = _bucket_count(rows or 0, buckets)
    if lo is None or hi is None or n == 1 or lo == hi:
        return df.withColumn(_BUCKET, F.lit(0))
    width = float(hi) - float(lo) + 1.0
    raw = F.floor((F.col(order_col).cast("double") - F.lit(float(lo))) / F.lit(width) * F.lit(n))
    return df.withColumn(_BUCKET, F.least(F.greatest(raw, F.lit(0)), F.lit(n - 1)).cast("int"))


def ordered_positions(df: DataFrame, order_cols: Sequence[str], out: str = "position",
                      buckets: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based place of each row in the total order ``order_cols``.

    ``order_cols`` must order rows totally and their first column must be
    numeric.  Equivalent to ``row_number()`` over a global window, but each task
    only ranks one bucket; bucket offsets come from a table of at most
    ``buckets`` rows, so broadcasting it is safe.
    """
    keyed = with_range_bucket(df, order_cols[0], buckets)
    counts = keyed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _BUCKET,
        F.coalesce(F.sum("_n").over(
            Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    window = Window.partitionBy(_BUCKET).orderBy(*order_cols)
    return (keyed.join(F.broadcast(offsets), _BUCKET)
            .withColumn(out, (F.col("_offset") + F.row_number().over(window)).cast("long"))
            .drop(_BUCKET, "_offset"))


def keyed_scan(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str],
               delta: Column | str | None = None, buckets: int | None = None,
               min_where: Column | None = None) -> DataFrame:
    """Per key, in ``order_cols`` order, add running values without a hot-key task.

    Adds ``rank`` (1-based place within the key) and, when ``delta`` is given,
    ``run_sum`` (running sum of ``delta``, this row included; NULL deltas count
    as 0) and ``run_min`` (running minimum of ``run_sum``).  The running minimum
    is what the floor rule for stock needs: with opening stock ``s0 >= 0`` and
    sales skipped at zero, stock is ``s0 + run_sum - least(0, s0 + run_min)``.
    With ``min_where``, ``run_min`` only takes rows where it holds (NULL before
    the first such row).
    """
    keys = list(keys)
    d = F.coalesce((F.col(delta) if isinstance(delta, str) else delta), F.lit(0)) \
        if delta is not None else F.lit(0)
    keyed = (with_range_bucket(df, order_cols[0], buckets).withColumn("_d", d.cast("long"))
             .withColumn("_m", F.coalesce(min_where, F.lit(False)) if min_where is not None
                         else F.lit(True)))
    inner = Window.partitionBy(*keys, _BUCKET).orderBy(*order_cols)
    running = Window.partitionBy(*keys, _BUCKET).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = (keyed
             .withColumn("_lrank", F.row_number().over(inner))
             .withColumn("_lsum", F.sum("_d").over(running))
             .withColumn("_lmin", F.min(F.when(F.col("_m"), F.col("_lsum"))).over(running)))
    per_bucket = local.groupBy(*keys, _BUCKET).agg(
        F.count(F.lit(1)).alias("_bn"), F.sum("_d").alias("_bsum"),
        F.min(F.when(F.col("_m"), F.col("_lsum"))).alias("_bmin"))
    before = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (per_bucket
               .withColumn("_rank0", F.coalesce(F.sum("_bn").over(before), F.lit(0)))
               .withColumn("_sum0", F.coalesce(F.sum("_bsum").over(before), F.lit(0)))
               # Lowest running sum reached in earlier buckets (NULL for the first).
               .withColumn("_prev_min", F.min(F.col("_sum0") + F.col("_bmin")).over(before))
               .select(*keys, _BUCKET, "_rank0", "_sum0", "_prev_min"))
    joined = local.join(offsets, [*keys, _BUCKET])
    out = joined.withColumn("rank", (F.col("_rank0") + F.col("_lrank")).cast("long"))
    if delta is not None:
        own_min = F.col("_sum0") + F.col("_lmin")
        out = (out.withColumn("run_sum", F.col("_sum0") + F.col("_lsum"))
               .withColumn("run_min", F.least(own_min, F.col("_prev_min"))))
    return out.drop(_BUCKET, "_d", "_m", "_lrank", "_lsum", "_lmin", "_rank0", "_sum0",
                    "_prev_min")


def sorted_positions(df: DataFrame, order: Sequence, out: str = "position",
                     partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 1-based place of each row in the sort order ``order``.

    ``order`` holds sort expressions (``F.desc_nulls_last("price")``, ...) that
    order rows totally.  Rows are range-partitioned on the sort order, so the
    partitions are consecutive slices of it; each slice is numbered by a window
    inside its partition, and slice offsets come from a table of one row per
    partition (bounded by ``partitions``, so broadcasting it is safe).  By
    default each slice holds about :data:`ROWS_PER_BUCKET` rows.
    """
    partitions = _bucket_count(df.count() if partitions is None else 0, partitions)
    # Range bounds come from a sample that differs from run to run, so the slices are written
    # once: their sizes and their rows must come from the same bounds.
    sliced = df.repartitionByRange(partitions, *order).withColumn(
        _BUCKET, F.spark_partition_id()).checkpoint()
    counts = sliced.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _BUCKET,
        F.coalesce(F.sum("_n").over(
            Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    window = Window.partitionBy(_BUCKET).orderBy(*order)
    return (sliced.join(F.broadcast(offsets), _BUCKET)
            .withColumn(out, (F.col("_offset") + F.row_number().over(window)).cast("long"))
            .drop(_BUCKET, "_offset"))


# Beyond this many places a page is cut from range-partitioned positions instead
# of a top-k, whose tasks would each hold ``offset + limit`` rows.
TOP_K_MAX_PLACES = 100_000


def top_positions(df: DataFrame, order: Sequence, limit: int, offset: int = 0,
                  out: str = "position") -> DataFrame:
    """The rows at places ``offset + 1 .. offset + limit`` of ``order``, numbered.

    Planned as a distributed top-k (each task keeps its best ``offset + limit``
    rows); the final numbering runs over at most ``limit`` rows.  Deep pages
    use :func:`sorted_positions` and a range filter on the position.
    """
    if offset + limit > TOP_K_MAX_PLACES:
        placed = sorted_positions(df, order, out=out)
        return placed.where((F.col(out) > offset) & (F.col(out) <= offset + limit))
    page = df.orderBy(*order)
    if offset:
        page = page.offset(offset)
    page = page.limit(limit)
    return page.withColumn(
        out, (F.lit(offset) + F.row_number().over(Window.orderBy(*order))).cast("long"))


def carry_before(df: DataFrame, keys: Sequence[str], order_col: str,
                 items: dict[str, tuple[Column, Column]],
                 buckets: int | None = None) -> DataFrame:
    """Per key, the last value set strictly before each row, in ``order_col`` order.

    ``items`` maps an output name to ``(flag, value)``: a row sets the item when
    ``flag`` is true, and may set it to NULL.  Adds ``<name>_before``, a struct
    ``{v}`` holding the last value set earlier for the same key, or NULL when
    nothing was set before (the caller then falls back to the snapshot value).
    Runs per ``(key, bucket)`` with the carry between buckets taken from a
    per-bucket aggregate, so a hot key is never ranked in a single task.
    """
    keys = list(keys)
    keyed = with_range_bucket(df, order_col, buckets)
    local_w = Window.partitionBy(*keys, _BUCKET).orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, -1)
    carry_w = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    setters = {name: F.when(flag, F.struct(value.alias("v"))) for name, (flag, value) in
               items.items()}
    local = keyed
    for name, setter in setters.items():
        local = local.withColumn(f"_lb_{name}", F.last(setter, ignorenulls=True).over(local_w))
    per_bucket = keyed.groupBy(*keys, _BUCKET).agg(*[
        F.max_by(setter, F.when(setter.isNotNull(), F.col(order_col))).alias(f"_bl_{name}")
        for name, setter in setters.items()])
    carries = per_bucket.select(*keys, _BUCKET, *[
        F.last(f"_bl_{name}", ignorenulls=True).over(carry_w).alias(f"_cb_{name}")
        for name in setters])
    out = local.join(carries, [*keys, _BUCKET])
    for name in setters:
        out = out.withColumn(f"{name}_before", F.coalesce(f"_lb_{name}", f"_cb_{name}")).drop(
            f"_lb_{name}", f"_cb_{name}")
    return out.drop(_BUCKET)
