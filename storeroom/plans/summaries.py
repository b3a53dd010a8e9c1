"""Composite refreshes (dashboard, period report), approximate reports, forecast.

The dashboard refresh reads orders once: it writes a rollup of orders by day,
product and three flags (pending status, within 24 hours of ``as_of``, placed
exactly at midnight) and derives every dashboard figure from that rollup, whose
size is bounded by days x products rather than by orders.  The period report
writes the month range's orders once and builds its range reports from them.
Each refresh writes its outputs to one folder and returns a manifest.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.functions.expressions import (
    LOW_STOCK_THRESHOLD,
    as_datetime,
    day_start,
    half_up_ratio,
    range_lower,
    range_upper,
    sum_money,
    sum_money_or_zero,
    ts_lit,
)
from storeroom.functions.sequencing import top_positions
from storeroom.operators import customers, insights, sales
from storeroom.plans.reports import BOOKS_CLOSE, RANGE_FROM, RANGE_TO
from storeroom.plans.snapshots import write_tables
from storeroom.session import work_folder
from storeroom.store import Store


def order_rollup(orders: DataFrame, as_of) -> DataFrame:
    """Orders reduced to ``(day, product_id, pending, recent, midnight)`` groups."""
    since = as_datetime(as_of) - timedelta(hours=24)
    return orders.groupBy(
        F.to_date("order_date").alias("day"), "product_id",
        (F.col("status") == "Pending").alias("pending"),
        (F.col("order_date") >= ts_lit(since)).alias("recent"),
        (F.col("order_date") == F.date_trunc("day", "order_date")).alias("midnight"),
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"),
          F.count("total_amount").alias("amounts"))


def dashboard_outputs(store: Store, rollup: DataFrame, as_of,
                      threshold: int = LOW_STOCK_THRESHOLD,
                      date_from=RANGE_FROM, date_to=RANGE_TO) -> dict[str, DataFrame]:
    """Every dashboard output, derived from the order rollup."""
    today = day_start(as_of).date()
    is_today = F.col("day") == F.lit(today)
    headline = (store.products.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("quantityavailable") <= threshold).alias("low_stock_count"))
        .crossJoin(rollup.agg(
            F.sum("n").cast("long").alias("total_orders"),
            sum_money_or_zero("amount").alias("total_revenue"),
            F.coalesce(F.sum(F.when(is_today, F.col("n"))), F.lit(0)).cast("long")
            .alias("orders_today"),
            sum_money_or_zero(F.when(is_today, F.col("amount"))).alias("revenue_today"),
            F.coalesce(F.sum(F.when(F.col("pending"), F.col("n"))), F.lit(0)).cast("long")
            .alias("pending_orders")))
        .crossJoin(store["return_requests"].agg(
            F.count_if(F.col("status") == "Requested").alias("pending_returns")))
        .select("total_products", "total_orders", "total_revenue", "orders_today",
                "revenue_today", "pending_orders", "low_stock_count", "pending_returns"))
    order_side = rollup.agg(F.sum("n").alias("n_orders"), F.sum("amount").alias("amount_sum"),
                            F.sum("amounts").alias("amount_count"),
                            F.coalesce(F.sum(F.when(F.col("recent"), F.col("n"))), F.lit(0))
                            .cast("long").alias("recent_orders"))
    shopper_side = store.shoppers.agg(F.count(F.lit(1)).alias("n_shoppers"),
                                      F.sum("lifetime_value").alias("ltv_sum"),
                                      F.count("lifetime_value").alias("ltv_count"))
    metrics = order_side.crossJoin(shopper_side).select(
        F.coalesce(half_up_ratio("n_orders * 100", "n_shoppers", 2), F.lit(0))
        .cast("decimal(20,2)").alias("conversion_rate"),
        F.coalesce(half_up_ratio("amount_sum", "amount_count", 2), F.lit(0))
        .cast("decimal(20,2)").alias("avg_order_value"),
        F.coalesce(half_up_ratio("ltv_sum", "ltv_count", 2), F.lit(0))
        .cast("decimal(20,2)").alias("avg_lifetime_value"),
        "recent_orders")
    monthly = (rollup.groupBy(F.date_format("day", "yyyy-MM").alias("month"))
               .agg(sum_money("amount").alias("total")).orderBy("month"))
    week_start = (day_start(as_of) - timedelta(days=7)).date()
    summary = rollup.agg(
        sum_money_or_zero(F.when(is_today, F.col("amount"))).alias("today"),
        sum_money_or_zero(F.when(F.col("day") >= F.lit(week_start), F.col("amount")))
        .alias("week"),
        sum_money_or_zero(F.when((F.year("day") == today.year)
                                 & (F.month("day") == today.month), F.col("amount")))
        .alias("month"),
        sum_money_or_zero("amount").alias("total"))
    per_product = (rollup.where(F.col("product_id").isNotNull()).groupBy("product_id")
                   .agg(F.sum("n").cast("long").alias("total_qty")))
    named = per_product.join(store.products.select("product_id", "name"), "product_id")
    best = top_positions(named, (F.desc("total_qty"), F.asc("product_id")), 10, out="rank")
    best = best.select(F.col("rank").cast("int").alias("rank"), "product_id", "name",
                       "total_qty").orderBy("rank")
    lo = range_lower(date_from).date()
    last_day = range_upper(date_to).date()
    in_range = (F.col("day") >= F.lit(lo)) & (
        (F.col("day") < F.lit(last_day)) | ((F.col("day") == F.lit(last_day)) & F.col("midnight")))
    ranged = (rollup.where(in_range & F.col("product_id").isNotNull()).groupBy("product_id")
              .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"),
                   F.sum("amounts").alias("amounts")))
    by_category = (ranged.join(store.products.select("product_id", "category"), "product_id")
                   .groupBy("category")
                   .agg(F.sum("n").cast("long").alias("order_count"),
                        F.sum("n").cast("long").alias("total_qty"),
                        sum_money("amount").alias("revenue"),
                        F.try_divide(F.sum("amount").cast("double"),
                                     F.sum("amounts").cast("double")).alias("avg_price"))
                   .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category")))
    return {"dashboard_stats": headline, "performance_metrics": metrics,
            "monthly_sales": monthly, "revenue_summary": summary, "best_sellers": best,
            "sales_by_category": by_category}


def _manifest(spark: SparkSession, folder: str, names) -> DataFrame:
    parts = [spark.read.parquet(f"{folder}/{name}.parquet").agg(
        F.lit(name).alias("output"), F.count(F.lit(1)).alias("rows"),
        F.lit(f"{folder}/{name}.parquet").alias("path")) for name in names]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def dashboard_refresh(spark: SparkSession, folder: str, as_of=BOOKS_CLOSE,
                      out_folder: str | None = None) -> DataFrame:
    """Refresh every admin dashboard output from one read of the orders.

    Returns the manifest ``output, rows, path``.
    """
    target = out_folder or work_folder(spark, "dashboard")
    store = Store.read(spark, folder)
    write_tables(spark, "dashboard", {"order_rollup": order_rollup(store.orders, as_of)}, target)
    rollup = spark.read.parquet(f"{target}/order_rollup.parquet")
    outputs = dashboard_outputs(store, rollup, as_of)
    write_tables(spark, "dashboard", outputs, target)
    return _manifest(spark, target, outputs)


def period_report(spark: SparkSession, folder: str, date_from=RANGE_FROM, date_to=RANGE_TO,
                  out_folder: str | None = None) -> DataFrame:
    """Sales by category, monthly revenue and totals for one month range, plus the
    all-time top customers, written together.  Returns the manifest."""
    target = out_folder or work_folder(spark, "period_report")
    store = Store.read(spark, folder)
    lo, hi = range_lower(date_from), range_upper(date_to)
    in_range = store.orders.where((F.col("order_date") >= ts_lit(lo))
                                  & (F.col("order_date") <= ts_lit(hi)))
    write_tables(spark, "period_report", {"range_orders": in_range}, target)
    ranged = store.replace(shop_orders=spark.read.parquet(f"{target}/range_orders.parquet"))
    outputs = {
        "sales_by_category": sales.sales_by_category(ranged),
        "revenue_report": sales.revenue_report(ranged, date_from, date_to),
        "revenue_report_totals": sales.revenue_report_totals(ranged, date_from, date_to),
        "top_customers": customers.top_customers(store),
    }
    write_tables(spark, "period_report", outputs, target)
    return _manifest(spark, target, outputs)


def approx_monthly_active_shoppers(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_monthly_active_shoppers(Store.read(spark, folder))


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_order_amount_quantiles(Store.read(spark, folder))


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return insights.approx_top_products(Store.read(spark, folder))


def monthly_revenue_forecast(spark: SparkSession, folder: str, as_of=BOOKS_CLOSE,
                             horizon: int = 6) -> DataFrame:
    return insights.monthly_revenue_forecast(Store.read(spark, folder), as_of, horizon)
