"""Approximate reports for large histories, and the monthly revenue forecast.

* Distinct shoppers per month use HyperLogLog++ (``approx_count_distinct``):
  fixed-size sketches merged across partitions, never a set of ids.
* Amount quantiles use KLL sketches, built per product and merged per category.
* Heavy hitters are an exact per-product count: map-side partial aggregation
  already bounds each task's state by the number of products it sees, so no
  sampling or sketch error is needed.
* The forecast fits a linear trend plus a month-of-year seasonal offset to
  the monthly revenue series with Spark's regression aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.functions.expressions import as_datetime, month_text, ts_lit
from storeroom.store import Store


def approx_monthly_active_shoppers(store: Store, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null customer ids per 'yyyy-MM' month of ordering."""
    return (store.orders.groupBy(month_text("order_date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double")
                 .alias("active_shoppers"))
            .orderBy("month"))


APPROX_MONTHLY_ACTIVE_SHOPPERS_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, CAST(count(DISTINCT customer_id) AS DOUBLE)
           AS active_shoppers
FROM shop_orders GROUP BY 1 ORDER BY 1
"""


# Sketch size of the amount quantiles: normalized rank error about 0.2 percent.
QUANTILE_SKETCH_K = 2000


def approx_order_amount_quantiles(store: Store, k: int = QUANTILE_SKETCH_K) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order amount per category.

    Orders are first reduced to one mergeable KLL quantile sketch per product
    (partial aggregation absorbs a hot product), so the join to the catalogue
    sees one row per product; sketches are then merged per category.  Orders
    without a matching product are left out; NULL amounts are ignored.
    """
    amounts = store.orders.where(F.col("total_amount").isNotNull()
                                 & F.col("product_id").isNotNull())
    per_product = amounts.groupBy("product_id").agg(
        F.kll_sketch_agg_double(F.col("total_amount").cast("double"), F.lit(k)).alias("sk"),
        F.count(F.lit(1)).alias("n"))
    joined = per_product.join(store.products.select("product_id", "category"), "product_id")
    merged = joined.groupBy("category").agg(
        F.kll_merge_agg_double("sk").alias("sk"), F.sum("n").cast("long").alias("orders"))
    return merged.select(
        "category", "orders",
        *[F.kll_sketch_get_quantile_double("sk", F.lit(q)).alias(name)
          for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))])


def approx_top_products(store: Store, share: float = 0.01) -> DataFrame:
    """Products taking at least ``share`` of the orders that name a product id."""
    counts = (store.orders.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).alias("est_orders")))
    total = counts.agg(F.sum("est_orders").alias("_n"))
    return (counts.crossJoin(total)
            .where(F.col("est_orders") >= F.col("_n") * F.lit(share))
            .select("product_id", "est_orders"))


APPROX_TOP_PRODUCTS_SQL = """
WITH c AS (SELECT product_id, count(*) AS n FROM shop_orders WHERE product_id IS NOT NULL
           GROUP BY product_id)
SELECT product_id, CAST(n AS BIGINT) AS est_orders FROM c
WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue and order count per calendar month, with a month index ``t``."""
    monthly = orders.groupBy(F.date_trunc("month", "order_date").alias("month_start")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("orders"))
    return monthly.withColumn(
        "t", (F.year("month_start") * 12 + F.month("month_start")).cast("double"))


def monthly_revenue_forecast(store: Store, as_of, horizon: int = 6) -> DataFrame:
    """Forecast revenue for the ``horizon`` months after ``as_of``'s month.

    History is every complete month up to ``as_of`` (later-dated rows are clock
    errors and left out).  Model: revenue = a + b * t + s(month of year), with
    ``a, b`` from least squares over the history and ``s`` the mean residual of
    that calendar month (0 when the month has no history).  The monthly series
    has one row per month, so the fit runs on a few dozen rows.
    Columns: ``month, revenue_forecast, trend, seasonal, history_months``.
    """
    end = as_datetime(as_of)
    history = monthly_revenue(store.orders.where(F.col("order_date") <= ts_lit(end)))
    fit = history.agg(F.regr_slope("revenue", "t").alias("b"),
                      F.regr_intercept("revenue", "t").alias("a"),
                      F.count(F.lit(1)).alias("history_months"))
    resid = (history.crossJoin(fit)
             .withColumn("moy", F.month("month_start"))
             .groupBy("moy").agg(F.avg(F.col("revenue") - (F.col("a") + F.col("b") * F.col("t")))
                                 .alias("seasonal")))
    spark = store.spark
    last_t = end.year * 12 + end.month
    future = spark.range(1, horizon + 1).select(
        (F.lit(float(last_t)) + F.col("id").cast("double")).alias("t"))
    future = future.withColumn("month_index", F.col("t").cast("long") - 1).select(
        "t", (F.col("month_index") % 12 + 1).cast("int").alias("moy"),
        F.format_string("%04d-%02d", (F.col("month_index") / 12).cast("int"),
                        (F.col("month_index") % 12 + 1).cast("int")).alias("month"))
    return (future.crossJoin(fit).join(resid, "moy", "left")
            .select("month",
                    (F.col("a") + F.col("b") * F.col("t")).alias("trend"),
                    F.coalesce("seasonal", F.lit(0.0)).alias("seasonal"),
                    "history_months")
            .withColumn("revenue_forecast", F.col("trend") + F.col("seasonal"))
            .select("month", "revenue_forecast", "trend", "seasonal", "history_months")
            .orderBy("month"))

