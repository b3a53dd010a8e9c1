"""Sales reports: dashboard figures, revenue over periods, shipping and status counts.

"Revenue" is always the sum of ``total_amount`` over every status; refunds are
never subtracted.  Each report reads each table once with one conditional
aggregate, so a dashboard costs one scan per table rather than one per figure.
Date ranges are expressed on the raw ``order_date`` so they reach the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeroom.functions.expressions import (
    LOW_STOCK_THRESHOLD,
    SHIPPING_ORDER,
    as_datetime,
    day_start,
    half_up_ratio,
    mean_double_or_zero,
    minus_months,
    month_text,
    range_lower,
    range_upper,
    sum_money,
    sum_money_or_zero,
    ts_lit,
)
from storeroom.operators.views import daily_figures, product_totals
from storeroom.store import Store


def _today_bounds(as_of) -> tuple[datetime, datetime]:
    start = day_start(as_of)
    return start, start + timedelta(days=1)


def _on_day(col: str, as_of):
    start, end = _today_bounds(as_of)
    return (F.col(col) >= ts_lit(start)) & (F.col(col) < ts_lit(end))


def dashboard_stats(store: Store, as_of, threshold: int = LOW_STOCK_THRESHOLD) -> DataFrame:
    """One row of headline figures for the admin dashboard."""
    today = _on_day("order_date", as_of)
    orders = store.orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        sum_money_or_zero("total_amount").alias("total_revenue"),
        F.count_if(today).alias("orders_today"),
        sum_money_or_zero(F.when(today, F.col("total_amount"))).alias("revenue_today"),
        F.count_if(F.col("status") == "Pending").alias("pending_orders"))
    products = store.products.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("quantityavailable") <= threshold).alias("low_stock_count"))
    returns = store["return_requests"].agg(
        F.count_if(F.col("status") == "Requested").alias("pending_returns"))
    return products.crossJoin(orders).crossJoin(returns).select(
        "total_products", "total_orders", "total_revenue", "orders_today", "revenue_today",
        "pending_orders", "low_stock_count", "pending_returns")


def _day_sql(col: str, as_of) -> str:
    start, end = _today_bounds(as_of)
    return f"{col} >= TIMESTAMP '{start}' AND {col} < TIMESTAMP '{end}'"


def dashboard_stats_sql(as_of, threshold: int = LOW_STOCK_THRESHOLD) -> str:
    today = _day_sql("order_date", as_of)
    return f"""
SELECT (SELECT count(*) FROM shop_products) AS total_products,
       (SELECT count(*) FROM shop_orders) AS total_orders,
       (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) FROM shop_orders) AS total_revenue,
       (SELECT count(*) FROM shop_orders WHERE {today}) AS orders_today,
       (SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) FROM shop_orders WHERE {today})
           AS revenue_today,
       (SELECT count(*) FROM shop_orders WHERE status = 'Pending') AS pending_orders,
       (SELECT count(*) FROM shop_products WHERE quantityavailable <= {threshold}) AS low_stock_count,
       (SELECT count(*) FROM return_requests WHERE status = 'Requested') AS pending_returns
"""


def store_totals(store: Store) -> DataFrame:
    """Row counts of products, orders, shoppers and sellers, with all-time revenue."""
    return (store.products.agg(F.count(F.lit(1)).alias("product_count"))
            .crossJoin(store.orders.agg(F.count(F.lit(1)).alias("order_count"),
                                        sum_money("total_amount").alias("revenue")))
            .crossJoin(store.shoppers.agg(F.count(F.lit(1)).alias("customer_count")))
            .crossJoin(store.sellers.agg(F.count(F.lit(1)).alias("seller_count")))
            .select("product_count", "order_count", "customer_count", "seller_count", "revenue"))


STORE_TOTALS_SQL = """
SELECT (SELECT count(*) FROM shop_products) AS product_count,
       (SELECT count(*) FROM shop_orders) AS order_count,
       (SELECT count(*) FROM shoppers) AS customer_count,
       (SELECT count(*) FROM sellers) AS seller_count,
       (SELECT CAST(sum(total_amount) AS DECIMAL(20,2)) FROM shop_orders) AS revenue
"""


def monthly_sales(store: Store) -> DataFrame:
    """Revenue per calendar month over all history, ascending."""
    return (store.orders.groupBy(month_text("order_date").alias("month"))
            .agg(sum_money("total_amount").alias("total"))
            .orderBy("month"))


MONTHLY_SALES_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total
FROM shop_orders GROUP BY 1 ORDER BY 1
"""


def revenue_summary(store: Store, as_of) -> DataFrame:
    """Revenue today, over the trailing week (from today - 7 days), this month, all time.

    The week has no upper bound, so later-dated orders count in it.
    """
    today = day_start(as_of)
    amount = F.col("total_amount")
    in_today = _on_day("order_date", as_of)
    in_week = F.col("order_date") >= ts_lit(today - timedelta(days=7))
    in_month = ((F.year("order_date") == today.year) & (F.month("order_date") == today.month))
    return store.orders.agg(
        sum_money_or_zero(F.when(in_today, amount)).alias("today"),
        sum_money_or_zero(F.when(in_week, amount)).alias("week"),
        sum_money_or_zero(F.when(in_month, amount)).alias("month"),
        sum_money_or_zero(amount).alias("total"))


def revenue_summary_sql(as_of) -> str:
    today = day_start(as_of)
    week = today - timedelta(days=7)
    money = "CAST(coalesce(sum(total_amount) FILTER (WHERE {c}), 0) AS DECIMAL(20,2))"
    return f"""
SELECT {money.format(c=_day_sql('order_date', as_of))} AS today,
       {money.format(c=f"order_date >= TIMESTAMP '{week}'")} AS week,
       {money.format(c=f"year(order_date) = {today.year} AND month(order_date) = {today.month}")} AS month,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total
FROM shop_orders
"""


def _in_range(date_from, date_to, whole_last_day: bool):
    if date_from is None or date_to is None:
        return F.lit(False)
    lo, hi = range_lower(date_from), range_upper(date_to, whole_last_day)
    return (F.col("order_date") >= ts_lit(lo)) & (F.col("order_date") <= ts_lit(hi))


def _range_sql(date_from, date_to, whole_last_day: bool) -> str:
    if date_from is None or date_to is None:
        return "FALSE"
    lo, hi = range_lower(date_from), range_upper(date_to, whole_last_day)
    return f"order_date >= TIMESTAMP '{lo}' AND order_date <= TIMESTAMP '{hi}'"


def sales_by_category(store: Store, date_from=None, date_to=None,
                      whole_last_day: bool = False) -> DataFrame:
    """Sales per product category within an optional month range, by revenue.

    Orders are reduced to one row per product before the join, so a hot product
    never reaches the join (or a single task) with all of its orders.  Orders
    without a matching product are left out.  The upper bound of a range is
    midnight at the start of its last day unless ``whole_last_day``.
    """
    orders = store.orders
    if date_from is not None or date_to is not None:
        lo = range_lower(date_from) if date_from is not None else None
        hi = range_upper(date_to, whole_last_day) if date_to is not None else None
        if lo is not None:
            orders = orders.where(F.col("order_date") >= ts_lit(lo))
        if hi is not None:
            orders = orders.where(F.col("order_date") <= ts_lit(hi))
    per_product = product_totals(orders)
    joined = per_product.join(store.products.select("product_id", "category"), "product_id")
    return (joined.groupBy("category")
            .agg(F.sum("total_orders").cast("long").alias("order_count"),
                 F.sum("total_orders").cast("long").alias("total_qty"),
                 sum_money("amount_sum").alias("revenue"),
                 F.try_divide(F.sum("amount_sum").cast("double"),
                              F.sum("amount_count").cast("double")).alias("avg_price"))
            .orderBy(F.desc_nulls_last("revenue"), F.asc_nulls_last("category")))


def sales_by_category_sql(date_from=None, date_to=None, whole_last_day: bool = False) -> str:
    where = "TRUE"
    if date_from is not None:
        where += f" AND o.order_date >= TIMESTAMP '{range_lower(date_from)}'"
    if date_to is not None:
        where += f" AND o.order_date <= TIMESTAMP '{range_upper(date_to, whole_last_day)}'"
    return f"""
SELECT p.category, CAST(count(DISTINCT o.order_id) AS BIGINT) AS order_count,
       CAST(count(*) AS BIGINT) AS total_qty,
       CAST(sum(o.total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(o.total_amount) AS DOUBLE) / nullif(count(o.total_amount), 0) AS avg_price
FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
WHERE {where}
GROUP BY p.category ORDER BY revenue DESC NULLS LAST, p.category
"""


def revenue_report(store: Store, date_from, date_to, whole_last_day: bool = False) -> DataFrame:
    """Monthly revenue and order counts inside a month range, ascending.

    A missing bound matches nothing.
    """
    return (store.orders.where(_in_range(date_from, date_to, whole_last_day))
            .groupBy(month_text("order_date").alias("month"))
            .agg(sum_money("total_amount").alias("total"),
                 F.count(F.lit(1)).alias("order_count"))
            .orderBy("month"))


def revenue_report_sql(date_from, date_to, whole_last_day: bool = False) -> str:
    return f"""
SELECT strftime(order_date, '%Y-%m') AS month, CAST(sum(total_amount) AS DECIMAL(20,2)) AS total,
       CAST(count(*) AS BIGINT) AS order_count
FROM shop_orders WHERE {_range_sql(date_from, date_to, whole_last_day)} GROUP BY 1 ORDER BY 1
"""


def revenue_report_totals(store: Store, date_from, date_to,
                          whole_last_day: bool = False) -> DataFrame:
    """One row over a month-range report: revenue, orders and revenue per order."""
    totals = store.orders.where(_in_range(date_from, date_to, whole_last_day)).agg(
        sum_money_or_zero("total_amount").alias("total_revenue"),
        F.count(F.lit(1)).alias("total_orders"))
    return totals.select(
        "total_revenue", "total_orders",
        F.coalesce(F.try_divide(F.col("total_revenue").cast("double"),
                                F.col("total_orders").cast("double")),
                   F.lit(0.0)).alias("avg_order_value"))


def revenue_report_totals_sql(date_from, date_to, whole_last_day: bool = False) -> str:
    return f"""
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(count(*) AS BIGINT) AS total_orders,
       coalesce(CAST(coalesce(sum(total_amount), 0) AS DOUBLE) / nullif(count(*), 0), 0)
           AS avg_order_value
FROM shop_orders WHERE {_range_sql(date_from, date_to, whole_last_day)}
"""


def performance_metrics(store: Store, as_of) -> DataFrame:
    """Orders per shopper in percent, mean order value, mean stored lifetime value,
    and orders in the 24 hours from ``as_of`` - 24 h (no upper bound).

    Ratios are rounded half-up to two places exactly.  The lifetime value is the
    stored column, stale or not.
    """
    since = as_datetime(as_of) - timedelta(hours=24)
    orders = store.orders.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("total_amount").alias("amount_sum"),
        F.count("total_amount").alias("amount_count"),
        F.count_if(F.col("order_date") >= ts_lit(since)).alias("recent_orders"))
    shoppers = store.shoppers.agg(
        F.count(F.lit(1)).alias("n_shoppers"),
        F.sum("lifetime_value").alias("ltv_sum"),
        F.count("lifetime_value").alias("ltv_count"))
    money = "decimal(20,2)"
    return orders.crossJoin(shoppers).select(
        F.coalesce(half_up_ratio("n_orders * 100", "n_shoppers", 2),
                   F.lit(0)).cast(money).alias("conversion_rate"),
        F.coalesce(half_up_ratio("amount_sum", "amount_count", 2),
                   F.lit(0)).cast(money).alias("avg_order_value"),
        F.coalesce(half_up_ratio("ltv_sum", "ltv_count", 2),
                   F.lit(0)).cast(money).alias("avg_lifetime_value"),
        "recent_orders")


def _half_up_sql(num: str, den: str, places: int) -> str:
    n = f"CAST(({num}) * 100 AS HUGEINT)"
    d = f"CAST(({den}) * 100 AS HUGEINT)"
    mag = f"((2 * abs({n}) * {10 ** places} + {d}) // (2 * {d}))"
    return (f"CASE WHEN {d} = 0 OR {d} IS NULL THEN 0 ELSE CAST(CASE WHEN {n} < 0 THEN -{mag} "
            f"ELSE {mag} END AS DECIMAL(38,0)) / {10 ** places} END")


def performance_metrics_sql(as_of) -> str:
    since = as_datetime(as_of) - timedelta(hours=24)
    return f"""
WITH o AS (SELECT count(*) AS n_orders, sum(total_amount) AS amount_sum,
                  count(total_amount) AS amount_count,
                  count(*) FILTER (WHERE order_date >= TIMESTAMP '{since}') AS recent_orders
           FROM shop_orders),
     c AS (SELECT count(*) AS n_shoppers, sum(lifetime_value) AS ltv_sum,
                  count(lifetime_value) AS ltv_count FROM shoppers)
SELECT CAST({_half_up_sql('n_orders * 100', 'n_shoppers', 2)} AS DECIMAL(20,2)) AS conversion_rate,
       CAST({_half_up_sql('amount_sum', 'amount_count', 2)} AS DECIMAL(20,2)) AS avg_order_value,
       CAST({_half_up_sql('ltv_sum', 'ltv_count', 2)} AS DECIMAL(20,2)) AS avg_lifetime_value,
       CAST(recent_orders AS BIGINT) AS recent_orders
FROM o, c
"""


def trailing_monthly_sales(store: Store, as_of, months: int = 12) -> DataFrame:
    """Monthly revenue and orders from ``as_of`` minus ``months`` onward, ascending.

    There is no upper bound, so later-dated orders count; nothing is predicted.
    """
    since = minus_months(as_datetime(as_of), months)
    return (store.orders.where(F.col("order_date") >= ts_lit(since))
            .groupBy(month_text("order_date").alias("month"))
            .agg(sum_money("total_amount").alias("revenue"),
                 F.count(F.lit(1)).alias("orders"))
            .orderBy("month"))


def trailing_monthly_sales_sql(as_of, months: int = 12) -> str:
    since = minus_months(as_datetime(as_of), months)
    return f"""
SELECT strftime(order_date, '%Y-%m') AS month, CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS orders
FROM shop_orders WHERE order_date >= TIMESTAMP '{since}' GROUP BY 1 ORDER BY 1
"""


def daily_sales_report(store: Store, as_of, days: int = 30) -> DataFrame:
    """Daily figures from today - ``days`` at midnight onward, newest first."""
    since = day_start(as_of) - timedelta(days=days)
    return (daily_figures(store.orders.where(F.col("order_date") >= ts_lit(since)))
            .orderBy(F.desc("sale_date")))


def daily_sales_report_sql(as_of, days: int = 30) -> str:
    since = day_start(as_of) - timedelta(days=days)
    return f"""
SELECT CAST(order_date AS DATE) AS sale_date, CAST(count(*) AS BIGINT) AS order_count,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       coalesce(CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0), 0)
           AS avg_order_value
FROM shop_orders WHERE order_date >= TIMESTAMP '{since}' GROUP BY 1 ORDER BY 1 DESC
"""


def order_statistics(store: Store, as_of) -> DataFrame:
    """Order count, mean order value, and today's order count and revenue."""
    today = _on_day("order_date", as_of)
    return store.orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        mean_double_or_zero("total_amount").alias("avg_order_value"),
        F.count_if(today).alias("orders_today"),
        sum_money_or_zero(F.when(today, F.col("total_amount"))).alias("revenue_today"))


def order_statistics_sql(as_of) -> str:
    today = _day_sql("order_date", as_of)
    return f"""
SELECT CAST(count(*) AS BIGINT) AS total_orders,
       coalesce(CAST(sum(total_amount) AS DOUBLE) / nullif(count(total_amount), 0), 0)
           AS avg_order_value,
       CAST(count(*) FILTER (WHERE {today}) AS BIGINT) AS orders_today,
       CAST(coalesce(sum(total_amount) FILTER (WHERE {today}), 0) AS DECIMAL(20,2)) AS revenue_today
FROM shop_orders
"""


def orders_by_status(store: Store) -> DataFrame:
    """Order count per raw status value; NULL is its own group."""
    return store.orders.groupBy("status").agg(F.count(F.lit(1)).alias("count"))


ORDERS_BY_STATUS_SQL = """
SELECT status, CAST(count(*) AS BIGINT) AS count FROM shop_orders GROUP BY status
"""


def _shipping_groups(store: Store) -> DataFrame:
    return store.orders.groupBy("shipping_status").agg(
        F.count(F.lit(1)).alias("count"), sum_money("total_amount").alias("total_value"))


def _pipeline_rank(col: str):
    rank = F.when(F.col(col).isNull(), F.lit(len(SHIPPING_ORDER) + 1))
    for i, name in enumerate(SHIPPING_ORDER):
        rank = rank.when(F.col(col) == name, F.lit(i))
    return rank.otherwise(F.lit(len(SHIPPING_ORDER)))


def shipping_overview(store: Store) -> DataFrame:
    """Order count and value per raw shipping status, in pipeline order.

    The NULL group is labelled Pending and flagged ``from_null``; it is kept apart
    from the real Pending group and listed last.
    """
    groups = _shipping_groups(store)
    return (groups.orderBy(_pipeline_rank("shipping_status"), "shipping_status")
            .select(F.coalesce("shipping_status", F.lit("Pending")).alias("shipping_status"),
                    F.col("shipping_status").isNull().alias("from_null"),
                    "count", "total_value"))


SHIPPING_OVERVIEW_SQL = """
SELECT coalesce(shipping_status, 'Pending') AS shipping_status,
       shipping_status IS NULL AS from_null, CAST(count(*) AS BIGINT) AS count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_value
FROM shop_orders GROUP BY shipping_status
"""


def shipping_share(store: Store) -> DataFrame:
    """The shipping overview plus each group's share of all orders, in percent.

    The total comes from a window over the handful of aggregated groups.
    """
    groups = _shipping_groups(store).withColumn(
        "all_orders", F.sum("count").over(Window.partitionBy()))
    return (groups.orderBy(_pipeline_rank("shipping_status"), "shipping_status")
            .select(F.coalesce("shipping_status", F.lit("Pending")).alias("shipping_status"),
                    F.col("shipping_status").isNull().alias("from_null"),
                    "count", "total_value",
                    F.coalesce(half_up_ratio("count * 100", "all_orders", 1),
                               F.lit(0)).cast("decimal(5,1)").alias("percentage")))


SHIPPING_SHARE_SQL = """
SELECT coalesce(shipping_status, 'Pending') AS shipping_status,
       shipping_status IS NULL AS from_null, CAST(count(*) AS BIGINT) AS count,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_value,
       CAST(floor((2 * count(*) * 1000 + sum(count(*)) OVER ()) / (2 * sum(count(*)) OVER ()))
            / 10 AS DECIMAL(5,1)) AS percentage
FROM shop_orders GROUP BY shipping_status
"""
