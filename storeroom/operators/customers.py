"""Shopper reports: segments, rankings, lookups and order histories.

Live figures come from one aggregate of orders per customer id
(:func:`~storeroom.operators.views.customer_totals`); stored figures are the
aggregate columns of ``shoppers``, which older jobs wrote and may be stale.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.functions.expressions import (
    MONEY_SUM,
    is_blank,
    mean_double,
    spend_segment,
    value_tier,
)
from storeroom.functions.sequencing import sorted_positions, top_positions
from storeroom.operators.views import (
    CUSTOMER_SUMMARY_SQL,
    SEGMENT_CASE_SQL,
    customer_summary,
    customer_totals,
    order_details,
    with_customer_figures,
)
from storeroom.store import Store


def customer_segments(store: Store) -> DataFrame:
    """Shoppers grouped by live spending segment, by mean lifetime value."""
    summary = customer_summary(store)
    return (summary.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("count"),
                 mean_double("lifetime_value").alias("avg_value"),
                 F.sum("lifetime_value").cast(MONEY_SUM).alias("total_value"),
                 mean_double("total_orders").alias("avg_orders"))
            .orderBy(F.desc("avg_value"), "segment"))


CUSTOMER_SEGMENTS_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL})
SELECT segment, CAST(count(*) AS BIGINT) AS count,
       CAST(sum(lifetime_value) AS DOUBLE) / count(lifetime_value) AS avg_value,
       CAST(sum(lifetime_value) AS DECIMAL(20,2)) AS total_value,
       CAST(sum(total_orders) AS DOUBLE) / count(total_orders) AS avg_orders
FROM s GROUP BY segment ORDER BY avg_value DESC
"""


def customer_behavior(store: Store) -> DataFrame:
    """Means of the stored customer aggregates per stored segment (NULL is a group)."""
    return store.shoppers.groupBy("segment").agg(
        mean_double("total_orders").alias("avg_orders"),
        mean_double("avg_order_value").alias("avg_order_value"),
        mean_double("lifetime_value").alias("avg_lifetime_value"))


CUSTOMER_BEHAVIOR_SQL = """
SELECT segment,
       CAST(sum(total_orders) AS DOUBLE) / nullif(count(total_orders), 0) AS avg_orders,
       CAST(sum(avg_order_value) AS DOUBLE) / nullif(count(avg_order_value), 0) AS avg_order_value,
       CAST(sum(lifetime_value) AS DOUBLE) / nullif(count(lifetime_value), 0) AS avg_lifetime_value
FROM shoppers GROUP BY segment
"""


def customer_stats(store: Store, customer_id: int) -> DataFrame:
    """One shopper's stored record with live totals and segment; no row if unknown.

    Both sides are filtered on the id before the join, so the scan of orders
    reads only that shopper's row groups.
    """
    shopper = store.shoppers.where(F.col("customer_id") == customer_id).select(
        "customer_id", "name", "email", "phone", "blocked")
    totals = customer_totals(store.orders.where(F.col("customer_id") == customer_id))
    joined = shopper.join(totals, "customer_id", "left")
    spent = F.coalesce("amount_sum", F.lit(0).cast(MONEY_SUM))
    return joined.select(
        "customer_id", "name", "email", "phone", "blocked",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        spent.alias("total_spent"),
        F.coalesce(F.try_divide(F.col("amount_sum").cast("double"),
                                F.col("amount_count").cast("double")),
                   F.lit(0.0)).alias("avg_order_value"),
        "last_order_date",
        spend_segment(spent).alias("segment"))


def customer_stats_sql(customer_id: int) -> str:
    return f"""
SELECT c.customer_id, c.name, c.email, c.phone, c.blocked,
       CAST(count(o.order_id) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(20,2)) AS total_spent,
       coalesce(CAST(sum(o.total_amount) AS DOUBLE) / nullif(count(o.total_amount), 0), 0)
           AS avg_order_value,
       max(o.order_date) AS last_order_date,
       {SEGMENT_CASE_SQL.format(v="coalesce(sum(o.total_amount), 0)")} AS segment
FROM shoppers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
WHERE c.customer_id = {int(customer_id)}
GROUP BY c.customer_id, c.name, c.email, c.phone, c.blocked
"""


def _by_spend():
    return (F.desc("lifetime_value"), F.asc("customer_id"))


def customer_list(store: Store) -> DataFrame:
    """Every shopper with live totals and segment, highest spend first, numbered."""
    summary = customer_summary(store)
    ranked = sorted_positions(summary, _by_spend())
    return ranked.select(
        "position", "customer_id", "name", "email", "phone", "blocked", "total_orders",
        "lifetime_value", "last_order_date", "segment").orderBy("position")


CUSTOMER_LIST_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL})
SELECT row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS position,
       customer_id, name, email, phone, blocked, total_orders, lifetime_value,
       last_order_date, segment
FROM s ORDER BY position
"""


def top_customers(store: Store, limit: int = 10) -> DataFrame:
    """The shoppers with the highest all-time live spend (spend above 0)."""
    summary = customer_summary(store).where(F.col("lifetime_value") > 0)
    top = top_positions(summary, _by_spend(), limit)
    return top.select(
        F.col("position").cast("int").alias("position"), "customer_id", "name", "email",
        "phone", "total_orders", "lifetime_value", "avg_order_value",
        "last_order_date").orderBy("position")


def top_customers_sql(limit: int = 10) -> str:
    return f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS INTEGER) AS position,
       customer_id, name, email, phone, total_orders, lifetime_value, avg_order_value,
       last_order_date
FROM s WHERE lifetime_value > 0 ORDER BY lifetime_value DESC, customer_id LIMIT {int(limit)}
"""


def customer_value_ranking(store: Store, limit: int = 10) -> DataFrame:
    """The top spenders with a rank and a three-level value tier."""
    spend = with_customer_figures(store.shoppers, customer_totals(store.orders)).where(
        F.col("lifetime_value") > 0)
    top = top_positions(spend, _by_spend(), limit, out="rank")
    return top.select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "name", "email",
        "lifetime_value", value_tier(F.col("lifetime_value")).alias("tier")).orderBy("rank")


def customer_value_ranking_sql(limit: int = 10) -> str:
    return f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL})
SELECT CAST(row_number() OVER (ORDER BY lifetime_value DESC, customer_id) AS INTEGER) AS rank,
       customer_id, name, email, lifetime_value,
       CASE WHEN lifetime_value > 50000 THEN 'VIP' WHEN lifetime_value > 20000 THEN 'Regular'
            ELSE 'New' END AS tier
FROM s WHERE lifetime_value > 0 ORDER BY lifetime_value DESC, customer_id LIMIT {int(limit)}
"""


def search_customers(store: Store, q: str) -> DataFrame:
    """Shoppers whose name or email contains ``q`` ignoring case, with live totals.

    Only the matching shoppers' orders are aggregated (a semi join first).
    """
    term = q.lower()
    hits = store.shoppers.select("customer_id", "name", "email", "blocked").where(
        F.lower("name").contains(term) | F.lower("email").contains(term))
    orders = store.orders.join(hits.select("customer_id"), "customer_id", "left_semi")
    totals = customer_totals(orders)
    joined = hits.join(totals, "customer_id", "left")
    return joined.select(
        "customer_id", "name", "email",
        F.coalesce("total_orders", F.lit(0)).cast("long").alias("total_orders"),
        F.coalesce("amount_sum", F.lit(0).cast(MONEY_SUM)).alias("lifetime_value"),
        F.when(F.col("blocked"), F.lit("Blocked")).otherwise(F.lit("Active")).alias("status_label"))


def search_customers_sql(q: str) -> str:
    term = q.lower().replace("'", "''")
    return f"""
SELECT c.customer_id, c.name, c.email, CAST(count(o.order_id) AS BIGINT) AS total_orders,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(20,2)) AS lifetime_value,
       CASE WHEN c.blocked THEN 'Blocked' ELSE 'Active' END AS status_label
FROM shoppers c LEFT JOIN shop_orders o ON o.customer_id = c.customer_id
WHERE contains(lower(c.name), '{term}') OR contains(lower(c.email), '{term}')
GROUP BY c.customer_id, c.name, c.email, c.blocked
"""


def customer_orders(store: Store, customer_id: int) -> DataFrame:
    """One customer id's orders from the raw order table, orphan ids included."""
    return (store.orders.where(F.col("customer_id") == customer_id)
            .select("order_id", "order_date", "total_amount", "status"))


def customer_orders_sql(customer_id: int) -> str:
    return f"""
SELECT order_id, order_date, total_amount, status FROM shop_orders
WHERE customer_id = {int(customer_id)}
"""


def customer_history(store: Store, customer_id: int) -> DataFrame:
    """One shopper's order-detail rows with formatted dates and a nested item list.

    The item's price is the order amount (what the shopper paid), unlike the
    order list, which shows the list price.
    """
    o = store.orders.where(F.col("customer_id") == customer_id)
    shopper = store.shoppers.where(F.col("customer_id") == customer_id)
    details = order_details(store.replace(shop_orders=o, shoppers=shopper)).where(
        F.col("customer_id") == customer_id)
    item = F.struct(F.col("product_name").alias("product_name"),
                    F.col("product_category").alias("category"),
                    F.lit(1).alias("qty"),
                    F.col("total_amount").alias("price"))
    items = F.when(is_blank(F.col("product_name")), F.array().cast(
        "array<struct<product_name:string,category:string,qty:int,price:decimal(10,2)>>")
    ).otherwise(F.array(item))
    return (details
            .withColumn("formatted_date", F.date_format("order_date", "yyyy-MM-dd HH:mm"))
            .withColumn("items", items)
            .withColumn("item_count", F.size("items"))
            .orderBy(F.desc("order_date"), "order_id"))


def customer_history_sql(customer_id: int) -> str:
    blank = "p.name IS NULL OR regexp_matches(p.name, '^\\s*$')"
    return f"""
SELECT o.order_id, o.order_date, o.total_amount, o.status, o.shipping_status, o.tracking_number,
       c.customer_id, c.name AS customer_name, c.email AS customer_email, c.phone AS customer_phone,
       p.product_id, p.name AS product_name, p.category AS product_category, p.price AS product_price,
       strftime(o.order_date, '%Y-%m-%d %H:%M') AS formatted_date,
       CASE WHEN {blank} THEN CAST([] AS STRUCT(product_name VARCHAR, category VARCHAR,
                                               qty INTEGER, price DECIMAL(10,2))[])
            ELSE [{{'product_name': p.name, 'category': p.category, 'qty': 1,
                   'price': o.total_amount}}] END AS items,
       CASE WHEN {blank} THEN 0 ELSE 1 END AS item_count
FROM shop_orders o
JOIN shoppers c ON o.customer_id = c.customer_id
LEFT JOIN shop_products p ON o.product_id = p.product_id
WHERE c.customer_id = {int(customer_id)}
"""
