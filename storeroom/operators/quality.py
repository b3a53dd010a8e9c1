"""Data-quality checks: dangling references, negative stock, table sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.schemas import STORE_TABLES
from storeroom.store import Store, open_table


def orphaned_products(store: Store) -> DataFrame:
    """Products naming a seller id (0 included) that no seller has."""
    return (store.products.where(F.col("seller_id").isNotNull())
            .join(store.sellers.select(F.col("id").alias("seller_id")), "seller_id", "left_anti")
            .select("product_id", "name"))


ORPHANED_PRODUCTS_SQL = """
SELECT product_id, name FROM shop_products p
WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.id = p.seller_id)
"""


def orphaned_orders(store: Store) -> DataFrame:
    """Orders naming a customer id that no shopper has."""
    return (store.orders.where(F.col("customer_id").isNotNull())
            .join(store.shoppers.select("customer_id"), "customer_id", "left_anti")
            .select("order_id"))


ORPHANED_ORDERS_SQL = """
SELECT order_id FROM shop_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shoppers c WHERE c.customer_id = o.customer_id)
"""

# The three integrity checks and the message each reports.
HEALTH_CHECKS = (
    ("orphaned_products", "Found {n} products with invalid seller references"),
    ("orphaned_orders", "Found {n} orders with invalid customer references"),
    ("negative_stock", "Found {n} products with negative stock"),
)


def offending_keys(store: Store) -> DataFrame:
    """Long form ``(type, key)`` of every row each check finds."""
    return (orphaned_products(store).select(F.lit("orphaned_products").alias("type"),
                                            F.col("product_id").alias("key"))
            .unionByName(orphaned_orders(store).select(F.lit("orphaned_orders").alias("type"),
                                                       F.col("order_id").alias("key")))
            .unionByName(store.products.where(F.col("quantityavailable") < 0).select(
                F.lit("negative_stock").alias("type"), F.col("product_id").alias("key"))))


def data_health_check(found: DataFrame) -> DataFrame:
    """One row ``(type, message, count)`` per check with offending keys; none means healthy."""
    counts = found.groupBy("type").agg(F.count(F.lit(1)).alias("count"))
    message = None
    for name, text in HEALTH_CHECKS:
        head, tail = text.split("{n}")
        value = F.concat(F.lit(head), F.col("count").cast("string"), F.lit(tail))
        message = (F.when(F.col("type") == name, value) if message is None
                   else message.when(F.col("type") == name, value))
    return counts.where(F.col("count") > 0).select("type", message.alias("message"), "count")


def health_status(checks: DataFrame) -> DataFrame:
    """One row ``status``: 'healthy' when no check finds rows, else 'issues_found'."""
    return checks.agg(F.when(F.count(F.lit(1)) > 0, "issues_found").otherwise("healthy")
                      .alias("status"))


DATA_HEALTH_CHECK_SQL = """
WITH c AS (
  SELECT 'orphaned_products' AS type, count(*) AS n FROM shop_products p
  WHERE seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers s WHERE s.id = p.seller_id)
  UNION ALL
  SELECT 'orphaned_orders', count(*) FROM shop_orders o
  WHERE customer_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = o.customer_id)
  UNION ALL
  SELECT 'negative_stock', count(*) FROM shop_products WHERE quantityavailable < 0)
SELECT type,
       CASE type WHEN 'orphaned_products' THEN 'Found ' || n || ' products with invalid seller references'
                 WHEN 'orphaned_orders' THEN 'Found ' || n || ' orders with invalid customer references'
                 ELSE 'Found ' || n || ' products with negative stock' END AS message,
       CAST(n AS BIGINT) AS count
FROM c WHERE n > 0
"""


def table_statistics(spark: SparkSession, folder: str,
                     tables=STORE_TABLES) -> DataFrame:
    """Per table of a store folder: exact row count and stored size in MB, largest first.

    One scan per table reads only file metadata columns: rows are counted per
    file and each file's size is taken once.
    """
    parts = []
    for name in tables:
        raw = open_table(spark, folder, name)
        per_file = raw.groupBy(F.col("_metadata.file_path").alias("file")).agg(
            F.count(F.lit(1)).alias("rows"), F.max("_metadata.file_size").alias("bytes"))
        parts.append(per_file.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes")))
    stats = reduce(DataFrame.unionByName, parts)
    return (stats.select("table_name", "row_count",
                         F.round(F.col("bytes") / F.lit(1048576.0), 2).alias("size_mb"))
            .orderBy(F.desc("size_mb"), "table_name"))


def duplicate_checkout_payments(store: Store) -> DataFrame:
    """Counter-checkout payments charged more than once for the same order.

    A counter payment has a payment method.  Payments of one order with the same
    amount and payment date are one charge taken several times (under new
    payment ids).  One row per such group: ``order_id, amount, payment_date,
    charges, first_payment_id, last_payment_id, overcharged`` (amount times the
    extra charges).  Grouping, not pairing, so a much-repeated charge costs one
    aggregate row.
    """
    counter = store["payments"].where(F.col("payment_method").isNotNull())
    groups = counter.groupBy("order_id", "amount", "payment_date").agg(
        F.count(F.lit(1)).alias("charges"), F.min("payment_id").alias("first_payment_id"),
        F.max("payment_id").alias("last_payment_id"))
    return groups.where(F.col("charges") > 1).select(
        "order_id", "amount", "payment_date", "charges", "first_payment_id", "last_payment_id",
        (F.col("amount") * (F.col("charges") - 1)).cast("decimal(20,2)").alias("overcharged"))


DUPLICATE_CHECKOUT_PAYMENTS_SQL = """
SELECT order_id, amount, payment_date, CAST(count(*) AS BIGINT) AS charges,
       min(payment_id) AS first_payment_id, max(payment_id) AS last_payment_id,
       CAST(amount * (count(*) - 1) AS DECIMAL(20,2)) AS overcharged
FROM payments WHERE payment_method IS NOT NULL
GROUP BY order_id, amount, payment_date HAVING count(*) > 1
"""


def review_double_submissions(store: Store) -> DataFrame:
    """Reviews submitted more than once: same product, customer, rating and comment.

    One row per repeated content: ``product_id, customer_id, rating,
    first_review_id, submissions, first_at, last_at``.  NULL fields compare
    equal here, as a repeated empty review is a repeat too.
    """
    reviews = store["product_reviews"]
    groups = reviews.groupBy("product_id", "customer_id", "rating", "comment").agg(
        F.count(F.lit(1)).alias("submissions"), F.min("review_id").alias("first_review_id"),
        F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"))
    return groups.where(F.col("submissions") > 1).select(
        "product_id", "customer_id", "rating", "first_review_id", "submissions", "first_at",
        "last_at")


REVIEW_DOUBLE_SUBMISSIONS_SQL = """
SELECT product_id, customer_id, rating, min(review_id) AS first_review_id,
       CAST(count(*) AS BIGINT) AS submissions, min(created_at) AS first_at,
       max(created_at) AS last_at
FROM product_reviews GROUP BY product_id, customer_id, rating, comment HAVING count(*) > 1
"""


def refund_reconciliation(store: Store) -> DataFrame:
    """Refund payments per order against what approved returns owe.

    Per order with a refund payment (type exactly 'refund') or a return whose
    status is Approved or Refunded: ``order_id, refund_due`` (sum of those
    returns' refund amounts), ``approved_returns``, ``refunded`` (sum of refund
    payments), ``refund_payments``, ``order_amount`` and ``issue``: the first of
    ``over_order_amount`` (refunded more than the order cost),
    ``extra_payments`` (more refund payments than approved returns),
    ``short_paid`` (refunded less than due), else ``ok``.
    """
    paid = (store["payments"].where(F.col("payment_type") == "refund").groupBy("order_id")
            .agg(F.sum("amount").cast("decimal(20,2)").alias("refunded"),
                 F.count(F.lit(1)).alias("refund_payments")))
    due = (store["return_requests"].where(F.col("status").isin("Approved", "Refunded"))
           .groupBy("order_id")
           .agg(F.sum("refund_amount").cast("decimal(20,2)").alias("refund_due"),
                F.count(F.lit(1)).alias("approved_returns")))
    both = due.join(paid, "order_id", "full").join(
        store.orders.select("order_id", F.col("total_amount").alias("order_amount")),
        "order_id", "left")
    refunded = F.coalesce("refunded", F.lit(0))
    issue = (F.when(refunded > F.col("order_amount"), F.lit("over_order_amount"))
             .when(F.coalesce("refund_payments", F.lit(0))
                   > F.coalesce("approved_returns", F.lit(0)), F.lit("extra_payments"))
             .when(refunded < F.coalesce("refund_due", F.lit(0)), F.lit("short_paid"))
             .otherwise(F.lit("ok")))
    return both.select(
        "order_id", "refund_due", F.coalesce("approved_returns", F.lit(0)).alias("approved_returns"),
        "refunded", F.coalesce("refund_payments", F.lit(0)).alias("refund_payments"),
        "order_amount", issue.alias("issue"))


REFUND_RECONCILIATION_SQL = """
WITH paid AS (SELECT order_id, CAST(sum(amount) AS DECIMAL(20,2)) AS refunded,
                     count(*) AS refund_payments
              FROM payments WHERE payment_type = 'refund' GROUP BY order_id),
due AS (SELECT order_id, CAST(sum(refund_amount) AS DECIMAL(20,2)) AS refund_due,
               count(*) AS approved_returns
        FROM return_requests WHERE status IN ('Approved', 'Refunded') GROUP BY order_id),
b AS (SELECT coalesce(d.order_id, p.order_id) AS order_id, d.refund_due,
             CAST(coalesce(d.approved_returns, 0) AS BIGINT) AS approved_returns, p.refunded,
             CAST(coalesce(p.refund_payments, 0) AS BIGINT) AS refund_payments
      FROM due d FULL JOIN paid p ON d.order_id = p.order_id)
SELECT b.*, o.total_amount AS order_amount,
       CASE WHEN coalesce(refunded, 0) > o.total_amount THEN 'over_order_amount'
            WHEN refund_payments > approved_returns THEN 'extra_payments'
            WHEN coalesce(refunded, 0) < coalesce(refund_due, 0) THEN 'short_paid'
            ELSE 'ok' END AS issue
FROM b LEFT JOIN shop_orders o ON o.order_id = b.order_id
"""
