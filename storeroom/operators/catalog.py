"""Catalogue reports: product search and browsing, category figures, best sellers, stock."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.functions.expressions import (
    LOW_STOCK_THRESHOLD,
    MONEY_SUM,
    mean_double,
    ts_lit,
)
from storeroom.functions.sequencing import sorted_positions, top_positions
from storeroom.operators.views import (
    PRODUCT_SALES_SQL,
    product_sales,
    product_totals,
    with_product_figures,
)
from storeroom.store import Store

PRODUCT_COLUMNS = ("product_id", "name", "description", "price", "category",
                   "quantityavailable", "seller_id")


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def search_products(store: Store, q: str | None = None, category: str | None = None,
                    min_price=None, max_price=None, in_stock: bool | None = None) -> DataFrame:
    """Products matching every filter given, highest product id first.

    ``q`` is a case-blind ``LIKE '%q%'`` on name or description (so ``%`` and
    ``_`` in it are wildcards); ``category`` compares lower-cased and untrimmed;
    price bounds are inclusive; ``in_stock`` True means stock above 0, False
    exactly 0 (negative stock matches neither).
    """
    df = store.products
    if q:
        pattern = f"%{q}%"
        df = df.where(F.col("name").ilike(pattern) | F.col("description").ilike(pattern))
    if category:
        df = df.where(F.lower("category") == category.lower())
    if min_price is not None:
        df = df.where(F.col("price") >= F.lit(min_price))
    if max_price is not None:
        df = df.where(F.col("price") <= F.lit(max_price))
    if in_stock is True:
        df = df.where(F.col("quantityavailable") > 0)
    elif in_stock is False:
        df = df.where(F.col("quantityavailable") == 0)
    return df.select(*PRODUCT_COLUMNS).orderBy(F.desc("product_id"))


def search_products_sql(q=None, category=None, min_price=None, max_price=None,
                        in_stock=None) -> str:
    where = ["TRUE"]
    if q:
        where.append(f"(name ILIKE {_sql_text('%' + q + '%')} "
                     f"OR description ILIKE {_sql_text('%' + q + '%')})")
    if category:
        where.append(f"lower(category) = {_sql_text(category.lower())}")
    if min_price is not None:
        where.append(f"price >= {min_price}")
    if max_price is not None:
        where.append(f"price <= {max_price}")
    if in_stock is True:
        where.append("quantityavailable > 0")
    elif in_stock is False:
        where.append("quantityavailable = 0")
    return (f"SELECT {', '.join(PRODUCT_COLUMNS)} FROM shop_products WHERE "
            + " AND ".join(where) + " ORDER BY product_id DESC")


# Sort orders of catalogue browsing; text sorts compare with the UNICODE collation
# (locale-style ordering), every sort puts NULLs last and breaks ties by product id.
BROWSE_SORTS = {
    "name-asc": lambda: [F.asc_nulls_last(F.collate("name", "UNICODE"))],
    "name-desc": lambda: [F.desc_nulls_last(F.collate("name", "UNICODE"))],
    "price-asc": lambda: [F.asc_nulls_last("price")],
    "price-desc": lambda: [F.desc_nulls_last("price")],
    "stock-asc": lambda: [F.asc_nulls_last("quantityavailable")],
    "stock-desc": lambda: [F.desc_nulls_last("quantityavailable")],
    "category": lambda: [F.asc_nulls_last(F.collate("category", "UNICODE"))],
}


def browse_products(store: Store, q: str = "", category: str = "all",
                    sort: str = "name-asc") -> DataFrame:
    """Catalogue browsing: literal case-blind substring of name or category,
    optional exact category, one of the sorts in :data:`BROWSE_SORTS`."""
    if sort not in BROWSE_SORTS:
        raise ValueError(f"unknown sort {sort!r}; one of {sorted(BROWSE_SORTS)}")
    df = store.products
    if q:
        term = q.lower()
        df = df.where(F.lower("name").contains(term) | F.lower("category").contains(term))
    if category and category != "all":
        df = df.where(F.col("category") == category)
    order = [*BROWSE_SORTS[sort](), F.asc("product_id")]
    ranked = sorted_positions(df, order)
    return ranked.select("position", "product_id", "name", "category", "price",
                         "quantityavailable").orderBy("position")


def browse_products_sql(q: str = "", category: str = "all", sort: str = "price-desc") -> str:
    orders = {"price-desc": "price DESC NULLS LAST", "price-asc": "price ASC NULLS LAST",
              "stock-asc": "quantityavailable ASC NULLS LAST",
              "stock-desc": "quantityavailable DESC NULLS LAST"}
    where = ["TRUE"]
    if q:
        t = _sql_text(q.lower())
        where.append(f"(contains(lower(name), {t}) OR contains(lower(category), {t}))")
    if category and category != "all":
        where.append(f"category = {_sql_text(category)}")
    return f"""
SELECT row_number() OVER (ORDER BY {orders[sort]}, product_id) AS position,
       product_id, name, category, price, quantityavailable
FROM shop_products WHERE {' AND '.join(where)} ORDER BY position
"""


def category_products(store: Store, category: str) -> DataFrame:
    """Products whose lower-cased category equals ``category`` lower-cased (untrimmed)."""
    return store.products.where(F.lower("category") == category.lower()).select(*PRODUCT_COLUMNS)


def category_products_sql(category: str) -> str:
    return (f"SELECT {', '.join(PRODUCT_COLUMNS)} FROM shop_products "
            f"WHERE lower(category) = {_sql_text(category.lower())}")


def category_stats(store: Store) -> DataFrame:
    """Per exact category value: product count, total stock, mean price, out of stock."""
    return (store.products.groupBy("category")
            .agg(F.count(F.lit(1)).alias("product_count"),
                 F.sum("quantityavailable").cast("long").alias("total_stock"),
                 mean_double("price").alias("avg_price"),
                 F.count_if(F.col("quantityavailable") == 0).alias("out_of_stock"))
            .orderBy(F.desc("product_count"), F.asc_nulls_last("category")))


CATEGORY_STATS_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS product_count,
       CAST(sum(quantityavailable) AS BIGINT) AS total_stock,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price,
       CAST(count(*) FILTER (WHERE quantityavailable = 0) AS BIGINT) AS out_of_stock
FROM shop_products GROUP BY category ORDER BY product_count DESC, category
"""


def category_performance(store: Store) -> DataFrame:
    """Per category over product sales: products, stock, out of stock, units sold,
    revenue and mean list price; unsold categories are kept."""
    sales = product_sales(store)
    return (sales.groupBy("category")
            .agg(F.count(F.lit(1)).alias("total_products"),
                 F.sum("quantityavailable").cast("long").alias("total_stock"),
                 F.count_if(F.col("quantityavailable") == 0).alias("out_of_stock"),
                 F.sum("total_orders").cast("long").alias("total_sold"),
                 F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
                 mean_double("price").alias("avg_price"))
            .orderBy(F.desc("revenue"), F.asc_nulls_last("category")))


CATEGORY_PERFORMANCE_SQL = f"""
WITH s AS ({PRODUCT_SALES_SQL})
SELECT category, CAST(count(DISTINCT product_id) AS BIGINT) AS total_products,
       CAST(sum(quantityavailable) AS BIGINT) AS total_stock,
       CAST(count(*) FILTER (WHERE quantityavailable = 0) AS BIGINT) AS out_of_stock,
       CAST(sum(total_orders) AS BIGINT) AS total_sold,
       CAST(coalesce(sum(total_revenue), 0) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM s GROUP BY category ORDER BY revenue DESC, category
"""


def distinct_categories(store: Store) -> DataFrame:
    """The distinct exact category values (NULL once, if present)."""
    return store.products.select("category").distinct()


DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM shop_products"


def best_sellers(store: Store, limit: int = 10) -> DataFrame:
    """The products with the most orders, by product id (names may repeat), ranked."""
    counts = product_totals(store.orders).select("product_id",
                                                 F.col("total_orders").alias("total_qty"))
    named = counts.join(store.products.select("product_id", "name"), "product_id")
    top = top_positions(named, (F.desc("total_qty"), F.asc("product_id")), limit, out="rank")
    return top.select(F.col("rank").cast("int").alias("rank"), "product_id", "name",
                      "total_qty").orderBy("rank")


def best_sellers_sql(limit: int = 10) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, p.product_id) AS INTEGER) AS rank,
       p.product_id, p.name, CAST(count(*) AS BIGINT) AS total_qty
FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
GROUP BY p.product_id, p.name ORDER BY total_qty DESC, p.product_id LIMIT {int(limit)}
"""


def top_products(store: Store, limit: int = 10) -> DataFrame:
    """The products with the most orders, unsold products counting 0, with revenue."""
    sales = with_product_figures(store.products, product_totals(store.orders))
    top = top_positions(sales, (F.desc("total_orders"), F.asc("product_id")), limit)
    return top.select(
        F.col("position").cast("int").alias("position"), "product_id", "name", "category",
        "price", "quantityavailable", F.col("total_orders").alias("total_sold"),
        "total_revenue").orderBy("position")


def top_products_sql(limit: int = 10) -> str:
    return f"""
WITH s AS ({PRODUCT_SALES_SQL})
SELECT CAST(row_number() OVER (ORDER BY total_orders DESC, product_id) AS INTEGER) AS position,
       product_id, name, category, price, quantityavailable, total_orders AS total_sold,
       total_revenue
FROM s ORDER BY total_orders DESC, product_id LIMIT {int(limit)}
"""


def low_stock(store: Store, threshold: int = LOW_STOCK_THRESHOLD, limit: int = 20) -> DataFrame:
    """The lowest-stock products at or below ``threshold``, with a severity band:
    out (0), critical (any other stock up to 5, negatives included), low."""
    low = store.products.where(F.col("quantityavailable") <= threshold)
    top = top_positions(low, (F.asc("quantityavailable"), F.asc("product_id")), limit)
    qty = F.col("quantityavailable")
    severity = F.when(qty == 0, "out").when(qty <= 5, "critical").otherwise("low")
    return top.select(F.col("position").cast("int").alias("position"), "product_id", "name",
                      "category", "quantityavailable", "price",
                      severity.alias("severity")).orderBy("position")


def low_stock_sql(threshold: int = LOW_STOCK_THRESHOLD, limit: int = 20) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY quantityavailable, product_id) AS INTEGER) AS position,
       product_id, name, category, quantityavailable, price,
       CASE WHEN quantityavailable = 0 THEN 'out' WHEN quantityavailable <= 5 THEN 'critical'
            ELSE 'low' END AS severity
FROM shop_products WHERE quantityavailable <= {int(threshold)}
ORDER BY quantityavailable, product_id LIMIT {int(limit)}
"""


def product_analytics(store: Store, product_id: int) -> DataFrame:
    """One product's sales figures; no row if the product does not exist."""
    product = store.products.where(F.col("product_id") == product_id)
    orders = store.orders.where(F.col("product_id") == product_id)
    return with_product_figures(product, product_totals(orders))


def product_analytics_sql(product_id: int) -> str:
    return f"SELECT * FROM ({PRODUCT_SALES_SQL}) WHERE product_id = {int(product_id)}"


def negative_stock(store: Store) -> DataFrame:
    """Products whose stock is below zero."""
    return store.products.where(F.col("quantityavailable") < 0).select(
        "product_id", "name", "quantityavailable")


NEGATIVE_STOCK_SQL = """
SELECT product_id, name, quantityavailable FROM shop_products WHERE quantityavailable < 0
"""


def products_with_seller(store: Store) -> DataFrame:
    """Every product with its seller's name, '-' when there is none."""
    sellers = store.sellers.select(F.col("id").alias("seller_id"),
                                   F.col("name").alias("seller_name"))
    joined = store.products.join(sellers, "seller_id", "left")
    return joined.select(*PRODUCT_COLUMNS,
                         F.coalesce("seller_name", F.lit("-")).alias("seller_name"))


PRODUCTS_WITH_SELLER_SQL = """
SELECT p.*, coalesce(s.name, '-') AS seller_name
FROM shop_products p LEFT JOIN sellers s ON p.seller_id = s.id
"""


def restock_plan(store: Store, as_of: datetime, history_days: int = 90,
                 cover_days: int = 30) -> DataFrame:
    """Products whose stock won't last ``cover_days`` at their recent rate of sale.

    Units that came back (status Cancelled or shipping status Returned, exactly) don't count as
    sold.  Negative stock is owed to buyers and adds to the quantity to order.
    """
    back = (F.coalesce(F.col("status") == "Cancelled", F.lit(False))
            | F.coalesce(F.col("shipping_status") == "Returned", F.lit(False)))
    sold = (store.orders.where(
        (F.col("order_date") >= ts_lit(as_of - timedelta(days=history_days)))
        & (F.col("order_date") < ts_lit(as_of)) & ~back & F.col("product_id").isNotNull())
        .groupBy("product_id").agg(F.count(F.lit(1)).alias("sold")))
    needed = F.expr(f"(sold * {cover_days} + {history_days - 1}) div {history_days}")
    return (store.products.join(sold, "product_id", "left").na.fill(0, ["sold"])
            .withColumn("order_quantity", needed - F.col("quantityavailable"))
            .where(F.col("order_quantity") > 0)
            .select("product_id", "name", "quantityavailable", "sold", "order_quantity"))


def restock_plan_sql(as_of: datetime, history_days: int = 90, cover_days: int = 30) -> str:
    return f"""
SELECT product_id, name, quantityavailable, sold,
       CAST(ceil(sold * {cover_days} / {history_days}) AS BIGINT) - quantityavailable
           AS order_quantity
FROM (SELECT p.*, (SELECT count(*) FROM shop_orders o WHERE o.product_id = p.product_id
                   AND o.order_date >= TIMESTAMP '{as_of}' - INTERVAL {history_days} DAY
                   AND o.order_date < TIMESTAMP '{as_of}'
                   AND o.status IS DISTINCT FROM 'Cancelled'
                   AND o.shipping_status IS DISTINCT FROM 'Returned') AS sold
      FROM shop_products p)
WHERE quantityavailable < ceil(sold * {cover_days} / {history_days})
"""


def product_ratings(store: Store) -> DataFrame:
    """Number, mean and spread of each product's approved ratings from 1 to 5.

    Of several ratings by one customer the latest counts, so double submissions count once.
    """
    counted = store["product_reviews"].where(
        (F.lower("status") == "approved") & F.col("rating").between(1, 5))
    alone = F.when(F.col("customer_id").isNull(), F.col("review_id"))  # never one customer's
    latest = counted.groupBy("product_id", "customer_id", alone.alias("_alone")).agg(
        F.max_by("rating", F.struct("created_at", "review_id")).alias("rating"))
    stars = [F.count_if(F.col("rating") == n).alias(f"stars_{n}") for n in range(1, 6)]
    spread = latest.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"), *stars)
    zero = ["ratings", *(f"stars_{n}" for n in range(1, 6))]
    return (store.products.select("product_id").join(spread, "product_id", "left")
            .na.fill(0, zero))


PRODUCT_RATINGS_SQL = """
WITH r AS (
    SELECT product_id, rating FROM product_reviews
    WHERE lower(status) = 'approved' AND rating BETWEEN 1 AND 5
    QUALIFY customer_id IS NULL OR row_number() OVER (
        PARTITION BY product_id, customer_id ORDER BY created_at DESC, review_id DESC) = 1)
SELECT p.product_id, count(rating) AS ratings, avg(rating) AS mean_rating,
       count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
       count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
       count(*) FILTER (rating = 5) AS stars_5
FROM shop_products p LEFT JOIN r ON r.product_id = p.product_id GROUP BY p.product_id
"""
