"""Order, return, review and alert listings with their parents' names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.functions.expressions import is_blank
from storeroom.functions.sequencing import top_positions
from storeroom.operators.views import order_details
from storeroom.store import Store

ORDER_ITEM_TYPE = "array<struct<name:string,category:string,qty:int,price:decimal(10,2)>>"


def order_list(store: Store) -> DataFrame:
    """Order-detail rows plus a ``yyyy-MM-dd`` date and a list of at most one item.

    The item carries the product's list price; it is absent when the product id
    or name is missing or the name is blank.
    """
    details = order_details(store)
    item = F.struct(F.col("product_name").alias("name"),
                    F.col("product_category").alias("category"),
                    F.lit(1).alias("qty"), F.col("product_price").alias("price"))
    has_item = F.col("product_id").isNotNull() & ~is_blank(F.col("product_name"))
    return (details
            .withColumn("date", F.date_format("order_date", "yyyy-MM-dd"))
            .withColumn("items", F.when(has_item, F.array(item))
                        .otherwise(F.array().cast(ORDER_ITEM_TYPE)))
            .orderBy(F.desc("order_date"), "order_id"))


def filter_orders(store: Store, status: str = "all") -> DataFrame:
    """Orders with exactly ``status`` (all when 'all'), with buyer and product names."""
    o = store.orders
    if status != "all":
        o = o.where(F.col("status") == status)
    c = store.shoppers.select(F.col("customer_id").alias("c_id"),
                              F.col("name").alias("customer_name"))
    p = store.products.select(F.col("product_id").alias("p_id"),
                              F.col("name").alias("product_name"))
    joined = (o.join(c, o["customer_id"] == c["c_id"], "left")
              .join(p, o["product_id"] == p["p_id"], "left"))
    return joined.select(
        "order_id", "order_date", F.date_format("order_date", "yyyy-MM-dd").alias("date"),
        "status", "total_amount", "customer_name", "product_name").orderBy(F.desc("order_id"))


def filter_orders_sql(status: str) -> str:
    s = status.replace("'", "''")
    return f"""
SELECT o.order_id, o.order_date, strftime(o.order_date, '%Y-%m-%d') AS date, o.status,
       o.total_amount, c.name AS customer_name, p.name AS product_name
FROM shop_orders o LEFT JOIN shoppers c ON o.customer_id = c.customer_id
LEFT JOIN shop_products p ON o.product_id = p.product_id
WHERE o.status = '{s}' ORDER BY o.order_id DESC
"""


def _newest():
    return (F.desc("order_date"), F.asc("order_id"))


def _dims_for(top: DataFrame, store: Store):
    """Shoppers and products named by a top-k slice of orders.

    The slice has at most ``limit`` rows, so broadcasting its ids is safe; each
    dimension is reduced by a semi join before it meets the slice, instead of
    being broadcast or shuffled whole.
    """
    ids = F.broadcast(top.select("customer_id", "product_id"))
    shoppers = store.shoppers.join(ids.select("customer_id").distinct(), "customer_id",
                                   "left_semi")
    products = store.products.join(ids.select("product_id").distinct(), "product_id",
                                   "left_semi")
    return shoppers, products


def recent_orders(store: Store, limit: int = 20) -> DataFrame:
    """The newest orders (later-dated rows count as newest) with full details.

    The top-k runs once on the order table alone (checkpointed: at most
    ``limit`` rows); only those rows reach the joins.
    """
    newest = top_positions(store.orders, _newest(), limit).checkpoint()
    shoppers, products = _dims_for(newest, store)
    details = order_details(store.replace(shop_orders=newest.drop("position"),
                                          shoppers=shoppers, shop_products=products))
    positions = newest.select(F.col("order_id").alias("_oid"), "position")
    return (details.join(F.broadcast(positions), details["order_id"] == positions["_oid"])
            .select(F.col("position").cast("int").alias("position"), "order_id", "order_date",
                    "total_amount", "status", "shipping_status", "tracking_number",
                    "customer_id", "customer_name", "customer_email", "customer_phone",
                    "product_id", "product_name", "product_category", "product_price",
                    F.date_format("order_date", "yyyy-MM-dd HH:mm").alias("formatted_date"))
            .orderBy("position"))


def pending_orders(store: Store, limit: int = 20) -> DataFrame:
    """The newest orders with status exactly Pending, with the buyer's name and email."""
    pending = store.orders.where(F.col("status") == "Pending")
    newest = top_positions(pending, _newest(), limit).checkpoint()
    shoppers, _ = _dims_for(newest, store)
    c = shoppers.select(F.col("customer_id").alias("c_id"),
                              F.col("name").alias("customer_name"),
                              F.col("email").alias("customer_email"))
    joined = newest.join(c, newest["customer_id"] == c["c_id"], "left")
    return joined.select(
        F.col("position").cast("int").alias("position"), "order_id", "customer_id",
        "product_id", "order_date", "total_amount", "shipping_status", "customer_name",
        "customer_email",
        F.date_format("order_date", "yyyy-MM-dd HH:mm").alias("formatted_date")
    ).orderBy("position")


def pending_orders_sql(limit: int = 20) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY o.order_date DESC, o.order_id) AS INTEGER) AS position,
       o.order_id, o.customer_id, o.product_id, o.order_date, o.total_amount, o.shipping_status,
       c.name AS customer_name, c.email AS customer_email,
       strftime(o.order_date, '%Y-%m-%d %H:%M') AS formatted_date
FROM shop_orders o LEFT JOIN shoppers c ON o.customer_id = c.customer_id
WHERE o.status = 'Pending' ORDER BY o.order_date DESC, o.order_id LIMIT {int(limit)}
"""


def returns_list(store: Store, status: str = "all") -> DataFrame:
    """Returns matched on their own order, customer and product ids, newest first.

    A return missing any of the three parents is dropped.
    """
    r = store["return_requests"]
    if status != "all":
        r = r.where(F.col("status") == status)
    o = store.orders.select(F.col("order_id").alias("o_id"), "order_date")
    c = store.shoppers.select(F.col("customer_id").alias("c_id"),
                              F.col("name").alias("customer_name"))
    p = store.products.select(F.col("product_id").alias("p_id"),
                              F.col("name").alias("product_name"))
    joined = (r.join(o, r["order_id"] == o["o_id"])
              .join(c, r["customer_id"] == c["c_id"])
              .join(p, r["product_id"] == p["p_id"]))
    return joined.select(*[r[name] for name in r.columns], "order_date", "customer_name",
                         "product_name").orderBy(F.desc("created_at"), "id")


def returns_list_sql(status: str = "all") -> str:
    where = "" if status == "all" else f"WHERE r.status = '{status}'"
    return f"""
SELECT r.*, o.order_date, c.name AS customer_name, p.name AS product_name
FROM return_requests r JOIN shop_orders o ON r.order_id = o.order_id
JOIN shoppers c ON r.customer_id = c.customer_id
JOIN shop_products p ON r.product_id = p.product_id {where}
"""


def reviews_list(store: Store, product_id: int | None = None, status: str = "all") -> DataFrame:
    """Reviews with product and customer names and a review date, newest first.

    A review whose product or customer is missing is dropped; double submissions
    stay separate rows.
    """
    rv = store["product_reviews"]
    if product_id is not None:
        rv = rv.where(F.col("product_id") == product_id)
    if status != "all":
        rv = rv.where(F.col("status") == status)
    p = store.products.select(F.col("product_id").alias("p_id"),
                              F.col("name").alias("product_name"))
    c = store.shoppers.select(F.col("customer_id").alias("c_id"),
                              F.col("name").alias("customer_name"))
    joined = rv.join(p, rv["product_id"] == p["p_id"]).join(c, rv["customer_id"] == c["c_id"])
    return joined.select(*[rv[name] for name in rv.columns], "product_name", "customer_name",
                         F.date_format("created_at", "yyyy-MM-dd").alias("review_date")
                         ).orderBy(F.desc("created_at"), "review_id")


REVIEWS_LIST_SQL = """
SELECT r.*, p.name AS product_name, c.name AS customer_name,
       strftime(r.created_at, '%Y-%m-%d') AS review_date
FROM product_reviews r JOIN shop_products p ON r.product_id = p.product_id
JOIN shoppers c ON r.customer_id = c.customer_id
"""


def pending_inventory_alerts(store: Store) -> DataFrame:
    """Alerts with status exactly 'pending' for existing products, newest first.

    Repeated alert rows stay repeated.
    """
    a = store["inventory_alerts"].where(F.col("alert_status") == "pending")
    p = store.products.select(F.col("product_id").alias("p_id"),
                              F.col("name").alias("product_name"))
    return (a.join(p, a["product_id"] == p["p_id"])
            .select("product_id", "alert_type", "alert_status", "created_at", "product_name")
            .orderBy(F.desc("created_at")))


PENDING_INVENTORY_ALERTS_SQL = """
SELECT a.product_id, a.alert_type, a.alert_status, a.created_at, p.name AS product_name
FROM inventory_alerts a JOIN shop_products p ON a.product_id = p.product_id
WHERE a.alert_status = 'pending'
"""
