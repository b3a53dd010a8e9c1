"""Billing run: one invoice per order, rendered as HTML.

Bill-to details come from the shopper matched on the order's customer id, the
single line from the product matched on its product id, priced at the order
amount (what was charged, not the list price).  Amounts are shown in rupees
with comma thousands separators.  Every text placed in the HTML is escaped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeroom.functions.expressions import html_escape, rupees
from storeroom.store import Store


def invoice_lines(store: Store, order_ids: DataFrame | None = None) -> DataFrame:
    """One invoice row per order (all orders, or those in ``order_ids``)."""
    o = store.orders
    if order_ids is not None:
        o = o.join(order_ids.select("order_id"), "order_id", "left_semi")
    c = store.shoppers.select(F.col("customer_id").alias("c_id"),
                              F.col("name").alias("bill_to_name"),
                              F.col("email").alias("bill_to_email"),
                              F.col("phone").alias("bill_to_phone"))
    p = store.products.select(F.col("product_id").alias("p_id"),
                              F.col("name").alias("item_name"),
                              F.col("category").alias("item_category"))
    joined = (o.join(c, o["customer_id"] == c["c_id"], "left")
              .join(p, o["product_id"] == p["p_id"], "left"))
    matched = F.col("p_id").isNotNull()
    return joined.select(
        "order_id", "bill_to_name", "bill_to_email", "bill_to_phone",
        F.date_format("order_date", "yyyy-MM-dd HH:mm").alias("invoice_date"), "status",
        "item_name", "item_category",
        F.when(matched, F.lit(1)).cast("int").alias("quantity"),
        F.when(matched, F.col("total_amount")).alias("unit_price"),
        F.when(matched, F.col("total_amount")).alias("line_total"),
        F.col("total_amount").alias("grand_total"),
        rupees(F.col("total_amount")).alias("grand_total_text"))


def _cell(col: str) -> F.Column:
    return F.coalesce(html_escape(F.col(col).cast("string")), F.lit(""))


def render_html(lines: DataFrame) -> DataFrame:
    """Add ``html``: a self-contained invoice page per row (texts escaped)."""
    line_row = F.when(
        F.col("quantity").isNotNull(),
        F.concat(F.lit("<tr><td>"), _cell("item_name"), F.lit("</td><td>"),
                 _cell("item_category"), F.lit("</td><td>1</td><td>"),
                 html_escape(rupees(F.col("unit_price"))), F.lit("</td><td>"),
                 html_escape(rupees(F.col("line_total"))), F.lit("</td></tr>"))
    ).otherwise(F.lit(""))
    html = F.concat(
        F.lit("<!DOCTYPE html><html><head><meta charset=\"utf-8\"><title>Invoice #"),
        F.col("order_id").cast("string"), F.lit("</title></head><body><h1>Invoice #"),
        F.col("order_id").cast("string"), F.lit("</h1><p>Date: "), _cell("invoice_date"),
        F.lit("<br>Status: "), _cell("status"), F.lit("</p><h2>Bill to</h2><p>"),
        _cell("bill_to_name"), F.lit("<br>"), _cell("bill_to_email"), F.lit("<br>"),
        _cell("bill_to_phone"),
        F.lit("</p><table><tr><th>Item</th><th>Category</th><th>Qty</th><th>Price</th>"
              "<th>Total</th></tr>"), line_row,
        F.lit("</table><p>Grand total: "), F.coalesce(html_escape(F.col("grand_total_text")),
                                                     F.lit("")),
        F.lit("</p></body></html>"))
    return lines.withColumn("html", html)


def render_invoices(store: Store, path: str, order_ids: DataFrame | None = None) -> DataFrame:
    """Write ``(order_id, html)`` for every invoice under ``path`` (Parquet) and
    return the invoice rows."""
    lines = invoice_lines(store, order_ids)
    render_html(lines).select("order_id", "html").write.mode("errorifexists").parquet(path)
    return lines
