"""Merging shopper accounts that belong to one person."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storeroom.functions.expressions import spend_segment
from storeroom.operators.rules import RuleResult, refresh_customer_totals
from storeroom.schemas import TABLE_KEY
from storeroom.store import Store

#: Tables that name a customer, with the column that does, and the name of their count.
CUSTOMER_COLUMNS = {
    "shop_orders": ("customer_id", "orders_moved"),
    "return_requests": ("customer_id", "returns_moved"),
    "product_reviews": ("customer_id", "reviews_moved"),
    "payments": ("customer_id", "payments_moved"),
    "notifications": ("user_id", None),
    "activity_log": ("user_id", None),
}


@F.pandas_udf(StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Unicode text with composed letters (NFC), which Spark has no function for."""
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def duplicate_accounts(shoppers: DataFrame) -> DataFrame:
    """customer_id and merged_into of all accounts but the lowest of each email address.

    Addresses are equal if they are so without outer spaces, in lower case and with composed
    letters; accents count.  NULL and blank addresses match nothing.
    """
    keyed = (shoppers.select("customer_id", composed(F.lower(F.trim("email"))).alias("address"))
             .where("address <> ''"))
    kept = keyed.groupBy("address").agg(F.min("customer_id").alias("merged_into"))
    return keyed.join(kept, "address").where("customer_id <> merged_into").select(
        "customer_id", "merged_into")


def merge_duplicate_shoppers(store: Store) -> RuleResult:
    """Merge accounts that share an email address and move their history to the kept one.

    Rows that name a merged account as their customer name the kept one afterwards; notifications
    and log rows of administrators stay, as their ids are no customers.  Merged accounts leave the
    shopper table, and totals and segment of the kept ones are computed anew.  The report has one
    row per merged account with the rows moved per table.
    """
    merged = duplicate_accounts(store.shoppers).checkpoint()
    report, changed = merged, store
    for table, (column, moved) in CUSTOMER_COLUMNS.items():
        ids = merged.select(F.col("customer_id").alias(column), F.col("merged_into").alias("_kept"))
        theirs = F.lit(True) if moved else ~F.col("user_type").eqNullSafe("admin")

        def move(rows: DataFrame, column=column, ids=ids, theirs=theirs) -> DataFrame:
            kept = F.when(theirs, F.coalesce("_kept", column)).otherwise(F.col(column))
            return rows.join(ids, column, "left").select(*[
                kept.alias(c) if c == column else F.col(c) for c in rows.columns])

        found = store[table].where(theirs).join(ids, column, "left_semi")
        changed = changed.edit_rows(table, found.select(TABLE_KEY[table]), move)
        if moved:
            report = report.join(found.groupBy("customer_id").agg(F.count(F.lit(1)).alias(moved)),
                                 "customer_id", "left")
    kept = merged.select(F.col("merged_into").alias("customer_id")).distinct()
    shoppers = refresh_customer_totals(
        store.shoppers.join(merged, "customer_id", "left_anti"), changed.orders, kept)
    shoppers = shoppers.join(kept.withColumn("_kept", F.lit(True)), "customer_id", "left").select(*[
        F.when(F.col("_kept"), spend_segment(F.coalesce("lifetime_value", F.lit(0))))
        .otherwise(F.col(c)).alias(c) if c == "segment" else F.col(c) for c in shoppers.columns])
    return RuleResult(report.na.fill(0), changed.replace(shoppers=shoppers))
