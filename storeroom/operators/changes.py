"""Bulk table changes: validated inserts, patches, deletes and upserts.

A change is a DataFrame of change rows applied to a table snapshot; the result is
the new snapshot (Parquet tables are immutable, so nothing is updated in
place), plus a report of what happened to each change row.  Four kernels carry
every operation:

* **append** -- validate with column expressions, fill defaults, allocate ids
  as ``max(existing id) + place`` in the given order, ``unionByName``;
* **patch** -- reduce change rows to the last value per key and column
  (``max_by`` on the change order, map-side combinable), left join, replace;
* **delete** -- ``left_anti`` join on the ids;
* **upsert** -- last row per key, ``left_anti`` on the old rows, union.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeroom.functions.expressions import as_datetime, is_blank, ts_lit
from storeroom.functions.sequencing import ordered_positions


class EmptyChangeList(ValueError):
    """A delete or bulk change was given no ids."""


# ----------------------------------------------------------------- kernels


def next_ids(rows: DataFrame, table: DataFrame, key: str, order_cols: Sequence[str],
             out: str) -> DataFrame:
    """Add ``out`` = max(``table.key``) + the row's 1-based place in ``order_cols``."""
    base = table.agg(F.coalesce(F.max(key), F.lit(0)).cast("long").alias("_base"))
    placed = ordered_positions(rows, order_cols, out="_place")
    return (placed.crossJoin(base)
            .withColumn(out, (F.col("_base") + F.col("_place")).cast("long"))
            .drop("_base", "_place"))


def append(table: DataFrame, rows: DataFrame) -> DataFrame:
    """``table`` plus ``rows`` shaped to its schema (missing columns become NULL)."""
    shaped = rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in table.schema.fields])
    return table.unionByName(shaped)


def last_values(patches: DataFrame, key: str, fields: Sequence[str],
                order_col: str = "seq") -> DataFrame:
    """Per key, for each field the last value set (``set_<field>`` true) and whether any was.

    NULL values are kept ("set to NULL"); a field never set has ``has_<field>`` false.
    """
    aggs = []
    for f in fields:
        flag = F.coalesce(F.col(f"set_{f}"), F.lit(False))
        aggs.append(F.max_by(F.struct(F.col(f).alias("v")),
                             F.when(flag, F.col(order_col))).alias(f"_last_{f}"))
    reduced = patches.groupBy(key).agg(*aggs)
    return reduced.select(key, *[
        (F.col(f"_last_{f}").isNotNull()).alias(f"has_{f}") for f in fields], *[
        F.col(f"_last_{f}.v").alias(f"new_{f}") for f in fields])


def patch(table: DataFrame, key: str, reduced: DataFrame, fields: Sequence[str],
          stamp: dict[str, Column] | None = None) -> DataFrame:
    """Replace fields of matching rows by the reduced patch values.

    ``stamp`` sets further columns on every matched row (e.g. ``last_updated``),
    as expressions over the reduced patch columns.
    """
    joined = table.join(reduced.withColumn("_matched", F.lit(True)), key, "left")
    matched = F.coalesce(F.col("_matched"), F.lit(False))
    cols = []
    for f in table.schema.fields:
        if f.name in fields:
            expr = F.when(matched & F.col(f"has_{f.name}"), F.col(f"new_{f.name}")).otherwise(
                F.col(f.name))
        elif stamp and f.name in stamp:
            expr = F.when(matched, stamp[f.name]).otherwise(F.col(f.name))
        else:
            expr = F.col(f.name)
        cols.append(expr.cast(f.dataType).alias(f.name))
    return joined.select(*cols)


def delete(table: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``table`` without the rows whose key is among ``ids`` (column named ``key``)."""
    return table.join(ids.select(key), key, "left_anti")


def require_ids(ids: DataFrame) -> None:
    if ids.limit(1).count() == 0:
        raise EmptyChangeList("the id list is empty")


def upsert(table: DataFrame, rows: DataFrame, keys: Sequence[str],
           order_col: str = "seq") -> DataFrame:
    """Upsert ``rows`` into ``table`` by ``keys``, the highest ``order_col`` per key winning.

    Old rows whose key matches an incoming key are all replaced by that one row;
    other old rows (repeated rows and NULL keys included) stay as they were.
    """
    cols = table.columns
    last = (rows.groupBy(*keys)
            .agg(F.max_by(F.struct(*[c for c in cols if c not in keys]), F.col(order_col))
                 .alias("_row"))
            .select(*keys, "_row.*"))
    kept = table.join(last.select(*keys), list(keys), "left_anti")
    return kept.unionByName(last.select(*cols))


# ----------------------------------------------------------------- products

PRODUCT_FIELDS = ("name", "description", "price", "category", "quantityavailable", "seller_id")


def product_reason(name: Column, category: Column, price: Column) -> Column:
    """The first failed product check, or NULL: name, then category, then price."""
    return (F.when(is_blank(name), "missing_name")
            .when(is_blank(category), "missing_category")
            .when(price.isNull() | (price == 0), "invalid_price"))


def _product_defaults(df: DataFrame) -> DataFrame:
    return (df.withColumn("description", F.coalesce("description", F.lit("")))
            .withColumn("quantityavailable",
                        F.coalesce("quantityavailable", F.lit(0)).cast("int"))
            .withColumn("seller_id", F.when(F.col("seller_id") == 0, F.lit(None))
                        .otherwise(F.col("seller_id")).cast("long")))


def insert_products(products: DataFrame, candidates: DataFrame):
    """Validate and append candidate products with defaults and fresh ids.

    ``candidates`` carry ``source_id`` (their order) and the six product fields.
    Returns ``(new_products, report)``; the report has one row per candidate:
    ``source_id, new_product_id, reason, description, quantityavailable, seller_id``.
    """
    checked = candidates.withColumn(
        "reason", product_reason(F.col("name"), F.col("category"), F.col("price")))
    accepted = _product_defaults(next_ids(checked.where(F.col("reason").isNull()), products,
                                          "product_id", ["source_id"], "new_product_id"))
    new_products = append(products, accepted.withColumn("product_id", F.col("new_product_id")))
    report = checked.select("source_id", "reason").join(
        accepted.select("source_id", "new_product_id", "description", "quantityavailable",
                        "seller_id"), "source_id", "left").select(
        "source_id", "new_product_id", "reason", "description", "quantityavailable",
        "seller_id")
    return new_products, report


def update_products(products: DataFrame, updates: DataFrame, order_col: str = "seq"):
    """Replace all six fields of existing products from update rows, with insert checks.

    Unknown ids give ``unknown_id``; a failing row changes nothing; of several
    passing rows for one product the last in ``order_col`` wins.  Returns
    ``(new_products, report)`` with ``product_id, outcome, price`` (after the run).
    """
    known = products.select("product_id", F.lit(True).alias("_known"))
    checked = (updates.join(known, "product_id", "left")
               .withColumn("outcome", F.when(F.col("_known").isNull(), F.lit("unknown_id"))
                           .otherwise(F.coalesce(
                               product_reason(F.col("name"), F.col("category"), F.col("price")),
                               F.lit("updated")))))
    passing = _product_defaults(checked.where(F.col("outcome") == "updated"))
    flagged = passing.select("product_id", order_col, *[
        F.lit(True).alias(f"set_{f}") for f in PRODUCT_FIELDS], *PRODUCT_FIELDS)
    reduced = last_values(flagged, "product_id", PRODUCT_FIELDS, order_col)
    new_products = patch(products, "product_id", reduced, PRODUCT_FIELDS)
    report = checked.select("product_id", "outcome").join(
        new_products.select("product_id", "price"), "product_id", "left")
    return new_products, report


def delete_products(products: DataFrame, ids: DataFrame, orders: DataFrame):
    """Delete products by id without cascading; report orders left pointing at them.

    Returns ``(new_products, report)`` with one row ``deleted, remaining, orders_orphaned``.
    """
    require_ids(ids)
    wanted = ids.select("product_id").distinct()
    gone = products.join(wanted, "product_id", "left_semi").select("product_id")
    remaining = delete(products, "product_id", wanted)
    report = (gone.agg(F.count(F.lit(1)).alias("deleted"))
              .crossJoin(remaining.agg(F.count(F.lit(1)).alias("remaining")))
              .crossJoin(orders.join(gone, "product_id", "left_semi")
                         .agg(F.count(F.lit(1)).alias("orders_orphaned"))))
    return remaining, report


def bulk_update_stock(products: DataFrame, settings: DataFrame | None = None,
                      value: int | None = None, order_col: str = "seq") -> DataFrame:
    """Set absolute stock: per product from ``settings (product_id, seq, stock)``,
    the last setting winning, or ``value`` for every product.  Unknown ids are
    ignored.  Alert transitions of such settings are derived by
    :func:`storeroom.operators.rules.stock_settings`.
    """
    if value is not None:
        return products.withColumn("quantityavailable", F.lit(value).cast("int")).select(
            *products.columns)
    if settings is None:
        raise EmptyChangeList("give stock settings or one value for all products")
    flagged = settings.select("product_id", order_col, F.lit(True).alias("set_quantityavailable"),
                              F.col("stock").alias("quantityavailable"))
    reduced = last_values(flagged, "product_id", ["quantityavailable"], order_col)
    return patch(products, "product_id", reduced, ["quantityavailable"])


# ----------------------------------------------------------------- sellers


def seller_reason(name: Column, email: Column) -> Column:
    return F.when(is_blank(name), "missing_name").when(is_blank(email), "missing_email")


def insert_sellers(sellers: DataFrame, candidates: DataFrame):
    """Validate and append sellers; company and phone default to ''.

    ``candidates`` carry ``source_ref`` (their order), name, company, email,
    phone.  Returns ``(new_sellers, report)`` with ``source_ref, new_id, reason``.
    """
    checked = candidates.withColumn("reason", seller_reason(F.col("name"), F.col("email")))
    accepted = (next_ids(checked.where(F.col("reason").isNull()), sellers, "id",
                         ["source_ref"], "new_id")
                .withColumn("company", F.coalesce("company", F.lit("")))
                .withColumn("phone", F.coalesce("phone", F.lit(""))))
    new_sellers = append(sellers, accepted.withColumn("id", F.col("new_id")))
    report = checked.select("source_ref", "reason").join(
        accepted.select("source_ref", "new_id"), "source_ref", "left").select(
        "source_ref", "new_id", "reason")
    return new_sellers, report


SELLER_FIELDS = ("name", "company", "email", "phone")


def update_sellers(sellers: DataFrame, updates: DataFrame, order_col: str = "seq"):
    """Replace name, company, email and phone of existing sellers, with insert checks.

    Unknown ids are ``ignored``; a row with blank name or email is ``invalid``
    and changes nothing; company and phone NULL become ''.  Returns
    ``(new_sellers, report)`` with ``id, outcome, name, email`` after the run.
    """
    known = sellers.select("id", F.lit(True).alias("_known"))
    checked = (updates.join(known, "id", "left")
               .withColumn("outcome", F.when(F.col("_known").isNull(), F.lit("ignored"))
                           .when(seller_reason(F.col("name"), F.col("email")).isNotNull(),
                                 F.lit("invalid"))
                           .otherwise(F.lit("updated"))))
    passing = (checked.where(F.col("outcome") == "updated")
               .withColumn("company", F.coalesce("company", F.lit("")))
               .withColumn("phone", F.coalesce("phone", F.lit(""))))
    flagged = passing.select("id", order_col, *[F.lit(True).alias(f"set_{f}")
                                                for f in SELLER_FIELDS], *SELLER_FIELDS)
    new_sellers = patch(sellers, "id", last_values(flagged, "id", SELLER_FIELDS, order_col),
                        SELLER_FIELDS)
    after = new_sellers.select("id", "name", "email")
    report = checked.select("id", "outcome").join(after, "id", "left").select(
        "id", "outcome", F.when(F.col("outcome") == "ignored", F.lit(None)).otherwise(
            F.col("name")).alias("name"),
        F.when(F.col("outcome") == "ignored", F.lit(None)).otherwise(F.col("email")).alias("email"))
    return new_sellers, report


def delete_sellers(sellers: DataFrame, ids: DataFrame, products: DataFrame):
    """Delete sellers by id without touching products.

    Returns ``(new_sellers, report)`` with one row ``deleted, remaining,
    products_orphaned`` (products whose non-null seller id matches no remaining seller).
    """
    require_ids(ids)
    wanted = ids.select("id").distinct()
    gone = sellers.join(wanted, "id", "left_semi")
    remaining = delete(sellers, "id", wanted)
    orphans = (products.where(F.col("seller_id").isNotNull())
               .join(remaining.select(F.col("id").alias("seller_id")), "seller_id", "left_anti"))
    report = (gone.agg(F.count(F.lit(1)).alias("deleted"))
              .crossJoin(remaining.agg(F.count(F.lit(1)).alias("remaining")))
              .crossJoin(orphans.agg(F.count(F.lit(1)).alias("products_orphaned"))))
    return remaining, report


# ----------------------------------------------------------------- shoppers


def toggle_blocked(shoppers: DataFrame, ids: DataFrame):
    """Flip ``blocked`` once per occurrence of a shopper id in ``ids``.

    NULL counts as not blocked.  Returns ``(new_shoppers, report)`` with one
    row per distinct listed id: ``customer_id, occurrences, outcome, blocked``.
    """
    counts = (ids.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.count(F.lit(1)).alias("occurrences")))
    odd = (F.col("occurrences") % 2) == 1
    flipped = F.coalesce(F.col("blocked"), F.lit(False)) != odd
    joined = shoppers.join(counts, "customer_id", "left")
    new_shoppers = joined.select(*[
        (F.when(F.col("occurrences").isNotNull(), flipped).otherwise(F.col("blocked"))
         if c == "blocked" else F.col(c)).alias(c) for c in shoppers.columns])
    known = shoppers.select("customer_id", "blocked", F.lit(True).alias("_known"))
    report = counts.join(known, "customer_id", "left").select(
        "customer_id", "occurrences",
        F.when(F.col("_known").isNull(), F.lit("unknown_id")).otherwise(F.lit("toggled"))
        .alias("outcome"),
        F.when(F.col("_known").isNull(), F.lit(None).cast("boolean")).otherwise(flipped)
        .alias("blocked"))
    return new_shoppers, report


# ----------------------------------------------------------------- reviews


def insert_reviews(reviews: DataFrame, candidates: DataFrame, as_of):
    """Append reviews with fresh ids, status 'pending' and ``created_at = as_of``.

    Ratings are not range-checked.  ``candidates`` carry ``source_id`` (their
    order), customer_id, product_id, rating, comment.  Returns
    ``(new_reviews, report)`` with ``source_id, new_review_id, rating, comment, status``.
    """
    rows = (next_ids(candidates, reviews, "review_id", ["source_id"], "new_review_id")
            .withColumn("status", F.lit("pending"))
            .withColumn("created_at", ts_lit(as_of)))
    new_reviews = append(reviews, rows.withColumn("review_id", F.col("new_review_id")))
    report = rows.select("source_id", "new_review_id", "rating", "comment", "status")
    return new_reviews, report


def moderate_reviews(reviews: DataFrame, decisions: DataFrame, order_col: str = "seq"):
    """Set review statuses from decisions ``(review_id, status, seq)``, unchecked.

    Returns ``(new_reviews, report)``: every review's ``review_id, status`` after the run.
    """
    flagged = decisions.select("review_id", order_col, F.lit(True).alias("set_status"), "status")
    new_reviews = patch(reviews, "review_id",
                        last_values(flagged, "review_id", ["status"], order_col), ["status"])
    return new_reviews, new_reviews.select("review_id", "status")


def delete_reviews(reviews: DataFrame, ids: DataFrame):
    """Delete reviews by id; report ``deleted, remaining``."""
    require_ids(ids)
    wanted = ids.select("review_id").distinct()
    gone = reviews.join(wanted, "review_id", "left_semi")
    remaining = delete(reviews, "review_id", wanted)
    report = (gone.agg(F.count(F.lit(1)).alias("deleted"))
              .crossJoin(remaining.agg(F.count(F.lit(1)).alias("remaining"))))
    return remaining, report


# ----------------------------------------------------------------- coupons


def insert_coupons(coupons: DataFrame, candidates: DataFrame, as_of):
    """Append coupons whose code is new, ignoring case; the first candidate wins.

    ``candidates`` carry ``candidate_no`` (their order) and coupon fields.  A
    NULL code is ``missing_code``; a code equal (ignoring case, untrimmed) to an
    existing coupon's or an earlier candidate's is ``duplicate_code``.  Inserted
    coupons get defaults: percentage, min_purchase 0, used_count 0, active,
    ``created_at = as_of``.  Returns ``(new_coupons, report)`` with
    ``candidate_no, code, outcome, new_coupon_id``.
    """
    lowered = candidates.withColumn("_code", F.lower("code"))
    first = (lowered.where(F.col("_code").isNotNull()).groupBy("_code")
             .agg(F.min("candidate_no").alias("_first")))
    existing = coupons.where(F.col("code").isNotNull()).select(
        F.lower("code").alias("_code")).distinct().withColumn("_exists", F.lit(True))
    checked = (lowered.join(first, "_code", "left").join(existing, "_code", "left")
               .withColumn("outcome",
                           F.when(F.col("code").isNull(), F.lit("missing_code"))
                           .when(F.col("_exists") | (F.col("candidate_no") != F.col("_first")),
                                 F.lit("duplicate_code"))
                           .otherwise(F.lit("inserted"))))
    inserted = (next_ids(checked.where(F.col("outcome") == "inserted"), coupons, "coupon_id",
                         ["candidate_no"], "new_coupon_id")
                .withColumn("discount_type", F.coalesce("discount_type", F.lit("percentage")))
                .withColumn("min_purchase", F.coalesce("min_purchase", F.lit(0)))
                .withColumn("used_count", F.lit(0))
                .withColumn("status", F.lit("active"))
                .withColumn("created_at", ts_lit(as_of)))
    new_coupons = append(coupons, inserted.withColumn("coupon_id", F.col("new_coupon_id")))
    report = checked.select("candidate_no", "code", "outcome").join(
        inserted.select("candidate_no", "new_coupon_id"), "candidate_no", "left")
    return new_coupons, report


COUPON_PATCH_FIELDS = ("status", "discount_value", "usage_limit")


def patch_coupons(coupons: DataFrame, patches: DataFrame, order_col: str = "seq"):
    """Patch any of status, discount value and usage limit; empty patches do nothing.

    ``patches`` carry ``coupon_id``, ``seq`` and ``set_<field>``/``<field>``
    pairs.  Returns ``(new_coupons, report)``: for each coupon a non-empty patch
    touched, ``coupon_id, status, discount_value, usage_limit`` after the run.
    """
    any_set = None
    for f in COUPON_PATCH_FIELDS:
        flag = F.coalesce(F.col(f"set_{f}"), F.lit(False))
        any_set = flag if any_set is None else (any_set | flag)
    effective = patches.where(any_set)
    reduced = last_values(effective, "coupon_id", COUPON_PATCH_FIELDS, order_col)
    new_coupons = patch(coupons, "coupon_id", reduced, COUPON_PATCH_FIELDS)
    report = new_coupons.join(reduced.select("coupon_id"), "coupon_id", "left_semi").select(
        "coupon_id", "status", "discount_value", "usage_limit")
    return new_coupons, report


# ----------------------------------------------------------------- notifications


def mark_notifications_read(notifications: DataFrame, ids: DataFrame):
    """Set ``is_read`` for the listed notifications (repeats act once).

    Returns ``(new_notifications, report)`` with one row ``marked, read_after,
    unread_after, unknown_after``.
    """
    wanted = ids.select("notification_id").distinct().withColumn("_listed", F.lit(True))
    joined = notifications.join(wanted, "notification_id", "left")
    new = joined.select(*[
        (F.when(F.col("_listed"), F.lit(True)).otherwise(F.col("is_read"))
         if c == "is_read" else F.col(c)).alias(c) for c in notifications.columns])
    marked = notifications.join(wanted, "notification_id", "left_semi").agg(
        F.count(F.lit(1)).alias("marked"))
    flags = new.agg(F.count_if(F.col("is_read")).alias("read_after"),
                    F.count_if(~F.col("is_read")).alias("unread_after"),
                    F.count_if(F.col("is_read").isNull()).alias("unknown_after"))
    return new, marked.crossJoin(flags)


def purge_notifications(notifications: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Drop notifications that are read and created before ``as_of - days``; NULLs keep."""
    cutoff = ts_lit(as_datetime(as_of) - timedelta(days=days))
    drop = F.col("is_read") & (F.col("created_at") < cutoff)
    return notifications.where(~F.coalesce(drop, F.lit(False)))


def purge_activity(activity: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Drop activity rows created before ``as_of - days``; a NULL date keeps the row."""
    cutoff = ts_lit(as_datetime(as_of) - timedelta(days=days))
    return activity.where(~F.coalesce(F.col("created_at") < cutoff, F.lit(False)))
