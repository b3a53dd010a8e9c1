"""Back-office analytics for an online clothing store, built on Spark DataFrames.

The package turns the store's tables (products, orders, shoppers, returns, reviews,
payments, alerts, notifications, activity and coupons) into reports, bulk table
changes, business-rule cascades over a change feed, imports and exports, and
Structured Streaming jobs that keep derived data current.

Layout:

* ``storeroom.store``       -- the :class:`Store` bundle of typed table DataFrames.
* ``storeroom.schemas``     -- the declared schema of every store table.
* ``storeroom.functions``   -- column expressions and sequencing helpers.
* ``storeroom.operators``   -- reports, searches, table changes and business rules.
* ``storeroom.sources``     -- snapshot loading, CSV import, exports, compaction, invoices.
* ``storeroom.plans``       -- runnable jobs ``job(spark, folder, ...)`` over a store folder.
* ``storeroom.streaming``   -- streaming forms of the feed rules.
"""

from storeroom.store import Store

__all__ = ["Store"]
