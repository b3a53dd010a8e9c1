"""Report jobs: ``job(spark, folder, ...)`` opens the store folder and returns a report.

Every job reads the whole store tables it needs and returns a lazy DataFrame;
nothing is collected.  Parameters default to the store's standard report
settings: "today" figures are measured at :data:`BOOKS_CLOSE`, the close of the
2024 books, and month-range reports cover the first half of 2024.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from storeroom.operators import (
    admin,
    catalog,
    customers,
    habits,
    orders,
    quality,
    return_risk,
    sales,
    search,
    views,
)
from storeroom.plans.snapshots import read_back, write_tables
from storeroom.session import work_folder
from storeroom.store import Store

# The moment "today" figures are measured at: the close of the 2024 books.
BOOKS_CLOSE = datetime(2024, 12, 31, 23, 59, 59)
# Default month range of the revenue and category reports.
RANGE_FROM, RANGE_TO = "2024-01", "2024-06"
# The moment plans and repairs are made at, and the one from which on returns are foretold.
NEW_YEAR = datetime(2025, 1, 1)
LAST_QUARTER = datetime(2024, 10, 1)


def _store(spark: SparkSession, folder: str) -> Store:
    return Store.read(spark, folder)


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    return views.order_details(_store(spark, folder))


def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return views.product_sales(_store(spark, folder))


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    return views.customer_summary(_store(spark, folder))


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    return views.daily_sales(_store(spark, folder))


def dashboard_stats(spark: SparkSession, folder: str, as_of=BOOKS_CLOSE,
                    threshold: int = 10) -> DataFrame:
    return sales.dashboard_stats(_store(spark, folder), as_of, threshold)


def store_totals(spark: SparkSession, folder: str) -> DataFrame:
    return sales.store_totals(_store(spark, folder))


def monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_sales(_store(spark, folder))


def revenue_summary(spark: SparkSession, folder: str, as_of=BOOKS_CLOSE) -> DataFrame:
    return sales.revenue_summary(_store(spark, folder), as_of)


def sales_by_category(spark: SparkSession, folder: str, date_from=RANGE_FROM,
                      date_to=RANGE_TO) -> DataFrame:
    return sales.sales_by_category(_store(spark, folder), date_from, date_to)


def revenue_report(spark: SparkSession, folder: str, date_from=RANGE_FROM,
                   date_to=RANGE_TO) -> DataFrame:
    return sales.revenue_report(_store(spark, folder), date_from, date_to)


def revenue_report_totals(spark: SparkSession, folder: str, date_from=RANGE_FROM,
                          date_to=RANGE_TO) -> DataFrame:
    return sales.revenue_report_totals(_store(spark, folder), date_from, date_to)


def performance_metrics(spark: SparkSession, folder: str, as_of=BOOKS_CLOSE) -> DataFrame:
    return sales.performance_metrics(_store(spark, folder), as_of)


def trailing_monthly_sales(spark: SparkSession, folder: str, as_of=BOOKS_CLOSE,
                           months: int = 12) -> DataFrame:
    return sales.trailing_monthly_sales(_store(spark, folder), as_of, months)


def daily_sales_report(spark: SparkSession, folder: str, as_of=BOOKS_CLOSE,
                       days: int = 30) -> DataFrame:
    return sales.daily_sales_report(_store(spark, folder), as_of, days)


def order_statistics(spark: SparkSession, folder: str, as_of=BOOKS_CLOSE) -> DataFrame:
    return sales.order_statistics(_store(spark, folder), as_of)


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    return sales.orders_by_status(_store(spark, folder))


def shipping_overview(spark: SparkSession, folder: str) -> DataFrame:
    return sales.shipping_overview(_store(spark, folder))


def shipping_share(spark: SparkSession, folder: str) -> DataFrame:
    return sales.shipping_share(_store(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_segments(_store(spark, folder))


def customer_behavior(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_behavior(_store(spark, folder))


def customer_stats(spark: SparkSession, folder: str, customer_id: int = 1) -> DataFrame:
    return customers.customer_stats(_store(spark, folder), customer_id)


def customer_list(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_list(_store(spark, folder))


def top_customers(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return customers.top_customers(_store(spark, folder), limit)


def customer_value_ranking(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return customers.customer_value_ranking(_store(spark, folder), limit)


def search_customers(spark: SparkSession, folder: str, q: str = "ka") -> DataFrame:
    return customers.search_customers(_store(spark, folder), q)


def customer_orders(spark: SparkSession, folder: str, customer_id: int = 1) -> DataFrame:
    return customers.customer_orders(_store(spark, folder), customer_id)


def customer_history(spark: SparkSession, folder: str, customer_id: int = 1) -> DataFrame:
    return customers.customer_history(_store(spark, folder), customer_id)


def search_products(spark: SparkSession, folder: str, q="linen", category="Shirts",
                    min_price=500, max_price=2000, in_stock=True) -> DataFrame:
    return catalog.search_products(_store(spark, folder), q, category, min_price, max_price,
                                   in_stock)


def browse_products(spark: SparkSession, folder: str, q: str = "cotton", category: str = "all",
                    sort: str = "price-desc") -> DataFrame:
    return catalog.browse_products(_store(spark, folder), q, category, sort)


def category_products(spark: SparkSession, folder: str, category: str = "Jeans") -> DataFrame:
    return catalog.category_products(_store(spark, folder), category)


def category_stats(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.category_stats(_store(spark, folder))


def category_performance(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.category_performance(_store(spark, folder))


def distinct_categories(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.distinct_categories(_store(spark, folder))


def best_sellers(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return catalog.best_sellers(_store(spark, folder), limit)


def top_products(spark: SparkSession, folder: str, limit: int = 10) -> DataFrame:
    return catalog.top_products(_store(spark, folder), limit)


def low_stock(spark: SparkSession, folder: str, threshold: int = 10,
              limit: int = 20) -> DataFrame:
    return catalog.low_stock(_store(spark, folder), threshold, limit)


def product_analytics(spark: SparkSession, folder: str, product_id: int = 1) -> DataFrame:
    return catalog.product_analytics(_store(spark, folder), product_id)


def negative_stock(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.negative_stock(_store(spark, folder))


def products_with_seller(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.products_with_seller(_store(spark, folder))


def order_list(spark: SparkSession, folder: str) -> DataFrame:
    return orders.order_list(_store(spark, folder))


def filter_orders(spark: SparkSession, folder: str, status: str = "Shipped") -> DataFrame:
    return orders.filter_orders(_store(spark, folder), status)


def recent_orders(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    return orders.recent_orders(_store(spark, folder), limit)


def pending_orders(spark: SparkSession, folder: str, limit: int = 20) -> DataFrame:
    return orders.pending_orders(_store(spark, folder), limit)


def returns_list(spark: SparkSession, folder: str, status: str = "all") -> DataFrame:
    return orders.returns_list(_store(spark, folder), status)


def reviews_list(spark: SparkSession, folder: str, product_id=None,
                 status: str = "all") -> DataFrame:
    return orders.reviews_list(_store(spark, folder), product_id, status)


def pending_inventory_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return orders.pending_inventory_alerts(_store(spark, folder))


def admin_notifications(spark: SparkSession, folder: str, limit: int = 50) -> DataFrame:
    return admin.admin_notifications(_store(spark, folder), limit)


def admin_activity(spark: SparkSession, folder: str, user_type: str = "admin",
                   limit: int = 100) -> DataFrame:
    return admin.admin_activity(_store(spark, folder), user_type, limit)


def audit_log_page(spark: SparkSession, folder: str, page: int = 3,
                   limit: int = 50) -> DataFrame:
    return admin.audit_log_page(_store(spark, folder), page, limit)


def table_page(spark: SparkSession, folder: str, table: str = "shop_orders", page: int = 2,
               limit: int = 50) -> DataFrame:
    return admin.table_page(_store(spark, folder), table, page, limit)


def coupon_list(spark: SparkSession, folder: str) -> DataFrame:
    return admin.coupon_list(_store(spark, folder))


def orphaned_products(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphaned_products(_store(spark, folder))


def orphaned_orders(spark: SparkSession, folder: str) -> DataFrame:
    return quality.orphaned_orders(_store(spark, folder))


def data_health_check(spark: SparkSession, folder: str,
                      out_folder: str | None = None) -> DataFrame:
    """Checks that find rows; the offending keys and the overall status are written as tables."""
    target = write_tables(spark, "health_check", {
        "offending_keys": quality.offending_keys(_store(spark, folder))}, out_folder)
    checks = quality.data_health_check(read_back(spark, target, "offending_keys"))
    write_tables(spark, "health_check", {"status": quality.health_status(checks)}, target)
    return checks


def table_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return quality.table_statistics(spark, folder)


def global_search(spark: SparkSession, folder: str, term: str = "ven", limit: int = 10,
                  out_folder: str | None = None) -> DataFrame:
    """Search every text column of every table; the kept rows' full content is
    written as JSON lines (``table_name, match_rank, row_key, row_json``) and the
    match list ``table_name, match_rank, row_key`` is returned."""
    target = out_folder or work_folder(spark, "global_search")
    matches = search.global_search(_store(spark, folder), term, limit)
    matches.write.mode("errorifexists").json(f"{target}/matches")
    return (spark.read.schema(matches.schema).json(f"{target}/matches")
            .select("table_name", "match_rank", "row_key"))


def duplicate_checkout_payments(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_checkout_payments(_store(spark, folder))


def review_double_submissions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.review_double_submissions(_store(spark, folder))


def refund_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return quality.refund_reconciliation(_store(spark, folder))


def also_bought(spark: SparkSession, folder: str) -> DataFrame:
    return habits.also_bought(_store(spark, folder))


def customer_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return habits.customer_cohorts(_store(spark, folder))


def order_return_risk(spark: SparkSession, folder: str,
                      as_of: datetime = LAST_QUARTER) -> DataFrame:
    return return_risk.order_return_risk(_store(spark, folder), as_of)


def restock_plan(spark: SparkSession, folder: str, as_of: datetime = NEW_YEAR) -> DataFrame:
    return catalog.restock_plan(_store(spark, folder), as_of)


def product_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_ratings(_store(spark, folder))
