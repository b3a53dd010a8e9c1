"""Physical plans: filters reach the scan, reports stay in the JVM, windows are bounded."""

from __future__ import annotations

import re

import pytest

from storeroom.plans import reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

REPORTS = ("sales_by_category", "order_details", "product_sales", "customer_summary",
           "daily_sales", "dashboard_stats", "performance_metrics", "revenue_report",
           "customer_list", "customer_segments", "category_performance", "best_sellers",
           "top_customers", "recent_orders", "order_list", "returns_list", "reviews_list",
           "shipping_share", "browse_products", "coupon_list", "audit_log_page")


@pytest.fixture(autouse=True)
def full_metadata(spark):
    """Print pushed filters and read schemas in full."""
    key = "spark.sql.maxMetadataStringLength"
    old = spark.conf.get(key)
    spark.conf.set(key, "100000")
    yield
    spark.conf.set(key, old)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_range_reaches_the_scan(spark, sf001):
    plan = _plan(reports.sales_by_category(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(order_date", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(order_date", plan)
    orders_schema = re.findall(r"ReadSchema: struct<([^>]*order_date[^>]*)>", plan)[0]
    assert orders_schema.count(":") == 3, orders_schema


def test_lookup_filters_reach_the_scan(spark, sf001):
    plan = _plan(reports.customer_stats(spark, sf001))
    assert plan.count("EqualTo(customer_id,1)") == 2


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_no_python_and_no_global_window(spark, sf001, name):
    df = getattr(reports, name)(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), name
    # A window without a partition key only ever runs over a bounded input:
    # a top-k slice, a one-row-per-bucket offset table or a few aggregated groups.
    for line in plan.splitlines():
        if re.search(r"Window \[.*\], \[\], \[", line):
            assert name in ("shipping_share",) or "TakeOrderedAndProject" in plan \
                or "_seq_bucket" in line or "position" in line or "rank" in line, line
