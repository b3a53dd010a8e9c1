"""Data movement, refreshes, approximations and housekeeping.

Exports and compaction are checked as exact round trips; the dashboard refresh
against the standalone reports; approximations against their error bounds; the
forecast against the same model fitted with numpy.
"""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from storeroom.operators import changes, insights
from storeroom.plans import feed_jobs, io_jobs, maintenance, reports, summaries
from storeroom.schemas import SchemaMismatch
from storeroom.sources import compact, exports, invoices
from storeroom.sources.csv_import import import_csv, line_outcomes
from storeroom.store import Store, open_table, table_path
from tests.oracle import assert_same, duckdb_store, spark_rows


def _same(a, b):
    return sorted(spark_rows(a), key=repr) == sorted(spark_rows(b), key=repr)


def test_snapshot_copies_rows_unchanged(spark, odd, scratch):
    out = os.path.join(scratch, "snap")
    manifest = {r["table_name"]: r for r in io_jobs.load_store_snapshot(spark, odd, out).collect()}
    for name in ("store_feed", "inventory_alerts", "shop_orders"):
        src = spark.read.parquet(table_path(odd, name))
        copy = spark.read.parquet(table_path(out, name))
        assert manifest[name]["row_count"] == src.count()
        assert compact.same_rows(src, copy)


def test_snapshot_refuses_a_bad_schema(spark, sf0001, scratch):
    bad = os.path.join(scratch, "bad")
    for name in ("sellers", "shop_products"):
        df = spark.read.parquet(table_path(sf0001, name))
        if name == "shop_products":
            df = df.withColumn("price", F.col("price").cast("double"))
        df.write.parquet(table_path(bad, name))
    out = os.path.join(scratch, "out")
    with pytest.raises(SchemaMismatch):
        io_jobs.load_store_snapshot(spark, bad, out)
    assert not os.path.exists(out)


def test_export_all_counts_and_survives_a_failure(spark, sf001, scratch):
    store = Store.read(spark, sf001)
    manifest = {r["table_name"]: r for r in exports.export_all(
        store, scratch, names=["shop_orders", "order_details", "no_such_table"]).collect()}
    assert manifest["shop_orders"]["row_count"] == store.orders.count()
    assert manifest["order_details"]["row_count"] == store.orders.count()
    assert manifest["no_such_table"]["row_count"] is None
    assert manifest["no_such_table"]["error"]
    back = spark.read.json(os.path.join(scratch, "shop_orders"))
    assert back.count() == store.orders.count()
    assert "tracking_number" in back.columns


def test_order_csv_round_trip(spark, sf001, scratch):
    path = os.path.join(scratch, "orders.csv")
    rows = exports.export_orders_csv(Store.read(spark, sf001), path)
    back = exports.read_orders_csv(spark, path)
    assert back.columns == list(exports.ORDER_CSV_HEADER)
    want = rows.select(F.col("order_id").cast("string"),
                       F.date_format("order_date", "yyyy-MM-dd"),
                       F.coalesce("customer_name", F.lit("")), F.coalesce("status", F.lit("")),
                       F.coalesce(F.col("total_amount").cast("string"), F.lit("")))
    got = back.select(*[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in back.columns])
    assert _same(got, want)


def test_compaction_keeps_rows(spark, odd, scratch):
    out = os.path.join(scratch, "compact")
    report = {r["table_name"]: r for r in io_jobs.compact_tables(
        spark, odd, out, tables=("shop_orders", "notifications")).collect()}
    for name, row in report.items():
        assert row["rows_in"] == row["rows_out"]
        assert row["files_out"] >= 1
        assert compact.same_rows(spark.read.parquet(table_path(odd, name)),
                                 spark.read.parquet(table_path(out, name)))


def test_invoice_text_and_escaping(spark, sf0001, scratch):
    # A made-up order and shopper, with markup in the name to be escaped.
    store = Store.read(spark, sf0001)
    shopper = spark.createDataFrame(
        [(900001, "<b>Test & Co</b>", "t@example.com", "1", False, None, None, None, None)],
        store.shoppers.schema)
    order = spark.createDataFrame(
        [(900001, 900001, None, None, None, "Pending", None, None, None)], store.orders.schema)
    order = order.withColumn("total_amount", F.lit("1234.5").cast("decimal(10,2)")) \
        .withColumn("order_date", F.lit("2024-03-15 09:05:00").cast("timestamp_ntz"))
    test_store = store.replace(shoppers=shopper, shop_orders=order.select(store.orders.columns))
    lines = invoices.invoice_lines(test_store)
    row = lines.collect()[0]
    assert row["grand_total_text"] == "₹1,234.50"
    assert row["invoice_date"] == "2024-03-15 09:05"
    assert row["quantity"] is None and row["line_total"] is None
    html = invoices.render_html(lines).collect()[0]["html"]
    assert "&lt;b&gt;Test &amp; Co&lt;/b&gt;" in html and "<b>Test" not in html


def test_run_sql_is_read_only(spark, sf0001):
    df = io_jobs.run_sql(spark, sf0001, "SELECT count(*) AS n FROM order_details")
    row = df.collect()[0]
    assert row["row_count"] == 1 and row["n"] == 1550
    with pytest.raises(ValueError):
        io_jobs.run_sql(spark, sf0001, "DROP VIEW order_details")
    with pytest.raises(ValueError):
        io_jobs.run_sql(spark, sf0001, "WITH t AS (SELECT 1) INSERT OVERWRITE DIRECTORY '/tmp/no'"
                                       " USING parquet SELECT * FROM t")


def test_run_sql_keeps_the_order(spark, sf0001):
    rows = io_jobs.run_sql(spark, sf0001, "SELECT order_id FROM shop_orders ORDER BY order_id DESC;")
    ids = [r["order_id"] for r in rows.collect()]
    assert ids == sorted(ids, reverse=True)


def test_csv_import_skips_other_widths(spark, sf0001, scratch):
    # A made-up file: header of two fields, then lines of 2, 1 and 3 fields.
    path = os.path.join(scratch, "sellers.csv")
    with open(path, "w") as fh:
        fh.write('name,email\n"Made, Up",m@example.com\nOnly\nA,b@example.com,extra\n')
    sellers = Store.read(spark, sf0001).sellers
    new, report, skipped = import_csv(spark, sellers, "sellers", path,
                                      scratch=os.path.join(scratch, "stage"))
    r = report.collect()[0]
    assert (r["inserted"], r["skipped"]) == (1, 2)
    added = new.join(sellers, "id", "left_anti").collect()
    assert [(a["name"], a["email"]) for a in added] == [("Made, Up", "m@example.com")]
    assert added[0]["id"] == sellers.agg(F.max("id")).first()[0] + 1
    assert skipped.count() == 2


def test_csv_import_keeps_ids_and_says_why_lines_are_skipped(spark, sf0001, scratch):
    # Made-up lines: a free id, no id, a used id, the free id again, an id that is no number.
    shoppers = Store.read(spark, sf0001).shoppers
    top, used = shoppers.agg(F.max("customer_id"), F.min("customer_id")).first()
    path = os.path.join(scratch, "shoppers.csv")
    with open(path, "w") as fh:
        fh.write(f"name,customer_id\nGiven,{top + 50}\nFresh,\nUsed,{used}\n"
                 f"Again,{top + 50}\nBad,x7\n")
    new, report, skipped = import_csv(spark, shoppers, "shoppers", path,
                                      scratch=os.path.join(scratch, "stage"))
    assert tuple(report.first()) == (2, 3)
    added = new.where(F.col("customer_id") > top)
    assert {(r["name"], r["customer_id"]) for r in added.collect()} == {
        ("Given", top + 50), ("Fresh", top + 51)}
    assert {(r["line_no"], r["reason"]) for r in skipped.collect()} == {
        (3, "duplicate_id"), (4, "duplicate_id"), (5, "bad_value:customer_id")}
    lines = line_outcomes(shoppers, os.path.join(scratch, "stage")).orderBy("line_no").collect()
    assert [(r["customer_id"], r["name"], r["reason"] is None) for r in lines] == [
        (top + 50, "Given", True), (None, "Fresh", True), *[(None, None, False)] * 3]


def test_csv_import_follows_file_order(spark, sf0001, scratch):
    # Made-up files: a short first one, a longer second one with a line break inside quotes.
    folder = os.path.join(scratch, "parts")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as fh:
        fh.write("name\nfirst\n")
    with open(os.path.join(folder, "b.csv"), "w") as fh:
        fh.write("name\n" + "".join(f"n{i}\n" for i in range(200)) + '"two\nlines"\n')
    sellers = Store.read(spark, sf0001).sellers
    top = sellers.agg(F.max("id")).first()[0]
    new, _, _ = import_csv(spark, sellers, "sellers", folder, os.path.join(scratch, "stage"))
    names = [r["name"] for r in new.where(F.col("id") > top).orderBy("id").collect()]
    assert names == ["first", *[f"n{i}" for i in range(200)], "two\nlines"]


def test_csv_import_keeps_products_of_alerts(spark, sf0001, scratch):
    path = os.path.join(scratch, "alerts.csv")
    with open(path, "w") as fh:
        fh.write("product_id,alert_type\n7,made_up\n7,made_up\n")
    alerts = Store.read(spark, sf0001)["inventory_alerts"]
    new, _, _ = import_csv(spark, alerts, "inventory_alerts", path, os.path.join(scratch, "stage"))
    assert [r["product_id"] for r in new.where("alert_type = 'made_up'").collect()] == [7, 7]


def test_return_requests_reach_notices_and_log(spark, odd, scratch):
    rows = feed_jobs.return_request_effects(spark, odd, scratch)
    store = Store.read(spark, odd)
    for name, key, column, text in (
            ("notifications", "notification_id", "message", "admin_message"),
            ("activity_log", "activity_id", "details", "log_details")):
        new = open_table(spark, scratch, name)
        added = new.where(F.col(key) > store[name].agg(F.max(key)).first()[0])
        assert new.count() == store[name].count() + rows.count()
        assert _same(added.select(column), rows.select(text))


def test_health_check_writes_status_and_keys(spark, odd, scratch):
    checks = reports.data_health_check(spark, odd, scratch).collect()
    keys = spark.read.parquet(table_path(scratch, "offending_keys"))
    assert keys.count() == sum(r["count"] for r in checks) > 0
    status = spark.read.parquet(table_path(scratch, "status")).collect()
    assert [r["status"] for r in status] == ["issues_found"]


def test_deleting_a_seller_leaves_its_products(spark):
    # Made-up rows: seller 2 owns a product, seller 9 never existed.
    sellers = spark.createDataFrame([(1, "A"), (2, "B")], "id long, name string")
    products = spark.createDataFrame([(5, 2), (6, 1), (7, None)], "product_id long, seller_id long")
    left, report = changes.delete_sellers(
        sellers, spark.createDataFrame([(2,), (2,), (9,)], "id long"), products)
    assert [r["id"] for r in left.collect()] == [1]
    assert tuple(report.first()) == (1, 1, 1)


def test_csv_import_needs_a_data_line(spark, sf0001, scratch):
    path = os.path.join(scratch, "empty.csv")
    with open(path, "w") as fh:
        fh.write("name,email\n")
    with pytest.raises(ValueError):
        import_csv(spark, Store.read(spark, sf0001).sellers, "sellers", path,
                   scratch=os.path.join(scratch, "stage"))


def test_dashboard_refresh_equals_standalone_reports(spark, sf001, scratch):
    manifest = summaries.dashboard_refresh(spark, sf001, out_folder=scratch).collect()
    standalone = {
        "dashboard_stats": reports.dashboard_stats(spark, sf001),
        "performance_metrics": reports.performance_metrics(spark, sf001),
        "monthly_sales": reports.monthly_sales(spark, sf001),
        "revenue_summary": reports.revenue_summary(spark, sf001),
        "best_sellers": reports.best_sellers(spark, sf001),
        "sales_by_category": reports.sales_by_category(spark, sf001),
    }
    assert {r["output"] for r in manifest} == set(standalone)
    for name, want in standalone.items():
        got = spark.read.parquet(os.path.join(scratch, f"{name}.parquet"))
        assert _same(got, want), name


def test_period_report_outputs(spark, sf001, scratch):
    summaries.period_report(spark, sf001, out_folder=scratch).collect()
    got = spark.read.parquet(os.path.join(scratch, "revenue_report.parquet"))
    assert _same(got, reports.revenue_report(spark, sf001))


def test_forecast_matches_numpy_fit(spark, sf001):
    store = Store.read(spark, sf001)
    got = [(r["month"], r["revenue_forecast"]) for r in
           insights.monthly_revenue_forecast(store, reports.BOOKS_CLOSE).collect()]
    history = insights.monthly_revenue(
        store.orders.where(F.col("order_date") <= F.lit("2024-12-31 23:59:59")
                           .cast("timestamp_ntz"))).collect()
    months = [(r["month_start"].year, r["month_start"].month, r["revenue"]) for r in history]
    t = np.array([y * 12 + m for y, m, _ in months], dtype=float)
    y = np.array([v for _, _, v in months])
    b, a = np.polyfit(t, y, 1)
    resid: dict[int, list[float]] = {}
    for (_, m, v), tt in zip(months, t):
        resid.setdefault(m, []).append(v - (a + b * tt))
    last = 2024 * 12 + 12
    want = []
    for k in range(1, 7):
        idx = last + k - 1
        moy = idx % 12 + 1
        want.append((f"{idx // 12:04d}-{moy:02d}",
                     a + b * (last + k) + float(np.mean(resid.get(moy, [0.0])))))
    assert [m for m, _ in got] == [m for m, _ in want]
    for (_, g), (_, w) in zip(got, want):
        assert math.isclose(g, w, rel_tol=1e-6)


def test_approx_monthly_active_within_five_percent(spark, sf001):
    got = {r["month"]: r["active_shoppers"] for r in
           insights.approx_monthly_active_shoppers(Store.read(spark, sf001)).collect()}
    exact = dict(duckdb_store(sf001).execute(insights.APPROX_MONTHLY_ACTIVE_SHOPPERS_SQL)
                 .fetchall())
    assert set(got) == set(exact)
    for month, value in exact.items():
        assert abs(got[month] - value) <= 0.05 * value + 1e-9


def test_approx_quantiles_within_rank_bounds(spark, sf001):
    got = {r["category"]: r for r in
           insights.approx_order_amount_quantiles(Store.read(spark, sf001)).collect()}
    con = duckdb_store(sf001)
    rows = con.execute("""SELECT p.category, CAST(o.total_amount AS DOUBLE)
        FROM shop_orders o JOIN shop_products p ON o.product_id = p.product_id
        WHERE o.total_amount IS NOT NULL""").fetchall()
    by_cat: dict = {}
    for cat, amount in rows:
        by_cat.setdefault(cat, []).append(amount)
    assert set(got) == set(by_cat)
    for cat, amounts in by_cat.items():
        amounts.sort()
        n = len(amounts)
        assert got[cat]["orders"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = amounts[min(max(math.ceil((q - 0.01) * n), 1), n) - 1]
            hi = amounts[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo <= got[cat][col] <= hi, (cat, col)


def test_nightly_maintenance_matches_oracle(spark, odd):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = maintenance.nightly_maintenance(spark, odd, out_folder=os.path.join(out, "m"))
    assert_same(df, duckdb_store(odd), maintenance.nightly_maintenance_sql())


def test_imported_orders_get_their_effects(spark, sf0001, scratch):
    # A made-up CSV of two orders for product 1, one of them with an extra field.
    path = os.path.join(scratch, "orders.csv")
    with open(path, "w") as fh:
        fh.write("customer_id,product_id,order_date,total_amount,status\n"
                 "1,1,2024-12-31 10:00:00,100.00,Pending\n"
                 "1,1,2024-12-31 11:00:00,50.00,Pending,extra\n")
    out = os.path.join(scratch, "out")
    report = io_jobs.import_table(spark, sf0001, "shop_orders", path, out_folder=out).collect()[0]
    assert (report["inserted"], report["skipped"]) == (1, 1)
    new = Store.read(spark, os.path.join(out, "tables"))
    before = Store.read(spark, sf0001)
    assert new.orders.count() == before.orders.count() + 1
    logs = new["activity_log"].join(before["activity_log"], "activity_id", "left_anti").collect()
    assert [r["action"] for r in logs] == ["order_placed"]
    s0 = before.products.where("product_id = 1").collect()[0]["quantityavailable"]
    s1 = new.products.where("product_id = 1").collect()[0]["quantityavailable"]
    assert s1 == (max(s0 - 1, 0) if s0 is not None and s0 > 0 else s0)


def test_compaction_limits_the_rows_of_a_file(spark, scratch, monkeypatch):
    monkeypatch.setattr(compact, "TARGET_FILE_ROWS", 100)
    rows = spark.range(400).selectExpr("id activity_id", "'x' details",
                                       "timestamp_ntz '2024-01-01 00:00:00' created_at")
    rows.repartition(8).write.parquet(table_path(f"{scratch}/in", "activity_log"))
    row = compact.compact_table(spark, f"{scratch}/in", "activity_log", f"{scratch}/out")
    assert (row["rows_in"], row["rows_out"]) == (400, 400)
    written = spark.read.parquet(table_path(f"{scratch}/out", "activity_log"))
    sizes = [r["count"] for r in written.groupBy("_metadata.file_path").count().collect()]
    assert 4 <= len(sizes) <= 8 and max(sizes) < 200


def test_exports_are_compressed(spark, scratch):
    rows = spark.range(1000).selectExpr("id", "cast(null as string) nothing")
    assert exports.export_table(rows, f"{scratch}/numbers") == 1000
    files = [f for f in os.listdir(f"{scratch}/numbers") if f.startswith("part-")]
    assert files and all(f.endswith(".json.gz") for f in files)
    assert compact.same_rows(spark.read.schema(rows.schema).json(f"{scratch}/numbers"), rows)


def test_compaction_never_adds_files(spark, odd, scratch):
    out = os.path.join(scratch, "compact")
    files_in = spark.read.parquet(table_path(odd, "activity_log")).select(
        "_metadata.file_path").distinct().count()
    row = io_jobs.compact_tables(spark, odd, out, tables=("activity_log",)).collect()[0]
    assert row["files_out"] <= max(files_in, 1)


def test_invoice_run_writes_one_page_per_order(spark, sf0001, scratch):
    lines = io_jobs.invoice_run(spark, sf0001, out_folder=scratch)
    pages = spark.read.parquet(os.path.join(scratch, "invoices.parquet"))
    assert pages.count() == lines.count() == Store.read(spark, sf0001).orders.count()
    assert pages.where(~F.col("html").startswith("<!DOCTYPE html>")).count() == 0
