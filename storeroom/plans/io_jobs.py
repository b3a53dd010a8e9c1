"""Data-movement jobs: snapshot loading, exports, compaction, invoices, ad-hoc SQL.

Every job writes to a new folder under the checkpoint directory (or the folder
given) and never over its input.
"""

from __future__ import annotations


from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.operators import rules
from storeroom.operators.views import register_views
from storeroom.plans.snapshots import write_snapshot
from storeroom.schemas import STORE_TABLES, TABLE_KEY
from storeroom.session import work_folder
from storeroom.sources import compact, exports, invoices, snapshot
from storeroom.sources.csv_import import import_csv
from storeroom.store import Store

# Tables the compaction job rewrites by default: the large, growing ones.
COMPACTED_TABLES = ("shop_orders", "shop_products", "shoppers", "notifications", "activity_log",
                    "payments", "return_requests", "product_reviews")


def load_store_snapshot(spark: SparkSession, folder: str,
                        out_folder: str | None = None) -> DataFrame:
    """Check every raw table against its schema, then write a typed snapshot."""
    return snapshot.load_store_snapshot(spark, folder,
                                        out_folder or work_folder(spark, "snapshot"))


def export_all_tables(spark: SparkSession, folder: str,
                      out_folder: str | None = None) -> DataFrame:
    """Export every table and view as JSON with a manifest of row counts."""
    return exports.export_all(Store.read(spark, folder), out_folder or work_folder(spark, "export"))


def export_orders_csv(spark: SparkSession, folder: str,
                      out_folder: str | None = None) -> DataFrame:
    """Write the order CSV export; return its rows."""
    path = f"{out_folder or work_folder(spark, 'orders_csv')}/orders.csv"
    return exports.export_orders_csv(Store.read(spark, folder), path)


def invoice_run(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Render one HTML invoice per order; return the invoice rows."""
    path = f"{out_folder or work_folder(spark, 'invoices')}/invoices.parquet"
    return invoices.render_invoices(Store.read(spark, folder), path)


def compact_tables(spark: SparkSession, folder: str, out_folder: str | None = None,
                   tables=COMPACTED_TABLES) -> DataFrame:
    """Rewrite the large tables into fewer, sorted files in a new folder."""
    return compact.compact_tables(spark, folder, out_folder or work_folder(spark, "compact"),
                                  tables)


DEFAULT_ADMIN_QUERY = """
SELECT status, count(*) AS orders, sum(total_amount) AS revenue
FROM shop_orders GROUP BY status ORDER BY orders DESC, status
"""


def run_sql(spark: SparkSession, folder: str, text: str = DEFAULT_ADMIN_QUERY,
            args: dict | None = None) -> DataFrame:
    """Run an ad-hoc read-only statement over the store tables and the four views.

    The statement must be one query: it is first analysed as a subquery, where Spark's grammar
    allows nothing that writes or changes a catalogue. It then runs once, with named ``args``
    bound as parameters. The result keeps the statement's order and carries ``row_count`` (rows
    of the whole result) on every row.
    """
    text = text.strip().rstrip(";")
    register_views(Store.read(spark, folder, STORE_TABLES))
    try:
        spark.sql(f"SELECT * FROM (\n{text}\n)", args or {})
    except ParseException as error:
        raise ValueError("only a single SELECT statement may be run") from error
    result = spark.sql(text, args or {}).checkpoint()
    return result.withColumn("row_count", F.lit(result.count()).cast("long"))


def import_table(spark: SparkSession, folder: str, table: str, path: str,
                 out_folder: str | None = None) -> DataFrame:
    """Import a headed CSV file into one store table and write the new snapshot.

    Imported orders get the order-placed effects (stock, alerts, log, shopper
    totals); imported return requests get their admin notice and customer log
    row.  Returns the import report ``inserted, skipped``; the skipped lines and
    their reasons are kept in ``staging/skipped.parquet`` of the output folder.
    """
    target = out_folder or work_folder(spark, f"import_{table}")
    store = Store.read(spark, folder)
    new_table, report, _ = import_csv(spark, store[table], table, path,
                                      scratch=f"{target}/staging")
    added = new_table.join(store[table].select(TABLE_KEY[table]), TABLE_KEY[table], "left_anti")
    if table == "shop_orders":
        changed = rules.order_placed_effects(store, added).store
    elif table == "return_requests":
        changed = rules.announce_returns(store.add_rows(return_requests=added), added).store
    else:
        changed = store.replace(**{table: new_table})
    write_snapshot(spark, f"import_{table}", changed, f"{target}/tables")
    return report
