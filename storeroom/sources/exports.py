"""Exports: tables and views as JSON, orders as CSV.

Each export writes every row with every column (NULLs written out) and counts
the rows it wrote with an :class:`~pyspark.sql.Observation` on the write itself,
so nothing is scanned twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storeroom.operators.views import VIEW_BUILDERS
from storeroom.store import Store


def export_table(df: DataFrame, path: str) -> int:
    """Write ``df`` as JSON lines under ``path``; return the number of rows written.

    The field names stand in every line, so the files are compressed (gzip).
    """
    seen = Observation()
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    (observed.write.mode("errorifexists").option("ignoreNullFields", "false")
     .option("compression", "gzip").json(path))
    return int(seen.get["rows"])


def export_all(store: Store, folder: str, names=None) -> DataFrame:
    """Export every store table and the four views to ``folder/<name>``.

    A failing export is recorded with its error and the others continue.
    Returns the manifest ``table_name, row_count, error``, also written as JSON
    to ``folder/_manifest``.
    """
    spark = store.spark
    sources = {name: (lambda n=name: store[n]) for name in store.names}
    sources.update({name: (lambda b=builder: b(store)) for name, builder in VIEW_BUILDERS.items()})
    rows = []
    for name in names or sources:
        try:
            count = export_table(sources[name](), f"{folder}/{name}")
            rows.append((name, count, None))
        except Exception as err:
            rows.append((name, None, f"{type(err).__name__}: {err}"[:2000]))
    manifest = spark.createDataFrame(rows, "table_name string, row_count bigint, error string")
    manifest.coalesce(1).write.mode("errorifexists").json(f"{folder}/_manifest")
    return manifest


# The header of the order CSV export, in column order.
ORDER_CSV_HEADER = ("Order ID", "Date", "Customer", "Status", "Amount")


def orders_for_export(store: Store) -> DataFrame:
    """All orders with the buyer's name and contact, newest first; orders without
    a matching shopper are kept with NULL buyer fields."""
    o = store.orders
    c = store.shoppers.select(F.col("customer_id").alias("c_id"),
                              F.col("name").alias("customer_name"), "email", "phone")
    return (o.join(c, o["customer_id"] == c["c_id"], "left")
            .select("order_id", "order_date", "customer_name", "email", "phone", "status",
                    "total_amount")
            .orderBy(F.desc("order_date"), F.asc("order_id")))


def export_orders_csv(store: Store, path: str) -> DataFrame:
    """Write the order export as CSV with the fixed header and return its rows.

    Fields are quoted where needed (commas, quotes, newlines survive a round
    trip, white space is kept); NULLs are empty fields; the date is ``yyyy-MM-dd``.  The sort is
    kept in the written part files (range partitions in order).
    """
    rows = orders_for_export(store)
    out = rows.select(
        F.col("order_id").alias(ORDER_CSV_HEADER[0]),
        F.date_format("order_date", "yyyy-MM-dd").alias(ORDER_CSV_HEADER[1]),
        F.col("customer_name").alias(ORDER_CSV_HEADER[2]),
        F.col("status").alias(ORDER_CSV_HEADER[3]),
        F.col("total_amount").cast("string").alias(ORDER_CSV_HEADER[4]))
    (out.write.mode("errorifexists").option("header", True).option("quoteAll", False)
     .option("escape", '"').option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return rows


def read_orders_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an order CSV export back (all fields as text)."""
    return (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
