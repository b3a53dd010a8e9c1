"""Compacting store tables into fewer, sorted files.

Each table is rewritten to a new location, never over its input: range
partitioned on its time column (or its key) into at most as many files as it
had (one at least), each file sorted, so later date filters skip whole files
and row groups.  Files are limited in rows too, as the task that writes one
sorts all its rows.  Row counts are taken from the written files.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.schemas import TABLE_KEY, TABLE_TIME
from storeroom.store import open_table, table_path

TARGET_FILE_BYTES = 256 * 1024 * 1024
TARGET_FILE_ROWS = 3_000_000  # well-packed columns take ten times their file size in a sort


def compact_table(spark: SparkSession, folder: str, table: str, out_folder: str) -> dict:
    """Rewrite one table; return ``table_name, rows_in, rows_out, files_in, files_out``."""
    source = open_table(spark, folder, table)
    files = source.select(F.col("_metadata.file_path").alias("f"),
                          F.col("_metadata.file_size").alias("b")).distinct()
    stats = files.agg(F.count(F.lit(1)).alias("n"), F.sum("b").alias("bytes")).first()
    files_in = int(stats["n"] or 0)
    data = open_table(spark, folder, table)
    rows_in = data.count()
    wanted = max(1, math.ceil((stats["bytes"] or 0) / TARGET_FILE_BYTES),
                 math.ceil(rows_in / TARGET_FILE_ROWS))
    n_out = min(max(files_in, 1), wanted)
    # The key parts rows of the same time, so that they may fill several files.
    order = [F.col(c).asc_nulls_last() for c in dict.fromkeys(
        (TABLE_TIME.get(table, TABLE_KEY[table]), TABLE_KEY[table]))]
    target = table_path(out_folder, table)
    (data.repartitionByRange(n_out, *order).sortWithinPartitions(*order)
     .write.mode("errorifexists").parquet(target))
    written = spark.read.parquet(target)
    rows_out = written.count()
    files_out = written.select(F.col("_metadata.file_path")).distinct().count()
    return {"table_name": table, "rows_in": rows_in, "rows_out": rows_out,
            "files_in": files_in, "files_out": files_out}


def compact_tables(spark: SparkSession, folder: str, out_folder: str, tables) -> DataFrame:
    """Compact each table; one row per table ``table_name, rows_in, rows_out, files_out``."""
    rows = [compact_table(spark, folder, name, out_folder) for name in tables]
    return spark.createDataFrame(
        [(r["table_name"], r["rows_in"], r["rows_out"], r["files_out"]) for r in rows],
        "table_name string, rows_in bigint, rows_out bigint, files_out bigint")


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` hold the same multiset of rows (repeats and NULLs included)."""
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0
