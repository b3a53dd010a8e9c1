"""Importing headed CSV files into a store table.

The header names the target columns, in any order or subset. Lines that don't fit the table are
skipped with a reason, the others are appended in file order. Every line is parsed and judged
before anything is counted or appended, and the judged lines are written once, so the report, the
skipped lines and the new rows always agree.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from storeroom.functions.sequencing import ordered_positions, sorted_positions
from storeroom.operators.changes import append
from storeroom.schemas import TABLE_KEY, TABLES_WITHOUT_ID
from storeroom.session import checkpoint_root, work_folder

CORRUPT = "_corrupt_record"


class CsvImportError(ValueError):
    """The file has no header or no data line, or names unknown columns."""


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The header fields of a CSV file (its first line)."""
    first = spark.read.text(path).limit(1).collect()
    if not first:
        raise CsvImportError("the file is empty")
    return next(csv.reader([first[0][0]]))


def _has_quoted_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted field may run over several lines: its first line has an open quote."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def _parse(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """All data lines as text fields, with ``line_no``: their place in file name and line order."""
    schema = StructType([StructField(c, StringType(), True) for c in [*header, CORRUPT]])
    lines = (spark.read.schema(schema)
             .option("header", True).option("mode", "PERMISSIVE").option("escape", '"')
             .option("multiLine", _has_quoted_breaks(spark, path))  # such files aren't split
             .option("columnNameOfCorruptRecord", CORRUPT)
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .csv(path)
             .select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_line")))
    return sorted_positions(lines, ["_file", "_block", "_line"], out="line_no").drop(
        "_file", "_block", "_line")


def import_csv(spark: SparkSession, table: DataFrame, table_name: str, path: str,
               scratch: str | None = None):
    """Append the lines of ``path`` (a file, or a folder of files with equal headers) to ``table``.

    Ids that the file gives are kept. Lines without one get ids after the largest id of table and
    file, in file order; tables without an id get none. Columns that the header doesn't name are
    NULL. A line is skipped if its field count differs from the header's (``field_count``), if a
    value doesn't fit its column's type (``bad_value:<column>``), or if its id is in the table or
    on an earlier good line (``duplicate_id``).

    Returns ``(new_table, report, skipped)``: the report is one row ``inserted, skipped``;
    ``skipped`` lists ``line_no, reason, raw`` and is also kept in ``<scratch>/skipped.parquet``.
    """
    checkpoint_root(spark)
    header = read_header(spark, path)
    unknown = [c for c in header if c not in table.columns]
    if unknown:
        raise CsvImportError(f"unknown columns in header: {unknown}")
    scratch = scratch or work_folder(spark, "csv_import")
    types = {f.name: f.dataType for f in table.schema.fields}
    key = None if table_name in TABLES_WITHOUT_ID else TABLE_KEY[table_name]

    reason = F.when(F.col(CORRUPT).isNotNull(), "field_count")
    for c in header:
        misfit = F.col(c).isNotNull() & F.col(c).try_cast(types[c]).isNull()
        reason = reason.when(misfit, f"bad_value:{c}")
    lines = _parse(spark, path, header).withColumn("_reason", reason)
    if key in header:
        lines = lines.withColumn("_id", F.col(key).try_cast("long"))
        first = (lines.where("_reason is null and _id is not null")
                 .groupBy("_id").agg(F.min("line_no").alias("_first")))
        taken = table.select(F.col(key).alias("_id")).distinct().withColumn("_taken", F.lit(True))
        lines = lines.join(first.join(taken, "_id", "left"), "_id", "left").withColumn(
            "_reason", F.when(F.col("_reason").isNull() & (
                F.col("_taken").isNotNull() | (F.col("line_no") > F.col("_first"))),
                "duplicate_id").otherwise(F.col("_reason"))).drop("_first", "_taken")
    lines.write.parquet(f"{scratch}/parsed.parquet")
    lines = spark.read.parquet(f"{scratch}/parsed.parquet")
    if lines.isEmpty():
        raise CsvImportError("the file needs a header and at least one data line")

    raw = F.coalesce(F.col(CORRUPT), F.to_csv(F.struct(*header)))
    lines.where("_reason is not null").select(
        "line_no", F.col("_reason").alias("reason"), raw.alias("raw")).write.parquet(
        f"{scratch}/skipped.parquet")
    rows = lines.where("_reason is null").select(
        "line_no", *(["_id"] if key in header else []),
        *[F.col(c).try_cast(types[c]).alias(c) for c in header if c != key])
    if key:
        rows = _with_ids(rows, table, key)
    report = lines.agg(F.count_if(F.col("_reason").isNull()).alias("inserted"),
                       F.count_if(F.col("_reason").isNotNull()).alias("skipped"))
    return append(table, rows), report, spark.read.parquet(f"{scratch}/skipped.parquet")


def line_outcomes(table: DataFrame, scratch: str) -> DataFrame:
    """What became of each line that :func:`import_csv` read, from the folder it worked in.

    Returns ``line_no``, ``reason`` (NULL for lines that were stored) and the columns that the
    header names, as they were stored; they are NULL for skipped lines.  An id is NULL, too, if
    the line brought none.
    """
    lines = table.sparkSession.read.parquet(f"{scratch}/parsed.parquet")
    return lines.select("line_no", F.col("_reason").alias("reason"), *[
        F.when(F.col("_reason").isNull(), F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in table.schema.fields if f.name in lines.columns])


def _with_ids(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Add ``key``: the id a row brings as ``_id``, else the next free one in line order."""
    used = table.select(F.col(key).cast("long").alias("id"))
    given = None
    if "_id" in rows.columns:
        given = rows.where("_id is not null").withColumn(key, F.col("_id"))
        used = used.union(given.select("_id"))
        rows = rows.where("_id is null")
    base = used.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_base"))
    fresh = (ordered_positions(rows, ["line_no"], out="_place").crossJoin(base)
             .withColumn(key, F.col("_base") + F.col("_place")).drop("_base", "_place"))
    return fresh if given is None else given.unionByName(fresh)
