"""Loading raw store tables into a typed snapshot.

Every table is checked against its declared schema before anything is written:
a missing column or one of another type fails the whole job with no partial
output.  Rows are copied unchanged (no trimming, case folding or removal of
repeated rows); the snapshot is written to a new folder and its row counts
come from the written files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.schemas import STORE_TABLES, check_schema, schema_of
from storeroom.store import open_table, table_path


def load_store_snapshot(spark: SparkSession, folder: str, out_folder: str,
                        tables=STORE_TABLES) -> DataFrame:
    """Check, then copy each raw table of ``folder`` into ``out_folder``.

    Returns one row per table: ``table_name, row_count, column_count``.
    """
    raw = {}
    for name in tables:
        df = open_table(spark, folder, name)
        check_schema(name, df.schema)
        raw[name] = df.select(*[F.col(f.name).cast(f.dataType) for f in schema_of(name).fields])
    for name, df in raw.items():
        df.write.mode("errorifexists").parquet(table_path(out_folder, name))
    parts = [spark.read.parquet(table_path(out_folder, name)).agg(
        F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
        F.lit(len(schema_of(name).fields)).alias("column_count")) for name in tables]
    return reduce(DataFrame.unionByName, parts)
