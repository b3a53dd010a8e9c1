"""Global search: a term across every text column of every store table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storeroom.schemas import STORE_TABLES, schema_of
from storeroom.store import Store


def global_search(store: Store, term: str, limit: int = 10,
                  tables=None) -> DataFrame:
    """Rows where any string column contains ``term`` (case-blind ``LIKE``), per table.

    Each table keeps its first ``limit`` matches by its first column (a top-k
    per table); the output is ``(table_name, match_rank, row_key, row_json)``,
    the last holding the whole row as JSON with NULLs written out.  Text
    columns are found from each table's schema.  An empty term is an error.
    """
    if term is None or term == "":
        raise ValueError("search term must not be empty")
    pattern = f"%{term}%"
    parts = []
    for name in tables or store.names:
        df = store[name]
        text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if not text_cols:
            continue
        key = df.columns[0]
        cond = reduce(lambda a, b: a | b,
                      [F.coalesce(F.col(c).ilike(pattern), F.lit(False)) for c in text_cols])
        order = [F.asc_nulls_last(c) for c in df.columns]
        top = df.where(cond).orderBy(*order).limit(limit)
        parts.append(top.select(
            F.lit(name).alias("table_name"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("match_rank"),
            F.col(key).cast("long").alias("row_key"),
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row_json")))
    if not parts:
        return store.spark.createDataFrame(
            [], "table_name string, match_rank int, row_key bigint, row_json string")
    return reduce(DataFrame.unionByName, parts)


def global_search_sql(term: str, limit: int = 10, tables=STORE_TABLES) -> str:
    """The kept ``(table_name, match_rank, row_key)`` of :func:`global_search`."""
    pat = ("%" + term + "%").replace("'", "''")
    parts = []
    for name in tables:
        fields = schema_of(name).fields
        key = fields[0].name
        cols = [f.name for f in fields if isinstance(f.dataType, StringType)]
        cond = " OR ".join(f"{c} ILIKE '{pat}'" for c in cols)
        parts.append(f"""
SELECT * FROM (SELECT '{name}' AS table_name,
       CAST(row_number() OVER (ORDER BY {key}) AS INTEGER) AS match_rank,
       CAST({key} AS BIGINT) AS row_key
FROM {name} WHERE {cond}) WHERE match_rank <= {int(limit)}""")
    return " UNION ALL ".join(parts)
