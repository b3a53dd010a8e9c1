"""Every report job against an independent DuckDB query over the same tables.

Run on the regular tables and on the odd copy, which carries NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from storeroom.operators import (
    customers,
    orders,
    search,
)
from storeroom.plans import reports
from tests.oracle import assert_same, duckdb_store

AS_OF = reports.BOOKS_CLOSE
RANGE = (reports.RANGE_FROM, reports.RANGE_TO)


def test_customer_history_matches_oracle(spark, sf001):
    df = reports.customer_history(spark, sf001)
    assert_same(df, duckdb_store(sf001), customers.customer_history_sql(1))
    for row in df.collect():
        assert len(row["items"]) == row["item_count"]
        if row["items"]:
            assert row["items"][0]["price"] == row["total_amount"]


def test_global_search_matches_oracle(spark, sf001):
    df = reports.global_search(spark, sf001)
    assert_same(df, duckdb_store(sf001), search.global_search_sql("ven"))


def test_global_search_keeps_full_rows_as_json(spark, sf001, scratch):
    import json

    reports.global_search(spark, sf001, out_folder=scratch).count()
    rows = spark.read.json(f"{scratch}/matches").collect()
    assert rows
    first = json.loads(rows[0]["row_json"])
    assert "ven" in " ".join(str(v).lower() for v in first.values())


def test_global_search_rejects_empty_term(spark, sf001):
    with pytest.raises(ValueError):
        reports.global_search(spark, sf001, term="")


def test_table_statistics_counts_every_row(spark, odd):
    got = {r["table_name"]: (r["row_count"], r["size_mb"]) for r in
           reports.table_statistics(spark, odd).collect()}
    con = duckdb_store(odd)
    for name, (rows, size_mb) in got.items():
        assert rows == con.execute(f"SELECT count(*) FROM {name}").fetchone()[0], name
        assert size_mb >= 0
    assert len(got) == 12
    ordered = [r["size_mb"] for r in reports.table_statistics(spark, odd).collect()]
    assert ordered == sorted(ordered, reverse=True)
