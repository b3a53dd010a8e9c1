"""Writing changed tables as a new snapshot folder.

A job never overwrites its input: changed tables go to a fresh folder under the
shared checkpoint directory, laid out like any store folder, so later jobs (or
:meth:`Store.read`) open them directly.  Writing also cuts the lineage of long
change cascades.

:func:`write_snapshot` writes a whole store after a change.  Only rows that are new, or share a file
with a changed row, are written; every other file stays in use and is named in the new folder.
Compaction sorts orders by date, so a batch of edits touches the files of few months.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.schemas import TABLE_KEY, schema_of
from storeroom.session import work_folder
from storeroom.store import Store, TableEdit, list_path, table_path, table_paths


def write_tables(spark: SparkSession, label: str, tables: dict[str, DataFrame],
                 folder: str | None = None) -> str:
    """Write each table to ``<folder>/<name>.parquet`` and return the folder.

    ``folder`` defaults to a new folder under the checkpoint directory.
    """
    target = folder or work_folder(spark, label)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(target, name))
    return target


def read_back(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def _untouched_files(spark: SparkSession, paths: list[str], key: str,
                     keys: DataFrame) -> tuple[list[str], list[str]]:
    """The files that hold one of ``keys``, and all others.  Reads the key column only."""
    rows = spark.read.parquet(*paths)
    hit = {unquote(row["file"]) for row in
           rows.select(key, F.input_file_name().alias("file"))
           .join(keys.select(key), key, "left_semi").select("file").distinct().collect()}
    files = [unquote(file) for file in rows.inputFiles()]
    return [f for f in files if f in hit], [f for f in files if f not in hit]


def _write_edit(spark: SparkSession, name: str, paths: list[str], edit: TableEdit,
                target: str) -> list[str]:
    """Write the new and the edited rows of a table; the paths that hold it from now on."""
    new = [] if edit.added is None else [edit.added]
    if edit.keys is not None and paths:
        touched, paths = _untouched_files(spark, paths, TABLE_KEY[name], edit.keys)
        if touched:
            rows = spark.read.parquet(*touched).select(*schema_of(name).fieldNames())
            new.append(edit.edit(rows))
    for number, rows in enumerate(new):
        path = f"{target}/new/{name}-{number}.parquet"
        rows.write.mode("errorifexists").parquet(path)
        paths = [*paths, path]
    return paths


def write_snapshot(spark: SparkSession, label: str, store: Store,
                   folder: str | None = None) -> str:
    """Write a changed store as a complete store folder and return the folder.

    Tables that were replaced as a whole are written in full.  The old folder must be kept as long
    as the new one is used; compacting the new one makes it independent.
    """
    target = folder or work_folder(spark, label)
    missing = Store.read(spark, store.folder, store.names).missing if store.folder else ()
    for name in store.names:
        edit = store.edits.get(name, TableEdit())
        if edit is None or (store.folder is None and name in store.edits):
            store[name].write.mode("errorifexists").parquet(table_path(target, name))
        elif store.folder is not None:
            known = [] if name in missing else table_paths(spark, store.folder, name)
            paths = _write_edit(spark, name, known, edit, target)
            if paths:
                (spark.createDataFrame([(path,) for path in paths], "value string").coalesce(1)
                 .write.mode("errorifexists").text(list_path(target, name)))
    return target
