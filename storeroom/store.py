"""The :class:`Store`: one typed DataFrame per store table.

A store is an immutable snapshot.  Operators read tables from it and return new
DataFrames; a change returns a new :class:`Store` with some tables replaced.
Tables are laid out as ``<folder>/<table>.parquet`` (a file or a directory of
part files), which is how raw extracts arrive.  A snapshot written after a change may
instead hold ``<folder>/<table>.files``, a text that names the paths of the table's rows,
so that files without a changed row stay in use.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeroom.schemas import STORE_TABLES, check_schema, schema_of


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def list_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.files"


def _open(read: Callable[[str], DataFrame], path: str) -> DataFrame | None:
    """What ``read`` finds at ``path``, or None if nothing is there."""
    try:
        return read(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def table_paths(spark: SparkSession, folder: str, table: str) -> list[str]:
    """The paths that hold a table's rows: those its list names, or else its own."""
    listed = _open(spark.read.text, list_path(folder, table))
    return [table_path(folder, table)] if listed is None else [
        row["value"] for row in listed.collect()]


def open_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """All rows of a table as they are stored; an absent table raises."""
    own = _open(spark.read.parquet, table_path(folder, table))
    return spark.read.parquet(*table_paths(spark, folder, table)) if own is None else own


def read_table(spark: SparkSession, folder: str, table: str, *,
               allow_missing: bool = False) -> DataFrame | None:
    """Scan one table against its declared schema.

    Only the declared columns are kept, in declared order; the projection and any
    later filter reach the Parquet scan.  A missing table raises unless
    ``allow_missing``, in which case ``None`` is returned.
    """
    df = _open(lambda name: open_table(spark, folder, name), table)
    if df is None:
        if allow_missing:
            return None
        raise FileNotFoundError(f"no table {table} in {folder}")
    check_schema(table, df.schema)
    return df.select(*[df[f.name] for f in schema_of(table).fields])


def empty_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], schema_of(table))


@dataclass(frozen=True)
class TableEdit:
    """How a table differs from its files: some rows are edited, and others are new.

    ``keys`` holds the keys of all rows that ``edit`` changes; it works row by row.
    """

    keys: DataFrame | None = None
    edit: Callable[[DataFrame], DataFrame] | None = None
    added: DataFrame | None = None


class Store:
    """A bundle of the store's table DataFrames, keyed by table name.

    Tables of a store opened with :meth:`read` are scanned lazily, on first use,
    so a report that needs two tables never lists or opens the other ten.
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame | None],
                 missing: Iterable[str] = (), folder: str | None = None,
                 edits: Mapping[str, TableEdit | None] | None = None):
        self.spark = spark
        self._tables = dict(tables)
        self._missing = set(missing)
        self.folder = folder
        #: Changed tables; None stands for a table that was replaced as a whole.
        self.edits = dict(edits or {})

    @classmethod
    def read(cls, spark: SparkSession, folder: str,
             tables: Iterable[str] = STORE_TABLES) -> Store:
        """Open the tables of a store folder (lazily).

        A table whose files are absent becomes an empty table of its declared
        schema and is listed in :attr:`missing` (the coupon and return reports
        treat an absent table as empty).
        """
        return cls(spark, {name: None for name in tables}, folder=folder)

    def _load(self, table: str) -> DataFrame:
        df = read_table(self.spark, self.folder, table, allow_missing=True)
        if df is None:
            df = empty_table(self.spark, table)
            self._missing.add(table)
        self._tables[table] = df
        return df

    def __getitem__(self, table: str) -> DataFrame:
        df = self._tables[table]
        return self._load(table) if df is None else df

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(self._tables)

    @property
    def missing(self) -> frozenset[str]:
        for name, df in self._tables.items():
            if df is None:
                self._load(name)
        return frozenset(self._missing)

    def replace(self, **tables: DataFrame) -> Store:
        """A new store with the given tables swapped in."""
        return self._changed(tables, dict.fromkeys(tables))

    def _changed(self, tables: Mapping[str, DataFrame],
                 edits: Mapping[str, TableEdit | None]) -> Store:
        return Store(self.spark, {**self._tables, **tables}, self._missing - set(tables),
                     self.folder, {**self.edits, **edits})

    def add_rows(self, **rows: DataFrame) -> Store:
        """A new store with rows appended to tables; columns that they lack become NULL."""
        tables, edits = {}, {}
        for name, new in rows.items():
            shaped = new.select(*[
                (F.col(f.name) if f.name in new.columns else F.lit(None)).cast(f.dataType)
                .alias(f.name) for f in self[name].schema.fields])
            tables[name] = self[name].unionByName(shaped)
            edits[name] = edit = self.edits.get(name, TableEdit())
            if edit is not None:
                edits[name] = TableEdit(edit.keys, edit.edit, shaped if edit.added is None
                                        else edit.added.unionByName(shaped))
        return self._changed(tables, edits)

    def edit_rows(self, table: str, keys: DataFrame,
                  edit: Callable[[DataFrame], DataFrame]) -> Store:
        """A new store in which ``edit`` changed the rows whose key is in ``keys``.

        ``keys`` has the table's key column.  ``edit`` takes and returns rows of the table and
        leaves all others as they are.
        """
        before = self.edits.get(table, TableEdit())
        if before is not None:
            first = before.edit
            before = TableEdit(
                keys if before.keys is None else before.keys.unionByName(keys),
                edit if first is None else lambda rows: edit(first(rows)),
                None if before.added is None else edit(before.added))
        return self._changed({table: edit(self[table])}, {table: before})

    # Short names for the most used tables.
    @property
    def products(self) -> DataFrame:
        return self["shop_products"]

    @property
    def orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def shoppers(self) -> DataFrame:
        return self["shoppers"]

    @property
    def sellers(self) -> DataFrame:
        return self["sellers"]

    @property
    def feed(self) -> DataFrame:
        return self["store_feed"]

    def write(self, folder: str, tables: Iterable[str] | None = None) -> None:
        """Write tables to ``folder`` in the same layout :meth:`read` expects.

        The folder must be new: a snapshot never overwrites its input.
        """
        for name in (tables or self.names):
            self[name].write.mode("errorifexists").parquet(table_path(folder, name))
