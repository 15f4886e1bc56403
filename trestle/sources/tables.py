"""Reading the exported tables, and the typed-snapshot and export sinks."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trestle.schema import EXPORTED_TABLES, TABLE_DDL, columns, filled_columns, soft_delete_tables, struct_type


class SchemaDrift(ValueError):
    """A table does not carry the declared columns and types."""


def table_path(path: str, name: str) -> str:
    return f"{path.rstrip('/')}/{name}.parquet"


class Tables:
    """Lazy access to the tables stored under one folder as ``<name>.parquet``.

    Each table is read once per instance; reading is lazy, so only the
    columns and rows a plan needs reach the scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self.spark.read.parquet(table_path(self.path, name))
        return self._frames[name]


def read_declared(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table and fail unless it has exactly the declared columns and types."""
    df = spark.read.parquet(table_path(path, name))
    declared = struct_type(name)
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in declared.fields}
    missing = sorted(set(want) - set(have))
    extra = sorted(set(have) - set(want))
    wrong = sorted(n for n in want if n in have and have[n] != want[n])
    if missing or extra or wrong:
        detail = "; ".join(
            s
            for s in (
                f"missing {missing}" if missing else "",
                f"undeclared {extra}" if extra else "",
                ", ".join(f"{n} is {have[n].simpleString()} not {want[n].simpleString()}" for n in wrong),
            )
            if s
        )
        raise SchemaDrift(f"{name}: {detail}")
    return df.select([f.name for f in declared.fields])


def table_profile(name: str, df: DataFrame) -> DataFrame:
    """One row: table_name, row_count and rows breaking a promised non-null column."""
    filled = filled_columns(name)
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in filled]) if filled else F.lit(False)
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(any_null, 1)).alias("null_in_filled"),
    ).select(F.lit(name).alias("table_name"), "row_count", "null_in_filled")


def load_tables(spark: SparkSession, path: str, snapshot_dir: str | None = None) -> DataFrame:
    """Load every exported table with its declared schema and profile it.

    With ``snapshot_dir`` each typed table is also written there as Parquet,
    sorted within files by its key so later lookups can skip row groups.
    """
    frames = {name: read_declared(spark, path, name) for name in EXPORTED_TABLES}
    if snapshot_dir is not None:
        for name, df in frames.items():
            key = columns(name)[0][0]
            df.sortWithinPartitions(key).write.mode("errorifexists").parquet(table_path(snapshot_dir, name))
    profiles = [table_profile(name, df) for name, df in frames.items()]
    return reduce(DataFrame.unionByName, profiles)


def live_rows(tables: Tables) -> DataFrame:
    """Stored and live row counts of every table that has a soft-delete column."""
    parts = [
        tables[name].agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count(F.when(F.col("deleted_at").isNull(), 1)).alias("live_rows"),
        ).select(F.lit(name).alias("table_name"), "total_rows", "live_rows")
        for name in soft_delete_tables()
    ]
    return reduce(DataFrame.unionByName, parts)


def write_snapshot(df: DataFrame, root: str, name: str) -> str:
    """Write a table as a new snapshot folder and return its path.

    Snapshots are never written over a path that may still be read; each
    call makes a new folder under ``root``.
    """
    target = f"{root.rstrip('/')}/{name}/snapshot={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    return target


def write_json(df: DataFrame, target: str) -> str:
    """Export rows, nested ones included, as JSON lines keeping null fields."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(target)
    return target
