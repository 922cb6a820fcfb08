"""Reading the source logs with declared columns and types.

A log lives at ``<folder>/<name>.parquet`` (one file or a folder of files,
possibly partitioned). Only the columns a query asks for are selected, so the
Parquet scan reads nothing else; extra columns in the files are ignored and a
missing column fails the read of that table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.schemas import LOG_NAMES, LOG_SCHEMAS, REQUIRED, SIDE_SCHEMAS, TIME_COLUMN


class MissingColumnError(ValueError):
    """A log file lacks a column the query needs."""


def log_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_log(
    spark: SparkSession,
    folder: str,
    name: str,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read one log or side table with the declared types of ``columns``.

    ``columns`` defaults to the columns the statistics job needs from that
    log, and to all declared ones of a side table. Each requested column is
    cast to its declared type.
    """
    schema = LOG_SCHEMAS.get(name) or SIDE_SCHEMAS.get(name)
    if schema is None:
        raise KeyError(f"unknown log {name!r}")
    wanted = list(REQUIRED.get(name, schema.fieldNames()) if columns is None else columns)
    declared = {f.name: f.dataType for f in schema.fields}
    unknown = [c for c in wanted if c not in declared]
    if unknown:
        raise KeyError(f"{name} has no declared column {unknown}")
    raw = spark.read.parquet(log_path(folder, name))
    present = set(raw.columns)
    missing = [c for c in wanted if c not in present]
    if missing:
        raise MissingColumnError(f"{name} lacks required column(s) {missing}")
    return raw.select(*[F.col(c).cast(declared[c]).alias(c) for c in wanted])


def read_logs(spark: SparkSession, folder: str, names: Iterable[str] = LOG_NAMES) -> dict[str, DataFrame]:
    """The named logs with the statistics job's columns."""
    return {n: read_log(spark, folder, n) for n in names}


def scan_logs(logs: dict[str, DataFrame]) -> DataFrame:
    """Rows and rows without a time, per log: ``table_name, row_count, null_time_rows``.

    Each log is aggregated once; the eight one-row results are unioned.
    """
    parts = []
    for name, df in logs.items():
        t = TIME_COLUMN[name]
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(t).isNull()).alias("null_time_rows"),
            ).select(F.lit(name).alias("table_name"), "row_count", "null_time_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
