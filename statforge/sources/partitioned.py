"""Replacing partitions of a Parquet table so that a killed job loses no rows.

Spark replaces a partition by deleting its folder and then moving the new one
into place; a job killed in between leaves neither. Here the new rows are first
written to a staging copy outside the table, and a marker in the table's folder
names the copy before anything is deleted. While a marker has no end mark,
readers take the partitions it covers from the copy, so they find every
partition whole at any moment, and every later write first completes the
unfinished ones. Names that start with an underscore are hidden from plain
readers of the table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statforge.session import checkpoint_dir

MARKERS = "_writes"


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder this library created in the same run."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)


def read_marker(spark: SparkSession, path: str) -> dict | None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        data = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(data)


def write_marker(spark: SparkSession, path: str, content: dict) -> None:
    """Write a small marker file atomically: to a new temporary name, then renamed."""
    tmp, fs = _fs(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(json.dumps(content).encode()))
    finally:
        out.close()
    final, _ = _fs(spark, path)
    if not fs.rename(tmp, final):
        raise RuntimeError(f"could not record {path}")


@contextmanager
def new_table(spark: SparkSession, path: str) -> Iterator[str]:
    """A folder to fill, which becomes the new folder ``path`` at the end; fails if that exists, so none is ever replaced."""
    final, fs = _fs(spark, path)
    if fs.exists(final):
        raise FileExistsError(path)
    tmp, _ = _fs(spark, f"{path.rstrip('/')}.{uuid.uuid4().hex}.tmp")
    fs.mkdirs(tmp)
    try:
        # Tasks need the full name, with the store it is in.
        yield fs.makeQualified(tmp).toString()
        if fs.exists(final) or not fs.rename(tmp, final):
            raise FileExistsError(path)
    finally:
        fs.delete(tmp, True)


def stage(spark: SparkSession, rows: DataFrame, label: str) -> str:
    """Write ``rows`` to a new folder under the checkpoint folder and return its path."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/staging-{label}-{uuid.uuid4().hex}"
    rows.write.mode("errorifexists").parquet(path)
    return path


def listed(spark: SparkSession, path: str) -> list[str]:
    """Full names of what the folder ``path`` holds; none if it does not exist."""
    folder, fs = _fs(spark, path)
    return [f.getPath().toString() for f in fs.listStatus(folder)] if fs.exists(folder) else []


def _unfinished(spark: SparkSession, path: str) -> list[str]:
    """Markers of the writes to ``path`` that have begun to replace partitions and not ended."""
    names = listed(spark, f"{path.rstrip('/')}/{MARKERS}")
    return sorted(n for n in names if n.endswith(".staged") and f"{n}.done" not in names)


def _staged_rows(spark: SparkSession, write: dict) -> DataFrame:
    return spark.read.schema(StructType.fromJson(write["schema"])).parquet(write["folder"])


def read_own(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table this library writes; empty when nothing, or no data file yet, has been written.

    Partitions that a stopped write left missing or half written come from
    that write's staging copy, which holds them whole. Reading changes nothing.
    """
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).parquet(path)
    for write in filter(None, (read_marker(spark, name) for name in _unfinished(spark, path))):
        staged, column = _staged_rows(spark, write), write["partition"]
        replaced = staged.select(F.col(column).alias("_replaced")).distinct()
        kept = table.join(replaced, table[column].eqNullSafe(replaced["_replaced"]), "left_anti")
        table = kept.unionByName(staged.select(*table.columns))
    return table


def _overwrite(spark: SparkSession, write: dict, path: str) -> None:
    (
        # One file for a small partition, several tasks for a large one.
        _staged_rows(spark, write).hint("rebalance", F.col(write["partition"]))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(write["partition"])
        .parquet(path)
    )


def replace_partitions(spark: SparkSession, staged: str, schema: StructType, path: str, partition_col: str) -> None:
    """Replace the partitions of ``path`` that occur in the staging copy ``staged``; others stay."""
    name = f"{path.rstrip('/')}/{MARKERS}/{uuid.uuid4().hex}"
    write = {"folder": staged, "partition": partition_col, "schema": schema.jsonValue()}
    write_marker(spark, f"{name}.staged", write)
    _overwrite(spark, write, path)
    remove_own(spark, f"{name}.staged")


def finish_writes(spark: SparkSession, path: str) -> None:
    """Complete the writes to ``path`` that a killed job left behind; call it before reading what to merge."""
    for name in _unfinished(spark, path):
        _overwrite(spark, read_marker(spark, name), path)
        write_marker(spark, f"{name}.done", {})
