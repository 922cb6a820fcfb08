"""The span of days a set of logs covers, and run times derived from it.

A folder-level query that is not given a range runs over every day its logs
hold: from the earliest to the latest date of their time columns. This is a
single global min/max aggregate (two scalars reach the driver).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.schemas import TIME_COLUMN


def data_span(logs: Mapping[str, DataFrame], names: Iterable[str] | None = None) -> tuple[dt.date, dt.date]:
    """``(first_day, last_day)``: the earliest and latest date among the named logs' times."""
    names = list(names) if names is not None else list(logs)
    parts = [
        logs[n].select(F.to_date(F.col(TIME_COLUMN[n])).alias("d")).agg(
            F.min("d").alias("lo"), F.max("d").alias("hi")
        )
        for n in names
    ]
    frame = parts[0]
    for p in parts[1:]:
        frame = frame.unionByName(p)
    row = frame.agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).first()
    if row is None or row.lo is None:
        raise ValueError(f"no timed rows in {names}")
    return row.lo, row.hi


def latest_date(df: DataFrame, col: str) -> dt.date:
    """The latest date in a date or timestamp column."""
    row = df.agg(F.max(F.to_date(F.col(col))).alias("hi")).first()
    if row is None or row.hi is None:
        raise ValueError(f"no rows with {col}")
    return row.hi
