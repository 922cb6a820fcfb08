"""A hand-built day, 2024-02-29, with boundary rows, NULLs, ties and repeats.

The run is at 2024-03-01 06:00, so withdrawals count up to that time. The
rows and the expected values are worked out by hand.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from statforge.schemas import LOG_SCHEMAS, REQUIRED

NOW = dt.datetime(2024, 3, 1, 6, 0)
DAY = dt.date(2024, 2, 29)


def t(hh: int, mm: int = 0, ss: int = 0, day: int = 29, month: int = 2) -> dt.datetime:
    return dt.datetime(2024, month, day, hh, mm, ss)


NEXT = dict(day=1, month=3)

ROWS = {
    "signup_log": [
        (t(23, 59, 59, day=28), "a"), (t(0), "a"), (t(10), "a"), (t(11), None), (t(12), None), (t(0, **NEXT), "b"),
    ],
    "daily_unique_login": [(DAY, 1), (DAY, 1), (DAY, 2), (DAY, None), (dt.date(2024, 2, 28), 9)],
    "purchase_cash_log": [
        (t(9), 1, 3_000_000_000), (t(9, 30), 1, 500), (t(10), 2, None), (t(0, **NEXT), 3, 7),
    ],
    "ccu_log": [(t(8), 9), (t(12), 9), (t(13), 2), (t(14), None), (t(0, **NEXT), 9)],
    "withdrawal_log": [(t(10), 1), (t(5, 59, 59, **NEXT), 1), (t(6, **NEXT), 1), (t(11), 0), (t(12), 2)],
    "login_log": [(t(1),), (t(2),), (t(3),), (t(4),), (t(0, **NEXT),)],
    "logout_log": [(t(1, 10), 600), (t(2, 10), 150), (t(3, 10), None)],
    "effective_signup_log": [(t(10, 5),), (t(0, **NEXT),)],
}

EXPECTED = {
    1: 5, 2: 4, 3: 3, 4: 2, 5: 3_000_000_500, 6: 6, 7: 9, 8: t(12), 9: 2, 10: 1, 11: 2, 12: 750,
    13: "1.33", 14: "3.13", 15: 1, 16: 4,
}


def schema_of(name: str):
    fields = {f.name: f for f in LOG_SCHEMAS[name].fields}
    return T.StructType([fields[c] for c in REQUIRED[name]])


def frame(spark: SparkSession, name: str, rows) -> DataFrame:
    return spark.createDataFrame(rows, schema_of(name))


def logs(spark: SparkSession, **overrides) -> dict[str, DataFrame]:
    """The edge day's logs, with some tables replaced by other rows."""
    return {n: frame(spark, n, overrides.get(n, ROWS[n])) for n in ROWS}


def value(row) -> object:
    for slot in ("value_int", "value_bigint", "value_nvarchar", "value_date"):
        if row[slot] is not None:
            return row[slot]
    return None
