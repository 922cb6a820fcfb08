"""Day windows and typed literals.

All times are zone-less (``timestamp_ntz``); a day is the half-open range
``[d 00:00, next midnight)``. Bounds are written as typed literals so that
Catalyst folds them and pushes the range filters into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DAY = dt.timedelta(days=1)


def ntz(value: dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal that does not depend on any time zone."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def date_lit(value: dt.date) -> Column:
    """A ``date`` literal."""
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.expr(f"DATE '{value.isoformat()}'")


def as_date(value: dt.date | str) -> dt.date:
    """Accepts a date, a datetime (its date) or ISO text."""
    if isinstance(value, str):
        return dt.date.fromisoformat(value[:10])
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def day_bounds(now: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """``(S, E)``: the midnight before ``now``'s date and the midnight starting it.

    The measured day of a run at ``now`` is ``[S, E)``. A missing ``now`` is
    rejected rather than producing an empty report.
    """
    if now is None:
        raise ValueError("now is required")
    if not isinstance(now, dt.datetime):
        now = dt.datetime.combine(now, dt.time())
    end = dt.datetime.combine(now.date(), dt.time())
    return end - DAY, end


def previous_day(ts: Column) -> Column:
    """The same wall-clock time one calendar day earlier."""
    return ts - F.expr("INTERVAL 1 DAY")


def day_floor_text(ts: Column) -> Column:
    """``yyyy-MM-dd 00:00:00`` text of the day holding ``ts``."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd"), F.lit(" 00:00:00"))


def text_to_timestamp(text: Column) -> Column:
    """Zone-less timestamp from ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text."""
    return F.to_timestamp_ntz(text)


def refresh_stamp(refresh_time: dt.datetime | None = None) -> Column:
    """The refresh time written with a row: ``refresh_time``, or the session's local time of the write."""
    if refresh_time is None:
        return F.localtimestamp().cast("timestamp_ntz")
    return ntz(refresh_time)


def day_list(spark: SparkSession, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One row per date from ``first_day`` to ``last_day`` inclusive, as ``created_date``.

    Built with ``range`` so that it needs no data and has a known row count.
    """
    first_day, last_day = as_date(first_day), as_date(last_day)
    if last_day < first_day:
        raise ValueError("last_day is before first_day")
    n = (last_day - first_day).days + 1
    return spark.range(n).select(
        F.date_add(date_lit(first_day), F.col("id").cast("int")).alias("created_date")
    )


def in_window(col: str | Column, start: dt.datetime | dt.date, end: dt.datetime | dt.date) -> Column:
    """Half-open range ``start <= col < end`` on a timestamp column."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ntz(start)) & (c < ntz(end))


def before_cutoff(col: str | Column, end: dt.datetime | dt.date) -> Column:
    """All history before ``end``."""
    c = F.col(col) if isinstance(col, str) else col
    return c < ntz(end)


def range_filter(col: str, first_day: dt.date, last_day: dt.date, extra: dt.timedelta = dt.timedelta(0)) -> Column:
    """Rows of a timestamp column that fall on any day of the range, extended by ``extra``."""
    return in_window(col, as_date(first_day), dt.datetime.combine(as_date(last_day) + DAY, dt.time()) + extra)


def day_of(col: str | Column) -> Column:
    """The date of a zone-less timestamp."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(c)


# Largest number of rows a per-day result may have to be broadcast to a join:
# such a result has at most a fixed number of rows per requested day, so its
# size is known before the job runs.
BROADCAST_MAX_ROWS = 2_000_000


def small_side(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when its row count is bounded by ``max_rows`` within the limit."""
    return F.broadcast(df) if max_rows <= BROADCAST_MAX_ROWS else df


def n_days(first_day: dt.date, last_day: dt.date) -> int:
    """Number of days in ``[first_day, last_day]``."""
    return (as_date(last_day) - as_date(first_day)).days + 1
