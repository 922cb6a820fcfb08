"""Reports in the long layout of the statistics table, and their checks.

``backfill_report`` is the core: the sixteen statistics for every day of a
range, computed with one scan per log. ``daily_report`` is the same for the
single day before a run time, with the withdrawal window ending at the run
time. ``report_checks`` lists the values that the original 32-bit, abort-on-
error layout could not have stored.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.catalog import ALL, BY_CODE, INT32_MAX, METRICS
from statforge.functions.days import DAY, as_date, before_cutoff, day_bounds, range_filter
from statforge.functions.expressions import ratio_overflows
from statforge.operators.daily import daily_statistics
from statforge.schemas import REPORT_COLUMNS, REPORT_SCHEMA
from statforge.session import checkpoint_dir

_SLOT_TYPES = {f.name: f.dataType for f in REPORT_SCHEMA.fields}


def _stat_struct(code: int, name: str, slot: str) -> str:
    """SQL of the stat-row struct of type ``code``: ``name`` in ``slot``, NULL in the other slots.

    Written as one SQL expression so that building a report's sixteen
    structs costs one call into the JVM each rather than one per field.
    """
    fields = [f"'type', CAST({code} AS INT)"]
    for s in ("value_int", "value_bigint", "value_nvarchar", "value_date"):
        v = f"`{name}`" if s == slot else "NULL"
        fields.append(f"'{s}', CAST({v} AS {_SLOT_TYPES[s].simpleString()})")
    return f"named_struct({', '.join(fields)})"


def to_report_rows(wide: DataFrame) -> DataFrame:
    """Turn the wide statistics (one column per statistic) into 16 stat rows per day.

    Each row fills only its type's slot; a NULL statistic leaves all four
    slots NULL. ``location`` and ``app_store`` are -1: the totals.
    """
    rows = F.expr(f"inline(array({', '.join(_stat_struct(m.code, m.name, m.slot) for m in METRICS)}))")
    return wide.select("created_date", rows).select(
        *[
            F.lit(ALL).cast("int").alias(c) if c in ("location", "app_store") else F.col(c)
            for c in REPORT_COLUMNS
        ]
    )


def project_stat_row(values: DataFrame, code: int) -> DataFrame:
    """Stat rows of one statistic: ``created_date, value`` put in the slot of type ``code``.

    Location and store are -1 (totals); the other three slots are NULL.
    """
    metric = BY_CODE[code]
    row = F.expr(_stat_struct(code, "value", metric.slot))
    return values.select("created_date", row.alias("r")).select(
        "created_date", "r.*", F.lit(ALL).cast("int").alias("location"), F.lit(ALL).cast("int").alias("app_store")
    ).select(*REPORT_COLUMNS)


def union_metric_rows(wide: DataFrame) -> DataFrame:
    """The sixteen statistics of each day as stat rows, one projected frame per statistic, unioned.

    Gives the same rows as :func:`to_report_rows`. Each branch of the union
    keeps only its own statistic, so the optimizer would prune the sixteen
    branches into sixteen different plans and scan every log once per
    statistic. The wide frame (one row per day) is therefore checkpointed to
    the shared checkpoint folder first: the logs are scanned once, and the
    branches read the stored days.
    """
    checkpoint_dir(wide.sparkSession)
    wide = wide.checkpoint(eager=True)
    frames = [project_stat_row(wide.select("created_date", F.col(m.name).alias("value")), m.code) for m in METRICS]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def backfill_report(
    spark: SparkSession,
    logs: Mapping[str, DataFrame],
    first_day: dt.date,
    last_day: dt.date,
    run_offset: dt.timedelta = dt.timedelta(0),
) -> DataFrame:
    """The reports one scheduled run per day at ``midnight + run_offset`` would store, for a whole range."""
    wide = daily_statistics(spark, logs, as_date(first_day), as_date(last_day), run_offset)
    return to_report_rows(wide)


def daily_report(spark: SparkSession, logs: Mapping[str, DataFrame], now: dt.datetime) -> DataFrame:
    """The sixteen statistics of the day before ``now``, as stat rows.

    The day is ``[S, E)`` with ``E`` the midnight starting ``now``'s date;
    withdrawals are counted in ``[S, now)``.
    """
    start, end = day_bounds(now)
    return backfill_report(spark, logs, start.date(), start.date(), now - end)


def checks_from_wide(wide: DataFrame) -> DataFrame:
    """Problems of wide daily statistics (raw counts present): ``created_date, type, problem``."""
    problems: list[Column] = []

    def rule(code: int, problem: str, cond: Column) -> None:
        problems.append(F.when(cond, F.struct(F.lit(code).alias("type"), F.lit(problem).alias("problem"))))

    logins, dau, play = F.col("daily_sessions"), F.col("daily_active_users"), F.col("daily_play_time")
    rule(13, "zero_denominator", (logins > 0) & (dau == 0))
    rule(14, "zero_denominator", (play > 0) & (logins == 0))
    rule(13, "ratio_overflow", (logins > 0) & F.coalesce(ratio_overflows("daily_sessions", "daily_active_users"), F.lit(False)))
    rule(14, "ratio_overflow", (play > 0) & F.coalesce(ratio_overflows("daily_play_time", "daily_sessions * 60"), F.lit(False)))
    for m in METRICS:
        if m.slot == "value_int" or m.code == 12:
            rule(m.code, "int32_overflow", F.col(m.name) > INT32_MAX)
    found = F.filter(F.array(*problems), lambda x: x.isNotNull())
    return wide.select("created_date", F.inline(found)).select("created_date", "type", "problem")


def segment_checks(rows: DataFrame) -> DataFrame:
    """Segment statistic rows (``created_date, type, location, app_store, value``) the 32-bit layout could not store.

    The breakdowns hold counts and sums only, so the one rule is the 32-bit
    overflow of the types stored as 32-bit values (and of play time, which
    the original layout declared 32-bit). Returns ``created_date, type,
    location, app_store, problem``.
    """
    codes = [m.code for m in METRICS if m.slot == "value_int" or m.code == 12]
    return rows.where(F.col("type").isin(codes) & (F.col("value") > INT32_MAX)).select(
        "created_date", "type", "location", "app_store", F.lit("int32_overflow").alias("problem")
    )


def report_checks(
    spark: SparkSession,
    logs: Mapping[str, DataFrame],
    first_day: dt.date,
    last_day: dt.date,
    run_offset: dt.timedelta = dt.timedelta(0),
) -> DataFrame:
    """Days and statistics that divide by zero, overflow ``DECIMAL(7,2)`` or exceed 32 bits."""
    wide = daily_statistics(spark, logs, as_date(first_day), as_date(last_day), run_offset)
    return checks_from_wide(wide)


def strict_report(report: DataFrame) -> DataFrame:
    """Raise when any statistic of the report is NULL, as the original job aborted instead of writing."""
    bad = report.where(
        F.col("value_int").isNull() & F.col("value_bigint").isNull()
        & F.col("value_nvarchar").isNull() & F.col("value_date").isNull()
    ).select("created_date", "type").limit(20).collect()
    if bad:
        raise ValueError(f"statistics without a value: {[(r.created_date, r.type) for r in bad]}")
    return report


def day_after(day: dt.date, offset: dt.timedelta = dt.timedelta(0)) -> dt.datetime:
    """The run time whose report measures ``day``: the next midnight plus ``offset``."""
    return dt.datetime.combine(as_date(day) + DAY, dt.time()) + offset


def report_distortion(
    spark: SparkSession,
    logs: Mapping[str, DataFrame],
    first_day: dt.date,
    last_day: dt.date,
    internal_accounts: Collection[int] = (),
) -> DataFrame:
    """Each statistic as reported, and as it is without repeated log rows and ``internal_accounts``.

    The concurrency statistics (types 6 to 8) are left out, since their
    samples name neither accounts nor rows. ``logs`` needs ``log_idx`` where a
    log has one. Rows without an account stay in both.
    """
    kept = [m for m in METRICS if m.code not in (6, 7, 8)]

    def values(source: Mapping[str, DataFrame], name: str) -> DataFrame:
        wide = daily_statistics(spark, source, as_date(first_day), as_date(last_day), names=[m.name for m in kept])
        rows = F.array(*[
            F.struct(F.lit(m.code).alias("type"), F.col(m.name).cast("decimal(38,2)").alias(name)) for m in kept
        ])
        return wide.select("created_date", F.inline(rows))

    def cleaned(name: str, log: DataFrame) -> DataFrame:
        if internal_accounts and "account_idx" in log.columns:
            log = log.where(F.col("account_idx").isNull() | ~F.col("account_idx").isin(*internal_accounts))
        if "log_idx" not in log.columns:
            return log
        # Copies share their time, so other days need not be compared. Only signups count from the beginning.
        days = before_cutoff("log_time", day_after(last_day)) if name == "signup_log" else range_filter("log_time", first_day, last_day)
        return log.where(days).dropDuplicates(["log_idx"])

    corrected = values({name: cleaned(name, log) for name, log in logs.items()}, "corrected")
    return values(logs, "reported").join(corrected, ["created_date", "type"])
