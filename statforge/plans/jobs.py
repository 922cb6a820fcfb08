"""Jobs that compute statistics and merge them into the stored table.

Every job follows the same plan: compute the incoming rows, keep them (they
are also checked and counted), merge them with the stored rows of the same days
only, materialize the merged days, and replace exactly those day partitions.
Each day's rows are written together; other days are not touched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.functions.days import DAY, as_date, date_lit, small_side
from statforge.operators import erasure, quality
from statforge.operators.accounts import account_profiles
from statforge.operators.activity import filled_presence
from statforge.operators.export import account_records, write_apart
from statforge.operators.monetization import segment_daily_report, segment_stat_rows
from statforge.operators.payouts import order_lines, reconcile_payouts
from statforge.operators.pricing import choose_offer_price
from statforge.operators.summaries import day_summaries, weekly_summary
from statforge.operators.upsert import dedupe_stats, upsert_stats
from statforge.plans.report import backfill_report, daily_report
from statforge.sources import stats_store as store
from statforge.sources.logs import log_path
from statforge.sources.partitioned import finish_writes, new_table, read_marker, remove_own, stage, write_marker


def store_incoming(
    spark: SparkSession,
    stats_path: str,
    incoming: DataFrame,
    refresh_time: dt.datetime | None,
) -> DataFrame:
    """Merge ``incoming`` into the table at ``stats_path``; return the whole new table.

    Only stored rows of the days present in ``incoming`` take part in the
    merge and only those day partitions are rewritten. The incoming rows are
    read several times, so they are computed once and kept (a lost cached block
    is recomputed from the same logs). The list of their days is broadcast if
    it is counted to be short, which prunes the scan of the stored table to
    those partitions. The returned frame reads the table as
    written; a later write replaces the files it reads, so act on it before
    writing again.
    """
    finish_writes(spark, stats_path)
    inc = incoming.persist()
    try:
        days = inc.select("created_date").distinct()
        existing = store.read_stats(spark, stats_path)
        touched = existing.join(small_side(days, days.count()), "created_date", "left_semi")
        merged = upsert_stats(touched, inc, refresh_time)
        store.write_days(spark, merged, stats_path)
    finally:
        inc.unpersist()
    return store.read_stats(spark, stats_path)


def daily_stats_job(
    spark: SparkSession,
    logs: Mapping[str, DataFrame],
    stats_path: str,
    now: dt.datetime,
    refresh_time: dt.datetime | None = None,
) -> DataFrame:
    """The scheduled run: the day before ``now`` merged into the stored table."""
    if now is None:
        raise ValueError("now is required")
    return store_incoming(spark, stats_path, daily_report(spark, logs, now), refresh_time)


def backfill_stats_job(
    spark: SparkSession,
    logs: Mapping[str, DataFrame],
    stats_path: str,
    first_day: dt.date,
    last_day: dt.date,
    run_offset: dt.timedelta = dt.timedelta(0),
    refresh_time: dt.datetime | None = None,
) -> DataFrame:
    """Recompute and store a whole range of days in one run."""
    first, last = as_date(first_day), as_date(last_day)
    incoming = backfill_report(spark, logs, first, last, run_offset)
    return store_incoming(spark, stats_path, incoming, refresh_time)


def chunk_ranges(first_day: dt.date, last_day: dt.date, chunk_days: int) -> list[tuple[dt.date, dt.date]]:
    """Consecutive day ranges of at most ``chunk_days`` covering ``[first_day, last_day]``."""
    out, d = [], as_date(first_day)
    last = as_date(last_day)
    while d <= last:
        e = min(d + dt.timedelta(days=chunk_days - 1), last)
        out.append((d, e))
        d = e + DAY
    return out


def backfill_resume(
    spark: SparkSession,
    logs: Mapping[str, DataFrame],
    stats_path: str,
    progress_path: str,
    first_day: dt.date,
    last_day: dt.date,
    run_offset: dt.timedelta = dt.timedelta(0),
    refresh_time: dt.datetime | None = None,
    chunk_days: int = 7,
    stop_after: int | None = None,
) -> DataFrame:
    """A range backfill that can be stopped at any moment and restarted with the same arguments.

    The range is cut into chunks of days. For each chunk, in order:
    the merged rows are written to a new staging folder and a ``staged``
    marker naming it is recorded; the chunk's day partitions are then
    replaced from that copy and a ``done`` marker is recorded. A restart
    skips done chunks, finishes a staged chunk from its copy (the table may
    already hold part of it) and recomputes the rest. ``stop_after`` ends the
    run after that many chunks, to rehearse an interruption. After the last
    chunk the run is closed, and the next call with the same arguments starts
    afresh, so rows that arrived meanwhile are counted.
    """
    first, last = as_date(first_day), as_date(last_day)
    tag = f"{first}_{last}_{int(run_offset.total_seconds() * 1_000_000)}"
    run = 0
    while read_marker(spark, f"{progress_path.rstrip('/')}/{tag}/{run}.closed") is not None:
        run += 1
    base = f"{progress_path.rstrip('/')}/{tag}/{run}"
    finish_writes(spark, stats_path)
    worked = 0
    for lo, hi in chunk_ranges(first, last, chunk_days):
        done_at, staged_at = f"{base}/{lo}.done", f"{base}/{lo}.staged"
        if read_marker(spark, done_at) is not None:
            continue
        if stop_after is not None and worked >= stop_after:
            return store.read_stats(spark, stats_path)
        marker = read_marker(spark, staged_at)
        own = marker is None
        if own:
            inc = backfill_report(spark, logs, lo, hi, run_offset).persist()
            existing = store.stats_for_days(store.read_stats(spark, stats_path), lo, hi)
            merged = upsert_stats(existing, inc, refresh_time)
            folder = f"{base}/{lo}-{uuid.uuid4().hex}"
            store.conform(merged).write.mode("errorifexists").parquet(folder)
            inc.unpersist()
            write_marker(spark, staged_at, {"folder": folder})
            marker = {"folder": folder}
        store.write_days(spark, None, stats_path, staged=marker["folder"])
        write_marker(spark, done_at, {"first": str(lo), "last": str(hi)})
        if own:
            remove_own(spark, marker["folder"])
        worked += 1
    write_marker(spark, f"{base}.closed", {"first": str(first), "last": str(last)})
    return store.read_stats(spark, stats_path)


def refresh_stale_days(
    spark: SparkSession,
    logs: Mapping[str, DataFrame],
    stats_path: str,
    stale_days: DataFrame,
    refresh_time: dt.datetime | None = None,
) -> DataFrame:
    """Recompute and store exactly the days listed in ``stale_days.created_date``.

    The list is bounded by the number of stored days, so it is collected to
    set the range of the report; the report is computed for that range and
    narrowed to the listed days before the merge.
    """
    days = sorted(r.created_date for r in stale_days.select("created_date").distinct().collect())
    if not days:
        return store.read_stats(spark, stats_path)
    first, last = days[0], days[-1]
    report = backfill_report(spark, logs, first, last)
    wanted = F.col("created_date").isin([date_lit(d) for d in days])
    return store_incoming(spark, stats_path, report.where(wanted), refresh_time)


def dedupe_table(spark: SparkSession, stats: DataFrame, out_path: str) -> DataFrame:
    """Write the repaired table (one row per key) to a new path and return it."""
    store.write_table(dedupe_stats(stats), out_path)
    return store.read_stats(spark, out_path)


def segment_stats_job(
    spark: SparkSession,
    logs: Mapping[str, DataFrame],
    stats_path: str,
    first_day: dt.date,
    last_day: dt.date,
    refresh_time: dt.datetime | None = None,
) -> DataFrame:
    """Store the per-location and per-store breakdowns of a range next to the totals."""
    first, last = as_date(first_day), as_date(last_day)
    incoming = segment_stat_rows(segment_daily_report(spark, logs, first, last))
    return store_incoming(spark, stats_path, incoming, refresh_time)


def dedupe_logs(spark: SparkSession, logs: Mapping[str, DataFrame], out_folder: str) -> DataFrame:
    """Write one deduplicated copy of each log to ``out_folder/<name>``, partitioned by log date.

    Returns ``table_name, rows_in, rows_out, removed``; ``rows_out`` is read
    back from what was written.
    """
    rows = []
    for name, log in logs.items():
        target = f"{out_folder.rstrip('/')}/{name}"
        quality.write_deduped(log, target)
        counts = (
            log.agg(F.count(F.lit(1)).alias("n")).first().n,
            spark.read.parquet(target).count(),
        )
        rows.append((name, int(counts[0]), int(counts[1]), int(counts[0] - counts[1])))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint, removed bigint")


def account_profiles_job(spark: SparkSession, logs: Mapping[str, DataFrame], out_path: str) -> DataFrame:
    """Write one profile row per account to the new table ``out_path`` and return it as stored."""
    return _written(account_profiles(logs), out_path)


def fill_presence_job(
    spark: SparkSession, presence: DataFrame, login_log: DataFrame, out_path: str, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Write the presence table, completed from the login log, to the new table ``out_path`` and return it as stored."""
    return _written(filled_presence(presence, login_log, first_day, last_day), out_path)


def erase_closed_accounts_job(
    spark: SparkSession,
    logs: Mapping[str, DataFrame],
    out_folder: str,
    as_of: dt.datetime,
    grace: dt.timedelta = dt.timedelta(days=30),
) -> DataFrame:
    """Write each log to ``out_folder`` without the personal data of accounts closed at least ``grace`` before ``as_of``.

    All rows stay, so every statistic does. Erased accounts get new numbers and
    lose their characters' names; devices that nobody else used get new keys,
    both alike in all logs. The tables that link old and new values exist only
    while the job runs; after a kill, delete the ``staging-erased-*`` folders
    beneath the checkpoint folder. Returns per log ``table_name, row_count,
    erased_rows, erased_accounts``, counted in what was written.
    """
    below = erasure.lowest_account(logs)
    links: list[str] = []

    def kept(rows: DataFrame, label: str) -> DataFrame:
        links.append(stage(spark, rows, f"erased-{label}"))
        return spark.read.schema(rows.schema).parquet(links[-1])

    try:
        closed = erasure.accounts_to_erase(logs["withdrawal_log"], as_of, grace)
        numbers = kept(erasure.new_numbers(kept(erasure.drawn_order(closed), "order"), below), "accounts")
        devices = kept(erasure.new_devices(logs, numbers), "devices")
        written = {
            name: _written(erasure.without_personal_data(log, numbers, devices), log_path(out_folder, name))
            for name, log in logs.items()
        }
    finally:
        for path in links:
            remove_own(spark, path)
    return erasure.erasure_summary(written, below)


def reconcile_payouts_job(
    spark: SparkSession, purchase_cash_log: DataFrame, store_payout_log: DataFrame, out_folder: str
) -> DataFrame:
    """Write one row per order to ``out_folder/orders`` and return it as stored.

    Purchases and statement lines without an order reference cannot be
    matched; they go to ``out_folder/without_order``, so the amounts of both
    tables together add up to all that was logged and paid.
    """
    lines = order_lines(purchase_cash_log, store_payout_log).persist()
    try:
        _written(lines.where("order_id is null").drop("order_id"), f"{out_folder.rstrip('/')}/without_order")
        return _written(reconcile_payouts(lines), f"{out_folder.rstrip('/')}/orders")
    finally:
        lines.unpersist()


def period_summaries_job(
    spark: SparkSession,
    daily_unique_login: DataFrame,
    logout_log: DataFrame,
    out_path: str,
    first_week: dt.date,
    last_week: dt.date,
) -> DataFrame:
    """Write a summary of each day to the new table ``out_path``, and answer for every week from that table alone.

    The weeks begin on Mondays. The week before the first is summarised as
    well, as accounts retained from it are counted.
    """
    first, last = as_date(first_week), as_date(last_week)
    days = day_summaries(spark, daily_unique_login, logout_log, first - 7 * DAY, last + 6 * DAY)
    return weekly_summary(spark, _written(days, out_path), first, last)


def choose_offer_price_job(
    spark: SparkSession, offer_log: DataFrame, logs: Mapping[str, DataFrame], cutoff: dt.datetime, out_path: str
) -> DataFrame:
    """Write the chance of a purchase and the best price for every offer from ``cutoff`` on to the new table ``out_path``."""
    return _written(choose_offer_price(offer_log, logs, cutoff), out_path)


def account_export_job(
    spark: SparkSession, tables: Mapping[str, DataFrame], out_path: str, accounts: Collection[int] | None = None
) -> DataFrame:
    """Write every row that ``tables`` keep of each account to a folder of its own, ``out_path/account_idx=<number>``.

    ``accounts`` are those who asked; by default every account is exported.
    The folder appears when all of it is written.
    """
    records = account_records(tables, accounts)
    with new_table(spark, out_path) as folder:
        write_apart(records, folder)
    return spark.read.schema(records.schema).parquet(out_path).select(*records.columns)


def _written(table: DataFrame, out_path: str) -> DataFrame:
    """A new table: the write fails if ``out_path`` exists, so no earlier table is ever replaced."""
    table.write.parquet(out_path)
    return table.sparkSession.read.schema(table.schema).parquet(out_path)
