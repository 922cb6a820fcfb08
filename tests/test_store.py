"""Merging reports into the stored statistics table and reading it back."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statforge.operators.upsert import (
    DuplicateKeyError,
    anti_join_missing,
    dedupe_stats,
    semi_join_existing,
    upsert_stats,
)
from statforge.plans.jobs import daily_stats_job, store_incoming
from statforge.plans.report import daily_report
from statforge.schemas import GAME_STAT_SCHEMA
from statforge.sources.stats_store import read_stats, scan_stats_for_day, write_table

from edge_day import DAY, NOW, logs

OLD = dt.datetime(2024, 1, 1)
RUN1 = dt.datetime(2024, 3, 1, 6, 0)
RUN2 = dt.datetime(2024, 3, 2, 6, 0)


def stored_rows(spark):
    # Stale rows for the edge day, a breakdown row, a rerun leftover with a
    # NULL location, and a row of another day.
    rows = [
        (DAY, 1, 1, None, None, None, -1, -1, OLD),
        (DAY, 2, 99, None, None, None, -1, -1, OLD),
        (DAY, 2, 7, None, None, None, 7, 1, OLD),
        (DAY, 5, None, 1, None, None, None, -1, OLD),
        (dt.date(2024, 2, 28), 1, 42, None, None, None, -1, -1, OLD),
    ]
    return spark.createDataFrame(rows, GAME_STAT_SCHEMA)


def test_upsert_updates_inserts_and_keeps(spark):
    incoming = daily_report(spark, logs(spark), NOW)
    out = upsert_stats(stored_rows(spark), incoming, RUN1).collect()
    assert len(out) == 16 + 3
    by_key = {(r.created_date, r.type, r.location, r.app_store): r for r in out}
    assert by_key[(DAY, 2, -1, -1)].value_int == 4
    assert by_key[(DAY, 2, -1, -1)].refresh_time == RUN1
    assert by_key[(DAY, 2, 7, 1)].value_int == 7
    assert by_key[(DAY, 2, 7, 1)].refresh_time == OLD
    assert by_key[(dt.date(2024, 2, 28), 1, -1, -1)].value_int == 42
    nulls = [r for r in out if r.location is None]
    assert len(nulls) == 1 and nulls[0].refresh_time == OLD


def test_upsert_twice_equals_once(spark):
    incoming = daily_report(spark, logs(spark), NOW)
    once = upsert_stats(stored_rows(spark), incoming, RUN1)
    twice = upsert_stats(once, incoming, RUN1)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_duplicate_incoming_keys_rejected(spark):
    incoming = daily_report(spark, logs(spark), NOW)
    with pytest.raises(DuplicateKeyError):
        upsert_stats(stored_rows(spark), incoming.unionByName(incoming.limit(1)), RUN1)


def test_semi_and_anti_split_incoming(spark):
    incoming = daily_report(spark, logs(spark), NOW)
    semi = semi_join_existing(incoming, stored_rows(spark)).collect()
    anti = anti_join_missing(incoming, stored_rows(spark)).collect()
    assert sorted(r.type for r in semi) == [1, 2]
    assert len(semi) + len(anti) == 16


def test_job_writes_only_its_day_and_is_idempotent(spark, workdir):
    path = f"{workdir}/game_stat"
    write_table(stored_rows(spark), path)
    first = without_stamp(daily_stats_job(spark, logs(spark), path, NOW, refresh_time=RUN1))
    second = without_stamp(daily_stats_job(spark, logs(spark), path, NOW, refresh_time=RUN2))
    assert len(first) == len(second) == 19
    day = scan_stats_for_day(read_stats(spark, path), DAY).collect()
    assert len([r for r in day if r.type == 5]) == 2
    assert [r.value_int for r in day if r.location == 7] == [7]
    other = scan_stats_for_day(read_stats(spark, path), dt.date(2024, 2, 28)).collect()
    assert [(r.value_int, r.refresh_time) for r in other] == [(42, OLD)]
    assert first == second


def without_stamp(df):
    return sorted((tuple(r)[:-1] for r in df.collect()), key=repr)


def test_missing_table_is_created(spark, workdir):
    path = f"{workdir}/new_table"
    out = store_incoming(spark, path, daily_report(spark, logs(spark), NOW), RUN1)
    assert out.count() == 16
    assert out.where(F.col("refresh_time") == F.lit(RUN1)).count() == 16


def test_dedupe_keeps_latest_refresh(spark):
    rows = [
        (DAY, 5, None, 10, None, None, -1, -1, OLD),
        (DAY, 5, None, 20, None, None, None, -1, RUN1),
        (DAY, 5, None, 30, None, None, -1, -1, RUN1),
    ]
    out = dedupe_stats(spark.createDataFrame(rows, GAME_STAT_SCHEMA)).collect()
    assert [(r.value_bigint, r.location) for r in out] == [(30, -1)]
