"""The steps of one daily run that have no reference SQL: the refresh stamp and the per-statistic union."""

from __future__ import annotations

import datetime as dt
import os

from statforge.plans import folder_queries, run_day


def test_refresh_stamp_is_the_time_of_the_write(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = dt.datetime.now().replace(microsecond=0) - dt.timedelta(seconds=1)
    df = run_day.fn_refresh_stamp(spark, folder)
    rows = df.collect()
    after = dt.datetime.now() + dt.timedelta(seconds=1)
    assert len(rows) == 16
    stamps = {r.refresh_time for r in rows}
    assert len(stamps) == 1
    stamp = stamps.pop()
    spark_now = spark.sql("SELECT localtimestamp() AS t").first().t
    assert abs((spark_now - stamp).total_seconds()) < 120
    assert before - dt.timedelta(hours=24) <= stamp <= after + dt.timedelta(hours=24)
    report = folder_queries.daily_report(spark, folder)
    assert sorted(map(tuple, df.drop("refresh_time").collect()), key=repr) == sorted(
        map(tuple, report.collect()), key=repr
    )


def test_union_of_statistics_reads_the_logs_once(spark, data_dir):
    df = run_day.union_metric_rows(spark, os.path.join(data_dir, "sf0.001"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "Scan parquet" not in text and "FileScan" not in text
    assert df.count() == 16 * df.select("created_date").distinct().count()
