"""Reading logs with declared columns."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from statforge.sources.logs import MissingColumnError, read_log, scan_logs


def test_extra_columns_ignored_and_types_declared(spark, workdir):
    folder = os.path.join(workdir, "logs")
    spark.createDataFrame(
        [(dt.datetime(2024, 1, 1, 1), "dev", 7, "extra")], "log_time timestamp_ntz, device_key string, location long, x string"
    ).write.parquet(f"{folder}/signup_log.parquet")
    df = read_log(spark, folder, "signup_log", ["log_time", "device_key", "location"])
    assert df.columns == ["log_time", "device_key", "location"]
    assert dict(df.dtypes)["location"] == "int"


def test_missing_required_column_fails(spark, workdir):
    folder = os.path.join(workdir, "logs")
    spark.createDataFrame([(dt.datetime(2024, 1, 1, 1),)], "log_time timestamp_ntz").write.parquet(
        f"{folder}/signup_log.parquet"
    )
    with pytest.raises(MissingColumnError):
        read_log(spark, folder, "signup_log")


def test_scan_counts_rows_and_timeless_rows(spark, workdir):
    folder = os.path.join(workdir, "logs")
    spark.createDataFrame(
        [(None,), (dt.datetime(2024, 1, 1, 1),), (dt.datetime(2024, 1, 1, 1),)], "log_time timestamp_ntz"
    ).write.parquet(f"{folder}/login_log.parquet")
    rows = scan_logs({"login_log": read_log(spark, folder, "login_log")}).collect()
    assert [(r.table_name, r.row_count, r.null_time_rows) for r in rows] == [("login_log", 3, 1)]
