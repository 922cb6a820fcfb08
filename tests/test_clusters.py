"""Accounts linked through shared devices, including chains across both logs."""

from __future__ import annotations

from pyspark.sql import types as T

from statforge.operators.devices import device_account_clusters, multi_account_devices

ROWS = T.StructType([
    T.StructField("account_idx", T.LongType()), T.StructField("device_key", T.StringType()),
    T.StructField("log_time", T.TimestampNTZType()),
])


def test_chains_through_signup_and_login_devices(spark):
    signups = [(5, "d1", None), (3, "d1", None), (3, "D2", None), (9, "solo", None), (11, "", None), (12, "", None)]
    logins = [(8, "D2", None), (8, "d3", None), (20, "d3", None), (30, "d2", None), (31, None, None), (32, None, None)]
    out = {r.account_idx: (r.cluster_id, r.cluster_size) for r in device_account_clusters(
        spark.createDataFrame(signups, ROWS), spark.createDataFrame(logins, ROWS)).collect()}
    # 5-3 share d1, 3-8 share D2, 8-20 share d3; d2 (lower case) is a
    # different key, and empty or NULL keys link nobody.
    assert out == {5: (3, 4), 3: (3, 4), 8: (3, 4), 20: (3, 4)}


def test_multi_account_devices_exact_keys(spark):
    rows = [(1, "x", None), (2, "x", None), (3, "x", None), (4, "X", None), (5, " x", None), (6, "", None),
            (7, "", None), (8, "", None)]
    out = multi_account_devices(spark.createDataFrame(rows, ROWS)).collect()
    assert [(r.device_key, r.accounts) for r in out] == [("x", 3)]


def test_long_chain_settles_on_smallest_account(spark):
    # Accounts 100..139 in a chain: account i and i + 1 share device "c<i>".
    signups = [(100 + i, f"c{i}", None) for i in range(39)] + [(101 + i, f"c{i}", None) for i in range(39)]
    out = device_account_clusters(spark.createDataFrame(signups, ROWS), spark.createDataFrame([], ROWS)).collect()
    assert sorted(r.account_idx for r in out) == list(range(100, 140))
    assert {(r.cluster_id, r.cluster_size) for r in out} == {(100, 40)}
