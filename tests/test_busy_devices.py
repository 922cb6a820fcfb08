"""Busy devices found with bounded memory, across batches and a restart."""

from __future__ import annotations

import random
import time
from collections import Counter

from statforge.streaming.busy_devices import keep_frequent, stream_busy_devices


def test_frequent_devices_survive_a_full_table(spark):
    draw, most = random.Random(2), 20
    true, kept = Counter(), spark.createDataFrame([], "table_name string, device_key string, rows long")
    for _ in range(4):
        new = Counter(draw.choices(["farm", *map(str, range(300))], [60, *[1] * 300], k=400))
        true.update(new)
        rows = spark.createDataFrame([("login_log", k, n) for k, n in new.items()], kept.schema)
        merged = kept.unionByName(rows).groupBy("table_name", "device_key").agg({"rows": "sum"}).toDF(*kept.columns)
        kept = keep_frequent(merged, most).checkpoint()
        found = {r.device_key: r.rows for r in kept.collect()}
        assert len(found) <= most
        assert all(0 <= n - found.get(k, 0) <= sum(true.values()) / most for k, n in true.items())


def test_stream_restarts_without_losing_or_doubling_rows(spark, workdir):
    def land(part):
        for name, keys in (("signup_log", ["A", "a", None, ""]), ("login_log", ["farm"] * 60 + [f"{part}-{i}" for i in range(40)])):
            spark.createDataFrame([(k,) for k in keys], "device_key string").coalesce(1).write.mode("append").parquet(f"{workdir}/in/{name}.parquet")
            time.sleep(0.05)

    args = f"{workdir}/in", f"{workdir}/state", f"{workdir}/checkpoint", 0.02
    expected = {("signup_log", "A"), ("signup_log", "a"), ("login_log", "farm")}
    for part in (1, 2, 3):
        land(part)
        found = {(r.table_name, r.device_key): r.rows_estimate for r in stream_busy_devices(spark, *args, max_files_per_trigger=1).collect()}
        assert found["login_log", "farm"] == 60 * part and found["signup_log", "A"] == part
        assert {k for k, n in found.items() if n > 1 or k[0] == "signup_log"} == expected
    # Nothing new: the stored counts answer.
    assert stream_busy_devices(spark, *args).count() == 3
