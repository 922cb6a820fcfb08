"""Delivery delay buckets on built rows: edges, early receipt, missing times."""

from __future__ import annotations

import datetime as dt

from statforge.operators.quality import late_row_latency
from statforge.schemas import EVENT_LOGS

T = dt.datetime(2026, 3, 1, 12)


def test_latency_buckets_on_built_rows(spark):
    s = dt.timedelta(seconds=1)
    delays = [
        -5 * s,            # received before it was logged
        0 * s, 59 * s,     # under a minute
        60 * s,            # the minute edge opens the next bucket
        3599 * s, 6 * 3600 * s - s, 86399 * s,
        86400 * s, 3 * 86400 * s + s,
        7 * 86400 * s, 10 * 86400 * s,
        None,              # no receipt time
    ]
    rows = [(T, None if d is None else T + d) for d in delays]
    rows.append((None, T))  # no log time: not in any day
    df = spark.createDataFrame(rows, "log_time timestamp_ntz, recv_time timestamp_ntz")
    empty = spark.createDataFrame([], "log_time timestamp_ntz, recv_time timestamp_ntz")
    logs = {n: (df if n == "login_log" else empty) for n in EVENT_LOGS}
    got = late_row_latency(logs).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.table_name, r.log_date, r.rows) == ("login_log", T.date(), 12)
    assert (r.no_delay, r.future, r.under_1m, r.under_1h, r.under_6h, r.under_1d, r.under_7d, r.from_7d) == (
        1, 1, 2, 2, 1, 1, 2, 2,
    )
    assert r.max_delay_sec == 10 * 86400 and r.rerun_days == 10
