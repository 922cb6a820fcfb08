"""Erasing closed accounts changes who rows belong to, and no statistic."""

from __future__ import annotations

import datetime as dt
import os

from statforge.plans.folder_queries import erase_closed_accounts_job
from statforge.plans.jobs import erase_closed_accounts_job as erase
from statforge.plans.report import backfill_report
from statforge.plans.spans import data_span
from statforge.schemas import LOG_NAMES, LOG_SCHEMAS
from statforge.sources.logs import read_log, read_logs

NOW = dt.datetime(2024, 7, 31, 6)
DUE = NOW - dt.timedelta(days=30)
SECOND = dt.timedelta(seconds=1)


def test_who_is_erased_and_what_becomes_of_the_rows(spark, workdir):
    closures = [
        (1, 1, DUE), (2, 1, DUE + SECOND),
        (3, 1, DUE), (3, 0, DUE),                      # cancelled at the same time
        (4, 0, DUE - SECOND), (4, 1, DUE),             # cancelled once, then closed for good
        (5, 1, DUE), (5, 1, NOW),                      # closed again just now
        (6, 1, DUE), (6, 0, NOW + SECOND),             # cancelled after the run
        (7, 2, DUE), (8, 1, None), (None, 1, DUE),
    ]
    # Device keys and names made up for the test.
    devices = [(1, "a"), (4, "a"), (1, "b"), (2, "b"), (6, "c"), (None, "d"), (1, "d"), (1, ""), (1, None), (2, "e"), (4, "A")]
    rows = {
        "withdrawal_log": [(i, t, t, a, k) for i, (a, k, t) in enumerate(closures)],
        "login_log": [(i, DUE, DUE, a, 1, 1, "1.0", d) for i, (a, d) in enumerate(devices)],
        "signup_log": [(1, DUE, DUE, 1, "a", 1, 1), (2, DUE, DUE, 9, "A", 1, 1)],
        "effective_signup_log": [(1, 1, 1, "Mo", DUE), (2, 2, 1, "Jo", DUE), (3, 4, 1, None, DUE)],
        "logout_log": [], "daily_unique_login": [(DUE.date(), 1), (DUE.date(), 1), (DUE.date(), None)], "purchase_cash_log": [],
    }
    logs = {n: spark.createDataFrame(r, LOG_SCHEMAS[n]) for n, r in rows.items()}
    counts = {r.table_name: tuple(r)[1:] for r in erase(spark, logs, workdir, NOW).collect()}
    assert counts == {
        "withdrawal_log": (13, 5, 3), "login_log": (11, 8, 3), "signup_log": (2, 1, 1), "effective_signup_log": (3, 2, 2),
        "logout_log": (0, 0, 0), "daily_unique_login": (3, 2, 1), "purchase_cash_log": (0, 0, 0),
    }
    new = {n: read_log(spark, workdir, n, LOG_SCHEMAS[n].fieldNames()).collect() for n in logs}
    number = {rows["login_log"][r.log_idx][3]: r.account_idx for r in new["login_log"]}
    assert {a for a, b in number.items() if a != b} == {1, 4, 6}
    assert len(set(number.values())) == len(number)
    assert {r.character_idx: (r.account_idx, r.character_name) for r in new["effective_signup_log"]} == {
        1: (number[1], ""), 2: (2, "Jo"), 3: (number[4], "")
    }
    key = {}
    for r in new["login_log"]:
        key.setdefault(rows["login_log"][r.log_idx][7], set()).add(r.device_key)
    assert all(len(k) == 1 for k in key.values())
    assert {old for old, k in key.items() if k != {old}} == {"a", "c"}
    assert {r.device_key for r in new["signup_log"]} == key["a"] | {"A"}


def test_no_statistic_changes(spark, data_dir, workdir):
    folder = os.path.join(data_dir, "sf0.001")
    counts = erase_closed_accounts_job(spark, folder, workdir).collect()
    assert sum(r.erased_rows for r in counts) > 0
    before = read_logs(spark, folder)
    first, last = data_span(before)
    after = read_logs(spark, workdir, [n for n in LOG_NAMES if n != "ccu_log"]) | {"ccu_log": before["ccu_log"]}
    reports = [sorted(map(tuple, backfill_report(spark, logs, first, last).collect()), key=repr) for logs in (before, after)]
    assert reports[0] == reports[1]
