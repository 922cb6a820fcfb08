"""Churn risk: exact features and labels on built rows, and held-out accuracy on the sample."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from statforge.operators import churn
from statforge.plans import folder_queries

C = dt.date(2026, 3, 10)


def _at(day, hour=12):
    return dt.datetime.combine(day, dt.time(hour))


def test_features_and_labels_on_built_rows(spark):
    def d(n):
        return C - dt.timedelta(days=n)

    presence_rows = [(d(0), 1), (d(3), 1), (d(3), 1), (d(10), 1), (d(20), 2), (d(2), 3), (d(1), None)]
    presence_rows += [(C + dt.timedelta(days=5), 1), (C + dt.timedelta(days=20), 2)]
    logins = [(1, _at(d(0)), 1), (2, _at(d(0), 13), 1), (3, _at(d(20)), 2), (4, _at(d(40)), 2)]
    logouts = [(1, _at(d(0), 14), 1, 7200)]
    purchases = [(1, _at(d(3)), 1, 300), (2, _at(d(3)), 1, None)]
    # Account 2's closure stands; account 3 closed and then cancelled; a closure after C is not seen.
    closures = [
        (1, _at(d(5)), 2, 1), (2, _at(d(4)), 3, 1), (3, _at(d(2)), 3, 0), (4, _at(C + dt.timedelta(days=1)), 1, 1),
    ]
    signups = [(1, _at(dt.date(2026, 1, 1)))]
    frames = (
        spark.createDataFrame(presence_rows, "login_date date, account_idx bigint"),
        spark.createDataFrame(logins, "log_idx bigint, log_time timestamp_ntz, account_idx bigint"),
        spark.createDataFrame(logouts, "log_idx bigint, log_time timestamp_ntz, account_idx bigint, play_time_sec int"),
        spark.createDataFrame(purchases, "log_idx bigint, log_time timestamp_ntz, account_idx bigint, real_price bigint"),
        spark.createDataFrame(closures, "log_idx bigint, log_time timestamp_ntz, account_idx bigint, log_type int"),
        spark.createDataFrame(signups, "account_idx bigint, log_time timestamp_ntz"),
    )
    features = churn.churn_features(*frames, C)
    got = {r.account_idx: r for r in churn.churn_labels(frames[0], features, C).collect()}
    assert set(got) == {1, 2, 3}
    a = got[1]
    assert (a.active_days, a.active_days_7, a.days_since_last, a.logins) == (3, 2, 0, 2)
    assert (a.play_hours, a.spend, a.tenure_days, a.closed, a.label) == (2.0, 300, (C - dt.date(2026, 1, 1)).days, 0, 0.0)
    b = got[2]
    assert (b.active_days, b.active_days_7, b.days_since_last, b.logins, b.closed) == (1, 0, 20, 1, 1)
    assert b.label == 1.0  # back only 20 days after the cutoff
    assert got[3].closed == 0 and got[3].label == 1.0 and got[3].tenure_days == 2


def test_held_out_accuracy_beats_recency(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    names = ("daily_unique_login", "login_log", "logout_log", "purchase_cash_log", "withdrawal_log", "signup_log")
    logs = folder_queries._full(spark, folder, *names)
    frames = [logs[n] for n in names]
    last = folder_queries.latest_date(logs["daily_unique_login"], "login_date")
    train_at, test_at = last - dt.timedelta(days=28), last - dt.timedelta(days=14)
    model = churn.train_churn_model(churn.churn_labels(frames[0], churn.churn_features(*frames, train_at), train_at))
    held_out = churn.churn_labels(frames[0], churn.churn_features(*frames, test_at), test_at)
    scored = churn.score_churn(model, held_out)
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_risk", labelCol="label").evaluate(scored)
    recency = held_out.withColumn("r", F.col("days_since_last").cast("double"))
    base = BinaryClassificationEvaluator(rawPredictionCol="r", labelCol="label").evaluate(recency)
    assert auc > 0.8 and auc > base


def test_query_scores_every_recent_account(spark, data_dir):
    df = folder_queries.churn_prediction(spark, os.path.join(data_dir, "sf0.01"))
    rows = df.collect()
    assert len(rows) == len({r.account_idx for r in rows}) > 0
    assert all(0.0 <= r.churn_risk <= 1.0 for r in rows)
    assert all(r.trained_at == r.as_of - dt.timedelta(days=14) for r in rows)
