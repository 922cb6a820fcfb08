"""Chance that a new account makes its first purchase within seven days of signup.

An account's early behaviour is what it did in the first three days after
its signup time: login rows, hours played (logouts), characters created,
and on how many later days (of the three, counted in 24-hour steps from the
signup time) it logged in again. Accounts younger than three days are
scored on the part of the window that has passed. Its label is 1 when it has a
purchase row in the seven days from its signup time.

A logistic regression (Spark ML) is trained on the accounts whose seven
days are all in the data and scores the accounts that signed up in the
last seven days. The rows of the four logs are unioned and joined to the
signup times once, on the account and the week, and filtered to the account's own
window; so an account with very many rows is spread over as many tasks as it has
weeks, and only its sums meet in one. The training rows are
checkpointed to the shared folder before the optimizer's passes.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statforge.operators.cohorts import signup_times
from statforge.session import checkpoint_dir

LABEL_DAYS = 7
EARLY_DAYS = 3
FEATURES = ("logins_early", "play_hours_early", "characters_early", "days_back")


def _within(t: str, days_from: int, days_to: int) -> Column:
    start = F.col("signup_time") + F.make_dt_interval(F.lit(days_from))
    end = F.col("signup_time") + F.make_dt_interval(F.lit(days_to))
    return (F.col(t) >= start) & (F.col(t) < end)


def early_behaviour(
    signup_log: DataFrame,
    login_log: DataFrame,
    logout_log: DataFrame,
    effective_signup_log: DataFrame,
    purchase_cash_log: DataFrame,
) -> DataFrame:
    """``account_idx, signup_time``, the early features and ``label`` (purchase within seven days)."""
    signups = signup_times(signup_log).select("account_idx", "signup_time")

    def events(df: DataFrame, t: str, kind: str, sec: Column | None = None) -> DataFrame:
        return df.where(F.col(t).isNotNull() & F.col("account_idx").isNotNull()).select(
            "account_idx",
            F.col(t).alias("t"),
            F.lit(kind).alias("kind"),
            (sec if sec is not None else F.lit(None)).cast("long").alias("sec"),
        )

    # The days that count for an account lie in the week of its signup and the next one.
    week = lambda t: F.floor(F.unix_date(F.col(t).cast("date")) / F.lit(LABEL_DAYS))
    weeks = F.explode(F.array(week("signup_time"), week("signup_time") + F.lit(1)))
    rows = (
        events(login_log, "log_time", "login")
        .unionByName(events(logout_log, "log_time", "logout", F.col("play_time_sec")))
        .unionByName(events(effective_signup_log, "create_time", "character"))
        .unionByName(events(purchase_cash_log, "log_time", "purchase"))
        .withColumn("week", week("t"))
        .join(signups.withColumn("week", weeks), ["account_idx", "week"])
        .where(_within("t", 0, LABEL_DAYS))
    )
    early = _within("t", 0, EARLY_DAYS)
    since = F.floor((F.unix_micros(F.col("t").cast("timestamp"))
                     - F.unix_micros(F.col("signup_time").cast("timestamp"))) / F.lit(86_400_000_000))
    login = early & (F.col("kind") == "login")
    per_account = rows.groupBy("account_idx").agg(
        F.count_if(login).alias("logins_early"),
        (reduce(Column.__add__, (F.coalesce(F.max((login & (since == day)).cast("int")), F.lit(0)) for day in range(EARLY_DAYS))) - F.lit(1)).alias("days_back"),
        (F.sum(F.when(early & (F.col("kind") == "logout"), F.col("sec"))) / F.lit(3600.0)).alias("play_hours_early"),
        F.count_if(early & (F.col("kind") == "character")).alias("characters_early"),
        F.max(F.when(F.col("kind") == "purchase", F.lit(1.0))).alias("label"),
    )
    return (
        signups.join(per_account, "account_idx", "left")
        .select(
            "account_idx",
            "signup_time",
            F.coalesce(F.col("logins_early"), F.lit(0)).cast("long").alias("logins_early"),
            F.coalesce(F.col("play_hours_early"), F.lit(0.0)).alias("play_hours_early"),
            F.coalesce(F.col("characters_early"), F.lit(0)).cast("long").alias("characters_early"),
            F.greatest(F.coalesce(F.col("days_back"), F.lit(0)), F.lit(0)).cast("long").alias("days_back"),
            F.coalesce(F.col("label"), F.lit(0.0)).alias("label"),
        )
    )


def _model_input(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*", *[F.log1p(F.greatest(F.col(f).cast("double"), F.lit(0.0))).alias(f"x_{f}") for f in FEATURES]
    )


def train_propensity_model(training: DataFrame):
    """A fitted pipeline (assemble, standardize, logistic regression) over labelled early-behaviour rows."""
    checkpoint_dir(training.sparkSession)
    rows = _model_input(training).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"x_{f}" for f in FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    return pipeline.fit(rows)


def score_propensity(model, rows: DataFrame) -> DataFrame:
    """``rows`` with ``purchase_chance``, the model's probability of a first purchase within seven days."""
    scored = model.transform(_model_input(rows))
    return scored.select(*rows.columns, vector_to_array("probability")[1].alias("purchase_chance"))


def payer_propensity(
    signup_log: DataFrame,
    login_log: DataFrame,
    logout_log: DataFrame,
    effective_signup_log: DataFrame,
    purchase_cash_log: DataFrame,
    data_end: dt.datetime,
) -> DataFrame:
    """Purchase chance of every account that signed up in the seven days before ``data_end``.

    Accounts that signed up at least seven days before ``data_end`` (their
    outcome is known) train the model. Returns ``account_idx, signup_time``,
    the early features and ``purchase_chance``.
    """
    rows = early_behaviour(signup_log, login_log, logout_log, effective_signup_log, purchase_cash_log)
    known = F.col("signup_time") + F.make_dt_interval(F.lit(LABEL_DAYS)) <= F.lit(data_end)
    model = train_propensity_model(rows.where(known))
    fresh = rows.where(~known & (F.col("signup_time") < F.lit(data_end))).drop("label")
    return score_propensity(model, fresh)
