"""Risk that a recently active account does not return within 14 days.

An account is described at a cutoff day ``C`` by what it did in the four
weeks ending ``C``: days present (all four weeks and the last one), days
since its last presence, login rows, hours played, money spent, tenure and
whether a closure of it stands at ``C``. Its label at ``C`` is 1 when it has
no presence in the 14 days after ``C``.

A logistic regression (Spark ML) is trained at the latest cutoff whose 14
following days are all in the data, and scores the accounts present in the
four weeks ending the latest presence date. Features are partial aggregates
per account joined on the account, so no account's rows meet in one task;
the training rows are checkpointed to the shared folder before the
optimizer's passes.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.functions.days import as_date, before_cutoff, date_lit, range_filter
from statforge.operators.activity import presence
from statforge.operators.segments import WINDOW_DAYS, account_measures
from statforge.session import checkpoint_dir

HORIZON_DAYS = 14
FEATURES = (
    "active_days", "active_days_7", "days_since_last", "logins", "play_hours", "spend", "tenure_days", "closed",
)


def churn_features(
    daily_unique_login: DataFrame,
    login_log: DataFrame,
    logout_log: DataFrame,
    purchase_cash_log: DataFrame,
    withdrawal_log: DataFrame,
    signup_log: DataFrame,
    cutoff: dt.date,
) -> DataFrame:
    """``account_idx`` and the features of each account present in the four weeks ending ``cutoff``."""
    c = as_date(cutoff)
    first = c - dt.timedelta(days=WINDOW_DAYS - 1)
    base = account_measures(daily_unique_login, logout_log, purchase_cash_log, signup_log, c)
    in_window = (F.col("login_date") >= date_lit(first)) & (F.col("login_date") <= date_lit(c))
    recent = (
        presence(daily_unique_login.where(in_window))
        .groupBy("account_idx")
        .agg(
            F.max("login_date").alias("last_seen"),
            F.count_if(F.col("login_date") > date_lit(c - dt.timedelta(days=7))).alias("active_days_7"),
        )
    )
    logins = (
        login_log.where(range_filter("log_time", first, c) & F.col("account_idx").isNotNull())
        .groupBy("account_idx")
        .agg(F.count(F.lit(1)).alias("logins"))
    )
    end = dt.datetime.combine(c + dt.timedelta(days=1), dt.time())
    closures = withdrawal_log.where(before_cutoff("log_time", end) & F.col("account_idx").isNotNull())
    standing = (
        closures.groupBy("account_idx")
        .agg(
            F.max(F.when(F.col("log_type") == 1, F.col("log_time"))).alias("closed_at"),
            F.max(F.when(F.col("log_type") == 0, F.col("log_time"))).alias("cancelled_at"),
        )
        .where(
            F.col("closed_at").isNotNull()
            & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") < F.col("closed_at")))
        )
        .select("account_idx", F.lit(1).alias("closed"))
    )
    return (
        base.join(recent, "account_idx")
        .join(logins, "account_idx", "left")
        .join(standing, "account_idx", "left")
        .select(
            "account_idx",
            "active_days",
            F.col("active_days_7").cast("long").alias("active_days_7"),
            F.datediff(date_lit(c), F.col("last_seen")).cast("long").alias("days_since_last"),
            F.coalesce(F.col("logins"), F.lit(0)).cast("long").alias("logins"),
            "play_hours",
            "spend",
            "tenure_days",
            F.coalesce(F.col("closed"), F.lit(0)).cast("int").alias("closed"),
        )
    )


def churn_labels(daily_unique_login: DataFrame, features: DataFrame, cutoff: dt.date) -> DataFrame:
    """``features`` with ``label`` 1.0 when the account has no presence in the 14 days after ``cutoff``."""
    c = as_date(cutoff)
    back = (
        presence(daily_unique_login)
        .where(
            (F.col("login_date") > date_lit(c))
            & (F.col("login_date") <= date_lit(c + dt.timedelta(days=HORIZON_DAYS)))
        )
        .select("account_idx")
        .distinct()
        .withColumn("returned", F.lit(1))
    )
    return features.join(back, "account_idx", "left").withColumn(
        "label", F.when(F.col("returned").isNull(), F.lit(1.0)).otherwise(F.lit(0.0))
    ).drop("returned")


def _model_input(features: DataFrame) -> DataFrame:
    return features.select(
        "*", *[F.log1p(F.greatest(F.col(f).cast("double"), F.lit(0.0))).alias(f"x_{f}") for f in FEATURES]
    )


def train_churn_model(training: DataFrame, seed: int = 7):
    """A fitted pipeline (assemble, standardize, logistic regression) over labelled feature rows."""
    checkpoint_dir(training.sparkSession)
    rows = _model_input(training).checkpoint()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"x_{f}" for f in FEATURES], outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    return pipeline.fit(rows)


def score_churn(model, features: DataFrame) -> DataFrame:
    """``features`` with ``churn_risk``, the model's probability that the account does not return."""
    scored = model.transform(_model_input(features))
    return scored.select(
        *features.columns, vector_to_array("probability")[1].alias("churn_risk")
    )


def churn_prediction(
    daily_unique_login: DataFrame,
    login_log: DataFrame,
    logout_log: DataFrame,
    purchase_cash_log: DataFrame,
    withdrawal_log: DataFrame,
    signup_log: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Churn risk of every account present in the four weeks ending ``as_of``.

    The model is trained at ``as_of - 14`` days, the latest cutoff whose
    label window ends by ``as_of``. Returns ``as_of, trained_at,
    account_idx``, the features and ``churn_risk``.
    """
    logs = (daily_unique_login, login_log, logout_log, purchase_cash_log, withdrawal_log, signup_log)
    train_at = as_date(as_of) - dt.timedelta(days=HORIZON_DAYS)
    training = churn_labels(daily_unique_login, churn_features(*logs, train_at), train_at)
    model = train_churn_model(training)
    scored = score_churn(model, churn_features(*logs, as_of))
    return scored.select(
        F.lit(as_date(as_of)).alias("as_of"), F.lit(train_at).alias("trained_at"), *scored.columns
    )
