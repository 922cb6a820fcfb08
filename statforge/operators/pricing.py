"""The price test of the starter offer: what each price brought, and which price to show a new account."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.functions.days import ntz

LATER = dt.timedelta(days=30)


def price_test_report(offer_log: DataFrame, purchase_cash_log: DataFrame) -> DataFrame:
    """Accounts, buyers and revenue per price group, and the mean revenue per account with its standard error.

    An account counts once, with its first offer; later purchases are those
    within 30 days of it. Purchases are narrowed to those days before their
    copies are removed, so only they are shuffled by row id.
    """
    offer = F.struct("offer_time", "offer_idx", "price_group", "price", "bought_time")
    first = offer_log.groupBy("account_idx").agg(F.min(offer).alias("offer")).select("account_idx", "offer.*")
    first = first.where("price_group is not null")
    spent = (
        purchase_cash_log.join(first.select("account_idx", "offer_time"), "account_idx")
        .where((F.col("log_time") >= F.col("offer_time")) & (F.col("log_time") < F.col("offer_time") + F.lit(LATER)))
        .dropDuplicates(["log_idx"])
        .groupBy("account_idx").agg(F.sum("real_price").alias("later"))
    )
    paid = F.when(F.col("bought_time").isNotNull(), F.col("price")).otherwise(0)
    accounts = first.join(spent, "account_idx", "left").select(
        "price_group", "bought_time", paid.alias("paid"), F.coalesce("later", F.lit(0)).alias("later")
    )
    total = F.col("paid") + F.col("later")
    return accounts.groupBy("price_group").agg(
        F.count(F.lit(1)).alias("accounts"), F.count("bought_time").alias("buyers"),
        F.sum("paid").alias("offer_revenue"), F.sum("later").alias("later_revenue"),
        F.avg(total).alias("revenue_per_account"), (F.stddev_pop(total) / F.sqrt(F.count(F.lit(1)))).alias("std_error"),
    )


#: What is known of an account when an offer is shown to it.
PLAY = ("logins", "login_days", "hours", "characters", "purchases", "spent", "age_days")


def offer_features(offer_log: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """``offer_log`` with the measures :data:`PLAY` of each account before its offer, log-scaled; 0 where there is no play.

    The logs are united into one list of small events, which joins the offers
    once and is summed per offer. Copies of a log row count as one.
    """
    def events(name: str, time: str, hours=F.lit(0.0), price=F.lit(0)) -> DataFrame:
        log = logs[name]
        rows = log.dropDuplicates(["log_idx"]) if "log_idx" in log.columns else log
        kind = F.lit(name).alias("kind")
        return rows.where(F.col(time).isNotNull()).select(
            "account_idx", F.col(time).alias("time"), kind, hours.cast("double").alias("hours"), price.cast("double").alias("price")
        )

    played = events("login_log", "log_time")
    for other in (
        events("logout_log", "log_time", hours=F.coalesce("play_time_sec", F.lit(0)) / 3600),
        events("effective_signup_log", "create_time"),
        events("purchase_cash_log", "log_time", price=F.coalesce("real_price", F.lit(0))),
        events("signup_log", "log_time"),
    ):
        played = played.unionByName(other)
    of = lambda kind: F.col("kind") == kind
    signed_up = F.min(F.when(of("signup_log"), F.col("time")))
    age = F.timestamp_diff("SECOND", signed_up, F.max("offer_time")) / 86_400
    measures = (
        offer_log.select("offer_idx", "account_idx", "offer_time").join(played, "account_idx")
        .where(F.col("time") < F.col("offer_time"))
        .groupBy("offer_idx").agg(
            F.count_if(of("login_log")).alias("logins"),
            F.count_distinct(F.when(of("login_log"), F.to_date("time"))).alias("login_days"),
            F.sum("hours").alias("hours"),
            F.count_if(of("effective_signup_log")).alias("characters"),
            F.count_if(of("purchase_cash_log")).alias("purchases"),
            F.sum("price").alias("spent"), age.alias("age_days"),
        )
    )
    scaled = [F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(c) for c in PLAY]
    return offer_log.join(measures, "offer_idx", "left").select(*[offer_log[c] for c in offer_log.columns], *scaled)


def choose_offer_price(offer_log: DataFrame, logs: dict[str, DataFrame], cutoff: dt.datetime) -> DataFrame:
    """For every offer from ``cutoff`` on the chance that it is bought, and the price with the highest expected revenue.

    A logistic regression on the account's play before the offer and the price
    shown learns from the offers before ``cutoff``; what was bought later
    counts as not bought. Each price shown before then is tried for each
    account; the prices of a test are set by hand, so their list is short.
    """
    known = offer_log.where("offer_time is not null")
    rows = offer_features(known, logs).checkpoint()
    past, shown = F.col("offer_time") < ntz(cutoff), F.col("offer_time") >= ntz(cutoff)
    inputs = ["log_price", *PLAY]
    assembler = VectorAssembler(inputCols=inputs, outputCol="features")
    label = F.coalesce(F.col("bought_time") < ntz(cutoff), F.lit(False)).cast("double")
    train = rows.where(past).select("*", F.log1p(F.col("price").cast("double")).alias("log_price"), label.alias("label"))
    model = LogisticRegression(regParam=1e-4, maxIter=100).fit(assembler.transform(train).select("features", "label"))
    prices = [
        F.struct(F.lit(r["price"]).alias("tried"), F.lit(False).alias("real"))
        for r in rows.where(past).select("price").distinct().collect()
    ]
    as_shown = F.struct(F.col("price").alias("tried"), F.lit(True).alias("real"))
    asked = rows.where(shown).select("*", F.inline(F.array(as_shown, *prices)))
    asked = asked.withColumn("log_price", F.log1p(F.col("tried").cast("double")))
    chance = vector_to_array("probability")[1]
    scored = model.transform(assembler.transform(asked)).select("offer_idx", "account_idx", "tried", "real", chance.alias("chance"))
    value = F.struct((F.col("tried") * F.col("chance")).alias("value"), (-F.col("tried")).alias("low"))
    return scored.groupBy("offer_idx", "account_idx").agg(
        F.max(F.when(F.col("real"), F.col("chance"))).alias("buy_chance"),
        (-F.max(F.when(~F.col("real"), value)).getField("low")).alias("best_price"),
    )
