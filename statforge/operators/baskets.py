"""What players buy together, and in which order they first buy it, mined with Spark ML."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.functions.days import day_of


def _purchases(purchase_cash_log: DataFrame) -> DataFrame:
    return purchase_cash_log.where("log_time is not null and product_code is not null and real_price > 0")


def _min_support(min_percent: int) -> float:
    """Slightly below the share wanted, as the miners round it; exact counts decide afterwards."""
    return max(0.0, min_percent / 100 - 1e-9)


def products_bought_together(purchase_cash_log: DataFrame, min_percent: int = 1) -> DataFrame:
    """Sets of products and one more that an account buys on the same day, in at least ``min_percent`` of all baskets.

    A basket holds the different products that an account bought on a day.
    """
    baskets = (
        _purchases(purchase_cash_log).groupBy("account_idx", day_of("log_time").alias("day"))
        .agg(F.sort_array(F.collect_set("product_code")).alias("items")).select("items").checkpoint()
    )
    n = baskets.count()
    model = FPGrowth(minSupport=_min_support(min_percent), minConfidence=0.0).fit(baskets)
    found = model.associationRules.select(
        F.sort_array("antecedent").alias("products"), F.col("consequent")[0].alias("also_bought"),
        F.round(F.col("support") * n).cast("long").alias("baskets"), "confidence", "lift",
    )
    return found.where(F.col("baskets") * 100 >= min_percent * n)


def first_purchase_paths(purchase_cash_log: DataFrame, min_percent: int = 1) -> DataFrame:
    """Orders of first purchases that at least ``min_percent`` of all buyers follow, with others in between or not.

    A buyer's first purchases are ordered by time; those of the same instant
    have no order and share a place.
    """
    first = _purchases(purchase_cash_log).groupBy("account_idx", "product_code").agg(F.min("log_time").alias("time"))
    at_once = first.groupBy("account_idx", "time").agg(F.sort_array(F.collect_list("product_code")).alias("items"))
    buyers = at_once.groupBy("account_idx").agg(F.sort_array(F.collect_list(F.struct("time", "items"))).alias("steps"))
    buyers = buyers.select(F.col("steps.items").alias("sequence")).checkpoint()
    n = buyers.count()
    longest = buyers.agg(F.max(F.size("sequence"))).first()[0] or 1
    miner = PrefixSpan(minSupport=_min_support(min_percent), maxPatternLength=longest, sequenceCol="sequence")
    ordered = F.forall("sequence", lambda step: F.size(step) == 1)
    return miner.findFrequentSequentialPatterns(buyers).where(ordered & (F.col("freq") * 100 >= min_percent * n)).select(
        F.flatten("sequence").alias("path"), F.col("freq").alias("buyers"), (F.col("freq") / n).alias("share")
    )
