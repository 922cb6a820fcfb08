"""Days on which a daily statistic departs from its previous four weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statforge.catalog import METRICS
from statforge.functions.days import as_date, date_lit
from statforge.operators.daily import daily_statistics

BASELINE_DAYS = 28
Z_LIMIT = 3.0
# The numeric statistics judged; the peak time and the two ratio texts are not.
JUDGED_TYPES = (1, 2, 3, 4, 5, 6, 7, 9, 10, 11, 12, 15, 16)


def metric_anomalies(spark: SparkSession, logs, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """``created_date, type, value, baseline_mean, baseline_std, z`` where ``|z| > 3``.

    The statistics are computed for the range and the 28 days before it in
    one pass; the baseline is a 28-row sliding window per type over the
    complete day list (one row per day), so rows, not dates, bound it.
    """
    first, last = as_date(first_day), as_date(last_day)
    names = [m.name for m in METRICS if m.code in JUDGED_TYPES]
    wide = daily_statistics(spark, logs, first - dt.timedelta(days=BASELINE_DAYS), last, names=names)
    codes = {m.name: m.code for m in METRICS}
    long = wide.select(
        "created_date",
        F.inline(F.array(*[
            F.struct(F.lit(codes[n]).cast("int").alias("type"), F.col(n).cast("long").alias("value")) for n in names
        ])),
    )
    w = Window.partitionBy("type").orderBy("created_date").rowsBetween(-BASELINE_DAYS, -1)
    scored = long.select(
        "created_date", "type", "value",
        F.avg("value").over(w).alias("baseline_mean"),
        F.stddev_pop("value").over(w).alias("baseline_std"),
        F.count("value").over(w).alias("n"),
    ).where((F.col("created_date") >= date_lit(first)) & (F.col("n") == BASELINE_DAYS))
    z = (F.col("value") - F.col("baseline_mean")) / F.col("baseline_std")
    return scored.where(F.col("baseline_std") > 0).select(
        "created_date", "type", "value", "baseline_mean", "baseline_std", z.alias("z")
    ).where(F.abs(F.col("z")) > Z_LIMIT)
