"""Merging incoming statistic rows into stored ones.

The key of a statistic row is ``(created_date, type, location, app_store)``;
two keys match only when all four parts are equal and none is NULL, which is
exactly what an equi-join gives. ``upsert_stats`` is one full outer join on the
key: stored rows without a partner stay unchanged, those with one take all four
value slots from the incoming row, and incoming rows without one are inserted.
Nothing is broadcast, so neither side needs to be small. The separate views of
a merge (matched, missing, updated) leave the choice of join to the optimizer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.functions.days import refresh_stamp
from statforge.schemas import GAME_STAT_COLUMNS, REPORT_COLUMNS, STAT_KEY, STAT_SLOTS

KEY = list(STAT_KEY)


class DuplicateKeyError(ValueError):
    """Incoming statistic rows repeat a key."""


def _stamp(refresh_time: dt.datetime | None):
    return refresh_stamp(refresh_time)


def _all_set(cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def check_unique_keys(incoming: DataFrame) -> None:
    """Raise :class:`DuplicateKeyError` when two incoming rows share a key.

    Rows with a NULL key part can never match and are not compared.
    """
    dup = (
        incoming.where(_all_set(KEY))
        .groupBy(*KEY).count().where(F.col("count") > 1).limit(5).collect()
    )
    if dup:
        raise DuplicateKeyError(f"incoming rows repeat keys: {[tuple(r[k] for k in KEY) for r in dup]}")


def join_on_stat_key(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored and incoming rows sharing the full key, old and new values side by side."""
    inc = incoming.select(*KEY, *[F.col(s).alias(f"new_{s}") for s in STAT_SLOTS])
    old = existing.select(*KEY, *[F.col(s).alias(f"old_{s}") for s in STAT_SLOTS],
                          F.col("refresh_time").alias("old_refresh_time"))
    return old.join(inc, KEY, "inner").select(
        *KEY, *[f"old_{s}" for s in STAT_SLOTS], "old_refresh_time", *[f"new_{s}" for s in STAT_SLOTS]
    )


def semi_join_existing(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Incoming rows whose key is already stored, each once."""
    return incoming.join(existing.select(*KEY), KEY, "left_semi").select(*REPORT_COLUMNS)


def anti_join_missing(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Incoming rows whose key is not stored."""
    return incoming.join(existing.select(*KEY), KEY, "left_anti").select(*REPORT_COLUMNS)


def insert_missing_stats(
    existing: DataFrame, incoming: DataFrame, refresh_time: dt.datetime | None = None
) -> DataFrame:
    """Incoming rows with keys not yet stored, with their own location and store, stamped."""
    return anti_join_missing(incoming, existing).select(
        *REPORT_COLUMNS, _stamp(refresh_time).alias("refresh_time")
    )


def update_matched_stats(
    existing: DataFrame, incoming: DataFrame, refresh_time: dt.datetime | None = None
) -> DataFrame:
    """Stored rows an incoming row replaces: stored key, all four incoming slots, new stamp.

    The slots are replaced as a whole, NULLs included; several stored rows
    with one key all appear.
    """
    pairs = join_on_stat_key(existing, incoming)
    return pairs.select(
        *KEY, *[F.col(f"new_{s}").alias(s) for s in STAT_SLOTS], _stamp(refresh_time).alias("refresh_time")
    ).select(*GAME_STAT_COLUMNS)


def upsert_stats(
    existing: DataFrame,
    incoming: DataFrame,
    refresh_time: dt.datetime | None = None,
    check: bool = True,
) -> DataFrame:
    """The whole new table: untouched, updated and inserted rows.

    Applying the same incoming twice gives the same table as once, apart
    from ``refresh_time``.
    """
    if check:
        check_unique_keys(incoming)
    new = incoming.select(*REPORT_COLUMNS, _stamp(refresh_time).alias("refresh_time"), F.lit(True).alias("incoming"))
    old, new = existing.alias("old"), new.alias("new")
    same_key = [F.col(f"old.{k}") == F.col(f"new.{k}") for k in KEY]
    return old.join(new, same_key, "full_outer").select(
        *[F.when(F.col("new.incoming"), F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in GAME_STAT_COLUMNS]
    )


def dedupe_stats(stats: DataFrame) -> DataFrame:
    """One row per key, NULL location or store read as -1, keeping the latest refresh.

    Ties prefer a row whose location and store were both set, then larger
    slot values (NULL lowest). A ``max`` over a struct ordered by those
    fields picks the row in one partially aggregated pass, so a key repeated
    many times costs one partial row per task.
    """
    both_set = F.col("location").isNotNull() & F.col("app_store").isNotNull()
    keyed = stats.select(
        "created_date", "type",
        F.coalesce("location", F.lit(-1)).alias("location_k"),
        F.coalesce("app_store", F.lit(-1)).alias("app_store_k"),
        F.struct(
            F.col("refresh_time"), both_set.alias("both_set"),
            *[F.col(s) for s in STAT_SLOTS],
        ).alias("pick"),
    )
    best = keyed.groupBy("created_date", "type", "location_k", "app_store_k").agg(F.max("pick").alias("pick"))
    return best.select(
        "created_date", "type",
        *[F.col(f"pick.{s}").alias(s) for s in STAT_SLOTS],
        F.col("location_k").alias("location"), F.col("app_store_k").alias("app_store"),
        F.col("pick.refresh_time").alias("refresh_time"),
    ).select(*GAME_STAT_COLUMNS)
