"""Exact duplicates: of equal texts the row with the largest ``doc_id`` stays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pieces that the copies of one text are dealt over before they are combined.
SALTS = 32


def sha256_of(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(docs: DataFrame, salts: int = SALTS, digest: Callable[[Column], Column] = sha256_of) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical; null counts as empty. Copies are
    combined in three steps, each grouping by the text itself beside its
    digest: within the task that reads them, within one of ``salts`` shares of
    the group, and over the shares. A text copied a billion times therefore
    reaches its last group as at most ``salts`` rows.

    The winners are then looked up by digest alone, without moving the texts
    again. Should different texts share a digest, they are told apart by a
    second lookup by text, which runs only if there are any.

    Rows that repeat both ``doc_id`` and text count as copies; each of them is
    marked ``kept`` if that id stays. Null ids lose to any other; a group of
    only null ids has a null ``keep_id`` and keeps its rows.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", digest(F.col("text")))
    shares = (
        keyed.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("digest", "text", "salt")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    texts = shares.groupBy("digest", "text").agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    winners = texts.select("digest", "keep_id", "group_size").checkpoint()
    clashing = winners.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("digest")
    found = keyed.select("doc_id", "digest", sha256_of(F.col("text")).alias("text_sha256"))
    if clashing.isEmpty():
        joined = found.join(winners, "digest")
    else:
        clear = found.join(clashing, "digest", "left_anti").join(winners, "digest")
        mixed = keyed.join(clashing, "digest", "left_semi")
        resolved = (
            mixed.groupBy("digest", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        )
        joined = clear.select("doc_id", "text_sha256", "keep_id", "group_size").unionByName(
            mixed.join(resolved, ["digest", "text"]).select(
                "doc_id", sha256_of(F.col("text")).alias("text_sha256"), "keep_id", "group_size"
            )
        )
    return joined.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
