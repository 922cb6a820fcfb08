"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A group with over one in so many of all rows counts as large; fewer groups than this can.
LARGE_GROUPS = 1000


def with_group_value(rows: DataFrame, key: str, value: Column) -> DataFrame:
    """``rows`` with one more column, the aggregate ``value`` of all rows that share ``key`` (not null).

    Joining rows with their aggregated groups sends every group to one task,
    whatever its size. Here only small groups are joined that way. The values
    of large groups, fewer than ``LARGE_GROUPS``, are broadcast to where the
    rows lie. ``rows`` is read several times, so pass a checkpointed table.
    """
    groups = rows.groupBy(key).agg(value, F.count(F.lit(1)).alias("_rows"))
    is_large = F.col("_rows") > rows.count() / LARGE_GROUPS
    large = F.broadcast(groups.where(is_large).drop("_rows"))
    others = rows.join(large.select(key), key, "left_anti").join(groups.where(~is_large).drop("_rows"), key)
    return rows.join(large, key).unionByName(others)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``: long, not null).

    Alternates two steps until nothing changes: each node links its larger
    neighbours to the smallest one it knows, then its smaller ones likewise.
    Every step keeps the components and at most the number of links, and a
    chain of n nodes shrinks to a star in about log n rounds. Smallest
    neighbours are found by partial aggregation and given to a node's links
    by ``with_group_value``, so no task gathers a node with very many links.
    Each step ends in a reliable checkpoint, which keeps plans short and
    survives lost executors.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, state = links.checkpoint(), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        known = with_group_value(both, "a", F.least(F.min("b"), F.first("a")).alias("low"))
        large = known.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct().checkpoint()
        small = (
            with_group_value(large, "a", F.min("b").alias("low"))
            .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
            .where("a <> b")
            .distinct()
        )
        links = small.checkpoint()
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
