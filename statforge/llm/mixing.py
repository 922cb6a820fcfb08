"""Choosing documents so that every source gives its share of the words, some of them more than once."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statforge.llm.storage import settled

WORD = r"[^\x20\x09-\x0D]+"
#: A budget up to this many words is fitted exactly; what lies beyond is first filled with whole documents.
EXACT_BUDGET = 1 << 17
#: Documents of equal source and length are ranked in slices of about this many.
_SLICE = 1000


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, exact: int = EXACT_BUDGET) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget`` as nearly as possible.

    ``lengths`` are distinct and positive, ``counts`` the documents there are.
    Every length first gives its share, rounded down, so the choice keeps the
    mixture of lengths. Longest documents first then fill what is left down to
    ``exact`` words at most, and a bounded knapsack over the remaining
    documents settles those: it finds, of all sums they can reach, the one
    nearest to the budget (of equals the lower).
    """
    total = int((lengths.astype(object) * counts).sum())
    if budget >= total:
        return counts.copy()
    # Slightly less than the share, so that rounding never takes too many.
    taken = np.floor(counts * (budget / total * (1 - 1e-9))).astype(np.int64)
    left, rest = counts - taken, budget - int((lengths.astype(object) * taken).sum())
    for i in np.argsort(-lengths):
        if rest <= exact:
            break
        more = min(int(left[i]), rest // int(lengths[i]))
        taken[i], left[i], rest = taken[i] + more, left[i] - more, rest - more * int(lengths[i])
    if rest > exact:
        # Every document left is longer than the rest.
        shortest = min(np.flatnonzero(left), key=lengths.__getitem__)
        taken[shortest] += int(lengths[shortest]) < 2 * rest
        return taken
    # Sums beyond twice the rest are further from it than no document at all.
    reached, bundles = np.full(2 * rest + 1, -1), []
    reached[0] = 0
    for i in np.argsort(lengths):
        free, size = int(left[i]), 1
        while free and reached[rest] < 0:
            size = min(size, free)
            weight = size * int(lengths[i])
            if weight > 2 * rest:
                break
            bundles.append((i, size, weight))
            new = np.flatnonzero((reached[:-weight] >= 0) & (reached[weight:] < 0)) + weight
            reached[new] = len(bundles)
            free, size = free - size, 2 * size
    sums = np.flatnonzero(reached >= 0)
    at = int(sums[np.abs(sums - rest).argmin()])
    while at:
        # A sum was reached with the bundle noted and earlier ones, so none is used twice.
        i, size, weight = bundles[reached[at] - 1]
        taken[i], at = taken[i] + size, at - weight
    return taken


def cycled_weights(docs: DataFrame, cycle: tuple[int, ...]) -> DataFrame:
    """``source`` and ``weight``: the sources of ``docs`` by code point, null last, weigh as in ``cycle``, over and over."""
    source = F.col("source").asc_nulls_last()
    ordered = docs.select(F.col("source").cast("string").alias("source")).distinct().repartitionByRange(source)
    # The low bits of these ids count the rows of a partition.
    place = F.monotonically_increasing_id()
    numbered = ordered.sortWithinPartitions(source).select(
        "source", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("row")
    )
    numbered = settled(numbered, "sources")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    bases = numbered.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("base"))
    weights = F.array(*map(F.lit, cycle))
    return numbered.join(bases, "part").select(
        "source", F.get(weights, ((F.col("base") + F.col("row")) % len(cycle)).cast("int")).alias("weight")
    )


def source_targets(sources: DataFrame, share: Fraction, most: int) -> DataFrame:
    """``sources`` (``source``, ``source_size``, ``weight``) with ``target``, the words each is to give.

    Together they give ``share`` times all words, in proportion to their
    weights. No source gives more than ``most`` times its words; what it
    cannot give goes to the others by weight, until none is above that limit.
    """
    limit = most * F.col("source_size")
    level, known = Fraction(0), None
    while True:
        full = limit <= F.lit(float(level)) * F.col("weight")
        size, given, weight, open_ = sources.agg(
            F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(~full, 1))
        ).first()
        if not weight or open_ == known:
            break
        level, known = (share * size - (given or 0)) / weight, open_
    level = F.lit(float(level)) * F.col("weight")
    return sources.withColumn("target", F.when(limit <= level, limit).otherwise(level).cast("double"))


def mix(docs: DataFrame, weights: DataFrame, share: Fraction = Fraction(3, 2), most: int = 2, seed: int = 0) -> DataFrame:
    """How often a training mixture takes each document so that every source meets its target.

    One row per document: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` of its source (:func:`source_targets`) and
    ``copies``, from 0 to ``most``. ``weights`` gives ``source`` and
    ``weight``, once for every source. Null sources are one source; a null
    text has no words. Rows that repeat a document each count as one.

    Every document is taken as often as its source's target allows for all of
    them. The words then missing come from one more copy of some: how many of
    each length follows from :func:`fit_budget`, and which ones from a seeded
    hash of their ids, so reruns agree. A source is fitted in one task, which
    sees a row for each different length, at most the square root of twice the
    source's words. Documents are ranked in small slices, so a source whose
    documents are mostly of one length does not gather anywhere.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = settled(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size")), "sizes")
    lengths = settled(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("documents")), "lengths")

    def by_source(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        """Join on the source, null included, and other keys."""
        right = right.withColumnsRenamed({key: f"_{key}" for key in ("source", *keys)})
        same = left["source"].eqNullSafe(right["_source"])
        for key in keys:
            same &= left[key] == right[f"_{key}"]
        return left.join(right, same).drop("_source", *[f"_{key}" for key in keys])

    sizes = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("documents")).alias("source_size"))
    targets = settled(source_targets(settled(by_source(sizes, weights), "weights"), share, most), "targets")

    def fit(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        length, count = (rows[c].to_numpy().astype(np.int64) for c in ("size", "documents"))
        target, source_size = round(rows["target"][0].as_py()), rows["source_size"][0].as_py()
        base, extra = min(target // source_size, most) if source_size else 0, np.zeros(len(length), np.int64)
        if base < most:
            words = length > 0
            extra[words] = fit_budget(length[words], count[words], target - base * source_size)
        out = rows.select(["source", "size", "documents", "source_size", "target"])
        return out.append_column("base", pa.array([base] * len(length), pa.int64())).append_column("extra", pa.array(extra))

    plan = by_source(lengths, targets).groupBy("source").applyInArrow(
        fit, "source string, size long, documents long, source_size long, target double, base long, extra long"
    )
    draw = F.xxhash64(F.lit(seed), "doc_id")
    # The draw as a fraction of its range picks the slice, so slices follow one another in the order of the draws.
    slices = F.floor((draw / F.lit(2.0**64) + 0.5) * F.ceil(F.col("documents") / _SLICE))
    planned = settled(by_source(sized, plan, "size").withColumns({"draw": draw, "slice": slices}), "planned")
    group = "source", "size"
    before = Window.partitionBy(*group).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    bases = planned.where("extra > 0").groupBy(*group, "slice").count().select(
        *group, "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")
    )
    place = F.row_number().over(Window.partitionBy(*group, "slice").orderBy("draw", "doc_id"))
    ranked = by_source(planned.where("extra > 0"), bases, "size", "slice")
    chosen = ranked.withColumn("copies", F.col("base") + (F.col("before") + place <= F.col("extra")).cast("long"))
    others = planned.where("extra = 0").withColumn("copies", F.col("base"))
    columns = "doc_id", "source", "size", "source_size", "target", "copies"
    return chosen.select(*columns).unionByName(others.select(*columns))
