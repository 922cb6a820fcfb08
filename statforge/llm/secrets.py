"""Secrets in documents: assignments, access identifiers, long hex strings, and keys linked to their counterparts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind, pattern, group to measure and its least length. Order breaks ties between spans with one start.
KINDS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    # A shorter run of hex digits is no match; stating the length here skips the many in prose.
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
    # Weak on its own: the shape of a secret access key, with a character that no hex digest has. It may follow "=".
    (
        "key",
        r"(?<![A-Za-z0-9/+])(?=[0-9a-f]{0,39}[^0-9a-f])[A-Za-z0-9/+]{40}(?![A-Za-z0-9/+=])",
        0,
        40,
    ),
    ("endpoint", r"""https?://[^\s"'<>]+""", 0, 1),
)
BASE = ("assign", "access", "hex")
#: Code points within which a key and an access identifier or endpoint belong together.
SCOPE = 400


def _matches(kind: int, name: str, pattern: str, group: int, least: int) -> Column:
    """The matches of one kind in reading order, each with the length of the text since the one before."""
    text = F.col("text")
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = (lambda m: m) if group == 0 else (lambda m: F.regexp_extract(m, pattern, group))
    entries = F.zip_with(
        found,
        F.split(text, pattern, -1),
        lambda match, gap: F.struct(
            F.lit(kind).alias("kind"),
            F.length(gap).alias("gap"),
            F.length(match).alias("span"),
            (F.length(measured(match)) >= least).alias("valid"),
        ),
    )
    # The text after the last match pairs with no match.
    return F.when(text.rlike(pattern), F.filter(entries, lambda e: e["span"].isNotNull()))


def secret_spans(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key`` and ``spans``, an array of (start, kind, end).

    Positions are code points, ends exclusive, sorted by start and kind
    (an index into :data:`KINDS`). Assignments, access identifiers and hex
    strings always count. A string that merely has the shape of a secret key
    counts if an access identifier or an endpoint lies within ``scope`` code
    points before or after it, or overlaps it, as a key within a URL does. An
    ordered pass over the document's matches finds that without pairing them:
    of the partners that begin before a key, the one that reaches furthest is
    the nearest.

    ``text_key`` is the hash of the text; rows that repeat both ``doc_id`` and
    text give one row. A null text is empty and has no spans.
    """
    none = F.array().cast("array<struct<kind:int,gap:int,span:int,valid:boolean>>")
    lists = [F.coalesce(_matches(i, *kind), none) for i, kind in enumerate(KINDS)]
    matches = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.posexplode_outer(F.concat(*lists)).alias("pos", "m")
    ).select("doc_id", "text_key", "pos", "m.*").repartition("doc_id", "text_key")
    document = Window.partitionBy("doc_id", "text_key")
    # A repeated row repeats its positions; the first of each counts.
    once = matches.dropDuplicates(["doc_id", "text_key", "pos"])
    so_far = document.partitionBy("doc_id", "text_key", "kind").orderBy("pos")
    placed = once.withColumn("end", F.sum(F.col("gap") + F.col("span")).over(so_far)).withColumn(
        "start", F.col("end") - F.col("span")
    )
    names = [k[0] for k in KINDS]
    # Matches that are too short still take up their text; they count for nothing else.
    partner = F.col("valid") & F.col("kind").isin(names.index("access"), names.index("endpoint"))
    in_order = document.orderBy("start", "kind")
    before = F.max(F.when(partner, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    after = F.first(F.when(partner, F.col("start")), True).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    # A negative distance is an overlap.
    linked = (F.col("start") - F.col("before") <= scope) | (F.col("after") - F.col("end") <= scope)
    sure = F.col("kind").isin([names.index(k) for k in BASE])
    counts = F.col("valid") & (sure | ((F.col("kind") == names.index("key")) & linked))
    return (
        placed.withColumn("before", before).withColumn("after", after)
        .groupBy("doc_id", "text_key")
        .agg(F.sort_array(F.collect_list(F.when(counts, F.struct("start", "kind", "end")))).alias("spans"))
    )


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*[F.lit(k[0]) for k in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, the digest of the base spans, and all spans as text."""
    spans = F.col("spans")
    of = lambda *kinds: F.filter(spans, lambda s: s["kind"].isin([i for i, k in enumerate(KINDS) if k[0] in kinds]))
    return secret_spans(docs).select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(written(of(*BASE)), 256).alias("base_sha256"),
        written(spans).alias("spans"),
    )


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; other columns and rows stay as they are.

    Documents without a secret keep their text untouched, null included.
    """
    found = secret_spans(docs).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_found_id"), F.col("text_key").alias("_found_key"), F.col("spans").alias("_found_spans")
    )
    # Overlapping spans join: each kept piece runs from the furthest end so far to the next start.
    pieces = F.aggregate(
        "_found_spans",
        F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(
                (s["start"] >= done["at"]),
                F.concat(done["out"], F.substr(F.col("text"), done["at"] + 1, s["start"] - done["at"]), F.lit(mark)),
            ).otherwise(done["out"]).alias("out"),
        ),
        lambda done: F.concat(done["out"], F.substr(F.col("text"), done["at"] + 1)),
    )
    joined = docs.join(
        found,
        docs["doc_id"].eqNullSafe(found["_found_id"])
        & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == found["_found_key"]),
        "left",
    )
    text = F.when(F.col("_found_spans").isNull(), F.col("text")).otherwise(pieces)
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])
