"""Near duplicates by SimHash: documents whose fingerprints differ in few bits, directly or in chains."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statforge.llm.components import connected_components, with_group_value

#: Words to a shingle, and the most bits in which linked fingerprints differ.
SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints that a cell holds on average; their variants fill about 32 MB.
CELL_FINGERPRINTS = 1000
#: Shingles whose bits are counted at once, which bounds memory for very long texts.
_BLOCK = 1 << 16


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text.

    A-Z are lower-cased and words split at ASCII white space. A bit is set if
    it is set in over half the XXH64 values (seed 42) of the shingles, repeats
    included. A text with fewer words than a shingle is one shingle; one
    without words has fingerprint 0.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(t) + 1 for t in tokens]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(tokens) - words + 1)
    firsts, lasts = starts[:n].tolist(), ends[min(words, len(tokens)) - 1 :].tolist()
    digest = xxhash.xxh64_digest
    set_in = np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(firsts[at : at + _BLOCK], lasts[at : at + _BLOCK])])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_in * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of every row; a null text counts as empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py() or "", words) for t in batch["text"]], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"
    return docs.select("doc_id", "text").mapInArrow(of_batches, schema)


def _groups(cell_bits: int) -> list[list[int]]:
    """The 64 bit positions dealt over ``cell_bits`` groups."""
    return [list(range(g, 64, cell_bits)) for g in range(cell_bits)]


def _flips(cell_bits: int, radius: int) -> dict[int, np.ndarray]:
    """Masks of up to ``radius`` bits, by how they change the fingerprint's cell."""
    by_change: dict[int, list[int]] = {}
    for n in range(radius + 1):
        for bits in combinations(range(64), n):
            change = 0
            for b in bits:
                change ^= 1 << (b % cell_bits)
            by_change.setdefault(change, []).append(sum(1 << b for b in bits))
    return {change: np.array(masks, np.uint64) for change, masks in by_change.items()}


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _cell(column: str, cell_bits: int) -> Column:
    """The parities of the bit groups: which cell a fingerprint or variant lies in."""
    parity = lambda bits: F.bit_count(F.col(column).bitwiseAND(F.lit(_signed(sum(1 << b for b in bits)))).cast("long")) % 2
    return sum((parity(bits) * (1 << g) for g, bits in enumerate(_groups(cell_bits))), F.lit(0)).cast("int")


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join all fingerprints (column ``fingerprint``, distinct) within ``max_bits`` of another.

    Two fingerprints that differ in at most ``max_bits`` share a variant that
    lies within half as many flips of each. All variants are formed and those
    of equal value meet. They are formed where they meet: a variant's cell is
    given by the parities of a few groups of its bits, and a fingerprint is
    sent once to each cell that holds any of its variants, instead of once for
    each of the 2,081 variants (radius 2). Parities mix all bits, so cells
    stay even although some bits of fingerprints are nearly always alike, and
    their number grows with that of the fingerprints.

    Colliding fingerprints are verified by their differing bits. Within a cell
    each cluster comes out as links to one member, not as all its pairs.
    """
    radius = (max_bits + 1) // 2
    count = distinct.count()
    cell_bits = min(30, max(2, math.ceil(math.log2(max(1, count / CELL_FINGERPRINTS)))))
    flips = _flips(cell_bits, radius)
    changes = F.array(*[F.lit(c) for c in flips])
    sent = (
        distinct.select("fingerprint", _cell("fingerprint", cell_bits).alias("own"))
        .select("fingerprint", F.explode(changes).alias("change"), "own")
        .select("fingerprint", "change", F.col("own").bitwiseXOR(F.col("change")).alias("cell"))
    )

    def meet(cell: pa.Table) -> pa.Table:
        prints = cell["fingerprint"].to_numpy().view(np.uint64)
        change = cell["change"].to_numpy()
        order = np.argsort(change, kind="stable")
        values, owners, flipped = [], [], []
        for part in np.split(order, np.flatnonzero(np.diff(change[order])) + 1):
            masks = flips[int(change[part[0]])]
            values.append((prints[part][:, None] ^ masks[None, :]).ravel())
            owners.append(np.repeat(part.astype(np.int32), len(masks)))
            if max_bits % 2:
                flipped.append(np.tile(np.bitwise_count(masks), len(part)))
        value, owner = np.concatenate(values), np.concatenate(owners)
        # Each variant links its owners to the first. With an odd distance that must be one with the fewest flips:
        # two owners at the full radius may lie too far apart.
        order = np.lexsort((np.concatenate(flipped), value)) if flipped else np.argsort(value)
        del values, owners, flipped
        value, owner = value[order], owner[order]
        repeated = value[1:] == value[:-1]
        same = np.flatnonzero(repeated) + 1
        starts = np.flatnonzero(np.append(True, ~repeated))
        first = starts[np.searchsorted(starts, same, "right") - 1]
        pairs = np.unique(np.sort(np.stack([owner[first], owner[same]]), axis=0), axis=1)
        a, b = pairs[:, np.bitwise_count(prints[pairs[0]] ^ prints[pairs[1]]) <= max_bits]
        low = np.arange(len(prints))
        while True:
            least = np.minimum(low[a], low[b])
            new = low.copy()
            np.minimum.at(new, a, least)
            np.minimum.at(new, b, least)
            new = new[new]
            if (new == low).all():
                break
            low = new
        member = np.flatnonzero(low != np.arange(len(prints)))
        return pa.table({"a": prints[member].view(np.int64), "b": prints[low[member]].view(np.int64)})

    return sent.groupBy("cell").applyInArrow(meet, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between
    fingerprints that differ in at most ``max_bits``; rows with equal
    fingerprints are linked. Texts without words share fingerprint 0 and are
    linked like any other; null texts are among them. Null ids take part and
    never name a component unless it has no other.
    """
    printed = fingerprints(docs, words).checkpoint()
    distinct = printed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    links = linked_fingerprints(distinct.select("fingerprint"), max_bits)
    linked = connected_components(links)
    placed = distinct.join(linked, distinct["fingerprint"] == linked["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = with_group_value(placed.checkpoint(), "component", F.min("first_id").alias("component_id"))
    named = named.select("fingerprint", "component_id")
    return printed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
