"""Passages that occur more than once in a corpus, found by suffix arrays and cut out.

A suffix array of the whole corpus would have to hold each suffix's text in
every task that sorts it. Instead each window of ``length`` bytes names one
anchor within it: the place where ``KEY`` bytes have the least hash. Equal
windows name the same place, so they meet wherever texts with the same anchor
bytes are brought together, and only suffixes that start at anchors are
sorted, about one in a hundred.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from statforge.llm.storage import HashSet, new_folder, stored_hashes
from statforge.llm.suffixes import covered

LENGTH = 400
#: Different surroundings of one anchor that are sorted together, about 20 MB; more are compared window by window.
MAX_GROUP = 20_000
#: Bytes searched at once; a longer document is still searched whole.
_SLICE = 2 << 20
#: Window hashes that a task holds before it hands on their counts; about 30 MB while they are combined.
_HELD = 1 << 19
_VALUES = np.random.default_rng(5).integers(0, 1 << 64, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Anchors:
    """The anchors of several texts laid end to end. Each serves the windows that start from ``low`` to ``high``."""

    data: bytes
    text_starts: np.ndarray
    place: np.ndarray
    low: np.ndarray
    high: np.ndarray
    #: Hash of the anchor's own bytes, and of all that its windows cover.
    key: np.ndarray
    context: np.ndarray
    length: int
    _sums: np.ndarray
    _down: np.ndarray

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the bytes from each start to its end, whatever stands around them."""
        return _mixed((self._sums[end] - self._sums[start]) * self._down[start])


def find_anchors(texts: list[bytes], length: int) -> Anchors:
    """Anchors such that every window of ``length`` bytes within a text belongs to one."""
    data, key_bytes = b"".join(texts), length // 2
    sizes = np.array([len(t) for t in texts], np.int64)
    n, ends = len(data), np.cumsum(sizes)
    down = _powers(pow(_BASE, -1, 1 << 64), n + 1)
    terms = _VALUES[np.frombuffer(data, np.uint8)] * _powers(_BASE, n + 1)[:n]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
    none = np.zeros(0, np.int64)
    found = Anchors(data, ends - sizes, none, none, none, none, none, length, sums, down)
    if n < length:
        return found
    at = np.arange(n - key_bytes + 1)
    hashes = found.hashes(at, at + key_bytes)
    # The place in the low bits makes the least value name its own place, the first of equals.
    bits = np.uint64(int(n).bit_length())
    least, width, span = (hashes >> bits << bits) | at.astype(np.uint64), 1, length - key_bytes + 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < span:
        least = np.minimum(least[: width - span], least[span - width :])
    place = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts = np.arange(n - length + 1)
    inside = starts + length <= np.repeat(ends, sizes)[: len(starts)]
    first = inside & np.concatenate(([True], (place[1:] != place[:-1]) | ~inside[:-1]))
    last = inside & np.concatenate(((place[1:] != place[:-1]) | ~inside[1:], [True]))
    found.low, found.high = np.flatnonzero(first), np.flatnonzero(last)
    found.place = place[found.low]
    found.key = hashes[found.place]
    around = found.hashes(found.low, found.high + length)
    shape = ((found.place - found.low) * length + found.high - found.low).astype(np.uint64)
    found.context = _mixed(around + shape * np.uint64(_BASE))
    return found


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def maximal_repeats(left: list[bytes], right: list[bytes], length: int) -> Iterator[tuple[int, list[tuple[int, int]]]]:
    """Repeats of at least ``length`` bytes across one anchor: bytes to its right, and (member, bytes to its left).

    ``right`` holds the text from the anchor on, ``left`` that before it,
    reversed. Suffixes are sorted by ``right``; one scan with a stack walks the
    intervals of suffixes with a common prefix, deepest first. The members of
    an interval go on alike to the right for exactly its depth. To the left
    they are told apart by sorting them again: each goes along with its nearest
    neighbour until the bytes before them differ, which bounds the repeat.
    Every member of every interval is listed, not only neighbours.
    """
    order = sorted(range(len(right)), key=right.__getitem__)
    depths = [_shared(right[a], right[b]) for a, b in zip(order, order[1:])] + [0]
    stack: list[tuple[int, int]] = []
    for i, depth in enumerate(depths):
        start = i
        while stack and stack[-1][0] > depth:
            deep, start = stack.pop()
            members = sorted(order[start : i + 1], key=left.__getitem__)
            alike = [_shared(left[a], left[b]) for a, b in zip(members, members[1:])]
            reach = [max(x, y) for x, y in zip([0, *alike], [*alike, 0])]
            found = [(m, r) for m, r in zip(members, reach) if r + deep >= length]
            if found:
                yield deep, found
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, start))


def _by_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        texts, start, size = [(t or "").encode() for t in batch["text"].to_pylist()], 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= _SLICE or i == len(texts) - 1:
                yield batch.slice(start, i + 1 - start), texts[start : i + 1]
                start, size = i + 1, 0


def remove_repeats(docs: DataFrame, length: int = LENGTH, max_group: int = MAX_GROUP) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_bytes``, ``spans`` and ``kept``, the text without them in UTF-8.

    A byte is in a span if some string of ``length`` bytes covers it that also
    starts at another place, in the same text or any other, overlaps included.
    All occurrences go, the first one too. ``spans`` is a sorted array of byte
    ranges (start, end) that do not touch. ``kept`` is binary, as a span may
    begin or end within a character. A null text counts as empty.

    1. Surroundings of anchors are counted by hash. Those that occur twice are
       repeated as a whole; anchors that occur once are done with.
    2. Anchors whose bytes have several different surroundings, as where a
       shared passage begins or ends, are sorted as suffixes, each different
       surrounding once (:func:`maximal_repeats`). If more than ``max_group``
       differ, as for a passage that very many documents share, their windows
       are counted by hash instead, which never gathers them.
    3. The spans so found join their texts, where those of the first step are added.
    """
    folder = new_folder(docs.sparkSession, "repeats")
    texts = docs.select("doc_id", "text")

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own in _by_slice(batches):
            found = find_anchors(own, length)
            _, first, times = np.unique(found.context, return_index=True, return_counts=True)
            columns = found.key[first].view(np.int64), found.context[first].view(np.int64), times
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "context", "times"])

    contexts = (
        texts.mapInArrow(count_contexts, "key long, context long, times long")
        .groupBy("key", "context").agg(F.sum("times").alias("times"))
    ).checkpoint()
    whole = stored_hashes(contexts.where("times > 1").select(F.col("context").alias("hash")), folder)
    groups = contexts.groupBy("key").agg(F.count(F.lit(1)).alias("different")).where("different > 1").checkpoint()
    mixed = stored_hashes(groups.where(F.col("different") <= max_group).select(F.col("key").alias("hash")), folder)
    crowded = stored_hashes(groups.where(F.col("different") > max_group).select(F.col("key").alias("hash")), folder)

    def window_hashes(found: Anchors, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of all windows of the given anchors."""
        sizes = found.high[of] - found.low[of] + 1
        starts = np.repeat(found.low[of], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return starts, found.hashes(starts, starts + length)

    def count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts are combined over a task's slices, since a crowded passage recurs in most of them."""
        hashes, times = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for _, own in _by_slice(batches):
            found = find_anchors(own, length)
            new = window_hashes(found, np.flatnonzero(crowded.contains(found.key)))[1]
            known = np.concatenate((hashes, new))
            counts = np.concatenate((times, np.ones(len(new), np.int64)))
            hashes, which = np.unique(known, return_inverse=True)
            times = np.zeros(len(hashes), np.int64)
            np.add.at(times, which, counts)
            if len(hashes) > _HELD:
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times)], ["hash", "times"])
                hashes, times = hashes[:0], times[:0]
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times)], ["hash", "times"])

    if crowded.hashes.starts[-1]:
        windows = texts.mapInArrow(count_windows, "hash long, times long").groupBy("hash").agg(F.sum("times").alias("times"))
        windows = stored_hashes(windows.where("times > 1"), folder)
    else:
        windows = crowded

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, own in _by_slice(batches):
            found = find_anchors(own, length)
            chosen = np.flatnonzero(mixed.contains(found.key))
            repeated = whole.contains(found.context[chosen])
            # What is repeated as a whole is needed only for the others to compare with: once.
            _, first = np.unique(found.context[chosen], return_index=True)
            keep = ~repeated
            keep[first] = True
            chosen, repeated = chosen[keep], repeated[keep]
            of = np.searchsorted(found.text_starts, found.low[chosen], "right") - 1
            text_keys = np.array([xxhash.xxh64_intdigest(own[i], 42) for i in of.tolist()], np.uint64)
            low, high, place = found.low[chosen], found.high[chosen], found.place[chosen]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.key[chosen].view(np.int64)),
                    pa.array(found.context[chosen].view(np.int64)),
                    pa.array(repeated),
                    rows["doc_id"].take(pa.array(of)),
                    pa.array(text_keys.view(np.int64)),
                    pa.array(low - found.text_starts[of]),
                    pa.array(place - low),
                    pa.array([found.data[a : b + length] for a, b in zip(low.tolist(), high.tolist())], pa.binary()),
                ],
                ["key", "context", "whole", "doc_id", "text_key", "start", "before", "around"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    id_type = to_arrow_type(docs.schema["doc_id"].dataType)

    def sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by anchor and surroundings, so a group is complete when the next begins."""
        group: list[dict] = []
        schema = pa.schema([("doc_id", id_type), *[(c, pa.int64()) for c in ("text_key", "start", "end")]])

        def spans() -> list[dict]:
            left = [r["around"][: r["before"]][::-1] for r in group]
            right = [r["around"][r["before"] :] for r in group]
            out = []
            for after, members in maximal_repeats(left, right, length):
                for i, before in members:
                    if not group[i]["whole"]:
                        place = group[i]["start"] + group[i]["before"]
                        own = {k: group[i][k] for k in ("doc_id", "text_key")}
                        out.append(own | {"start": place - before, "end": place + after})
            return out

        for batch in batches:
            out = []
            for at in range(0, batch.num_rows, 2000):
                for row in batch.slice(at, 2000).to_pylist():
                    if group and row["key"] != group[0]["key"]:
                        out += spans()
                        group = []
                    if not group or row["context"] != group[-1]["context"]:
                        group.append(row)
            yield pa.RecordBatch.from_pylist(out, schema)
        yield pa.RecordBatch.from_pylist(spans(), schema)

    partial = (
        texts.mapInArrow(
            surroundings,
            f"key long, context long, whole boolean, doc_id {kind}, text_key long, start long, before long, around binary",
        )
        .repartition("key").sortWithinPartitions("key", "context")
        .mapInArrow(sort_suffixes, f"doc_id {kind}, text_key long, start long, end long")
        .groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("partial"))
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "partial")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, own in _by_slice(batches):
            found = find_anchors(own, length)
            full = whole.contains(found.context)
            starts, hashes = window_hashes(found, np.flatnonzero(~full & crowded.contains(found.key)))
            starts = starts[windows.contains(hashes)]
            spans = [(found.low[full], found.high[full] + length), (starts, starts + length)]
            for base, some in zip(found.text_starts.tolist(), rows["partial"].to_pylist()):
                if some:
                    spans.append(tuple(base + np.array([(r["start"], r["end"]) for r in some], np.int64).T))
            start, end = map(np.concatenate, zip(*spans))
            gone = covered(start, end - start, len(found.data))
            kept, ranges = [], []
            for base, text in zip(found.text_starts.tolist(), own):
                mask = gone[base : base + len(text)]
                edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.view(np.int8), [0])))).reshape(-1, 2)
                ranges.append([{"start": a, "end": b} for a, b in edges.tolist()])
                kept.append(np.frombuffer(text, np.uint8)[~mask].tobytes() if len(edges) else text)
            columns = [rows["doc_id"], pa.array([len(t) for t in own]), pa.array(ranges, _SPANS), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "spans", "kept"])

    same = texts["doc_id"].eqNullSafe(partial["_id"]) & (F.xxhash64(F.coalesce("text", F.lit(""))) == partial["_key"])
    return texts.join(partial, same, "left").select("doc_id", "text", "partial").mapInArrow(
        cut, f"doc_id {kind}, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"
    )
