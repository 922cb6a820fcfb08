"""Packing a corpus into training sequences that keep the mixture of its sources."""

from __future__ import annotations

import heapq
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statforge.functions.days import small_side
from statforge.llm.storage import settled
from statforge.llm.token_cache import token_cache

SEQUENCE_TOKENS = 2048
#: Sequences in a mixture window; each window holds the sources in their target proportions.
WINDOW_SEQUENCES = 64
#: Queues at most for sources without a target. If there are more of them, each queue serves those that hash to it.
#: Every task works out the state of all queues for each window it meets, so they have to be bounded.
MAX_QUEUES = 2048
PIECE = ("start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


class Mixture:
    """How many tokens each queue has given after any number of windows.

    A deficit round-robin: every queue earns credit in proportion to its
    weight, gives a token whenever its credit reaches one, and carries what is
    left into the next window. A queue that runs dry leaves its share to the
    others. Since credit grows evenly, the state after a window follows from
    its number alone, so tasks agree on it without passing it on. Exact
    fractions keep it alike everywhere.
    """

    def __init__(self, totals: list[int], weights: list[int], window: int) -> None:
        self.totals, self.weights, self.window, self.all = totals, weights, window, sum(totals)
        #: Time, tokens given and total weight from the start of each phase; a phase ends when a queue runs dry.
        self.phases = [(Fraction(0), Fraction(0), sum(weights))]
        for dry, weight in sorted((Fraction(n, w), w) for n, w in zip(totals, weights)):
            time, given, active = self.phases[-1]
            self.phases.append((dry, given + (dry - time) * active, active - weight))
        self.given = lru_cache(maxsize=256)(self._given)

    def _given(self, windows: int) -> tuple[int, ...]:
        goal = min(windows * self.window, self.all)
        if goal == self.all:
            return tuple(self.totals)
        time, before, active = self.phases[bisect_right(self.phases, goal, key=lambda p: p[1]) - 1]
        time += (goal - before) / active
        given = [min(n, w * time.numerator // time.denominator) for n, w in zip(self.totals, self.weights)]
        # Credits that are not yet a token fill the rest, the next due first.
        due = [(Fraction(g + 1, w), q) for q, (g, n, w) in enumerate(zip(given, self.totals, self.weights)) if g < n]
        heapq.heapify(due)
        for _ in range(goal - sum(given)):
            _, q = due[0]
            given[q] += 1
            if given[q] < self.totals[q]:
                heapq.heapreplace(due, (Fraction(given[q] + 1, self.weights[q]), q))
            else:
                heapq.heappop(due)
        return tuple(given)

    def places(self, queue: int, start: int, end: int) -> Iterator[tuple[int, int]]:
        """Where the queue's tokens from ``start`` to ``end`` go: (place of the first in the packed corpus, length)."""
        low, high = 0, -(-self.all // self.window)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if self.given(middle)[queue] <= start else (low, middle)
        while start < end:
            before, after = self.given(low), self.given(low + 1)
            if after[queue] > start:
                ahead = sum(after[:queue]) - sum(before[:queue])
                length = min(end, after[queue]) - start
                yield low * self.window + ahead + start - before[queue], length
                start += length
            low += 1


def _queued(docs: DataFrame, targets: dict[str, int]) -> tuple[DataFrame, dict[str, int]]:
    """``docs`` with column ``queue``, and the weights of the queues that do not weigh 1.

    A source with a target has a queue of its own, and so have the others
    unless they are too many; they then share queues, which weigh as much as
    their sources together.
    """
    source = F.coalesce(F.col("source").cast("string"), F.lit(""))
    own = source.isin(list(targets))
    others = docs.select(source.alias("source")).where(~own).distinct()
    many = others.limit(MAX_QUEUES + 1).count() > MAX_QUEUES
    # The first character tells a shared queue from a source named like it.
    alone, shared = F.concat(F.lit("="), source), F.concat(F.lit("#"), F.pmod(F.xxhash64(source), F.lit(MAX_QUEUES)))
    weights = {f"={name}": weight for name, weight in targets.items()}
    if many and targets:
        weights |= {r["queue"]: r["count"] for r in others.groupBy(shared.alias("queue")).count().collect()}
    return docs.select("doc_id", "text", (F.when(own, alone).otherwise(shared) if many else alone).alias("queue")), weights


def pack(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    targets: dict[str, int] | None = None,
    sequence: int = SEQUENCE_TOKENS,
    with_ids: bool = True,
) -> DataFrame:
    """Place every token of every document, each text followed by ``end_id``, in sequences of ``sequence`` tokens.

    One row per piece: ``doc_id``, ``start`` and ``length`` in its document,
    ``ids_crc32``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    and the ``ids`` themselves unless ``with_ids`` is false. Sequences are full
    but for the last.

    Each source is a queue. Every window of :data:`WINDOW_SEQUENCES` sequences
    takes from the queues in proportion to ``targets`` (relative weights by
    source; by default their sizes, so that the mixture is even throughout).
    Sources without a target weigh 1. Documents are cut where a window or
    sequence ends. Null sources form one queue; null texts are their end id.

    If more than :data:`MAX_QUEUES` sources have no target, they share that
    many queues. Each window then holds the sources of a shared queue together
    in their joint proportion, but not each of them in its own: within the
    queue their documents follow one another as they are read. Sources with a
    target always keep their own proportion.

    Texts are encoded once, in place, and written out with their position
    among the task's own tokens of the queue. The number of tokens before a
    task follows from one row per task and queue, so no queue is ever sorted
    or gathered, however large.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, part, so_far = token_cache(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        end = np.array([end_id], cache.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [cache.encode(t or "") + end for t in rows["text"].to_pylist()]
                counts, before = [len(i) // len(end) for i in ids], []
                for queue, n in zip(rows["queue"].to_pylist(), counts):
                    before.append(so_far[queue])
                    so_far[queue] += n
                numbers = [pa.array(c, pa.int64()) for c in ([part] * len(ids), before, counts)]
                columns = [rows["doc_id"], rows["queue"], *numbers, pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "queue", "part", "before", "doc_tokens", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, queue string, part long, before long, doc_tokens long, ids binary"
    queued, given = _queued(docs, targets or {})
    encoded = settled(queued.mapInArrow(encode, columns), "packing")
    shares = encoded.groupBy("queue", "part").agg(F.sum("doc_tokens").alias("tokens")).checkpoint()
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = shares.select("queue", "part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    # At most MAX_QUEUES rows and one for each target.
    totals = sorted((r["queue"], r["tokens"]) for r in shares.groupBy("queue").agg(F.sum("tokens").alias("tokens")).collect())
    number = {queue: i for i, (queue, _) in enumerate(totals)}
    sizes = [n for _, n in totals]
    weights = [given.get(queue, 1) for queue, _ in totals] if targets else sizes
    dtype, window = token_cache(tokenizer).dtype, sequence * WINDOW_SEQUENCES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture = Mixture(sizes, weights, window)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows, pieces, own = batch.slice(at, 1000), [], []
                fields = [rows[c].to_pylist() for c in ("queue", "base", "before", "doc_tokens", "ids")]
                for i, (queue, base, before, n, raw) in enumerate(zip(*fields)):
                    ids, start = np.frombuffer(raw, dtype).astype("<u4"), 0
                    for place, length in mixture.places(number[queue], base + before, base + before + n):
                        while length:
                            step = min(length, sequence - place % sequence)
                            piece = ids[start : start + step]
                            pieces.append((i, start, step, zlib.crc32(piece), n, place // sequence, place % sequence))
                            if with_ids:
                                own.append(piece.view(np.int32))
                            place, length, start = place + step, length - step, start + step
                row, *found = zip(*pieces)
                out = [rows["doc_id"].take(pa.array(row)), *[pa.array(c, pa.int64()) for c in found]]
                out += [pa.array(own, pa.list_(pa.int32()))] * with_ids
                yield pa.RecordBatch.from_arrays(out, ["doc_id", *PIECE, *["ids"] * with_ids])

    placed = encoded.join(small_side(bases, shares.count()), ["queue", "part"])
    schema = ", ".join([f"doc_id {kind}", *[f"{c} long" for c in PIECE], *["ids array<int>"] * with_ids])
    return placed.mapInArrow(cut, schema)
