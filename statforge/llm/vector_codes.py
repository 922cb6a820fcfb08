"""Vectors compressed to short codes: each part of a vector is replaced by the nearest entry of a small codebook."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statforge.llm.storage import settled

#: Components are compared as whole multiples of 1 / SCALE.
SCALE = 4096
#: Distances are kept in 32 bits; bounds are widened by more than the rounding that costs.
_SLACK = 1e-6
_BATCH = 8192


def _distances(cells: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every row of ``cells`` to every row of ``points``."""
    return np.sqrt(((cells[:, None] - points[None]) ** 2).sum(2).astype(np.float64))


def choose_pivots(entries: np.ndarray, n: int) -> np.ndarray:
    """``n`` rows of ``entries`` far from one another: each is the farthest from those before it."""
    chosen, nearest = [0], _distances(entries, entries[:1])[:, 0]
    while len(chosen) < min(n, len(entries)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(entries, entries[chosen[-1:]])[:, 0])
    return entries[chosen]


def nearest_entries(
    cells: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every row of ``cells`` the index of the nearest entry, the first of equals, and the exact squared distance.

    By the triangle inequality, the distances of a row and of an entry to the
    same pivot differ by no more than the two are apart. Entries are tried in
    the order of these lower bounds, and a row is done with as soon as the
    next bound exceeds the best distance found.
    """
    known = to_pivots.astype(np.float64)[:, :, None], _distances(pivots, entries)[None]
    bounds = np.maximum(np.abs(known[0] - known[1]) - _SLACK * (known[0] + known[1]), 0).max(1) ** 2
    order = np.argsort(bounds, axis=1, kind="stable")
    at = np.arange(len(cells))
    index = order[:, 0].copy()
    best = ((cells - entries[index]) ** 2).sum(1)
    for turn in range(1, len(entries)):
        at = at[bounds[at, order[at, turn]] <= best[at]]
        if not len(at):
            break
        tried = order[at, turn]
        exact = ((cells[at] - entries[tried]) ** 2).sum(1)
        better = (exact < best[at]) | ((exact == best[at]) & (tried < index[at]))
        index[at[better]], best[at[better]] = tried[better], exact[better]
    return index, best


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the rows that can be compared with the others.

    Left out are null and empty vectors, those with a null or non-finite
    component, and those of another length than most (the longer of equally
    frequent lengths counts).
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select("vec_id", "label", "embedding").where(finite & (F.size("embedding") > 0))
    lengths = usable.groupBy(F.size("embedding").alias("width")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("width")).first()
    return usable.where(F.size("embedding") == (common["width"] if common else 0))


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, pivots: int = 4
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors (:func:`usable_vectors`), and the codebooks that they refer to.

    The codes have one row per vector: ``vec_id``, ``label``, ``code`` (binary,
    one byte per part) and ``error``, the squared distance between the vector
    and its code in units of 1 / :data:`SCALE` squared. The codebooks are an
    array of (part, entry, component).

    Vectors are cut into ``parts`` equal parts. Each part's codebook starts as
    that part of the ``entries`` vectors of smallest ``vec_id`` (of all, if
    there are fewer) and is then refined ``rounds`` times: every part goes to
    its nearest entry, and every entry becomes the mean of its parts, rounded
    down. An entry without parts stays. All arithmetic is on whole numbers, so
    the result depends neither on the order of the rows nor on their tasks.
    Repeated rows count as often as they occur. Components must be below
    2**15 in size, which keeps every distance within 64 bits.

    The distances of all parts to a few fixed pivots are computed once and
    stored with the vectors; in each round they rule out most entries
    (:func:`nearest_entries`). A round reads that table once and returns one
    sum per codebook component, so what reaches the driver has a fixed size.
    """
    usable = usable_vectors(vectors)
    first = usable.orderBy("vec_id", "embedding").limit(entries).collect()
    width = len(first[0]["embedding"]) if first else parts
    if width % parts:
        raise ValueError(f"vectors of {width} components cannot be cut into {parts} equal parts")

    def cut(components: np.ndarray) -> np.ndarray:
        return np.floor(components.astype(np.float64) * SCALE).astype(np.int64).reshape(-1, parts, width // parts)

    books = cut(np.array([r["embedding"] for r in first])).transpose(1, 0, 2)
    fixed = [choose_pivots(book, pivots) if first else book for book in books]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _BATCH):
                rows = batch.slice(at, _BATCH)
                cells = cut(rows["embedding"].flatten().to_numpy())
                if np.abs(cells).max() >= SCALE << 15:
                    raise ValueError("a vector component is 32768 or more in size")
                far = np.concatenate([_distances(cells[:, p], fixed[p]) for p in range(parts)], axis=1)
                columns = [
                    pa.array(list(cells.reshape(len(cells), -1).astype(np.int32)), pa.list_(pa.int32())),
                    pa.array(list(far.astype(np.float32)), pa.list_(pa.float32())),
                ]
                yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["label"], *columns], ["vec_id", "label", "cells", "far"])

    def assigned(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, list]]:
        """Rows, their cells, and for every part the nearest entries and their distances."""
        for at in range(0, batch.num_rows, _BATCH):
            rows = batch.slice(at, _BATCH)
            cells = rows["cells"].flatten().to_numpy().astype(np.int64).reshape(-1, parts, width // parts)
            far = rows["far"].flatten().to_numpy().reshape(len(cells), parts, -1)
            yield rows, cells, [nearest_entries(cells[:, p], far[:, p], books[p], fixed[p]) for p in range(parts)]

    kinds = {name: usable.schema[name].dataType.simpleString() for name in ("vec_id", "label")}
    ids = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    measured = settled(usable.mapInArrow(measure, f"{ids}, cells array<int>, far array<float>"), "vectors")

    def sums(books: np.ndarray) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for _, cells, found in assigned(batch, books):
                    for p, (index, _) in enumerate(found):
                        counts[p] += np.bincount(index, minlength=books.shape[1])
                        for entry in np.unique(index):
                            totals[p, entry] += cells[index == entry, p].sum(0)
            used = np.flatnonzero(np.repeat(counts, books.shape[2]))
            columns = used, totals.ravel()[used], np.repeat(counts, books.shape[2])[used]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cell", "total", "n"])

        return measured.mapInArrow(add, "cell long, total long, n long").groupBy("cell").agg(F.sum("total"), F.sum("n"))

    for _ in range(rounds if first else 0):
        flat = books.ravel().copy()
        for cell, total, n in sums(books).collect():
            flat[cell] = total // n
        books = flat.reshape(books.shape)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, found in assigned(batch, books):
                codes = np.stack([index for index, _ in found], axis=1).astype(np.uint8)
                columns = pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(sum(error for _, error in found))
                yield pa.RecordBatch.from_arrays([rows["vec_id"], rows["label"], *columns], ["vec_id", "label", "code", "error"])

    return measured.mapInArrow(encode, f"{ids}, code binary, error long"), books


def error_by_label(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error summed over all rows of equal label; null labels count as one.

    The sums are joined back on the label. There are usually few, and adaptive
    execution then broadcasts them once their size is known, so a frequent
    label does not gather in one task; beyond that it splits such a label.
    """
    codes = settled(codes, "codes")
    totals = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, codes["label"].eqNullSafe(totals["_label"]), "left").drop("_label")
