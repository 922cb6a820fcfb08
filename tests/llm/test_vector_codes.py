"""Vector codes against a plain version, on built vectors with odd rows among them."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np

from statforge.llm.vector_codes import choose_pivots, compress, error_by_label, nearest_entries

#: ``code``, ``error`` and ``cells`` are names that the operator uses itself.
COLUMNS = "vec_id long, embedding array<float>, label int, code string, error string, cells string"


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, label, "x", "x", "x") for i, v, label in rows], COLUMNS)


def plain(rows, parts=8, entries=16, rounds=6):
    """Codes, errors and codebooks with every distance computed."""
    cut = lambda v: [math.floor(4096 * float(np.float32(x))) for x in v]
    usable = sorted((i, cut(v), label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(usable[0][1]) // parts
    cells = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in usable]
    books = [[c[p] for c in cells[:entries]] for p in range(parts)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    assign = lambda: [[min((far(c[p], e), k) for k, e in enumerate(books[p])) for p in range(parts)] for c in cells]
    for _ in range(rounds):
        nearest = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [c[p] for c, near in zip(cells, nearest) if near[p][1] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    found = [(i, bytes(k for _, k in near), sum(d for d, _ in near), label) for (i, _, label), near in zip(usable, assign())]
    return found, books


def built_vectors():
    draw = random.Random(2)
    rows = [(i, [round(draw.gauss(0, 0.2), draw.choice([1, 3])) for _ in range(16)], i % 4 or None) for i in range(300)]
    rows += [(500 + i, rows[20][1], 9) for i in range(40)]  # a frequent vector
    return [*rows, rows[3], (900, None, 1), (901, [None] + [0.0] * 15, 1), (902, [math.nan] * 16, 1), (903, [math.inf] * 16, None)]


def test_codes_errors_and_codebooks(spark):
    rows = built_vectors()
    codes, books = compress(vectors(spark, rows))
    want, want_books = plain(rows)
    assert books.tolist() == want_books
    by_label = defaultdict(int)
    for _, _, error, label in want:
        by_label[label] += error
    got = sorted((r.vec_id, bytes(r.code), r.error, r.label_error) for r in error_by_label(codes).collect())
    assert got == sorted((i, code, error, by_label[label]) for i, code, error, label in want)


def test_fewer_vectors_than_entries_and_none(spark):
    rows = built_vectors()[:5]
    codes, books = compress(vectors(spark, rows))
    assert books.shape == (8, 5, 2) and {r.error for r in codes.collect()} == {0}
    codes, books = compress(vectors(spark, [(1, None, 1), (2, [], 1)]))
    assert error_by_label(codes).count() == 0 and books.size == 0


def test_vectors_of_an_uncommon_length_are_left_out(spark):
    rows = [*built_vectors()[:30], (1000, [0.5] * 8, 1), (-1, [0.5] * 24, 1)]
    codes, _ = compress(vectors(spark, rows))
    assert sorted(r.vec_id for r in codes.collect()) == list(range(30))


def test_pruning_never_changes_the_nearest_entry():
    draw = np.random.default_rng(1)
    for size in (3, 5000, 1 << 26):
        cells, entries = draw.integers(-size, size, (2000, 4)), draw.integers(-size, size, (16, 4))
        entries[5] = entries[2]
        pivots = choose_pivots(entries, 4)
        far = np.sqrt(((cells[:, None] - pivots[None]) ** 2).sum(2)).astype(np.float32)
        exact = ((cells[:, None] - entries[None]) ** 2).sum(2)
        index, best = nearest_entries(cells, far, entries, pivots)
        assert (index == exact.argmin(1)).all() and (best == exact.min(1)).all()
