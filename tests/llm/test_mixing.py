"""The training mixture against plain versions, on built documents with odd rows among them."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from statforge.llm.mixing import cycled_weights, fit_budget, mix

#: ``size``, ``copies`` and ``weight`` are names that the operator uses itself.
COLUMNS = "doc_id long, text string, source string, size string, copies string, weight string"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "x", "x", "x") for i, t, s in rows], COLUMNS)


def test_budget_is_fitted_as_well_as_any_choice():
    draw = random.Random(3)
    for _ in range(300):
        lengths = np.array(draw.sample(range(1, 40), draw.randint(1, 5)))
        counts = np.array([draw.randint(1, 3) for _ in lengths])
        budget = draw.randint(0, int((lengths * counts).sum()) + 3)
        # From a share of nothing on, the knapsack alone decides and must be optimal.
        taken = fit_budget(lengths, counts, budget)
        assert ((taken >= 0) & (taken <= counts)).all()
        if all(budget * c < (lengths * counts).sum() for c in counts):
            sums = {sum(l * n for l, n in zip(lengths, some)) for some in itertools.product(*[range(c + 1) for c in counts])}
            assert abs((taken * lengths).sum() - budget) == min(abs(s - budget) for s in sums)


@pytest.mark.parametrize("exact", [0, 50, 1 << 17])
def test_large_budgets_end_within_half_a_document(exact):
    draw = random.Random(5)
    for _ in range(50):
        lengths = np.array(sorted({draw.randint(1, 3000) for _ in range(60)}))
        counts = np.array([draw.randint(1, 500) for _ in lengths])
        budget = draw.randint(1, int((lengths * counts).sum()))
        taken = fit_budget(lengths, counts, budget, exact)
        assert (taken <= counts).all() and 2 * abs((taken * lengths).sum() - budget) <= lengths[taken < counts].min(initial=3000)


def plain_targets(sizes, share, most):
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    budget, target, free = share * sum(sizes.values()), {}, set(sizes)
    while free:
        level = (budget - sum(target.values())) / sum(weight[s] for s in free)
        full = [s for s in free if level * weight[s] > most * sizes[s]]
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        free -= set(full)
    return target


def test_every_source_meets_its_target(spark):
    draw = random.Random(8)
    names = ["a", "Z", "é", "", None, "b", "c", "\U0001f600", "￿"]
    rows = [(i, "w " * draw.randint(0, 30), names[int(draw.random() ** 3 * 9)]) for i in range(1500)]
    # One source whose documents are nearly all of one length, a repeated row, and texts that are null or very long.
    rows += [(i, "x y z", "hot") for i in range(2000, 5000)] + [rows[0], (None, None, "a"), (7000, "long " * 50_000, "one")]
    docs = documents(spark, rows)
    found = mix(docs, cycled_weights(docs, (3, 1, 2))).collect()
    assert sorted((str(r.doc_id), r.size, str(r.source)) for r in found) == sorted(
        (str(i), len((t or "").split()), str(s)) for i, t, s in rows
    )
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    want = plain_targets(sizes, Fraction(3, 2), 2)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(float(want[r.source]))
    # Documents of one length leave up to half of it open.
    assert all(abs(taken[s] - want[s]) <= {"hot": 1.5, "one": 25_000}.get(s, 1) for s in sizes)
    again = mix(docs, cycled_weights(docs, (3, 1, 2))).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_tables_without_rows_or_words(spark):
    none = documents(spark, [])
    assert mix(none, cycled_weights(none, (3, 1, 2))).count() == 0
    blank = documents(spark, [(1, None, "a"), (2, " ", None)])
    assert {(r.doc_id, r.size, r.target) for r in mix(blank, cycled_weights(blank, (3, 1, 2))).collect()} == {(1, 0, 0.0), (2, 0, 0.0)}
