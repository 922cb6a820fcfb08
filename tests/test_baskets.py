"""Products bought together and first-purchase paths against plain enumerations."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations, permutations

import pytest

from statforge.operators.baskets import first_purchase_paths, products_bought_together

SCHEMA = "account_idx long, log_time timestamp_ntz, product_code string, real_price long"
START = dt.datetime(2024, 3, 1)


def purchases():
    draw = random.Random(1)
    rows = [
        (draw.randrange(25), START + dt.timedelta(hours=6 * draw.randrange(20)), draw.choice("aAbcd"), draw.choice([100, 100, 0, -5, None]))
        for _ in range(400)
    ]
    return [*rows, *rows[:30], (1, None, "a", 100), (1, START, None, 100)]


def bought(rows):
    return [r for r in rows if r[1] is not None and r[2] is not None and (r[3] or 0) > 0]


@pytest.mark.parametrize("percent", [1, 7, 12])
def test_products_bought_together(spark, percent):
    baskets = defaultdict(set)
    for account, time, product, _ in bought(purchases()):
        baskets[account, time.date()].add(product)
    n, holding = len(baskets), lambda items: sum(set(items) <= b for b in baskets.values())
    want = set()
    for size in range(2, 6):
        for items in combinations("Aabcd", size):
            if holding(items) * 100 >= percent * n and holding(items):
                for last in items:
                    others = tuple(i for i in items if i != last)
                    confidence = holding(items) / holding(others)
                    want.add((others, last, holding(items), round(confidence, 9), round(confidence * n / holding([last]), 9)))
    found = products_bought_together(spark.createDataFrame(purchases(), SCHEMA), percent).collect()
    assert {(tuple(r.products), r.also_bought, r.baskets, round(r.confidence, 9), round(r.lift, 9)) for r in found} == want
    assert len(found) == len(want)


@pytest.mark.parametrize("percent", [1, 8, 40])
def test_first_purchase_paths(spark, percent):
    first = defaultdict(dict)
    for account, time, product, _ in bought(purchases()):
        first[account][product] = min(time, first[account].get(product, time))
    follows = lambda times, path: set(path) <= set(times) and all(times[a] < times[b] for a, b in zip(path, path[1:]))
    want = {}
    for size in range(1, 6):
        for path in permutations("Aabcd", size):
            buyers = sum(follows(times, path) for times in first.values())
            if buyers and buyers * 100 >= percent * len(first):
                want[path] = buyers, round(buyers / len(first), 9)
    found = first_purchase_paths(spark.createDataFrame(purchases(), SCHEMA), percent).collect()
    assert {tuple(r.path): (r.buyers, round(r.share, 9)) for r in found} == want and len(found) == len(want)
