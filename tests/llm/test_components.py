"""Components of graphs whose nodes have very many links or few."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from statforge.llm.components import connected_components, with_group_value


def _roots(links):
    """A plain union of sets: each node's smallest reachable node."""
    root = {n: n for link in links for n in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return root


def test_hubs_chains_and_random_links(spark):
    draw = random.Random(5)
    links = [(-7, n) for n in range(1000, 3000)]  # a hub below its neighbours
    links += [(n, 9000) for n in range(5000, 7000)]  # and one above them
    links += [(n, n + 1) for n in range(20_000, 20_040)]
    links += [(draw.randrange(30_000, 33_000), draw.randrange(30_000, 33_000)) for _ in range(1500)]
    links += [(1000, -7), (2500, 6000)]  # a repeated link, and one that joins the hubs
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == _roots([link for link in links if link[0] != link[1]])


def test_group_values_reach_large_and_small_groups(spark):
    rows = [(0, n) for n in range(5000)] + [(1 + n // 2, -n) for n in range(4000)]
    got = with_group_value(spark.createDataFrame(rows, "k long, v long").checkpoint(), "k", F.min("v").alias("low"))
    low = {}
    for k, v in rows:
        low[k] = min(v, low.get(k, v))
    assert sorted((r.k, r.v, r.low) for r in got.collect()) == sorted((k, v, low[k]) for k, v in rows)
