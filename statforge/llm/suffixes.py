"""Suffix arrays with common-prefix lengths, built with whole-array operations."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of ``symbols`` in order, and how many symbols each shares with the next.

    The sequence must end in a symbol that occurs nowhere else. Suffixes are
    ranked by their first 1, 2, 4, ... symbols; those already told apart are
    left out of later rounds, so ordinary text costs little beyond the first.
    """
    n = len(symbols)
    if n < 2:
        return np.arange(n), np.zeros(0, np.int64)
    order = np.argsort(symbols, kind="stable")
    starts = np.concatenate(([True], symbols[order][1:] != symbols[order][:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(n), 0))
    ranks, width = [rank.astype(np.int32)], 1
    tied = order[~(starts & np.append(starts[1:], True))]
    while len(tied):
        # Tied suffixes share ``width`` symbols and none of them is the unique last one.
        key = rank[tied] * n + rank[tied + width]
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        old, at = key // n, np.arange(len(tied))
        starts = np.concatenate(([True], key[1:] != key[:-1]))
        group = np.concatenate(([True], old[1:] != old[:-1]))
        rank[tied] = old + np.maximum.accumulate(np.where(starts, at, 0)) - np.maximum.accumulate(np.where(group, at, 0))
        ranks.append(rank.astype(np.int32))
        width *= 2
        tied = tied[~(starts & np.append(starts[1:], True))]
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, np.int64)
    for level in reversed(range(len(ranks))):
        same = np.flatnonzero(ranks[level][a] == ranks[level][b])
        a[same] += 1 << level
        b[same] += 1 << level
        shared[same] += 1 << level
    return order, shared


def covered(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` positions lie in any span."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change[:n]) > 0
