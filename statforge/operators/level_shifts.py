"""Dates on which a world's usual concurrency moved to a lasting new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Levels that a stretch has at least; shorter changes are not lasting.
MIN_STRETCH = 7


def cut_levels(levels: np.ndarray, shortest: int = MIN_STRETCH) -> list[int]:
    """Where to cut ``levels`` into stretches of constant level: the first place of every stretch.

    The cut has the least sum of squared differences from the stretches' means
    plus a penalty per stretch, 3 ln(n) times the noise; the noise is half the
    mean squared difference between successive levels. Of equal cuts the one
    with fewest stretches counts, then the one with the earliest shifts.
    """
    n = len(levels)
    if n < 2 * shortest:
        return [0]
    centred = levels - levels.mean()
    penalty = 3 * np.log(n) * (np.diff(centred) ** 2).mean() / 2
    sums, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (centred, centred**2))
    # The best cut of the first j levels: its cost, number of stretches, and their first places.
    best: dict[int, tuple[float, int, list[int]]] = {0: (0.0, 0, [])}
    for j in range(shortest, n + 1):
        starts = np.array([i for i in best if j - i >= shortest])
        spread = squares[j] - squares[starts] - (sums[j] - sums[starts]) ** 2 / (j - starts)
        costs = np.array([best[i][0] for i in starts.tolist()]) + np.maximum(spread, 0) + penalty
        # Rounding must not tell equal costs apart.
        near = starts[costs <= costs.min() + 1e-9 * (1 + abs(costs.min()))].tolist()
        chosen = min(near, key=lambda i: (best[i][1], [*best[i][2], i]))
        best[j] = float(costs[starts.tolist().index(chosen)]), best[chosen][1] + 1, [*best[chosen][2], chosen]
    return best[n][2]


def ccu_level_shifts(ccu_log: DataFrame) -> DataFrame:
    """Every date on which a world's daily mean concurrency settled on a new level, with the levels before and after.

    Samples are averaged per world and day first, so a world reaches its task
    as one row per day.
    """
    levels = (
        ccu_log.where("ccu_time is not null and ccu_count is not null")
        .groupBy("world_id", F.to_date("ccu_time").alias("day")).agg(F.avg("ccu_count").alias("level"))
    )

    def shifts(world: pd.DataFrame) -> pd.DataFrame:
        world = world.sort_values("day")
        level = world["level"].to_numpy()
        starts = cut_levels(level)
        means = [part.mean() for part in np.split(level, starts[1:])]
        return pd.DataFrame({
            "world_id": world["world_id"].iloc[0], "shift_date": world["day"].iloc[starts[1:]],
            "level_before": means[:-1], "level_after": means[1:],
        })

    return levels.groupBy("world_id").applyInPandas(
        shifts, "world_id int, shift_date date, level_before double, level_after double"
    )
