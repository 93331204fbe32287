"""Calm and restless periods: where the size of a ticker's minute-by-minute price moves changed."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Moves closer together than this are one period.
LEAST_SPREAD = 1e-9


def price_moves(current: DataFrame) -> DataFrame:
    """The size in percent of each change of close to the same day's bar before; bars without a price don't count."""
    priced = current.where((F.col("close") > 0) & (F.col("close") < float("inf")))
    before = F.lag("close").over(Window.partitionBy("ticker", F.to_date("time")).orderBy("time"))
    return priced.select("ticker", "time", (F.abs(F.col("close") / before - 1) * 100).alias("move")).where("move is not null")


def best_cuts(values: np.ndarray, strength: float) -> list[int]:
    """Where to cut a series into parts: the first place of each part but the first.

    The parts have the smallest total of squared deviations from their means plus a penalty per cut of
    ``strength`` * ln(n) * the series' variance; of equal totals the one with fewest parts, then with the
    earliest cuts, counts. Starts that can't be best for any longer series are dropped on the way, which
    doesn't change the result.
    """
    n = len(values)
    if n < 2 or np.ptp(values) <= LEAST_SPREAD:
        return []
    centred = values - values.mean()
    penalty = strength * np.log(n) * centred.var()
    total = np.concatenate([[0.0], np.cumsum(centred)])
    square = np.concatenate([[0.0], np.cumsum(centred**2)])
    close = 1e-11 * square[-1]  # totals this close are equal but for rounding
    cost, parts, last = np.full(n + 1, -penalty), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)

    def cuts(end: int) -> list[int]:
        out = []
        while end:
            end = int(last[end])
            out.append(end)
        return out[::-1]

    starts = np.array([0])
    for end in range(1, n + 1):
        spread = square[end] - square[starts] - (total[end] - total[starts]) ** 2 / (end - starts)
        whole = cost[starts] + spread
        least = whole.min()
        equal = starts[whole <= least + close]
        if len(equal) > 1:
            equal = equal[parts[equal] == parts[equal].min()]
        start = int(equal[0]) if len(equal) == 1 else min(equal.tolist(), key=lambda s: [*cuts(s), s])
        cost[end], parts[end], last[end] = least + penalty, parts[start] + 1, start
        starts = np.append(starts[whole <= cost[end] + close], end)
    return cuts(n)[1:]


def volatility_regimes(current: DataFrame, strength: float = 3.0) -> DataFrame:
    """Each ticker's moves cut into periods, with their first and last time, their number and mean.

    A larger ``strength`` gives fewer periods. A ticker has at most one move per minute, so a series
    grows with time and not with the number of trades.
    """

    def cut(moves: pd.DataFrame) -> pd.DataFrame:
        moves = moves.sort_values("time")
        values, time = moves["move"].to_numpy(), moves["time"].to_numpy()
        starts = np.array([0, *best_cuts(values, strength)])
        ends = np.append(starts[1:], len(values))
        means = [values[a:b].mean() for a, b in zip(starts, ends, strict=True)]
        return pd.DataFrame({"ticker": moves["ticker"].iloc[0], "start_time": time[starts], "end_time": time[ends - 1], "moves": ends - starts, "mean_move": means})

    schema = "ticker string, start_time timestamp_ntz, end_time timestamp_ntz, moves long, mean_move double"
    return price_moves(current).groupBy("ticker").applyInPandas(cut, schema)
