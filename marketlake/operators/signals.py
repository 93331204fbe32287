"""Trading signals on daily closes: a moving-average rule put to the test, and the double-bottom pattern.

Both read clean bars, at most one per company and day, so a company's series is bounded by the
number of trading days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions import ratio_change
from marketlake.operators.equity import by_company

# Averages closer than this count as equal.
LEAST_LEAD = 1e-9


def crossover_trades(clean: DataFrame, price: str = "adj_close", short: int = 5, long: int = 20) -> DataFrame:
    """Trades of the rule "hold while the short moving average is above the long one", acting one bar later.

    Each unbroken run of bars with the signal on buys at the bar after its first, and sells at the bar
    after the first one without the signal. Without a bar to buy at there is no trade. A trade that is
    still open has no ``exit_date`` and is valued at the company's last price.
    """
    w = by_company()

    def average(n: int):
        last = w.rowsBetween(-(n - 1), 0)
        return F.when(F.count(price).over(last) == n, F.avg(price).over(last))

    bars = clean.select("company", "date", F.col(price).alias("price"), F.coalesce(average(short) - average(long) > LEAST_LEAD, F.lit(False)).alias("on"))
    starts = F.col("on") & ~F.lag("on", 1, False).over(w)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bars = bars.select(
        "company", "date", "on", F.sum(starts.cast("int")).over(w).alias("run"), F.last("price").over(whole).alias("last_price"),
        F.lead(F.struct("date", "price"), 1).over(w).alias("entry"), F.lead(F.struct("date", "price"), 2).over(w).alias("exit"),
    )
    trades = bars.where("on").groupBy("company", "run").agg(
        F.min_by("entry", "date").alias("entry"), F.max_by("exit", "date").alias("exit"), F.first("last_price").alias("last_price")
    )
    exit_price = F.coalesce("exit.price", "last_price")
    return trades.where(F.col("entry").isNotNull()).select(
        "company", F.col("entry.date").alias("entry_date"), F.col("entry.price").alias("entry_price"), F.col("exit.date").alias("exit_date"),
        exit_price.alias("exit_price"), ratio_change(exit_price, F.col("entry.price")).alias("trade_return"),
    )


def double_bottoms(clean: DataFrame, most_apart_pct: float = 2.0, least_rise_pct: float = 3.0) -> DataFrame:
    """Two lows at about the same close with a high between, and the bar that breaks out above it.

    Bars that repeat the close before them don't count; a low is below both its neighbours, a high above
    both. The lows are at most ``most_apart_pct`` percent of the first apart, and the high is at least
    ``least_rise_pct`` percent above the higher one. The first later close outside the pattern must be
    above the high, not below the lower low.
    """

    def find(bars: pd.DataFrame) -> pd.DataFrame:
        bars = bars.sort_values("date")
        close, day = bars["close"].to_numpy(), bars["date"].to_numpy()
        moved = np.append(True, close[1:] != close[:-1])
        close, day = close[moved], day[moved]
        # Lows and highs take turns, as neighbours are never equal.
        turns = np.flatnonzero((close[1:-1] > close[:-2]) == (close[1:-1] > close[2:])) + 1
        turns = turns[np.argmax(close[turns] < close[turns - 1]) :] if len(turns) else turns
        found = []
        for first, high, second in zip(turns[::2], turns[1::2], turns[2::2]):
            lows = close[[first, second]]
            apart = round(abs(lows[1] - lows[0]) / lows[0] * 100, 4)
            rise = round((close[high] / lows.max() - 1) * 100, 4)
            if apart > most_apart_pct or rise < least_rise_pct:
                continue
            later = close[second + 1 :]
            outside = (later > close[high]) | (later < lows.min())
            end = int(outside.argmax())
            if outside.any() and later[end] > close[high]:
                found.append((bars["company"].iloc[0], day[first], day[high], day[second], day[second + 1 + end], later[end]))
        return pd.DataFrame(found, columns=["company", "first_low", "high", "second_low", "breakout", "breakout_close"])

    schema = "company string, first_low date, high date, second_low date, breakout date, breakout_close double"
    return clean.select("company", "date", "close").groupBy("company").applyInPandas(find, schema)
