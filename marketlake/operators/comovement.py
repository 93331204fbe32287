"""How companies' prices move together: with the market, in groups, and along similar paths."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.workspace import run_dir

# Returns closer together than this count as equal.
LEAST_SPREAD = 1e-9


def market_beta(returns: DataFrame, min_days: int = 10) -> DataFrame:
    """The slope of each company's daily returns on the market's, and how much of them it explains.

    The market's return of a day is the plain mean over all companies. Companies with fewer than
    ``min_days`` returns are left out; a market or company that never moved gives NULL.
    """
    known = returns.where(F.col("daily_return").isNotNull()).select("company", "date", "daily_return")
    market = known.groupBy("date").agg(F.avg("daily_return").alias("market"))

    def varies(column: str) -> Column:
        return F.max(column) - F.min(column) > LEAST_SPREAD

    fitted = known.join(market, "date").groupBy("company").agg(
        F.count("*").alias("days"),
        F.when(varies("market"), F.regr_slope("daily_return", "market")).alias("beta"),
        F.when(varies("market") & varies("daily_return"), F.regr_r2("daily_return", "market")).alias("r_squared"),
    )
    return fitted.where(F.col("days") >= min_days)


def return_shapes(returns: DataFrame, min_days: int = 10) -> DataFrame:
    """Each company's returns beyond the market's as one vector over calendar days, of mean 0 and length 1.

    Days without a return hold 0. Companies with fewer than ``min_days`` returns, or whose returns never
    differ from the market's by another amount, have no shape.
    """
    known = returns.where(F.col("daily_return").isNotNull()).select("company", "date", "daily_return")
    market = known.groupBy("date").agg(F.avg("daily_return").alias("market"))
    own = known.join(market, "date").select("company", "date", (F.col("daily_return") - F.col("market")).alias("own"))
    span = own.agg(F.min("date").alias("first"), F.max("date").alias("last"))
    series = own.groupBy("company").agg(
        F.count("*").alias("days"), F.avg("own").alias("mean"), F.stddev_pop("own").alias("spread"),
        F.array_sort(F.collect_list(F.struct("date", "own"))).alias("moves"),
    )
    series = series.where((F.col("days") >= min_days) & (F.col("spread") > LEAST_SPREAD)).join(F.broadcast(span))  # one row

    def zeros(days: Column) -> Column:
        return F.array_repeat(F.lit(0.0), days.cast("int"))

    def with_gap(move: Column, i: Column) -> Column:
        """The days without a return before this one, and its value."""
        before = F.when(i > 0, F.get("moves", i - 1)["date"]).otherwise(F.date_sub("first", 1))
        value = (move["own"] - F.col("mean")) / (F.col("spread") * F.sqrt("days"))
        return F.concat(zeros(F.datediff(move["date"], before) - 1), F.array(value))

    last = F.element_at("moves", -1)["date"]
    shape = F.concat(F.flatten(F.transform("moves", with_gap)), zeros(F.datediff("last", last)))
    return series.select("company", "days", shape.alias("shape"))


def profile_clusters(returns: DataFrame, clusters: int = 8, min_days: int = 10, restarts: int = 5) -> DataFrame:
    """Groups of companies whose returns beyond the market's rise and fall on the same days.

    The shapes of :func:`return_shapes` are clustered by k-means on cosine distance, which is their
    correlation; of several starts the tightest result counts. Clusters are numbered from 1, the largest
    first. ``similarity`` is a company's correlation with its cluster's centre. Companies without a shape
    have a NULL cluster.
    """
    spark = returns.sparkSession
    stored = run_dir(spark, "shapes")
    # Stored in a fixed order, so that a rerun starts from the same centres.
    return_shapes(returns, min_days).repartitionByRange("company").sortWithinPartitions("company").write.parquet(stored)
    shapes = spark.read.parquet(stored)
    companies = returns.groupBy("company").agg(F.count("daily_return").alias("days"))
    if shapes.count() < 2:
        return companies.select("company", F.lit(None).cast("int").alias("cluster"), "days", F.lit(None).cast("double").alias("similarity"))
    vectors = shapes.withColumn("features", array_to_vector("shape"))
    models = [KMeans(k=clusters, distanceMeasure="cosine", seed=seed, maxIter=50).fit(vectors) for seed in range(restarts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    centres = [(i, c.tolist()) for i, c in enumerate(best.clusterCenters())]
    centres = spark.createDataFrame(centres, "prediction int, centre array<double>")
    placed = best.transform(vectors).select("company", "shape", "prediction")
    order = Window.orderBy(F.desc("members"), "first")  # over one row per cluster
    sizes = placed.groupBy("prediction").agg(F.count("*").alias("members"), F.min("company").alias("first"))
    numbered = sizes.join(centres, "prediction").withColumn("cluster", F.row_number().over(order))

    def dot(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    found = placed.join(numbered, "prediction").select("company", "cluster", (dot("shape", "centre") / F.sqrt(dot("centre", "centre"))).alias("similarity"))
    return companies.join(found, "company", "left").select("company", "cluster", "days", "similarity")


def price_paths(clean: DataFrame, min_bars: int = 20) -> DataFrame:
    """Each company's closes by date, less their mean, in units of their standard deviation."""
    series = clean.groupBy("company").agg(
        F.avg("close").alias("mean"), F.stddev_pop("close").alias("spread"), F.min("close").alias("low"), F.max("close").alias("high"),
        F.array_sort(F.collect_list(F.struct("date", "close"))).alias("bars"),
    )
    series = series.where((F.size("bars") >= min_bars) & (F.col("low") < F.col("high")))
    return series.select("company", F.transform("bars", lambda b: (b["close"] - F.col("mean")) / F.col("spread")).alias("path"))


def padded(paths: list[np.ndarray], margin: int, length: int) -> np.ndarray:
    """A column per path of at most ``length`` values, filled up with infinity; so are ``margin`` rows on either side."""
    out = np.full((length + 2 * margin, len(paths)), np.inf)
    for column, path in enumerate(paths):
        out[margin : margin + len(path), column] = path
    return out


def least_costs(paths: list[np.ndarray], others: list[np.ndarray], band: int) -> np.ndarray:
    """For each path and each of ``others``, a cost that no alignment of the two undercuts.

    The first values are paired, and so are the last ones. Every value between costs at least its distance
    from the range of those that it may be paired with. ``paths`` come longest first.
    """
    sizes, length = np.array([len(p) for p in paths]), max(map(len, [*paths, *others]))
    table, wide = padded(paths, 0, length), padded(others, band, length)
    windows = np.lib.stride_tricks.sliding_window_view(wide, 2 * band + 1, axis=0)
    low, high = windows.min(axis=2), np.where(np.isinf(windows), -np.inf, windows).max(axis=2)
    total = np.subtract.outer([p[-1] for p in paths], [o[-1] for o in others]) ** 2
    low[0] = high[0] = wide[band]
    for start in range(0, len(paths), 32):  # few enough for the processor's cache
        some = slice(start, start + 32)
        away = np.empty_like(total[some])
        for i in range(length - 1):
            n = np.count_nonzero(sizes[some] > i + 1)
            value, part = table[i, some][:n, None], away[:n]
            np.maximum(value, low[i], out=part)
            np.minimum(part, high[i], out=part)
            part -= value
            part *= part
            total[some][:n] += part
    return total


def alignment_costs(paths: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray, band: int) -> np.ndarray:
    """The smallest cost of an alignment of each column of ``paths`` with that of ``others``, all at once.

    ``others`` has ``band`` more rows on either side. The sizes differ by ``band`` at most.
    """
    width, pairs = 2 * band + 1, np.arange(len(sizes))
    before, now = np.full((2, width + 1, len(sizes)), np.inf)  # costs up to one position, around the diagonal
    before[band] = 0.0  # the start, one step before both first positions
    out = np.empty(len(sizes))
    for i in range(sizes.max()):
        step = others[i : i + width] - paths[i]
        step *= step
        np.minimum(before[:-1], before[1:], out=now[:-1])
        now[0] += step[0]
        for j in range(1, width):  # position i + j - band of the others
            np.minimum(now[j], now[j - 1], out=now[j])
            now[j] += step[j]
        ended = pairs[sizes == i + 1]
        out[ended] = now[(other_sizes - sizes)[ended] + band, ended]
        before, now = now, before
    return out


def nearest_paths(names: list[str], paths: list[np.ndarray], other_names: list[str], others: list[np.ndarray], k: int, band: int, at_once: int = 1024) -> pd.DataFrame:
    """The ``k`` others nearest to each path: company, neighbour and distance rounded to six decimals.

    The others with the least bounds are aligned first. Their ``k``-th distance spares all those beyond it.
    """

    def longest_first(names: list[str], paths: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        order = sorted(range(len(paths)), key=lambda i: -len(paths[i]))
        return np.array([names[i] for i in order], dtype=object), [paths[i] for i in order], np.array([len(paths[i]) for i in order])

    names, paths, sizes = longest_first(names, paths)
    other_names, others, other_sizes = longest_first(other_names, others)
    length = max(sizes[0], other_sizes[0])
    table, wide = padded(paths, 0, length), padded(others, band, length)
    bound = np.sqrt(np.maximum(least_costs(paths, others, band), least_costs(others, paths, band).T))
    bound[np.abs(np.subtract.outer(sizes, other_sizes)) > band] = np.inf
    itself = pd.Index(other_names).get_indexer(names)
    bound[np.flatnonzero(itself >= 0), itself[itself >= 0]] = np.inf

    def distances(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        out = np.empty(len(rows))
        for start in range(0, len(rows), at_once):
            r, c = rows[start : start + at_once], columns[start : start + at_once]
            with np.errstate(invalid="ignore"):  # beyond the end of the shorter paths
                out[start : start + at_once] = alignment_costs(table[:, r], sizes[r], wide[:, c], other_sizes[c], band)
        return np.round(np.sqrt(out), 6)

    some = min(4 * k, len(others))
    chosen = np.argpartition(bound, some - 1, axis=1)[:, :some]
    rows, places = np.nonzero(np.isfinite(np.take_along_axis(bound, chosen, axis=1)))
    columns = chosen[rows, places]
    first = np.full((len(paths), max(some, k)), np.inf)
    first[rows, places] = distances(rows, columns)
    most = np.partition(first, k - 1, axis=1)[:, k - 1]
    bound[rows, columns] = np.inf
    more_rows, more_columns = np.nonzero((bound <= most[:, None] + 1e-6) & np.isfinite(bound))
    found = pd.DataFrame({
        "company": names[np.concatenate([rows, more_rows])],
        "neighbour": other_names[np.concatenate([columns, more_columns])],
        "distance": np.concatenate([first[rows, places], distances(more_rows, more_columns)]),
    })
    found = found[found.distance <= np.concatenate([most[rows], most[more_rows]])]
    return found.sort_values(["distance", "neighbour"]).groupby("company").head(k)


def similar_paths(paths: DataFrame, k: int = 5, band: int = 5, query_rows: int = 512, candidate_rows: int = 2048) -> DataFrame:
    """For each path the ``k`` others that it aligns with at the smallest cost.

    An alignment pairs positions at most ``band`` apart, from both first to both last ones. Blocks of
    paths meet blocks of all paths, which bounds a task's memory. Within them, a lower bound of the cost,
    from how far a path leaves the range of the other's nearby values, spares most alignments.
    """
    total = paths.count()
    parts, query_parts = max(1, -(-total // candidate_rows)), max(1, -(-total // query_rows))

    def block(n: int) -> Column:
        return F.pmod(F.xxhash64("company"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    asked = paths.select("company", "path", block(query_parts).alias("query_part"), every(parts).alias("part"))
    others = paths.select("company", "path", block(parts).alias("part"), every(query_parts).alias("query_part"))

    def meet(asked: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or others.empty:
            return pd.DataFrame(columns=["company", "neighbour", "distance"])
        return nearest_paths(asked.company.tolist(), asked.path.tolist(), others.company.tolist(), others.path.tolist(), k, band)

    # Comparing takes long for few bytes, so the blocks are dealt out by their number.
    keys, tasks = ["query_part", "part"], min(parts * query_parts, 1000)
    asked, others = asked.repartition(tasks, *keys), others.repartition(tasks, *keys)
    found = asked.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(meet, "company string, neighbour string, distance double")
    rank = F.row_number().over(Window.partitionBy("company").orderBy("distance", "neighbour"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("company", "rank", "neighbour", "distance")
