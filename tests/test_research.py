"""Research jobs against brute force, planted groups and planted rules. All prices are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.operators import comovement, direction, instruments, regimes
from marketlake.operators.equity import close_to_close_returns
from marketlake.operators.instruments import likely_instruments
from marketlake.operators.sketches import TickerSketches
from marketlake.plans import research

START = dt.date(2024, 1, 1)


def bars(spark, series: dict[str, np.ndarray], missing: set = frozenset()):
    rows = [(c, START + dt.timedelta(days=i), float(v)) for c, closes in series.items() for i, v in enumerate(closes) if (c, i) not in missing]
    return spark.createDataFrame(rows, "company string, date date, close double")


def test_planted_return_groups_are_found(spark):
    random = np.random.default_rng(3)
    drivers = random.standard_normal((4, 60))
    series, group, missing = {}, {}, set()
    for i in range(80):
        name, group[f"c{i:02d}"] = f"c{i:02d}", i % 4 if i < 60 else i % 2  # of unequal sizes
        moves = (0.8 + random.random()) * drivers[group[name]] + 0.4 * random.standard_normal(60) + random.standard_normal(1)
        series[name] = 100 * np.exp(np.cumsum(0.01 * moves))
        missing |= {(name, int(d)) for d in random.integers(1, 60, 4)}  # halts
    series |= {"flat": np.full(60, 5.0), "short": np.array([1.0, 2.0, 1.5])}
    found = {r.company: r for r in comovement.profile_clusters(close_to_close_returns(bars(spark, series, missing)), clusters=4).collect()}
    assert set(found) == set(series) and found["short"].cluster is None
    pairs = {(group[c], found[c].cluster) for c in group}
    assert len(pairs) == 4 == len({a for a, _ in pairs}) == len({b for _, b in pairs})
    sizes = [sum(r.cluster == n for r in found.values()) for n in (1, 2, 3, 4)]
    assert sizes == sorted(sizes, reverse=True) and min(found[c].similarity for c in group) > 0.5
    one = comovement.profile_clusters(close_to_close_returns(bars(spark, {"short": series["short"]}))).collect()
    assert [(r.company, r.cluster, r.days) for r in one] == [("short", None, 2)]


def alignment(a: np.ndarray, b: np.ndarray, band: int) -> float:
    """The plain recursion over all pairs of positions."""
    cost = np.full((len(a) + 1, len(b) + 1), np.inf)
    cost[0, 0] = 0
    for i, j in itertools.product(range(len(a)), range(len(b))):
        if abs(i - j) <= band:
            cost[i + 1, j + 1] = (a[i] - b[j]) ** 2 + min(cost[i, j], cost[i, j + 1], cost[i + 1, j])
    return float(np.sqrt(cost[-1, -1]))


def test_similar_paths_match_the_full_comparison(spark):
    random = np.random.default_rng(4)
    series = {f"c{i:02d}": 50 + np.cumsum(random.standard_normal(random.integers(20, 32))) for i in range(40)}
    series |= {"late": np.concatenate([[series["c01"][0]] * 3, series["c01"]]), "twin": series["c02"], "flat": np.full(30, 2.0), "short": np.arange(1.0, 20.0)}
    paths = {c: (v - v.mean()) / v.std() for c, v in series.items() if c not in ("flat", "short")}
    want = set()
    for a, b in paths.items():
        nearest = sorted((round(alignment(b, o, 5), 6), c) for c, o in paths.items() if c != a)[:3]
        want |= {(a, i + 1, c, d) for i, (d, c) in enumerate(nearest) if d < np.inf}
    table = comovement.price_paths(bars(spark, series))
    for blocks in ({}, {"query_rows": 7, "candidate_rows": 11}):
        found = {tuple(r) for r in comovement.similar_paths(table, k=3, **blocks).collect()}
        assert {r[:3] for r in found} == {r[:3] for r in want}
        assert sorted(r[3] for r in found) == pytest.approx(sorted(r[3] for r in want), abs=2e-6)
    assert comovement.similar_paths(table.where("false")).count() == 0


def test_paths_are_aligned_many_at_a_time(monkeypatch):
    random = np.random.default_rng(6)
    series = [np.cumsum(random.standard_normal(random.integers(20, 30))) for _ in range(120)]
    names, calls, align = [f"c{i:03d}" for i in range(120)], [], comovement.alignment_costs
    monkeypatch.setattr(comovement, "alignment_costs", lambda *args: calls.append(1) or align(*args))
    found = comovement.nearest_paths(names, series, names, series, 3, 5)
    assert len(calls) < len(names) / 4
    for i in (0, 7, 119):
        want = sorted((round(alignment(series[i], o, 5), 6), c) for c, o in zip(names, series, strict=True) if c != names[i])[:3]
        assert found[found.company == names[i]].neighbour.tolist() == [c for _, c in want]


def plain_cuts(values: np.ndarray, strength: float) -> list[int]:
    """The best of all ways to cut a short series."""
    n, penalty = len(values), strength * np.log(len(values)) * values.var()

    def total(cuts: tuple[int, ...]) -> float:
        return sum(((p - p.mean()) ** 2).sum() for p in np.split(values, cuts)) + len(cuts) * penalty

    every = [cuts for k in range(n) for cuts in itertools.combinations(range(1, n), k)]
    return list(min(every, key=lambda cuts: (round(total(cuts), 9), len(cuts), cuts)))


def unpruned_total(values: np.ndarray, strength: float) -> float:
    penalty, best = strength * np.log(len(values)) * values.var(), [-strength * np.log(len(values)) * values.var()]
    for end in range(1, len(values) + 1):
        best.append(penalty + min(best[s] + ((values[s:end] - values[s:end].mean()) ** 2).sum() for s in range(end)))
    return best[-1]


def test_regimes_match_all_cuts():
    random = np.random.default_rng(5)
    for strength in (0.1, 0.5, 3.0):
        for _ in range(15):
            values = np.round(random.exponential(size=11) * random.choice([1, 5], 11), 1)
            assert regimes.best_cuts(values, strength) == plain_cuts(values, strength)
        assert regimes.best_cuts(np.array([0.0, 1.0] * 5), strength) == plain_cuts(np.array([0.0, 1.0] * 5), strength)  # ties
    values = np.concatenate([random.exponential(s, 60) for s in (1, 6, 1, 3)])
    cuts = regimes.best_cuts(values, 3.0)
    total = sum(((p - p.mean()) ** 2).sum() for p in np.split(values, cuts)) + len(cuts) * 3 * np.log(len(values)) * values.var()
    assert total == pytest.approx(unpruned_total(values, 3.0))
    assert regimes.best_cuts(np.full(50, 0.1) + 1e-12 * np.arange(50), 0.001) == [] == regimes.best_cuts(np.array([1.0]), 3.0)


def test_regimes_cover_every_move_once(spark, sf0001):
    found = research.volatility_regimes(spark, sf0001).collect()
    moves = regimes.price_moves(research.current_bars(spark.read.parquet(f"{sf0001}/minute_bars.parquet")))
    sums = {r.ticker: (r.n, pytest.approx(r.total)) for r in moves.groupBy("ticker").agg(F.count("*").alias("n"), F.sum("move").alias("total")).collect()}
    assert {t: (sum(r.moves for r in found if r.ticker == t), sum(r.moves * r.mean_move for r in found if r.ticker == t)) for t in sums} == sums
    for a, b in itertools.pairwise(sorted(found)):
        assert a.ticker != b.ticker or a.end_time < b.start_time


def momentum(spark, flip_after: int = 10_000):
    """Companies that mostly go on in the direction of the day's order flow."""
    random = np.random.default_rng(6)
    days, rows, flows = 60, [], []
    for c in range(30):
        close = 100.0
        for i in range(days):
            side = random.choice([-1, 1])
            rows.append((f"c{c}", START + dt.timedelta(days=i), float(close * 0.999), float(close), 1000 + int(random.integers(100))))
            flows.append((f"c{c}", START + dt.timedelta(days=i), float(0.5 * side), 0.1))
            right = side if random.random() < 0.9 else -side
            close *= 1 + 0.01 * (right if i < flip_after else -right)
    clean = spark.createDataFrame(rows, "company string, date date, open double, close double, volume long")
    return clean, spark.createDataFrame(flows, "company string, date date, buy_share double, shark_share double")


def test_direction_is_learned_from_earlier_days_only(spark):
    found = direction.next_day_direction(*momentum(spark)).collect()
    judged = [r for r in found if r.held_out and r.rose is not None]
    assert len(found) == 1800 and len(judged) > 400
    assert sum(r.predicted == r.rose for r in judged) / len(judged) > 0.85
    assert {r.date for r in found if r.rose is None} == {START + dt.timedelta(days=59)}
    # What happens after the training days changes none of their scores.
    cut = min(r.date for r in judged)
    other = direction.next_day_direction(*momentum(spark, flip_after=(cut - START).days)).collect()
    scores = {(r.company, r.date): r.score for r in other if not r.held_out}
    assert scores == pytest.approx({(r.company, r.date): r.score for r in found if not r.held_out}, abs=1e-6)


def test_direction_without_anything_to_learn(spark):
    clean, flows = momentum(spark)
    assert direction.next_day_direction(clean.where("false"), flows).count() == 0
    assert {r.score for r in direction.next_day_direction(clean.where("date < '2024-01-02'"), flows).collect()} == {0.5}


def test_period_counts_come_from_stored_days(spark, scratch):
    random = np.random.default_rng(7)
    rows = [(START + dt.timedelta(days=int(d)), f"t{int(t)}") for d, t in zip(random.integers(0, 6, 40_000), random.exponential(3000, 40_000))]
    rows += [(START, None), (None, "x")]
    ticks = spark.createDataFrame(rows, "trade_date date, ticker string")
    whole, parts = TickerSketches(spark, f"{scratch}/whole"), TickerSketches(spark, f"{scratch}/parts")
    whole.add(ticks)
    for days in ("2024-01-04", "2024-01-02", "2024-01-02"):  # the last again
        parts.add(ticks.where(f"trade_date >= '{days}'") if days > "2024-01-03" else ticks.where("trade_date < '2024-01-04'"))
    found = {tuple(r) for r in whole.periods().collect()}
    assert found == {tuple(r) for r in parts.periods().collect()} and len(found) == 21
    for first, last, estimate in found:
        exact = len({t for d, t in rows if d and t and first <= d <= last})
        assert estimate == pytest.approx(exact, rel=0.05)


def test_likely_instruments_match_all_pairs(spark):
    def distance(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, before = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        return row[-1]

    random = np.random.default_rng(9)
    words = ["".join(random.choice(list("ABCĐ"), random.integers(1, 7))) for _ in range(120)]
    listed = [(i, w) for i, w in enumerate(words[:60])] + [(60, words[0]), (61, None)]
    values = [*words[60:], " " + words[3].lower() + " ", "", "đ", "A" * 5000]
    want = set()
    for value in set(values):
        upper = "".join(c.upper() if c.isascii() else c for c in value.strip(" "))
        near = [(distance(upper, t), i, t) for i, t in listed if t and len(upper) < 100]
        want |= {(value, i, t, d) for d, i, t in near if d == min(near)[0] and d <= 2}
    table = spark.createDataFrame([(v,) for v in values], "value string")
    found = likely_instruments(table, spark.createDataFrame(listed, "instrument_id long, ticker string"))
    assert {tuple(r) for r in found.collect()} == want


def test_only_unmatched_values_are_compared_more_loosely(spark, monkeypatch):
    tried, levels = [], instruments.with_deletions
    monkeypatch.setattr(instruments, "with_deletions", lambda text, most: tried.append(most) or levels(text, most))
    listed = spark.createDataFrame([(1, "ABCD"), (2, "ABCE"), (3, "XYZ")], "instrument_id long, ticker string")
    values = spark.createDataFrame([("abcd ",), ("ABC",), ("XQQ",), ("QQQQ",)], "value string")
    found = {tuple(r) for r in likely_instruments(values, listed).collect()}
    assert found == {("abcd ", 1, "ABCD", 0), ("ABC", 1, "ABCD", 1), ("ABC", 2, "ABCE", 1), ("XQQ", 3, "XYZ", 2)}
    assert sorted(set(tried)) == [0, 1, 2]
