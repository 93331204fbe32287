"""Vector search against brute force, and revisit resolution on hand-written captures."""

from __future__ import annotations

from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import exact_search, neighbours, warc


@pytest.fixture(scope="module")
def table(spark):
    random = np.random.default_rng(6)
    data = [(i, (random.standard_normal(12) * random.exponential()).tolist()) for i in range(700)]
    data += [(i, data[5][1]) for i in range(700, 760)]
    odd = [(800, None), (801, []), (802, [None] * 12), (803, [float("nan")] * 12), (804, [float("inf")] * 12), (805, [0.0] * 12), (None, data[1][1]), data[9]]
    return spark.createDataFrame(data + odd, "vec_id long, embedding array<float>")


def usable(table, zero):
    rows = {r.vec_id: r.embedding for r in table.collect() if r.vec_id is not None and r.vec_id < 800 + 10 * zero}
    rows = {i: v for i, v in rows.items() if v and None not in v and np.isfinite(v).all()}
    return np.array(list(rows)), np.array(list(rows.values()))


def test_exact_search_matches_brute_force(table):
    ids, rows = usable(table, zero=True)
    whole = np.floor(rows * 256).astype(int)
    found = exact_search.exact_top_k(table, F.col("vec_id") % 50 == 0)
    want = set()
    for i in np.flatnonzero(ids % 50 == 0):
        score = whole @ whole[i]
        order = [j for j in np.lexsort((ids, -score)) if j != i][:5]
        want |= {(ids[i], r + 1, ids[j], score[j]) for r, j in enumerate(order)}
    assert {tuple(r) for r in found.collect()} == want


@pytest.mark.parametrize("same_length", [True, False])
def test_few_pairs_are_left_to_compute(same_length):
    random = np.random.default_rng(2)
    rows = random.standard_normal((4000, 32))
    rows *= 1 / np.linalg.norm(rows, axis=1, keepdims=True) if same_length else random.exponential(size=(4000, 1))
    asked = rows[:50]
    score = asked @ rows.T
    least = np.sort(score, axis=1)[:, -5]
    row, column = exact_search.possible_pairs(asked, rows, np.zeros(score.shape, bool), least, 5, np.full(50, 1e-9))
    assert set(zip(row, column, strict=True)) == set(zip(*np.nonzero(score >= least[:, None] - 1e-10), strict=True))


def test_neighbour_recall(table):
    ids, rows = usable(table, zero=False)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect()
    place = {i: k for k, i in enumerate(ids)}
    hits = total = 0
    for i in np.flatnonzero(ids % 20 == 0):
        score = rows @ rows[i]
        least = np.sort(np.delete(score, i))[-20]
        own = [r for r in found if r.query_id == ids[i]]
        assert [r.rank for r in own] == list(range(1, 21))
        assert np.allclose([r.score for r in own], [score[place[r.vec_id]] for r in own])
        hits += sum(r.score >= least - 1e-9 for r in own)
        total += 20
    assert hits / total >= 0.9


def test_search_of_an_empty_table(table):
    none = table.where("false")
    assert exact_search.exact_top_k(none, F.col("vec_id") % 50 == 0).count() == 0
    assert neighbours.nearest_neighbours(none, F.col("vec_id") % 20 == 0).count() == 0


def test_revisits_take_the_latest_earlier_response(spark):
    start = datetime(2024, 1, 1)
    data = [
        # record, address, hours after the start, kind, status, headers, digest, payload
        (1, "http://www.Shop.example/a?utm_source=x", 0, "response", 200, {"ETag": '"1"', "Content-Type": "text/html"}, "d1", "old"),
        (2, "https://shop.example:443/a", 5, "response", 200, {"ETag": '"2"', "Date": "then"}, "d2", "new"),
        (3, "https://shop.example/a#top", 9, "revisit", 304, {"etag": 'W/"2"', "date": "now", "Content-Length": "0"}, None, None),
        (4, "https://shop.example/a", 5, "revisit", 304, {"ETag": '"1"'}, None, None),
        (5, "https://shop.example/a", 10, "revisit", 304, {"ETag": '"9"'}, "d2", None),
        (6, "https://shop.example/b", 10, "revisit", 304, None, None, None),
        (7, None, 10, "revisit", 304, None, None, None),
        (8, "https://shop.example/a", 6, "response", 404, None, None, "gone"),
        (9, "https://shop.example/a", 11, "revisit", 304, None, None, None),
    ]
    rows = [(r[0], r[1], start + timedelta(hours=r[2]), *r[3:]) for r in data]
    schema = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, digest string, payload string"
    captures = spark.createDataFrame(rows, schema)
    found = {r.record_id: r for r in warc.resolve_revisits(captures).collect()}
    assert {i: (r.outcome, r.response_id, r.payload) for i, r in found.items()} == {
        3: ("resolved", 2, "new"), 4: ("resolved", 1, "old"), 5: ("changed", 2, None),
        6: ("missing", None, None), 7: ("missing", None, None), 9: ("unverified", 2, "new"),
    }
    assert found[3].headers == {"etag": 'W/"2"', "date": "now"}
    assert found[4].headers == {"ETag": '"1"', "Content-Type": "text/html"}
    assert warc.resolve_revisits(captures.where("false")).count() == 0


def test_revisits_match_brute_force_with_repeated_captures(spark):
    random = np.random.default_rng(11)
    start, rows = datetime(2024, 1, 1), []
    for i in range(300):
        page, hours = f"https://site.example/{random.integers(6)}", int(random.integers(0, 200))
        tag = {"ETag": f'"{random.integers(3)}"'}
        kind = "response" if random.random() < 0.3 else "revisit"
        row = (i, page, start + timedelta(hours=hours), kind, 200 if kind == "response" else 304, tag, None, f"body {i}" if kind == "response" else None)
        rows += [row] * int(random.choice([1, 1, 3]))
    schema = "record_id long, url string, captured_at timestamp, kind string, status int, headers map<string,string>, digest string, payload string"
    want = []
    for record, page, at, kind, _, tag, _, _ in rows:
        if kind == "revisit":
            earlier = [(r[2], r[0], r[5], r[7]) for r in rows if r[3] == "response" and r[1] == page and r[2] < at]
            _, response, stored, body = max(earlier, key=lambda r: r[:2], default=(None, None, None, None))
            outcome = "missing" if response is None else "resolved" if stored == tag else "changed"
            want.append((record, outcome, response, body if outcome == "resolved" else None))
    found = warc.resolve_revisits(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.record_id, r.outcome, r.response_id, r.payload) for r in found) == sorted(want)


def test_many_copies_in_one_list(spark):
    random = np.random.default_rng(12)
    one = random.standard_normal(8).tolist()
    data = [(i, one) for i in range(3_000)] + [(i, random.standard_normal(8).tolist()) for i in range(3_000, 3_100)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(data, "vec_id long, embedding array<double>"), F.col("vec_id").isin(0, 50, 2_000), k=5, probed=1.0)
    ids = {q: [r.vec_id for r in sorted(found.collect(), key=lambda r: r.rank) if r.query_id == q] for q in (0, 50, 2_000)}
    length = np.dot(one, one)
    better = [i for i, v in data[3_000:] if np.dot(one, v) > length]
    assert all(v[len(better) :] == [i for i in range(6) if i != q][: 5 - len(better)] for q, v in ids.items())
