"""The death register, matching while records arrive, forecasts, breaks and intervals on small made-up extracts."""

import itertools
import math
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from starloom.plans import outlook
from starloom.sources.raw import SCHEMAS
from starloom.streaming import matches

START = datetime(2020, 1, 1)


def extract(spark, name, rows):
    """Rows given as dicts; other columns get a plain value of their type."""
    plain = {"string": "x", "bigint": 1, "int": 1, "double": 1.0, "timestamp": START}
    full = [tuple(row.get(f.name, plain[f.dataType.simpleString()]) for f in SCHEMAS[name].fields) for row in rows]
    return spark.createDataFrame(full, SCHEMAS[name])


@pytest.mark.parametrize("files_per_batch", [1, 100])
def test_matching_survives_stops_and_late_files(spark, scratch, files_per_batch):
    def arrive(name, rows):
        extract(spark, name, [{"crash_id": c, "loaded_at": START + timedelta(days=d)} for c, d in rows]
                ).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def run():
        found = matches.match_arrivals(spark, f"{scratch}/fatalities", f"{scratch}/crashes", f"{scratch}/out", files_per_batch)
        return {r.crash_id: r.status for r in found.collect()}

    arrive("crashes", [(1, 0), (2, 0), (3, 0), (4, 150)])
    arrive("fatalities", [(1, 90), (5, 10)])
    assert run() == {1: "matched", 2: "unmatched", 3: "unmatched", 4: "waiting", 5: "unmatched"}
    arrive("fatalities", [(2, 91), (1, 300), (1, 90)])
    arrive("crashes", [(3, 20), (5, 5)])
    expected = {1: "matched", 2: "late", 3: "unmatched", 4: "unmatched", 5: "matched"}
    assert run() == expected
    assert run() == expected
    flagged = spark.read.parquet(f"{scratch}/out/flagged").select("crash_id").distinct().collect()
    assert {r.crash_id for r in flagged} >= {3, 4}


def deaths_by_month(spark, counts):
    """(state, month since January 2001, deaths) as death rows."""
    return spark.createDataFrame([(s, 2001 + m // 12, m % 12 + 1) for s, m, n in counts for _ in range(n)],
                                 "state string, year int, month int")


def test_steady_deaths_are_forecast_exactly(spark):
    rows = outlook.forecast_months(deaths_by_month(spark, [(s, m, n) for s, n, last in (("A", 2, 72), ("B", 1, 12)) for m in range(last)])).collect()
    assert len(rows) == 48
    assert {(r.kind, r.deaths, round(r.expected, 9)) for r in rows if r.state == "A"} == {("forecast", None, 2), ("test", 2, 2)}
    assert {(r.expected, r.high) for r in rows if r.state == "B"} == {(0.0, 0.0)}
    assert {(r.year, r.month) for r in rows if r.kind == "forecast"} == {(2007, m) for m in range(1, 13)}


def test_forecasts_follow_seasons_and_cover_the_truth(spark):
    rng = np.random.default_rng(2)
    counts = [(s, m, int(rng.poisson(20 + 12 * math.sin(m * math.pi / 6)))) for s in "ABCD" for m in range(120)]
    test = [r for r in outlook.forecast_months(deaths_by_month(spark, counts)).collect() if r.kind == "test"]
    before = {(s, m): n for s, m, n in counts}
    naive = sum((r.deaths - before[r.state, (r.year - 2002) * 12 + r.month - 1]) ** 2 for r in test)
    assert sum((r.deaths - r.expected) ** 2 for r in test) < 0.8 * naive
    assert 0.65 <= sum(r.low <= r.deaths <= r.high for r in test) / len(test) <= 0.95


def test_short_calendars_have_a_forecast(spark):
    rows = outlook.forecast_months(deaths_by_month(spark, [("A", 0, 3), ("A", 2, 1)])).collect()
    assert sorted((r.kind, r.month) for r in rows) == [("forecast", m) for m in range(1, 13)] + [("test", m) for m in (1, 2, 3)]
    assert all(0 <= r.low <= r.expected <= r.high for r in rows)


def plain_breaks(y):
    n = len(y)
    penalty = 3 * math.log(n) * sum((a - b) ** 2 for a, b in zip(y, y[1:])) / (n - 1) / 2
    best = None
    for count in range(4):
        for cuts in itertools.combinations(range(12, n - 11), count):
            edges = [0, *cuts, n]
            if all(b - a >= 12 for a, b in zip(edges, edges[1:])):
                total = sum(sum((v - np.mean(y[a:b])) ** 2 for v in y[a:b]) + penalty for a, b in zip(edges, edges[1:]))
                best = min(best or (math.inf,), (round(total, 9), count, [0, *cuts]))
    return best[2]


def test_breaks_equal_brute_force():
    rng = np.random.default_rng(4)
    found = 0
    for _ in range(12):
        y = np.repeat(rng.choice([1.0, 2.0, 4.0], 3), 17) + rng.normal(0, rng.choice([0.1, 0.5]), 51)
        assert outlook.find_breaks(y) == plain_breaks(list(y))
        found += len(outlook.find_breaks(y)) > 1
    assert found > 4
    assert outlook.find_breaks(np.ones(60)) == [0] and outlook.find_breaks(np.arange(23.0)) == [0]
    assert outlook.find_breaks(np.array([3.0])) == [0]


def test_intervals_match_the_exact_distribution(spark, small_dir):
    rows = {(r.state, r.year): r for r in outlook.death_rate_intervals(spark, small_dir).collect()}
    assert len(rows) > 100
    from starloom.plans.star import death_rows
    from starloom.sources.raw import Extracts
    crashes = {}
    for r in death_rows(Extracts(spark, small_dir).fatalities).groupBy("state", "year", "crash_id").count().collect():
        crashes.setdefault((r.state, r.year), []).append(r["count"])
    for key, row in rows.items():
        sizes = crashes.get(key, [])
        assert row.deaths == sum(sizes)
        chance = np.zeros(8 * sum(sizes) + 40)
        chance[0] = 1.0
        for size in sizes:
            once = np.zeros(len(chance))
            once[:12 * size:size] = [math.exp(-1) / math.factorial(k) for k in range(len(once[:12 * size:size]))]
            chance = np.convolve(chance, once)[:len(chance)]
        for p, value in ((0.025, row.low), (0.975, row.high)):
            total = round(value * row.population / 100_000)
            assert chance[:total + 1].sum() >= p - 0.02 and chance[:total].sum() <= p + 0.02
