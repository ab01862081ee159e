"""Piled-up crashes on small made-up counts."""

import itertools
import math
from collections import Counter
from datetime import datetime

import numpy as np
import pytest

from starloom.plans import clusters
from tests.extracts import write_extracts


def plain_score(c, e, n):
    return c * math.log(c / e) + (n - c) * math.log((n - c) / (n - e)) if c > e else 0.0


def plain_windows(crashes):
    """Each area's best window of a list of (area, month), by trying all."""
    n, first, last = len(crashes), min(m for _, m in crashes), max(m for _, m in crashes)
    found = {}
    for area in {a for a, _ in crashes}:
        own = [m for a, m in crashes if a == area]
        options = []
        for start in range(first, last + 1):
            for length in range(1, min(12, last - start + 1) + 1):
                c = sum(start <= m < start + length for m in own)
                e = len(own) * sum(start <= m < start + length for _, m in crashes) / n
                options.append((-round(plain_score(c, e, n), 9), start, length, c, round(e, 9)))
        found[area] = min(options)
    return found


def found_windows(spark, crashes):
    counts = spark.createDataFrame([(a, m, n) for (a, m), n in Counter(crashes).items()], "lga_code string, m int, n long")
    return {r.lga_code: r for r in clusters.find_clusters(counts).collect()}


@pytest.mark.parametrize("months", [1, 5, 30])
def test_windows_equal_a_search(spark, months):
    rng = np.random.default_rng(months)
    crashes = [(f"A{min(int(a), 6)}", 24000 + int(m)) for a, m in zip(rng.exponential(2, 90), rng.integers(0, months, 90))]
    rows = found_windows(spark, crashes)
    assert {a: (-round(r.score, 9), r.first_year * 12 + r.first_month - 1, r.months, r.crashes, round(r.expected, 9))
            for a, r in rows.items()} == plain_windows(crashes)


def test_chance_equals_all_orders(spark):
    crashes = [("A", 10), ("A", 10), ("A", 11), ("B", 12), ("B", 13), ("C", 11), ("C", 13)]
    tops = Counter()
    for months in itertools.permutations([m for _, m in crashes]):
        tops[-min(plain_windows(list(zip("AAABBCC", months))).values())[0]] += 1 if months else 0
    for row in found_windows(spark, crashes).values():
        exact = sum(n for top, n in tops.items() if top >= row.score - 1e-9) / math.factorial(7)
        assert abs(row.p_value - exact) < 0.05


def test_a_planted_cluster_stands_out(spark):
    rng = np.random.default_rng(3)
    crashes = [(f"A{a}", int(m)) for a, m in zip(rng.integers(0, 30, 3000), rng.integers(0, 120, 3000))]
    rows = found_windows(spark, crashes + [("A7", m) for m in (50, 51, 52) for _ in range(7)])
    assert rows["A7"].p_value < 0.01 and (rows["A7"].first_year, rows["A7"].first_month) == (4, 3)
    assert all(r.p_value > 0.05 for a, r in rows.items() if a != "A7")


def test_no_crashes_have_no_clusters(spark):
    assert found_windows(spark, [("A", 1)])["A"].p_value == 1.0
    empty = spark.createDataFrame([], "lga_code string, m int, n long")
    assert clusters.find_clusters(empty).count() == 0


def test_the_latest_report_of_a_coded_crash_counts(spark, scratch):
    late = datetime(2021, 1, 1)
    write_extracts(spark, scratch, [
        {"crash_id": 1, "month": 2}, {"crash_id": 1, "month": 5, "loaded_at": late},
        {"crash_id": 2, "month": 7, "lga_name": " area a (C)"}, {"crash_id": 3, "month": 1, "lga_name": "Nowhere"}], [])
    row, = clusters.crash_clusters(spark, scratch).collect()
    assert tuple(row) == ("20000", 2020, 5, 1, 1, 1.0, 0.0, 1.0)
