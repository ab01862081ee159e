"""Periodic runs against brute force; all texts are made up for the tests."""

import hashlib
import random
import re

import numpy as np

from starloom.llm.periodic_runs import find_runs, run_report

from .conftest import odd_documents


def plain_runs(words):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        first = None
        for k in range(len(words) - lag + 1):
            if k < len(words) - lag and words[k] == words[k + lag]:
                first = k if first is None else first
            elif first is not None:
                if k + lag - first >= max(12, 2 * lag):
                    found.setdefault((first, k + lag), lag)
                first = None
    return sorted((a, b - a, lag) for (a, b), lag in found.items())


def test_runs_equal_brute_force():
    rng = random.Random(8)
    for _ in range(1500):
        words = []
        while len(words) < rng.choice([10, 30, 150, 400]):
            base = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.choice([1, 2, 3, 5, 11, 12, 13, 40, 90]))]
            words += (base * rng.choice([1, 1, 2, 3, 9]))[:rng.choice([5, 12, 24, 25, 100, 300])]
        assert find_runs(np.array(words)) == plain_runs(words)


def test_fibonacci_words_and_plain_repeats():
    a, b = [0], [0, 1]
    while len(b) < 900:
        a, b = b, b + a
    assert find_runs(np.array(b)) == plain_runs(b)
    assert find_runs(np.zeros(200_000, int)) == [(0, 200_000, 1)]
    assert find_runs(np.arange(50_000) % 20_000) == [(0, 50_000, 20_000)]


def test_report_equals_brute_force(spark, odd):
    extra = [(900, "x " * 11, None), (901, "x\x0b" * 12, None), (902, "a b\x1fc d " * 7 + "end", None),
             (903, ("one two three four five six seven " * 3 + "stop ") * 4, None)]
    docs = odd.select("doc_id", "text", "key").union(spark.createDataFrame(extra, "doc_id long, text string, key string"))
    expected = {}
    for doc_id, text, *_ in [*odd_documents(), *extra]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 5000 else []
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        gone = {k for s, n, p in runs for k in range(s + p, s + n)}
        expected[doc_id] = (len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
                            hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
                            hashlib.sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest())
    found = run_report(docs).collect()
    assert len(found) == len(odd_documents()) + len(extra)
    assert {r.doc_id: tuple(r)[1:] for r in found} == expected
    assert max(r.n_runs for r in found) > 1


def test_no_documents(nothing):
    assert run_report(nothing).count() == 0
