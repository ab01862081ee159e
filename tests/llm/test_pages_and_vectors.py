"""Page and vector jobs against brute force, on rows made up for the tests."""

import base64
import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest

from starloom.llm import top_scores, url_filter, vector_groups, warc


def vectors():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(60, 16))
    near = base[:20] + rng.normal(size=(20, 16)) * 0.02
    rows = [[float(np.float32(x)) for x in v] for v in np.vstack([base, near, base[:5]])]
    rows = [(k, v, k % 60 % 2) for k, v in enumerate(rows)]
    return [*rows, rows[3], (200, None, 1), (201, [0.0] * 16, 1), (202, [float("nan")] * 16, 1),
            (203, [None] * 16, 0), (204, rows[0][1], None), (206, [], 1)]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(vectors(), "vec_id long, embedding array<float>, label int")


def test_top_scores_equal_brute_force(table):
    usable = [(k, np.floor(256 * np.array(v, float)).astype(int)) for k, v, _ in vectors()
              if v and None not in v and np.isfinite(v).all()]
    want = []
    for query, own in dict(usable).items():
        if query % 10 == 0:
            best = sorted((-int(own @ v), k) for k, v in usable if k != query)[:5]
            want += [(query, rank, k, -s) for rank, (s, k) in enumerate(best, 1)]
    assert sorted(map(tuple, top_scores.top_inner_products(table, every=10).collect())) == sorted(want)


def test_vector_groups_equal_brute_force(table):
    rows = {k: (np.array(v, float), label) for k, v, label in vectors()
            if v and None not in v and np.isfinite(v).all() and any(v) and label is not None}
    links = {k: [j for j in rows if j != k and rows[j][1] == rows[k][1] and rows[j][0] @ rows[k][0]
                 >= 0.98 * np.linalg.norm(rows[j][0]) * np.linalg.norm(rows[k][0])] for k in rows}
    group = {k: k for k, *_ in vectors()}
    for _ in rows:
        for k, others in links.items():
            group[k] = min([group[k], *(group[j] for j in others)])
    found = vector_groups.near_duplicate_vectors(table).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {
        k: (len(links.get(k, [])), group[k], group[k] == k) for k in group}
    assert len(found) == len(group)


def test_vectors_of_every_length_take_part(spark):
    # made-up vectors, each of the rarer length beside several of the other
    rows = [(k, [1.0, k / 100, 0.5] if k % 4 else [1.0, k / 100], 0) for k in range(24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").coalesce(1)
    found = top_scores.top_inner_products(table, every=1, count=30).collect()
    same = {k: {j for j, v, _ in rows if len(v) == len(own) and j != k} for k, own, _ in rows}
    assert {k: {r.vec_id for r in found if r.query_id == k} for k in same} == same
    groups = vector_groups.near_duplicate_vectors(table, least=0.9).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in groups} == {k: (len(o), min(o | {k})) for k, o in same.items()}


def pages():
    html = [None, "", "<p>one</p>", "<p>one</p>", "WARC/1.1\r\n\r\n", "é\r\n\r\n", "x" * 100_000, "<p>one</p>"]
    urls = ["http://a.net/x", None, "no url", "https://sub.EXAMPLE.com/de/1?q", "http://example.com/en/\r\nX: y",
            "ftp://[bad", "http://b.org/fr/", "http://a.net"]
    return [(k, u, h) for k, (u, h) in enumerate(zip(urls, html))] + [(7, urls[7], html[7])]


def test_archives_return_every_payload(spark):
    found = warc.archive_pages(spark.createDataFrame(pages(), "page_id long, url string, html string")).collect()
    first = {}
    for k, _, html in pages():
        first.setdefault(html or "", k)
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in found) == sorted(
        (k, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
         None if first[h or ""] == k else first[h or ""]) for k, _, h in pages())
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)
    keys = [(r.url_key, r.captured) for r in found]
    assert keys == sorted(keys)


def test_merging_runs_orders_them():
    rng = random.Random(1)
    for count in range(9):
        runs = [sorted((rng.choice("abc"), str(rng.randint(0, 9)), rng.randint(0, 5), k)
                       for _ in range(rng.randint(0, 6))) for k in range(count)]
        merged = list(warc.merge_runs(runs))
        assert [m[:3] for m in merged] == sorted(row[:3] for run in runs for row in run)


def test_longest_rule_decides(spark):
    rules = {"net/": "block", "example.com/de/": "block", "example.com/": "allow", "org/fr/": "allow"}
    found = {r.page_id: r for r in url_filter.judge_urls(
        spark.createDataFrame(pages(), "page_id long, url string, html string"), rules).collect()}
    assert [found[k].rule for k in range(8)] == ["net/", None, None, "example.com/de/", "example.com/", None, "org/fr/", None]
    assert (found[3].host, found[3].path, found[3].verdict) == ("sub.example.com", "/de/1", "block")
    assert (found[2].host, found[2].path) == ("", "") and found[1].verdict == "allow"


def test_url_models_tell_unseen_urls_apart(spark):
    rng = random.Random(3)
    words = {True: ["garden", "recipes", "history"], False: ["casino", "xxbet", "pills"]}
    rows = [(k, f"http://{rng.choice(words[k % 2 == 0])}{rng.randint(0, 99)}.{rng.choice(['good', 'bad'][k % 2:][:1])}/"
                f"{rng.choice(words[k % 2 == 0])}", None) for k in range(600)]
    unseen = [(1000 + k, f"http://{w}{k}.info/{w}", None) for k in range(20) for w in [words[k % 2 == 0][k % 3]]]
    found = url_filter.judge_urls(spark.createDataFrame(rows + unseen, "page_id long, url string, html string"),
                                  {"good/": "allow", "bad/": "block"}).where("rule is null").collect()
    assert len(found) == 20
    assert all(r.verdict == ("allow" if r.page_id % 2 == 0 else "block") for r in found)


def test_url_scores_equal_brute_force(spark):
    rng = random.Random(8)  # made-up URLs with many distinct contexts
    rows = [(k, f"http://{['good', 'bad'][k % 2]}/{''.join(rng.choices('abcdefghijklmnop', k=60))}", None) for k in range(600)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    learnt = {r.page_id for r in table.where("pmod(xxhash64(url), 10) <> 0").collect()}

    def ends(url, at):
        padded = [None] * 5 + list(url)
        return [tuple(padded[at + 5 - length:at + 5]) for length in range(6)]

    seen = [Counter(), Counter()]
    for k, url, _ in rows:
        if k in learnt:
            for at, char in enumerate(url):
                seen[k % 2].update(x for c in ends(url, at) for x in (c, (c, char)))
    found = {r.page_id: r.ratio for r in url_filter.judge_urls(table, {"good/": "allow", "bad/": "block"}).collect()}
    for k, url, _ in rows[:100]:
        logs = [0.0, 0.0]
        for model in range(2):
            for at, char in enumerate(url):
                chance = 1 / 256
                for c in ends(url, at):
                    chance = (seen[model][c, char] + 2 * chance) / (seen[model][c] + 2)
                logs[model] += np.log(chance)
        assert found[k] == pytest.approx((logs[0] - logs[1]) / len(url), abs=1e-9)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert top_scores.top_inner_products(none, 10).isEmpty()
    assert vector_groups.near_duplicate_vectors(none).isEmpty()
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_urls(none, {"net/": "block"}).isEmpty()
    assert warc.archive_pages(none).isEmpty()


def test_scores_of_large_components_are_exact(spark):
    rng = random.Random(9)
    vectors = {1: [9e6, 1.0], 2: [1.0, 1.0], 3: [-9e6, 9e6], 4: [1e12, -1e12]}
    vectors |= {k: [rng.uniform(-1, 1) * 10.0 ** rng.randrange(9) for _ in range(2)] for k in range(5, 60)}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    whole = {k: [math.floor(256 * x) for x in v] for k, v in vectors.items()}
    found = {}
    for r in top_scores.top_inner_products(table, every=1, count=3).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    for query, ours in whole.items():
        scores = sorted(((-sum(a * b for a, b in zip(ours, other)), k) for k, other in whole.items() if k != query))[:3]
        if all(abs(s) < 2 ** 63 for s, _ in scores):
            assert found[query] == {n: (k, -s) for n, (s, k) in enumerate(scores, 1)}
