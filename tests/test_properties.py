"""Property tests: keys and numbering against a brute-force computation in plain Python,
on generated rows with NULLs and repeats, under several partitionings."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.operators.keys import number_rows, surrogate_keys

VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "-9", " a", "A"]))
ROWS = st.lists(st.tuples(VALUES, st.one_of(st.none(), st.integers(0, 3))), min_size=0,
                max_size=40)
SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS, parts=st.integers(1, 5), per_task=st.sampled_from([2, 7, 1000]))
def test_first_seen_keys_match_brute_force(spark, rows, parts, per_task):
    data = [(i * 3 + 1, v, n) for i, (v, n) in enumerate(rows)]
    df = spark.createDataFrame(data, "src_pos long, v string, n int").repartition(parts)
    got = {(r["v"], r["n"]): r["k"]
           for r in surrogate_keys(df, ["v", "n"], "k", rows_per_task=per_task).collect()}
    expected = {}
    for _, v, n in data:
        expected.setdefault((v, n), len(expected) + 1)
    assert got == expected


@SETTINGS
@given(positions=st.lists(st.integers(-50, 50), unique=True, max_size=60),
       per_task=st.sampled_from([1, 5, 1000]))
def test_dense_numbering_is_rank(spark, positions, per_task):
    df = spark.createDataFrame([(p,) for p in positions], "p long").repartition(3)
    got = {r["p"]: r["n"] for r in number_rows(df, ["p"], "n", rows_per_task=per_task).collect()}
    assert got == {p: i + 1 for i, p in enumerate(sorted(positions))}


def _reference_time(cell):
    import re
    if cell is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", cell)
    if not m:
        return None
    h, mi, s = (int(g) for g in m.groups())
    return f"{h:02d}:{mi:02d}:{s:02d}" if h <= 23 and mi <= 59 and s <= 59 else None


CELLS = st.one_of(st.none(), st.text(alphabet="0123456789: \n-", max_size=10),
                  st.builds(lambda h, m, s: f"{h}:{m}:{s}", st.integers(0, 30),
                            st.integers(0, 70), st.integers(0, 70)))


@SETTINGS
@given(cells=st.lists(CELLS, max_size=40))
def test_time_parsing_matches_reference(spark, cells):
    from pyspark.sql import functions as F

    from starloom.functions import parse_time
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = {r["i"]: r["t"] for r in df.select("i", parse_time(F.col("c")).alias("t")).collect()}
    assert got == {i: _reference_time(c) for i, c in enumerate(cells)}
