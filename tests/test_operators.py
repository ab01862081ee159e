"""Generic operators: first-seen keys, dense numbering, NULL-safe joins and filters."""

from pyspark.sql import functions as F

from starloom.operators.aggregates import count_flags, sum_at_grain
from starloom.operators.filters import (drop_sentinel_rows, exclude_members, exclude_tuples,
                                        first_broken_rule, trim_footer)
from starloom.operators.joins import lookup_value, resolve_keys
from starloom.operators.aggregates import count_entities
from starloom.operators.keys import align_by_position, number_rows, surrogate_keys


def test_first_seen_keys_ignore_partitioning(spark):
    rows = [(0, "B"), (1, "A"), (2, "B"), (3, None), (4, "C")]
    for parts in (1, 3, 7):
        df = spark.createDataFrame(rows, "src_pos long, v string").repartition(parts)
        keys = {r["v"]: r["k"] for r in surrogate_keys(df, ["v"], "k").collect()}
        assert keys == {"B": 1, "A": 2, None: 3, "C": 4}


def test_bucketed_numbering_equals_single_window(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5003).alias("src_pos"),
                                     (F.col("id") % 3).alias("x")).repartition(5)
    small = number_rows(df, ["src_pos", "x"], "n", rows_per_task=300)
    whole = number_rows(df, ["src_pos", "x"], "n")
    assert sorted(small.collect()) == sorted(whole.collect())
    ns = sorted(r["n"] for r in small.collect())
    assert ns == list(range(1, 5001))


def test_bucketed_numbering_keeps_null_first(spark):
    df = spark.createDataFrame([(None,), (5,), (1,), (9,)] * 1, "p long")
    got = {r["p"]: r["n"] for r in number_rows(df, ["p"], "n", rows_per_task=1).collect()}
    assert got == {None: 1, 1: 2, 5: 3, 9: 4}


def test_sentinels_keep_nulls(spark):
    df = spark.createDataFrame([("-9", "-9"), ("<40", "M"), (None, "-9"), ("60", None)],
                               "speed string, gender string")
    kept = drop_sentinel_rows(df, [("speed", "-9")]).collect()
    assert len(kept) == 3
    reasons = [r[0] for r in df.select(first_broken_rule([("speed", "-9"), ("gender", "-9")]))
               .collect()]
    assert reasons == ["speed", None, "gender", None]
    assert drop_sentinel_rows(df, []).count() == 4


def test_exclusions_treat_null_as_member(spark):
    df = spark.createDataFrame([("a", "x"), (None, "y"), ("b", None)], "c string, d string")
    assert sorted(r["c"] or "" for r in exclude_members(df, "c", [None, "a"]).collect()) == ["b"]
    left = exclude_tuples(df, ["c", "d"], [("b", None), ("a", "x")]).collect()
    assert [(r["c"], r["d"]) for r in left] == [(None, "y")]


def test_trim_footer(spark):
    df = spark.createDataFrame([(i,) for i in range(15)], "src_pos long")
    assert trim_footer(df, 5).count() == 10
    assert trim_footer(df, 9).count() == 6
    assert trim_footer(df, 20).count() == 0


def test_lookup_last_wins_and_resolve_multiplies(spark):
    crashes = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "id long, name string")
    areas = spark.createDataFrame([(0, "A", 10), (1, "B", 20), (2, "A", 30)],
                                  "src_pos long, name string, size int")
    looked = {r["id"]: r["size"] for r in lookup_value(crashes, areas, "name", ["size"]).collect()}
    assert looked == {1: 30, 2: 20, 3: None}
    dim = areas.withColumn("k", F.col("src_pos") + 1)
    resolved = resolve_keys(crashes, dim, ["name"], "k").collect()
    assert sorted((r["id"], r["k"]) for r in resolved if r["id"] == 1) == [(1, 1), (1, 3)]
    assert [r["k"] for r in resolved if r["id"] == 3] == [None]


def test_null_safe_resolution(spark):
    deaths = spark.createDataFrame([("Vic", None), ("Vic", "X")], "state string, sa4 string")
    dim = spark.createDataFrame([(1, "Vic", None), (2, "Vic", "X")], "k long, state string, sa4 string")
    got = sorted(r["k"] for r in resolve_keys(deaths, dim, ["state", "sa4"], "k").collect())
    assert got == [1, 2]


def test_count_flags_empty_gives_nulls(spark):
    empty = spark.createDataFrame([], "bus string")
    assert count_flags(empty, {"n": "bus"}).collect()[0]["n"] is None
    some = spark.createDataFrame([("Yes",), ("No",), ("-9",), (None,)], "bus string")
    assert count_flags(some, {"n": "bus"}).collect()[0]["n"] == 1


def test_sum_at_grain_counts_each_dimension_row_once(spark):
    rows = spark.createDataFrame([("A", 1, 500), ("A", 1, 500), ("A", 2, 7), ("B", 3, None)],
                                 "name string, k long, size int")
    got = {r["name"]: r["s"] for r in sum_at_grain(rows, ["name"], "k", {"s": "size"}).collect()}
    assert got == {"A": 507, "B": None}


def test_align_by_position(spark):
    left = spark.createDataFrame([(10, "a"), (20, "b"), (30, "c")], "src_pos long, v string")
    right = spark.createDataFrame([(5, 1), (6, 2)], "src_pos long, n int")
    got = sorted((r["v"], r["n"]) for r in align_by_position(left, right, ["n"]).collect())
    assert got == [("a", 1), ("b", 2), ("c", None)]


def test_digit_filter_and_star_join(spark):
    from starloom.operators.filters import keep_digit_strings
    from starloom.operators.joins import star_join
    zones = spark.createDataFrame([(1, "60"), (2, "-9"), (3, None), (4, "<40")], "k long, z string")
    assert [r["k"] for r in keep_digit_strings(zones, "z").collect()] == [1]
    dim = spark.createDataFrame([(1, "x")], "k long, label string")
    assert [(r["k"], r["label"]) for r in star_join(zones, dim, "k").collect()] == [(1, "x")]


def test_write_csv_tables(spark, tmp_path):
    from starloom.sources.csv_tables import read_csv_table, write_csv_tables
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    write_csv_tables({"one": df, "two": df}, str(tmp_path))
    for name in ("one", "two"):
        assert read_csv_table(spark, str(tmp_path / name), df.schema).collect() == df.collect()


def test_groups_of_unknown_entities_count_zero(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 9), ("c", None)], "g string, id long")
    known = spark.createDataFrame([(1,), (1,), (2,)], "id long")
    assert sorted(map(tuple, count_entities(rows, ["g"], "id", "n", known).collect())) == [("a", 2), ("b", 0), ("c", 0)]


def test_whole_records_are_not_grouped_before_they_are_shuffled(spark, scratch):
    from starloom.plans import audits
    from tests.extracts import write_extracts
    folder = write_extracts(spark, scratch, [dict(crash_id=1)], [dict(crash_id=1), dict(crash_id=1), dict(crash_id=2)])
    repeated = audits.duplicate_fatality_rows(spark, folder)
    assert [tuple(r) for r in repeated.collect()] == [(0, 1, 2)]
    plan = repeated._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("Exchange")
    months = audits.reconcile_daily_counts(spark, folder)
    assert [r["counted_deaths"] for r in months.collect()] == [2]
