"""Streaming jobs over extracts split into several arriving files: the final tables
equal the batch jobs, and running again after the end neither loses nor doubles rows."""

import os

import pytest
from pyspark.sql import functions as F

from starloom.plans import star_tables, trends
from starloom.plans.star import death_rows
from starloom.sources.raw import Extracts
from starloom.streaming import aggregates, common, dedupe, fact_load, upserts
from tests.conftest import normalise


def split_by_position(spark, source_dir, name, folder, files=3):
    df = Extracts(spark, source_dir)._read(name)
    lo, hi = df.agg(F.min("src_pos"), F.max("src_pos")).first()
    width = (hi - lo + 1) / files
    for i in range(files):
        part = df.filter((F.col("src_pos") >= lo + i * width) & (F.col("src_pos") < lo + (i + 1) * width))
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/staging-{i}")
        (spark.read.parquet(f"{folder}/staging-{i}").coalesce(1).write.mode("overwrite")
         .parquet(f"{folder}/arrivals-{name}/{i:03d}"))
    return f"{folder}/arrivals-{name}/*"


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(autouse=True)
def one_file_per_batch(monkeypatch):
    monkeypatch.setattr(common, "BYTES_PER_BATCH", 1)


def batches(spark, path):
    return spark.read.parquet(path).select("batch_id").distinct().count()


def test_small_files_share_a_batch(spark, tmp_path, monkeypatch):
    from tests.extracts import write_extracts
    for i in range(3):
        write_extracts(spark, f"{tmp_path}/{i}", [dict(crash_id=i)], [dict(crash_id=i), dict(crash_id=9)])
    deaths, crashes = (f"{tmp_path}/*/{name}.parquet" for name in ("fatalities", "crashes"))
    seen = []
    for limit in (1, 2 << 30):
        monkeypatch.setattr(common, "BYTES_PER_BATCH", limit)
        out = f"{tmp_path}/out-{limit}"
        passed = dedupe.dedupe_records(spark, deaths, f"{out}/dedupe")
        assert sorted(r["crash_id"] for r in passed.collect()) == [0, 1, 2, 9]
        assert fact_load.load_facts(spark, f"{tmp_path}/0", deaths, f"{out}/fact").count() == 6
        assert upserts.upsert_reports(spark, crashes, f"{out}/up").count() == 3
        counts = aggregates.maintain_deaths_by_state_month(spark, deaths, f"{out}/counts")
        assert [r["deaths"] for r in counts.collect()] == [6]
        seen.append((batches(spark, f"{out}/dedupe/passed"), batches(spark, f"{out}/fact/fact"),
                     common.latest_version(spark, f"{out}/up/current") + 1))
    assert seen[0][1] > 1 and seen[0][2] > 1 and seen[1] == (1, 1, 1)


def test_fact_load_equals_batch_build(spark, source, tmp_path):
    path = split_by_position(spark, source, "fatalities", str(tmp_path))
    out = str(tmp_path / "fact")
    got = fact_load.load_facts(spark, source, path, out)
    expected = star_tables.fact_fatalities(spark, source)
    assert normalise(got.collect()) == normalise(expected.collect())
    people = spark.read.parquet(f"{out}/dim_people").drop("batch_id")
    assert normalise(people.collect()) == normalise(star_tables.people_dimension(spark, source).collect())
    times = spark.read.parquet(f"{out}/dim_time").drop("batch_id")
    assert normalise(times.collect()) == normalise(star_tables.time_dimension(spark, source).collect())
    again = fact_load.load_facts(spark, source, path, out)
    assert again.count() == expected.count()


def test_fact_load_reads_a_batch_twice(spark, tmp_path, monkeypatch):
    from tests.extracts import write_extracts
    folder = write_extracts(spark, str(tmp_path / "in"), [dict(crash_id=1)], [dict(crash_id=k) for k in range(5)])
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def run_one_batch(stream, handle, checkpoint):
        deaths = Extracts(spark, folder).fatalities.select(stream.columns)
        handle(deaths.mapInArrow(count, deaths.schema), 0)

    monkeypatch.setattr(fact_load, "run_to_end", run_one_batch)
    assert fact_load.load_facts(spark, folder, f"{folder}/fatalities.parquet", str(tmp_path / "out")).count() == 5
    assert read.value == 10


def test_dedupe_keeps_first_of_each_group(spark, source, tmp_path):
    path = split_by_position(spark, source, "fatalities", str(tmp_path))
    got = dedupe.dedupe_records(spark, path, str(tmp_path / "dedupe"))
    fat = Extracts(spark, source).fatalities
    cols = [c for c in fat.columns if c != "src_pos"]
    expected = fat.groupBy(*cols).agg(F.min("src_pos").alias("src_pos")).select("src_pos", *cols)
    assert normalise(got.collect()) == normalise(expected.collect())
    assert dedupe.dedupe_records(spark, path, str(tmp_path / "dedupe")).count() == expected.count()


def test_running_counts_equal_batch_count(spark, source, tmp_path):
    path = split_by_position(spark, source, "fatalities", str(tmp_path))
    got = aggregates.maintain_deaths_by_state_month(spark, path, str(tmp_path / "agg"))
    expected = (death_rows(Extracts(spark, source).fatalities)
                .groupBy("state", "year", "month").count())
    assert normalise(got.collect()) == normalise(expected.collect())
    again = aggregates.maintain_deaths_by_state_month(spark, path, str(tmp_path / "agg"))
    assert normalise(again.collect()) == normalise(expected.collect())


def test_rollup_total_exists_for_empty_input(spark, tmp_path):
    from tests.extracts import write_extracts
    folder = write_extracts(spark, str(tmp_path), [dict(crash_id=1)], [])
    rows = trends.deaths_rollup_state_year(spark, folder).collect()
    assert [(r["grouping_level"], r["deaths"]) for r in rows] == [(2, 0)]


def _arrive(spark, source, name, folder, parts, upto):
    df = Extracts(spark, source)._read(name)
    lo, hi = df.agg(F.min("src_pos"), F.max("src_pos")).first()
    width = (hi - lo + 1) / parts
    for i in range(upto):
        target = f"{folder}/arrivals-{name}/{i:03d}"
        if os.path.exists(target):
            continue
        part = df.filter((F.col("src_pos") >= lo + i * width) & (F.col("src_pos") < lo + (i + 1) * width))
        part.coalesce(1).write.parquet(f"{folder}/staging-{name}-{i}")
        spark.read.parquet(f"{folder}/staging-{name}-{i}").coalesce(1).write.parquet(target)
    return f"{folder}/arrivals-{name}/*"


def test_stream_accepts_files_that_add_nothing(spark, tmp_path):
    from tests.extracts import write_extracts
    folder = write_extracts(spark, str(tmp_path / "in"), [dict(crash_id=1)], [])
    path = f"{folder}/fatalities.parquet"
    assert fact_load.load_facts(spark, folder, path, str(tmp_path / "out")).count() == 0


def test_refresh_fills_keys_of_deaths_that_came_before_their_crash(spark, tmp_path):
    from starloom.plans.refresh import refresh_star
    from tests.extracts import write_extracts
    deaths = [dict(crash_id=1), dict(crash_id=2, month=7)]
    before = write_extracts(spark, str(tmp_path / "before"), [dict(crash_id=1)], deaths)
    after = write_extracts(spark, str(tmp_path / "after"), [dict(crash_id=1), dict(crash_id=2, month=7)], deaths)
    star = str(tmp_path / "star")
    first = refresh_star(Extracts(spark, before), star).orderBy("fact_id").collect()
    assert [r["date_id"] for r in first] == [1, None]
    second = refresh_star(Extracts(spark, after), star)
    whole = star_tables.fact_fatalities(spark, after).select(second.columns)
    assert normalise(second.collect()) == normalise(whole.collect())
