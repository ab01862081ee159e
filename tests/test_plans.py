"""Physical plans: filters reach the scan, only needed columns are read, dimensions
are broadcast, and dense numbering of large inputs never uses a single partition."""

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from starloom.operators.keys import number_rows
from starloom.plans import reports, worksheets


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_numbering_is_partitioned(spark):
    df = spark.range(0, 2000).select(((F.col("id") * 13) % 2003).alias("p"))
    lines = _plan(number_rows(df, ["p"], "n", rows_per_task=250)).splitlines()
    assert any("Exchange hashpartitioning(__bucket" in line for line in lines)
    # The only single-partition step is the running sum over one row per bucket.
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            assert "HashAggregate(keys=[__bucket" in lines[i + 1]


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_scan_is_pruned_and_filtered(spark, small_dir):
    plan = _formatted(reports.deaths_by_state(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    scan = plan[plan.index("Scan parquet"):]
    pushed = next(line for line in scan.splitlines() if line.startswith("PushedFilters"))
    schema = next(line for line in scan.splitlines() if line.startswith("ReadSchema"))
    assert "EqualNullSafe(road_user,Unknown)" in pushed and "EqualNullSafe(age,-9)" in pushed
    assert "loaded_at" not in schema and "crash_type" not in schema


def test_worksheet_shuffles_pairs_not_groups(spark, small_dir):
    plan = _plan(worksheets.crashes_by_road_user(spark, small_dir))
    assert "hashpartitioning(road_user" in plan and "crash_id" in plan


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize("kind", ["narrow", "wide"])
def test_written_star_is_consistent(spark, data_root, data, kind):
    """Every fact key of a written star resolves in the dimension written beside it,
    and every dimension the star numbers has unique keys."""
    from starloom.plans import star_tables
    from starloom.plans.star import DIMENSION_TABLES

    source_dir = os.path.join(data_root, data)
    build = star_tables.build_narrow_star if kind == "narrow" else star_tables.build_wide_star
    fact = build(spark, source_dir)
    folder = star_tables.star_folder(spark, source_dir, kind)
    # The crash table keeps every report and the fact carries each death's own crash
    # number, so repeats and unreported crashes there are data findings that the key
    # audits list; the other dimensions are numbered by the star itself.
    for name in [n for n in DIMENSION_TABLES[kind] if n != "crash"]:
        key = f"{name}_id"
        dim = spark.read.parquet(f"{folder}/dim_{name}")
        assert key in dim.columns and key in fact.columns
        assert dim.groupBy(key).count().filter("count > 1").count() == 0
        missing = (fact.select(key).where(F.col(key).isNotNull())
                   .join(dim.select(key), key, "left_anti"))
        assert missing.count() == 0, (kind, name)


def test_report_history_keeps_content_that_returns(spark, tmp_path):
    from datetime import datetime

    from starloom.plans.reporting import crash_report_history
    from starloom.sources.raw import SCHEMAS
    schema = SCHEMAS["crashes"]
    deaths = [1, 1, 2, 1]
    rows = [tuple({"src_pos": k, "crash_id": 7, "number_fatalities": n, "loaded_at": datetime(2020, 1, k + 1)}.get(c)
                  for c in schema.names) for k, n in enumerate(deaths)]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/crashes.parquet")
    found = crash_report_history(spark, str(tmp_path)).orderBy("version").collect()
    assert [(r.version, r.number_fatalities, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current)
            for r in found] == [(1, 1, 1, 3, False), (2, 2, 3, 4, False), (3, 1, 4, None, True)]
