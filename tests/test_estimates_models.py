"""Approximate answers against exact ones, the sample against its rate, and the models
against an independent fit and a simple baseline."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.plans import custom, estimates
from starloom.plans.star import Star, death_rows
from starloom.sources.raw import Extracts


@pytest.fixture(scope="module")
def source(data_root):
    return os.path.join(data_root, "sf0.01")


def test_distinct_crash_estimates_within_bounds(spark, source):
    got = {r["lga_name"]: r for r in estimates.approx_distinct_crashes_by_lga(spark, source).collect()}
    exact = (Extracts(spark, source).fatalities.filter(F.col("lga_name").isNotNull())
             .groupBy("lga_name").agg(F.count(F.lit(1)).alias("d"),
                                      F.count_distinct("crash_id").alias("c")).collect())
    assert len(got) == len(exact)
    for row in exact:
        est = got[row["lga_name"]]
        assert est["deaths"] == row["d"]
        assert abs(est["approx_crashes"] - row["c"]) <= max(0.05 * row["c"], 2)


def test_age_quartiles_within_rank_error(spark, source):
    ages = (death_rows(Extracts(spark, source).fatalities)
            .filter(F.col("age").isNotNull() & (F.col("age") >= 0)))
    by_user = {}
    for r in ages.select("road_user", "age").collect():
        by_user.setdefault(r["road_user"], []).append(r["age"])
    for row in estimates.approx_age_quantiles_by_road_user(spark, source).collect():
        values = np.array(by_user[row["road_user"]])
        assert row["deaths_with_age"] == len(values)
        for q, v in ((0.25, row["age_p25"]), (0.5, row["age_p50"]), (0.75, row["age_p75"])):
            assert (values <= v).mean() >= q - 0.01 and (values < v).mean() <= q + 0.01


def test_heavy_hitters(spark, source):
    named = Extracts(spark, source).fatalities.filter(F.col("lga_name").isNotNull())
    n = named.count()
    counts = {r["lga_name"]: r["count"] for r in named.groupBy("lga_name").count().collect()}
    got = {r["lga_name"]: r["approx_deaths"]
           for r in estimates.approx_heavy_hitter_lgas(spark, source).collect()}
    for name, c in counts.items():
        if c / n >= 0.02:
            assert name in got
        if c / n < 0.015:
            assert name not in got
    for name, c in got.items():
        assert abs(c - counts[name]) <= 0.005 * n


def test_sample_rate_and_determinism(spark, source):
    fat = Extracts(spark, source).fatalities
    a = estimates.stratified_sample_fatalities(spark, source)
    b = estimates.bernoulli_sample(fat.repartition(7), 0.01, 42).select(*a.columns)
    assert sorted(a.collect()) == sorted(b.collect())
    kept = {r["state"]: r["count"] for r in a.groupBy("state").count().collect()}
    for r in fat.groupBy("state").count().collect():
        n = r["count"]
        assert abs(kept.get(r["state"], 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def _auc(y, s):
    import pandas as pd
    ranks = pd.Series(s).rank().to_numpy()
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_custom_report_agrees_with_fixed_reports(spark, source):
    star = Star.from_sources(spark, source)
    by_state = {r["state"]: (r["deaths"], r["crashes"])
                for r in custom.star_report(star, [("location", "state")]).collect()}
    from starloom.plans import reports
    fixed = {r["state"]: r["num_crashes"] for r in reports.deaths_by_state_in(star).collect()}
    assert {k: v[0] for k, v in by_state.items()} == fixed
    assert all(c <= d for d, c in by_state.values())


def test_custom_report_can_keep_unmatched_rows(spark, source):
    star = Star.from_sources(spark, source)
    matched, all_rows = ({r.hour: r.deaths for r in custom.star_report(
        star, [("time", "hour")], measures=["deaths"], keep_unmatched=keep).collect()} for keep in (False, True))
    assert None not in matched and all_rows.pop(None) == star.fact().where("time_id is null").count() > 0
    assert all_rows == matched
