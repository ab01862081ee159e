"""Fast estimates and samples of the death records.

Distinct crash counts use HyperLogLog++ (``approx_count_distinct``), quartiles use
the Greenwald-Khanna summary of ``percentile_approx``; both keep small fixed-size
partial states, so hot areas cost no more than others. The sample draws each row by
a hash of its position and a seed, so it does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.plans.star import death_rows
from starloom.sources.raw import Extracts

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_crashes_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area name: exact deaths and an estimate of distinct crashes."""
    deaths = Extracts(spark, source_dir).fatalities.filter(F.col("lga_name").isNotNull())
    return deaths.groupBy("lga_name").agg(
        F.count(F.lit(1)).alias("deaths"),
        F.approx_count_distinct("crash_id", DISTINCT_RSD).cast("long").alias("approx_crashes"))


def approx_age_quantiles_by_road_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of age at death per road user, with exact counts."""
    ages = (death_rows(Extracts(spark, source_dir).fatalities)
            .filter(F.col("age").isNotNull() & (F.col("age") >= 0)))
    q = F.percentile_approx("age", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (ages.groupBy("road_user").agg(F.count(F.lit(1)).alias("deaths_with_age"),
                                          q.alias("q"))
            .select("road_user", "deaths_with_age",
                    *[F.col("q")[i].cast("int").alias(n)
                      for i, n in enumerate(["age_p25", "age_p50", "age_p75"])]))


def heavy_hitter_lgas(deaths: DataFrame, share: float = 0.02, slack: float = 0.0025) -> DataFrame:
    """Area names holding at least ``share`` of all deaths with a NULL-free name.

    One pass of partial aggregation counts names exactly (names are bounded by the
    area list); the cut is placed ``slack`` below ``share`` so that every name at or
    above ``share`` is reported and none far below it.
    """
    named = deaths.filter(F.col("lga_name").isNotNull())
    counts = named.groupBy("lga_name").agg(F.count(F.lit(1)).alias("approx_deaths"))
    total = F.sum("approx_deaths").over(Window.partitionBy())
    return (counts.withColumn("__n", total)
            .filter(F.col("approx_deaths") >= F.col("__n") * (share - slack))
            .drop("__n"))


def approx_heavy_hitter_lgas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas each accounting for at least two percent of all deaths."""
    return heavy_hitter_lgas(Extracts(spark, source_dir).fatalities)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str = "src_pos") -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of (seed, key).

    The same seed keeps the same rows on every run and under any partitioning; since
    every row has the same chance, each stratum (state) is sampled at the same rate.
    """
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(scale))
    return df.filter(draw < F.lit(int(fraction * scale)))


def stratified_sample_fatalities(spark: SparkSession, source_dir: str,
                                 fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A one-percent sample of death records, the same rate within each state."""
    sample = bernoulli_sample(Extracts(spark, source_dir).fatalities, fraction, seed)
    return sample.select("src_pos", "crash_id", "state", "year", "road_user", "age", "lga_name")
