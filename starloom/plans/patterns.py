"""Combinations of crash circumstances that occur often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize
from starloom.plans.revisions import latest_reports
from starloom.sources.raw import Extracts

CIRCUMSTANCES = ["crash_type", "speed_limit", "road_type", "remoteness_area", "day_of_week", "time_of_day",
                 "bus", "heavy_rigid", "articulated"]
NOT_KNOWN = ["-9", "Unknown", "Undetermined"]


def frequent_patterns(crashes: DataFrame, percent: int = 1) -> DataFrame:
    """Sets of circumstances shared by at least ``percent`` % of crashes, and how deadly they are.

    ``crashes`` has one row per crash. Crashes are counted by their whole combination
    first; a circumstance that is rare alone is in no frequent set, so it is left out
    before all subsets are counted.
    """
    named = [F.when(~F.col(c).isin(NOT_KNOWN), F.concat(F.lit(f"{c}="), c)).alias(c) for c in CIRCUMSTANCES]
    whole = materialize(crashes.groupBy(*named).agg(
        F.count("*").alias("n"), F.count_if(F.col("number_fatalities") >= 2).alias("multi")))
    total, multi = whole.agg(F.sum("n"), F.sum("multi")).first()
    often = F.col("n") * 100 >= F.lit(total) * percent
    # at most 100 / percent values of each column are that frequent
    single = (whole.select(F.explode(F.array(*CIRCUMSTANCES)).alias("c"), "n").filter("c is not null")
              .groupBy("c").agg(F.sum("n").alias("n")).filter(often))
    frequent = [row.c for row in single.collect()]
    cells = [F.when(F.col(c).isin(frequent), F.col(c)).alias(c) for c in CIRCUMSTANCES]
    sums = [F.sum("n").alias("n"), F.sum("multi").alias("multi")]
    # a subset is a number whose bits choose columns; only known circumstances can be chosen
    known = sum((F.when(F.col(c).isNotNull(), 1 << k).otherwise(0) for k, c in enumerate(CIRCUMSTANCES)), F.lit(0))
    numbers = F.sequence(F.lit(1), F.lit((1 << len(CIRCUMSTANCES)) - 1))
    chosen = [F.when(F.col("subset").bitwiseAND(1 << k) != 0, F.col(c)) for k, c in enumerate(CIRCUMSTANCES)]
    lift = F.col("multi") / F.col("n") / F.nullif(F.lit(multi) / F.lit(total), F.lit(0.0))
    return (whole.groupBy(*cells).agg(*sums).withColumn("known", known)
            .withColumn("subset", F.explode(numbers)).filter(F.col("subset").bitwiseAND(F.col("known")) == F.col("subset"))
            .groupBy("subset", F.concat_ws("; ", *chosen).alias("pattern")).agg(*sums).filter(often)
            .select("pattern", F.bit_count("subset").cast("int").alias("size"), F.col("n").alias("crashes"),
                    F.col("multi").alias("multi_death_crashes"), lift.alias("lift")))


def crash_circumstance_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequent combinations of circumstances in the current reports of all crashes."""
    crashes = Extracts(spark, source_dir).crashes.select(
        "crash_id", "number_fatalities", "loaded_at", "src_pos", *CIRCUMSTANCES)
    return frequent_patterns(latest_reports(crashes))


_NAMED = ", ".join(f"CASE WHEN {c} NOT IN ('-9', 'Unknown', 'Undetermined') THEN '{c}=' || {c} END AS {c}"
                   for c in CIRCUMSTANCES)
CRASH_CIRCUMSTANCE_PATTERNS_SQL = f"""
WITH latest AS (SELECT crash_id, number_fatalities >= 2 AS multi, {_NAMED} FROM crashes
                QUALIFY row_number() OVER (PARTITION BY crash_id ORDER BY loaded_at DESC, src_pos DESC) = 1),
sets AS (SELECT {', '.join(CIRCUMSTANCES)}, count(*) AS n, count(*) FILTER (multi) AS m,
                {' + '.join(f'grouping({c})' for c in CIRCUMSTANCES)} AS absent
         FROM latest GROUP BY CUBE ({', '.join(CIRCUMSTANCES)}))
SELECT concat_ws('; ', {', '.join(CIRCUMSTANCES)}), CAST(9 - absent AS INTEGER), n, m,
       m / n / nullif((SELECT count(*) FILTER (multi) / count(*) FROM latest), 0)
FROM sets WHERE absent < 9 AND 100 * n >= (SELECT count(*) FROM latest)
  AND {' + '.join(f'({c} IS NULL)::INT' for c in CIRCUMSTANCES)} = absent"""
