"""Continuously updated deaths per state and crash month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.star import death_rows
from starloom.sources.files import stream_glob
from starloom.streaming.common import job_folder, read_arrivals, run_to_end


def deaths_by_state_month_stream(fatalities: DataFrame) -> DataFrame:
    """Streaming aggregate: deaths per (state, year, month) of the crash.

    There is no watermark: a record updates its month whatever its delay. The state
    holds one count per (state, month), which the calendar bounds.
    """
    return (death_rows(fatalities).groupBy("state", "year", "month")
            .agg(F.count(F.lit(1)).alias("deaths")))


def maintain_deaths_by_state_month(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Run the aggregate over all arrived files and keep ``out/result`` current."""
    result = f"{out}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    run_to_end(deaths_by_state_month_stream(read_arrivals(spark, "fatalities", path)),
               publish, f"{out}/_checkpoint", output_mode="complete")
    return spark.read.parquet(result)


def stream_deaths_by_state_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per state and crash month, maintained from the fatality file stream."""
    path = stream_glob(source_dir, "fatalities")
    return maintain_deaths_by_state_month(
        spark, path, job_folder(spark, "deaths_by_state_month", path))


DEATHS_BY_STATE_MONTH_SQL = """
SELECT state, year, month, count(*) AS deaths FROM fatalities
WHERE NOT (speed_limit IS NOT DISTINCT FROM '-9' OR age IS NOT DISTINCT FROM -9
           OR age_group IS NOT DISTINCT FROM '-9' OR road_user IS NOT DISTINCT FROM 'Unknown'
           OR sa4_name IS NOT DISTINCT FROM 'Unknown')
GROUP BY ALL"""
