"""Streaming merge of crash reports into the current crash table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.revisions import current_crashes, merge_current
from starloom.sources.files import stream_glob
from starloom.streaming.common import job_folder, latest_version, read_arrivals, run_to_end

UPSERT_COLUMNS = ["crash_id", "number_fatalities", "crash_type", "speed_limit", "road_type",
                  "loaded_at", "report_count", "first_loaded_at"]


def upsert_reports(spark: SparkSession, path: str, out: str) -> DataFrame:
    """Merge each arriving batch of crash reports into ``out/current``.

    Batch n reads version n-1 and writes version n, so a replayed batch rewrites the
    same version from the same inputs. The latest report by (loaded_at, src_pos) wins.
    """
    table = f"{out}/current"

    def handle(batch: DataFrame, batch_id: int) -> None:
        previous = batch_id - 1 if batch_id > 0 else None
        merged = (current_crashes(batch) if previous is None else
                  merge_current(spark.read.parquet(f"{table}/version={previous}"), batch))
        merged.write.mode("overwrite").parquet(f"{table}/version={batch_id}")

    run_to_end(read_arrivals(spark, "crashes", path), handle, f"{out}/_checkpoint")
    return spark.read.parquet(f"{table}/version={latest_version(spark, table)}")


def stream_crash_upserts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current crash table maintained from the crash file stream."""
    path = stream_glob(source_dir, "crashes")
    return upsert_reports(spark, path, job_folder(spark, "crash_upserts", path)).select(
        *UPSERT_COLUMNS)


CURRENT_CRASHES_SQL = """
SELECT crash_id, arg_max({'v': number_fatalities}, (loaded_at, src_pos)).v AS number_fatalities,
       arg_max({'v': crash_type}, (loaded_at, src_pos)).v AS crash_type,
       arg_max({'v': speed_limit}, (loaded_at, src_pos)).v AS speed_limit,
       arg_max({'v': road_type}, (loaded_at, src_pos)).v AS road_type,
       max(loaded_at) AS loaded_at, count(*) AS report_count, min(loaded_at) AS first_loaded_at
FROM crashes GROUP BY crash_id"""
