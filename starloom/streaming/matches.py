"""Matching deaths with crash reports while both arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from starloom.sources.files import stream_glob
from starloom.streaming.common import BATCH, all_batches, job_folder, read_arrivals, read_batches, run_to_end, write_batch

PATIENCE = "interval 90 days"
SEEN = StructType([StructField("crash_id", LongType()),
                   *(StructField(name, TimestampType()) for name in ("first_report_at", "first_death_at", "latest_at"))])
FILES_PER_BATCH = 100


def first_arrivals(records: DataFrame) -> DataFrame:
    """For each crash number, its first report, its first death and its latest record of either kind."""
    return records.groupBy("crash_id").agg(F.min("report_at").alias("first_report_at"), F.min("death_at").alias("first_death_at"),
                                           F.max(F.coalesce("report_at", "death_at")).alias("latest_at"))


def status(now: Column) -> Column:
    """matched, late, waiting or unmatched, at the time `now`."""
    first, last = F.least("first_report_at", "first_death_at"), F.greatest("first_report_at", "first_death_at")
    both = F.col("first_report_at").isNotNull() & F.col("first_death_at").isNotNull()
    return (F.when(both, F.when(last - F.expr(PATIENCE) <= first, "matched").otherwise("late"))
            .when(first >= now - F.expr(PATIENCE), "waiting").otherwise("unmatched"))


def match_arrivals(spark: SparkSession, deaths: str, crashes: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream both kinds of files to their end and return the state of every crash number.

    The state store has one entry for each crash number. Each batch writes the entries
    that it changed to `seen`, and carries on the numbers that still wait for the other
    record in `waiting`. Those that waited for over 90 days move to `flagged`. A batch that
    is run again after a stop replaces its own output. The result depends only on the
    records, so a flagged number whose record turns up later is matched after all.
    """
    def handle(changed: DataFrame, batch_id: int) -> None:
        changed = changed.select(*SEEN.names)
        write_batch(changed, f"{out}/seen", batch_id)
        seen = read_batches(spark, f"{out}/seen", SEEN)
        now = seen.where(F.col(BATCH) <= batch_id).agg(F.max("latest_at")).scalar()
        changed = seen.where(F.col(BATCH) == batch_id).drop(BATCH)
        waiting = read_batches(spark, f"{out}/waiting", SEEN).where(F.col(BATCH) == batch_id - 1).drop(BATCH)
        waiting = (waiting.join(changed.select("crash_id"), "crash_id", "left_anti").select(*SEEN.names)
                   .union(changed).withColumn("status", status(now)))
        for name, kept in (("waiting", "waiting"), ("flagged", "unmatched")):
            write_batch(waiting.where(F.col("status") == kept).drop("status"), f"{out}/{name}", batch_id)

    nothing = F.lit(None).cast("timestamp")
    records = (read_arrivals(spark, "crashes", crashes, files_per_batch)
               .select("crash_id", F.col("loaded_at").alias("report_at"), nothing.alias("death_at"))
               .union(read_arrivals(spark, "fatalities", deaths, files_per_batch).select("crash_id", nothing, "loaded_at")))
    run_to_end(first_arrivals(records), handle, f"{out}/_checkpoint", output_mode="update")
    seen = all_batches(spark, f"{out}/seen", SEEN)
    latest = seen.groupBy("crash_id").agg(F.min("first_report_at").alias("first_report_at"), F.min("first_death_at").alias("first_death_at"))
    return latest.select("crash_id", "first_report_at", "first_death_at", status(seen.agg(F.max("latest_at")).scalar()).alias("status"))


def stream_match_deaths_to_crashes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every crash number of either extract, and whether both its records arrived in time."""
    deaths, crashes = (stream_glob(source_dir, name) for name in ("fatalities", "crashes"))
    return match_arrivals(spark, deaths, crashes, job_folder(spark, "matches", source_dir))


MATCHES_SQL = """
WITH r AS (SELECT crash_id, min(loaded_at) AS report_at FROM crashes GROUP BY 1),
d AS (SELECT crash_id, min(loaded_at) AS death_at FROM fatalities GROUP BY 1),
now AS (SELECT max(t) - INTERVAL 2160 HOURS AS since FROM (SELECT max(loaded_at) AS t FROM crashes UNION ALL SELECT max(loaded_at) FROM fatalities))
SELECT crash_id, report_at, death_at,
       CASE WHEN report_at BETWEEN death_at - INTERVAL 2160 HOURS AND death_at + INTERVAL 2160 HOURS THEN 'matched'
            WHEN report_at IS NOT NULL AND death_at IS NOT NULL THEN 'late'
            WHEN coalesce(report_at, death_at) >= since THEN 'waiting' ELSE 'unmatched' END
FROM r FULL JOIN d USING (crash_id), now"""
