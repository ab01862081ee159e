"""Streaming removal of repeated death records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.keys import gather_records
from starloom.sources.files import stream_glob
from starloom.sources.raw import FATALITY_COLUMNS
from starloom.sources.raw import SCHEMAS
from starloom.streaming.common import (all_batches, earlier_batches, job_folder, read_arrivals,
                                       run_to_end, write_batch)

RECORD_COLUMNS = [c for c, _ in FATALITY_COLUMNS if c != "src_pos"]


def new_records(arrivals: DataFrame, passed: DataFrame) -> DataFrame:
    """The first of each group of equal arrivals (every column but ``src_pos``, NULL equal
    to NULL), unless an equal record is among those ``passed``."""
    records = (arrivals.withColumn("__new", F.lit(True))
               .unionByName(passed.withColumn("__new", F.lit(False))))
    return (gather_records(records, RECORD_COLUMNS).groupBy(*RECORD_COLUMNS)
            .agg(F.min("src_pos").alias("src_pos"), F.min("__new").alias("__new"))
            .filter("__new").select("src_pos", *RECORD_COLUMNS))


def dedupe_records(spark: SparkSession, path: str, out: str,
                   files_per_batch: int | None = None) -> DataFrame:
    """Stream the fatality files at ``path`` and write passed records to ``out/passed``.

    Files are taken in arrival order; of the equal records of a batch the one with the
    smallest ``src_pos`` passes, once. What has passed is known from the written table
    alone, so no record is held in memory from batch to batch.
    """
    passed_path = f"{out}/passed"

    def handle(batch: DataFrame, batch_id: int) -> None:
        passed = earlier_batches(spark, passed_path, batch_id, SCHEMAS["fatalities"])
        write_batch(new_records(batch, passed), passed_path, batch_id)

    run_to_end(read_arrivals(spark, "fatalities", path, files_per_batch), handle, f"{out}/_checkpoint")
    return all_batches(spark, passed_path, SCHEMAS["fatalities"]).select("src_pos", *RECORD_COLUMNS)


def stream_dedupe_fatalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """First of each group of equal death records, from the fatality file stream."""
    path = stream_glob(source_dir, "fatalities")
    return dedupe_records(spark, path, job_folder(spark, "passed_records", path))

FIRST_RECORDS_SQL = f"""
SELECT min(src_pos) AS src_pos, {', '.join(RECORD_COLUMNS)}
FROM fatalities GROUP BY {', '.join(RECORD_COLUMNS)}"""
