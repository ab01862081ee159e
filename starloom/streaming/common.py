"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starloom.session import shared_dir
from starloom.sources.files import child_names, path_exists
from starloom.sources.raw import SCHEMAS

BATCH = "batch_id"
# What has arrived is taken in batches of about this size. Every batch has a fixed cost, and
# some jobs read what earlier ones wrote, so the number of files must not set that of batches.
BYTES_PER_BATCH = 2 << 30


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """Fixed folder (output and checkpoint) of a streaming job over one source."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/starloom/streams/{job}-{digest}"


def read_arrivals(spark: SparkSession, name: str, path: str,
                  files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one extract: ``path`` is a folder or a file pattern.

    A micro-batch takes ``files_per_batch`` files, or by default ``BYTES_PER_BATCH``.
    """
    limit = (("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_batch is None
             else ("maxFilesPerTrigger", files_per_batch))
    return spark.readStream.schema(SCHEMAS[name]).option(*limit).parquet(path)


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None],
               checkpoint: str, output_mode: str = "append") -> None:
    """Process everything that has arrived, batch by batch, then stop."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(handle)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's rows as partition ``batch_id`` of ``path``, replacing it."""
    (df.withColumn(BATCH, F.lit(batch_id).cast("long")).write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A table of ``write_batch``, with its declared columns even if no batch had a row."""
    schema = StructType([*schema.fields, StructField(BATCH, LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def earlier_batches(spark: SparkSession, path: str, batch_id: int,
                    schema: StructType) -> DataFrame:
    """Rows written by batches before ``batch_id``."""
    return read_batches(spark, path, schema).filter(F.col(BATCH) < batch_id).drop(BATCH)


def all_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return read_batches(spark, path, schema).drop(BATCH)


def latest_version(spark: SparkSession, path: str) -> int | None:
    """Largest ``version=<n>`` folder under ``path`` that holds a complete write."""
    versions = [int(n.split("=", 1)[1]) for n in child_names(spark, path)
                if n.startswith("version=")]
    for version in sorted(versions, reverse=True):
        if path_exists(spark, f"{path}/version={version}/_SUCCESS"):
            return version
    return None
