"""Reading corpus tables and staging intermediate ones in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import shared_dir, ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A corpus table; tasks that work on it may import this package."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for this run, below the folder that all executors share."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write the table as Parquet to the shared folder and read it back.

    This cuts the lineage: a lost executor costs no more than the stage that runs then.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Staged tables that are deleted together, once what they led to is staged elsewhere."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, new_folder(spark, "scratch")

    def __enter__(self) -> Scratch:
        return self

    def stage(self, df: DataFrame) -> DataFrame:
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __exit__(self, *error: object) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def distinct_ids(df: DataFrame, key: str) -> DataFrame:
    """One row for each non-null key, for tables that may repeat rows.

    Of several rows with one key, the greatest in the order of the columns stays.
    """
    others = [c for c in df.columns if c != key]
    return (df.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max(F.struct(*others)).alias("row")).select(key, "row.*"))
