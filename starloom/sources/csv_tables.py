"""CSV export and keyed loading of star tables.

The dialect round-trips text exactly: every text value is quoted with '"', quotes
are doubled, outer spaces are kept, and NULL is an unquoted empty field while the
empty string is written as "".
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# On read, an unquoted empty field becomes this marker and then NULL, while a quoted
# empty field ("") stays the empty string.
NULL_MARK = "\u0000null\u0000"
READ_OPTIONS = dict(CSV_OPTIONS, nullValue=NULL_MARK, emptyValue="")


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write one table as a CSV folder with a header row, replacing earlier output."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder by column position with a fixed schema; bad rows fail the read.

    Quoted values may hold line breaks, so files are parsed whole (one task per part
    file; a folder written by Spark has one part per writing task).
    """
    return (spark.read.schema(schema).options(**READ_OPTIONS).option("mode", "FAILFAST")
            .option("multiLine", "true")
            .option("enforceSchema", "true").csv(path))


def write_csv_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    for name, df in tables.items():
        write_csv_table(df, f"{folder}/{name}")


def key_problems(df: DataFrame, key: str) -> DataFrame:
    """One-row summary: NULL keys and key values held by more than one row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") > 1), 1)), F.lit(0))
        .alias("repeated_keys"))


def orphan_count(fact: DataFrame, references: Sequence[tuple[str, DataFrame, str]]) -> int:
    """Number of (fact row, foreign key) pairs whose non-NULL key has no dimension row."""
    total = 0
    for column, dim, dim_key in references:
        keys = dim.select(F.col(dim_key).alias(column)).distinct()
        # rows are counted by key first, so a frequent orphan is one row of the join
        orphans = (fact.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
                   .join(keys, column, "left_anti"))
        total += orphans.agg(F.sum("n")).first()[0] or 0
    return total
