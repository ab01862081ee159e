"""Profiles of the raw extracts: what is missing, coded or known in every column, year by year."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans.register import MISSING
from starloom.sources.raw import SCHEMAS, Extracts

NUMBERS = ("bigint", "int", "double")


def profile(df: DataFrame, name: str) -> DataFrame:
    """One row for each column of a table and each value of its year column, if it has one.

    Each row becomes one (column, value) pair per column, and equal pairs of a year are
    counted before they are moved. So one pass serves all columns, and a value that fills
    a column costs one row. Columns go by number until then, since the pairs of a column
    without repeated values are all held in memory while they are counted.
    """
    year = F.col("year") if "year" in df.columns else F.lit(None).cast("int")
    cells = [F.struct(F.lit(i).alias("column"), F.col(c).cast("string").alias("value")) for i, c in enumerate(df.columns)]
    values = (df.select(year.alias("year"), F.inline(F.array(*cells)))
              .groupBy("column", "year", "value").agg(F.count("*").alias("n"))
              .withColumns({"column_name": F.get(F.array(*map(F.lit, df.columns)), "column"),
                            "number": F.col("column").isin([i for i, (_, kind) in enumerate(df.dtypes) if kind in NUMBERS])}))
    number = F.when(F.col("number"), F.col("value").try_cast("double"))
    coded = F.coalesce(F.when(F.col("number"), number == -9).otherwise(F.col("value").isin(MISSING)), F.lit(False))
    known = F.col("value").isNotNull() & ~coded
    return values.groupBy("column_name", "year").agg(
        F.sum("n").alias("row_count"), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(coded, F.col("n"))), F.lit(0)).alias("coded"), F.count_if(known).alias("distinct_known"),
        F.min(F.when(known, number)).alias("lowest"), F.max(F.when(known, number)).alias("highest")
    ).select(F.lit(name).alias("table_name"), "*")


def profile_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profiles of all six extracts in one table."""
    x = Extracts(spark, source_dir)
    return reduce(DataFrame.union, (profile(getattr(x, name), name) for name in SCHEMAS))


def _profile_sql(table: str, column: str, kind: str, year: str) -> str:
    number = kind in NUMBERS
    coded = f"{column} = -9" if number else f"{column} IN ({', '.join(repr(m) for m in MISSING)})" if kind == "string" else "false"
    known = f"FILTER ({column} IS NOT NULL AND NOT ({coded}))"
    ends = f"min({column}) {known}::DOUBLE, max({column}) {known}::DOUBLE" if number else "NULL, NULL"
    return (f"SELECT '{table}', '{column}', {year}, count(*), count(*) - count({column}), count(*) FILTER ({coded}), "
            f"count(DISTINCT {column}) {known}, {ends} FROM {table} GROUP BY 1, 2, 3")


PROFILE_EXTRACTS_SQL = "\nUNION ALL ".join(
    _profile_sql(table, field.name, field.dataType.simpleString(), "year" if "year" in schema.names else "NULL::INTEGER")
    for table, schema in SCHEMAS.items() for field in schema.fields)
