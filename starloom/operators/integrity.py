"""Primary- and foreign-key checks that report violating rows instead of failing."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per (table, key value) that is NULL or held by several rows.

    Columns: table_name, key_value (text), row_count.
    """
    parts = []
    for name, (df, key) in tables.items():
        parts.append(df.groupBy(F.col(key).cast("string").alias("key_value"))
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .filter(F.col("key_value").isNull() | (F.col("row_count") > 1))
                     .select(F.lit(name).alias("table_name"), "key_value", "row_count"))
    return reduce(DataFrame.unionByName, parts)


def foreign_key_violations(fact: DataFrame, fact_key: str,
                           references: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """One row per fact row and foreign key whose non-NULL value has no dimension row.

    ``references`` lists (fact column, dimension, dimension key column). Columns:
    ``fact_key``, key_name, key_value (text).
    """
    from starloom.operators.materialize import SmallTable
    # Missing key values are found among distinct values, so a value held by very
    # many fact rows is a single row of that join. All keys' missing values form one
    # small table, materialised and counted once; the fact rows holding them are then
    # kept by semi joins, broadcast when that table is small.
    missing = reduce(DataFrame.unionByName, [
        fact.select(F.col(column).alias("__value")).filter(F.col("__value").isNotNull())
        .distinct()
        .join(dim.select(F.col(dim_key).alias("__value")).distinct(), "__value", "left_anti")
        .select(F.lit(column).alias("__key"), F.col("__value").cast("string").alias("__value"))
        for column, dim, dim_key in references])
    missing = SmallTable(missing)
    parts = []
    for column, _, _ in references:
        values = missing.for_join().filter(F.col("__key") == column)
        parts.append(fact.select(fact_key, F.col(column).cast("string").alias("key_value"))
                     .join(values, F.col("key_value") == F.col("__value"), "left_semi")
                     .select(fact_key, F.lit(column).alias("key_name"), "key_value"))
    return reduce(DataFrame.unionByName, parts)
