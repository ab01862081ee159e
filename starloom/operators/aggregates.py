"""Measures: row counts, flag counts, distinct-entity counts and dimension sums."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str | Column], measure: str) -> DataFrame:
    """Rows per group (partial aggregation happens before the shuffle)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(measure))


def count_flags(df: DataFrame, flags: Mapping[str, str], value: str = "Yes") -> DataFrame:
    """One row counting, per output column, the rows whose flag equals ``value``.

    A sum of 0/1 is used, so that an empty input gives NULLs rather than zeros.
    """
    return df.agg(*[F.sum(F.when(F.col(col) == value, 1).otherwise(0)).cast("long").alias(out)
                    for out, col in flags.items()])


def count_entities(df: DataFrame, keys: Sequence[str], entity: str, measure: str,
                   entities: DataFrame | None = None) -> DataFrame:
    """Distinct ``entity`` values per group of ``keys``, observed combinations only.

    With ``entities`` given (a table of known values, repeats allowed), only entity
    values present in it are counted. A group without any keeps its row, with 0. The
    (group, entity) pairs are deduplicated before that join, so the large side shrinks
    before it is shuffled.
    """
    pairs = df.select(*keys, entity).distinct()
    if entities is None:
        return pairs.groupBy(*keys).agg(F.count(entity).alias(measure))
    known = entities.select(F.col(entity).alias("__known")).distinct()
    return (pairs.join(known, F.col(entity) == F.col("__known"), "left")
            .groupBy(*keys).agg(F.count("__known").alias(measure)))


def sum_at_grain(rows: DataFrame, group_keys: Sequence[str], grain_key: str,
                 measures: Mapping[str, str]) -> DataFrame:
    """Sum dimension measures once per dimension row, not once per fact row.

    ``rows`` holds fact rows joined to the dimension; (group keys, grain key) are
    deduplicated first so each dimension row contributes once.
    """
    once = rows.select(*group_keys, grain_key, *measures.values()).dropDuplicates(
        [*group_keys, grain_key])
    return once.groupBy(*group_keys).agg(*[F.sum(src).alias(out) for out, src in measures.items()])
