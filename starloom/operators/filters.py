"""Row filters whose NULL handling is explicit."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import digits_only


def _any(predicates: Iterable[Column]) -> Column:
    predicates = list(predicates)
    return reduce(lambda a, b: a | b, predicates) if predicates else F.lit(False)


def breaks_rule(column: str, value) -> Column:
    """True when the column equals the value; NULL never equals a value, so never breaks."""
    return F.col(column).eqNullSafe(F.lit(value))


def drop_sentinel_rows(df: DataFrame, sentinels: Sequence[tuple[str, object]]) -> DataFrame:
    """Drop rows in which any listed column holds its sentinel value; NULLs stay."""
    if not sentinels:
        return df
    return df.filter(~_any(breaks_rule(c, v) for c, v in sentinels))


def first_broken_rule(sentinels: Sequence[tuple[str, object]]) -> Column:
    """Name of the first sentinel rule a row breaks, or NULL when it breaks none."""
    expr = None
    for column, value in sentinels:
        expr = (F.when(breaks_rule(column, value), F.lit(column)) if expr is None
                else expr.when(breaks_rule(column, value), F.lit(column)))
    return expr if expr is not None else F.lit(None).cast("string")


def keep_digit_strings(df: DataFrame, column: str) -> DataFrame:
    """Keep rows whose text is ASCII digits only; NULL, signs and spaces go."""
    return df.filter(digits_only(column))


def exclude_members(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Drop rows whose value is in the list, where None is an ordinary member."""
    return df.filter(~_any(F.col(column).eqNullSafe(F.lit(v)) for v in values))


def exclude_tuples(df: DataFrame, columns: Sequence[str], tuples: Iterable[Sequence]) -> DataFrame:
    """Drop rows whose value combination is listed, comparing NULL-safely.

    The list is a literal of the query, so it is a predicate, not a join.
    """
    def matches(values: Sequence) -> Column:
        return reduce(lambda a, b: a & b,
                      [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(columns, values)])
    return df.filter(~_any(matches(t) for t in tuples))


def keep_groups(df: DataFrame, measure: str, minimum) -> DataFrame:
    """Keep aggregated groups whose measure is at least the minimum."""
    return df.filter(F.col(measure) >= minimum)


def trim_footer(df: DataFrame, rows: int, order_col: str = "src_pos") -> DataFrame:
    """Drop the last ``rows`` rows by ``order_col`` (footer notes of a parsed report).

    The cut-off is a scalar subquery over a distributed top-k, so nothing is
    collected and only ``rows`` values per partition are kept while it runs.
    """
    if rows <= 0:
        return df
    cutoff = (df.select(order_col).orderBy(F.col(order_col).desc()).limit(rows)
              .agg(F.min(order_col)).scalar())
    return df.filter(F.col(order_col) < cutoff)
