"""Joins between facts and dimensions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, left_cols: Sequence[str],
                   right_cols: Sequence[str], how: str = "left") -> DataFrame:
    """Join where NULL matches NULL on every listed column pair.

    ``right_cols`` are dropped from the result. Spark still plans this as a hash
    join: each pair becomes the keys (coalesce(x, default), isnull(x)).
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in right_cols else F.col(c)
                             for c in right.columns])
    cond = reduce(lambda a, b: a & b,
                  [left[lc].eqNullSafe(renamed[f"__r_{rc}"])
                   for lc, rc in zip(left_cols, right_cols)])
    return left.join(renamed, cond, how).drop(*[f"__r_{c}" for c in right_cols])


def resolve_keys(df: DataFrame, dim: DataFrame, on: Sequence[str], key: str,
                 dim_on: Sequence[str] | None = None, carry: Sequence[str] = (),
                 how: str = "left") -> DataFrame:
    """Add the dimension's ``key`` (and ``carry`` attributes) to each row of ``df``.

    Natural-key columns ``on`` of ``df`` are matched NULL-safely to ``dim_on`` of the
    dimension. A miss gives a NULL key; repeated dimension tuples multiply rows.
    """
    dim_on = list(dim_on or on)
    side = dim.select(key, *dim_on, *[c for c in carry if c not in dim_on])
    return null_safe_join(df, side, list(on), dim_on, how)


def lookup_value(df: DataFrame, table: DataFrame, key: str, values: Sequence[str],
                 order_col: str = "src_pos", table_key: str | None = None) -> DataFrame:
    """Add ``values`` from the table row whose key equals the row's key.

    When several table rows share a key, the one with the largest ``order_col`` wins,
    so rows never multiply; a miss or a NULL key gives NULLs.
    """
    table_key = table_key or key
    latest = (table.groupBy(F.col(table_key).alias("__k"))
              .agg(F.max_by(F.struct(*values), F.col(order_col)).alias("__v"))
              .select("__k", *[F.col(f"__v.{v}").alias(v) for v in values]))
    return df.join(latest, df[key] == latest["__k"], "left").drop("__k")


def star_join(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner join on a surrogate key: facts with a NULL or unknown key drop out."""
    return fact.join(dim, key, "inner")
