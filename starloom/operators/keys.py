"""Dense, order-preserving numbering of rows and of distinct tuples.

A single global ``row_number()`` moves every row into one task. Here rows are cut into
buckets by fixed bounds on the leading order column (quantiles computed once, so they
are literals of the plan), each bucket is numbered in its own task, and the buckets'
running offsets, a table with one row per bucket, are broadcast back.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows are numbered in buckets of about this many, and in two buckets at least.
ROWS_PER_TASK = 4_000_000

_BUCKET = "__bucket"
_OFFSET = "__offset"


def _order(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def number_rows(df: DataFrame, order_cols: Sequence[str], key: str,
                rows_per_task: int = ROWS_PER_TASK, materialize_input: bool = True) -> DataFrame:
    """Add ``key`` = 1..n in the order of ``order_cols``, without gaps or deduplication.

    ``order_cols`` must order the rows totally and its first column must be numeric;
    the numbers then depend only on the rows, never on partitioning.
    """
    order = _order(order_cols)
    if materialize_input:
        # The rows are read several times below (count, bounds, bucket sizes, numbering);
        # computing them once into the checkpoint folder also fixes them for all reads.
        from starloom.operators.materialize import materialize
        df = materialize(df)
    buckets = max(2, math.ceil(df.count() / rows_per_task))
    lead = order_cols[0]
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(b for b in df.approxQuantile(lead, probs, 1.0 / (4 * buckets))))
    splits = [-math.inf, *(float(b) for b in bounds or [0]), math.inf]
    # NULLs in the lead column sort first and go to bucket -1.
    staged = df.withColumn("__lead", F.coalesce(F.col(lead).cast("double"),
                                                F.lit(-math.inf)))
    bucketed = (Bucketizer(splits=splits, inputCol="__lead", outputCol=_BUCKET)
                .transform(staged)
                .withColumn(_BUCKET, F.when(F.col(lead).isNull(), F.lit(-1))
                            .otherwise(F.col(_BUCKET).cast("int")))
                .drop("__lead"))
    offsets = (bucketed.groupBy(_BUCKET).count()
               .withColumn(_OFFSET, (F.sum("count").over(Window.orderBy(_BUCKET))
                                     - F.col("count")))
               .select(_BUCKET, _OFFSET))
    # One offset row per bucket: the broadcast side is bounded by the bucket count.
    within = Window.partitionBy(_BUCKET).orderBy(*order)
    return (bucketed.join(F.broadcast(offsets), _BUCKET)
            .withColumn(key, (F.col(_OFFSET) + F.row_number().over(within)).cast("long"))
            .drop(_BUCKET, _OFFSET))


def gather_records(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bring equal records together, before they are grouped by ``cols``.

    For groupings by so many columns that few rows are equal, such as all columns of a
    record. Grouping these before they are shuffled would save little, and hold nearly all
    rows of an input split in memory: millions, where the files are well compressed.
    """
    return df.repartition(*cols)


def distinct_first_seen(df: DataFrame, cols: Sequence[str], order_col: str = "src_pos",
                        first_col: str = "first_pos") -> DataFrame:
    """Distinct value tuples of ``cols`` (NULL equal to NULL) with their first position."""
    return df.groupBy(*cols).agg(F.min(order_col).alias(first_col))


def surrogate_keys(df: DataFrame, cols: Sequence[str], key: str,
                   order_col: str = "src_pos",
                   rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Number the distinct tuples of ``cols`` 1..n in order of first appearance.

    Returns ``key`` followed by ``cols``.
    """
    firsts = distinct_first_seen(df, cols, order_col, "__first")
    numbered = number_rows(firsts, ["__first"], key, rows_per_task)
    return numbered.select(key, *cols)


def align_by_position(left: DataFrame, right: DataFrame, right_cols: Sequence[str],
                      order_col: str = "src_pos") -> DataFrame:
    """Copy ``right_cols`` onto ``left`` by row rank in ``order_col``, not by any key.

    The k-th row of each side pair up; left rows without a partner get NULLs.
    """
    lnum = number_rows(left, [order_col], "__row")
    rnum = number_rows(right.select(order_col, *right_cols), [order_col], "__row").drop(order_col)
    return lnum.join(rnum, "__row", "left").drop("__row")


def extend_surrogate_keys(seen: DataFrame, existing: DataFrame | None, cols: Sequence[str],
                          key: str, order_col: str = "src_pos") -> DataFrame:
    """Keys for tuples of ``seen`` that ``existing`` lacks, numbered after its keys.

    New tuples (NULL equal to NULL) are numbered in order of first appearance, so
    extending batch by batch gives the keys a single pass over all rows would give
    when the batches arrive in ``order_col`` order. Returns ``key`` and ``cols``.
    """
    from starloom.operators.joins import null_safe_join
    firsts = distinct_first_seen(seen, cols, order_col, "__first")
    start = 0
    if existing is not None:
        firsts = null_safe_join(firsts, existing.select(*cols), list(cols), list(cols),
                                "left_anti")
        start = existing.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    numbered = number_rows(firsts, ["__first"], "__n")
    return numbered.select((F.col("__n") + F.lit(start)).cast("long").alias(key), *cols)


def first_seen_many(df: DataFrame, groupings: dict[str, Sequence[str]],
                    order_col: str = "src_pos") -> dict[str, DataFrame]:
    """First positions of the distinct tuples of several column sets, in one pass.

    One ``GROUPING SETS`` aggregate reads ``df`` once and keeps partial minima per
    set before its shuffle; its result is materialised and split by ``grouping_id``.
    Each returned table has the set's columns and ``__first``.
    """
    from starloom.operators.materialize import materialize
    cols: list[str] = []
    for group in groupings.values():
        cols.extend(c for c in group if c not in cols)
    unique_sets: list[tuple[str, ...]] = []
    for group in groupings.values():
        if frozenset(group) not in {frozenset(u) for u in unique_sets}:
            unique_sets.append(tuple(group))
    staged = materialize(
        df.groupingSets([[F.col(c) for c in g] for g in unique_sets], *cols)
        .agg(F.min(order_col).alias("__first"), F.grouping_id().alias("__gid")))
    out = {}
    width = len(cols)
    for name, group in groupings.items():
        gid = sum(1 << (width - 1 - i) for i, c in enumerate(cols) if c not in group)
        out[name] = staged.filter(F.col("__gid") == gid).select(*group, "__first")
    return out
