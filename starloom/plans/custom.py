"""A general report over the wide star: chosen dimension fields, row filters and
measures, joining only the dimensions that the fields name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.aggregates import count_entities, sum_at_grain
from starloom.plans.star import Star

MEASURES = ("deaths", "crashes", "dwellings", "population")


def star_report(star: Star, fields: Sequence[tuple[str, str]],
                filters: Sequence[Column] = (),
                measures: Sequence[str] = ("deaths", "crashes"), keep_unmatched: bool = False) -> DataFrame:
    """Group fact rows by dimension ``fields`` and compute ``measures``.

    ``fields`` are (dimension, attribute) pairs such as ("location", "state"); rows
    without a key in a named dimension drop out, as with an inner join, or with
    ``keep_unmatched`` stay, with NULL for that dimension's attributes. Measures:
    ``deaths`` (fact rows), ``crashes`` (distinct crash numbers present in the crash
    extract), ``dwellings`` and ``population`` (summed once per area row).
    """
    unknown = set(measures) - set(MEASURES)
    if unknown:
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    needs_area = bool({"dwellings", "population"} & set(measures))
    dims = sorted({d for d, _ in fields} | ({"lga"} if needs_area else set()))
    carry: dict[str, list[str]] = {}
    names: list[Column] = []
    for dim, attr in fields:
        spec = star.spec[dim]
        if attr in spec.dim_cols:
            value = F.col(spec.fact_cols[spec.dim_cols.index(attr)])
            names.append((F.when(F.col(spec.key).isNotNull(), value) if keep_unmatched else value).alias(attr))
        else:
            carry.setdefault(dim, []).append(attr)
            names.append(F.col(attr))
    if needs_area:
        carry.setdefault("lga", []).extend(["lga_size", "population"])
    rows = star.fact_rows(dims, carry=carry, required=() if keep_unmatched else dims)
    for condition in filters:
        rows = rows.filter(condition)
    keys = [attr for _, attr in fields] or ["__all"]
    if not fields:  # one overall group, keyed by a constant so parts join on a key
        names = [F.lit(0).alias("__all")]
    rows = rows.select(*names, "crash_id", *(["lga_id", "lga_size", "population"]
                                              if "lga" in carry else []))
    parts = []
    if "deaths" in measures:
        parts.append(rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("deaths")))
    if "crashes" in measures:
        crashes = star.extracts.crashes.select("crash_id")
        parts.append(count_entities(rows, keys, "crash_id", "crashes", crashes))
    if {"dwellings", "population"} & set(measures):
        wanted = {m: ("lga_size" if m == "dwellings" else "population")
                  for m in ("dwellings", "population") if m in measures}
        parts.append(sum_at_grain(rows, keys, "lga_id", wanted))
    result = parts[0]
    for part in parts[1:]:
        # Each part has one row per observed group, so these joins pair rows one to one.
        renamed = part.select(*[F.col(k).alias(f"__k{i}") for i, k in enumerate(keys)],
                              *[c for c in part.columns if c not in keys])
        cond = [F.col(k).eqNullSafe(F.col(f"__k{i}")) for i, k in enumerate(keys)]
        result = result.join(renamed, cond, "left").drop(*[f"__k{i}" for i in range(len(keys))])
    return result.select(*[k for k in keys if k != "__all"], *measures)


def custom_star_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Example report: deaths and distinct crashes by state and part of the day, for
    known road users."""
    star = Star.from_sources(spark, source_dir)
    return star_report(star, [("location", "state"), ("time", "time_group")],
                       filters=[F.col("road_user") != "Unknown"])
