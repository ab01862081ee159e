"""Key checks over the narrow star: duplicate or NULL primary keys and orphan
foreign keys, reported as rows rather than raised."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.operators.materialize import materialize
from starloom.operators.integrity import foreign_key_violations, primary_key_violations
from starloom.plans.star import Star
from starloom.plans.star_sql import over_star

# Each narrow table and its primary key column.
PRIMARY_KEYS = {"date": "date_id", "time": "time_id", "location": "location_id",
                "vehicle": "vehicle_id", "event": "event_id", "people": "people_id",
                "crash": "crash_id", "lga": "lga_id", "speed": "speed_id"}
# Fact foreign keys and the dimension each one references.
FOREIGN_KEYS = [("crash_id", "crash"), ("date_id", "date"), ("location_id", "location"),
                ("time_id", "time"), ("vehicle_id", "vehicle"), ("event_id", "event"),
                ("people_id", "people"), ("lga_id", "lga"), ("speed_id", "speed")]


def primary_key_report(star: Star) -> DataFrame:
    tables = {name: (star.dimension(name), key) for name, key in PRIMARY_KEYS.items()}
    tables["fact"] = (star.fact(), "fact_id")
    return primary_key_violations(tables)


def foreign_key_report(star: Star) -> DataFrame:
    # The fact is read once per foreign key; materialise it once instead of
    # recomputing its joins and numbering for each of them.
    fact = materialize(star.fact())
    refs = [(col, star.dimension(dim), PRIMARY_KEYS[dim]) for col, dim in FOREIGN_KEYS]
    return foreign_key_violations(fact, "fact_id", refs)


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values that are NULL or held by several rows, per narrow star table."""
    return primary_key_report(Star.from_sources(spark, source_dir, "narrow"))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose non-NULL foreign key has no row in its dimension."""
    return foreign_key_report(Star.from_sources(spark, source_dir, "narrow"))


CHECK_PRIMARY_KEYS_SQL = over_star("\n UNION ALL\n".join(
    f"""SELECT '{name}' AS table_name, CAST({key} AS VARCHAR) AS key_value, count(*) AS row_count
FROM {'dim_' + name if name != 'fact' else 'fact'} GROUP BY {key}
HAVING {key} IS NULL OR count(*) > 1"""
    for name, key in [*PRIMARY_KEYS.items(), ("fact", "fact_id")]))

CHECK_FOREIGN_KEYS_SQL = over_star("\n UNION ALL\n".join(
    f"""SELECT f.fact_id, '{col}' AS key_name, CAST(f.{col} AS VARCHAR) AS key_value
FROM fact f WHERE f.{col} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dim_{dim} d WHERE d.{PRIMARY_KEYS[dim]} = f.{col})"""
    for col, dim in FOREIGN_KEYS))
