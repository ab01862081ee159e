"""Export of the narrow star to CSV and its keyed reload.

The loader declares each table with a fixed schema, reads the CSV folders by column
position with the header skipped, loads dimensions before the fact, and rejects a
table whole when its primary key holds a NULL or a repeated value, or, for the fact,
when a foreign key points at no row of its (loaded) dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.plans.checks import FOREIGN_KEYS, PRIMARY_KEYS
from starloom.plans.star_tables import build_narrow_star, star_folder
from starloom.sources.csv_tables import (key_problems, orphan_count, read_csv_table,
                                         write_csv_table)

_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Declared narrow star tables, columns in table order.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "date": _schema(("date_id", _L), ("year", _I), ("month", _I), ("dayweek", _S)),
    "time": _schema(("time_id", _L), ("time", _S), ("hour", _I), ("time_group", _S)),
    "location": _schema(("location_id", _L), ("state", _S), ("sa4_name", _S)),
    "vehicle": _schema(("vehicle_id", _L), ("bus", _S), ("heavy_rigid", _S), ("articulated", _S)),
    "event": _schema(("event_id", _L), ("christmas", _S), ("easter", _S)),
    "people": _schema(("people_id", _L), ("age_group", _S), ("gender", _S)),
    "crash": _schema(("crash_id", _L), ("crash_type", _S), ("severity", _I)),
    "lga": _schema(("lga_id", _L), ("lga_name", _S), ("lga_size", _I)),
    "speed": _schema(("speed_id", _L), ("speed_zone", _S)),
    "fact": _schema(("fact_id", _S), ("crash_id", _L), ("date_id", _L), ("location_id", _L),
                    ("time_id", _L), ("vehicle_id", _L), ("event_id", _L), ("people_id", _L),
                    ("lga_id", _L), ("speed_id", _L)),
}
DIMENSIONS = ["date", "time", "location", "vehicle", "event", "people", "crash", "lga", "speed"]


def export_star(spark: SparkSession, star_dir: str, csv_dir: str) -> DataFrame:
    """Write the ten Parquet tables of a built narrow star as CSV folders.

    Returns the fact read back from its CSV folder with the fact schema.
    """
    for name in DIMENSIONS:
        table = spark.read.parquet(f"{star_dir}/dim_{name}")
        write_csv_table(table.select(*STAR_SCHEMAS[name].names), f"{csv_dir}/{name}")
    write_csv_table(spark.read.parquet(f"{star_dir}/fact"), f"{csv_dir}/fact")
    return read_csv_table(spark, f"{csv_dir}/fact", STAR_SCHEMAS["fact"])


def export_star_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the narrow star from ``source_dir`` and export it as CSV."""
    build_narrow_star(spark, source_dir)
    folder = star_folder(spark, source_dir, "narrow")
    return export_star(spark, folder, f"{folder}/csv")


def load_star(spark: SparkSession, csv_dir: str, load_dir: str) -> DataFrame:
    """Load exported CSV folders into declared tables, checking keys on load.

    Returns one row per table: table_name, status ('loaded' or 'rejected'), row_count.
    A rejected table is stored empty, and its keys count as absent for the fact.
    """
    status = []
    loaded: dict[str, DataFrame] = {}
    for name in DIMENSIONS:
        key = PRIMARY_KEYS[name]
        ok, table = _read_checked(spark, f"{csv_dir}/{name}", name, key)
        loaded[name] = _store(table if ok else None, name, f"{load_dir}/{name}", spark)
        status.append((name, "loaded" if ok else "rejected"))
    ok, fact = _read_checked(spark, f"{csv_dir}/fact", "fact", "fact_id")
    if ok:
        refs = [(col, loaded[dim], PRIMARY_KEYS[dim]) for col, dim in FOREIGN_KEYS]
        ok = orphan_count(fact, refs) == 0
    loaded["fact"] = _store(fact if ok else None, "fact", f"{load_dir}/fact", spark)
    status.append(("fact", "loaded" if ok else "rejected"))
    counts = [(name, state, loaded[name].count()) for name, state in status]
    return spark.createDataFrame(counts, "table_name string, status string, row_count bigint")


def _read_checked(spark: SparkSession, path: str, name: str, key: str):
    try:
        table = read_csv_table(spark, path, STAR_SCHEMAS[name])
        problems = key_problems(table, key).first()
    except Exception as exc:  # a file that does not parse rejects its table
        if "FAILFAST" in str(exc) or "MALFORMED" in str(exc).upper():
            return False, None
        raise
    return problems["null_keys"] == 0 and problems["repeated_keys"] == 0, table


def _store(table: DataFrame | None, name: str, path: str, spark: SparkSession) -> DataFrame:
    if table is None:
        table = spark.createDataFrame([], STAR_SCHEMAS[name])
    table.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def load_star_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the narrow star of ``source_dir`` to CSV, then load it with key checks."""
    folder = star_folder(spark, source_dir, "narrow")
    export_star_csv(spark, source_dir)
    return load_star(spark, f"{folder}/csv", f"{folder}/loaded")



def _load_status_sql() -> str:
    from starloom.plans.star_sql import over_star_with
    dims = []
    for name in DIMENSIONS:
        key = PRIMARY_KEYS[name]
        dims.append(f"""SELECT '{name}' AS table_name,
  NOT EXISTS (SELECT 1 FROM dim_{name} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1) AS ok,
  (SELECT count(*) FROM dim_{name}) AS n""")
    orphans = " OR ".join(
        f"""EXISTS (SELECT 1 FROM fact f WHERE f.{col} IS NOT NULL AND NOT
  (EXISTS (SELECT 1 FROM dims WHERE table_name = '{dim}' AND ok)
   AND EXISTS (SELECT 1 FROM dim_{dim} d WHERE d.{PRIMARY_KEYS[dim]} = f.{col})))"""
        for col, dim in FOREIGN_KEYS)
    return over_star_with(f"""dims AS ({' UNION ALL '.join(dims)}),
fact_ok AS (SELECT NOT EXISTS (SELECT 1 FROM fact GROUP BY fact_id
                               HAVING fact_id IS NULL OR count(*) > 1)
                   AND NOT ({orphans}) AS ok)
SELECT table_name, CASE WHEN ok THEN 'loaded' ELSE 'rejected' END AS status,
       CASE WHEN ok THEN n ELSE 0 END AS row_count FROM dims
UNION ALL
SELECT 'fact', CASE WHEN ok THEN 'loaded' ELSE 'rejected' END,
       CASE WHEN ok THEN (SELECT count(*) FROM fact) ELSE 0 END FROM fact_ok""")


LOAD_STAR_CSV_SQL = _load_status_sql()
