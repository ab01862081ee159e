"""Incremental refresh of the narrow star as new extract rows arrive.

Each refresh takes the crash and fatality rows past the positions already processed,
adds the dimension members they bring (numbered after the existing ones), keys and
numbers their deaths after the facts already loaded, and appends everything as a new
``refresh_id`` partition. Deaths that arrived before the first crash with their
attributes get their missing keys as soon as it is there. The positions reached are recorded last: a refresh that
stops before that is simply redone, overwriting its own partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from starloom.functions.columns import hour_of_day, parse_time, prefixed_key, time_group
from starloom.operators.joins import null_safe_join
from starloom.operators.keys import extend_surrogate_keys, number_rows
from starloom.plans import dimensions as D
from starloom.plans.exports import STAR_SCHEMAS
from starloom.plans.star import FACT_KEYS, NARROW, Star
from starloom.plans.star_tables import star_folder
from starloom.sources.files import path_exists
from starloom.sources.raw import Extracts

REFRESH = "refresh_id"
# Dimensions grown from crash rows: natural columns in the crash extract.
CRASH_DIMENSIONS = {name: list(NARROW[name].dim_cols)
                    for name in ("date", "location", "vehicle", "event")}

SCHEMAS = {f"dim_{name}": schema for name, schema in STAR_SCHEMAS.items() if name != "fact"}
SCHEMAS["fact"] = StructType([*STAR_SCHEMAS["fact"].fields, StructField("src_pos", LongType())])
SCHEMAS["found_keys"] = StructType([f for f in STAR_SCHEMAS["fact"].fields if f.name != "crash_id"])


def _write(df: DataFrame, path: str, refresh_id: int) -> None:
    (df.withColumn(REFRESH, F.lit(refresh_id).cast("long")).write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(REFRESH).parquet(path))


def _upto(spark: SparkSession, star_dir: str, name: str, refresh_id: int) -> DataFrame:
    """Rows of a table up to a refresh, with its declared columns even if it has none yet."""
    path = f"{star_dir}/{name}"
    schema = StructType([*SCHEMAS[name].fields, StructField(REFRESH, LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema).drop(REFRESH)
    return spark.read.schema(schema).parquet(path).filter(F.col(REFRESH) <= refresh_id).drop(REFRESH)


def current_fact(spark: SparkSession, star_dir: str, refresh_id: int) -> DataFrame:
    """The fact with keys as corrected by later refreshes, and each row's ``src_pos``."""
    fact = _upto(spark, star_dir, "fact", refresh_id)
    found = _upto(spark, star_dir, "found_keys", refresh_id)
    # a refresh only ever fills keys that were NULL, so the largest is the latest
    found = found.groupBy("fact_id").agg(*(F.max(k).alias(f"found_{k}") for k in FACT_KEYS["narrow"]))
    return fact.join(found, "fact_id", "left").select(
        "fact_id", "crash_id", *(F.coalesce(k, f"found_{k}").alias(k) for k in FACT_KEYS["narrow"]), "src_pos")


def find_late_keys(star: Star, facts: DataFrame) -> DataFrame:
    """Keys of earlier facts that were NULL until their dimension member arrived."""
    keys = [k for k in FACT_KEYS["narrow"] if k != "lga_id"]
    missing = facts.filter(reduce(Column.__or__, (F.col(k).isNull() for k in keys)))
    deaths = star.extracts.fatalities.join(missing.select("src_pos").distinct(), "src_pos", "left_semi")
    now = star.fact_rows(source=deaths).select(
        F.col("src_pos").alias("pos"), F.col("lga_id").alias("area"), *(F.col(k).alias(f"now_{k}") for k in keys))
    changed = reduce(Column.__or__, (F.col(k).isNull() & F.col(f"now_{k}").isNotNull() for k in keys))
    return (missing.join(now, (F.col("src_pos") == F.col("pos")) & F.col("lga_id").eqNullSafe(F.col("area")))
            .filter(changed).select("fact_id", "lga_id", *(F.col(f"now_{k}").alias(k) for k in keys)))


def refresh_star(extracts: Extracts, star_dir: str) -> DataFrame:
    """Apply one refresh from ``extracts`` to the star at ``star_dir``; return the fact."""
    spark = extracts.spark
    progress_path = f"{star_dir}/_progress"
    last = None
    if path_exists(spark, progress_path):
        last = spark.read.parquet(progress_path).orderBy(F.col(REFRESH).desc()).first()
    refresh_id = 0 if last is None else last[REFRESH] + 1
    crash_mark = -1 if last is None else last["crash_mark"]
    death_mark = -1 if last is None else last["death_mark"]
    crashes = extracts.crashes.filter(F.col("src_pos") > crash_mark)
    deaths = extracts.fatalities.filter(F.col("src_pos") > death_mark)
    marks = [df.agg(F.max("src_pos")).first()[0] for df in (crashes, deaths)]
    if marks == [None, None]:
        return current_fact(spark, star_dir, refresh_id - 1).drop("src_pos")

    def before(name: str) -> DataFrame:
        return _upto(spark, star_dir, f"dim_{name}", refresh_id - 1)

    path = {name: f"{star_dir}/dim_{name}" for name in
            ("date", "location", "vehicle", "event", "speed", "crash", "people", "time", "lga")}

    for name, cols in CRASH_DIMENSIONS.items():
        key = NARROW[name].key
        _write(extend_surrogate_keys(crashes, before(name), cols, key),
               path[name], refresh_id)
    speeds = crashes.select("src_pos", F.col("speed_limit").alias("speed_zone"))
    _write(extend_surrogate_keys(speeds, before("speed"),
                                 ["speed_zone"], "speed_id"), path["speed"], refresh_id)
    crash_rows = D.dim_crash(crashes)
    crash_rows = null_safe_join(crash_rows, before("crash"), crash_rows.columns,
                                crash_rows.columns, "left_anti")
    _write(crash_rows, path["crash"], refresh_id)
    _write(extend_surrogate_keys(deaths, before("people"),
                                 ["age_group", "gender"], "people_id"), path["people"], refresh_id)
    times = deaths.select("src_pos", parse_time("time").alias("time")).filter(F.col("time").isNotNull())
    new_times = extend_surrogate_keys(times, before("time"),
                                      ["time"], "time_id")
    _write(new_times.select("time_id", "time", hour_of_day("time").alias("hour"),
                            time_group(hour_of_day("time")).alias("time_group")),
           path["time"], refresh_id)
    if before("lga").isEmpty():
        _write(D.dim_lga(extracts.dwellings), path["lga"], refresh_id)

    tables = {name: _upto(spark, star_dir, f"dim_{name}", refresh_id)
              for name in ("date", "location", "vehicle", "event", "speed", "people", "time", "lga")}
    star = Star(extracts, "narrow", tables=tables)
    rows = star.fact_rows(source=deaths).select("src_pos", "crash_id", *FACT_KEYS["narrow"])
    earlier = current_fact(spark, star_dir, refresh_id - 1)
    start = earlier.count()
    numbered = number_rows(rows, ["src_pos", "lga_id"], "__n")
    _write(numbered.select(prefixed_key("Fact", F.col("__n") + F.lit(start)).alias("fact_id"),
                           "crash_id", *FACT_KEYS["narrow"], "src_pos"), f"{star_dir}/fact", refresh_id)
    if start:
        _write(find_late_keys(star, earlier), f"{star_dir}/found_keys", refresh_id)

    new_marks = [m if m is not None else old for m, old in zip(marks, (crash_mark, death_mark))]
    progress = spark.createDataFrame([(refresh_id, new_marks[0], new_marks[1])],
                                     "refresh_id long, crash_mark long, death_mark long")
    progress.write.mode("append").parquet(progress_path)
    return current_fact(spark, star_dir, refresh_id).drop("src_pos")


def incremental_star_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the incrementally maintained star of ``source_dir``; returns its fact."""
    folder = star_folder(spark, source_dir, "incremental")
    return refresh_star(Extracts(spark, source_dir), folder)
