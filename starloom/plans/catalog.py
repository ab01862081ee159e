"""The star for people who query it: named catalog tables, and one flat table of all deaths."""

from __future__ import annotations

from functools import reduce
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import reports, worksheets
from starloom.plans.revisions import latest_reports
from starloom.plans.star import Star
from starloom.plans.star_sql import over_star, over_star_with
from starloom.plans.star_tables import build_narrow_star, star_folder

# Published tables: their folder in a written star, and each column's published name.
PUBLISHED = {
    "dimvehicle": ("dim_vehicle", {"vehicle_id": "vehicleid", "bus": "businvolvement",
                                   "heavy_rigid": "heavyrigidtruckinvolvement",
                                   "articulated": "articulatedtruckinvolvement"}),
    "dimtime": ("dim_time", {"time_id": "timeid", "hour": "hour", "time_group": "timegroup"}),
    "dimspeed": ("dim_speed", {"speed_id": "speedid", "speed_zone": "speedzone"}),
    "dimpeople": ("dim_people", {"people_id": "peopleid", "age_group": "agegroup", "gender": "gender"}),
    "dimlocation": ("dim_location", {"location_id": "locationid", "state": "state", "sa4_name": "sa4name"}),
    "dimlga": ("dim_lga", {"lga_id": "lgaid", "lga_name": "lganame", "lga_size": "lgasize"}),
    "dimevent": ("dim_event", {"event_id": "eventid", "christmas": "christmas", "easter": "easter"}),
    "dimdate": ("dim_date", {"date_id": "dateid", "year": "year", "month": "month", "dayweek": "dayweek"}),
    "dimcrash": ("dim_crash", {"crash_id": "crashid", "crash_type": "crashtype", "severity": "severity"}),
    "fact": ("fact", {"fact_id": "factid", "crash_id": "crashid", "date_id": "dateid",
                      "location_id": "locationid", "time_id": "timeid", "vehicle_id": "vehicleid",
                      "event_id": "eventid", "people_id": "peopleid", "lga_id": "lgaid",
                      "speed_id": "speedid"}),
}


def publish_star(spark: SparkSession, star_dir: str, tables_dir: str) -> DataFrame:
    """Save a written narrow star as ten catalog tables of the current database.

    Tables of these names are replaced; their files lie in ``tables_dir``. Returns, for
    each column, its position and how many rows have a value, read back by table name.
    """
    profiles = []
    for table, (folder, names) in PUBLISHED.items():
        (spark.read.parquet(f"{star_dir}/{folder}").select(*[F.col(c).alias(n) for c, n in names.items()])
         .write.mode("overwrite").option("path", f"{tables_dir}/{table}").saveAsTable(table))
        filled = [F.struct(F.lit(n).alias("column_name"), F.lit(k).alias("position"),
                           F.count("*").alias("row_count"), F.count(n).alias("filled"))
                  for k, n in enumerate(names.values(), 1)]
        profiles.append(spark.table(table).agg(F.array(*filled).alias("columns"))
                        .select(F.lit(table).alias("table_name"), F.inline("columns")))
    return reduce(DataFrame.union, profiles)


def publish_star_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the narrow star and publish its tables under their catalog names."""
    build_narrow_star(spark, source_dir)
    folder = star_folder(spark, source_dir, "narrow")
    return publish_star(spark, folder, f"{folder}/published")


FLAT_COLUMNS = ["fact_id", "crash_id", "crash_type", "number_fatalities", "year", "month", "dayweek", "day_of_week",
                "weekday_num", "state", "sa4_name", "remoteness_area", "time", "hour", "time_group", "bus",
                "heavy_rigid", "articulated", "christmas", "easter", "festival", "age_group", "gender", "age",
                "road_user", "lga_name", "lga_size", "lga_code", "population", "speed_zone", "road_type"]


def flat_star_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every fact row of the wide star with the attributes of all its dimensions.

    A death without a member in a dimension stays, with NULL in that dimension's columns.
    """
    star = Star.from_sources(spark, source_dir, "wide")
    rows = star.fact()
    for name, spec in star.spec.items():
        rows = rows.join(star.dimension_for_join(name), spec.key, "left")
    crashes = latest_reports(star.extracts.crashes.select(
        "crash_id", "crash_type", "number_fatalities", "loaded_at", "src_pos")).drop("loaded_at", "src_pos")
    return rows.join(crashes, "crash_id", "left").select(*FLAT_COLUMNS)


# The regular reports: where each comes from, and its key columns.
REPORTS = {
    "deaths_by_road_user": (reports, ["road_user"]),
    "deaths_by_age_group": (reports, ["age_group"]),
    "deaths_by_state": (reports, ["state"]),
    "deaths_by_lga": (reports, ["lga_name"]),
    "deaths_by_hour": (reports, ["hour_of_day"]),
    "deaths_by_vehicle": (reports, []),
    "deaths_by_holiday": (reports, []),
    "deaths_by_speed_category": (reports, ["speed_category"]),
    "crashes_by_age_gender": (worksheets, ["age_group", "gender"]),
    "crashes_by_road_user": (worksheets, ["road_user"]),
    "crashes_by_state_remoteness": (worksheets, ["state", "remoteness_area"]),
    "crash_hotspot_lgas": (worksheets, ["lga_name"]),
    "crashes_by_hour": (worksheets, ["hour_of_day"]),
    "crashes_by_vehicle_mix": (worksheets, ["articulated", "bus", "heavy_rigid"]),
    "crashes_by_holiday": (worksheets, ["christmas", "easter", "festival"]),
    "christmas_crashes_and_dates": (worksheets, ["christmas"]),
    "crashes_by_speed_road_type": (worksheets, ["speed_category", "road_type"]),
}


def publish_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the 17 regular reports as tables of the current database, all from one star.

    Tables of these names are replaced. Returns each report's numbers, read back by table
    name: report, member (its keys as column=value), measure and value.
    """
    star = Star.from_sources(spark, source_dir)
    folder = f"{star_folder(spark, source_dir, 'wide')}/reports"
    contents = []
    for name, (module, keys) in REPORTS.items():
        (getattr(module, f"{name}_in")(star).coalesce(1).write.mode("overwrite")
         .option("path", f"{folder}/{name}").saveAsTable(name))
        table = spark.table(name)
        member = F.concat_ws("; ", *(F.concat(F.lit(f"{k}="), F.coalesce(F.col(k).cast("string"), F.lit("NULL"))) for k in keys))
        measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                    for c in table.columns if c not in keys]
        contents.append(table.select(F.lit(name).alias("report"), member.alias("member"), F.inline(F.array(*measures))))
    return reduce(DataFrame.union, contents)


PUBLISH_STAR_TABLES_SQL = over_star("\nUNION ALL ".join(
    f"SELECT '{table}', '{name}', {k}, count(*), count({column}) FROM {source}"
    for table, (source, names) in PUBLISHED.items() for k, (column, name) in enumerate(names.items(), 1)))

FLAT_STAR_EXTRACT_SQL = over_star_with(f"""
latest AS (SELECT crash_id, crash_type, number_fatalities FROM crashes
           QUALIFY row_number() OVER (PARTITION BY crash_id ORDER BY loaded_at DESC, src_pos DESC) = 1)
SELECT {', '.join(FLAT_COLUMNS)} FROM fact_wide
LEFT JOIN dim_date_wide USING (date_id) LEFT JOIN dim_location_wide USING (location_id)
LEFT JOIN dim_time USING (time_id) LEFT JOIN dim_vehicle USING (vehicle_id)
LEFT JOIN dim_event_wide USING (event_id) LEFT JOIN dim_people_wide USING (people_id)
LEFT JOIN dim_lga_wide USING (lga_id) LEFT JOIN dim_road USING (road_id) LEFT JOIN latest USING (crash_id)""")


def _numbers_sql(name: str, module: ModuleType, keys: list[str]) -> str:
    member = f"concat_ws('; ', {', '.join(f"'{k}=' || coalesce({k}::VARCHAR, 'NULL')" for k in keys)})" if keys else "''"
    measures = f"* EXCLUDE ({', '.join(keys)})" if keys else "*"
    return f"""SELECT '{name}' AS report, member, measure, value
FROM (SELECT {member} AS member, COLUMNS({measures})::DOUBLE FROM ({getattr(module, f'{name.upper()}_SQL')}))
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE member)))"""


PUBLISH_REPORTS_SQL = "\nUNION ALL ".join(_numbers_sql(name, *source) for name, source in REPORTS.items())
