"""Star tables as jobs over a source folder: each dimension, both facts, the daily
series, the dwellings lookup and the audit of rejected deaths; and whole star builds
that write every table.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import month_number, weekday_number
from starloom.operators.filters import first_broken_rule
from starloom.operators.joins import lookup_value, resolve_keys
from starloom.operators.keys import align_by_position
from starloom.operators.materialize import SmallTable
from starloom.plans import dimensions as D
from starloom.plans.star import DIMENSION_TABLES, SENTINEL_RULE, Star
from starloom.plans.star_sql import over_star, over_star_with
from starloom.session import shared_dir
from starloom.sources.raw import Extracts


def _x(spark: SparkSession, source_dir: str) -> Extracts:
    return Extracts(spark, source_dir)


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension of the narrow star."""
    return D.dim_date(_x(spark, source_dir).crashes)


def date_dimension_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date dimension of the wide star, with weekday/weekend and weekday number."""
    return D.dim_date_wide(_x(spark, source_dir).crashes)


def time_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension: valid times of day with hour and day part."""
    return D.dim_time(_x(spark, source_dir).fatalities)


def location_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension of the narrow star."""
    return D.dim_location(_x(spark, source_dir).crashes)


def location_dimension_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension of the wide star, with remoteness class."""
    return D.dim_location_wide(_x(spark, source_dir).crashes)


def vehicle_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vehicle involvement dimension."""
    return D.dim_vehicle(_x(spark, source_dir).crashes)


def event_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holiday-period dimension of the narrow star."""
    return D.dim_event(_x(spark, source_dir).crashes)


def event_dimension_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Holiday-period dimension of the wide star, with the festival flag."""
    return D.dim_event_wide(_x(spark, source_dir).crashes)


def people_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """People dimension of the narrow star."""
    return D.dim_people(_x(spark, source_dir).fatalities)


def people_dimension_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """People dimension of the wide star, with age and road user."""
    return D.dim_people_wide(_x(spark, source_dir).fatalities)


def crash_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crash dimension: distinct crash number, type and death count."""
    return D.dim_crash(_x(spark, source_dir).crashes)


def lga_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area dimension: data rows of the dwelling report in file order."""
    return D.dim_lga(_x(spark, source_dir).dwellings)


def lga_dimension_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area dimension with area code and 2023 population."""
    x = _x(spark, source_dir)
    return D.dim_lga_wide(x.dwellings, x.population)


def speed_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Speed-zone dimension of the narrow star."""
    return D.dim_speed(_x(spark, source_dir).crashes)


def road_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Road dimension of the wide star: speed zone and road type."""
    return D.dim_road(_x(spark, source_dir).crashes)


def crash_dwellings_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every crash report with the dwelling count of its area (last listing wins)."""
    x = _x(spark, source_dir)
    areas = D.area_rows(x.dwellings)
    return (lookup_value(x.crashes.select("src_pos", "crash_id", "lga_name"), areas,
                         "lga_name", ["dwellings"])
            .select("src_pos", "crash_id", "lga_name", "dwellings"))


def rejected_fatalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths kept out of the fact by the sentinel rule, with the first rule broken."""
    reason = first_broken_rule(SENTINEL_RULE)
    return (_x(spark, source_dir).fatalities
            .select("src_pos", "crash_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published daily crash and death counts side by side, paired by row position.

    Adds the weekday number and the date-dimension key of (year, month, weekday).
    """
    x = _x(spark, source_dir)
    days = align_by_position(x.crash_days, x.death_days, ["number_fatalities"])
    days = days.withColumn("month_no", month_number("month"))
    dates = SmallTable(D.dim_date(x.crashes)).for_join()   # broadcast only if counted small
    keyed = resolve_keys(days, dates,
                         ["year", "month_no", "dayweek"], "date_id",
                         dim_on=["year", "month", "dayweek"])
    return keyed.select("date", "number_crashes", "number_fatalities",
                        weekday_number("dayweek").alias("weekday_num"), "date_id")


# -- whole star builds ----------------------------------------------------------------

def star_folder(spark: SparkSession, source_dir: str, kind: str) -> str:
    """Fixed output folder of a star built from ``source_dir``, in the shared folder.

    The folder depends only on the source, so a rerun replaces the earlier output.
    """
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/starloom/stars/{kind}-{digest}"


def write_star(star: Star, out_dir: str) -> DataFrame:
    """Write the star's dimensions, then its fact, as Parquet tables under ``out_dir``.

    Each table is written whole with overwrite, so a rerun replaces it and never
    appends. The dimensions written are the materialised ones the fact is keyed
    against; the fact is returned read back from its folder.
    """
    spark = star.extracts.spark
    for name in DIMENSION_TABLES[star.kind]:
        star.dimension(name).write.mode("overwrite").parquet(f"{out_dir}/dim_{name}")
    fact_path = f"{out_dir}/fact"
    star.fact().write.mode("overwrite").parquet(fact_path)
    return spark.read.parquet(fact_path)


def build_narrow_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the narrow star; returns its fact table."""
    star = Star.from_sources(spark, source_dir, "narrow")
    return write_star(star, star_folder(spark, source_dir, "narrow"))


def build_wide_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build and write the wide star; returns its fact table."""
    star = Star.from_sources(spark, source_dir, "wide")
    return write_star(star, star_folder(spark, source_dir, "wide"))


def fact_fatalities(spark: SparkSession, source_dir: str) -> DataFrame:
    """The narrow fact table, built in memory from the raw extracts."""
    return Star.from_sources(spark, source_dir, "narrow").fact()


def fact_fatalities_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide fact table (road key in place of speed key)."""
    return Star.from_sources(spark, source_dir, "wide").fact()


# -- the same tables in DuckDB SQL ----------------------------------------------------

DIM_DATE_SQL = over_star("SELECT * FROM dim_date")
DIM_DATE_WIDE_SQL = over_star("SELECT * FROM dim_date_wide")
DIM_TIME_SQL = over_star("SELECT * FROM dim_time")
DIM_LOCATION_SQL = over_star("SELECT * FROM dim_location")
DIM_LOCATION_WIDE_SQL = over_star("SELECT * FROM dim_location_wide")
DIM_VEHICLE_SQL = over_star("SELECT * FROM dim_vehicle")
DIM_EVENT_SQL = over_star("SELECT * FROM dim_event")
DIM_EVENT_WIDE_SQL = over_star("SELECT * FROM dim_event_wide")
DIM_PEOPLE_SQL = over_star("SELECT * FROM dim_people")
DIM_PEOPLE_WIDE_SQL = over_star("SELECT * FROM dim_people_wide")
DIM_CRASH_SQL = over_star("SELECT * FROM dim_crash")
DIM_LGA_SQL = over_star("SELECT * FROM dim_lga")
DIM_LGA_WIDE_SQL = over_star("SELECT * FROM dim_lga_wide")
DIM_SPEED_SQL = over_star("SELECT * FROM dim_speed")
DIM_ROAD_SQL = over_star("SELECT * FROM dim_road")
FACT_FATALITIES_SQL = over_star("SELECT * FROM fact")
FACT_FATALITIES_WIDE_SQL = over_star("SELECT * FROM fact_wide")
CRASH_DWELLINGS_LOOKUP_SQL = over_star("""
SELECT c.src_pos, c.crash_id, c.lga_name, l.dwellings
FROM crashes c
LEFT JOIN (SELECT lga_name, arg_max({'v': lga_size}, lga_id).v AS dwellings FROM dim_lga GROUP BY lga_name) l
  ON c.lga_name = l.lga_name""")
REJECTED_FATALITIES_SQL = """
SELECT * FROM (
  SELECT src_pos, crash_id,
         CASE WHEN speed_limit = '-9' THEN 'speed_limit' WHEN age = -9 THEN 'age'
              WHEN age_group = '-9' THEN 'age_group' WHEN road_user = 'Unknown' THEN 'road_user'
              WHEN sa4_name = 'Unknown' THEN 'sa4_name' END AS reason
  FROM fatalities)
WHERE reason IS NOT NULL"""
DAILY_COUNTS_SQL = over_star_with("""
c AS (SELECT *, row_number() OVER (ORDER BY src_pos) AS rn FROM crash_days),
  d AS (SELECT number_fatalities, row_number() OVER (ORDER BY src_pos) AS rn FROM death_days)
SELECT c.date, c.number_crashes, d.number_fatalities,
       CAST(CASE c.dayweek WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2 WHEN 'Wednesday' THEN 3
            WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5 WHEN 'Saturday' THEN 6
            WHEN 'Sunday' THEN 7 END AS INTEGER) AS weekday_num,
       dd.date_id
FROM c LEFT JOIN d ON c.rn = d.rn
LEFT JOIN dim_date dd ON dd.year = c.year AND dd.dayweek = c.dayweek
  AND dd.month = CASE c.month WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3
     WHEN 'Apr' THEN 4 WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8
     WHEN 'Sep' THEN 9 WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END""")
