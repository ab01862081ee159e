"""The eight death-count reports over the wide star.

Each report inner-joins the fact to one dimension and counts fact rows, which are
deaths, although the output columns keep the name ``num_crashes``. Plans are a
broadcast join of the death rows to small dimensions, a partial aggregate, one small
shuffle on the group key and a sort of the few result rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import digits_only, speed_category
from starloom.operators.aggregates import count_by, count_flags
from starloom.plans.star import Star
from starloom.plans.star_sql import over_star


def _count_desc(rows: DataFrame, key: str, out: str | None = None) -> DataFrame:
    out = out or key
    return (count_by(rows, [F.col(key).alias(out)], "num_crashes")
            .orderBy(F.col("num_crashes").desc(), F.col(out).asc_nulls_last()))


def deaths_by_state_in(star: Star) -> DataFrame:
    """Deaths per state, largest first. NULL regions match NULL, so no death is lost."""
    return _count_desc(star.fact_rows(["location"], required=["location"]), "state")


def deaths_by_road_user_in(star: Star) -> DataFrame:
    """Deaths per road user, largest first."""
    return _count_desc(star.fact_rows(["people"], required=["people"]), "road_user")


def deaths_by_age_group_in(star: Star) -> DataFrame:
    """Deaths per age group, largest first."""
    return _count_desc(star.fact_rows(["people"], required=["people"]), "age_group")


def deaths_by_lga_in(star: Star) -> DataFrame:
    """Deaths per listed area, largest first; deaths in unlisted areas drop out."""
    return _count_desc(star.fact_rows(["lga"], required=["lga"]), "lga_name")


def deaths_by_hour_in(star: Star) -> DataFrame:
    """Deaths per hour of day for deaths with a valid time, in hour order."""
    rows = star.fact_rows(["time"], carry={"time": ["hour"]}, required=["time"])
    return (count_by(rows, [F.col("hour").alias("hour_of_day")], "num_crashes")
            .orderBy(F.col("hour_of_day").asc_nulls_last()))


def deaths_by_vehicle_in(star: Star) -> DataFrame:
    """One row: deaths in crashes with a bus, a heavy rigid and an articulated truck."""
    rows = star.fact_rows(["vehicle"], required=["vehicle"])
    return count_flags(rows, {"bus_crashes": "bus", "heavy_truck_crashes": "heavy_rigid",
                              "articulated_truck_crashes": "articulated"})


def deaths_by_holiday_in(star: Star) -> DataFrame:
    """One row: deaths in the Christmas period, the Easter period and either of them."""
    rows = star.fact_rows(["event"], carry={"event": ["festival"]}, required=["event"])
    return count_flags(rows, {"christmas_crashes": "christmas", "easter_crashes": "easter",
                              "festival_crashes": "festival"})


def deaths_by_speed_category_in(star: Star) -> DataFrame:
    """Deaths per speed category of all-digit zones, largest first."""
    rows = star.fact_rows(["road"], required=["road"]).filter(digits_only("speed_limit"))
    category = speed_category(F.col("speed_limit").try_cast("decimal(38,0)"))
    return (count_by(rows, [category.alias("speed_category")], "num_crashes")
            .orderBy(F.col("num_crashes").desc(), "speed_category"))


def deaths_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flagship report: deaths by state in the wide star built from ``source_dir``."""
    return deaths_by_state_in(Star.from_sources(spark, source_dir))


def deaths_by_road_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return deaths_by_road_user_in(Star.from_sources(spark, source_dir))


def deaths_by_age_group(spark: SparkSession, source_dir: str) -> DataFrame:
    return deaths_by_age_group_in(Star.from_sources(spark, source_dir))


def deaths_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    return deaths_by_lga_in(Star.from_sources(spark, source_dir))


def deaths_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return deaths_by_hour_in(Star.from_sources(spark, source_dir))


def deaths_by_vehicle(spark: SparkSession, source_dir: str) -> DataFrame:
    return deaths_by_vehicle_in(Star.from_sources(spark, source_dir))


def deaths_by_holiday(spark: SparkSession, source_dir: str) -> DataFrame:
    return deaths_by_holiday_in(Star.from_sources(spark, source_dir))


def deaths_by_speed_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return deaths_by_speed_category_in(Star.from_sources(spark, source_dir))


def _report_sql(dim: str, key: str, field: str, out: str) -> str:
    return over_star(f"""
SELECT d.{field} AS {out}, count(f.fact_id) AS num_crashes
FROM fact_wide f JOIN {dim} d ON f.{key} = d.{key}
GROUP BY d.{field} ORDER BY num_crashes DESC""")


DEATHS_BY_STATE_SQL = _report_sql("dim_location_wide", "location_id", "state", "state")
DEATHS_BY_ROAD_USER_SQL = _report_sql("dim_people_wide", "people_id", "road_user", "road_user")
DEATHS_BY_AGE_GROUP_SQL = _report_sql("dim_people_wide", "people_id", "age_group", "age_group")
DEATHS_BY_LGA_SQL = _report_sql("dim_lga_wide", "lga_id", "lga_name", "lga_name")
DEATHS_BY_HOUR_SQL = over_star("""
SELECT t.hour AS hour_of_day, count(f.fact_id) AS num_crashes
FROM fact_wide f JOIN dim_time t ON f.time_id = t.time_id
GROUP BY t.hour ORDER BY hour_of_day""")
DEATHS_BY_VEHICLE_SQL = over_star("""
SELECT CAST(sum(CASE WHEN v.bus = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS bus_crashes,
       CAST(sum(CASE WHEN v.heavy_rigid = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS heavy_truck_crashes,
       CAST(sum(CASE WHEN v.articulated = 'Yes' THEN 1 ELSE 0 END) AS BIGINT)
         AS articulated_truck_crashes
FROM fact_wide f JOIN dim_vehicle v ON f.vehicle_id = v.vehicle_id""")
DEATHS_BY_HOLIDAY_SQL = over_star("""
SELECT CAST(sum(CASE WHEN e.christmas = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS christmas_crashes,
       CAST(sum(CASE WHEN e.easter = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS easter_crashes,
       CAST(sum(CASE WHEN e.festival = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS festival_crashes
FROM fact_wide f JOIN dim_event_wide e ON f.event_id = e.event_id""")
DEATHS_BY_SPEED_CATEGORY_SQL = over_star("""
SELECT CASE WHEN CAST(r.speed_zone AS DECIMAL(38,0)) < 40 THEN 'Slow'
            WHEN CAST(r.speed_zone AS DECIMAL(38,0)) BETWEEN 40 AND 80 THEN 'Medium'
            WHEN CAST(r.speed_zone AS DECIMAL(38,0)) > 80 THEN 'Fast'
            ELSE 'Unknown' END AS speed_category,
       count(f.fact_id) AS num_crashes
FROM fact_wide f JOIN dim_road r ON f.road_id = r.road_id
WHERE regexp_full_match(r.speed_zone, '[0-9]+')
GROUP BY 1 ORDER BY num_crashes DESC""")
