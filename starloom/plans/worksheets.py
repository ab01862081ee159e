"""The nine worksheet tables: distinct crashes per group of attributes.

A worksheet counts the crash table's own key across the fact, so a crash with three
deaths counts once per group it reaches, and only crash numbers present in the crash
extract count. Plans deduplicate (group, crash_id) pairs before the semi join with the
crash numbers, so the shuffle on crash_id moves pairs, not deaths; a hot group is
spread over many tasks because pairs are shuffled on the crash number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import speed_category, to_int
from starloom.operators.aggregates import count_entities, sum_at_grain
from starloom.operators.filters import exclude_members, keep_groups
from starloom.plans.star import Star
from starloom.plans.star_sql import over_star, over_star_with

# Offshore pseudo-areas left out of the hotspot table (the ACT one stays).
OFFSHORE_AREAS = [f"Migratory - Offshore - Shipping ({state})"
                  for state in ("NSW", "NT", "Qld", "SA", "Tas.", "Vic.", "WA")]
HOTSPOT_MIN_CRASHES = 70


def _crash_numbers(star: Star) -> DataFrame:
    return star.crash_numbers()


def _crashes(star: Star, rows: DataFrame, keys: list[str]) -> DataFrame:
    return count_entities(rows, keys, "crash_id", "crash_count", _crash_numbers(star))


def crashes_by_age_gender_in(star: Star) -> DataFrame:
    """Distinct crashes by age group and gender of those killed, known values only."""
    rows = (exclude_members(star.fact_rows(["people"], required=["people"]),
                            "age_group", [None, "-9"])
            .filter(F.col("gender").isin("Female", "Male")))
    return _crashes(star, rows, ["age_group", "gender"])


def crashes_by_road_user_in(star: Star) -> DataFrame:
    """Distinct crashes by road user killed, without unknown or other users."""
    rows = exclude_members(star.fact_rows(["people"], required=["people"]),
                           "road_user", [None, "Other/-9", "Unknown"])
    return _crashes(star, rows, ["road_user"])


def crashes_by_state_remoteness_in(star: Star) -> DataFrame:
    """Distinct crashes by state and remoteness class."""
    rows = (star.fact_rows(["location"], required=["location"])
            .filter(F.col("state").isNotNull()))
    rows = exclude_members(rows, "remoteness_area", [None, "Unknown"])
    return _crashes(star, rows, ["state", "remoteness_area"])


def crash_hotspot_lgas_in(star: Star, minimum: int = HOTSPOT_MIN_CRASHES) -> DataFrame:
    """Areas with at least ``minimum`` distinct crashes, with dwellings and population.

    Dwellings and population are summed once per area row that has a death, however
    many deaths it has.
    """
    rows = star.fact_rows(["lga"], carry={"lga": ["lga_size", "population"]},
                          required=["lga"])
    rows = exclude_members(rows, "lga_name", [None, *OFFSHORE_AREAS])
    counted = keep_groups(_crashes(star, rows, ["lga_name"]), "crash_count", minimum)
    sums = sum_at_grain(rows, ["lga_name"], "lga_id",
                        {"dwellings": "lga_size", "population": "population"})
    return (counted.join(sums, "lga_name")
            .select("lga_name", "crash_count", F.col("dwellings").cast("long"),
                    F.col("population").cast("double")))


def crashes_by_hour_in(star: Star) -> DataFrame:
    """Distinct crashes by hour of day of their deaths."""
    rows = (star.fact_rows(["time"], carry={"time": ["hour"]}, required=["time"])
            .filter(F.col("hour").between(0, 23))
            .withColumnRenamed("hour", "hour_of_day"))
    return _crashes(star, rows, ["hour_of_day"])


def crashes_by_vehicle_mix_in(star: Star) -> DataFrame:
    """Distinct crashes with exactly one heavy vehicle kind involved, or all three."""
    flags = ["articulated", "bus", "heavy_rigid"]
    rows = star.fact_rows(["vehicle"], required=["vehicle"])
    for flag in flags:
        rows = rows.filter(F.col(flag).isin("Yes", "No"))
    yes = sum(F.when(F.col(f) == "Yes", 1).otherwise(0) for f in flags)
    rows = rows.filter(yes.isin(1, 3))
    return _crashes(star, rows, flags)


def crashes_by_holiday_in(star: Star) -> DataFrame:
    """Distinct crashes by Christmas, Easter and festival flags."""
    rows = (star.fact_rows(["event"], carry={"event": ["festival"]}, required=["event"])
            .filter(F.col("festival").isNotNull()))
    return _crashes(star, rows, ["christmas", "easter", "festival"])


def christmas_crashes_and_dates_in(star: Star) -> DataFrame:
    """Distinct crashes and distinct date-dimension rows in and out of Christmas."""
    rows = (star.fact_rows(["event", "date"], carry={"event": ["festival"]},
                           required=["event", "date"])
            .filter(F.col("festival").isNotNull()))
    crashes = _crashes(star, rows, ["christmas"])
    dates = rows.groupBy("christmas").agg(F.count_distinct("date_id").alias("date_count"))
    return crashes.join(dates, "christmas").select("christmas", "crash_count", "date_count")


def crashes_by_speed_road_type_in(star: Star) -> DataFrame:
    """Distinct crashes by speed category and road type, known values only."""
    rows = star.fact_rows(["road"], required=["road"])
    rows = exclude_members(rows, "road_type", [None, "Undetermined"])
    rows = exclude_members(rows, "speed_limit", [None, "-9", "<40"])
    rows = rows.withColumn("speed_category", speed_category(to_int("speed_limit")))
    return _crashes(star, rows, ["speed_category", "road_type"])


def crashes_by_age_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    return crashes_by_age_gender_in(Star.from_sources(spark, source_dir))


def crashes_by_road_user(spark: SparkSession, source_dir: str) -> DataFrame:
    return crashes_by_road_user_in(Star.from_sources(spark, source_dir))


def crashes_by_state_remoteness(spark: SparkSession, source_dir: str) -> DataFrame:
    return crashes_by_state_remoteness_in(Star.from_sources(spark, source_dir))


def crash_hotspot_lgas(spark: SparkSession, source_dir: str) -> DataFrame:
    return crash_hotspot_lgas_in(Star.from_sources(spark, source_dir))


def crashes_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return crashes_by_hour_in(Star.from_sources(spark, source_dir))


def crashes_by_vehicle_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return crashes_by_vehicle_mix_in(Star.from_sources(spark, source_dir))


def crashes_by_holiday(spark: SparkSession, source_dir: str) -> DataFrame:
    return crashes_by_holiday_in(Star.from_sources(spark, source_dir))


def christmas_crashes_and_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return christmas_crashes_and_dates_in(Star.from_sources(spark, source_dir))


def crashes_by_speed_road_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return crashes_by_speed_road_type_in(Star.from_sources(spark, source_dir))


def _worksheet_sql(dim: str, key: str, fields: str, where: str) -> str:
    return over_star(f"""
SELECT {fields}, count(DISTINCT CASE WHEN f.crash_id IN (SELECT crash_id FROM crashes)
                                    THEN f.crash_id END) AS crash_count
FROM fact_wide f JOIN {dim} d ON f.{key} = d.{key}
WHERE {where}
GROUP BY ALL""")


CRASHES_BY_AGE_GENDER_SQL = _worksheet_sql(
    "dim_people_wide", "people_id", "d.age_group, d.gender",
    "d.age_group IS NOT NULL AND d.age_group <> '-9' AND d.gender IN ('Female', 'Male')")
CRASHES_BY_ROAD_USER_SQL = _worksheet_sql(
    "dim_people_wide", "people_id", "d.road_user",
    "d.road_user IS NOT NULL AND d.road_user NOT IN ('Other/-9', 'Unknown')")
CRASHES_BY_STATE_REMOTENESS_SQL = _worksheet_sql(
    "dim_location_wide", "location_id", "d.state, d.remoteness_area",
    "d.state IS NOT NULL AND d.remoteness_area IS NOT NULL AND d.remoteness_area <> 'Unknown'")
CRASHES_BY_HOUR_SQL = _worksheet_sql(
    "dim_time", "time_id", "d.hour AS hour_of_day", "d.hour BETWEEN 0 AND 23")
CRASHES_BY_VEHICLE_MIX_SQL = _worksheet_sql(
    "dim_vehicle", "vehicle_id", "d.articulated, d.bus, d.heavy_rigid",
    """d.articulated IN ('Yes', 'No') AND d.bus IN ('Yes', 'No') AND d.heavy_rigid IN ('Yes', 'No')
       AND (CASE WHEN d.articulated = 'Yes' THEN 1 ELSE 0 END
            + CASE WHEN d.bus = 'Yes' THEN 1 ELSE 0 END
            + CASE WHEN d.heavy_rigid = 'Yes' THEN 1 ELSE 0 END) IN (1, 3)""")
CRASHES_BY_HOLIDAY_SQL = _worksheet_sql(
    "dim_event_wide", "event_id", "d.christmas, d.easter, d.festival", "d.festival IS NOT NULL")
CRASHES_BY_SPEED_ROAD_TYPE_SQL = _worksheet_sql(
    "dim_road", "road_id",
    """CASE WHEN TRY_CAST(d.speed_zone AS INTEGER) < 40 THEN 'Slow'
            WHEN TRY_CAST(d.speed_zone AS INTEGER) BETWEEN 40 AND 80 THEN 'Medium'
            WHEN TRY_CAST(d.speed_zone AS INTEGER) > 80 THEN 'Fast'
            ELSE 'Unknown' END AS speed_category, d.road_type""",
    """d.road_type IS NOT NULL AND d.road_type <> 'Undetermined'
       AND d.speed_zone IS NOT NULL AND d.speed_zone NOT IN ('-9', '<40')""")
CHRISTMAS_CRASHES_AND_DATES_SQL = over_star("""
SELECT e.christmas,
       count(DISTINCT CASE WHEN f.crash_id IN (SELECT crash_id FROM crashes) THEN f.crash_id END)
         AS crash_count,
       count(DISTINCT f.date_id) AS date_count
FROM fact_wide f JOIN dim_event_wide e ON f.event_id = e.event_id
WHERE f.date_id IS NOT NULL AND e.festival IS NOT NULL
GROUP BY e.christmas""")
CRASH_HOTSPOT_LGAS_SQL = over_star_with("""
hot AS (
  SELECT g.lga_name,
         count(DISTINCT CASE WHEN f.crash_id IN (SELECT crash_id FROM crashes)
                        THEN f.crash_id END) AS crash_count
  FROM fact_wide f JOIN dim_lga_wide g ON f.lga_id = g.lga_id
  WHERE g.lga_name NOT IN ('Migratory - Offshore - Shipping (NSW)',
    'Migratory - Offshore - Shipping (NT)', 'Migratory - Offshore - Shipping (Qld)',
    'Migratory - Offshore - Shipping (SA)', 'Migratory - Offshore - Shipping (Tas.)',
    'Migratory - Offshore - Shipping (Vic.)', 'Migratory - Offshore - Shipping (WA)')
  GROUP BY g.lga_name
), used AS (
  SELECT DISTINCT g.lga_id, g.lga_name, g.lga_size, g.population
  FROM fact_wide f JOIN dim_lga_wide g ON f.lga_id = g.lga_id
), sums AS (
  SELECT lga_name, CAST(sum(lga_size) AS BIGINT) AS dwellings, sum(population) AS population
  FROM used GROUP BY lga_name
)
SELECT h.lga_name, h.crash_count, s.dwellings, s.population
FROM hot h JOIN sums s ON h.lga_name = s.lga_name
WHERE h.crash_count >= 70""")
