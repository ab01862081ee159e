"""Trends and breakdowns of deaths straight from the fatality extract.

Deaths are fatality rows passing the sentinel rule, repeats included. Every job
aggregates first (partial aggregation before the shuffle) and applies windows and
self-joins only to the aggregated rows, whose number is bounded by the group keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import hour_of_day, parse_time, time_group
from starloom.operators.filters import first_broken_rule, trim_footer
from starloom.plans.star import SENTINEL_RULE, death_rows
from starloom.sources.raw import POPULATION_FOOTER_ROWS, Extracts


def _deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    return death_rows(Extracts(spark, source_dir).fatalities)


def state_year_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per state and year, with the previous year's deaths and the change.

    For the first year of the input there is no previous year, so both are NULL.
    """
    rejected = first_broken_rule(SENTINEL_RULE).isNotNull()
    # rejected rows count 0 deaths, but their years belong to the input
    counts = (Extracts(spark, source_dir).fatalities.groupBy("state", "year")
              .agg(F.count_if(~rejected).alias("deaths")))
    before = Window.partitionBy("state").orderBy("year").rangeBetween(-1, -1)
    first_year = F.min("year").over(Window.partitionBy())
    prev_deaths = F.when(F.col("year") != first_year, F.coalesce(F.sum("deaths").over(before), F.lit(0)))
    return (counts.withColumn("prev_deaths", prev_deaths)
            .withColumn("deaths_change", F.col("deaths") - F.col("prev_deaths")).filter("deaths > 0"))


def rolling_12_month_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly deaths per state with a rolling twelve-month total; empty months are 0.

    The calendar runs from the first to the last month holding any death. Each state's
    monthly counts become one map, from which the months of the calendar are read.
    """
    month_no = F.col("year") * 12 + F.col("month") - 1
    counts = (_deaths(spark, source_dir).groupBy("state", month_no.alias("m"))
              .agg(F.count(F.lit(1)).alias("deaths")))
    everywhere = Window.partitionBy()
    known = (counts.withColumns({"first": F.min("m").over(everywhere), "last": F.max("m").over(everywhere)})
             .groupBy("state", "first", "last")
             .agg(F.map_from_entries(F.collect_list(F.struct("m", "deaths"))).alias("known")))
    filled = (known.select("state", "known", F.explode(F.sequence("first", "last")).alias("m"))
              .select("state", "m", F.coalesce(F.try_element_at("known", F.col("m")), F.lit(0)).alias("deaths")))
    window = Window.partitionBy("state").orderBy("m").rangeBetween(-11, 0)
    return filled.select("state", (F.floor(F.col("m") / 12)).cast("int").alias("year"),
                         (F.col("m") % 12 + 1).cast("int").alias("month"), "deaths",
                         F.sum("deaths").over(window).cast("long").alias("rolling_12"))


def death_rate_by_lga(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Deaths per 100,000 residents of each populated area row for ``year``."""
    x = Extracts(spark, source_dir)
    pop = F.col(f"pop_{year}")
    areas = (trim_footer(x.population, POPULATION_FOOTER_ROWS)
             .filter(pop.isNotNull() & (pop > 0))
             .select("src_pos", "lga_code", "lga_name", pop.alias("pop")))
    deaths = (death_rows(x.fatalities).filter(F.col("year") == year)
              .groupBy("lga_name").agg(F.count(F.lit(1)).alias("deaths")))
    joined = areas.join(deaths, "lga_name", "left").withColumn(
        "deaths", F.coalesce("deaths", F.lit(0)).cast("long"))
    return joined.select("src_pos", "lga_code", "lga_name", "deaths",
                         (F.col("deaths") * 100000 / F.col("pop")).cast("double")
                         .alias("rate_per_100k"))


def top_lgas_by_state(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` areas with most deaths per state; ties share a rank and all stay."""
    counts = (_deaths(spark, source_dir).filter(F.col("lga_name").isNotNull())
              .groupBy("state", "lga_name").agg(F.count(F.lit(1)).alias("deaths")))
    rank = F.rank().over(Window.partitionBy("state").orderBy(F.col("deaths").desc()))
    return (counts.withColumn("lga_rank", rank.cast("int"))
            .filter(F.col("lga_rank") <= top))


def deaths_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths by weekday and hour for deaths with a valid time cell."""
    hour = hour_of_day(parse_time("time"))
    return (_deaths(spark, source_dir).select("dayweek", hour.alias("hour"))
            .filter(F.col("hour").isNotNull())
            .groupBy("dayweek", "hour").agg(F.count(F.lit(1)).alias("deaths")))


def deaths_rollup_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per (state, year), per state (level 1) and in total (level 2).

    One rollup pass gives all levels. A total of 0 is added to them, so that empty input
    has its total too.
    """
    rolled = (_deaths(spark, source_dir).rollup("state", "year")
              .agg(F.count(F.lit(1)).alias("deaths"), F.grouping_id().alias("gid")))
    level = F.bit_count("gid").cast("int").alias("grouping_level")
    nothing = spark.range(1).select(F.lit(2), F.lit(None), F.lit(None), F.lit(0))
    return (rolled.select(level, "state", "year", "deaths").union(nothing)
            .groupBy("grouping_level", "state", "year").agg(F.sum("deaths").alias("deaths")))


def road_user_share_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each road user's share of the year's deaths."""
    counts = (_deaths(spark, source_dir).groupBy("year", "road_user")
              .agg(F.count(F.lit(1)).alias("deaths")))
    year_total = F.sum("deaths").over(Window.partitionBy("year"))
    return counts.withColumn("share", (F.col("deaths") / year_total).cast("double"))


def severity_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes by type and number of deaths, from the latest report of each crash."""
    from starloom.plans.revisions import latest_reports
    latest = latest_reports(Extracts(spark, source_dir).crashes.select(
        "crash_id", "crash_type", "number_fatalities", "loaded_at", "src_pos"))
    return (latest.groupBy("crash_type", "number_fatalities")
            .agg(F.count(F.lit(1)).alias("crashes")))


def median_age_by_road_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact median age at death per road user.

    ``median`` keeps a count per distinct value, so its partial state is bounded by
    the number of distinct ages, not by the number of deaths.
    """
    ages = _deaths(spark, source_dir).filter(F.col("age").isNotNull() & (F.col("age") >= 0))
    return ages.groupBy("road_user").agg(
        F.count(F.lit(1)).alias("deaths_with_age"),
        F.median("age").cast("double").alias("median_age"))


def holiday_deaths_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per year in the Christmas period, the Easter period and outside both."""
    xmas = F.col("christmas").eqNullSafe("Yes")
    easter = F.col("easter").eqNullSafe("Yes")

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")
    return _deaths(spark, source_dir).groupBy("year").agg(
        n(xmas).alias("christmas_deaths"), n(easter).alias("easter_deaths"),
        n(~xmas & ~easter).alias("other_deaths"))


# -- the same results in DuckDB SQL ---------------------------------------------------

_DEATHS = """
WITH deaths AS (
  SELECT * FROM fatalities
  WHERE NOT (speed_limit IS NOT DISTINCT FROM '-9' OR age IS NOT DISTINCT FROM -9
             OR age_group IS NOT DISTINCT FROM '-9' OR road_user IS NOT DISTINCT FROM 'Unknown'
             OR sa4_name IS NOT DISTINCT FROM 'Unknown'))"""

STATE_YEAR_TREND_SQL = _DEATHS + """,
c AS (SELECT state, year, count(*) AS deaths FROM deaths GROUP BY ALL)
SELECT c.state, c.year, c.deaths,
       CASE WHEN c.year = (SELECT min(year) FROM fatalities) THEN NULL
            ELSE coalesce(p.deaths, 0) END AS prev_deaths,
       c.deaths - (CASE WHEN c.year = (SELECT min(year) FROM fatalities) THEN NULL
            ELSE coalesce(p.deaths, 0) END) AS deaths_change
FROM c LEFT JOIN c p ON c.state IS NOT DISTINCT FROM p.state AND p.year = c.year - 1"""

ROLLING_12_MONTH_DEATHS_SQL = _DEATHS + """,
c AS (SELECT state, year * 12 + month - 1 AS m, count(*) AS deaths FROM deaths GROUP BY ALL),
cal AS (SELECT unnest(range((SELECT min(m) FROM c), (SELECT max(m) FROM c) + 1)) AS m),
g AS (SELECT s.state, cal.m FROM (SELECT DISTINCT state FROM c) s, cal),
f AS (SELECT g.state, g.m, coalesce(c.deaths, 0) AS deaths
      FROM g LEFT JOIN c ON g.state IS NOT DISTINCT FROM c.state AND g.m = c.m)
SELECT state, CAST(m // 12 AS INTEGER) AS year, CAST(m % 12 + 1 AS INTEGER) AS month,
       CAST(deaths AS BIGINT) AS deaths,
       CAST(sum(deaths) OVER (PARTITION BY state ORDER BY m
                              RANGE BETWEEN 11 PRECEDING AND CURRENT ROW) AS BIGINT) AS rolling_12
FROM f"""

DEATH_RATE_BY_LGA_SQL = _DEATHS + """,
areas AS (
  SELECT * FROM population
  WHERE src_pos < (SELECT min(src_pos) FROM (SELECT src_pos FROM population
                                              ORDER BY src_pos DESC LIMIT 2))
    AND pop_2023 > 0),
d AS (SELECT lga_name, count(*) AS deaths FROM deaths WHERE year = 2023 GROUP BY 1)
SELECT a.src_pos, a.lga_code, a.lga_name, coalesce(d.deaths, 0) AS deaths,
       coalesce(d.deaths, 0) * 100000.0 / a.pop_2023 AS rate_per_100k
FROM areas a LEFT JOIN d ON a.lga_name = d.lga_name"""

TOP_LGAS_BY_STATE_SQL = _DEATHS + """,
c AS (SELECT state, lga_name, count(*) AS deaths FROM deaths WHERE lga_name IS NOT NULL GROUP BY ALL)
SELECT * FROM (
  SELECT state, lga_name, deaths,
         CAST(rank() OVER (PARTITION BY state ORDER BY deaths DESC) AS INTEGER) AS lga_rank FROM c)
WHERE lga_rank <= 5"""

ROAD_USER_SHARE_BY_YEAR_SQL = _DEATHS + """
SELECT year, road_user, count(*) AS deaths,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM deaths GROUP BY year, road_user"""

MEDIAN_AGE_BY_ROAD_USER_SQL = _DEATHS + """
SELECT road_user, count(*) AS deaths_with_age, CAST(median(age) AS DOUBLE) AS median_age
FROM deaths WHERE age >= 0 GROUP BY ALL"""

HOLIDAY_DEATHS_BY_YEAR_SQL = _DEATHS + """
SELECT year,
  CAST(sum(CASE WHEN christmas = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS christmas_deaths,
  CAST(sum(CASE WHEN easter = 'Yes' THEN 1 ELSE 0 END) AS BIGINT) AS easter_deaths,
  CAST(sum(CASE WHEN christmas IS DISTINCT FROM 'Yes' AND easter IS DISTINCT FROM 'Yes'
           THEN 1 ELSE 0 END) AS BIGINT) AS other_deaths
FROM deaths GROUP BY year"""

DEATHS_ROLLUP_STATE_YEAR_SQL = _DEATHS + """
SELECT 0 AS grouping_level, state, year, count(*) AS deaths FROM deaths GROUP BY state, year
UNION ALL
SELECT 1, state, NULL, count(*) FROM deaths GROUP BY state
UNION ALL
SELECT 2, NULL, NULL, count(*) FROM deaths"""

SEVERITY_DISTRIBUTION_SQL = """
WITH latest AS (
  SELECT crash_id, arg_max({'v': crash_type}, (loaded_at, src_pos)).v AS crash_type,
         arg_max({'v': number_fatalities}, (loaded_at, src_pos)).v AS number_fatalities
  FROM crashes GROUP BY crash_id)
SELECT crash_type, number_fatalities, count(*) AS crashes FROM latest GROUP BY ALL"""

_TIME_VALID = """regexp_full_match(time, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})')
   AND TRY_CAST(regexp_extract(time, '^([0-9]+):', 1) AS INTEGER) <= 23
   AND TRY_CAST(regexp_extract(time, ':([0-9]+):', 1) AS INTEGER) <= 59
   AND TRY_CAST(regexp_extract(time, ':([0-9]+)$', 1) AS INTEGER) <= 59"""

DEATHS_BY_WEEKDAY_HOUR_SQL = _DEATHS + f"""
SELECT dayweek, TRY_CAST(regexp_extract(time, '^([0-9]+):', 1) AS INTEGER) AS hour, count(*) AS deaths
FROM deaths WHERE {_TIME_VALID}
GROUP BY ALL"""


def crash_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crashes by weekday and part of the day, from the current report of each crash.

    The part of the day comes from the report's time cell ('Unknown' when the cell is
    not a valid time); each crash number counts once.
    """
    from starloom.plans.revisions import latest_reports
    latest = latest_reports(Extracts(spark, source_dir).crashes.select(
        "crash_id", "dayweek", "time", "loaded_at", "src_pos"))
    hour = hour_of_day(parse_time("time"))
    part = F.when(hour.isNull(), F.lit("Unknown")).otherwise(time_group(hour))
    return (latest.groupBy("dayweek", part.alias("day_part"))
            .agg(F.count(F.lit(1)).alias("crashes")))


CRASH_WEEKDAY_PROFILE_SQL = f"""
WITH latest AS (
  SELECT crash_id, arg_max({{'v': dayweek}}, (loaded_at, src_pos)).v AS dayweek,
         arg_max({{'v': time}}, (loaded_at, src_pos)).v AS time
  FROM crashes GROUP BY crash_id),
parts AS (
  SELECT dayweek,
         CASE WHEN NOT coalesce({_TIME_VALID.replace(chr(10), ' ')}, false) THEN 'Unknown'
              WHEN TRY_CAST(regexp_extract(time, '^([0-9]+):', 1) AS INTEGER) <= 5 THEN 'Early Morning'
              WHEN TRY_CAST(regexp_extract(time, '^([0-9]+):', 1) AS INTEGER) <= 11 THEN 'Morning'
              WHEN TRY_CAST(regexp_extract(time, '^([0-9]+):', 1) AS INTEGER) <= 17 THEN 'Afternoon'
              WHEN TRY_CAST(regexp_extract(time, '^([0-9]+):', 1) AS INTEGER) <= 20 THEN 'Evening'
              ELSE 'Night' END AS day_part
  FROM latest)
SELECT dayweek, day_part, count(*) AS crashes FROM parts GROUP BY ALL"""
