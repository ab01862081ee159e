"""Audits of the raw extracts: orphans, repeats, unmatched names, arrival lags,
time-cell spellings and a monthly reconciliation of published daily counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import month_number, parse_time
from starloom.operators.keys import gather_records
from starloom.operators.materialize import SmallTable
from starloom.plans.dimensions import area_rows
from starloom.sources.raw import FATALITY_COLUMNS, Extracts


def orphan_fatality_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths whose crash number has no row in the crash extract.

    The orphan numbers are found on distinct values first (partial aggregation on
    both sides), so a crash number with very many rows is one value in that join; the
    death rows are then kept by a semi join with the orphan numbers, broadcast when
    their count allows.
    """
    x = Extracts(spark, source_dir)
    orphans = (x.fatalities.select("crash_id").distinct()
               .join(x.crashes.select("crash_id").distinct(), "crash_id", "left_anti"))
    return (x.fatalities.select("src_pos", "crash_id", "year", "state")
            .join(SmallTable(orphans).for_join(), "crash_id", "left_semi")
            .select("src_pos", "crash_id", "year", "state"))


def duplicate_fatality_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of fatality rows equal in every column except ``src_pos``."""
    fatalities = Extracts(spark, source_dir).fatalities
    cols = [c for c in fatalities.columns if c != "src_pos"]
    return (gather_records(fatalities, cols).groupBy(*cols)
            .agg(F.min("src_pos").alias("first_src_pos"), F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2)
            .select("first_src_pos", "crash_id", "copies"))


def _near(name: str) -> F.Column:
    return F.lower(F.regexp_replace(F.col(name), r"^\s+|\s+$", ""))


def unmatched_lga_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area names of crash or fatality rows that match no listed area exactly.

    ``near_match`` tells whether the name matches after trimming outer white space
    and ignoring case, the usual cause of a miss.
    """
    x = Extracts(spark, source_dir)
    names = area_rows(x.dwellings).select("lga_name").distinct()

    def used(df: DataFrame, out: str) -> DataFrame:
        return (df.filter(F.col("lga_name").isNotNull()).groupBy("lga_name")
                .agg(F.count(F.lit(1)).alias(out)))
    counts = (used(x.crashes, "crash_rows").join(used(x.fatalities, "fatality_rows"),
                                                 "lga_name", "full")
              .join(names, "lga_name", "left_anti"))
    near = names.select(_near("lga_name").alias("__near")).distinct().withColumn("near_match",
                                                                                F.lit(True))
    return (counts.join(near, _near("lga_name") == F.col("__near"), "left")
            .select("lga_name",
                    F.coalesce("crash_rows", F.lit(0)).cast("long").alias("crash_rows"),
                    F.coalesce("fatality_rows", F.lit(0)).cast("long").alias("fatality_rows"),
                    F.coalesce("near_match", F.lit(False)).alias("near_match")))


def arrival_lag_by_year(spark: SparkSession, source_dir: str, late_days: int = 180) -> DataFrame:
    """Per crash year: death rows, rows arriving over ``late_days`` after the crash
    month ended, and the longest delay in days."""
    fatalities = Extracts(spark, source_dir).fatalities
    month_end = F.last_day(F.make_date("year", "month", F.lit(1)))
    # UTC calendar date of the arrival instant, whatever the session time zone.
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    lag = F.datediff(arrived, month_end)
    return (fatalities.select("year", lag.alias("lag_days")).groupBy("year").agg(
        F.count(F.lit(1)).alias("death_rows"),
        F.sum(F.when(F.col("lag_days") > late_days, 1).otherwise(0)).cast("long").alias("late_rows"),
        F.max("lag_days").cast("int").alias("max_lag_days")))


def time_cell_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of valid time cells, of each invalid spelling, and of empty cells."""
    cells = Extracts(spark, source_dir).fatalities.select("time")
    valid = parse_time("time").isNotNull()
    return (cells.select(F.when(valid, F.lit(None)).otherwise(F.col("time")).alias("cell_value"),
                         valid.alias("is_valid"))
            .groupBy("cell_value", "is_valid").agg(F.count(F.lit(1)).alias("row_count")))


def reconcile_daily_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Published daily counts per month next to crashes and deaths counted in the extracts.

    Counted deaths treat rows equal in every column but ``src_pos`` as one death.
    """
    x = Extracts(spark, source_dir)

    def published(df: DataFrame, count_col: str, out: str) -> DataFrame:
        return (df.groupBy("year", month_number("month").alias("month"))
                .agg(F.sum(count_col).cast("long").alias(out)))
    months = published(x.crash_days, "number_crashes", "published_crashes")
    deaths_pub = published(x.death_days, "number_fatalities", "published_deaths")
    crashes = (x.crashes.groupBy("year", "month")
               .agg(F.count_distinct("crash_id").alias("counted_crashes")))
    death_cols = [c for c in x.fatalities.columns if c != "src_pos"]
    deaths = (gather_records(x.fatalities.select(*death_cols), death_cols).distinct().groupBy("year", "month")
              .agg(F.count(F.lit(1)).alias("counted_deaths")))
    on = ["year", "month"]
    return (months.join(deaths_pub, on, "left").join(crashes, on, "left")
            .join(deaths, on, "left")
            .select("year", "month", "published_crashes",
                    F.coalesce("counted_crashes", F.lit(0)).cast("long").alias("counted_crashes"),
                    "published_deaths",
                    F.coalesce("counted_deaths", F.lit(0)).cast("long").alias("counted_deaths")))


ORPHAN_FATALITY_ROWS_SQL = """
SELECT src_pos, crash_id, year, state FROM fatalities f
WHERE NOT EXISTS (SELECT 1 FROM crashes c WHERE c.crash_id = f.crash_id)"""

_RECORD = ", ".join(c for c, _ in FATALITY_COLUMNS if c != "src_pos")
DUPLICATE_FATALITY_ROWS_SQL = f"""
SELECT min(src_pos) AS first_src_pos, crash_id, count(*) AS copies
FROM fatalities GROUP BY {_RECORD} HAVING count(*) >= 2"""

UNMATCHED_LGA_NAMES_SQL = """
WITH names AS (
  SELECT lga_name FROM dwellings
  WHERE src_pos < (SELECT min(src_pos) FROM (SELECT src_pos FROM dwellings
                                              ORDER BY src_pos DESC LIMIT 5))),
c AS (SELECT lga_name, count(*) AS n FROM crashes WHERE lga_name IS NOT NULL GROUP BY 1),
f AS (SELECT lga_name, count(*) AS n FROM fatalities WHERE lga_name IS NOT NULL GROUP BY 1),
u AS (SELECT coalesce(c.lga_name, f.lga_name) AS lga_name, coalesce(c.n, 0) AS crash_rows,
             coalesce(f.n, 0) AS fatality_rows
      FROM c FULL JOIN f ON c.lga_name = f.lga_name)
SELECT u.lga_name, u.crash_rows, u.fatality_rows,
       EXISTS (SELECT 1 FROM names n WHERE lower(regexp_replace(n.lga_name, '^\\s+|\\s+$', '', 'g'))
                                        = lower(regexp_replace(u.lga_name, '^\\s+|\\s+$', '', 'g')))
         AS near_match
FROM u WHERE u.lga_name NOT IN (SELECT lga_name FROM names)"""

ARRIVAL_LAG_BY_YEAR_SQL = """
WITH l AS (SELECT year, date_diff('day', last_day(make_date(year, month, 1)),
                                  CAST(loaded_at AS DATE)) AS lag_days FROM fatalities)
SELECT year, count(*) AS death_rows,
       CAST(sum(CASE WHEN lag_days > 180 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l GROUP BY year"""

TIME_CELL_AUDIT_SQL = """
WITH v AS (
  SELECT time, coalesce(regexp_full_match(time, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})')
    AND TRY_CAST(regexp_extract(time, '^([0-9]+):', 1) AS INTEGER) <= 23
    AND TRY_CAST(regexp_extract(time, ':([0-9]+):', 1) AS INTEGER) <= 59
    AND TRY_CAST(regexp_extract(time, ':([0-9]+)$', 1) AS INTEGER) <= 59, false) AS is_valid
  FROM fatalities)
SELECT CASE WHEN is_valid THEN NULL ELSE time END AS cell_value, is_valid, count(*) AS row_count
FROM v GROUP BY ALL"""

_MONTH = """CASE month WHEN 'Jan' THEN 1 WHEN 'Feb' THEN 2 WHEN 'Mar' THEN 3 WHEN 'Apr' THEN 4
  WHEN 'May' THEN 5 WHEN 'Jun' THEN 6 WHEN 'Jul' THEN 7 WHEN 'Aug' THEN 8 WHEN 'Sep' THEN 9
  WHEN 'Oct' THEN 10 WHEN 'Nov' THEN 11 WHEN 'Dec' THEN 12 END"""

RECONCILE_DAILY_COUNTS_SQL = f"""
WITH pc AS (SELECT year, {_MONTH} AS month, CAST(sum(number_crashes) AS BIGINT) AS published_crashes
            FROM crash_days GROUP BY ALL),
pd AS (SELECT year, {_MONTH} AS month, CAST(sum(number_fatalities) AS BIGINT) AS published_deaths
       FROM death_days GROUP BY ALL),
cc AS (SELECT year, month, count(DISTINCT crash_id) AS n FROM crashes GROUP BY ALL),
cd AS (SELECT year, month, count(*) AS n
       FROM (SELECT DISTINCT * EXCLUDE (src_pos) FROM fatalities) GROUP BY ALL)
SELECT pc.year, pc.month, pc.published_crashes, coalesce(cc.n, 0) AS counted_crashes,
       pd.published_deaths, coalesce(cd.n, 0) AS counted_deaths
FROM pc
LEFT JOIN pd ON pc.year = pd.year AND pc.month IS NOT DISTINCT FROM pd.month
LEFT JOIN cc ON pc.year = cc.year AND pc.month = cc.month
LEFT JOIN cd ON pc.year = cd.year AND pc.month = cd.month"""
