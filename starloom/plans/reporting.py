"""How reports arrive and change: crash histories, expected late deaths, likely crashes of unlinked deaths."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.columns import parse_time
from starloom.operators.keys import gather_records
from starloom.plans.revisions import CONTENT_COLUMNS, latest_reports
from starloom.plans.star import death_rows
from starloom.plans.star_sql import DEATHS_SQL, time_sql
from starloom.sources.raw import Extracts


def crash_report_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each crash's report with the period in which it was current.

    A report that repeats the one before it starts no version.
    """
    content = [c for c in CONTENT_COLUMNS if c != "crash_id"]
    reports = Window.partitionBy("crash_id").orderBy("loaded_at", "src_pos")
    changed = (Extracts(spark, source_dir).crashes.withColumn("__content", F.struct(*content))
               .withColumn("__same", F.col("__content").eqNullSafe(F.lag("__content").over(reports)))
               .filter(~F.col("__same")))
    following = F.lead("loaded_at").over(reports)
    # a version may lack an arrival time, so the last one is found by its place
    last = F.lead(F.lit(True)).over(reports).isNull()
    return changed.select("crash_id", F.row_number().over(reports).alias("version"),
                          F.col("loaded_at").alias("valid_from"), following.alias("valid_to"),
                          last.alias("is_current"), *content)


def christmas_daily_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean published crashes and deaths a day from 23 December to 3 January and outside, by year."""
    x = Extracts(spark, source_dir)
    days = (x.crash_days.select("date", "number_crashes", F.lit(None).cast("int").alias("number_fatalities"))
            .union(x.death_days.select("date", F.lit(None), "number_fatalities")))
    month, day = F.month("date"), F.dayofmonth("date")
    festive = ((month == 12) & (day >= 23)) | ((month == 1) & (day <= 3))
    return (days.groupBy(F.year("date").alias("year"), festive.alias("in_christmas"))
            .agg(F.avg("number_crashes").alias("crashes_per_day"), F.avg("number_fatalities").alias("deaths_per_day")))


def nowcast_recent_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths reported for each crash month, and how many to expect once late reports are in.

    Months reported long enough show by how much a month's deaths grow from one month of
    delay to the next; recent months get the growth that they still lack. All tables
    after the first count have at most a row for each pair of months.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int"))
    crash_month = F.col("year") * 12 + F.col("month") - 1
    counts = (death_rows(Extracts(spark, source_dir).fatalities)
              .groupBy(crash_month.alias("i"), (F.year(arrived) * 12 + F.month(arrived) - 1).alias("arrived"))
              .agg(F.count("*").alias("n")))
    latest = counts.agg(F.max("arrived")).scalar()
    late = counts.groupBy("i", F.greatest(F.col("arrived") - F.col("i"), F.lit(0)).alias("j")).agg(F.sum("n").alias("n"))
    months = late.groupBy("i").agg(F.sum("n").alias("reported_deaths")).withColumn("seen", latest - F.col("i"))
    so_far = F.sum("n").over(Window.partitionBy("i").orderBy("j"))
    triangle = (months.filter("seen >= 0").select("i", F.explode(F.sequence(F.lit(0), "seen")).alias("j"))
                .join(late, ["i", "j"], "left").fillna(0, ["n"]).withColumn("total", so_far))
    growth = (triangle.filter("j > 0").groupBy((F.col("j") - 1).alias("j"))
              .agg(F.sum("total").alias("after"), F.sum(F.col("total") - F.col("n")).alias("before"))
              .withColumn("growth", F.when(F.col("before") > 0, F.col("after") / F.col("before")).otherwise(1.0)))
    rest = Window.orderBy(F.col("j").desc())
    still = growth.select("j", F.product("growth").over(rest).alias("still"))
    return (months.withColumn("j", F.greatest("seen", F.lit(0))).join(still, "j", "left")
            .select(F.floor(F.col("i") / 12).cast("int").alias("year"), (F.col("i") % 12 + 1).cast("int").alias("month"),
                    "reported_deaths", (F.col("reported_deaths") * F.coalesce("still", F.lit(1.0))).alias("expected_deaths")))


# What a death and its crash agree in, besides the area's name.
AGREEING = ["state", "year", "month", "dayweek", "crash_type", "bus", "heavy_rigid", "articulated", "sa4_name"]


def link_orphan_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each death with an unknown crash number, the one crash that lacks a death and fits it.

    Crashes are counted by place and time before the join, so deaths meet counts and
    never each single crash.
    """
    x = Extracts(spark, source_dir)
    record = [c for c in x.fatalities.columns if c != "src_pos"]
    place = F.struct(*AGREEING, F.lower(F.trim("lga_name")).alias("area")).alias("place")
    known = x.crashes.select("crash_id").distinct()
    orphans = (x.fatalities.join(known, "crash_id", "left_anti").groupBy(*record).agg(F.min("src_pos").alias("src_pos"))
               .select("src_pos", "crash_id", place, parse_time("time").alias("at")))
    listed = gather_records(x.fatalities.select(*record), record).distinct().groupBy("crash_id").agg(F.count("*").alias("listed"))
    latest = latest_reports(x.crashes.select("src_pos", "loaded_at", "crash_id", "number_fatalities", "time",
                                             "lga_name", *AGREEING))
    lacking = (latest.join(listed, "crash_id", "left")
               .filter(F.col("number_fatalities") > F.coalesce("listed", F.lit(0)))
               .groupBy(place, parse_time("time").alias("at")).agg(F.count("*").alias("n"), F.min("crash_id").alias("id")))
    untimed = F.col("at").isNull()
    places = lacking.groupBy("place").agg(
        F.sum("n").alias("all_n"), F.min("id").alias("all_id"),
        F.sum(F.when(untimed, F.col("n"))).alias("untimed_n"), F.min(F.when(untimed, F.col("id"))).alias("untimed_id"))
    found = F.when(untimed, F.col("all_n")).otherwise(F.coalesce("n", F.lit(0)) + F.coalesce("untimed_n", F.lit(0)))
    one = F.when(untimed, F.col("all_id")).otherwise(F.coalesce("id", "untimed_id"))
    return (orphans.join(places, "place", "left").join(lacking, ["place", "at"], "left")
            .withColumn("candidates", F.coalesce(found, F.lit(0)))
            .select("src_pos", "crash_id", "candidates", F.when(F.col("candidates") == 1, one).alias("linked_crash_id")))


# -- the same results in DuckDB SQL ---------------------------------------------------

_CONTENT = ", ".join(c for c in CONTENT_COLUMNS if c != "crash_id")
CRASH_REPORT_HISTORY_SQL = f"""
WITH r AS (SELECT *, row({_CONTENT})::VARCHAR AS content,
                  lag(row({_CONTENT})::VARCHAR) OVER (PARTITION BY crash_id ORDER BY loaded_at, src_pos) AS before FROM crashes),
v AS (SELECT *, row_number() OVER w AS version, lead(loaded_at) OVER w AS valid_to, lead(src_pos) OVER w AS following
      FROM r WHERE content IS DISTINCT FROM before WINDOW w AS (PARTITION BY crash_id ORDER BY loaded_at, src_pos))
SELECT crash_id, version, loaded_at AS valid_from, valid_to, following IS NULL AS is_current, {_CONTENT} FROM v"""

CHRISTMAS_DAILY_RATE_SQL = """
WITH d AS (SELECT date, number_crashes, NULL AS number_fatalities FROM crash_days
           UNION ALL SELECT date, NULL, number_fatalities FROM death_days)
SELECT year(date), strftime(date, '%m%d') >= '1223' OR strftime(date, '%m%d') <= '0103',
       avg(number_crashes), avg(number_fatalities) FROM d GROUP BY 1, 2"""

NOWCAST_RECENT_DEATHS_SQL = f"""
WITH {DEATHS_SQL},
d AS (SELECT year * 12 + month - 1 AS i, year(loaded_at) * 12 + month(loaded_at) - 1 AS a FROM deaths),
c AS (SELECT i, greatest(a - i, 0) AS delay FROM d),
last AS (SELECT max(a) AS n FROM d),
steps AS (SELECT unnest(range((SELECT max(n) - min(i) + 1 FROM d, last))) AS j),
f AS (SELECT j, coalesce(count(*) FILTER (delay <= j + 1) / nullif(count(*) FILTER (delay <= j), 0), 1) AS f
      FROM steps, last JOIN c ON i + j + 1 <= n GROUP BY j)
SELECT CAST(i // 12 AS INTEGER), CAST(i % 12 + 1 AS INTEGER), count(*),
       count(*) * coalesce((SELECT product(f) FROM f, last WHERE j >= n - i), 1) FROM c GROUP BY i"""

LINK_ORPHAN_DEATHS_SQL = f"""
WITH distinct_deaths AS (SELECT min(src_pos) AS src_pos, * EXCLUDE (src_pos) FROM fatalities GROUP BY ALL),
latest AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY crash_id ORDER BY loaded_at DESC, src_pos DESC) = 1),
lacking AS (SELECT *, {time_sql('time')} AS t FROM latest l
            WHERE number_fatalities > (SELECT count(*) FROM distinct_deaths d WHERE d.crash_id = l.crash_id)),
orphans AS (SELECT *, {time_sql('time')} AS t FROM distinct_deaths WHERE crash_id NOT IN (SELECT crash_id FROM crashes))
SELECT o.src_pos, o.crash_id, count(l.crash_id), CASE WHEN count(l.crash_id) = 1 THEN min(l.crash_id) END
FROM orphans o LEFT JOIN lacking l ON {' AND '.join(f'o.{c} IS NOT DISTINCT FROM l.{c}' for c in AGREEING)}
  AND lower(trim(o.lga_name)) IS NOT DISTINCT FROM lower(trim(l.lga_name)) AND coalesce(o.t = l.t, true)
GROUP BY o.src_pos, o.crash_id"""
