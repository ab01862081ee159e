"""Monthly deaths ahead and behind: forecasts, lasting changes of level, and what chance alone explains.

Deaths are counted by state and month first. Everything after that works on these counts,
whose number depends on the length of the calendar and not on the number of deaths.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.filters import trim_footer
from starloom.operators.materialize import materialize
from starloom.plans.areas import STATES
from starloom.plans.star import death_rows
from starloom.session import ship_package
from starloom.sources.raw import POPULATION_FOOTER_ROWS, POPULATION_YEARS, Extracts

LEVEL_MONTHS = 36
# A normal distribution's limits of the middle 80 %, for when there are no past errors.
NORMAL_80 = 1.2816
MIN_SEGMENT = 12
DRAWS = 20_000


def monthly_deaths(deaths: DataFrame) -> DataFrame:
    """(state, m, deaths, first, last) for all months from the first to the last death anywhere.

    m counts months from year 0. Months without deaths have 0.
    """
    counts = deaths.groupBy("state", (F.col("year") * 12 + F.col("month") - 1).alias("m")).agg(F.count("*").alias("n"))
    everywhere = Window.partitionBy()
    known = (counts.withColumns({"first": F.min("m").over(everywhere), "last": F.max("m").over(everywhere)})
             .groupBy("state", "first", "last").agg(F.map_from_entries(F.collect_list(F.struct("m", "n"))).alias("known")))
    return (known.select("*", F.explode(F.sequence("first", "last")).alias("m"))
            .select("state", "m", F.coalesce(F.try_element_at("known", "m"), F.lit(0)).cast("long").alias("deaths"),
                    "first", "last"))


def forecasts(months: DataFrame) -> DataFrame:
    """Expected deaths for the twelve months after each origin, for origins a year apart.

    An origin is the last month that its forecasts know. A state's level is its mean over
    three years. Months of the year differ from it by factors shared by all states, which
    count by how much the months differ beyond chance.
    """
    # each month serves all origins from its own on
    seen = months.withColumn("origin", F.explode(F.expr(
        "filter(transform(sequence(0, int((last - first) / 12)), k -> last - 12 * k), o -> o >= m)")))
    levels = seen.where(F.col("m") > F.col("origin") - LEVEL_MONTHS).groupBy("state", "origin").agg(F.avg("deaths").alias("level"))
    shared = Window.partitionBy("origin")
    usual = F.sum("n").over(shared) / F.sum("rows").over(shared) * F.col("rows")
    seasons = (seen.groupBy("origin", (F.col("m") % 12).alias("month")).agg(F.sum("deaths").alias("n"), F.count("*").alias("rows"))
               .withColumn("ratio", F.try_divide("n", usual))
               .withColumn("spread", F.sum(F.try_divide((F.col("n") - usual) ** 2, usual)).over(shared))
               .withColumn("weight", F.greatest(F.lit(0.0), 1 - F.try_divide(F.lit(11), "spread")))
               .select("origin", "month", (1 + F.coalesce("weight", F.lit(0.0)) * (F.coalesce("ratio", F.lit(1.0)) - 1)).alias("season")))
    ahead = levels.withColumn("m", F.explode(F.sequence(F.col("origin") + 1, F.col("origin") + 12)))
    return (ahead.withColumn("month", F.col("m") % 12).join(seasons, ["origin", "month"], "left")
            .select("state", "origin", "m", (F.col("level") * F.coalesce("season", F.lit(1.0))).alias("expected")))


def forecast_months(deaths: DataFrame) -> DataFrame:
    """Each state's deaths in the last twelve months and the next twelve, forecast with an 80 % range.

    The ranges come from earlier forecasts: their errors, in units of the expected
    number's square root, of all states and of all origins whose year was over by then.
    """
    months = materialize(monthly_deaths(deaths))
    made = forecasts(months).join(months.select("state", "m", "deaths"), ["state", "m"], "left")
    last = months.agg(F.max("last").alias("last"), F.min("first").alias("first"))
    made = made.join(F.broadcast(last))
    error = (F.col("deaths") - F.col("expected")) / F.sqrt("expected")
    tried = made.where("expected > 0 and deaths is not null").where(F.col("origin") - F.col("first") >= LEVEL_MONTHS - 1)
    ranges = tried.agg(*(F.percentile(F.when(F.col("origin") <= F.col("last") - age, error), F.array(F.lit(0.1), F.lit(0.9))).alias(name)
                         for name, age in (("test", 24), ("forecast", 12))))
    kind = F.when(F.col("origin") == F.col("last"), "forecast").otherwise("test")
    errors = F.coalesce(F.when(F.col("kind") == "test", F.col("test")).otherwise(F.col("forecast")),
                        F.array(F.lit(-NORMAL_80), F.lit(NORMAL_80)))
    # a calendar of a year or less leaves nothing to forecast its own months from
    past = months.where(F.col("m") > F.col("last") - 12).select("state", "m", F.lit("test").alias("kind"), "deaths")
    future = (months.select("state", "last").distinct()
              .select("state", F.explode(F.sequence(F.col("last") + 1, F.col("last") + 12)).alias("m"),
                      F.lit("forecast").alias("kind"), F.lit(None).cast("long").alias("deaths")))
    expected = made.where(F.col("origin") >= F.col("last") - 12).select("state", "m", kind.alias("kind"), "expected")
    return (past.union(future).join(expected, ["state", "m", "kind"], "left").fillna(0.0, ["expected"])
            .join(F.broadcast(ranges)).withColumn("errors", errors)
            .select("state", F.floor(F.col("m") / 12).cast("int").alias("year"), (F.col("m") % 12 + 1).cast("int").alias("month"),
                    "kind", "deaths", "expected",
                    F.greatest(F.lit(0.0), F.col("expected") + F.least(F.lit(0.0), F.col("errors")[0]) * F.sqrt("expected")).alias("low"),
                    (F.col("expected") + F.greatest(F.lit(0.0), F.col("errors")[1]) * F.sqrt("expected")).alias("high")))


def forecast_monthly_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly deaths of each state: the latest year as a test, and the coming one."""
    return forecast_months(death_rows(Extracts(spark, source_dir).fatalities))


def find_breaks(y: np.ndarray) -> list[int]:
    """First positions of the segments that explain a series best, each paying a penalty.

    Adds up squared differences from each segment's mean and, for each segment, 3 ln(n)
    times the variance of a single value, estimated from neighbours. Of equal totals the
    one with the fewest segments is taken, then the one with the earliest breaks.
    """
    n = len(y)
    penalty = 3 * math.log(n) * (np.mean(np.diff(y) ** 2) / 2 if n > 1 else 0.0)
    total, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (y, y ** 2))
    slack = 1e-9 * (squares[-1] + penalty)
    costs, starts = np.full(n + 1, np.inf), [()] * (n + 1)
    costs[0] = 0.0
    for end in range(min(MIN_SEGMENT, n), n + 1):
        first = np.arange(max(end - MIN_SEGMENT, 0) + 1)
        spread = squares[end] - squares[first] - (total[end] - total[first]) ** 2 / (end - first)
        options = costs[first] + np.maximum(spread, 0) + penalty
        best = np.flatnonzero(options <= options.min() + slack).tolist()
        starts[end] = min(((*starts[k], k) for k in best), key=lambda s: (len(s), s))
        costs[end] = options.min()
    return list(starts[n])


def breaks_in_monthly_deaths(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods between lasting changes in each state's deaths per day."""
    def segments(months: pd.DataFrame) -> pd.DataFrame:
        months = months.sort_values("m")
        y = (months["deaths"] / months["days"]).to_numpy(float)
        starts = find_breaks(y)
        ends = [*starts[1:], len(y)]
        return pd.DataFrame([{
            "state": months["state"].iloc[0], "segment": k, "first_year": months["m"].iloc[a] // 12,
            "first_month": months["m"].iloc[a] % 12 + 1, "months": b - a, "deaths": months["deaths"].iloc[a:b].sum(),
            "deaths_per_day": y[a:b].mean()} for k, (a, b) in enumerate(zip(starts, ends), 1)])

    ship_package(spark)
    days = F.day(F.last_day(F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))))
    months = monthly_deaths(death_rows(Extracts(spark, source_dir).fatalities)).select("state", "m", "deaths", days.alias("days"))
    # a group has one row for each month of the calendar
    return months.groupBy("state").applyInPandas(
        segments, "state string, segment int, first_year int, first_month int, months int, deaths long, deaths_per_day double")


def death_rate_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per 100,000 residents by state and year, with the middle 95 % of what chance makes of them.

    Chance repeats or drops whole crashes: each counts as often as a Poisson variable of
    mean 1 says. Crashes with equally many deaths together then count as often as a
    Poisson variable of their number. So the draws need only the number of crashes of each
    size, and don't depend on the order or spread of the rows.
    """
    x = Extracts(spark, source_dir)
    state = F.create_map(*(F.lit(v) for pair in STATES.items() for v in pair))[F.substring("lga_code", 1, 1)]
    years = F.explode(F.array(*(F.struct(F.lit(y).alias("year"), F.col(f"pop_{y}").alias("people")) for y in POPULATION_YEARS)))
    population = (trim_footer(x.population, POPULATION_FOOTER_ROWS).select(state.alias("state"), years.alias("y"))
                  .where("state is not null").groupBy("state", "y.year").agg(F.sum("y.people").alias("population")).where("population > 0"))
    sizes = (death_rows(x.fatalities).groupBy("state", "year", "crash_id").agg(F.count("*").alias("size"))
             .groupBy("state", "year", "size").agg(F.count("*").alias("crashes")))

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("size")
        name, year, people = rows[["state", "year", "population"]].iloc[0]
        rng = np.random.default_rng(zlib.crc32(f"{name} {year}".encode()))
        totals = np.zeros(DRAWS)
        for size, crashes in zip(rows["size"], rows["crashes"]):
            totals += size * rng.poisson(crashes, DRAWS)
        deaths = int((rows["size"] * rows["crashes"]).sum())
        low, high = np.quantile(totals, [0.025, 0.975], method="inverted_cdf")
        return pd.DataFrame([{"state": name, "year": year, "deaths": deaths, "population": people,
                              **{k: 100_000 * v / people for k, v in (("rate", deaths), ("low", low), ("high", high))}}])

    return (population.join(sizes, ["state", "year"], "left").fillna(0, ["size", "crashes"]).groupBy("state", "year")
            .applyInPandas(draw, "state string, year int, deaths long, population long, rate double, low double, high double"))
