"""Dimension builders.

Each takes raw extracts and returns one dimension. Keys number distinct tuples in
order of their first ``src_pos`` and so depend only on the input rows. Dimensions are
built from the unfiltered extracts and keep members that no fact uses.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.columns import (festival_flag, hour_of_day, parse_time, prefixed_key,
                                        time_group, weekday_number)
from starloom.operators.filters import trim_footer
from starloom.operators.joins import lookup_value
from starloom.operators.keys import distinct_first_seen, number_rows, surrogate_keys
from starloom.sources.raw import DWELLINGS_FOOTER_ROWS, POPULATION_FOOTER_ROWS


@dataclass(frozen=True)
class FirstSeen:
    """A dimension of the distinct tuples of ``cols``, keyed 1..n by first position,
    then shaped by ``finish``."""

    cols: tuple[str, ...]
    key: str
    finish: Callable[[DataFrame], DataFrame] = lambda df: df

    def from_firsts(self, firsts: DataFrame, staged: bool = False) -> DataFrame:
        """Build from distinct tuples that carry their first position in ``__first``;
        ``staged`` tells that they are already materialised."""
        keyed = (number_rows(firsts, ["__first"], self.key, materialize_input=not staged)
                 .select(self.key, *self.cols))
        return self.finish(keyed)

    def build(self, rows: DataFrame) -> DataFrame:
        return self.from_firsts(distinct_first_seen(rows, self.cols, "src_pos", "__first"))


def _with_weekday_number(df: DataFrame) -> DataFrame:
    return df.withColumn("weekday_num", weekday_number("dayweek"))


def _with_festival(df: DataFrame) -> DataFrame:
    return df.withColumn("festival", festival_flag("christmas", "easter"))


def _as_speed_zone(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("speed_limit", "speed_zone")


def _as_road(df: DataFrame) -> DataFrame:
    return df.select(prefixed_key("Road", "road_no").alias("road_id"),
                     F.col("speed_limit").alias("speed_zone"), "road_type")


# Dimensions made of distinct crash tuples; the star builds all it needs in one pass.
CRASH_FIRST_SEEN = {
    "date": FirstSeen(("year", "month", "dayweek"), "date_id"),
    "date_wide": FirstSeen(("year", "month", "dayweek", "day_of_week"), "date_id",
                           _with_weekday_number),
    "location": FirstSeen(("state", "sa4_name"), "location_id"),
    "location_wide": FirstSeen(("state", "sa4_name", "remoteness_area"), "location_id"),
    "vehicle": FirstSeen(("bus", "heavy_rigid", "articulated"), "vehicle_id"),
    "event": FirstSeen(("christmas", "easter"), "event_id"),
    "event_wide": FirstSeen(("christmas", "easter"), "event_id", _with_festival),
    "speed": FirstSeen(("speed_limit",), "speed_id", _as_speed_zone),
    "road": FirstSeen(("speed_limit", "road_type"), "road_no", _as_road),
}


def dim_date(crashes: DataFrame) -> DataFrame:
    """Distinct (year, month, weekday name) of crashes; not calendar days."""
    return CRASH_FIRST_SEEN["date"].build(crashes)


def dim_date_wide(crashes: DataFrame) -> DataFrame:
    """Distinct (year, month, weekday name, weekday/weekend) with the weekday number."""
    return CRASH_FIRST_SEEN["date_wide"].build(crashes)


def dim_time(fatalities: DataFrame) -> DataFrame:
    """Distinct valid times of the fatality sheet as 'HH:mm:ss', with hour and day part.

    Spellings of one time ('4:5:0', '04:05:00') are one member, numbered by the first
    position at which any of them appears; invalid cells are left out.
    """
    times = (fatalities.select("src_pos", parse_time("time").alias("time"))
             .filter(F.col("time").isNotNull()))
    keyed = surrogate_keys(times, ["time"], "time_id")
    hour = hour_of_day("time")
    return keyed.select("time_id", "time", hour.alias("hour"), time_group(hour).alias("time_group"))


def dim_location(crashes: DataFrame) -> DataFrame:
    """Distinct (state, SA4 region) of crashes; a NULL region is its own member."""
    return CRASH_FIRST_SEEN["location"].build(crashes)


def dim_location_wide(crashes: DataFrame) -> DataFrame:
    """Distinct (state, SA4 region, remoteness class) of crashes."""
    return CRASH_FIRST_SEEN["location_wide"].build(crashes)


def dim_vehicle(crashes: DataFrame) -> DataFrame:
    """Distinct (bus, heavy rigid truck, articulated truck) involvement flags, as text."""
    return CRASH_FIRST_SEEN["vehicle"].build(crashes)


def dim_event(crashes: DataFrame) -> DataFrame:
    """Distinct (Christmas period, Easter period) flag pairs."""
    return CRASH_FIRST_SEEN["event"].build(crashes)


def dim_event_wide(crashes: DataFrame) -> DataFrame:
    """The event dimension with a festival flag: 'Yes' when either period applies."""
    return CRASH_FIRST_SEEN["event_wide"].build(crashes)


def dim_people(fatalities: DataFrame) -> DataFrame:
    """Distinct (age group, gender) among all recorded deaths, sentinels included."""
    return surrogate_keys(fatalities, ["age_group", "gender"], "people_id")


def dim_people_wide(fatalities: DataFrame) -> DataFrame:
    """Distinct (age group, gender, age, road user) among all recorded deaths."""
    return surrogate_keys(fatalities, ["age_group", "gender", "age", "road_user"], "people_id")


def dim_crash(crashes: DataFrame) -> DataFrame:
    """Distinct (crash number, crash type, deaths); conflicting reports stay separate."""
    return (crashes.select("crash_id", "crash_type",
                           F.col("number_fatalities").alias("severity"))
            .distinct())


def area_rows(dwellings: DataFrame, footer_rows: int = DWELLINGS_FOOTER_ROWS) -> DataFrame:
    """Data rows of the dwelling-count report: the footer rows are dropped."""
    return trim_footer(dwellings, footer_rows)


def dim_lga(dwellings: DataFrame, footer_rows: int = DWELLINGS_FOOTER_ROWS) -> DataFrame:
    """Every data row of the dwelling-count report in file order, without deduplication."""
    rows = area_rows(dwellings, footer_rows)
    return (number_rows(rows, ["src_pos"], "lga_id")
            .select("lga_id", "lga_name", F.col("dwellings").alias("lga_size")))


def dim_lga_wide(dwellings: DataFrame, population: DataFrame,
                 footer_rows: int = DWELLINGS_FOOTER_ROWS,
                 population_footer_rows: int = POPULATION_FOOTER_ROWS) -> DataFrame:
    """The area dimension with area code and 2023 population from the population sheet.

    Names match exactly; of several population rows with one name the last wins, and
    rows never multiply.
    """
    pop = (trim_footer(population, population_footer_rows)
           .select("src_pos", "lga_name", "lga_code",
                   F.col("pop_2023").cast("double").alias("population")))
    return (lookup_value(dim_lga(dwellings, footer_rows), pop, "lga_name",
                         ["lga_code", "population"])
            .select("lga_id", "lga_name", "lga_size", "lga_code", "population"))


def dim_speed(crashes: DataFrame) -> DataFrame:
    """Distinct speed-limit cells of crashes, kept as text; NULL is one member."""
    return CRASH_FIRST_SEEN["speed"].build(crashes)


def dim_road(crashes: DataFrame) -> DataFrame:
    """Distinct (speed zone, road type) of crashes, keyed 'Road1', 'Road2', ..."""
    return CRASH_FIRST_SEEN["road"].build(crashes)
