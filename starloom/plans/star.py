"""The two star descriptions and the star itself: dimensions, fact rows and the fact.

*narrow* is the star the loader declares (date, time, location, vehicle, event,
people, crash, LGA and speed dimensions). *wide* is the star the reports read: wider
dimensions, the population joined to areas and a road dimension in place of speed.

The fact has one row per recorded death that passes the sentinel rule. Its keys are
found by NULL-safe equi-joins against the dimensions, which are materialised first
and broadcast only when their counted size allows it. An area name listed k times in
the dwelling report gives a death k fact rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import parse_time, prefixed_key
from starloom.operators.filters import drop_sentinel_rows
from starloom.operators.joins import resolve_keys
from starloom.operators.keys import ROWS_PER_TASK, first_seen_many, number_rows
from starloom.operators.materialize import SmallTable
from starloom.plans import dimensions as D
from starloom.sources.raw import Extracts

# The sentinel rule: a death is kept out of the fact when any of these columns holds
# the value given. NULL never matches, so missing values stay.
SENTINEL_RULE: tuple[tuple[str, object], ...] = (
    ("speed_limit", "-9"),
    ("age", -9),
    ("age_group", "-9"),
    ("road_user", "Unknown"),
    ("sa4_name", "Unknown"),
)

# Parsed time of the fatality row, matched against the time dimension.
_PARSED_TIME = "__time"


@dataclass(frozen=True)
class Dimension:
    """How one dimension is built and how fact rows find their key in it."""

    name: str                  # short table name, e.g. 'date'
    key: str                   # surrogate key column
    fact_cols: tuple[str, ...]  # natural-key columns on the death rows
    dim_cols: tuple[str, ...]  # the same values in the dimension
    build: Callable[[Extracts], DataFrame]
    crash_tuples: str | None = None  # name in CRASH_FIRST_SEEN when built from crash tuples
    table: str = ""            # identity of the built table, shared by both stars

    @property
    def table_id(self) -> str:
        return self.table or self.name


def _dims(*specs: Dimension) -> dict[str, Dimension]:
    return {s.name: s for s in specs}


_TIME = Dimension("time", "time_id", (_PARSED_TIME,), ("time",),
                  lambda x: D.dim_time(x.fatalities))
_VEHICLE = Dimension("vehicle", "vehicle_id", ("bus", "heavy_rigid", "articulated"),
                     ("bus", "heavy_rigid", "articulated"),
                     lambda x: D.dim_vehicle(x.crashes), "vehicle")

NARROW = _dims(
    Dimension("date", "date_id", ("year", "month", "dayweek"), ("year", "month", "dayweek"),
              lambda x: D.dim_date(x.crashes), "date"),
    Dimension("location", "location_id", ("state", "sa4_name"), ("state", "sa4_name"),
              lambda x: D.dim_location(x.crashes), "location"),
    _TIME,
    _VEHICLE,
    Dimension("event", "event_id", ("christmas", "easter"), ("christmas", "easter"),
              lambda x: D.dim_event(x.crashes), "event"),
    Dimension("people", "people_id", ("age_group", "gender"), ("age_group", "gender"),
              lambda x: D.dim_people(x.fatalities)),
    Dimension("lga", "lga_id", ("lga_name",), ("lga_name",),
              lambda x: D.dim_lga(x.dwellings)),
    Dimension("speed", "speed_id", ("speed_limit",), ("speed_zone",),
              lambda x: D.dim_speed(x.crashes), "speed"),
)

WIDE = _dims(
    Dimension("date", "date_id", ("year", "month", "dayweek", "day_of_week"),
              ("year", "month", "dayweek", "day_of_week"),
              lambda x: D.dim_date_wide(x.crashes), "date_wide", "date_wide"),
    Dimension("location", "location_id", ("state", "sa4_name", "remoteness_area"),
              ("state", "sa4_name", "remoteness_area"),
              lambda x: D.dim_location_wide(x.crashes), "location_wide", "location_wide"),
    _TIME,
    _VEHICLE,
    Dimension("event", "event_id", ("christmas", "easter"), ("christmas", "easter"),
              lambda x: D.dim_event_wide(x.crashes), "event_wide", "event_wide"),
    Dimension("people", "people_id", ("age_group", "gender", "age", "road_user"),
              ("age_group", "gender", "age", "road_user"),
              lambda x: D.dim_people_wide(x.fatalities), None, "people_wide"),
    Dimension("lga", "lga_id", ("lga_name",), ("lga_name",),
              lambda x: D.dim_lga_wide(x.dwellings, x.population), None, "lga_wide"),
    Dimension("road", "road_id", ("speed_limit", "road_type"), ("speed_zone", "road_type"),
              lambda x: D.dim_road(x.crashes), "road"),
)

STARS = {"narrow": NARROW, "wide": WIDE}

# Fact columns in table order; the last key is speed_id (narrow) or road_id (wide).
FACT_KEYS = {
    "narrow": ["date_id", "location_id", "time_id", "vehicle_id", "event_id", "people_id",
               "lga_id", "speed_id"],
    "wide": ["date_id", "location_id", "time_id", "vehicle_id", "event_id", "people_id",
             "lga_id", "road_id"],
}
# Dimension tables written with each star, by short name.
DIMENSION_TABLES = {
    "narrow": ["date", "time", "location", "vehicle", "event", "people", "crash", "lga", "speed"],
    "wide": ["date", "time", "location", "vehicle", "event", "people", "crash", "lga", "road"],
}


# Materialised dimensions shared by stars over the same unchanged extracts.
_SHARED: dict[tuple, dict[str, SmallTable]] = {}
_SHARED_FACTS: dict[tuple, dict[str, object]] = {}


def _signature(spark: SparkSession, source_dir: str) -> tuple:
    from starloom.sources.files import file_signature
    return tuple(file_signature(spark, f"{source_dir.rstrip('/')}/{name}.parquet")
                 for name in ("crashes", "fatalities", "dwellings", "population"))


def death_rows(fatalities: DataFrame,
               sentinels: Sequence[tuple[str, object]] = SENTINEL_RULE) -> DataFrame:
    """Fatality rows that pass the sentinel rule, repeats kept."""
    return drop_sentinel_rows(fatalities, sentinels)


class Star:
    """A star schema over one set of extracts.

    Dimensions are built (or taken from ``tables``) and materialised on first use;
    fact rows are a lazy plan that joins only the dimensions a caller asks for.
    """

    def __init__(self, extracts: Extracts, kind: str = "wide",
                 sentinels: Sequence[tuple[str, object]] = SENTINEL_RULE,
                 tables: Mapping[str, DataFrame] | None = None,
                 rows_per_task: int = ROWS_PER_TASK, tables_stored: bool = False):
        self.extracts = extracts
        self.kind = kind
        self.spec = STARS[kind]
        self.sentinels = tuple(sentinels)
        self.rows_per_task = rows_per_task
        self._given = dict(tables or {})
        self.tables_stored = tables_stored
        self._small: dict[str, SmallTable] = {}   # built dimensions, by table identity
        self._own: dict[str, SmallTable] = {}     # dimensions given to this star
        self._facts: dict[str, object] = {}

    @classmethod
    def from_sources(cls, spark: SparkSession, source_dir: str, kind: str = "wide",
                     **kwargs) -> Star:
        """A star over ``source_dir``.

        Within one session, stars over unchanged extracts (same files, sizes and
        modification times) share their materialised dimensions, so a series of
        reports builds each dimension once.
        """
        star = cls(Extracts(spark, source_dir), kind, **kwargs)
        if kwargs:
            return star
        key = (spark.sparkContext.applicationId, source_dir.rstrip("/"),
               _signature(spark, source_dir))
        star._small = _SHARED.setdefault(key, {})
        star._facts = _SHARED_FACTS.setdefault(key, {})
        return star

    def with_dimensions(self, tables: Mapping[str, DataFrame]) -> Star:
        """A star over the same extracts with some dimensions replaced by ``tables``;
        the other dimensions already materialised are shared."""
        other = Star(self.extracts, self.kind, self.sentinels, tables=tables,
                     rows_per_task=self.rows_per_task)
        other._small = self._small
        other._own = {k: v for k, v in self._own.items() if k not in tables}
        other._facts = self._facts
        return other

    # -- dimensions -----------------------------------------------------------------

    def build_dimension(self, name: str) -> DataFrame:
        """The dimension's plan from the raw extracts (not materialised).

        Dimensions of distinct crash tuples come from one shared pass over the crash
        extract that collects the first positions of every such dimension at once.
        """
        if name == "crash":
            return D.dim_crash(self.extracts.crashes)
        spec = self.spec[name]
        if spec.crash_tuples is not None:
            return D.CRASH_FIRST_SEEN[spec.crash_tuples].from_firsts(
                self._crash_firsts()[spec.crash_tuples], staged=True)
        return spec.build(self.extracts)

    def _crash_firsts(self) -> dict[str, DataFrame]:
        firsts = self._facts.setdefault("crash_firsts", {})
        missing = {s.crash_tuples: D.CRASH_FIRST_SEEN[s.crash_tuples].cols
                   for s in self.spec.values()
                   if s.crash_tuples is not None and s.crash_tuples not in firsts}
        if missing:
            firsts.update(first_seen_many(self.extracts.crashes, missing))
        return firsts

    def _table(self, name: str) -> SmallTable:
        if name in self._given:
            if name not in self._own:
                self._own[name] = SmallTable(self._given[name], stored=self.tables_stored)
            return self._own[name]
        table_id = "crash" if name == "crash" else self.spec[name].table_id
        if table_id not in self._small:
            self._small[table_id] = SmallTable(self.build_dimension(name))
        return self._small[table_id]

    def dimension(self, name: str) -> DataFrame:
        """The materialised dimension table."""
        return self._table(name).df

    def dimension_for_join(self, name: str) -> DataFrame:
        """The dimension, hinted for broadcast when its size allows it."""
        return self._table(name).for_join()

    def crash_numbers(self) -> DataFrame:
        """Distinct crash numbers of the crash extract, materialised once and hinted
        for broadcast only when their count is within the bound."""
        if "crash_numbers" not in self._facts:
            numbers = self.extracts.crashes.select("crash_id").filter(
                F.col("crash_id").isNotNull()).distinct()
            self._facts["crash_numbers"] = SmallTable(numbers)
        return self._facts["crash_numbers"].for_join()

    # -- facts ----------------------------------------------------------------------

    def deaths(self, source: DataFrame | None = None) -> DataFrame:
        """Source rows of the fact: deaths passing the sentinel rule, with parsed time.

        ``source`` replaces the fatality extract, e.g. with one batch of a stream.
        """
        fatalities = self.extracts.fatalities if source is None else source
        return (death_rows(fatalities, self.sentinels)
                .withColumn(_PARSED_TIME, parse_time("time")))

    def fact_rows(self, dims: Iterable[str] | None = None,
                  carry: Mapping[str, Sequence[str]] | None = None,
                  required: Iterable[str] = (),
                  source: DataFrame | None = None) -> DataFrame:
        """Death rows with the keys of ``dims`` (default: all) and carried attributes.

        ``carry`` names dimension attributes to bring along; for ``required``
        dimensions rows without a key are dropped, as an inner join on the key would.
        The area join is always made, since it sets the row count.
        """
        carry = dict(carry or {})
        required = set(required)
        wanted = list(dims) if dims is not None else list(self.spec)
        wanted = [d for d in self.spec if d in set(wanted) | set(carry) | required | {"lga"}]
        rows = self.deaths(source)
        for name in wanted:
            spec = self.spec[name]
            table = self._table(name)
            rows = resolve_keys(rows, table.for_join(), spec.fact_cols, spec.key,
                                dim_on=spec.dim_cols, carry=carry.get(name, ()),
                                how="inner" if name in required else "left")
        return rows

    def fact(self) -> DataFrame:
        """The fact table: 'Fact<n>' numbered by (src_pos, lga_id), crash number, keys."""
        cache_key = f"fact_{self.kind}"
        if not self._given and cache_key in self._facts:
            return self._facts[cache_key]
        keys = FACT_KEYS[self.kind]
        rows = self.fact_rows().select("src_pos", "crash_id", *keys)
        numbered = number_rows(rows, ["src_pos", "lga_id"], "fact_no", self.rows_per_task)
        fact = numbered.select(prefixed_key("Fact", "fact_no").alias("fact_id"), "crash_id", *keys)
        if not self._given:
            self._facts[cache_key] = fact
        return fact

