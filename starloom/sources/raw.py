"""Typed readers for the six raw extracts after sheet parsing.

Each extract carries ``src_pos``, its row position in the original file, which is the
only order the source has; surrogate keys and fact numbers are derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CRASH_COLUMNS: list[tuple[str, T.DataType]] = [
    ("src_pos", _L), ("crash_id", _L), ("state", _S), ("month", _I), ("year", _I),
    ("dayweek", _S), ("time", _S), ("crash_type", _S), ("number_fatalities", _I),
    ("bus", _S), ("heavy_rigid", _S), ("articulated", _S), ("speed_limit", _S),
    ("remoteness_area", _S), ("sa4_name", _S), ("lga_name", _S), ("road_type", _S),
    ("christmas", _S), ("easter", _S), ("day_of_week", _S), ("time_of_day", _S),
    ("loaded_at", T.TimestampType()),
]

FATALITY_COLUMNS: list[tuple[str, T.DataType]] = [
    ("src_pos", _L), ("crash_id", _L), ("state", _S), ("month", _I), ("year", _I),
    ("dayweek", _S), ("time", _S), ("crash_type", _S), ("bus", _S), ("heavy_rigid", _S),
    ("articulated", _S), ("speed_limit", _S), ("road_user", _S), ("gender", _S),
    ("age", _I), ("remoteness_area", _S), ("sa4_name", _S), ("lga_name", _S),
    ("road_type", _S), ("christmas", _S), ("easter", _S), ("age_group", _S),
    ("day_of_week", _S), ("time_of_day", _S), ("loaded_at", T.TimestampType()),
]

CRASH_DAY_COLUMNS = [("src_pos", _L), ("date", T.DateType()), ("year", _I), ("month", _S),
                     ("dayweek", _S), ("number_crashes", _I)]
DEATH_DAY_COLUMNS = [("src_pos", _L), ("date", T.DateType()), ("year", _I), ("month", _S),
                     ("dayweek", _S), ("number_fatalities", _I)]
DWELLING_COLUMNS = [("src_pos", _L), ("lga_name", _S), ("dwellings", _I)]

# The population sheet has one column per year, 2001 to 2023.
POPULATION_YEARS = list(range(2001, 2024))
POPULATION_COLUMNS = ([("src_pos", _L), ("lga_code", _S), ("lga_name", _S)]
                      + [(f"pop_{year}", _L) for year in POPULATION_YEARS]
                      + [("area_km2", _D)])

SCHEMAS: dict[str, T.StructType] = {
    "crashes": _struct(CRASH_COLUMNS),
    "fatalities": _struct(FATALITY_COLUMNS),
    "crash_days": _struct(CRASH_DAY_COLUMNS),
    "death_days": _struct(DEATH_DAY_COLUMNS),
    "dwellings": _struct(DWELLING_COLUMNS),
    "population": _struct(POPULATION_COLUMNS),
}

# Rows at the end of a parsed extract that are notes and totals, not data.
DWELLINGS_FOOTER_ROWS = 5
POPULATION_FOOTER_ROWS = 2


def read_extract(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one staged extract (``<source_dir>/<name>.parquet``) with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class Extracts:
    """The six raw extracts of one source folder, read lazily and whole."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def _read(self, name: str) -> DataFrame:
        return read_extract(self.spark, self.source_dir, name)

    @property
    def crashes(self) -> DataFrame:
        return self._read("crashes")

    @property
    def fatalities(self) -> DataFrame:
        return self._read("fatalities")

    @property
    def crash_days(self) -> DataFrame:
        return self._read("crash_days")

    @property
    def death_days(self) -> DataFrame:
        return self._read("death_days")

    @property
    def dwellings(self) -> DataFrame:
        return self._read("dwellings")

    @property
    def population(self) -> DataFrame:
        return self._read("population")
