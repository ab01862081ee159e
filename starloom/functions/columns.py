"""Column expressions used by the dimensions and reports.

All of them are built from ``pyspark.sql.functions`` so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday names and their numbers, Monday first.
WEEKDAY_NUMBERS = {"Monday": 1, "Tuesday": 2, "Wednesday": 3, "Thursday": 4,
                   "Friday": 5, "Saturday": 6, "Sunday": 7}

# Month abbreviations as printed in the daily-count sheets, and their numbers.
MONTH_NUMBERS = {"Jan": 1, "Feb": 2, "Mar": 3, "Apr": 4, "May": 5, "Jun": 6,
                 "Jul": 7, "Aug": 8, "Sep": 9, "Oct": 10, "Nov": 11, "Dec": 12}

# A time cell is hours:minutes:seconds, each field one or two ASCII digits, nothing else.
TIME_CELL_PATTERN = r"\A([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"
DIGITS_PATTERN = r"\A[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lookup(mapping: dict, value: Column | str) -> Column:
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(table, _col(value))


def festival_flag(christmas: Column | str, easter: Column | str) -> Column:
    """'Yes' when either holiday flag is exactly 'Yes', otherwise 'No'; never NULL."""
    either = _col(christmas).eqNullSafe("Yes") | _col(easter).eqNullSafe("Yes")
    return F.when(either, F.lit("Yes")).otherwise(F.lit("No"))


def weekday_number(name: Column | str) -> Column:
    """'Monday' -> 1 ... 'Sunday' -> 7, exact case; anything else NULL."""
    return _lookup(WEEKDAY_NUMBERS, name).cast("int")


def month_number(abbr: Column | str) -> Column:
    """'Jan' -> 1 ... 'Dec' -> 12; anything else NULL."""
    return _lookup(MONTH_NUMBERS, abbr).cast("int")


def parse_time(cell: Column | str) -> Column:
    """Normalise a time cell to 'HH:mm:ss', or NULL when it is not a valid time of day.

    Valid cells are H:M:S with one or two digits per field, hour 0-23 and minute and
    second 0-59; '4:5:0' and '04:05:00' give the same value.
    """
    c = _col(cell)
    # One anchored regex checks the shape; the fields then come from a plain split.
    parts = F.split(c, ":")
    fields = [F.try_element_at(parts, F.lit(i)) for i in (1, 2, 3)]
    hour, minute, second = (field.try_cast("int") for field in fields)
    valid = (c.rlike(TIME_CELL_PATTERN) & (hour <= 23) & (minute <= 59) & (second <= 59))
    # Padding text takes far less time than formatting numbers.
    return F.when(valid, F.concat_ws(":", *(F.lpad(field, 2, "0") for field in fields)))


def hour_of_day(time_text: Column | str) -> Column:
    """Hour 0-23 of a normalised 'HH:mm:ss' value."""
    return F.substring(_col(time_text), 1, 2).try_cast("int")


def time_group(hour: Column | str) -> Column:
    """Part of the day for an hour: 0-5, 6-11, 12-17, 18-20 and the rest ('Night')."""
    h = _col(hour)
    return (F.when(h.between(0, 5), "Early Morning")
            .when(h.between(6, 11), "Morning")
            .when(h.between(12, 17), "Afternoon")
            .when(h.between(18, 20), "Evening")
            .otherwise("Night"))


def to_int(text: Column | str) -> Column:
    """Text read as an integer, NULL when it is not one."""
    return _col(text).try_cast("int")


def digits_only(text: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(text).rlike(DIGITS_PATTERN)


def speed_category(zone: Column | str) -> Column:
    """'Slow' below 40, 'Medium' for 40 to 80, 'Fast' above 80, else 'Unknown'."""
    z = _col(zone)
    return (F.when(z < 40, "Slow")
            .when(z.between(40, 80), "Medium")
            .when(z > 80, "Fast")
            .otherwise("Unknown"))


def prefixed_key(prefix: str, number: Column | str) -> Column:
    """Text key such as 'Fact12' or 'Road3': the prefix and the number, unpadded."""
    return F.concat(F.lit(prefix), _col(number).cast("string"))
