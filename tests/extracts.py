"""Tiny hand-made extracts for edge-case tests. All values are made up for the tests."""

from __future__ import annotations

import datetime as dt

from starloom.sources.raw import SCHEMAS

ARRIVED = dt.datetime(2020, 3, 1, 12, 0, 0, tzinfo=dt.timezone.utc)

CRASH_DEFAULTS = dict(state="Vic", month=1, year=2020, dayweek="Monday", time="10:00:00",
                      crash_type="Single", number_fatalities=1, bus="No", heavy_rigid="No",
                      articulated="No", speed_limit="60", remoteness_area="R1", sa4_name="S1",
                      lga_name="Area A", road_type="Local Road", christmas="No", easter="No",
                      day_of_week="Weekday", time_of_day="Day", loaded_at=ARRIVED)
DEATH_DEFAULTS = dict(CRASH_DEFAULTS, road_user="Driver", gender="Male", age=30,
                      age_group="26_to_39")
del DEATH_DEFAULTS["number_fatalities"]


def _rows(name: str, rows: list[dict], defaults: dict) -> list[tuple]:
    cols = SCHEMAS[name].names
    out = []
    for i, row in enumerate(rows):
        full = dict(defaults, src_pos=i, **row)
        out.append(tuple(full.get(c) for c in cols))
    return out


def write_extracts(spark, folder: str, crashes: list[dict], fatalities: list[dict],
                   areas: list[tuple[str, int | None]] = (("Area A", 500),),
                   footer: int = 5) -> str:
    """Write the six extracts to ``folder``; ``areas`` are dwelling rows before a footer."""
    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    write("crashes", _rows("crashes", crashes, CRASH_DEFAULTS))
    write("fatalities", _rows("fatalities", fatalities, DEATH_DEFAULTS))
    dwell = [(i, n, d) for i, (n, d) in enumerate(list(areas) + [("Total", 1)] +
                                                 [(f"Note {k}", None) for k in range(footer - 1)])]
    write("dwellings", dwell)
    pop_cols = len(SCHEMAS["population"].names)
    pops = [tuple([i, f"2{i:04d}", n] + [1000] * (pop_cols - 4) + [1.0])
            for i, (n, _) in enumerate(areas)]
    pops += [tuple([len(pops) + k, None, f"Footer {k}"] + [None] * (pop_cols - 4) + [None])
             for k in range(2)]
    write("population", pops)
    day = dt.date(2020, 1, 6)
    write("crash_days", [(0, day, 2020, "Jan", "Monday", 1), (1, day + dt.timedelta(1), 2020,
                                                               "Jan", "Tuesday", 2),
                         (2, day + dt.timedelta(2), 2020, "Jan", "Wednesday", 3)])
    write("death_days", [(0, day, 2020, "Jan", "Monday", 4), (1, day + dt.timedelta(1), 2020,
                                                               "Jan", "Tuesday", None)])
    return folder
