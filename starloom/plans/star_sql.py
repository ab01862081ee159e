"""The star written in DuckDB SQL, used as an independent check of the Spark jobs.

The statements read views named after the six extracts (crashes, fatalities,
dwellings, population, crash_days, death_days). They number keys with a plain global
``row_number()``, resolve keys with ``IS NOT DISTINCT FROM`` and join reports to
dimensions by surrogate key, as the star's definition says, so they share no code
with the Spark plans.
"""

# Deaths that pass the sentinel rule.
DEATHS_SQL = """
deaths AS (
  SELECT * FROM fatalities
  WHERE NOT (speed_limit IS NOT DISTINCT FROM '-9' OR age IS NOT DISTINCT FROM -9
             OR age_group IS NOT DISTINCT FROM '-9' OR road_user IS NOT DISTINCT FROM 'Unknown'
             OR sa4_name IS NOT DISTINCT FROM 'Unknown')
)"""

# A valid time cell normalised to HH:MM:SS, else NULL; {c} is the cell.
_TIME_SQL = """CASE WHEN regexp_full_match({c}, '([0-9]{{1,2}}):([0-9]{{1,2}}):([0-9]{{1,2}})')
   AND TRY_CAST(regexp_extract({c}, '^([0-9]+):', 1) AS INTEGER) <= 23
   AND TRY_CAST(regexp_extract({c}, ':([0-9]+):', 1) AS INTEGER) <= 59
   AND TRY_CAST(regexp_extract({c}, ':([0-9]+)$', 1) AS INTEGER) <= 59
  THEN printf('%02d:%02d:%02d', TRY_CAST(regexp_extract({c}, '^([0-9]+):', 1) AS INTEGER),
              TRY_CAST(regexp_extract({c}, ':([0-9]+):', 1) AS INTEGER),
              TRY_CAST(regexp_extract({c}, ':([0-9]+)$', 1) AS INTEGER)) END"""


def time_sql(cell: str) -> str:
    """SQL expression normalising the time cell ``cell``."""
    return _TIME_SQL.format(c=cell)


def _first_seen(name: str, key: str, cols: str, source: str, extra: str = "") -> str:
    return f"""
{name} AS (
  SELECT CAST(row_number() OVER (ORDER BY first_pos) AS BIGINT) AS {key}, {cols}{extra}
  FROM (SELECT {cols}, min(src_pos) AS first_pos FROM {source} GROUP BY ALL)
)"""


DIMENSIONS_SQL = ",".join([
    _first_seen("dim_date", "date_id", "year, month, dayweek", "crashes"),
    _first_seen("dim_date_wide", "date_id", "year, month, dayweek, day_of_week", "crashes",
                """, CAST(CASE dayweek WHEN 'Monday' THEN 1 WHEN 'Tuesday' THEN 2
                 WHEN 'Wednesday' THEN 3 WHEN 'Thursday' THEN 4 WHEN 'Friday' THEN 5
                 WHEN 'Saturday' THEN 6 WHEN 'Sunday' THEN 7 END AS INTEGER) AS weekday_num"""),
    _first_seen("dim_location", "location_id", "state, sa4_name", "crashes"),
    _first_seen("dim_location_wide", "location_id", "state, sa4_name, remoteness_area", "crashes"),
    _first_seen("dim_vehicle", "vehicle_id", "bus, heavy_rigid, articulated", "crashes"),
    _first_seen("dim_event", "event_id", "christmas, easter", "crashes"),
    _first_seen("dim_event_wide", "event_id", "christmas, easter", "crashes",
                """, CASE WHEN christmas = 'Yes' OR easter = 'Yes' THEN 'Yes' ELSE 'No' END
                 AS festival"""),
    _first_seen("dim_people", "people_id", "age_group, gender", "fatalities"),
    _first_seen("dim_people_wide", "people_id", "age_group, gender, age, road_user", "fatalities"),
    _first_seen("dim_speed_raw", "speed_id", "speed_limit", "crashes"),
    _first_seen("dim_road_raw", "road_no", "speed_limit, road_type", "crashes"),
    f"""
time_cells AS (
  SELECT src_pos, {time_sql('time')} AS time FROM fatalities
)""",
    _first_seen("dim_time_raw", "time_id", "time", "(SELECT * FROM time_cells WHERE time IS NOT NULL)"),
    """
dim_time AS (
  SELECT time_id, time, CAST(substr(time, 1, 2) AS INTEGER) AS hour,
         CASE WHEN CAST(substr(time, 1, 2) AS INTEGER) <= 5 THEN 'Early Morning'
              WHEN CAST(substr(time, 1, 2) AS INTEGER) <= 11 THEN 'Morning'
              WHEN CAST(substr(time, 1, 2) AS INTEGER) <= 17 THEN 'Afternoon'
              WHEN CAST(substr(time, 1, 2) AS INTEGER) <= 20 THEN 'Evening'
              ELSE 'Night' END AS time_group
  FROM dim_time_raw
),
dim_speed AS (SELECT speed_id, speed_limit AS speed_zone FROM dim_speed_raw),
dim_road AS (SELECT 'Road' || road_no AS road_id, speed_limit AS speed_zone, road_type
             FROM dim_road_raw),
dim_crash AS (
  SELECT DISTINCT crash_id, crash_type, number_fatalities AS severity FROM crashes
),
area_rows AS (
  SELECT * FROM dwellings
  WHERE src_pos < (SELECT min(src_pos) FROM (SELECT src_pos FROM dwellings
                                              ORDER BY src_pos DESC LIMIT 5))
),
dim_lga AS (
  SELECT CAST(row_number() OVER (ORDER BY src_pos) AS BIGINT) AS lga_id, lga_name,
         dwellings AS lga_size
  FROM area_rows
),
population_rows AS (
  SELECT * FROM population
  WHERE src_pos < (SELECT min(src_pos) FROM (SELECT src_pos FROM population
                                              ORDER BY src_pos DESC LIMIT 2))
),
population_by_name AS (
  SELECT lga_name, arg_max({'v': lga_code}, src_pos).v AS lga_code,
         CAST(arg_max({'v': pop_2023}, src_pos).v AS DOUBLE) AS population
  FROM population_rows GROUP BY lga_name
),
dim_lga_wide AS (
  SELECT l.lga_id, l.lga_name, l.lga_size, p.lga_code, p.population
  FROM dim_lga l LEFT JOIN population_by_name p ON l.lga_name = p.lga_name
)""",
])


def _eq(a: str, b: str, cols: list[str], other: list[str] | None = None) -> str:
    other = other or cols
    return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{o}" for c, o in zip(cols, other))


_FACT_ROWS_SQL = """
{name}_rows AS (
  SELECT d.src_pos, d.crash_id, dd.date_id, dl.location_id, dt.time_id, dv.vehicle_id,
         de.event_id, dp.people_id, g.lga_id, {last}
  FROM deaths d
  LEFT JOIN {date} dd ON {date_on}
  LEFT JOIN {location} dl ON {location_on}
  LEFT JOIN dim_time dt ON {time} = dt.time
  LEFT JOIN dim_vehicle dv ON {vehicle_on}
  LEFT JOIN {event} de ON {event_on}
  LEFT JOIN {people} dp ON {people_on}
  LEFT JOIN {lga} g ON d.lga_name = g.lga_name
  LEFT JOIN {last_dim} s ON {last_on}
),
{name} AS (
  SELECT 'Fact' || row_number() OVER (ORDER BY src_pos, lga_id) AS fact_id, crash_id, date_id,
         location_id, time_id, vehicle_id, event_id, people_id, lga_id, {last_col}
  FROM {name}_rows
)"""

NARROW_FACT_SQL = _FACT_ROWS_SQL.format(
    name="fact", last="s.speed_id", last_col="speed_id",
    date="dim_date", date_on=_eq("d", "dd", ["year", "month", "dayweek"]),
    location="dim_location", location_on=_eq("d", "dl", ["state", "sa4_name"]),
    time=time_sql("d.time"), vehicle_on=_eq("d", "dv", ["bus", "heavy_rigid", "articulated"]),
    event="dim_event", event_on=_eq("d", "de", ["christmas", "easter"]),
    people="dim_people", people_on=_eq("d", "dp", ["age_group", "gender"]),
    lga="dim_lga", last_dim="dim_speed", last_on=_eq("d", "s", ["speed_limit"], ["speed_zone"]))

WIDE_FACT_SQL = _FACT_ROWS_SQL.format(
    name="fact_wide", last="s.road_id", last_col="road_id",
    date="dim_date_wide", date_on=_eq("d", "dd", ["year", "month", "dayweek", "day_of_week"]),
    location="dim_location_wide",
    location_on=_eq("d", "dl", ["state", "sa4_name", "remoteness_area"]),
    time=time_sql("d.time"), vehicle_on=_eq("d", "dv", ["bus", "heavy_rigid", "articulated"]),
    event="dim_event_wide", event_on=_eq("d", "de", ["christmas", "easter"]),
    people="dim_people_wide", people_on=_eq("d", "dp", ["age_group", "gender", "age", "road_user"]),
    lga="dim_lga_wide", last_dim="dim_road",
    last_on=_eq("d", "s", ["speed_limit", "road_type"], ["speed_zone", "road_type"]))

# Every dimension and both facts, as one WITH list.
STAR_SQL = ",".join([DEATHS_SQL, DIMENSIONS_SQL, NARROW_FACT_SQL, WIDE_FACT_SQL])


def over_star(select: str) -> str:
    """A statement that reads the star's tables by name."""
    return f"WITH {STAR_SQL}\n{select}"


def over_star_with(ctes_and_select: str) -> str:
    """Like ``over_star``, for a statement that adds its own WITH entries first."""
    return f"WITH {STAR_SQL},\n{ctes_and_select}"
