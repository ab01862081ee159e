"""Edge cases of the star build and its reports on tiny hand-made extracts."""

from pyspark.sql import functions as F

from starloom.plans import checks, reports, star_tables, worksheets
from starloom.plans.star import Star
from tests.extracts import write_extracts


def test_null_region_keeps_its_location_key(spark, scratch):
    folder = write_extracts(spark, scratch, [dict(crash_id=1, sa4_name=None)],
                            [dict(crash_id=1, sa4_name=None)])
    fact = star_tables.fact_fatalities(spark, folder).collect()
    assert len(fact) == 1 and fact[0]["location_id"] is not None
    assert reports.deaths_by_state(spark, folder).collect()[0]["num_crashes"] == 1


def test_sentinel_rule_drops_only_exact_values(spark, scratch):
    deaths = [dict(crash_id=1, speed_limit="-9"), dict(crash_id=1, speed_limit="<40"),
              dict(crash_id=1, speed_limit=None), dict(crash_id=1, gender="-9"),
              dict(crash_id=1, age=None, age_group="-9"), dict(crash_id=1, road_user="Unknown"),
              dict(crash_id=1, sa4_name="Unknown"), dict(crash_id=1, age=-9)]
    folder = write_extracts(spark, scratch, [dict(crash_id=1)], deaths)
    fact = star_tables.fact_fatalities(spark, folder)
    assert fact.count() == 3
    reasons = sorted(r["reason"] for r in star_tables.rejected_fatalities(spark, folder).collect())
    assert reasons == ["age", "age_group", "road_user", "sa4_name", "speed_limit"]
    empty_rule = Star.from_sources(spark, folder, "narrow", sentinels=()).fact()
    assert empty_rule.count() == len(deaths)


def test_fact_numbers_follow_position_after_filtering(spark, scratch):
    deaths = [dict(crash_id=1), dict(crash_id=1, road_user="Unknown"), dict(crash_id=1)]
    folder = write_extracts(spark, scratch, [dict(crash_id=1)], deaths)
    ids = sorted(r["fact_id"] for r in star_tables.fact_fatalities(spark, folder).collect())
    assert ids == ["Fact1", "Fact2"]


def test_deaths_versus_crashes(spark, scratch):
    deaths = [dict(crash_id=1, road_user="Driver"), dict(crash_id=1, road_user="Passenger"),
              dict(crash_id=1, road_user="Passenger")]
    folder = write_extracts(spark, scratch, [dict(crash_id=1, number_fatalities=3)], deaths)
    q1 = {r["road_user"]: r["num_crashes"] for r in reports.deaths_by_road_user(spark, folder).collect()}
    w2 = {r["road_user"]: r["crash_count"] for r in worksheets.crashes_by_road_user(spark, folder).collect()}
    assert q1 == {"Driver": 1, "Passenger": 2}
    assert w2 == {"Driver": 1, "Passenger": 1}


def test_hotspot_sums_dimension_rows_once(spark, scratch):
    crashes = [dict(crash_id=i, lga_name="Area A") for i in range(70)]
    crashes += [dict(crash_id=100 + i, lga_name="Area B") for i in range(69)]
    deaths = [dict(crash_id=c["crash_id"], lga_name=c["lga_name"]) for c in crashes]
    deaths += [dict(crash_id=0, lga_name="Area A")]
    folder = write_extracts(spark, scratch, crashes, deaths,
                            areas=[("Area A", 500), ("Area B", 900)])
    rows = worksheets.crash_hotspot_lgas(spark, folder).collect()
    assert [(r["lga_name"], r["crash_count"], r["dwellings"]) for r in rows] == [("Area A", 70, 500)]


def test_repeated_area_name_doubles_deaths(spark, scratch):
    folder = write_extracts(spark, scratch, [dict(crash_id=1)], [dict(crash_id=1)],
                            areas=[("Area A", 10), ("Area A", 20)])
    fact = star_tables.fact_fatalities(spark, folder).collect()
    assert sorted(r["lga_id"] for r in fact) == [1, 2]
    assert sorted(r["fact_id"] for r in fact) == ["Fact1", "Fact2"]
    lookup = star_tables.crash_dwellings_lookup(spark, folder).collect()
    assert [r["dwellings"] for r in lookup] == [20]


def test_vehicle_mix_keeps_single_and_triple(spark, scratch):
    combos = [(a, b, h) for a in ("Yes", "No") for b in ("Yes", "No") for h in ("Yes", "No")]
    crashes = [dict(crash_id=i, articulated=a, bus=b, heavy_rigid=h)
               for i, (a, b, h) in enumerate(combos)]
    deaths = [dict(crash_id=c["crash_id"], articulated=c["articulated"], bus=c["bus"],
                   heavy_rigid=c["heavy_rigid"]) for c in crashes]
    folder = write_extracts(spark, scratch, crashes, deaths)
    got = {(r["articulated"], r["bus"], r["heavy_rigid"])
           for r in worksheets.crashes_by_vehicle_mix(spark, folder).collect()}
    assert got == {("Yes", "No", "No"), ("No", "Yes", "No"), ("No", "No", "Yes"),
                   ("Yes", "Yes", "Yes")}


def test_speed_categories(spark, scratch):
    zones = ["39", "40", "80", "81", "-9", "<40"]
    crashes = [dict(crash_id=i, speed_limit=z) for i, z in enumerate(zones)]
    deaths = [dict(crash_id=i, speed_limit=z) for i, z in enumerate(zones)]
    folder = write_extracts(spark, scratch, crashes, deaths)
    got = {r["speed_category"]: r["num_crashes"]
           for r in reports.deaths_by_speed_category(spark, folder).collect()}
    assert got == {"Slow": 1, "Medium": 2, "Fast": 1}


def test_time_spellings_share_one_member(spark, scratch):
    cells = ["04:05:00", "4:5:0", "04:05", "24:00:00", "-9"]
    folder = write_extracts(spark, scratch, [dict(crash_id=1)],
                            [dict(crash_id=1, time=c) for c in cells])
    dim = star_tables.time_dimension(spark, folder).collect()
    assert [(r["time"], r["hour"]) for r in dim] == [("04:05:00", 4)]
    fact = star_tables.fact_fatalities(spark, folder).collect()
    assert sorted((r["time_id"] is not None) for r in fact) == [False, False, False, True, True]


def test_key_reports_find_conflicts_and_orphans(spark, scratch):
    crashes = [dict(crash_id=1, number_fatalities=1), dict(crash_id=1, number_fatalities=2)]
    deaths = [dict(crash_id=1), dict(crash_id=99)]
    folder = write_extracts(spark, scratch, crashes, deaths)
    pk = [(r["table_name"], r["key_value"], r["row_count"])
          for r in checks.check_primary_keys(spark, folder).collect()]
    assert pk == [("crash", "1", 2)]
    fk = [(r["key_name"], r["key_value"]) for r in checks.check_foreign_keys(spark, folder).collect()]
    assert fk == [("crash_id", "99")]


def test_empty_deaths_give_null_flag_counts(spark, scratch):
    folder = write_extracts(spark, scratch, [dict(crash_id=1)], [])
    row = reports.deaths_by_vehicle(spark, folder).collect()
    assert len(row) == 1 and all(v is None for v in row[0])


def test_daily_counts_pair_by_position(spark, scratch):
    folder = write_extracts(spark, scratch, [dict(crash_id=1)], [dict(crash_id=1)])
    rows = sorted(star_tables.daily_counts(spark, folder).collect(), key=lambda r: r["date"])
    assert [r["number_fatalities"] for r in rows] == [4, None, None]
    assert [r["weekday_num"] for r in rows] == [1, 2, 3]
    assert rows[0]["date_id"] == 1 and rows[1]["date_id"] is None


def test_fact_plan_stays_in_the_jvm(spark, small_dir):
    plan = Star.from_sources(spark, small_dir, "wide").fact()._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    rows = Star.from_sources(spark, small_dir, "narrow").fact_rows(["location"])
    assert "BroadcastHashJoin" in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.filter(F.col("location_id").isNull()).count() == 0


def test_star_with_given_dimensions_builds_its_own_fact(spark, scratch):
    folder = write_extracts(spark, scratch, [dict(crash_id=1)], [dict(crash_id=1), dict(crash_id=1)])
    shared = Star.from_sources(spark, folder, "narrow")
    assert shared.fact().count() == 2
    people = shared.dimension("people").limit(0)
    other = shared.with_dimensions({"people": people})
    assert other.fact().filter(F.col("people_id").isNotNull()).count() == 0
