"""Column functions on boundary and NULL cases."""

from pyspark.sql import functions as F

from starloom.functions import (digits_only, festival_flag, hour_of_day, month_number, parse_time,
                                prefixed_key, speed_category, time_group, to_int, weekday_number)


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_parse_time_accepts_h_m_s_only(spark):
    cells = ["04:05:00", "4:5:0", "04:05", "24:00:00", "-9", None, " 06:41:00 ", "23:59:59",
             "12:60:00", "1:2:3\n", "123:00:00"]
    assert _one(spark, cells, parse_time) == [
        "04:05:00", "04:05:00", None, None, None, None, None, "23:59:59", None, None, None]


def test_hour_and_time_group_boundaries(spark):
    hours = [5, 6, 11, 12, 17, 18, 20, 21, 0, 23]
    assert _one(spark, hours, time_group, "int") == [
        "Early Morning", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening",
        "Night", "Early Morning", "Night"]
    assert _one(spark, ["04:05:00", "23:00:00"], hour_of_day) == [4, 23]


def test_speed_category_and_digits(spark):
    zones = ["39", "40", "80", "81", "-9", "<40", None, "100\n", " 60"]
    assert _one(spark, zones, digits_only) == [True, True, True, True, False, False, None,
                                               False, False]
    assert _one(spark, zones, lambda c: speed_category(to_int(c))) == [
        "Slow", "Medium", "Medium", "Fast", "Slow", "Unknown", "Unknown", "Fast", "Medium"]


def test_festival_weekday_month(spark):
    df = spark.createDataFrame([("Yes", "No"), ("No", "Yes"), ("No", "No"), (None, None),
                                (None, "Yes")], "c string, e string")
    assert [r[0] for r in df.select(festival_flag("c", "e")).collect()] == [
        "Yes", "Yes", "No", "No", "Yes"]
    assert _one(spark, ["Monday", "Sunday", "monday", None], weekday_number) == [1, 7, None, None]
    assert _one(spark, ["Jan", "Dec", "JAN", None], month_number) == [1, 12, None, None]
    assert _one(spark, [1, 12], lambda c: prefixed_key("Fact", c), "int") == ["Fact1", "Fact12"]
