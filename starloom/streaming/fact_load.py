"""Streaming load of death records into the narrow fact table.

Dimensions derived from crashes and the dwelling report are built once from those
extracts, read whole. The time and people dimensions grow with the stream: each batch
adds the members it sees first, numbered after the existing ones in order of first
position, before its facts are keyed. Fact numbers continue from the facts already
loaded; because the stream arrives in ``src_pos`` order, the result equals the batch
build row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.columns import hour_of_day, parse_time, prefixed_key, time_group
from starloom.operators.keys import extend_surrogate_keys, first_seen_many, number_rows
from starloom.plans.exports import STAR_SCHEMAS
from starloom.plans.star import FACT_KEYS, Star
from starloom.sources.files import stream_glob
from starloom.sources.raw import Extracts
from starloom.streaming.common import (all_batches, earlier_batches, job_folder, read_arrivals,
                                       run_to_end, write_batch)

STATIC_DIMENSIONS = ["date", "location", "vehicle", "event", "lga", "speed"]
# What the fact and its dimensions need of a death record.
SOURCE_COLUMNS = ["src_pos", "crash_id", "state", "month", "year", "dayweek", "time", "bus", "heavy_rigid",
                  "articulated", "speed_limit", "road_user", "gender", "age", "sa4_name", "lga_name",
                  "christmas", "easter", "age_group"]


def load_facts(spark: SparkSession, source_dir: str, path: str, out: str) -> DataFrame:
    """Stream fatality files at ``path`` into ``out/fact``, ``out/dim_time`` and
    ``out/dim_people``; crash-derived dimensions come from ``source_dir``."""
    extracts = Extracts(spark, source_dir)
    star = Star(extracts, "narrow")
    for name in STATIC_DIMENSIONS:
        star.dimension(name)
    paths = {name: f"{out}/{name}" for name in ("fact", "dim_time", "dim_people")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Each use of a batch reads its files again, so one pass finds the members of both dimensions.
        firsts = first_seen_many(batch.withColumn("time", parse_time("time")),
                                 {"people": ["age_group", "gender"], "time": ["time"]})
        people_before = earlier_batches(spark, paths["dim_people"], batch_id, STAR_SCHEMAS["people"])
        new_people = extend_surrogate_keys(firsts["people"], people_before, ["age_group", "gender"],
                                           "people_id", "__first")
        write_batch(new_people, paths["dim_people"], batch_id)

        times = firsts["time"].filter(F.col("time").isNotNull())
        times_before = earlier_batches(spark, paths["dim_time"], batch_id, STAR_SCHEMAS["time"])
        new_times = extend_surrogate_keys(times, times_before, ["time"], "time_id", "__first")
        new_times = new_times.select("time_id", "time", hour_of_day("time").alias("hour"),
                                     time_group(hour_of_day("time")).alias("time_group"))
        write_batch(new_times, paths["dim_time"], batch_id)

        people = earlier_batches(spark, paths["dim_people"], batch_id + 1, STAR_SCHEMAS["people"])
        time = earlier_batches(spark, paths["dim_time"], batch_id + 1, STAR_SCHEMAS["time"])
        batch_star = star.with_dimensions({"people": people, "time": time})
        rows = batch_star.fact_rows(source=batch).select("src_pos", "crash_id",
                                                         *FACT_KEYS["narrow"])
        start = earlier_batches(spark, paths["fact"], batch_id, STAR_SCHEMAS["fact"]).count()
        numbered = number_rows(rows, ["src_pos", "lga_id"], "__n")
        fact = numbered.select(
            prefixed_key("Fact", F.col("__n") + F.lit(start)).alias("fact_id"),
            "crash_id", *FACT_KEYS["narrow"])
        write_batch(fact, paths["fact"], batch_id)

    run_to_end(read_arrivals(spark, "fatalities", path).select(*SOURCE_COLUMNS), handle, f"{out}/_checkpoint")
    return all_batches(spark, paths["fact"], STAR_SCHEMAS["fact"])


def stream_fatalities_to_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Narrow fact table loaded from the fatality file stream of ``source_dir``."""
    path = stream_glob(source_dir, "fatalities")
    return load_facts(spark, source_dir, path, job_folder(spark, "fatalities_to_fact", path))
