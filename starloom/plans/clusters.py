"""Areas where fatal crashes piled up for some months, and how likely chance alone explains it.

A window is one area and up to a year of consecutive months. Its score says how much
likelier its crashes are if the area had a rate of its own in these months. Whether a
score is remarkable depends on how many windows there are, so the highest score is
compared with the highest ones of shuffled data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.materialize import materialize
from starloom.plans.areas import with_area_code
from starloom.plans.revisions import latest_reports
from starloom.session import ship_package
from starloom.sources.raw import Extracts

LONGEST_WINDOW = 12
SHUFFLES = 1000
SHUFFLES_PER_TASK = 25
AREAS_AT_ONCE = 32


def window_scores(counts: np.ndarray, areas: np.ndarray, months: np.ndarray, length: int,
                  least: float = 0.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Crashes, expected crashes and scores of all windows of one length.

    ``counts`` has a row for each area and a column for each month. ``areas`` holds the
    crashes of each row's area, ``months`` those of each month in all areas. Windows that
    can't score more than ``least`` get 0.
    """
    def inside(values: np.ndarray) -> np.ndarray:
        sums = np.cumsum(values, axis=-1)
        return sums[..., length - 1:] - np.concatenate([np.zeros_like(sums[..., :1]), sums[..., :-length]], axis=-1)

    total = months.sum()
    crashes = inside(counts)
    expected = areas[:, None] * inside(months) / total
    scores = np.zeros(crashes.shape)
    excess = crashes - expected
    # a score is at most the window's chi-square statistic, which needs no logarithm
    more = (excess > 0) & (excess * excess * total > least * expected * (total - expected))
    c, e = crashes[more], expected[more]
    scores[more] = c * np.log(c / e) + (total - c) * np.log((total - c) / (total - e))
    return crashes, expected, scores


def window_lengths(months: np.ndarray) -> range:
    return range(1, min(LONGEST_WINDOW, len(months)) + 1)


def highest_shuffled_score(areas: np.ndarray, months: np.ndarray, seed: int) -> float:
    """The highest score of any window after the months are shuffled among all crashes.

    Areas draw their months in turn from those that are left. This takes as long for many
    crashes as for few; numpy draws from up to a billion, more than there ever were.
    """
    rng = np.random.default_rng(seed)
    left, top = months.copy(), 0.0
    # a few areas at a time stay in the processor's cache
    for block in np.split(areas, range(AREAS_AT_ONCE, len(areas), AREAS_AT_ONCE)):
        counts = np.empty((len(block), len(months)), dtype=np.int64)
        for k, crashes in enumerate(block):
            counts[k] = rng.multivariate_hypergeometric(left, crashes)
            left -= counts[k]
        for length in window_lengths(months):
            top = max(top, window_scores(counts, block, months, length, top)[2].max())
    return top


def _highest_shuffled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"top": [highest_shuffled_score(np.asarray(areas), np.asarray(months), seed)
                                    for seed, areas, months in zip(batch["id"], batch["areas"], batch["months"])]})


def _best_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def best(area) -> tuple:
        months = np.asarray(area.months)
        counts = np.zeros((1, len(months)), dtype=np.int64)
        for entry in area.known:
            counts[0, entry["m"] - area.first] = entry["n"]
        found = None
        for length in window_lengths(months):
            crashes, expected, scores = (v[0] for v in window_scores(counts, counts.sum(axis=1), months, length))
            start = int(scores.argmax())
            # of equal windows the earliest counts, then the shortest
            if found is None or (scores[start], -start) > (found[4], -found[1]):
                found = (area.lga_code, start, length, crashes[start], scores[start], expected[start])
        code, start, length, crashes, score, expected = found
        m = area.first + start
        return code, m // 12, m % 12 + 1, length, crashes, expected, score

    for batch in batches:
        yield pd.DataFrame([best(area) for area in batch.itertuples(index=False)],
                           columns=["lga_code", "first_year", "first_month", "months", "crashes", "expected", "score"])


def find_clusters(counts: DataFrame) -> DataFrame:
    """Each area's highest-scoring window, from (lga_code, m, n): n crashes in month m since year 0.

    p_value is the share of shuffles in which any window of any area scores at least as
    high. The shuffles run in parallel and need only the crashes of each area and month.
    """
    ship_package(counts.sparkSession)
    counts = materialize(counts)
    # one row: it grows with the calendar and the list of areas, not with the crashes
    calendar = (counts.groupBy("m").agg(F.sum("n").alias("n"))
                .agg(F.min("m").alias("first"), F.max("m").alias("last"), F.map_from_entries(F.collect_list(F.struct("m", "n"))).alias("n"))
                .where("first is not null")
                .select("first", F.expr("transform(sequence(first, last), m -> coalesce(try_element_at(n, m), 0L))").alias("months")))
    by_area = counts.groupBy("lga_code").agg(F.sum("n").alias("n"), F.collect_list(F.struct("m", "n")).alias("known"))
    areas = by_area.agg(F.transform(F.sort_array(F.collect_list(F.struct("lga_code", "n"))), lambda a: a["n"]).alias("areas"))
    margins = materialize(calendar.join(F.broadcast(areas)))
    shuffles = counts.sparkSession.range(0, SHUFFLES, 1, SHUFFLES // SHUFFLES_PER_TASK).join(F.broadcast(margins))
    tops = shuffles.select("id", "areas", "months").mapInPandas(_highest_shuffled, "top double").agg(F.collect_list("top").alias("tops"))
    windows = (by_area.join(F.broadcast(margins.select("first", "months"))).select("lga_code", "known", "first", "months")
               .mapInPandas(_best_windows, "lga_code string, first_year int, first_month int, months int, "
                                           "crashes long, expected double, score double"))
    reached = F.size(F.filter("tops", lambda top: top >= F.col("score")))
    return windows.join(F.broadcast(tops)).select(*windows.columns, (reached / F.lit(float(SHUFFLES))).alias("p_value"))


def crash_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where and when each area's fatal crashes piled up most, by the current report of each crash.

    Crashes whose area has no code are left out.
    """
    x = Extracts(spark, source_dir)
    current = latest_reports(x.crashes.select("crash_id", "src_pos", "loaded_at", "year", "month", "lga_name"))
    # crashes are counted by spelling first, so that a busy area is a few rows of the join
    spelt = current.groupBy("lga_name", (F.col("year") * 12 + F.col("month") - 1).alias("m")).agg(F.count("*").alias("n"))
    coded = with_area_code(spelt, x.population).where("lga_code is not null and m is not null")
    return find_clusters(coded.groupBy("lga_code", "m").agg(F.sum("n").alias("n")))
