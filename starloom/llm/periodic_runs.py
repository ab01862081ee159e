"""Stretches of text in which the same words return at a fixed distance.

A run of period q and at least two periods matches itself, moved by q words, over q words
or more. Runs of word hashes are indexed that are short enough to lie in every such
overlap. Two equal ones in a document are a seed on the diagonal of their distance, or
lag; the seed is extended both ways, and what a lag has covered isn't extended again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.hashing import mix

MIN_WORDS, MIN_PERIODS = 12, 2
# Lags below MIN_WORDS overlap over half of MIN_WORDS at least.
SEED = MIN_WORDS // 2
BATCH_BYTES = 8_000_000
_BASE = np.uint64(0x9E3779B97F4A7C15)


def extend(words: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """First and last position, the latter exclusive, of the matches with lag `lag` around `at`."""
    def matches(first: int, last: int) -> np.ndarray:
        return words[first:last] == words[first + lag:last + lag]

    end, size = at, 64
    while end < len(words) - lag:
        same = matches(end, min(end + size, len(words) - lag))
        if not same.all():
            end += int(same.argmin())
            break
        end, size = end + len(same), size * 2
    size = 64
    while at > 0:
        same = matches(max(at - size, 0), at)[::-1]
        if not same.all():
            at -= int(same.argmin())
            break
        at, size = at - len(same), size * 2
    return at, end


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of all runs, by start and period. `words` are integers that stand for words.

    Lags are taken in octaves. For lags from `low` on, runs of low / 2 words are
    indexed, and each such run that begins at a multiple of its length is compared with
    the following `low` lags. So there are at most 2 n comparisons an octave, whatever the
    text.
    """
    n = len(words)
    if n < MIN_WORDS:
        return []
    ids = mix((words.astype(np.uint64) + np.uint64(1)) * _BASE)
    grams = np.zeros(n - SEED + 1, np.uint64)
    for k in range(SEED):
        grams = grams * _BASE + ids[k:k + len(grams)]
    grams = mix(grams) | np.uint64(1)
    runs: dict[tuple[int, int], int] = {}
    # of the run that reaches furthest at each position
    reach, period = np.zeros(n, np.int64), np.ones(n, np.int64)
    low, size, step, lags = 1, SEED, 1, MIN_WORDS - 1
    while MIN_PERIODS * low <= n:
        if low > MIN_WORDS:
            grams = mix(grams[:-size // 2] * _BASE + grams[size // 2:]) | np.uint64(1)
        # later grams by lag, one row for each seed; 0 stands beyond the end
        later = np.append(grams[low:], np.zeros(lags + step, np.uint64))
        rows = np.lib.stride_tricks.sliding_window_view(later, lags)[:max(len(grams) - low, 0):step]
        seeds, columns = np.nonzero(rows == grams[:len(rows) * step:step, None])
        seeds, distances = seeds * step, columns + low
        # within a run, multiples of its period only find the run again
        fresh = (reach[seeds] < seeds + distances + size) | (distances % period[seeds] != 0)
        seeds, distances = seeds[fresh], distances[fresh]
        order = np.lexsort([seeds, distances])
        covered: dict[int, int] = {}
        for at, lag in zip(seeds[order].tolist(), distances[order].tolist()):
            if at < covered.get(lag, 0):
                continue
            first, last = extend(words, at, lag)
            covered[lag] = last
            end = last + lag
            if end - first >= max(MIN_WORDS, MIN_PERIODS * lag) and (first, end) not in runs:
                runs[first, end] = lag
                further = reach[first:end] < end
                reach[first:end][further], period[first:end][further] = end, lag
        low, size, step, lags = ((MIN_WORDS, SEED, SEED, MIN_WORDS) if low == 1 else
                                 (2 * low, 2 * size, 2 * step, 2 * lags))
    return sorted((first, end - first, lag) for (first, end), lag in runs.items())


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by one space, without those that repeat a run's first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Find the periodic runs of each text and reduce each to its first period.

    Words are what stands between ASCII white space. A run is a stretch of words that has
    the period q (words q apart are equal), holds 12 words and two periods at least, and
    can't be made longer; q is its smallest period. Returns doc_id, runs (an array of
    start, length and period, by start and period) and collapsed (the text's words
    without those after a run's first period, joined by one space), one row for each row
    of `docs`. Null, empty and blank texts have no runs and an empty collapsed text.
    Other columns are left out. Texts are looked at whole, one at a time.
    """
    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, runs, texts, size = [], [], [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = text.as_py().split()
                numbers = pa.array(words, pa.binary()).dictionary_encode().indices.to_numpy()
                found = find_runs(numbers)
                ids.append(doc_id)
                runs.append([dict(zip(("start", "length", "period"), run)) for run in found])
                texts.append(collapse(words, found))
                size += len(texts[-1])
                if size >= BATCH_BYTES:
                    yield as_batch(ids, runs, texts)
                    ids, runs, texts, size = [], [], [], 0
            yield as_batch(ids, runs, texts)

    def as_batch(ids: list, runs: list, texts: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(runs, run_type),
                                           pa.array(texts, pa.binary()).cast(pa.string())],
                                          ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text")).mapInArrow(find, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs, the first counts, then the one of smallest period.
    exponent_milli is the number of periods in thousandths. runs_sha256 covers a line
    start,length,period for each run. See `collapse_runs` for what a run is.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"), (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
