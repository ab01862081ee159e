"""Packing of tokenised documents into training sequences of a fixed length.

The plan is made from the histogram of piece lengths alone, which has one number for
each length. Patterns of few documents that fill a sequence get repeat counts by
non-negative least squares; what rounding leaves over is packed largest first. Spark then
numbers the pieces of each length and looks up the place of every number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.staging import read_table, stage
from starloom.llm.vocabulary import encoder, tokenizer_file

PARTNERS = 24


def length_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns of two to four lengths that fill a sequence as far as present lengths can.

    Rows hold lengths in falling order, padded with 0.
    """
    size = len(counts) - 1
    present = np.flatnonzero(counts[:size])
    if not len(present):
        return np.zeros((0, 4), int)
    # the largest present length that fits in each room
    fits = np.zeros(size + 1, int)
    fits[present] = present
    fits = np.maximum.accumulate(fits)
    common = np.sort(present[np.argsort(-counts[present], kind="stable")][:PARTNERS])
    one = present[:, None]
    pairs = np.hstack([one, fits[size - one]])
    a, b = (x.reshape(-1) for x in np.meshgrid(present, common))
    a, b = a[a + b < size], b[a + b < size]
    triples = np.stack([a, b, fits[size - a - b]], 1)
    room = size - triples.sum(1)
    quads = np.hstack([triples, fits[room][:, None]])
    split = np.stack([a, b, fits[(size - a - b) // 2]], 1)
    quads2 = np.hstack([split, fits[size - split.sum(1)][:, None]])
    every = np.vstack([np.pad(pairs, ((0, 0), (0, 2))), np.pad(triples, ((0, 0), (0, 1))), quads, quads2])
    return np.unique(-np.sort(-every, axis=1), axis=0)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Non-negative repeats for which the patterns' lengths come close to the histogram.

    Least squares by multiplicative updates, which keep every repeat at 0 or more.
    """
    wanted = counts.astype(float).copy()
    wanted[0] = 0
    real = patterns > 0
    repeats = np.full(len(patterns), wanted.sum() / max(real.sum(), 1))
    goal = (wanted[patterns] * real).sum(1)
    for _ in range(rounds):
        used = np.bincount(patterns[real], np.broadcast_to(repeats[:, None], patterns.shape)[real], len(counts))
        repeats *= goal / np.maximum((used[patterns] * real).sum(1), 1e-12)
    return repeats


def plan_sequences(counts: np.ndarray) -> list[tuple[dict[int, int], int]]:
    """({length: pieces of it}, sequences packed so) for a histogram of piece lengths."""
    left, plan = counts.astype(np.int64).copy(), []
    size = len(counts) - 1
    if left[size]:
        plan.append(({size: 1}, int(left[size])))
        left[size] = 0
    patterns = length_patterns(left)
    if len(patterns):
        repeats = fit_repeats(patterns, left)
        waste = size - patterns.sum(1)
        for k in np.lexsort([-repeats, waste]):
            if repeats[k] >= 1 and waste[k] == 0:
                parts, each = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
                times = int(min(repeats[k], (left[parts] // each).min()))
                if times:
                    left[parts] -= times * each
                    plan.append((dict(zip(parts.tolist(), each.tolist())), times))
    # residuals: the largest piece, then again and again the largest that still fits
    while left.any():
        room, taken = size, {}
        rest = left.copy()
        while room and (fitting := np.flatnonzero(rest[:room + 1])).size:
            part = int(fitting[-1])
            number = min(int(rest[part]), room // part)
            taken[part] = number
            rest[part] = 0
            room -= part * number
        times = int(min(left[p] // n for p, n in taken.items()))
        for p, n in taken.items():
            left[p] -= times * n
        plan.append((taken, times))
    return plan


def places(plan: list[tuple[dict[int, int], int]]) -> list[tuple[int, int, int, int, int]]:
    """(length, first and last number among its pieces, first sequence, offset) of each slot."""
    rows, used, sequence = [], {}, 0
    for parts, times in plan:
        offset = 0
        for length, number in sorted(parts.items(), reverse=True):
            for _ in range(number):
                first = used.get(length, 0)
                rows.append((length, first, first + times - 1, sequence, offset))
                used[length] = first + times
                offset += length
        sequence += times
    return rows


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack every document's token ids, followed by `end_id`, into sequences of at most `size` ids.

    Takes doc_id and text; a null text counts as empty, so it is one id long. Only longer
    documents are cut; all their pieces but the first are `size` long. Returns for each
    piece doc_id, piece, start (ids of the document before it), length, ids_crc32,
    sequence_id and offset (its place there). Each row is a document of its own, also if
    it repeats a doc_id or has none.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = encoder(tokenizer).ids
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(ids_of(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                start, stop = 0, (len(ids) - 1) % size + 1
                for piece in range(-(-len(ids) // size)):
                    length = stop - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[start:stop]), task, int(seen[length])))
                    seen[length] += 1
                    start, stop = stop, stop + size
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
    cut = stage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        pieces, "doc_id long, piece int, start long, length long, ids_crc32 long, task long, nth long"), "pieces")

    by_task = cut.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = by_task.select("length", "task", (F.sum("n").over(
        Window.partitionBy("length").orderBy("task")) - F.col("n")).alias("before"))
    counts = np.zeros(size + 1, np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `size` rows
        counts[row.length] = row.n
    slots = docs.sparkSession.createDataFrame(
        places(plan_sequences(counts)),
        "slot_length long, first long, last long, first_sequence long, offset long")
    numbered = cut.join(before, ["length", "task"]).withColumn("number", F.col("nth") + F.col("before"))
    return (numbered.join(F.broadcast(slots), F.expr("length = slot_length and number between first and last"))
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 ids of the 50k byte-level vocabulary."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
