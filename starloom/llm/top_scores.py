"""Exact nearest vectors by inner product, with branch and bound over blocks of dimensions.

Candidates lie in vertical layout, one row for each dimension. Scores grow block of
dimensions by block. What the remaining dimensions can still add is bounded by the
lengths of both vectors' remaining parts, and candidates that can't reach the best scores
any more leave the columns before the next block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.staging import read_table, stage
from starloom.llm.vectors import usable_vectors

LEVELS = 256
BLOCK_ROWS = 8192
BLOCK_DIMENSIONS = 8


def best_scores(query: np.ndarray, own: int, vertical: np.ndarray, rest: np.ndarray, ids: np.ndarray,
                count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and scores of the `count` best candidates for one query, all exact.

    `rest` has the length of each candidate's part from each block of dimensions on.
    Doubles hold sums of whole numbers exactly up to 2 ** 53. Where lengths allow larger
    ones, the bounds leave room for rounding, and what they keep is added up in integers.
    """
    ours = np.sqrt(np.append(np.cumsum((query ** 2)[::-1])[::-1], 0.0))
    largest = ours[0] * rest[0].max(initial=0)
    # half a unit covers rounding of the square roots
    room = 0.5 + (largest * len(query) * 2.0 ** -50 if largest >= 2 ** 53 else 0)
    left = np.flatnonzero(ids != own)
    partial, floor = np.zeros(len(left)), -np.inf
    for block in range(len(rest)):
        at = block * BLOCK_DIMENSIONS
        part = query[at:at + BLOCK_DIMENSIONS]
        partial = partial + part @ vertical[at:at + BLOCK_DIMENSIONS][:, left]
        following = at + len(part)
        if following == len(query) or len(left) <= count:
            continue
        slack = ours[following] * rest[block + 1][left]
        if block == 1:
            # whole scores of the most promising candidates give a first floor
            ahead = np.argpartition(-partial, min(4 * count, len(left)) - 1)[:4 * count]
            floor = np.partition(query @ vertical[:, left[ahead]], -count)[-count]
        floor = max(floor, np.partition(partial - slack, -count)[-count])
        keep = partial + slack >= floor - room
        left, partial = left[keep], partial[keep]
    if largest >= 2 ** 53:
        ours = [int(x) for x in query]
        scores = [sum(a * int(b) for a, b in zip(ours, vertical[:, k])) for k in left]
        best = sorted(zip(scores, ids[left].tolist()), key=lambda pair: (-pair[0], pair[1]))[:count]
        return (np.array([k for _, k in best], np.int64),
                np.array([min(max(score, -2 ** 63), 2 ** 63 - 1) for score, _ in best], np.int64))
    order = np.lexsort([ids[left], -partial])[:count]
    return ids[left[order]], partial[order].astype(np.int64)


def top_inner_products(vectors: DataFrame, every: int, count: int = 5) -> DataFrame:
    """The `count` best partners of each vector whose vec_id is divisible by `every`.

    Each component counts as floor(256 * x); the score is the inner product of these
    integers. Ties go to the smaller vec_id. Partners have the same length. Vectors that are null or hold a null or
    non-finite number take no part, nor do rows without vec_id; of several rows with one
    vec_id, all are candidates for other queries, and the id is one query. Returns
    query_id, rank (from 1), vec_id and score. A score that 64 bits can't hold becomes the
    nearest number that they hold; such scores of a query tie. Components up to 1e150 in
    size are allowed.

    Queries and candidates travel in blocks of BLOCK_ROWS rows at most, and each pair of
    blocks is one row of work, so memory doesn't depend on the number of either.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in usable_vectors(batch.column(1)):
                ids = batch.column(0).to_numpy(zero_copy_only=False)[rows].astype(np.int64)
                matrix = np.floor(LEVELS * matrix)
                # most tables fit in half the room
                kind = np.int32 if abs(matrix).max(initial=0) < 2 ** 31 else np.float64
                matrix = matrix.astype(kind)
                for at in range(0, len(ids), BLOCK_ROWS):
                    part = slice(at, at + BLOCK_ROWS)
                    yield pa.RecordBatch.from_pydict({"ids": pa.array([ids[part].tobytes()], pa.binary()),
                                                      "cells": pa.array([matrix[part].tobytes()], pa.binary()),
                                                      "kind": pa.array([np.dtype(kind).str])})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for *row, query_kind, kind in zip(*batch.columns):
                query_ids, queries, ids, cells = (np.frombuffer(c.as_buffer(), t) for c, t in
                                                  zip(row, (np.int64, query_kind.as_py(), np.int64, kind.as_py())))
                queries = queries.reshape(len(query_ids), -1).astype(float)
                vertical = np.ascontiguousarray(cells.reshape(len(ids), -1).T.astype(float))
                if len(vertical) != queries.shape[1]:
                    continue
                squares = np.add.reduceat(vertical ** 2, np.arange(0, len(vertical), BLOCK_DIMENSIONS))
                rest = np.sqrt(np.cumsum(squares[::-1], 0)[::-1])
                found = [best_scores(q, k, vertical, rest, ids, count) for k, q in zip(query_ids.tolist(), queries)]
                sizes = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_pydict({
                    "query_id": pa.array(np.repeat(query_ids, sizes)),
                    "vec_id": pa.array(np.concatenate([f[0] for f in found])),
                    "score": pa.array(np.concatenate([f[1] for f in found]))})

    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null")
    schema = "ids binary, cells binary, kind string"
    blocks = stage(vectors.mapInArrow(pack, schema).withColumn("block", F.monotonically_increasing_id()), "blocks")
    queries = vectors.where(F.col("vec_id") % every == 0).dropDuplicates(["vec_id"]).mapInArrow(pack, schema)
    # each block of queries is sent to every block of candidates
    numbers = blocks.agg(F.collect_list("block").alias("blocks"))
    sent = queries.join(F.broadcast(numbers)).select(
        F.col("ids").alias("query_ids"), F.col("cells").alias("queries"), F.col("kind").alias("query_kind"),
        F.explode("blocks").alias("block"))
    best = (sent.join(blocks, "block").select("query_ids", "queries", "ids", "cells", "query_kind", "kind")
            .mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def top_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best partners of every fiftieth vector, among all vectors."""
    return top_inner_products(read_table(spark, folder, "embeddings"), every=50)
