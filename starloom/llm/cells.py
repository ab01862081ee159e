"""Counting hashed items over a whole table in a fixed number of cells."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 16


def count_in_cells(table: DataFrame, cells_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                   bits: int) -> np.ndarray:
    """How many of the cell numbers that `cells_of` yields for the table's rows fall in each of 2 ** bits cells.

    The counts of a task leave it as one array for each block of cells. So the shuffle
    grows with the number of tasks and the result has a fixed size, however many
    distinct items there are.
    """
    def blocks(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for block, cells in sums.items():
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()),
                                              "cells": pa.array([cells.tobytes()], pa.binary())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << bits, np.int64)
        pending, held = [], 0
        for batch in batches:
            for cells in cells_of(batch):
                pending.append(cells)
                held += len(cells)
                if held > 2_000_000:
                    total += np.bincount(np.concatenate(pending), minlength=len(total))
                    pending, held = [], 0
        if pending:
            total += np.bincount(np.concatenate(pending), minlength=len(total))
        parts = total.reshape(-1, min(1 << BLOCK_BITS, len(total)))
        yield from blocks({k: part for k, part in enumerate(parts) if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                part = np.frombuffer(cells.as_buffer(), np.int64)
                sums[block] = sums[block] + part if block in sums else part
        yield from blocks(sums)

    schema = "block int, cells binary"
    # the second sum adds the few arrays that the first leaves of each block
    parts = (table.mapInArrow(count, schema)
             .repartition("block", F.pmod(F.spark_partition_id(), F.lit(16))).mapInArrow(add, schema)
             .repartition("block").mapInArrow(add, schema))
    result = np.zeros((max(1, 1 << bits - BLOCK_BITS), min(1 << BLOCK_BITS, 1 << bits)), np.int64)
    # a local iterator would run a job for each partition
    for row in parts.collect():
        result[row.block] += np.frombuffer(row.cells, np.int64)
    return result.reshape(-1)
