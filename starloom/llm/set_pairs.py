"""Comparing candidate pairs by the whole sets of hashes behind them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 26


class IdFilter:
    """Which 64-bit ids may belong to a table: 8 MB, however many there are.

    Tasks skip rows that no pair needs. The filter may let others pass, and does so more
    often as the table of ids grows; a later join drops them.
    """

    def __init__(self, ids: DataFrame):
        cell = F.expr(f"1 + (id & {(1 << FILTER_BITS) - 1})")
        rows = (ids.toDF("id").select(cell.alias("cell"))
                .groupBy(F.expr("bitmap_bucket_number(cell)").alias("bucket"))
                .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(cell))").alias("bits")))
        bits = np.zeros((1 << FILTER_BITS - 15, 4096), np.uint8)
        # a local iterator would run a job for each partition
        for row in rows.collect():
            bits[row.bucket - 1] = np.frombuffer(row.bits, np.uint8)
        self.bits = ids.sparkSession.sparkContext.broadcast(bits.reshape(-1))

    def release(self) -> None:
        """Free the filter everywhere, once what it chose is staged."""
        self.bits.destroy()

    def may_have(self, ids: np.ndarray) -> np.ndarray:
        cell = ids.astype(np.int64) & ((1 << FILTER_BITS) - 1)
        return (self.bits.value[cell >> 3] >> (cell & 7).astype(np.uint8) & 1).astype(bool)


def similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int,
                  sets_of: Callable[[pa.Array], Iterator[np.ndarray]]) -> DataFrame:
    """Those pairs a, b whose sets have a Jaccard index of at least `percent` %.

    `texts` has node and text, and `sets_of` gives the sorted distinct hashes of each text.
    Texts travel instead of their sets, because they take far less room.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(sets_of(batch.column(2)), sets_of(batch.column(3))):
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= percent * (len(both) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(
                pa.array(keep, pa.bool_()))

    # texts that no pair needs aren't shuffled as long as Spark finds the ids small enough to broadcast
    ids = pairs.select("a").union(pairs.select("b")).toDF("node")
    texts = texts.select("node", "text").join(ids, "node", "left_semi")
    return (pairs.join(texts.toDF("a", "x"), "a").join(texts.toDF("b", "y"), "b")
            .select("a", "b", "x", "y").mapInArrow(compare, "a long, b long").distinct())
