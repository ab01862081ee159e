"""Near-duplicate documents by a Jaccard join over word shingles.

The join indexes a prefix of each document's shingles, rarest first. A document whose
prefix would meet many others takes a longer prefix, and in return must share more of
it before its set is compared (adaptive multi-match prefixes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.cells import count_in_cells
from starloom.llm.components import link_by_keys
from starloom.llm.hashing import MARK_NAMES, MARK_TYPES, MARKS, mark_columns, mix, parity_marks, shingle_sets
from starloom.llm.set_pairs import IdFilter, similar_pairs
from starloom.llm.staging import Scratch, read_table, stage

# Shingle counts are kept in this many cells, which a shingle's hash chooses.
CELL_BITS = 20
# Most shared shingles that a document may ask for, and the cost of comparing two sets
# against that of reading an index entry.
MOST_SHARED = 4
COMPARE_COST = 32


def shingle_costs(docs: DataFrame, width: int) -> np.ndarray:
    """How frequent the shingles of each cell are over all documents, as a power of two.

    0 stands for cells that hold no more than chance brings.
    """
    def cells_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for shingles in shingle_sets(batch.column(0), width):
            yield (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)

    cells = count_in_cells(docs.select("text"), cells_of, CELL_BITS)
    # in place: the driver would otherwise hold several copies of the cells
    costs = cells.astype(np.float32)
    costs /= 2 * cells.mean() + 16
    np.log2(np.maximum(costs, 1, out=costs), out=costs)
    return costs.astype(np.uint8)


def index_entries(shingles: np.ndarray, costs: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """The shingles under which a set is indexed, and how many of them a partner must share.

    In any fixed order of all shingles, two sets of the wanted similarity share at least
    k of their first (size - least overlap + k). The order here is rare cells first.
    """
    size = len(shingles)
    cost = costs[(shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)]
    order = np.sort((cost.astype(np.uint64) << np.uint64(56)) | (shingles >> np.uint64(8)))
    overlap = -(-percent * size // 100)
    most = min(MOST_SHARED, overlap)
    base = size - overlap
    met = np.cumsum(np.exp2((order[:base + most] >> np.uint64(56)).astype(float) * 1.0) - 0.9)[base:]
    shared = 1 + int(np.argmin([m * (1 + COMPARE_COST / k) + k for k, m in enumerate(met, 1)]))
    return order[:base + shared], shared


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of `width`-word shingles have a Jaccard index of `percent` % or more.

    Takes doc_id and text; other columns are ignored. Returns for each row doc_id,
    n_shingles and component_id, the smallest doc_id that links lead to. Words are split
    at ASCII white space and compared without the case of A-Z. A text with fewer words
    than a shingle has one shingle; an empty or null text has none and links with
    nothing. Rows that repeat a doc_id count as one document. A null doc_id stays null
    and never names a component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    costs = spark.sparkContext.broadcast(shingle_costs(docs, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in shingle_sets(batch.column(1), width):
                if len(shingles):
                    keys, need = index_entries(shingles, costs.value, percent)
                    prints = [int(mix(shingles + np.uint64(k)).sum().astype(np.int64)) for k in (1, 2)]
                    rows.append((len(shingles), *prints, need, keys.astype(np.int64), parity_marks(shingles)[0]))
                else:
                    rows.append((0, 0, 0, 0, np.zeros(0, np.int64), np.zeros(MARKS, np.int64)))
            size, one, two, need, keys, marks = zip(*rows) if rows else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(one, pa.int64()),
                 pa.array(two, pa.int64()), pa.array(need, pa.int32()), pa.array(keys, pa.list_(pa.int64())),
                 *mark_columns(np.array(marks, np.int64).reshape(-1, MARKS))],
                ["doc_id", "size", "one", "two", "need", "keys", *MARK_NAMES])

    def texts(wanted: IdFilter) -> DataFrame:
        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(wanted.may_have(batch.column(0).to_numpy())))
        return docs.where("doc_id is not null").toDF("node", "text").mapInArrow(choose, "node long, text string")

    with Scratch(spark) as scratch:
        def verify(pairs: DataFrame) -> DataFrame:
            wanted = IdFilter(pairs.select("a").union(pairs.select("b")))
            chosen_texts = scratch.stage(texts(wanted))
            wanted.release()
            return similar_pairs(pairs, chosen_texts, percent, lambda column: shingle_sets(column, width))

        same = ["size", "one", "two"]
        # the keys and marks of all documents go as soon as each distinct set has its own
        with Scratch(spark) as wide:
            described = wide.stage(docs.mapInArrow(
                describe, "doc_id long, size long, one long, two long, need int, keys array<long>, " + MARK_TYPES))
            costs.destroy()
            # documents with equal sets are one node, named by the smallest of their ids
            rest = F.struct("need", "keys", *MARK_NAMES)
            nodes = scratch.stage(described.where("size > 0").groupBy(*same)
                                  .agg(F.min("doc_id").alias("node"), F.first(rest).alias("rest"))
                                  .select("node", *same, "rest.*"))
            described = scratch.stage(described.select("doc_id", *same))
        chosen = nodes.where("node is not null").drop("one", "two")
        found = link_by_keys(chosen.select(F.explode("keys").alias("key"), "node", "size"),
                             lambda shared: chosen.drop("keys").join(shared, "node"), percent, verify)
        groups = nodes.select("node", *same).join(found, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
        return stage(described.select("doc_id", *same).join(groups, same, "left")
                     .select("doc_id", F.col("size").alias("n_shingles"),
                             F.coalesce("component", "doc_id").alias("component_id")), "groups")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=90)
