"""Near-duplicate vectors by a forest of random-projection trees.

Each tree cuts the space at medians along random directions. Vectors close to a cut go
to both sides, so near neighbours seldom part, and further trees cut elsewhere. Vectors
are compared within leaves only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import connected_components
from starloom.llm.staging import distinct_ids, read_table, stage
from starloom.llm.vectors import usable_vectors

# The cuts are fitted to this many vectors at most; all vectors are then filed.
SAMPLE = 20_000
TREES = 4
SPILL = 0.02
LEAF = 400
# Leaves with more vectors are compared as pairs of parts of about this size.
PART = 2048


class Tree:
    """Cuts of one tree: node k has the children 2k + 1 and 2k + 2."""

    def __init__(self, sample: np.ndarray, depth: int, seed: int):
        random = np.random.default_rng(seed)
        self.depth = depth
        self.directions = random.normal(size=(2 ** depth - 1, sample.shape[1]))
        self.directions /= np.linalg.norm(self.directions, axis=1, keepdims=True)
        self.cuts = np.zeros(2 ** depth - 1)
        members = {0: np.arange(len(sample))}
        for node in range(2 ** depth - 1):
            rows = members.pop(node)
            along = sample[rows] @ self.directions[node]
            self.cuts[node] = np.median(along) if len(rows) else 0
            members[2 * node + 1], members[2 * node + 2] = rows[along < self.cuts[node]], rows[along >= self.cuts[node]]

    def leaves(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) for each leaf that a vector belongs to."""
        rows, nodes = np.arange(len(matrix)), np.zeros(len(matrix), np.int64)
        for _ in range(self.depth):
            beyond = np.einsum("ij,ij->i", matrix[rows], self.directions[nodes]) - self.cuts[nodes]
            low, high = beyond < SPILL, beyond >= -SPILL
            rows, nodes = (np.concatenate([rows[low], rows[high]]),
                           np.concatenate([2 * nodes[low] + 1, 2 * nodes[high] + 2]))
        return rows, nodes


def compare_leaf(rows: pd.DataFrame, leaf: int, least: float) -> pd.DataFrame:
    """Links of one leaf, or of two parts of it: each vector's number, and one that it is connected to.

    A pair that meets in several leaves counts in the first of them only.
    """
    matrix = np.stack(rows.unit.to_numpy())
    parts, copies = rows["part"].to_numpy(), rows["copies"].to_numpy()
    earlier = [[k for k in leaves if k < leaf] for leaves in rows.leaves]
    codes = {k: n for n, k in enumerate(sorted({k for own in earlier for k in own}))}
    shared = np.zeros((len(rows), len(codes) + 1), np.float32)
    for n, own in enumerate(earlier):
        shared[n, [codes[k] for k in own]] = 1
    links, group = np.zeros(len(rows), np.int64), np.arange(len(rows))
    ends = []
    for at in range(0, len(rows), 1024):
        block = slice(at, at + 1024)
        linked = (matrix[block] @ matrix.T >= least) & (shared[block] @ shared.T == 0)
        linked &= np.arange(at, at + len(linked))[:, None] != np.arange(len(rows))
        if rows["first"].iloc[0] != rows["second"].iloc[0]:
            linked &= parts[block][:, None] != parts
        links[block] = linked @ copies
        ends.append(np.argwhere(linked) + [at, 0])
    a, b = np.concatenate(ends).T
    while True:
        least_of = np.minimum(group[a], group[b])
        if (group[a] == least_of).all() and (group[b] == least_of).all():
            break
        np.minimum.at(group, a, least_of)
        np.minimum.at(group, b, least_of)
    found = links > 0
    ids = rows.node.to_numpy()
    return pd.DataFrame({"node": ids[found], "other": ids[group[found]], "links": links[found]})


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Link vectors of one label and length whose cosine is at least `least`, and group them.

    Takes vec_id, embedding and label. Returns vec_id, n_links, component_id (the
    smallest vec_id that links lead to) and kept (whether that is the vector itself).
    Vectors that are null, zero or hold a null or non-finite number, and those without a
    label, link with nothing. Rows that repeat a vec_id count once; rows without one are
    left out. Links are never false; the forest finds nearly all.
    """
    spark = vectors.sparkSession

    def units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in usable_vectors(batch.column(2)):
                size = np.linalg.norm(matrix, axis=1)
                fine = size > 0
                matrix = matrix[fine] / size[fine, None]
                chosen = batch.select([0, 1]).take(pa.array(rows[fine]))
                offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*chosen.columns, pa.ListArray.from_arrays(offsets, pa.array(matrix.reshape(-1)))],
                    ["vec_id", "label", "unit"])

    rows = stage(distinct_ids(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding"),
                              "vec_id"), "vectors")
    label = rows.schema["label"].dataType.simpleString()
    usable = stage(rows.where("label is not null").select("vec_id", "label", "embedding")
                   .mapInArrow(units, f"vec_id long, label {label}, unit array<double>")
                   .withColumns({"one": F.xxhash64("unit"), "two": F.xxhash64(F.lit(1), "unit")}), "units")
    # equal vectors are one node, which stands for all of them
    same = ["label", "one", "two"]
    nodes = stage(usable.groupBy(*same).agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "nodes")
    single = usable.join(nodes.select("node", "copies"), F.col("vec_id") == F.col("node")).select(
        "node", "label", "copies", "unit")

    single = stage(single, "single")
    # each length has a forest of its own
    lengths = [r.n for r in single.select(F.size("unit").alias("n")).distinct().collect()]
    found = [stage(leaf_links(single.where(F.size("unit") == n), least), "leaf-links") for n in lengths or [0]]
    found = reduce(DataFrame.union, found)
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    described = (nodes.join(links, "node", "left").join(groups, "node", "left")
                 .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component", "node").alias("component_id")))
    linked = usable.join(described, same).select("vec_id", "n_links", "component_id")
    return (rows.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def leaf_links(single: DataFrame, least: float) -> DataFrame:
    """Links between distinct vectors (node, other, links), leaf by leaf."""
    sample = single.orderBy(F.xxhash64("node")).limit(SAMPLE).select("unit").toPandas()
    schema = "node long, other long, links long"
    if sample.empty:
        return single.sparkSession.createDataFrame([], schema)
    sample = np.stack(sample.unit.to_numpy())
    most = single.groupBy("label").count().agg(F.max("count")).first()[0]
    depth = int(np.clip(np.ceil(np.log2(max(most, 1) / LEAF)), 0, np.log2(len(sample) / 8 + 1)))
    forest = single.sparkSession.sparkContext.broadcast([Tree(sample, depth, seed) for seed in range(TREES)])

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                matrix = np.stack(frame.unit.to_numpy())
                own: list[list[int]] = [[] for _ in range(len(frame))]
                for k, tree in enumerate(forest.value):
                    for row, leaf in zip(*(x.tolist() for x in tree.leaves(matrix))):
                        own[row].append(k << 24 | leaf)
                yield frame.assign(leaves=own)

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in single.schema)
    filed = stage(single.mapInPandas(file, types + ", leaves array<int>").withColumn("leaf", F.explode("leaves")),
                  "filed")
    parts = filed.groupBy("label", "leaf").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    spread = (filed.join(parts, ["label", "leaf"])
              .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .withColumns({"first": F.least("part", "with"), "second": F.greatest("part", "with")}))
    return (spread.drop("parts", "with").groupBy("label", "leaf", "first", "second")
            .applyInPandas(lambda key, rows: compare_leaf(rows, int(key[1]), least), schema))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with equal labels and a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
