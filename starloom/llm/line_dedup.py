"""Removal of lines that repeat, exactly or nearly, anywhere in a corpus.

Lines get MinHash signatures over character shingles. Bands of the signatures propose
pairs, the whole shingle sets confirm them, and each group of linked lines keeps its
first occurrence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import link_by_keys
from starloom.llm.hashing import (MARK_NAMES, MARK_TYPES, char_shingles, mark_columns, mix, parity_marks,
                                  span_hashes, text_slices)
from starloom.llm.set_pairs import IdFilter, similar_pairs
from starloom.llm.staging import Scratch, read_table, stage

CHARS = 7
# Share of the pairs right at the limit that must have a band in common.
RECALL = 0.985
# Longer bands propose fewer dissimilar pairs, but more of them are needed.
MOST_BANDS, MOST_ROWS = 10, 4
KEPT_LINES = 1_000_000


def bands_for(percent: int) -> tuple[int, int]:
    """How many bands of how many rows find RECALL of the pairs with a Jaccard index of `percent` %."""
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    for rows in range(MOST_ROWS, 0, -1):
        missed = 1 - (percent / 100) ** rows
        bands = math.ceil(math.log(1 - RECALL) / math.log(missed)) if missed else 1
        if bands <= MOST_BANDS:
            break
    return bands, rows


def lines_of(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, text numbers, line numbers, starts, ends) of the lines with visible characters."""
    for first, data, offsets in text_slices(column):
        breaks = np.flatnonzero(data == 10)
        owner = np.searchsorted(offsets, breaks, "right") - 1
        # every text begins a line, and so does every byte after a line break
        text = np.concatenate([np.arange(len(offsets) - 1), owner])
        start = np.concatenate([offsets[:-1], breaks + 1])
        order = np.lexsort([start, text])
        text, start = text[order], start[order]
        line = np.arange(len(text)) - np.searchsorted(text, text)
        end = np.append(start[1:] - 1, len(data))
        last = np.append(text[1:] != text[:-1], True)
        end[last] = offsets[text[last] + 1]
        visible = np.concatenate([[0], np.cumsum(data > 32)])
        keep = visible[end] > visible[start]
        yield data, first + text[keep], line[keep], start[keep], end[keep]


def line_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each line."""
    for _, data, offsets in text_slices(column):
        shingles, begin = char_shingles(data, offsets[:-1], offsets[1:], CHARS)
        for a, b in zip(begin[:-1], begin[1:]):
            yield np.unique(shingles[a:b])


def distinct_sets(shingles: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct shingles of each span, one span after the other, and their numbers."""
    for a, b in zip(begin[:-1], begin[1:]):
        shingles[a:b].sort()
    fresh = np.append(True, shingles[1:] != shingles[:-1])
    fresh[begin[:-1]] = True
    return shingles[fresh], np.add.reduceat(fresh, begin[:-1], dtype=np.int64)


def occurrence_marks(hashes: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """A number for a line's text at its place in a document."""
    return mix(hashes + mix(lines.astype(np.uint64))).view(np.int64)


def remove_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Keep one line of each group of lines that are equal or similar.

    Lines are similar if their sets of 7-character shingles have a Jaccard index of
    `percent` % or more, without the case of A-Z; groups follow links. Of the pairs right
    at that limit, 98.5 % or more are found, and of more similar ones a greater share (at
    80 %, all but one in 5,000 of those with an index of 0.9). The occurrence in
    the smallest doc_id, and there the first, stays. Blank lines always stay. Returns
    the columns of `docs` with `text` changed, and n_lines and n_removed (lines that
    aren't blank). A null text stays null. Rows with a null doc_id stay as they are and
    don't count; rows that repeat a doc_id are treated alike.
    """
    bands, rows = bands_for(percent)
    multipliers = mix(np.arange(7, 7 + bands * rows, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # a line's keys leave a task once, so a line that fills the corpus isn't sent for each occurrence
        keyed: set[int] = set()
        for batch in batches:
            ids = batch.column(0).to_numpy()
            if len(keyed) > KEPT_LINES:
                keyed.clear()
            for data, text, line, start, end in lines_of(batch.column(1)):
                if not len(start):
                    continue
                hashes = span_hashes(data, start, end)
                shingles, begin = char_shingles(data, start, end, CHARS)
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                product = np.empty_like(short)
                keys = np.empty((len(start), bands), np.uint64)
                for band in range(bands):
                    key = np.full(len(start), band, np.uint64)
                    for m in multipliers[band * rows:(band + 1) * rows]:
                        key = mix(key + np.minimum.reduceat(np.multiply(short, m, out=product), begin[:-1]))
                    keys[:, band] = key
                fresh = np.array([n not in keyed and not keyed.add(n) for n in hashes.tolist()])
                keys = keys[fresh]
                offsets = np.concatenate([[0], bands * np.cumsum(fresh)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[text]), pa.array(line, pa.int64()), pa.array(hashes.view(np.int64)),
                     pa.array(occurrence_marks(hashes, line)),
                     pa.ListArray.from_arrays(offsets, pa.array(keys.reshape(-1).view(np.int64)))],
                    ["doc_id", "line", "node", "mark", "keys"])

    def gather(wanted: IdFilter) -> DataFrame:
        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            seen: set[int] = set()
            for batch in batches:
                for data, _, _, start, end in lines_of(batch.column(1)):
                    nodes = span_hashes(data, start, end).view(np.int64)
                    ask = np.flatnonzero(wanted.may_have(nodes))
                    ask = ask[[n not in seen and not seen.add(n) for n in nodes[ask].tolist()]] if len(ask) else ask
                    if len(ask):
                        hashes, sizes = distinct_sets(*char_shingles(data, start[ask], end[ask], CHARS))
                        marks = parity_marks(hashes, np.repeat(np.arange(len(ask)), sizes), len(ask))
                        lines = [data[a:b].tobytes() for a, b in zip(start[ask].tolist(), end[ask].tolist())]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(nodes[ask]), pa.array(sizes), *mark_columns(marks),
                             pa.array(lines, pa.binary()).cast(pa.string())],
                            ["node", "size", *MARK_NAMES, "text"])
        return (texts.mapInArrow(sets, f"node long, size long, {MARK_TYPES}, text string")
                .dropDuplicates(["node"]).withColumn("need", F.lit(1)))

    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with Scratch(docs.sparkSession) as scratch:
        described: list[DataFrame] = []

        def describe_shared(shared: DataFrame) -> DataFrame:
            wanted = IdFilter(shared)
            described.append(scratch.stage(gather(wanted).join(shared, "node")))
            wanted.release()
            return described[0].drop("text")

        lines = scratch.stage(texts.mapInArrow(
            describe, "doc_id long, line long, node long, mark long, keys array<long>"))
        groups = link_by_keys(lines.select(F.explode("keys").alias("key"), "node"), describe_shared, percent,
                              lambda pairs: similar_pairs(pairs, described[0], percent, line_sets))
        placed = (lines.select("doc_id", "line", "node", "mark").join(groups, "node", "left")
                  .select("doc_id", "line", "mark", F.coalesce("component", "node").alias("line_group")))
        firsts = (placed.groupBy("line_group").agg(F.min(F.struct("doc_id", "line")).alias("first"),
                                                   F.max(F.struct("doc_id", "line")).alias("last"))
                  .where("first <> last").select("line_group", "first"))
        removed = stage(placed.join(firsts, "line_group").where("struct(doc_id, line) <> first")
                        .groupBy("doc_id").agg(F.collect_set("mark").alias("marks")), "removed")
    return without_lines(docs, removed)


def without_lines(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """Take the marked lines (doc_id, marks) out of the documents' texts."""
    docs_columns = docs.columns
    kept = [c for c in docs_columns if c not in ("text", "n_lines", "n_removed")]

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = dict(zip(docs_columns, batch.column(0).flatten()))
            texts, marks = fields["text"].to_pylist(), batch.column(1)
            counts, gone = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            for data, text, line, start, end in lines_of(fields["text"]):
                counts += np.bincount(text, minlength=len(texts))
                found = occurrence_marks(span_hashes(data, start, end), line)
                edges = np.searchsorted(text, np.arange(text[0], text[-1] + 2)) if len(text) else []
                for i, (a, b) in enumerate(zip(edges[:-1], edges[1:]), text[0] if len(text) else 0):
                    if a < b and marks[i].is_valid:
                        drop = set(line[a:b][np.isin(found[a:b], marks[i].values.to_numpy())].tolist())
                        gone[i] = len(drop)
                        texts[i] = "\n".join(s for k, s in enumerate(texts[i].split("\n")) if k not in drop)
            yield pa.RecordBatch.from_arrays(
                [*(fields[c] for c in kept), pa.array(texts, fields["text"].type),
                 pa.array(counts), pa.array(gone)], [*kept, "text", "n_lines", "n_removed"])

    schema = docs.select(*kept, "text").schema.add("n_lines", "long").add("n_removed", "long")
    whole = docs.select(F.struct(*docs_columns).alias("doc"))
    return (whole.join(removed, F.col("doc.doc_id") == removed["doc_id"], "left").select("doc", "marks")
            .mapInArrow(rewrite, schema))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the lines that it repeats from itself or others taken out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)
