"""Cheapest repair of damaged conversations, read turn by turn.

A conversation should hold an optional system message, then user and assistant in turns.
Rows can be kept, given another role or deleted, and empty messages inserted. A Viterbi
search keeps the cheapest way to each state. Ways share their beginnings in a tree of
steps; as soon as only one step follows the oldest one, all ways agree on it and its edits
go out. So memory holds only the turns that are still undecided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SEPARATORS = " \t\n\x0b\f\r"
# What the accepted part of a conversation ends with, and which role has to follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
INSERT, REROLE, DELETE, KEEP_TRUNCATED = 3, 3, 4, 3
# Inserts that complete a conversation.
ENDINGS = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
BATCH_ROWS, BATCH_CHARACTERS = 2_000, 4_000_000

EDITS = "turn long, fault string, misplaced boolean, edit string, cost long, role string, text string"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


@lru_cache(maxsize=None)
def ways(initial: str, fault: str | None) -> list[list[tuple[int, int, str]]]:
    """For each state before a row, the best (state after, cost, edits) to each state after it.

    Inserts stand before the row's own edit, except before a deletion, where they would
    only delay a smaller letter.
    """
    result = []
    for before in range(4):
        best = {before: (DELETE, "D")}
        state, inserts = before, ""
        while fault not in ("blank", "duplicate") and len(inserts) < 3:
            base = INSERT * len(inserts) + (KEEP_TRUNCATED if fault == "truncated" else 0)
            options = [(FOLLOWS[state], base + REROLE, inserts + "R")]
            if initial == ROLES[FOLLOWS[state]][0]:
                options.append((FOLLOWS[state], base, inserts + "K"))
            if initial == "s" and state == START:
                options.append((SYSTEM, base, inserts + "K"))
            for after, *way in options:
                best[after] = min(best.get(after, tuple(way)), tuple(way))
            state, inserts = FOLLOWS[state], inserts + "I"
        result.append([(after, *way) for after, way in best.items()])
    return result


class Step:
    """One row's edits on at least one surviving way; `followers` are the steps that build on it."""

    __slots__ = ("before", "edits", "state", "row", "followers")

    def __init__(self, before: Step | None, edits: str, state: int, row: tuple | None):
        self.before, self.edits, self.state, self.row, self.followers = before, edits, state, row, []


class Search:
    """The surviving ways through one conversation."""

    def __init__(self) -> None:
        self.root = Step(None, "", START, None)
        # (cost, step) in the order of the ways' edits as text. No way's edits begin
        # another's, since each ends with a row's own edit, so the order lasts.
        self.alive = [(0, self.root)]

    def read(self, row: tuple, initial: str, fault: str | None) -> Iterator[Step]:
        """Take the next row; yield the steps that are now decided."""
        found = {}
        options = ways(initial, fault)
        for rank, (cost, step) in enumerate(self.alive):
            for after, more, edits in options[step.state]:
                way = (cost + more, rank, edits)
                if after not in found or way < found[after]:
                    found[after] = way
        if ASSISTANT in found:
            # whatever can follow a system message or an empty start can follow an answer,
            # but for a first system message, which costs a deletion there
            if SYSTEM in found and found[ASSISTANT] < found[SYSTEM]:
                del found[SYSTEM]
            if START in found and found[ASSISTANT][0] + DELETE < found[START][0]:
                del found[START]
        ended, self.alive = self.alive, []
        for after, (cost, rank, edits) in sorted(found.items(), key=lambda item: item[1][1:]):
            step = Step(ended[rank][1], edits, after, row)
            step.before.followers.append(step)
            self.alive.append((cost, step))
        for _, step in ended:
            while not step.followers:
                step.before.followers.remove(step)
                step = step.before
        while len(self.root.followers) == 1:
            self.root = self.root.followers[0]
            yield self.root
            self.root.before = None

    def finish(self) -> tuple[list[Step], str]:
        """The undecided steps of the best way, and the inserts that complete it."""
        _, _, ending, step = min((cost + INSERT * len(ENDINGS[step.state]), rank, ENDINGS[step.state], step)
                                 for rank, (cost, step) in enumerate(self.alive))
        steps = []
        while step is not self.root:
            steps.append(step)
            step = step.before
        return steps[::-1], ending


def edits_of(step: Step, state: int) -> Iterator[tuple]:
    """The edits of a decided step that follows `state`, as rows of EDITS."""
    turn, role, text, fault, misplaced = step.row
    for edit in step.edits:
        if edit == "I":
            state = FOLLOWS[state]
            yield None, None, None, "I", INSERT, ROLES[state], ""
        else:
            cost = {"D": DELETE, "R": REROLE, "K": 0}[edit]
            if edit != "D" and fault == "truncated":
                cost += KEEP_TRUNCATED
            yield turn, fault, misplaced, edit, cost, ROLES[step.state] if edit == "R" else role, text


def edit_rows(turns: Iterable[tuple]) -> Iterator[tuple]:
    """Edits of all conversations, from (conv_id, turn, role, text, fault) in order."""
    for conv_id, rows in groupby(turns, itemgetter(0)):
        search, state, previous = Search(), START, None
        for _, turn, role, text, fault in rows:
            misplaced = previous is not None and previous + role[:1] not in ("su", "ua", "au")
            previous = role[:1]
            for step in search.read((turn, role, text, fault, misplaced), previous, fault):
                yield from ((conv_id, *edit) for edit in edits_of(step, state))
                state = step.state
        steps, ending = search.finish()
        for step in steps:
            yield from ((conv_id, *edit) for edit in edits_of(step, state))
            state = step.state
        for _ in ending:
            state = FOLLOWS[state]
            yield conv_id, None, None, None, "I", INSERT, ROLES[state], ""


def report_rows(edits: Iterable[tuple]) -> Iterator[tuple]:
    """One row of REPORT for each conversation, from its edits in order."""
    for conv_id, rows in groupby(edits, itemgetter(0)):
        first, last, distinct, illegal, total = None, None, 0, 0, 0
        faults, audit, digest, started = {"blank": 0, "duplicate": 0, "truncated": 0}, bytearray(), hashlib.sha256(), False
        for _, turn, fault, misplaced, edit, cost, role, text in rows:
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            if fault:
                faults[fault] += 1
            illegal += bool(misplaced)
            total += cost
            audit += edit.encode()
            if edit != "D":
                digest.update(f"{chr(10) if started else ''}{role}:{text}".encode())
                started = True
        gaps = last - first + 1 - distinct if distinct else 0
        yield conv_id, gaps, *faults.values(), illegal, total, audit.decode(), digest.hexdigest()


def arrow_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def arrow_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of bounded size; the last column is the one that may be long."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) >= BATCH_ROWS or size >= BATCH_CHARACTERS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def ordered_turns(turns: DataFrame) -> DataFrame:
    """Rows of whole conversations in order, each with its fault: blank, duplicate, truncated or none."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.rtrim("text", F.lit(SEPARATORS))
    fault = (F.when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated"))
    return rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation an optional system message, then user and assistant in turns.

    `turns` has conv_id, turn, role and text. Returns the edits in order, one row each:
    edit is K (keep), R (give the role that fits), D (delete) or I (insert an empty
    message), with its cost, and role and text as they are afterwards; those of deleted
    rows are as before. Rows without text and repeats of an earlier role and text are
    deleted. A row that doesn't end a sentence costs more to keep. Of equally cheap
    repairs, the one whose edits come first as text is taken. `misplaced` marks rows whose
    role can't follow the row before.

    Rows lie in order of turn (null first), then role and text. A null role or text
    counts as empty, and rows without conv_id as one conversation. Other columns are left
    out. A conversation streams through one task, sorted by Spark, which spills to disk.
    The task keeps only undecided turns; these are few, unless one role fills a long
    stretch.
    """
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {EDITS}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return ordered_turns(turns).mapInArrow(lambda b: arrow_batches(edit_rows(arrow_rows(b)), arrow), schema)


def conversation_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, and the cheapest repair.

    gaps counts missing turn numbers. blank, duplicate and truncated count rows with that
    fault, and illegal those with a role that can't follow. audit holds the letters of all
    edits, cost their sum, and repaired_sha256 is the digest of the repaired conversation,
    written as lines of role:text. See `repair_conversations` for the rest.
    """
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {REPORT}"
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return ordered_turns(turns).mapInArrow(
        lambda b: arrow_batches(report_rows(edit_rows(arrow_rows(b))), arrow), schema)
