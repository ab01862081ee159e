"""Repairs against an enumeration of all edits; all turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from starloom.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, fault string, copy int"
ROLE = {"u": "user", "a": "assistant", "s": "system", "t": "tool"}


def cheapest(rows):
    """(cost, edits, repaired lines) of the best of all repairs, each tried in full."""
    best = None
    per_row = []
    for role, text, fault in rows:
        extra = 3 if fault == "truncated" else 0
        options = [(4, "D", None, None)]
        if fault not in ("blank", "duplicate"):
            options += [(extra, "K", role, text), *((3 + extra, "R", r, text) for r in ("user", "assistant"))]
        per_row.append(options)
    inserts = [[(3, "I", r, "") for r in p] for n in range(3) for p in itertools.product(("user", "assistant"), repeat=n)]
    slots = []
    for options in per_row:
        slots += [inserts, [[o] for o in options]]
    for choice in itertools.product(*slots, inserts):
        edits = [e for part in choice for e in part]
        kept = [(r, t) for _, _, r, t in edits if r is not None]
        if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in kept)):
            found = sum(e[0] for e in edits), "".join(e[1] for e in edits), "\n".join(f"{r}:{t}" for r, t in kept)
            best = found if best is None else min(best, found)
    return best


def test_repair_equals_brute_force():
    rng = random.Random(3)
    for n, tries in ((0, 1), (1, 60), (2, 100), (3, 12)):
        for _ in range(tries):
            rows = [(ROLE[rng.choice("uuaast")], f"text {k}", rng.choice([None, None, "truncated", "blank", "duplicate"]))
                    for k in range(n)]
            edits = list(repair.edit_rows((7, k, *row) for k, row in enumerate(rows)))
            found = (sum(e[5] for e in edits), "".join(e[4] for e in edits),
                     "\n".join(f"{e[6]}:{e[7]}" for e in edits if e[4] != "D"))
            assert found == cheapest(rows), rows


def all_ways(rows):
    """Cost and edits of the best repair, by a table of whole edit texts for each state."""
    table = {repair.START: (0, "")}
    for role, fault in rows:
        after = {}
        for before, (cost, edits) in table.items():
            for state, more, letters in repair.ways(role[:1], fault)[before]:
                after[state] = min(after.get(state, (9 ** 9, "")), (cost + more, edits + letters))
        table = after
    return min((cost + 3 * len(repair.ENDINGS[s]), edits + repair.ENDINGS[s]) for s, (cost, edits) in table.items())


def test_long_undecided_stretches_keep_the_first_edits():
    rng = random.Random(4)
    for roles, faults in (("u", [None]), ("uuuua", [None]), ("uast", [None, "truncated", "blank"]), ("s", [None])):
        for n in (40, 41, 200):
            rows = [(ROLE[rng.choice(roles)], rng.choice(faults)) for _ in range(n)]
            edits = list(repair.edit_rows((1, k, role, "x", fault) for k, (role, fault) in enumerate(rows)))
            assert (sum(e[5] for e in edits), "".join(e[4] for e in edits)) == all_ways(rows)


def test_regular_turns_are_decided_at_once():
    search = repair.Search()
    for k in range(10_000):
        list(search.read((k,), "ua"[k % 2], None))
        step, held = search.alive[0][1], 0
        while step is not search.root:
            step, held = step.before, held + 1
        assert held <= 2


def test_report(spark):
    turns = [(1, 0, "user", "Hello.", "extra", 1), (1, 1, "assistant", "Yes!", None, 1),
             (2, 5, "user", " \t", None, 1), (2, 2, "user", "No end", None, 1),
             (3, None, None, None, None, 1), (3, 4, "assistant", "A?", None, 1), (3, 4, "assistant", "A?", None, 1),
             (4, 0, "user", "x" * 100_000 + ".\n", None, 1), (4, 3, "assistant", "é.", None, 1)]
    rows = {r.conv_id: tuple(r)[1:] for r in repair.conversation_report(spark.createDataFrame(turns, SCHEMA)).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert rows == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hello.\nassistant:Yes!")),
        2: (2, 1, 0, 1, 1, 8, "DD", sha("")),
        3: (0, 1, 1, 0, 2, 11, "DIKD", sha("user:\nassistant:A?")),
        4: (2, 0, 0, 0, 0, 0, "KK", sha("user:" + "x" * 100_000 + ".\n\nassistant:é."))}


def test_edits_of_empty_and_plain_tables(spark):
    assert repair.repair_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert repair.conversation_report(spark.createDataFrame([], SCHEMA)).count() == 0
    turns = spark.createDataFrame([(1, 0, "assistant", "Yes.", None, 1)], SCHEMA)
    assert [tuple(r) for r in repair.repair_conversations(turns).collect()] == [
        (1, None, None, None, "I", 3, "user", ""), (1, 0, None, False, "K", 0, "assistant", "Yes.")]
