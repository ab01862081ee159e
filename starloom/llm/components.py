"""Linking rows into groups: connected components, and candidates from shared keys.

Everything here is joins and aggregates over tables of links. No group is gathered in
one place, so a group may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.hashing import MARK_NAMES
from starloom.llm.staging import Scratch, stage

# How many nodes of a key the others are held against, round by round.
ANCHORS = (1, 32)
# Under a key with this many nodes or fewer, all pairs are compared at once.
FEW = 32


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link; links are columns a, b.

    Alternates the two star operations of map-reduce connected components: each node
    hands its smallest neighbour first to its larger, then to its smaller neighbours.
    The links shrink to stars around the smallest node of each component within about
    log(n) rounds. A component's name is its smallest node. The result is staged.
    """
    with Scratch(links.sparkSession) as scratch:
        stars = scratch.stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                              .distinct())
        before = None
        while True:
            state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
            if state == before or not state[0]:
                return stage(stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
                             .union(stars.select("b", "b")).distinct(), "components")
            before = state
            both = stars.union(stars.select("b", "a"))
            least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
            large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .distinct())
            least = large.groupBy("a").agg(F.min("b").alias("m"))
            small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
            stars = scratch.stage(small.union(least).distinct())


def marks_apart(a: str, b: str) -> str:
    """SQL for a number of hashes that two nodes' sets don't share at the least.

    Columns m0, m1 ... have the parity of the number of hashes in each of some cells, so
    cells that differ count differences of the sets.
    """
    return "(" + " + ".join(f"bit_count({a}.{m} ^ {b}.{m})" for m in MARK_NAMES) + ")"


def may_be_similar(a: str, b: str, percent: int) -> str:
    """SQL condition that holds for all nodes whose sets reach the wanted Jaccard index."""
    return (f"100 * least({a}.size, {b}.size) >= {percent} * greatest({a}.size, {b}.size) and "
            f"{100 + percent} * {marks_apart(a, b)} <= {100 - percent} * ({a}.size + {b}.size)")


def shared_postings(postings: DataFrame, percent: int) -> DataFrame:
    """(key, node, members) of the postings under whose key another node has a similar size.

    Sets can only have a Jaccard index of `percent` % if the smaller has that share of the
    larger one's size. Whoever has such a partner under a key has one next to it in the
    order of sizes, so two neighbours tell. `members` counts the nodes that stay under a key.
    """
    by_size = Window.partitionBy("key").orderBy("size", "node")
    return (postings.repartition("key").distinct()
            .withColumns({"below": F.lag("size").over(by_size), "above": F.lead("size").over(by_size)})
            .where(f"100 * below >= {percent} * size or 100 * size >= {percent} * above")
            .select("key", "node", F.count("*").over(Window.partitionBy("key")).alias("members")))


def pairs_of_few(postings: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b that share any of these keys and may be similar, from all pairs under each key.

    Adds how many of the keys they share, how many they need, and how far their marks are apart.
    """
    # both sides are the same table, so it is shuffled once
    described = postings.select("key", "node").join(nodes, "node")
    return (described.alias("a").join(described.alias("b"), F.expr(
                "a.key = b.key and a.node < b.node and " + may_be_similar("a", "b", percent)))
            .groupBy(F.col("a.node").alias("a"), F.col("b.node").alias("b"))
            .agg(F.count("*").alias("shared"), F.min(F.least("a.need", "b.need")).alias("need"),
                 F.min(F.expr(marks_apart("a", "b"))).alias("apart")))


def mixed_keys(postings: DataFrame, found: DataFrame) -> DataFrame:
    """The postings under keys that several components share.

    Adds each node's component, the component with most members under the key (top) and
    the number of those (members).
    """
    labelled = postings.join(found, "node").select("key", "node", "component")
    mixed = (labelled.groupBy("key", "component").count().groupBy("key")
             .agg(F.max(F.struct("count", "component")).alias("top"), F.count("*").alias("components"))
             .where("components > 1")
             .select("key", F.col("top.component").alias("top"), F.col("top.count").alias("members")))
    return labelled.join(mixed, "key")


def join_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """`found` (node, component) with the components joined that links a, b lead between; staged.

    Only the links between components go through the rounds of `connected_components`.
    """
    for end in ("a", "b"):
        links = links.join(found.toDF(end, f"{end}_component"), end)
    joined = connected_components(links.select(F.col("a_component").alias("a"), F.col("b_component").alias("b")))
    found = found.join(joined.toDF("component", "smallest"), "component", "left")
    return stage(found.select("node", F.coalesce("smallest", "component").alias("component")), "components")


def link_by_keys(postings: DataFrame, describe: Callable[[DataFrame], DataFrame], percent: int,
                 verify: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(node, component) for all nodes that share keys, linked where pairs pass `verify`; staged.

    `postings` has the keys of each node (key, node) and may have its size. `describe` gets
    the nodes that share any key and returns node, size (of its set), need, and the marks for
    `may_be_similar`. Two nodes are candidates if they may be similar and share as many
    keys as the less demanding of them needs. `verify` gets distinct pairs a, b and
    returns those that are links.

    First, each node is held against a few nodes under each of its keys, and linked with
    the nearest of them if that is similar; later rounds take more of them, for nodes
    outside the largest component of a key. That joins copies of a text at a cost that
    grows with their number, not its square.
    Then only nodes that are still in different components are paired. Under each key,
    the members of its largest component aren't paired with each other, so no link
    between components is lost and no group emits all its pairs.
    If sizes are known, keys of few nodes don't take part in those rounds: all their pairs
    are compared once, and the candidates among them join the first and the last step.
    """
    alike = may_be_similar("a", "b", percent)
    with Scratch(postings.sparkSession) as scratch:
        sized = "size" in postings.columns
        if sized:
            postings = scratch.stage(shared_postings(postings, percent))
        else:
            # both uses of the postings read one shuffle by key; keys of a single node end here
            postings = postings.repartition("key")
            repeated = (postings.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"))
                        .where("low <> high").select("key"))
            postings = scratch.stage(postings.join(repeated, "key").distinct())
        nodes = scratch.stage(describe(postings.select("node").distinct()))
        found = nodes.select("node", F.col("node").alias("component"))
        few = None
        if sized:
            few = scratch.stage(pairs_of_few(postings.where(F.col("members") <= FEW), nodes, percent))
            postings = postings.where(F.col("members") > FEW).select("key", "node")
        tried = []
        for anchors in ANCHORS:
            mixed = scratch.stage(mixed_keys(postings, found))
            order = F.xxhash64("node", F.lit(anchors))
            b = (mixed.groupBy("key", F.pmod(order, F.lit(anchors)).alias("part"))
                 .agg(F.min_by(F.struct("node", "component"), F.struct(order, "node")).alias("anchor"))
                 .select("key", "anchor.*").join(nodes, "node").alias("b"))
            a = mixed.where("component <> top or members = 1").join(nodes, "node").alias("a")
            near = (a.join(b, F.expr("a.key = b.key and a.component <> b.component and " + alike))
                    .select("a.node", F.struct(F.expr(marks_apart("a", "b")).alias("apart"), "b.node").alias("other")))
            if few is not None and not tried:
                enough = few.where("shared >= need")
                for end, other in (("a", "b"), ("b", "a")):
                    near = near.union(enough.select(end, F.struct("apart", F.col(other).alias("node"))))
            near = (near.groupBy("node").agg(F.min("other").alias("nearest"))
                    .select(F.least("node", "nearest.node").alias("a"), F.greatest("node", "nearest.node").alias("b")))
            tried.append(scratch.stage(near.distinct()))
            found = join_components(found, verify(tried[-1]))

        mixed = scratch.stage(mixed_keys(postings, found).join(nodes, "node"))
        a, b = mixed.where("component <> top").alias("a"), mixed.alias("b")
        rest = (a.join(b, F.expr("a.key = b.key and a.component <> b.component and"
                                 " (b.component = b.top or a.node < b.node) and " + alike))
                .groupBy(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b"))
                .agg(F.count("*").alias("shared"), F.min(F.least("a.need", "b.need")).alias("need")))
        if few is not None:
            apart = (few.join(found.toDF("a", "a_component"), "a").join(found.toDF("b", "b_component"), "b")
                     .where("a_component <> b_component").select("a", "b", "shared", "need"))
            rest = rest.union(apart).groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("need").alias("need"))
            rest = rest.join(tried[0].union(tried[1]), ["a", "b"], "left_anti")
        rest = scratch.stage(rest.where("shared >= need").select("a", "b"))
        return found if rest.isEmpty() else join_components(found, verify(rest))
