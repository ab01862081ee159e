"""Document quality from a sparse ensemble of rules.

Shallow trees over text statistics suggest rules: each path from a root is a conjunction
of limits. A logistic model with an L1 penalty weights the rules and drops most of them.
The rest become one Spark column expression, so scoring needs no Python in tasks.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.staging import read_table, stage

# Labelled documents that the rules are learnt from, at most: those of least id hash.
MAX_LABELLED = 20_000
ACCEPT = 0.7
UPPER, SYMBOLS, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÄÇÈÉÊËÍÎÏÑÓÔÖÙÚÛÜ", "!#$%&*+<=>@[]^_{|}~\\\\", "0123456789"


def statistics(docs: DataFrame) -> DataFrame:
    """Two structs for each row: `doc`, its columns, and `stats`, numbers that describe its text's form."""

    def share(characters: str) -> Column:
        return 1 - F.length(F.translate("body", characters, "")) / F.greatest(F.length("body"), F.lit(1))

    return (docs.select(F.struct(*docs.columns).alias("doc"))
            .withColumn("body", F.coalesce("doc.text", F.lit("")))
            .withColumn("words", F.filter(F.split("body", r"\s+"), lambda w: w != ""))
            .withColumn("n_words", F.size("words")).withColumn("kinds", F.size(F.array_distinct("words")))
            .withColumn("stats", F.struct(
                share(UPPER).alias("upper"), share(SYMBOLS).alias("symbols"), share(DIGITS).alias("digits"),
                share(",.;:").alias("stops"),
                F.log1p(F.col("n_words")).alias("log_words"),
                (F.col("kinds") / F.greatest("n_words", F.lit(1))).alias("variety"),
                (F.log1p("kinds") / F.greatest(F.log1p("n_words"), F.lit(0.5))).alias("richness"),
                (F.length("body") / F.greatest("n_words", F.lit(1))).alias("word_length")))
            .select("doc", "stats"))


def tree_rules(forest: str, names: list[str]) -> list[str]:
    """SQL conditions for the paths to all nodes of a forest, from its printed form."""
    rules, path = {}, []
    for line in forest.splitlines():
        if found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [p for p in path if p[0] < depth] + [(depth, f"stats.{names[int(found[2])]} {found[3]} {found[4]}D")]
            rules[" and ".join(sorted({condition for _, condition in path}))] = None
        elif "Tree" in line:
            path = []
    return list(rules)


def fit_rules(labelled: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> Column:
    """Learn the score column from rows with stats and label (0 or 1).

    With fewer than two labels to tell apart, the score is the share of label 1, or 0.5.
    """
    shares = labelled.agg(F.avg("label"), F.count("*")).first()
    if not shares[1] or shares[0] in (0.0, 1.0):
        return F.lit(0.5 if not shares[1] else float(shares[0]))
    names = labelled.schema["stats"].dataType.names
    rows = labelled.select("stats", "label", *(F.col(f"stats.{n}").alias(f"x_{n}") for n in names))
    rows = VectorAssembler(inputCols=[f"x_{n}" for n in names], outputCol="x").transform(rows)
    forest = RandomForestClassifier(featuresCol="x", labelCol="label", numTrees=trees, maxDepth=depth,
                                    featureSubsetStrategy="onethird", seed=1).fit(rows)
    rules = tree_rules(forest.toDebugString, names)
    held = F.array(*(F.expr(f"double({rule})") for rule in rules))
    rows = stage(labelled.select(held.alias("held"), "label"), "rules").select(
        array_to_vector("held").alias("x"), "label").persist()
    model = LogisticRegression(featuresCol="x", labelCol="label", elasticNetParam=1.0, regParam=penalty,
                               maxIter=60).fit(rows)
    rows.unpersist()
    total = f"{model.intercept!r}D"
    for rule, weight in zip(rules, model.coefficients.toArray().tolist()):
        if weight:
            total += f" + if({rule}, {weight!r}D, 0D)"
    return 1 / (1 + F.exp(-F.expr(total)))


def learn_quality(docs: DataFrame, labels: DataFrame) -> Column:
    """The score column, for documents that went through `statistics`.

    Learns from labels.quality of at most MAX_LABELLED documents, and only of those
    whose id isn't held out (see `held_out`). Labels that are null count as missing; a
    document with several takes the lowest.
    """
    chosen = (labels.where("doc_id is not null and quality in (0, 1)").where(~held_out())
              .groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return fit_rules(stage(statistics(rows).select("stats", "doc.label").coalesce(8), "labelled"))


def held_out() -> Column:
    """A quarter of all ids, for measuring accuracy on documents that weren't learnt from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document from 0 to 1; higher means that it is likelier a good one.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.7), one row for
    each row of `docs`. Only the text is looked at; a null one counts as empty. A row
    without doc_id is scored, and held_out is null.
    """
    score = learn_quality(docs, labels)
    return (statistics(docs.select("doc_id", "text")).select("doc.doc_id", score.alias("score"))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= ACCEPT).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learnt from the labelled ones."""
    return score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
