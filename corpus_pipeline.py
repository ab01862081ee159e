"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, written as Parquet and read
again, so a lost executor never costs more than one stage. All stages but the last
return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.jaccard_join import near_duplicates
from starloom.llm.line_dedup import remove_repeated_lines
from starloom.llm.packing import pack_documents
from starloom.llm.quality import ACCEPT, learn_quality, statistics
from starloom.llm.staging import read_table, stage
from starloom.llm.vocabulary import tokenizer_file


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the rules are learnt from `labels`."""
    score = learn_quality(docs, read_table(spark, sf_dir, "labels"))
    return statistics(docs).where(score >= ACCEPT).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each line once in the corpus; a document that loses all its lines goes."""
    lines = remove_repeated_lines(docs).where("n_removed = 0 or n_removed < n_lines")
    return lines.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the smallest doc_id.

    Rows that repeat a doc_id with the same text are copies too, and one stays; with
    another text they are documents of their own. Rows without an id stay.
    """
    docs_columns = docs.columns
    docs = docs.withColumn("row_id", F.expr("if(doc_id is null, null, xxhash64(doc_id, text))"))
    groups = stage(near_duplicates(docs.select(F.col("row_id").alias("doc_id"), "text"), width=5, percent=80)
                   .where("doc_id is not null").groupBy(F.col("doc_id").alias("row_id"))
                   .agg(F.min("component_id").alias("component"), F.count("*").alias("copies")), "groups")
    ids = docs.where("row_id is not null").groupBy("row_id").agg(F.min("doc_id").alias("doc_id"))
    # only groups of several rows need the ids to choose by
    linked = groups.where("row_id <> component")
    members = linked.select("row_id", "component").union(linked.select("component", "component").distinct())
    members = stage(members.join(ids, "row_id"), "members")
    firsts = members.groupBy("component").agg(F.min(F.struct("doc_id", "row_id")).alias("first")).select("first.row_id")
    copies = members.join(firsts, "row_id", "left_anti").select("row_id")
    repeated = groups.where("copies > 1").select("row_id")
    single = docs.join(copies.union(repeated), "row_id", "left_anti")
    one_each = docs.join(repeated.join(copies, "row_id", "left_anti"), "row_id", "left_semi").dropDuplicates(["row_id"])
    return single.select(docs_columns).union(one_each.select(docs_columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every kept document in training sequences of 1024 ids."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), "documents")
    return docs
