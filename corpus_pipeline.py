"""Prepare the documents table for training: filter, deduplicate, decontaminate and encode.

Each stage takes (spark, docs, folder) and works on all documents the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsync.llm import byte_bpe, decontamination, lines, near_duplicates, toxicity
from feedsync.llm.tables import read_table, stored


def _kept(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose id isn't among the rejected.

    Rows without an id go: no decision could reach them. A decision on an id that several
    rows share holds for all of them.
    """
    return docs.where("doc_id IS NOT NULL").join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject."""
    model = toxicity.train(docs, read_table(spark, folder, "labels"))
    return _kept(docs, toxicity.scored(docs, model).where("score >= 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without repeated runs of lines; those with nothing else left go."""
    found = lines.without_repeated_lines(docs).where("n_removed = 0 OR trim(text) <> ''")
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return found.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies.

    Of rows that repeat both id and text one stays.
    """
    kept = _kept(docs, near_duplicates.near_duplicates(docs).where("doc_id <> component_id"))
    return kept.dropDuplicates(["doc_id", "text"])


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that give no benchmark item away."""
    return _kept(docs, decontamination.leaked_items(docs, read_table(spark, folder, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of what is left."""
    return byte_bpe.encoded(docs).select("doc_id", "n_tokens", "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_leaked),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; each starts from the files of the one before."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
