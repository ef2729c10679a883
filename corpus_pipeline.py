"""Prepares documents for training a language model: filter, clean, deduplicate, decontaminate, encode.

Each stage takes a session, the documents that the stage before kept, and the folder of the input tables. All but the
last return documents with the columns they came with. Rows with a null id or text pass through every stage unless
their text is rejected; an empty table stays empty. Columns that the stages don't know are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiscope.llm import boilerplate, bpe, decontamination, near_copies, quality
from sentiscope.llm.groups import corpus_table, written


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the labelled ones among them."""
    labels = corpus_table(spark, data_dir, "labels")
    return quality.accepted(docs, quality.fit_on_documents(written(quality.text_statistics(docs), "statistics"), labels))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages; n_chars follows the text."""
    cleaned = boilerplate.without_boilerplate(docs, dropped_column="_lines_lost").drop("_lines_lost")
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Rows are told apart by a number of their own, so repeated rows leave one, and different texts under one id, or
    without an id, are judged each by itself. Documents without words all stay.
    """
    rows = written(docs.withColumn("_number", F.monotonically_increasing_id()), "numbered")
    groups = near_copies.near_copy_groups(rows, "_number").select(F.col("doc_id").alias("_number"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_number"))["_number"].alias("_number")
    kept = rows.select("_number", "doc_id").join(groups, "_number").groupBy("component_id").agg(first)
    return rows.join(kept, "_number", "left_semi").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; each row is judged by its own text."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = decontamination.benchmark_passages(rows, corpus_table(spark, data_dir, "benchmark"), "row")
    return found.where(F.size("spans") == 0).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their token ids, and whether these decode to the text."""
    vocabulary = bpe.Vocabulary.read(bpe.default_vocabulary())
    tokens = bpe.encoded(docs, vocabulary, decoded_column="decoded")
    return tokens.withColumn("exact", F.col("decoded") == F.coalesce("text", F.lit(""))).drop("decoded")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_boilerplate),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents through all stages; each stage's result is written to the shared folder and read from there."""
    docs = corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus")
    return docs
