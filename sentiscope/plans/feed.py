"""Jobs over the raw envelope feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import scorer_for
from ..functions.timefmt import interval_end
from ..operators.envelopes import split_envelopes
from ..sources.archive import CSV_WRITE
from ..sources.tables import read_table


def duplicate_line_counts(spark: SparkSession, data_dir: str, batch_seconds: int = 2) -> DataFrame:
    """Identical raw lines counted within each epoch-aligned batch of arrival time."""
    lines = read_table(spark, data_dir, "feed_lines")
    return (lines.select(interval_end("arrived_at", batch_seconds).alias("batch_time"), "value")
            .groupBy("batch_time", "value").agg(F.count(F.lit(1)).alias("total")))


def envelope_file_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a bounded set of envelope lines: (tag, text, score, ingest_date) per valid line.

    Tag and text are kept exactly as sent; the date is read leniently and is
    null when it is not a real calendar date.
    """
    lines = read_table(spark, data_dir, "feed_lines").select("value")
    valid, _ = split_envelopes(lines)
    return scorer_for(spark, data_dir).add_score(valid, "text", "score").select(
        "tag", "text", "score", "ingest_date")


def score_envelope_file(spark: SparkSession, data_dir: str, output: str, rejected_output: str) -> None:
    """Batch job: score the feed into a headerless wide CSV, rejected lines to their own folder.

    The CSV reads back to the same rows, empty text and outer spaces included.
    """
    lines = read_table(spark, data_dir, "feed_lines")
    valid, rejected = split_envelopes(lines.select("value"))
    scored = scorer_for(spark, data_dir).add_score(valid, "text", "score")
    (scored.select("tag", "text", "score", F.date_format("ingest_date", "yyyy-MM-dd").alias("ingest_date"))
     .write.mode("append").options(**CSV_WRITE).csv(output))
    rejected.select("value", "reason").write.mode("append").parquet(rejected_output)
