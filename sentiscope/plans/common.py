"""Inputs shared by the status jobs: the scorer and the scored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.posts import Scorer, distinct_posts, scored_posts
from ..sources.tables import read_table


def scorer_for(spark: SparkSession, data_dir: str) -> Scorer:
    """A scorer over the data folder's lexicon (validated on construction)."""
    return Scorer(read_table(spark, data_dir, "lexicon"))


def posts(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ("author_id", "lang")) -> DataFrame:
    """One row per status id with post_id, the extra fields and the normalised text."""
    return distinct_posts(read_table(spark, data_dir, "statuses"), extra)


def scored(spark: SparkSession, data_dir: str, extra: tuple[str, ...] = ("author_id", "lang"),
           scorer: Scorer | None = None) -> DataFrame:
    """The scored posts of the data folder: one per status id, with score."""
    scorer = scorer or scorer_for(spark, data_dir)
    return scored_posts(read_table(spark, data_dir, "statuses"), scorer, extra)
