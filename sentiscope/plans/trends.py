"""Fetched trend lists: the ranked topic list and how long trends persist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.text import NON_ASCII
from ..operators.matching import term_opinion
from ..session import new_work_dir
from ..sources.tables import read_table


def _trend_names(responses: DataFrame) -> DataFrame:
    """One row per usable trend element: response fields, 1-based position, cleaned name."""
    return (responses.select("response_id", "place_id", "fetched_at",
                             F.posexplode("trends").alias("pos", "t"))
            .select("response_id", "place_id", "fetched_at", (F.col("pos") + 1).alias("position"),
                    F.regexp_replace(F.col("t.name"), NON_ASCII, "").alias("name"))
            .where(F.col("name").isNotNull() & (F.col("name") != "")))


def trend_topic_capture(spark: SparkSession, data_dir: str, n: int = 9) -> DataFrame:
    """Per place, the first n distinct usable names of its latest trend response, ranked 1..n.

    The latest response is the one with the latest fetch time (ties: larger id).
    """
    responses = read_table(spark, data_dir, "trend_responses")
    latest_key = (responses.groupBy("place_id")
                  .agg(F.max(F.struct("fetched_at", "response_id")).alias("k"))
                  .select(F.col("k.response_id").alias("response_id")))
    latest = responses.join(latest_key, "response_id", "left_semi")
    names = _trend_names(latest).groupBy("place_id", "name").agg(F.min("position").alias("first_pos"))
    w = Window.partitionBy("place_id").orderBy("first_pos")
    return (names.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("place_id", "rank", F.col("name").alias("topic")))


def write_topic_list(topics: DataFrame, path: str) -> None:
    """Write a ranked topic list as JSON lines to a new path."""
    topics.write.mode("errorifexists").json(path)


def read_topic_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a ranked topic list written by write_topic_list."""
    schema = schemas.T.StructType([schemas.T.StructField("place_id", schemas.L)] + list(schemas.TOPICS.fields))
    return spark.read.schema(schema).json(path).select("place_id", "rank", "topic")


def usable_topics(saved: DataFrame) -> DataFrame:
    """The topics of a saved list as posts are searched for them: place_id, rank, topic.

    Names are trimmed and empty ones dropped. Of a place's names that are then equal, the one with the smallest rank stays.
    """
    return (saved.withColumn("topic", F.trim("topic")).where(F.col("topic") != "")
            .groupBy("place_id", "topic").agg(F.min("rank").alias("rank")).select("place_id", "rank", "topic"))


def captured_topic_report(spark: SparkSession, data_dir: str, topic_list: str | None = None) -> DataFrame:
    """Archived opinion on what is trending at each place: place_id, rank, topic, positive, negative, neutral, most_positive,
    most_negative.

    The topics come from a list that write_topic_list saved. Without one, the present trends are captured and saved first.
    A wide-archive post counts under every topic that its text contains; topics without posts have zeros.
    """
    if topic_list is None:
        topic_list = new_work_dir(spark, "topic_list")
        write_topic_list(trend_topic_capture(spark, data_dir), topic_list)
    topics = usable_topics(read_topic_list(spark, topic_list))
    posts = read_table(spark, data_dir, "wide_archive").where(F.col("score").isNotNull()).select(
        "score", F.coalesce("text", F.lit("")).alias("text"))
    # Places share topics, so each topic is searched for once.
    opinion = term_opinion(posts, topics.select("topic").distinct())
    return (topics.join(opinion, "topic", "left").fillna(0, ["positive", "negative", "neutral"])
            .select("place_id", "rank", "topic", "positive", "negative", "neutral",
                    F.col("highest.text").alias("most_positive"), F.col("lowest.text").alias("most_negative")))


def trend_topic_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place and trend name: responses listing it, first and last seen, best position."""
    names = _trend_names(read_table(spark, data_dir, "trend_responses"))
    per_response = names.groupBy("place_id", "name", "response_id", "fetched_at").agg(
        F.min("position").alias("position"))
    return per_response.groupBy("place_id", "name").agg(
        F.count(F.lit(1)).alias("responses"), F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"), F.min("position").cast("int").alias("best_position"))
