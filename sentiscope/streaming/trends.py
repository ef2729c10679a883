"""Streams that archive the posts on what is trending at a place.

Both take English statuses, keep those on a trending topic, score them and append each status id once to a Parquet table. A
micro-batch that runs again after a failure, and copies of a status that land later, add nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .runner import run
from ..functions.scoring import polarity_counts
from ..functions.text import normalize, resolve_text
from ..functions.timefmt import day_of
from ..operators.matching import match_terms
from ..operators.posts import Scorer, merge_new_keys
from ..plans.common import scorer_for
from ..plans.trends import read_topic_list, trend_topic_capture, usable_topics, write_topic_list
from ..session import new_work_dir, prepare
from ..sources.tables import read_stream_table, read_table

ARCHIVED = "post_id long, author_id long, created_at timestamp, tag string, topics array<string>, text string, score double, ingest_date date"
LISTS = "response_id long, place_id long, holds_from timestamp, names array<string>"


def archive_posts(statuses: DataFrame, on_topic: Callable[[DataFrame], DataFrame], scorer: Scorer, table: str,
                  checkpoint: str, tag: str) -> None:
    """Append the English statuses that on_topic keeps to a table in the wide layout, until all present ones are read.

    on_topic gets posts with their resolved and their normalised text (resolved, text) and adds their topics. It is called
    for each micro-batch, so it can follow topics that change while the stream runs.
    """
    def publish(batch: DataFrame, _: int) -> None:
        english = batch.where(F.col("lang") == "en").dropDuplicates(["id"])
        posts = english.select(
            F.col("id").alias("post_id"), F.col("user.id").alias("author_id"), "created_at",
            F.coalesce(resolve_text(), F.lit("")).alias("resolved"), day_of("received_at").alias("ingest_date"))
        kept = on_topic(posts.withColumn("text", normalize("resolved"))).drop("resolved").withColumn("tag", F.lit(tag))
        rows = scorer.add_score(kept, "text", "score", id_col="post_id")

        def may_hold_copies() -> Column:
            # Copies of a status share its posting time, so older and newer files are skipped.
            first, last = batch.agg(F.min("created_at"), F.max("created_at")).first()
            return F.col("created_at").between(F.lit(first), F.lit(last))

        merge_new_keys(batch.sparkSession, rows, table, "post_id", may_hold_copies)

    run(statuses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish).trigger(availableNow=True).start())


def live_topic_report(spark: SparkSession, data_dir: str, place_id: int = 1, work_dir: str | None = None) -> DataFrame:
    """Polarity counts of live English posts on a place's trending topics: rank, topic, positive, negative, neutral.

    The first call saves the place's topics in work_dir. They are read from there then and by later calls, so that all counts
    cover the same posts. Posts that mention a topic are archived, and the report reads the archive.
    """
    prepare(spark)
    base = work_dir or new_work_dir(spark, "live_topic_report")
    saved = f"{base}/topic_list"
    try:
        read_topic_list(spark, saved)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # the first call
            raise
        write_topic_list(trend_topic_capture(spark, data_dir).where(F.col("place_id") == place_id), saved)
    topics = usable_topics(read_topic_list(spark, saved)).select("rank", "topic")

    def on_topic(posts: DataFrame) -> DataFrame:
        hits = match_terms(posts.select("post_id", "text"), topics.select("topic"))
        return posts.join(hits.groupBy("post_id").agg(F.sort_array(F.collect_list("topic")).alias("topics")), "post_id")

    archive_posts(read_stream_table(spark, data_dir, "statuses"), on_topic, scorer_for(spark, data_dir), f"{base}/archive",
                  f"{base}/_checkpoints/archive", "trend")
    counts = (spark.read.schema(ARCHIVED).parquet(f"{base}/archive").select("score", F.explode("topics").alias("topic"))
              .groupBy("topic").agg(*polarity_counts()))
    return (topics.join(counts, "topic", "left").fillna(0, ["positive", "negative", "neutral"])
            .select("rank", "topic", "positive", "negative", "neutral"))


def tracked_names(trends: Column | str, n: int = 9) -> Column:
    """The first n distinct names of a trend list, trimmed, without empty ones; none for a null list."""
    names = F.filter(F.transform(trends, lambda t: F.trim(t["name"])), lambda name: name.isNotNull() & (name != ""))
    return F.coalesce(F.slice(F.array_distinct(names), 1, n), F.array().cast("array<string>"))


def save_trend_lists(responses: DataFrame, table: str) -> None:
    """Add the responses that a table of trend lists does not hold yet, each with the time from which it holds."""
    lists = responses.select("response_id", "place_id", F.col("fetched_at").alias("holds_from"), tracked_names("trends").alias("names"))
    merge_new_keys(responses.sparkSession, lists, table, "response_id")


def with_list_in_force(posts: DataFrame, lists: DataFrame, first, last) -> DataFrame:
    """Posts written from first to last with the names of the list that held when each was written; earlier posts go.

    Of lists fetched at the same time, the one with the larger response_id holds. Each list is joined on the days on which it
    held, so a post meets the lists of its own day only.
    """
    until = F.lead("holds_from").over(Window.partitionBy("place_id").orderBy("holds_from", "response_id"))
    held = lists.withColumn("_until", until).where(
        (F.col("holds_from") <= F.lit(last)) & (F.col("_until").isNull() | (F.col("_until") > F.greatest("holds_from", F.lit(first)))))
    days = F.sequence(day_of(F.greatest("holds_from", F.lit(first))), day_of(F.least("_until", F.lit(last))))
    by_day = held.select(F.explode(days).alias("_day"), "holds_from", "_until", "names")
    in_force = (F.col("created_at") >= F.col("holds_from")) & (F.col("_until").isNull() | (F.col("created_at") < F.col("_until")))
    return (posts.withColumn("_day", day_of("created_at")).join(by_day, "_day").where(in_force)
            .drop("_day", "holds_from", "_until"))


def trend_following_stream(spark: SparkSession, data_dir: str, place_id: int = 1, work_dir: str | None = None) -> DataFrame:
    """English posts that mention what was trending at a place when they were written: post_id, author_id, created_at, topics,
    score, text.

    Names are looked for in the text as written, ignoring case. Newly fetched trend lists are saved before each micro-batch,
    so the stream follows them while it runs.
    """
    prepare(spark)
    base = work_dir or new_work_dir(spark, "trend_following")

    def on_topic(posts: DataFrame) -> DataFrame:
        save_trend_lists(read_table(spark, data_dir, "trend_responses").where(F.col("place_id") == place_id), f"{base}/lists")
        lists = spark.read.schema(LISTS).parquet(f"{base}/lists")
        first, last = posts.agg(F.min("created_at"), F.max("created_at")).first()
        named = with_list_in_force(posts, lists, first, last).withColumn("_low", F.lower("resolved"))
        found = named.withColumn("topics", F.filter("names", lambda name: F.col("_low").contains(F.lower(name))))
        return found.where(F.size("topics") > 0).drop("names", "_low")

    archive_posts(read_stream_table(spark, data_dir, "statuses"), on_topic, scorer_for(spark, data_dir), f"{base}/archive",
                  f"{base}/_checkpoints/archive", "trend")
    return spark.read.schema(ARCHIVED).parquet(f"{base}/archive").select(
        "post_id", "author_id", "created_at", "topics", "score", "text")
