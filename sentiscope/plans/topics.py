"""Opinion per tracked topic over landed statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import posts, scored
from ..functions.scoring import polarity_counts
from ..functions.text import clean_topic
from ..functions.timefmt import day_of, hour_of
from ..operators.matching import match_terms, tracked_topics
from ..sources.tables import read_table


def _topic_posts(spark: SparkSession, data_dir: str, extra: tuple[str, ...]) -> DataFrame:
    """Scored posts joined to every tracked topic their text contains (once per topic)."""
    topics = tracked_topics(read_table(spark, data_dir, "topics"))
    return match_terms(scored(spark, data_dir, extra), topics)


def hourly_topic_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity counts per topic and UTC hour of posting."""
    tp = _topic_posts(spark, data_dir, ("created_at",))
    return (tp.withColumn("hour", hour_of("created_at"))
            .groupBy("hour", "topic").agg(*polarity_counts()))


def language_mix_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and mean score per topic and language."""
    tp = _topic_posts(spark, data_dir, ("lang",))
    return tp.groupBy("topic", "lang").agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("score_mean"))


def topic_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of tracked topics mentioned by the same post, with post count and mean score.

    Each post lists the topics it mentions (at most the size of the topic
    list), and only pairs within that short list are formed.
    """
    tp = _topic_posts(spark, data_dir, ())
    per_post = tp.groupBy("post_id").agg(F.first("score").alias("score"),
                                         F.array_sort(F.collect_set("topic")).alias("ts"))
    pairs = per_post.select("score", F.explode(F.flatten(F.transform(
        F.col("ts"), lambda a, i: F.transform(F.slice(F.col("ts"), i + 2, F.size(F.col("ts"))),
                                              lambda b: F.struct(a.alias("topic_a"), b.alias("topic_b"))))))
        .alias("p"))
    return (pairs.groupBy(F.col("p.topic_a").alias("topic_a"), F.col("p.topic_b").alias("topic_b"))
            .agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("score_mean")))


def sentiment_shift_alert(spark: SparkSession, data_dir: str, threshold: float = 2.0,
                          min_posts: int = 20) -> DataFrame:
    """Topic-days whose mean score moved by at least threshold from the topic's previous active day.

    A topic-day is active with at least min_posts posts.
    """
    tp = _topic_posts(spark, data_dir, ("created_at",))
    daily = (tp.withColumn("day", day_of("created_at")).groupBy("topic", "day")
             .agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("score_mean"))
             .where(F.col("posts") >= min_posts))
    w = Window.partitionBy("topic").orderBy("day")
    return (daily.withColumn("prev_day", F.lag("day").over(w))
            .withColumn("prev_mean", F.lag("score_mean").over(w))
            .where(F.col("prev_day").isNotNull())
            .withColumn("change", F.col("score_mean") - F.col("prev_mean"))
            .where(F.abs("change") >= threshold)
            .select("topic", "day", "prev_day", "score_mean", "prev_mean", "change"))


def approx_distinct_authors_by_topic(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Posts (exact) and an estimate of distinct authors (HyperLogLog++) per mentioned topic.

    The estimate keeps a fixed-size sketch per topic however many authors post.
    """
    topics = tracked_topics(read_table(spark, data_dir, "topics"))
    tp = match_terms(posts(spark, data_dir, ("author_id",)), topics)
    return tp.groupBy("topic").agg(F.count(F.lit(1)).alias("posts"),
                                   F.approx_count_distinct("author_id", rsd).cast("double").alias("authors_estimate"))


def topic_opinion_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that lean positive, negative or neutral on each topic; an account counts once however often it posts."""
    by_account = (_topic_posts(spark, data_dir, ("author_id",)).where(F.col("author_id").isNotNull())
                  .groupBy("topic", "author_id").agg(F.avg("score").alias("opinion")))
    return by_account.groupBy("topic").agg(F.count(F.lit(1)).alias("accounts"), *polarity_counts("opinion"),
                                           F.avg("opinion").alias("opinion_mean"))


def trending_effect_on_opinion(spark: SparkSession, data_dir: str, place_id: int = 1) -> DataFrame:
    """Posts and mean score per topic, apart for posts written while the topic was on a place's trend list.

    Each fetched list holds until the place's next one. Lists are joined by topic and day, so a post meets only the
    lists of its own day.
    """
    responses = read_table(spark, data_dir, "trend_responses").where(F.col("place_id") == place_id)
    last = read_table(spark, data_dir, "statuses").agg(F.timestamp_micros(F.unix_micros(F.max("created_at")) + 1).alias("last"))
    following = F.lead("fetched_at").over(Window.partitionBy("place_id").orderBy("fetched_at", "response_id"))
    listed = (responses.withColumn("until", following).join(F.broadcast(last))
              .withColumn("until", F.coalesce("until", "last")).where(F.col("until") > F.col("fetched_at"))
              .select("fetched_at", "until", F.explode("trends").alias("trend"))
              .select("fetched_at", "until", clean_topic(F.col("trend.name")).alias("topic")).distinct()
              .select("*", F.explode(F.sequence(day_of("fetched_at"), day_of("until"))).alias("day"), F.lit(True).alias("on_list")))
    posts_on_topic = _topic_posts(spark, data_dir, ("created_at",)).withColumn("day", day_of("created_at"))
    p, q = posts_on_topic.alias("p"), listed.alias("q")
    joined = p.join(q, (F.col("p.topic") == F.col("q.topic")) & (F.col("p.day") == F.col("q.day"))
                    & (F.col("created_at") >= F.col("fetched_at")) & (F.col("created_at") < F.col("until")), "left")
    return joined.groupBy("p.topic", F.coalesce("on_list", F.lit(False)).alias("trending")).agg(
        F.count(F.lit(1)).alias("posts"), F.avg("score").alias("score_mean"))
