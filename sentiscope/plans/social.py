"""Who is mentioned, who is reposted and what is trending, from the posts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import scorer_for
from ..functions.text import hashtags, mentioned_handles, normalize, resolve_text
from ..functions.timefmt import day_of
from ..operators.graph import pagerank
from ..operators.reports import number_top, number_top_per_group
from ..sources.tables import read_table


def _distinct_statuses(spark: SparkSession, data_dir: str, *cols) -> DataFrame:
    """One row per status id over the given columns; copies of an id are identical."""
    return read_table(spark, data_dir, "statuses").select(*cols).distinct()


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mentioned handle: total mentions, posts mentioning it and their distinct authors.

    Handles come from each status's own text, so a repost's 'RT @handle:' counts.
    """
    s = _distinct_statuses(spark, data_dir, F.col("id").alias("post_id"),
                           F.col("user.id").alias("author_id"), F.col("text"))
    per_post = (s.select("post_id", "author_id", F.explode(mentioned_handles("text")).alias("handle"))
                .groupBy("handle", "post_id", "author_id").agg(F.count(F.lit(1)).alias("n")))
    return per_post.groupBy("handle").agg(F.sum("n").alias("mentions"), F.count(F.lit(1)).alias("posts"),
                                          F.count_distinct("author_id").alias("authors"))


def mention_rank(spark: SparkSession, data_dir: str, steps: int = 20, damping: float = 0.85) -> DataFrame:
    """PageRank of accounts in the graph of who mentions whom (distinct edges, no self-loops)."""
    s = _distinct_statuses(spark, data_dir, F.col("id"), F.lower(F.col("user.screen_name")).alias("src"),
                           F.col("text"))
    edges = (s.where(F.col("src").isNotNull())
             .select("src", F.explode(mentioned_handles("text")).alias("dst"))
             .where(F.col("src") != F.col("dst")).distinct())
    return pagerank(edges, steps, damping).select(F.col("node").alias("handle"), "rank")


def trending_hashtags_daily(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per UTC day, the n hashtags used by most posts (lower-cased), ranked 1..n."""
    s = _distinct_statuses(spark, data_dir, F.col("id"), F.col("created_at"),
                           F.coalesce(resolve_text(), F.lit("")).alias("text"))
    tags = (s.select(day_of("created_at").alias("day"), F.explode(F.array_distinct(hashtags("text"))).alias("hashtag"))
            .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("posts")))
    ranked = number_top_per_group(tags, ["day"], [F.col("posts").desc(), F.col("hashtag").asc()], n)
    return ranked.select("day", "rank", "hashtag", "posts")


def reposted_originals(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n most reposted original texts with reposts, distinct reposting accounts and score.

    Each original text is scored once, after grouping.
    """
    original = normalize(F.coalesce(F.col("retweeted_status.extended_tweet.full_text"),
                                    F.col("retweeted_status.text"), F.lit("")))
    s = (read_table(spark, data_dir, "statuses").where(F.col("retweeted_status").isNotNull())
         .select("id", F.col("user.id").alias("author_id"), original.alias("text")).distinct())
    groups = s.groupBy("text").agg(F.count(F.lit(1)).alias("reposts"),
                                   F.count_distinct("author_id").alias("authors"))
    order = [F.col("reposts").desc(), F.col("authors").desc(), F.col("text").asc()]
    top = number_top(groups, order, n)
    return scorer_for(spark, data_dir).add_score(top, "text", "score", id_col="rank").select(
        "rank", "text", "reposts", "authors", "score")
