"""Ingest filters: language, followed authors, tracked topics, envelopes, batch stamps."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import envelope_safe
from ..functions.timefmt import batch_key, interval_end
from .matching import MAX_BROADCAST_TERMS, match_terms

# Longest topic list that a stream can track; it is sent to every executor.
MAX_STREAM_TOPICS = 1_000_000


def filter_language(posts: DataFrame, langs: Iterable[str] = ("en",), col: str = "lang") -> DataFrame:
    """Keep the listed languages."""
    return posts.where(F.col(col).isin(*list(langs)))


def filter_authors(statuses: DataFrame, accounts: DataFrame, author: Column | None = None,
                   account_col: str = "account_id") -> DataFrame:
    """Keep statuses written by the listed accounts (a semi join; the account list is shuffled or broadcast by size)."""
    author = author if author is not None else F.col("user.id")
    ids = accounts.select(F.col(account_col).alias("_account"))
    return statuses.join(ids, author == F.col("_account"), "left_semi")


def track_topics(posts: DataFrame, topics: DataFrame, text: Column, topic_col: str = "topic",
                 limit: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """Keep posts that mention any topic, ignoring case, once each.

    Topics are used as given, trimmed; empty ones are ignored. A topic list
    proven small by a count is broadcast into a semi join; a longer one (batch
    only) is matched by the exact trigram join and reduced to one row per post.
    """
    tracked = (topics.select(F.lower(F.trim(F.col(topic_col))).alias("_topic"))
               .where(F.col("_topic") != "").distinct())
    if tracked.count() <= (max(limit, MAX_STREAM_TOPICS) if posts.isStreaming else limit):
        return posts.join(F.broadcast(tracked), F.lower(text).contains(F.col("_topic")), "left_semi")
    if posts.isStreaming:
        raise ValueError(f"a stream can track at most {MAX_STREAM_TOPICS} topics")
    keyed = posts.withColumn("_row", F.monotonically_increasing_id()).withColumn("_lower", F.lower(text))
    hits = match_terms(keyed, tracked, text_col="_lower", term_col="_topic", limit=limit)
    return hits.dropDuplicates(["_row"]).drop("_row", "_lower", "_topic")


def to_envelopes(posts: DataFrame, tag: Column | str, text: Column | str, date: Column) -> DataFrame:
    """(value): 'tag TAB text TAB yyyy-MM-dd' with TAB, CR and LF inside fields made spaces."""
    tag_c = F.lit(tag) if isinstance(tag, str) else tag
    text_c = F.col(text) if isinstance(text, str) else text
    return posts.select(F.concat_ws("\t", envelope_safe(F.coalesce(tag_c, F.lit(""))),
                                    envelope_safe(F.coalesce(text_c, F.lit(""))),
                                    F.coalesce(F.date_format(date, "yyyy-MM-dd"), F.lit(""))).alias("value"))


def stamp_batches(posts: DataFrame, time_col: str, seconds: int) -> DataFrame:
    """Add batch_time (end of the epoch-aligned interval holding time_col) and batch_key."""
    return (posts.withColumn("batch_time", interval_end(time_col, seconds))
            .withColumn("batch_key", batch_key("batch_time")))
