"""Questions answered over the stored archives of scored posts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import DEFAULT_KEYWORD, DEFAULT_PATTERN
from ..functions.scoring import polarity, polarity_counts
from ..functions.text import tokens
from ..functions.timefmt import batch_time_of_dir, day_of
from ..operators.matching import match_terms, tracked_topics
from ..operators.reports import fold_rows, number_all, number_top, write_json_object
from ..operators.search import (filter_keyword, filter_pattern, filter_polarity,
                                keyword_polarity, ranking, search_report)
from ..sources.archive import union_archives
from ..sources.tables import read_table


def _scored_rows(df: DataFrame) -> DataFrame:
    """Archive rows that carry a score, with null text read as empty."""
    return (df.where(F.col("score").isNotNull())
            .withColumn("text", F.coalesce(F.col("text"), F.lit(""))))


def archive_search_report(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN,
                          k: int = 5, output: str | None = None) -> DataFrame:
    """The k best and k worst compact-archive posts matching a pattern, with sum, count, mean.

    The pattern is a Java regular expression applied ignoring case to the text
    only; the empty pattern matches everything and an invalid one is an error.
    With output, the report is also written as one JSON object.
    """
    rows = _scored_rows(read_table(spark, data_dir, "compact_archive").select("score", "text"))
    report = search_report(filter_pattern(rows, pattern), k)
    if output:
        write_json_object(report, output)
    return report


def label_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every compact-archive row with its three-way polarity and the two-way flag.

    The two-way flag groups neutral with negative, as the search page shows it.
    """
    rows = read_table(spark, data_dir, "compact_archive")
    return rows.select("batch_dir", "score", "text", polarity("score").alias("polarity"),
                       (F.col("score") > 0).alias("is_positive"))


def ranked_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored compact-archive row numbered 1..n, highest score first."""
    rows = _scored_rows(read_table(spark, data_dir, "compact_archive").select("score", "text"))
    # -0.0 and 0.0 rank as equals.
    rows = rows.withColumn("score", F.col("score") + F.lit(0.0))
    return number_all(rows, ranking(), "position").select("position", "score", "text")


def top_positive_keyword_matches(spark: SparkSession, data_dir: str,
                                 keyword: str = DEFAULT_KEYWORD, k: int = 5) -> DataFrame:
    """The k highest-scoring strictly positive compact-archive posts containing a keyword."""
    rows = _scored_rows(read_table(spark, data_dir, "compact_archive").select("score", "text"))
    candidates = filter_keyword(filter_polarity(rows, "positive"), keyword)
    return number_top(candidates, ranking(), k, "position").select("position", "score", "text")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each whitespace token over all compact-archive rows."""
    rows = read_table(spark, data_dir, "compact_archive").select("text")
    return (rows.select(F.explode(tokens("text")).alias("token"))
            .groupBy("token").agg(F.count(F.lit(1)).alias("total")))


def post_counts_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per batch in each archive layout, repeats and unscored rows included."""
    def per_batch(name: str, layout: str) -> DataFrame:
        counts = read_table(spark, data_dir, name).groupBy("batch_dir").agg(
            F.count(F.lit(1)).alias("post_count"))
        return counts.select(F.lit(layout).alias("layout"),
                             batch_time_of_dir("batch_dir").alias("batch_time"), "post_count")

    both = per_batch("compact_archive", "compact").unionByName(per_batch("wide_archive", "wide"))
    return both.groupBy("layout", "batch_time").agg(F.sum("post_count").alias("post_count"))


def archive_union_scan(spark: SparkSession, data_dir: str, start: dt.datetime | None = None,
                       end: dt.datetime | None = None) -> DataFrame:
    """Both archive layouts as one typed table, optionally pruned to a batch time range."""
    return union_archives(read_table(spark, data_dir, "compact_archive"),
                          read_table(spark, data_dir, "wide_archive"), start, end)


def keyword_polarity_by_day(spark: SparkSession, data_dir: str,
                            keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Daily polarity counts, sum and mean of wide-archive posts containing a keyword.

    The day is the UTC date of the batch time, not the stored ingest date.
    """
    rows = _scored_rows(read_table(spark, data_dir, "wide_archive").select("batch_dir", "score", "text"))
    matches = filter_keyword(rows, keyword)
    return (matches.withColumn("day", day_of(batch_time_of_dir("batch_dir")))
            .groupBy("day")
            .agg(*polarity_counts(), F.sum("score").alias("score_sum"), F.avg("score").alias("score_mean")))


def _counts_array() -> F.Column:
    return F.array(F.col("positive"), F.col("negative"), F.col("neutral"))


def keyword_topic_polarity_report(spark: SparkSession, data_dir: str,
                                  keyword: str = DEFAULT_KEYWORD, max_rank: int = 9,
                                  output: str | None = None) -> DataFrame:
    """Polarity counts for a keyword and for the top tracked topics, plus the extreme posts.

    One row: topics map topic -> [positive, negative, neutral] (zeros for topics
    no post mentions), keyword map with one entry, and the texts of the most
    negative and most positive keyword posts.
    """
    rows = _scored_rows(read_table(spark, data_dir, "wide_archive").select("score", "text"))
    topics = tracked_topics(read_table(spark, data_dir, "topics"), max_rank)
    per_topic = match_terms(rows, topics).groupBy("topic").agg(*polarity_counts())
    all_topics = (topics.join(per_topic, "topic", "left").fillna(0, ["positive", "negative", "neutral"])
                  .agg(F.map_from_entries(F.collect_list(F.struct("topic", _counts_array()))).alias("topics")))
    kw = keyword_polarity(rows, keyword).select(F.create_map("term", _counts_array()).alias("keyword"), "most_negative",
                                                "most_positive")
    report = fold_rows(all_topics, kw).select("topics", "keyword", "most_negative", "most_positive")
    if output:
        write_json_object(report, output)
    return report


def matched_topic_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity counts of wide-archive posts per tracked topic that some post mentions."""
    rows = _scored_rows(read_table(spark, data_dir, "wide_archive").select("score", "text"))
    topics = tracked_topics(read_table(spark, data_dir, "topics"))
    return match_terms(rows, topics).groupBy("topic").agg(*polarity_counts())


def request_keyword_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct searched term: requests, and wide-archive polarity counts of posts containing it."""
    requests = read_table(spark, data_dir, "search_requests")
    terms = (requests.select(F.trim("query_str").alias("term")).where(F.col("term") != "")
             .groupBy("term").agg(F.count(F.lit(1)).alias("requests")))
    rows = _scored_rows(read_table(spark, data_dir, "wide_archive").select("score", "text"))
    counts = (match_terms(rows, terms.select("term"), term_col="term")
              .groupBy("term").agg(*polarity_counts()))
    return (terms.join(counts, "term", "left").fillna(0, ["positive", "negative", "neutral"])
            .select("term", "requests", "positive", "negative", "neutral"))


def context_words_for_keyword(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD,
                              n: int = 50) -> DataFrame:
    """The n tokens found in most compact-archive posts containing a keyword, with their mean score."""
    rows = _scored_rows(read_table(spark, data_dir, "compact_archive").select("score", "text"))
    posts = filter_keyword(rows, keyword)
    words = (posts.select("score", F.explode(F.array_distinct(tokens("text"))).alias("token"))
             .where(F.col("token") != F.lit(keyword))
             .groupBy("token").agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score")))
    return number_top(words, [F.col("posts").desc(), F.col("token").asc()], n).select(
        "rank", "token", "posts", "mean_score")


def archive_preview(spark: SparkSession, data_dir: str, batch_key: str | None = None,
                    n: int = 20) -> DataFrame:
    """Up to n rows of one compact-archive batch, in no particular order.

    Without a batch key the latest batch is shown.
    """
    rows = read_table(spark, data_dir, "compact_archive")
    if batch_key is None:
        latest = rows.agg(F.max("batch_dir")).first()[0]
        target = latest if latest is not None else ""
    else:
        target = f"Tweets.{batch_key}.csv"
    return rows.where(F.col("batch_dir") == F.lit(target)).limit(n).select("batch_dir", "score", "text")


def sql_positive_matches(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Register the views words, sentiments and search_res, and select all of search_res.

    words holds every compact-archive row as (score, text), sentiments the rows
    containing the keyword, search_res the positive ones among them.
    """
    words = read_table(spark, data_dir, "compact_archive").select(
        "score", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    words.createOrReplaceTempView("words")
    filter_keyword(spark.table("words"), keyword).createOrReplaceTempView("sentiments")
    spark.sql("SELECT score, text FROM sentiments WHERE score > 0").createOrReplaceTempView("search_res")
    return spark.sql("SELECT score, text FROM search_res")


def keyword_search_report(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD,
                          k: int = 5) -> DataFrame:
    """The search report over compact-archive posts containing a literal keyword (case-sensitive)."""
    rows = _scored_rows(read_table(spark, data_dir, "compact_archive").select("score", "text"))
    return search_report(filter_keyword(rows, keyword), k)
