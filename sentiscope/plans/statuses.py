"""Opinion summaries over landed statuses: per post, day, language, author, place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import posts, scored, scorer_for
from ..functions.scoring import polarity_counts
from ..functions.text import envelope_safe, resolve_text
from ..functions.timefmt import day_of, hour_of
from ..operators.ingest import filter_authors
from ..operators.posts import merge_new_keys, scored_posts
from ..sources.tables import read_table


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed status scored once: post_id, author_id, lang, text, score.

    Redelivered copies of an id are identical, so one is kept. The lexicon is
    validated before scoring.
    """
    return scored(spark, data_dir).select("post_id", "author_id", "lang", "text", "score")


def merge_scored_posts(spark: SparkSession, data_dir: str, table: str) -> int:
    """Score the statuses and merge them into a Parquet table keyed by post_id.

    Only ids the table does not hold yet are appended, so reruns and
    redeliveries add no rows. Returns the number of rows added.
    """
    return merge_new_keys(spark, score_posts(spark, data_dir), table, "post_id")


def daily_sentiment_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of posting and language: polarity counts, score sum and mean."""
    p = scored(spark, data_dir, ("lang", "created_at"))
    return (p.withColumn("day", day_of("created_at"))
            .groupBy("day", "lang")
            .agg(F.count(F.lit(1)).alias("posts"), *polarity_counts(),
                 F.sum("score").alias("score_sum"), F.avg("score").alias("score_mean")))


def author_sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts, polarity counts, score sum and mean, first and last post time.

    Partial aggregation before the shuffle keeps very active authors cheap.
    """
    p = scored(spark, data_dir, ("author_id", "created_at"))
    return (p.groupBy("author_id")
            .agg(F.count(F.lit(1)).alias("posts"), *polarity_counts(),
                 F.sum("score").alias("score_sum"), F.avg("score").alias("score_mean"),
                 F.min("created_at").alias("first_post_at"), F.max("created_at").alias("last_post_at")))


def place_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per named place: posts, polarity counts and mean score."""
    p = scored(spark, data_dir, ("place_name",)).where(F.col("place_name").isNotNull())
    return (p.groupBy("place_name")
            .agg(F.count(F.lit(1)).alias("posts"), *polarity_counts(), F.avg("score").alias("score_mean")))


def repost_sentiment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: opinion in reposts against original posts."""
    p = scored(spark, data_dir, ("created_at", "is_repost"))
    return (p.withColumn("day", day_of("created_at"))
            .groupBy("day", "is_repost")
            .agg(F.count(F.lit(1)).alias("posts"), *polarity_counts(), F.avg("score").alias("score_mean")))


def followed_author_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored posts of the followed accounts only.

    The account list is matched with a semi join before scoring, so only the
    followed authors' posts are deduplicated and scored.
    """
    followed = filter_authors(read_table(spark, data_dir, "statuses"), read_table(spark, data_dir, "followed_accounts"))
    p = scored_posts(followed, scorer_for(spark, data_dir), ("author_id", "created_at"))
    return p.select("post_id", "author_id", "created_at", "score", "text")


def duplicate_text_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised texts shared by at least two distinct statuses, with authors and time span."""
    p = posts(spark, data_dir, ("author_id", "created_at"))
    return (p.groupBy("text")
            .agg(F.count(F.lit(1)).alias("posts"), F.count_distinct("author_id").alias("authors"),
                 F.min("created_at").alias("first_created_at"), F.max("created_at").alias("last_created_at"))
            .where(F.col("posts") >= 2))


def arrival_lag_report(spark: SparkSession, data_dir: str, late_after_seconds: float = 600.0) -> DataFrame:
    """Per UTC hour of posting: deliveries, late deliveries, largest and mean lag in seconds.

    Every delivered row counts, redelivered copies included.
    """
    s = read_table(spark, data_dir, "statuses").select("created_at", "received_at")
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")).cast("double") / F.lit(1e6)
    return (s.select(hour_of("created_at").alias("hour"), lag.alias("lag"))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_if(F.col("lag") > F.lit(late_after_seconds)).alias("late"),
                 F.max("lag").alias("max_lag_seconds"), F.avg("lag").alias("mean_lag_seconds")))


def _quarantine_flags(statuses: DataFrame, late_after_seconds: float) -> DataFrame:
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")).cast("double") / F.lit(1e6)
    return statuses.select("id", resolve_text().isNull().alias("no_text"),
                           F.col("lang").isNull().alias("no_lang"), (lag > late_after_seconds).alias("late"))


def status_quarantine_report(spark: SparkSession, data_dir: str,
                             late_after_seconds: float = 600.0) -> DataFrame:
    """Deliveries ingest must set aside or treat specially, counted by reason.

    Four rows: no_text, no_lang, duplicate (deliveries beyond the first of an
    id) and late; a delivery can count under several reasons.
    """
    flags = _quarantine_flags(read_table(spark, data_dir, "statuses"), late_after_seconds)
    per_id = flags.groupBy("id").agg(F.count(F.lit(1)).alias("copies"),
                                     F.count_if("no_text").alias("no_text"),
                                     F.count_if("no_lang").alias("no_lang"),
                                     F.count_if("late").alias("late"))
    totals = per_id.agg(F.coalesce(F.sum("no_text"), F.lit(0)).alias("no_text"),
                        F.coalesce(F.sum("no_lang"), F.lit(0)).alias("no_lang"),
                        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("duplicate"),
                        F.coalesce(F.sum("late"), F.lit(0)).alias("late"))
    return totals.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("reason"), F.col(r).cast("long").alias("rows"))
        for r in ("no_text", "no_lang", "duplicate", "late")])).alias("r")).select("r.reason", "r.rows")


def quarantine_statuses(spark: SparkSession, data_dir: str, table: str) -> None:
    """Write the deliveries whose text cannot be resolved to a quarantine table."""
    s = read_table(spark, data_dir, "statuses")
    s.where(resolve_text().isNull()).write.mode("append").parquet(table)


def build_envelopes(spark: SparkSession, data_dir: str, tag: str = "tw") -> DataFrame:
    """English statuses as envelope lines 'tag TAB text TAB yyyy-MM-dd', one per id.

    Tabs, CR and LF inside the text become spaces, so every line has exactly
    three fields; the date is the UTC day the status was received.
    """
    s = read_table(spark, data_dir, "statuses").where(F.col("lang") == "en")
    lines = s.select(F.col("id").alias("post_id"), F.concat(
        F.lit(tag), F.lit("\t"), envelope_safe(F.coalesce(resolve_text(), F.lit(""))), F.lit("\t"),
        F.date_format(day_of("received_at"), "yyyy-MM-dd")).alias("value"))
    return lines.dropDuplicates(["post_id"])


def write_envelopes(spark: SparkSession, data_dir: str, folder: str, tag: str = "tw") -> None:
    """Write envelope lines as a text folder that the stream scorers can read."""
    build_envelopes(spark, data_dir, tag).select("value").write.mode("append").text(folder)


def status_location_search(spark: SparkSession, data_dir: str, pattern: str = "night market",
                           lang: str = "en", n: int = 3) -> DataFrame:
    """The first n statuses (smallest ids) in a language matching a pattern, with location fields.

    The pattern is a Java regular expression applied ignoring case to the
    resolved text; null text never matches.
    """
    s = read_table(spark, data_dir, "statuses").where(F.col("lang") == F.lit(lang))
    text = resolve_text()
    matches = s.where(text.isNotNull() & text.rlike("(?i)" + pattern)).select(
        F.col("id").alias("post_id"), text.alias("text"),
        F.col("geo.coordinates").alias("geo"), F.col("coordinates.coordinates").alias("coordinates"),
        F.col("place.full_name").alias("place_name"), F.col("user.location").alias("user_location"),
        F.col("user.geo_enabled").alias("geo_enabled"))
    # Copies share an id; keep n distinct ids without sorting every match.
    first_ids = matches.select("post_id").distinct().orderBy("post_id").limit(n)
    return (matches.join(F.broadcast(first_ids), "post_id", "left_semi")
            .dropDuplicates(["post_id"]).orderBy("post_id"))


def author_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean post score of each author and week (named by its Monday), and its change from the author's last active week."""
    weekly = (scored(spark, data_dir, ("author_id", "created_at")).where(F.col("author_id").isNotNull())
              .groupBy("author_id", F.trunc(day_of("created_at"), "week").alias("week"))
              .agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("score_mean")))
    before = F.lag("score_mean").over(Window.partitionBy("author_id").orderBy("week"))
    return weekly.withColumn("change", F.col("score_mean") - before)
