"""The streaming jobs.

Raw statuses first pass a deduplicating stream into a distinct-status table,
which finds known ids in the table itself and so needs no state. The scoring
and aggregate streams read that table as a stream, so each of them holds at
most one stateful operator and its state is bounded by a watermark or by the
size of its key space.

Downstream streams must take whole micro-batches of the distinct-status
table (no maxFilesPerTrigger on it): each dedup batch writes several files
that all span the batch's time range, and an event-time watermark set by one
of them would drop rows of the others.

Each job function takes the new rows of a data folder through its stream and
returns the result so far. Outputs and checkpoints lie in `work_dir`; a job
called again with the same one goes on where it stopped. Without one, the job
starts anew in a fresh folder under the shared work root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..functions.scoring import polarity_counts
from ..functions.text import normalize, resolve_text
from ..functions.timefmt import batch_key, hour_of, interval_end
from ..operators.envelopes import rejection_reason, split_envelopes
from ..operators.ingest import track_topics
from ..operators.matching import match_terms, tracked_topics
from ..operators.posts import Scorer, merge_new_keys
from ..operators.search import filter_pattern, search_report
from ..plans import DEFAULT_PATTERN
from ..plans.common import scorer_for
from ..session import new_work_dir, prepare
from ..sources.archive import CSV_WRITE, read_compact, read_wide
from ..sources.tables import read_stream_table, read_table
from .runner import (batch_publisher, evaluated_once, latest_batch, latest_per_key, open_groups, run, start_append,
                     start_published, state_partitions)

# ---------------------------------------------------------------- distinct statuses

def start_distinct(statuses: DataFrame, table: str, checkpoint: str, scorer: Scorer | None = None) -> StreamingQuery:
    """Start a stream that appends each status id once to a Parquet table, however late it arrives.

    Copies of a status share its arrival time, so a micro-batch is compared only with the stored rows of its own time
    range, and with those that have none; file statistics let Spark skip the others. A batch that is run again after a
    failure adds nothing twice. With a scorer, each row also gets its score: a micro-batch can be joined with a lexicon of
    any size and summed up, which the streams that read the table could not do without state.
    """
    def publish(batch: DataFrame, _: int) -> None:
        def may_hold_copies() -> Column:
            arrival = F.unix_micros("received_at")
            first, last = batch.agg(F.min(arrival), F.max(arrival)).first()
            bounds = [F.timestamp_micros(F.lit(x).cast("long")) for x in (first, last)]
            return F.col("received_at").between(*bounds) | F.col("received_at").isNull()

        rows = batch
        if scorer is not None:
            rows = scorer.add_score(batch.withColumn("_text", _plain_text()), "_text", "score").drop("_text")
        merge_new_keys(batch.sparkSession, rows, table, "id", may_hold_copies)

    return (statuses.writeStream.option("checkpointLocation", checkpoint).foreachBatch(publish)
            .trigger(availableNow=True).start())


def _plain_text() -> Column:
    return normalize(F.coalesce(resolve_text(), F.lit("")))


def _distinct_statuses_table(spark: SparkSession, data_dir: str, base: str, scorer: Scorer | None = None) -> str:
    """Replay the data folder's statuses into base/distinct; they are scored there if the lexicon is a large one."""
    out = f"{base}/distinct"
    run(start_distinct(read_stream_table(spark, data_dir, "statuses"), out, f"{base}/_checkpoints/distinct",
                       scorer if scorer is not None and scorer.inline is None else None))
    return out


def _read_status_stream(spark: SparkSession, path: str, scorer: Scorer | None = None) -> DataFrame:
    """The distinct statuses as a stream; with the scores that the table holds if the scorer's lexicon is a large one."""
    stored = [T.StructField("score", T.DoubleType())] if scorer is not None and scorer.inline is None else []
    return spark.readStream.schema(T.StructType([*schemas.STATUS, *stored])).parquet(path)


def _with_score(statuses: DataFrame, scorer: Scorer) -> DataFrame:
    """The statuses with their scores, unless they have them already."""
    if "score" in statuses.columns:
        return statuses
    return scorer.add_score(statuses.withColumn("_text", _plain_text()), "_text", "score").drop("_text")


def status_dedup_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every status id once: post_id, created_at, received_at, lang, author_id."""
    base = work_dir or new_work_dir(spark, "status_dedup")
    table = _distinct_statuses_table(spark, data_dir, base)
    return read_table_at(spark, table).select(
        F.col("id").alias("post_id"), "created_at", "received_at", "lang", F.col("user.id").alias("author_id"))


def read_table_at(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.STATUS).parquet(path)


# ---------------------------------------------------------------- status scorer

def scored_status_stream(statuses: DataFrame, topics: DataFrame, scorer: Scorer, batch_seconds: int = 2,
                         max_rank: int = 9) -> tuple[DataFrame, DataFrame]:
    """(archive rows, statuses set aside) from a stream of distinct statuses.

    English statuses whose resolved text mentions a tracked topic (ignoring case)
    are scored and normalised, have commas turned into spaces and are stamped
    with the end of their arrival batch. Statuses without a text are set aside,
    whatever their language. Scoring costs more than finding the topics, so only
    the statuses kept are scored.
    """
    text = resolve_text()
    english = statuses.where(F.col("lang") == "en")
    set_aside = _with_score(statuses.where(text.isNull()), scorer)
    ranked = topics.where(F.col("rank").between(1, max_rank))
    on_topic = _with_score(track_topics(english.where(text.isNotNull()), ranked, text), scorer)
    rows = on_topic.select(F.col("id").alias("post_id"), F.col("user.id").alias("author_id"),
                           normalize(text).alias("text"), "received_at", "score")
    archive = rows.select(
        "post_id", "author_id", "score", F.translate("text", ",", " ").alias("text"),
        interval_end("received_at", batch_seconds).alias("batch_time")).withColumn(
        "batch_key", batch_key("batch_time"))
    return archive, set_aside


def start_archive(rows: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> StreamingQuery:
    """Append a stream of scored posts to an archive that is partitioned by ranges of their batch_key.

    A micro-batch that catches up on weeks of posts holds hundreds of thousands of two-second batches. A folder for each would
    cost far more than its few rows, so there is one for each day of batch keys. The key itself stays in the rows, and
    batches of the same hour are written together, so each is whole in one file.
    """
    parts = rows.repartition(F.substring("batch_key", 1, 13)).withColumn("day", F.substring("batch_key", 1, 10))
    return start_append(parts, path, checkpoint, fmt=fmt, partition_by=("day",), options=options)


def status_stream_scoring(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay statuses through the status scorer; return the compact archive it appended."""
    prepare(spark)
    base = work_dir or new_work_dir(spark, "status_stream_scoring")
    scorer = scorer_for(spark, data_dir)
    distinct = _distinct_statuses_table(spark, data_dir, base, scorer)
    archive, set_aside = scored_status_stream(_read_status_stream(spark, distinct, scorer),
                                              read_table(spark, data_dir, "topics"), scorer)
    q1 = start_archive(archive, f"{base}/archive", f"{base}/_checkpoints/archive")
    q2 = start_append(set_aside, f"{base}/no_text", f"{base}/_checkpoints/no_text")
    run(q1)
    run(q2)
    return (spark.read.parquet(f"{base}/archive")
            .select("post_id", "author_id", "score", "text", "batch_time", "batch_key"))


# ---------------------------------------------------------------- envelope scorers

def envelope_streams(lines: DataFrame, scorer: Scorer, layout: str = "compact",
                     batch_seconds: int | None = None) -> tuple[DataFrame, DataFrame]:
    """(archive rows, rejected lines) from a stream of raw feed lines.

    compact: (score, text with commas made spaces after scoring), two-second
    batches; wide: (tag, text, score, ingest_date), five-second batches.
    """
    seconds = batch_seconds or (2 if layout == "compact" else 5)
    valid, rejected = split_envelopes(lines, keep=("arrived_at",))
    scored = scorer.add_score(valid, "text", "score").withColumn(
        "batch_time", interval_end("arrived_at", seconds)).withColumn("batch_key", batch_key("batch_time"))
    if layout == "compact":
        out = scored.select("score", F.translate("text", ",", " ").alias("text"), "batch_key")
    else:
        out = scored.select("tag", "text", "score",
                            F.date_format("ingest_date", "yyyy-MM-dd").alias("ingest_date"), "batch_key")
    return out, rejected.select("value", "arrived_at", "reason")


def _run_envelope_scorer(spark: SparkSession, data_dir: str, layout: str, work_dir: str | None) -> str:
    prepare(spark)
    base = work_dir or new_work_dir(spark, f"envelope_stream_{layout}")
    archive, rejected = envelope_streams(read_stream_table(spark, data_dir, "feed_lines"),
                                         scorer_for(spark, data_dir), layout)
    q1 = start_archive(archive, f"{base}/archive", f"{base}/_checkpoints/archive", fmt="csv", options=CSV_WRITE)
    q2 = start_append(rejected, f"{base}/rejected", f"{base}/_checkpoints/rejected")
    run(q1)
    run(q2)
    return f"{base}/archive"


def envelope_stream_scoring_compact(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay the feed through the compact scorer; return score, text, batch_time, batch_key."""
    root = _run_envelope_scorer(spark, data_dir, "compact", work_dir)
    return read_compact(spark, root).select("score", "text", "batch_time", "batch_key")


def envelope_stream_scoring_wide(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay the feed through the wide scorer; return tag, text, score, ingest_date, batch_time, batch_key."""
    root = _run_envelope_scorer(spark, data_dir, "wide", work_dir)
    return read_wide(spark, root).select("tag", "text", "score", "ingest_date", "batch_time", "batch_key")


# ---------------------------------------------------------------- event-time aggregates

WINDOW = "struct<window_start: timestamp, window_end: timestamp>"


def _scored_distinct(spark: SparkSession, data_dir: str, base: str, scorer: Scorer) -> DataFrame:
    """Stream of distinct statuses with normalised text and score."""
    distinct = _distinct_statuses_table(spark, data_dir, base, scorer)
    return _with_score(_read_status_stream(spark, distinct, scorer), scorer).select(
        F.col("id").alias("post_id"), F.col("user.id").alias("author_id"), "created_at", "received_at",
        _plain_text().alias("text"), "score")


def windowed_sentiment_stream_df(posts: DataFrame, minutes: int = 10, lateness_minutes: int = 60) -> DataFrame:
    """Counts by polarity per event-time window of created_at.

    A post counts only if it arrived by window end + lateness. The watermark
    (window length + lateness behind the latest posting time) lets Spark drop
    a window's state once no counting post can still arrive.
    """
    end = interval_end("created_at", minutes * 60)
    on_time = posts.where(F.col("received_at") <= end + F.expr(f"INTERVAL {lateness_minutes} MINUTES"))
    return (on_time.withWatermark("created_at", f"{minutes + lateness_minutes} minutes")
            .groupBy(F.window("created_at", f"{minutes} minutes"))
            .agg(F.count(F.lit(1)).alias("posts"), *polarity_counts(), F.sum("score").alias("score_sum"))
            .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                    "posts", "positive", "negative", "neutral", "score_sum"))


def windowed_sentiment_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay statuses through ten-minute windows; return each window's counts.

    A window is appended to the table `closed` in work_dir once, when it can no longer change. The counts of those that are
    still open come from the stream's state.
    """
    prepare(spark)
    base = work_dir or new_work_dir(spark, "windowed_sentiment")
    posts = _scored_distinct(spark, data_dir, base, scorer_for(spark, data_dir))
    counts = windowed_sentiment_stream_df(posts)
    run(start_append(counts, f"{base}/closed", f"{base}/_checkpoints/closed"))
    still_open = open_groups(spark, f"{base}/_checkpoints/closed", f"w: {WINDOW}",
                             "posts: long, positive: long, negative: long, neutral: long, score_sum: double")
    return spark.read.schema(counts.schema).parquet(f"{base}/closed").unionByName(still_open.select("w.*", "*").drop("w"))


def sliding_topic_mentions_stream_df(posts: DataFrame, topics: DataFrame, hours: int = 1,
                                     slide_minutes: int = 10, lateness_minutes: int = 60) -> DataFrame:
    """Posts per tracked topic in sliding windows of created_at, late posts dropped per window."""
    matched = match_terms(posts, topics)
    windows = matched.withWatermark("created_at", f"{hours * 60 + lateness_minutes} minutes").select(
        F.window("created_at", f"{hours} hours", f"{slide_minutes} minutes").alias("w"), "topic", "received_at")
    on_time = windows.where(F.col("received_at") <= F.col("w.end") + F.expr(f"INTERVAL {lateness_minutes} MINUTES"))
    return (on_time.groupBy("w", "topic").agg(F.count(F.lit(1)).alias("posts"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "topic", "posts"))


def sliding_topic_mentions_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay statuses through one-hour windows sliding every ten minutes, per topic; closed ones are appended once."""
    prepare(spark)
    base = work_dir or new_work_dir(spark, "sliding_topic_mentions")
    distinct = _distinct_statuses_table(spark, data_dir, base)
    posts = _read_status_stream(spark, distinct).select(
        "created_at", "received_at", normalize(F.coalesce(resolve_text(), F.lit(""))).alias("text"))
    topics = tracked_topics(read_table(spark, data_dir, "topics"))
    counts = sliding_topic_mentions_stream_df(posts, topics)
    run(start_append(counts, f"{base}/closed", f"{base}/_checkpoints/closed"))
    still_open = open_groups(spark, f"{base}/_checkpoints/closed", f"w: {WINDOW}, topic: string", "posts: long")
    return spark.read.schema(counts.schema).parquet(f"{base}/closed").unionByName(still_open.select("w.*", "*").drop("w"))


def author_sessions_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay statuses into per-author sessions separated by thirty idle minutes."""
    prepare(spark)
    base = work_dir or new_work_dir(spark, "author_sessions")
    posts = _scored_distinct(spark, data_dir, base, scorer_for(spark, data_dir))
    from .sessions import author_sessions

    run(start_published(author_sessions(posts), f"{base}/published", f"{base}/_checkpoints/agg"))
    latest = latest_per_key(spark, f"{base}/published", ["author_id", "session_start"])
    return latest.where(F.col("posts") > 0)


def running_topic_polarity_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay statuses into running polarity counts per topic; zero rows for unmentioned topics.

    The aggregate runs in complete mode over the topic key space (bounded by
    the topic list); after every batch the full table, zeros included, is published.
    """
    prepare(spark)
    base = work_dir or new_work_dir(spark, "running_topic_polarity")
    posts = _scored_distinct(spark, data_dir, base, scorer_for(spark, data_dir))
    topics = tracked_topics(read_table(spark, data_dir, "topics")).persist()
    counts = match_terms(posts, topics).groupBy("topic").agg(*polarity_counts())

    def with_zeros(batch: DataFrame) -> DataFrame:
        return topics.join(batch, "topic", "left").fillna(0, ["positive", "negative", "neutral"])

    run(start_published(counts, f"{base}/published", f"{base}/_checkpoints/agg", "complete", with_zeros))
    result = latest_batch(spark, f"{base}/published")
    topics.unpersist()
    return result


def rejected_line_monitor_stream(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Replay feed lines into counts of rejected lines per arrival hour and reason."""
    prepare(spark)
    base = work_dir or new_work_dir(spark, "rejected_line_monitor")
    lines = read_stream_table(spark, data_dir, "feed_lines")
    counts = (lines.withColumn("reason", rejection_reason("value")).where(F.col("reason").isNotNull())
              .groupBy(hour_of("arrived_at").alias("hour"), "reason").agg(F.count(F.lit(1)).alias("lines")))
    run(start_published(counts, f"{base}/published", f"{base}/_checkpoints/agg", "update"))
    return latest_per_key(spark, f"{base}/published", ["hour", "reason"])


def keyword_alert_stream(spark: SparkSession, data_dir: str, keyword: str = "the",
                         threshold: int = 5, work_dir: str | None = None) -> DataFrame:
    """Replay feed lines and alert on ten-minute arrival windows with many negative keyword posts.

    Each micro-batch publishes the windows whose count reached the threshold,
    and appends to an alert table only windows never alerted before, so each
    alert is sent once, across restarts too.
    """
    prepare(spark)
    base = work_dir or new_work_dir(spark, "keyword_alert")
    lines = read_stream_table(spark, data_dir, "feed_lines")
    valid, _ = split_envelopes(lines, keep=("arrived_at",))
    scored = scorer_for(spark, data_dir).add_score(valid, "text", "score")
    hits = scored.where(F.col("text").contains(F.lit(keyword)) & (F.col("score") < 0))
    counts = (hits.groupBy(F.window("arrived_at", "10 minutes").alias("w"))
              .agg(F.count(F.lit(1)).alias("negative_posts"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "negative_posts"))
    alerts_table = f"{base}/alerts"

    publish_counts = batch_publisher(f"{base}/published")

    def publish(batch: DataFrame, batch_id: int) -> None:
        with evaluated_once(batch) as rows:
            crossing = rows.where(F.col("negative_posts") >= threshold)
            publish_counts(crossing, batch_id)
            merge_new_keys(spark, crossing, alerts_table, "window_start")

    w = (counts.writeStream.outputMode("update").option("checkpointLocation", f"{base}/_checkpoints/agg")
         .foreachBatch(publish).trigger(availableNow=True))
    with state_partitions(spark):
        q = w.start()
    run(q)
    return latest_per_key(spark, f"{base}/published", ["window_start"])


def live_archive_search(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN, k: int = 5,
                        work_dir: str | None = None) -> DataFrame:
    """Score the feed's new lines into an archive and search it together with the stored compact archive.

    One row, as in the archive search report: the k best and k worst posts matching a Java regular expression, and the
    sum, count and mean of all matching scores.
    """
    root = _run_envelope_scorer(spark, data_dir, "compact", work_dir)
    posts = read_compact(spark, root).select("score", "text").unionByName(
        read_table(spark, data_dir, "compact_archive").select("score", F.coalesce("text", F.lit("")).alias("text")))
    return search_report(filter_pattern(posts.where(F.col("score").isNotNull()), pattern), k)
