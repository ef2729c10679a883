"""Archive upkeep: rescoring with the current lexicon, drift checks, compaction, the SQL scorer."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .common import scorer_for
from ..functions.lexicon import effective_lexicon
from ..functions.scoring import score_sql
from ..functions.text import normalize, tokens
from ..functions.timefmt import batch_key_of_dir, batch_time_of_dir, batch_time_of_key, day_of
from ..operators.envelopes import split_envelopes
from ..operators.ingest import stamp_batches
from ..operators.posts import Scorer
from ..sources.tables import read_table


def _today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def archive_rescore_backfill(spark: SparkSession, data_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """Replay the compact archive: drop stored scores, rescore stored texts, stamp run_date.

    One row per archive row (batch_time, text, score, ingest_date); repeats and
    rows without a stored score are kept. Text is normalised before scoring.
    """
    run_date = run_date or _today_utc()
    rows = read_table(spark, data_dir, "compact_archive").select(
        batch_time_of_dir("batch_dir").alias("batch_time"),
        normalize(F.coalesce(F.col("text"), F.lit(""))).alias("text"))
    scored = scorer_for(spark, data_dir).add_score(rows.withColumn("_row", F.monotonically_increasing_id()),
                                                    "text", "score", id_col="_row")
    return scored.select("batch_time", "text", "score", F.lit(run_date).alias("ingest_date"))


def run_rescore_backfill(spark: SparkSession, data_dir: str, output: str,
                         run_date: dt.date | None = None) -> int:
    """Write the rescored archive partitioned by batch_key; return the number of rows replayed."""
    from ..functions.timefmt import batch_key

    df = archive_rescore_backfill(spark, data_dir, run_date).withColumn("batch_key", batch_key("batch_time"))
    replayed = Observation()
    df.observe(replayed, F.count(F.lit(1)).alias("rows")).write.mode("append").partitionBy("batch_key").parquet(output)
    return replayed.get["rows"]


def rescore_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive batch: rows, rows whose rescore differs, mean stored and mean rescored score."""
    rows = (read_table(spark, data_dir, "compact_archive").where(F.col("score").isNotNull())
            .select("batch_dir", "score", normalize(F.coalesce(F.col("text"), F.lit(""))).alias("text")))
    scored = scorer_for(spark, data_dir).add_score(rows.withColumn("_row", F.monotonically_increasing_id()),
                                                    "text", "new_score", id_col="_row")
    per_dir = scored.groupBy("batch_dir").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((F.col("new_score") + F.lit(0.0)) != (F.col("score") + F.lit(0.0))).alias("changed"),
        F.sum("score").alias("_stored"), F.sum("new_score").alias("_new"))
    return (per_dir.withColumn("batch_time", batch_time_of_dir("batch_dir"))
            .groupBy("batch_time").agg(F.sum("rows").alias("rows"), F.sum("changed").alias("changed"),
                                       (F.sum("_stored") / F.sum("rows")).alias("stored_mean"),
                                       (F.sum("_new") / F.sum("rows")).alias("rescored_mean")))


def register_score_function(spark: SparkSession, scorer: Scorer, name: str = "sentiment_score") -> None:
    """Register `name(text STRING) RETURNS DOUBLE` as a session SQL function.

    The body is the expression plan of the score, so SQL callers get the same
    JVM-side evaluation as DataFrame jobs. It needs a lexicon small enough to inline.
    """
    if scorer.inline is None:
        raise ValueError("the lexicon is too large to inline into a SQL function")
    body = score_sql("text", scorer.inline)
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS DOUBLE RETURN {body}")


def score_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the wide archive's stored texts in SQL next to their stored scores."""
    register_score_function(spark, scorer_for(spark, data_dir))
    read_table(spark, data_dir, "wide_archive").createOrReplaceTempView("wide_archive_rows")
    return spark.sql("SELECT batch_dir, text, score AS stored_score, sentiment_score(text) AS sql_score "
                     "FROM wide_archive_rows")


def compact_archive_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact archive in its compacted shape: day, batch_key, score, text."""
    rows = read_table(spark, data_dir, "compact_archive")
    key = batch_key_of_dir("batch_dir")
    return rows.select(day_of(batch_time_of_key(key)).alias("day"), key.alias("batch_key"), "score", "text")


def compact_archive(spark: SparkSession, rows: DataFrame, output: str, rows_per_file: int = 2_000_000) -> None:
    """Write rows (day, batch_key, score, text) as a few large Parquet files per day.

    Rows are dealt out in ranges of day and batch key, so each file holds few
    batch keys and readers skip the others by its statistics; folders let them
    skip days. The place in the input parts the rows of a very large batch.
    """
    files = max(1, -(-rows.count() // rows_per_file))
    (rows.withColumn("_place", F.monotonically_increasing_id())
     .repartitionByRange(files, "day", "batch_key", "_place")
     .sortWithinPartitions("day", "batch_key").drop("_place")
     .write.mode("errorifexists").partitionBy("day").parquet(output))


def publish_table(spark: SparkSession, name: str, location: str) -> None:
    """Point a catalog view at the files of a new location in one step.

    Readers resolve the view by name and see all old or all new rows, never a
    mix and never a part.
    """
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{location}`")


def archive_compaction(spark: SparkSession, data_dir: str, table: str = "compact_archive_compacted") -> DataFrame:
    """Compact the compact archive into a new version and publish it under a table name.

    The new files are written to a fresh folder under the shared work root and
    the published view is switched to them afterwards, so readers never see missing or
    doubled rows. Returns the published table.
    """
    from ..session import new_work_dir

    out = new_work_dir(spark, "compaction")
    compact_archive(spark, compact_archive_rows(spark, data_dir), out)
    publish_table(spark, table, out)
    return spark.table(table).select("day", "batch_key", "score", "text")


def lexicon_version_diff(spark: SparkSession, data_dir: str, old: str = "lexicon",
                         new: str = "lexicon_revision") -> DataFrame:
    """Entries that two lexicon versions don't share, with the archived posts whose score each change moves.

    Only tokens of changed entries are counted, once per post; an absent entry weighs 0.
    """
    before, after = (effective_lexicon(read_table(spark, data_dir, name)).select("token", F.col("weight").cast("int").alias(weight))
                     for name, weight in ((old, "old_weight"), (new, "new_weight")))
    changes = before.join(after, "token", "full").where(~F.col("old_weight").eqNullSafe(F.col("new_weight")))
    texts = read_table(spark, data_dir, "compact_archive").select("text").unionAll(
        read_table(spark, data_dir, "wide_archive").select("text"))
    held = texts.select(F.explode(F.array_distinct(tokens(normalize(F.coalesce("text", F.lit("")))))).alias("token"))
    moving = changes.where(F.coalesce("old_weight", F.lit(0)) != F.coalesce("new_weight", F.lit(0))).select("token")
    posts = held.join(moving, "token").groupBy("token").agg(F.count(F.lit(1)).alias("posts"))
    change = F.when(F.col("old_weight").isNull(), "added").when(F.col("new_weight").isNull(), "removed")
    return changes.join(posts, "token", "left").select(
        "token", change.otherwise("reweighted").alias("change"), "old_weight", "new_weight",
        F.coalesce("posts", F.lit(0)).alias("posts"))


def _lines_of_lost_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines whose two-second batch has no row in the compact archive."""
    stored = read_table(spark, data_dir, "compact_archive").select(batch_key_of_dir("batch_dir").alias("batch_key"))
    lines = stamp_batches(read_table(spark, data_dir, "feed_lines"), "arrived_at", 2)
    return lines.join(stored.distinct(), "batch_key", "left_anti")


def lost_batch_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored lines of the batches that never reached the compact archive: score, text, batch_time, batch_key."""
    valid, _ = split_envelopes(_lines_of_lost_batches(spark, data_dir), keep=("batch_time", "batch_key"))
    scored = scorer_for(spark, data_dir).add_score(valid, "text", "score")
    return scored.select("score", F.translate("text", ",", " ").alias("text"), "batch_time", "batch_key")


def recover_lost_batches(spark: SparkSession, data_dir: str, archive: str, rejected: str) -> None:
    """Append the lost batches to an archive table (batch_dir, score, text), and their malformed lines to another.

    A batch of malformed lines only stays lost, so lines that were set aside before are left out.
    """
    rows = lost_batch_recovery(spark, data_dir).select(
        F.concat(F.lit("Tweets."), "batch_key", F.lit(".csv")).alias("batch_dir"), "score", "text")
    _, malformed = split_envelopes(_lines_of_lost_batches(spark, data_dir), keep=("arrived_at",))
    malformed = malformed.select("value", "arrived_at", "reason")
    try:
        before = spark.read.schema(malformed.schema).parquet(rejected).select("value", "arrived_at").distinct()
        malformed = malformed.join(before, ["value", "arrived_at"], "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # nothing was set aside so far
            raise
    malformed.write.mode("append").parquet(rejected)
    rows.write.mode("append").parquet(archive)
