"""A report on a keyword and the tracked topics that is kept up to date while the archive grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .runner import batch_publisher, chosen_attempts, latest_batch, run
from ..operators.matching import merge_opinion, term_opinion, tracked_topics
from ..plans import DEFAULT_KEYWORD
from ..session import new_work_dir, prepare
from ..sources.tables import read_stream_table, read_table


def polarity_report(terms: DataFrame) -> DataFrame:
    """The report as one row, from terms with is_topic, is_keyword and their opinion.

    topics and keyword map each term to [positive, negative, neutral]; most_negative and most_positive are the texts of the
    keyword's extreme posts.
    """
    entry = F.struct("term", F.array("positive", "negative", "neutral"))

    def counts(which: str) -> F.Column:
        return F.map_from_entries(F.collect_list(F.when(F.col(which), entry)))

    def text(post: str) -> F.Column:
        return F.max(F.when(F.col("is_keyword"), F.col(f"{post}.text")))

    return terms.agg(counts("is_topic").alias("topics"), counts("is_keyword").alias("keyword"),
                     text("lowest").alias("most_negative"), text("highest").alias("most_positive"))


def keep_report(posts: DataFrame, terms: DataFrame, base: str) -> None:
    """Count a stream of posts (score, text) into the report until all present ones are in it.

    Each micro-batch is counted alone and added to the totals that the batch before it saved, a row for each term. A batch
    that runs again after a failure starts from the same totals, so no post is lost or counted twice, and no earlier post is
    read again. After every batch the whole report is published.
    """
    spark = posts.sparkSession
    totals, publish_report = f"{base}/totals", batch_publisher(f"{base}/published", polarity_report)
    save_totals = batch_publisher(totals)

    def count(batch: DataFrame, number: int) -> None:
        new = term_opinion(batch, terms.select("term"), "term")
        if number > 0:
            before = chosen_attempts(spark.read.option("basePath", totals).parquet(f"{totals}/_batch={number - 1}"))
            new = new.unionByName(before.select(new.columns))
        parts = terms.select("term").unionByName(new, allowMissingColumns=True)
        # repartition, as coalesce would add up all shuffle partitions in one task, which holds memory for each of them.
        save_totals(merge_opinion(parts, "term").join(F.broadcast(terms), "term").repartition(1), number)
        saved = chosen_attempts(spark.read.option("basePath", totals).parquet(f"{totals}/_batch={number}"))
        publish_report(saved.drop("_batch"), number)

    run(posts.writeStream.option("checkpointLocation", f"{base}/_checkpoints/report").foreachBatch(count)
        .trigger(availableNow=True).start())


def topic_polarity_report_stream(spark: SparkSession, data_dir: str, keyword: str = DEFAULT_KEYWORD, max_rank: int = 9,
                                 work_dir: str | None = None) -> DataFrame:
    """The keyword and topic polarity report over the wide archive, from a stream of its rows.

    Called again with the same work_dir, it reads only the rows that came since. The topics and the keyword are those of the
    first call, which saves them there.
    """
    prepare(spark)
    base = work_dir or new_work_dir(spark, "topic_polarity_report")
    topics = tracked_topics(read_table(spark, data_dir, "topics"), max_rank).select(F.col("topic").alias("term"))
    word = spark.range(1).select(F.lit(keyword).alias("term"))
    either = topics.withColumn("is_topic", F.lit(True)).unionByName(word.withColumn("is_keyword", F.lit(True)), allowMissingColumns=True)
    terms = either.groupBy("term").agg(*(F.coalesce(F.max(c), F.lit(False)).alias(c) for c in ("is_topic", "is_keyword")))
    terms.repartition(1).write.mode("ignore").parquet(f"{base}/terms")
    posts = read_stream_table(spark, data_dir, "wide_archive").where(F.col("score").isNotNull()).select(
        "score", F.coalesce("text", F.lit("")).alias("text"))
    keep_report(posts, spark.read.parquet(f"{base}/terms"), base)
    return latest_batch(spark, f"{base}/published")
