"""Token statistics over landed statuses and the lexicon: bags, coverage, curation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import posts, scored, scorer_for
from ..functions.lexicon import effective_lexicon, validate_lexicon
from ..functions.scoring import polarity, term_frequencies as bag_rows, weight_column
from ..functions.text import tokens
from ..functions.timefmt import day_of
from ..operators.matching import match_terms, tracked_topics
from ..operators.reports import number_top, number_top_per_group
from ..sources.tables import read_table

# Largest lexicon joined by broadcast; it is proven small by a count first.
MAX_BROADCAST_LEXICON = 1_000_000


def _lexicon_side(lexicon: DataFrame) -> DataFrame:
    return F.broadcast(lexicon) if lexicon.count() <= MAX_BROADCAST_LEXICON else lexicon


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, token, tf) for every landed post; counted inside each row, no shuffle."""
    return bag_rows(posts(spark, data_dir, ()), "post_id", "text")


def token_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct token of every post with its count, weight and weight x tf^2."""
    scorer = scorer_for(spark, data_dir)
    tf = bag_rows(posts(spark, data_dir, ()), "post_id", "text")
    if scorer.inline is not None:
        tf = tf.withColumn("weight", weight_column("token", scorer.inline).cast("int"))
    else:
        eff = _lexicon_side(effective_lexicon(scorer.lexicon))
        tf = tf.join(eff, "token", "left").withColumn("weight", F.coalesce("weight", F.lit(0)))
    return tf.select("post_id", "token", "tf", "weight",
                     (F.col("weight").cast("long") * F.col("tf") * F.col("tf")).alias("contribution"))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per effective lexicon entry: posts containing it, occurrences and total contribution.

    Entries that never match (phrases, non-ASCII entries among them) get zeros.
    """
    eff = effective_lexicon(read_table(spark, data_dir, "lexicon"))
    tf = bag_rows(posts(spark, data_dir, ()), "post_id", "text")
    hits = (tf.join(_lexicon_side(eff.select("token")), "token")
            .groupBy("token").agg(F.count(F.lit(1)).alias("posts"), F.sum("tf").alias("occurrences"),
                                  F.sum(F.col("tf") * F.col("tf")).alias("tf2")))
    return (eff.join(hits, "token", "left")
            .select("token", "weight", F.coalesce("posts", F.lit(0)).alias("posts"),
                    F.coalesce("occurrences", F.lit(0)).alias("occurrences"),
                    (F.col("weight").cast("long") * F.coalesce("tf2", F.lit(0))).alias("contribution")))


def lexicon_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lexicon line with its status (ok, null, empty, shadowed, phrase, non_ascii) and use."""
    return validate_lexicon(read_table(spark, data_dir, "lexicon"))


def _known_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    lex = read_table(spark, data_dir, "lexicon")
    return lex.where(F.col("token").isNotNull() & F.col("weight").isNotNull()).select("token").distinct()


def unknown_frequent_tokens(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n most widespread tokens the lexicon lacks, by posts, then occurrences."""
    tf = bag_rows(posts(spark, data_dir, ()), "post_id", "text")
    unknown = tf.join(_lexicon_side(_known_tokens(spark, data_dir)), "token", "left_anti")
    stats = unknown.groupBy("token").agg(F.count(F.lit(1)).alias("posts"), F.sum("tf").alias("occurrences"))
    order = [F.col("posts").desc(), F.col("occurrences").desc(), F.col("token").asc()]
    return number_top(stats, order, n).select("rank", "token", "posts", "occurrences")


def lexicon_candidate_weights(spark: SparkSession, data_dir: str, min_posts: int = 20) -> DataFrame:
    """Proposed weights for unknown tokens seen in at least min_posts posts.

    The proposal is the mean score of the posts holding the token, rounded half
    away from zero and clamped to -5..5.
    """
    p = scored(spark, data_dir, ())
    rows = p.select("score", F.explode(F.array_distinct(tokens("text"))).alias("token"))
    unknown = rows.join(_lexicon_side(_known_tokens(spark, data_dir)), "token", "left_anti")
    stats = (unknown.groupBy("token").agg(F.count(F.lit(1)).alias("posts"), F.avg("score").alias("mean_score"))
             .where(F.col("posts") >= min_posts))
    weight = F.least(F.lit(5), F.greatest(F.lit(-5), F.round("mean_score", 0))).cast("int")
    return stats.select("token", "posts", "mean_score", weight.alias("proposed_weight"))


def top_words_by_polarity(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """Per polarity, the n tokens found in most posts of that polarity."""
    p = scored(spark, data_dir, ())
    rows = p.select(polarity("score").alias("polarity"),
                    F.explode(F.array_distinct(tokens("text"))).alias("token"))
    counts = rows.groupBy("polarity", "token").agg(F.count(F.lit(1)).alias("posts"))
    ranked = number_top_per_group(counts, ["polarity"], [F.col("posts").desc(), F.col("token").asc()], n)
    return ranked.select("polarity", "rank", "token", "posts")


def approx_score_quantiles_by_language(spark: SparkSession, data_dir: str,
                                       accuracy: int = 10_000) -> DataFrame:
    """Per language: posts and approximate p50, p90, p99 of post scores.

    percentile_approx keeps a bounded summary per group; its rank error is
    about 1/accuracy of the group size.
    """
    p = scored(spark, data_dir, ("lang",))
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy("lang").agg(F.count(F.lit(1)).alias("posts"), q.alias("q"))
            .select("lang", "posts", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def sentiment_shift_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens behind each move of a topic's mean score: topic, day, token, prev_day, prev_share, share, change.

    prev_day is the topic's active day before. A token's share is what it adds to the day's mean score, so the changes of a
    topic's day add up to the move of its mean.
    """
    topics = tracked_topics(read_table(spark, data_dir, "topics"))
    on_topic = match_terms(posts(spark, data_dir, ("created_at",)), topics).select(
        F.struct("topic", day_of("created_at").alias("day")).alias("at"), "text")
    by_day = Window.partitionBy("at.topic").orderBy("at.day")
    days = (on_topic.groupBy("at").agg(F.count(F.lit(1)).alias("posts"))
            .withColumn("prev_day", F.lag("at.day").over(by_day)).withColumn("next_day", F.lead("at.day").over(by_day)))
    weights = effective_lexicon(read_table(spark, data_dir, "lexicon")).where(F.col("weight") != 0)
    sums = (bag_rows(on_topic, "at", "text").join(_lexicon_side(weights), "token").groupBy("at", "token")
            .agg(F.sum(F.col("weight").cast("long") * F.col("tf") * F.col("tf")).alias("contribution")))
    share, none = F.col("contribution") / F.col("posts"), F.lit(0.0)
    # Each share counts on its own day, and as the earlier one on the topic's next day.
    sides = F.array(F.struct(F.col("at.day").alias("day"), "prev_day", none.alias("prev_share"), share.alias("share")),
                    F.struct(F.col("next_day").alias("day"), F.col("at.day").alias("prev_day"), share.alias("prev_share"), none.alias("share")))
    return (sums.join(days, "at").select("at.topic", "token", F.inline(sides))
            .where(F.col("day").isNotNull() & F.col("prev_day").isNotNull())
            .groupBy("topic", "day", "token", "prev_day").agg(F.sum("prev_share").alias("prev_share"), F.sum("share").alias("share"))
            .select("topic", "day", "token", "prev_day", "prev_share", "share", (F.col("share") - F.col("prev_share")).alias("change")))
