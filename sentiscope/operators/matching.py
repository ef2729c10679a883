"""Substring matching of rows against a list of terms (topics, search terms).

Two exact plans, chosen by the size of the term list (counted first):

* up to MAX_NESTED_LOOP_TERMS: the list is broadcast and every row is tested
  against every term (a broadcast nested loop join);
* beyond: an equi-join on trigrams. A text that holds a term holds all of the
  term's trigrams, so each term is listed under one of them, the rarest, and a
  text meets only the terms listed under its own trigrams. Frequent trigrams
  are no join keys, unless a term has no other. Terms too short for a trigram
  are tested against every text if they are few, else listed under themselves.

Both return one row per (row, matching term).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.scoring import polarity_counts
from ..functions.text import char_grams, clean_topic

# Largest term list tested pair by pair.
MAX_NESTED_LOOP_TERMS = 64
# Largest term list that is sent to every executor; a longer one is shuffled.
MAX_BROADCAST_TERMS = 200_000
GRAM = 3
# Rows looked at to tell which trigrams are rare.
SAMPLE_ROWS = 2_000


def tracked_topics(topics: DataFrame, max_rank: int | None = None) -> DataFrame:
    """Distinct cleaned topics: trimmed, non-ASCII deleted, empty ones dropped.

    Equal strings merge (case-sensitive). With max_rank, only ranks 1..max_rank.
    """
    if max_rank is not None:
        topics = topics.where(F.col("rank").between(1, max_rank))
    return (topics.select(clean_topic("topic").alias("topic"))
            .where(F.col("topic") != "").distinct())


def match_terms(rows: DataFrame, terms: DataFrame, text_col: str = "text",
                term_col: str = "topic", limit: int = MAX_BROADCAST_TERMS) -> DataFrame:
    """Inner join of rows to every term their text contains (case-sensitive).

    A row appears once for each term it contains. Terms must be distinct and non-empty.
    """
    n = terms.count()
    if n <= min(limit, MAX_NESTED_LOOP_TERMS):
        return rows.join(F.broadcast(terms), F.col(text_col).contains(F.col(term_col)))
    grams = char_grams(text_col, GRAM)
    short = terms.where(F.length(term_col) < GRAM).groupBy(F.length(term_col)).count().collect()  # at most two lengths
    few = sum(number for _, number in short) <= MAX_NESTED_LOOP_TERMS
    if short and few:
        grams = F.array_append(grams, F.lit(""))
    elif short:
        grams = F.concat(grams, *(char_grams(text_col, length) for length, _ in short))
    listed = _by_rarest_gram(rows, terms, text_col, term_col, F.lit("") if few else F.col(term_col))
    # explode_outer: plain explode would make the optimizer cut each text twice, once for a filter.
    keyed = rows.withColumn("_key", F.explode_outer(grams))
    return (keyed.join(F.broadcast(listed) if n <= limit else listed, "_key")
            .where(F.col(text_col).contains(F.col(term_col))).drop("_key"))


def term_opinion(rows: DataFrame, terms: DataFrame, term_col: str = "topic") -> DataFrame:
    """For each term that a row (score, text) contains: the term, positive, negative, neutral, lowest, highest.

    lowest is the lowest-scoring negative row as (score, text), ties to the smaller text, highest the highest-scoring
    positive one, ties to the larger text; null when there is none. See merge_opinion for adding up several results.
    """
    post = F.struct(F.col("score").cast("double").alias("score"), "text")
    return match_terms(rows, terms, term_col=term_col).groupBy(term_col).agg(
        *polarity_counts(), F.min(F.when(F.col("score") < 0, post)).alias("lowest"),
        F.max(F.when(F.col("score") > 0, post)).alias("highest"))


def merge_opinion(parts: DataFrame, term_col: str = "topic") -> DataFrame:
    """One row for each term from results of term_opinion over separate rows; missing counts are 0."""
    return parts.groupBy(term_col).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("positive", "negative", "neutral")),
        F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))


def _by_rarest_gram(rows: DataFrame, terms: DataFrame, text_col: str, term_col: str, short_key: Column) -> DataFrame:
    """The terms, each with the trigram that fewest texts of a bounded sample hold, as _key; a shorter term with short_key.

    A stream can't be sampled, so there the terms themselves tell which trigrams are rare.
    """
    texts = terms.select(term_col) if rows.isStreaming else rows.select(text_col).limit(SAMPLE_ROWS)
    seen = texts.select(F.explode(char_grams(texts.columns[0], GRAM)).alias("_key")).groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"))
    own = F.when(F.length(term_col) < GRAM, F.array(short_key)).otherwise(char_grams(term_col, GRAM))
    keys = terms.select(term_col, F.explode(own).alias("_key")).join(seen, "_key", "left")
    rarest = keys.groupBy(term_col).agg(F.min(F.struct(F.coalesce("_n", F.lit(0)).alias("n"), "_key"))["_key"].alias("_key"))
    return terms.join(rarest, term_col)
