"""What people search for on the web page, and answers to every search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.timefmt import day_of
from ..operators.matching import MAX_BROADCAST_TERMS, match_terms
from ..operators.search import java_regex_is_valid, summaries
from ..sources.tables import read_table

# Whitespace trimmed from typed terms: ASCII controls and Unicode separators.
SURROUNDING_SPACE = "^[\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85\\p{Z}]+|[\\t\\n\\x0B\\f\\r\\x1C-\\x1F\\x85\\p{Z}]+$"
# Patterns made only of these characters mean themselves in a Java regex.
LITERAL_PATTERN = "^[A-Za-z0-9 _#@,:;!%&=<>~'\"/-]*$"


def search_term_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and lower-cased, trimmed term: requests and distinct sessions."""
    r = read_table(spark, data_dir, "search_requests")
    term = F.lower(F.regexp_replace(F.col("query_str"), SURROUNDING_SPACE, ""))
    return (r.select(day_of("requested_at").alias("day"), term.alias("term"), "session_id")
            .where(F.col("term").isNotNull() & (F.col("term") != ""))
            .groupBy("day", "term").agg(F.count(F.lit(1)).alias("requests"),
                                        F.count_distinct("session_id").alias("sessions")))


def search_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per web session: requests, distinct terms, invalid patterns, first and last request time."""
    r = read_table(spark, data_dir, "search_requests")
    r = r.withColumn("_valid", java_regex_is_valid(F.coalesce(F.col("query_str"), F.lit(""))))
    return r.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("query_str").alias("distinct_terms"),
        F.count_if(~F.col("_valid")).alias("invalid"),
        F.min("requested_at").alias("first_at"), F.max("requested_at").alias("last_at"))


def _fold_ascii_case(text: Column) -> Column:
    """Lower-case ASCII letters only, as Java's case-insensitive matching does.

    Non-ASCII characters become NUL first so that none can fold into an ASCII letter.
    """
    return F.lower(F.regexp_replace(text, "[^\\x00-\\x7F]", "\u0000"))


def _regex_matches(rows: DataFrame, patterns: DataFrame) -> DataFrame:
    """Rows joined to each regular expression they match, ignoring case.

    Patterns are broadcast in chunks whose size is checked, so the list never
    has to fit in one broadcast however many distinct searches there are.
    """
    n = patterns.count()
    if n == 0:
        return rows.limit(0).withColumn("pattern", F.lit(None).cast("string"))
    chunks = max(1, -(-n // MAX_BROADCAST_TERMS))
    cond = F.regexp_like(F.col("text"), F.concat(F.lit("(?i)"), F.col("pattern")))
    if chunks == 1:
        return rows.join(F.broadcast(patterns), cond)
    keyed = patterns.withColumn("_chunk", F.pmod(F.xxhash64("pattern"), F.lit(chunks)))
    parts = [rows.join(F.broadcast(keyed.where(F.col("_chunk") == c).drop("_chunk")), cond)
             for c in range(chunks)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def web_search_answers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Answer every typed search with its report over the compact archive.

    Each distinct pattern is evaluated once, and plain-text patterns that
    differ only in case together. Those match by case-folded containment (exact
    for Java's ASCII case-insensitive matching) through the term matcher; real
    regular expressions are tested with rlike.
    Each task reduces its matches to one summary for each pattern, so only
    those are shuffled, also for a pattern that matches most of the archive.
    """
    requests = read_table(spark, data_dir, "search_requests").select(
        "request_id", F.coalesce(F.col("query_str"), F.lit("")).alias("pattern"))
    patterns = (requests.select("pattern").distinct()
                .withColumn("valid", java_regex_is_valid(F.col("pattern"))))
    literal = F.col("pattern").rlike(LITERAL_PATTERN)
    patterns = patterns.withColumn("search", F.when(literal, _fold_ascii_case(F.col("pattern"))).otherwise(F.col("pattern")))
    good = patterns.where("valid")
    rows = (read_table(spark, data_dir, "compact_archive").where(F.col("score").isNotNull())
            .select("score", F.coalesce(F.col("text"), F.lit("")).alias("text")))

    plain = good.where(literal & (F.col("pattern") != "")).select("search").distinct()
    plain_hits = match_terms(rows.withColumn("_text_folded", _fold_ascii_case(F.col("text"))),
                             plain, text_col="_text_folded", term_col="search")
    # The empty pattern matches every row; it needs no matching at all.
    has_empty = good.where(F.col("pattern") == "").limit(1).count() > 0
    empty_hits = (rows if has_empty else rows.limit(0)).withColumn("search", F.lit(""))
    regex_hits = _regex_matches(rows, good.where(~literal).select("pattern")).withColumnRenamed("pattern", "search")
    hits = (plain_hits.select("search", "score", "text")
            .unionByName(empty_hits.select("search", "score", "text"))
            .unionByName(regex_hits.select("search", "score", "text")))

    found = summaries(hits, k, ("search",))
    none = F.array().cast(T.ArrayType(schemas.POST_ENTRY))
    mean = F.col("score_sum") / F.col("post_count")
    answers = patterns.join(found, "search", "left").select(
        "pattern", "valid", *(F.when(F.col("valid"), F.coalesce(x, none)).alias(x) for x in ("top", "bottom")),
        F.when(F.col("valid"), F.struct(F.coalesce("score_sum", F.lit(0.0)).alias("score_sum"),
                                        F.coalesce("post_count", F.lit(0)).cast("long").alias("post_count"),
                                        mean.alias("score_mean"))).alias("stats"))
    return requests.join(answers, "pattern", "left").select("request_id", "valid", "top", "bottom", "stats")
