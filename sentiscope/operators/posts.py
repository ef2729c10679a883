"""Posts from landed statuses: deduplicated, resolved, normalised and scored."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.lexicon import InlineLexicon, check_lexicon, load_inline
from ..functions.scoring import score_by_join, score_column, score_rows_by_join
from ..functions.text import normalize, resolve_text


class Scorer:
    """Adds lexicon scores to a DataFrame, choosing the plan by lexicon size.

    Building one validates the lexicon and, when it is small enough, inlines it
    into the expression; otherwise scoring falls back to the join plan.
    """

    def __init__(self, lexicon: DataFrame, inline_limit: int | None = None):
        self.lexicon = lexicon
        self.inline: InlineLexicon | None = (load_inline(lexicon) if inline_limit is None
                                             else load_inline(lexicon, inline_limit))
        if self.inline is None:
            check_lexicon(lexicon)
        elif not self.inline.weights:
            raise ValueError("the lexicon has no row with both a token and a weight")

    def add_score(self, df: DataFrame, text_col: str = "text", out: str = "score",
                  id_col: str | None = None) -> DataFrame:
        if self.inline is not None:
            return df.withColumn(out, score_column(text_col, self.inline))
        if id_col is None:
            if df.isStreaming:
                raise ValueError("a stream can only be scored with a lexicon small enough to inline")
            return score_rows_by_join(df, self.lexicon, text_col, out)
        return score_by_join(df, self.lexicon, id_col, text_col, out)


# Status fields that scored posts can carry: output name -> status column path.
STATUS_FIELDS: dict[str, str] = {
    "author_id": "user.id",
    "screen_name": "user.screen_name",
    "lang": "lang",
    "created_at": "created_at",
    "received_at": "received_at",
    "place_name": "place.full_name",
    "own_text": "text",
}


def _status_field(name: str) -> Column:
    if name == "is_repost":
        return F.col("retweeted_status").isNotNull()
    return F.col(STATUS_FIELDS[name])


def distinct_posts(statuses: DataFrame, extra: tuple[str, ...] = ("author_id", "lang")) -> DataFrame:
    """One row per status id: post_id, the requested fields and the normalised text.

    Only the needed columns reach the shuffle that removes redelivered copies.
    Copies of an id are identical rows, so a hash distinct over the projected
    columns keeps exactly one per id (and, unlike keeping the first of each id,
    needs no sort).
    """
    cols = [F.col("id").alias("post_id")]
    cols += [_status_field(name).alias(name) for name in extra]
    cols.append(normalize(F.coalesce(resolve_text(), F.lit(""))).alias("text"))
    return statuses.select(*cols).distinct()


def scored_posts(statuses: DataFrame, scorer: Scorer,
                 extra: tuple[str, ...] = ("author_id", "lang")) -> DataFrame:
    """The scored posts: one per status id with post_id, extra fields, text and score."""
    return scorer.add_score(distinct_posts(statuses, extra), "text", "score", id_col="post_id")


def merge_new_keys(spark, new_rows: DataFrame, table: str, key: str = "post_id",
                   among: Callable[[], Column] | None = None) -> int:
    """Append to a keyed Parquet table only the rows whose key it does not hold yet.

    Reruns and redelivered ids therefore add nothing. Only the key column of the
    existing table is read for the anti join, and with `among` only the rows that
    its condition holds for. The condition is asked for only if the table exists,
    as it may take a pass over the new rows. Returns the number of rows added.
    """
    from pyspark.errors import AnalysisException

    fresh = new_rows.dropDuplicates([key])
    try:
        existing = spark.read.parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # the table does not exist before the first merge
            raise
    else:
        existing = existing if among is None else existing.where(among())
        fresh = fresh.join(existing.select(key), key, "left_anti")
    fresh = fresh.persist()
    try:
        added = fresh.count()
        fresh.write.mode("append").parquet(table)
    finally:
        fresh.unpersist()
    return added
