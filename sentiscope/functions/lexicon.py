"""The sentiment lexicon: validation, the effective entries, and how scoring gets them.

A lexicon is a table (line_no, token, weight). Rows with a null token or weight
are ignored, and a token listed twice takes the weight on its highest line.
Entries holding whitespace (phrases) or non-ASCII characters stay in the
effective lexicon but can never equal a token of normalised text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .text import WHITESPACE_CLASS

# Largest lexicon inlined into the scoring expression as hash sets. Larger ones
# are scored with a broadcast or shuffle join instead.
MAX_INLINE_ENTRIES = 200_000


def validate_lexicon(lexicon: DataFrame) -> DataFrame:
    """One row per lexicon line with the reason scoring uses or sets it aside.

    status is the first that applies: 'null', 'empty', 'shadowed' (the same token
    appears on a later line), 'phrase', 'non_ascii', else 'ok'. effective marks
    the rows that make up the scoring lexicon.
    """
    later = Window.partitionBy("token")
    last_line = F.max("line_no").over(later)
    usable = F.col("token").isNotNull() & F.col("weight").isNotNull()
    status = (F.when(F.col("token").isNull() | F.col("weight").isNull(), "null")
              .when(F.col("token") == "", "empty")
              .when(F.col("line_no") < F.col("_last_line"), "shadowed")
              .when(F.col("token").rlike(WHITESPACE_CLASS), "phrase")
              .when(F.col("token").rlike("[^\\x00-\\x7F]"), "non_ascii")
              .otherwise("ok"))
    return (lexicon
            .withColumn("_last_line", last_line)
            .select("line_no", "token", "weight", status.alias("status"),
                    (usable & (F.col("line_no") == F.col("_last_line"))).alias("effective")))


def effective_lexicon(lexicon: DataFrame) -> DataFrame:
    """(token, weight): usable rows, the highest line winning for a repeated token."""
    usable = lexicon.where(F.col("token").isNotNull() & F.col("weight").isNotNull())
    latest = usable.groupBy("token").agg(F.max_by("weight", "line_no").alias("weight"))
    return latest


@dataclass(frozen=True)
class InlineLexicon:
    """Effective entries small enough to travel inside the query plan."""

    weights: dict[str, int]

    def by_weight(self) -> dict[int, list[str]]:
        groups: dict[int, list[str]] = {}
        for token, weight in self.weights.items():
            if weight != 0 and token != "":
                groups.setdefault(weight, []).append(token)
        return {w: sorted(ts) for w, ts in sorted(groups.items())}


def load_inline(lexicon: DataFrame, limit: int = MAX_INLINE_ENTRIES) -> InlineLexicon | None:
    """Collect the effective lexicon for inlining, or None when it is too large.

    At most limit + 1 rows ever reach the driver: one more than the limit
    proves the lexicon too large without reading the rest.
    """
    rows = effective_lexicon(lexicon).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return InlineLexicon({r["token"]: int(r["weight"]) for r in rows})


def check_lexicon(lexicon: DataFrame) -> DataFrame:
    """Fail fast on a lexicon scoring cannot use: it must have at least one usable row."""
    if lexicon.where(F.col("token").isNotNull() & F.col("weight").isNotNull()).limit(1).count() == 0:
        raise ValueError("the lexicon has no row with both a token and a weight")
    return lexicon
