"""The sentiment score and the per-post token bag.

score(text) = sum over the distinct tokens t of weight(t) * count(t)^2, where
tokens are whitespace-separated, compared exactly (case and punctuation kept),
unknown tokens weigh 0 and an empty or null text scores 0. Repeating a scored
word n times therefore adds weight * n^2.

Two plans compute it:

* the expression plan (default): the lexicon travels inside the expression as
  one hash set per weight. Each row keeps only its lexicon hits, sorts them and
  adds weight * run^2 over runs of equal tokens. No shuffle and no join; it runs
  the same in batch and in append-mode streams.
* the join plan (lexicons too large to inline): explode tokens, join the
  lexicon, count per post and token and add up per post, by the post's id or,
  for rows without one, by their place in the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .lexicon import InlineLexicon, effective_lexicon
from .text import tokens


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _in_list(values: list[str]) -> str:
    return "(" + ", ".join(_sql_string(v) for v in values) + ")"


def weight_sql(token_sql: str, lexicon: InlineLexicon) -> str:
    """SQL for the weight of one token: a chain of hash-set tests, 0 when absent."""
    groups = lexicon.by_weight()
    if not groups:
        return "CAST(0 AS BIGINT)"
    cases = " ".join(f"WHEN {token_sql} IN {_in_list(ts)} THEN CAST({w} AS BIGINT)"
                     for w, ts in groups.items())
    return f"(CASE {cases} ELSE CAST(0 AS BIGINT) END)"


def hit_set(lexicon: InlineLexicon) -> list[str]:
    return sorted(t for ts in lexicon.by_weight().values() for t in ts)


WS_SQL = "'[\\\\t\\\\n\\\\x0B\\\\f\\\\r\\\\x1C-\\\\x1F ]+'"


def score_sql(text_sql: str, lexicon: InlineLexicon) -> str:
    """SQL text of the score of one text expression (expression plan).

    Usable as the body of a SQL function as well as in a DataFrame.
    """
    hits = hit_set(lexicon)
    if not hits:
        return "CAST(0 AS DOUBLE)"
    toks = f"split(coalesce({text_sql}, ''), {WS_SQL})"
    sorted_hits = f"array_sort(filter({toks}, t -> t != '' AND t IN {_in_list(hits)}))"
    w_prev = weight_sql("acc.prev", lexicon)
    return (
        f"aggregate({sorted_hits}, "
        "named_struct('prev', CAST(NULL AS STRING), 'run', CAST(0 AS BIGINT), 'total', CAST(0 AS BIGINT)), "
        "(acc, t) -> IF(t = acc.prev, "
        "named_struct('prev', acc.prev, 'run', acc.run + 1, 'total', acc.total), "
        f"named_struct('prev', t, 'run', CAST(1 AS BIGINT), 'total', acc.total + {w_prev} * acc.run * acc.run)), "
        f"acc -> CAST(acc.total + {w_prev} * acc.run * acc.run AS DOUBLE))"
    )


def score_column(text_col: str, lexicon: InlineLexicon) -> Column:
    """Score of the text held in a named column (expression plan)."""
    return F.expr(score_sql(f"`{text_col}`", lexicon))


def weight_column(token_col: str, lexicon: InlineLexicon) -> Column:
    """Lexicon weight of the token held in a named column, 0 when absent."""
    return F.expr(weight_sql(f"`{token_col}`", lexicon))


def with_token_bag(df: DataFrame, text_col: str = "text", out: str = "bag") -> DataFrame:
    """Add array<struct<token, tf>>: each distinct token of the text with its count.

    Computed inside the row: sort the tokens, find where runs of equal tokens
    start and take run lengths, so a post of n tokens costs O(n log n) and no
    shuffle is needed to count tokens per post.
    """
    s, starts = "_bag_sorted", "_bag_starts"
    return (df
            .withColumn(s, F.array_sort(tokens(text_col)))
            .withColumn(starts, F.filter(
                F.transform(F.col(s), lambda x, i: F.when(
                    (i == 0) | (x != F.get(F.col(s), i - 1)), i).otherwise(F.lit(-1))),
                lambda i: i >= 0))
            .withColumn(out, F.transform(F.col(starts), lambda st, j: F.struct(
                F.get(F.col(s), st).alias("token"),
                (F.coalesce(F.get(F.col(starts), j + 1), F.size(F.col(s))) - st).cast("long").alias("tf"))))
            .drop(s, starts))


def term_frequencies(df: DataFrame, id_col: str = "post_id", text_col: str = "text") -> DataFrame:
    """(id, token, tf): one row per post and distinct token; posts without tokens vanish."""
    bagged = with_token_bag(df.select(id_col, text_col), text_col, "_bag")
    # explode_outer: plain explode would make the optimizer recompute the bag in
    # an inferred non-empty filter.
    return (bagged.select(id_col, F.explode_outer("_bag").alias("_e"))
            .where(F.col("_e").isNotNull())
            .select(id_col, F.col("_e.token").alias("token"), F.col("_e.tf").alias("tf")))


def score_by_join(df: DataFrame, lexicon: DataFrame, id_col: str = "post_id",
                  text_col: str = "text", out: str = "score") -> DataFrame:
    """Join plan of the score for lexicons too large to inline.

    Token counts come from the in-row bag, so the only shuffles are the lexicon
    join and the per-post sum of hits, which carry lexicon hits only.
    """
    eff = effective_lexicon(lexicon).where(F.col("weight") != 0)
    tf = term_frequencies(df, id_col, text_col)
    per_post = (tf.join(eff, "token")
                .groupBy(id_col)
                .agg(F.sum(F.col("weight").cast("long") * F.col("tf") * F.col("tf")).alias("_s")))
    return (df.join(per_post, id_col, "left")
            .withColumn(out, F.coalesce(F.col("_s"), F.lit(0)).cast("double"))
            .drop("_s"))


def score_rows_by_join(df: DataFrame, lexicon: DataFrame, text_col: str = "text", out: str = "score") -> DataFrame:
    """Join plan for rows without an id, such as those of a scan.

    Rows are numbered by their place and take one path through the explode, the join and the sum, so each number is
    made once. The row itself travels with its first token only. The input must come in a repeatable order.
    """
    eff = effective_lexicon(lexicon).where(F.col("weight") != 0)
    numbered = with_token_bag(df, text_col, "_bag").select(
        F.monotonically_increasing_id().alias("_place"), F.struct(*df.columns).alias("_row"), "_bag")
    exploded = numbered.select("_place", "_row", F.posexplode_outer("_bag").alias("_pos", "_e")).select(
        "_place", F.when(F.coalesce("_pos", F.lit(0)) == 0, F.col("_row")).alias("_row"),
        F.col("_e.token").alias("token"), F.col("_e.tf").alias("_tf"))
    hits = F.col("weight").cast("long") * F.col("_tf") * F.col("_tf")
    return (exploded.join(eff, "token", "left").groupBy("_place")
            .agg(F.first("_row", ignorenulls=True).alias("_row"), F.coalesce(F.sum(hits), F.lit(0)).alias("_s"))
            .select("_row.*", F.col("_s").cast("double").alias(out)))


def polarity(score: Column | str) -> Column:
    """'positive', 'negative' or 'neutral' by the sign of the score; null for null."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s > 0, "positive").when(s < 0, "negative").when(s == 0, "neutral"))


def polarity_counts(score: Column | str = "score") -> list[Column]:
    """positive, negative and neutral counts of a score column, as aggregates."""
    s = F.col(score) if isinstance(score, str) else score
    return [F.count_if(s > 0).alias("positive"),
            F.count_if(s < 0).alias("negative"),
            F.count_if(s == 0).alias("neutral")]
