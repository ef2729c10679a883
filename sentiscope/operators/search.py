"""Keyword and pattern search over scored posts, ranking and the search report.

Ranking order everywhere: score descending (numeric), then text descending by
code point; rows equal in both are interchangeable. Repeated rows count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Keys that a task sums up before it sends them on.
HELD_KEYS = 10_000
#: Bytes of rows that a task ranks together.
GATHERED_BYTES = 32 << 20


def java_regex_is_valid(pattern: Column) -> Column:
    """True when the text compiles as a Java regular expression (null stays null).

    Runs in the JVM through Pattern.compile, so validity is exactly what rlike accepts.
    """
    return F.try_reflect(F.lit("java.util.regex.Pattern"), F.lit("compile"), pattern).isNotNull()


def filter_keyword(df: DataFrame, keyword: str, text_col: str = "text") -> DataFrame:
    """Rows whose text contains the keyword as a case-sensitive literal substring."""
    return df.where(F.coalesce(F.col(text_col), F.lit("")).contains(F.lit(keyword)))


def filter_pattern(df: DataFrame, pattern: str, text_col: str = "text") -> DataFrame:
    """Rows whose text contains a match of a Java regular expression, ignoring case.

    The empty pattern matches every row; an invalid pattern fails the query.
    """
    return df.where(F.coalesce(F.col(text_col), F.lit("")).rlike("(?i)" + pattern))


def ranking(score: str = "score", text: str = "text", descending: bool = True) -> list[Column]:
    if descending:
        return [F.col(score).desc(), F.col(text).desc()]
    return [F.col(score).asc(), F.col(text).asc()]


def top_posts(df: DataFrame, k: int = 5) -> DataFrame:
    """The first k rows in ranking order (a bounded top-k, no full sort)."""
    return df.orderBy(*ranking()).limit(k)


def bottom_posts(df: DataFrame, k: int = 5) -> DataFrame:
    """The last k rows in ranking order; callers list them in descending order."""
    return df.orderBy(*ranking(descending=False)).limit(k)


def _ranked(matches: pa.Table, keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    """The rows by key and in ranking order, and where each key begins (and the last ends)."""
    order = [(k, "ascending") for k in keys] + [("score", "descending"), ("text", "descending")]
    matches = matches.take(pc.sort_indices(matches, sort_keys=order)).combine_chunks()
    new = np.zeros(max(len(matches) - 1, 0), dtype=bool)
    for k in keys:
        new |= pc.not_equal(matches[k][1:], matches[k][:-1]).to_numpy()
    return matches, np.r_[0, np.flatnonzero(new) + 1, len(matches)]


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches put together until they take GATHERED_BYTES, so that a key's rows are ranked a few times only."""
    waiting, size = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            size += batch.nbytes
        if size >= GATHERED_BYTES:
            yield pa.Table.from_batches(waiting)
            waiting, size = [], 0
    if waiting:
        yield pa.Table.from_batches(waiting)


def summaries(matches: DataFrame, k: int = 5, keys: tuple[str, ...] = ()) -> DataFrame:
    """For each key, the k first and the k last rows in ranking order with the sum and number of all: keys, top, bottom,
    score_sum, post_count.

    Takes rows of string keys, a score and a text, none null. Each task sums up its rows in one pass, holding at most 2 k of
    them for each key; those summaries are merged twice, so that no task gets one from every other. Without keys there is
    always one row.
    """
    names = list(keys)
    entries = "array<struct<score: double, text: string>>"
    schema = ", ".join([*(f"{key} string" for key in names), f"top {entries}, bottom {entries}, score_sum double, post_count long"])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple, list] = {}

        def summed() -> pa.RecordBatch:
            columns = [*zip(*held)] + [*zip(*held.values())]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[*names, "top", "bottom", "score_sum", "post_count"])

        posts = pa.list_(pa.struct([("score", pa.float64()), ("text", pa.string())]))
        types = [pa.string()] * len(names) + [posts, posts, pa.float64(), pa.int64()]
        for gathered in _gathered(batches):
            rows, bounds = _ranked(gathered, names)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                part = rows.slice(a, b - a)
                first, last = (x.select(["score", "text"]).to_pylist() for x in (part.slice(0, k), part.slice(max(b - a - k, 0))))
                key = tuple(rows[name][a].as_py() for name in names)
                top, bottom, total, n = held.get(key, ([], [], 0.0, 0))
                held[key] = [sorted(top + first, key=_rank, reverse=True)[:k], sorted(bottom + last, key=_rank, reverse=True)[-k:],
                             total + (pc.sum(part["score"]).as_py() or 0.0), n + b - a]
            if len(held) >= HELD_KEYS:
                yield summed()
                held.clear()
        if held:
            yield summed()

    def merged(parts: DataFrame, by: list) -> DataFrame:
        first = F.slice(F.sort_array(F.flatten(F.collect_list("top")), asc=False), 1, k)
        last = F.slice(F.sort_array(F.flatten(F.collect_list("bottom"))), 1, k)
        return parts.groupBy(*by).agg(first.alias("top"), F.reverse(last).alias("bottom"),
                                      F.coalesce(F.sum("score_sum"), F.lit(0.0)).alias("score_sum"),
                                      F.coalesce(F.sum("post_count"), F.lit(0)).cast("long").alias("post_count"))

    # Adding zero makes -0.0 equal to 0.0.
    plain = matches.select(*names, (F.col("score").cast("double") + F.lit(0.0)).alias("score"), "text")
    parts = plain.mapInArrow(each, schema).withColumn("_part", F.floor(F.spark_partition_id() / 1000))
    return merged(merged(parts, [*names, "_part"]), names)


def _rank(post: dict) -> tuple[float, bytes]:
    return post["score"], post["text"].encode()


def search_report(matches: DataFrame, k: int = 5) -> DataFrame:
    """One row (top, bottom, stats) over rows (score, text), read once."""
    mean = F.when(F.col("post_count") > 0, F.col("score_sum") / F.col("post_count"))
    return summaries(matches, k).select("top", "bottom", F.struct("score_sum", "post_count", mean.alias("score_mean")).alias("stats"))


def filter_polarity(df: DataFrame, which: str, score: str = "score") -> DataFrame:
    """Rows whose score is above ('positive'), below ('negative') or equal to ('neutral') zero."""
    s = F.col(score)
    cond = {"positive": s > 0, "negative": s < 0, "neutral": s == 0}[which]
    return df.where(cond)


def keyword_polarity(df: DataFrame, keyword: str, text_col: str = "text") -> DataFrame:
    """One row over the rows containing the keyword: term, positive, negative, neutral (zeros if none), most_negative and
    most_positive.

    most_negative is the text of the lowest negative post (ties: the smaller text), most_positive that of the highest
    positive one (ties: the larger text); null when there is none.
    """
    low = F.min(F.when(F.col("score") < 0, F.struct("score", F.col(text_col).alias("text"))))
    high = F.max(F.when(F.col("score") > 0, F.struct("score", F.col(text_col).alias("text"))))
    return filter_keyword(df, keyword, text_col).agg(
        F.lit(keyword).alias("term"), F.count_if(F.col("score") > 0).alias("positive"),
        F.count_if(F.col("score") < 0).alias("negative"), F.count_if(F.col("score") == 0).alias("neutral"),
        low["text"].alias("most_negative"), high["text"].alias("most_positive"))
