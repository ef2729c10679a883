"""Lines that a site repeats on many of its pages, counted per site and removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .groups import corpus_table

#: A line on more than this part of a site's pages is boilerplate.
RATIO = 0.1
#: ... if it is repeated at all.
LEAST_PAGES = 2


def _line_hash(line: Column) -> Column:
    """Hash of a line without the white space around it; null for a blank line."""
    bare = F.trim(F.regexp_replace(line, r"[\t\r\f\x0B]+", " "))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(docs: DataFrame, host_column: str = "source", text_column: str = "text",
                      ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """For each host, the hashes of lines that are on more than a part of its pages: host, lines.

    The lines of a page count once. A host has at most (lines of an average page) / ratio such lines. Pages without a
    host and blank lines don't count.
    """
    pages = docs.select(F.col(host_column).cast("string").alias("host"), F.split(text_column, "\n").alias("lines")).where(
        "host is not null")
    lines = pages.select("host", F.explode(F.array_distinct(F.transform("lines", _line_hash))).alias("line"))
    on_pages = lines.where("line is not null").groupBy("host", "line").agg(F.count(F.lit(1)).alias("n"))
    totals = docs.groupBy(F.col(host_column).cast("string").alias("host")).agg(F.count(F.lit(1)).alias("pages"))
    frequent = on_pages.where(F.col("n") >= least_pages).join(totals, "host").where(F.col("n") > ratio * F.col("pages"))
    return frequent.groupBy("host").agg(F.collect_list("line").alias("lines"))


def without_boilerplate(docs: DataFrame, host_column: str = "source", text_column: str = "text",
                        dropped_column: str = "n_dropped", ratio: float = RATIO,
                        least_pages: int = LEAST_PAGES) -> DataFrame:
    """The documents without the boilerplate lines of their hosts, and how many lines each one lost.

    A line is dropped from every page of the host, and each time it stands there. Every document stays, if need be with
    an empty text; null texts stay null, and documents without a host stay as they are. Repeated rows count as pages of
    their own. Every row keeps its other columns; one named like the new column gives way to it.
    """
    found = boilerplate_lines(docs, host_column, text_column, ratio, least_pages)
    rows = docs.drop(dropped_column).select(F.struct("*").alias("row"), F.col(host_column).cast("string").alias("host"))
    lines = F.split(F.col("row")[text_column], "\n")
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("lines", _line_hash(x)), F.lit(False)))
    dropped = F.when(F.col("lines").isNotNull(), F.size(lines) - F.size(kept)).otherwise(0)
    text = F.when(F.col("lines").isNull(), F.col("row")[text_column]).otherwise(F.array_join(kept, "\n"))
    cleaned = rows.join(found, "host", "left").select("row", text.alias("text"), F.coalesce(dropped, F.lit(0)).alias("n"))
    others = [F.col("text").alias(c) if c == text_column else F.col("row")[c].alias(c)
              for c in docs.columns if c != dropped_column]
    return cleaned.select(*others, F.col("n").alias(dropped_column))


def document_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document without its source's boilerplate lines, and the number of lines it lost."""
    return without_boilerplate(corpus_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
