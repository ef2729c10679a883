"""Small result shapes: folding one-row results, numbering ranked rows, JSON output."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from ..session import checkpointed


def fold_rows(*parts: DataFrame) -> DataFrame:
    """Combine one-row frames with disjoint columns into a single row, without a join.

    The frames are stacked (missing columns null) and one global aggregate keeps
    the first non-null value of every column.
    """
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])


def number_top(df: DataFrame, order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first n rows in the given order, numbered 1..n.

    The limit is a bounded top-n (TakeOrderedAndProject); only n rows are numbered.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_top_per_group(df: DataFrame, group: list[str], order: list[Column], n: int,
                         name: str = "rank") -> DataFrame:
    """The first n rows of every group in the given order, numbered 1..n.

    Rows are first cut to n per (group, bucket of a hash of the row), so a group
    holding a large share of all rows is ranked by many tasks; the final ranking
    then sees at most n rows per bucket.
    """
    buckets = 64
    salt = F.pmod(F.xxhash64(*df.columns), F.lit(buckets))
    pre = (df.withColumn("_salt", salt)
           .withColumn("_pre", F.row_number().over(Window.partitionBy(*group, "_salt").orderBy(*order)))
           .where(F.col("_pre") <= n).drop("_salt", "_pre"))
    return (pre.withColumn(name, F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("int"))
            .where(F.col(name) <= n))


def number_all(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number every row 1..n in a total order, at any size.

    Range-partition and sort, checkpoint so partitions are fixed, count rows per
    partition (one small row per partition), then add each partition's offset to
    the row index inside it. No step puts all rows in one task.
    """
    ordered = checkpointed(df.orderBy(*order))
    with_id = ordered.withColumn("_mid", F.monotonically_increasing_id())
    part = F.shiftright(F.col("_mid"), 33)
    index = F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    counts = with_id.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    numbered = (with_id.withColumn("_part", part)
                .join(F.broadcast(offsets), "_part")
                .withColumn(name, F.col("_offset") + index + F.lit(1)))
    return numbered.drop("_mid", "_part", "_offset")


def write_json_object(df: DataFrame, path: str) -> None:
    """Write a one-row result as a single JSON object (numbers stay numbers); the path must be new."""
    df.coalesce(1).write.mode("errorifexists").json(path)
