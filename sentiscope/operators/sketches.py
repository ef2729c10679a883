"""Bounded-memory frequent items (Misra-Gries summaries), merged across partitions.

A summary keeps at most k counters. Every estimate is at most the exact count
and at least the exact count minus N/(k+1), where N is the number of items
summarised; the bound survives merging (Agarwal et al., "Mergeable summaries",
PODS 2012). Each partition summarises its own items in Arrow batches and the
summaries are merged in a tree whose fan-in bounds the rows any one task sees.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SUMMARY = T.StructType([T.StructField("group", T.LongType()), T.StructField("item", T.StringType()),
                        T.StructField("count", T.LongType())])


def reduce_summary(counts: pd.Series, k: int) -> pd.Series:
    """Cut a counter set to at most k by subtracting the (k+1)-th largest count."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def _rows(group: int, counts: pd.Series, total: int) -> pd.DataFrame:
    """Summary rows plus one row with a null item carrying the number of items summarised."""
    return pd.DataFrame({"group": [group] * (len(counts) + 1),
                         "item": list(counts.index.astype(str)) + [None],
                         "count": list(counts.values.astype("int64")) + [total]})


def _partition_summaries(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        group, total = None, 0
        for pdf in batches:
            if pdf.empty:
                continue
            group = int(pdf["group"].iloc[0])
            total += len(pdf)
            summary = reduce_summary(summary.add(pdf["item"].value_counts(), fill_value=0).astype("int64"), k)
        if group is not None:
            yield _rows(group, summary, total)
    return summarise


def _merge(k: int):
    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        is_total = pdf["item"].isna()
        total = int(pdf.loc[is_total, "count"].sum())
        counts = reduce_summary(pdf[~is_total].groupby("item")["count"].sum(), k)
        return _rows(int(pdf["group"].iloc[0]), counts, total)
    return merge


def frequent_items(items: DataFrame, column: str, k: int, fan_in: int = 64) -> DataFrame:
    """(item, count) Misra-Gries estimates of the column's non-null values with k counters.

    One pass over the data; every task holds at most k counters (partitions)
    or fan_in * k rows (merges). One extra row with a null item carries the
    total number of items summarised.
    """
    rows = items.where(F.col(column).isNotNull()).select(
        F.spark_partition_id().cast("long").alias("group"), F.col(column).alias("item"))
    summaries = rows.mapInPandas(_partition_summaries(k), SUMMARY)
    groups = items.rdd.getNumPartitions()
    while groups > 1:
        summaries = (summaries.withColumn("group", F.floor(F.col("group") / fan_in).cast("long"))
                     .groupBy("group").applyInPandas(_merge(k), SUMMARY))
        groups = -(-groups // fan_in)
    final = summaries.withColumn("group", F.lit(0).cast("long"))
    return final.groupBy("group").applyInPandas(_merge(k), SUMMARY).select("item", "count")
