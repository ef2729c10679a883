"""Helpers shared by the corpus operators: grouped Arrow batches, connected components, inputs and work tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir, prepare, table_path


def corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the corpus, as Spark reads it."""
    return prepare(spark).read.parquet(table_path(data_dir, name))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, written to the cluster's shared folder and read from there, so that lost executors cost no rework."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups, and where each group begins (and the last ends); rows come sorted by the key.

    Only the last group of a batch waits for the next batch, so memory holds one batch and one group.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if waiting and waiting[-1].column(key)[0].as_py() != keys[0]:
            yield _bounded(waiting, key)
            waiting = []
        if last:
            yield _bounded([*waiting, batch.slice(0, last)], key)
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield _bounded(waiting, key)


def _bounded(batches: list[pa.RecordBatch], key: str) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    keys = table[key].to_numpy()
    return table, np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]


def per_group(df: DataFrame, key: str, work: Callable[[pa.Table, int, int], pa.RecordBatch | None],
              schema: str) -> DataFrame:
    """Apply a function to each group of rows with equal keys; it gets a table and the group's first and last place.

    The groups must have a bounded size.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, key):
            found = [x for a, b in zip(bounds[:-1], bounds[1:]) if b - a > 1 and (x := work(table, a, b)) is not None]
            if found:
                yield from pa.Table.from_batches(found).combine_chunks().to_batches()

    return df.repartition(key).sortWithinPartitions(key).mapInArrow(each, schema)


def components(links: DataFrame, purpose: str) -> DataFrame:
    """Connected components of links (a, b): the smallest node reachable, for every node that has a link.

    Each round first points all larger neighbours of a node at its smallest neighbour, then does the same with the
    smaller ones; stars remain once nothing changes, after a number of rounds that grows with the logarithm of the
    longest path. Every round works on pairs, is summed before each shuffle and is written to the shared folder.
    """
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), purpose)
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        upward = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        upward = upward.distinct()
        smallest = upward.groupBy("a").agg(F.min("b").alias("m"))
        downward = upward.join(smallest, "a")
        new = written(downward.select(F.explode(F.array(F.struct("a", F.col("m").alias("b")),
                                                        F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
                                      .alias("x")).select("x.*").where("a <> b").distinct(), purpose)
        before, after = (x.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
                         for x in (links, new))
        links = new
        if before == after:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
