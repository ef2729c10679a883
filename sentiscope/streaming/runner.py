"""Running streams and publishing their results."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start streams with n state partitions (default: the cluster's parallelism).

    A stream keeps the partition count of its stateful operators for its whole
    life, in its checkpoint; sizing it to the cores that run it, rather than
    to the session's batch shuffle setting, avoids many near-empty state
    stores. The session setting is restored once the stream has started.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def start_append(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                 partition_by: tuple[str, ...] = (), options: dict[str, str] | None = None,
                 trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to a file sink; the sink's commit log makes restarts exactly-once."""
    w = (df.writeStream.format(fmt).outputMode("append").option("path", path)
         .option("checkpointLocation", checkpoint).options(**(options or {})))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    with state_partitions(df.sparkSession):
        return w.trigger(**(trigger or {"availableNow": True})).start()


def batch_publisher(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A foreachBatch function appending each micro-batch's rows under path/_batch=<id>.

    foreachBatch is at-least-once: after a restart a batch may be written again.
    Every write carries its own attempt id and nothing is deleted; readers keep
    one committed attempt per batch (see chosen_attempts), so the published
    history stays exact.

    Without a transform the write itself runs every partition of the batch once,
    so only a batch to be transformed is cached.
    """
    def save(rows: DataFrame, batch_id: int) -> None:
        # Appending into the batch's own folder also writes a schema-only file
        # for an empty batch, so the published table is readable from the start.
        (rows.withColumn("_attempt", F.lit(uuid.uuid4().hex))
         .write.mode("append").parquet(f"{path}/_batch={batch_id}"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        if transform is None:
            save(batch, batch_id)
            return
        with evaluated_once(batch) as rows:
            save(transform(rows), batch_id)
    return publish


@contextmanager
def evaluated_once(batch: DataFrame):
    """Run a micro-batch's plan once over all its partitions and serve it from a cache.

    A stateful operator must finish every partition of every micro-batch;
    joins or adaptive re-planning downstream could otherwise skip some. The
    cache also keeps later uses of the batch from running the stream twice.
    """
    cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cached.count()
        yield cached
    finally:
        cached.unpersist()


def chosen_attempts(rows: DataFrame) -> DataFrame:
    """Keep, for every published batch, the rows of a single write attempt."""
    chosen = rows.groupBy("_batch").agg(F.max("_attempt").alias("_attempt"))
    return rows.join(chosen, ["_batch", "_attempt"], "left_semi").drop("_attempt")


def start_published(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
                    transform: Callable[[DataFrame], DataFrame] | None = None,
                    trigger: dict | None = None) -> StreamingQuery:
    """Run a stateful stream whose every micro-batch output is published under path."""
    w = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(batch_publisher(path, transform)).trigger(**(trigger or {"availableNow": True})))
    with state_partitions(df.sparkSession):
        return w.start()


def open_groups(spark: SparkSession, checkpoint: str, keys: str, values: str) -> DataFrame:
    """The groups that a stopped aggregating stream in append mode still holds in its state, not yet published.

    keys and values name and type the columns of its groupBy and of its aggregates, in their order. Only aggregates whose
    state is their result can be read so: counts, sums of doubles, minima and maxima.
    """
    state = spark.read.format("statestore").load(checkpoint)
    return (state.select(F.col("key").cast(f"struct<{keys}>").alias("k"), F.col("value").cast(f"struct<{values}>").alias("v"))
            .select("k.*", "v.*"))


def latest_per_key(spark: SparkSession, path: str, key: list[str], schema=None) -> DataFrame:
    """The last published version of every key (rows of the highest batch holding it)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    rows = chosen_attempts(reader.parquet(path))
    w = Window.partitionBy(*key)
    return (rows.withColumn("_last", F.max("_batch").over(w))
            .where(F.col("_batch") == F.col("_last")).drop("_batch", "_last"))


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the last published batch (for streams that publish full tables)."""
    rows = chosen_attempts(spark.read.parquet(path))
    last = rows.agg(F.max("_batch")).first()[0]
    return rows.where(F.col("_batch") == F.lit(last)).drop("_batch")


def run(query: StreamingQuery) -> None:
    """Wait for an availableNow stream to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
