"""An archive of scored posts with an index of the trigrams in each of its files, so that searches skip files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .runner import chosen_attempts, evaluated_once, run
from ..functions.text import char_grams, fold_case
from ..operators.search import filter_pattern, java_regex_is_valid
from ..operators.trigrams import needed_trigrams
from ..plans import DEFAULT_PATTERN
from ..session import new_work_dir, prepare
from ..sources.archive import typed_archive
from ..sources.tables import read_stream_table

FOUND = "layout string, batch_time timestamp, score double, text string"
#: Posts in a file. Smaller files let a search skip more, but there are more of them to list.
FILE_ROWS = 100_000


class IndexedArchive:
    """Posts in Parquet files sorted by time, and beside them the trigrams that each file's texts hold.

    The index has a row for each file and trigram, sorted by trigram, so a search reads only the rows of its own trigrams.
    Each batch of new posts adds its files to both and reads no earlier one. Only files that the index names are read, so a
    batch that failed half-way and ran again is there once.
    """

    def __init__(self, spark: SparkSession, path: str, file_rows: int = FILE_ROWS):
        self.spark, self.path, self.file_rows = spark, path, file_rows

    def add(self, posts: DataFrame, batch: str) -> None:
        """Store posts (layout, batch_time, score, text) as one batch; a batch that is added again replaces itself."""
        attempt = uuid.uuid4().hex
        files = f"{self.path}/posts/{batch}-{attempt}"
        (posts.select("layout", "batch_time", "score", "text").sort("batch_time")
         .write.option("maxRecordsPerFile", self.file_rows).parquet(files))
        stored = self.spark.read.schema(FOUND).parquet(files).select(F.col("_metadata.file_path").alias("file"), "text")
        # The empty trigram stands for the file itself, for texts and searches without any.
        grams = F.explode(F.array_append(char_grams(fold_case("text"), 3), F.lit("")))
        (stored.select("file", grams.alias("gram")).distinct().withColumn("_attempt", F.lit(attempt))
         .sort("gram").write.mode("append").parquet(f"{self.path}/trigrams/_batch={batch}"))

    def files_for(self, pattern: str) -> list[str]:
        """The files that can hold a match."""
        needs = needed_trigrams(pattern)
        grams = sorted({"", *needs.all_grams()})
        rows = chosen_attempts(self.spark.read.schema("file string, gram string, _attempt string, _batch string").parquet(
            f"{self.path}/trigrams").where(F.col("gram").isin(grams)))
        held = rows.groupBy("file").agg(F.collect_set("gram").alias("held"))
        return [r["file"] for r in held.where(needs.condition(F.col("held"))).select("file").collect()]

    def search(self, pattern: str) -> DataFrame:
        """All posts with a match of the pattern, a Java regular expression that ignores case; an invalid one is an error."""
        valid = self.spark.range(1).select(java_regex_is_valid(F.lit(pattern))).first()[0]
        if not valid:
            raise ValueError(f"not a regular expression: {pattern}")
        files = self.files_for(pattern)
        if not files:
            return self.spark.createDataFrame([], FOUND)
        return filter_pattern(self.spark.read.schema(FOUND).parquet(*files), pattern)


def extend_archive(archive: IndexedArchive, posts: DataFrame, name: str) -> None:
    """Take a stream of new posts into the archive, until all present ones are stored.

    The stream's checkpoint lies beside the archive, so the next call with the same name takes only what came since.
    """
    def publish(batch: DataFrame, number: int) -> None:
        with evaluated_once(batch) as rows:
            archive.add(rows, f"{name}-{number}")

    run(posts.writeStream.option("checkpointLocation", f"{archive.path}/_checkpoints/{name}").foreachBatch(publish)
        .trigger(availableNow=True).start())


def indexed_archive_search(spark: SparkSession, data_dir: str, pattern: str = DEFAULT_PATTERN,
                           work_dir: str | None = None, file_rows: int = FILE_ROWS) -> DataFrame:
    """Every archived post of both layouts that matches a search: layout, batch_time, score, text.

    Posts that came since the last call with the same work_dir are indexed first. Then only files that can hold a match are
    read. Without a work_dir, the archive is indexed anew.
    """
    prepare(spark)
    archive = IndexedArchive(spark, work_dir or new_work_dir(spark, "indexed_archive"), file_rows)
    for layout in ("compact", "wide"):
        extend_archive(archive, typed_archive(read_stream_table(spark, data_dir, f"{layout}_archive"), layout), layout)
    return archive.search(pattern)
