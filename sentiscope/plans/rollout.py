"""Moving an archive of scored posts from one lexicon to the next without rewriting all of it."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.lexicon import effective_lexicon
from ..functions.text import normalize, tokens
from ..functions.timefmt import batch_time_of_dir, day_of
from ..operators.posts import Scorer
from ..session import new_work_dir, prepare
from ..sources.tables import read_table

POSTS = "layout string, batch_dir string, text string, score double, previous double"
FILES = "part int, folder string, since int"
#: Posts in a part of the archive. Smaller parts leave more of it untouched, but there are more of them to list.
PART_ROWS = 500_000


class ScoredArchive:
    """Posts in parts of similar size, and for every lexicon version a list of the folders that hold its parts.

    A new version writes anew only the parts whose scores change, into new folders, and shares all others with the version
    before. It exists once its list does, which is a single file, so readers see the old scores or the new ones and never
    both. Texts never change, so the index of the tokens in each part is written once. One writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _commit(self, files: DataFrame, lexicon: DataFrame, version: int, attempt: str) -> None:
        effective_lexicon(lexicon).write.parquet(f"{self.path}/lexicons/{attempt}")
        (files.select("part", "folder", "since", F.lit(attempt).alias("attempt")).coalesce(1)
         .write.mode("append").parquet(f"{self.path}/versions/version={version}"))

    def _write(self, posts: DataFrame, scorer: Scorer, attempt: str) -> DataFrame:
        """Score posts, write them by part and return what was written."""
        scored = scorer.add_score(posts.withColumn("_plain", normalize("text")), "_plain", "score").drop("_plain")
        if scorer.inline is None:  # scoring by a join spreads a part's rows over all tasks
            scored = scored.hint("rebalance", "part")
        (scored.withColumn("previous", F.coalesce("previous", "score")).write.partitionBy("part")
         .parquet(f"{self.path}/posts/{attempt}"))
        return self.spark.read.schema(f"{POSTS}, part int").parquet(f"{self.path}/posts/{attempt}")

    def create(self, posts: DataFrame, lexicon: DataFrame, part_rows: int = PART_ROWS) -> None:
        """Store posts (layout, batch_dir, text), scored with a lexicon, as version 0."""
        scorer, attempt = Scorer(lexicon), uuid.uuid4().hex
        parts = max(1, -(-posts.count() // part_rows))
        placed = (posts.select("layout", "batch_dir", F.coalesce("text", F.lit("")).alias("text"))
                  .withColumn("_place", F.monotonically_increasing_id())
                  .repartitionByRange(parts, "batch_dir", "_place").sortWithinPartitions("batch_dir", "_place").drop("_place")
                  .withColumn("part", F.spark_partition_id()).withColumn("previous", F.lit(None).cast("double")))
        written = self._write(placed, scorer, attempt)
        held = written.select(F.explode(F.array_distinct(tokens(normalize("text")))).alias("token"), "part").distinct()
        held.sort("token").write.parquet(f"{self.path}/tokens/{attempt}")
        files = written.select("part").distinct()
        self._commit(files.select("part", F.lit(attempt).alias("folder"), F.lit(0).alias("since")), lexicon, 0, attempt)

    def version(self) -> int | None:
        """The present version, or None before there is one."""
        try:
            return self.spark.read.schema(f"{FILES}, attempt string, version int").parquet(f"{self.path}/versions").agg(F.max("version")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def files(self, version: int) -> DataFrame:
        """part, folder, since (the version that wrote the part) and attempt, for a version's parts."""
        rows = self.spark.read.schema(f"{FILES}, attempt string").parquet(f"{self.path}/versions/version={version}")
        return rows.join(F.broadcast(rows.agg(F.max("attempt").alias("attempt"))), "attempt", "left_semi")

    def _read(self, files: list) -> DataFrame:
        paths = [f"{self.path}/posts/{f.folder}/part={f.part}" for f in files]
        if not paths:
            return self.spark.createDataFrame([], f"{POSTS}, part int")
        # Folders of several versions have no common base, so the part is taken from the file's own path.
        part = F.regexp_extract(F.col("_metadata.file_path"), "/part=(\\d+)/[^/]*$", 1).cast("int")
        return self.spark.read.schema(POSTS).parquet(*paths).withColumn("part", part)

    def read(self, version: int) -> DataFrame:
        """The posts of a version: layout, batch_dir, text, score and previous, the score in the version before."""
        files = self.files(version).collect()
        new, old = (self._read([f for f in files if (f.since == version) == which]) for which in (True, False))
        return new.unionByName(old.withColumn("previous", F.col("score"))).drop("part")

    def revise(self, lexicon: DataFrame) -> int:
        """Bring the archive to another lexicon and return its version; without a changed weight it stays as it is.

        Only parts that hold a token of another weight are read, and only those in which a score changed are replaced.
        """
        version = self.version()
        files = self.files(version).persist()
        try:
            first = self.files(0).first()
            if first is None:  # an archive without posts
                return version
            before = self.spark.read.schema("token string, weight int").parquet(f"{self.path}/lexicons/{files.first().attempt}")
            after = effective_lexicon(lexicon).withColumnRenamed("weight", "new_weight")
            moved = before.join(after, "token", "full").where(
                F.coalesce("weight", F.lit(0)) != F.coalesce("new_weight", F.lit(0))).select("token")
            if moved.isEmpty():
                return version
            index = self.spark.read.schema("token string, part int").parquet(f"{self.path}/tokens/{first.attempt}")
            touched = files.join(index.join(moved, "token", "left_semi").select("part").distinct(), "part", "left_semi").collect()
            attempt = uuid.uuid4().hex
            posts = self._read(touched).withColumn("previous", F.col("score")).drop("score")
            written = self._write(posts, Scorer(lexicon), attempt)
            changed = written.where(F.col("score") != F.col("previous")).select("part").distinct().withColumn("_new", F.lit(True))
            new = files.join(changed, "part", "left").select(
                "part", F.when(F.col("_new"), F.lit(attempt)).otherwise(F.col("folder")).alias("folder"),
                F.when(F.col("_new"), F.lit(version + 1)).otherwise(F.col("since")).alias("since"))
            self._commit(new, lexicon, version + 1, attempt)
            return version + 1
        finally:
            files.unpersist()


def opinion_shift_by_day(posts: DataFrame) -> DataFrame:
    """For each day of archived posts: posts, changed (the score moved), flipped (its sign did), old_mean and new_mean."""
    old, new = F.col("previous"), F.col("score")
    return posts.groupBy(day_of(batch_time_of_dir("batch_dir")).alias("day")).agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(old != new).alias("changed"),
        F.count_if(F.signum(old) != F.signum(new)).alias("flipped"), F.avg(old).alias("old_mean"), F.avg(new).alias("new_mean"))


def lexicon_revision_rollout(spark: SparkSession, data_dir: str, old: str = "lexicon", new: str = "lexicon_revision",
                             work_dir: str | None = None, part_rows: int = PART_ROWS) -> DataFrame:
    """Move the archived posts of both layouts to a revised lexicon; return how each day's opinion shifts.

    The archive is scored with the old lexicon first, unless work_dir holds it from an earlier call.
    """
    prepare(spark)
    archive = ScoredArchive(spark, work_dir or new_work_dir(spark, "scored_archive"))
    if archive.version() is None:
        compact, wide = (read_table(spark, data_dir, f"{layout}_archive").select(F.lit(layout).alias("layout"), "batch_dir", "text")
                         for layout in ("compact", "wide"))
        archive.create(compact.unionAll(wide), read_table(spark, data_dir, old), part_rows)
    return opinion_shift_by_day(archive.read(archive.revise(read_table(spark, data_dir, new))))
