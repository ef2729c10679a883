"""Archives of scored posts: reading, typing, and writing both layouts.

* compact layout: (score, text); text had its commas replaced by spaces.
* wide layout: (tag, text, score, ingest_date); text kept as it was.

Stored archives are folders of batches named by batch time. This module reads
the archive tables (one row per stored line with its batch folder name), the
CSV folders the scorers write, and the legacy Tweets.<time>.csv folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions.timefmt import (BATCH_KEY_FORMAT, batch_key_of_dir, batch_time_of_dir,
                                 batch_time_of_key, strict_date)

# CSV settings that give an exact round trip: every field is quoted (so CR, LF
# and commas inside text stay inside their field), quotes are doubled and outer
# spaces are kept. Quoted empty strings read back as null, so readers restore
# empty text and tags.
CSV_WRITE = {"header": "false", "quote": '"', "escape": '"', "quoteAll": "true", "lineSep": "\n",
             "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
             "emptyValue": '""', "nullValue": ""}
CSV_READ = {"header": "false", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "multiLine": "true", "lineSep": "\n",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def batch_dir_bounds(start: dt.datetime | None, end: dt.datetime | None) -> Column | None:
    """Predicate on batch_dir equivalent to a batch time range [start, end].

    Folder names sort like their times, so the predicate is a plain string range
    that Parquet row-group statistics and partition pruning can use.
    """
    cond = None
    if start is not None:
        cond = F.col("batch_dir") >= F.lit(f"Tweets.{start:%Y-%m-%d_%H_%M_%S}.csv")
    if end is not None:
        upper = F.col("batch_dir") <= F.lit(f"Tweets.{end:%Y-%m-%d_%H_%M_%S}.csv")
        cond = upper if cond is None else cond & upper
    return cond


def typed_archive(rows: DataFrame, layout: str) -> DataFrame:
    """One archive table in the common typed form.

    (layout, batch_time, batch_key, tag, text, score, ingest_date): text null is
    read as empty, the score stays as stored, ingest_date is a strict yyyy-MM-dd
    date or null, batch time and key come from the batch folder name.
    """
    wide = layout == "wide"
    return rows.select(
        F.lit(layout).alias("layout"),
        batch_time_of_dir("batch_dir").alias("batch_time"),
        batch_key_of_dir("batch_dir").alias("batch_key"),
        (F.col("tag") if wide else F.lit(None).cast("string")).alias("tag"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        F.col("score").cast("double").alias("score"),
        (strict_date("ingest_date") if wide else F.lit(None).cast("date")).alias("ingest_date"),
    )


def union_archives(compact: DataFrame, wide: DataFrame,
                   start: dt.datetime | None = None, end: dt.datetime | None = None) -> DataFrame:
    """Both layouts as one typed table (UNION ALL), optionally limited to a batch time range."""
    bounds = batch_dir_bounds(start, end)
    if bounds is not None:
        compact, wide = compact.where(bounds), wide.where(bounds)
    out = typed_archive(compact, "compact").unionByName(typed_archive(wide, "wide"))
    if start is not None:
        out = out.where(F.col("batch_time") >= F.lit(start))
    if end is not None:
        out = out.where(F.col("batch_time") <= F.lit(end))
    return out


def write_compact(scored: DataFrame, root: str, mode: str = "append") -> None:
    """Write (score, text) as headerless CSV, one folder per batch_key=<key>."""
    (scored.select("score", "text", "batch_key").write.mode(mode)
     .options(**CSV_WRITE).partitionBy("batch_key").csv(root))


def write_wide(scored: DataFrame, root: str, mode: str = "append") -> None:
    """Write (tag, text, score, ingest_date) as headerless quoted CSV per batch_key."""
    (scored.select("tag", "text", "score",
                   F.date_format("ingest_date", "yyyy-MM-dd").alias("ingest_date"), "batch_key")
     .write.mode(mode).options(**CSV_WRITE).partitionBy("batch_key").csv(root))


def _with_key(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField("batch_key", T.StringType(), True)])


def _with_batch_time(df: DataFrame) -> DataFrame:
    return df.withColumn("batch_time", batch_time_of_key(F.col("batch_key").cast("string")))


def read_compact(spark: SparkSession, root: str) -> DataFrame:
    """Read a compact archive with a folder for each batch or each day: score, text, batch_key, batch_time."""
    df = (spark.read.schema(_with_key(schemas.COMPACT_CSV)).options(**CSV_READ)
          .csv(root).drop("day").withColumn("text", F.coalesce(F.col("text"), F.lit(""))))
    return _with_batch_time(df)


def read_wide(spark: SparkSession, root: str) -> DataFrame:
    """Read a wide archive with a folder for each batch or each day, with typed ingest_date."""
    df = (spark.read.schema(_with_key(schemas.WIDE_CSV)).options(**CSV_READ)
          .csv(root).drop("day")
          .withColumn("tag", F.coalesce(F.col("tag"), F.lit("")))
          .withColumn("text", F.coalesce(F.col("text"), F.lit("")))
          .withColumn("ingest_date", strict_date("ingest_date")))
    return _with_batch_time(df)


def read_legacy_batches(spark: SparkSession, root: str, layout: str = "compact") -> DataFrame:
    """Read Tweets.<time>.csv/part-* folders; batch_dir comes from each file's path.

    Such folders hold CSV as Spark writes it by default, with quotes escaped by a
    backslash. Checksum and marker files are skipped. The result has the archive table
    columns (batch_dir plus the layout's fields).
    """
    schema = schemas.COMPACT_CSV if layout == "compact" else schemas.WIDE_CSV
    df = (spark.read.schema(schema).options(**{**CSV_READ, "escape": "\\"})
          .option("recursiveFileLookup", "true").option("pathGlobFilter", "part-*")
          .csv(root))
    folder = F.regexp_extract(F.col("_metadata.file_path"), "/(Tweets\\.[^/]+\\.csv)/[^/]+$", 1)
    return df.select(folder.alias("batch_dir"), *schema.fieldNames())


__all__ = ["BATCH_KEY_FORMAT", "union_archives", "typed_archive", "write_compact", "write_wide",
           "read_compact", "read_wide", "read_legacy_batches", "batch_dir_bounds"]
