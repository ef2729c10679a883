"""Readers for raw files: plain lines, line streams, lexicon TSV files, JSON statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..session import prepare


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """A bounded text scan: one row (value) per line."""
    prepare(spark)
    return spark.read.text(path)


def read_line_stream(spark: SparkSession, path: str, fmt: str = "text",
                     options: dict[str, str] | None = None) -> DataFrame:
    """An unbounded stream of lines (value) from files landing in a folder.

    Other formats (for example a message bus) can be named with fmt and
    options; a file source is the default because its log makes restarts exact.
    """
    prepare(spark)
    return spark.readStream.format(fmt).options(**(options or {})).load(path)


def read_lexicon_file(spark: SparkSession, path: str) -> DataFrame:
    """A lexicon file of 'token TAB weight' lines as (line_no, token, weight).

    Line numbers follow file order (the lexicon is one small file); a weight
    that is not an integer reads as null and is ignored by scoring.
    """
    prepare(spark)
    lines = spark.read.text(path).withColumn("_pos", F.monotonically_increasing_id())
    parts = F.split(F.col("value"), "\t", 2)
    return lines.select(
        F.row_number().over(Window.orderBy("_pos")).cast("int").alias("line_no"),
        F.get(parts, 0).alias("token"),
        F.get(parts, 1).try_cast("int").alias("weight"))


def read_statuses(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """Landed statuses as JSON lines, read with the declared nested schema.

    A malformed line becomes a row of nulls, which ingest sets aside as having no text.
    """
    prepare(spark)
    reader = spark.readStream if streaming else spark.read
    return reader.schema(schemas.STATUS).option("mode", "PERMISSIVE").json(path)


def read_envelope_stream(spark: SparkSession, path: str) -> DataFrame:
    """Envelope lines landing as text files, as (value, arrived_at) for the stream scorers.

    A text file carries no arrival time per line, so each line takes its
    file's modification time.
    """
    prepare(spark)
    return (spark.readStream.format("text").load(path)
            .select("value", F.col("_metadata.file_modification_time").alias("arrived_at")))
