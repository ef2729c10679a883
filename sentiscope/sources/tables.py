"""Input tables of the engine, read as Parquet with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas
from ..session import prepare, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; the declared schema keeps column types stable."""
    prepare(spark)
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_stream_table(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as an unbounded file stream.

    The table is a Parquet file or a folder of part files; new files landing in the folder become new micro-batches.
    The stream source's log makes restarts pick up exactly where they stopped.
    """
    prepare(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may name a single file; Spark takes a plain path to stream for a folder.
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet")
