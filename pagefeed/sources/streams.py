"""Streaming scans of landed files, always with a declared schema.

A landing location is either a folder that files keep arriving in, or a single landed file.
Spark's file stream source lists a folder (or a glob); a single file is turned into a glob that
matches only that file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pagefeed import schemas
from pagefeed.session import path_exists


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path)) and bool(fs.getFileStatus(hadoop_path).isFile())


def stream_location(spark: SparkSession, path: str) -> str:
    """``path`` itself for a folder; for a single file, a glob matching exactly that file."""
    path = path.rstrip("/")
    if path_exists(spark, path) and _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_location(spark, path))


def stream_event_lines(spark: SparkSession, path: str, **options) -> DataFrame:
    """The raw feed, landed as Parquet files of (seq, value)."""
    return read_stream(spark, path, schemas.EVENT_LINES, **options)


def stream_page_creations(spark: SparkSession, path: str, **options) -> DataFrame:
    """The typed landing log, landed as Parquet files."""
    return read_stream(spark, path, schemas.PAGE_CREATIONS, **options)
