"""Batch scans of the landed tables, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagefeed import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_page_creations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed landing log of page-creation writes."""
    return spark.read.schema(schemas.PAGE_CREATIONS).parquet(table_path(data_dir, "page_creations"))


def read_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw feed, one row per landed line."""
    return spark.read.schema(schemas.EVENT_LINES).parquet(table_path(data_dir, "event_lines"))


def read_api_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request bodies received by the lookup and report services."""
    return spark.read.schema(schemas.API_REQUESTS).parquet(table_path(data_dir, "api_requests"))
