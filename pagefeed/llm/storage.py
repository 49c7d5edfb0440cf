"""Intermediate tables in the cluster's shared folder, so that a lost executor loses no work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pagefeed import session


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back."""
    path = session.fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
