"""Training-corpus pipeline: from landed documents to shuffled shards of a weighted mix.

Every stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  :func:`run` writes each result as
Parquet in the cluster's shared folder and reads it back for the next stage, so a lost executor
never costs more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefeed.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from pagefeed.llm.storage import written
from pagefeed.sources.tables import table_path

SHARDS = 40


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that the toxicity network rejects.

    Every row is judged by its own whole text, so repeated rows share their fate.
    """
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.train(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every class of near-duplicates.

    Documents without words are in no class and stay.  The decision is by id: rows that repeat an id stay or go together.
    """
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark item, wherever in the text it is; documents without text stay."""
    return decontamination.drop_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents of every source up to its target share; some are repeated, some left out.

    Documents without a source are a source of their own.  Rows are carried whole, so their columns may have any names.
    """
    sized = docs.select(F.struct(*docs.columns).alias("document"), F.col("source").alias("origin"), F.col("doc_id").alias("id"),
                        mixing.word_count(F.col("text")).alias("words"))
    planned = mixing.plan_mix(sized, "origin", "words", ["id", "words"], SHARDS)
    return mixing.draw_mix(planned, ["document"]).select("document.*")


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document of the mix a shard and a slot in a global shuffle."""
    return sharding.shard(docs, SHARDS, ["doc_id"])


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the sharded mix."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
