"""The corpus operators applied to whole landed tables, one function per job.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the Parquet tables
``documents``, ``labels``, ``benchmark`` and ``pages``, and returns one DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagefeed import session
from pagefeed.llm import boilerplate_lines as boilerplate
from pagefeed.llm import decontamination, language, mixing, secret_scans, sharding, similarity_join, token_alignment, toxicity
from pagefeed.llm import exact_duplicates as exact
from pagefeed.llm import near_duplicates as near
from pagefeed.llm import repeated_passages as passages
from pagefeed.llm.storage import written
from pagefeed.sources.tables import table_path

SHARDS = 40


def _fold(folds: int) -> Column:
    """A fixed fold of every document, from its id alone."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes and its text's checksum."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.shard(rows, SHARDS, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of near-duplicates of every document."""
    return near.near_duplicates(_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of equal texts of every document, with the hash of its text without blanks."""
    return exact.exact_duplicates(
        _table(spark, data_dir, "documents"),
        carried={"text_sha256": F.sha2(exact.normalised(F.col("text")), 256)})


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's visible text without the lines that its host repeats."""
    pages = _table(spark, data_dir, "pages").select(
        "page_id", boilerplate.host(F.col("url")).alias("host"), boilerplate.visible_lines(F.col("html")).alias("lines"))
    return boilerplate.drop_boilerplate(pages, "host", "lines").select(
        "page_id", "host", F.array_join("lines", "\n").alias("text"), F.size("lines").alias("n_lines"), "dropped")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold(4) == 2
    langs, matrix = language.train(docs.where(F.coalesce(~held_out, F.lit(True))))
    return language.identify(docs, langs, matrix).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document a mix of all sources takes, and the shard and place of each draw."""
    rows = written(_table(spark, data_dir, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "document-sizes")
    return mixing.plan_mix(rows, "source", "size", ["doc_id", "size"], SHARDS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "draws")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = secret_scans.find_secrets(_table(spark, data_dir, "documents"), session.fresh_path(spark, "secret-ledger"))
    spans = secret_scans.spans_text({rule: F.col(rule) for rule in secret_scans.RULES})
    return found.select("doc_id", *[F.size(rule).cast("long").alias(f"n_{rule}") for rule in secret_scans.RULES],
                        F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share and the places that match."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of them is held out from learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = _fold(3) == 1
    model = toxicity.train(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", (
        F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across documents."""
    return passages.repeated_passages(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of documents that share four fifths of their five-word shingles, for every document."""
    return similarity_join.similar_documents(_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary align in every document, and how common their links are.

    The vocabulary files lie in ``tokenizer_dir``, by default the folder that ``TOKENIZER_DIR`` names.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = _table(spark, data_dir, "documents")
    files = token_alignment.load_tokenizers(docs, *[os.path.join(folder, x) for x in ("byte_bpe_50k.json", "piece_bpe_32k.model")])
    spelled = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = written(token_alignment.align_tokens(docs, files).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", *counts, spelled.alias("groups_sha256"), "links"), "alignments")
    scores = token_alignment.score_links(aligned)
    return aligned.join(scores, "row", "left").select("doc_id", *counts, *[
        F.coalesce(x, F.lit(0)).alias(x) for x in ("n_best", "count_sum")], "groups_sha256")
