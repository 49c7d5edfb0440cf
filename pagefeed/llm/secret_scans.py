"""Secret scans over every version of every text, with a ledger of the blobs already scanned.

A text's SHA-256 is its address.  The ledger holds the spans found for each pair of address and rule
version.  A run scans only the pairs that the ledger lacks, one copy of each blob, appends what
it finds, and joins the findings back to every row that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefeed import session
from pagefeed.llm.storage import written

#: By rule, in order: version, pattern, the group whose length counts and its least length.  A shorter match is
#: dropped after it has taken its characters.  Patterns of plain runs hold their least length.
RULES = {
    "assign": (1, r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    "access": (1, r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (1, r"[0-9a-f]{16,}", 0, 16),
}

LEDGER_SCHEMA = "blob string, rule string, version int, spans array<struct<begin:int,end:int>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    patterns = {rule: (version, re.compile(pattern), group, least)
                for rule, (version, pattern, group, least) in RULES.items()}
    spans = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        rows = []
        for blob, text, pending in zip(*(batch.column(name) for name in ("blob", "text", "pending"))):
            content = text.as_buffer().to_pybytes().decode("utf-8", "replace")
            for rule in pending.as_py():
                version, pattern, group, least = patterns[rule]
                found = [{"begin": match.start(), "end": match.end()} for match in pattern.finditer(content)
                         if match.end(group) - match.start(group) >= least]
                rows.append((blob.as_py(), rule, version, found))
        columns = list(zip(*rows)) or [[], [], [], []]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.string(), pa.int32(), spans))],
            ["blob", "rule", "version", "spans"])


def _current(ledger: DataFrame) -> Column:
    return F.concat_ws(":", ledger["rule"], ledger["version"]).isin(
        [f"{rule}:{version}" for rule, (version, *_) in RULES.items()])


def update_ledger(versions: DataFrame, ledger_path: str, id_column: str, text_column: str) -> DataFrame:
    """Scan the blobs of ``versions`` that the ledger lacks for some rule; return the whole ledger."""
    spark = versions.sparkSession
    if not session.path_exists(spark, ledger_path):
        spark.createDataFrame([], LEDGER_SCHEMA).write.parquet(ledger_path)
    ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
    text = F.coalesce(F.col(text_column), F.lit(""))
    blobs = versions.select(F.col(id_column).alias("id"), text.alias("text"), F.sha2(text, 256).alias("blob"))
    carriers = blobs.groupBy("blob").agg(F.min("id").alias("carrier"))
    known = ledger.where(_current(ledger)).groupBy("blob").agg(F.collect_set("rule").alias("known"))
    rules = F.array(*[F.lit(rule) for rule in RULES])
    unseen = (carriers.join(known, "blob", "left")
              .withColumn("pending", F.array_except(rules, F.coalesce("known", F.array().cast("array<string>"))))
              .where(F.size("pending") > 0).select(F.col("blob").alias("address"), "carrier", "pending"))
    fresh = blobs.join(unseen, F.col("id").eqNullSafe(F.col("carrier")) & (F.col("blob") == F.col("address")))
    fresh.select("blob", "text", "pending").mapInArrow(_scan, LEDGER_SCHEMA).write.mode("append").parquet(ledger_path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def find_secrets(versions: DataFrame, ledger_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """The secrets in every row: ``id`` and for each rule an array of ``begin, end`` in code points.

    Ends are exclusive.  Matches of one rule don't overlap.  Null and empty texts have none, rows with
    equal texts have the same, and every input row is returned, also without an id.  Very long texts are scanned whole.
    The findings are written before they are joined back, so that the rows of a very common text can be split over tasks.
    """
    ledger = update_ledger(versions, ledger_path, id_column, text_column)
    findings = ledger.where(_current(ledger) & (F.size("spans") > 0)).groupBy(F.col("blob").alias("address")).agg(
        *[F.max(F.when(F.col("rule") == rule, F.col("spans"))).alias(rule) for rule in RULES])
    findings = written(findings, "secret-findings")
    none = F.array().cast("array<struct<begin:int,end:int>>")
    blobs = versions.select(F.col(id_column), F.sha2(F.coalesce(F.col(text_column), F.lit("")), 256).alias("blob"))
    return blobs.join(findings, F.col("blob") == F.col("address"), "left").select(
        id_column, *[F.coalesce(F.col(rule), none).alias(rule) for rule in RULES])


def spans_text(rules: dict[str, Column]) -> Column:
    """All spans as ``rule:begin:end``, by begin, then in the order of the rules, joined by commas."""
    spans = F.concat(*[F.transform(found, lambda span: F.struct(
        span["begin"].alias("begin"), F.lit(order).alias("order"), F.lit(rule).alias("rule"), span["end"].alias("end")))
        for order, (rule, found) in enumerate(rules.items())])
    return F.array_join(F.transform(F.array_sort(spans), lambda span: F.concat_ws(
        ":", span["rule"], span["begin"], span["end"])), ",")
