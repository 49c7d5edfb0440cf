"""Export of the three report reads as JSON documents, in the report service's shapes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefeed.operators.report_reads import hourly_document, object_document
from pagefeed.plans.refresh import read_reports
from pagefeed.plans.report_store import ReportStore
from pagefeed.session import name_as_json


def report_documents(store: ReportStore, as_of) -> DataFrame:
    """Three rows (name, document): ``hourly`` (a JSON array of hours, oldest first), ``bots``
    and ``top`` (JSON objects; ``{}`` when no top-creator report lies in the window)."""
    hourly, bots, top = read_reports(store, as_of)
    return (hourly_document(hourly).select(F.lit("hourly").alias("name"), "document")
            .unionByName(object_document(bots).select(F.lit("bots").alias("name"), "document"))
            .unionByName(object_document(top).select(F.lit("top").alias("name"), "document")))


def export_report_json(store: ReportStore, as_of, out_dir: str) -> DataFrame:
    """Write each document to ``out_dir/name=<name>/document.json`` and return them."""
    docs = report_documents(store, as_of)
    docs.repartition("name").write.mode("overwrite").partitionBy("name").text(out_dir)
    name_as_json(docs.sparkSession, out_dir)
    written = docs.sparkSession.read.text(out_dir)
    return written.select("name", F.col("value").alias("document"))
