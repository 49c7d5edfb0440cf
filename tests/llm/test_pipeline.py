"""The stages of the corpus pipeline on small made-up documents, with odd rows and clashing columns."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from pagefeed.llm import boilerplate_lines
from pagefeed.session import fresh_path

SCHEMA = "doc_id long, text string, lang string, source string, target string, draws int, shard string"


def _prose(seed, words=60):
    return " ".join(f"w{(seed * 7919 + at * at * 31) % 9973}" for at in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*map(_prose, range(40)), _prose(3) + " end", _prose(3), None, "", " ", "one", _prose(50, 30_000)]
    return spark.createDataFrame([(at, text, "en", [None, "a", "b"][at % 3], "x", at, "y") for at, text in enumerate(texts)], SCHEMA)


def test_one_document_of_each_near_duplicate_group_stays(spark, docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert {row.doc_id for row in docs.collect()} - {row.doc_id for row in kept.collect()} == {40, 41}


def test_documents_with_benchmark_items_go(spark, docs):
    folder = fresh_path(spark, "benchmark-table")
    spark.createDataFrame([(1, _prose(5, 40)), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert {row.doc_id for row in docs.collect()} - {row.doc_id for row in kept.collect()} == {5}


def test_the_mix_keeps_all_columns_and_takes_no_document_more_than_twice(spark, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs, "")
    assert mixed.columns == docs.columns
    originals, rows = {row.doc_id: row for row in docs.collect()}, mixed.collect()
    assert all(row == originals[row.doc_id] for row in rows)
    assert max(Counter(row.doc_id for row in rows).values()) == 2
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", row.text or "")) for row in originals.values())
    taken = sum(len((row.text or "").split()) for row in rows)
    assert abs(taken - 1.5 * words) <= 3 * 15_000  # half of the longest document for each source


def test_shards_are_even_and_gapless(spark, docs):
    rows = corpus_pipeline.shuffle_into_shards(spark, docs.union(docs), "").collect()
    assert len(rows) == 2 * docs.count()
    slots = {shard: sorted(row.slot for row in rows if row.shard == shard) for shard in range(corpus_pipeline.SHARDS)}
    assert all(found == list(range(len(found))) for found in slots.values())
    assert {len(found) for found in slots.values()} <= {2, 3}


@pytest.mark.parametrize("empty_stage", [corpus_pipeline.drop_near_duplicates, corpus_pipeline.mix_sources, corpus_pipeline.shuffle_into_shards])
def test_no_documents_give_none(spark, docs, empty_stage):
    assert empty_stage(spark, docs.where("false"), "").count() == 0


def test_boilerplate_goes_from_every_host_and_replaces_a_clashing_column(spark):
    pages = [(at, [None, "a", "b"][at % 3], [f"line {at}", "menu" if at % 2 else "imprint"], at) for at in range(60)]
    df = spark.createDataFrame([*pages, (60, "a", None, 0), (61, "b", [], 0)], "page_id long, host string, lines array<string>, dropped int")
    found = [tuple(row) for row in boilerplate_lines.drop_boilerplate(df, "host", "lines").orderBy("page_id").collect()]
    assert found[:60] == [(at, host, lines[:1], 1) for at, host, lines, _ in pages]
    assert found[60:] == [(60, "a", None, 0), (61, "b", [], 0)]
