"""Benchmark decontamination by greedy string tiling over word hashes.

Runs of ``TILE_WORDS`` words that a document shares with a benchmark item are seeds.  Rolling hashes
find them, neighbouring seeds join into maximal matches, and the longest match that is still
free is marked again and again.  The marked share of the item tells whether the document holds it, so an
item is also found when its parts come in another order.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefeed.llm import words

#: Words in the shortest tile, and the least marked share of an item that counts as a leak.
TILE_WORDS = 5
MIN_COVERAGE = 0.6

#: Text of the benchmark that is broadcast at once; a larger one is compared in several scans.
BLOCK_BYTES = 16 << 20

LEAK_SCHEMA = "doc_id {kind}, item_id long, coverage double, tiles array<struct<doc_word:long,item_word:long,words:long>>"


def _seeds(items: pa.Table) -> dict:
    """Every run of ``TILE_WORDS`` words of some benchmark items, sorted by hash."""
    hashes, first = words.word_hashes(items.column("text").combine_chunks())
    seeds, offsets = words.shingle_hashes(hashes, first, TILE_WORDS)
    sizes = np.diff(first)
    item = np.repeat(np.arange(len(sizes)), np.diff(offsets))
    word = np.arange(len(seeds)) - offsets[item]
    order = np.argsort(seeds, kind="stable")
    order = order[sizes[item[order]] >= TILE_WORDS]
    places = np.zeros(1 << 20, bool)
    places[_place(seeds[order])] = True
    return {"ids": items.column("item_id").to_pylist(), "sizes": sizes, "places": places,
            "hashes": seeds[order], "item": item[order], "word": word[order]}


def _place(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64((1 << 20) - 1)).astype(np.int64)


def _shared(seeds: dict, hashes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Position in ``hashes``, item and word of the item, for every shared seed."""
    maybe = np.flatnonzero(seeds["places"][_place(hashes)])
    begin, end = (np.searchsorted(seeds["hashes"], hashes[maybe], side=side) for side in ("left", "right"))
    for at, low, high in zip(maybe[end > begin], begin[end > begin], end[end > begin]):
        for seed in range(low, high):
            yield int(at), int(seeds["item"][seed]), int(seeds["word"][seed])


def tile(seeds: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Longest non-overlapping matches ``(doc word, item word, words)`` from shared seeds."""
    diagonals = defaultdict(list)
    for doc, item in seeds:
        diagonals[doc - item].append(item)
    heap = []
    for shift, starts in diagonals.items():
        starts.sort()
        begin = starts[0]
        for at, item in enumerate(starts):
            if at + 1 == len(starts) or starts[at + 1] != item + 1:
                heap.append((-(item + TILE_WORDS - begin), begin + shift, begin))
                begin = starts[at + 1] if at + 1 < len(starts) else begin
    heapq.heapify(heap)
    in_doc, in_item, tiles = set(), set(), []
    while heap:
        size, doc, item = heapq.heappop(heap)
        free = [doc + at not in in_doc and item + at not in in_item for at in range(-size)]
        if all(free):
            tiles.append((doc, item, -size))
            in_doc.update(range(doc, doc - size))
            in_item.update(range(item, item - size))
            continue
        begin = None
        for at, open_word in enumerate([*free, False]):
            if open_word and begin is None:
                begin = at
            elif not open_word and begin is not None:
                if at - begin >= TILE_WORDS:
                    heapq.heappush(heap, (begin - at, doc + begin, item + begin))
                begin = None
    return sorted(tiles)


def _leaks(texts: pa.Array, seeds: dict) -> Iterator[tuple[int, int, float, list[tuple[int, int, int]]]]:
    """Row, item, coverage and tiles of every leak in a batch of texts."""
    hashes, offsets = words.shingle_hashes(*words.word_hashes(texts), TILE_WORDS)
    pairs = defaultdict(list)
    for at, item, word in _shared(seeds, hashes):
        row = int(np.searchsorted(offsets, at, side="right")) - 1
        pairs[row, item].append((at - int(offsets[row]), word))
    for (row, item), shared in sorted(pairs.items()):
        if TILE_WORDS * len({word for _, word in shared}) < MIN_COVERAGE * seeds["sizes"][item]:
            continue
        tiles = tile(shared)
        coverage = sum(size for *_, size in tiles) / int(seeds["sizes"][item])
        if coverage >= MIN_COVERAGE:
            yield row, item, coverage, tiles


def _report(batches: Iterator[pa.RecordBatch], seeds: Broadcast, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.text_slices(batch, "text"):
            rows = [(part.column("doc_id")[row].as_py(), seeds.value["ids"][item], coverage,
                     [dict(zip(("doc_word", "item_word", "words"), x)) for x in tiles])
                    for row, item, coverage, tiles in _leaks(part.column("text"), seeds.value)]
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)


def _clean(batches: Iterator[pa.RecordBatch], seeds: Broadcast, text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.text_slices(batch, text_column):
            keep = np.ones(part.num_rows, bool)
            keep[[row for row, *_ in _leaks(part.column(text_column), seeds.value)]] = False
            yield part.filter(pa.array(keep))


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[Broadcast]:
    """The benchmark's seeds, broadcast in blocks of at most about ``BLOCK_BYTES`` of text."""
    items = benchmark.select(F.col(id_column).cast("long").alias("item_id"), F.col(text_column).alias("text")).where(
        "text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        yield benchmark.sparkSession.sparkContext.broadcast(_seeds(held))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id, item_id, coverage, tiles``, one row per pair.

    An item leaks when tiles of five words or more cover at least 0.6 of its words.  Items with fewer than five
    words can't be told from common phrases and never match.  Null and empty texts hold nothing.
    Items with equal texts are each reported, and so are repeated documents.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    schema = LEAK_SCHEMA.format(kind=rows.schema["doc_id"].dataType.simpleString())
    arrow = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)
    found = None
    for seeds in _blocks(benchmark, item_column, item_text_column):
        part = rows.mapInArrow(partial(_report, seeds=seeds, schema=arrow), schema)
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; see :func:`find_leaks`."""
    for seeds in _blocks(benchmark, "item_id", "text"):
        docs = docs.mapInArrow(partial(_clean, seeds=seeds, text_column=text_column), docs.schema)
    return docs
