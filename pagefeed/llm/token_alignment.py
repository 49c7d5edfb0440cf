"""Alignment of two tokenizers' tokens over whole texts, by coalescing their byte intervals.

Both tokenizers cut the same bytes.  All tokens of both lie in one list in the order of their first bytes, with
the furthest byte reached so far beside them.  A group ends where the next token starts at that byte: there both
tokenizers cut.  Inside a group, every pair of tokens that share a byte is a link.  How many documents hold a
link tells which token of one vocabulary answers to which of the other.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefeed import session
from pagefeed.llm import words
from pagefeed.llm.storage import written

#: How a byte-level vocabulary cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of blanks that the fast encoder cannot split; the other one reads such texts.
LONG_BLANKS = re.compile(r"\s{100000}")

#: Links whose counts may be broadcast; beyond, the join shuffles both sides.
BROADCAST_LINKS = 4_000_000

ALIGNED_SCHEMA = ("id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
                  "links array<struct<link:long,times:int>>")

_READY: dict[int, tuple] = {}


def _byte_of_char() -> dict[str, int]:
    """Byte for every character of a byte-level vocabulary: visible Latin-1 characters stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + at): byte for at, byte in enumerate(others)}


class ByteLevel:
    """A byte-level BPE vocabulary file of ``tokenizers`` whose ids follow the order of its merges."""

    def __init__(self, content: bytes):
        chars = _byte_of_char()
        vocabulary = {bytes(chars[x] for x in token): at for token, at in json.loads(content)["model"]["vocab"].items()}
        self.pieces = [piece for piece, _ in sorted(vocabulary.items(), key=lambda x: x[1])]
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        self.other = tokenizers.Tokenizer.from_buffer(content)
        self.other.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.other.encode(text, add_special_tokens=False).ids, np.int64) if LONG_BLANKS.search(text)
                else self.fast.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
                for text in (" " + text for text in texts)]


class Pieces:
    """A ``sentencepiece`` model that puts a blank before a text and spells unknown characters as bytes."""

    def __init__(self, content: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        names = [self.model.id_to_piece(at) for at in range(self.model.get_piece_size())]
        self.pieces = [bytes([int(name[3:5], 16)]) if self.model.is_byte(at) else name.replace("▁", " ").encode()
                       for at, name in enumerate(names)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int64) for ids in self.model.encode(texts, num_threads=1)]


def load_tokenizers(docs: DataFrame, byte_level_path: str, pieces_path: str) -> Broadcast:
    """Read both vocabulary files once and send them to all executors."""
    contents = []
    for path in (byte_level_path, pieces_path):
        with open(path, "rb") as file:
            contents.append(file.read())
    return docs.sparkSession.sparkContext.broadcast(tuple(contents))


def _ready(files: Broadcast) -> tuple:
    """Both tokenizers with their pieces as Arrow arrays, and the decimal ids with what can follow them."""
    if id(files) not in _READY:
        both = ByteLevel(files.value[0]), Pieces(files.value[1])
        decimals = [f"{at}{mark}" for at in range(max(len(x.pieces) for x in both)) for mark in ",|;"]
        _READY[id(files)] = both, [pa.array(x.pieces, pa.binary()) for x in both], pa.array(decimals, pa.binary())
    return _READY[id(files)]


def _joined(table: pa.Array, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
    """The table's entries for all ids end to end, and where each begins (one more at the end)."""
    taken = table.take(pa.array(ids))
    _, offsets, data = taken.buffers()
    offsets = np.frombuffer(offsets, np.int32)[taken.offset:taken.offset + len(taken) + 1]
    return memoryview(data or b"").cast("B")[:offsets[-1]], offsets.astype(np.int64)


def coalesce(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group of every token of A and of every token of B, numbered from 0 in the order of the bytes."""
    start, end = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
    order = np.lexsort([end, start])
    reached = np.maximum.accumulate(end[order])
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(start[order[1:]] >= reached[:-1])
    return group[:len(start_a)], group[len(start_a):]


def overlaps(start_a: np.ndarray, end_a: np.ndarray, start_b: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in A and in B of all pairs of tokens that share a byte."""
    first = np.searchsorted(end_b, start_a, side="right")
    counts = np.searchsorted(start_b, end_a, side="left") - first
    at = np.repeat(np.arange(len(start_a)), counts)
    return at, np.arange(len(at)) + np.repeat(first - np.cumsum(counts) + counts, counts)


def _counted(values: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different values with how often they occur, and how many each text has."""
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    values = values.copy()
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        values[begin:end].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][sizes > 0]] = True
    first = np.flatnonzero(new)
    return values[first], np.diff(np.append(first, len(values))), np.diff(np.searchsorted(first, bounds))


def _encoded(texts: list[str], files: Broadcast) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Both token lists of every text; none where the tokens' bytes are not those of the text after a blank."""
    both, tables, _ = _ready(files)
    ids = [tokenizer.encode(texts) for tokenizer in both]
    for at, text in enumerate(texts):
        spaced = (" " + text).encode()
        if not text or any(_joined(table, found[at])[0] != spaced for table, found in zip(tables, ids)):
            ids[0][at] = ids[1][at] = np.zeros(0, np.int64)
    return ids[0], ids[1]


def _align(batches: Iterator[pa.RecordBatch], files: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.text_slices(batch, "text", 1 << 20):
            yield _aligned(part, *_encoded([text or "" for text in part.column("text").to_pylist()], files), files)


def _aligned(part: pa.RecordBatch, lists_a: list[np.ndarray], lists_b: list[np.ndarray], files: Broadcast) -> pa.RecordBatch:
    _, tables, decimals = _ready(files)
    sizes, ids, starts, ends, texts = [], [], [], [], np.arange(len(lists_a))
    for lists, table in zip((lists_a, lists_b), tables):
        sizes.append(np.array([len(x) for x in lists], np.int64))
        ids.append(np.concatenate(lists))
        bounds = _joined(table, ids[-1])[1]
        starts.append(bounds[:-1])
        ends.append(bounds[1:])
    groups = coalesce(starts[0], ends[0], starts[1], ends[1]) if len(ids[0]) else (ids[0], ids[1])
    n_groups = np.bincount(np.repeat(texts, sizes[0])[np.flatnonzero(np.diff(groups[0], prepend=-1))], minlength=len(texts))

    place = np.concatenate([2 * groups[0], 2 * groups[1] + 1])
    order = np.argsort(place, kind="stable")
    last = np.diff(place[order], append=-1) != 0
    marks = np.where(last, 1 + place[order] % 2, 0)
    digits, bounds = _joined(decimals, np.concatenate(ids)[order] * 3 + marks)
    bounds = bounds[np.concatenate([[0], np.cumsum(sizes[0] + sizes[1])])].tolist()
    spelled = [bytes(digits[begin:max(begin, end - 1)]) for begin, end in zip(bounds[:-1], bounds[1:])]

    at_a, at_b = overlaps(starts[0], ends[0], starts[1], ends[1])
    n_links = np.bincount(np.repeat(texts, sizes[0])[at_a], minlength=len(texts))
    links, times, n_different = _counted(ids[0][at_a] << 32 | ids[1][at_b], n_links)
    held = pa.StructArray.from_arrays([pa.array(links), pa.array(times.astype(np.int32))], ["link", "times"])
    offsets = pa.array(np.concatenate([[0], np.cumsum(n_different)]).astype(np.int32))
    return pa.RecordBatch.from_arrays(
        [part.column("id"), *[pa.array(x) for x in (*sizes, n_groups, n_links)], pa.array(spelled, pa.binary()).cast(pa.string()),
         pa.ListArray.from_arrays(offsets, held)], ["id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])


def align_tokens(docs: DataFrame, files: Broadcast, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The alignment of every text, one row of ``ALIGNED_SCHEMA`` for each.

    ``groups`` spells it out as ``a1,a2|b1;a3|b2,b3``: ids of both vocabularies in the order of the text.  ``links``
    holds every pair of ids that share a byte (the first id times 2**32, plus the second) and how often they do.
    Strings of special tokens are plain text.  Null and empty texts have no tokens, and neither have texts that a
    tokenizer does not give back byte by byte.  Very long texts are aligned whole, one at a time.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(partial(_align, files=files), ALIGNED_SCHEMA).withColumnRenamed("id", id_column)


def score_links(aligned: DataFrame) -> DataFrame:
    """How common every row's links are: ``row, n_best, count_sum``.

    A link counts as often as there are rows that hold it.  ``count_sum`` adds that up over a row's links, and
    ``n_best`` is how many of them are the most common one of their first id, ties included.  Rows without links
    are left out.  ``aligned`` is read twice, so it has to be a written table; ``row`` tells its rows apart.
    """
    held = aligned.select("row", F.explode("links").alias("held")).select("row", "held.link", "held.times")
    counts = held.groupBy("link").agg(F.count("*").alias("count")).withColumn("first", F.shiftright("link", 32))
    most = counts.groupBy("first").agg(F.max("count").alias("most"))
    known = counts.join(most, "first").select("link", "count", (F.col("count") == F.col("most")).alias("best"))
    return (held.join(session.broadcast_if_bounded(written(known, "link-counts"), BROADCAST_LINKS), "link").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("times") * F.col("count")).alias("count_sum")))
