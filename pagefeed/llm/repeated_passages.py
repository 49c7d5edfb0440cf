"""Passages that repeat across documents, found with compact windows and verified word by word.

For one hash function, the smallest five-word shingle of a stretch of text stays the smallest as long as
the stretch neither loses it nor reaches a smaller one.  A compact window ``(begin, place, end)`` holds all those stretches
at once, and the windows are the nodes of the text's Cartesian tree.  About two windows per
passage length and hash function cover every stretch of that length or more.

Two documents that share a passage have windows with equal smallest shingles.  One such hash function says little, so
the windows of two functions are joined where they overlap: that is where a stretch has both smallest shingles, and
both together are a key.  All members of a key are compared with its first document, its leader.  Members that share no
passage with a leader become leaders too and are compared with all others, also with those that share one, so
that documents with mere fragments of a passage do not hide it, and a match with one leader does not hide those with others.
Two members that each match a leader are not compared with each other.  A passage in n documents that
are all similar to the first one costs n comparisons.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagefeed import session
from pagefeed.llm import words
from pagefeed.llm.storage import written

#: Words in a shingle and in the shortest passage, and the shingles of such a passage.
SHINGLE_WORDS, PASSAGE_WORDS = 5, 50
PASSAGE_SHINGLES = PASSAGE_WORDS - SHINGLE_WORDS + 1

#: Hash functions, of which two neighbours have to agree (at the least similarity they do in 94 of 100 cases), the last being
#: next to the first; and that similarity.
HASHES, SIMILARITY = 5, 0.75

#: Stretches of different shingles with so many equal places are similar enough.
EQUAL_SHINGLES = math.ceil(PASSAGE_SHINGLES * 2 * SIMILARITY / (1 + SIMILARITY))

#: Windows that are joined at once, so that a task's memory does not depend on how many documents it is given together.
BATCH_WINDOWS = 100_000

#: Every turn has so many times more leaders of a key than the one before.
LEADERS = 4

#: Documents whose shared stretches may be broadcast to the texts; beyond, the texts are shuffled.
BROADCAST_DOCUMENTS = 200_000

WINDOW_SCHEMA = "function int, key long, node long, place int, before int, after int"
MEMBER_SCHEMA = "key long, node long, begin int, end int, low int, high int"
SECTION_SCHEMA = "node long, shingles binary"
PASSAGE_SCHEMA = ("doc_id long, begin_word long, end_word long, first_doc_id long, first_begin_word long, "
                  "first_end_word long, similarity double")

_PLACE_BITS = np.uint64(28)
_PLACES = np.uint64((1 << 28) - 1)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Least value of every run of ``width`` neighbours."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if span < width else values


def _nearest_smaller(values: np.ndarray, text: np.ndarray, step: int) -> np.ndarray:
    """Index of the nearest smaller value of the same text to the left (``step`` -1) or right (1); -1 for none."""
    near = np.arange(len(values)) + step
    near[near == len(values)] = -1
    open_ = np.arange(len(values))
    while len(open_):
        at = near[open_]
        near[open_[(at >= 0) & (text[at] != text[open_])]] = -1
        at = near[open_]
        open_ = open_[(at >= 0) & (values[at] > values[open_])]
        near[open_] = near[near[open_]]
    return near


def compact_windows(shingles: np.ndarray, offsets: np.ndarray, seed: int) -> tuple[np.ndarray, ...]:
    """Text, place, begin and end (inclusive) of every compact window as long as a passage, for one hash function."""
    total = np.maximum(np.diff(offsets) - PASSAGE_SHINGLES + 1, 0)
    if not total.sum():
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    order = words.mix(shingles ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
    order = (order & ~_PLACES) | np.arange(len(order), dtype=np.uint64)
    starts = np.concatenate([[0], np.cumsum(total)])[:-1]
    begins = np.arange(total.sum()) + np.repeat(offsets[:-1] - starts, total)
    least = _smallest(order, PASSAGE_SHINGLES)[begins]
    least = least[np.concatenate([[True], least[1:] != least[:-1]])]
    place = (least & _PLACES).astype(np.int64)
    text = np.searchsorted(offsets, place, side="right") - 1
    left, right = (_nearest_smaller(least, text, step) for step in (-1, 1))
    begin = np.where(left >= 0, place[left] + 1, offsets[text])
    end = np.where(right >= 0, place[right] - 1, offsets[text + 1] - 1)
    return text, place, begin, end


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.text_slices(batch, "text"):
            shingles, offsets = words.shingle_hashes(*words.word_hashes(part.column("text")), SHINGLE_WORDS)
            for seed in range(1, HASHES + 1):
                text, place, begin, end = compact_windows(shingles, offsets, seed)
                key = words.mix(shingles[place] + np.uint64(seed)).view(np.int64)
                numbers = [pa.array(x.astype(np.int32)) for x in (place - offsets[text], place - begin, end - place)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(key), seed, np.int32)), pa.array(key), part.column("node").take(pa.array(text)), *numbers],
                    ["function", "key", "node", "place", "before", "after"])


def overlapping_windows(place: tuple[np.ndarray, np.ndarray], begin: tuple[np.ndarray, np.ndarray],
                        end: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Interval join of the windows of two functions: all pairs with a passage-length stretch that has both smallest shingles.

    Both windows hold that stretch, so each holds the other's place.  Windows are in the order of their places.
    """
    first = np.searchsorted(place[1], begin[0])
    counts = np.searchsorted(place[1], end[0], side="right") - first
    one = np.repeat(np.arange(len(counts)), counts)
    other = np.arange(len(one)) + np.repeat(first - np.cumsum(counts) + counts, counts)
    held = (begin[1][other] <= place[0][one]) & (place[0][one] <= end[1][other])
    held &= np.minimum(end[0][one], end[1][other]) - np.maximum(begin[0][one], begin[1][other]) + 1 >= PASSAGE_SHINGLES
    return one[held], other[held]


def _window_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of documents with about ``BATCH_WINDOWS`` windows; a document with more stands alone."""
    for batch in batches:
        ends = np.cumsum(batch.column("windows").value_lengths().to_numpy())
        first = 0
        while first < batch.num_rows:
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + BATCH_WINDOWS, side="right")))
            yield batch.slice(first, last - first)
            first = last


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of keys: where windows of two functions overlap in a document, and both their places.

    A document that repeats a stretch is a member of its keys once, with the first place.
    """
    for batch in _window_slices(batches):
        windows = batch.column("windows")
        held, sizes = windows.flatten(), windows.value_lengths().to_numpy()
        function, key, place, before, after = (held.field(x).to_numpy() for x in ("function", "key", "place", "before", "after"))
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = place + (row << 32)
        order = np.argsort(place, kind="stable")
        of = {seed: order[function[order] == seed] for seed in range(1, HASHES + 1)}
        for seeds in zip(of, [*range(2, HASHES + 1), 1]):
            sides = [of[seed] for seed in seeds]
            pairs = overlapping_windows(*[tuple(x[at] for at in sides) for x in (place, place - before, place + after)])
            one, other = (side[pair] for side, pair in zip(sides, pairs))
            both = words.mix(key[one].view(np.uint64) ^ words.mix(key[other].view(np.uint64)))
            shift = row[one] << 32
            numbers = (np.maximum(place[one] - before[one], place[other] - before[other]),
                       np.minimum(place[one] + after[one], place[other] + after[other]) + 1,
                       np.minimum(place[one], place[other]), np.maximum(place[one], place[other]))
            once = np.lexsort((both, row[one]))
            again = (both[once[1:]] == both[once[:-1]]) & (row[one[once[1:]]] == row[one[once[:-1]]])
            once = np.delete(once, np.flatnonzero(again) + 1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(both.view(np.int64)[once]), batch.column("node").take(pa.array(row[one[once]])),
                 *[pa.array((x - shift).astype(np.int32)[once]) for x in numbers]], ["key", "node", "begin", "end", "low", "high"])


def _marked(size: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Shingles inside some linked stretch."""
    edges = np.zeros(size + 1, np.int64)
    np.add.at(edges, np.clip(begins, 0, size), 1)
    np.add.at(edges, np.clip(ends, 0, size), -1)
    return np.cumsum(edges)[:-1] > 0


def _blocks(found: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of every run of marked shingles."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]])))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def _distinct(rows: np.ndarray) -> np.ndarray:
    """Number of different values in every row."""
    rows = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(rows[:, 1:] != rows[:, :-1], axis=1)


def _similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity of every row of ``left`` with the same row of ``right``."""
    found = np.ones(len(left))
    changed = np.flatnonzero((left != right).any(axis=1))
    for first in range(0, len(changed), 4096):
        at = changed[first:first + 4096]
        either = _distinct(np.concatenate([left[at], right[at]], axis=1))
        found[at] = (_distinct(left[at]) + _distinct(right[at]) - either) / either
    return found


def _different(values: np.ndarray, order: np.ndarray, counted: np.ndarray | None = None) -> np.ndarray:
    """Number of different values in every passage-length stretch, or of those that are ``counted``; ``order`` sorts the values."""
    before = np.full(len(values), -1)
    again = np.flatnonzero(values[order[1:]] == values[order[:-1]])
    before[order[again + 1]] = order[again]
    # A place is the first with its value in the stretches that start behind the place before it with that value.
    places = np.arange(len(values))
    first, last = np.maximum(before, places - PASSAGE_SHINGLES) + 1, places + 1
    if counted is not None:
        first, last = first[counted], last[counted]
    size = len(values) + 1
    return np.cumsum(np.bincount(first, minlength=size) - np.bincount(last, minlength=size))[:len(values) - PASSAGE_SHINGLES + 1]


def _counterparts(one: np.ndarray, other: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Starts of passage-length stretches of ``one`` and of similar ones in ``other``.

    Only stretches with enough shingles somewhere in ``other`` are looked at.  Each search compares one of them with
    all places in ``other`` that have its shingles.  What it finds is followed along both texts, so
    a passage takes one search and another for every place where words were put in or left out.
    """
    order = np.argsort(other, kind="stable")
    values = other[order]
    first_at, last_at = np.searchsorted(values, one), np.searchsorted(values, one, side="right")
    own = np.argsort(one, kind="stable")
    sizes, shared = _different(one, own), _different(one, own, last_at > first_at)
    starts = starts[(shared >= SIMILARITY * sizes)[starts]]
    if not len(starts):
        return
    other_sizes = _different(other, order)
    starts = starts[(shared >= SIMILARITY * (sizes + np.maximum(other_sizes.min() - shared, 0)))[starts]]
    here, there = (np.lib.stride_tricks.sliding_window_view(x, PASSAGE_SHINGLES) for x in (one, other))
    marks = np.zeros(len(other) + 1, np.int64)
    while len(starts):
        start = starts[0]
        marks[:] = 0
        for first, last in zip(first_at[start:start + PASSAGE_SHINGLES].tolist(), last_at[start:start + PASSAGE_SHINGLES].tolist()):
            marks[order[first:last] + 1] = 1
        found = np.cumsum(marks)
        found = found[PASSAGE_SHINGLES:] - found[:-PASSAGE_SHINGLES]
        near = np.flatnonzero(found >= SIMILARITY * sizes[start])
        alike = _similarities(np.broadcast_to(here[start], (len(near), PASSAGE_SHINGLES)), there[near])
        if not len(near) or alike.max() < SIMILARITY:
            # A step changes one shingle, so that the next ones cannot be similar enough either.
            missing = (SIMILARITY * sizes[start] - found.max()) / (1 + SIMILARITY)
            starts = starts[np.searchsorted(starts, start + max(1, int(np.ceil(missing)))):]
            continue
        shift = near[alike.argmax()] - start
        along = np.flatnonzero((starts + shift >= 0) & (starts + shift < len(there)))
        low, high = max(0, -shift), min(len(one), len(other) - shift)
        same = np.concatenate([[0], np.cumsum(one[low:high] == other[low + shift:high + shift])])
        at = starts[along] - low
        sure = ((same[at + PASSAGE_SHINGLES] - same[at] >= EQUAL_SHINGLES) & (sizes[starts[along]] == PASSAGE_SHINGLES)
                & (other_sizes[starts[along] + shift] == PASSAGE_SHINGLES))
        open_ = np.flatnonzero(~sure)
        sure[open_] = _similarities(here[starts[along[open_]]], there[starts[along[open_]] + shift]) >= SIMILARITY
        yield starts[along[sure]], starts[along[sure]] + shift
        starts = np.delete(starts, along[sure])


def _trimmed(text: np.ndarray, against: np.ndarray, begin: int, end: int) -> tuple[int, int]:
    """A stretch of ``text`` without the ends that ``against`` lacks, but no shorter than a passage."""
    shared = begin + np.flatnonzero(np.isin(text[begin:end], against))
    begin = min(int(shared[0]), end - PASSAGE_SHINGLES)
    return begin, max(int(shared[-1]) + 1, begin + PASSAGE_SHINGLES)


def _merged(one: np.ndarray, other: np.ndarray, here: np.ndarray, there: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """The passage that similar stretches make up, or those of its halves if it is not similar enough as a whole."""
    slack = PASSAGE_SHINGLES // 4 if len(here) > 1 else 0
    whole = max(0, int(there.min()) - slack), min(len(other), int(there.max()) + PASSAGE_SHINGLES + slack)
    begin, end = _trimmed(one, other[slice(*whole)], int(here[0]), int(here[-1]) + PASSAGE_SHINGLES)
    other_begin, other_end = _trimmed(other, one[begin:end], *whole)
    left, right = np.unique(one[begin:end]), np.unique(other[other_begin:other_end])
    shared = len(np.intersect1d(left, right, assume_unique=True))
    similarity = shared / (len(left) + len(right) - shared)
    if similarity >= SIMILARITY or len(here) == 1:
        yield begin, end, other_begin, other_end, similarity
    else:
        middle = len(here) // 2
        yield from _merged(one, other, here[:middle], there[:middle])
        yield from _merged(one, other, here[middle:], there[middle:])


def shared_passages(one: np.ndarray, other: np.ndarray, inside: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """Passages of ``one`` that ``other`` holds too: begin and end in each, in shingles, and similarity.

    ``inside`` marks the shingles of ``one`` to look at.  Every stretch of passage length there is compared
    with those of ``other``, and similar ones that overlap in both texts are one passage.
    """
    if min(len(one), len(other)) < PASSAGE_SHINGLES:
        return
    starts = np.concatenate([np.zeros(0, np.int64), *[
        np.arange(begin, end - PASSAGE_SHINGLES + 1) for begin, end in _blocks(inside)]])
    found = list(_counterparts(one, other, starts))
    if not found:
        return
    here, there = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(here, kind="stable")
    here, there = here[order], there[order]
    apart = (np.diff(here) >= PASSAGE_SHINGLES) | (np.abs(np.diff(there)) >= PASSAGE_SHINGLES)
    for part in np.split(np.arange(len(here)), np.flatnonzero(apart) + 1):
        yield from _merged(one, other, here[part], there[part])


def _sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingles of every text in order, with zeros outside the stretches that other documents may share."""
    for batch in batches:
        held = []
        for at, windows in enumerate(batch.column("windows")):
            shingles = words.shingle_hashes(*words.word_hashes(batch.column("text")[at:at + 1]), SHINGLE_WORDS)[0]
            marked = _marked(len(shingles), *(windows.values.field(x).to_numpy() for x in ("begin", "end")))
            held.append(np.where(marked, shingles, np.uint64(0)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(held, pa.binary())], ["node", "shingles"])


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = PASSAGE_SCHEMA.replace(" long", "").replace(" double", "").split(", ")
    for batch in batches:
        rows = []
        numbers = [batch.column(x).to_pylist() for x in ("node", "first", "begin", "end", "first_begin", "first_end")]
        for node, first, start, stop, first_start, first_stop, one, other in zip(*numbers, batch.column("one"), batch.column("other")):
            one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
            one, other = one[start:stop], other[first_start:first_stop]
            for begin, end, other_begin, other_end, similarity in shared_passages(one, other, one > 0):
                rows.append((node, start + begin, start + end + SHINGLE_WORDS - 1, first, first_start + other_begin,
                             first_start + other_end + SHINGLE_WORDS - 1, similarity))
        columns = list(zip(*rows)) or [[]] * len(names)
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, pa.float64() if name == "similarity" else pa.int64()) for x, name in zip(columns, names)], names)


def repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of 50 words or more that an earlier document holds too.

    Columns are those of ``PASSAGE_SCHEMA``: a document, the passage's words in it (end exclusive), and the
    same for an earlier document that shares it, one row for each document it is linked with.  Passages are as similar as 0.75 over
    five-word shingles.  Null, empty and short texts have none, and neither have rows without an id.  Very long texts are
    compared whole.  Rows that repeat an id are all compared, and equal findings are returned once; passages of
    the same two documents can overlap.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text")).where(
        "node is not null and text is not null")
    windows = texts.mapInArrow(_windows, WINDOW_SCHEMA)
    shared = written(_shared_keys(windows), "shared-windows")
    held = windows.join(shared, "key").groupBy("node").agg(
        F.collect_list(F.struct("function", "key", "place", "before", "after")).alias("windows"))
    agreeing = written(held.mapInArrow(_agreeing, MEMBER_SCHEMA), "agreeing-windows")
    members = written(agreeing.join(_shared_keys(agreeing), "key"), "passage-members")

    stretches = members.groupBy("node").agg(F.collect_set(F.struct("begin", "end")).alias("windows"))
    stretches = session.broadcast_if_bounded(written(stretches, "shared-stretches"), BROADCAST_DOCUMENTS)
    sections = written(texts.join(stretches, "node").mapInArrow(_sections, SECTION_SCHEMA), "shared-sections")

    passages = docs.sparkSession.createDataFrame([], PASSAGE_SCHEMA)
    waiting, turn = members, 0
    while not waiting.isEmpty():
        leaders = written(_leaders(waiting, LEADERS ** turn), "passage-leaders")
        passages = passages.union(written(_compared(_pairs(members, leaders), sections), "passages"))
        turn += 1
        waiting = written(_unlinked(waiting, leaders, passages), "passage-members")
        members = members.join(waiting.select("key").distinct(), "key", "left_semi")
    return passages.distinct()


def _shared_keys(members: DataFrame) -> DataFrame:
    """Keys that several documents have."""
    return members.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last").select("key")


def _leaders(waiting: DataFrame, count: int) -> DataFrame:
    """The first ``count`` waiting documents of every key."""
    if count == 1:
        return waiting.groupBy("key").agg(F.min(F.struct("node", "begin", "end")).alias("leader"))
    return waiting.withColumn("rank", F.row_number().over(Window.partitionBy("key").orderBy("node"))).where(
        F.col("rank") <= count).select("key", F.struct("node", "begin", "end").alias("leader"))


def _pairs(members: DataFrame, leaders: DataFrame) -> DataFrame:
    """Every leader with all other documents of its key, the later document first, and the part of each that their keys span."""
    member = F.struct("node", "begin", "end")
    met = members.join(leaders, "key").where("node <> leader.node").select(
        F.when(F.col("node") > F.col("leader.node"), member).otherwise(F.col("leader")).alias("one"),
        F.when(F.col("node") > F.col("leader.node"), F.col("leader")).otherwise(member).alias("other"))
    return met.groupBy(F.col("one.node").alias("node"), F.col("other.node").alias("first")).agg(
        F.min("one.begin").alias("begin"), F.max("one.end").alias("end"),
        F.min("other.begin").alias("first_begin"), F.max("other.end").alias("first_end"))


def _compared(pairs: DataFrame, sections: DataFrame) -> DataFrame:
    """The passages that pairs of documents share in the parts given."""
    return (pairs.join(sections.toDF("node", "one"), "node").join(sections.toDF("first", "other"), "first")
            .mapInArrow(_verified, PASSAGE_SCHEMA))


def _unlinked(waiting: DataFrame, leaders: DataFrame, passages: DataFrame) -> DataFrame:
    """Members that have not led their key yet and share no passage with a leader there."""
    leaders = leaders.select("key", F.col("leader.node").alias("leader"))
    ends = ["doc_id", "first_doc_id", "begin_word", "end_word"], ["first_doc_id", "doc_id", "first_begin_word", "first_end_word"]
    later, earlier = (passages.select(x).toDF("node", "leader", "begin_word", "end_word") for x in ends)
    linked = waiting.join(leaders, "key").join(later.union(earlier), ["node", "leader"]).where("high >= begin_word and low < end_word")
    led = leaders.withColumnRenamed("leader", "node")
    return waiting.join(led.union(linked.select("key", "node")), ["key", "node"], "left_anti")
