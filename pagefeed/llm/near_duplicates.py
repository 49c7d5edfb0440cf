"""Near-duplicate documents by circulant MinHash, banding and exact Jaccard verification.

Two fixed permutations of ``2**20`` places generate a whole signature: the first places each
shingle, the second, shifted by k places, gives it its value for coordinate k.  The shifted copies
of a place lie side by side, so a shingle's values are one slice of memory.

How the work stays linear in groups of copies of any size:

* documents with equal shingle sets are compared once, as one;
* each bucket first compares its members with its smallest member alone;
* only members that this left in different components are then compared with the rest of their
  bucket, as blocks of sets, and a block reports one link per document and component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefeed.llm import words
from pagefeed.llm.components import connected_components
from pagefeed.llm.storage import written

#: Words in a shingle, and the least similarity of linked sets in hundredths.
SHINGLE_WORDS = 5
SIMILARITY = 75

#: 32 bands of four coordinates miss a pair at 0.75 once in 200,000 times.
BANDS, BAND_ROWS = 32, 4
PLACES = 1 << 20

#: Shingles in one block of sets that are compared together.
BLOCK_SHINGLES = 250_000

SKETCH_SCHEMA = "node long, n_shingles long, low long, high long, bands array<long>"

_TABLES: dict[str, np.ndarray] = {}


def _permutations() -> tuple[np.ndarray, np.ndarray]:
    """The placing permutation, and the row of shifted values for every place."""
    if not _TABLES:
        random = np.random.Generator(np.random.PCG64(20))
        _TABLES["place"] = random.permutation(PLACES).astype(np.int32)
        values = random.permutation(PLACES).astype(np.int32)
        around = np.concatenate([values, values[:BANDS * BAND_ROWS]])
        _TABLES["shifted"] = np.lib.stride_tricks.sliding_window_view(around, BANDS * BAND_ROWS)
    return _TABLES["place"], _TABLES["shifted"]


def _signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    place, shifted = _permutations()
    places = place[(shingles & np.uint64(PLACES - 1)).astype(np.int64)]
    signatures = np.full((len(offsets) - 1, BANDS * BAND_ROWS), PLACES, np.int32)
    for row, (begin, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        for first in range(begin, end, 4096):
            np.minimum(signatures[row], shifted[places[first:min(end, first + 4096)]].min(axis=0),
                       out=signatures[row])
    return signatures


def _band_keys(signatures: np.ndarray) -> np.ndarray:
    rows = signatures.astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2])
    for row in range(BAND_ROWS):
        keys = words.mix(keys + rows[:, :, row])
    return keys.view(np.int64)


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, sorted, end to end."""
    return words.distinct_per_text(
        *words.shingle_hashes(*words.word_hashes(texts), SHINGLE_WORDS))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.text_slices(batch, "text"):
            shingles, offsets = _sets(part.column("text"))
            sums = np.concatenate([np.zeros((2, 1), np.uint64), np.cumsum(
                np.stack([shingles, words.mix(shingles + np.uint64(1))]), axis=1)], axis=1)
            low, high = (sums[:, offsets[1:]] - sums[:, offsets[:-1]]).view(np.int64)
            keys = _band_keys(_signatures(shingles, offsets))
            bands = pa.ListArray.from_arrays(
                pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.array(np.diff(offsets)), pa.array(low), pa.array(high), bands],
                ["node", "n_shingles", "low", "high", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.text_slices(batch, "text"):
            shingles, offsets = _sets(part.column("text"))
            held = [shingles[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([part.column("node"), pa.array(held, pa.binary())],
                                             ["node", "shingles"])


def _alike(shared: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return 100 * shared >= SIMILARITY * (left + right - shared)


def _linked_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("set_a"), batch.column("set_b")):
            one, other = (np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other))
            if len(one) > len(other):
                one, other = other, one
            at = np.minimum(np.searchsorted(other, one), len(other) - 1)
            keep.append(bool(_alike(np.count_nonzero(other[at] == one), len(one), len(other))))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _linked_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare every outsider of a block with every set of another block of the same bucket."""
    for batch in batches:
        for outsiders, members in zip(batch.column("outsiders"), batch.column("members")):
            held = {x["node"]: x for x in members.as_py() + outsiders.as_py()}
            order = {node: at for at, node in enumerate(held)}
            left = np.array([order[x["node"]] for x in outsiders.as_py()])
            nodes = np.array(list(held))
            component = np.array([x["component"] for x in held.values()])
            sets = [np.frombuffer(x["shingles"], np.uint64) for x in held.values()]
            sizes = np.array([len(x) for x in sets])
            shared = _shared_counts(sets, sizes, left)
            linked = _alike(shared, sizes[left][:, None], sizes[None, :])
            linked &= component[left][:, None] != component[None, :]
            row, column = np.nonzero(linked)
            _, first = np.unique(np.stack([row, component[column]]), axis=1, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(nodes[left[row[first]]], pa.int64()), pa.array(nodes[column[first]], pa.int64())],
                ["a", "b"])


def _shared_counts(sets: list[np.ndarray], sizes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Number of shingles that each set in ``left`` has in common with every set."""
    values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(values, return_inverse=True, return_counts=True)
    common = np.cumsum(count > 1) - 1
    keep = count[column] > 1
    owner, column = owner[keep], common[column[keep]]
    by_column = np.argsort(column, kind="stable")
    owner, column = owner[by_column], column[by_column]
    shared = np.zeros((len(left), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        begin, end = np.searchsorted(column, [first, first + 2048])
        held = np.zeros((len(sets), 2048), np.float32)
        held[owner[begin:end], column[begin:end] - first] = 1
        shared += held[left] @ held.T
    return shared.astype(np.int64)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Class of near-duplicates of every document: ``id, n_shingles, component_id, kept``.

    Two documents are linked when their sets of five-word shingles have a Jaccard similarity of
    0.75 or more.  ``component_id`` is the smallest id that links reach, and ``kept`` marks that
    document.  A text with fewer words is one shingle; a null, empty or blank text is linked with
    nothing and kept.  A row without an id is kept and has no component.  Rows that repeat an id
    count as one document with all their links.  Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("node"), F.col(text_column).alias("text"))
    sketches = written(rows.mapInArrow(_sketch, SKETCH_SCHEMA), "sketches")
    classes = written(sketches.where("node is not null and n_shingles > 0")
                      .groupBy("low", "high").agg(F.min("node").alias("first")), "equal-sets")
    crowd = written(_shared_buckets(sketches, classes), "buckets")
    sets = written(rows.join(crowd.select("node").distinct(), "node", "left_semi")
                   .mapInArrow(_shingle_sets, "node long, shingles binary"), "shingle-sets")

    links = written(_links_to_smallest(crowd, sets), "near-links")
    labels = connected_components(links)
    links = labels.union(_links_between_components(crowd, sets, labels))
    repeated = sketches.groupBy("node").agg(F.min("low"), F.max("low")).where("min(low) < max(low)")
    same_id = (sketches.join(repeated, "node", "left_semi").where("n_shingles > 0")
               .join(classes, ["low", "high"]).select("node", "first"))
    labels = connected_components(links.union(same_id))

    firsts = classes.join(labels, F.col("first") == F.col("node"), "left").select(
        "low", "high", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("node").isNotNull(), F.coalesce("component", "node"))
    return (sketches.join(firsts, ["low", "high"], "left")
            .select(F.col("node").alias(id_column), "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True))))


def _shared_buckets(sketches: DataFrame, classes: DataFrame) -> DataFrame:
    """Members of every bucket that holds two different sets, with the bucket's smallest one."""
    buckets = (sketches.join(classes, ["low", "high"]).where("node = first")
               .select("node", "n_shingles", F.explode("bands").alias("bucket")))
    shared = (buckets.groupBy("bucket").agg(F.min("node").alias("smallest"), F.max("node").alias("largest"))
              .where("smallest < largest").drop("largest"))
    return buckets.join(shared, "bucket")


def _links_to_smallest(crowd: DataFrame, sets: DataFrame) -> DataFrame:
    pairs = crowd.where("node != smallest").select(F.col("smallest").alias("a"), F.col("node").alias("b")).distinct()
    return (pairs.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
            .mapInArrow(_linked_pairs, "a long, b long"))


def _links_between_components(crowd: DataFrame, sets: DataFrame, labels: DataFrame) -> DataFrame:
    placed = crowd.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_buckets = (placed.groupBy("bucket").agg(
        F.min("component").alias("lowest"), F.max("component").alias("highest"), F.count("*").alias("members"),
        F.min_by("component", "node").alias("home"), F.sum("n_shingles").alias("total"))
        .where("members > 2 and lowest < highest")
        .select("bucket", "home", F.ceil(F.col("total") / BLOCK_SHINGLES).alias("blocks")))
    rows = placed.join(open_buckets, "bucket").join(sets, "node").withColumn(
        "block", F.pmod(F.xxhash64("node"), "blocks"))
    member = F.struct("node", "component", "shingles")
    members = rows.groupBy("bucket", "block").agg(F.collect_list(member).alias("members"))
    outsiders = rows.where("component != home").groupBy("bucket", "block").agg(
        F.collect_list(member).alias("outsiders"))
    return (outsiders.drop("block").join(members.drop("block"), "bucket").select("outsiders", "members")
            .mapInArrow(_linked_blocks, "a long, b long").distinct())
