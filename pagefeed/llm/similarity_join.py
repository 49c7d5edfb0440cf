"""Exact set-similarity join of whole texts by adaptive multi-match prefixes.

A document is its set of five-word shingles.  All shingles have one order, the rarest first.  Of a set with n
shingles, at most n - ceil(0.8 n) are missing from a similar one, so two similar sets share at least m shingles within the
first n - ceil(0.8 n) + m of each.  Every set picks its own m: a longer prefix meets more sets, but a set has to
be met m times before it is a candidate.  Two sets that picked different numbers have to share the smaller one.

How the work stays small:

* a first look at the prefixes in the order of hashes, before frequencies are known, sets aside all documents
  without enough shingles in common with others, so that only the rest is counted and compared in full;
* documents with equal sets are compared once, as one;
* in a group of similar sets each is first compared with one common member, at first the one with the fewest rare
  shingles: copies with changes of their own are often similar to their original and not to each other.  All pairs of
  candidates are looked at only between sets that are still in different groups after that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pagefeed import session
from pagefeed.llm import words
from pagefeed.llm.components import connected_components
from pagefeed.llm.storage import written

#: Words in a shingle, and the least similarity of linked sets in hundredths.
SHINGLE_WORDS, SIMILARITY = 5, 80

#: The first look asks for one common shingle and one more for so many shingles of the set.
FIRST_LOOK = 16

#: Prefix shingles that a task combines before it sends them on, so that a common one is sent once and not once a text.
COMBINED = 4_000_000

#: Cost of verifying a candidate, for each of its shingles, in list entries read.
VERIFY_COST = 0.05

#: 64-bit words in the bitmap of a set, where every shingle flips one bit.  Two bitmaps differ in no more bits than their
#: sets in shingles.
BITMAP_WORDS = 8

#: Rows of ids or pairs that may be broadcast; beyond, the join shuffles both sides.
BROADCAST_ROWS = 2_000_000

#: Rounds that compare sets with one common member before all pairs between groups are looked at.
ROUNDS = 2

SKETCH_SCHEMA = "doc long, set long, n_shingles long"
LOOK_SCHEMA = "token long, set long, credit int"
SET_SCHEMA = "set long, tokens array<long>, bits array<long>"
PREFIX_SCHEMA = "set long, n int, matches int, token long, rest int"


def missing(sizes: np.ndarray) -> np.ndarray:
    """How many shingles of a set a similar one may lack."""
    return sizes - -(-sizes * SIMILARITY // 100)


def _sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order, end to end; each text's first one; and a fingerprint of each set."""
    shingles, offsets = words.distinct_per_text(*words.shingle_hashes(*words.word_hashes(texts), SHINGLE_WORDS))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(shingles + np.uint64(1)))])
    return shingles, offsets, words.mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.text_slices(batch, "text"):
            _, offsets, prints = _sets(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), pa.array(prints), pa.array(np.diff(offsets))], ["doc", "set", "n_shingles"])


def _first_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Prefix shingles in the order of their hashes.

    A shingle that several sets of a task hold is sent once, without a set, and those sets get their credit at once.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        for part in words.text_slices(batch, "text"):
            shingles, offsets, prints = _sets(part.column("text"))
            sizes = np.diff(offsets)
            lengths = np.minimum(sizes, missing(sizes) + 1 + sizes // FIRST_LOOK)
            rank = np.arange(len(shingles)) - np.repeat(offsets[:-1], sizes)
            chosen = rank < np.repeat(lengths, sizes)
            held.append((shingles[chosen].view(np.int64), np.repeat(prints, lengths)))
            if sum(len(tokens) for tokens, _ in held) >= COMBINED:
                yield from _combined(held)
                held = []
    if held:
        yield from _combined(held)


def _combined(held: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    tokens, sets = (np.concatenate(x) for x in zip(*held))
    order = np.lexsort([sets, tokens])
    tokens, sets = tokens[order], sets[order]
    new = np.ones(len(tokens), bool)
    new[1:] = (tokens[1:] != tokens[:-1]) | (sets[1:] != sets[:-1])
    tokens, sets = tokens[new], sets[new]
    first = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])) if len(tokens) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(tokens)))
    credited, credits = np.unique(sets[np.repeat(counts > 1, counts)], return_counts=True)
    for begin in range(0, len(first), 1 << 16):
        part = slice(begin, begin + (1 << 16))
        yield _look_rows(tokens[first[part]], pa.array(sets[first[part]], mask=counts[part] > 1), np.zeros(len(first[part])))
    yield _look_rows(credited, pa.array(credited), credits)


def _look_rows(tokens: np.ndarray, sets: pa.Array, credits: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(tokens), sets, pa.array(credits.astype(np.int32))], ["token", "set", "credit"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.text_slices(batch, "text"):
            shingles, offsets, prints = _sets(part.column("text"))
            tokens = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(prints), tokens, _bitmaps(shingles, offsets)], ["set", "tokens", "bits"])


def _bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> pa.Array:
    size, texts = 64 * BITMAP_WORDS, len(offsets) - 1
    place = (shingles % np.uint64(size)).astype(np.int64) + size * np.repeat(np.arange(texts), np.diff(offsets))
    flipped = np.packbits(np.bincount(place, minlength=size * texts) % 2 == 1).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, len(flipped) + 1, BITMAP_WORDS, dtype=np.int32)), pa.array(flipped))


def choose_matches(size: int, counts: np.ndarray) -> int:
    """The number of common prefix shingles that is cheapest to ask of partners; 0 if there can be none.

    ``counts`` are the frequencies of the set's shared shingles, the rarest first.  Shingles that no other set
    has come before them in the prefix and cost nothing.  A set with too many of those has no partner.
    The cost is that of partners of the same size, which most are.
    """
    alone = size - len(counts)
    spare = int(missing(np.int64(size))) - alone
    if spare < 0:
        return 0
    asked = np.arange(1, len(counts) - spare + 1)
    length = np.maximum(size * (100 - SIMILARITY) // (100 + SIMILARITY) - alone + asked, 0)
    met = np.concatenate([[0.0], np.cumsum(counts, dtype=np.float64)])[length]
    return int(np.argmin(met + met / asked * size * VERIFY_COST)) + 1


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, size, shared in zip(batch.column("set").to_pylist(), batch.column("n").to_pylist(), batch.column("shared")):
            counts, tokens = (shared.values.field(x).to_numpy() for x in ("count", "token"))
            order = np.lexsort([tokens, counts])
            matches = choose_matches(size, counts[order])
            if matches:
                alone = size - len(counts)
                chosen = tokens[order[:int(missing(np.int64(size))) - alone + matches]]
                rest = size - alone - np.arange(len(chosen))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(chosen), key)), *[pa.array(np.full(len(chosen), x, np.int32)) for x in (size, matches)],
                     pa.array(chosen), pa.array(rest.astype(np.int32))], ["set", "n", "matches", "token", "rest"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("tokens_a"), batch.column("tokens_b")):
            one, other = (x.values.to_numpy().view(np.uint64) for x in (one, other))
            shared = np.count_nonzero(other[np.minimum(np.searchsorted(other, one), len(other) - 1)] == one)
            keep.append(bool(100 * shared >= SIMILARITY * (len(one) + len(other) - shared)))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group of similar documents of every row: ``id, n_shingles, component_id``.

    Two documents are linked when the Jaccard similarity of their sets of five-word shingles is 0.8 or more; a
    text with fewer words is one shingle.  ``component_id`` is the smallest id that links reach.  No link is lost.
    A null, empty or blank text has an empty set and is linked with nothing.  Very long texts are compared
    whole.  Repeated rows are each returned, rows that repeat an id have all links of that id, and a row without an id
    has no component.  Other columns are ignored.  Sets are told apart by 64 bits, which mistakes about three
    pairs among ten billion different texts.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).alias("text"))
    sketches = written(rows.mapInArrow(_sketch, SKETCH_SCHEMA), "set-sketches")
    named = sketches.where("doc is not null and n_shingles > 0")
    sets = written(_compared_sets(rows, named), "compared-sets")
    links = _links(sets)
    same_id = named.groupBy("doc").agg(F.min("set").alias("a"), F.max("set").alias("b")).where("a < b").select("doc")
    doubled = named.join(same_id, "doc").join(named.groupBy("doc").agg(F.min("set").alias("least")), "doc").select("set", "least")
    groups = connected_components(links.union(doubled)).toDF("set", "group")

    firsts = named.groupBy("set").agg(F.min("doc").alias("first"))
    grouped = firsts.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    smallest = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    components = written(grouped.join(smallest, "group").select("set", "component_id"), "set-components")
    component = F.when(F.col("doc").isNotNull(), F.coalesce("component_id", "doc"))
    linked = F.when(F.col("n_shingles") > 0, F.col("set"))
    return (sketches.withColumn("set", linked).join(components, "set", "left")
            .select(F.col("doc").alias(id_column), "n_shingles", component.alias("component_id")))


def _compared_sets(rows: DataFrame, named: DataFrame) -> DataFrame:
    """One full set for each that may have a partner, by its number of prefix shingles that other sets hold too."""
    look = rows.where("doc is not null and text is not null").mapInArrow(_first_look, LOOK_SCHEMA)
    token = Window.partitionBy("token")
    plain = F.when(F.col("credit") == 0, 1)
    met = look.withColumns({"senders": F.count(plain).over(token)}).select("set", F.when(
        F.col("credit") > 0, F.col("credit")).when(F.col("senders") > 1, 1).otherwise(0).alias("credit"))
    credits = met.where("set is not null and credit > 0").groupBy("set").agg(F.sum("credit").alias("credit"))
    asked = 1 + F.floor(F.col("n_shingles") * SIMILARITY / (100 * FIRST_LOOK))  # what the smallest partner asks for
    carriers = written(named.groupBy("set").agg(F.min("doc").alias("doc"), F.first("n_shingles").alias("n_shingles"))
                       .join(credits, "set").where(F.col("credit") >= asked).select("doc"), "set-carriers")
    carriers = session.broadcast_if_bounded(carriers, BROADCAST_ROWS)
    return rows.join(carriers, "doc", "left_semi").select("text").mapInArrow(_full_sets, SET_SCHEMA)


def _links(sets: DataFrame) -> DataFrame:
    """Links that connect all similar sets."""
    held = sets.select("set", F.size("tokens").alias("n"), F.explode("tokens").alias("token"))
    counts = held.groupBy("token").agg(F.count("*").cast("int").alias("count")).where("count > 1")
    shared = held.join(counts, "token").groupBy("set", "n").agg(F.collect_list(F.struct("count", "token")).alias("shared"))
    prefixes = written(shared.mapInArrow(_prefixes, PREFIX_SCHEMA).distinct(), "set-prefixes")

    groups = sets.sparkSession.createDataFrame([], "set long, group long")
    for turn in range(ROUNDS):
        found = _verified(_pairs_with_one(_between_groups(prefixes, groups), turn), sets)
        groups = connected_components(groups.union(found)).toDF("set", "group")
    entries = _between_groups(prefixes, groups).join(sets.select("set", "bits"), "set")
    return groups.union(_verified(_candidates(entries), sets))


def _between_groups(prefixes: DataFrame, groups: DataFrame) -> DataFrame:
    """Prefix entries of shingles that sets of different groups share, with each set's group."""
    placed = prefixes.join(groups, "set", "left").withColumn("group", F.coalesce("group", "set"))
    split = placed.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("token")
    return placed.join(split, "token")


def _pairs_with_one(entries: DataFrame, turn: int) -> DataFrame:
    """Each set with the one common member that it meets most often; another member is common in each turn.

    In the first turn it is the member with the greatest share of shingles no rarer than the one in common.
    """
    order = F.xxhash64("set", F.lit(turn)) if turn else F.struct(-F.col("rest") / F.col("n"), "set")
    member = entries.groupBy("token").agg(F.min_by(F.struct("set", "group", "n"), order).alias("one"))
    near = f"group != one.group and 100 * least(n, one.n) >= {SIMILARITY} * greatest(n, one.n)"
    met = (entries.join(member, "token").where(near)
           .groupBy(F.col("set").alias("a"), F.col("one.set").alias("b")).agg(F.count("*").alias("met")))
    return met.groupBy("a").agg(F.max_by("b", F.struct("met", "b")).alias("b"))


def _candidates(entries: DataFrame) -> DataFrame:
    """Pairs of sets of different groups that share as many prefix shingles as either asks for.

    Of those first common shingles, each leaves enough of both sets (``rest``, itself included) for the pair to be similar,
    and the bitmaps of both sets differ in few enough bits.
    """
    one, other = (entries.select("token", *[F.col(x).alias(f"{x}_{side}") for x in ("set", "group", "n", "matches", "rest", "bits")])
                  for side in "ab")
    enough = (f"{100 + SIMILARITY} * (least(rest_a, rest_b) + least(matches_a, matches_b) - 1) >= {SIMILARITY} * (n_a + n_b)")
    apart = " + ".join(f"bit_count(bits_a[{word}] ^ bits_b[{word}])" for word in range(BITMAP_WORDS))
    near = f"{100 + SIMILARITY} * ({apart}) <= {100 - SIMILARITY} * (n_a + n_b)"
    return (one.join(other, "token").where(f"set_a < set_b and group_a != group_b and {enough} and {near}")
            .groupBy(F.col("set_a").alias("a"), F.col("set_b").alias("b"))
            .agg(F.count("*").alias("met"), F.first(F.least("matches_a", "matches_b")).alias("asked"))
            .where("met >= asked").select("a", "b"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    pairs = session.broadcast_if_bounded(written(pairs, "set-pairs"), BROADCAST_ROWS)
    one, other = (sets.select(F.col("set").alias(side), F.col("tokens").alias(f"tokens_{side}")) for side in "ab")
    return one.join(pairs, "a").join(other, "b").select("a", "b", "tokens_a", "tokens_b").mapInArrow(_similar, "a long, b long")
