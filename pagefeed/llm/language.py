"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagefeed.llm import words

#: Characters of the longest n-gram, and cells that n-grams are hashed to.
LONGEST = 3
CELL_BITS = 15

#: About so many different texts of each language are learned from, chosen by their hash.
TRAINING_DOCUMENTS = 4000

UNKNOWN = "und"


def _cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash cell of every n-gram as ``[n, position]``, and where each text begins and ends."""
    content, offsets = words.text_bytes(texts)
    raw = content.tobytes()
    strings = [raw[a:b].decode("utf-8", "replace").lower() for a, b in zip(offsets[:-1], offsets[1:])]
    points = np.frombuffer(("  ".join(strings) + "  ").encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(x) for x in strings], np.int64)
    begins = np.concatenate([[0], np.cumsum(sizes + 2)])[:-1]
    cells = np.empty((LONGEST, len(points)), np.uint32)
    rolled = np.zeros(len(points), np.uint32)
    for length in range(LONGEST):
        rolled = rolled * np.uint32(0x01000193)
        rolled[:len(points) - length] += points[length:] + np.uint32(1)
        cells[length] = ((rolled + np.uint32(length)) * np.uint32(0x9E3779B1)) >> np.uint32(32 - CELL_BITS)
    return cells, begins, begins + sizes


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """N-grams of a partition's texts, counted by language and cell."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in words.text_slices(batch, "text", 1 << 19):
            cells, begins, ends = _cells(part.column("text"))
            for lang, begin, end in zip(part.column("lang").to_pylist(), begins, ends):
                held = counts.setdefault(lang, np.zeros(1 << CELL_BITS, np.int64))
                held += np.bincount(cells[:, begin:end].ravel(), minlength=1 << CELL_BITS)
    for lang, held in counts.items():
        cell = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(cell)), pa.array(cell), pa.array(held[cell])], ["lang", "cell", "n"])


def train(labelled: DataFrame, lang_column: str = "lang", text_column: str = "text") -> tuple[list[str], np.ndarray]:
    """Languages, and the log probability of every cell in each, from rows with text and language.

    At most about ``TRAINING_DOCUMENTS`` different texts of a language are read, each once however many
    copies it has; that bounds the training, not what is scored.  Priors are equal.  Rows without text or language are left out.
    """
    rows = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where(
        "lang is not null and text is not null").withColumn("hash", F.xxhash64("text"))
    known = {row["lang"]: row["n"] for row in rows.groupBy("lang").agg(F.approx_count_distinct("hash").alias("n")).collect()}
    langs = sorted(known)
    matrix = np.ones((1 << CELL_BITS, len(langs)))
    if langs:
        share = F.element_at(F.create_map(*[x for lang in langs for x in (
            F.lit(lang), F.lit(min(1.0, TRAINING_DOCUMENTS / max(1, known[lang]))))]), F.col("lang"))
        sample = rows.where(F.pmod("hash", F.lit(1 << 20)) < share * (1 << 20)).groupBy("lang", "hash").agg(
            F.first("text").alias("text"))
        counts = sample.mapInArrow(_count_cells, "lang string, cell long, n long").groupBy("lang", "cell").agg(
            F.sum("n").alias("n")).toArrow()
        column = {lang: at for at, lang in enumerate(langs)}
        at = np.array([column[lang] for lang in counts.column("lang").to_pylist()], np.int64)
        np.add.at(matrix, (counts.column("cell").to_numpy(), at), counts.column("n").to_numpy())
    return langs, np.log(matrix / matrix.sum(axis=0)).astype(np.float32)


def _score(batches: Iterator[pa.RecordBatch], langs: list[str], model: Broadcast) -> Iterator[pa.RecordBatch]:
    matrix = model.value
    for batch in batches:
        for part in words.text_slices(batch, "text", 1 << 19):
            cells, begins, ends = _cells(part.column("text"))
            sums = np.zeros((cells.shape[1] + 1, len(langs)))
            np.cumsum(sum(matrix[row] for row in cells), axis=0, dtype=np.float64, out=sums[1:])
            totals = sums[ends] - sums[begins]
            odds = np.exp(totals - totals.max(axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([langs[at] for at in totals.argmax(axis=1)]),
                 pa.array(odds.max(axis=1) / odds.sum(axis=1))], ["id", "lang_pred", "score"])


def identify(docs: DataFrame, langs: list[str], matrix: np.ndarray, id_column: str = "doc_id",
             text_column: str = "text") -> DataFrame:
    """The likeliest language of every whole text and its probability: ``id, lang_pred, score``.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if no
    language was learned.  Ties go to the first language by name.  Every input row is returned.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(langs))
    kind = docs.schema[id_column].dataType.simpleString()
    model = docs.sparkSession.sparkContext.broadcast(matrix)
    schema = f"id {kind}, lang_pred string, score double"
    scored = rows.where(lettered).mapInArrow(partial(_score, langs=langs, model=model), schema)
    rest = rows.where(~lettered).select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return scored.union(rest).withColumnRenamed("id", id_column)
