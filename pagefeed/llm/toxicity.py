"""Toxicity of whole texts: a bidirectional gated recurrent network with attention pooling.

Every word enters the network with word inputs and character inputs: how much more often toxic
training texts contain the word, and its character trigrams, than clean ones do.  The network reads
windows of 32 words that overlap by half, over the whole text, and a text is as toxic as its worst window.
Training is plain numpy: labels belong to texts, so each step learns from the window of each
text that the network finds worst so far.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagefeed.llm import words

WINDOW, STRIDE = 32, 16
HIDDEN = 8
THRESHOLD = 0.7

#: About so many texts are learned from, chosen by a hash of their id.  Labels keep their natural shares, so
#: that a score is a probability and clean texts stay below the threshold.
TRAINING_DOCUMENTS = 4000
#: Bytes of those texts together.  Fewer texts are learned from if they are longer; each is read whole.
TRAINING_BYTES = 64_000_000

CELLS = 1 << 16
#: Texts that are added to either side when frequencies are compared, so that rare words say little.
PRIOR = 4.0
#: Rounds that each look for every text's worst window first, steps in a round, texts in a step.
ROUNDS, STEPS, BATCH, RATE = 8, 50, 128, 0.01

#: ASCII letters as lower case, other ASCII characters as blanks, the rest as it is.
LETTERS = np.where(np.arange(256) < 128, 32, np.arange(256)).astype(np.uint8)
LETTERS[97:123] = LETTERS[65:91] = np.arange(97, 123)


def _cells(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cell of each word, cell of the trigram around each byte, each word's first byte, each text's first word."""
    content, offsets = words.text_bytes(texts)
    content = LETTERS[content]
    plain = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content))
    hashes, first = words.word_hashes(plain)
    around = np.concatenate([[32], content, [32]]).astype(np.uint32)
    trigrams = (around[:-2] * np.uint32(961) + around[1:-1] * np.uint32(31) + around[2:]) * np.uint32(0x9E3779B1)
    begins = words.word_spans(plain)[1]
    return (hashes % np.uint64(CELLS)).astype(np.int64), (trigrams >> np.uint32(16)).astype(np.int64), begins, first


def _inputs(texts: pa.Array, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of every word, with a row of zeros after the last, and each text's first word."""
    cells, trigrams, begins, first = _cells(texts)
    inputs = np.zeros((len(cells) + 1, 3), np.float32)
    if len(cells):
        by_byte = evidence[1][trigrams]
        size = np.diff(np.append(begins, len(trigrams)))
        inputs[:-1, 0] = evidence[0][cells]
        inputs[:-1, 1] = np.add.reduceat(by_byte, begins) / size
        inputs[:-1, 2] = np.maximum.reduceat(by_byte, begins)
    return inputs, first


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word of each place of each window as ``[place, window]`` (the row of zeros beyond a text), and each text's first window."""
    sizes = np.diff(first)
    counts = np.maximum(1, -(-(sizes - STRIDE) // STRIDE))
    starts = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(sizes)), counts)
    begin = first[text] + (np.arange(starts[-1]) - starts[text]) * STRIDE
    places = begin[None, :] + np.arange(WINDOW)[:, None]
    return np.where(places < first[text + 1][None, :], places, first[-1]), starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _recur(gates: np.ndarray, mask: np.ndarray, inner: np.ndarray, order: range, steps: list | None) -> np.ndarray:
    """States of one direction as ``[place, window, unit]``; ``steps`` keeps what the gradient needs."""
    state = np.zeros((gates.shape[1], HIDDEN), np.float32)
    states = np.empty((*gates.shape[:2], HIDDEN), np.float32)
    for at in order:
        own = state @ inner
        open_ = _sigmoid(gates[at, :, :2 * HIDDEN] + own[:, :2 * HIDDEN])
        keep, reset = open_[:, :HIDDEN], open_[:, HIDDEN:]
        new = np.tanh(gates[at, :, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
        if steps is not None:
            steps.append((at, state, keep, reset, new, own[:, 2 * HIDDEN:]))
        state = (new + keep * (state - new)) * mask[at]
        states[at] = state
    return states


def _forward(model: dict, inputs: np.ndarray, places: np.ndarray, steps: list | None = None) -> tuple:
    """Logit of every window, with the states and attention that led to it."""
    mask = (places < len(inputs) - 1).astype(np.float32)[:, :, None]
    used, places = np.unique(places, return_inverse=True) if places.size < len(inputs) else (slice(None), places)
    states = np.concatenate([_recur(
        (inputs[used] @ model[f"in{way}"] + model[f"bias{way}"])[places], mask, model[f"inner{way}"],
        range(WINDOW)[::way], None if steps is None else steps[way > 0]) for way in (1, -1)], axis=2)
    focus = states @ model["focus"] - 1e4 * (1 - mask[:, :, 0])
    focus = np.exp(focus - focus.max(axis=0))
    focus /= focus.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", focus, states)
    return pooled @ model["out"] + model["base"], mask, states, focus, pooled


def _gradient(model: dict, inputs: np.ndarray, places: np.ndarray, labels: np.ndarray) -> dict:
    """Gradient of the mean cross entropy of some windows."""
    steps: list = [[], []]
    logits, mask, states, focus, pooled = _forward(model, inputs, places, steps)
    wrong = ((_sigmoid(logits) - labels) / len(labels)).astype(np.float32)
    back = wrong[:, None] * model["out"]
    tilt = focus * (np.einsum("tnh,nh->tn", states, back) - (pooled * back).sum(axis=1))
    found = {"out": pooled.T @ wrong, "base": wrong.sum(), "focus": np.einsum("tn,tnh->h", tilt, states)}
    toward = focus[:, :, None] * back + tilt[:, :, None] * model["focus"]
    for way, half in ((1, slice(0, HIDDEN)), (-1, slice(HIDDEN, None))):
        inner, carry = model[f"inner{way}"], np.zeros((places.shape[1], HIDDEN), np.float32)
        found |= {f"{name}{way}": np.zeros_like(model[f"{name}{way}"]) for name in ("in", "inner", "bias")}
        for at, state, keep, reset, new, own in reversed(steps[way > 0]):
            carry = (carry + toward[at, :, half]) * mask[at]
            at_new = carry * (1 - keep) * (1 - new * new)
            at_keep = carry * (state - new) * keep * (1 - keep)
            at_reset = at_new * own * reset * (1 - reset)
            outer = np.concatenate([at_keep, at_reset, at_new], axis=1)
            recurrent = np.concatenate([at_keep, at_reset, at_new * reset], axis=1)
            found[f"in{way}"] += inputs[places[at]].T @ outer
            found[f"bias{way}"] += (outer * mask[at]).sum(axis=0)
            found[f"inner{way}"] += state.T @ recurrent
            carry = carry * keep + recurrent @ inner.T
    return found


def _evidence(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Log odds of each word cell and each trigram cell to stand in a toxic text."""
    counts = np.full((2, 2, CELLS), PRIOR)
    for at, toxic in enumerate(labels.astype(int)):
        cells, trigrams, *_ = _cells(texts[at:at + 1])
        counts[0, toxic, np.unique(cells)] += 1
        counts[1, toxic, np.unique(trigrams)] += 1
    totals = np.bincount(labels.astype(int), minlength=2) + 2 * PRIOR
    rates = np.log(counts / totals[None, :, None])
    return (rates[:, 1] - rates[:, 0]).astype(np.float32)


def _unseen_inputs(texts: pa.Array, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inputs of training texts, each half with the evidence of the other, so no text sees its own label."""
    half = len(texts) // 2
    one, first = _inputs(texts[:half], _evidence(texts[half:], labels[half:]))
    other, then = _inputs(texts[half:], _evidence(texts[:half], labels[:half]))
    return np.concatenate([one[:-1], other]), np.concatenate([first, first[-1] + then[1:]])


def _logits(model: dict, inputs: np.ndarray, places: np.ndarray) -> np.ndarray:
    return np.concatenate([_forward(model, inputs, places[:, at:at + 8192])[0] for at in range(0, places.shape[1], 8192)])


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 7) -> dict:
    """Train on texts labelled 0 or 1; without both labels the model gives every text the known share."""
    random = np.random.default_rng(seed)
    model = {"focus": random.normal(0, 0.3, 2 * HIDDEN), "out": random.normal(0, 0.3, 2 * HIDDEN), "base": np.zeros(())}
    for way in (1, -1):
        model |= {f"in{way}": random.normal(0, 0.3, (3, 3 * HIDDEN)), f"bias{way}": np.zeros(3 * HIDDEN),
                  f"inner{way}": random.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))}
    model = {name: value.astype(np.float32) for name, value in model.items()}
    evidence = _evidence(texts, labels)
    if len(np.unique(labels)) < 2:
        model |= {"out": model["out"] * 0, "base": np.float32(4.0 if len(labels) and labels[0] else -4.0)}
        return model | {"evidence": evidence}
    inputs, first = _unseen_inputs(texts, labels)
    places, starts = _windows(first)
    means = {name: (np.zeros_like(value), np.zeros_like(value)) for name, value in model.items()}
    for step in range(ROUNDS * STEPS):
        if step % STEPS == 0:
            logits = _logits(model, inputs, places)
            worst = np.array([begin + logits[begin:end].argmax() for begin, end in zip(starts[:-1], starts[1:])])
        chosen = random.integers(0, len(labels), BATCH)
        for name, change in _gradient(model, inputs, places[:, worst[chosen]], labels[chosen]).items():
            mean, square = means[name]
            mean, square = 0.9 * mean + 0.1 * change, 0.99 * square + 0.01 * change * change
            means[name] = mean, square
            model[name] = (model[name] - RATE * (mean / (1 - 0.9 ** (step + 1))) / (
                np.sqrt(square / (1 - 0.99 ** (step + 1))) + 1e-6)).astype(np.float32)
    return model | {"evidence": evidence}


def score_texts(texts: pa.Array, model: dict) -> np.ndarray:
    """Score of every whole text, from 0 to 1; an empty one gets that of a window without words."""
    inputs, first = _inputs(texts, model["evidence"])
    places, starts = _windows(first)
    logits = _logits(model, inputs, places)
    return _sigmoid(np.maximum.reduceat(logits, starts[:-1]).astype(np.float64))


def place_in_sample(column: str) -> Column:
    """A fixed place from 0 to 1 for every value, so that any share of the values can be chosen, however small."""
    hashed = F.xxhash64(column)
    return (F.pmod(hashed, F.lit(1 << 20)) + F.pmod(F.shiftright(hashed, 20), F.lit(1 << 32)) / (1 << 32)) / (1 << 20)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic") -> Broadcast:
    """Fit the network on labelled documents and broadcast it.

    At most about ``TRAINING_DOCUMENTS`` texts with ``TRAINING_BYTES`` are read; that bounds the training, not
    what is scored.  Rows without a label or a text teach nothing.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("label")).where(
        "id is not null and label in (0, 1)")
    share = min(1.0, TRAINING_DOCUMENTS / max(1, known.count()))
    sample = known.withColumn("place", place_in_sample("id")).where(F.col("place") < share)
    chosen = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text is not null").join(sample, "id")
    size = chosen.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = chosen.where(F.col("place") < share * min(1.0, TRAINING_BYTES / max(1, size))).select(
        "id", "text", "label").toArrow().sort_by([("id", "ascending"), ("text", "ascending")])
    texts = rows.column("text").combine_chunks() if rows.num_rows else pa.array([], pa.string())
    return docs.sparkSession.sparkContext.broadcast(fit(texts, rows.column("label").to_numpy().astype(np.float32)))


def _score(batches: Iterator[pa.RecordBatch], model: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.text_slices(batch, "text", 1 << 19):
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(score_texts(part.column("text"), model.value))], ["id", "score"])


def _clean(batches: Iterator[pa.RecordBatch], model: Broadcast, text_column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.text_slices(batch, text_column, 1 << 19):
            yield part.filter(pa.array(score_texts(part.column(text_column), model.value) < THRESHOLD))


def score(docs: DataFrame, model: Broadcast, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, score`` of every row; null, empty and wordless texts are scored as a window without words."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(partial(_score, model=model), f"id {kind}, score double").withColumnRenamed("id", id_column)


def drop_toxic(docs: DataFrame, model: Broadcast, text_column: str = "text") -> DataFrame:
    """The rows that score below ``THRESHOLD``, with all their columns."""
    return docs.mapInArrow(partial(_clean, model=model, text_column=text_column), docs.schema)
