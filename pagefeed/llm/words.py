"""Word and shingle hashes of whole texts, computed with numpy over Arrow string buffers.

A word is a run of bytes outside ``[\\x20\\x09-\\x0D]``; A-Z count as a-z.  Hashes are 64 bits wide
and do not depend on the process, the batch or the partition a text is read in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Odd multipliers: of the polynomial over a word's bytes, with its inverse modulo 2**64, and of
#: the polynomial over a shingle's words.
BYTE_BASE = 0x9E3779B97F4A7C15
BYTE_INVERSE = pow(BYTE_BASE, -1, 1 << 64)
WORD_BASE = 0xD6E8FEB86659FD93

#: Bytes hashed at once, so that temporary arrays stay small whatever a text's length.
PIECE_BYTES = 1 << 19


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers, dtype=np.uint64)


_CACHE: dict[str, np.ndarray] = {}


def _byte_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _CACHE or len(_CACHE["up"]) < count:
        size = max(count, PIECE_BYTES + 1)
        _CACHE["up"], _CACHE["down"] = _powers(BYTE_BASE, size), _powers(BYTE_INVERSE, size)
    return _CACHE["up"], _CACHE["down"]


def text_slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``max_bytes`` of text; a longer text stands alone."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), batch.num_rows)
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts (one more at the end)."""
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, starts, data = texts.buffers()
    if not len(texts) or starts is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(starts, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    content = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data else np.zeros(0, np.uint8)
    return content, offsets - offsets[0]


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts, start and end of every word in them, and each text's first word."""
    content, offsets = text_bytes(texts)
    inside = ~SPACE[content]
    first, last = np.empty_like(inside), np.empty_like(inside)
    if len(inside):
        first[0], first[1:] = True, ~inside[:-1]
        last[-1], last[:-1] = True, ~inside[1:]
        held = offsets[:-1][np.diff(offsets) > 0]
        first[held], last[held - 1] = True, True
    begins = np.flatnonzero(inside & first)
    return content, begins, np.flatnonzero(inside & last) + 1, np.searchsorted(begins, offsets)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word of every text in order, and each text's first word (one more at the end)."""
    content, begins, ends, offsets = word_spans(texts)
    hashes = np.empty(len(begins), np.uint64)
    done = 0
    while done < len(begins):
        origin = begins[done]
        until = max(done + 1, int(np.searchsorted(ends, origin + PIECE_BYTES, side="right")))
        up, down = _byte_powers(int(ends[until - 1] - origin) + 1)
        piece = LOWER[content[origin:ends[until - 1]]].astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(piece * up[:len(piece)], out=sums[1:])
        start, end = begins[done:until] - origin, ends[done:until] - origin
        hashes[done:until] = mix((sums[end] - sums[start]) * down[start])
        done = until
    return hashes, offsets


def shingle_hashes(hashes: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` words of each text, in order, and each text's first one.

    A text with fewer words has one shingle, its whole sequence; a text without words has none.
    """
    counts = np.diff(offsets)
    sizes = np.where(counts >= width, counts - width + 1, (counts > 0).astype(np.int64))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    powers = _powers(WORD_BASE, width + 1)
    rolled = np.zeros(len(hashes), np.uint64)
    for step in range(min(width, len(hashes))):
        rolled[:len(hashes) - step] += hashes[step:] * powers[step]
    at = np.arange(starts[-1]) + np.repeat(offsets[:-1] - starts[:-1], sizes)
    values = rolled[at]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        total = counts[short].astype(np.uint64) * powers[width]
        for step in range(width - 1):
            held = counts[short] > step
            total[held] += hashes[offsets[short[held]] + step] * powers[step]
        values[starts[short]] = total
    return mix(values), starts


def distinct_per_text(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's values sorted and without repeats."""
    values = values.copy()
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[begin:end].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[offsets[:-1][np.diff(offsets) > 0]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[offsets]
