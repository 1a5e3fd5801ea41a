"""Word shingles of whole texts as 64-bit fingerprints, a batch at a time.

A word is a maximal run of bytes other than ``[\\x20\\x09-\\x0D]``, with A-Z
lower-cased.  The functions work on one Arrow string array and touch every
byte of it a fixed number of times, whatever the lengths of its texts.
Equal words and shingles always get equal fingerprints; different ones
collide with a chance of about ``2**-58`` for each compared pair.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
U64 = np.uint64
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_BYTE_IS_SPACE = np.zeros(256, dtype=bool)
_BYTE_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = mix(_LOWER.astype(U64) * U64(2) + U64(1)) | U64(1)
_PLACE = mix(np.arange(1, SHINGLE_WORDS + 2, dtype=U64)) | U64(1)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``max_bytes`` of text, or of one longer text."""
    for batch in batches:
        _, borders = string_bytes(batch.column(column))
        at = 0
        while at < len(batch):
            end = int(np.searchsorted(borders, borders[at] + max_bytes, side="right")) - 1
            end = min(max(end, at + 1), len(batch))
            yield batch.slice(at, end - at)
            at = end


def string_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the ``len + 1`` borders between them; NULL is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return np.empty(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, borders, data = texts.buffers()
    borders = np.frombuffer(borders, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    return data[borders[0] : borders[-1]], borders - borders[0]


def word_spans(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end byte, and the ``len(texts) + 1`` borders of every text's words."""
    in_word = ~_BYTE_IS_SPACE[data]
    first, last = in_word.copy(), in_word.copy()
    first[1:] &= ~in_word[:-1]
    last[:-1] &= ~in_word[1:]
    cuts = borders[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = in_word[cuts]
    last[cuts - 1] = in_word[cuts - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, borders)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=U64)
    out[:1] = 1
    return np.multiply.accumulate(out, out=out)


def word_fingerprints(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A fingerprint for each word from running sums over the bytes."""
    sums = np.zeros(len(data) + 1, dtype=U64)
    np.cumsum(_BYTE_VALUE[data] * _powers(_BASE, len(data)), out=sums[1:])
    shift = _powers(pow(_BASE, -1, 1 << 64), len(data))[starts]
    return mix((sums[ends] - sums[starts]) * shift + (ends - starts).astype(U64))


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle fingerprints of every text.

    A text of fewer than ``width`` words has one shingle, its whole word
    sequence; a text without words (or NULL) has none.
    """
    data, borders = string_bytes(texts)
    starts, ends, at = word_spans(data, borders)
    words = word_fingerprints(data, starts, ends)
    place = _PLACE if width == SHINGLE_WORDS else mix(np.arange(1, width + 2, dtype=U64)) | U64(1)
    full = np.zeros(max(0, len(words) - width + 1), dtype=U64)
    for k in range(width):
        full += words[k : k + len(full)] * place[k]
    full = mix(full)
    sets = []
    for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
        if b - a >= width:
            sets.append(np.unique(full[a : b - width + 1]))
        elif b > a:
            parts = np.append(words[a:b], U64(b - a)) * np.append(place[: b - a], place[width])
            sets.append(mix(parts.sum(keepdims=True, dtype=U64)))
        else:
            sets.append(np.empty(0, dtype=U64))
    return sets
