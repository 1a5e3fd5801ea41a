"""Stretches of words that repeat with a fixed period, such as looping or templated text.

A run is a longest stretch of consecutive words in which words a period apart
are identical; it counts from 4 periods and 6 words on, under its smallest
period.  So every word of a run occurs in it at least 4 times.  Texts are split
at all words that occur less often, the pieces are split again by their own
counts, and so on until nothing changes.  Ordinary prose vanishes; only what is
left is scanned for words that recur at the same lag.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kestrel.llm.shingles import string_bytes, text_slices, word_spans

LEAST_PERIODS = 4
LEAST_WORDS = 6


def word_numbers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word of a text that ``word_spans`` has cut: the same for identical bytes only."""
    inside = np.zeros(len(data) + 1, dtype=np.int8)
    inside[starts] += 1
    inside[ends] -= 1
    letters = np.ascontiguousarray(data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)])
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return words.dictionary_encode().indices.to_numpy().astype(np.int64)


def frequent_segments(words: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end position of every segment in which each word occurs often enough for a run.

    ``borders`` are the ``len(texts) + 1`` borders between the texts' words.
    """
    at = np.arange(len(words))
    segment = np.repeat(np.arange(len(borders) - 1), np.diff(borders))
    starts, ends = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while len(at):
        _, which, counts = np.unique(segment * len(words) + words[at], return_inverse=True, return_counts=True)
        rare = counts[which] < LEAST_PERIODS
        unstable = np.bincount(segment, rare)[segment] > 0
        done = np.flatnonzero(~unstable)
        first = done[np.diff(segment[done], prepend=-1) != 0]
        last = done[np.diff(segment[done], append=-1) != 0]
        long_enough = last - first >= LEAST_WORDS - 1
        starts.append(at[first[long_enough]])
        ends.append(at[last[long_enough]] + 1)
        left = np.flatnonzero(unstable & ~rare)
        at, segment = at[left], segment[left]
        segment = np.cumsum((np.diff(at, prepend=-2) > 1) | (np.diff(segment, prepend=-1) != 0)) - 1
    starts, ends = np.concatenate(starts), np.concatenate(ends)
    order = np.argsort(starts)
    return starts[order], ends[order]


def find_runs(words: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``start, length, period`` of all runs of all texts, by start and then period.

    Groups of 1, 2, 4, ... words are compared.  Inside a run, the group of
    ``width`` words next recurs exactly one period later if the period is at
    most ``width``; so each width finds the periods above half of it, and the
    work grows with the words times the logarithm of their number.
    """
    starts, ends = frequent_segments(words, borders)
    sizes = ends - starts
    segment = np.repeat(np.arange(len(starts)), sizes)
    offset = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)  # from a place here to one in ``words``
    n = len(segment)
    place = np.arange(n)
    group, live, width = words[place + offset], place, 1
    found = [np.empty((3, 0), dtype=np.int64)]
    while True:
        live = live[sizes[segment[live]] >= LEAST_PERIODS * (width // 2 + 1)]
        if not len(live):
            break
        _, key = np.unique(group[live], return_inverse=True)
        order = np.argsort(segment[live] * n + key, kind="stable")
        here, key = live[order], (segment[live] * n + key)[order]
        same = key[1:] == key[:-1]
        lag = np.zeros(n, dtype=np.int64)
        lag[here[:-1][same]] = np.diff(here)[same]

        at = np.flatnonzero((lag > width // 2) & (lag <= width))
        new = (np.diff(at, prepend=-2) != 1) | (np.diff(lag[at], prepend=-1) != 0)
        first, last = at[new], at[np.append(new[1:], True)] if len(at) else at
        period = lag[first]
        length = last - first + period + width
        runs = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([first + offset[first], length, period])[:, runs])

        # Groups that never recur are in no run of a longer period.
        number = np.full(n, -1, dtype=np.int64)
        recurs = np.append(same, False) | np.append(False, same)
        number[here[recurs]] = np.append(0, np.cumsum(~same))[recurs]
        live = live[live + width < n]
        live = live[(segment[live] == segment[live + width]) & (number[live] >= 0) & (number[live + width] >= 0)]
        group = number * n
        group[live] += number[live + width]
        width *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, texts: np.ndarray, n_texts: int) -> pa.Array:
    """Each text's words, joined by one space."""
    sizes = ends - starts + 1
    upto = np.cumsum(sizes)
    from_word = np.repeat(starts - upto + sizes, sizes)
    letters = np.append(data, np.uint8(0))[np.arange(len(from_word)) + from_word]
    letters[upto - 1] = 0x20
    last = np.diff(texts, append=-1) != 0  # no space after a text's last word
    keep = np.ones(len(letters), dtype=bool)
    keep[upto[last] - 1] = False
    letters = letters[keep]
    offsets = np.concatenate([[0], np.cumsum(np.bincount(texts, sizes, n_texts).astype(np.int64) - (np.bincount(texts, minlength=n_texts) > 0))])
    return pa.Array.from_buffers(pa.large_string(), n_texts, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(letters))])


def collapse_runs(docs: DataFrame, max_bytes: int = 4 << 20) -> DataFrame:
    """The runs of every document's whole text, and the text without their repeats.

    Returns ``doc_id``, ``runs`` (``start`` as a word number from 0, ``length``
    and ``period``, by start and then period) and ``collapsed``: the words joined
    by single spaces, without those that some run holds after its first period.

    Words are separated by ``[\\x20\\x09-\\x0D]``, and the same when all their
    bytes are.  A NULL, empty or blank text has no runs and an empty ``collapsed``.
    Repeated rows each give a row.  Other columns aren't read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", max_bytes):
            data, borders = string_bytes(batch.column("text"))
            starts, ends, at = word_spans(data, borders)
            run, length, period = find_runs(word_numbers(data, starts, ends), at)
            text = np.searchsorted(at, run, side="right") - 1
            repeats = np.zeros(len(starts) + 1, dtype=np.int64)
            np.add.at(repeats, run + period, 1)
            np.add.at(repeats, run + length, -1)
            kept = np.flatnonzero(np.cumsum(repeats[:-1]) == 0)
            words_of = np.searchsorted(at, kept, side="right") - 1
            values = pa.StructArray.from_arrays([pa.array(run - at[text]), pa.array(length), pa.array(period)], ["start", "length", "period"])
            runs = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)), values)
            collapsed = _joined(data, starts[kept], ends[kept], words_of, len(batch)).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, collapsed], names=["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(scan, schema)
