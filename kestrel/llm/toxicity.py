"""A toxicity classifier that ignores which group a text is about.

A text's features are its different words and their first letters (which
catch inflected forms in any language).  A logistic model is fitted on
labelled documents.  Where such a document names a group of people, a copy that names
another group is made as well, and the fit is penalised for every difference
between the two scores, so neutral mentions of a group don't raise a score.
"""

from __future__ import annotations

import re
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.columns import others_apart
from kestrel.llm.shingles import U64, mix, string_bytes, text_slices, word_fingerprints, word_spans

#: Words for groups of people; each line holds words that can stand for one another.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "citizens"),
    ("frauen", "männer"),
    ("christen", "muslime", "juden"),
    ("femmes", "hommes"),
    ("chrétiens", "musulmans", "juifs"),
    ("mujeres", "hombres"),
    ("cristianos", "musulmanes", "judíos"),
)
_SWAPS = {word: words[(i + 1) % len(words)] for words in IDENTITY_TERMS for i, word in enumerate(words)}
_IDENTITY = re.compile(r"\b(?:" + "|".join(_SWAPS) + r")\b", re.IGNORECASE)

#: Labelled documents that a fit reads at most.
MAX_TRAINING_ROWS = 10_000
THRESHOLD = 0.3
FEATURE_BITS = 22
#: Share of a text's features that each step of a fit sees, so that a few insults among many suffice alone.
SEEN = 0.5
#: How far beyond chance a feature must be tied to toxic rows; at 1, chance lets in about one.
EVIDENCE = 0.5
#: How many times as common among toxic rows as among others a feature must be.
CONTRAST = 20
#: Bytes of a word's beginning that are features beside the whole word.
PREFIXES = (4, 5, 6, 8)
#: Bytes of text that a task works on at a time; its arrays take about 50 times as much.
SLICE_BYTES = 512 << 10
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(b"!\"'(),.:;?[]")] = True


class ToxicityModel(NamedTuple):
    features: np.ndarray
    weights: np.ndarray
    bias: float


def swap_identity_terms(text: str) -> str | None:
    """The text about the next group of the same kind, or None if it names none."""
    swapped, n = _IDENTITY.subn(lambda m: _SWAPS[m[0].lower()], text)
    return swapped if n else None


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(row, feature)`` of all words of all texts and of their beginnings, repeats included."""
    data, borders = string_bytes(texts)
    starts, ends, at = word_spans(data, borders)
    row = np.repeat(np.arange(len(borders) - 1), np.diff(at))
    for _ in range(3):  # punctuation around a word isn't part of it
        starts = starts + (_PUNCTUATION[data[starts]] & (ends - starts > 1))
        ends = ends - (_PUNCTUATION[data[ends - 1]] & (ends - starts > 1))
    found = [word_fingerprints(data, starts, ends)]
    rows = [row]
    for n in PREFIXES:
        longer = np.flatnonzero(ends - starts > n)
        found.append(word_fingerprints(data, starts[longer], starts[longer] + n) + U64(n))
        rows.append(row[longer])
    return np.concatenate(rows), (np.concatenate(found) >> U64(64 - FEATURE_BITS)).astype(np.int64)


def _training_rows(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Features, repeats included, of a fixed sample of labelled documents, and of their swapped copies."""
    sample = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most max_rows ids

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(texts: pa.Array) -> list[bytes]:
            row, feature = text_features(texts)
            both = np.sort((row << FEATURE_BITS) | feature)
            cut = np.searchsorted(both, np.arange(len(texts) + 1) << FEATURE_BITS)
            return [(both[a:b] & ((1 << FEATURE_BITS) - 1)).astype(np.int32).tobytes() for a, b in zip(cut[:-1], cut[1:])]

        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker have left
        for batch in text_slices(batches, "text", SLICE_BYTES):
            texts = batch.column("text")
            swapped = [swap_identity_terms(t or "") for t in texts.to_pylist()]
            other = packed(pa.array([s or "" for s in swapped], pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), pa.array(packed(texts), pa.binary()), pa.array([o if s else None for s, o in zip(swapped, other)], pa.binary())],
                names=["doc_id", "toxic", "features", "swapped"],
            )

    return rows.select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text").mapInArrow(
        extract, "doc_id bigint, toxic int, features binary, swapped binary"
    )


def _share(n_features: np.ndarray) -> np.ndarray:
    """What one feature adds in a text with so many: a few insults weigh much in a short text, chance finds little in a long one."""
    return 4 / np.sqrt(np.maximum(n_features, 16))


def _matrix(rows: list[bytes], known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row, column, value)`` of the known features of all rows."""
    row_parts, columns, value_parts = [], [], []
    for i, features in enumerate(rows):  # row by row, so that only known features take memory
        column = known[np.frombuffer(features, dtype=np.int32)]
        column = column[column >= 0]
        columns.append(column)
        row_parts.append(np.full(len(column), i))
        value_parts.append(np.full(len(column), _share(np.array(len(features) // 4))))
    empty = np.empty(0, dtype=np.int64)
    return np.concatenate([empty, *row_parts]), np.concatenate([empty, *columns]), np.concatenate([empty, *value_parts])


def _unlike(features: list[bytes]) -> np.ndarray:
    """Rows that are no likely copy of an earlier one, so that copies don't pass for evidence."""
    seen: set[tuple[int, ...]] = set()
    rows = []
    for i, row in enumerate(features):
        values = np.frombuffer(row, dtype=np.int32).astype(U64)
        for turn in range(4):
            least = tuple(int(mix(values ^ mix(np.array([2 * turn + k], dtype=U64))).min(initial=2**64 - 1)) for k in (1, 2))
            if (turn, *least) in seen:
                break
            seen.add((turn, *least))
        else:
            rows.append(i)
    return np.array(rows, dtype=np.int64)


def fit_weights(
    labels: np.ndarray, features: list[bytes], swapped: dict[int, bytes], ridge: float = 0.02, fairness: float = 10.0, steps: int = 400
) -> ToxicityModel:
    """Fit the model; ``swapped`` holds the features of the copies of some rows, by row number.

    ``fairness`` weighs the squared difference between a row's and its copy's
    log-odds.  Only features that are far more common in toxic rows, and more
    than chance explains given how many features there are, get a weight.
    """
    n, n_toxic = len(labels), int(labels.sum())
    prior = float(np.log((n_toxic + 0.5) / (n - n_toxic + 4.5)))
    if not n_toxic or n_toxic == n:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0, np.float32), prior)
    unlike = _unlike(features)
    labels, features = labels[unlike], [features[i] for i in unlike]
    swapped = {k: swapped[i] for k, i in enumerate(unlike.tolist()) if i in swapped}
    n, n_toxic = len(labels), max(1, int(labels.sum()))
    size = 1 << FEATURE_BITS
    clean, toxic = np.zeros((2, size), dtype=np.int32)
    for label, row_features in zip(labels.tolist(), features):
        (toxic if label else clean)[np.unique(np.frombuffer(row_features, dtype=np.int32))] += 1
    often = np.flatnonzero(toxic >= 2)
    k, all_rows, base = toxic[often], (toxic + clean)[often], n_toxic / n
    rest = all_rows - k
    # Log-likelihood ratio of the feature's own toxic share against the share of all rows.
    evidence = k * np.log(k / all_rows / base) + rest * np.log(np.maximum(rest, 1) / all_rows / (1 - base))
    chosen = often[(k * (1 - base) >= CONTRAST * rest * base) & (evidence >= EVIDENCE * np.log(len(often) + 1))]
    known = np.full(size, -1, dtype=np.int64)
    known[chosen] = np.arange(len(chosen))
    row, column, value = _matrix(features, known)
    at = np.array(sorted(swapped), dtype=np.int64)
    a_row, a_column, a_value = _matrix([features[i] for i in at], known)
    b_row, b_column, b_value = _matrix([swapped[i] for i in at], known)
    # Steps are scaled by how often a feature occurs, which keeps them stable without a line search.
    weights, bias = np.zeros(len(chosen)), prior
    pace, bias_pace = np.full(len(chosen), 1e-8), 1e-8
    chance = np.random.default_rng(0)
    for _ in range(steps):
        seen = chance.random(len(row)) < SEEN
        odds = bias + np.bincount(row[seen], weights[column[seen]] * value[seen], n)
        error = 1 / (1 + np.exp(-odds)) - labels
        change = np.bincount(a_row, weights[a_column] * a_value, len(at)) - np.bincount(b_row, weights[b_column] * b_value, len(at))
        slope = np.bincount(column[seen], error[row[seen]] * value[seen], len(chosen)) + ridge * weights
        slope += 2 * fairness * (
            np.bincount(a_column, change[a_row] * a_value, len(chosen)) - np.bincount(b_column, change[b_row] * b_value, len(chosen))
        )
        pace, bias_pace = pace + slope**2, bias_pace + error.sum() ** 2
        weights -= 0.3 * slope / np.sqrt(pace)
        bias -= 0.3 * error.sum() / np.sqrt(bias_pace)
    return ToxicityModel(chosen, weights.astype(np.float32), float(bias))


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` documents with a label ``toxic`` of 0 or 1.

    A document with several labels is toxic if any says so.  Without toxic
    or without clean documents every score is the toxic share, pulled down.
    """
    rows = sorted(_training_rows(docs, labels, max_rows).collect(), key=lambda r: (r["doc_id"], bytes(r["features"])))
    return fit_weights(
        np.array([r["toxic"] for r in rows], dtype=np.int64),
        [bytes(r["features"]) for r in rows],
        {i: bytes(r["swapped"]) for i, r in enumerate(rows) if r["swapped"] is not None},
    )


def scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``toxicity`` from 0 to 1; a NULL or empty text gets the score of no evidence.

    Repeated rows each get their score, and a column of that name is replaced.
    """
    docs = docs.drop("toxicity")
    schema = T.StructType([*docs.schema.fields, T.StructField("toxicity", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(1 << FEATURE_BITS, dtype=np.float32)
        weight[model.features] = model.weights
        pa.default_memory_pool().release_unused()  # what earlier tasks of this worker have left
        for batch in text_slices(batches, "text", SLICE_BYTES):
            row, feature = text_features(batch.column("text"))
            held = np.flatnonzero(weight[feature])
            share = _share(np.bincount(row, minlength=len(batch)))
            odds = model.bias + share * np.bincount(row[held], weight[feature[held]], len(batch))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-odds)))], names=schema.names)

    return docs.mapInArrow(score, schema)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without those that score ``threshold`` or more, all columns as they were, whatever their names."""
    return others_apart(docs, ("doc_id", "text"), lambda rows: scores(rows, model).where(F.col("toxicity") < threshold).drop("toxicity"))
