"""The quality of documents, judged line by line.

Only whole documents have labels, while junk often shares a text with good lines.
A linear-chain conditional random field therefore labels every line good or bad:
from what the line looks like, from what the lines before and after it
look like, and from how likely a good line follows a bad one.  Each line of a
training document takes the document's label.  A document's quality is the
probability that a line is good, averaged over its lines by their length.

Features describe form, not vocabulary: how long lines and words are, how much is
in capitals, digits or symbols, and how much of the text is repeated.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.shingles import U64, mix, string_bytes, text_slices, word_fingerprints, word_spans

#: Labelled documents, and lines of them, that a fit reads at most.  A longer document is left out of the fit.
MAX_TRAINING_ROWS = 10_000
MAX_TRAINING_LINES = 60_000
THRESHOLD = 0.7
#: Each feature's values are put into so many equally filled bins; one more is for lines that have no neighbour.
BINS = 16

_KINDS = np.zeros((5, 256), dtype=bool)
_KINDS[0, list(range(65, 91))] = True  # capitals
_KINDS[1, list(range(97, 123)) + list(range(128, 256))] = True  # other letters
_KINDS[2, list(range(48, 58))] = True  # digits
_KINDS[3, list(b".,;:?'\"()-")] = True  # punctuation
_KINDS[4, list(b"!#$%&*+/<=>@[\\]^_`{|}~")] = True  # symbols


class Lines(NamedTuple):
    """The lines with words of several texts: the text and line numbers, sizes in bytes, and features."""

    text: np.ndarray
    number: np.ndarray
    size: np.ndarray
    features: np.ndarray


class QualityModel(NamedTuple):
    """``edges`` separate the bins of each feature; ``weights`` are for the line before, the line itself and the next."""

    edges: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    prior: float


def lines_of(texts: pa.Array) -> Lines:
    data, borders = string_bytes(texts)
    starts, ends, at = word_spans(data, borders)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    breaks = np.append(0, np.cumsum(data == 0x0A))
    line = breaks[starts]
    first = np.flatnonzero((np.diff(line, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    if not len(first):
        return Lines(*np.empty((3, 0), np.int64), np.empty((0, 10), np.float32))
    begin, end = starts[first], ends[np.append(first[1:], len(starts)) - 1]
    size, n_words = end - begin, np.diff(first, append=len(starts))

    words = word_fingerprints(data, starts, ends)
    follows = text[1:] == text[:-1]
    again = np.append(False, (words[1:] == words[:-1]) & follows)
    pairs = mix(words[:-1] * U64(3) + words[1:]) ^ mix(text[1:].astype(U64))
    _, which, counts = np.unique(pairs, return_inverse=True, return_counts=True)
    recurs = np.append(False, (counts[which] > 1) & follows)
    by_word = [again, recurs, ends - starts <= 3]
    kinds = []
    for kind in _KINDS:
        upto = np.append(0, np.cumsum(kind[data]))
        kinds.append(upto[end] - upto[begin])
    capitals, others, digits, punctuation, symbols = kinds
    features = [
        np.log1p(n_words),
        size / n_words,
        capitals / np.maximum(capitals + others, 1),
        digits / size,
        punctuation / n_words,
        symbols / n_words,
        (capitals + others) / size,
        *(np.add.reduceat(values.astype(np.int64), first) / n_words for values in by_word),
    ]
    return Lines(text[first], line[first] - breaks[borders[text[first]]], size, np.stack(features, axis=1).astype(np.float32))


def _bins(lines: Lines, edges: np.ndarray) -> np.ndarray:
    """For each line, the numbers of its weights: its own bins and its neighbours'."""
    n, n_features = lines.features.shape
    own = np.stack([np.searchsorted(edges[f], lines.features[:, f], side="right") for f in range(n_features)], axis=1)
    none = np.full((1, n_features), BINS)
    padded = np.concatenate([none, own, none])
    before = np.where(np.diff(lines.text, prepend=-1)[:, None] == 0, padded[:n], BINS)
    after = np.where(np.diff(lines.text, append=-1)[:, None] == 0, padded[2:], BINS)
    return np.concatenate([before, own, after], axis=1) + np.arange(3 * n_features) * (BINS + 1)


class _Chains:
    """Forward-backward over the lines of many texts at once, one line of every text per step."""

    def __init__(self, text: np.ndarray):
        first = np.flatnonzero(np.diff(text, prepend=-1) != 0)
        sizes = np.diff(first, append=len(text))
        first = first[np.argsort(-sizes, kind="stable")]
        longer = len(sizes) - np.searchsorted(np.sort(sizes), np.arange(1, sizes.max(initial=1)), side="right")
        self.steps = [first[:n] + i for i, n in enumerate(longer.tolist(), 1)]
        self.pairs = np.flatnonzero(text[1:] == text[:-1])

    def messages(self, odds: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of every line given all up to it, and what the lines after it add to them."""
        forward, backward = odds.copy(), np.zeros_like(odds)
        for at in self.steps:
            x = forward[at - 1]
            forward[at] += np.logaddexp(t[0, 1], x + t[1, 1]) - np.logaddexp(t[0, 0], x + t[1, 0])
        for at in reversed(self.steps):
            x = odds[at] + backward[at]
            backward[at - 1] = np.logaddexp(t[1, 0], x + t[1, 1]) - np.logaddexp(t[0, 0], x + t[0, 1])
        return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def line_probabilities(lines: Lines, model: QualityModel) -> np.ndarray:
    """The probability of every line to be good, given all lines of its text."""
    odds = model.weights[_bins(lines, model.edges)].sum(axis=1)
    forward, backward = _Chains(lines.text).messages(odds, model.transitions)
    return _sigmoid(forward + backward)


def fit_lines(lines: Lines, good: np.ndarray, prior: float, ridge: float = 1.0, steps: int = 150) -> QualityModel:
    """Fit the field by gradient ascent on the likelihood of the line labels ``good``."""
    n_features = lines.features.shape[1]
    shares = np.arange(1, BINS) / BINS
    edges = np.quantile(lines.features, shares, axis=0).T if len(good) else np.zeros((n_features, BINS - 1))
    size = 3 * n_features * (BINS + 1)
    parameters = np.zeros(size + 4)
    if len(good) and 0 < good.sum() < len(good):
        bins, chains = _bins(lines, edges), _Chains(lines.text)
        pairs = chains.pairs
        seen = np.bincount(2 * good[pairs] + good[pairs + 1], minlength=4)
        mean, square = np.zeros((2, size + 4))
        for step in range(1, steps + 1):
            t = parameters[size:].reshape(2, 2)
            odds = parameters[bins].sum(axis=1)
            forward, backward = chains.messages(odds, t)
            error = good - _sigmoid(forward + backward)
            slope = np.bincount(bins.ravel(), np.repeat(error, bins.shape[1]), size + 4)
            after = odds[pairs + 1] + backward[pairs + 1]
            both = np.stack([t[a, b] + a * forward[pairs] + b * after for a in (0, 1) for b in (0, 1)])
            both = np.exp(both - both.max(axis=0, initial=-np.inf))
            slope[size:] = seen - (both / both.sum(axis=0)).sum(axis=1)
            slope = (slope - ridge * parameters) / len(good)
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            parameters += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return QualityModel(edges, parameters[:size], parameters[size:].reshape(2, 2), prior)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, max_lines: int = MAX_TRAINING_LINES) -> QualityModel:
    """Fit on a fixed sample of documents with a label ``quality`` of 0 or 1.

    A document with several labels is good only if all say so.  The sample is
    bounded by both limits.  If it has one kind of label only, every
    score is about the share of good documents.
    """
    sample = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("_good"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")  # at most max_rows ids
    n_lines = F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) + 1
    counted = labelled.groupBy("doc_id", "_good").agg(F.sum(n_lines).alias("n")).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    upto = np.cumsum([r["n"] for r in counted if r["n"] <= max_lines])
    chosen = [r for r in counted if r["n"] <= max_lines][: int(np.searchsorted(upto, max_lines, side="right"))]
    good_of = {r["doc_id"]: r["_good"] for r in chosen}
    prior = (sum(good_of.values()) + 1) / (len(good_of) + 2)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            lines = lines_of(batch.column("text"))
            cuts = np.searchsorted(lines.text, np.arange(len(batch) + 1))
            parts = [(lines.features[a:b].tobytes()) for a, b in zip(cuts[:-1], cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(parts, pa.binary())], names=["doc_id", "features"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    ids = docs.sparkSession.createDataFrame([(i,) for i in good_of], f"doc_id {id_type}")
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").mapInArrow(extract, f"doc_id {id_type}, features binary")
    rows = sorted((r["doc_id"], bytes(r["features"])) for r in rows.collect())
    features = np.frombuffer(b"".join(part for _, part in rows), dtype=np.float32).reshape(-1, 10)
    text = np.repeat(np.arange(len(rows)), [len(part) // 40 for _, part in rows])
    good = np.array([good_of[doc_id] for doc_id, _ in rows], dtype=np.int64)[text] if rows else np.empty(0, np.int64)
    return fit_lines(Lines(text, text, text, features), good, prior)


def scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, the ``quality`` of its whole text from 0 to 1, and the probability of each of its ``lines`` to be good.

    Lines end at ``\\n``; a blank line has a NULL probability.  A text without
    words, or NULL, gets the share of good documents in the fit.  Repeated
    rows each give a row.  Other columns aren't read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2 << 20):
            lines = lines_of(batch.column("text"))
            good = line_probabilities(lines, model)
            size = np.bincount(lines.text, lines.size, len(batch))
            quality = np.where(size > 0, np.bincount(lines.text, good * lines.size, len(batch)) / np.maximum(size, 1), model.prior)
            data, borders = string_bytes(batch.column("text"))
            breaks = np.append(0, np.cumsum(data == 0x0A))[borders]
            cuts = breaks - breaks[0] + np.arange(len(batch) + 1)
            each = np.full(cuts[-1], np.nan)
            each[cuts[lines.text] + lines.number] = good
            by_line = pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(each, from_pandas=True))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(quality.clip(0, 1)), by_line], names=["doc_id", "quality", "lines"])

    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, quality double, lines array<double>")
