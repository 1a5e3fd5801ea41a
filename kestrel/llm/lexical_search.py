"""The documents that match each query's words best, found without scoring all of them.

Every word of a query has an impact list: the documents that hold it, by
falling contribution to the score.  The lists of a query are read side by side.
Each document met in one list is scored at once, by looking up its entries
in all others, which also tells its positions there.  A list's best position is
the end of its unbroken stretch of known positions, so what no one has met yet
can score at most the sum of the contributions at the best positions.
Reading stops when that is strictly below the k-th best score: no
document that ties with it is missed.

Documents are searched a few at a time, in the tasks that hold them.  A task
keeps each query's k best so far, which stop later searches earlier.
"""

from __future__ import annotations

from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.shingles import string_bytes, text_slices, word_fingerprints, word_spans
from kestrel.llm.storage import written

#: Bytes of query texts, and queries, that one pass over the documents answers.
BYTES_PER_PASS = 4 << 20
QUERIES_PER_PASS = 2_000
#: Entries of the table in which a task looks up scores; more words mean fewer documents at a time.
TABLE_ENTRIES = 4 << 20
FIRST_READ = 16

# Words are runs of ASCII letters, digits and all other characters beyond ASCII.
_AS_SPACE = np.arange(256, dtype=np.uint8)
_AS_SPACE[[c for c in range(128) if not chr(c).isalnum()]] = 0x20


class Corpus(NamedTuple):
    documents: int
    words: int


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all words, A-Z lower-cased, and the ``len(texts) + 1`` borders between the texts."""
    data, borders = string_bytes(texts)
    data = _AS_SPACE[data]
    starts, ends, at = word_spans(data, borders)
    return word_fingerprints(data, starts, ends), at


def word_weights(df: np.ndarray, corpus: Corpus) -> np.ndarray:
    return np.floor(1000 * np.log((2 * corpus.documents + 2) / (2 * df + 1))).astype(np.int64)


def impacts(weight: np.ndarray, tf: np.ndarray, n_words: np.ndarray, corpus: Corpus) -> np.ndarray:
    """What a word adds to the score of a document with ``n_words`` words that holds it ``tf`` times."""
    length = 50 + 50 * n_words * corpus.documents // max(corpus.words, 1)
    return weight * (1_000_000_000 * tf // (1000 * tf + 20 * length))


def _entries(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: the number of its words, and which words of the vocabulary it holds how often."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            words, at = _words(batch.column("text"))
            place = np.searchsorted(vocabulary, words).clip(max=max(len(vocabulary) - 1, 0))
            known = np.flatnonzero(vocabulary[place] == words) if len(vocabulary) else np.empty(0, np.int64)
            row = np.searchsorted(at, known, side="right") - 1
            both, tf = np.unique(row * max(len(vocabulary), 1) + place[known], return_counts=True)
            row, word = np.divmod(both, max(len(vocabulary), 1))
            cuts = pa.array(np.searchsorted(row, np.arange(len(batch) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(at)),
                    pa.ListArray.from_arrays(cuts, pa.array(word.astype(np.int32))),
                    pa.ListArray.from_arrays(cuts, pa.array(tf.astype(np.int64))),
                ],
                names=["doc_id", "n_words", "words", "tf"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {id_type}, n_words bigint, words array<int>, tf array<bigint>")


class ImpactLists:
    """The impact lists of some documents, and each document's entry and position in every list."""

    def __init__(self, doc: np.ndarray, word: np.ndarray, impact: np.ndarray, n_docs: int, n_words: int):
        order = np.lexsort((doc, -impact, word))
        self.docs, words = doc[order], word[order]
        self.starts = np.searchsorted(words, np.arange(n_words + 1))
        self.sizes = np.diff(self.starts)
        self.impact = np.zeros((n_docs, n_words), dtype=np.int64)
        self.impact[doc, word] = impact
        self.position = np.full((n_docs, n_words), -1, dtype=np.int32)
        self.position[self.docs, words] = np.arange(len(order)) - self.starts[words]

    def search(self, query: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores among which are the k best of the query's words that reach ``least``."""
        query = query[self.sizes[query] > 0]
        starts, sizes = self.starts[query], self.sizes[query]
        deepest = int(sizes.max(initial=0))
        met = np.zeros(len(self.impact), dtype=bool)
        known = np.zeros((len(query), deepest + 1), dtype=bool)
        found, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        upto, step = 0, FIRST_READ
        while upto < deepest:
            at = np.arange(upto, min(upto + step, deepest))
            read = self.docs[(starts[:, None] + at)[at < sizes[:, None]]]
            new = np.unique(read[~met[read]])
            met[new] = True
            rows = new[:, None]
            position = self.position[rows, query]
            which, column = np.nonzero(position >= 0)
            known[column, position[which, column]] = True
            found = np.concatenate([found, new])
            scores = np.concatenate([scores, self.impact[rows, query].sum(axis=1)])
            upto, step = upto + step, 2 * step

            best = np.argmin(known, axis=1)  # the first unknown position
            last = self.impact[self.docs[starts + best - 1], query]
            most = int(last[best < sizes].sum())
            kth = int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0
            if most < max(kth, least):
                break
        return found, scores


def _search(entries: DataFrame, queries: list[tuple], weights: np.ndarray, corpus: Corpus, k: int) -> DataFrame:
    """For every partition of documents, its k best of each ``(query number, words)``."""
    id_type = entries.schema["doc_id"].dataType.simpleString()
    docs_at_once = max(1, TABLE_ENTRIES // max(len(weights), 1))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for whole in batches:
            for first in range(0, len(whole), docs_at_once):
                batch = whole.slice(first, docs_at_once)
                words, tf = batch.column("words"), batch.column("tf")
                doc = np.repeat(np.arange(len(batch)), words.value_lengths().to_numpy())
                word = words.flatten().to_numpy()
                impact = impacts(weights[word], tf.flatten().to_numpy(), batch.column("n_words").to_numpy()[doc], corpus)
                real = impact > 0
                lists = ImpactLists(doc[real], word[real], impact[real], len(batch), len(weights))
                ids = batch.column("doc_id").to_numpy()
                for number, query in queries:
                    old_ids, old_scores = best.get(number, (ids[:0], np.empty(0, np.int64)))
                    found, scores = lists.search(query, k, int(old_scores[-1]) if len(old_scores) == k else 0)
                    if len(found):
                        all_ids, all_scores = np.concatenate([old_ids, ids[found]]), np.concatenate([old_scores, scores])
                        order = np.lexsort((all_ids, -all_scores))[:k]
                        best[number] = all_ids[order], all_scores[order]
        for number, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])

    return entries.where("doc_id is not null").mapInArrow(search, f"query bigint, doc_id {id_type}, score bigint")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every ``item_id`` of ``queries``.

    Returns ``item_id, rank, doc_id, score``; equal scores rank by ``doc_id``, a number.
    A word that is rare in the corpus, or frequent in a short document, adds more.

    Queries are answered in passes over the documents; a pass holds a bounded
    number of queries and bytes (or a single longer query).  Rows of ``queries``
    with the same ``item_id`` are one query with all their words, each counted
    once; rows without an ``item_id`` are left out, and a NULL or empty text has
    no words.  Documents without a ``doc_id`` count for the statistics but can't
    be returned, and repeated rows are documents of their own.  Other columns
    aren't read.
    """
    spark = docs.sparkSession
    items = queries.where("item_id is not null").select("item_id", "text")
    size = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    passes = max(1, -(-size[0] // QUERIES_PER_PASS), -(-size[1] // BYTES_PER_PASS))
    ranked = []
    for number in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        words, at = _words(pa.array([r["text"] for r in rows], pa.string()))
        vocabulary, place = np.unique(words, return_inverse=True)
        by_item: dict = {}
        for i, row in enumerate(rows):
            by_item.setdefault(row["item_id"], []).append(place[at[i] : at[i + 1]])
        names = list(by_item)
        entries = written(_entries(docs, vocabulary), "word-entries")
        corpus = Corpus(*entries.where("n_words > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(0))).first())
        df = np.zeros(len(vocabulary), dtype=np.int64)
        for r in entries.select(F.explode("words").alias("word")).groupBy("word").count().collect():  # one for each word of the pass
            df[r["word"]] = r["count"]
        found = _search(entries, [(i, np.unique(np.concatenate(by_item[name]))) for i, name in enumerate(names)], word_weights(df, corpus), corpus, k)
        numbered = spark.createDataFrame(list(enumerate(names)), f"query bigint, item_id {items.schema['item_id'].dataType.simpleString()}")
        order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        ranked.append(top.join(F.broadcast(numbered), "query").select("item_id", "rank", "doc_id", "score"))
    result = ranked[0]
    for more in ranked[1:]:
        result = result.unionByName(more)
    return result
