"""Token counts of the sections of a text from one encoding of the whole text.

Encoding sections one by one gives other tokens than the model sees, as a
token can reach across a border (two line ends in a row are one token).  Here
each whole document is encoded once, and its token spans are joined with the
sections by interval.

A token that touches several sections counts for the one that holds most of
its characters, and for the earliest of those in a tie.  A token outside all
sections counts for none.  So counts of sections that cover a text add up to
the text's tokens.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.encoding import encoder
from kestrel.llm.shingles import string_bytes, text_slices

COUNTS = T.StructType(
    [
        T.StructField("section", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("end", T.LongType()),
        T.StructField("n_tokens", T.LongType()),
        T.StructField("n_shared", T.LongType()),
    ]
)


def lines(text: str = "text"):
    """The lines of a text as sections, each with its line end; a NULL or empty text is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "(?<=\n)", -1)


def owners(tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join token spans with sections by interval.

    ``starts`` and ``ends`` are of ordered sections without overlaps.  Returns
    the number of the section that each token belongs to, or -1, and whether
    the token touches several.
    """
    first = np.searchsorted(ends, tokens[:, 0], side="right")  # ends after the token's start
    after = np.searchsorted(starts, tokens[:, 1], side="left")  # starts before its end
    best, most = np.full(len(tokens), -1), np.zeros(len(tokens), dtype=np.int64)
    for step in range(int((after - first).max(initial=0))):
        at = first + step
        open_ = np.flatnonzero(at < after)
        held = np.minimum(tokens[open_, 1], ends[at[open_]]) - np.maximum(tokens[open_, 0], starts[at[open_]])
        more = held > most[open_]
        best[open_[more]], most[open_[more]] = at[open_[more]], held[more]
    return best, after - first > 1


def count_section_tokens(docs: DataFrame, sections: str, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """Tokens of every section of every document.

    ``sections`` is a column of string arrays; joined without a separator they
    are the document's text.  Returns a row for each section: ``doc_id``, the
    ``section`` number from 0, its first and end character, ``n_tokens``, and
    ``n_shared``, those of its tokens that also touch another section.  NULL
    sections count as empty; a document without sections has no row.
    """
    schema = T.StructType([T.StructField("doc_id", docs.schema[id_column].dataType), *COUNTS.fields])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("sections").cast(pa.large_list(pa.large_string()))
            parts = pc.list_flatten(lists)
            sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
            firsts = np.concatenate([[0], np.cumsum(sizes)])
            data, borders = string_bytes(parts)
            chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[borders]
            texts = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(borders[firsts]), pa.py_buffer(data))
            at = 0
            for part in text_slices([pa.RecordBatch.from_arrays([texts], names=["text"])], "text"):
                _, spans, token_borders = encoder(tokenizer, with_spans=True).encode_spans(part.column(0))
                a, b = firsts[at], firsts[at + len(part)]
                # Spans from the slice's first character, so that one search serves all its documents.
                in_slice = spans + np.repeat(chars[firsts[at : at + len(part)]], np.diff(token_borders))[:, None]
                full = a + np.flatnonzero(chars[a + 1 : b + 1] > chars[a:b])
                owner, shared = owners(in_slice, chars[full], chars[full + 1])
                owned = owner >= 0
                n_tokens = np.bincount(full[owner[owned]] - a, minlength=b - a)
                n_shared = np.bincount(full[owner[owned & shared]] - a, minlength=b - a)
                row = np.repeat(np.arange(at, at + len(part)), sizes[at : at + len(part)])
                from_ = chars[firsts[row]]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(row)),
                        pa.array(np.arange(a, b) - firsts[row], pa.int32()),
                        pa.array(chars[a:b] - from_),
                        pa.array(chars[a + 1 : b + 1] - from_),
                        pa.array(n_tokens),
                        pa.array(n_shared),
                    ],
                    names=schema.names,
                )
                at += len(part)

    return docs.select(F.col(id_column).alias("doc_id"), F.col(sections).alias("sections")).mapInArrow(count, schema)
