"""Token ids of whole texts with a byte-level BPE of the ``tokenizers`` library.

Such tokenizers cut a text where a visible character is followed by white
space, or a letter by one of ``.,;:!?``, before they merge anything, so a
text's ids are those of its pieces between such cuts, one after another.
``TextEncoder`` has the library encode every different piece once and keeps
its ids in a bounded table; each text's ids are then gathered from there.
This gives the ids of encoding the text in one call, several times faster.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kestrel.llm.shingles import string_bytes

#: White space beyond ASCII, which may join the white space that follows it.
_WIDE_SPACE = "[\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{180e}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
_SPACE, _LETTER, _STOP = (np.zeros(256, dtype=bool) for _ in range(3))
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LETTER[[*range(65, 91), *range(97, 123)]] = True
_STOP[list(b".,;:!?")] = True


def _byte_letters() -> dict[int, str]:
    """The characters by which byte-level vocabularies write the bytes that Latin-1 can't print."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}


_BYTE_LETTERS = _byte_letters()


class TextEncoder:
    """Encodes Arrow string arrays; keeps at most about ``max_pieces`` pieces."""

    def __init__(self, path: str, max_pieces: int = 1_000_000, with_spans: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.max_pieces, self.with_spans = max_pieces, with_spans
        self.lower = "Lowercase" in str(self.tokenizer.normalizer)
        self.keeps_space = self.tokenizer.encode(" a", add_special_tokens=False).ids != self.tokenizer.encode(
            "a", add_special_tokens=False
        ).ids
        self._clear()

    def _clear(self) -> None:
        self.slots: dict[str, int] = {}
        self.sizes = np.zeros(1 << 16, dtype=np.int64)
        self.firsts = np.zeros(1 << 16, dtype=np.int64)
        self.ids = np.zeros(1 << 18, dtype=np.uint32)
        self.spans = np.zeros((1 << 18, 2), dtype=np.int32) if self.with_spans else None
        self.n_ids = 0

    def _encode_piece(self, piece: str) -> list[int]:
        """Ids of one piece; a word of Latin letters is one unit, so it goes straight to the model."""
        word = piece[1:] if piece[:1] == " " else piece
        if word.isalpha() and (word.isascii() or max(word) < "Ā"):
            written = piece if self.keeps_space else word
            if self.lower:
                written = written.lower()
            if self.keeps_space or not written.isascii():
                written = written.encode().decode("latin-1").translate(_BYTE_LETTERS)
            return [token.id for token in self.tokenizer.model.tokenize(written)]
        return self.tokenizer.encode(piece, add_special_tokens=False).ids

    def _add(self, pieces: list[str]) -> None:
        n = len(self.slots)
        if n + len(pieces) > len(self.sizes):
            room = max(2 * len(self.sizes), n + len(pieces))
            self.sizes, self.firsts = (np.resize(x, room) for x in (self.sizes, self.firsts))
        ids: list[int] = []
        spans: list[tuple[int, int]] = []
        for piece in pieces:
            if self.with_spans:
                found = self.tokenizer.encode(piece, add_special_tokens=False)
                new = found.ids
                spans += found.offsets
            else:
                new = self._encode_piece(piece)
            self.slots[piece] = n
            self.firsts[n], self.sizes[n] = self.n_ids + len(ids), len(new)
            ids += new
            n += 1
        end = self.n_ids + len(ids)
        if end > len(self.ids):
            room = max(2 * len(self.ids), end)
            self.ids = np.resize(self.ids, room)
            if self.with_spans:
                self.spans = np.resize(self.spans, (room, 2))
        self.ids[self.n_ids : end] = ids
        if self.with_spans and spans:
            self.spans[self.n_ids : end] = spans
        self.n_ids = end

    @staticmethod
    def _cuts(texts: pa.Array, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """First bytes of all pieces, and the end of the data."""
        space = _SPACE[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = ~space[:-1] & space[1:] | _LETTER[data[:-1]] & _STOP[data[1:]]
        wide = pc.match_substring_regex(texts.fill_null(""), _WIDE_SPACE)
        for i in np.flatnonzero(wide.to_numpy(zero_copy_only=False)):
            cut[borders[i] : borders[i + 1]] = False
        cut[borders] = True
        return np.flatnonzero(cut)

    def _gather(self, texts: pa.Array):
        """For all texts: the gathering positions of their ids, each piece's share, and the cuts."""
        data, borders = string_bytes(texts)
        if not len(data):
            none = np.zeros(0, dtype=np.int64)
            return none, np.zeros(len(texts) + 1, dtype=np.int64), none, none, data
        if len(self.slots) > self.max_pieces:
            self._clear()
        cuts = self._cuts(texts, data, borders)
        pieces = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
        coded = pieces.dictionary_encode()
        different = coded.dictionary.to_pylist()
        self._add([x for x in different if x not in self.slots])
        slot = np.fromiter(map(self.slots.__getitem__, different), np.int64, len(different))
        slot = slot[coded.indices.to_numpy()]
        sizes = self.sizes[slot]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.firsts[slot] - ends[:-1], sizes) + np.arange(ends[-1])
        return at, ends[np.searchsorted(cuts, borders)], sizes, cuts, data

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the ``len(texts) + 1`` borders between the texts; NULL is empty."""
        at, borders, *_ = self._gather(texts)
        return self.ids[at], borders

    def encode_spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, first and end character of each token in its text, and the borders."""
        at, borders, sizes, cuts, data = self._gather(texts)
        if not len(cuts):
            return self.ids[at], np.zeros((0, 2), dtype=np.int64), borders
        _, text_borders = string_bytes(texts)
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters before each byte
        first = chars[cuts[:-1]] - chars[text_borders[np.searchsorted(text_borders, cuts[:-1], side="right") - 1]]
        return self.ids[at], self.spans[at] + np.repeat(first, sizes)[:, None], borders


@lru_cache(maxsize=2)
def encoder(path: str, with_spans: bool = False) -> TextEncoder:
    """The encoder of this Python worker, which later tasks find filled."""
    return TextEncoder(path, 300_000 if with_spans else 500_000, with_spans)
