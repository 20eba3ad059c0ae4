"""Fast exact tokenizing: texts are cut where tokens never cross, each distinct piece is encoded once.

Natural text repeats its words, so a worker encodes a piece when it first
meets it and looks it up from then on. The cut must be one over which the
tokenizer never merges and never looks:

* ``AT_WHITE_SPACE``: tokenizers that drop white space before they merge.
* ``BEFORE_SPACE``: byte-level tokenizers that glue one leading space to a
  word. The cut lies before a space that a visible character follows.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa

AT_WHITE_SPACE = "at white space"
BEFORE_SPACE = "before space"

# Pieces a worker remembers, about 200 MB; it then forgets those it met only once.
REMEMBERED = 800_000
# Words encoded as one text.
ROW = 1000

# A space before a byte that can't begin a white-space character.
_SPACE = re.compile(rb" (?=[!-~\xc3-\xe0\xe4-\xf4])")
# Marks the first piece of a text, which no space leads; never part of UTF-8.
_FIRST = b"\xff"


class PieceEncoder:
    """Encodes texts with a tokenizer of the tokenizers library, piece by piece."""

    def __init__(self, tokenizer, boundary: str, remembered: int = REMEMBERED):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._leading, self._remembered = boundary == BEFORE_SPACE, remembered
        if self._leading:
            # Byte-level tokens spell a character per byte; added tokens stand as they are.
            tokens = {i: len(t) for t, i in self._tokenizer.get_vocab(with_added_tokens=False).items()}
            tokens |= {i: len(t.content.encode()) for i, t in self._tokenizer.get_added_tokens_decoder().items()}
            self._bytes = np.zeros(max(tokens) + 1, np.int64)
            self._bytes[list(tokens)] = list(tokens.values())
        self.forget_all()

    def forget_all(self) -> None:
        """Start anew; gives back the memory of all pieces."""
        self._known: dict[bytes, int] = {}
        self._lengths = np.empty(0, np.int64)
        self._ids = np.empty(0, np.int32)
        # Which pieces came again since they were learned or last kept.
        self._again = np.empty(0, bool)

    def _forget(self) -> None:
        """Keep only the pieces that came again."""
        kept = np.flatnonzero(self._again)
        self._ids, self._lengths = self._gather(kept), self._lengths[kept]
        self._known = {piece: i for i, piece in enumerate(compress(self._known, self._again))}
        self._again = np.zeros(len(kept), bool)

    def _learn(self, pieces: list[bytes]) -> None:
        """Encode pieces not met before."""
        new = [p for p in pieces if p not in self._known]
        first = [p[:1] == _FIRST for p in new]
        texts = [p[f:].decode("utf-8", "replace") for p, f in zip(new, first)]
        # Words go to the tokenizer in long rows; where their tokens begin tells them apart.
        rows, alone = [], []
        for i, text in enumerate(texts):
            (alone if first[i] or not text or text.strip() != text else rows).append(i)
        rows = [rows[i:i + ROW] for i in range(0, len(rows), ROW)]
        lengths, ids = [], []
        encode = self._tokenizer.encode_batch_fast if self._leading else self._tokenizer.encode_batch
        for own in rows:
            # Row by row: the library describes a token in some hundred bytes.
            found, = encode([" " + " ".join([texts[i] for i in own])], add_special_tokens=False)
            ids.append(np.array(found.ids, np.int32))
            if self._leading:
                starts = np.cumsum([0] + [len(new[i]) + 1 for i in own])
                at = np.cumsum(self._bytes[ids[-1]]) - self._bytes[ids[-1]]
            else:
                starts = np.cumsum([0] + [len(texts[i]) + 1 for i in own])
                at = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            lengths.append(np.diff(np.searchsorted(at, starts)))
        space = " " if self._leading else ""
        for found in self._tokenizer.encode_batch_fast(
                [texts[i] if first[i] else space + texts[i] for i in alone], add_special_tokens=False):
            lengths.append(np.array([len(found.ids)]))
            ids.append(np.array(found.ids, np.int32))
        order = [new[i] for own in [*rows, alone] for i in own]
        self._known.update(zip(order, range(len(self._known), len(self._known) + len(order))))
        self._lengths = np.concatenate([self._lengths, *lengths]).astype(np.int64)
        self._ids = np.concatenate([self._ids, *ids])

    def pieces(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of each text's pieces in one row, and where each text's begin (one more at the end)."""
        if len(self._known) > self._remembered:
            self._forget()
        order: list[bytes] = []
        begins = [0]
        for text in texts:
            if self._leading:
                own = _SPACE.split(text)
                own[0] = _FIRST + own[0]
            else:
                own = text.split()
            order += own
            begins.append(len(order))
        distinct = pa.array(order, pa.large_binary()).dictionary_encode()
        words = distinct.dictionary.to_pylist()
        before = len(self._known)
        self._learn(words)
        numbers = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        self._again = np.concatenate([self._again, np.zeros(len(self._known) - before, bool)])
        self._again[numbers[numbers < before]] = True
        return numbers[distinct.indices.to_numpy(zero_copy_only=False)], np.array(begins, np.int64)

    def lengths(self, texts: list[bytes]) -> np.ndarray:
        """Number of tokens of each text."""
        order, begins = self.pieces(texts)
        sums = np.concatenate([[0], np.cumsum(self._lengths[order])])
        return sums[begins[1:]] - sums[begins[:-1]]

    def _gather(self, order: np.ndarray) -> np.ndarray:
        lengths = self._lengths[order]
        starts = (np.cumsum(self._lengths) - self._lengths)[order]
        shift = starts - (np.cumsum(lengths) - lengths)
        return self._ids[np.repeat(shift, lengths) + np.arange(lengths.sum())]

    def ids(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one row, and the number of each text's."""
        order, begins = self.pieces(texts)
        sums = np.concatenate([[0], np.cumsum(self._lengths[order])])
        return self._gather(order), sums[begins[1:]] - sums[begins[:-1]]


@lru_cache(maxsize=2)
def encoder(path: str, boundary: str) -> PieceEncoder:
    """This process's encoder of a tokenizer file; later tasks of a worker go on with what it knows."""
    from tokenizers import Tokenizer

    return PieceEncoder(Tokenizer.from_file(path), boundary)
