"""Byte-level BPE from a rank file: texts to token ids, the characters each token covers, and back.

A rank file lists tokens as bytes with their ranks. The tokenizers library
works on characters, so every byte gets a character of its own; the table is
reversed for decoding. The library also wants the pair that each token is
merged from: it is what the lower ranks leave of the token's bytes.

Tokens may begin or end inside a character. Spans then name the character on
both sides, and decoding goes by bytes, so nothing is lost at such a cut.
"""

from __future__ import annotations

import base64
import codecs
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from farebox.llm.batches import slices
from farebox.llm.encoding import BEFORE_SPACE, PieceEncoder

# Contractions, words, numbers, other signs and white space are merged separately.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TOKENS = ["ids", "starts", "ends"]

# Pieces a worker remembers, about 50 MB: workers that encode and workers that decode often run side by side.
REMEMBERED = 200_000


def byte_characters() -> list[str]:
    """A visible character for each byte: its own in Latin-1 if it has one, else the next from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks; a line holds both, the token in base 64."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merged_from(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two tokens that lower ranks make of ``token``; None if they leave more than two."""
    parts = [token[i:i + 1] for i in range(len(token))]
    while len(parts) > 2:
        found = [ranks.get(a + b, len(ranks)) for a, b in zip(parts, parts[1:])]
        at = int(np.argmin(found))
        if found[at] >= ranks[token]:
            return None
        parts[at:at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


class Codec:
    """Encodes and decodes with one rank file."""

    def __init__(self, path: str):
        self._ranks, table = read_ranks(path), byte_characters()
        self._spelled = {token: "".join([table[b] for b in token]) for token in self._ranks}
        # Decoding reverses the table.
        byte_of = {c: b for b, c in enumerate(table)}
        self._tokens = [b""] * (max(self._ranks.values()) + 1)
        for token, i in self._ranks.items():
            self._tokens[i] = bytes([byte_of[c] for c in self._spelled[token]])
        self._lengths = np.array([len(t) for t in self._tokens], np.int64)
        self._begins = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(self._tokens), np.uint8)

    @cached_property
    def _encoder(self) -> PieceEncoder:
        from tokenizers import Regex, Tokenizer, models, pre_tokenizers

        ranks, spelled = self._ranks, self._spelled
        pairs = [merged_from(t, ranks) for t in sorted(ranks, key=ranks.get) if len(t) > 1]
        tokenizer = Tokenizer(models.BPE({spelled[t]: r for t, r in ranks.items()},
                                         [(spelled[p[0]], spelled[p[1]]) for p in pairs if p], ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(Regex(WORDS), "isolated"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        return PieceEncoder(tokenizer, BEFORE_SPACE, REMEMBERED)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, the first character of each and the one behind, and how many each text has."""
        # Bytes that aren't UTF-8 become U+FFFD.
        texts = [t.decode("utf-8", "replace").encode() for t in texts]
        ids, counts = self._encoder.ids(texts)
        begins_character = (np.frombuffer(b"".join(texts), np.uint8) & 0xC0) != 0x80
        character = np.cumsum(begins_character)
        stops = np.cumsum(self._lengths[ids])
        sizes = np.array([len(t) for t in texts], np.int64)
        before = np.repeat(np.concatenate([[0], character])[np.cumsum(sizes) - sizes], counts)
        return ids, character[stops - self._lengths[ids]] - 1 - before, character[stops - 1] - before, counts

    def release(self) -> None:
        """Give back the memory of the texts encoded so far."""
        self._encoder.forget_all()

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all tokens in a row."""
        lengths = self._lengths[ids]
        shift = self._begins[ids] - (np.cumsum(lengths) - lengths)
        return self._bytes[np.repeat(shift, lengths) + np.arange(lengths.sum())]

    def token_texts(self, ids: list[int]) -> list[str]:
        """What each token adds to the text; a character belongs to the token that completes it."""
        reader = codecs.getincrementaldecoder("utf-8")("replace")
        return [reader.decode(self._tokens[t], i == len(ids)) for i, t in enumerate(ids, 1)]


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """This process's codec of a rank file; later tasks of a worker use it again."""
    return Codec(path)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with the tokens of ``text``: ``ids``, and the characters from ``starts`` to before ``ends`` that each covers.

    Special tokens in a text are ordinary text. NULL counts as empty. Columns
    of these three names are replaced. The file must exist on every executor.
    Texts pass in slices of a few megabytes.
    """
    docs = docs.drop(*TOKENS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch.column("text")):
                *values, counts = codec(ranks_path).encode(part.to_pylist())
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(at, len(part)).columns,
                     *[pa.ListArray.from_arrays(offsets, pa.array(v, pa.int32())) for v in values]],
                    [*batch.schema.names, *TOKENS])
                at += len(part)
        # The worker may decode next, beside another one that encodes.
        codec(ranks_path).release()

    schema = StructType(list(docs.schema.fields))
    for name in TOKENS:
        schema.add(name, ArrayType(IntegerType()))
    return docs.mapInArrow(run, schema)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes that token ids stand for, UTF-8 unless a character is cut at an end. NULL counts as no ids."""
    @F.arrow_udf("binary")
    def run(column: pa.Array) -> pa.Array:
        own = codec(ranks_path)
        flat = column.flatten().to_numpy(zero_copy_only=False)
        stops = np.cumsum(np.nan_to_num(column.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
        out, start = [], 0
        for stop in stops:
            out.append(own.decode(flat[start:stop]).tobytes())
            start = stop
        return pa.array(out, pa.binary())

    return run(ids)


def token_texts(ids: Column, ranks_path: str) -> Column:
    """The text that each token adds; a character split over tokens comes with the last of them."""
    @F.arrow_udf("array<string>")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([codec(ranks_path).token_texts(own or []) for own in column.to_pylist()], pa.list_(pa.string()))

    return run(ids)
