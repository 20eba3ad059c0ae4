"""Token counts of whole texts.

An Arrow function returns lengths only; no ids leave the worker. Batches
are re-cut by bytes and long texts are encoded in pieces, cut where no
token crosses (``farebox.llm.encoding``), so counts equal those of the
whole text.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.llm.batches import slices
from farebox.llm.encoding import AT_WHITE_SPACE, encoder


def token_count(text: Column, tokenizer_path: str, boundary: str = AT_WHITE_SPACE) -> Column:
    """Number of tokens of ``text`` by the tokenizer file, without added special tokens.

    NULL and empty texts count 0. Special tokens written in a text count as
    the tokenizer handles them by default. The file must exist on every
    executor. ``boundary`` names the safe cut of that tokenizer.
    """
    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        lengths = encoder(tokenizer_path, boundary).lengths
        return pa.array([int(n) for part in slices(column)
                         for n in lengths(part.to_pylist())], pa.int64())

    return count(text)
