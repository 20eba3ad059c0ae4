"""Token ids in binary files: frequent tokens get small numbers, small numbers take few bytes.

A file is a row of blocks, each of whole documents. A block ranks its ids by
how often it uses them. A rank takes one to four bytes; two bits in a
separate run of control bytes say how many, four ranks to a control byte. A
reader expands a whole block with one table lookup.

A block holds, all little-endian: three 32-bit numbers (its ids, its
distinct ids, its data bytes), the distinct ids from the most frequent on in
32 bits each, the control bytes and the data bytes. The index says where
each document lies.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.batches import slices, store
from farebox.llm.encoding import BEFORE_SPACE, encoder
from farebox.session import fresh_dir
from farebox.tables import write_parquet

INDEX = "doc_id long, shard int, file string, block long, first long, n_tokens long"
# Text in a block.
BLOCK_BYTES = 4 << 20

DECODED = "doc_id long, start long, n_tokens long, ids_crc32 long"

# By control byte: which of 4 x 4 bytes are in the data.
PRESENT = np.array([[byte <= (control >> 2 * i & 3) for i in range(4) for byte in range(4)]
                    for control in range(256)])


def pack(ids: np.ndarray) -> bytes:
    """A block of token ids."""
    times = np.bincount(ids)
    by_rank = np.argsort(-times, kind="stable")[:np.count_nonzero(times)]
    rank = np.zeros(len(times), "<u4")
    rank[by_rank] = np.arange(len(by_rank))
    ranks = np.concatenate([rank[ids], np.zeros(-len(ids) % 4, "<u4")])
    more = ((ranks >= 1 << 8).astype(np.uint8) + (ranks >= 1 << 16) + (ranks >= 1 << 24)).reshape(-1, 4)
    control = (more[:, 0] | more[:, 1] << 2 | more[:, 2] << 4 | more[:, 3] << 6).astype(np.uint8)
    data = ranks.view(np.uint8)[PRESENT[control].reshape(-1)]
    head = np.array([len(ids), len(by_rank), len(data)], "<u4")
    return b"".join(x.tobytes() for x in (head, by_rank.astype("<u4"), control, data))


def unpack(source) -> np.ndarray:
    """The token ids of the block at the position of an open file."""
    n, distinct, size = map(int, np.frombuffer(source.read(12), "<u4"))
    by_rank = np.frombuffer(source.read(4 * distinct), "<u4")
    control = np.frombuffer(source.read((n + 3) // 4), np.uint8)
    out = np.zeros(len(control) * 16, np.uint8)
    out[PRESENT[control].reshape(-1)] = np.frombuffer(source.read(size), np.uint8)
    return by_rank[out.view("<u4")[:n]]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int,
                      boundary: str = BEFORE_SPACE) -> DataFrame:
    """Encode whole texts (``doc_id``, ``text``) into files in ascending id order.

    NULL texts count as empty; every document ends with ``end_id``. Returns
    the index, which also lies in ``folder``. All executors must share the
    folder; files the index doesn't name are left from lost tasks.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = store(f"{folder}/tokens")
        files.create_dir(root)
        name, block = f"{uuid.uuid4().hex}.ids", 0
        own = encoder(tokenizer_path, boundary)
        with files.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in batches:
                at = 0
                for part in slices(batch.column("text"), BLOCK_BYTES):
                    found, counts = map(np.concatenate, zip(*[own.ids(few.to_pylist()) for few in slices(part)]))
                    ends = np.cumsum(counts)
                    # The end id goes behind each document.
                    packed = pack(np.insert(found, ends, end_id))
                    out.write(packed)
                    n = len(part)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").slice(at, n), batch.column("shard").slice(at, n),
                         pa.array([name] * n), pa.array(np.full(n, block)),
                         pa.array(ends - counts + np.arange(n)), pa.array(counts + 1)],
                        [c.split()[0] for c in INDEX.split(", ")])
                    block += len(packed)
                    at += n

    ordered = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
               .withColumn("shard", F.spark_partition_id()))
    return write_parquet(ordered.mapInArrow(write, INDEX), f"{folder}/index")


def read_token_files(index: DataFrame, folder: str) -> DataFrame:
    """Per document, from the files: its place in the corpus, token count and the checksum of its ids.

    ``start`` is the number of ids before the document, ``ids_crc32`` the
    CRC-32 of its ids as little-endian 32-bit numbers. Documents with equal
    ids follow each other in the order they were written.
    """
    shards = index.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    shards = shards.select("shard", (F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")).alias("before"))
    blocks = index.groupBy("shard", "file", "block").agg(F.sum("n_tokens").alias("tokens"))
    line = Window.partitionBy("shard").orderBy("block")
    blocks = blocks.withColumn("earlier", F.sum("tokens").over(line) - F.col("tokens")).join(shards, "shard")
    blocks = blocks.select("file", "block", (F.col("earlier") + F.col("before")).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = store(f"{folder}/tokens")
        at = source = found = None
        for batch in batches:
            rows = batch.to_pydict()
            sums = []
            for name, block, first, n in zip(rows["file"], rows["block"], rows["first"], rows["n_tokens"]):
                if (name, block) != at:
                    if at is None or name != at[0]:
                        source = files.open_input_file(f"{root}/{name}")
                    source.seek(block)
                    found, at = unpack(source), (name, block)
                sums.append(zlib.crc32(found[first:first + n]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.add(rows["start"], rows["first"], dtype=np.int64)),
                 batch.column("n_tokens"), pa.array(sums, pa.int64())], [c.split()[0] for c in DECODED.split(", ")])

    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (index.join(blocks, ["file", "block"]).repartition(tasks, "file", "block")
            .sortWithinPartitions("file", "block", "first")
            .select("doc_id", "file", "block", "first", "n_tokens", "start").mapInArrow(read, DECODED))


def token_files(docs: DataFrame, tokenizer_path: str, end_id: int, boundary: str = BEFORE_SPACE) -> DataFrame:
    """Documents encoded into token files in the session's work folder, and what these hold."""
    folder = fresh_dir(docs.sparkSession, "tokens")
    return read_token_files(write_token_files(docs, folder, tokenizer_path, end_id, boundary), folder)
