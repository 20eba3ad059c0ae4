"""Near-duplicate documents: a similarity join on shingle sets with a count-vector R-tree.

Comparing all documents is out of the question, so sets are first dealt to
buckets in which similar ones meet. A set is a sparse vector of counts over
very many hash groups; neighbouring occupied groups, from the lowest on, are
its keys. Sets that share three quarters of their elements have a key in
common, but for a chance of 2e-8. Each bucket is searched with an R-tree
(``farebox.llm.count_tree``), and every pair it lets through is compared.

What keeps large groups of copies cheap: equal sets are one node from the
start, buckets with the same members are searched once, and a search only
returns the links that connect its members, not all pairs. A bucket too
large for one task is cut into parts. Each part also holds a few pivots of
the bucket, which joins most of the copies. Whatever is then still outside
the bucket's main group is dealt to blocks, and each block meets each part in
a task of its own: no task holds more than two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.batches import slices
from farebox.llm.components import components
from farebox.llm.count_tree import spanning_links
from farebox.llm.shingles import shingle_sets
from farebox.operators.joins import bounded_broadcast
from farebox.session import fresh_dir
from farebox.tables import write_parquet

MIN_PERCENT = 75
KEYS = 32
PART = 2048
# Short rows of ids are broadcast up to this number, about 50 MB; beyond it they are shuffled.
BROADCAST_IDS = 1_000_000


def _points(text: Column) -> Column:
    """Number of shingles, fingerprint of the set and its bucket keys."""
    @F.arrow_udf("n long, copy binary, keys array<long>")
    def point(column: pa.Array) -> pa.Array:
        sizes, copies, keys = [], [], []
        for part in slices(column):
            for own in shingle_sets(part):
                sizes.append(len(own))
                copies.append(xxhash.xxh3_128_digest(own.tobytes()) if len(own) else None)
                low = own[:KEYS + 1]
                # Two neighbours make a key; a set of one element is its own.
                pairs = low[:-1] * np.uint64(0xD6E8FEB86659FD93) ^ low[1:] if len(low) > 1 else low
                keys.append(pairs.view(np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(copies, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["n", "copy", "keys"])

    return point(text)


def _sets(text: Column) -> Column:
    """The shingle set as bytes."""
    @F.arrow_udf("binary")
    def members(column: pa.Array) -> pa.Array:
        return pa.array([own.tobytes() for part in slices(column) for own in shingle_sets(part)], pa.binary())

    return members(text)


def _search(members: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) inside each (``bucket``, ``block``, ``part``); members of one ``label`` are joined already.

    Where members have a ``side``, only those of different sides are compared.
    """
    def search(rows: pa.Table) -> pa.Table:
        nodes = rows.column("node").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in rows.column("members").to_pylist()]
        labels = rows.column("label").to_pylist()
        sides = rows.column("side")
        links = spanning_links(sets, percent, labels, None if sides.null_count else sides.to_numpy())
        return pa.table({"a": pa.array([nodes[i] for i, _ in links], pa.int64()),
                         "b": pa.array([nodes[j] for _, j in links], pa.int64())})

    return members.groupBy("bucket", "block", "part").applyInArrow(search, "a long, b long")


def similar_documents(docs: DataFrame, percent: int = MIN_PERCENT, part: int = PART) -> DataFrame:
    """Groups of near-duplicate documents (``doc_id``, ``text``).

    Two documents are linked when their sets of five-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more. Returns doc_id,
    n_shingles and component_id, the smallest id a document reaches over
    links, one row per input row. Documents without words are linked with
    nothing. Rows that repeat an id are linked; rows without one get no
    component.
    """
    folder = fresh_dir(docs.sparkSession, "similar")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    points = write_parquet(docs.select("doc_id", _points(F.col("text")).alias("p")).select("doc_id", "p.*"),
                           f"{folder}/points")
    # Equal sets are one node, named by their smallest id.
    nodes = write_parquet(
        points.filter("n > 0 AND doc_id IS NOT NULL").groupBy("copy")
        .agg(F.min("doc_id").alias("node"), F.first("keys").alias("keys")), f"{folder}/nodes")

    keys = nodes.select("node", F.explode(F.array_distinct("keys")).alias("bucket"))
    shared = keys.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.min("node").alias("low"), F.max("node").alias("high"),
        F.bit_xor(F.xxhash64("node")).alias("who")).filter("size > 1")
    buckets = write_parquet(
        shared.groupBy("size", "low", "high", "who").agg(F.min("bucket").alias("bucket")), f"{folder}/buckets")
    members = write_parquet(keys.join(bounded_broadcast(buckets, BROADCAST_IDS), "bucket").select("bucket", "size", "low", "high", "node"),
                            f"{folder}/members")

    busy = bounded_broadcast(members.select(F.col("node").alias("doc_id")).distinct(), BROADCAST_IDS)
    sets = write_parquet(docs.join(busy, "doc_id", "left_semi")
                         .select(F.col("doc_id").alias("node"), _sets(F.col("text")).alias("members")),
                         f"{folder}/sets")

    parts = F.ceil(F.col("size") / part).cast("int")
    own = F.pmod(F.xxhash64("node"), parts).cast("int")
    everywhere = F.sequence(F.lit(0), parts - 1)
    pivot = F.col("node").isin(F.col("low"), F.col("high"))
    dealt = write_parquet(members.select(
        "bucket", "node", F.col("node").alias("label"), F.lit(0).alias("block"), F.lit(None).cast("int").alias("side"),
        F.explode(F.when(pivot, everywhere).otherwise(F.array(own))).alias("part")), f"{folder}/dealt")
    links = write_parquet(_search(sets.join(bounded_broadcast(dealt, BROADCAST_IDS), "node"), percent),
                          f"{folder}/links")

    large = members.filter(F.col("size") > part)
    if not large.isEmpty():
        found = components(links)
        large = large.join(found, F.col("node") == F.col("id"), "left").select(
            "bucket", "size", "node", F.coalesce("component", "node").alias("label"))
        # A bucket whose members are all joined by now needs no second search.
        main = (large.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
                .groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("main"),
                                       (F.sum("n") - F.max("n")).alias("outside")).filter("outside > 0"))
        blocks = F.ceil(F.col("outside") / part).cast("int")
        block = F.pmod(F.xxhash64("node"), blocks).cast("int")
        meeting = lambda block, part, side: F.struct(block.alias("block"), part.alias("part"), side.cast("int").alias("side"))
        # A block is searched by itself (part -1), then against the parts: members of the main group and of later blocks.
        asks = F.transform(F.sequence(F.lit(-1), parts - 1), lambda p: meeting(block, p, F.when(p >= 0, 1)))
        answers = lambda n: F.transform(F.slice(F.sequence(F.lit(0), blocks - 1), 1, n), lambda b: meeting(b, own, F.lit(0)))
        dealt = write_parquet(
            large.join(main, "bucket").select("bucket", "node", "label", F.explode(
                F.when(F.col("label") == F.col("main"), answers(blocks)).otherwise(F.concat(asks, answers(block)))).alias("at"))
            .select("bucket", "node", "label", "at.*"), f"{folder}/dealt-again")
        links = links.union(write_parquet(
            _search(sets.join(bounded_broadcast(dealt, BROADCAST_IDS), "node"), percent), f"{folder}/more-links"))

    groups = write_parquet(
        nodes.select("copy", "node").join(components(links), F.col("node") == F.col("id"), "left")
        .select("copy", F.coalesce("component", "node").alias("component")), f"{folder}/groups")
    return (points.select("doc_id", "n", "copy").join(groups, "copy", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id.

    Every row has a key of its own, so rows that repeat an id are judged by
    their text. Rows without an id or without words stay.
    """
    folder = fresh_dir(docs.sparkSession, "distinct")
    # The columns of the documents stay in a struct, whatever they are called.
    rows = write_parquet(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("doc")), f"{folder}/rows")
    named = rows.select("row_key", "doc.doc_id", "doc.text").filter("doc_id IS NOT NULL")
    copies = write_parquet(
        similar_documents(named.select(F.col("row_key").alias("doc_id"), "text"), percent)
        .filter("component_id <> doc_id").select(F.col("doc_id").alias("member"), "component_id"), f"{folder}/copies")
    members = copies.union(copies.select("component_id", "component_id").distinct())
    members = write_parquet(
        named.select("row_key", F.col("doc_id").cast("long").alias("doc_id"))
        .join(bounded_broadcast(members, BROADCAST_IDS), F.col("row_key") == F.col("member"))
        .select("component_id", "doc_id", "member"), f"{folder}/members")
    first = (members.groupBy("component_id").agg(F.min(F.struct("doc_id", "member")).alias("first"))
             .select(F.col("first.member").alias("member")))
    gone = write_parquet(members.select("member").join(first, "member", "left_anti"), f"{folder}/gone")
    return (rows.join(bounded_broadcast(gone, BROADCAST_IDS), F.col("row_key") == F.col("member"), "left_anti")
            .select("doc.*"))
