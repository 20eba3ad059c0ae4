"""Benchmark decontamination: find test items inside training documents.

An item is short and a document long, so the similarity of their shingle
sets says nothing; what counts is how much of the item the document holds.
Items are kept by size with a MinHash signature of their smallest shingle
hashes. A document that holds a signature's hash and is long enough for the
item is a candidate, and its exact containment decides. All steps are
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.joins import bounded_broadcast
from farebox.session import fresh_dir
from farebox.tables import write_parquet

WORDS = 5
MIN_CONTAINMENT = 0.75
# Hashes in a signature. An item of which three quarters are in a document
# shares none of them with a chance of 0.25 ** 12, one in 16 million.
SIGNATURE = 12


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits; punctuation and line breaks don't matter."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def with_shingles(texts: DataFrame, column: str = "text") -> DataFrame:
    """``column`` replaced by ``shingles``: hashes of its five-word sequences, repeats kept."""
    others = [c for c in texts.columns if c != column]
    words = texts.select(*others, F.coalesce(_words(F.col(column)), F.array().cast("array<string>")).alias("words"))
    each = F.transform(F.sequence(F.lit(0), F.size("words") - WORDS),
                       lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(WORDS)]))
    return words.select(*others, F.when(F.size("words") >= WORDS, each)
                        .otherwise(F.array().cast("array<bigint>")).alias("shingles"))


def find_leaks(docs: DataFrame, items: DataFrame,
               min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """Documents (``doc_id``, ``text``) that hold test items (``item_id``, ``text``).

    Returns doc_id, item_id, n_shingles (distinct, of the item) and
    containment, the share of them in the document, for every pair at or
    above ``min_containment``. Items and documents under five words, empty
    or NULL match nothing. Repeated rows and items of equal text each match.
    """
    folder = fresh_dir(docs.sparkSession, "leaks")
    items = write_parquet(
        with_shingles(items.select("item_id", "text"))
        .select("item_id", F.array_sort(F.array_distinct("shingles")).alias("item"))
        .filter(F.size("item") > 0)
        .withColumn("item_key", F.monotonically_increasing_id()), f"{folder}/items")
    # The shortest document that can hold enough of an item, by item size in powers of two.
    size_class = F.floor(F.log2(F.size("item")))
    signatures = items.select(
        "item_key", F.explode(F.slice("item", 1, SIGNATURE)).alias("hash"),
        F.ceil(min_containment * F.pow(F.lit(2.0), size_class)).alias("least"))
    highest = signatures.agg(F.max("hash")).first()[0]

    docs = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    shingled = with_shingles(docs)
    seen = (shingled.select("doc_id", F.size("shingles").alias("length"),
                            F.explode(F.filter("shingles", lambda h: h <= F.lit(highest))).alias("hash")))
    candidates = write_parquet(
        seen.join(bounded_broadcast(signatures), "hash").filter("length >= least")
        .groupBy("doc_id", "item_key").agg(F.count(F.lit(1)).alias("hits"))
        .select("doc_id", "item_key"), f"{folder}/candidates")

    suspects = bounded_broadcast(candidates.select("doc_id").distinct())
    held = with_shingles(docs.join(suspects, "doc_id", "left_semi")).withColumn(
        "shingles", F.array_distinct("shingles"))
    share = F.size(F.array_intersect("item", "shingles")) / F.size("item")
    return (held.join(bounded_broadcast(candidates), "doc_id")
            .join(bounded_broadcast(items), "item_key")
            .select("doc_id", "item_id", F.size("item").cast("long").alias("n_shingles"),
                    share.alias("containment"))
            .filter(F.col("containment") >= min_containment))
