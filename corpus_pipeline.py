"""From raw documents to token files: quality, near-duplicates, benchmark leaks, mixture, tokens.

Each stage works on what the one before it kept, written as Parquet and
read again, so a run that breaks off loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farebox.llm.compression import judged
from farebox.llm.decontamination import find_leaks
from farebox.llm.mixture import mixed_texts
from farebox.llm.queries import tokenizer_file
from farebox.llm.similarity_join import BROADCAST_IDS, drop_near_duplicates
from farebox.llm.token_files import token_files
from farebox.operators.joins import bounded_broadcast
from farebox.session import fresh_dir
from farebox.sources.tables import read_table
from farebox.tables import write_parquet


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; NULL and empty texts don't."""
    return judged(docs).filter("quality.kept").select("doc.*")


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def unleaked_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table; rows that share an id go together."""
    leaks = find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    leaks = write_parquet(leaks, fresh_dir(spark, "leaked"))
    return docs.join(bounded_broadcast(leaks, BROADCAST_IDS), "doc_id", "left_anti").select(docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mixture of sources takes them."""
    return mixed_texts(docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mixture in token files; where each document lies in the corpus."""
    return token_files(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", unleaked_documents),
    ("source mixture", mixed_documents),
    ("token files", tokenized_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        docs = write_parquet(stage(spark, docs, sf_dir), f"{folder}/{i}")
    return docs
