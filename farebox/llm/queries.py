"""Jobs over a folder of tables: each reads its whole table, applies one operator and returns its result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm import byte_bpe
from farebox.llm.archives import archive_pages
from farebox.llm.collocations import collocations
from farebox.llm.compression import judged
from farebox.llm.conversation_repair import repair_plans, repaired_turns
from farebox.llm.decontamination import find_leaks
from farebox.llm.mixture import mix
from farebox.llm.secret_scan import listed, secret_spans
from farebox.llm.similarity_join import similar_documents
from farebox.llm.site_lines import drop_site_boilerplate
from farebox.llm.token_counts import token_count
from farebox.llm.token_files import token_files
from farebox.llm.toxicity import toxicity, train
from farebox.sources.tables import read_table

CONTEXT_TOKENS = 2048
TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names, the same on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pages through WARC archives with a gzip member per record, read back by offset."""
    return archive_pages(read_table(spark, sf_dir, "pages")).drop("payload", "url")


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents through binary files of frequency-ranked token ids."""
    return token_files(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mixture of all sources takes from each document."""
    return mix(read_table(spark, sf_dir, "documents"))


def compression_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word, symbol and repetition counts per document with the verdict of the compression bands."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    return judged(docs).select("doc.doc_id", "quality.*")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Page texts without the lines that their site repeats."""
    return drop_site_boilerplate(read_table(spark, sf_dir, "pages"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens per document, and whether they exceed a context of 2,048."""
    docs = read_table(spark, sf_dir, "documents")
    return docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                       token_count(F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("n_tokens")
                       ).withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar_documents(read_table(spark, sf_dir, "documents"))


def secrets_found(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suspected secrets per document: counts by pattern, a digest of those spans, and all spans."""
    docs = read_table(spark, sf_dir, "documents")
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("found", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(listed(known), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it they hold."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of a quarter of them."""
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs, labels.filter(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity(F.col("text"), model).alias("score")
                       ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words keep together most."""
    return collocations(read_table(spark, sf_dir, "documents"), first=2000)


def byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents to token ids of a byte-level vocabulary and back: counts, and digests of ids and decoded bytes.

    ``n_chars`` is the number of characters that the tokens cover.
    """
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    docs = byte_bpe.encode(read_table(spark, sf_dir, "documents").select("doc_id", "text"), ranks)
    docs = docs.select("doc_id", "ids", F.coalesce(F.get("ends", F.size("ends") - 1), F.lit(0)).alias("n_chars"))
    return docs.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                       F.sha2(byte_bpe.decode(F.col("ids"), ranks), 256).alias("decoded_sha256"), "n_chars")


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text for each of ``conversations``."""
    plans = repair_plans(turns, conversations)
    texts = repaired_turns(turns, plans).filter("sha256 IS NOT NULL").select(F.col("conv_id").alias("own"), "sha256")
    return plans.join(texts, F.col("conv_id").eqNullSafe(F.col("own")), "left").select(
        *plans.columns, F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))
