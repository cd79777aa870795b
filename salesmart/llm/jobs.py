"""Corpus jobs: each reads the tables of a folder, runs one operator over all rows and returns its result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import (
    decontamination, licences, near_duplicates, packing, personal_data, quality, repeats, sharding, toxicity, vector_codes, warc,
)
from salesmart.sources.storage import RunFolder


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read(spark, source_dir, "documents").select(F.col("doc_id").alias("id"), "text")


def tokenizer_path() -> str:
    """Vocabulary of the packed sequences, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of each document under a word-shingle similarity of 0.85, and whether it is the one to keep."""
    found = near_duplicates.similar_classes(documents(spark, source_dir), RunFolder(spark, "near-duplicates"), percent=85)
    return found.select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id", (F.col("id") == F.col("component_id")).alias("kept")
    )


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of each document by a model fitted on three quarters of the labelled ones.

    `held_out` marks the quarter of all documents whose labels the model never saw.
    """
    part = F.crc32(F.col("id").cast("string")) % 4
    docs = documents(spark, source_dir)
    labels = read(spark, source_dir, "labels").select(F.col("doc_id").alias("id"), "toxic")
    model = toxicity.fit_toxicity(docs, labels.where(part != 2))
    return toxicity.score_toxicity(docs, model).select(
        F.col("id").alias("doc_id"), F.coalesce(part == 2, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Layout of all documents in training sequences of 1024 tokens, with a checksum of each piece's ids."""
    return packing.pack_documents(documents(spark, source_dir), tokenizer_path()).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def judge_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality measures of each document and whether it is worth keeping."""
    judged = quality.judge_quality(documents(spark, source_dir), RunFolder(spark, "quality"))
    return judged.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "quality",
    )


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the spans found by form, and all spans."""
    found = personal_data.find_personal_data(documents(spark, source_dir), RunFolder(spark, "personal-data"))
    counts = [
        personal_data.count_kind(F.col("base"), kind.name).alias(f"n_{kind.name}") for kind in personal_data.KINDS
    ]
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def shard_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of each document in 24 shards that follow its language, source and length."""
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    docs = read(spark, source_dir, "documents").select(
        "doc_id", (F.length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source"
    )
    placed = sharding.hilbert_shards(docs, ["lang", "source", "size"], "doc_id", 24, RunFolder(spark, "shards"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read the archives back and list their records."""
    pages = read(spark, source_dir, "pages").select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"))
    store = RunFolder(spark, "archives")
    archives = warc.write_archives(pages, store)
    return warc.read_archives(archives).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def scan_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known licence texts and notices in each document, as a whole or as a line of its own."""
    return licences.scan_licences(documents(spark, source_dir)).withColumnRenamed("id", "doc_id")


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontamination.find_leaks(documents(spark, source_dir), read(spark, source_dir, "benchmark")).withColumnRenamed("id", "doc_id")


def remove_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of each document that repeat earlier text, and a digest of the rest."""
    cleaned = repeats.remove_repeats(documents(spark, source_dir), RunFolder(spark, "repeats", compression="zstd"))
    return cleaned.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def encode_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte code of each embedding with its error, the error of all embeddings with its label, and a digest of the codebooks."""
    store = RunFolder(spark, "vector-codes")
    vectors = read(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    coded, books = vector_codes.encode_vectors(vectors, store)
    coded = store(coded, "codes")
    # Stored, so that Spark can split a label that most embeddings have.
    by_label = store(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "labels")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")), "left").select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
