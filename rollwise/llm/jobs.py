"""Corpus jobs over a folder of tables: each takes (spark, data_dir).

A job reads whole tables, applies one operator of this package with its
production settings and returns one row for each document, pair or
conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm import (
    chat_format,
    decontamination,
    fingerprints,
    hidden_markov,
    license_scan,
    line_dedup,
    line_quality,
    near_duplicates,
    phrases,
    ranked_search,
    repeated_bytes,
    source_mix,
    toxicity,
)

TOXIC_FROM = 0.3


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(n: int) -> Column:
    """One of ``n`` parts of the documents, by a checksum of the id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % n


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from three quarters of the labels."""
    held_out = _fold(4) == 2
    scores = toxicity.score_toxicity(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels").where(~held_out))
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence mentions and notices in every document."""
    return license_scan.scan_licenses(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return line_quality.clean_lines(_table(spark, data_dir, "documents")).drop("clean_text")


def source_word_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a training mix takes from every document."""
    return source_mix.mix_sources(_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    return line_dedup.remove_repeated_lines(_table(spark, data_dir, "documents")).select(
        "doc_id", "deduplicated.text", "deduplicated.n_removed")


def repeated_byte_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur earlier."""
    kept = repeated_bytes.remove_repeated_bytes(_table(spark, data_dir, "documents"))
    return kept.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontamination.find_benchmark_items(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read back from the text."""
    formatted = chat_format.format_conversations(conversations)
    turns = chat_format.parse(F.col("formatted"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.filter("segments", lambda s: s["loss"])
    learnt = F.array_join(F.transform(learnt, lambda s: chat_format.unescape(s["text"])), "")
    return formatted.select(
        "conv_id", F.size(turns).cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(learnt).cast("bigint").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document, learnt from nine tenths of them."""
    held_out = _fold(10) == 0
    scores = hidden_markov.score_texts(_table(spark, data_dir, "documents"), ~held_out)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.group_near_duplicates(_table(spark, data_dir, "documents"), words=4)


def language_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_table(spark, data_dir, "documents"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document, before and after an edit."""
    return fingerprints.compare_with_edits(_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
