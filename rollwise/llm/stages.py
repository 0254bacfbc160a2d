"""Pipeline stages: documents in, documents out.

Every stage keeps the columns of the documents it gets and applies one
operator's decisions to them.  Rows and columns follow the operators' rules for
nulls, empty texts, repeated rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.llm import decontamination, line_dedup, line_quality, near_duplicates, source_mix
from rollwise.llm.tables import match_rows


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failed lines."""
    return line_quality.keep_clean(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without passages that earlier ones have.  Rows without a
    doc_id stay as they are; ``n_chars``, where there is one, follows the text."""
    text = F.col("deduplicated.text")
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return line_dedup.mark_repeated_lines(docs).select(
        *[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest
    doc_id; rows that repeat it stay."""
    groups = near_duplicates.group_near_duplicates(docs)
    copies = groups.where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontamination.find_benchmark_items(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the mix, with ``taken``: how many words to train on.

    A document is read ``taken // size`` times and then for the rest of its
    words.  Rows without a doc_id or source are mixed like all others, rows that
    are equal share their words evenly, and texts without words go.  Columns
    ``size`` and ``taken`` that the documents bring are replaced.
    """
    mix = source_mix.mix_sources(docs).groupBy("doc_id", "source", "text_key").agg(
        F.max("size").alias("size"), F.floor(F.sum("taken") / F.count("*")).alias("taken"))
    own = [F.col(f"doc.`{c}`") for c in docs.columns if c.lower() not in ("size", "taken")]
    return match_rows(docs, mix.where("taken > 0"), ["doc_id", "source"], "inner").select(
        *own, "found.size", "found.taken")
