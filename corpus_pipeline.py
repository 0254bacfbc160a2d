"""The corpus pipeline: documents from raw text to a training mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwise.llm import stages
from rollwise.llm.tables import materialise

STAGES = [
    ("quality rules", stages.keep_quality),
    ("line dedup", stages.remove_repeated_lines),
    ("near-duplicates", stages.keep_one_of_each_group),
    ("benchmark decontamination", stages.remove_benchmark_leaks),
    ("source mix", stages.mix_to_targets),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
