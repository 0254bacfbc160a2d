"""Preparation of text corpora for language-model training: cleaning, scoring,
deduplication, decontamination, mixing and formatting, as Spark jobs."""
