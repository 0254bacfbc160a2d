"""Structured Streaming jobs over a landing folder of readings.

Collectors drop Parquet files with the landed-samples layout into a landing
folder; each job reads it as a file stream, oldest file first, and keeps its
progress in a checkpoint folder so a restart resumes after the last committed
micro-batch.
"""
