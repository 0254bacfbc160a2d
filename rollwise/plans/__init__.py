"""Runnable jobs over a folder of metric tables.

Each job takes ``(spark, data_dir)``: ``data_dir`` holds ``qos_samples``,
``keyed_samples``, ``sample_batch`` and ``compact_hourly`` as Parquet.  Jobs
that write keep their tables under ``work_dir``, by default a fresh folder in
the session's shared checkpoint folder; pass the same ``work_dir`` again to
resume a stopped run.
"""
