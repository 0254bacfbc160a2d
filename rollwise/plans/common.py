"""Helpers shared by the jobs."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import SparkSession

from rollwise.session import new_work_dir

log = logging.getLogger("rollwise")


def work_folder(spark: SparkSession, job: str, work_dir: str | None) -> str:
    """``work_dir`` when given, else a fresh folder for ``job`` in the shared root."""
    return work_dir.rstrip("/") if work_dir else new_work_dir(spark, job)


def database_name(work: str) -> str:
    """A database name unique to one work folder: its last part, readable,
    plus a hash of the whole path, so folders with the same last part do not
    share a database."""
    path = work.rstrip("/")
    tail = "".join(ch if ch.isalnum() else "_" for ch in path.rsplit("/", 1)[-1])[:32]
    return f"rollwise_{tail}_{hashlib.sha1(path.encode()).hexdigest()[:10]}"
