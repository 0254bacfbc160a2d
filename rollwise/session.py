"""Session-level settings the jobs read: where shared work files go, how large
a DataFrame may be before it is no longer broadcast, and how many rows a task
groups."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows a job broadcasts after counting them.  Key and
# statistics rows are a few dozen bytes, so this stays well under the memory
# an executor sets aside for a broadcast table.
BROADCAST_ROW_LIMIT = 2_000_000

# Rows that one task gets when nearly every row has a key of its own.  Grouping
# holds a few hundred bytes for each key, so a task needs some 200 MB.
ROWS_PER_TASK = 500_000


def task_count(df: DataFrame, least: int) -> int:
    """Tasks (``least`` or more) to deal the rows of ``df`` to, so that none gets
    more as the table grows.  Counting a stored table reads no column."""
    return max(least, -(-df.count() // ROWS_PER_TASK))


def group_in_place(
    df: DataFrame,
    by: list[Column],
    group: Callable[[DataFrame], DataFrame],
    held: int = 1,
    counted: DataFrame | None = None,
) -> DataFrame:
    """``group(df)`` for a ``group`` whose every step groups by ``by`` and more.

    Rows that agree in ``by`` are dealt to one task first, so no step shuffles them
    again.  This suits rows that nearly all have a key of their own, which combining
    before a shuffle does not reduce.  Where very many share a key (an unset clock
    stamps 1970-01-01), a task would get far more rows than the others.  The rows of
    such tasks are grouped apart, where each step combines them before it shuffles.

    Steps in one task feed each other, so more than one may hold a row at a time.
    With ``held`` times as many tasks they need no more memory.  ``counted`` has the
    same rows as ``df`` before a costly step, such as a join.
    """
    counted = df if counted is None else counted
    tasks = held * task_count(counted, df.sparkSession.sparkContext.defaultParallelism)
    task = F.pmod(F.hash(*by), F.lit(tasks))
    per_task = counted.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("rows"))
    crowded = [r["task"] for r in per_task.where(F.col("rows") * held > 2 * ROWS_PER_TASK).collect()]
    if not crowded:
        return group(df.repartition(tasks, *by))
    apart = task.isin(crowded)
    return group(df.where(~apart).repartition(tasks, *by)).unionByName(group(df.where(apart)))


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` or, failing that, from the folder set
    with ``SparkContext.setCheckpointDir``.  Jobs keep checkpoints and staged
    tables under it, so every executor and a restarted driver can reach them.
    A cluster session must name one.  A ``local`` session, whose executors
    share the driver's disk, gets a fresh temporary folder when it names none.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "No shared folder: set spark.checkpoint.dir (or call "
                "SparkContext.setCheckpointDir) before running a job that writes."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollwise-"))
        root = sc.getCheckpointDir()
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/rollwise/{job}/{uuid.uuid4().hex}"
