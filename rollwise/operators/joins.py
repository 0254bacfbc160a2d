"""Joining a large DataFrame to a derived one whose size is only known at run
time (per-group statistics, flagged keys, a batch's keys).

The derived side is written to the shared checkpoint folder and counted.  That
cuts its lineage, so a lost executor does not recompute the scan behind it,
and its exact size decides the plan: a side within the row limit is broadcast
and the large side is never shuffled; a larger side is joined by shuffling
both, where adaptive execution splits partitions that a hot key makes large.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.session import BROADCAST_ROW_LIMIT, shared_root

log = logging.getLogger("rollwise")


def _skew_splitting_on(df: DataFrame) -> bool:
    conf = df.sparkSession.conf
    return (
        conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
        and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true"
    )


def materialize(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` to the shared folder and return it with its row count."""
    shared_root(df.sparkSession)
    saved = df.checkpoint(eager=True)
    return saved, saved.count()


def join_derived(
    large: DataFrame,
    derived: DataFrame,
    on: list[str],
    how: str,
    limit: int = BROADCAST_ROW_LIMIT,
    known_rows: int | None = None,
) -> DataFrame:
    """``large.join(derived, on, how)`` with the broadcast decided by a count.

    ``how`` must keep ``large`` as the streamed side: inner, left, left_semi or
    left_anti.  When ``derived`` is already materialized and its row count is
    known, pass ``known_rows`` to skip the checkpoint.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if known_rows is None:
        saved, rows = materialize(derived)
    else:
        saved, rows = derived, known_rows
    if rows <= limit:
        return large.join(F.broadcast(saved), on, how)
    if not _skew_splitting_on(large):
        log.warning(
            "joining %d derived rows by shuffle with adaptive skew splitting off: "
            "a hot key will make one task as large as its rows", rows,
        )
    return large.join(saved, on, how)
