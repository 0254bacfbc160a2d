"""Loading landed readings into a keyed store: which row of a key counts, and why
the others do not."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwise.operators.joins import materialize

KEY = ["series", "ts"]


class KeyedLoad(NamedTuple):
    """``new``: one row (series, ts, value) for each key the store lacks.
    ``rejected``: every other landed row with its ``reason``; ``row_count`` says how
    often it landed."""

    new: DataFrame
    rejected: DataFrame


def resolve_landed(landed: DataFrame, stored: DataFrame) -> KeyedLoad:
    """Split ``landed`` (series, ts, value, received_at, batch_id) into the readings a
    store keyed on series and time takes and those it does not.

    The latest landed row of a key counts, even without a reading; of rows landed at
    the same moment the greatest reading does.  The reasons are ``null_key``,
    ``already_stored`` (the store keeps its reading) and ``superseded``.

    Keys are summarized before anything is joined, so a key with very many rows is one
    row per task in the shuffle.
    """
    columns = [*KEY, "received_at", "value", "batch_id"]
    landed = landed.select(*columns)
    keyed = landed.where("series is not null and ts is not null")
    best = F.max(F.struct("received_at", "value", "batch_id")).alias("best")
    held = stored.select(*KEY, F.lit(True).alias("held"))
    keys, _ = materialize(
        keyed.groupBy(*KEY).agg(best, F.count("*").alias("n")).join(held, KEY, "left")
        .withColumn("held", F.coalesce("held", F.lit(False)))
    )
    contested = keys.where("held or n > 1").select(*KEY, "best", "held")
    is_best = F.struct("received_at", "value", "batch_id").eqNullSafe(F.col("best"))
    # One of the rows equal to the best one is loaded.
    loaded = F.when(~F.col("held") & is_best, 1).otherwise(0)
    lost = (
        keyed.join(contested, KEY)
        .groupBy(*columns, "held", loaded.alias("loaded")).agg(F.count("*").alias("rows"))
        .select(*columns, F.when(F.col("held"), "already_stored").otherwise("superseded").alias("reason"),
                (F.col("rows") - F.col("loaded")).alias("row_count"))
        .where("row_count > 0")
    )
    nameless = landed.where("series is null or ts is null").groupBy(*columns).agg(
        F.lit("null_key").alias("reason"), F.count("*").alias("row_count"))
    return KeyedLoad(keys.where(~F.col("held")).select(*KEY, F.col("best.value").alias("value")), lost.unionByName(nameless))
