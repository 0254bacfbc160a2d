"""Repeated per-series outlier removal until nothing more goes.

Each round scores the rows left by the previous one, with statistics
recomputed, and deletes every row sharing a flagged key.  The rounds run on
small count tables rather than on the readings (see ``repeated_removal``), so
the readings are read a fixed number of times however many rounds it takes.

A round may flag only rows that cannot be deleted, because their time is
NULL and they share no key; such rows would be flagged again forever.  The
loop therefore stops at the first round that removes nothing, which is also
when no deletable row is flagged.  Every earlier round removed at least one
row, so the loop ends.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollwise.functions.measures import flag_exceeds
from rollwise.operators import outliers as ops
from rollwise.operators.joins import join_derived, materialize
from rollwise.operators.zscore import moment_aggregates, scoring, statistics_from_moments
from rollwise.plans.common import log
from rollwise.sources import samples as src


@dataclass
class RepeatedCleaning:
    remaining: DataFrame
    rounds: DataFrame


def repeated_removal(samples: DataFrame, threshold: float = 1) -> RepeatedCleaning:
    """Per-series removal at ``threshold``, repeated until a round removes no
    row.  Returns the rows left and, per round and series that lost rows, the
    rows flagged and removed.

    A flag depends only on a reading's series and value, so the rounds run on
    counts rather than rows:

    * keys whose rows all hold one value (nearly all keys) become a histogram
      of (series, value) -> rows: deleting such a key is deleting a flagged
      value, wherever it occurs;
    * keys holding different values (conflicting resends) keep their
      (series, ts, value) -> rows, since one flagged value deletes the key;
    * rows without a time are scored every round but never deleted, so they
      are a fixed histogram.

    The readings are read three times in all, whatever the number of rounds:
    to find the few keys with different values, to count the rest, and to drop
    dead values and keys at the end.  Only count tables are stored; they are
    checkpointed every round, so each round's plan starts from them.
    """
    spark = samples.sparkSession
    rows = samples.select("series", "ts", "value")
    scorable = rows.filter(F.col("series").isNotNull())
    per_key = scorable.filter(F.col("ts").isNotNull()).groupBy("series", "ts").agg(
        F.count(F.lit(1)).alias("n"), F.count("value").alias("nv"),
        F.min("value").alias("lo"), F.max("value").alias("hi"),
    )
    single = (F.col("nv") == 0) | ((F.col("nv") == F.col("n")) & (F.col("lo") == F.col("hi")))
    mixed, mixed_count = materialize(per_key.filter(~single).select(*ops.KEY, F.lit(True).alias("mixed")))
    counts, _ = materialize(
        join_derived(scorable, mixed, ops.KEY, "left", known_rows=mixed_count)
        .groupBy("series", "value", F.when(F.col("mixed"), F.col("ts")).alias("at"), F.col("ts").isNull().alias("timeless"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    values = counts.filter(F.col("at").isNull() & ~F.col("timeless")).select("series", "value", "rows")
    conflicted = counts.filter(F.col("at").isNotNull()).select("series", F.col("at").alias("ts"), "value", "rows")
    timeless = counts.filter("timeless").select("series", "value", "rows")
    # Series only drop out across rounds, so this count bounds every round's
    # statistics table and decides how it is joined.
    series_count = counts.select("series").distinct().count()
    cached = []
    dead_values = [spark.createDataFrame([], "series int, value int")]
    dead_keys = [spark.createDataFrame([], "series int, ts timestamp_ntz")]
    reports = []
    round_no = 0
    while True:
        round_no += 1
        left = values.unionByName(conflicted.groupBy("series", "value").agg(F.sum("rows").alias("rows")))
        left = left.unionByName(timeless)
        stats = statistics_from_moments(
            left.groupBy("series").agg(*moment_aggregates("value", weight="rows")), ["series"]
        )
        # The round's small tables are cached: they feed the report, the next
        # round's tables and the final delete.  Lost blocks are recomputed
        # from the checkpointed tables they derive from.
        scores = scoring(stats, ["series"]).cache()

        def flagged(table: DataFrame) -> DataFrame:
            z = (F.col("value").cast("double") - F.col("_mean")) / F.col("_sd")
            joined = join_derived(table, scores, ["series"], "inner", known_rows=series_count)
            return joined.filter(flag_exceeds(z, threshold)).drop("_mean", "_sd")

        hit_values = flagged(values).cache()
        hit_rows = flagged(conflicted).cache()
        hit_keys = hit_rows.select(*ops.KEY).distinct().cache()
        cached += [scores, hit_values, hit_rows, hit_keys]
        gone = conflicted.join(hit_keys, ops.KEY, "left_semi")
        def part(table: DataFrame, flag, gone) -> DataFrame:
            return table.select("series", flag.cast("long").alias("flag"), gone.cast("long").alias("gone"))

        zero = F.lit(0)
        summary = (
            part(hit_values, F.col("rows"), F.col("rows"))
            .unionByName(part(hit_rows, F.col("rows"), zero))
            .unionByName(part(gone, zero, F.col("rows")))
            .unionByName(part(flagged(timeless), F.col("rows"), zero))
            .groupBy("series")
            .agg(F.sum("flag").cast("long").alias("flagged"), F.sum("gone").cast("long").alias("removed"))
            .checkpoint(eager=True)
        )
        removed = summary.agg(F.sum("removed")).first()[0] or 0
        log.info("round %d removed %d rows", round_no, removed)
        if removed == 0:
            break
        reports.append(summary.filter(F.col("removed") > 0).select(
            F.lit(round_no).alias("round"), "series", "flagged", "removed"
        ))
        dead_values += [hit_values.select("series", "value"), hit_rows.select("series", "value")]
        dead_keys.append(hit_keys)
        # The tables carried to the next round are written to the shared
        # folder, so each round's plan starts from them.
        values = values.join(hit_values.select("series", "value"), ["series", "value"], "left_anti")
        values = values.checkpoint(eager=True)
        conflicted = conflicted.join(hit_keys, ops.KEY, "left_anti").checkpoint(eager=True)
    dead_values, n_values = materialize(reduce(DataFrame.unionByName, dead_values).distinct())
    dead_keys, n_keys = materialize(reduce(DataFrame.unionByName, dead_keys).distinct())
    for df in cached:
        df.unpersist()
    timed = rows.filter(F.col("ts").isNotNull())
    kept = join_derived(timed, dead_values, ["series", "value"], "left_anti", known_rows=n_values)
    kept = join_derived(kept, dead_keys, ops.KEY, "left_anti", known_rows=n_keys)
    remaining = kept.unionByName(rows.filter(F.col("ts").isNull()))
    rounds = spark.createDataFrame([], "round int, series int, flagged long, removed long")
    for r in reports:
        rounds = rounds.unionByName(r)
    return RepeatedCleaning(remaining=remaining, rounds=rounds)


def outlier_removal_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed samples left once repeated per-series cleaning at threshold 1
    removes nothing more; running it on its own output removes nothing."""
    return repeated_removal(src.landed_samples(spark, data_dir), 1).remaining


def outlier_round_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows flagged and removed per round and series of repeated per-series
    cleaning at threshold 1."""
    return repeated_removal(src.landed_samples(spark, data_dir), 1).rounds
