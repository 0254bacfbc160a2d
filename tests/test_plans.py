"""Physical plans stay on the JVM, push filters into the scan and do not
shuffle the readings to join them with their statistics."""

import pytest

from rollwise.plans import cleaning, hourly, incremental, quality
from rollwise.sources import samples as src
from rollwise.sources import staged


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_slice_filters_reach_the_scan(spark, data_root):
    text = plan(quality.filter_before(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(server_id), IsNotNull(sampletime), EqualTo(server_id,1), LessThan(sampletime," in text


def test_scan_reads_only_the_needed_columns(spark, data_root):
    text = plan(hourly.hourly_rollup(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<server_id:int,samplevalue:int,sampletime:timestamp_ntz>" in text
    assert "received_at" not in text.split("ReadSchema")[1].split("\n")[0]


def test_no_python_in_the_plans(spark, data_root):
    d = f"{data_root}/sf0.001"
    for df in (cleaning.cleaned_hour_of_day_profile(spark, d), quality.data_quality_counts(spark, d),
               hourly.accumulate_merge_extremes(spark, d)):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_statistics_are_broadcast_not_shuffled(spark, data_root):
    text = plan(cleaning.zscore_by_series(spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in text
    assert "Window" not in text


@pytest.mark.parametrize(
    "job", [cleaning.cleaned_hourly_rollup, cleaning.cleaned_hour_of_day_profile, cleaning.outlier_share_by_series])
def test_cleaned_aggregates_join_no_keys_back(spark, data_root, job):
    text = plan(job(spark, f"{data_root}/sf0.001"))
    assert "LeftAnti" not in text and text.count("BroadcastHashJoin") == 1


def test_a_second_run_scans_only_new_batches(spark, data_root, work_dir):
    landed = src.landed_samples(spark, f"{data_root}/sf0.001", extra=("batch_id",))
    newest = landed.agg({"batch_id": "max"}).first()[0]
    done = landed.where(landed.batch_id < newest).select("batch_id").distinct()
    seed = spark.createDataFrame([], src.ROLLUP_SCHEMA)
    staged.replace(seed, work_dir, sidecars={incremental.APPLIED: done})
    pending, applied, count = incremental.pending_batches(spark, landed, work_dir)
    assert f"GreaterThanOrEqual(batch_id,{newest})" in plan(pending)
    assert (count, applied.count()) == (1, done.count() + 1)
    assert pending.count() == landed.where(landed.batch_id == newest).count()


def test_rollup_aggregates_before_the_shuffle(spark, data_root):
    text = plan(hourly.hourly_rollup(spark, f"{data_root}/sf0.001"))
    assert text.count("HashAggregate") >= 2 and "partial_" in text


def test_hot_key_is_split_when_keys_are_too_many_to_broadcast(spark):
    """A third of the rows share one key (an unset clock stamps 1970-01-01);
    with the key list over the broadcast limit, the anti join's hot
    partition is split across tasks."""
    from pyspark.sql import functions as F

    from rollwise.operators.joins import join_derived

    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1MB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1MB",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        hot = F.col("id") % 3 == 0
        rows = spark.range(1_500_000, numPartitions=16).select(
            F.when(hot, F.lit(1)).otherwise((F.col("id") % 1000).cast("int")).alias("series"),
            F.when(hot, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
            .otherwise(F.timestamp_add("SECOND", F.col("id"), F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")))
            .alias("ts"),
            F.pmod(F.xxhash64("id"), F.lit(1_000_000)).cast("int").alias("value"),
            F.sha2(F.col("id").cast("string"), 256).alias("pad"),
        )
        keys = rows.filter("value % 50 = 0").select("series", "ts").distinct()
        kept = join_derived(rows, keys, ["series", "ts"], "left_anti", limit=0)
        qe = kept._jdf.queryExecution()
        assert qe.toRdd().count() > 0
        assert "SortMergeJoin(skew=true)" in qe.executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
