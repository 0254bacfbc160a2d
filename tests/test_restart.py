"""Jobs rerun with the same work folder give the same tables."""

import pytest

from rollwise.plans import generation, hourly, incremental, tables
from rollwise.sources import staged


def table(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_rollup_upsert_rerun(spark, data_root, work_dir):
    d = f"{data_root}/sf0.001"
    first = table(hourly.clean_rollup_upsert(spark, d, work_dir))
    assert table(hourly.clean_rollup_upsert(spark, d, work_dir)) == first


def test_chain_resumes_after_a_stop(spark, data_root, work_dir, tmp_path):
    d = f"{data_root}/sf0.001"
    clean_run = table(hourly.restart_safe_deployed_chain(spark, d, str(tmp_path / "clean")))
    # Stop after the first stage: only the samples were loaded.
    from rollwise.sources import samples as src
    staged.run_once(spark, f"{work_dir}/samples", f"load.{src.landing_id(spark, d, 'qos_samples')}", lambda: src.landed_samples(spark, d))
    assert table(hourly.restart_safe_deployed_chain(spark, d, work_dir)) == clean_run
    assert table(hourly.restart_safe_deployed_chain(spark, d, work_dir)) == clean_run
    assert staged.read(spark, f"{work_dir}/samples").count() == src.landed_samples(spark, d).count()


def test_accumulate_is_applied_once(spark, data_root, work_dir):
    d = f"{data_root}/sf0.001"
    first = table(hourly.hourly_rollup_accumulate(spark, d, work_dir))
    assert table(hourly.hourly_rollup_accumulate(spark, d, work_dir)) == first


def test_incremental_batches_apply_once(spark, data_root, work_dir):
    d = f"{data_root}/sf0.001"
    first = table(incremental.incremental_batch_accumulate(spark, d, work_dir))
    assert table(incremental.incremental_batch_accumulate(spark, d, work_dir)) == first
    refreshed = table(incremental.incremental_rollup_refresh(spark, d, work_dir + "_r"))
    assert table(incremental.incremental_rollup_refresh(spark, d, work_dir + "_r")) == refreshed


@pytest.mark.parametrize("job", [
    tables.bulk_insert_samples, tables.append_rows, generation.generate_year_samples, generation.deployed_clean_rollup])
def test_loads_add_no_row_twice(spark, data_root, work_dir, job):
    d = f"{data_root}/sf0.001"
    first = job(spark, d, work_dir).count()
    assert job(spark, d, work_dir).count() == first > 0
