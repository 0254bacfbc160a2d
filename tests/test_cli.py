import pytest

from rollwise.__main__ import find_job, main


def test_runs_a_job_to_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "profile")
    assert main(["cleaned_hour_of_day_profile", f"{data_root}/sf0.001", "--output", out]) == 0
    assert spark.read.parquet(out).columns == ["hour_of_day", "average_value", "series"]


def test_resumes_in_a_work_dir(spark, data_root, tmp_path):
    work = str(tmp_path / "work")
    args = ["restart_safe_deployed_chain", f"{data_root}/sf0.001", "--work-dir", work, "--show", "1"]
    assert main(args) == 0 and main(args) == 0


def test_unknown_job():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
    # A helper that needs more than the data folder is not a job.
    with pytest.raises(SystemExit):
        find_job("upsert_into_hourly")
