"""Loading landed readings into the keyed store, on made-up rows."""

from datetime import datetime, timedelta

import pytest

from rollwise.operators.keyed_load import resolve_landed
from rollwise.plans import tables
from rollwise.sources import samples as src
from rollwise.sources import staged

T0 = datetime(2024, 1, 1)
LATER = T0 + timedelta(hours=1)
LANDED = "series int, ts timestamp_ntz, value int, received_at timestamp_ntz, batch_id bigint"


def test_every_landed_row_is_loaded_or_has_a_reason(spark):
    rows = [
        (1, T0, 5, T0, 1), (1, T0, None, LATER, 2),               # the latest counts, even without a reading
        (2, T0, 7, T0, 1), (2, T0, 9, T0, 1), (2, T0, None, T0, 1),   # landed together: the greatest counts
        (3, T0, 4, T0, 1), (3, T0, 4, T0, 1), (3, T0, 4, T0, 1),      # one row landed three times
        (4, T0, 8, LATER, 2),                                     # in the store, without a reading
        (None, T0, 1, T0, 1), (5, None, 1, T0, 1), (5, None, 1, T0, 1),
    ]
    stored = spark.createDataFrame([(4, T0, None)], "series int, ts timestamp_ntz, value int")
    load = resolve_landed(spark.createDataFrame(rows, LANDED), stored)
    assert {(r.series, r.value) for r in load.new.collect()} == {(1, None), (2, 9), (3, 4)}
    rejected = {(r.series, r.value, r.reason): r.row_count for r in load.rejected.collect()}
    assert rejected == {
        (1, 5, "superseded"): 1, (2, 7, "superseded"): 1, (2, None, "superseded"): 1, (3, 4, "superseded"): 2,
        (4, 8, "already_stored"): 1, (None, 1, "null_key"): 1, (5, 1, "null_key"): 2,
    }


def test_rerun_and_stop_change_nothing(spark, data_root, work_dir, monkeypatch):
    data_dir, store = f"{data_root}/odd", f"{work_dir}/keyed_store"
    append = staged.append

    def stop(df, path, tag, sidecars):
        raise RuntimeError("stopped")

    monkeypatch.setattr(staged, "append", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        tables.landed_to_keyed_store(spark, data_dir, work_dir)
    before = src.keyed_table(spark, data_dir).count()
    assert staged.read(spark, store).count() == before and tables.quarantined_rows(spark, work_dir) is None
    monkeypatch.setattr(staged, "append", append)
    loaded = tables.landed_to_keyed_store(spark, data_dir, work_dir).count()
    assert tables.landed_to_keyed_store(spark, data_dir, work_dir).count() == loaded > before
    rejected = tables.quarantined_rows(spark, work_dir).selectExpr("sum(row_count)").first()[0]
    assert loaded - before + rejected == src.landed_table(spark, data_dir).count()
