"""Every job with SQL stating its result returns the same rows as DuckDB
running that SQL over the same tables."""

import inspect
from importlib import resources

import pytest

from rollwise.plans import cleaning, configured, generation, hourly, incremental, quality, tables
from tests import oracle

MODULES = (quality, cleaning, hourly, tables, generation, incremental, configured)
ORDERED = {"count_outliers_by_series", "preview_rollup", "rollup_with_preview"}
SLOW = {"generate_time_grid", "generate_samples", "generate_year_samples", "deployed_clean_rollup"}


def jobs():
    names = {p.name[:-4] for p in resources.files("rollwise.plans").joinpath("sql").iterdir() if p.name.endswith(".sql")}
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name in names and fn.__module__ == module.__name__:
                found[name] = fn
    assert names == set(found), names ^ set(found)
    return sorted(found.items())


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
@pytest.mark.parametrize("name,job", jobs(), ids=[n for n, _ in jobs()])
def test_matches_sql(spark, data_root, table_set, name, job):
    if name in SLOW and table_set == "odd":
        pytest.skip("generated rows do not depend on the tables")
    data_dir = f"{data_root}/{table_set}"
    oracle.assert_same(job(spark, data_dir), data_dir, oracle.sql_text(name), ordered=name in ORDERED)
