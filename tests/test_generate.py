from datetime import timedelta

from pyspark.sql import functions as F

from rollwise.sources import generate


def test_grid_bounds_inclusive(spark):
    grid = generate.generate_time_grid(spark)
    assert grid.count() == 316_224
    last = grid.agg(F.max("ts")).first()[0]
    assert str(last) == "2024-12-31 23:55:00"
    small = generate.generate_time_grid(spark, (1, 2), "2024-01-01 00:00:00", "2024-01-01 00:10:00", timedelta(minutes=5))
    assert small.count() == 6


def test_year_matches_recipe_and_ignores_partitioning(spark):
    year = generate.generate_year(spark, seed=42)
    s = year.agg(F.sum("value"), F.count_if((F.col("value") < 30) | (F.col("value") > 50))).first()
    assert (s[0], s[1]) == (13_270_836, 50_082)
    other = generate.generate_year(spark, seed=42, partitions=3)
    assert other.agg(F.sum(F.col("value") * F.col("series"))).first()[0] == \
        year.agg(F.sum(F.col("value") * F.col("series"))).first()[0]


def test_distribution_close_to_intent(spark, data_root):
    from rollwise.plans.generation import generated_distribution_check

    for seed in (1, 42):
        for r in generated_distribution_check(spark, f"{data_root}/sf0.001", seed).collect():
            assert r["row_count"] == 105_408
            assert abs(r["out_of_band_share"] - 0.1584) <= 0.035 * 0.1584
            assert abs(r["mean"] - 42) <= 0.035 * 42
            assert abs(r["stddev_pop"] - 14.674) <= 0.035 * 14.674
