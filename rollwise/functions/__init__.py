"""Column expressions shared by the operators."""

from rollwise.functions.time import hour_bucket, hour_of_day, wall_clock
from rollwise.functions.measures import flag_exceeds, mean_or_null, mean_or_zero, out_of_band

__all__ = [
    "flag_exceeds",
    "hour_bucket",
    "hour_of_day",
    "mean_or_null",
    "mean_or_zero",
    "out_of_band",
    "wall_clock",
]
