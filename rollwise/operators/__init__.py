"""DataFrame -> DataFrame operators: scoring, cleaning, rollups, merges and
data-quality reports.  They compose with ``DataFrame.transform``."""
