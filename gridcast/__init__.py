"""gridcast: electricity-market time-series analytics on Apache Spark.

The package turns exported market feeds (day-ahead prices, load, generation,
cross-border flows, scheduled exchanges, balancing energy, operator costs and
installed capacity) into cleaned, joined, resampled and modelled tables.

Layout
------
``functions``  column expressions: time-text parsing, number parsing, NaN handling
``sources``    table readers, raw-export readers and writers
``operators``  reusable DataFrame operators: revisions, windows over long series,
               resampling, imputation, statistics, joins
``plans``      the jobs and queries built from those operators
``streaming``  Structured Streaming forms of the incremental jobs
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
