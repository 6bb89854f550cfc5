"""tickforge: market ticker analytics on Spark.

The package turns raw per-coin ticker responses into a typed tick table, builds
OHLCV candles, compares mean price and volume across consecutive periods to
raise alerts, and profiles the feed's quality.  Every job is a DataFrame
transformation; batch and Structured Streaming share the same operators.

Layout:

* ``schema``      the tick table's columns, from which readers and the
                  flattening step are derived
* ``sources``     table readers, the ticker API source, the relational store
                  and the topic sink
* ``functions``   column expressions (times, grid periods, exact ratios,
                  message encoding)
* ``operators``   ``DataFrame -> DataFrame`` building blocks
* ``plans``       jobs that read tables by path, run operators and write
                  results; each takes ``(spark, data_dir)``
* ``streaming``   the recurring jobs as Structured Streaming queries
"""

__all__ = ["schema"]
