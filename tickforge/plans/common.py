"""Shared helpers for jobs: default instants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.grid import period_micros


def latest_grid_instant(ticks: DataFrame, period="5 minutes") -> int:
    """End of the grid period that holds the latest tick, in epoch microseconds.

    Evaluating at this instant is what a scheduled run right after the last
    tick sees: the latest tick falls in the current period.  One scalar
    aggregate; only that number reaches the driver.
    """
    p = period_micros(period)
    row = ticks.agg(F.max(F.unix_micros("timestamp")).alias("m")).first()
    if row is None or row["m"] is None:
        return p
    m = int(row["m"])
    return m - (m % p) + p
