"""Jobs that learn from the tick history: anomaly flags and fair prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickforge.functions.grid import utc_date
from tickforge.operators.model import score_anomalies
from tickforge.operators.valuation import fair_prices
from tickforge.sources.tables import read_ticks


def anomaly_flag_model(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """Learn ``is_anomaly`` from ticks before ``cutoff`` and score the ticks after it."""
    return score_anomalies(read_ticks(spark, data_dir), cutoff)


def fair_price_model(spark: SparkSession, data_dir: str, cutoff: dt.date | None = None) -> DataFrame:
    """Estimate the price of each tick from ``cutoff`` on, as if its series had been silent.

    ``cutoff`` is the seventh-last UTC date with ticks by default.
    """
    ticks = read_ticks(spark, data_dir)
    if cutoff is None:
        last = ticks.select(utc_date("timestamp").alias("day")).where("day is not null").distinct(
            ).orderBy("day", ascending=False).limit(7).collect()
        cutoff = last[-1]["day"] if last else dt.date.max
    return fair_prices(ticks, cutoff)
