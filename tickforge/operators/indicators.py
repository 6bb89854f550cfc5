"""Trend indicators over the daily candle table.

Candles hold one row per series and day, so the per-series windows here run
over at most one row per calendar day: their groups are bounded by the
length of the history, not by the tick volume.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.grid import MICROS_PER_DAY
from tickforge.schema import SERIES


def _day_index():
    return (F.unix_micros("day") / F.lit(MICROS_PER_DAY)).cast("long")


def daily_close_change(candle_rows: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Close-to-close change from the candle of the calendar day before."""
    w = Window.partitionBy(*keys).orderBy("_d")
    prev_day, prev_close = F.lag("_d").over(w), F.lag("close_price").over(w)
    base = candle_rows.select(*keys, "day", "close_price", _day_index().alias("_d"))
    out = (base.withColumn("prev_close",
                           F.when(prev_day == F.col("_d") - 1, prev_close).cast("decimal(20,8)")))
    diff = (F.col("close_price") - F.col("prev_close")) * F.lit(100)
    change = F.when(F.col("prev_close") != 0,
                    diff.cast("double") / F.col("prev_close").cast("double"))
    return out.select(*keys, "day", "close_price", "prev_close", change.alias("change_pct"))


def daily_top_movers(changes: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` series by absolute close-to-close move on each day."""
    w = Window.partitionBy("day").orderBy(
        F.abs("change_pct").desc(), F.col("base").asc(), F.col("target").asc(),
        F.col("market_name").asc_nulls_last())
    return (changes.where(F.col("change_pct").isNotNull())
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("day", "rank", *SERIES, "change_pct"))


def close_moving_average(candle_rows: DataFrame, days: int = 7,
                         keys: Sequence[str] = SERIES) -> DataFrame:
    """Mean of non-NULL closes over the ``days`` calendar days ending each candle."""
    w = Window.partitionBy(*keys).orderBy("_d").rangeBetween(-(days - 1), 0)
    out = candle_rows.select(*keys, "day", "close_price", _day_index().alias("_d"))
    return out.select(*keys, "day",
                      F.avg(F.col("close_price").cast("double")).over(w).alias(f"sma_{days}"),
                      F.count("close_price").over(w).cast("int").alias("days_used"))


def trend_backtest(candle_rows: DataFrame, days: int = 7,
                   keys: Sequence[str] = SERIES) -> DataFrame:
    """Growth of holding a series only from closes above their ``days``-day average.

    A step leads from one positive close to the next; missing days are skipped.
    Worth starts at 1 and changes in held steps only.  ``worst_dip`` is its lowest
    ratio to its highest value so far.
    """
    order = Window.partitionBy(*keys).orderBy("_d")
    recent = order.rangeBetween(-(days - 1), 0)
    close = F.col("close_price")
    # A narrow count keeps all decimals of the product.
    counted = F.count("close_price").over(recent).cast("decimal(9,0)")
    above = close * counted > F.sum("close_price").over(recent)
    steps = (candle_rows.select(*keys, "close_price", _day_index().alias("_d"))
             .withColumn("_held", above).where(close > 0)
             .withColumn("_step", F.ln(F.lead(close.cast("double")).over(order)
                                       / close.cast("double")))
             .where(F.col("_step").isNotNull())
             .withColumn("_own", F.when(F.col("_held"), F.col("_step")).otherwise(0.0))
             .withColumn("_worth", F.sum("_own").over(order))
             .withColumn("_peak", F.greatest(F.lit(0.0), F.max("_worth").over(order))))
    return steps.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("steps"),
        F.count_if("_held").cast("int").alias("steps_held"),
        F.exp(F.sum("_own")).alias("strategy_growth"), F.exp(F.sum("_step")).alias("hold_growth"),
        F.exp(F.min(F.col("_worth") - F.col("_peak"))).alias("worst_dip"))


def _wilder_rsi(periods: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_d")
        closes = pdf["close_price"].astype(float).to_numpy()
        out = []
        g_avg = l_avg = 0.0
        for i in range(1, len(closes)):
            d = closes[i] - closes[i - 1]
            g, l_ = max(d, 0.0), max(-d, 0.0)
            if i <= periods:
                g_avg += g / periods
                l_avg += l_ / periods
                if i < periods:
                    continue
            else:
                g_avg = ((periods - 1) * g_avg + g) / periods
                l_avg = ((periods - 1) * l_avg + l_) / periods
            if l_avg == 0:
                rsi = 100.0 if g_avg > 0 else None
            else:
                rsi = 100.0 - 100.0 / (1.0 + g_avg / l_avg)
            out.append((i, rsi))
        rows = pdf.iloc[[i for i, _ in out]].copy() if out else pdf.iloc[0:0].copy()
        rows["rsi"] = [r for _, r in out]
        return rows.drop(columns=["close_price", "_d"])
    return run


def rsi_daily(candle_rows: DataFrame, periods: int = 14,
              keys: Sequence[str] = SERIES) -> DataFrame:
    """Relative strength index of daily closes with Wilder's smoothing.

    The recurrence is sequential per series, so it runs in ``applyInPandas``
    over one series' candles (one row per day, a bounded group).
    """
    from tickforge.session import ship_by_value

    ship_by_value(__name__)
    rows = candle_rows.where(F.col("close_price").isNotNull()).select(
        *keys, "day", "close_price", _day_index().alias("_d"))
    schema = ", ".join([f"{k} string" for k in keys] + ["day timestamp", "rsi double"])
    return rows.groupBy(*keys).applyInPandas(_wilder_rsi(periods), schema)
