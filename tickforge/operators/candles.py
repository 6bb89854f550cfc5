"""OHLCV candles: open, high, low, close and total volume per series and bucket.

One ``groupBy`` over (series, bucket) with map-side partial aggregation, so a
hot series is pre-aggregated in every scan task before the single shuffle.
The close is ``max_by`` over a packed ordering key (event time, then id),
which keeps constant state per group and plans as a hash aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickforge.functions.grid import MICROS_PER_DAY, bucket_start
from tickforge.schema import SERIES

_ID_OFFSET = 2 ** 63
_ID_SPAN = 10 ** 20


def order_key(ts: str = "timestamp", id_col: str = "id") -> Column:
    """A single decimal that orders rows by ``(ts, id)``.

    ``micros * 10^20 + (id + 2^63)`` is exact in ``decimal(38,0)`` for any
    bigint id and any instant within a few thousand years of 1970.
    """
    t = F.unix_micros(F.col(ts)).cast("decimal(38,0)")
    i = F.col(id_col).cast("decimal(38,0)") + F.lit(Decimal(_ID_OFFSET)).cast("decimal(38,0)")
    return t * F.lit(Decimal(_ID_SPAN)).cast("decimal(38,0)") + i


def candles(ticks: DataFrame, keys: Sequence[str] = SERIES,
            bucket_us: int = MICROS_PER_DAY, bucket_col: str = "day",
            open_mode: str = "min", price: str = "last_price",
            volume: str = "volume") -> DataFrame:
    """Candles per ``keys`` and grid bucket of ``timestamp``.

    ``open_mode="min"`` makes the open the bucket's lowest price, the candle
    table's established definition; ``"first"`` takes the price of the earliest
    tick (ties to the lowest id), even when that price is NULL.  The close is
    the price of the latest tick (ties to the highest id), even when NULL.
    Buckets without ticks give no row; every stored row counts.  ``price``
    and ``volume`` name the columns to summarize.
    """
    if open_mode not in ("min", "first"):
        raise ValueError("open_mode is 'min' or 'first'")
    key = order_key()
    aggs = [
        F.max(price).alias("high_price"),
        F.min(price).alias("low_price"),
        F.max_by(price, key).alias("close_price"),
        F.sum(volume).alias("total_volume"),
    ]
    if open_mode == "first":
        aggs.append(F.min_by(price, key).alias("open_price"))
    out = (ticks
           .groupBy(*keys, bucket_start("timestamp", bucket_us).alias(bucket_col))
           .agg(*aggs))
    open_col = F.col("low_price") if open_mode == "min" else F.col("open_price")
    return out.select(
        *keys, bucket_col,
        open_col.cast("decimal(20,8)").alias("open_price"),
        F.col("high_price").cast("decimal(20,8)"),
        F.col("low_price").cast("decimal(20,8)"),
        F.col("close_price").cast("decimal(20,8)"),
        F.col("total_volume").cast("decimal(38,8)"),
    )


def latest_insert_per_time(ticks: DataFrame, keys: Sequence[str] = SERIES,
                           columns: Sequence[str] = ("last_price", "volume")) -> DataFrame:
    """Of ticks sharing ``keys`` and ``timestamp``, keep the one with the highest id.

    Repeated inserts of one snapshot share series and event time; keeping one
    of them undoes the inflation of sums and counts.  An aggregate, not a
    window, so a large group is combined map-side.
    """
    payload = F.struct(*[F.col(c) for c in columns])
    return (ticks.groupBy(*keys, "timestamp")
            .agg(F.max("id").alias("id"), F.max_by(payload, "id").alias("_kept"))
            .select("id", *keys, "timestamp", *[F.col(f"_kept.{c}").alias(c) for c in columns]))
