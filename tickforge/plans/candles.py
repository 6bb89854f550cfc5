"""Candle jobs over the tick table.

``ohlcv_materialize`` is the daily candle table: recomputed over all ticks
and written whole, partitioned by day.  The other jobs are variants of the
same aggregate: a true first-price open, one insert per snapshot, an hour
bucket, or a pair pooled over all markets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.grid import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from tickforge.operators.candles import candles, latest_insert_per_time
from tickforge.schema import CANDLE_MEASURES, SERIES
from tickforge.session import run_dir
from tickforge.sources.tables import read_ticks

CANDLE_COLUMNS = (*SERIES, "day", *CANDLE_MEASURES)
CANDLE_SCHEMA = ", ".join([
    *[f"{k} string" for k in SERIES], "day timestamp",
    *[f"{m} decimal({38 if m == 'total_volume' else 20},8)" for m in CANDLE_MEASURES]])


def write_candle_table(candle_rows: DataFrame, path: str) -> None:
    """Overwrite the candle table at ``path``, one partition per UTC day.

    The whole table is replaced on every run; a failure raises rather than
    leaving a silent half-refresh behind.
    """
    (candle_rows.withColumn("candle_date", utc_date("day"))
     .hint("rebalance", "candle_date")
     .write.mode("overwrite").partitionBy("candle_date").parquet(path))


def read_candle_table(spark: SparkSession, path: str) -> DataFrame:
    """The candle table in ascending day order (NULL days last)."""
    return (spark.read.schema(CANDLE_SCHEMA).parquet(path).select(*CANDLE_COLUMNS)
            .orderBy(F.asc_nulls_last("day")))


def ohlcv_materialize(spark: SparkSession, data_dir: str, out_path: str | None = None,
                      open_mode: str = "min") -> DataFrame:
    """Recompute the daily candle table over all ticks and return it in day order.

    The open is the day's lowest price by default, the candle table's
    established definition; ``open_mode="first"`` gives the true open.
    """
    path = out_path or run_dir(spark, "candles")
    write_candle_table(candles(read_ticks(spark, data_dir), open_mode=open_mode), path)
    return read_candle_table(spark, path)


def ohlcv_true_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily candles whose open is the first price of the day."""
    return candles(read_ticks(spark, data_dir), open_mode="first")


def ohlcv_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily candles counting one insert per (series, timestamp): the highest id."""
    kept = latest_insert_per_time(read_ticks(spark, data_dir))
    return candles(kept)


def ohlcv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles per series."""
    return candles(read_ticks(spark, data_dir), bucket_us=MICROS_PER_HOUR, bucket_col="hour")


def ohlcv_pair_all_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily candles per trading pair, pooling every market."""
    return candles(read_ticks(spark, data_dir), keys=("base", "target"))


def candle_usd_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily USD candles per coin across all its markets and quote currencies.

    Prices are ``converted_last_usd`` and volumes ``converted_volume_usd``;
    the open is the day's first USD price.
    """
    return candles(read_ticks(spark, data_dir), keys=("coin_id",), open_mode="first",
                   price="converted_last_usd", volume="converted_volume_usd")


def _candle_sql(keys: str, bucket_us: int, bucket: str, open_expr: str, source: str,
                price: str = "last_price", volume: str = "volume") -> str:
    return f"""
SELECT {keys},
  TIMESTAMPTZ '1970-01-01 00:00:00+00'
    + to_microseconds(epoch_us("timestamp") - epoch_us("timestamp") % {bucket_us}) AS {bucket},
  CAST({open_expr} AS DECIMAL(20,8)) AS open_price,
  CAST(MAX({price}) AS DECIMAL(20,8)) AS high_price,
  CAST(MIN({price}) AS DECIMAL(20,8)) AS low_price,
  CAST((ARRAY_AGG({price} ORDER BY "timestamp" DESC, id DESC))[1] AS DECIMAL(20,8)) AS close_price,
  CAST(SUM({volume}) AS DECIMAL(38,8)) AS total_volume
FROM {source}
GROUP BY ALL
"""


_FIRST = '(ARRAY_AGG(last_price ORDER BY "timestamp", id))[1]'
_DEDUPED = """(SELECT * FROM ticks QUALIFY row_number() OVER (
    PARTITION BY base, target, market_name, "timestamp" ORDER BY id DESC) = 1)"""

# Daily candles, open = lowest price, in day order.
OHLCV_DAILY_SQL = _candle_sql("base, target, market_name", MICROS_PER_DAY, "day",
                              "MIN(last_price)", "ticks") + "ORDER BY day"
# Daily candles with the first price of the day as the open.
OHLCV_TRUE_OPEN_SQL = _candle_sql("base, target, market_name", MICROS_PER_DAY, "day",
                                  _FIRST, "ticks")
# Daily candles over one insert per (series, timestamp).
OHLCV_DEDUPE_SQL = _candle_sql("base, target, market_name", MICROS_PER_DAY, "day",
                               "MIN(last_price)", _DEDUPED)
# Hourly candles.
OHLCV_HOURLY_SQL = _candle_sql("base, target, market_name", MICROS_PER_HOUR, "hour",
                               "MIN(last_price)", "ticks")
# Daily candles per pair across all markets.
OHLCV_PAIR_SQL = _candle_sql("base, target", MICROS_PER_DAY, "day",
                             "MIN(last_price)", "ticks")
# Daily USD candles per coin across markets, first price as the open.
CANDLE_USD_DAILY_SQL = _candle_sql(
    "coin_id", MICROS_PER_DAY, "day",
    '(ARRAY_AGG(converted_last_usd ORDER BY "timestamp", id))[1]', "ticks",
    price="converted_last_usd", volume="converted_volume_usd")
