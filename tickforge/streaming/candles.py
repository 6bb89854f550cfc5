"""Keep the daily candle table current as ticks stream in.

Candles are mergeable: high and low by max and min, volume by sum, and the
open and close by the smallest and largest (time, id) key.  Each micro-batch
reduces its ticks to partial candles and adds them to the partials of earlier
batches, which are merged as they pile up.  Then it recomputes only the days
it touched from all partials of those days, and rewrites those day partitions
of the candle table with dynamic partition overwrite.  Late ticks simply touch
an older day; nothing is dropped for lateness, and the work per batch is
proportional to the partials of the touched days, not to the tick history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.functions.grid import MICROS_PER_DAY, bucket_start, utc_date
from tickforge.operators.candles import order_key
from tickforge.plans.candles import CANDLE_COLUMNS
from tickforge.schema import SERIES, TICK_SCHEMA
from tickforge.session import run_dir
from tickforge.sources.tables import path_exists, stream_table
from tickforge.streaming.batches import add_batch, read_batches


def partial_candles(ticks: DataFrame) -> DataFrame:
    key = order_key()
    return (ticks.groupBy(*SERIES, bucket_start("timestamp", MICROS_PER_DAY).alias("day"))
            .agg(F.max("last_price").alias("high_price"),
                 F.min("last_price").alias("low_price"),
                 F.min(key).alias("open_key"), F.min_by("last_price", key).alias("open_first"),
                 F.max(key).alias("close_key"), F.max_by("last_price", key).alias("close_price"),
                 F.sum("volume").alias("total_volume"))
            .withColumn("candle_date", utc_date("day")))


def merge_partials(partials: DataFrame) -> DataFrame:
    """One partial candle per series and day from several."""
    return (partials.groupBy(*SERIES, "day", "candle_date")
            .agg(F.max("high_price").alias("high_price"),
                 F.min("low_price").alias("low_price"),
                 F.min("open_key").alias("open_key"),
                 F.min_by("open_first", "open_key").alias("open_first"),
                 F.max("close_key").alias("close_key"),
                 F.max_by("close_price", "close_key").alias("close_price"),
                 F.sum("total_volume").alias("total_volume")))


def finish_candles(partials: DataFrame, open_mode: str = "min") -> DataFrame:
    open_col = F.col("low_price") if open_mode == "min" else F.col("open_first")
    return merge_partials(partials).select(
        *SERIES, "day", open_col.cast("decimal(20,8)").alias("open_price"),
        F.col("high_price").cast("decimal(20,8)"), F.col("low_price").cast("decimal(20,8)"),
        F.col("close_price").cast("decimal(20,8)"),
        F.col("total_volume").cast("decimal(38,8)"), "candle_date")


def refresh_batch(batch: DataFrame, batch_id: int, candle_path: str, partial_path: str,
                  open_mode: str = "min") -> None:
    """Fold one micro-batch of ticks into the candle table."""
    partials = partial_candles(batch).persist()
    try:
        days = [r[0] for r in partials.select("candle_date").distinct().collect()]
        add_batch(partials, batch_id, partial_path, merge_partials, ["candle_date"])
    finally:
        partials.unpersist()
    if not days:
        return
    touched = read_batches(batch.sparkSession, partial_path, partials.schema).where(
        F.col("candle_date").isin(days))
    (finish_candles(touched, open_mode).hint("rebalance", "candle_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("candle_date").parquet(candle_path))


def start_ohlcv_refresh_stream(ticks: DataFrame, candle_path: str, state_path: str,
                               checkpoint: str, open_mode: str = "min",
                               trigger=None) -> StreamingQuery:
    writer = (ticks.select("id", *SERIES, "timestamp", "last_price", "volume")
              .writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: refresh_batch(df, bid, candle_path, state_path,
                                                          open_mode)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_candles(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame(
            [], "base string, target string, market_name string, day timestamp, "
                "open_price decimal(20,8), high_price decimal(20,8), low_price decimal(20,8), "
                "close_price decimal(20,8), total_volume decimal(38,8)")
    return spark.read.parquet(path).select(*CANDLE_COLUMNS)


def run_ohlcv_refresh_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the tick table into the candle table and return the table's rows."""
    base = out_dir or run_dir(spark, "candle-stream")
    ticks = stream_table(spark, data_dir, "ticks", TICK_SCHEMA, max_files_per_trigger)
    q = start_ohlcv_refresh_stream(ticks, f"{base}/candles", f"{base}/_partials",
                                   f"{base}/_checkpoint")
    q.awaitTermination()
    return read_candles(spark, f"{base}/candles")


def _reference_sql() -> str:
    from tickforge.plans.candles import OHLCV_DAILY_SQL

    return OHLCV_DAILY_SQL


# Reference SQL (DuckDB): once the stream has consumed every tick, the candle
# table equals the daily candles over all ticks.
OHLCV_REFRESH_STREAM_SQL = _reference_sql()
