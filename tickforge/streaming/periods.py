"""Period statistics and alerts as a Structured Streaming query.

Ticks may arrive in any order and late by any time, so no watermark may drop
them.  Every micro-batch writes the sums of its ticks per series and period, a
few rows each, marked with its batch id and partitioned by day, and the highest
tick time so far.  A period closes when a tick arrives that lies a delay past its
end.  The batch then puts out the statistics of the periods that it closed, and
again those of closed periods that its late ticks touch, from the sums of the days
around them, so its work does not grow with the history.  Readers take each row
from the last batch that put it out.  A retried batch replaces its own files, so
a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.functions.grid import instant_literal, period_micros, utc_date
from tickforge.operators.messages import DEFAULT_PREFIX, route_messages
from tickforge.operators.periods import STAT_COLUMNS, period_parts, stats_from_parts
from tickforge.schema import SERIES, TICK_SCHEMA
from tickforge.session import run_dir
from tickforge.sources.tables import path_exists, stream_table
from tickforge.streaming.batches import add_batch, read_batches

_SERIES_FIELDS = ", ".join(f"{k} string" for k in SERIES)
PARTS_SCHEMA = (f"{_SERIES_FIELDS}, start timestamp, ticks long, "
                + ", ".join(f"s_{m} struct<hi: decimal(38,0), lo: decimal(38,0)>, n_{m} long"
                            for m in ("p", "v")) + ", last timestamp, batch_id long, day date")
STATS_SCHEMA = (f"{_SERIES_FIELDS}, as_of timestamp, "
                + ", ".join(f"{c} boolean" if c.endswith("_alert") else f"{c} double"
                            for c in STAT_COLUMNS if c != "as_of") + ", batch_id long")
MESSAGE_SCHEMA = f"as_of timestamp, {_SERIES_FIELDS}, topic string, key string, value string, batch_id long"


def _delay_micros(delay) -> int:
    return 0 if delay in ("0", "0 seconds", 0) else period_micros(delay)


def closed_stats(batch: DataFrame, batch_id: int, parts_path: str, period="5 minutes",
                 delay="0 seconds", threshold=2) -> DataFrame:
    """Keep the sums of one micro-batch; the statistics that it closes or corrects."""
    spark, p, d = batch.sparkSession, period_micros(period), _delay_micros(delay)
    highest, latest = f"{parts_path}_last", F.max("last").alias("last")  # epoch microseconds
    before = read_batches(spark, highest, "last long", batch_id).agg(latest).first()[0]
    own = period_parts(batch.where("timestamp is not null"), p).withColumns(
        {"batch_id": F.lit(batch_id).cast("long"), "day": utc_date("start")}).persist()
    # The sums of a period count for its own end and the next one's.
    around = F.array(*[utc_date(F.timestamp_micros(F.unix_micros("start") + k * p)) for k in (-1, 0, 1)])
    seen = own.agg(F.max(F.unix_micros("last")).alias("last"),
                   F.array_distinct(F.flatten(F.collect_set(around))).alias("days")).first()
    add_batch(own, batch_id, parts_path, partition_by=["day"])
    own.unpersist()
    add_batch(spark.createDataFrame([(seen["last"],)], "last long"), batch_id, highest,
              lambda rows: rows.agg(latest))
    parts = read_batches(spark, parts_path, PARTS_SCHEMA)
    new = F.col("batch_id") == batch_id
    if seen["last"] is None:
        return stats_from_parts(parts.where("false"), p, threshold=threshold)
    now = seen["last"] if before is None else max(before, seen["last"])
    closed_before = p if before is None else before - d
    needed = F.col("day").isin(seen["days"])
    if before is not None:
        needed = needed | (F.col("day") >= utc_date(instant_literal(closed_before - 2 * p)))
    stats = stats_from_parts(parts.where(needed), p, threshold=threshold).where(
        F.unix_micros("as_of") <= now - d)
    touched = parts.where(new & F.col("day").isin(seen["days"])).select(*[F.col(k).alias(f"_{k}") for k in SERIES], F.explode(F.array(
        *[F.timestamp_micros(F.unix_micros("start") + k * p) for k in (1, 2)])).alias("_as_of")
    ).distinct().withColumn("_touched", F.lit(True))
    same = F.col("as_of") == F.col("_as_of")
    for k in SERIES:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    changed = F.coalesce("_touched", F.lit(False))
    if before is None:
        return stats
    return (stats.join(touched, same, "left")
            .where(changed | (F.unix_micros("as_of") > closed_before))
            .select(*stats.columns))


def _start(ticks: DataFrame, parts_path: str, checkpoint: str, period, delay, threshold, trigger,
           put_out: Callable[[DataFrame, int], None]) -> StreamingQuery:
    def each(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*SERIES, "timestamp", "last_price", "volume")
        put_out(closed_stats(batch, batch_id, parts_path, period, delay, threshold), batch_id)

    writer = ticks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_period_change_stream(ticks: DataFrame, out_path: str, checkpoint: str,
                               period="5 minutes", delay="0 seconds", trigger=None,
                               threshold=2) -> StreamingQuery:
    """Put out every period's statistics when it closes, and again when late ticks change them."""
    def write(stats: DataFrame, batch_id: int) -> None:
        stats.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    return _start(ticks, f"{out_path}_parts", checkpoint, period, delay, threshold, trigger, write)


def run_period_change_stream(spark: SparkSession, data_dir: str, period="5 minutes",
                             delay="0 seconds", out_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the tick table to the statistics sink and return the latest state of its rows."""
    base = out_dir or run_dir(spark, "period-stream")
    ticks = stream_table(spark, data_dir, "ticks", TICK_SCHEMA, max_files_per_trigger)
    q = start_period_change_stream(ticks, f"{base}/stats", f"{base}/_checkpoint", period, delay)
    q.awaitTermination()
    return read_stats_sink(spark, f"{base}/stats")


def _latest(rows: DataFrame, *keys: str) -> DataFrame:
    """Rows from the last batch that put out their key."""
    last = F.max("batch_id").over(Window.partitionBy(*keys))
    return rows.withColumn("_last", last).where("batch_id = _last")


def read_stats_sink(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], STATS_SCHEMA).drop("batch_id")
    rows = spark.read.schema(STATS_SCHEMA).parquet(path)
    return _latest(rows, *SERIES, "as_of").select(*SERIES, *STAT_COLUMNS)


def start_alert_stream(ticks: DataFrame, out_path: str, checkpoint: str,
                       period="5 minutes", delay="0 seconds", prefix: str = DEFAULT_PREFIX,
                       brokers: str | None = None, trigger=None) -> StreamingQuery:
    """Publish every closed period's statistics and alerts to the three topics.

    Each micro-batch goes to ``out_path`` as files keyed by batch id, which a
    retried batch replaces, and to Kafka (at least once) when ``brokers`` is
    set.  Statistics that late ticks correct are published anew.
    """
    from tickforge.sources.topics import publish_stream_batch

    def publish(stats: DataFrame, batch_id: int) -> None:
        keep = ("as_of", *SERIES)
        publish_stream_batch(route_messages(stats, prefix, keep=keep), batch_id, out_path, brokers,
                             keep)

    return _start(ticks, f"{out_path}_parts", checkpoint, period, delay, 2, trigger, publish)


def run_alert_stream(spark: SparkSession, data_dir: str, period="5 minutes",
                     delay="0 seconds", prefix: str = DEFAULT_PREFIX, out_dir: str | None = None,
                     brokers: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the tick table to the topics and return each final message once."""
    base = out_dir or run_dir(spark, "alert-stream")
    ticks = stream_table(spark, data_dir, "ticks", TICK_SCHEMA, max_files_per_trigger)
    q = start_alert_stream(ticks, f"{base}/messages", f"{base}/_checkpoint", period, delay,
                           prefix, brokers)
    q.awaitTermination()
    return read_message_files(spark, f"{base}/messages")


def read_message_files(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], MESSAGE_SCHEMA).drop("batch_id")
    rows = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return _latest(rows, "as_of", *SERIES).select("as_of", "topic", "key", "value")


# Reference SQL (DuckDB): the 5-minute history restricted to periods that
# have closed once every tick has been seen (delay 0).
def _stream_sql() -> str:
    from tickforge.plans.alerts import PERIOD_CHANGE_HISTORY_SQL

    return (PERIOD_CHANGE_HISTORY_SQL.replace(
        "\nSELECT * FROM stats",
        ",\nlast_tick AS (SELECT max(\"timestamp\") AS mx FROM ticks)\n"
        "SELECT stats.* FROM stats, last_tick WHERE as_of <= mx"))


PERIOD_CHANGE_STREAM_SQL = _stream_sql()
