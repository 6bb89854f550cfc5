"""Drop repeated inserts of a snapshot from a tick stream.

Every micro-batch adds its ticks, one per snapshot, to a table partitioned by
UTC day; runs of batches are merged into one folder and deduplicated anew.
Readers reduce what is left of copies from different runs, so a late copy with a
smaller id still takes the row's place.  Nothing is rewritten in place: a crash
at any point loses no snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickforge.functions.grid import utc_date
from tickforge.schema import TICK_COLUMNS, TICK_SCHEMA
from tickforge.session import run_dir
from tickforge.sources.tables import stream_table
from tickforge.streaming.batches import add_batch, read_batches

TABLE_SCHEMA = T.StructType([*TICK_SCHEMA.fields, T.StructField("event_date", T.DateType())])


def _first_inserts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*TICK_COLUMNS, "event_date").agg(F.min("id").alias("id")).select(
        *TABLE_SCHEMA.fieldNames())


def dedupe_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    fresh = _first_inserts(batch.withColumn("event_date", utc_date("timestamp")))
    add_batch(fresh, batch_id, path, _first_inserts, ["event_date"])


def start_tick_dedupe_stream(ticks: DataFrame, path: str, checkpoint: str,
                             trigger=None) -> StreamingQuery:
    writer = (ticks.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: dedupe_batch(df, bid, path)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_deduped(spark: SparkSession, path: str) -> DataFrame:
    """One row per snapshot; filters on ``timestamp`` reach the files."""
    return _first_inserts(read_batches(spark, path, TABLE_SCHEMA)).select("id", *TICK_COLUMNS)


def run_tick_dedupe_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the tick table through deduplication and return the deduplicated table."""
    base = out_dir or run_dir(spark, "dedupe-stream")
    ticks = stream_table(spark, data_dir, "ticks", TICK_SCHEMA, max_files_per_trigger)
    q = start_tick_dedupe_stream(ticks, f"{base}/ticks", f"{base}/_checkpoint")
    q.awaitTermination()
    return read_deduped(spark, f"{base}/ticks")


def _reference_sql() -> str:
    from tickforge.plans.feed import TICK_DEDUPE_SQL

    return TICK_DEDUPE_SQL


# Reference SQL (DuckDB): after the whole table has streamed through, one row
# per snapshot with its smallest id.
TICK_DEDUPE_STREAM_SQL = _reference_sql()
