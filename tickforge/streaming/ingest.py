"""Ingest raw responses continuously, judging each poll on all its responses.

A poll's responses may arrive in different micro-batches, so acceptance is
not final when a batch is seen.  Every micro-batch adds its ticker elements
without defects to the tick table, partitioned by UTC day, and those with
defects to the quarantine table.  A poll with an element in quarantine is
rejected: ``read_ingested`` leaves out all its ticks, also those written before
the defect arrived, and ``read_quarantine`` lists them with the defects.

What readers see therefore equals batch ingest over the responses seen so far,
whatever the split into micro-batches.  A retried batch replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickforge.functions.grid import utc_date
from tickforge.operators import ingest as ops
from tickforge.schema import RESPONSE_SCHEMA, TICK_COLUMNS, TICK_SCHEMA
from tickforge.session import run_dir
from tickforge.sources.tables import stream_table
from tickforge.streaming.batches import add_batch, read_batches

_PLACE = [T.StructField("poll_id", T.LongType()), T.StructField("response_id", T.LongType()),
          T.StructField("ticker_pos", T.IntegerType())]
#: Ticks with their poll and their place in its responses.
TABLE_SCHEMA = T.StructType([*_PLACE, *TICK_SCHEMA.fields,
                             T.StructField("event_date", T.DateType())])
DEFECT_SCHEMA = T.StructType([*_PLACE, T.StructField("reasons", T.ArrayType(T.StringType()))])


def ingest_batch(batch: DataFrame, batch_id: int, base: str) -> None:
    add_batch(ops.failed_fetches(batch), batch_id, f"{base}/fetch_status")
    parsed = ops.typed_with_reasons(
        ops.explode_tickers(batch), ("poll_id", "response_id", "ticker_pos")).persist()
    try:
        typed = ops.with_tick_ids(
            parsed, read_batches(batch.sparkSession, f"{base}/ticks", TABLE_SCHEMA, batch_id))
        clean = F.size("reasons") == 0
        # Defects first: no reader may see the ticks of a poll that this batch rejects.
        add_batch(typed.where(~clean).select(*DEFECT_SCHEMA.fieldNames()), batch_id,
                  f"{base}/quarantine")
        add_batch(typed.where(clean).withColumn("event_date", utc_date("timestamp"))
                  .select(*TABLE_SCHEMA.fieldNames()), batch_id, f"{base}/ticks",
                  partition_by=["event_date"])
    finally:
        parsed.unpersist()


def start_ingest_stream(responses: DataFrame, base: str, trigger=None) -> StreamingQuery:
    writer = (responses.writeStream.option("checkpointLocation", f"{base}/_checkpoint")
              .foreachBatch(lambda df, bid: ingest_batch(df, bid, base)))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _ticks_and_defects(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return (read_batches(spark, f"{base}/ticks", TABLE_SCHEMA),
            read_batches(spark, f"{base}/quarantine", DEFECT_SCHEMA))


def read_ingested(spark: SparkSession, base: str) -> DataFrame:
    """Ticks of all polls without a defect."""
    ticks, defects = _ticks_and_defects(spark, base)
    return ticks.join(defects.select("poll_id").distinct(), "poll_id", "left_anti").select(
        *ops.ACCEPTED_COLUMNS)


def read_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every element of the rejected polls with its own defect codes, maybe none."""
    ticks, defects = _ticks_and_defects(spark, base)
    withdrawn = ticks.join(defects.select("poll_id").distinct(), "poll_id", "left_semi")
    return defects.unionByName(withdrawn.select(
        "poll_id", "response_id", "ticker_pos", F.array().cast("array<string>").alias("reasons")))


def run_ingest_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the raw response table through ingest and return the tick table."""
    base = out_dir or run_dir(spark, "ingest-stream")
    responses = stream_table(spark, data_dir, "ticker_responses", RESPONSE_SCHEMA,
                             max_files_per_trigger)
    start_ingest_stream(responses, base).awaitTermination()
    return read_ingested(spark, base)


def _reference_sql() -> str:
    from tickforge.plans.ingest import INGEST_RESPONSES_SQL

    return INGEST_RESPONSES_SQL


# Reference SQL (DuckDB): after the whole table has streamed through, the tick
# table holds exactly the rows batch ingest accepts.
INGEST_STREAM_SQL = _reference_sql()
