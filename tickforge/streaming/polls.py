"""Poll the ticker endpoint continuously and land every raw answer once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickforge.operators.polls import recorded_answers
from tickforge.plans.store import enabled_coins, land, land_poll, read_stored
from tickforge.session import run_dir
from tickforge.sources.poll_clock import due_polls
from tickforge.sources.tables import read_responses
from tickforge.sources.ticker_api import LANDING_SCHEMA


def start_poll_stream(polls: DataFrame, data_dir: str, store: str, url_template: str | None = None,
                      retries: int = 5, timeout: float = 10.0, backoff: float = 1.0,
                      trigger=None) -> StreamingQuery:
    """Land the answers of each poll in ``polls`` (a stream from ``due_polls``) in the store.

    With ``url_template``, every enabled coin is fetched there.  Polls missed while
    the stream was down cannot be made up for, so only the latest one due is
    fetched.  Without it, the responses recorded in ``data_dir`` answer all polls.
    A poll whose micro-batch broke off is repeated; one that has landed stays.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        first, last = batch.agg(F.min("first_poll"), F.max("last_poll")).first()
        if last is None:
            return
        coins = enabled_coins(spark, data_dir)
        if url_template is None:
            asked = read_responses(spark, data_dir).where(F.col("poll_id").between(first, last))
            land(recorded_answers(asked, coins, retries), store)
        else:
            land_poll(spark, coins, last, store, url_template, retries, timeout, backoff)

    writer = polls.writeStream.option("checkpointLocation", f"{store}/_polls").foreachBatch(each)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_answers(spark: SparkSession, store: str) -> DataFrame:
    """Every answer received, failed ones included, as it came."""
    return read_stored(spark, f"{store}/landing", LANDING_SCHEMA).where("status is not null").select(
        "poll_id", "coin_id", "attempt", "status", "body")


def run_poll_stream(spark: SparkSession, data_dir: str, store: str | None = None,
                    last: int | None = None) -> DataFrame:
    """Stream all recorded polls, up to ``last``, into the store and return their answers."""
    store = store or run_dir(spark, "poll-stream")
    ends = read_responses(spark, data_dir).agg(F.min("poll_id"), F.max("poll_id")).first()
    if ends[0] is not None:
        polls = due_polls(spark, first=ends[0], last=ends[1] if last is None else last)
        start_poll_stream(polls, data_dir, store).awaitTermination()
    return read_answers(spark, store)
