"""One lasting store that scheduled runs add to: answers, ticks, candles, messages.

The tables are Parquet folders below one path:

* ``landing``: raw answers per poll, written once and never changed
* ``ticks``: accepted ticks by UTC day and poll; the history before the first
  run has no poll
* ``quarantine`` and ``fetch_status``: rejected tickers with their defects, and
  coins without an answer
* ``candles``: daily candles by day; ``messages``: statistics and alerts by instant

A poll replaces its own rows wherever it is written, and a day its own candles.
So a run that broke off, or ran before, is simply run again: nothing is lost and
nothing is added twice.  One run writes to a store at a time.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.functions.grid import instant_literal, period_micros, utc_date
from tickforge.operators import ingest as ops
from tickforge.operators.candles import candles
from tickforge.operators.messages import DEFAULT_PREFIX, route_messages
from tickforge.operators.periods import period_change
from tickforge.operators.polls import coins_without_answer, recorded_answers, succeeded
from tickforge.plans.candles import read_candle_table, write_candle_table
from tickforge.plans.common import latest_grid_instant
from tickforge.schema import TICK_COLUMNS, TICK_SCHEMA
from tickforge.session import run_dir
from tickforge.sources.tables import path_exists, read_coins, read_responses, read_ticks
from tickforge.sources.ticker_api import LANDING_SCHEMA, scan_ticker_api
from tickforge.sources.topics import publish

_POLL = T.StructField("poll_id", T.LongType())
STORED_TICKS = T.StructType([
    T.StructField("polled_coin", T.StringType()), T.StructField("response_id", T.LongType()),
    T.StructField("ticker_pos", T.IntegerType()), *TICK_SCHEMA.fields,
    T.StructField("event_date", T.DateType()), _POLL])


def read_stored(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A table of the store; no rows if no run has written any."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def replace_parts(rows: DataFrame, path: str, *by: str) -> None:
    """Write ``rows`` partitioned by ``by``; only partitions that they have rows for change."""
    (rows.hint("rebalance", *by).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))


def add_polls(spark: SparkSession, responses: DataFrame, store: str) -> DataFrame:
    """Add the ticks of whole polls to the store; a poll with a bad ticker adds none.

    Ids of new ticks lie above those of the history that the store began with.
    Returns the accepted ticks of these polls, stored before or not.
    """
    first = 0
    if path_exists(spark, f"{store}/first_id/_SUCCESS"):
        first = spark.read.parquet(f"{store}/first_id").first()["first_id"]
    stored, withdrawn = (read_stored(spark, f"{store}/{table}", STORED_TICKS).where("response_id is not null")
                         .select("response_id", "ticker_pos", (F.col("id") - first).alias("id"))
                         for table in ("ticks", "withdrawn"))
    accepted, rejects = ops.ingest(responses.withColumnRenamed("coin_id", "polled_coin"), "poll",
                                   keep=("polled_coin",), stored=stored.unionByName(withdrawn))
    ticks = accepted.withColumns({"id": F.col("id") + first, "event_date": utc_date("timestamp")})
    replace_parts(ticks.select(*STORED_TICKS.names), f"{store}/ticks", "event_date", "poll_id")
    replace_parts(rejects, f"{store}/quarantine", "poll_id")
    return ticks


def enabled_coins(spark: SparkSession, data_dir: str) -> list[str]:
    return [r[0] for r in read_coins(spark, data_dir).where("enabled").select("coin_id")
            .distinct().orderBy("coin_id").collect()]


def land(answers: DataFrame, store: str) -> None:
    """Keep the raw answers of polls that have not landed before."""
    if "error" not in answers.columns:  # recorded ones
        answers = answers.withColumn("error", F.lit(None).cast("string"))
    known = read_stored(answers.sparkSession, f"{store}/landing", LANDING_SCHEMA)
    replace_parts(answers.join(known.select("poll_id").distinct(), "poll_id", "left_anti"),
                  f"{store}/landing", "poll_id")


def land_poll(spark: SparkSession, coins: list[str], poll_id: int, store: str, url_template: str,
              retries: int, timeout: float, backoff: float) -> None:
    """Fetch every coin for one poll and land the answers, unless the poll has landed."""
    if not path_exists(spark, f"{store}/landing/poll_id={poll_id}"):
        land(scan_ticker_api(spark, coins, poll_id, url_template, timeout, retries, backoff), store)


def scheduled_ingest(spark: SparkSession, data_dir: str, store: str | None = None,
                     url_template: str | None = None, poll_id: int | None = None,
                     retries: int = 5, timeout: float = 10.0, backoff: float = 1.0) -> DataFrame:
    """Poll every enabled coin, land the answers, and add the accepted ticks to the store.

    With ``url_template`` this is one run: it fetches that address for poll
    ``poll_id`` (by default, the number of the current five minutes).  Without,
    the responses recorded in ``data_dir`` answer the fetches of all their polls.
    A fetch succeeds with status 200 and a JSON body and is repeated up to
    ``retries`` times otherwise; coins that never succeed are recorded and hold
    up no other.  A poll that has landed is not fetched again, so repeating it
    leaves the store as it is.  Returns the ticks of these polls.
    """
    store = store or run_dir(spark, "store")
    coins = enabled_coins(spark, data_dir)
    if url_template is None:
        responses = read_responses(spark, data_dir)
        land(recorded_answers(responses, coins, retries), store)
        polls = responses.select("poll_id").distinct()
    else:
        poll = int(time.time() // 300) if poll_id is None else poll_id
        land_poll(spark, coins, poll, store, url_template, retries, timeout, backoff)
        polls = spark.createDataFrame([(poll,)], "poll_id long")
    landed = read_stored(spark, f"{store}/landing", LANDING_SCHEMA).join(
        F.broadcast(polls) if url_template else polls, "poll_id", "left_semi")
    replace_parts(coins_without_answer(landed, coins), f"{store}/fetch_status", "poll_id")
    ticks = add_polls(spark, landed.where(succeeded()), store)
    return ticks.select("poll_id", "polled_coin", "ticker_pos", "id", *TICK_COLUMNS)


def begin_with_history(spark: SparkSession, ticks: DataFrame, store: str) -> None:
    """Copy ``ticks`` into a new store; does nothing once the store has a history."""
    if path_exists(spark, f"{store}/first_id/_SUCCESS"):
        return
    new = {f.name: F.lit(None).cast(f.dataType) for f in STORED_TICKS if f.name not in ticks.columns}
    rows = ticks.withColumns({**new, "event_date": utc_date("timestamp")})
    replace_parts(rows.select(*STORED_TICKS.names), f"{store}/ticks", "event_date", "poll_id")
    (ticks.agg((F.coalesce(F.max("id"), F.lit(0)) + 1).alias("first_id"))
     .write.mode("overwrite").parquet(f"{store}/first_id"))


def refresh_candles(spark: SparkSession, store: str, new_ticks: DataFrame) -> None:
    """Compute the candles of the days that ``new_ticks`` touch anew, or of all days at first."""
    path, ticks = f"{store}/candles", read_stored(spark, f"{store}/ticks", STORED_TICKS)
    if not path_exists(spark, f"{path}/_SUCCESS"):
        write_candle_table(candles(ticks), path)
        return
    touched = ticks.join(new_ticks.select("event_date").distinct(), "event_date", "left_semi")
    replace_parts(candles(touched).withColumn("candle_date", utc_date("day")), path, "candle_date")


def market_store_run(spark: SparkSession, data_dir: str, store: str | None = None,
                     responses: DataFrame | None = None, as_of: int | None = None,
                     period="5 minutes", prefix: str = DEFAULT_PREFIX,
                     brokers: str | None = None) -> DataFrame:
    """Add new responses to the tick history, refresh the candles, publish the alerts.

    The store begins with the ticks of ``data_dir``.  ``responses`` (by default
    all those recorded there) must hold whole polls.  Statistics and alerts are
    those at ``as_of`` (epoch microseconds; by default the end of the period
    with the latest tick); publishing them again replaces the message files of
    that instant.  Returns the candle table in day order.
    """
    store = store or run_dir(spark, "store")
    begin_with_history(spark, read_ticks(spark, data_dir), store)
    new = add_polls(spark, read_responses(spark, data_dir) if responses is None else responses, store)
    refresh_candles(spark, store, new)
    table = read_candle_table(spark, f"{store}/candles")
    ticks = read_stored(spark, f"{store}/ticks", STORED_TICKS)
    if as_of is None:
        last_day = table.agg(F.max(utc_date("day"))).first()[0]
        as_of = latest_grid_instant(ticks.where(F.col("event_date") == F.lit(last_day)), period)
    since = utc_date(instant_literal(as_of - 2 * period_micros(period)))
    stats = period_change(ticks.where(F.col("event_date") >= since), as_of, period)
    publish(spark, route_messages(stats, prefix), "messages", f"{store}/messages/as_of={as_of}",
            brokers, mode="overwrite")
    return table
