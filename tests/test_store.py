"""The lasting store: repeated and broken-off runs, fetches with retries, and the archive."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from support import sf_dir, spark_rows, with_large_ids
from tickforge.operators.candles import candles
from tickforge.plans import archive, store, withdrawal
from tickforge.plans.alerts import alert_messages
from tickforge.plans.candles import CANDLE_COLUMNS
from tickforge.sources.poll_clock import due_polls
from tickforge.streaming import polls

NOW = "2025-03-05T12:00:00+00:00"


def body(base, *targets):
    """A made-up answer with one ticker per target."""
    return json.dumps({"tickers": [
        {"base": base, "target": t, "last": 1.5, "timestamp": NOW, "last_traded_at": NOW,
         "last_fetch_at": NOW} for t in targets]})


def data_with(spark, scratch, responses):
    """A data folder with three coins, one of them disabled, and made-up responses."""
    coins = [("a", "A", "A", True, None), ("b", "B", "B", True, None), ("off", "O", "O", False, None)]
    spark.createDataFrame(coins, "coin_id string, symbol string, display_name string, "
                          "enabled boolean, listed_at timestamp").write.parquet(f"{scratch}/coins.parquet")
    spark.createDataFrame(responses, "response_id long, poll_id long, coin_id string, status int, "
                          "body string").withColumn("fetched_at", F.lit(None).cast("timestamp")
                          ).write.parquet(f"{scratch}/ticker_responses.parquet")
    return scratch


def stored(spark, path):
    return sorted(map(str, spark_rows(spark.read.parquet(path))))


def test_recorded_polls_retry_skip_and_repeat(spark, scratch):
    d = data_with(spark, scratch, [
        (1, 1, "a", 429, None), (2, 1, "a", 200, "{"), (3, 1, "a", 200, body("A", "USD", "EUR")),
        (4, 1, "a", 200, body("late", "USD")), (5, 1, "off", 200, body("O", "USD")),
        (6, 2, "b", 200, body("B", "USD")), (7, 2, "a", 200, body("A", None)),  # a bad ticker
        (8, 3, "b", 200, body("B", "USD")), (9, 3, "c", 200, body("C", None)),
        *[(10 + k, 4, "a", 503, None) for k in range(6)], (16, 4, "a", 200, body("A", "USD")),
        (17, 4, "b", 200, '{"tickers": []}')])
    path, expected = f"{scratch}/store", {
        (1, "a", 0, "A", "USD"), (1, "a", 1, "A", "EUR"), (3, "b", 0, "B", "USD")}
    tables = None
    for _ in range(2):
        got = store.scheduled_ingest(spark, d, path).collect()
        assert {(r.poll_id, r.polled_coin, r.ticker_pos, r.base, r.target) for r in got} == expected
        assert len({r.id for r in got}) == len(got) == 3
        now = [stored(spark, f"{path}/{t}") for t in ("landing", "ticks", "quarantine", "fetch_status")]
        assert tables in (None, now)
        tables = now
    assert [len(t) for t in tables] == [13, 3, 2, 3]
    failed = {(r.poll_id, r.coin_id): (r.attempts, r.status)
              for r in spark.read.parquet(f"{path}/fetch_status").collect()}
    assert failed == {(1, "b"): (0, None), (3, "a"): (0, None), (4, "a"): (6, 503)}


def test_poll_stream_lands_each_recorded_answer_once(spark, scratch):
    d, path = data_with(spark, scratch, [
        (1, 1, "a", 429, None), (2, 1, "a", 200, "{}"), (3, 1, "a", 200, "{}"), (4, 1, "off", 200, "{}"),
        (5, 3, "b", 200, "{"), (6, 3, "b", 502, "busy"), (7, 4, "a", 200, "{}")]), f"{scratch}/store"
    expected = [(1, "a", 1, 429, None), (1, "a", 2, 200, "{}"), (3, "b", 1, 200, "{"),
                (3, "b", 2, 502, "busy"), (4, "a", 1, 200, "{}")]
    for last, n in ((1, 2), (3, 4), (None, 5), (None, 5)):  # stopped and restarted
        got = polls.run_poll_stream(spark, d, path, last)
        assert sorted(map(tuple, got.collect())) == expected[:n]


def test_poll_stream_fetches_the_latest_due_poll(spark, scratch):
    d, url = data_with(spark, scratch, []), "file://" + scratch + "/{coin}.json"
    with open(os.path.join(scratch, "a.json"), "w") as fh:
        fh.write(body("A", "USD"))
    for last in (5, 8):
        polls.start_poll_stream(due_polls(spark, first=5, last=last), d, f"{scratch}/store", url,
                                retries=0).awaitTermination()
    got = polls.read_answers(spark, f"{scratch}/store").collect()
    assert sorted((r.poll_id, r.coin_id, r.attempt, r.status) for r in got) == [
        (5, "a", 1, 200), (5, "b", 1, 404), (8, "a", 1, 200), (8, "b", 1, 404)]


def test_live_polls_land_once(spark, scratch):
    d = data_with(spark, scratch, [])
    url = "file://" + scratch + "/{coin}.json"
    for poll, target in ((3, "USD"), (4, "EUR"), (3, "JPY")):  # a repeated poll keeps its answers
        with open(os.path.join(scratch, "a.json"), "w") as fh:
            fh.write(body("A", target))
        got = store.scheduled_ingest(spark, d, f"{scratch}/store", url, poll, retries=1, backoff=0.0)
        assert [r.target for r in got.collect()] == ["EUR" if poll == 4 else "USD"]
    ticks = spark.read.parquet(f"{scratch}/store/ticks").collect()
    assert {(r.poll_id, r.polled_coin, r.target) for r in ticks} == {(3, "a", "USD"), (4, "a", "EUR")}


def ids(spark, path):
    return sorted(r.id for r in archive.read_days(spark, path).select("id").collect())


@pytest.mark.parametrize("stop", ["before copying", "while copying", "before emptying",
                                  "while emptying", "never"])
def test_archive_survives_a_stop_at_any_step(spark, scratch, stop):
    d, day = sf_dir("sf0.001"), dt.date(2025, 3, 20)
    active, old = f"{scratch}/active", f"{scratch}/archive"
    archive.tick_history_load(spark, d, active)
    everything = ids(spark, active)
    if stop == "while copying":  # some files of some days have arrived
        archive.read_days(spark, active).where((F.col("event_date") < F.lit(day)) & (F.col("id") % 3 == 0)
                                               ).write.partitionBy("event_date").parquet(old)
    elif stop != "before copying":
        days = archive.copy_days(spark, active, old, day)
        if stop == "while emptying":
            archive.empty_days(spark, active, old, days[:2])
    for _ in range(2):
        got = archive.tick_archive(spark, d, active, old, dt.datetime(2025, 3, 26, 5)).collect()
        assert sorted(r.id for r in got) == everything
        assert all((r.tier == "active") == (r.timestamp.date() >= day) for r in got)


def test_late_tick_follows_its_day_into_the_archive(spark, scratch):
    d, active, old = sf_dir("sf0.001"), f"{scratch}/active", f"{scratch}/archive"
    before = archive.tick_archive(spark, d, active, old)
    n = before.count()
    late = before.where("tier = 'archive'").limit(1).withColumn("id", F.lit(-7).cast("long"))
    (late.drop("tier").withColumn("event_date", archive.utc_date("timestamp"))
     .write.mode("append").partitionBy("event_date").parquet(active))
    after = archive.tick_archive(spark, d, active, old)
    assert after.count() == n + 1 and after.where("id = -7").first().tier == "archive"


@pytest.mark.parametrize("stop", ["never", "after copying", "after removing"])
def test_withdrawal_moves_flagged_ticks_and_corrects_candles(spark, scratch, stop):
    ticks = spark.read.parquet(f"{sf_dir('sf0.001')}/ticks.parquet")
    day = F.to_date("timestamp")
    days = [r[0] for r in ticks.select(day).distinct().orderBy(day).limit(2).collect()]
    # Flags are made up: some ticks of the first day, all of the second.
    flagged = (day == F.lit(days[1])) | (day == F.lit(days[0])) & (F.col("id") % 3 == 0)
    ticks = ticks.withColumn("is_anomaly", F.when(flagged, True).when(F.col("id") % 2 == 0, False))
    ticks.write.parquet(f"{scratch}/ticks.parquet")
    path = f"{scratch}/store"
    if stop != "never":
        store.begin_with_history(spark, ticks, path)
        store.refresh_candles(spark, path, ticks)
        withdrawal.copy_flagged(spark, path)
        if stop == "after removing":
            withdrawal.remove_flagged(spark, path)
    seen = []
    for _ in range(2):
        rows = withdrawal.anomaly_withdrawal(spark, scratch, path)
        seen.append(sorted(map(str, spark_rows(rows))))
    assert seen[0] == seen[1]
    gone = ticks.where("is_anomaly")
    clean = ticks.where("not coalesce(is_anomaly, false)")
    for table, expected in (("ticks", clean), ("withdrawn", gone)):
        now = store.read_stored(spark, f"{path}/{table}", store.STORED_TICKS).select(*ticks.columns)
        assert sorted(map(str, spark_rows(now))) == sorted(map(str, spark_rows(expected)))
    kept = spark.read.parquet(f"{path}/candles").select(*CANDLE_COLUMNS)
    assert sorted(map(str, spark_rows(kept))) == sorted(map(str, spark_rows(candles(clean))))
    result = rows.collect()
    assert sum(r.withdrawn for r in result) == gone.count() and any(r.close_price is None for r in result)
    before = {tuple(r[:4]): r for r in candles(ticks).collect()}
    assert all(r.old_close_price == before[tuple(r[:4])].close_price for r in result)


def test_scheduled_ingest_takes_any_response_id(spark, scratch):
    d, seen = with_large_ids("sf0.01", scratch), []
    for _ in range(2):
        got = store.scheduled_ingest(spark, d, f"{scratch}/store")
        assert got.count() == got.select("id").distinct().count() > 0
        seen.append(stored(spark, f"{scratch}/store/ticks"))
    assert seen[0] == seen[1]
    plain = store.scheduled_ingest(spark, sf_dir("sf0.01"), f"{scratch}/plain").drop("id", "poll_id")
    assert got.count() == plain.count() and got.select(plain.columns).exceptAll(plain).count() == 0


def test_store_run_takes_any_response_id(spark, scratch):
    d = with_large_ids("sf0.01", scratch)
    want = spark_rows(store.market_store_run(spark, sf_dir("sf0.01"), f"{scratch}/plain"))
    responses = spark.read.parquet(f"{d}/ticker_responses.parquet")
    for part in ("poll_id < 2", "poll_id > 2", "true"):
        got = store.market_store_run(spark, d, f"{scratch}/store", responses.where(part))
    assert sorted(map(str, spark_rows(got))) == sorted(map(str, want))


def test_poll_stream_takes_polls_far_apart(spark, scratch):
    far = 10 ** 16
    d = data_with(spark, scratch, [(1, 1, "a", 200, "{}"), (2, far, "b", 200, "{}"), (3, 9 * far, "a", 502, None)])
    got = polls.run_poll_stream(spark, d, f"{scratch}/store").collect()
    assert sorted((r.poll_id, r.coin_id) for r in got) == [(1, "a"), (far, "b"), (9 * far, "a")]
