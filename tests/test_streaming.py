import datetime as dt
import glob
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck, sf_dir
from tickforge.operators import periods
from tickforge.operators.candles import candles
from tickforge.schema import RESPONSE_SCHEMA, TICK_SCHEMA
from tickforge.sources.tables import read_ticks
from tickforge.streaming import candles as candle_stream
from tickforge.streaming import ingest as ingest_stream
from tickforge.streaming import periods as period_stream


def split_table(df, folder, name, pieces, order_col=None, seed=7):
    """Write ``df`` as ``pieces`` files of ``folder/name.parquet`` with increasing mtimes."""
    target = os.path.join(folder, f"{name}.parquet")
    if order_col:
        parts = df.repartitionByRange(pieces, order_col)
    else:
        parts = df.withColumn("_p", (F.rand(seed) * pieces).cast("int")).repartition(pieces, "_p") \
            .drop("_p")
    parts.write.parquet(target)
    files = sorted(glob.glob(os.path.join(target, "part-*.parquet")))
    for i, f in enumerate(files):
        os.utime(f, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    return target


def test_period_stream_equals_history_on_closed_periods(spark, scratch):
    ticks = read_ticks(spark, sf_dir("sf0.01"))
    split_table(ticks, scratch, "ticks", 6, order_col="timestamp")
    out = period_stream.run_period_change_stream(spark, scratch, out_dir=f"{scratch}/o",
                                                 max_files_per_trigger=1)
    hist = periods.period_change_history(ticks)
    mx = ticks.agg(F.max("timestamp")).first()[0]
    closed = hist.where(F.col("as_of") <= F.lit(mx))
    assert out.count() == closed.count() > 0
    assert out.exceptAll(closed).count() == 0 and closed.exceptAll(out).count() == 0


@pytest.mark.parametrize("order", ["id", None])
def test_period_stream_counts_late_ticks(spark, scratch, order):
    ticks = read_ticks(spark, sf_dir("sf0.01"))
    split_table(ticks, scratch, "ticks", 20, order_col=order)
    out = period_stream.run_period_change_stream(spark, scratch, out_dir=f"{scratch}/o",
                                                 max_files_per_trigger=2)
    mx = ticks.agg(F.max("timestamp")).first()[0]
    closed = periods.period_change_history(ticks).where(F.col("as_of") <= F.lit(mx))
    assert out.count() == closed.count() > 0
    assert out.exceptAll(closed).count() == 0


def test_a_batch_reads_only_the_days_around_its_ticks(spark, scratch):
    path = f"{scratch}/parts"

    def add(batch_id, *days):
        rows = _tick_rows(spark, [(dt.datetime(2024, 10, d, 12, m), "1") for d in days for m in (1, 6)])
        return {r.as_of.day for r in period_stream.closed_stats(rows, batch_id, path).collect()}

    assert add(0, 1, 4, 7) == {1, 4, 7} and add(1, 9) == {7, 9}
    for day in ("01", "07"):  # made unreadable, so that reading them would fail
        for file in glob.glob(f"{path}/*/*/day=2024-10-{day}/part-*"):
            os.chmod(file, 0o600)
            with open(file, "wb") as damaged:
                damaged.write(b"no table")
    assert add(2, 4, 10) == {4, 9, 10}
    with pytest.raises(Exception, match="not a Parquet file|CANNOT_READ_FILE"):
        add(3, 7)


def test_streams_without_a_closed_period(spark, scratch):
    _tick_rows(spark, [(dt.datetime(2024, 10, 4, 12, 1), "1")]).write.parquet(f"{scratch}/ticks.parquet")
    stats = period_stream.run_period_change_stream(spark, scratch, out_dir=f"{scratch}/s")
    msgs = period_stream.run_alert_stream(spark, scratch, out_dir=f"{scratch}/a")
    assert (stats.count(), msgs.count(), msgs.columns) == (0, 0, ["as_of", "topic", "key", "value"])


def test_period_stream_matches_reference_sql(spark, scratch):
    d = sf_dir("sf0.01")
    out = period_stream.run_period_change_stream(spark, d, out_dir=f"{scratch}/o")
    assert_same_rows(out, duck(d), period_stream.PERIOD_CHANGE_STREAM_SQL)


def test_period_stream_restart_adds_no_duplicates(spark, scratch):
    ticks = read_ticks(spark, sf_dir("sf0.01"))
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    t = split_table(ticks, scratch, "all", 4, order_col="timestamp")
    files = sorted(glob.glob(os.path.join(t, "part-*.parquet")))
    dest = os.path.join(src, "ticks.parquet")
    os.makedirs(dest)
    out_dir = f"{scratch}/o"
    for i, f in enumerate(files):
        os.link(f, os.path.join(dest, os.path.basename(f)))
        out = period_stream.run_period_change_stream(spark, src, out_dir=out_dir)
    mx = ticks.agg(F.max("timestamp")).first()[0]
    closed = periods.period_change_history(ticks).where(F.col("as_of") <= F.lit(mx))
    assert out.count() == closed.count()
    assert out.exceptAll(closed).count() == 0


def restarts(spark, scratch, name, df, pieces, run):
    """Results of a stream that is stopped and started again for each piece of its table."""
    files = sorted(glob.glob(os.path.join(split_table(df, scratch, "all", pieces), "part-*.parquet")))
    dest = os.path.join(scratch, "src", f"{name}.parquet")
    os.makedirs(dest)
    for f in files:
        os.link(f, os.path.join(dest, os.path.basename(f)))
        out = run(spark, os.path.join(scratch, "src"), out_dir=f"{scratch}/o")
    return out


def test_candle_stream_restarts(spark, scratch):
    ticks = read_ticks(spark, sf_dir("sf0.01"))
    out = restarts(spark, scratch, "ticks", ticks, 5, candle_stream.run_ohlcv_refresh_stream)
    want = candles(ticks)
    assert out.count() == want.count() > 0 and out.exceptAll(want).count() == 0


def _tick_rows(spark, rows):
    recs = []
    for i, (ts, price) in enumerate(rows, start=1):
        rec = {f.name: None for f in TICK_SCHEMA.fields}
        rec.update(id=i, base="BTC", target="USD", market_name="A", timestamp=ts,
                   last_price=Decimal(price), volume=Decimal(1))
        recs.append(tuple(rec[f.name] for f in TICK_SCHEMA.fields))
    return spark.createDataFrame(recs, TICK_SCHEMA)


def test_late_tick_steps(spark, scratch):
    t = lambda h, m: dt.datetime(2024, 10, 4, h, m)
    steps = [[(t(12, 1), "100"), (t(12, 6), "110")], [(t(12, 2), "120")], [(t(12, 11), "110")],
             [(t(12, 3), "999")], [(t(12, 16), "110")]]
    dest = os.path.join(scratch, "ticks.parquet")
    seen = set()
    # Late ticks at 12:02 and 12:03 correct the first period and the change after it.
    first, changed = (100.0 + 120.0 + 999.0) / 3, 100 * (110 - (1219 / 3)) / (1219 / 3)
    expected = [{(t(12, 5), 100.0, 0.0)}, {(t(12, 5), 110.0, 0.0)},
                {(t(12, 5), 110.0, 0.0), (t(12, 10), 110.0, 0.0)},
                {(t(12, 5), first, 0.0), (t(12, 10), 110.0, changed)},
                {(t(12, 5), first, 0.0), (t(12, 10), 110.0, changed), (t(12, 15), 110.0, 0.0)}]
    base = f"{scratch}/o"
    for i, rows in enumerate(steps):
        _tick_rows(spark, rows).coalesce(1).write.mode("append").parquet(dest)
        for f in glob.glob(os.path.join(dest, "part-*.parquet")):
            if f not in seen:
                os.utime(f, (1_700_000_000 + i * 10,) * 2)
                seen.add(f)
        out = period_stream.run_period_change_stream(spark, scratch, out_dir=base)
        got = {(r.as_of, r.avg_last_price, r.percent_change_last_price) for r in out.collect()}
        rounded = [{(a, round(b, 9), round(c, 9)) for a, b, c in rows} for rows in (got, expected[i])]
        assert rounded[0] == rounded[1], i


def test_alert_stream_tells_a_missing_market_from_one_named_none(spark, scratch):
    ticks = _tick_rows(spark, [(dt.datetime(2024, 10, 4, 12, m), "1") for m in (1, 9)])
    both = ticks.withColumn("market_name", F.lit(None).cast("string")).unionByName(
        ticks.withColumn("market_name", F.lit("None")))
    both.coalesce(1).write.parquet(f"{scratch}/ticks.parquet")
    got = period_stream.run_alert_stream(spark, scratch, out_dir=f"{scratch}/o").collect()
    assert len(got) == 2 and len({r.key for r in got}) == 1


def test_alert_stream_messages(spark, scratch):
    d = sf_dir("sf0.01")
    msgs = period_stream.run_alert_stream(spark, d, out_dir=f"{scratch}/a")
    stats = period_stream.run_period_change_stream(spark, d, out_dir=f"{scratch}/s")
    alerts = stats.where("price_alert").count() + stats.where("volume_alert").count()
    assert msgs.count() == stats.count() + alerts
    assert msgs.distinct().count() == msgs.count()
    main = msgs.where(F.col("topic") == "ticker_stats")
    alert_keys = msgs.where(F.col("topic") != "ticker_stats").select("as_of", "key")
    assert alert_keys.join(main, ["as_of", "key"], "left_anti").count() == 0


@pytest.mark.parametrize("order", ["id", None])
def test_candle_refresh_stream_equals_batch(spark, scratch, order):
    ticks = read_ticks(spark, sf_dir("sf0.01"))
    split_table(ticks, scratch, "ticks", 5, order_col=order)
    out = candle_stream.run_ohlcv_refresh_stream(spark, scratch, out_dir=f"{scratch}/c",
                                                 max_files_per_trigger=1)
    want = candles(ticks)
    assert out.count() == want.count()
    assert out.exceptAll(want).count() == 0


def test_ingest_stream_rejects_poll_split_across_batches(spark, scratch):
    import json

    good = {"base": "BTC", "target": "USD", "market": {"name": "A", "identifier": "a"},
            "last": 1.5, "volume": 2.0, "timestamp": "2024-10-04T12:00:00+00:00",
            "last_traded_at": "2024-10-04T12:00:00+00:00",
            "last_fetch_at": "2024-10-04T12:00:00+00:00"}
    bad = dict(good, timestamp="nope")
    # Made-up responses for this test: poll 1 turns bad in its second response.
    first = [(1, 1, "bitcoin", 200, dt.datetime(2024, 10, 4, 12, 1), json.dumps({"tickers": [good]}))]
    second = [(2, 1, "bitcoin", 200, dt.datetime(2024, 10, 4, 12, 2), json.dumps({"tickers": [bad]})),
              (3, 2, "bitcoin", 200, dt.datetime(2024, 10, 4, 12, 3), json.dumps({"tickers": [good]}))]
    dest = os.path.join(scratch, "ticker_responses.parquet")
    base = f"{scratch}/i"
    spark.createDataFrame(first, RESPONSE_SCHEMA).coalesce(1).write.parquet(dest)
    out1 = ingest_stream.run_ingest_stream(spark, scratch, out_dir=base)
    assert [r.response_id for r in out1.collect()] == [1]
    spark.createDataFrame(second, RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(dest)
    out2 = ingest_stream.run_ingest_stream(spark, scratch, out_dir=base)
    assert [r.response_id for r in out2.collect()] == [3]
    rejected = ingest_stream.read_quarantine(spark, base).collect()
    assert sorted((r.response_id, r.reasons) for r in rejected) == [(1, []), (2, ["bad_time"])]


def test_ingest_stream_folders_do_not_grow_with_polls(spark, scratch):
    ingest_stream.run_ingest_stream(spark, sf_dir("sf0.01"), out_dir=f"{scratch}/i")
    days = glob.glob(f"{scratch}/i/ticks/place=*/batches=*/*")
    assert days and all(os.path.basename(x).startswith("event_date=") for x in days)
