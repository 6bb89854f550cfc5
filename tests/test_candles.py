import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck, sf_dir
from tickforge.plans import candles as plan
from tickforge.operators.candles import candles
from tickforge.schema import TICK_SCHEMA


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_materialize_matches_reference(spark, sf):
    d = sf_dir(sf)
    out = plan.ohlcv_materialize(spark, d)
    assert assert_same_rows(out, duck(d), plan.OHLCV_DAILY_SQL) > 0
    days = [r[0] for r in out.select(F.unix_micros("day")).collect()]
    assert days == sorted(days)


@pytest.mark.parametrize("name,sql", [
    ("ohlcv_true_open", plan.OHLCV_TRUE_OPEN_SQL),
    ("ohlcv_dedupe", plan.OHLCV_DEDUPE_SQL),
    ("ohlcv_hourly", plan.OHLCV_HOURLY_SQL),
    ("ohlcv_pair_all_markets", plan.OHLCV_PAIR_SQL),
    ("candle_usd_daily", plan.CANDLE_USD_DAILY_SQL),
])
def test_variants_match_reference(spark, name, sql):
    d = sf_dir("sf0.01")
    out = getattr(plan, name)(spark, d)
    assert assert_same_rows(out, duck(d), sql) > 0


def _ticks(spark, rows):
    full = []
    for r in rows:
        i, base, mkt, ts, price, vol = r
        rec = {f.name: None for f in TICK_SCHEMA.fields}
        rec.update(id=i, base=base, target="USD", market_name=mkt, timestamp=ts,
                   last_price=None if price is None else Decimal(price),
                   volume=None if vol is None else Decimal(vol))
        full.append(tuple(rec[f.name] for f in TICK_SCHEMA.fields))
    return spark.createDataFrame(full, TICK_SCHEMA)


def test_golden_edges(spark):
    t = lambda *a: dt.datetime(*a)
    rows = [
        (1, "BTC", "A", t(2024, 10, 4, 0, 0, 0), "105", "1"),
        (2, "BTC", "A", t(2024, 10, 4, 8), "100", "2"),
        (3, "BTC", "A", t(2024, 10, 4, 16), "110", "3"),
        (4, "BTC", "A", t(2024, 10, 4, 23, 59, 59, 999999), "107", "4"),
        (5, "BTC", "A", t(2024, 10, 5), "108", "5"),
        (6, "ETH", None, t(2024, 10, 4, 12), "21", "1"),
        (7, "ETH", None, t(2024, 10, 4, 12), "20", None),
        (8, "ZEC", "A", t(2024, 10, 4, 10), "30", None),
        (9, "ZEC", "A", t(2024, 10, 4, 11), None, None),
    ]
    ticks = _ticks(spark, rows)
    for mode, opens in (("min", {"BTC4": 100, "ETH4": 20}), ("first", {"BTC4": 105, "ETH4": 21})):
        got = {(r.base + str(r.day.day)): r for r in candles(ticks, open_mode=mode).collect()}
        assert len(got) == 4
        assert got["BTC4"].open_price == opens["BTC4"]
        assert got["ETH4"].open_price == opens["ETH4"]
        assert (got["BTC4"].high_price, got["BTC4"].low_price, got["BTC4"].close_price) == (110, 100, 107)
        assert got["BTC4"].total_volume == 10
        assert got["BTC5"].close_price == 108
        assert got["ETH4"].close_price == 20 and got["ETH4"].total_volume == 1
        assert got["ZEC4"].close_price is None and got["ZEC4"].total_volume is None
        assert got["ZEC4"].high_price == 30


def test_laws_hold(spark):
    d = sf_dir("sf0.01")
    from tickforge.sources.tables import read_ticks

    ticks = read_ticks(spark, d)
    c = plan.ohlcv_true_open(spark, d)
    bad = c.where((F.col("low_price") > F.col("close_price")) | (F.col("close_price") > F.col("high_price"))
                  | (F.col("low_price") > F.col("open_price")) | (F.col("open_price") > F.col("high_price")))
    assert bad.count() == 0
    assert c.agg(F.sum("total_volume")).first()[0] == ticks.agg(F.sum("volume")).first()[0]


def test_independent_of_partitioning(spark):
    from tickforge.sources.tables import read_ticks

    ticks = read_ticks(spark, sf_dir("sf0.01"))
    a = candles(ticks).exceptAll(candles(ticks.repartition(13, "id"))).count()
    assert a == 0
