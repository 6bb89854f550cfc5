"""Market, feed and alert jobs on small tables with results worked out by hand."""

import datetime as dt
import math
from decimal import Decimal

import pytest
from tickforge.operators import indicators, market, ordered, periods
from tickforge.operators.candles import candles
from tickforge.schema import TICK_SCHEMA


def at(hour, minute=0, day=4):
    return dt.datetime(2024, 10, day, hour, minute)


def ticks(spark, *rows):
    """Ticks with ids from 1, given as dicts over the defaults of one series."""
    made = []
    for i, row in enumerate(rows, start=1):
        full = {"id": i, "base": "AAA", "target": "USD", "market_name": "M", "volume": 1, **row}
        made.append(tuple(
            Decimal(str(full[f.name])) if f.dataType.typeName() == "decimal"
            and full.get(f.name) is not None else full.get(f.name) for f in TICK_SCHEMA))
    return spark.createDataFrame(made, TICK_SCHEMA)


def test_round_trips_use_inverse_prices(spark):
    pairs = [("AAA", "BBB", 2), ("BBB", "CCC", 3), ("AAA", "CCC", 5), ("CCC", "CCC", 9)]
    rows = [dict(base=a, target=b, last_price=p, timestamp=at(1, 1)) for a, b, p in pairs]
    elsewhere = dict(base="CCC", target="AAA", last_price=7, timestamp=at(1, 1), market_name=None)
    got = market.triangular_arbitrage(ticks(spark, *rows, elsewhere)).collect()
    gains = {(r.a, r.b, r.c): r.gain for r in got}
    assert gains == {("AAA", "BBB", "CCC"): pytest.approx(2 * 3 / 5),
                     ("AAA", "CCC", "BBB"): pytest.approx(5 / 3 / 2)}
    assert {r.as_of for r in got} == {at(1, 5)}


def test_correlation_needs_adjacent_hours(spark):
    prices = {"x": [1, 2, 4, 2, None, 8], "y": [1, 3, 9, 3, 5, 7], "z": [2, 2, 2, 2, 2, 2]}
    rows = [dict(coin_id=c, converted_last_usd=p, converted_volume_usd=1, timestamp=at(h))
            for c, own in prices.items() for h, p in enumerate(own)]
    got = {(r.coin_a, r.coin_b): (r.hours, r.correlation)
           for r in market.coin_return_correlation(ticks(spark, *rows)).collect()}
    assert got == {("x", "y"): (3, pytest.approx(1.0)), ("x", "z"): (3, None), ("y", "z"): (5, None)}


def test_alert_outcomes(spark):
    series = {  # price at 1:01 and 1:06, then any later ones
        "up": [(1, 1, 100), (1, 6, 110), (1, 10, 120), (2, 9, 122), (2, 10, 1)],
        "back": [(1, 1, 100), (1, 6, 110), (1, 20, 100)],
        "same": [(1, 1, 100), (1, 6, 110), (1, 20, 110)],
        "end": [(1, 1, 100), (1, 6, 110)]}
    rows = [dict(market_name=m, last_price=p, timestamp=at(h, minute))
            for m, own in series.items() for h, minute, p in own]
    table = ticks(spark, *rows)
    alerts = periods.alert_rows(periods.period_change_history(table)).where(
        "hour(as_of) = 1 and minute(as_of) = 10")
    got = {r.market_name: (r.later_value, r.continued)
           for r in periods.alert_outcomes(table, alerts).collect()}
    assert got == {"up": (121.0, True), "back": (100.0, False), "same": (110.0, False),
                   "end": (None, None)}


def test_ranks_break_ties_by_name_with_unnamed_markets_last(spark):
    rows = [dict(market_name=m, converted_volume_usd=v, timestamp=at(3))
            for m, v in ((None, 5), ("B", 5), ("A", 5), ("C", 9), ("D", None))]
    got = market.top_series_by_volume(ticks(spark, *rows), top=4).orderBy("rank").collect()
    assert [r.market_name for r in got] == ["C", "A", "B", None]


def test_spread_of_tiny_prices(spark):
    rows = [dict(market_name=m, last_price=p, timestamp=at(3)) for m, p in
            (("A", "0.00000001"), ("A", "0.00000002"), ("A", "0.00000002"), ("B", "0.00000002"))]
    row = market.cross_market_spread(ticks(spark, *rows)).first()
    assert row.min_avg_price == pytest.approx(5e-8 / 3) and row.spread_pct == pytest.approx(20.0)


def test_late_ticks_and_volatility(spark):
    rows = [dict(timestamp=at(1), last_price=1), dict(timestamp=at(3), last_price=4),
            dict(timestamp=at(2), last_price=2), dict(timestamp=at(2, 56), last_price=0)]
    table = ticks(spark, *rows)
    late = ordered.late_ticks(table, 300_000_000, partitions=3).collect()
    assert [(r.id, r.lateness_seconds) for r in late] == [(3, 3600.0)]
    vol = ordered.realized_volatility_daily(table, partitions=3).first()
    assert (vol.returns, vol.realized_vol) == (2, pytest.approx(math.sqrt(2) * math.log(2)))


def test_backtest_holds_only_above_the_average(spark):
    closes = {1: 10, 2: 20, 3: 10, 4: None, 5: 30, 7: 15, 8: 0, 9: 60}
    rows = [dict(timestamp=at(1, day=d), last_price=p) for d, p in closes.items()]
    rows.append(dict(timestamp=at(1), last_price=5, market_name="one day"))
    got = indicators.trend_backtest(candles(ticks(spark, *rows))).collect()
    # Held from 20 to 10 and from 30 to 15; out of the market for all other steps.
    assert [(r.market_name, r.steps, r.steps_held) for r in got] == [("M", 5, 2)]
    assert (got[0].strategy_growth, got[0].hold_growth, got[0].worst_dip) == pytest.approx(
        (0.25, 6.0, 0.25))


def test_backtest_compares_tiny_prices_exactly(spark):
    prices = ["0.00000001", "0.00000002", "0.00000002", "0.00000001"]
    rows = [dict(timestamp=at(1, day=d), last_price=p) for d, p in enumerate(prices, start=1)]
    got = indicators.trend_backtest(candles(ticks(spark, *rows))).first()
    assert (got.steps, got.steps_held, got.strategy_growth) == (3, 2, pytest.approx(0.5))
