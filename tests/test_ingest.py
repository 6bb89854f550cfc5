import datetime as dt
import json
from decimal import Decimal

import pytest
from tickforge.schema import RESPONSE_SCHEMA

# A made-up ticker in the shape the API returns, for these tests only.
TICKER = {
    "base": "BTC", "target": "USD",
    "market": {"name": "Alpha", "identifier": "alpha", "has_trading_incentive": False},
    "last": 61000.123456785, "volume": 12.5,
    "converted_last": {"btc": 1.0, "eth": 25.5, "usd": 61000.12, "usd_v2": 61000.13},
    "converted_volume": {"btc": 12.5, "eth": 318.75, "usd": 762501.5, "usd_v2": 762501.6},
    "trust_score": "green", "bid_ask_spread_percentage": 0.0100005,
    "timestamp": "2024-10-04T14:00:00+02:00",
    "last_traded_at": "2024-10-04T12:00:00+00:00",
    "last_fetch_at": "2024-10-04T12:00:30+00:00",
    "is_anomaly": False, "is_stale": False,
    "trade_url": "https://example.com/btc-usd",
    "coin_id": "bitcoin", "target_coin_id": None,
}


def _ticker(**changes):
    t = json.loads(json.dumps(TICKER))
    for k, v in changes.items():
        if v is _DROP:
            t.pop(k, None)
        else:
            t[k] = v
    return t


_DROP = object()


def responses(spark, polls):
    rows, rid = [], 0
    for poll_id, bodies in polls:
        for status, body in bodies:
            rid += 1
            text = body if isinstance(body, str) or body is None else json.dumps(body)
            rows.append((rid, poll_id, "bitcoin", status, dt.datetime(2024, 10, 4, 12, 1), text))
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_relational_table_does_not_cap_urls():
    from tickforge.sources.jdbc import tick_table_ddl

    assert "trade_url TEXT" in tick_table_ddl("ticks")
