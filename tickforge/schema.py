"""The tick table, declared once.

``TICK_FIELDS`` lists the 25 data columns in table order with the JSON path
each one comes from in a ticker object and its storage type.  The reader
schema, the flattening projection and the validation rules are all derived
from this list, so a column is added or changed in one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class TickField:
    name: str
    path: str          # JSON path inside one ticker object
    kind: str          # "string", "bool", "decimal", "time"
    precision: int = 0
    scale: int = 0
    default_false: bool = False   # absent key reads as false (explicit null stays NULL)
    max_chars: int | None = None  # longest accepted string, in code points
    required: bool = False        # absent or null rejects the ticker

    @property
    def spark_type(self) -> T.DataType:
        if self.kind == "string":
            return T.StringType()
        if self.kind == "bool":
            return T.BooleanType()
        if self.kind == "time":
            return T.TimestampType()
        return T.DecimalType(self.precision, self.scale)

    @property
    def sql_type(self) -> str:
        return self.spark_type.simpleString()


def _s(name, path, max_chars=500, required=False):
    return TickField(name, path, "string", max_chars=max_chars, required=required)


def _d(name, path, precision, scale):
    return TickField(name, path, "decimal", precision, scale)


# The 25 data columns of the tick table, in table order, with their JSON paths.
TICK_FIELDS: tuple[TickField, ...] = (
    _s("base", "$.base", required=True),
    _s("target", "$.target", required=True),
    _s("market_name", "$.market.name"),
    _s("market_identifier", "$.market.identifier"),
    TickField("has_trading_incentive", "$.market.has_trading_incentive", "bool", default_false=True),
    _d("last_price", "$.last", 20, 8),
    _d("volume", "$.volume", 30, 8),
    _d("converted_last_btc", "$.converted_last.btc", 20, 8),
    _d("converted_last_eth", "$.converted_last.eth", 20, 8),
    _d("converted_last_usd", "$.converted_last.usd", 20, 8),
    _d("converted_last_usd_v2", "$.converted_last.usd_v2", 20, 8),
    _d("converted_volume_btc", "$.converted_volume.btc", 30, 8),
    _d("converted_volume_eth", "$.converted_volume.eth", 30, 8),
    _d("converted_volume_usd", "$.converted_volume.usd", 30, 8),
    _d("converted_volume_usd_v2", "$.converted_volume.usd_v2", 30, 8),
    _s("trust_score", "$.trust_score"),
    _d("bid_ask_spread_percentage", "$.bid_ask_spread_percentage", 10, 6),
    TickField("timestamp", "$.timestamp", "time"),
    TickField("last_traded_at", "$.last_traded_at", "time"),
    TickField("last_fetch_at", "$.last_fetch_at", "time"),
    TickField("is_anomaly", "$.is_anomaly", "bool", default_false=True),
    TickField("is_stale", "$.is_stale", "bool", default_false=True),
    _s("trade_url", "$.trade_url", max_chars=None),
    _s("coin_id", "$.coin_id"),
    _s("target_coin_id", "$.target_coin_id"),
)

TICK_COLUMNS: tuple[str, ...] = tuple(f.name for f in TICK_FIELDS)

# The series key: one trading pair on one venue.
SERIES: tuple[str, ...] = ("base", "target", "market_name")

TICK_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(f.name, f.spark_type) for f in TICK_FIELDS]
)

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("poll_id", T.LongType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

COIN_SCHEMA = T.StructType([
    T.StructField("coin_id", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("enabled", T.BooleanType()),
    T.StructField("listed_at", T.TimestampType()),
])

MARKET_SCHEMA = T.StructType([
    T.StructField("market_identifier", T.StringType()),
    T.StructField("market_name", T.StringType()),
    T.StructField("has_trading_incentive", T.BooleanType()),
    T.StructField("venue_type", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

# Candle output columns after the series key and the bucket column.
CANDLE_MEASURES: tuple[str, ...] = (
    "open_price", "high_price", "low_price", "close_price", "total_volume",
)
