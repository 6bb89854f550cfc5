"""Market analytics and candle-indicator jobs over the tick table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickforge.functions.grid import MICROS_PER_DAY, to_micros
from tickforge.operators import indicators, market, ordered, valuation
from tickforge.operators.candles import candles
from tickforge.plans.common import latest_grid_instant
from tickforge.sources.tables import read_ticks


def cross_market_spread(spark: SparkSession, data_dir: str, period="5 minutes") -> DataFrame:
    """Per pair and period: spread between the markets' mean prices."""
    return market.cross_market_spread(read_ticks(spark, data_dir), period)


def top_series_by_volume(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten series with the largest summed USD volume each day."""
    return market.top_series_by_volume(read_ticks(spark, data_dir), top)


def realized_volatility_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized volatility per series and day from tick-to-tick log returns."""
    return ordered.realized_volatility_daily(read_ticks(spark, data_dir))


def market_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each market's share of a base asset's daily USD volume."""
    return market.market_share_daily(read_ticks(spark, data_dir))


def usd_price_index(spark: SparkSession, data_dir: str, period="5 minutes") -> DataFrame:
    """Volume-weighted USD price per coin and period."""
    return market.usd_price_index(read_ticks(spark, data_dir), period)


def latest_prices(spark: SparkSession, data_dir: str,
                  as_of: dt.datetime | int | None = None) -> DataFrame:
    """Each series' latest priced tick at ``as_of`` (default: the latest grid instant)."""
    ticks = read_ticks(spark, data_dir)
    t = (latest_grid_instant(ticks) if as_of is None
         else as_of if isinstance(as_of, int) else to_micros(as_of))
    return market.latest_prices(ticks, t)


def spread_quantiles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of the bid-ask spread per market and day."""
    return market.spread_quantiles_daily(read_ticks(spark, data_dir))


def quote_staleness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 99th percentile of quote staleness per market and day."""
    return market.quote_staleness_quantiles(read_ticks(spark, data_dir))


def active_series_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct series and markets per day."""
    return market.active_series_daily(read_ticks(spark, data_dir))


def ewma_price(spark: SparkSession, data_dir: str, alpha: float = 0.1) -> DataFrame:
    """Tick-by-tick exponentially weighted moving average of price per series."""
    return ordered.ewma_price(read_ticks(spark, data_dir), alpha)


def vwap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume-weighted average price per series and day."""
    return market.vwap_daily(read_ticks(spark, data_dir))


def coin_turnover_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was traded of each coin per day, from the last 24-hour volume of every series."""
    return market.coin_turnover_daily(read_ticks(spark, data_dir))


def usd_conversion_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source's USD price of each tick quoted in a coin, against that coin's own USD price."""
    return valuation.usd_conversion_check(read_ticks(spark, data_dir))


def triangular_arbitrage(spark: SparkSession, data_dir: str, period="5 minutes") -> DataFrame:
    """Round trips through three assets on one market, with what they would gain."""
    return market.triangular_arbitrage(read_ticks(spark, data_dir), period)


def coin_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the hourly USD prices of every two coins move together."""
    return market.coin_return_correlation(read_ticks(spark, data_dir))


def _daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles(read_ticks(spark, data_dir))


def daily_close_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close-to-close change from the previous calendar day's candle."""
    return indicators.daily_close_change(_daily_candles(spark, data_dir))


def daily_top_movers(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The ten largest absolute close-to-close moves each day."""
    return indicators.daily_top_movers(daily_close_change(spark, data_dir), top)


def close_moving_average(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Seven-day simple moving average of the daily close."""
    return indicators.close_moving_average(_daily_candles(spark, data_dir), days)


def trend_backtest(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Holding each series only above its moving average, against always holding it."""
    return indicators.trend_backtest(_daily_candles(spark, data_dir), days)


def rsi_daily(spark: SparkSession, data_dir: str, periods: int = 14) -> DataFrame:
    """Fourteen-period RSI of daily closes with Wilder's smoothing."""
    return indicators.rsi_daily(_daily_candles(spark, data_dir), periods)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_DAY = f'DATE \'1970-01-01\' + CAST(epoch_us("timestamp") // {MICROS_PER_DAY} AS INTEGER)'
_P5 = 300_000_000
_END5 = ("TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds("
         f'epoch_us("timestamp") - epoch_us("timestamp") % {_P5} + {_P5})')
_CANDLES = f"""candles AS (
  SELECT base, target, market_name,
    epoch_us("timestamp") // {MICROS_PER_DAY} AS d,
    TIMESTAMPTZ '1970-01-01 00:00:00+00'
      + to_microseconds(epoch_us("timestamp") - epoch_us("timestamp") % {MICROS_PER_DAY}) AS day,
    CAST((ARRAY_AGG(last_price ORDER BY "timestamp" DESC, id DESC))[1] AS DECIMAL(20,8))
      AS close_price
  FROM ticks GROUP BY ALL)"""

# Spread between markets' mean prices per pair and 5-minute period.
CROSS_MARKET_SPREAD_SQL = f"""
WITH m AS (SELECT base, target, market_name, {_END5} AS as_of,
             CAST(avg(last_price) AS DOUBLE) AS m
           FROM ticks WHERE market_name IS NOT NULL AND last_price IS NOT NULL GROUP BY ALL)
SELECT base, target, as_of, count(*) AS markets, min(m) AS min_avg_price,
       max(m) AS max_avg_price,
       CASE WHEN min(m) <> 0 THEN 100.0 * (max(m) - min(m)) / min(m) END AS spread_pct
FROM m GROUP BY ALL HAVING count(*) >= 2"""

# Top ten series by summed USD volume per day.
TOP_SERIES_BY_VOLUME_SQL = f"""
WITH d AS (SELECT {_DAY} AS day, base, target, market_name,
             CAST(sum(converted_volume_usd) AS DECIMAL(38,8)) AS volume_usd
           FROM ticks GROUP BY ALL HAVING sum(converted_volume_usd) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY volume_usd DESC,
        base, target, market_name NULLS LAST) AS INTEGER) AS rank FROM d)
SELECT day, rank, base, target, market_name, volume_usd FROM r WHERE rank <= 10"""

# Realized volatility per series and day.
REALIZED_VOLATILITY_DAILY_SQL = f"""
WITH t AS (SELECT base, target, market_name, {_DAY} AS day,
             ln(CAST(last_price AS DOUBLE)) - lag(ln(CAST(last_price AS DOUBLE))) OVER (
               PARTITION BY base, target, market_name, {_DAY} ORDER BY "timestamp", id) AS r
           FROM ticks WHERE last_price > 0)
SELECT base, target, market_name, day, count(r) AS returns, sqrt(sum(r * r)) AS realized_vol
FROM t GROUP BY ALL HAVING count(r) >= 1"""

# Each market's share of a base asset's daily USD volume.
MARKET_SHARE_DAILY_SQL = f"""
WITH p AS (SELECT {_DAY} AS day, base, market_identifier,
             CAST(sum(converted_volume_usd) AS DECIMAL(38,8)) AS volume_usd
           FROM ticks WHERE market_identifier IS NOT NULL GROUP BY ALL
           HAVING sum(converted_volume_usd) IS NOT NULL)
SELECT day, base, market_identifier, volume_usd,
  CASE WHEN sum(volume_usd) OVER (PARTITION BY day, base) <> 0
       THEN CAST(volume_usd AS DOUBLE) / CAST(sum(volume_usd) OVER (PARTITION BY day, base) AS DOUBLE)
  END AS share
FROM p"""

# Volume-weighted USD price per coin and 5-minute period.
USD_PRICE_INDEX_SQL = f"""
SELECT coin_id, {_END5} AS as_of, count(*) AS ticks,
  sum(CAST(converted_volume_usd AS DOUBLE) * CAST(converted_last_usd AS DOUBLE))
    / sum(CAST(converted_volume_usd AS DOUBLE)) AS usd_index
FROM ticks WHERE converted_last_usd IS NOT NULL AND converted_volume_usd > 0 GROUP BY ALL"""

# Latest priced tick per series at the end of the period holding the latest tick.
LATEST_PRICES_SQL = f"""
WITH params AS (SELECT max(epoch_us("timestamp")) - max(epoch_us("timestamp")) % {_P5} + {_P5}
                  AS t0 FROM ticks)
SELECT base, target, market_name, id, "timestamp", last_price, volume
FROM ticks, params WHERE epoch_us("timestamp") <= t0 AND last_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY base, target, market_name
                           ORDER BY "timestamp" DESC, id DESC) = 1"""

# Close-to-close change from the previous calendar day's candle.
DAILY_CLOSE_CHANGE_SQL = f"""
WITH {_CANDLES},
l AS (SELECT *, lag(d) OVER w AS pd, lag(close_price) OVER w AS pc FROM candles
      WINDOW w AS (PARTITION BY base, target, market_name ORDER BY d))
SELECT base, target, market_name, day, close_price,
  CASE WHEN pd = d - 1 THEN pc END AS prev_close,
  CASE WHEN pd = d - 1 AND pc <> 0
       THEN CAST(100 * (close_price - pc) AS DOUBLE) / CAST(pc AS DOUBLE) END AS change_pct
FROM l"""

# Ten largest absolute close-to-close moves per day.
DAILY_TOP_MOVERS_SQL = f"""
WITH c AS ({DAILY_CLOSE_CHANGE_SQL}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY abs(change_pct) DESC,
        base, target, market_name NULLS LAST) AS INTEGER) AS rank
      FROM c WHERE change_pct IS NOT NULL)
SELECT day, rank, base, target, market_name, change_pct FROM r WHERE rank <= 10"""

# Seven-day simple moving average of the daily close.
CLOSE_MOVING_AVERAGE_SQL = f"""
WITH {_CANDLES}
SELECT base, target, market_name, day,
  avg(CAST(close_price AS DOUBLE)) OVER w AS sma_7,
  CAST(count(close_price) OVER w AS INTEGER) AS days_used
FROM candles
WINDOW w AS (PARTITION BY base, target, market_name ORDER BY d
             RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"""

# Volume-weighted average price per series and day.
VWAP_DAILY_SQL = f"""
SELECT base, target, market_name, {_DAY} AS day, count(*) AS ticks,
       sum(CAST(last_price AS DOUBLE) * CAST(volume AS DOUBLE)) / sum(CAST(volume AS DOUBLE)) AS vwap
FROM ticks WHERE last_price IS NOT NULL AND volume > 0 GROUP BY ALL"""

# Round trips a-b-c-a on one market and period, from pair prices and their inverses.
TRIANGULAR_ARBITRAGE_SQL = f"""
WITH p AS (SELECT market_name, {_END5} AS as_of, base, target, avg(last_price) AS price
           FROM ticks WHERE market_name IS NOT NULL AND last_price > 0 GROUP BY ALL),
r AS (SELECT market_name, as_of, base AS x, target AS y, price AS rate FROM p
      UNION ALL
      SELECT market_name, as_of, target, base, 1 / price FROM p
      WHERE NOT EXISTS (SELECT 1 FROM p q WHERE q.market_name = p.market_name
                        AND q.as_of = p.as_of AND q.base = p.target AND q.target = p.base))
SELECT market_name, as_of, ab.x AS a, ab.y AS b, bc.y AS c, ab.rate * bc.rate * ca.rate AS gain
FROM r ab JOIN r bc USING (market_name, as_of) JOIN r ca USING (market_name, as_of)
WHERE ab.y = bc.x AND bc.y = ca.x AND ca.y = ab.x AND ab.x < ab.y AND ab.x < bc.y AND ab.y <> bc.y"""

# Correlation of two coins' hourly log returns.
COIN_RETURN_CORRELATION_SQL = f"""
WITH i AS (SELECT coin_id, epoch_us("timestamp") // 3600000000 AS h,
             sum(CAST(converted_volume_usd AS DOUBLE) * CAST(converted_last_usd AS DOUBLE))
               / sum(CAST(converted_volume_usd AS DOUBLE)) AS x
           FROM ticks WHERE converted_last_usd IS NOT NULL AND converted_volume_usd > 0
             AND coin_id IS NOT NULL GROUP BY ALL HAVING x > 0),
r AS (SELECT i.coin_id, i.h, ln(i.x / j.x) AS r
      FROM i JOIN i j ON i.coin_id = j.coin_id AND i.h = j.h + 1)
SELECT a.coin_id AS coin_a, b.coin_id AS coin_b, count(*) AS hours,
  CASE WHEN max(a.r) - min(a.r) > 1e-12 AND max(b.r) - min(b.r) > 1e-12
       THEN corr(a.r, b.r) END AS correlation
FROM r a JOIN r b ON a.h = b.h AND a.coin_id < b.coin_id GROUP BY ALL HAVING count(*) >= 2"""

# Growth from held steps between positive closes, and the deepest fall from a peak.
TREND_BACKTEST_SQL = f"""
WITH {_CANDLES},
m AS (SELECT *, close_price * CAST(count(close_price) OVER w AS DECIMAL(9,0))
             > sum(close_price) OVER w AS held
      FROM candles WINDOW w AS (PARTITION BY base, target, market_name ORDER BY d
                                RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)),
s AS (SELECT *, CAST(lead(close_price) OVER (PARTITION BY base, target, market_name ORDER BY d)
                     AS DOUBLE) / CAST(close_price AS DOUBLE) AS step
      FROM m WHERE close_price > 0),
g AS (SELECT *, product(CASE WHEN held THEN step ELSE 1 END) OVER (
        PARTITION BY base, target, market_name ORDER BY d) AS worth
      FROM s WHERE step IS NOT NULL),
p AS (SELECT *, greatest(1, max(worth) OVER (PARTITION BY base, target, market_name ORDER BY d))
        AS peak FROM g)
SELECT base, target, market_name, CAST(count(*) AS INTEGER) AS steps,
  CAST(count(*) FILTER (held) AS INTEGER) AS steps_held,
  product(CASE WHEN held THEN step ELSE 1 END) AS strategy_growth, product(step) AS hold_growth,
  min(worth / peak) AS worst_dip
FROM p GROUP BY ALL"""
# Each tick quoted in a coin, valued at the latest USD price of that coin.
USD_CONVERSION_CHECK_SQL = """
WITH rates AS (SELECT coin_id, "timestamp", max(id) AS rate_id, max_by(last_price, id) AS rate_usd
               FROM ticks WHERE target = 'USD' AND last_price > 0 GROUP BY ALL),
rated AS (SELECT t.id, rate_id, rate_usd,
                 (epoch_us(t."timestamp") - epoch_us(r."timestamp")) / 1e6 AS rate_age_seconds,
                 CAST(last_price AS DOUBLE) * CAST(rate_usd AS DOUBLE) AS expected_usd,
                 converted_last_usd
          FROM ticks t ASOF LEFT JOIN rates r
            ON t.target_coin_id = r.coin_id AND t."timestamp" >= r."timestamp"
          WHERE target_coin_id IS NOT NULL)
SELECT id, rate_id, rate_usd, rate_age_seconds, expected_usd,
       CAST(converted_last_usd AS DOUBLE) / nullif(expected_usd, 0) AS usd_ratio
FROM rated"""
# Turnover per coin and day from the last volume of each series.
COIN_TURNOVER_DAILY_SQL = """
SELECT coin_id, day, count(*) AS series, CAST(sum(converted_volume_usd) AS DECIMAL(38,8)) AS turnover_usd
FROM (SELECT *, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day FROM ticks
      WHERE coin_id IS NOT NULL AND converted_volume_usd IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY base, target, market_name, day
                                 ORDER BY "timestamp" DESC, id DESC) = 1)
GROUP BY ALL"""
