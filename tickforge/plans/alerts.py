"""Period statistics and alert jobs over the tick table.

The single-instant jobs evaluate at ``as_of``; left unset, it is the end of
the grid period holding the latest tick, which is what a scheduled run right
after the last insert evaluates.  History jobs evaluate every grid instant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.exact import mean_from_units
from tickforge.functions.grid import MICROS_PER_DAY, period_micros, to_micros
from tickforge.operators import periods
from tickforge.operators.candles import latest_insert_per_time
from tickforge.operators.messages import DEFAULT_PREFIX, route_messages
from tickforge.plans.common import latest_grid_instant
from tickforge.schema import SERIES
from tickforge.sources.tables import read_ticks

FIVE_MINUTES = "5 minutes"


def _instant(ticks: DataFrame, as_of, period) -> int:
    if as_of is None:
        return latest_grid_instant(ticks, period)
    return as_of if isinstance(as_of, int) else to_micros(as_of)


def _stat_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ticks(spark, data_dir).select(*SERIES, "id", "timestamp", "last_price", "volume")


def period_change(spark: SparkSession, data_dir: str, as_of: dt.datetime | int | None = None,
                  period=FIVE_MINUTES, threshold=2) -> DataFrame:
    """Mean price and volume per series in ``[as_of - P, as_of)`` with change and alerts."""
    ticks = _stat_ticks(spark, data_dir)
    t = _instant(ticks, as_of, period)
    return periods.period_change(ticks, t, period, threshold=threshold)


def period_change_dedupe(spark: SparkSession, data_dir: str,
                         as_of: dt.datetime | int | None = None,
                         period=FIVE_MINUTES, threshold=2) -> DataFrame:
    """As ``period_change`` over one insert per (series, timestamp), the highest id."""
    ticks = _stat_ticks(spark, data_dir)
    t = _instant(ticks, as_of, period)
    p = period_micros(period)
    from tickforge.functions.grid import instant_literal

    window = ticks.where((F.col("timestamp") >= instant_literal(t - 2 * p))
                         & (F.col("timestamp") < instant_literal(t)))
    return periods.period_change(latest_insert_per_time(window), t, period, threshold=threshold)


def period_change_history(spark: SparkSession, data_dir: str, period=FIVE_MINUTES,
                          threshold=2) -> DataFrame:
    """Statistics for every grid period over the whole tick history."""
    return periods.period_change_history(_stat_ticks(spark, data_dir), period,
                                         threshold=threshold)


def period_change_daily(spark: SparkSession, data_dir: str, threshold=2) -> DataFrame:
    """Day-over-day statistics: the history with a one-day period."""
    return periods.period_change_history(_stat_ticks(spark, data_dir), "1 day",
                                         threshold=threshold)


def trailing_avg(spark: SparkSession, data_dir: str, as_of: dt.datetime | int | None = None,
                 period=FIVE_MINUTES) -> DataFrame:
    """Means per series since ``as_of - P`` with no upper bound."""
    ticks = _stat_ticks(spark, data_dir)
    t = _instant(ticks, as_of, period)
    return periods.trailing_avg(ticks, t, period)


def alert_history(spark: SparkSession, data_dir: str, period=FIVE_MINUTES,
                  threshold=2) -> DataFrame:
    """Every price or volume alert over the whole history."""
    return periods.alert_rows(period_change_history(spark, data_dir, period, threshold))


def alert_outcomes(spark: SparkSession, data_dir: str, period=FIVE_MINUTES, threshold=2,
                   horizon="1 hour") -> DataFrame:
    """Whether each past alert's price or volume moved on or turned back afterwards."""
    return periods.alert_outcomes(read_ticks(spark, data_dir),
                                  alert_history(spark, data_dir, period, threshold), period, horizon)


def alert_counts_daily(spark: SparkSession, data_dir: str, period=FIVE_MINUTES,
                       threshold=2) -> DataFrame:
    """Per series and day: periods evaluated, alerts raised, NULL changes."""
    stats = period_change_history(spark, data_dir, period, threshold)
    return periods.alert_counts_daily(stats, period)


def late_alert_audit(spark: SparkSession, data_dir: str, period=FIVE_MINUTES, wait="0 seconds",
                     threshold=2) -> DataFrame:
    """Alerts that runs on time missed or raised wrongly because ticks arrived late."""
    return periods.late_alert_audit(_stat_ticks(spark, data_dir), period, wait, threshold)


def alert_episodes(spark: SparkSession, data_dir: str, period=FIVE_MINUTES,
                   threshold=2) -> DataFrame:
    """Runs of alerts in consecutive periods, one row per run."""
    return periods.alert_episodes(alert_history(spark, data_dir, period, threshold), period)


def price_anomalies(spark: SparkSession, data_dir: str, as_of: dt.datetime | int | None = None,
                    period=FIVE_MINUTES, threshold=2) -> DataFrame:
    """Statistics rows at ``as_of`` whose price moved by at least the threshold."""
    return period_change(spark, data_dir, as_of, period, threshold).where(F.col("price_alert"))


def volume_anomalies(spark: SparkSession, data_dir: str, as_of: dt.datetime | int | None = None,
                     period=FIVE_MINUTES, threshold=2) -> DataFrame:
    """Statistics rows at ``as_of`` whose volume moved by at least the threshold."""
    return period_change(spark, data_dir, as_of, period, threshold).where(F.col("volume_alert"))


def _period_means(spark, data_dir, as_of, period, back: int, suffix: str) -> DataFrame:
    ticks = _stat_ticks(spark, data_dir)
    t = _instant(ticks, as_of, period)
    p = period_micros(period)
    sums = periods.period_sums(ticks, t - (back + 1) * p, t - back * p)
    return sums.select(
        *SERIES, mean_from_units(F.col("_sc_v"), F.col("_nc_v"), periods.VOLUME_SCALE).alias(
            f"avg_volume{suffix}"),
        mean_from_units(F.col("_sc_p"), F.col("_nc_p"), periods.PRICE_SCALE).alias(
            f"avg_last_price{suffix}"))


def current_period_avg(spark: SparkSession, data_dir: str, as_of: dt.datetime | int | None = None,
                       period=FIVE_MINUTES) -> DataFrame:
    """Mean volume and price per series over ``[as_of - P, as_of)``."""
    return _period_means(spark, data_dir, as_of, period, 0, "")


def previous_period_avg(spark: SparkSession, data_dir: str, as_of: dt.datetime | int | None = None,
                        period=FIVE_MINUTES) -> DataFrame:
    """Mean volume and price per series over ``[as_of - 2P, as_of - P)``."""
    return _period_means(spark, data_dir, as_of, period, 1, "_prev")


def period_join(spark: SparkSession, data_dir: str, as_of: dt.datetime | int | None = None,
                period=FIVE_MINUTES, threshold=2) -> DataFrame:
    """``period_change`` computed as two period aggregates and a left join on the series."""
    ticks = _stat_ticks(spark, data_dir)
    t = _instant(ticks, as_of, period)
    return periods.period_change_by_join(ticks, t, period, threshold=threshold)


def alert_messages(spark: SparkSession, data_dir: str, as_of: dt.datetime | int | None = None,
                   period=FIVE_MINUTES, prefix: str = DEFAULT_PREFIX,
                   out_path: str | None = None, brokers: str | None = None) -> DataFrame:
    """The alert run at one instant: statistics routed to the three topics.

    The messages are published once: to Kafka when ``brokers`` is given,
    otherwise to files under the shared folder.  The returned frame reads the
    published messages back.
    """
    from tickforge.sources.topics import publish

    stats = period_change(spark, data_dir, as_of, period)
    msgs = route_messages(stats, prefix)
    return publish(spark, msgs, "alert-messages", out_path=out_path, brokers=brokers)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).  Each is written independently of the single-pass
# Spark form: a current and a previous aggregate joined on the series key,
# with exact integer arithmetic for the changes and the threshold.

def _sides_sql(source: str, period_us: int, instant_sql: str | None) -> str:
    if instant_sql is None:
        grid = f'epoch_us("timestamp") - epoch_us("timestamp") % {period_us}'
        cur_t, prev_t, where_c, where_p = f"{grid} + {period_us}", f"{grid} + {2 * period_us}", "", ""
        join_t = "AND c.t = b.t"
    else:
        cur_t = prev_t = instant_sql
        where_c = (f'WHERE epoch_us("timestamp") >= {instant_sql} - {period_us} '
                   f'AND epoch_us("timestamp") < {instant_sql}')
        where_p = (f'WHERE epoch_us("timestamp") >= {instant_sql} - {2 * period_us} '
                   f'AND epoch_us("timestamp") < {instant_sql} - {period_us}')
        join_t = ""
    agg = """count(*) AS n,
        sum(CAST(last_price * 100000000 AS HUGEINT)) AS sp, count(last_price) AS np,
        sum(CAST(volume * 100000000 AS HUGEINT)) AS sv, count(volume) AS nv"""
    return f"""
cur AS (SELECT base, target, market_name, {cur_t} AS t, {agg}
        FROM {source} {where_c} GROUP BY ALL),
prev AS (SELECT base, target, market_name, {prev_t} AS t, {agg}
         FROM {source} {where_p} GROUP BY ALL),
j AS (SELECT c.*, b.sp AS bsp, coalesce(b.np, 0) AS bnp, b.sv AS bsv, coalesce(b.nv, 0) AS bnv
      FROM cur c LEFT JOIN prev b
        ON c.base = b.base AND c.target = b.target AND c.market_name = b.market_name {join_t}),
stats AS (SELECT base, target, market_name,
  TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(t AS BIGINT)) AS as_of,
  CASE WHEN nv > 0 THEN sv / nv / 1e8 END AS avg_volume,
  CASE WHEN np > 0 THEN sp / np / 1e8 END AS avg_last_price,
  CASE WHEN bnv = 0 THEN 0.0 WHEN nv = 0 OR bsv = 0 THEN NULL
       ELSE CAST(100 * (sv * bnv - bsv * nv) AS DOUBLE) / CAST(bsv * nv AS DOUBLE) END
    AS percent_change_volume,
  CASE WHEN bnp = 0 THEN 0.0 WHEN np = 0 OR bsp = 0 THEN NULL
       ELSE CAST(100 * (sp * bnp - bsp * np) AS DOUBLE) / CAST(bsp * np AS DOUBLE) END
    AS percent_change_last_price,
  coalesce(bnp > 0 AND np > 0 AND bsp <> 0
           AND abs(100 * (sp * bnp - bsp * np)) >= 2 * abs(bsp * np), false) AS price_alert,
  coalesce(bnv > 0 AND nv > 0 AND bsv <> 0
           AND abs(100 * (sv * bnv - bsv * nv)) >= 2 * abs(bsv * nv), false) AS volume_alert
  FROM j)"""


_P5 = period_micros(FIVE_MINUTES)
_LATEST = f"""params AS (SELECT max(epoch_us("timestamp")) - max(epoch_us("timestamp")) % {_P5}
                       + {_P5} AS t0 FROM ticks)"""
_DEDUPED = """deduped AS (SELECT * FROM ticks QUALIFY row_number() OVER (
    PARTITION BY base, target, market_name, "timestamp" ORDER BY id DESC) = 1)"""


def _instant_sql(source: str, prelude: str = "") -> str:
    return ("WITH " + _LATEST + "," + prelude
            + _sides_sql(f"{source}, params", _P5, "params.t0") + "\nSELECT * FROM stats")


# Statistics at the end of the grid period holding the latest tick.
PERIOD_CHANGE_SQL = _instant_sql("ticks")
# The same over one insert per (series, timestamp).
PERIOD_CHANGE_DEDUPE_SQL = _instant_sql("deduped", _DEDUPED + ",")
# Statistics at every 5-minute grid instant.
PERIOD_CHANGE_HISTORY_SQL = "WITH " + _sides_sql("ticks", _P5, None) + "\nSELECT * FROM stats"
# Statistics at every UTC midnight, day over day.
PERIOD_CHANGE_DAILY_SQL = ("WITH " + _sides_sql("ticks", MICROS_PER_DAY, None)
                           + "\nSELECT * FROM stats")
# Means since one period before the latest grid instant, with no upper bound.
TRAILING_AVG_SQL = f"""WITH {_LATEST}
SELECT base, target, market_name, CAST(avg(volume) AS DOUBLE) AS avg_volume,
       CAST(avg(last_price) AS DOUBLE) AS avg_price
FROM ticks, params WHERE epoch_us("timestamp") >= params.t0 - {_P5} GROUP BY ALL"""

_HISTORY = _sides_sql("ticks", _P5, None)
_ALERTS = """alerts AS (
  SELECT base, target, market_name, as_of, 'price' AS kind,
         percent_change_last_price AS percent_change, avg_last_price AS avg_value
  FROM stats WHERE price_alert
  UNION ALL
  SELECT base, target, market_name, as_of, 'volume', percent_change_volume, avg_volume
  FROM stats WHERE volume_alert)"""
# Every alert of the 5-minute history, one row per kind.
ALERT_HISTORY_SQL = "WITH " + _HISTORY + ",\n" + _ALERTS + "\nSELECT * FROM alerts"
# Per series and day of the period start: periods, alerts and NULL changes.
ALERT_COUNTS_DAILY_SQL = "WITH " + _HISTORY + f"""
SELECT base, target, market_name,
  DATE '1970-01-01' + CAST((epoch_us(as_of) - {_P5}) // {MICROS_PER_DAY} AS INTEGER) AS day,
  count(*) AS periods, count(*) FILTER (price_alert) AS price_alerts,
  count(*) FILTER (volume_alert) AS volume_alerts,
  count(*) FILTER (percent_change_volume IS NULL OR percent_change_last_price IS NULL)
    AS null_changes
FROM stats GROUP BY ALL"""
# Runs of alerts in consecutive 5-minute periods.
ALERT_EPISODES_SQL = "WITH " + _HISTORY + ",\n" + _ALERTS + f""",
isl AS (SELECT *, epoch_us(as_of) // {_P5} - row_number() OVER (
          PARTITION BY base, target, market_name, kind ORDER BY as_of) AS island FROM alerts)
SELECT base, target, market_name, kind, min(as_of) AS first_as_of, max(as_of) AS last_as_of,
       CAST(count(*) AS INTEGER) AS periods, max(abs(percent_change)) AS max_abs_change
FROM isl GROUP BY base, target, market_name, kind, island"""

# Alert rows of the statistics at the latest grid instant.
PRICE_ANOMALIES_SQL = PERIOD_CHANGE_SQL.replace("SELECT * FROM stats", "SELECT * FROM stats WHERE price_alert")
VOLUME_ANOMALIES_SQL = PERIOD_CHANGE_SQL.replace("SELECT * FROM stats",
                                                 "SELECT * FROM stats WHERE volume_alert")
# The join form yields exactly the statistics of the single pass.
PERIOD_JOIN_SQL = PERIOD_CHANGE_SQL


def _means_sql(lo: int, hi: int, suffix: str) -> str:
    return f"""WITH {_LATEST}
SELECT base, target, market_name,
       sum(CAST(volume * 100000000 AS HUGEINT)) / count(volume) / 1e8 AS avg_volume{suffix},
       sum(CAST(last_price * 100000000 AS HUGEINT)) / count(last_price) / 1e8 AS avg_last_price{suffix}
FROM ticks, params
WHERE epoch_us("timestamp") >= params.t0 - {lo} AND epoch_us("timestamp") < params.t0 - {hi}
GROUP BY ALL"""


# Means over the current and the previous 5-minute period.
CURRENT_PERIOD_AVG_SQL = _means_sql(_P5, 0, "")
PREVIOUS_PERIOD_AVG_SQL = _means_sql(2 * _P5, _P5, "_prev")
# Each alert with the mean of the hour after it.
ALERT_OUTCOMES_SQL = "WITH " + _HISTORY + ",\n" + _ALERTS + """,
later AS (SELECT a.*, avg(CASE WHEN kind = 'price' THEN CAST(t.last_price AS DECIMAL(30,8))
                               ELSE t.volume END) AS later_value
          FROM alerts a LEFT JOIN ticks t
            ON a.base = t.base AND a.target = t.target
            AND a.market_name IS NOT DISTINCT FROM t.market_name
            AND t."timestamp" >= a.as_of AND t."timestamp" < a.as_of + INTERVAL 1 HOUR
          GROUP BY ALL)
SELECT *, 100 * (later_value - avg_value) / nullif(avg_value, 0) AS later_change,
       sign(100 * (later_value - avg_value) / nullif(avg_value, 0)) * sign(percent_change) > 0
         AS continued
FROM later"""
