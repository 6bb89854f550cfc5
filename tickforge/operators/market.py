"""Market analytics over ticks: cross-venue spreads, rankings, shares,
price indices, price boards and approximate distribution summaries.

Everything is an aggregate with partial aggregation before the shuffle.
Rankings run a window over already-aggregated rows (one per series and day),
never over raw ticks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.exact import mean_from_units, unit_sum
from tickforge.functions.grid import (
    MICROS_PER_HOUR, bucket_end, instant_literal, period_micros, utc_date,
)
from tickforge.operators.candles import order_key
from tickforge.operators.periods import PRICE_SCALE
from tickforge.schema import SERIES


def cross_market_spread(ticks: DataFrame, period="5 minutes") -> DataFrame:
    """Per pair and period: how far apart the markets' mean prices are."""
    p = period_micros(period)
    means = (ticks.where(F.col("market_name").isNotNull() & F.col("last_price").isNotNull())
             .groupBy("base", "target", "market_name", bucket_end("timestamp", p).alias("as_of"))
             .agg(mean_from_units(unit_sum(F.col("last_price"), PRICE_SCALE), F.count("last_price"),
                                  PRICE_SCALE).alias("_m")))
    return (means.groupBy("base", "target", "as_of")
            .agg(F.count(F.lit(1)).alias("markets"),
                 F.min("_m").alias("min_avg_price"), F.max("_m").alias("max_avg_price"))
            .where(F.col("markets") >= 2)
            .withColumn("spread_pct",
                        F.when(F.col("min_avg_price") != 0,
                               F.lit(100.0) * (F.col("max_avg_price") - F.col("min_avg_price"))
                               / F.col("min_avg_price"))))


def _rank_order(*first):
    return [*first, F.col("base").asc(), F.col("target").asc(),
            F.col("market_name").asc_nulls_last()]


def top_series_by_volume(ticks: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` series by summed USD volume on each UTC day."""
    daily = (ticks.groupBy(utc_date("timestamp").alias("day"), *SERIES)
             .agg(F.sum("converted_volume_usd").cast("decimal(38,8)").alias("volume_usd"))
             .where(F.col("volume_usd").isNotNull()))
    w = Window.partitionBy("day").orderBy(*_rank_order(F.col("volume_usd").desc()))
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("day", "rank", *SERIES, "volume_usd"))


def coin_turnover_daily(ticks: DataFrame) -> DataFrame:
    """What was traded of each coin per UTC day, in USD.

    A tick's volume covers the 24 hours before it, so only the last one of each
    series and day counts, under the coin that it names.
    """
    known = ticks.where("coin_id is not null and converted_volume_usd is not null")
    last = known.groupBy(*SERIES, utc_date("timestamp").alias("day")).agg(
        *[F.max_by(c, order_key()).alias(c) for c in ("coin_id", "converted_volume_usd")])
    return last.groupBy("coin_id", "day").agg(
        F.count(F.lit(1)).alias("series"),
        F.sum("converted_volume_usd").cast("decimal(38,8)").alias("turnover_usd"))


def market_share_daily(ticks: DataFrame) -> DataFrame:
    """Each market's share of a base asset's daily USD volume."""
    per = (ticks.where(F.col("market_identifier").isNotNull())
           .groupBy(utc_date("timestamp").alias("day"), "base", "market_identifier")
           .agg(F.sum("converted_volume_usd").cast("decimal(38,8)").alias("volume_usd"))
           .where(F.col("volume_usd").isNotNull()))
    total = F.sum("volume_usd").over(Window.partitionBy("day", "base"))
    return per.withColumn(
        "share", F.when(total != 0, F.col("volume_usd").cast("double") / total.cast("double")))


def usd_price_index(ticks: DataFrame, period="5 minutes") -> DataFrame:
    """Volume-weighted USD price per coin and period across markets and quotes."""
    p = period_micros(period)
    v = F.col("converted_volume_usd").cast("double")
    x = F.col("converted_last_usd").cast("double")
    return (ticks.where(F.col("converted_last_usd").isNotNull()
                        & (F.col("converted_volume_usd") > 0))
            .groupBy("coin_id", bucket_end("timestamp", p).alias("as_of"))
            .agg(F.count(F.lit(1)).alias("ticks"), F.sum(v * x).alias("_vx"), F.sum(v).alias("_v"))
            .select("coin_id", "as_of", "ticks", (F.col("_vx") / F.col("_v")).alias("usd_index")))


def latest_prices(ticks: DataFrame, as_of_us: int, keys: Sequence[str] = SERIES) -> DataFrame:
    """Each series' latest priced tick at or before ``as_of`` (ties to the highest id)."""
    row = F.struct("id", "timestamp", "last_price", "volume")
    return (ticks.where((F.col("timestamp") <= instant_literal(as_of_us))
                        & F.col("last_price").isNotNull())
            .groupBy(*keys).agg(F.max_by(row, order_key()).alias("_r"))
            .select(*keys, "_r.id", "_r.timestamp", "_r.last_price", "_r.volume"))


def daily_quantiles(ticks: DataFrame, value, count_name: str, names: Sequence[str],
                    probs: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per market and UTC day.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    ``1/accuracy`` of the group size), merged across partitions.
    """
    q = F.percentile_approx(value, list(probs), accuracy)
    out = (ticks.where(value.isNotNull())
           .groupBy("market_identifier", utc_date("timestamp").alias("day"))
           .agg(F.count(F.lit(1)).alias(count_name), q.alias("_q")))
    return out.select("market_identifier", "day", count_name,
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def spread_quantiles_daily(ticks: DataFrame) -> DataFrame:
    value = F.col("bid_ask_spread_percentage").cast("double")
    return daily_quantiles(ticks, value, "spreads", ("p50", "p95"), (0.5, 0.95))


def quote_staleness_quantiles(ticks: DataFrame) -> DataFrame:
    value = ((F.unix_micros("last_fetch_at") - F.unix_micros("last_traded_at")) / F.lit(1e6))
    return daily_quantiles(ticks, value, "samples", ("p50", "p99"), (0.5, 0.99))


def active_series_daily(ticks: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact tick count and HyperLogLog estimates of series and markets."""
    return (ticks.groupBy(utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("ticks"),
                 F.approx_count_distinct(F.struct(*SERIES), rsd).alias("series_approx"),
                 F.approx_count_distinct("market_identifier", rsd).alias("markets_approx")))


def vwap_daily(ticks: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Volume-weighted average price per series and UTC day.

    Each priced tick with a positive volume weighs in with its reported
    volume; repeated inserts count, as in the candle job.
    """
    p = F.col("last_price").cast("double")
    v = F.col("volume").cast("double")
    return (ticks.where(F.col("last_price").isNotNull() & (F.col("volume") > 0))
            .groupBy(*keys, utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("ticks"), F.sum(p * v).alias("_pv"), F.sum(v).alias("_v"))
            .select(*keys, "day", "ticks", (F.col("_pv") / F.col("_v")).alias("vwap")))


def triangular_arbitrage(ticks: DataFrame, period="5 minutes") -> DataFrame:
    """Gain of every round trip through three assets on one market, per period.

    A pair's price is the mean of its positive prices in the period; a pair quoted
    only the other way round counts with the inverse.  Round trips start at the
    smallest name, so each direction is one row.
    """
    place = ["market_name", "as_of"]
    prices = (ticks.where(F.col("market_name").isNotNull() & (F.col("last_price") > 0))
              .groupBy("market_name", "base", "target",
                       bucket_end("timestamp", period_micros(period)).alias("as_of"))
              .agg(mean_from_units(unit_sum(F.col("last_price"), PRICE_SCALE), F.count("last_price"),
                                   PRICE_SCALE).alias("price")))
    no_price = F.lit(None).cast("double")
    ways = F.explode(F.array(*[
        F.struct(x.alias("x"), y.alias("y"), own.alias("own"), inverse.alias("inverse"))
        for x, y, own, inverse in (
            (F.col("base"), F.col("target"), F.col("price"), no_price),
            (F.col("target"), F.col("base"), no_price, 1 / F.col("price")))]))
    rates = (prices.where("base <> target").select(*place, ways.alias("w")).select(*place, "w.*")
             .groupBy(*place, "x", "y")
             .agg(F.coalesce(F.max("own"), F.max("inverse")).alias("rate")))

    def leg(start: str, end: str) -> DataFrame:
        return rates.select(*place, F.col("x").alias(start), F.col("y").alias(end),
                            F.col("rate").alias(start + end))

    return (leg("a", "b").where("a < b")
            .join(leg("b", "c"), [*place, "b"]).where("a < c")
            .join(leg("c", "a"), [*place, "c", "a"])
            .select(*place, "a", "b", "c", (F.col("ab") * F.col("bc") * F.col("ca")).alias("gain")))


def coin_return_correlation(ticks: DataFrame) -> DataFrame:
    """Correlation of the hourly USD returns of every two coins, over the hours both have one."""
    hourly = usd_price_index(ticks, "1 hour").where("coin_id is not null and usd_index > 0")
    order = Window.partitionBy("coin_id").orderBy("as_of")
    adjacent = F.unix_micros("as_of") - F.lag(F.unix_micros("as_of")).over(order) == MICROS_PER_HOUR
    returns = (hourly.withColumn("r", F.when(adjacent, F.ln(
        F.col("usd_index") / F.lag("usd_index").over(order)))).where("r is not null"))
    a = returns.select("as_of", F.col("coin_id").alias("coin_a"), F.col("r").alias("ra"))
    b = returns.select("as_of", F.col("coin_id").alias("coin_b"), F.col("r").alias("rb"))
    varies = [F.max(r) - F.min(r) > 1e-12 for r in ("ra", "rb")]
    return (a.join(b, "as_of").where("coin_a < coin_b").groupBy("coin_a", "coin_b")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.when(varies[0] & varies[1], F.try_divide(
                     F.covar_pop("ra", "rb"), F.stddev_pop("ra") * F.stddev_pop("rb")))
                 .alias("correlation"))
            .where("hours >= 2"))
