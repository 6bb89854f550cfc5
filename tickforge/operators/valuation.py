"""Prices of assets in terms of each other: checking conversions and valuing silent series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.functions.grid import utc_date
from tickforge.operators.asof import asof_join


def usd_conversion_check(ticks: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each tick quoted in a coin, valued at that coin's latest USD price.

    The rate is the ``last_price`` above 0 of the latest tick, on any market,
    that quotes the coin in USD, at the tick's own time at the latest; ties go
    to the highest id.  ``usd_ratio`` is the source's USD price over this value.
    """
    rates = ticks.where((F.col("target") == "USD") & (F.col("last_price") > 0)).select(
        F.col("coin_id").alias("target_coin_id"), "timestamp", "id", "last_price")
    asked = ticks.where("target_coin_id is not null").select(
        "id", "timestamp", "target_coin_id", F.col("last_price").cast("double").alias("price"),
        F.col("converted_last_usd").cast("double").alias("usd"))
    rated = asof_join(asked, rates, ["target_coin_id"], "timestamp", "id", "rate", partitions=partitions)
    expected = F.col("price") * F.col("rate.last_price").cast("double")
    age = F.unix_micros("timestamp") - F.unix_micros("rate.timestamp")
    return rated.select(
        "id", F.col("rate.id").alias("rate_id"), F.col("rate.last_price").alias("rate_usd"),
        (age / 1e6).alias("rate_age_seconds"), expected.alias("expected_usd"),
        F.when(expected != 0, F.col("usd") / expected).alias("usd_ratio"))


def fair_prices(ticks: DataFrame, cutoff: dt.date, partitions: int | None = None) -> DataFrame:
    """An estimate of the price of every tick from ``cutoff`` on, from earlier ticks only.

    A coin is traded on many markets, so its latest USD price on any of them is
    far newer than the last price of a silent series.  That price, divided by
    the latest USD value of the quote currency, is moved by the series' usual
    distance from it: the median before ``cutoff``.  The series' own last price
    stands in where a coin or currency has no USD price yet.  ``fair_price`` is
    NULL only if there is neither.
    """
    day = utc_date("timestamp")
    price, usd = (F.col(c).cast("double") for c in ("last_price", "converted_last_usd"))
    # Only a NULL market name gives an empty key, so it is a group of its own.
    market = F.coalesce(F.concat(F.lit("="), "market_name"), F.lit(""))
    rows = ticks.select("id", "timestamp", "coin_id", "base", "target", market.alias("market"),
                        F.when(price > 0, price).alias("price"), F.when(usd > 0, usd).alias("usd"))

    def latest(rows: DataFrame, marks: DataFrame, on: list[str], name: str) -> DataFrame:
        found = asof_join(rows, marks, on, "timestamp", "id", "_found", strict=True,
                          partitions=partitions)
        return found.withColumn(name, F.col(f"_found.{name}")).drop("_found")

    coins = rows.where("usd is not null").select("coin_id", "timestamp", "id", F.col("usd").alias("coin_usd"))
    quotes = rows.where("usd is not null and price is not null").select(
        "target", "timestamp", "id", (F.col("usd") / F.col("price")).alias("quote_usd"))
    own = rows.where("price is not null").select("base", "target", "market", "timestamp", "id",
                                                 F.col("price").alias("own_price"))
    series = ["base", "target", "market"]
    valued = latest(latest(rows, coins, ["coin_id"], "coin_usd"), quotes, ["target"], "quote_usd"
                    ).withColumn("value", F.col("coin_usd") / F.col("quote_usd"))
    usual = valued.where((day < F.lit(cutoff)) & F.col("price").isNotNull() & F.col("value").isNotNull()
                         ).groupBy(*series).agg(F.percentile_approx(
                             F.ln(F.col("price") / F.col("value")), 0.5).alias("distance"))
    scored = latest(valued.where(day >= F.lit(cutoff)), own, series, "own_price")
    fair = F.col("value") * F.exp(F.coalesce("distance", F.lit(0.0)))
    return scored.join(usual, series, "left").select(
        "id", F.coalesce(fair, "own_price").alias("fair_price"))
