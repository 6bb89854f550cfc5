"""As-of joins, the check of USD prices, and prices of silent series."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck, sf_dir
from tickforge.operators.asof import asof_join
from tickforge.operators.valuation import fair_prices
from tickforge.plans.market import (COIN_TURNOVER_DAILY_SQL, USD_CONVERSION_CHECK_SQL,
                                    coin_turnover_daily, usd_conversion_check)
from tickforge.plans.model import fair_price_model


@pytest.mark.parametrize("strict", [False, True])
def test_asof_join_with_ties_and_a_hot_key(spark, strict):
    rng = random.Random(3)

    def table(n):
        return [(rng.choice(("hot", "hot", "hot", "b", "c", None)), rng.randrange(60), k % 50, k)
                for k in range(n)]

    asked, marks = table(900) + table(5), table(300)
    left = spark.createDataFrame(asked, "key string, at int, id int, own int")
    right = spark.createDataFrame(marks, "key string, at int, id int, value int")
    rows = asof_join(left, right, ["key"], "at", "id", "near", strict, partitions=7).collect()
    assert sorted(map(str, ((r.key, r.at, r.id, r.own) for r in rows))) == sorted(map(str, asked))
    for r in rows:
        earlier = [(at, k) for key, at, k, _ in marks
                   if key == r.key and r.key is not None and (at < r.at or at == r.at and not strict)]
        assert (r.near and (r.near.at, r.near.id)) == max(earlier, default=None)


def test_asof_join_of_empty_tables(spark):
    rows = spark.createDataFrame([("a", 1, 1)], "key string, at int, id int")
    assert asof_join(rows, rows.limit(0), ["key"], "at", "id", "near").first().near is None
    assert asof_join(rows.limit(0), rows, ["key"], "at", "id", "near").count() == 0


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_usd_conversion_check_matches_sql(spark, sf):
    d = sf_dir(sf)
    assert assert_same_rows(usd_conversion_check(spark, d), duck(d), USD_CONVERSION_CHECK_SQL) > 0


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_coin_turnover_matches_sql(spark, sf):
    d = sf_dir(sf)
    assert assert_same_rows(coin_turnover_daily(spark, d), duck(d), COIN_TURNOVER_DAILY_SQL) > 0


def test_fair_prices_halve_the_error_of_last_prices(spark):
    d = sf_dir("sf0.1")
    got = fair_price_model(spark, d).toPandas().set_index("id").fair_price.astype(float)
    ticks = spark.read.parquet(f"{d}/ticks.parquet").where("last_price > 0").select(
        "id", "base", "target", F.coalesce("market_name", F.lit("none")).alias("market"),
        F.unix_micros("timestamp").alias("at"), F.col("last_price").cast("double")).toPandas()
    ticks = ticks.sort_values(["at", "id"])
    series = ticks.groupby(["base", "target", "market"])
    before, gap = series.last_price.shift(1), ticks["at"] - series["at"].shift(1)
    chosen = ticks.id.isin(got.index) & (gap >= 3_600_000_000)
    price = ticks.last_price[chosen]
    fair = got.loc[ticks.id[chosen]].to_numpy()
    assert (got.dropna() > 0).all() and not np.isnan(fair).any() and len(price) > 1000
    error = np.median(np.abs(np.log(fair / price)))
    assert error <= 0.5 * np.median(np.abs(np.log(before[chosen] / price)))


def test_fair_prices_see_nothing_at_or_after_the_tick(spark):
    # Made-up prices: one coin on two markets, and a coin that is new on the scored day.
    def tick(k, day, base, market, price):
        return (k, dt.datetime(2025, 1, day, 0, 0, k % 100 // 10), base, base, "USD", market, price, price)

    def estimates(price):
        rows = [tick(10, 1, "A", "x", 10.0), tick(20, 1, "A", None, 20.0), tick(140, 2, "A", "x", 12.0),
                tick(150, 2, "A", None, price), tick(151, 2, "A", "x", price),
                tick(160, 2, "N", "x", price)]
        table = spark.createDataFrame(rows, "id long, timestamp timestamp, base string, coin_id string, "
                                      "target string, market_name string, last_price double, "
                                      "converted_last_usd double")
        return {r.id: r.fair_price for r in fair_prices(table, dt.date(2025, 1, 2)).collect()}

    for price in (7.0, None, 0.0):
        got = estimates(price)
        assert got[160] is None and got[140] == pytest.approx(20) and got[151] == pytest.approx(12)
        assert got[150] == pytest.approx(24)
