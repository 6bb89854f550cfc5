"""Learn the source's anomaly flag and score later ticks.

Abnormal prints stand out against recent price levels.  Each tick is
compared with the mean log price of its series, and its USD price with the
mean log USD price of its coin across all markets, over spans of 1 minute to 1
day that end where the tick's own minute begins.  So every feature comes from
strictly earlier ticks or from the tick itself, and no label of a scored tick is
ever read.  Ticks are summed up once per minute; windows over these sums, whose
number depends on the length of the history and not on the ticks, give the means
at all scales, and one join each for series and coins brings them back.  A
logistic regression from Spark ML turns the features into a score in [0, 1].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.grid import (
    MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, bucket_start_micros, utc_date,
)
from tickforge.schema import SERIES

SCALES = {"m1": MICROS_PER_MINUTE, "m5": 5 * MICROS_PER_MINUTE,
          "h1": MICROS_PER_HOUR, "d1": MICROS_PER_DAY}
# The coin's USD price across all its markets, at the same kind of scales.
COIN_SCALES = {"m5": 5 * MICROS_PER_MINUTE, "h1": MICROS_PER_HOUR, "d1": MICROS_PER_DAY}


def earlier_means(base: DataFrame, keys: Sequence[str], scales: dict[str, int],
                  values: dict[str, str]) -> DataFrame:
    """Per key and minute: means of ``values`` over each span that ends as the minute begins."""
    sums = base.groupBy(*keys, "_minute").agg(
        *[f(v).alias(f"{name}_{v}") for v in values for name, f in (("s", F.sum), ("n", F.count))])
    order = Window.partitionBy(*keys).orderBy("_minute")
    return sums.select(
        *[F.col(k).alias(f"_r{k}") for k in keys], F.col("_minute").alias("_r_minute"),
        *[F.try_divide(F.sum(f"s_{v}").over(order.rangeBetween(-us, -1)),
                       F.sum(f"n_{v}").over(order.rangeBetween(-us, -1))).alias(f"{to}_{name}")
          for v, to in values.items() for name, us in scales.items()])


def _with_means(ticks: DataFrame, means: DataFrame, keys: Sequence[str]) -> DataFrame:
    same = F.col("_minute") == F.col("_r_minute")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_r{k}"))
    return ticks.join(means, same).drop("_r_minute", *[f"_r{k}" for k in keys])


def anomaly_features(ticks: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per tick: distance of its log price from earlier means, plus its own quote."""
    keys = list(keys)
    base = ticks.select(
        "id", *keys, "timestamp", "is_anomaly",
        bucket_start_micros("timestamp", MICROS_PER_MINUTE).alias("_minute"),
        F.when(F.col("last_price") > 0, F.ln(F.col("last_price").cast("double"))).alias("_lp"),
        F.col("volume").cast("double").alias("_vol"),
        F.col("bid_ask_spread_percentage").cast("double").alias("_spread"),
        ((F.unix_micros("last_fetch_at") - F.unix_micros("last_traded_at")) / 1e6).alias("_stale"),
        F.col("is_stale").cast("double").alias("_is_stale"),
        "coin_id",
        F.when(F.col("converted_last_usd") > 0,
               F.ln(F.col("converted_last_usd").cast("double"))).alias("_lu"))
    feats = _with_means(base, earlier_means(base, keys, SCALES, {"_lp": "_m", "_vol": "_v"}), keys)
    feats = _with_means(feats, earlier_means(base, ["coin_id"], COIN_SCALES, {"_lu": "_u"}),
                        ["coin_id"])
    cols = []
    for name in COIN_SCALES:
        dev = F.abs(F.col("_lu") - F.col(f"_u_{name}"))
        cols += [F.coalesce(dev, F.lit(0.0)).alias(f"usd_dev_{name}"),
                 F.col(f"_u_{name}").isNull().cast("double").alias(f"usd_gap_{name}")]
    for name in SCALES:
        dev = F.abs(F.col("_lp") - F.col(f"_m_{name}"))
        cols += [F.coalesce(dev, F.lit(0.0)).alias(f"dev_{name}"),
                 F.col(f"_m_{name}").isNull().cast("double").alias(f"gap_{name}")]
    cols += [
        F.log1p(F.greatest(F.coalesce(F.col("_spread"), F.lit(0.0)), F.lit(0.0))).alias("spread"),
        F.col("_spread").isNull().cast("double").alias("spread_missing"),
        F.log1p(F.greatest(F.coalesce(F.col("_stale"), F.lit(0.0)), F.lit(0.0))).alias("stale_s"),
        F.log1p(F.greatest(F.coalesce(F.col("_vol"), F.lit(0.0)), F.lit(0.0))).alias("log_vol"),
        F.abs(F.log1p(F.greatest(F.coalesce(F.col("_vol"), F.lit(0.0)), F.lit(0.0)))
              - F.log1p(F.greatest(F.coalesce(F.col("_v_h1"), F.col("_vol"), F.lit(0.0)),
                                   F.lit(0.0)))).alias("vol_dev"),
        F.coalesce(F.col("_is_stale"), F.lit(0.0)).alias("is_stale_f"),
        F.col("_lp").isNull().cast("double").alias("price_missing"),
    ]
    return feats.select("id", *keys, "timestamp", "is_anomaly", *cols)


FEATURES = ([f"dev_{n}" for n in SCALES] + [f"gap_{n}" for n in SCALES]
            + [f"usd_dev_{n}" for n in COIN_SCALES] + [f"usd_gap_{n}" for n in COIN_SCALES]
            + ["spread", "spread_missing", "stale_s", "log_vol", "vol_dev", "is_stale_f",
               "price_missing"])


def score_anomalies(ticks: DataFrame, cutoff=None) -> DataFrame:
    """Train on ticks dated before ``cutoff`` and score the ticks from it on.

    ``cutoff`` (a date) defaults to the seventh-last UTC date present.
    Returns ``id`` and ``score`` for every tick dated on or after the cutoff.
    """
    from tickforge.operators.ordered import materialize

    # Features feed the cutoff, the training set and the scored set: write once.
    feats = materialize(anomaly_features(ticks).withColumn("_date", utc_date("timestamp")),
                        "anomaly-features")
    if cutoff is None:
        dates = [r[0] for r in feats.select("_date").distinct().orderBy(F.desc("_date"))
                 .limit(7).collect()]
        cutoff = dates[-1] if dates else None
    if cutoff is None:
        return ticks.sparkSession.createDataFrame([], "id bigint, score double")
    train = (feats.where((F.col("_date") < F.lit(cutoff)) & F.col("is_anomaly").isNotNull())
             .withColumn("label", F.col("is_anomaly").cast("double")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30,
                           regParam=0.001, elasticNetParam=0.0, standardization=True),
    ])
    # L-BFGS passes over the training rows once per iteration; keep them cached.
    model = pipeline.fit(train.persist())
    train.unpersist()
    scored = model.transform(feats.where(F.col("_date") >= F.lit(cutoff)))
    return scored.select("id", vector_to_array("probability")[1].alias("score"))
