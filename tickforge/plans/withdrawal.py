"""Take ticks that the source flags as anomalous out of a lasting store.

Flagged ticks are copied to the store's ``withdrawn`` table first, leaving out those
that it already holds by id.  Then the parts of the tick table that hold them are
written anew without them, and the candles of their days are corrected.  A run that
breaks off at any step is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.functions.grid import utc_day_start
from tickforge.operators.candles import candles
from tickforge.plans.candles import CANDLE_SCHEMA
from tickforge.plans.store import (
    STORED_TICKS, begin_with_history, read_stored, refresh_candles, replace_parts,
)
from tickforge.schema import SERIES
from tickforge.session import run_dir
from tickforge.sources.tables import read_ticks

PLACE = ["event_date", "poll_id"]


def empty_parts(spark: SparkSession, path: str, folders: list[str]) -> None:
    """Leave no rows in these partitions: partitioned output writes no file for no rows."""
    nothing = spark.createDataFrame([], "part int, value int")
    for folder in folders:
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            "part").parquet(f"{path}/{folder}")


def copy_flagged(spark: SparkSession, store: str) -> None:
    """Copy flagged ticks of the tick table to the withdrawn ones."""
    held = read_stored(spark, f"{store}/withdrawn", STORED_TICKS).select("event_date", "id")
    flagged = read_stored(spark, f"{store}/ticks", STORED_TICKS).where("is_anomaly")
    (flagged.join(held, ["event_date", "id"], "left_anti").hint("rebalance", "event_date")
     .write.mode("append").partitionBy("event_date").parquet(f"{store}/withdrawn"))


def remove_flagged(spark: SparkSession, store: str) -> None:
    """Write the parts of the tick table that hold flagged ticks anew, without these."""
    path = f"{store}/ticks"
    ticks = read_stored(spark, path, STORED_TICKS)
    flagged = F.coalesce("is_anomaly", F.lit(False))
    parts = ticks.groupBy(*PLACE).agg(F.max(flagged).alias("_some"), F.min(flagged).alias("_all")
                                      ).where("_some").withColumnsRenamed({c: f"_{c}" for c in PLACE})
    same = F.col("event_date").eqNullSafe(F.col("_event_date")) & F.col("poll_id").eqNullSafe(
        F.col("_poll_id"))
    whole = parts.where("_all").collect()  # parts, not ticks
    # New files are staged and take the place of the old ones when all are written.
    replace_parts(ticks.where(~flagged).join(parts, same, "left_semi"), path, *PLACE)
    empty_parts(spark, path, [
        f"event_date={r['_event_date']}/poll_id="
        + ("__HIVE_DEFAULT_PARTITION__" if r["_poll_id"] is None else str(r["_poll_id"])) for r in whole])


def correct_candles(spark: SparkSession, store: str) -> None:
    """Compute the candles of all days with withdrawn ticks from the ticks left."""
    days = read_stored(spark, f"{store}/withdrawn", STORED_TICKS).select("event_date").distinct()
    refresh_candles(spark, store, days)
    left = read_stored(spark, f"{store}/ticks", STORED_TICKS).select("event_date").distinct()
    gone = days.join(left, "event_date", "left_anti").collect()
    empty_parts(spark, f"{store}/candles", [f"candle_date={r['event_date']}" for r in gone])


def anomaly_withdrawal(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Withdraw flagged ticks from the store and correct the candles that they had spoilt.

    The store begins with the ticks of ``data_dir`` and their candles.  Returns a
    row per series and day with a withdrawn tick: how many ticks were withdrawn
    and are left, and the candle before any withdrawal (``old_``) and now, NULL if
    no tick is left.  A second run changes nothing and returns the same.
    """
    store = store or run_dir(spark, "store")
    begin_with_history(spark, read_ticks(spark, data_dir), store)
    refresh_candles(spark, store, spark.createDataFrame([], STORED_TICKS))
    copy_flagged(spark, store)
    remove_flagged(spark, store)
    correct_candles(spark, store)
    withdrawn = read_stored(spark, f"{store}/withdrawn", STORED_TICKS).withColumn("_gone", F.lit(1))
    left = read_stored(spark, f"{store}/ticks", STORED_TICKS).join(
        withdrawn.select("event_date").distinct(), "event_date", "left_semi").withColumn("_gone", F.lit(0))
    both = left.unionByName(withdrawn)
    now = spark.read.schema(CANDLE_SCHEMA).parquet(f"{store}/candles")
    measures = ["high_price", "low_price", "close_price", "total_volume"]
    # Counts and both candles of a series and day come together in one group.
    counts = both.groupBy(*SERIES, utc_day_start("timestamp").alias("day")).agg(
        F.sum("_gone").alias("withdrawn"), F.sum(1 - F.col("_gone")).alias("ticks_left"))
    old = candles(both).select(*SERIES, "day", *[F.col(m).alias(f"old_{m}") for m in measures])
    merged = counts.unionByName(old, allowMissingColumns=True).unionByName(
        now.select(*SERIES, "day", *measures), allowMissingColumns=True)
    columns = ["withdrawn", "ticks_left", *[f"old_{m}" for m in measures], *measures]
    return merged.groupBy(*SERIES, "day").agg(*[F.max(c).alias(c) for c in columns]).where("withdrawn > 0")
