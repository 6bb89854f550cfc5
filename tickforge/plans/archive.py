"""Keep recent ticks in the active table and move older days to an archive.

Both tables are partitioned by UTC day.  A run first copies the ticks of old days
to the archive, leaving out those that it already holds by id, and then empties
these days in the active table.  Whatever step a run breaks off at, every tick is
in one of the tables, and the next run finishes the move without doubling any.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.functions.grid import utc_date
from tickforge.plans.ingest import tick_history_load
from tickforge.schema import TICK_COLUMNS, TICK_SCHEMA
from tickforge.session import run_dir
from tickforge.sources.tables import path_exists, read_ticks

TABLE = T.StructType([*TICK_SCHEMA.fields, T.StructField("event_date", T.DateType())])


def read_days(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], TABLE)
    return spark.read.schema(TABLE).parquet(path)


def copy_days(spark: SparkSession, active: str, archive: str, before: dt.date) -> list[dt.date]:
    """Copy all ticks of days before ``before`` to the archive; the days that had any."""
    old = read_days(spark, active).where(F.col("event_date") < F.lit(before))
    days = sorted(r[0] for r in old.select("event_date").distinct().collect())  # one row a day
    if days:
        held = read_days(spark, archive).where(F.col("event_date").isin(days))
        (old.join(held.select("event_date", "id"), ["event_date", "id"], "left_anti")
         .hint("rebalance", "event_date").write.mode("append").partitionBy("event_date")
         .parquet(archive))
    return days


def empty_days(spark: SparkSession, active: str, archive: str, days: list[dt.date]) -> None:
    """Take the ticks of ``days`` out of the active table, after checking that all are archived."""
    if not days:
        return
    chosen = F.col("event_date").isin(days)
    left_over = read_days(spark, active).where(chosen).join(
        read_days(spark, archive).where(chosen).select("event_date", "id"),
        ["event_date", "id"], "left_anti")
    if not left_over.isEmpty():
        raise RuntimeError("ticks reached the active table during the move; run it again")
    nothing = spark.createDataFrame([], TICK_SCHEMA)
    for day in days:  # partitioned output writes no file for no rows
        nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
            "base").parquet(f"{active}/event_date={day}")


def tick_archive(spark: SparkSession, data_dir: str, active: str | None = None,
                 archive: str | None = None, as_of: dt.datetime | None = None,
                 keep_days: int = 7) -> DataFrame:
    """Keep the last ``keep_days`` UTC days up to ``as_of`` active and archive the rest.

    The active table starts as a copy of the ticks in ``data_dir``; ``as_of`` is
    their latest time by default.  Ticks are told apart by ``id``.  One run works
    on the tables at a time, and no other job writes to old days meanwhile.
    Returns all ticks of both tables with their ``tier``.
    """
    base = run_dir(spark, "tick-archive")
    active, archive = active or f"{base}/active", archive or f"{base}/archive"
    if not path_exists(spark, f"{active}/_SUCCESS"):
        tick_history_load(spark, data_dir, active)
    end = F.max("timestamp") if as_of is None else F.lit(as_of)
    last = read_ticks(spark, data_dir).agg(utc_date(end)).first()[0]
    if last is not None:
        before = last - dt.timedelta(days=keep_days - 1)
        empty_days(spark, active, archive, copy_days(spark, active, archive, before))
    return read_days(spark, active).withColumn("tier", F.lit("active")).unionByName(
        read_days(spark, archive).withColumn("tier", F.lit("archive"))).select(
            "id", *TICK_COLUMNS, "tier")
