"""Ordered scans that stay parallel when one series holds a large share of rows.

A plain ``Window.partitionBy(series).orderBy(time)`` sends every row of a
series to one task.  Here rows are range-partitioned on the full sort key
(series, time, id) instead: Spark samples the key, so a hot series is split
across many consecutive partitions, each a contiguous run of its order.
Each run ("segment") is scanned locally, reduced to a small summary, and the
summaries (at most one per series and partition) are stitched in order to
carry values across partition boundaries.  Row groups are bounded by the
partition size; summary groups by the partition count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.grid import utc_date
from tickforge.operators.candles import order_key
from tickforge.schema import SERIES


#: Most rows of a segment, give or take the error of sampling; a window scans one at a time.
SEGMENT_ROWS = 1 << 20


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, df.count() // SEGMENT_ROWS + 1)


def range_segments(df: DataFrame, sort_cols: Sequence[str], partitions: int | None = None,
                   seg_col: str = "_seg") -> DataFrame:
    """Range-partition on ``sort_cols`` and label each row with its partition.

    Partition ``i`` holds keys below those of partition ``i + 1``, so the label
    orders segments of one group along ``sort_cols``.
    """
    n = _partitions(df, partitions)
    return df.repartitionByRange(n, *sort_cols).withColumn(seg_col, F.spark_partition_id())


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as a staging table in the shared folder and read it back.

    Range partition bounds come from sampling, and two scans of one plan may
    sample differently; every consumer of a segmented frame must see the
    same segment labels, so the labelled rows are written once.  The written
    table also cuts the lineage that a lost executor would otherwise replay.
    """
    from tickforge.session import run_dir

    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def number_rows(df: DataFrame, sort_cols: Sequence[str], number_col: str,
                partitions: int | None = None) -> DataFrame:
    """Number the rows from 1 in the order of ``sort_cols``, which must tell them apart."""
    rows = materialize(range_segments(df, sort_cols, partitions))
    before = rows.groupBy("_seg").count().select("_seg", F.coalesce(F.sum("count").over(
        Window.orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_seg").orderBy(*sort_cols))
    return (rows.withColumn("_place", place).join(F.broadcast(before), "_seg")
            .select(*df.columns, (F.col("_before") + F.col("_place")).alias(number_col)))


def late_ticks(ticks: DataFrame, lateness_us: int, partitions: int | None = None) -> DataFrame:
    """Ticks whose event time is more than ``lateness_us`` behind the watermark.

    The watermark of a tick is the largest event time among all ticks with a
    smaller id (arrival order).  It is an exclusive running maximum over the
    whole table: computed within id-range segments, then carried across
    segments by a prefix maximum over one row per segment.
    """
    rows = materialize(range_segments(ticks.select("id", *SERIES, "timestamp"), ["id"],
                                      partitions))
    local = F.max("timestamp").over(
        Window.partitionBy("_seg").orderBy("id").rangeBetween(Window.unboundedPreceding, -1))
    seg_max = rows.groupBy("_seg").agg(F.max("timestamp").alias("_m"))
    carry = seg_max.select(
        "_seg", F.max("_m").over(Window.orderBy("_seg")
                                 .rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    scanned = rows.withColumn("_local", local)
    out = scanned.join(F.broadcast(carry), "_seg", "left")
    wm = F.greatest("_local", "_carry")
    return (out.withColumn("watermark", wm)
            .where(F.unix_micros("timestamp") < F.unix_micros("watermark") - F.lit(lateness_us))
            .select("id", *SERIES, "timestamp", "watermark",
                    ((F.unix_micros("watermark") - F.unix_micros("timestamp")) / F.lit(1e6))
                    .alias("lateness_seconds")))


def realized_volatility_daily(ticks: DataFrame, keys: Sequence[str] = SERIES,
                              partitions: int | None = None) -> DataFrame:
    """``sqrt(sum r^2)`` of consecutive log returns per series and UTC day.

    Ticks with a NULL or non-positive price are skipped; repeated rows give
    ``r = 0`` and count as returns.
    """
    base = (ticks.where(F.col("last_price") > 0)
            .select(*keys, utc_date("timestamp").alias("day"), "timestamp", "id",
                    F.ln(F.col("last_price").cast("double")).alias("_lp")))
    grp = [*keys, "day"]
    rows = range_segments(base, [*grp, "timestamp", "id"], partitions)
    w = Window.partitionBy(*grp, "_seg").orderBy("timestamp", "id")
    r = F.col("_lp") - F.lag("_lp").over(w)
    key = order_key()
    segs = (rows.withColumn("_r", r)
            .groupBy(*grp, "_seg")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.sum(F.col("_r") * F.col("_r")).alias("_ss"),
                 F.min_by("_lp", key).alias("_first"),
                 F.max_by("_lp", key).alias("_last")))
    ws = Window.partitionBy(*grp).orderBy("_seg")
    edge = F.col("_first") - F.lag("_last").over(ws)
    return (segs.withColumn("_edge", edge)
            .groupBy(*grp)
            .agg((F.sum("_n") - 1).alias("returns"),
                 F.sqrt(F.coalesce(F.sum("_ss"), F.lit(0.0))
                        + F.coalesce(F.sum(F.col("_edge") * F.col("_edge")), F.lit(0.0)))
                 .alias("realized_vol"))
            .where(F.col("returns") >= 1)
            .select(*grp, "returns", "realized_vol"))


def _ewma_block(alpha: float) -> int:
    """Rows per closed-form block so that ``(1 - alpha)^-block`` stays finite."""
    if alpha >= 1.0:
        return 1 << 30
    return max(1, min(4096, int(150 * math.log(10) / -math.log(1.0 - alpha))))


def _local_ewma(prices: np.ndarray, alpha: float) -> np.ndarray:
    """EWMA of ``prices`` starting from ``e_1 = p_1``, blockwise closed form."""
    n = len(prices)
    out = np.empty(n)
    if n == 0:
        return out
    if alpha >= 1.0:
        return prices.astype(float)
    q = 1.0 - alpha
    block = _ewma_block(alpha)
    prev = prices[0]
    for s in range(0, n, block):
        p = prices[s:s + block]
        j = np.arange(1, len(p) + 1)
        # e_m = q^m * prev + alpha * sum_{j<=m} q^(m-j) p_j
        w = q ** (-j.astype(float))
        acc = np.cumsum(w * p)
        e = (q ** j) * (prev + alpha * acc)
        out[s:s + len(p)] = e
        prev = e[-1]
    return out


def _new_series(columns: Sequence[pa.Array]) -> np.ndarray:
    """Whether each row's key differs from the row before; the first one counts as new."""
    change = np.zeros(len(columns[0]), dtype=bool)
    change[0] = True
    for c in columns:
        null = c.is_null().to_numpy(zero_copy_only=False)
        other = pc.fill_null(pc.not_equal(c[1:], c[:-1]), False).to_numpy(zero_copy_only=False)
        change[1:] |= other | (null[1:] != null[:-1])
    return change


def ewma_price(ticks: DataFrame, alpha: float = 0.1, keys: Sequence[str] = SERIES,
               partitions: int | None = None) -> DataFrame:
    """Tick-by-tick exponentially weighted moving average of price per series.

    ``e_1 = p_1`` and ``e_k = alpha p_k + (1 - alpha) e_{k-1}`` over ticks with
    a price, ordered by time then id.  Each segment is scanned in Arrow
    batches as if it started its series; the segment's true start value
    ``C``, found by stitching segment summaries in order, then shifts its
    ``m``-th row by ``(1 - alpha)^m (C - p_first)``.
    """
    from pyspark.sql import types as T

    if not 0.0 < alpha <= 1.0:
        raise ValueError("alpha must lie in (0, 1]")
    from tickforge.session import ship_by_value

    ship_by_value(__name__)
    keys = list(keys)
    base = (ticks.where(F.col("last_price").isNotNull())
            .select("id", *keys, "timestamp", "last_price",
                    F.col("last_price").cast("double").alias("_p")))
    rows = (range_segments(base, [*keys, "timestamp", "id"], partitions)
            .sortWithinPartitions(*keys, "timestamp", "id"))

    def scan(batches):
        carry_key, carry_e, carry_m = None, 0.0, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            p, columns = batch.column("_p").to_numpy(), [batch.column(k) for k in keys]
            starts = _new_series(columns)
            starts[0] = carry_key != [c[0].as_py() for c in columns]
            e = np.empty(len(p))
            m = np.empty(len(p), dtype=np.int64)
            bounds = sorted({0, *np.flatnonzero(starts).tolist(), len(p)})
            for a, b in zip(bounds[:-1], bounds[1:]):
                if a == 0 and not starts[0]:
                    e[a:b] = _local_ewma(np.concatenate(([carry_e], p[a:b])), alpha)[1:]
                    m[a:b] = carry_m + np.arange(1, b - a + 1)
                else:
                    e[a:b] = _local_ewma(p[a:b], alpha)
                    m[a:b] = np.arange(1, b - a + 1)
            carry_key = [c[-1].as_py() for c in columns]
            carry_e, carry_m = float(e[-1]), int(m[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(e), pa.array(m)],
                                             names=[*batch.schema.names, "_e", "_m"])

    out_schema = T.StructType(rows.schema.fields + [
        T.StructField("_e", T.DoubleType()), T.StructField("_m", T.LongType())])
    scanned = materialize(rows.mapInArrow(scan, out_schema))
    key = order_key()
    segs = (scanned.groupBy(*keys, "_seg")
            .agg(F.count(F.lit(1)).alias("_n"),
                 F.min_by("_p", key).alias("_p1"),
                 F.max_by("_e", key).alias("_elast")))
    q = 1.0 - alpha

    def stitch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_seg")
        carries, end = [], None
        for n, p1, elast in zip(pdf["_n"], pdf["_p1"], pdf["_elast"]):
            c = p1 if end is None else end
            carries.append(c)
            end = elast + (q ** n) * (c - p1)
        return pdf.assign(_c=carries)[[*keys, "_seg", "_c", "_p1"]]

    seg_schema = ", ".join([f"{k} string" for k in keys] + ["_seg int", "_c double", "_p1 double"])
    carries = segs.groupBy(*keys).applyInPandas(stitch, seg_schema).alias("c")
    cond = ([F.col(f"r.{k}").eqNullSafe(F.col(f"c.{k}")) for k in keys]
            + [F.col("r._seg") == F.col("c._seg")])
    joined = scanned.alias("r").join(carries, cond, "left")
    ewma = F.col("r._e") + F.pow(F.lit(q), F.col("r._m")) * (F.col("c._c") - F.col("c._p1"))
    return joined.select("r.id", *[F.col(f"r.{k}") for k in keys], "r.timestamp",
                         "r.last_price", ewma.alias("ewma"))
