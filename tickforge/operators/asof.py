"""As-of join: for each row the latest earlier row of another table with the same key.

Both tables are put in one order by key and time, and cut into ranges of about
equal size, so a hot key is spread over many tasks.  Each range is scanned once.
Rows before the first match of their range take the last one of an earlier range,
which comes from one summary row per key and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickforge.operators.ordered import materialize, range_segments


def asof_join(left: DataFrame, right: DataFrame, on: Sequence[str], time: str, order: str,
              found: str, strict: bool = False, partitions: int | None = None) -> DataFrame:
    """``left`` with a struct ``found``: the latest row of ``right`` at or before ``time``.

    Both tables have the columns ``on``, ``time`` and ``order``.  Of rows with
    the same time, the one with the highest ``order`` counts.  With ``strict``,
    only rows before ``time`` do.  ``found`` holds the columns of ``right``
    without ``on``; it is NULL where nothing matches, as for a NULL in ``on``.
    Every row of ``left`` stays, repeated ones too.
    """
    on = list(on)
    known = F.lit(True)
    for k in on:
        known = known & F.col(k).isNotNull()
    held = F.struct(*[c for c in right.columns if c not in on])
    marks = right.where(known & F.col(time).isNotNull()).select(
        *on, time, order, held.alias(found), F.lit(int(strict)).alias("_turn"),
        F.lit(False).alias("_asks"))
    asks = left.withColumns({"_turn": F.lit(int(not strict)), "_asks": F.lit(True)})
    rows = materialize(range_segments(asks.unionByName(marks, allowMissingColumns=True),
                                      [*on, time, "_turn", order], partitions), "as-of")
    so_far = (Window.partitionBy(*on, "_seg").orderBy(time, "_turn", order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    scanned = rows.withColumn("_near", F.last(found, ignorenulls=True).over(so_far)).where("_asks")
    ends = rows.groupBy(*on, "_seg").agg(F.max_by(
        found, F.when(F.col(found).isNotNull(), F.struct(time, order))).alias("_end"))
    earlier = (Window.partitionBy(*on).orderBy("_seg")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = ends.select(
        *[F.col(k).alias(f"_{k}") for k in on], F.col("_seg").alias("_of_seg"),
        F.last("_end", ignorenulls=True).over(earlier).alias("_far")).where("_far is not null")
    same = F.col("_seg") == F.col("_of_seg")
    for k in on:
        same = same & (F.col(k) == F.col(f"_{k}"))
    return scanned.join(carried, same, "left").select(
        *left.columns, F.coalesce("_near", "_far").alias(found))
