"""A stream's rows in few folders, safe against a crash at any point.

One folder per micro-batch would leave a long-running stream with ever more
small files.  Here a micro-batch also takes in the rows of the short runs of
batches before it, the way a binary counter carries: batch 2 holds batches 1
and 2, batch 4 holds 1 to 4, and so on up to ``2 ** LEVELS`` batches, which are
not touched again.  So a batch never rewrites the whole history.

A write goes only to a folder whose rows another folder already holds.  If it
breaks off, the rows it was made from are still in place, readers ignore it, and
the retried batch writes it again.  Folders count once Spark has put its success
marker there.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickforge.sources.tables import list_paths

#: Runs of up to ``2 ** LEVELS`` micro-batches are merged into one folder.
LEVELS = 6


def _number(path: str, column: str) -> int:
    return int(path.rpartition(f"{column}=")[2].partition("/")[0])


def _current(spark: SparkSession, path: str, last: int | None = None) -> dict[int, int]:
    """Folders that hold the rows of the first ``last`` batches, each with its latest batch."""
    done = {_number(p, "place") for p in list_paths(spark, f"{path}/place=*/_SUCCESS")}
    found = {_number(p, "place"): _number(p, "batches")
             for p in list_paths(spark, f"{path}/place=*/batches=*")}
    found = {p: n for p, n in found.items() if p in done and (last is None or n <= last)}
    return {p: n for p, n in found.items()
            if p >= LEVELS or not any(q > p and m > n for q, m in found.items())}


def _read(spark: SparkSession, path: str, folders: dict[int, int],
          schema: T.StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{path}/place={p}/batches={n}" for p, n in folders.items()]
    return spark.read.schema(schema).option("basePath", path).parquet(*paths).select(
        *schema.fieldNames())


def add_batch(rows: DataFrame, batch_id: int, path: str,
              merge: Callable[[DataFrame], DataFrame] = lambda rows: rows,
              partition_by: Sequence[str] = ()) -> None:
    """Add the rows of micro-batch ``batch_id``; adding a batch again replaces it.

    ``merge`` may reduce the rows of several batches, but must keep their columns.
    Every batch of the stream has to be added, in order, empty ones too.
    """
    spark, schema, number = rows.sparkSession, rows.schema, batch_id + 1
    level = (number & -number).bit_length() - 1
    place = level if level < LEVELS else LEVELS + (number >> LEVELS)
    earlier = {p: n for p, n in _current(spark, path, batch_id).items() if p < min(place, LEVELS)}
    if earlier:
        rows = merge(_read(spark, path, earlier, schema).unionByName(rows))
    rows = rows.select(*[F.col(f.name).cast(f.dataType.simpleString()) for f in schema])
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    (rows.withColumn("batches", F.lit(number)).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("batches", *partition_by)
     .parquet(f"{path}/place={place}"))


def read_batches(spark: SparkSession, path: str, schema: T.StructType | str,
                 before: int | None = None) -> DataFrame:
    """The rows of all batches, or of those before batch ``before``; maybe none."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    return _read(spark, path, _current(spark, path, before), schema)
