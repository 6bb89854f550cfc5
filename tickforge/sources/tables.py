"""Readers for the stored tables, each with a declared schema.

Tables are Parquet, either one file ``<dir>/<name>.parquet`` or a folder of
that name (possibly partitioned).  Nothing is inferred: the declared schema
is what a reader sees, so column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tickforge.schema import COIN_SCHEMA, MARKET_SCHEMA, RESPONSE_SCHEMA, TICK_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticks", TICK_SCHEMA)


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ticker_responses", RESPONSE_SCHEMA)


def read_coins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coins", COIN_SCHEMA)


def read_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "markets", MARKET_SCHEMA)


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a stream of its files.

    A table stored as a single file is picked out of its folder with a glob
    filter; a folder table streams every Parquet file below it.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        parent, _, leaf = path.rpartition("/")
        return reader.option("pathGlobFilter", leaf).parquet(parent)
    return reader.option("recursiveFileLookup", "true").parquet(path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a plain file, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files and folders that match a glob pattern."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(s.getPath()) for s in fs.globStatus(hpath) or []]
