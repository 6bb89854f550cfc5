"""The relational tick store, through Spark's JDBC source and sink.

Reads split the table into ``partitions`` ranges of ``id`` (bounds from one
``min``/``max`` query), so the copy runs in parallel.  Writes commit one
transaction per task; rows are first clustered by poll so that a poll never
spans two transactions, and ids already in the table are skipped, so a rerun
adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.schema import TICK_COLUMNS, TICK_FIELDS


def tick_table_ddl(table: str) -> str:
    """``CREATE TABLE IF NOT EXISTS`` for the relational tick table.

    ``id`` is the unique key and ``base`` / ``target`` are NOT NULL, as the
    store's constraints require; other types follow the column list.
    """
    cols = ["id BIGINT NOT NULL PRIMARY KEY", "response_id BIGINT", "ticker_pos INTEGER"]
    for f in TICK_FIELDS:
        if f.kind == "string":
            sql = f"VARCHAR({f.max_chars})" if f.max_chars else "TEXT"
        elif f.kind == "decimal":
            sql = f"DECIMAL({f.precision},{f.scale})"
        elif f.kind == "time":
            sql = "TIMESTAMP"
        else:
            sql = "BOOLEAN"
        cols.append(f"{f.name} {sql}{' NOT NULL' if f.required else ''}")
    return f"CREATE TABLE IF NOT EXISTS {table} ({', '.join(cols)})"


def ensure_table(spark: SparkSession, url: str, table: str, props: dict) -> None:
    """Create the relational tick table if it is absent (one statement from the driver)."""
    jvm = spark.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        stmt.execute(tick_table_ddl(table))
        stmt.close()
    finally:
        conn.close()


def _reader(spark: SparkSession, url: str, props: dict):
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in props.items():
        reader = reader.option(k, v)
    return reader


def read_ticks_jdbc(spark: SparkSession, url: str, table: str, props: dict,
                    partitions: int = 64) -> DataFrame:
    bounds = (_reader(spark, url, props)
              .option("query", f"SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}")
              .load().first())
    lo, hi = (bounds[0], bounds[1]) if bounds else (None, None)
    reader = _reader(spark, url, props).option("dbtable", table)
    if lo is not None and hi is not None and hi > lo:
        reader = (reader.option("partitionColumn", "id").option("lowerBound", str(lo))
                  .option("upperBound", str(hi + 1)).option("numPartitions", str(partitions)))
    return reader.load().select("id", *TICK_COLUMNS)


def write_ticks_jdbc(accepted: DataFrame, url: str, table: str, props: dict,
                     partitions: int = 64) -> None:
    """Append accepted ticks; each poll lands in exactly one transaction."""
    spark = accepted.sparkSession
    try:
        existing = _reader(spark, url, props).option("dbtable", table).load().select("id")
        fresh = accepted.join(existing, "id", "left_anti")
    except Exception as exc:  # table absent: the first write creates it
        if "not found" not in str(exc).lower() and "does not exist" not in str(exc).lower():
            raise
        fresh = accepted
    writer = (fresh.repartition(partitions, "poll_id").drop("poll_id")
              .write.format("jdbc").option("url", url).option("dbtable", table)
              .option("isolationLevel", "READ_COMMITTED")
              .option("createTableColumnTypes",
                      "base VARCHAR(500), target VARCHAR(500)"))
    for k, v in props.items():
        writer = writer.option(k, v)
    writer.mode("append").save()

