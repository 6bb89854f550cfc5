"""Publish keyed messages to topics.

With a broker list the ``(topic, key, value)`` frame goes to Kafka through
Spark's Kafka sink, which flushes each task's producer before the task
completes.  Without one, the same frame is written as files, one folder per
topic, under the shared folder; the job's return value reads them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickforge.session import run_dir


def publish(spark: SparkSession, messages: DataFrame, job: str,
            out_path: str | None = None, brokers: str | None = None,
            mode: str = "append") -> DataFrame:
    frame = messages.select("topic", "key", "value")
    if brokers:
        (frame.write.format("kafka")
         .option("kafka.bootstrap.servers", brokers)
         .save())
        return frame
    path = out_path or run_dir(spark, job)
    frame.write.mode(mode).partitionBy("topic").parquet(path)
    return (spark.read.schema("topic string, key string, value string").parquet(path)
            .select("topic", "key", "value"))


def publish_stream_batch(batch: DataFrame, batch_id: int, path: str | None,
                         brokers: str | None, keep=("as_of",)) -> None:
    """Write one micro-batch of messages; a retried batch replaces its own files.

    Files go to ``<path>/batch_id=<id>/``, overwritten on retry, so the file
    copy holds each message once.  Kafka delivery is at least once.
    """
    cols = [*keep, "topic", "key", "value"]
    if brokers and path:
        batch = batch.persist()
    if brokers:
        (batch.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", brokers).save())
    if path:
        (batch.select(*cols).write.mode("overwrite")
         .partitionBy("topic").parquet(f"{path}/batch_id={batch_id}"))
    if brokers and path:
        batch.unpersist()
