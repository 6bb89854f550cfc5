"""Due polls as a streaming source: ranges of poll numbers, each number in one of them.

Polls are numbered by the time they are due, in intervals since 1970.  Spark keeps
the last number taken in the query's checkpoint, so a restarted query goes on with
the next one, and repeats those whose micro-batch did not end.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

FORMAT = "tickforge_poll_clock"


class DuePolls(InputPartition):
    def __init__(self, after: int, last: int):
        super().__init__(after)
        self.after = after
        self.last = last


class PollClockReader(DataSourceStreamReader):
    def __init__(self, options: dict):
        self.interval = float(options.get("interval_seconds", "300"))
        self.last = int(options["last"]) if "last" in options else None
        self.first = int(options["first"]) if "first" in options else self.due()

    def due(self) -> int:
        """The number of the latest poll that is due."""
        return int(time.time() // self.interval) if self.last is None else self.last

    def initialOffset(self) -> dict:
        return {"poll": self.first - 1}

    def latestOffset(self) -> dict:
        return {"poll": max(self.due(), self.first - 1)}

    def partitions(self, start: dict, end: dict) -> list[DuePolls]:
        return [DuePolls(start["poll"], end["poll"])] if end["poll"] > start["poll"] else []

    def read(self, partition: DuePolls) -> Iterator[tuple]:
        yield (partition.after + 1, partition.last)


class PollClock(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "first_poll bigint, last_poll bigint"

    def streamReader(self, schema) -> PollClockReader:
        return PollClockReader(self.options)


def due_polls(spark: SparkSession, interval_seconds: float = 300, first: int | None = None,
              last: int | None = None) -> DataFrame:
    """A stream of the polls from ``first`` (default: now) to ``last`` (default: on and on).

    Its rows are ranges (``first_poll``, ``last_poll``), so numbers may lie far apart.
    """
    from tickforge.session import ship_by_value

    ship_by_value(__name__)
    spark.dataSource.register(PollClock)
    given = {"interval_seconds": interval_seconds, "first": first, "last": last}
    return spark.readStream.format(FORMAT).options(
        **{k: str(v) for k, v in given.items() if v is not None}).load()
