"""Poll the ticker endpoint for every enabled coin and land the raw responses."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickforge.session import run_dir
from tickforge.sources.tables import read_coins
from tickforge.sources.ticker_api import DEFAULT_URL, scan_ticker_api


def ticker_api_scan(spark: SparkSession, data_dir: str, url_template: str = DEFAULT_URL,
                    poll_id: int | None = None, out_path: str | None = None,
                    timeout: float = 10.0, retries: int = 2, backoff: float = 0.5) -> DataFrame:
    """Fetch every enabled coin of the coin list in parallel and land each response.

    The coin list is a small reference table, read once; the fetches run on
    executors, one partition per coin.  Responses are appended to the landing
    table at ``out_path`` and the landed rows of this poll are returned.
    """
    coins = [r[0] for r in read_coins(spark, data_dir).where(F.col("enabled"))
             .select("coin_id").orderBy("coin_id").collect()]
    poll = poll_id if poll_id is not None else int(time.time() // 300)
    path = out_path or run_dir(spark, "landing")
    (scan_ticker_api(spark, coins, poll, url_template, timeout, retries, backoff)
     .write.mode("append").parquet(path))
    return spark.read.parquet(path).where(F.col("poll_id") == poll)
