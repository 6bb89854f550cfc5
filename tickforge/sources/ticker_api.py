"""The ticker endpoint as a Spark data source: one input partition per coin.

Each partition fetches its coin's URL on an executor with a timeout and a
bounded number of retries, and yields one row per attempt: the landing
shape of the raw response table plus an ``error`` text for attempts that
got no HTTP answer.  A failed coin never stops the others.  Because a
retried fetch returns new data, responses are landed first and everything
else is derived from the landed table.

URLs come from a template with a ``{coin}`` placeholder, so ``file://``
folders work the same way as HTTP endpoints.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "tickforge_ticker_api"
DEFAULT_URL = "https://api.coingecko.com/api/v3/coins/{coin}/tickers"
LANDING_SCHEMA = ("response_id bigint, poll_id bigint, coin_id string, status int, "
                  "fetched_at timestamp, body string, error string, attempt int")


class CoinPartition(InputPartition):
    def __init__(self, index: int, coin: str):
        super().__init__(index)
        self.index = index
        self.coin = coin


def fetch(url: str, timeout: float) -> tuple[int | None, str | None, str | None]:
    """One GET: ``(status, body, error)``; an answer that breaks off keeps its status."""
    import http.client
    import urllib.error
    import urllib.request

    status = None
    try:
        try:
            resp = urllib.request.urlopen(url, timeout=timeout)
        except urllib.error.HTTPError as exc:
            resp = exc
        status = resp.status or 200
        with resp:
            return status, resp.read().decode("utf-8", errors="replace"), None
    except (urllib.error.URLError, http.client.HTTPException, OSError, ValueError) as exc:
        if "No such file" in str(exc) or isinstance(exc, FileNotFoundError):
            return 404, None, str(exc)
        return status, None, f"{type(exc).__name__}: {exc}"


def succeeded(status: int | None, body: str | None) -> bool:
    """Whether the answer has status 200 and a JSON body."""
    import json

    if status != 200 or body is None:
        return False
    try:
        json.loads(body)
    except ValueError:
        return False
    return True


class TickerApiReader(DataSourceReader):
    def __init__(self, options: dict):
        self.coins = [c for c in options.get("coins", "").split(",") if c]
        self.url = options.get("url_template", DEFAULT_URL)
        self.timeout = float(options.get("timeout", "10"))
        self.retries = int(options.get("retries", "2"))
        self.backoff = float(options.get("backoff", "1.0"))
        self.poll_id = int(options.get("poll_id", "0"))
        # A response id holds 16 bits for the coin and 4 for the attempt, a tick id
        # 20 more for the position, which leaves 23 for the poll.
        if not 0 <= self.poll_id < 1 << 23:
            raise ValueError("poll ids range from 0 to 8388607")
        if len(self.coins) > 1 << 16 or self.retries > 15:
            raise ValueError("response ids are unique for up to 65536 coins and 15 retries")

    def partitions(self):
        return [CoinPartition(i, c) for i, c in enumerate(self.coins)]

    def read(self, partition: CoinPartition) -> Iterator[tuple]:
        url = self.url.format(coin=partition.coin)
        for attempt in range(self.retries + 1):
            status, body, error = fetch(url, self.timeout)
            fetched_at = dt.datetime.now(dt.timezone.utc)
            rid = (self.poll_id << 20) | (partition.index << 4) | attempt
            yield (rid, self.poll_id, partition.coin, status, fetched_at, body, error, attempt + 1)
            if succeeded(status, body) or attempt == self.retries:
                return
            time.sleep(self.backoff * (2 ** attempt))


class TickerApiSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return LANDING_SCHEMA

    def reader(self, schema) -> TickerApiReader:
        return TickerApiReader(self.options)


def scan_ticker_api(spark: SparkSession, coins: list[str], poll_id: int,
                    url_template: str = DEFAULT_URL, timeout: float = 10.0,
                    retries: int = 2, backoff: float = 1.0) -> DataFrame:
    """Fetch every coin's endpoint in parallel; one row per fetch attempt."""
    from tickforge.session import ship_by_value

    ship_by_value(__name__)
    spark.dataSource.register(TickerApiSource)
    return (spark.read.format(FORMAT)
            .option("coins", ",".join(coins)).option("url_template", url_template)
            .option("timeout", str(timeout)).option("retries", str(retries))
            .option("backoff", str(backoff)).option("poll_id", str(poll_id))
            .load())
