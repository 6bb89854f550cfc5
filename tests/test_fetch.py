import json
import os

from pyspark.sql import functions as F

from support import sf_dir
from tickforge.plans.fetch import ticker_api_scan
from tickforge.sources.ticker_api import scan_ticker_api


def test_file_endpoint_one_row_per_coin(spark, scratch):
    # Made-up response bodies for this test.
    for coin in ("korrin", "velarium"):
        with open(os.path.join(scratch, f"{coin}.json"), "w") as fh:
            json.dump({"name": coin, "tickers": [{"base": coin.upper()[:3], "target": "USD"}]}, fh)
    url = "file://" + scratch + "/{coin}.json"
    rows = {r.coin_id: r for r in scan_ticker_api(spark, ["korrin", "velarium", "missing"], 7,
                                                  url, retries=1, backoff=0.0).collect()}
    assert rows["korrin"].status == 200 and json.loads(rows["korrin"].body)["name"] == "korrin"
    assert rows["missing"].status == 404
    assert {r.poll_id for r in rows.values()} == {7}


def test_scan_lands_every_enabled_coin(spark, scratch):
    d = sf_dir("sf0.01")
    url = "file://" + scratch + "/{coin}.json"
    out = ticker_api_scan(spark, d, url, poll_id=3, out_path=f"{scratch}/landing", retries=0)
    enabled = spark.read.parquet(f"{d}/coins.parquet").where("enabled").count()
    assert out.select("coin_id").distinct().count() == enabled
    assert out.where(F.col("status") == 404).count() == enabled


def test_response_ids_are_unique_for_many_coins():
    from tickforge.sources.ticker_api import TickerApiReader

    ids = set()
    for poll in (6, 7):
        reader = TickerApiReader({"coins": ",".join(f"c{k}" for k in range(5000)), "retries": "0",
                                  "poll_id": str(poll), "url_template": "file:///missing/{coin}"})
        ids |= {next(reader.read(part))[0] for part in reader.partitions()}
    assert len(ids) == 10_000


def test_cut_off_response_is_an_error_row(monkeypatch):
    import http.client
    import urllib.request

    from tickforge.sources.ticker_api import fetch

    def cut_off(*args, **kwargs):
        raise http.client.IncompleteRead(b"{")

    monkeypatch.setattr(urllib.request, "urlopen", cut_off)
    status, body, error = fetch("http://ticker.invalid/", 1.0)
    assert (status, body) == (None, None) and "IncompleteRead" in error


def test_cut_off_error_answer_keeps_its_status(monkeypatch):
    import http.client
    import io
    import urllib.error
    import urllib.request

    from tickforge.sources.ticker_api import fetch

    class CutOff(io.BytesIO):
        def read(self, *args):
            raise http.client.IncompleteRead(b"{")

    def error(url, timeout):
        raise urllib.error.HTTPError(url, 503, "busy", {}, CutOff())

    monkeypatch.setattr(urllib.request, "urlopen", error)
    status, body, text = fetch("http://ticker.invalid/", 1.0)
    assert (status, body) == (503, None) and "IncompleteRead" in text


def test_poll_ids_that_would_not_fit():
    import pytest

    from tickforge.sources.ticker_api import TickerApiReader

    with pytest.raises(ValueError, match="poll ids"):
        TickerApiReader({"poll_id": "1700000000"})
