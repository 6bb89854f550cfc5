import math

import pytest

from support import assert_same_rows, duck, sf_dir
from tickforge.operators import ordered
from tickforge.plans import market
from tickforge.sources.tables import read_ticks


def test_realized_vol_split_across_many_segments(spark):
    d = sf_dir("sf0.01")
    out = ordered.realized_volatility_daily(read_ticks(spark, d), partitions=23)
    assert_same_rows(out, duck(d), market.REALIZED_VOLATILITY_DAILY_SQL, rel=1e-8)


def _brute_ewma(con, alpha):
    rows = con.execute("""SELECT id, base, target, market_name, CAST(last_price AS DOUBLE)
        FROM ticks WHERE last_price IS NOT NULL
        ORDER BY base, target, market_name NULLS FIRST, "timestamp", id""").fetchall()
    out, key, e = {}, object(), None
    for i, b, t, m, p in rows:
        k = (b, t, m)
        e = p if k != key else alpha * p + (1 - alpha) * e
        key = k
        out[i] = e
    return out


@pytest.mark.parametrize("parts,alpha", [(1, 0.1), (7, 0.1), (31, 0.5)])
def test_ewma_matches_sequential_scan(spark, parts, alpha):
    d = sf_dir("sf0.01")
    got = dict(ordered.ewma_price(read_ticks(spark, d), alpha, partitions=parts)
               .select("id", "ewma").collect())
    want = _brute_ewma(duck(d), alpha)
    assert set(got) == set(want)
    for i, v in want.items():
        assert math.isclose(got[i], v, rel_tol=1e-9, abs_tol=1e-12), (i, got[i], v)


def _brute_rsi(closes, n=14):
    out = []
    gains = [max(closes[i] - closes[i - 1], 0) for i in range(1, len(closes))]
    losses = [max(closes[i - 1] - closes[i], 0) for i in range(1, len(closes))]
    if len(gains) < n:
        return out
    g, l_ = sum(gains[:n]) / n, sum(losses[:n]) / n
    for i in range(n, len(closes)):
        if i > n:
            g = ((n - 1) * g + gains[i - 1]) / n
            l_ = ((n - 1) * l_ + losses[i - 1]) / n
        out.append(None if g == 0 and l_ == 0 else 100.0 if l_ == 0 else 100 - 100 / (1 + g / l_))
    return out


def test_rsi_matches_brute_force(spark):
    d = sf_dir("sf0.01")
    got = market.rsi_daily(spark, d).collect()
    con = duck(d)
    closes = con.execute("""
      WITH c AS (SELECT base, target, market_name, epoch_us("timestamp") // 86400000000 AS d,
        (ARRAY_AGG(CAST(last_price AS DOUBLE) ORDER BY "timestamp" DESC, id DESC))[1] AS c
        FROM ticks GROUP BY ALL)
      SELECT base, target, market_name, list(c ORDER BY d) FROM c WHERE c IS NOT NULL GROUP BY ALL
    """).fetchall()
    want = {}
    for b, t, m, cs in closes:
        want[(b, t, m)] = _brute_rsi(cs)
    got_by = {}
    for r in sorted(got, key=lambda r: r.day):
        got_by.setdefault((r.base, r.target, r.market_name), []).append(r.rsi)
    assert sum(len(v) for v in want.values()) == len(got)
    for k, vals in want.items():
        g = got_by.get(k, [])
        assert len(g) == len(vals)
        for a, b in zip(g, vals):
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9)


@pytest.mark.parametrize("job,col,probs,count_name", [
    (market.spread_quantiles_daily, "CAST(bid_ask_spread_percentage AS DOUBLE)",
     (("p50", 0.5), ("p95", 0.95)), "spreads"),
    (market.quote_staleness_quantiles,
     "(epoch_us(last_fetch_at) - epoch_us(last_traded_at)) / 1e6",
     (("p50", 0.5), ("p99", 0.99)), "samples"),
])
def test_quantiles_within_rank_bound(spark, job, col, probs, count_name):
    d = sf_dir("sf0.01")
    got = job(spark, d).collect()
    con = duck(d)
    vals = con.execute(f"""SELECT market_identifier,
        DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS day,
        list({col} ORDER BY {col}) FROM ticks WHERE {col} IS NOT NULL GROUP BY ALL""").fetchall()
    want = {(m, day): v for m, day, v in vals}
    assert len(got) == len(want)
    for r in got:
        v = want[(r.market_identifier, r.day)]
        n = len(v)
        assert r[count_name] == n
        for name, p in probs:
            x = r[name]
            lo = sum(1 for y in v if y < x)
            hi = sum(1 for y in v if y <= x)
            target = p * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (name, x, lo, hi, target)
        assert r[probs[0][0]] <= r[probs[1][0]]


def test_active_series_within_five_percent(spark):
    d = sf_dir("sf0.01")
    got = {r.day: r for r in market.active_series_daily(spark, d).collect()}
    exact = duck(d).execute("""SELECT
        DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER),
        count(*), count(DISTINCT (base, target, market_name)), count(DISTINCT market_identifier)
        FROM ticks GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for day, n, s, m in exact:
        r = got[day]
        assert r.ticks == n
        assert abs(r.series_approx - s) <= 0.05 * s
        assert abs(r.markets_approx - m) <= 0.05 * max(m, 1)
