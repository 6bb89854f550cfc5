import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, duck, sf_dir
from tickforge.operators import periods
from tickforge.operators.messages import route_messages
from tickforge.plans import alerts as plan
from tickforge.schema import TICK_SCHEMA


@pytest.mark.parametrize("name,sql", [
    ("period_change", plan.PERIOD_CHANGE_SQL),
    ("period_change_dedupe", plan.PERIOD_CHANGE_DEDUPE_SQL),
    ("period_change_history", plan.PERIOD_CHANGE_HISTORY_SQL),
    ("period_change_daily", plan.PERIOD_CHANGE_DAILY_SQL),
    ("trailing_avg", plan.TRAILING_AVG_SQL),
    ("alert_history", plan.ALERT_HISTORY_SQL),
    ("alert_counts_daily", plan.ALERT_COUNTS_DAILY_SQL),
    ("alert_episodes", plan.ALERT_EPISODES_SQL),
    ("price_anomalies", plan.PRICE_ANOMALIES_SQL),
    ("volume_anomalies", plan.VOLUME_ANOMALIES_SQL),
    ("current_period_avg", plan.CURRENT_PERIOD_AVG_SQL),
    ("previous_period_avg", plan.PREVIOUS_PERIOD_AVG_SQL),
    ("period_join", plan.PERIOD_JOIN_SQL),
])
@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_matches_reference(spark, name, sql, sf):
    d = sf_dir(sf)
    out = getattr(plan, name)(spark, d)
    n = assert_same_rows(out, duck(d), sql)
    # An alert filter or the period before one instant may legitimately hold no row.
    assert n > 0 or name in ("price_anomalies", "volume_anomalies", "previous_period_avg")


def make_ticks(spark, rows):
    recs = []
    for i, (base, mkt, ts, price, vol) in enumerate(rows, start=1):
        rec = {f.name: None for f in TICK_SCHEMA.fields}
        rec.update(id=i, base=base, target="USD", market_name=mkt, timestamp=ts,
                   last_price=None if price is None else Decimal(price),
                   volume=None if vol is None else Decimal(vol))
        recs.append(tuple(rec[f.name] for f in TICK_SCHEMA.fields))
    return spark.createDataFrame(recs, TICK_SCHEMA)


AS_OF = dt.datetime(2024, 10, 4, 12, 10)


def _fixture_rows():
    prev, cur = dt.datetime(2024, 10, 4, 12, 1), dt.datetime(2024, 10, 4, 12, 6)
    rows = []

    def add(base, p, c, mkt="A"):
        for price, vol in p:
            rows.append((base, mkt, prev, price, vol))
        for price, vol in c:
            rows.append((base, mkt, cur, price, vol))

    add("EXACT", [("5", "10")], [("5.1", "10")])
    add("NEAR", [("100", "100")], [("100", "101.99996")])
    add("DOWN", [("100", "100")], [("98", "50")])
    add("NEW", [], [("7", "7")])
    add("GONE", [("7", "7")], [])
    add("NOMKT", [("100", "1")], [("200", "2")], mkt=None)
    add("ZERO", [("1", "0")], [("1", "5")])
    add("NULLCUR", [("100", "1")], [(None, "1")])
    rows += [("EDGE", "A", dt.datetime(2024, 10, 4, 12, 0), "100", "1"),
             ("EDGE", "A", dt.datetime(2024, 10, 4, 12, 5), "101", "1"),
             ("EDGE", "A", dt.datetime(2024, 10, 4, 11, 59, 59, 999999), "999", "1"),
             ("EDGE", "A", dt.datetime(2024, 10, 4, 12, 10), "999", "1")]
    add("DUP", [("100", "1")], [("100", "1")] * 3)
    rows.append(("DUP", "A", dt.datetime(2024, 10, 4, 12, 7), "106", "1"))
    return rows


def test_golden_period_change(spark):
    ticks = make_ticks(spark, _fixture_rows())
    got = {r.base: r for r in periods.period_change(ticks, AS_OF, "5 minutes").collect()}
    assert set(got) == {"EXACT", "NEAR", "DOWN", "NEW", "NOMKT", "ZERO", "NULLCUR", "EDGE", "DUP"}
    e = got["EXACT"]
    assert e.percent_change_last_price == pytest.approx(2.0) and e.price_alert and not e.volume_alert
    n = got["NEAR"]
    assert n.percent_change_volume == pytest.approx(1.99996) and not n.volume_alert
    d = got["DOWN"]
    assert d.percent_change_last_price == pytest.approx(-2.0) and d.price_alert and d.volume_alert
    assert d.percent_change_volume == pytest.approx(-50.0)
    assert got["NEW"].percent_change_last_price == 0.0 and not got["NEW"].price_alert
    nm = got["NOMKT"]
    assert (nm.percent_change_last_price, nm.percent_change_volume) == (0.0, 0.0)
    assert nm.avg_last_price == 200.0 and not nm.price_alert
    z = got["ZERO"]
    assert z.percent_change_volume is None and z.percent_change_last_price == 0.0
    assert not z.volume_alert
    nc = got["NULLCUR"]
    assert nc.percent_change_last_price is None and nc.percent_change_volume == 0.0
    assert nc.avg_last_price is None and not nc.price_alert
    assert got["EDGE"].percent_change_last_price == pytest.approx(1.0)
    assert got["DUP"].percent_change_last_price == pytest.approx(1.5) and not got["DUP"].price_alert


def test_golden_dedupe_raises_alert(spark):
    from tickforge.operators.candles import latest_insert_per_time

    ticks = make_ticks(spark, _fixture_rows()).where(F.col("base") == "DUP")
    r = periods.period_change(latest_insert_per_time(ticks), AS_OF, "5 minutes").first()
    assert r.percent_change_last_price == pytest.approx(3.0) and r.price_alert


def test_history_equals_instants(spark):
    ticks = make_ticks(spark, _fixture_rows())
    hist = periods.period_change_history(ticks, "5 minutes").where(F.col("as_of") == F.lit(AS_OF))
    one = periods.period_change(ticks, AS_OF, "5 minutes")
    assert hist.exceptAll(one).count() == 0 and one.exceptAll(hist).count() == 0


def test_messages(spark):
    ticks = make_ticks(spark, _fixture_rows())
    msgs = route_messages(periods.period_change(ticks, AS_OF, "5 minutes")).collect()
    by_topic = {}
    for m in msgs:
        by_topic.setdefault(m.topic, []).append(m)
    assert len(msgs) == 12
    assert len(by_topic["ticker_stats"]) == 9
    assert len(by_topic["ticker_stats_price_anomalies"]) == 2
    assert len(by_topic["ticker_stats_volume_anomalies"]) == 1
    nomkt = [m for m in by_topic["ticker_stats"] if m.key == "NOMKT|USD|None"][0]
    assert json.loads(nomkt.value) == {
        "base": "NOMKT", "target": "USD", "market_name": None, "avg_volume": 2.0,
        "avg_last_price": 200.0, "percent_change_volume": 0.0, "percent_change_last_price": 0.0}


def test_alert_messages_job_publishes_files(spark):
    d = sf_dir("sf0.01")
    out = plan.alert_messages(spark, d)
    stats = plan.period_change(spark, d)
    n_alerts = stats.where("price_alert").count() + stats.where("volume_alert").count()
    assert out.count() == stats.count() + n_alerts
    assert out.where(F.col("topic") == "ticker_stats").count() == stats.count()


def test_single_pass_plan_has_one_shuffle(spark):
    d = sf_dir("sf0.01")
    df = plan.period_change(spark, d)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    plan_str = df._jdf.queryExecution().sparkPlan().toString()
    assert plan_str.count("Exchange") <= 1
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert pushed and "GreaterThanOrEqual(timestamp" in pushed[0] and "LessThan(timestamp" in pushed[0]


def test_join_form_equals_single_pass_on_fixture(spark):
    ticks = make_ticks(spark, _fixture_rows())
    a = periods.period_change(ticks, AS_OF, "5 minutes")
    b = periods.period_change_by_join(ticks, AS_OF, "5 minutes")
    assert a.count() == b.count() == 9
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("period", ["5 minutes", "1 hour", "1 day"])
def test_join_form_equals_single_pass_on_data(spark, period):
    from tickforge.functions.grid import period_micros
    from tickforge.sources.tables import read_ticks

    ticks = read_ticks(spark, sf_dir("sf0.01"))
    p = period_micros(period)
    instants = [r[0] for r in periods.period_change_history(ticks, period)
                .select(F.unix_micros("as_of")).distinct().orderBy(F.rand(3)).limit(4).collect()]
    for t in instants:
        a = periods.period_change(ticks, t, period)
        b = periods.period_change_by_join(ticks, t, period)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, (period, t, p)


def test_late_alert_audit_equals_runs_over_what_had_arrived(spark, scratch):
    verdicts = {0: set(), 120: set()}
    for seed, wait in ((5, 0), (5, 120), (8, 0), (8, 120)):
        # Made-up ticks of three series, many of which arrive late.
        rng, rows = random.Random(seed), []
        for k in range(400):
            minute = max(0, k // 14 - rng.choice((0, 0, 0, 7, 30)))
            rows.append((k * 3, rng.choice("AB"), "USD", rng.choice(("x", None)),
                         dt.datetime(2025, 1, 1, minute // 60, minute % 60, rng.randrange(60)),
                         Decimal(rng.choice((100, 101, 103))), Decimal(rng.choice((5, 5, 6)))))
        ticks = spark.createDataFrame(rows, "id long, base string, target string, market_name string, "
                                      "timestamp timestamp, last_price decimal(20,8), volume decimal(30,8)")
        expected = set()
        for step in range(1, 8):
            as_of = dt.datetime(2025, 1, 1) + dt.timedelta(minutes=5 * step)
            after = [r[0] for r in rows if r[4] >= as_of + dt.timedelta(seconds=wait)]
            if not after:
                continue
            run, final = ({(r.base, r.market_name): r for r in periods.period_change(t, as_of).collect()}
                          for t in (ticks.where(F.col("id") < min(after)), ticks))
            for key, kind in ((k, kind) for k in run.keys() | final.keys() for kind in ("price", "volume")):
                alerts = [key in s and s[key][f"{kind}_alert"] for s in (run, final)]
                if any(alerts):
                    verdict = "kept" if all(alerts) else "false" if alerts[0] else "missed"
                    column = "percent_change_" + ("last_price" if kind == "price" else kind)
                    expected.add((*key, as_of, kind, verdict,
                                  *[s[key][column] if key in s else None for s in (run, final)]))
        got = periods.late_alert_audit(ticks, wait=f"{wait} seconds").collect()
        assert {(r.base, r.market_name, r.as_of, *r[4:]) for r in got} == expected and len(got) == len(expected)
        verdicts[wait] |= {r.verdict for r in got}
    assert all(v == {"kept", "missed", "false"} for v in verdicts.values())
