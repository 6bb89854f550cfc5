import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickforge.operators import periods
from tickforge.plans import alerts
from tickforge.schema import TICK_SCHEMA

AS_OF = dt.datetime(2024, 10, 4, 12, 10)
PREV, CUR = dt.datetime(2024, 10, 4, 12, 1), dt.datetime(2024, 10, 4, 12, 6)

units = st.integers(min_value=0, max_value=10 ** 13)
values = st.lists(st.one_of(st.none(), units), min_size=0, max_size=4)
series = st.tuples(values, st.lists(st.one_of(st.none(), units), min_size=1, max_size=4))


def _mean(xs):
    xs = [Fraction(x, 10 ** 8) for x in xs if x is not None]
    return sum(xs) / len(xs) if xs else None


def _expected(prev, cur):
    p, c = _mean(prev), _mean(cur)
    if p is None:
        return 0.0, False
    if c is None or p == 0:
        return None, False
    change = 100 * (c - p) / p
    return float(change), abs(change) >= 2


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(series, min_size=1, max_size=12))
def test_alert_flags_are_exact(spark, cases):
    recs, i = [], 0
    for n, (prev, cur) in enumerate(cases):
        for when, xs in ((PREV, prev), (CUR, cur)):
            for x in xs:
                i += 1
                rec = {f.name: None for f in TICK_SCHEMA.fields}
                rec.update(id=i, base=f"S{n}", target="USD", market_name="A", timestamp=when,
                           last_price=None if x is None else Decimal(x).scaleb(-8),
                           volume=Decimal(1))
                recs.append(tuple(rec[f.name] for f in TICK_SCHEMA.fields))
    ticks = spark.createDataFrame(recs, TICK_SCHEMA)
    got = {r.base: r for r in periods.period_change(ticks, AS_OF, "5 minutes").collect()}
    assert len(got) == len(cases)
    for n, (prev, cur) in enumerate(cases):
        change, alert = _expected(prev, cur)
        r = got[f"S{n}"]
        assert r.price_alert == alert, (prev, cur, r)
        if change is None:
            assert r.percent_change_last_price is None
        else:
            assert abs(r.percent_change_last_price - change) <= 1e-9 * max(1.0, abs(change))


@st.composite
def near_boundary(draw):
    p = draw(st.integers(min_value=1, max_value=10 ** 12)) * 50
    sign = draw(st.sampled_from([1, -1]))
    edge = p + sign * (p // 50)
    c = edge + draw(st.sampled_from([-1, 0, 1]))
    return [p], [c]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(near_boundary(), min_size=1, max_size=12))
def test_alert_flags_at_the_threshold(spark, cases):
    test_alert_flags_are_exact.hypothesis.inner_test(spark, cases)


def test_alert_flags_beyond_the_digits_of_a_decimal(spark):
    """Sums of 10^9 volumes of 5 * 10^21, one unit below, at and above a 2 % move."""
    from pyspark.sql import functions as F

    from tickforge.functions.exact import BASE, change_alert, percent_change, products

    n, prev = 10 ** 9, 5 * 10 ** 29 * 10 ** 9
    sums = [prev * 102 // 100 + d for d in (-1, 0, 1)] + [prev * 98 // 100 + d for d in (-1, 0, 1)]
    rows = [(k, *(Decimal(x) for x in divmod(s, BASE)), *(Decimal(x) for x in divmod(prev, BASE)), n)
            for k, s in enumerate(sums)]
    df = spark.createDataFrame(rows, "k int, ch decimal(38,0), cl decimal(38,0), ph decimal(38,0), "
                                     "pl decimal(38,0), n long")
    cur = F.struct(F.col("ch").alias("hi"), F.col("cl").alias("lo"))
    old = F.struct(F.col("ph").alias("hi"), F.col("pl").alias("lo"))
    args = (products(cur, F.col("n"), old, F.col("n")), F.col("n"), F.lit(True))
    got = df.select("k", change_alert(*args).alias("alert"), percent_change(*args).alias("pc"))
    got = sorted(got.collect())
    assert [r.alert for r in got] == [False, True, True, True, True, False]
    assert all(abs(abs(r.pc) - 2) < 1e-12 for r in got)


def test_means_of_tiny_prices(spark, scratch):
    recs = []
    for i, units_ in enumerate((1, 2, 2)):
        rec = {f.name: None for f in TICK_SCHEMA.fields}
        rec.update(id=i, base="S", target="USD", market_name="A", timestamp=CUR,
                   last_price=Decimal(units_).scaleb(-8), volume=Decimal(1))
        recs.append(tuple(rec[f.name] for f in TICK_SCHEMA.fields))
    ticks = spark.createDataFrame(recs, TICK_SCHEMA)
    assert abs(periods.trailing_avg(ticks, AS_OF).first().avg_price - 5e-8 / 3) < 1e-20
    ticks.write.parquet(f"{scratch}/ticks.parquet")
    for back, job in enumerate((alerts.current_period_avg, alerts.previous_period_avg)):
        row = job(spark, scratch, AS_OF + back * dt.timedelta(minutes=5)).first()
        assert abs(row[4] - 5e-8 / 3) < 1e-20
