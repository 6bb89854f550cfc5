"""Period statistics: mean price and volume per series, compared with the
period before, with exact alert flags.

A period is ``[as_of - P, as_of)`` and its baseline ``[as_of - 2P, as_of - P)``.
At one instant, one conditional aggregate sums units and counts of both
periods.  For a whole history, ticks are first summed per series and period;
each of these parts then counts as current for one instant and as baseline for
the next.  The stream keeps the same parts and adds to them.

Semantics of the statistics:

* only series with a tick in the current period give a row;
* a baseline is missing when the previous period has no value of that
  measure, or any series key is NULL (a NULL key never matches a baseline,
  as in an equi-join of the two periods); the change is then 0;
* the change is NULL when the current mean is NULL or the baseline is 0;
* alerts are ``|change| >= threshold``, decided on exact integers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickforge.functions.exact import (
    change_alert, mean_from_units, percent_change, products, sum_of_sums, unit_sum,
)
from tickforge.functions.grid import (
    bucket_start_micros, instant_literal, period_micros, to_micros,
)
from tickforge.schema import SERIES

PRICE_SCALE = 8
VOLUME_SCALE = 8

STAT_COLUMNS = (
    "as_of", "avg_volume", "avg_last_price",
    "percent_change_volume", "percent_change_last_price",
    "price_alert", "volume_alert",
)


def role_aggregates(is_cur: Column) -> list[Column]:
    """Unit sums and counts of price and volume for the current and baseline roles."""
    cur, prev = is_cur, ~is_cur
    out = [F.count(F.when(cur, F.lit(1))).alias("_cur_ticks")]
    for name, col, scale in (("p", "last_price", PRICE_SCALE), ("v", "volume", VOLUME_SCALE)):
        x = F.col(col)
        out += [
            unit_sum(F.when(cur, x), scale).alias(f"_sc_{name}"),
            F.count(F.when(cur, x)).alias(f"_nc_{name}"),
            unit_sum(F.when(prev, x), scale).alias(f"_sp_{name}"),
            F.count(F.when(prev, x)).alias(f"_np_{name}"),
        ]
    return out


def finish_stats(agg: DataFrame, keys: Sequence[str], threshold=2) -> DataFrame:
    """Turn role sums into means, changes and alert flags."""
    keys_known = F.lit(True)
    for k in keys:
        keys_known = keys_known & F.col(k).isNotNull()

    def measure(name, scale):
        sc, nc, sp, np_ = (F.col(f"_{x}_{name}") for x in ("sc", "nc", "sp", "np"))
        of = products(sc, nc, sp, np_, threshold)
        baseline = keys_known & (np_ > 0)
        return (mean_from_units(sc, nc, scale), percent_change(of, nc, baseline),
                change_alert(of, nc, baseline))

    avg_p, pc_p, alert_p = measure("p", PRICE_SCALE)
    avg_v, pc_v, alert_v = measure("v", VOLUME_SCALE)
    return (agg.where(F.col("_cur_ticks") > 0)
            .select(*keys, "as_of",
                    avg_v.alias("avg_volume"), avg_p.alias("avg_last_price"),
                    pc_v.alias("percent_change_volume"),
                    pc_p.alias("percent_change_last_price"),
                    alert_p.alias("price_alert"), alert_v.alias("volume_alert")))


def period_change(ticks: DataFrame, as_of: dt.datetime | int, period="5 minutes",
                  keys: Sequence[str] = SERIES, threshold=2) -> DataFrame:
    """Statistics at one instant ``as_of``.

    Scans only ``[as_of - 2P, as_of)``; the bounds are literals, so the range
    filter reaches the Parquet reader.
    """
    p = period_micros(period)
    t = as_of if isinstance(as_of, int) else to_micros(as_of)
    lo, mid, hi = instant_literal(t - 2 * p), instant_literal(t - p), instant_literal(t)
    ts = F.col("timestamp")
    window = ticks.where((ts >= lo) & (ts < hi))
    agg = window.groupBy(*keys).agg(*role_aggregates(ts >= mid))
    return finish_stats(agg.withColumn("as_of", hi), keys, threshold)


def period_parts(ticks: DataFrame, period_us: int, keys: Sequence[str] = SERIES) -> DataFrame:
    """Sums and counts of price and volume per series and grid period, from ``start`` on."""
    start = F.timestamp_micros(bucket_start_micros("timestamp", period_us)).alias("start")
    return ticks.groupBy(*keys, start).agg(
        F.count(F.lit(1)).alias("ticks"), F.max("timestamp").alias("last"),
        unit_sum(F.col("last_price"), PRICE_SCALE).alias("s_p"), F.count("last_price").alias("n_p"),
        unit_sum(F.col("volume"), VOLUME_SCALE).alias("s_v"), F.count("volume").alias("n_v"))


def stats_from_parts(parts: DataFrame, period_us: int, keys: Sequence[str] = SERIES,
                     threshold=2, roles: Column | None = None) -> DataFrame:
    """Statistics at every grid instant whose current period holds a tick.

    Each part counts twice: as current for the end of its period, as baseline
    for the end of the next.  Several parts of one series and period add up.
    ``roles`` may leave a part out as current (true) or as baseline (false).
    """
    both = F.array(F.lit(True), F.lit(False))
    role = F.explode(both if roles is None else roles).alias("_is_cur")
    later = F.when(F.col("_is_cur"), F.lit(period_us)).otherwise(F.lit(2 * period_us))
    tagged = parts.select("*", role).withColumn(
        "as_of", F.timestamp_micros(F.unix_micros("start") + later))
    sums = [F.sum(F.when(F.col("_is_cur"), F.col("ticks"))).alias("_cur_ticks")]
    for role_name, held in (("c", F.col("_is_cur")), ("p", ~F.col("_is_cur"))):
        for m in ("p", "v"):
            sums += [sum_of_sums(F.when(held, F.col(f"s_{m}"))).alias(f"_s{role_name}_{m}"),
                     F.coalesce(F.sum(F.when(held, F.col(f"n_{m}"))), F.lit(0))
                     .alias(f"_n{role_name}_{m}")]
    return finish_stats(tagged.groupBy(*keys, "as_of").agg(*sums), keys, threshold)


def period_change_history(ticks: DataFrame, period="5 minutes",
                          keys: Sequence[str] = SERIES, threshold=2) -> DataFrame:
    """Statistics at every grid instant whose current period holds a tick."""
    p = period_micros(period)
    return stats_from_parts(period_parts(ticks, p, keys), p, keys, threshold)


def late_alert_audit(ticks: DataFrame, period="5 minutes", wait="0 seconds", threshold=2,
                     keys: Sequence[str] = SERIES) -> DataFrame:
    """Alerts of runs on time against those over all ticks: kept, missed or false.

    Ticks arrive in the order of their ids.  The run for ``as_of`` starts when the
    first tick from ``as_of + wait`` on arrives, and sees the ticks before that one.
    Each tick is thus seen by the run that has it as current and the one that has
    it as baseline, by the latter only, or by none; sums are kept apart accordingly.
    """
    p, w = period_micros(period), 0 if str(wait).startswith("0") else period_micros(wait)
    ticks = ticks.where("timestamp is not null")
    start, slot = bucket_start_micros("timestamp", p), bucket_start_micros(
        F.timestamp_micros(F.unix_micros("timestamp") - w), p)
    wanted = ticks.select(start.alias("start")).distinct().select(
        "start", F.explode(F.array(F.col("start") + p, F.col("start") + 2 * p)).alias("as_of"))
    # The lowest id from each instant on, in one window over a row or two per period.
    firsts = ticks.groupBy(slot.alias("as_of")).agg(F.min("id").alias("first"))
    cuts = (firsts.unionByName(wanted.select("as_of"), allowMissingColumns=True)
            .groupBy("as_of").agg(F.min("first").alias("first"))
            .select("as_of", F.min("first").over(Window.orderBy(F.col("as_of").desc())).alias("cut")))
    by_start = wanted.join(cuts, "as_of").groupBy("start").agg(
        F.min_by("cut", "as_of").alias("as_current"), F.max_by("cut", "as_of").alias("as_baseline"))
    seen = F.filter(F.array(F.when(F.col("id") < F.col("as_current"), F.lit(True)),
                            F.when(F.col("id") < F.col("as_baseline"), F.lit(False))), F.isnotnull)
    tagged = ticks.withColumn("start", start).join(by_start, "start").withColumn("_seen", seen).drop(
        "start")
    parts = period_parts(tagged, p, [*keys, "_seen"])
    last = ticks.agg(F.max(F.unix_micros("timestamp"))).first()[0]
    tables = []
    for name, stats in (("run", stats_from_parts(parts, p, keys, threshold, F.col("_seen"))),
                        ("final", stats_from_parts(parts, p, keys, threshold))):
        kinds = F.explode(F.array(*[F.struct(
            F.lit(kind).alias("kind"), F.col(f"{kind}_alert").alias(f"{name}_alert"),
            F.col(f"percent_change_{column}").alias(f"{name}_change"))
            for kind, column in (("price", "last_price"), ("volume", "volume"))]))
        tables.append(stats.where(F.unix_micros("as_of") <= F.lit((last or 0) - w)).select(
            *keys, "as_of", kinds.alias("k")).select(*keys, "as_of", "k.*"))
    both = tables[0].unionByName(tables[1], allowMissingColumns=True).groupBy(*keys, "as_of", "kind").agg(
        *[F.coalesce(F.max(f"{x}_alert"), F.lit(False)).alias(f"{x}_alert") for x in ("run", "final")],
        *[F.max(f"{x}_change").alias(f"{x}_change") for x in ("run", "final")])
    verdict = (F.when(F.col("run_alert") & F.col("final_alert"), "kept")
               .when(F.col("final_alert"), "missed").otherwise("false"))
    return both.where("run_alert or final_alert").select(
        *keys, "as_of", "kind", verdict.alias("verdict"), "run_change", "final_change")


def trailing_avg(ticks: DataFrame, as_of: dt.datetime | int, period="5 minutes",
                 keys: Sequence[str] = SERIES) -> DataFrame:
    """Means per series over ticks at or after ``as_of - P``, with no upper bound."""
    p = period_micros(period)
    t = as_of if isinstance(as_of, int) else to_micros(as_of)
    recent = ticks.where(F.col("timestamp") >= instant_literal(t - p))
    return (recent.groupBy(*keys)
            .agg(mean_from_units(unit_sum(F.col("volume"), VOLUME_SCALE), F.count("volume"),
                                 VOLUME_SCALE).alias("avg_volume"),
                 mean_from_units(unit_sum(F.col("last_price"), PRICE_SCALE), F.count("last_price"),
                                 PRICE_SCALE).alias("avg_price")))


def alert_rows(stats: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """One row per statistics row and kind whose alert flag is set."""
    kinds = F.array(
        F.struct(F.lit("price").alias("kind"), F.col("price_alert").alias("flag"),
                 F.col("percent_change_last_price").alias("percent_change"),
                 F.col("avg_last_price").alias("avg_value")),
        F.struct(F.lit("volume").alias("kind"), F.col("volume_alert").alias("flag"),
                 F.col("percent_change_volume").alias("percent_change"),
                 F.col("avg_volume").alias("avg_value")),
    )
    return (stats.where(F.col("price_alert") | F.col("volume_alert"))
            .select(*keys, "as_of", F.explode(kinds).alias("k"))
            .where(F.col("k.flag"))
            .select(*keys, "as_of", "k.kind", "k.percent_change", "k.avg_value"))


def alert_counts_daily(stats: DataFrame, period="5 minutes",
                       keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series and UTC day of each period's start: periods, alerts, NULL changes."""
    from tickforge.functions.grid import utc_date

    p = period_micros(period)
    start = F.timestamp_micros(F.unix_micros("as_of") - F.lit(p))
    nulls = F.col("percent_change_volume").isNull() | F.col("percent_change_last_price").isNull()
    return (stats.groupBy(*keys, utc_date(start).alias("day"))
            .agg(F.count(F.lit(1)).alias("periods"),
                 F.count(F.when(F.col("price_alert"), 1)).alias("price_alerts"),
                 F.count(F.when(F.col("volume_alert"), 1)).alias("volume_alerts"),
                 F.count(F.when(nulls, 1)).alias("null_changes")))


def alert_episodes(alerts: DataFrame, period="5 minutes",
                   keys: Sequence[str] = SERIES) -> DataFrame:
    """Merge alerts of consecutive periods into episodes per series and kind.

    Gaps and islands: within a run of consecutive periods, ``as_of / P``
    minus the row number is constant.  The window runs over alert rows, one
    per series, kind and period at most, so its groups are bounded by the
    length of the time grid rather than by the tick count.
    """
    from pyspark.sql import Window

    p = period_micros(period)
    w = Window.partitionBy(*keys, "kind").orderBy("as_of")
    slot = F.unix_micros("as_of") - F.pmod(F.unix_micros("as_of"), F.lit(p))
    island = (slot / F.lit(p)).cast("long") - F.row_number().over(w)
    return (alerts.withColumn("_island", island)
            .groupBy(*keys, "kind", "_island")
            .agg(F.min("as_of").alias("first_as_of"), F.max("as_of").alias("last_as_of"),
                 F.count(F.lit(1)).cast("int").alias("periods"),
                 F.max(F.abs("percent_change")).alias("max_abs_change"))
            .drop("_island"))


def period_sums(ticks: DataFrame, lo_us: int, hi_us: int,
                keys: Sequence[str] = SERIES, suffix: str = "c") -> DataFrame:
    """Unit sums and counts of price and volume per series over ``[lo, hi)``."""
    ts = F.col("timestamp")
    window = ticks.where((ts >= instant_literal(lo_us)) & (ts < instant_literal(hi_us)))
    return window.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"_n_{suffix}"),
        unit_sum(F.col("last_price"), PRICE_SCALE).alias(f"_s{suffix}_p"),
        F.count("last_price").alias(f"_n{suffix}_p"),
        unit_sum(F.col("volume"), VOLUME_SCALE).alias(f"_s{suffix}_v"),
        F.count("volume").alias(f"_n{suffix}_v"))


def period_change_by_join(ticks: DataFrame, as_of: dt.datetime | int, period="5 minutes",
                          keys: Sequence[str] = SERIES, threshold=2) -> DataFrame:
    """The same statistics as :func:`period_change`, as two aggregates and a join.

    The current period's sums are left-joined to the previous period's on the
    series key with plain equality, so a NULL key never finds a baseline.
    Both sides are already aggregated (one row per series), so the join
    moves only summaries.  Kept as the direct form of the definition.
    """
    p = period_micros(period)
    t = as_of if isinstance(as_of, int) else to_micros(as_of)
    cur = period_sums(ticks, t - p, t, keys, "c").alias("c")
    prev = period_sums(ticks, t - 2 * p, t - p, keys, "p").alias("p")
    cond = [F.col(f"c.{k}") == F.col(f"p.{k}") for k in keys]
    joined = cur.join(prev, cond, "left").select(
        *[F.col(f"c.{k}").alias(k) for k in keys],
        F.col("_n_c").alias("_cur_ticks"),
        *[F.col(f"_sc_{m}") for m in ("p", "v")], *[F.col(f"_nc_{m}") for m in ("p", "v")],
        *[F.col(f"_sp_{m}") for m in ("p", "v")],
        *[F.coalesce(F.col(f"_np_{m}"), F.lit(0)).alias(f"_np_{m}") for m in ("p", "v")])
    return finish_stats(joined.withColumn("as_of", instant_literal(t)), keys, threshold)


def alert_outcomes(ticks: DataFrame, alerts: DataFrame, period="5 minutes", horizon="1 hour",
                   keys: Sequence[str] = SERIES) -> DataFrame:
    """How the mean that raised each alert moved on within ``horizon``, a multiple of ``period``.

    Windows run over one row per series and period, never over ticks.
    """
    p, h = period_micros(period), period_micros(horizon)
    if h % p:
        raise ValueError("the horizon must be a multiple of the period")
    later = Window.partitionBy(*keys).orderBy(F.unix_micros("start")).rangeBetween(p, h)
    following = {}
    for m in ("p", "v"):
        following[f"l_{m}"] = F.struct(
            *[F.sum(F.col(f"s_{m}")[part]).over(later).alias(part) for part in ("hi", "lo")])
        following[f"ln_{m}"] = F.coalesce(F.sum(f"n_{m}").over(later), F.lit(0))
    sums = period_parts(ticks, p, keys).withColumns(following)
    same = F.col("as_of") == F.timestamp_micros(F.unix_micros("start") + p)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    joined = alerts.join(sums.withColumnsRenamed({k: f"_{k}" for k in keys}), same)

    def of_kind(make) -> Column:
        return F.when(F.col("kind") == "price", make("p", PRICE_SCALE)).otherwise(
            make("v", VOLUME_SCALE))

    value = of_kind(lambda m, scale: mean_from_units(F.col(f"l_{m}"), F.col(f"ln_{m}"), scale))
    change = of_kind(lambda m, _: percent_change(
        products(F.col(f"l_{m}"), F.col(f"ln_{m}"), F.col(f"s_{m}"), F.col(f"n_{m}")),
        F.col(f"ln_{m}"), F.lit(True)))
    return joined.select(*alerts.columns, value.alias("later_value"), change.alias("later_change")
                         ).withColumn("continued", F.signum("later_change") * F.signum(
                             "percent_change") > 0)
