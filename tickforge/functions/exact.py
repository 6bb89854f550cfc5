"""Exact period comparisons on decimal columns.

Alerts compare a mean with the previous period's mean against a percentage
threshold.  Doubles miss a move from 5 to 5.1 (1.9999999999999927 %) and a
decimal ratio cut to six places raises a false alert for 100 to 101.99996.
Instead, each period is reduced to an integer sum of units ``S`` (the
decimal scaled to an integer) and a count ``N``.  With ``c`` the current and
``p`` the previous period::

    num = Sc*Np - Sp*Nc        den = Sp*Nc
    change % = 100 * num / den
    alert    <=> 100 * |num| * td >= tn * |den|   for threshold tn/td

Sums and products may exceed the 38 digits of a decimal.  Both are therefore
kept in two parts, ``hi * BASE + lo``, each of which has room to spare, and
compared part by part: the result is exact for any column that fits a decimal
and up to 10^10 ticks per series and period.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_TYPE = "decimal(38,0)"
#: What one unit of the high part counts.
BASE = 10 ** 15


def units(x: Column, scale: int) -> Column:
    """``x`` as an integer count of its smallest unit (``x * 10^scale``)."""
    return (x * F.lit(10 ** scale)).cast(UNIT_TYPE)


def _carry(x: Column) -> tuple[Column, Column]:
    """``x`` as a multiple of ``BASE`` and a rest from 0 up to it."""
    base = F.lit(BASE).cast("decimal(16,0)")
    rest = F.pmod(x, base)
    return ((x - rest) / base).cast(UNIT_TYPE), rest.cast(UNIT_TYPE)


def unit_sum(x: Column, scale: int) -> Column:
    """Aggregate: exact sum of units in two parts, NULL parts if every input is NULL."""
    hi, lo = _carry(units(x, scale))
    return F.struct(F.sum(hi).alias("hi"), F.sum(lo).alias("lo"))


def sum_of_sums(s: Column) -> Column:
    """Aggregate: the sum of unit sums."""
    return F.struct(F.sum(s["hi"]).alias("hi"), F.sum(s["lo"]).alias("lo"))


def _double(hi: Column, lo: Column) -> Column:
    return hi.cast("double") * F.lit(float(BASE)) + lo.cast("double")


def _times(s: Column, n: Column) -> tuple[Column, Column]:
    """The unit sum ``s`` times the integer ``n``, its low part from 0 up to ``BASE``."""
    n = n.cast("decimal(18,0)")
    carry, lo = _carry((s["lo"] * n).cast(UNIT_TYPE))
    return (s["hi"] * n).cast(UNIT_TYPE) + carry, lo


def mean_from_units(s: Column, n: Column, scale: int) -> Column:
    """Mean as a double from a unit sum and a count; NULL when ``n`` is 0."""
    return F.when(n > 0, _double(s["hi"], s["lo"]) / (n.cast("double") * F.lit(float(10 ** scale))))


def threshold_ratio(threshold) -> tuple[int, int]:
    frac = Fraction(str(threshold)) if not isinstance(threshold, Fraction) else threshold
    return frac.numerator, frac.denominator


def products(sc: Column, nc: Column, sp: Column, np_: Column, threshold=2) -> dict[str, Column]:
    """What the comparisons below are made of: named high and low parts of exact products.

    ``now`` lies past ``above`` or ``below`` where the mean moved by the threshold.
    """
    tn, td = threshold_ratio(threshold)
    pairs = {"cur": _times(sc, np_), "prev": _times(sp, nc), "now": _times(sc, np_ * F.lit(100 * td)),
             "above": _times(sp, nc * F.lit(100 * td + tn)),
             "below": _times(sp, nc * F.lit(100 * td - tn))}
    return {f"{name}_{part}": x for name, pair in pairs.items() for part, x in zip(("hi", "lo"), pair)}


def percent_change(of: Mapping[str, Column], nc: Column, has_baseline: Column) -> Column:
    """Percent change of the current mean over the previous one, from their products.

    0 without a baseline; NULL when the current mean is NULL or the previous
    mean is 0; otherwise ``100 * (cur - prev) / prev``.
    """
    value = (F.lit(100.0) * _double(of["cur_hi"] - of["prev_hi"], of["cur_lo"] - of["prev_lo"])
             / _double(of["prev_hi"], of["prev_lo"]))
    return (F.when(~has_baseline, F.lit(0.0))
            .when((nc == 0) | ((of["prev_hi"] == 0) & (of["prev_lo"] == 0)), F.lit(None).cast("double"))
            .otherwise(value))


def change_alert(of: Mapping[str, Column], nc: Column, has_baseline: Column) -> Column:
    """True when ``|percent change| >= threshold``, decided exactly from the products.

    False without a baseline or when the change is NULL.
    """
    now, above, below = (F.struct(of[f"{x}_hi"].alias("hi"), of[f"{x}_lo"].alias("lo"))
                         for x in ("now", "above", "below"))
    # With a negative baseline the two limits change places.
    test = F.when(above >= below, (now >= above) | (now <= below)).otherwise(
        (now <= above) | (now >= below))
    ok = has_baseline & (nc > 0) & (above != below)  # equal only if the baseline is 0
    return F.coalesce(ok & test, F.lit(False))
