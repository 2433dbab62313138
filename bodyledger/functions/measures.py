"""Unit conversions, the scan precision band and a guarded correlation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bodyledger.settings import DEFAULT, Settings


def kg_to_lb(kg: Column, s: Settings = DEFAULT) -> Column:
    """Kilograms to pounds, a NULL mass counting as 0, rounded to 2 decimals."""
    return F.round(F.coalesce(kg, F.lit(0.0)) * F.lit(s.lb_per_kg), 2)


def lb_to_kg(lb: Column, s: Settings = DEFAULT) -> Column:
    return lb / F.lit(s.lb_per_kg)


def kcal_to_fat_lb(kcal: Column, s: Settings = DEFAULT) -> Column:
    return kcal / F.lit(s.kcal_per_lb)


def lean_lb_to_gallons(lb: Column, s: Settings = DEFAULT) -> Column:
    return lb / F.lit(s.lean_lb_per_gallon)


def precision_band(t0: Column, t1: Column, cv: float, s: Settings = DEFAULT) -> Column:
    """95% band of a change between two scans: two independent errors in quadrature."""
    return F.lit(s.z95) * F.sqrt(F.pow(F.lit(cv) * t0, 2) + F.pow(F.lit(cv) * t1, 2))


def guarded_pearson(x: Column, y: Column, min_pairs: int = DEFAULT.min_corr_pairs) -> Column:
    """Pearson correlation over complete (x, y) pairs, as an aggregate.

    NULL with fewer than ``min_pairs`` pairs or when either side is constant
    over the pairs. Built from the regression sums, which never raise, rather
    than ``corr``, which fails on constant input under ANSI mode.
    """
    both = x.isNotNull() & y.isNotNull()
    xp, yp = F.when(both, x), F.when(both, y)
    n = F.count(xp)
    varies = (F.min(xp) < F.max(xp)) & (F.min(yp) < F.max(yp))
    r = F.try_divide(F.regr_sxy(yp, xp), F.sqrt(F.regr_sxx(yp, xp) * F.regr_syy(yp, xp)))
    return F.when((n >= F.lit(min_pairs)) & varies, r)
