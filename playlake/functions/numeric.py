"""Exact percentages and ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def round_div(n: Column | str, d: Column | str, scale: int = 2) -> Column:
    """``n / d`` for integers, rounded half away from zero to ``scale`` places, exactly.

    Integer arithmetic only: ``round(|n| * 10^s / |d|)`` is ``(2|n|*10^s + |d|) div (2|d|)``,
    then the sign is restored. NULL when ``d`` is 0 or NULL.
    """
    n, d = _c(n).cast("long"), _c(d).cast("long")
    unit = 10**scale
    numerator = F.abs(n) * (2 * unit) + F.abs(d)
    denominator = F.when(d != 0, F.abs(d) * 2)
    # Integer division without floating point: remove the remainder, then divide exactly.
    exact = (numerator - numerator % denominator).cast("decimal(38,0)")
    quotient = (exact / denominator.cast("decimal(38,0)")).cast("decimal(38,0)")
    sign = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    value = (quotient * sign).cast("decimal(38,0)") / F.lit(unit)
    return F.when(d.isNull() | (d == 0) | n.isNull(), F.lit(None)).otherwise(
        value.cast(f"decimal(38,{scale})")
    )


def pct(n: Column | str, d: Column | str) -> Column:
    """``n * 100 / d`` rounded half away from zero to two places, as ``decimal(12,2)``; NULL when d is 0."""
    return round_div(_c(n).cast("long") * 100, d, 2).cast("decimal(12,2)")


def capped_ratio(played: Column | str, duration: Column | str) -> Column:
    """``least(played / duration, 1.0)``; NULL when either side is NULL or 0."""
    p, d = _c(played), _c(duration)
    ok = p.isNotNull() & d.isNotNull() & (p != 0) & (d != 0)
    return F.when(ok, F.least(p.cast("double") / d.cast("double"), F.lit(1.0)))


def uncapped_ratio(played: Column | str, duration: Column | str) -> Column:
    """``played / duration`` with no cap; NULL when either is NULL or the duration is 0."""
    return F.try_divide(_c(played).cast("double"), _c(duration).cast("double"))


def mean6(col: Column | str) -> Column:
    """Mean of non-null values, reported to six decimals.

    The sum runs in exact decimal arithmetic (values carry at most twelve decimals), so the
    mean does not depend on how rows were split into partitions, as a double sum would.
    """
    return F.round(F.avg(_c(col).cast("decimal(24,12)")), 6).cast("double")
