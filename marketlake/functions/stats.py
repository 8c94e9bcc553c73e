"""Statistical column expressions: trailing-row statistics, moments, Student-t tails."""

from __future__ import annotations

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from marketlake.functions.columns import col_, nan_to_null, safe_div

TRADING_DAYS = 252


def rolling(fn, c: str | Column, k: int, ordered: WindowSpec) -> Column:
    """``fn`` over the row and the ``k-1`` rows before it; NULL unless all ``k`` inputs are non-null."""
    frame = ordered.rowsBetween(-(k - 1), 0)
    x = col_(c)
    return F.when(F.count(x).over(frame) == k, fn(x).over(frame))


def corrected_skewness(g1: Column, n: Column) -> Column:
    """Sample (bias-corrected) skewness from Spark's population ``skewness``; NULL for n < 3."""
    nd = n.cast("double")
    return F.when(n >= 3, g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))


def corrected_kurtosis(g2: Column, n: Column) -> Column:
    """Sample excess kurtosis from Spark's population ``kurtosis``; NULL for n < 4."""
    nd = n.cast("double")
    return F.when(n >= 4, ((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))


def t_two_sided_p_from_r2(r2: str | Column, nu: str | Column) -> Column:
    """Two-sided Student-t probability of a regression slope test with ``nu`` degrees of freedom.

    For a simple regression t^2 = nu * R^2 / (1 - R^2), so the tail depends on R^2
    only.  The t distribution function has a closed finite series for integer
    degrees of freedom (Abramowitz and Stegun 26.7.3-4): with s = sqrt(R^2),
    c2 = 1 - R^2 and S the sum of floor(nu/2) terms starting at 1, each the
    previous one times c2 * (2k - 1 + o) / (2k + o) with o = nu mod 2,

        even nu:  p = 1 - s * S
        odd nu:   p = 1 - (2/pi) * (asin(s) + s * sqrt(c2) * S)

    The series runs as a higher-order ``aggregate`` over ``sequence``, once per
    group, so it stays a native expression.
    """
    r2c = col_(r2).cast("double")
    nuc = col_(nu).cast("int")
    odd = nuc % 2
    half = F.floor(nuc / 2).cast("int")
    c2 = F.lit(1.0) - r2c
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    series = F.aggregate(
        F.sequence(F.lit(1), F.greatest(half, F.lit(1))),
        start,
        lambda acc, k: F.struct(
            (acc["term"] * c2 * (k * 2 - 1 + odd) / (k * 2 + odd)).alias("term"),
            (acc["total"] + acc["term"]).alias("total"),
        ),
        lambda acc: acc["total"],
    )
    s_total = F.when(half >= 1, series).otherwise(F.lit(0.0))
    s = F.sqrt(r2c)
    p_even = F.lit(1.0) - s * s_total
    p_odd = F.lit(1.0) - F.lit(2.0 / math.pi) * (F.asin(s) + s * F.sqrt(c2) * s_total)
    p = F.when(odd == 0, p_even).otherwise(p_odd)
    return (
        F.when(r2c.isNull() | nuc.isNull() | (nuc < 1), F.lit(None).cast("double"))
        .when(r2c >= 1.0, F.lit(0.0))
        .otherwise(F.greatest(F.least(p, F.lit(1.0)), F.lit(0.0)))
    )


def pearson(sxy: Column, sxx: Column, syy: Column) -> Column:
    """Pearson correlation from centred sums; NULL when either side is constant."""
    return nan_to_null(safe_div(sxy, F.sqrt(sxx * syy)))


def quantile_bin(x: Column, lo: Column, width: Column, bins: int) -> Column:
    """Equal-width bin number 1..bins of ``x``; the maximum falls in the last bin; width 0 gives bin 1."""
    raw = F.floor(F.try_divide(x - lo, width)).cast("int") + 1
    return F.when(x.isNull(), F.lit(None).cast("int")).when(width == 0, F.lit(1)).otherwise(
        F.least(raw, F.lit(bins))
    )
