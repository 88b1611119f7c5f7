"""Test statistics and p-values for drift checks.

The Kolmogorov-Smirnov p-value is a Spark expression. The chi-square
p-value needs the regularized incomplete gamma function, which Spark SQL
lacks, so it is a small vectorised pandas UDF over one row per field.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Drift categories by p-value, from the strictest.
DRIFT_THRESHOLD = 0.05
POSSIBLE_DRIFT_THRESHOLD = 0.15


def ks_pvalue(d: Column, n: Column, m: Column, terms: int = 100) -> Column:
    """Asymptotic two-sample Kolmogorov-Smirnov p-value.

    p = 2 * sum_{j>=1} (-1)^(j-1) exp(-2 j^2 e D^2), e = n*m/(n+m), clipped to
    [0, 1] and 1 when D = 0. For small lambda = sqrt(e)*D the alternating
    series converges slowly, so there the equal theta-function form
    1 - sqrt(2*pi)/lambda * sum exp(-(2j-1)^2 pi^2 / (8 lambda^2)) is used.
    """
    e = n.cast("double") * m.cast("double") / (n + m).cast("double")
    lam2 = e * d * d
    lam = F.sqrt(lam2)
    js = F.sequence(F.lit(1), F.lit(terms))
    alternating = F.aggregate(
        js,
        F.lit(0.0),
        lambda acc, j: acc + F.when(j % 2 == 1, 1.0).otherwise(-1.0) * F.exp(-2.0 * j * j * lam2),
    ) * 2.0
    theta = 1.0 - math.sqrt(2.0 * math.pi) / lam * F.aggregate(
        js,
        F.lit(0.0),
        lambda acc, j: acc + F.exp(-((2 * j - 1) * (2 * j - 1)) * (math.pi**2) / (8.0 * lam2)),
    )
    p = F.when(lam < 1.0, theta).otherwise(alternating)
    clipped = F.least(F.greatest(p, F.lit(0.0)), F.lit(1.0))
    return F.when((n <= 0) | (m <= 0) | d.isNull(), F.lit(None).cast("double")).when(d == 0, F.lit(1.0)).otherwise(clipped)


def _gamma_q(a: float, x: float) -> float:
    """Regularized upper incomplete gamma Q(a, x) (series / continued fraction)."""
    if x < 0 or a <= 0:
        return float("nan")
    if x == 0:
        return 1.0
    gln = math.lgamma(a)
    if x < a + 1.0:
        ap, total, delta = a, 1.0 / a, 1.0 / a
        for _ in range(10000):
            ap += 1.0
            delta *= x / ap
            total += delta
            if abs(delta) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-x + a * math.log(x) - gln))
    tiny = 1e-300
    b = x + 1.0 - a
    c = 1.0 / tiny
    dd = 1.0 / b
    h = dd
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2.0
        dd = an * dd + b
        if abs(dd) < tiny:
            dd = tiny
        c = b + an / c
        if abs(c) < tiny:
            c = tiny
        dd = 1.0 / dd
        delta = dd * c
        h *= delta
        if abs(delta - 1.0) < 1e-15:
            break
    return min(1.0, math.exp(-x + a * math.log(x) - gln) * h)


def chi2_survival(stat: float, dof: float) -> float | None:
    """P(X >= stat) for a chi-square variable with ``dof`` degrees of freedom."""
    if stat is None or dof is None or np.isnan(stat) or np.isnan(dof) or dof <= 0:
        return None
    return _gamma_q(dof / 2.0, stat / 2.0)


def _chi2_batch(stat: pd.Series, dof: pd.Series) -> pd.Series:
    out = [chi2_survival(s, d) if pd.notna(s) and pd.notna(d) else None for s, d in zip(stat, dof)]
    return pd.Series(out, dtype="float64")


_CHI2_UDF = None


def chi2_pvalue(stat: Column, dof: Column) -> Column:
    """Chi-square p-value per row (a vectorised pandas UDF); NULL where the
    statistic is NULL."""
    global _CHI2_UDF
    if _CHI2_UDF is None:
        _CHI2_UDF = F.pandas_udf(_chi2_batch, "double")
    return _CHI2_UDF(stat, dof)


def drift_category(p: Column) -> Column:
    return (
        F.when(p < DRIFT_THRESHOLD, F.lit("DRIFT"))
        .when(p < POSSIBLE_DRIFT_THRESHOLD, F.lit("POSSIBLE_DRIFT"))
        .when(p.isNotNull(), F.lit("NO_DRIFT"))
    )
