"""Tail probabilities of the normal, Student t and chi-square distributions.

Spark has no built-in distribution functions, so these small numeric helpers
run inside Arrow-batched pandas UDFs on the one-row results of the experiment
tests; they never see order rows.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship these helpers with the UDFs themselves, so Python workers need not have
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_two_sided_p(z: float) -> float:
    """P(|Z| >= |z|) for a standard normal Z."""
    return math.erfc(abs(z) / math.sqrt(2.0))


def chi_square_1df_p(x: float) -> float:
    """Upper tail of the chi-square distribution with one degree of freedom."""
    if x <= 0:
        return 1.0
    return math.erfc(math.sqrt(x / 2.0))


def _beta_continued_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 500):
        m2 = 2 * m
        aa = m * (b - m) * x / ((qam + m2) * (a + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        h *= d * c
        aa = -(a + m) * (qab + m) * x / ((a + m2) * (qap + m2))
        d = 1.0 + aa * d
        d = 1.0 / (d if abs(d) > tiny else tiny)
        c = 1.0 + aa / c
        c = c if abs(c) > tiny else tiny
        step = d * c
        h *= step
        if abs(step - 1.0) < 1e-15:
            break
    return h


def regularized_incomplete_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b) for a, b > 0 and 0 <= x <= 1."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    log_front = (math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
                 + a * math.log(x) + b * math.log1p(-x))
    front = math.exp(log_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_continued_fraction(a, b, x) / a
    return 1.0 - front * _beta_continued_fraction(b, a, 1.0 - x) / b


def student_t_two_sided_p(t: float, df: float) -> float:
    """P(|T| >= |t|) for Student's t with ``df`` (possibly fractional) degrees."""
    if df <= 0 or math.isnan(t) or math.isnan(df):
        return float("nan")
    return regularized_incomplete_beta(df / 2.0, 0.5, df / (df + t * t))


def _vectorize(fn, *cols: pd.Series) -> pd.Series:
    out = []
    for values in zip(*cols):
        if any(v is None or (isinstance(v, float) and math.isnan(v)) for v in values):
            out.append(None)
        else:
            out.append(fn(*[float(v) for v in values]))
    return pd.Series(out, dtype="float64")


@F.pandas_udf(T.DoubleType())
def normal_p_udf(z: pd.Series) -> pd.Series:
    """Two-sided standard normal tail probability of a column."""
    return _vectorize(normal_two_sided_p, z)


@F.pandas_udf(T.DoubleType())
def chi_square_1df_p_udf(x: pd.Series) -> pd.Series:
    """Chi-square (one degree of freedom) upper tail of a column."""
    return _vectorize(chi_square_1df_p, x)


@F.pandas_udf(T.DoubleType())
def student_t_p_udf(t: pd.Series, df: pd.Series) -> pd.Series:
    """Two-sided Student t tail probability of a (statistic, degrees) pair."""
    return _vectorize(student_t_two_sided_p, t, df)
