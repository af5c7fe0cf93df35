"""Distribution functions: the normal quantile as a column, t and F tail areas for small tables.

``normal_quantile`` is Wichura's algorithm AS 241 (1988), written as a
column expression so it runs per row inside Spark. The Student t and F tail
probabilities use the regularised incomplete beta function; they are applied
through Arrow-batched pandas UDFs to aggregated tables of a few rows.
"""

from __future__ import annotations

import math
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Coefficients of algorithm AS 241 (PPND16), central region |p - 0.5| <= 0.425.
_A = (3.3871328727963666080e0, 1.3314166789178437745e2, 1.9715909503065514427e3, 1.3731693765509461125e4,
      4.5921953931549871457e4, 6.7265770927008700853e4, 3.3430575583588128105e4, 2.5090809287301226727e3)
_B = (1.0, 4.2313330701600911252e1, 6.8718700749205790830e2, 5.3941960214247511077e3,
      2.1213794301586595867e4, 3.9307895800092710610e4, 2.8729085735721942674e4, 5.2264952788528545610e3)
# Intermediate region, r = sqrt(-ln(min(p, 1 - p))) <= 5.
_C = (1.42343711074968357734e0, 4.63033784615654529590e0, 5.76949722146069140550e0, 3.64784832476320460504e0,
      1.27045825245236838258e0, 2.41780725177450611770e-1, 2.27238449892691845833e-2, 7.74545014278341407640e-4)
_D = (1.0, 2.05319162663775882187e0, 1.67638483018380384940e0, 6.89767334985100004550e-1,
      1.48103976427480074590e-1, 1.51986665636164571966e-2, 5.47593808499534494600e-4, 1.05075007164441684324e-9)
# Tail region, r > 5.
_E = (6.65790464350110377720e0, 5.46378491116411436990e0, 1.78482653991729133580e0, 2.96560571828504891230e-1,
      2.65321895265761230930e-2, 1.24266094738807843860e-3, 2.71155556874348757815e-5, 2.01033439929228813265e-7)
_F = (1.0, 5.99832206555887937690e-1, 1.36929880922735805310e-1, 1.48753612908506148525e-2,
      7.86869131145613259100e-4, 1.84631831751005468180e-5, 1.42151175831644588870e-7, 2.04426310338993978564e-15)


def _poly(coefs, x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def normal_quantile(p: Column) -> Column:
    """Standard normal quantile of a probability column; null outside (0, 1)."""
    q = p - F.lit(0.5)
    r_mid = F.lit(0.180625) - q * q
    central = q * _poly(_A, r_mid) / _poly(_B, r_mid)
    tail_p = F.when(q < 0, p).otherwise(F.lit(1.0) - p)
    r = F.sqrt(-F.log(tail_p))
    inter = _poly(_C, r - F.lit(1.6)) / _poly(_D, r - F.lit(1.6))
    far = _poly(_E, r - F.lit(5.0)) / _poly(_F, r - F.lit(5.0))
    tail = F.when(r <= 5.0, inter).otherwise(far)
    signed = F.when(q < 0, -tail).otherwise(tail)
    return F.when((p > 0) & (p < 1), F.when(F.abs(q) <= 0.425, central).otherwise(signed))


def _beta_fraction(a: float, b: float, x: float) -> float:
    """Continued fraction of the incomplete beta function (modified Lentz)."""
    tiny = 1e-300
    qab, qap, qam = a + b, a + 1.0, a - 1.0
    c, d = 1.0, 1.0 - qab * x / qap
    d = 1.0 / (d if abs(d) > tiny else tiny)
    h = d
    for m in range(1, 10000):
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
        delta = d * c
        h *= delta
        if abs(delta - 1.0) < 1e-16:
            break
    return h


def regularized_beta(a: float, b: float, x: float) -> float:
    """I_x(a, b), the regularised incomplete beta function."""
    if x <= 0.0:
        return 0.0
    if x >= 1.0:
        return 1.0
    ln_front = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)
    front = math.exp(ln_front)
    if x < (a + 1.0) / (a + b + 2.0):
        return front * _beta_fraction(a, b, x) / a
    return 1.0 - front * _beta_fraction(b, a, 1.0 - x) / b


def t_two_sided(t: float, df: float) -> float | None:
    """Two-sided tail probability of Student's t with ``df`` degrees of freedom."""
    if t is None or df is None or not math.isfinite(df) or df <= 0 or math.isnan(t):
        return None
    if math.isinf(t):
        return 0.0
    return regularized_beta(df / 2.0, 0.5, df / (df + t * t))


def t_quantile(p: float, df: float) -> float:
    """The value that Student's t with ``df`` degrees of freedom stays below with probability ``p``, from 0.5 up to 1."""
    high = 1.0
    while t_two_sided(high, df) > 2 * (1 - p):
        high *= 2
    low = 0.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if t_two_sided(middle, df) > 2 * (1 - p) else (low, middle)
    return (low + high) / 2


def f_upper(f: float, d1: float, d2: float) -> float | None:
    """Upper tail probability of the F distribution."""
    if f is None or d1 is None or d2 is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if f <= 0:
        return 1.0
    return regularized_beta(d2 / 2.0, d1 / 2.0, d2 / (d2 + d1 * f))


def binomial_at_least(k: int, n: int, p: float) -> float:
    """Probability of at least ``k`` successes in ``n`` trials of probability ``p``."""
    return 1.0 if k <= 0 else regularized_beta(k, n - k + 1, p)


def binomial_interval(k: int, n: int, level: float = 0.95) -> tuple[float, float]:
    """Exact (Clopper-Pearson) confidence interval of the success probability for ``k`` of ``n`` successes."""
    tail = (1.0 - level) / 2.0

    def solve(successes: int, wanted: float) -> float:
        low, high = 0.0, 1.0
        for _ in range(100):
            middle = (low + high) / 2.0
            low, high = (middle, high) if binomial_at_least(successes, n, middle) < wanted else (low, middle)
        return (low + high) / 2.0

    return (0.0 if k == 0 else solve(k, tail)), (1.0 if k == n else solve(k + 1, 1.0 - tail))


def chi_square_upper(x: float, df: int) -> float:
    """Upper tail probability of the chi-square distribution with a whole number of degrees of freedom."""
    half = x / 2.0
    tail, at = (math.erfc(math.sqrt(half)), 1) if df % 2 else (math.exp(-half), 2)
    while at < df:
        # Two more degrees of freedom add one term.
        tail += math.exp(at / 2.0 * math.log(half) - half - math.lgamma(at / 2.0 + 1.0)) if half > 0 else 0.0
        at += 2
    return tail


def _t_two_sided_batch(t: pd.Series, df: pd.Series) -> pd.Series:
    out = [t_two_sided(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b)) for a, b in zip(t, df)]
    return pd.Series(out, dtype="float64")


def t_two_sided_udf(t: Column, df: Column) -> Column:
    """Two-sided Student t tail probability as an Arrow-batched UDF, for aggregated rows."""
    return F.pandas_udf(_t_two_sided_batch, "double")(t, df)


# Workers may not have this package installed; its functions travel with the UDF.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
