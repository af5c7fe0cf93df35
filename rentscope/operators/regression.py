"""Ordinary least squares on Spark: one cross-product aggregate per fit.

The sums of products of the design columns (the Gram matrix X'X with X'y
and y'y) are one aggregate over the rows; the result is a small matrix,
solved on the driver. Predictions, residuals, leverages and accuracy
measures are column expressions with the fitted numbers as literals.
Categorical terms enter through per-level sums (one grouped aggregate),
so the number of dummy columns never widens the row-level aggregate.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.distributions import f_upper, normal_quantile, t_quantile, t_two_sided
from rentscope.operators.ranking import global_rank

INTERCEPT = "(Intercept)"


def _sums(df: DataFrame, cols: Sequence[str], group: str | None = None) -> list:
    """Sums of products of ``[1, *cols]`` (upper triangle), per group if given."""
    names = ["_one", *cols]
    exprs = {"_one": F.lit(1.0)}
    exprs.update({c: F.col(c).cast("double") for c in cols})
    aggs = []
    for i in range(len(names)):
        for j in range(i, len(names)):
            aggs.append(F.sum(exprs[names[i]] * exprs[names[j]]).alias(f"_s{i}_{j}"))
    if group is None:
        return [df.agg(*aggs).first()]
    return df.groupBy(group).agg(*aggs).orderBy(group).collect()


def _matrix(row, k: int) -> np.ndarray:
    m = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"_s{i}_{j}"]
            m[i, j] = m[j, i] = 0.0 if v is None else float(v)
    return m


@dataclass
class OlsModel:
    """A fitted least-squares model: terms, estimates and fit statistics."""

    terms: list[str]
    features: list[str]
    coef: np.ndarray
    xtx_inv: np.ndarray
    m: int
    rss: float
    tss: float
    extras: dict = field(default_factory=dict)

    @property
    def p(self) -> int:
        return len(self.terms)

    @property
    def sigma(self) -> float:
        return math.sqrt(self.rss / (self.m - self.p)) if self.m > self.p else float("nan")

    def prediction(self) -> Column:
        out = F.lit(float(self.coef[0]))
        for b, c in zip(self.coef[1:], self.features):
            out = out + F.lit(float(b)) * F.col(c).cast("double")
        return out

    def leverage(self) -> Column:
        x = [F.lit(1.0), *[F.col(c).cast("double") for c in self.features]]
        out = None
        for i in range(self.p):
            for j in range(i, self.p):
                w = float(self.xtx_inv[i, j]) * (1.0 if i == j else 2.0)
                term = F.lit(w) * x[i] * x[j]
                out = term if out is None else out + term
        return out


def ols_fit(df: DataFrame, label: str, features: Sequence[str]) -> OlsModel:
    """Least squares of ``label`` on ``features`` with an intercept, over the rows of ``df``."""
    features = list(features)
    k = len(features) + 1
    g = _matrix(_sums(df, [*features, label])[0], k + 1)
    xtx, xty, yty, m = g[:k, :k], g[:k, k], g[k, k], int(round(g[0, 0]))
    coef = np.linalg.solve(xtx, xty)
    xtx_inv = np.linalg.inv(xtx)
    model = OlsModel([INTERCEPT, *features], features, coef, xtx_inv, m, 0.0, 0.0)
    mean_y = xty[0] / m if m else 0.0
    resid = F.col(label).cast("double") - model.prediction()
    row = df.agg(
        F.sum(resid * resid).alias("rss"),
        F.sum((F.col(label) - F.lit(mean_y)) * (F.col(label) - F.lit(mean_y))).alias("tss"),
    ).first()
    model.rss, model.tss = float(row["rss"] or 0.0), float(row["tss"] or 0.0)
    return model


def coefficient_table(model: OlsModel, spark) -> DataFrame:
    rows = [(t, float(b)) for t, b in zip(model.terms, model.coef)]
    return spark.createDataFrame(rows, "term string, estimate double")


def ols_summary(model: OlsModel, spark) -> DataFrame:
    """Per term: estimate, standard error, t and two-sided p; plus R², adjusted R², sigma and F."""
    m, p = model.m, model.p
    sigma = model.sigma
    r2 = 1.0 - model.rss / model.tss if model.tss > 0 else float("nan")
    adj = 1.0 - (1.0 - r2) * (m - 1) / (m - p) if m > p else float("nan")
    f_stat = ((model.tss - model.rss) / (p - 1)) / (model.rss / (m - p)) if m > p and p > 1 and model.rss > 0 else float("nan")
    rows = []
    for i, t in enumerate(model.terms):
        se = sigma * math.sqrt(model.xtx_inv[i, i])
        tv = float(model.coef[i]) / se if se > 0 else float("nan")
        pv = t_two_sided(tv, float(m - p))
        rows.append((t, float(model.coef[i]), se, tv, pv, r2, adj, sigma, f_stat))
    schema = (
        "term string, estimate double, std_error double, t_value double, p_value double, "
        "r_squared double, adj_r_squared double, sigma double, f_statistic double"
    )
    model.extras["f_p_value"] = f_upper(f_stat, p - 1, m - p)
    return spark.createDataFrame(rows, schema)


def error_measures(df: DataFrame, actual: str, predicted: Column | str, keys: Sequence[str] = ()) -> DataFrame:
    """ME, RMSE, MAE, MPE and MAPE with error = actual - predicted; percentages over nonzero actuals."""
    pred = F.col(predicted) if isinstance(predicted, str) else predicted
    err = F.col(actual) - pred
    pct = F.when(F.col(actual) != 0, F.lit(100.0) * err / F.col(actual))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err).alias("me"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(pct).alias("mpe"),
        F.avg(F.abs(pct)).alias("mape"),
    )


def sums_of_squares(df: DataFrame, actual: str, predicted: Column | str, centre: float = 0.0) -> DataFrame:
    """SST, SSR (explained, around the mean of actual), SSE and SSR / SST in one pass.

    Sums are taken of values shifted by ``centre`` (any number near the mean)
    so that the one-pass formulas do not lose precision.
    """
    pred = F.col(predicted) if isinstance(predicted, str) else predicted
    a = F.col(actual) - F.lit(centre)
    p = pred - F.lit(centre)
    s = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(a).alias("sa"),
        F.sum(a * a).alias("saa"),
        F.sum(p).alias("sp"),
        F.sum(p * p).alias("spp"),
        F.sum((a - p) * (a - p)).alias("sse"),
    )
    mean = F.col("sa") / F.col("n")
    sst = F.col("saa") - F.col("n") * mean * mean
    ssr = F.col("spp") - F.lit(2.0) * mean * F.col("sp") + F.col("n") * mean * mean
    return s.select(sst.alias("sst"), ssr.alias("ssr"), F.col("sse"), F.try_divide(ssr, sst).alias("ratio"))


def diagnostics(model: OlsModel, df: DataFrame, key: str, label: str) -> DataFrame:
    """Per row: fitted, residual, leverage, standardised residual, Cook's distance and normal quantile.

    The quantile position is the rank of the standardised residual (ties by
    key) among the rows, from an exact distributed rank.
    """
    p, sigma = model.p, model.sigma
    fitted = model.prediction()
    base = df.select(
        F.col(key),
        fitted.alias("fitted"),
        (F.col(label).cast("double") - fitted).alias("residual"),
        model.leverage().alias("leverage"),
    )
    std = F.col("residual") / (F.lit(sigma) * F.sqrt(F.lit(1.0) - F.col("leverage")))
    base = base.withColumn("std_residual", std).withColumn(
        "cooks", F.col("std_residual") * F.col("std_residual") * F.col("leverage") / (F.lit(float(p)) * (F.lit(1.0) - F.col("leverage")))
    )
    ranked = global_rank(base, ["std_residual", key], "_r")
    m = F.lit(float(model.m))
    return ranked.select(
        key, "fitted", "residual", "leverage", "std_residual", "cooks",
        normal_quantile((F.col("_r") - F.lit(0.5)) / m).alias("normal_quantile"),
    )


@dataclass
class _Design:
    names: list[str]
    term_of: list[str]
    gram: np.ndarray
    m: int


def _categorical_design(df: DataFrame, label: str, numeric: Sequence[str], category: str | None) -> _Design:
    numeric = list(numeric)
    cols = [*numeric, label]
    k = len(cols) + 1
    if category is None:
        g = _matrix(_sums(df, cols)[0], k)
        names, terms = [INTERCEPT, *numeric, label], [INTERCEPT, *numeric, label]
        return _Design(names, terms, g, int(round(g[0, 0])))
    rows = _sums(df, cols, category)
    levels = [r[category] for r in rows]
    per = [_matrix(r, k) for r in rows]
    total = sum(per)
    dummies = levels[1:]
    size = k + len(dummies)
    g = np.zeros((size, size))
    # Order: intercept, numeric features, dummies, label last.
    idx_num = list(range(k - 1))
    g[np.ix_(idx_num, idx_num)] = total[: k - 1, : k - 1]
    lab = size - 1
    g[lab, lab] = total[k - 1, k - 1]
    g[idx_num, lab] = g[lab, idx_num] = total[: k - 1, k - 1]
    for d, mat in enumerate(per[1:]):
        pos = k - 1 + d
        g[pos, pos] = mat[0, 0]
        g[pos, idx_num] = g[idx_num, pos] = mat[0, : k - 1]
        g[pos, lab] = g[lab, pos] = mat[0, k - 1]
    names = [INTERCEPT, *numeric, *[f"{category}{lv}" for lv in dummies], label]
    terms = [INTERCEPT, *numeric, *([category] * len(dummies)), label]
    return _Design(names, terms, g, int(round(total[0, 0])))


def _rss_and_rank(g: np.ndarray, cols: list[int], lab: int) -> tuple[float, int]:
    xtx = g[np.ix_(cols, cols)]
    xty = g[cols, lab]
    coef, _, rank, _ = np.linalg.lstsq(xtx, xty, rcond=None)
    rss = float(g[lab, lab] - coef @ xty)
    return max(rss, 0.0), int(rank)


def backward_eliminate(df: DataFrame, label: str, numeric: Sequence[str], category: str | None = None) -> DataFrame:
    """Backward stepwise selection by AIC = m ln(RSS / m) + 2 (coefficients).

    Each step drops the whole term that lowers AIC most; a categorical term
    (first level in code-point order as baseline) leaves with all its dummies.
    Every candidate is scored from sub-matrices of one Gram matrix.
    """
    design = _categorical_design(df, label, numeric, category)
    lab = len(design.names) - 1
    terms = list(dict.fromkeys(t for t in design.term_of[1:lab]))

    def aic(active: list[str]) -> float:
        cols = [0] + [i for i in range(1, lab) if design.term_of[i] in active]
        rss, rank = _rss_and_rank(design.gram, cols, lab)
        return design.m * math.log(rss / design.m) + 2 * rank

    active = list(terms)
    current = aic(active)
    steps = [(0, None, current)]
    while active:
        scored = [(aic([t for t in active if t != drop]), drop) for drop in active]
        best, drop = min(scored, key=lambda s: s[0])
        if best >= current:
            break
        active.remove(drop)
        current = best
        steps.append((len(steps), drop, best))
    return df.sparkSession.createDataFrame(steps, "step int, dropped string, aic double")


@dataclass
class Moments:
    """Sums of products of a regression's columns, the label last.

    ``columns`` are ``(term, level)``: the intercept, the numbers, and one 0/1
    column for each level of each category. Numbers and label are centred on
    ``means``, which keeps the sums exact for columns that barely vary.
    """

    columns: list[tuple]
    products: np.ndarray
    means: np.ndarray

    @property
    def rows(self) -> int:
        return int(round(self.products[0, 0]))


def category_moments(df: DataFrame, label: str, numbers: Sequence[str], categories: Sequence[str]) -> Moments:
    """Moments of ``df``, from one aggregate per combination of levels.

    Only these sums reach the driver. Their number depends on how many
    combinations of levels exist, not on the rows.
    """
    cols = [*numbers, label]
    found = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    means = [float(found[c] or 0.0) for c in cols]
    centred = df.select(*categories, *[(F.col(c) - F.lit(m)).alias(c) for c, m in zip(cols, means)])
    cells = _sums(centred, cols, list(categories))
    levels = [(c, v) for c in categories for v in sorted({cell[c] for cell in cells})]
    columns = [(INTERCEPT, None), *[(c, None) for c in numbers], *levels]
    place = {column: i for i, column in enumerate(columns)}
    base = [*range(len(numbers) + 1), len(columns)]
    products = np.zeros((len(columns) + 1,) * 2)
    for cell in cells:
        sums = _matrix(cell, len(base))
        dummies = [place[c, cell[c]] for c in categories]
        products[np.ix_(base, base)] += sums
        products[np.ix_(dummies, base)] += sums[0]
        products[np.ix_(base, dummies)] += sums[0][:, None]
        products[np.ix_(dummies, dummies)] += sums[0, 0]
    for i, mean in zip(base[1:], means):
        # What is left of a constant column is rounding.
        if products[i, i] <= products[0, 0] * (1e-11 * mean) ** 2:
            products[i, :] = products[:, i] = 0.0
    return Moments(columns, products, np.array(means))


def _scaled(products: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Products of columns of length 1, and the columns' lengths (1 for a column of zeros)."""
    lengths = np.sqrt(np.diag(products))
    lengths = np.where(lengths > 0, lengths, 1.0)
    return products / np.outer(lengths, lengths), lengths


def category_summary(moments: Moments, order: Sequence[tuple], tolerance: float = 1e-10) -> list[tuple]:
    """Per column of ``order``: term, level, estimate, error, t, p, and the fit's R², adjusted R², sigma and F.

    A column that earlier ones determine is left out of the fit and has no
    estimate. Figures that need spare rows are null if there are none.
    """
    scaled, lengths = _scaled(moments.products)
    kept: list[int] = []
    for j in map(moments.columns.index, order):
        inner = scaled[np.ix_(kept, kept)]
        if scaled[j, j] - scaled[j, kept] @ np.linalg.solve(inner, scaled[kept, j]) > tolerance:
            kept.append(j)
    inverse = np.linalg.inv(scaled[np.ix_(kept, kept)]) / np.outer(lengths[kept], lengths[kept])
    with_label = moments.products[kept, -1]
    coef = inverse @ with_label
    m, p = moments.rows, len(kept)
    tss = float(moments.products[-1, -1])
    rss = max(tss - float(coef @ with_label), 0.0)
    spare = m - p
    sigma = math.sqrt(rss / spare) if spare > 0 else None
    r2 = 1.0 - rss / tss if tss > 0 else None
    adjusted = 1.0 - (1.0 - r2) * (m - 1) / spare if spare > 0 and r2 is not None else None
    f_stat = (tss - rss) / (p - 1) / (rss / spare) if spare > 0 and p > 1 and rss > 0 else None
    # The intercept at zero, not at the means, is a combination of all estimates.
    combine = np.eye(p)
    for i, j in enumerate(kept):
        if 0 < j < len(moments.means):
            combine[0, i] = -moments.means[j - 1]
    estimates, errors = combine @ coef, np.sqrt(np.maximum(np.diag(combine @ inverse @ combine.T), 0.0))
    rows = []
    for column in order:
        estimate = error = t = p_value = None
        if (j := moments.columns.index(column)) in kept:
            i = kept.index(j)
            estimate = float(estimates[i]) + (float(moments.means[-1]) if j == 0 else 0.0)
            if sigma is not None:
                error = sigma * float(errors[i])
                t = estimate / error if error > 0 else None
                p_value = None if t is None else round(t_two_sided(t, float(spare)), 12)
        rows.append((*column, estimate, error, t, p_value, r2, adjusted, sigma, f_stat))
    return rows


def _solved(moments: Moments, tolerance: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The columns' lengths and, for columns of length 1, the coefficients, the inverse of their products and the directions that the rows leave open."""
    scaled, lengths = _scaled(moments.products)
    values, vectors = np.linalg.eigh(scaled[:-1, :-1])
    free, fixed = vectors[:, values <= tolerance], vectors[:, values > tolerance]
    inverse = fixed / values[values > tolerance] @ fixed.T
    return lengths[:-1], inverse @ (moments.products[:-1, -1] / lengths[:-1]), inverse, free


def level_contrasts(moments: Moments, category: str, tolerance: float = 1e-9) -> dict:
    """Per level of ``category``: its coefficient minus the first level's; None if the rows do not determine it."""
    lengths, coef, _, free = _solved(moments, tolerance)
    places = [i for i, (term, _) in enumerate(moments.columns) if term == category]
    out = {}
    for i in places:
        contrast = np.zeros(len(coef))
        contrast[i] += 1 / lengths[i]
        contrast[places[0]] -= 1 / lengths[places[0]]
        determined = np.linalg.norm(free.T @ contrast) <= 1e-6 * np.linalg.norm(contrast)
        out[moments.columns[i][1]] = float(contrast @ coef) if determined else None
    return out


def predict_with_range(moments: Moments, rows: DataFrame, level: float = 0.95, tolerance: float = 1e-9) -> DataFrame:
    """``rows`` with ``fitted`` and the ends ``low`` and ``high`` of its prediction interval.

    All three are null for a row that lacks a term, has a level that no fitted
    row has, or whose fitted value the fitted rows do not determine; the ends also
    if no fitted row is to spare.
    """
    lengths, coef, inverse, free = _solved(moments, tolerance)
    open_part = free @ free.T
    numbers = [term for term, value in moments.columns[1:] if value is None]
    categories = list(dict.fromkeys(term for term, value in moments.columns if value is not None))
    places = {c: {value: i for i, (term, value) in enumerate(moments.columns) if term == c} for c in categories}
    means, spare = moments.means, moments.rows - (len(coef) - free.shape[1])
    rss = max(float(moments.products[-1, -1] - coef @ (moments.products[:-1, -1] / lengths)), 0.0)
    width = t_quantile((1 + level) / 2, spare) * math.sqrt(rss / spare) if spare > 0 else math.nan

    def predict(*terms: pd.Series) -> pd.DataFrame:
        # A row has few columns that aren't zero: where they stand, and their values.
        found = [c.map(places[name]) for name, c in zip(categories, terms[len(numbers):])]
        known = np.all([c.notna() for c in terms] + [c.notna() for c in found], axis=0)
        at = np.array([np.full(len(known), i) for i in range(len(numbers) + 1)] + [c.fillna(0) for c in found], int).T
        values = np.ones(at.shape)
        for i in range(len(numbers)):
            values[:, i + 1] = terms[i].astype(float) - means[i]
        values /= lengths[at]
        form = lambda matrix: np.einsum("ri,rij,rj->r", values, matrix[at[:, :, None], at[:, None, :]], values)
        known &= form(open_part) <= 1e-12 * (values**2).sum(axis=1)
        fitted = np.where(known, (values * coef[at]).sum(axis=1) + means[-1], np.nan)
        beyond = width * np.sqrt(1 + form(inverse))
        return pd.DataFrame({"fitted": fitted, "low": fitted - beyond, "high": fitted + beyond})

    if not moments.rows:
        return rows.withColumns({c: F.lit(None).cast("double") for c in ("fitted", "low", "high")})
    result = F.pandas_udf(predict, "fitted double, low double, high double")(*[F.col(c) for c in [*numbers, *categories]])
    ends = [F.when(~F.isnan(F.col("_fit")[c]), F.col("_fit")[c]).alias(c) for c in ("fitted", "low", "high")]
    return rows.withColumn("_fit", result).select(*[F.col(c) for c in rows.columns], *ends)
