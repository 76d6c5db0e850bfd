"""Grouped statistics, Pearson correlation and ordinary least squares.

Everything that grows with the data runs in Spark aggregates. The driver only
sees model-sized results: one row of moments, a p x p matrix, a few ranks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from millrace.operators.distributions import f_sf, t_quantile, t_two_sided_p
from millrace.operators.keys import RANGE, assign_keys, carry, in_ranges
from millrace.operators.normality import jarque_bera, omnibus

DEFAULT_QUANTILES = (0.25, 0.5, 0.75)


def _qname(q: float) -> str:
    return f"q{int(round(q * 100)):02d}"


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float] = DEFAULT_QUANTILES
) -> DataFrame:
    """Linearly interpolated quantiles per group, exact, without holding a group in memory.

    The quantile ``q`` of ``n`` ascending values is the order statistic at
    position ``1 + (n - 1) q``, interpolated between its neighbours (as pandas
    does). Equal values are counted first, so a value that fills most rows is one
    row from then on. Running counts over ranges of ``(keys, value)`` tell which
    positions each value holds. Returns one row per group with a column per
    quantile (``q25``, ``q50``, ...).
    """
    keys = list(keys)
    base = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    order = [*keys, "_v"]
    ranged = in_ranges(base.groupBy(*order).agg(F.count("*").alias("_n")), order)
    upto = Window.partitionBy(RANGE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    counted = carry(ranged.withColumn("_last", F.sum("_n").over(upto)), ranged, F.sum, "_n", "_before")
    counted = counted.withColumn("_last", F.col("_last") + F.coalesce("_before", F.lit(0)))
    groups = counted.groupBy(*keys).agg(F.sum("_n").alias("_size"), F.max("_last").alias("_end"))
    groups = groups.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], "_size", "_end")
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_key{i}"))
    placed = counted.join(groups, same)
    last = F.col("_last") - F.col("_end") + F.col("_size")  # position inside the group

    def at(position):
        return F.max(F.when((position <= last) & (position > last - F.col("_n")), F.col("_v")))

    picked = []
    for q in quantiles:
        position = F.lit(1.0) + (F.col("_size") - 1).cast("double") * F.lit(float(q))
        share = F.max(position - F.floor(position))
        low, high = at(F.floor(position)), at(F.ceil(position))
        picked.append((low + (high - low) * share).alias(_qname(q)))
    return placed.groupBy(*keys).agg(*picked)


def describe_groups(
    df: DataFrame, keys: Sequence[str], value: str, quantiles: Sequence[float] = DEFAULT_QUANTILES
) -> DataFrame:
    """Per group: count of non-null values, mean, sample std (null for one value),
    min, interpolated quartiles and max, like a pandas ``describe``."""
    keys = list(keys)
    v = F.col(value).cast("double")
    basic = df.groupBy(*keys).agg(
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    )
    qs = exact_quantiles(df, keys, value, quantiles)
    if not keys:
        return basic.crossJoin(qs)
    cond = [basic[k].eqNullSafe(qs[k]) for k in keys]
    out = basic.join(qs, cond, "left")
    return out.select(
        *[basic[k] for k in keys],
        "count",
        "mean",
        "std",
        "min",
        *[_qname(q) for q in quantiles],
        "max",
    )


def stack_stats(df: DataFrame, id_cols: Sequence[str], stats: Sequence[str],
                stat_col: str = "stat", value_col: str = "value") -> DataFrame:
    """Turn one column per statistic into one row per statistic."""
    pairs = F.array(
        *[F.struct(F.lit(s).alias(stat_col), F.col(s).cast("double").alias(value_col)) for s in stats]
    )
    return df.select(*id_cols, F.inline(pairs))


def _pairs_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per input row and unordered column pair (diagonal included):
    ``_i``, ``_j`` (column positions), ``_y`` and ``_x`` (their values).

    Grouping these by pair keeps the aggregate narrow (four small buffers per
    group) however many columns there are, instead of one very wide aggregate.
    """
    structs = [
        F.struct(
            F.lit(i).alias("_i"), F.lit(j).alias("_j"),
            F.col(cols[i]).cast("double").alias("_y"), F.col(cols[j]).cast("double").alias("_x"),
        )
        for i in range(len(cols))
        for j in range(i, len(cols))
    ]
    return df.select(F.inline(F.array(*structs)))


def corr_matrix(df: DataFrame, columns: Sequence[str], labels: dict | None = None) -> DataFrame:
    """Pearson correlation for every ordered pair of ``columns``, diagonal included.

    ``labels`` optionally renames columns in the output pairs.
    Each pair uses the rows where both values are present. ``r`` is null with
    fewer than two such rows or when either column is constant there. The
    co-moments are aggregated per pair in one pass; the result (one row per
    pair) is mirrored in Spark to give both orders.
    """
    cols = list(columns)
    names = F.array(*[F.lit((labels or {}).get(c, c)) for c in cols])
    m = _pairs_long(df, cols).groupBy("_i", "_j").agg(
        F.regr_count("_y", "_x").alias("n"),
        F.regr_sxy("_y", "_x").alias("sxy"),
        F.regr_sxx("_y", "_x").alias("sxx"),
        F.regr_syy("_y", "_x").alias("syy"),
    )
    k = len(cols)  # every pair has a row, also when no input row has both values
    pairs = df.sparkSession.range(k * k).select(
        F.floor(F.col("id") / k).cast("int").alias("_i"), (F.col("id") % k).cast("int").alias("_j")
    )
    m = pairs.filter("_i <= _j").join(m, ["_i", "_j"], "left")
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    raw = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    r = F.when(ok & (F.col("_i") == F.col("_j")), F.lit(1.0)).when(
        ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw))
    )
    a_name = F.element_at(names, F.col("_i") + 1)
    b_name = F.element_at(names, F.col("_j") + 1)
    upper = m.select(a_name.alias("col_a"), b_name.alias("col_b"), r.cast("double").alias("r"))
    lower = m.filter(F.col("_i") != F.col("_j")).select(
        b_name.alias("col_a"), a_name.alias("col_b"), r.cast("double").alias("r")
    )
    return upper.unionByName(lower)


def corr_with_levels(df: DataFrame, measures: Sequence[str], column: str, levels: Sequence[str],
                     labels: Sequence[str]) -> DataFrame:
    """:func:`corr_matrix` of ``measures`` and of an indicator, named in ``labels``, for each of ``levels``.

    One pass counts each level's rows and averages each measure within it, among the
    rows that have the measure; the indicators are never built.
    """
    own = [F.col(c).cast("double") for c in measures]
    per_level = df.groupBy(column).agg(
        F.count("*").alias("n"), *[F.count(c).alias(f"n{i}") for i, c in enumerate(own)],
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(own)],
    )
    found = {row[column]: row for row in per_level.collect()}
    spreads = df.agg(*[F.var_pop(c).alias(f"v{i}") for i, c in enumerate(own)]).first()

    def shares(count: str) -> tuple[np.ndarray, int]:
        total = sum(row[count] for row in found.values())
        return np.array([found[v][count] / total if v in found and total else 0.0 for v in levels]), total

    rows = []
    for i, name in enumerate(measures):
        share, total = shares(f"n{i}")
        mean = sum(row[f"n{i}"] * (row[f"m{i}"] or 0.0) for row in found.values()) / max(total, 1)
        inside = np.array([(found[v][f"m{i}"] if v in found else None) or 0.0 for v in levels])
        varies = total > 1 and (spreads[f"v{i}"] or 0.0) > 0
        for label, p, m in zip(labels, share, inside):
            r = (m - mean) * math.sqrt(p / (1 - p) / spreads[f"v{i}"]) if varies and 0 < p < 1 else None
            rows += [(name, label, r), (label, name, r)]
    share, _ = shares("n")
    odds = np.sqrt(share / np.where(share < 1, 1 - share, 1))
    both = np.where((share > 0) & (share < 1), odds, np.nan)
    table = -np.outer(both, both).clip(-1, 1)
    np.fill_diagonal(table, np.where(np.isnan(both), np.nan, 1.0))
    flat = pa.table({
        "col_a": [c for c, *_ in rows] + np.repeat(np.array(labels, object), len(labels)).tolist(),
        "col_b": [c for _, c, _ in rows] + list(labels) * len(labels),
        "r": pa.array(np.array([r for *_, r in rows] + table.ravel().tolist(), float), from_pandas=True),
    }, schema=pa.schema({"col_a": pa.string(), "col_b": pa.string(), "r": pa.float64()}))
    return corr_matrix(df, measures).unionByName(df.sparkSession.createDataFrame(flat))


# ---------------------------------------------------------------- least squares


@dataclass
class OlsResult:
    """A fitted least-squares model with an intercept (``const``)."""

    terms: list[str]
    estimate: list[float | None]
    std_error: list[float | None]
    t_value: list[float | None]
    p_value: list[float | None]
    ci_low: list[float | None]
    ci_high: list[float | None]
    n: int
    p: int
    ssr: float
    sst: float
    kept: list[str] = field(default_factory=list)
    coef: dict = field(default_factory=dict)
    gram: np.ndarray | None = None

    def fit_stats(self) -> dict:
        n, p, ssr, sst = self.n, self.p, self.ssr, self.sst
        df_model, df_resid = p - 1, n - p
        r2 = 1.0 - ssr / sst if sst > 0 else None
        adj = None if r2 is None or df_resid <= 0 else 1.0 - (n - 1) / (n - p) * (1.0 - r2)
        f_stat = f_p = None
        if r2 is not None and df_model > 0 and df_resid > 0 and r2 < 1.0:
            f_stat = (r2 / df_model) / ((1.0 - r2) / df_resid)
            f_p = f_sf(f_stat, df_model, df_resid)
        llf = aic = bic = None
        if n > 0 and ssr > 0:
            llf = -n / 2.0 * (math.log(2.0 * math.pi) + math.log(ssr / n) + 1.0)
            aic = 2.0 * p - 2.0 * llf
            bic = p * math.log(n) - 2.0 * llf
        return dict(
            n=n, df_model=df_model, df_resid=df_resid, r2=r2, adj_r2=adj, f_stat=f_stat,
            f_pvalue=f_p, log_likelihood=llf, aic=aic, bic=bic,
        )


@dataclass
class Moments:
    """Rows, means and sample covariances of some columns: all that a least-squares fit needs."""

    names: list[str]
    n: int
    means: np.ndarray
    cov: np.ndarray


def moments(df: DataFrame, names: Sequence[str]) -> Moments:
    """Moments of ``names`` over rows with no nulls in them."""
    data = df.select(*[F.col(c).cast("double").alias(c) for c in names]).dropna()
    rows = _pairs_long(data, names).groupBy("_i", "_j").agg(
        F.count("_y").alias("n"), F.avg("_y").alias("mean_y"), F.covar_samp("_y", "_x").alias("cov")
    ).collect()
    out = Moments(list(names), max((r.n for r in rows), default=0), np.zeros(len(names)), np.zeros((len(names),) * 2))
    for r in rows:
        if r._i == r._j:
            out.means[r._i] = r.mean_y
        out.cov[r._i, r._j] = out.cov[r._j, r._i] = 0.0 if r.cov is None or math.isnan(r.cov) else r.cov
    return out


def level_moments(df: DataFrame, measures: Sequence[str], column: str, levels: Sequence[str],
                  labels: Sequence[str]) -> Moments:
    """Moments of ``measures`` and of a 0/1 indicator, named in ``labels``, for each of ``levels`` of ``column``.

    The indicators are never built. A level's share of the rows, and the means of the
    measures within it, give its covariances, so the data shrink to one row per level.
    """
    data = df.select(column, *[F.col(c).cast("double").alias(c) for c in measures]).dropna(subset=list(measures))
    dense = moments(data, measures)
    per_level = data.groupBy(column).agg(F.count("*").alias("_n"), *[F.avg(c).alias(c) for c in measures])
    found = {r[column]: r for r in per_level.collect()}
    counts = np.array([found[v]["_n"] if v in found else 0 for v in levels], float)
    inside = np.array([[found[v][c] for c in measures] if v in found else dense.means for v in levels])
    k, shares = len(measures), counts / max(dense.n, 1)
    out = Moments([*measures, *labels], dense.n, np.append(dense.means, shares), np.zeros((k + len(levels),) * 2))
    if dense.n > 1:
        scale = dense.n / (dense.n - 1)
        out.cov[:k, :k] = dense.cov
        out.cov[k:, k:] = (np.diag(shares) - np.outer(shares, shares)) * scale
        if len(levels):
            out.cov[k:, :k] = (inside - dense.means) * shares[:, None] * scale
            out.cov[:k, k:] = out.cov[k:, :k].T
    return out


def ols(df: DataFrame, y: str, xs: Sequence[str], rel_tol: float = 1e-10) -> OlsResult:
    """Least squares of ``y`` on an intercept and ``xs`` over rows with no nulls (see :func:`fit_ols`)."""
    return fit_ols(moments(df, [*xs, y]), y, xs, rel_tol)


def fit_ols(m: Moments, y: str, xs: Sequence[str], rel_tol: float = 1e-10) -> OlsResult:
    """Least squares of ``y`` on an intercept and ``xs`` from their moments.

    A regressor that is constant, or an exact linear combination of the
    intercept and earlier regressors, is left out of the fit and reported with
    null statistics. Standard errors use ``s^2 (X'X)^-1`` with
    ``s^2 = SSR / (n - p)``; p-values and 95% intervals use Student t.
    """
    xs, n, k = list(xs), m.n, len(xs)
    order = [m.names.index(c) for c in [*xs, y]]
    means, cov = m.means[order], m.cov[np.ix_(order, order)]
    scp = cov * max(n - 1, 0)  # centred cross products
    kept: list[int] = []
    for j in range(k):
        sjj = scp[j, j]
        if sjj <= 0:
            continue
        if kept:
            a = scp[np.ix_(kept, kept)]
            b = scp[kept, j]
            resid = sjj - b @ np.linalg.solve(a, b)
        else:
            resid = sjj
        if resid > rel_tol * sjj:
            kept.append(j)
    p = len(kept) + 1
    syy = scp[k, k]
    if kept:
        sxx = scp[np.ix_(kept, kept)]
        sxy = scp[kept, k]
        inv = np.linalg.inv(sxx)
        beta = inv @ sxy
        ssr = max(float(syy - beta @ sxy), 0.0)
        intercept = means[k] - beta @ means[kept]
    else:
        inv = np.zeros((0, 0))
        beta = np.zeros(0)
        ssr = float(syy)
        intercept = means[k]
    df_resid = n - p
    s2 = ssr / df_resid if df_resid > 0 else float("nan")
    tq = t_quantile(0.975, df_resid) if df_resid > 0 else float("nan")

    def stats(est, var):
        se = math.sqrt(var) if var >= 0 and not math.isnan(var) else float("nan")
        if math.isnan(se):
            return est, None, None, None, None, None
        t = est / se if se > 0 else float("nan")
        pv = t_two_sided_p(t, df_resid) if not math.isnan(t) else None
        return est, se, (None if math.isnan(t) else t), pv, est - tq * se, est + tq * se

    rows = []
    xbar = means[kept] if kept else np.zeros(0)
    var0 = s2 * (1.0 / n + (xbar @ inv @ xbar if kept else 0.0)) if n > 0 else float("nan")
    rows.append(("const",) + (stats(float(intercept), var0) if n else (None,) * 6))
    coef = {"const": float(intercept)}
    pos = {j: i for i, j in enumerate(kept)}
    for j, name in enumerate(xs):
        if j in pos:
            i = pos[j]
            rows.append((name,) + stats(float(beta[i]), s2 * inv[i, i]))
            coef[name] = float(beta[i])
        else:
            rows.append((name, None, None, None, None, None, None))
    cols = list(zip(*rows))

    def clean(vals):
        return [None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v) for v in vals]

    # Uncentred Gram matrix of the fitted design (intercept first), for the condition number.
    fitted = kept
    g = np.zeros((p, p))
    g[0, 0] = n
    for a_i, a in enumerate(fitted, start=1):
        g[0, a_i] = g[a_i, 0] = n * means[a]
        for b_i, b in enumerate(fitted, start=1):
            g[a_i, b_i] = scp[a, b] + n * means[a] * means[b]
    return OlsResult(
        terms=list(cols[0]),
        estimate=clean(cols[1]),
        std_error=clean(cols[2]),
        t_value=clean(cols[3]),
        p_value=clean(cols[4]),
        ci_low=clean(cols[5]),
        ci_high=clean(cols[6]),
        n=n,
        p=p,
        ssr=ssr,
        sst=float(syy),
        kept=[xs[j] for j in kept],
        coef=coef,
        gram=g,
    )


OLS_SCHEMA = StructType(
    [
        StructField("term", StringType()),
        StructField("estimate", DoubleType()),
        StructField("std_error", DoubleType()),
        StructField("t_value", DoubleType()),
        StructField("p_value", DoubleType()),
        StructField("ci_low", DoubleType()),
        StructField("ci_high", DoubleType()),
    ]
)

FIT_SCHEMA = StructType(
    [
        StructField("n", LongType()),
        StructField("df_model", LongType()),
        StructField("df_resid", LongType()),
        StructField("r2", DoubleType()),
        StructField("adj_r2", DoubleType()),
        StructField("f_stat", DoubleType()),
        StructField("f_pvalue", DoubleType()),
        StructField("log_likelihood", DoubleType()),
        StructField("aic", DoubleType()),
        StructField("bic", DoubleType()),
    ]
)


def ols_coefficients_frame(spark: SparkSession, res: OlsResult, labels: dict | None = None) -> DataFrame:
    """One row per term; ``labels`` optionally renames terms."""
    terms = [(labels or {}).get(t, t) for t in res.terms]
    rows = list(zip(terms, res.estimate, res.std_error, res.t_value, res.p_value, res.ci_low, res.ci_high))
    return spark.createDataFrame(rows, OLS_SCHEMA)


def ols_fit_frame(spark: SparkSession, res: OlsResult) -> DataFrame:
    s = res.fit_stats()
    return spark.createDataFrame([tuple(s[f.name] for f in FIT_SCHEMA.fields)], FIT_SCHEMA)


def ols_diagnostics(df: DataFrame, res: OlsResult, y: str, order_by: Sequence[str]) -> dict:
    """Residual skew, kurtosis, omnibus and Jarque-Bera tests, Durbin-Watson
    (residuals in ``order_by`` order) and the condition number of the design."""
    fitted = F.lit(res.coef["const"])
    for name in res.kept:
        fitted = fitted + F.lit(res.coef[name]) * F.col(name).cast("double")
    cols = list(dict.fromkeys([*order_by, y, *res.kept]))
    data = df.select(*cols).dropna(subset=[y, *res.kept])
    resid = data.select(*order_by, (F.col(y).cast("double") - fitted).alias("_e"))
    m = resid.agg(
        F.count("_e").alias("n"),
        F.skewness("_e").alias("skew"),
        F.kurtosis("_e").alias("kurt"),
        F.sum(F.col("_e") * F.col("_e")).alias("ss"),
    ).first()
    n = int(m["n"])
    skew, excess = m["skew"], m["kurt"]
    ranked = assign_keys(resid, "_t", list(order_by))
    prev = ranked.select((F.col("_t") + 1).alias("_t"), F.col("_e").alias("_prev"))
    ssd = ranked.join(prev, "_t").agg(F.sum((F.col("_e") - F.col("_prev")) ** 2)).first()[0]
    dw = None if not m["ss"] else (ssd or 0.0) / m["ss"]
    shaped = skew is not None and excess is not None
    joint, joint_p = omnibus(skew, excess, n) if shaped and n >= 8 else (None, None)
    jb, jb_p = jarque_bera(skew, excess, n) if shaped else (None, None)
    eig = np.linalg.eigvalsh(res.gram) if res.gram is not None and res.gram.size else np.array([])
    cond = float(math.sqrt(eig.max() / eig.min())) if eig.size and eig.min() > 0 else None
    return dict(
        n=n, skew=skew, kurtosis=excess + 3.0 if shaped else None, omnibus=joint, omnibus_pvalue=joint_p,
        jarque_bera=jb, jarque_bera_pvalue=jb_p, durbin_watson=dw, condition_number=cond,
    )


__all__ = [
    "OlsResult",
    "corr_matrix",
    "describe_groups",
    "exact_quantiles",
    "ols",
    "ols_coefficients_frame",
    "ols_diagnostics",
    "ols_fit_frame",
    "stack_stats",
]

