"""Scalar and derived features, bins, scalers and power transforms.

Stateless features are column expressions kept inside whole-stage codegen.
Fitted transforms (bins, flags, scalers, Yeo-Johnson) learn a few literals per
column on the training table in one aggregate and apply them as expressions,
so the test table never influences the fitted values.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.functions.quantiles import fit_quantiles
from tabforge.operators.clean import q


def safe_ratio(a: Column, b: Column, offset: float = 0.0) -> Column:
    """a / (b + offset); a zero divisor, infinite or missing result gives 0."""
    r = F.try_divide(a.cast("double"), b.cast("double") + F.lit(offset))
    return F.when(r.isNull() | F.isnan(r) | (F.abs(r) == F.lit(float("inf"))), F.lit(0.0)).otherwise(r)


def log1p_clipped(c: Column) -> Column:
    """ln(1 + max(c, 0)); null stays null."""
    return F.log1p(F.when(c < 0, F.lit(0.0)).otherwise(c.cast("double")))


def cross(a: Column, b: Column, sep: str = "__", null_text: str = "nan") -> Column:
    """String cross a || sep || b with a null part written as `null_text`."""
    return F.concat(F.coalesce(a.cast("string"), F.lit(null_text)), F.lit(sep), F.coalesce(b.cast("string"), F.lit(null_text)))


def threshold_flag(c: Column, op: str, cut: float) -> Column:
    """0/1 flag of `c op cut`; a null value gives 0."""
    ops = {">=": c >= F.lit(cut), "<=": c <= F.lit(cut), ">": c > F.lit(cut), "<": c < F.lit(cut)}
    return F.coalesce(ops[op].cast("int"), F.lit(0))


def fixed_bins(c: Column, edges: list[float]) -> tuple[Column, Column, Column]:
    """Right-closed bins (lo, hi] numbered from 0; the lowest edge itself and out-of-range values give null.

    Returns (bin, lo, hi).
    """
    x = c.cast("double")
    b = None
    for i in range(len(edges) - 1):
        cond = (x > F.lit(float(edges[i]))) & (x <= F.lit(float(edges[i + 1])))
        b = F.when(cond, F.lit(i)) if b is None else b.when(cond, F.lit(i))
    b = b.cast("int")
    lo = F.element_at(F.array(*[F.lit(float(e)) for e in edges[:-1]]), b + 1)
    hi = F.element_at(F.array(*[F.lit(float(e)) for e in edges[1:]]), b + 1)
    return b, F.when(b.isNotNull(), lo), F.when(b.isNotNull(), hi)


def fit_quantile_edges(train: DataFrame, cols: list[str], q_bins: int = 5) -> dict[str, list[float]]:
    """Equal-frequency edges (interpolated percentiles 0, 1/q, ..., 1), duplicates dropped."""
    probs = [i / q_bins for i in range(q_bins + 1)]
    fitted = fit_quantiles(train, cols, probs)
    edges = {}
    for c in cols:
        vals = [fitted[c].get(round(p, 12)) for p in probs]
        vals = [v for v in vals if v is not None]
        edges[c] = sorted(set(vals))
    return edges


def quantile_code(c: Column, edges: list[float]) -> Column:
    """Number of inner edges strictly below the value (open outer bins); null stays null."""
    inner = edges[1:-1]
    if not inner:
        return F.when(c.isNotNull(), F.lit(0))
    return F.when(c.isNotNull(), sum([F.when(c.cast("double") > F.lit(float(e)), 1).otherwise(0) for e in inner],
                                      F.lit(0))).cast("int")


def polynomial_items(cols: list[str], degree: int = 2) -> list[tuple[str, Column]]:
    """Originals, squares and pair products (degree 2, no bias) named 'a', 'a^2' and 'a b'."""
    v = {c: F.coalesce(q(c).cast("double"), F.lit(0.0)) for c in cols}
    items = [(c, v[c]) for c in cols] + [(f"{c}^2", v[c] * v[c]) for c in cols]
    items += [(f"{a} {b}", v[a] * v[b]) for a, b in combinations(cols, 2)]
    return items


def interaction_items(cols: list[str], degree: int = 3, sep: str = " x ") -> list[tuple[str, Column]]:
    """Products of 1..degree distinct columns, nulls read as 0, in column order."""
    v = {c: F.coalesce(q(c).cast("double"), F.lit(0.0)) for c in cols}
    items = []
    for d in range(1, degree + 1):
        for combo in combinations(cols, d):
            prod = v[combo[0]]
            for c in combo[1:]:
                prod = prod * v[c]
            items.append((sep.join(combo), prod))
    return items


def to_long(df: DataFrame, key: str, items: list[tuple[str, Column]], name: str = "feature",
            value: str = "value") -> DataFrame:
    """(key, feature, value) rows from named expressions, one explode in one projection."""
    arr = F.array(*[F.struct(F.lit(n).alias(name), e.cast("double").alias(value)) for n, e in items])
    return df.select(q(key), F.explode(arr).alias("_x")).select(key, f"_x.{name}", f"_x.{value}")


def fit_moments(train: DataFrame, cols: list[str]) -> dict[str, dict[str, float]]:
    """Mean, population std, min and max of each column's non-null values, one aggregate."""
    aggs = []
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    r = train.agg(*aggs).first()
    return {c: {"mean": r[f"m{i}"], "std": r[f"s{i}"], "min": r[f"lo{i}"], "max": r[f"hi{i}"]} for i, c in enumerate(cols)}


def fit_sums(train: DataFrame, cols: list[str]) -> dict[str, dict]:
    """Rows, non-null count, mean and population variance of each column (one aggregate)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.var_pop(x).alias(f"v{i}")]
    r = train.agg(*aggs).first()
    return {c: {"rows": r["_rows"], "n": r[f"n{i}"], "mean": r[f"m{i}"], "var": r[f"v{i}"]} for i, c in enumerate(cols)}


def imputed_moments(s: dict, fill: float | None) -> dict:
    """Mean and population std after filling the missing cells of a column with `fill`.

    Combines the non-null group (n, mean, var) with the filled group (rows - n
    copies of `fill`, variance 0) by the parallel-variance formula.
    """
    n, rows = s["n"] or 0, s["rows"] or 0
    k = rows - n if fill is not None else 0
    if n == 0:
        return {"mean": fill, "std": 0.0 if fill is not None else None}
    mean_a, var_a = s["mean"], s["var"] or 0.0
    total = n + k
    mean = (n * mean_a + k * (fill or 0.0)) / total
    m2 = var_a * n + (n * k / total) * ((fill or 0.0) - mean_a) ** 2 if k else var_a * n
    return {"mean": mean, "std": math.sqrt(max(m2 / total, 0.0))}


def standardize(c: Column, mean: float, std: float) -> Column:
    """(x - mean) / std with a zero (or undefined) std dividing by 1."""
    s = std if std not in (None, 0.0) and not math.isnan(std) else 1.0
    return (c.cast("double") - F.lit(mean)) / F.lit(s)


def minmax(c: Column, lo: float, hi: float) -> Column:
    """(x - min) / (max - min), 0 when max = min; no clipping."""
    if lo is None or hi is None or hi == lo:
        return F.when(c.isNotNull(), F.lit(0.0))
    return (c.cast("double") - F.lit(lo)) / F.lit(hi - lo)


def yeo_johnson_expr(x: Column, lam: float) -> Column:
    """Yeo-Johnson transform of x for a fixed lambda."""
    x = x.cast("double")
    if abs(lam) < 1e-12:
        pos = F.log1p(x)
    else:
        pos = (F.pow(x + 1.0, F.lit(lam)) - 1.0) / F.lit(lam)
    if abs(lam - 2.0) < 1e-12:
        neg = -F.log1p(-x)
    else:
        neg = -(F.pow(-x + 1.0, F.lit(2.0 - lam)) - 1.0) / F.lit(2.0 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


def yeo_johnson_column(x: Column, lam: Column) -> Column:
    """Yeo-Johnson transform with lambda given as a column (one compiled expression for any lambda)."""
    x = x.cast("double")
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1.0, lam) - 1.0) / lam)
    neg = F.when(F.abs(lam - 2.0) < 1e-12, -F.log1p(-x)).otherwise(-(F.pow(-x + 1.0, F.lit(2.0) - lam) - 1.0) / (F.lit(2.0) - lam))
    return F.when(x >= 0, pos).otherwise(neg)


def fit_yeo_johnson(train: DataFrame, cols: list[str], lo: float = -5.0, hi: float = 5.0, points: int = 21,
                    rounds: int = 4) -> dict[str, float]:
    """Maximum-likelihood lambda per column by successively finer grids.

    Each round is one grouped aggregate: every row is paired with each
    (column, candidate lambda) of the round's grids by an explode, and the
    population variance of the transformed values is aggregated per pair
    (partial aggregation keeps the shuffle at one row per pair and task).
    The log-likelihood is -n/2 ln(var) + (lambda - 1) * sum(sign(x) ln(|x| + 1));
    each round narrows every column's range to one grid step around its best
    candidate.
    """
    base = train.agg(*[F.count(q(c)).alias(f"n{i}") for i, c in enumerate(cols)],
                     *[F.sum(F.signum(q(c).cast("double")) * F.log1p(F.abs(q(c).cast("double")))).alias(f"j{i}")
                       for i, c in enumerate(cols)]).first()
    ranges = {c: (lo, hi) for c in cols}
    best = {c: 1.0 for c in cols}
    values = F.array(*[q(c).cast("double") for c in cols])
    for _ in range(rounds):
        grids = {c: [ranges[c][0] + (ranges[c][1] - ranges[c][0]) * k / (points - 1) for k in range(points)] for c in cols}
        pairs = F.array(*[F.struct(F.lit(i).alias("ci"), F.lit(float(lam)).alias("lam"))
                          for i, c in enumerate(cols) for lam in grids[c]])
        long = train.select(values.alias("_xs"), F.explode(pairs).alias("_p")).select(
            F.col("_p.ci").alias("ci"), F.col("_p.lam").alias("lam"), F.element_at("_xs", F.col("_p.ci") + 1).alias("x"))
        rows = long.where(F.col("x").isNotNull()).groupBy("ci", "lam").agg(
            F.var_pop(yeo_johnson_column(F.col("x"), F.col("lam"))).alias("v")).collect()
        scored: dict[int, list] = {}
        for r in rows:
            v = r["v"]
            if v is None or not (v > 0) or math.isinf(v):
                continue
            i = r["ci"]
            n, jac = base[f"n{i}"], base[f"j{i}"] or 0.0
            scored.setdefault(i, []).append((-n / 2.0 * math.log(v) + (r["lam"] - 1.0) * jac, -r["lam"], r["lam"]))
        for i, c in enumerate(cols):
            if i not in scored:
                continue
            lam_best = max(scored[i])[2]
            best[c] = lam_best
            step = (ranges[c][1] - ranges[c][0]) / (points - 1)
            ranges[c] = (max(lo, lam_best - step), min(hi, lam_best + step))
    return best
