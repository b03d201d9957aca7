"""Closed-form Gaussian naive Bayes on DataFrames.

Fitting is one grouped aggregate of shifted sums per (group, class): counts,
sums and sums of squares of every feature, shifted by the overall mean for
numerical stability. Fits that leave one group out (cross-validation folds)
subtract that group's sums from the totals, so k folds cost one pass.
Scoring is a projection with the fitted means and variances as literals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.operators.clean import q


class GaussianNBModel:
    def __init__(self, classes: list[str], features: list[str], prior: dict, mean: dict, var: dict):
        self.classes, self.features = classes, features
        self.prior, self.mean, self.var = prior, mean, var

    def rows(self) -> list[tuple]:
        return [(k, f, self.prior[k], self.mean[k][f], self.var[k][f]) for k in self.classes for f in self.features]

    def log_joint(self, k: str) -> Column:
        terms = [F.lit(math.log(self.prior[k]))]
        for f in self.features:
            m, v = self.mean[k][f], self.var[k][f]
            x = q(f).cast("double")
            terms.append(F.lit(-0.5 * math.log(2 * math.pi * v)) - (x - F.lit(m)) * (x - F.lit(m)) / F.lit(2 * v))
        return sum(terms[1:], terms[0])

    def posterior_columns(self, df: DataFrame, prefix: str = "_lj_") -> DataFrame:
        """Add one posterior probability column per class (p_<class lower>), null if a feature is null."""
        present = [k for k in self.classes if self.prior.get(k)]
        out = df.withColumns({f"{prefix}{k}": self.log_joint(k) for k in present})
        mx = F.greatest(*[F.col(f"{prefix}{k}") for k in present]) if len(present) > 1 else F.col(f"{prefix}{present[0]}")
        out = out.withColumn("_lj_max", mx)
        denom = sum([F.exp(F.col(f"{prefix}{k}") - F.col("_lj_max")) for k in present], F.lit(0.0))
        out = out.withColumns({f"p_{k.lower()}": (F.exp(F.col(f"{prefix}{k}") - F.col("_lj_max")) / denom
                                                  if k in present else F.lit(0.0)) for k in self.classes})
        return out.drop("_lj_max", *[f"{prefix}{k}" for k in present])


def _sums(df: DataFrame, label: str, features: list[str], group: Column | None, shift: dict) -> list:
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        x = q(f).cast("double") - F.lit(shift[f])
        aggs += [F.sum(x).alias(f"s{i}"), F.sum(x * x).alias(f"ss{i}")]
    keys = [q(label).alias("_y")] + ([group.alias("_g")] if group is not None else [])
    return df.groupBy(*keys).agg(*aggs).collect()


def complete_rows(df: DataFrame, label: str, features: list[str]) -> DataFrame:
    cond = q(label).isNotNull()
    for f in features:
        cond = cond & q(f).isNotNull() & ~F.isnan(q(f))
    return df.where(cond)


def _model_from(tot: dict, classes: list[str], features: list[str], shift: dict, eps_factor: float) -> GaussianNBModel:
    n_all = sum(tot[k]["n"] for k in tot)
    prior, mean, var = {}, {}, {}
    # overall variance per feature for the smoothing term
    max_var = 0.0
    for i, f in enumerate(features):
        s = sum(tot[k]["s"][i] for k in tot)
        ss = sum(tot[k]["ss"][i] for k in tot)
        v = ss / n_all - (s / n_all) ** 2 if n_all else 0.0
        max_var = max(max_var, v)
    eps = eps_factor * max_var
    for k in classes:
        t = tot.get(k)
        if not t or t["n"] == 0:
            continue
        prior[k] = t["n"] / n_all
        mean[k], var[k] = {}, {}
        for i, f in enumerate(features):
            mu = t["s"][i] / t["n"]
            mean[k][f] = mu + shift[f]
            var[k][f] = max(t["ss"][i] / t["n"] - mu * mu, 0.0) + eps
    return GaussianNBModel([k for k in classes if k in prior], features, prior, mean, var)


def fit_gaussian_nb(train: DataFrame, label: str, features: list[str], classes: list[str],
                    eps_factor: float = 1e-9) -> GaussianNBModel:
    """Priors and per-class population means and variances (plus eps times the largest variance)."""
    rows = complete_rows(train, label, features)
    shift_row = rows.agg(*[F.avg(q(f).cast("double")).alias(f) for f in features]).first()
    shift = {f: shift_row[f] or 0.0 for f in features}
    tot = {}
    for r in _sums(rows, label, features, None, shift):
        tot[r["_y"]] = {"n": r["n"], "s": [r[f"s{i}"] for i in range(len(features))],
                        "ss": [r[f"ss{i}"] for i in range(len(features))]}
    return _model_from(tot, classes, features, shift, eps_factor)


def fit_leave_group_out(train: DataFrame, label: str, features: list[str], classes: list[str], group: Column,
                        eps_factor: float = 1e-9) -> dict:
    """One model per group value g, each fitted on the rows outside g, from one grouped aggregate."""
    rows = complete_rows(train, label, features)
    shift_row = rows.agg(*[F.avg(q(f).cast("double")).alias(f) for f in features]).first()
    shift = {f: shift_row[f] or 0.0 for f in features}
    per = {}
    for r in _sums(rows, label, features, group, shift):
        per[(r["_g"], r["_y"])] = {"n": r["n"], "s": [r[f"s{i}"] for i in range(len(features))],
                                   "ss": [r[f"ss{i}"] for i in range(len(features))]}
    groups = sorted({g for g, _ in per})
    models = {}
    nf = len(features)
    for g in groups:
        tot = {}
        for (gg, k), v in per.items():
            if gg == g:
                continue
            t = tot.setdefault(k, {"n": 0, "s": [0.0] * nf, "ss": [0.0] * nf})
            t["n"] += v["n"]
            t["s"] = [a + b for a, b in zip(t["s"], v["s"])]
            t["ss"] = [a + b for a, b in zip(t["ss"], v["ss"])]
        models[g] = _model_from(tot, classes, features, shift, eps_factor)
    return models


def posterior_by_group(df: DataFrame, models: dict, group: Column, classes: list[str]) -> DataFrame:
    """Posterior columns p_<class> where each row is scored by the model of its group.

    Parameters of every group's model are literal maps keyed by the group value,
    so one projection scores all groups (no per-group rescans).
    """
    groups = sorted(models)
    features = models[groups[0]].features

    def lit_map(fn):
        return F.create_map(*[x for g in groups for x in (F.lit(g), F.lit(float(fn(models[g]))))])

    def log_joint(k):
        prior = lit_map(lambda m: math.log(m.prior[k]) if m.prior.get(k) else float("-inf"))
        total = F.element_at(prior, group)
        for f in features:
            mean = lit_map(lambda m: m.mean[k][f] if k in m.mean else 0.0)
            var = lit_map(lambda m: m.var[k][f] if k in m.var else 1.0)
            x = q(f).cast("double")
            mu, v = F.element_at(mean, group), F.element_at(var, group)
            total = total - F.lit(0.5) * F.log(F.lit(2 * math.pi) * v) - (x - mu) * (x - mu) / (F.lit(2.0) * v)
        return total

    out = df.withColumns({f"_lj_{k}": log_joint(k) for k in classes})
    out = out.withColumn("_lj_max", F.greatest(*[F.col(f"_lj_{k}") for k in classes]))
    denom = sum([F.exp(F.col(f"_lj_{k}") - F.col("_lj_max")) for k in classes], F.lit(0.0))
    out = out.withColumn("_den", denom)
    out = out.withColumns({f"p_{k.lower()}": F.exp(F.col(f"_lj_{k}") - F.col("_lj_max")) / F.col("_den") for k in classes})
    return out.drop("_lj_max", "_den", *[f"_lj_{k}" for k in classes])
