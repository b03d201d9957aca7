"""Categorical encoders fitted on a training table.

Fitted state is a small lookup DataFrame (level -> code, share or encoding)
computed by one aggregate over the training rows. A lookup of at most
`MAP_LIMIT` entries (counted) is applied as a literal map inside one
projection; a larger one is joined to the scored rows. Out-of-fold encoders aggregate by (level, fold) once
and obtain each row's out-of-fold statistic by subtracting its own fold's
share from the level total, so no fold is rescanned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.operators.clean import q


def _levels_long(df: DataFrame, cols: list[str], extra: list | None = None) -> DataFrame:
    items = [F.struct(F.lit(c).alias("column_name"), q(c).cast("string").alias("level"), *(extra or [])) for c in cols]
    return df.select(F.explode(F.array(*items)).alias("x")).select("x.*")


def fit_label_codes(train: DataFrame, cols: list[str]) -> DataFrame:
    """Lookup (column_name, level, code): 0-based position in binary string order of the non-null levels."""
    levels = _levels_long(train, cols).where(F.col("level").isNotNull()).distinct()
    code = F.row_number().over(Window.partitionBy("column_name").orderBy(F.col("level").asc())) - 1
    return levels.select("column_name", "level", code.cast("int").alias("code"))


# Lookups up to this many entries are applied as literal maps inside one projection;
# larger ones are joined (AQE then picks broadcast or shuffle by measured size).
MAP_LIMIT = 20_000


def literal_map(pairs: dict) -> Column:
    return F.create_map(*[x for k, v in pairs.items() for x in (F.lit(k), F.lit(v))])


def apply_lookup(df: DataFrame, lookup: DataFrame, cols: list[str], value_col: str, default=None,
                 out_type: str | None = None, suffix: str = "") -> DataFrame:
    """Replace (or add with `suffix`) each column by its looked-up value; misses get `default`."""
    small = lookup.where(F.col("column_name").isin(*cols)).select("column_name", "level", value_col)
    rows = small.limit(MAP_LIMIT + 1).collect()
    if len(rows) <= MAP_LIMIT:
        by_col: dict[str, dict] = {c: {} for c in cols}
        for r in rows:
            if r["level"] is not None:
                by_col[r["column_name"]][r["level"]] = r[value_col]
        exprs = {}
        for c in cols:
            m = by_col[c]
            val = F.try_element_at(literal_map(m), q(c).cast("string")) if m else F.lit(None)
            if default is not None:
                val = F.coalesce(val, F.lit(default))
            exprs[c + suffix] = val.cast(out_type) if out_type else val
        return df.withColumns(exprs)
    out = df
    for c in cols:
        lk = small.where(F.col("column_name") == c).select(F.col("level").alias(f"_lv_{c}"),
                                                           F.col(value_col).alias(f"_val_{c}"))
        val = F.col(f"_val_{c}") if default is None else F.coalesce(F.col(f"_val_{c}"), F.lit(default))
        if out_type:
            val = val.cast(out_type)
        out = (out.join(lk, q(c).cast("string") == F.col(f"_lv_{c}"), "left")
                  .withColumn(c + suffix, val).drop(f"_lv_{c}", f"_val_{c}"))
    return out


def fit_level_counts(train: DataFrame, cols: list[str]) -> dict[str, dict[str, int]]:
    """{column: {level: rows}} over non-null levels, from one aggregate (modes and vocabularies)."""
    rows = _levels_long(train, cols).where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("n")).collect()
    out: dict[str, dict[str, int]] = {c: {} for c in cols}
    for r in rows:
        out[r["column_name"]][r["level"]] = r["n"]
    return out


def mode_of(counts: dict[str, int]) -> str | None:
    """Most frequent level; ties take the smallest in binary string order."""
    if not counts:
        return None
    return min(counts, key=lambda lv: (-counts[lv], lv.encode("utf-8")))


def fit_vocabulary(train: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null levels per column (the fitted state of a one-hot encoder)."""
    rows = _levels_long(train, cols).where(F.col("level").isNotNull()).distinct().collect()
    vocab: dict[str, list[str]] = {c: [] for c in cols}
    for r in rows:
        vocab[r["column_name"]].append(r["level"])
    return {c: sorted(v) for c, v in vocab.items()}


def one_hot_long(df: DataFrame, key: str, vocab: dict[str, list[str]], sep: str = "_") -> DataFrame:
    """Long form (key, indicator, value): one row per vocabulary level; unseen or null gives 0."""
    items = [F.struct(F.lit(f"{c}{sep}{lv}").alias("indicator"),
                      F.coalesce((q(c).cast("string") == F.lit(lv)).cast("int"), F.lit(0)).alias("value"))
             for c, levels in vocab.items() for lv in levels]
    return df.select(q(key), F.explode(F.array(*items)).alias("x")).select(key, "x.indicator", "x.value")


def one_hot_wide(df: DataFrame, vocab: dict[str, list[str]], sep: str = "_", drop_source: bool = True) -> DataFrame:
    """Indicator columns (double) named column + sep + level."""
    out = df.select("*", *[F.coalesce((q(c).cast("string") == F.lit(lv)).cast("double"), F.lit(0.0)).alias(f"{c}{sep}{lv}")
                           for c, levels in vocab.items() for lv in levels])
    return out.drop(*vocab.keys()) if drop_source else out


def fit_frequencies(train: DataFrame, cols: list[str], non_null_share: bool = False) -> DataFrame:
    """Lookup (column_name, level, n, share): share of all rows (or of non-null rows) per level."""
    long = _levels_long(train, cols)
    counts = long.where(F.col("level").isNotNull()).groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"))
    if non_null_share:
        denom = F.sum("n").over(Window.partitionBy("column_name"))
        return counts.select("column_name", "level", "n", (F.col("n") / denom).alias("share"))
    total = train.count()
    return counts.select("column_name", "level", "n", (F.col("n") / F.lit(float(total))).alias("share"))


def rare_levels(train: DataFrame, cols: list[str], tol: float = 0.01, n_categories: int = 10) -> DataFrame:
    """Per (column, level): n, share of non-null rows, kept, encoded ('Rare' for rare levels).

    Only columns with more than `n_categories` levels can have rare levels.
    """
    freq = fit_frequencies(train, cols, non_null_share=True)
    n_levels = F.count(F.lit(1)).over(Window.partitionBy("column_name"))
    out = freq.withColumn("_nl", n_levels)
    rare = (F.col("_nl") > n_categories) & (F.col("share") < tol)
    return out.select("column_name", "level", F.col("n").cast("bigint"), "share", (~rare).alias("kept"),
                      F.when(rare, F.lit("Rare")).otherwise(F.col("level")).alias("encoded"))


def fit_target_smoothing(train: DataFrame, cols: list[str], label: str, min_samples: float = 20.0,
                         smoothing: float = 10.0) -> tuple[DataFrame, float]:
    """Lookup (column_name, level, encoding) with w = sigmoid((n - min_samples) / smoothing), and the prior."""
    prior = train.agg(F.avg(q(label).cast("double"))).first()[0]
    long = _levels_long(train, cols, [q(label).cast("double").alias("y")]).where(F.col("level").isNotNull())
    stats = long.groupBy("column_name", "level").agg(F.count(F.lit(1)).alias("n"), F.avg("y").alias("m"))
    w = 1.0 / (1.0 + F.exp(-(F.col("n") - F.lit(min_samples)) / F.lit(smoothing)))
    return stats.select("column_name", "level", (w * F.col("m") + (1 - w) * F.lit(prior)).alias("encoding")), prior


def oof_mean_encode(train: DataFrame, col: str, label: str, fold: str, out_col: str) -> DataFrame:
    """Each training row gets the mean label of its level over the other folds.

    A level absent from the other folds falls back to the mean over all rows of
    the other folds. Statistics are summed per (level, fold) once; a row's value
    is (level total - own fold) / (level count - own fold count), so its own
    label never enters its own encoding.
    """
    y = q(label).cast("double")
    lvl = q(col).cast("string")
    per = train.groupBy(lvl.alias("_lvl"), F.col(fold).alias("_f")).agg(F.count(F.lit(1)).alias("_n"), F.sum(y).alias("_s"))
    lvl_tot = Window.partitionBy("_lvl")
    per = per.select("_lvl", "_f", (F.sum("_n").over(lvl_tot) - F.col("_n")).alias("_on"),
                     (F.sum("_s").over(lvl_tot) - F.col("_s")).alias("_os"))
    folds = train.groupBy(F.col(fold).alias("_f")).agg(F.count(F.lit(1)).alias("_fn"), F.sum(y).alias("_fs"))
    tot = train.agg(F.count(F.lit(1)).alias("N"), F.sum(y).alias("S")).first()
    fallback = folds.select("_f", F.try_divide(F.lit(float(tot["S"] or 0)) - F.col("_fs"),
                                               F.lit(float(tot["N"])) - F.col("_fn")).alias("_fb"))
    joined = (train.join(per.where(F.col("_lvl").isNotNull()), (lvl == F.col("_lvl")) & (F.col(fold) == F.col("_f")), "left")
                   .drop("_lvl", "_f")
                   .join(fallback, F.col(fold) == F.col("_f"), "left").drop("_f"))
    enc = F.when(F.col("_on") > 0, F.col("_os") / F.col("_on")).otherwise(F.col("_fb"))
    return joined.withColumn(out_col, enc).drop("_on", "_os", "_fb")


def fit_level_means(train: DataFrame, col: str, label: str) -> tuple[DataFrame, float]:
    """Lookup (column_name, level, mean) over all training rows, and the overall mean."""
    prior = train.agg(F.avg(q(label).cast("double"))).first()[0]
    stats = (train.where(q(col).isNotNull()).groupBy(q(col).cast("string").alias("level"))
                  .agg(F.avg(q(label).cast("double")).alias("mean"))
                  .select(F.lit(col).alias("column_name"), "level", "mean"))
    return stats, prior


def oof_class_shares(train: DataFrame, cols: list[str], label: str, classes: list[str], fold: str,
                     key: str) -> DataFrame:
    """Out-of-fold share of each class per level, long form (key, column_name, class, value).

    Shares are counted per (column, level, fold) in one aggregate; a level
    absent outside the row's fold takes the class shares of all rows outside it.
    """
    long = train.select(q(key).alias(key), F.col(fold).alias("_f"), q(label).alias("_y"),
                        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("string").alias("level"))
                                            for c in cols])).alias("x")).select(key, "_f", "_y", "x.*")
    cls_counts = [F.count_if(F.col("_y") == F.lit(k)).alias(f"_k{i}") for i, k in enumerate(classes)]
    per = long.groupBy("column_name", "level", "_f").agg(F.count(F.lit(1)).alias("_n"), *cls_counts)
    lvl = Window.partitionBy("column_name", "level")
    per = per.select("column_name", "level", "_f", (F.sum("_n").over(lvl) - F.col("_n")).alias("_on"),
                     *[(F.sum(f"_k{i}").over(lvl) - F.col(f"_k{i}")).alias(f"_ok{i}") for i in range(len(classes))])
    fold_counts = train.groupBy(F.col(fold).alias("_f")).agg(
        F.count(F.lit(1)).alias("_fn"), *[F.count_if(q(label) == F.lit(k)).alias(f"_fk{i}") for i, k in enumerate(classes)])
    tot = train.agg(F.count(F.lit(1)).alias("N"),
                    *[F.count_if(q(label) == F.lit(k)).alias(f"K{i}") for i, k in enumerate(classes)]).first()
    fb = fold_counts.select("_f", *[F.try_divide(F.lit(float(tot[f"K{i}"])) - F.col(f"_fk{i}"),
                                                 F.lit(float(tot["N"])) - F.col("_fn")).alias(f"_fb{i}")
                                    for i in range(len(classes))])
    joined = (long.join(per.where(F.col("level").isNotNull()), ["column_name", "level", "_f"], "left")
                  .join(fb, "_f", "left"))
    vals = [F.struct(F.lit(k).alias("class"),
                     F.when(F.col("_on") > 0, F.col(f"_ok{i}") / F.col("_on")).otherwise(F.col(f"_fb{i}")).alias("value"))
            for i, k in enumerate(classes)]
    return joined.select(key, "column_name", F.explode(F.array(*vals)).alias("v")).select(key, "column_name", "v.*")


def full_class_shares(train: DataFrame, cols: list[str], label: str, classes: list[str]) -> tuple[DataFrame, dict]:
    """Lookup (column_name, level, class, value) over all training rows, and the overall class shares."""
    long = _levels_long(train, cols, [q(label).alias("_y")]).where(F.col("level").isNotNull())
    per = long.groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col("_y") == F.lit(k)).alias(f"_k{i}") for i, k in enumerate(classes)])
    vals = [F.struct(F.lit(k).alias("class"), (F.col(f"_k{i}") / F.col("_n")).alias("value")) for i, k in enumerate(classes)]
    lookup = per.select("column_name", "level", F.explode(F.array(*vals)).alias("v")).select("column_name", "level", "v.*")
    tot = train.agg(F.count(F.lit(1)).alias("N"),
                    *[F.count_if(q(label) == F.lit(k)).alias(f"K{i}") for i, k in enumerate(classes)]).first()
    prior = {k: (tot[f"K{i}"] / tot["N"]) if tot["N"] else None for i, k in enumerate(classes)}
    return lookup, prior
