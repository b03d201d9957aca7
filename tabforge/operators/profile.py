"""Profiling aggregates: shapes, missing values, class balance and associations.

All are hash aggregates with partial (map-side) and final stages; results are
small long-format tables. Quantiles come from the distributed exact helper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.quantiles import exact_quantiles, long_values
from tabforge.operators.clean import q


def _struct_rows(items: list, fields) -> "F.Column":
    return F.explode(F.array(*[F.struct(*[v.alias(n) for n, v in zip(fields, it)]) for it in items]))


def column_overview(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type, row count, missing count and share, distinct non-null count."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, f in enumerate(fields):
        c = q(f.name)
        miss = c.isNull() | F.isnan(c) if f.dataType.simpleString() in ("double", "float") else c.isNull()
        aggs += [F.count_if(miss).alias(f"m{i}"), F.count_distinct(c).alias(f"d{i}")]
    wide = df.agg(*aggs)
    items = [(F.lit(i + 1), F.lit(f.name), F.lit(f.dataType.simpleString()), F.col("_n"), F.col(f"m{i}"), F.col(f"d{i}"))
             for i, f in enumerate(fields)]
    names = ["position", "column_name", "data_type", "n_rows", "n_missing", "n_distinct"]
    long = wide.select(_struct_rows(items, names).alias("x")).select("x.*")
    return long.select(F.col("position").cast("int"), "column_name", "data_type", F.col("n_rows").cast("bigint"),
                       F.col("n_missing").cast("bigint"),
                       F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows")).alias("missing_share"),
                       F.col("n_distinct").cast("bigint"))


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column; a column without values has count 0."""
    long = long_values(df, cols).withColumn("value", F.nanvl("value", F.lit(None).cast("double")))
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75])
    wide = qs.groupBy("column_name").pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q"))
    wide = wide.toDF("column_name", "q25", "median", "q75")
    return moments.join(wide, "column_name", "left").select(
        "column_name", F.col("count").cast("bigint"), "mean", "std", "min", "q25", "median", "q75", "max")


def token_summary(df: DataFrame, cols: list[str], token: str) -> DataFrame:
    """Count and share of cells exactly equal to `token`, per column."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(q(c) == F.lit(token)).alias(f"t{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    items = [(F.lit(c), F.col(f"t{i}").cast("bigint")) for i, c in enumerate(cols)]
    long = wide.select(_struct_rows(items, ["column_name", "n_token"]).alias("x"), "_n").select("x.*", "_n")
    return long.select("column_name", "n_token", F.try_divide(F.col("n_token").cast("double"), F.col("_n")).alias("share"))


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct value (null included), share of all rows and rank by count (ties: value)."""
    counts = df.groupBy(q(col).alias(col)).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy())
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col(col).asc_nulls_first()))
    return counts.select(col, F.col("n").cast("bigint"), (F.col("n") / total).alias("share"), rank.cast("int").alias("rank"))


def class_means(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """Mean of each column per class, the overall mean and their ratio, in long form."""
    long = long_values(df.where(q(label).isNotNull()), cols, [label])
    by_class = long.groupBy("column_name", label).agg(F.avg("value").alias("mean"))
    overall = long_values(df, cols).groupBy("column_name").agg(F.avg("value").alias("overall_mean"))
    return by_class.join(overall, "column_name", "left").select(
        "column_name", label, "mean", "overall_mean",
        F.when(F.col("overall_mean") != 0, F.col("mean") / F.col("overall_mean")).alias("ratio"))


def target_rate_by(df: DataFrame, col: str, label: str, order: list[str] | None = None) -> DataFrame:
    """Positive rate per level; `order` gives each level its 1-based position (null when absent)."""
    out = df.groupBy(q(col).alias(col)).agg(F.count(F.lit(1)).alias("n"), F.sum(q(label)).alias("n_accepted"))
    pos = F.array_position(F.array(*[F.lit(v) for v in (order or [])]), F.col(col))
    return out.select(col, F.when(pos > 0, pos).cast("int").alias("month_order"), F.col("n").cast("bigint"),
                      F.col("n_accepted").cast("bigint"), (F.col("n_accepted") / F.col("n")).alias("rate"))


def crosstab_share(df: DataFrame, row: str, label: str, classes: list[str]) -> DataFrame:
    """Row-normalised class mix per level of `row`; absent cells are 0."""
    agg = df.groupBy(q(row).alias(row)).agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(q(label) == F.lit(c)).alias(f"_c{i}") for i, c in enumerate(classes)])
    return agg.select(row, F.col("n").cast("bigint"),
                      *[(F.col(f"_c{i}") / F.col("n")).alias(c) for i, c in enumerate(classes)])


def target_correlation(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """Pearson correlation of each column with the label over rows where both are present.

    Computed from population moments so a constant side gives null rather than NaN.
    """
    aggs = []
    y = q(label).cast("double")
    for i, c in enumerate(cols):
        x = q(c).cast("double")
        both = x.isNotNull() & y.isNotNull()
        xv, yv = F.when(both, x), F.when(both, y)
        aggs += [F.var_pop(xv).alias(f"vx{i}"), F.var_pop(yv).alias(f"vy{i}"), F.covar_pop(xv, yv).alias(f"cv{i}")]
    wide = df.agg(*aggs)
    items = [(F.lit(c), F.when((F.col(f"vx{i}") > 0) & (F.col(f"vy{i}") > 0),
                               F.col(f"cv{i}") / F.sqrt(F.col(f"vx{i}") * F.col(f"vy{i}"))))
             for i, c in enumerate(cols)]
    long = wide.select(_struct_rows(items, ["column_name", "corr"]).alias("x")).select("x.*")
    rank = F.row_number().over(Window.orderBy(F.abs("corr").desc_nulls_last(), F.col("column_name").asc()))
    return long.select("column_name", "corr", rank.cast("int").alias("abs_rank"))


def class_histogram(df: DataFrame, col: str, label: str, bins: int = 40) -> DataFrame:
    """Shared equal-width bins over the non-null values, density normalised per class."""
    spark = df.sparkSession
    rows = df.where(q(col).isNotNull()).select(q(col).cast("double").alias("x"), q(label).alias(label))
    mm = rows.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = mm["lo"], mm["hi"]
    if lo is None:
        return spark.createDataFrame([], f"{label} int, bin int, bin_lo double, bin_hi double, count bigint, density double")
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    else:
        b = F.lit(0)
    counts = rows.groupBy(label, b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    class_n = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_cn")).collect()
    label_type = rows.schema[label].dataType.simpleString()
    full = spark.createDataFrame([(r[label], i, r["_cn"]) for r in class_n for i in range(bins)],
                                 f"{label} {label_type}, bin int, _cn bigint")
    out = full.join(counts, [label, "bin"], "left").select(
        label, "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("bin_hi"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "_cn")
    dens = (F.col("count") / (F.col("_cn") * F.lit(width))) if width > 0 else F.lit(None).cast("double")
    return out.select(label, "bin", "bin_lo", "bin_hi", "count", dens.alias("density"))


def box_stats(df: DataFrame, label: str, cols: list[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per (column, class); null and 0 outliers where there are no values."""
    long = long_values(df.where(q(label).isNotNull()), cols, [label]).withColumn(
        "value", F.nanvl("value", F.lit(None).cast("double")))
    keys = ["column_name", label]
    qs = exact_quantiles(long, keys, "value", [0.25, 0.5, 0.75])
    wide = qs.groupBy(*keys).pivot("p", [0.25, 0.5, 0.75]).agg(F.first("q")).toDF(*keys, "q1", "median", "q3")
    fences = wide.select(*keys, "q1", "median", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))
    lo_f = F.col("q1") - 1.5 * F.col("iqr")
    hi_f = F.col("q3") + 1.5 * F.col("iqr")
    joined = long.join(fences, keys, "left")
    inside = (F.col("value") >= lo_f) & (F.col("value") <= hi_f)
    stats = joined.groupBy(*keys).agg(
        F.min(F.when(inside, F.col("value"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("value"))).alias("whisker_hi"),
        F.count_if(~inside).alias("n_outliers"))
    return stats.join(fences, keys, "left").select(*keys, "q1", "median", "q3", "whisker_lo", "whisker_hi",
                                                    F.col("n_outliers").cast("bigint"))


def duplicate_rows(df: DataFrame, cols: list[str] | None = None, copies: str = "copies") -> DataFrame:
    """Each distinct row (or key) occurring more than once, with its number of occurrences.

    Grouping treats nulls as equal, as duplicate detection requires.
    """
    cols = cols or df.columns
    return (df.groupBy(*[q(c) for c in cols]).agg(F.count(F.lit(1)).alias(copies))
              .where(F.col(copies) > 1).withColumn(copies, F.col(copies).cast("bigint")))


def association_matrix(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Pearson (numeric pairs), correlation ratio (category with numeric) and Theil's U (category pairs).

    Pair statistics are computed from grouped sums: one aggregate for the
    numeric moments, one grouped aggregate per category for the correlation
    ratio, and pair counts for the entropies.
    """
    spark = df.sparkSession
    results = []
    # numeric-numeric Pearson
    aggs = []
    pairs = [(a, b) for i, a in enumerate(numeric) for b in numeric[i + 1:]]
    for k, (a, b) in enumerate(pairs):
        both = q(a).isNotNull() & q(b).isNotNull()
        x, y = F.when(both, q(a).cast("double")), F.when(both, q(b).cast("double"))
        aggs += [F.covar_pop(x, y).alias(f"c{k}"), F.var_pop(x).alias(f"vx{k}"), F.var_pop(y).alias(f"vy{k}")]
    if aggs:
        r = df.agg(*aggs).first()
        for k, (a, b) in enumerate(pairs):
            vx, vy, cv = r[f"vx{k}"], r[f"vy{k}"], r[f"c{k}"]
            val = cv / (vx * vy) ** 0.5 if vx and vy and vx > 0 and vy > 0 else None
            results += [(a, b, "pearson", val), (b, a, "pearson", val)]
    # category-numeric correlation ratio: long form (cat col, level, num col, value)
    if categorical and numeric:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("cat"), q(c).cast("string").alias("level"), F.lit(n).alias("num"),
                     q(n).cast("double").alias("v")) for c in categorical for n in numeric])).alias("x")).select("x.*")
        long = long.where(F.col("level").isNotNull() & F.col("v").isNotNull())
        per_level = long.groupBy("cat", "num", "level").agg(F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"),
                                                            F.sum(F.col("v") * F.col("v")).alias("ss"))
        tot = per_level.groupBy("cat", "num").agg(
            F.sum("n").alias("_tn"), F.sum("s").alias("_ts"), F.sum("ss").alias("_tss"),
            F.sum(F.col("s") * F.col("s") / F.col("n")).alias("between_raw"))
        eta = tot.select("cat", "num", (F.col("_tss") - F.col("_ts") * F.col("_ts") / F.col("_tn")).alias("sst"),
                         (F.col("between_raw") - F.col("_ts") * F.col("_ts") / F.col("_tn")).alias("ssb"))
        for r in eta.collect():
            val = (max(r["ssb"], 0.0) / r["sst"]) ** 0.5 if r["sst"] and r["sst"] > 0 else None
            if val is not None:
                val = min(val, 1.0)
            results += [(r["cat"], r["num"], "eta", val), (r["num"], r["cat"], "eta", val)]
    # category-category Theil's U from pair counts
    cpairs = [(a, b) for a in categorical for b in categorical if a != b]
    if cpairs:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), q(a).cast("string").alias("va"),
                     q(b).cast("string").alias("vb")) for a, b in cpairs])).alias("x")).select("x.*")
        long = long.where(F.col("va").isNotNull() & F.col("vb").isNotNull())
        joint = long.groupBy("a", "b", "va", "vb").agg(F.count(F.lit(1)).alias("n"))
        n_ab = Window.partitionBy("a", "b")
        tot = F.sum("n").over(n_ab)
        marg_a = F.sum("n").over(Window.partitionBy("a", "b", "va"))
        marg_b = F.sum("n").over(Window.partitionBy("a", "b", "vb"))
        cells = joint.select("a", "b", "va", "vb", "n", tot.alias("_tot"), marg_a.alias("_na"), marg_b.alias("_nb"))
        ent = cells.groupBy("a", "b").agg(
            # H(a|b) = -sum p(a,b) ln(p(a,b)/p(b))
            (-F.sum((F.col("n") / F.col("_tot")) * F.log(F.col("n") / F.col("_nb")))).alias("h_cond"))
        ha = cells.select("a", "b", "va", "_na", "_tot").distinct().groupBy("a", "b").agg(
            (-F.sum((F.col("_na") / F.col("_tot")) * F.log(F.col("_na") / F.col("_tot")))).alias("h_a"))
        for r in ent.join(ha, ["a", "b"]).collect():
            val = (r["h_a"] - r["h_cond"]) / r["h_a"] if r["h_a"] and r["h_a"] > 0 else None
            results.append((r["a"], r["b"], "theil_u", val))
    schema = "col_a string, col_b string, measure string, value double"
    return spark.createDataFrame(results, schema)
