"""Exact, linearly interpolated quantiles with bounded memory per task.

Spark's exact `percentile` keeps every distinct value of a group in one
aggregation buffer, so a continuous column of a large table ends up in the
memory of one task. The helper here computes the same numbers (the value at
position p * (n - 1) of the sorted non-null values, interpolating between the
two neighbours, as `quantile_cont` does) in a distributed way:

1. count each distinct value per group (map-side combine collapses hot values);
2. cut the distinct values of each group into value-range buckets with
   `percentile_approx` (a bounded sketch) and count rows per bucket;
3. prefix-sum the small bucket table to find which buckets hold the wanted ranks;
4. sort only those buckets (a running sum over `partitionBy(group, bucket)`)
   to read the exact values at the wanted ranks.

Only the final, tiny result is ever brought to the driver, and only by the
`fit_*` helpers that turn it into literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


IN_MEMORY_LIMIT = 2_000_000


def exact_quantiles(long: DataFrame, keys: list[str], value: str, probs: list[float],
                    n_buckets: int = 64, accuracy: int = 10000,
                    in_memory_limit: int | None = IN_MEMORY_LIMIT) -> DataFrame:
    """Quantiles of `value` per group of `keys` (non-null key values expected).

    Returns columns keys..., p, q (double). Nulls and NaN in `value` are skipped;
    groups without a non-null value yield no rows. Up to
    `in_memory_limit` rows (counted), Spark's exact `percentile` is used, since its
    buffer then holds at most that many values; otherwise the distributed path
    runs. Both paths give the same numbers. `in_memory_limit=None` forces the distributed path.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    clean = long.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    if in_memory_limit is not None and clean.count() <= in_memory_limit:
        return _in_memory_quantiles(clean, keys, probs)
    return _distributed_quantiles(clean, keys, probs, n_buckets, accuracy)


def _in_memory_quantiles(clean: DataFrame, keys: list[str], probs: list[float]) -> DataFrame:
    arr = F.array(*[F.lit(float(p)) for p in probs])
    agg = clean.groupBy(*keys).agg(F.percentile("_v", arr).alias("_qs"))
    return agg.select(*keys, F.posexplode("_qs").alias("_i", "q")).select(
        *keys, F.element_at(arr, F.col("_i") + 1).alias("p"), "q")


def _distributed_quantiles(clean: DataFrame, keys: list[str], probs: list[float], n_buckets: int,
                           accuracy: int) -> DataFrame:
    vc = clean.groupBy(*keys, "_v").agg(F.count(F.lit(1)).alias("_c"))
    fracs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = vc.groupBy(*keys).agg(
        F.percentile_approx("_v", fracs, accuracy).alias("_bounds"),
        F.sum("_c").alias("_n"),
    )
    vcb = (vc.join(bounds, keys, "inner")
             .withColumn("_b", F.size(F.filter("_bounds", lambda x: x < F.col("_v"))))
             .drop("_bounds", "_n"))
    bstats = vcb.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
    upto = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    bstats = (bstats.withColumn("_bend", F.sum("_bc").over(upto))
                    .withColumn("_bstart", F.col("_bend") - F.col("_bc")))

    targets = (bounds.select(*keys, "_n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
                     .withColumn("_pos", F.col("p") * (F.col("_n") - 1))
                     .withColumn("_lo", F.floor("_pos").cast("bigint"))
                     .withColumn("_hi", F.ceil("_pos").cast("bigint")))
    wanted = targets.select(*keys, F.explode(F.array("_lo", "_hi")).alias("_r")).distinct()
    located = (wanted.alias("w").join(
        bstats.alias("s"),
        [F.col(f"w.{k}") == F.col(f"s.{k}") for k in keys]
        + [F.col("w._r") >= F.col("s._bstart"), F.col("w._r") < F.col("s._bend")], "inner")
        .select(*[F.col(f"w.{k}").alias(k) for k in keys], "w._r", "s._b", "s._bstart"))
    needed = located.select(*keys, "_b", "_bstart").distinct()
    within = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sub = (vcb.join(needed, keys + ["_b"], "inner")
              .withColumn("_cend", F.sum("_c").over(within) + F.col("_bstart"))
              .withColumn("_cstart", F.col("_cend") - F.col("_c")))
    found = (located.alias("l").join(
        sub.alias("u"),
        [F.col(f"l.{k}") == F.col(f"u.{k}") for k in keys]
        + [F.col("l._b") == F.col("u._b"), F.col("l._r") >= F.col("u._cstart"), F.col("l._r") < F.col("u._cend")],
        "inner")
        .select(*[F.col(f"l.{k}").alias(k) for k in keys], F.col("l._r").alias("_r"), F.col("u._v").alias("_val")))
    lo = found.withColumnRenamed("_r", "_lo").withColumnRenamed("_val", "_vlo")
    hi = found.withColumnRenamed("_r", "_hi").withColumnRenamed("_val", "_vhi")
    out = (targets.join(lo, keys + ["_lo"], "inner").join(hi, keys + ["_hi"], "inner")
                  .select(*keys, "p",
                          (F.col("_vlo") + (F.col("_pos") - F.col("_lo")) * (F.col("_vhi") - F.col("_vlo"))).alias("q")))
    return out


def long_values(df: DataFrame, cols: list[str], by: list[str] | None = None, name_col: str = "column_name",
                value_col: str = "value") -> DataFrame:
    """Unpivot numeric `cols` into (by..., column_name, value double)."""
    by = list(by or [])
    cast = df.select(*by, *[F.col(f"`{c}`").cast("double").alias(c) for c in cols])
    return cast.unpivot(by or [], cols, name_col, value_col) if by else \
        cast.unpivot([], cols, name_col, value_col)


def column_quantiles(df: DataFrame, cols: list[str], probs: list[float], by: list[str] | None = None) -> DataFrame:
    """Quantiles of each column (optionally per `by` group) in long form: by..., column_name, p, q."""
    by = list(by or [])
    long = long_values(df, cols, by)
    return exact_quantiles(long, by + ["column_name"], "value", probs)


def fit_quantiles(df: DataFrame, cols: list[str], probs: list[float]) -> dict[str, dict[float, float]]:
    """Fitted quantile literals {column: {p: q}}; the collected table has len(cols) * len(probs) rows."""
    rows = column_quantiles(df, cols, probs).collect()
    out: dict[str, dict[float, float]] = {c: {} for c in cols}
    for r in rows:
        out[r["column_name"]][round(r["p"], 12)] = r["q"]
    return out
