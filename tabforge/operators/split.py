"""Reproducible splits, folds, samples and class weights.

Membership is a function of (seed, row key) only: each row draws a 32-bit md5
hash and rows are ranked by it within their class (see `functions.ranks`),
so the same seed gives the same split on any partitioning or row order and
quotas are exact, not expected values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.hashing import hash32, key_text
from tabforge.functions.ranks import exact_rank
from tabforge.operators.clean import q


def with_draw(df: DataFrame, seed, key_cols: list[str], col: str = "_h") -> DataFrame:
    return df.withColumn(col, hash32(seed, *key_cols)).withColumn("_hk", key_text(*key_cols))


def ranked(df: DataFrame, seed, key_cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Rows with `_rank` (1-based, by hash within `by`) and `_group_n`."""
    drawn = with_draw(df, seed, key_cols)
    return exact_rank(drawn, list(by or []), "_h", ["_hk"]).drop("_h", "_hk")


def random_split(df: DataFrame, key: str, test_size: float = 0.2, seed=42, col: str = "split") -> DataFrame:
    """'test' for exactly round(test_size * n) rows (half to even), 'train' for the rest."""
    r = ranked(df, seed, [key])
    n_test = F.bround(F.lit(float(test_size)) * F.col("_group_n"), 0)
    return r.withColumn(col, F.when(F.col("_rank") <= n_test, "test").otherwise("train")).drop("_rank", "_group_n")


def stratified_split(df: DataFrame, key_cols: list[str], label: Column | str, sizes: dict[str, float], seed=42,
                     col: str = "split", rest: str = "train") -> DataFrame:
    """Class-preserving split: per class exactly round(share * n_c) rows go to each named part.

    Parts are filled in the order given, then the remainder gets `rest`.
    """
    lab = q(label) if isinstance(label, str) else label
    tagged = df.withColumn("_cls", lab)
    r = ranked(tagged, seed, key_cols, ["_cls"])
    expr = None
    upper = F.lit(0.0)
    for name, share in sizes.items():
        upper = upper + F.bround(F.lit(float(share)) * F.col("_group_n"), 0)
        cond = F.col("_rank") <= upper
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    expr = expr.otherwise(F.lit(rest)) if expr is not None else F.lit(rest)
    return r.withColumn(col, expr).drop("_rank", "_group_n", "_cls")


def assign_folds(df: DataFrame, key_cols: list[str], k: int, label: Column | str | None = None, seed=42,
                 col: str = "fold") -> DataFrame:
    """Fold 0..k-1; with a label, fold sizes within each class differ by at most one."""
    tagged = df.withColumn("_cls", (q(label) if isinstance(label, str) else label) if label is not None else F.lit(0))
    r = ranked(tagged, seed, key_cols, ["_cls"])
    return r.withColumn(col, F.pmod(F.col("_rank") - 1, F.lit(k)).cast("int")).drop("_rank", "_group_n", "_cls")


def stratified_sample(df: DataFrame, key_cols: list[str], label: str, n: int, seed=42) -> DataFrame:
    """Class c keeps min(n_c, max(1, round(n_c * n / N))) rows; every row when n >= N."""
    total = df.count()
    if n >= total:
        return df
    r = ranked(df, seed, key_cols, [label])
    quota = F.least(F.col("_group_n"), F.greatest(F.lit(1.0), F.bround(F.col("_group_n") * F.lit(float(n) / total), 0)))
    return r.where(F.col("_rank") <= quota).drop("_rank", "_group_n")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """balanced_weight = N / (K * n_c); pos_weight = n_0 / n_1 on positives, 1 elsewhere."""
    counts = df.groupBy(q(label).alias("_y")).agg(F.count(F.lit(1)).alias("_nc"))
    stats = counts.agg(F.sum("_nc").alias("N"), F.count(F.lit(1)).alias("K"),
                       F.sum(F.when(F.col("_y") == 0, F.col("_nc"))).alias("n0"),
                       F.sum(F.when(F.col("_y") == 1, F.col("_nc"))).alias("n1")).first()
    N, K, n0, n1 = stats["N"], stats["K"], stats["n0"] or 0, stats["n1"] or 0
    pos_w = (n0 / n1) if n1 else None
    out = df.join(counts, q(label).eqNullSafe(F.col("_y")), "left")
    return out.withColumn("balanced_weight", F.lit(float(N)) / (F.lit(float(K)) * F.col("_nc"))) \
              .withColumn("pos_weight", F.when(q(label) == 1, F.lit(pos_w)).otherwise(F.lit(1.0))) \
              .drop("_y", "_nc")


def with_occurrence(df: DataFrame, cols: list[str] | None = None, salts: int = 64, col: str = "occurrence") -> DataFrame:
    """Number identical rows 1..m so each input row gets a key: (values..., occurrence).

    Identical copies are interchangeable, so rows are counted per (row, salt)
    and regenerated with `sequence`; the salt spreads a heavily repeated row
    over many tasks instead of one.
    """
    cols = list(cols or df.columns)
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), F.monotonically_increasing_id()), F.lit(salts))
    counts = df.withColumn("_salt", salt).groupBy(*[q(c) for c in cols], "_salt").agg(F.count(F.lit(1)).alias("_m"))
    before = Window.partitionBy(*[q(c) for c in cols]).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_m").over(before), F.lit(0)))
    spread = offsets.repartition(*[q(c) for c in cols], "_salt")
    exploded = spread.select(*[q(c) for c in cols], F.explode(F.sequence(F.col("_off") + 1, F.col("_off") + F.col("_m"))).alias(col))
    return exploded.withColumn(col, F.col(col).cast("int"))
