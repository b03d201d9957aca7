"""Exact ranks without putting a whole group on one task.

A window partitioned by class alone sends every row of a class to a single
task, which fails when one class holds a large share of the table. Instead the
rows are cut into buckets by the leading bits of their 32-bit hash, rows are
counted per (group, bucket), the small count table is prefix-summed, and the
final `row_number` runs within (group, bucket) only. The number of buckets
grows with the table so each bucket stays near `rows_per_bucket` rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def bucket_bits(n_rows: int, rows_per_bucket: int = 1 << 17, max_bits: int = 24) -> int:
    if n_rows <= rows_per_bucket:
        return 0
    return min(max_bits, int(math.ceil(math.log2(n_rows / rows_per_bucket))))


def exact_rank(df: DataFrame, by: list[str], order_col: str, tiebreak: list[str] | tuple = (),
               rank_col: str = "_rank", size_col: str = "_group_n", bits: int | None = None,
               rows_per_bucket: int = 1 << 17) -> DataFrame:
    """Add the 1-based rank of each row within `by`, ordered by a 32-bit hash column then `tiebreak`.

    `order_col` must hold values in [0, 2^32). Null group values form their own group.
    `size_col` receives the group's row count.
    """
    by = list(by)
    if bits is None:
        bits = bucket_bits(df.count(), rows_per_bucket)
    bucket = F.shiftrightunsigned(F.col(order_col), 32 - bits) if bits > 0 else F.lit(0).cast("bigint")
    tagged = df.withColumn("_bkt", bucket)
    counts = tagged.groupBy(*by, "_bkt").agg(F.count(F.lit(1)).alias("_bn"))
    whole = Window.partitionBy(*by)
    upto = whole.orderBy("_bkt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = counts.select(
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(by)],
        F.col("_bkt").alias("_obkt"),
        (F.sum("_bn").over(upto) - F.col("_bn")).alias("_boff"),
        F.sum("_bn").over(whole).alias(size_col),
    )
    cond = [tagged["_bkt"] == offsets["_obkt"]] + [tagged[c].eqNullSafe(offsets[f"_o{i}"]) for i, c in enumerate(by)]
    joined = tagged.join(offsets, cond, "inner").drop("_obkt", *[f"_o{i}" for i in range(len(by))])
    inner = Window.partitionBy(*by, "_bkt").orderBy(F.col(order_col), *[F.col(c) for c in tiebreak])
    return (joined.withColumn(rank_col, (F.row_number().over(inner) + F.col("_boff")).cast("bigint"))
                  .drop("_bkt", "_boff"))


def python_round_half_even(x: float) -> int:
    """Python's round(), used for quota sizes."""
    return int(round(x))
