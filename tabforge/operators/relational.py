"""Relational building blocks used across the jobs: projections by role, casts, joins,
lookups, rank and top-k reports, unions and set differences, and user functions as
pipeline stages.

Each is a small DataFrame -> DataFrame function over built-in Spark operators.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.hashing import hash32
from tabforge.operators.clean import q


def select_features(df: DataFrame, drop: list[str], kind: str | None = None) -> list[str]:
    """Feature column names without `drop`; `kind` 'numeric' or 'categorical' keeps one role."""
    numeric = {"int", "bigint", "double", "float", "smallint", "tinyint", "boolean"}
    out = []
    for f in df.schema.fields:
        if f.name in drop:
            continue
        is_num = f.dataType.simpleString() in numeric
        if kind is None or (kind == "numeric" and is_num) or (kind == "categorical" and not is_num):
            out.append(f.name)
    return out


def drop_missing(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Rows with no missing value (in `cols`, default all)."""
    return df.na.drop(how="any", subset=cols)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    return df.where(predicate)


def cast_columns(df: DataFrame, types: dict[str, str], safe: bool = True) -> DataFrame:
    """Cast columns; `safe` turns values that do not convert into nulls instead of failing."""
    cast = (lambda c, t: q(c).try_cast(t)) if safe else (lambda c, t: q(c).cast(t))
    return df.withColumns({c: cast(c, t) for c, t in types.items()})


def row_totals(df: DataFrame, cols: list[str], out: str = "total", mean: bool = False) -> DataFrame:
    """Null-skipping row sum (or mean) of several columns; null when all are null."""
    vals = [q(c).cast("double") for c in cols]
    present = sum([F.when(v.isNotNull(), 1).otherwise(0) for v in vals], F.lit(0))
    total = sum([F.coalesce(v, F.lit(0.0)) for v in vals], F.lit(0.0))
    expr = F.when(present > 0, total / present if mean else total)
    return df.withColumn(out, expr)


def shuffle_order(df: DataFrame, key: str, seed, col: str = "shuffle_rank") -> DataFrame:
    """Seeded, partition-independent shuffle position (1-based) as a column."""
    from tabforge.functions.ranks import exact_rank
    drawn = df.withColumn("_h", hash32(seed, key))
    return exact_rank(drawn, [], "_h", [key], rank_col=col).drop("_h", "_group_n")


def join_on(a: DataFrame, b: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    return a.join(b, key, how)


def lookup(df: DataFrame, table: DataFrame, key: str, value: str, default=None, out: str | None = None) -> DataFrame:
    """Left join of a (key, value) table with a fallback for misses."""
    right = table.select(F.col(key).alias("_lk"), F.col(value).alias("_lv"))
    joined = df.join(right, q(key) == F.col("_lk"), "left")
    val = F.col("_lv") if default is None else F.coalesce(F.col("_lv"), F.lit(default))
    return joined.withColumn(out or value, val).drop("_lk", "_lv")


def align_columns(frames: list[DataFrame], key: str) -> DataFrame:
    """Column-wise concatenation of frames that share a key column."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, key, "inner")
    return out


def take_rows(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows whose key appears in `keys` (a semi join; no duplication)."""
    return df.join(keys.select(key), key, "left_semi")


def top_k(df: DataFrame, by: list[Column], k: int) -> DataFrame:
    """The first k rows in a multi-key order (a top-k report)."""
    return df.orderBy(*by).limit(k)


def rank_rows(df: DataFrame, col: str, ties: str = "average", descending: bool = True, out: str = "rank") -> DataFrame:
    """Average or ordinal rank over a small result table."""
    order = F.col(col).desc() if descending else F.col(col).asc()
    w = Window.orderBy(order)
    if ties == "ordinal":
        return df.withColumn(out, F.row_number().over(w).cast("double"))
    ties_n = F.count(F.lit(1)).over(Window.partitionBy(col))
    return df.withColumn(out, (F.rank().over(w) + (ties_n - 1) / 2.0).cast("double"))


def union_rows(frames: list[DataFrame]) -> DataFrame:
    """Append rows by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def feature_set_diff(all_features: DataFrame, kept: DataFrame, col: str = "feature") -> DataFrame:
    """Distinct features of `all_features` not in `kept`."""
    return all_features.select(col).distinct().subtract(kept.select(col).distinct())


class FunctionStage(Transformer):
    """A table-to-table function as a pipeline stage, so it refits and reapplies with the rest."""

    @keyword_only
    def __init__(self, fn=None):
        super().__init__()
        self.fn = fn

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.transform(self.fn)
