"""Projections, filters and cleaning.

Fitted cleaners (median, mode) learn one small statistic per column on the
training table and apply it as a literal, so applying them never rescans the
training data and adding or removing rows of the scored table never changes
the fitted values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.quantiles import fit_quantiles

BLANKS = " \t"


def q(name: str) -> Column:
    """Column by name, quoted so hyphens and spaces are safe."""
    return F.col(f"`{name}`")


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing blanks and tabs (`trim` alone keeps tabs)."""
    return F.btrim(c, F.lit(BLANKS))


def string_columns(df: DataFrame, exclude: tuple = ()) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() == "string" and f.name not in exclude]


def numeric_columns(df: DataFrame, exclude: tuple = (), kinds: tuple = ("int", "bigint", "double", "float")) -> list[str]:
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in kinds and f.name not in exclude]


def normalize_names(df: DataFrame) -> DataFrame:
    """Strip header names and replace '-' and blanks by '_'."""
    return df.toDF(*[c.strip().replace("-", "_").replace(" ", "_") for c in df.columns])


def nan_to_null(c: Column) -> Column:
    """NaN and infinities become null (double columns)."""
    d = c.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)


def sentinel_to_null(df: DataFrame, cols: list[str], values: list, flag: str | None = None) -> DataFrame:
    """Values in `values` become null; `flag` (0/1, 0 for null input) marks rows that held one."""
    out = df
    if flag and len(cols) == 1:
        out = out.withColumn(flag, F.when(q(cols[0]).isin(*values), 1).otherwise(0))
    for c in cols:
        out = out.withColumn(c, F.when(q(c).isin(*values), F.lit(None)).otherwise(q(c)))
    return out


def map_values(c: Column, mapping: dict, default=None) -> Column:
    """Recode through a literal mapping; unmatched values get `default` (null unless given)."""
    m = F.create_map(*[x for kv in mapping.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    out = F.try_element_at(m, c)
    return out if default is None else F.coalesce(out, F.lit(default))


def unify_case(df: DataFrame, cols: list[str]) -> DataFrame:
    """Spell each case-insensitive level as most of its rows do (ties: the spelling that sorts first).

    The spelling table (one row per distinct lower-cased level) comes from one
    aggregate over all columns; it is applied as a size-checked literal map,
    or joined when it is large.
    """
    if not cols:
        return df
    from tabforge.operators.encode import apply_lookup
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), q(c).alias("v")) for c in cols])).alias("x")) \
             .select("x.c", "x.v").where(F.col("v").isNotNull())
    counts = long.groupBy("c", F.lower("v").alias("k"), "v").agg(F.count(F.lit(1)).alias("n"))
    pick = Window.partitionBy("c", "k").orderBy(F.col("n").desc(), F.col("v").asc())
    spelling = counts.withColumn("_r", F.row_number().over(pick)).where("_r = 1").select(
        F.concat(F.lit("_low_"), F.col("c")).alias("column_name"), F.col("k").alias("level"), F.col("v").alias("canon"))
    keyed = df.withColumns({f"_low_{c}": F.lower(q(c)) for c in cols})
    mapped = apply_lookup(keyed, spelling, [f"_low_{c}" for c in cols], "canon")
    return mapped.withColumns({c: F.coalesce(F.col(f"_low_{c}"), q(c)) for c in cols}).drop(*[f"_low_{c}" for c in cols])


def clean_text(df: DataFrame, cols: list[str], missing: tuple = ("?", "")) -> DataFrame:
    """Trim blanks and tabs; values then in `missing` become null."""
    out = df
    for c in cols:
        t = strip_blanks(q(c))
        out = out.withColumn(c, F.when(t.isin(*missing), F.lit(None).cast("string")).otherwise(t))
    return out


def fit_medians(train: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Interpolated medians of the non-null training values."""
    qs = fit_quantiles(train, cols, [0.5])
    return {c: qs.get(c, {}).get(0.5) for c in cols}


def impute_constant(df: DataFrame, values: dict) -> DataFrame:
    """Fill nulls per column with fixed values (medians, modes, 0 or 'unknown')."""
    out = df
    for c, v in values.items():
        if v is not None:
            out = out.withColumn(c, F.coalesce(q(c), F.lit(v).cast(df.schema[c].dataType)))
    return out


def fit_modes(train: DataFrame, cols: list[str], missing: tuple = ()) -> dict[str, str | None]:
    """Most frequent non-missing value per column; ties take the smallest value.

    One aggregate over the unpivoted columns counts each level; only the
    winning level of each column reaches the driver.
    """
    long = train.select(F.explode(F.array(*[F.struct(F.lit(c).alias("c"), q(c).cast("string").alias("v"))
                                             for c in cols])).alias("x")).select("x.c", "x.v")
    long = long.where(F.col("v").isNotNull() & ~F.col("v").isin(*missing)) if missing else long.where(F.col("v").isNotNull())
    counts = long.groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    pick = Window.partitionBy("c").orderBy(F.col("n").desc(), F.col("v").asc())
    rows = counts.withColumn("_r", F.row_number().over(pick)).where("_r = 1").collect()
    found = {r["c"]: r["v"] for r in rows}
    return {c: found.get(c) for c in cols}


def impute_modes(df: DataFrame, modes: dict, missing: tuple = ()) -> DataFrame:
    out = df
    for c, v in modes.items():
        bad = q(c).isNull() | (q(c).isin(*missing) if missing else F.lit(False))
        out = out.withColumn(c, F.when(bad, F.lit(v)).otherwise(q(c)))
    return out


def constant_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Per column: distinct non-null count, null count and whether it is constant; one aggregate pass."""
    aggs = []
    for c in cols:
        aggs += [F.count_distinct(q(c)).alias(f"d_{c}"), F.count_if(q(c).isNull()).alias(f"n_{c}")]
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                    F.col(f"d_{c}").cast("bigint").alias("n_distinct"),
                                                    F.col(f"n_{c}").cast("bigint").alias("n_null")) for c in cols])).alias("x"))
    return long.select("x.*").withColumn("is_constant", F.col("n_distinct") <= 1)
