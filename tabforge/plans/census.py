"""Census-income jobs: cleaning, duplicate analysis, splits, encodings and error analysis.

`census_income` has no key and contains exact repeated rows; text cells carry
stray blanks, tabs and case variants, '?' marks missing values and some
income labels end with a period. Rows are identified by their values plus an
occurrence number among identical copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import clean, encode, features, profile, split
from tabforge.operators.clean import q, strip_blanks
from tabforge.plans.common import load

LABEL = "income"
POSITIVE = ">50K"
NEGATIVE = "<=50K"
INTEGER_COLUMNS = ["age", "fnlwgt", "educational_num", "capital_gain", "capital_loss", "hours_per_week"]
TEXT_COLUMNS = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "gender",
                "native_country", "income"]
# Fixed age bands (right-closed) and weekly-hours bands.
AGE_EDGES = [0, 25, 35, 45, 55, 65, 100]
HOURS_EDGES = [0, 20, 40, 60, 100]


def raw(spark: SparkSession, folder: str) -> DataFrame:
    return clean.normalize_names(load(spark, folder, "census_income"))


def strip_period(c: Column) -> Column:
    """Drop one trailing period."""
    return F.regexp_replace(c, r"\.$", "")


def clean_census(df: DataFrame) -> DataFrame:
    """Trim text, strip the income period, '?' and empty to null, unify case variants, decode the label."""
    df = clean.normalize_names(df)
    texts = clean.string_columns(df)
    out = df
    for c in texts:
        t = strip_blanks(q(c))
        if c == LABEL:
            t = strip_period(t)
        out = out.withColumn(c, F.when(t.isin("?", ""), F.lit(None).cast("string")).otherwise(t))
    out = clean.unify_case(out, texts)
    label = F.when(F.col(LABEL) == POSITIVE, 1).when(F.col(LABEL) == NEGATIVE, 0).cast("int")
    return out.withColumn("income_label", label)


def census_clean(spark: SparkSession, folder: str) -> DataFrame:
    out = clean_census(raw(spark, folder))
    return out.select("age", "workclass", "fnlwgt", "education", "educational_num", "marital_status",
                      "occupation", "relationship", "race", "gender", "capital_gain", "capital_loss", "hours_per_week",
                      "native_country", "income", "income_label")


def census_age_bins(spark: SparkSession, folder: str) -> DataFrame:
    df = raw(spark, folder)
    ab, alo, ahi = features.fixed_bins(F.col("age"), AGE_EDGES)
    hb, hlo, hhi = features.fixed_bins(F.col("hours_per_week"), HOURS_EDGES)
    return df.select("age", ab.alias("age_bin"), alo.alias("age_lo"), ahi.alias("age_hi"), "hours_per_week",
                     hb.alias("hours_bin"), hlo.alias("hours_lo"), hhi.alias("hours_hi"))


def trimmed_missing(df: DataFrame) -> DataFrame:
    """Text trimmed of blanks and tabs, '?' read as missing (no case folding)."""
    return clean.clean_text(df, clean.string_columns(df), missing=("?",))


def rare_label_encode(spark: SparkSession, folder: str, tol: float = 0.01, n_categories: int = 10) -> DataFrame:
    df = trimmed_missing(raw(spark, folder))
    cols = [c for c in clean.string_columns(df) if c != LABEL]
    return encode.rare_levels(df, cols, tol, n_categories)


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    df = raw(spark, folder)
    return profile.duplicate_rows(df, df.columns)


def label_text(c: Column) -> Column:
    """Income label text: trimmed and stripped of one trailing period."""
    return strip_period(strip_blanks(c))


def keyed_rows(df: DataFrame) -> DataFrame:
    """Raw rows with their occurrence number among identical copies."""
    return split.with_occurrence(df, df.columns)


def census_stratified_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    df = raw(spark, folder)
    cols = df.columns
    keyed = keyed_rows(df)
    out = split.stratified_split(keyed, cols + ["occurrence"], label_text(F.col(LABEL)),
                                 {"test": 0.2, "valid": 0.12}, seed)
    return out.select(*cols, "occurrence", "split")


def association_matrix(spark: SparkSession, folder: str) -> DataFrame:
    df = raw(spark, folder)
    return profile.association_matrix(df, clean.numeric_columns(df, kinds=("bigint", "int")), clean.string_columns(df))


def yeo_johnson(spark: SparkSession, folder: str) -> DataFrame:
    df = raw(spark, folder)
    cols = ["age", "fnlwgt", "capital_gain", "capital_loss", "hours_per_week"]
    lambdas = features.fit_yeo_johnson(df, cols)
    stats = df.agg(*[F.avg(features.yeo_johnson_expr(q(c), lambdas[c])).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(features.yeo_johnson_expr(q(c), lambdas[c])).alias(f"s_{c}") for c in cols]).first()
    rows = [(c, lambdas[c], stats[f"m_{c}"], stats[f"s_{c}"]) for c in cols]
    return spark.createDataFrame(rows, "column_name string, lambda double, transformed_mean double, transformed_std double")


def census_error_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Error rate of two rule predictors per age band, hours quintile and capital-gain flag."""
    df = raw(spark, folder)
    lab = label_text(F.col(LABEL))
    used = df.withColumn("_y", F.when(lab == POSITIVE, 1).when(lab == NEGATIVE, 0)).where(F.col("_y").isNotNull())
    edges = features.fit_quantile_edges(used, ["hours_per_week"], 5)["hours_per_week"]
    age_bin, _, _ = features.fixed_bins(F.col("age"), AGE_EDGES)
    age_names = [f"({AGE_EDGES[i]}, {AGE_EDGES[i + 1]}]" for i in range(len(AGE_EDGES) - 1)]
    age_label = F.element_at(F.array(*[F.lit(n) for n in age_names]), age_bin + 1)
    hours_code = features.quantile_code(F.col("hours_per_week"), edges)
    tagged = used.select(
        "_y",
        F.coalesce(F.col("educational_num") >= 13, F.lit(False)).cast("int").alias("education"),
        F.coalesce(F.col("hours_per_week") >= 50, F.lit(False)).cast("int").alias("hours"),
        age_label.alias("age"), hours_code.cast("string").alias("hours_q"),
        F.when(F.col("capital_gain").isNotNull(), (F.col("capital_gain") > 0).cast("int").cast("string")).alias("has_gain"))
    long = tagged.select(
        "_y", F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("pred")) for m in ("education", "hours")])).alias("m"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("slice_kind"), F.col(k).alias("slice")) for k in ("age", "hours_q", "has_gain")])).alias("s"))
    long = long.select("_y", "m.model", "m.pred", "s.slice_kind", "s.slice").where(F.col("slice").isNotNull())
    stats = long.groupBy("model", "slice_kind", "slice").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("pred") != F.col("_y")).alias("_err"))
    n_codes = max(len(edges) - 1, 1)
    slices = [("age", n) for n in age_names] + [("hours_q", str(i)) for i in range(n_codes)] + [("has_gain", "0"), ("has_gain", "1")]
    grid = spark.createDataFrame([(m, k, s) for m in ("education", "hours") for k, s in slices],
                                 "model string, slice_kind string, slice string")
    return grid.join(stats, ["model", "slice_kind", "slice"], "left").select(
        "model", "slice_kind", "slice", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n") > 0, F.col("_err") / F.col("n")).alias("error_rate"))


# ---------------------------------------------------------------- encoding chain

def chain_input(df: DataFrame) -> DataFrame:
    """Cleaned census for the encoding chain: trimmed text, '?' missing, income without its period."""
    df = clean.normalize_names(df)
    out = df
    for c in clean.string_columns(df):
        t = strip_blanks(q(c))
        if c == LABEL:
            t = strip_period(t)
        out = out.withColumn(c, F.when(t == "?", F.lit(None).cast("string")).otherwise(t))
    return out


class CensusEncodingChain:
    """Rare labels -> frequency encoding -> quantile bins -> constant-column drop -> standard scaling.

    The fitted state is a small long table (step, column_name, level, value)
    that can be saved as Parquet, reloaded and applied to any table.
    """

    BIN_COLUMNS = ["age", "fnlwgt", "educational_num", "hours_per_week"]

    def __init__(self, label: str = LABEL, tol: float = 0.01, n_categories: int = 10, q_bins: int = 5):
        self.label, self.tol, self.n_categories, self.q_bins = label, tol, n_categories, q_bins
        self.state: DataFrame | None = None

    def fit(self, df: DataFrame) -> "CensusEncodingChain":
        spark = df.sparkSession
        texts = [c for c in clean.string_columns(df) if c != self.label]
        rare = encode.rare_levels(df, texts, self.tol, self.n_categories)
        rare_rows = rare.select(F.lit("rare").alias("step"), "column_name", "level",
                                F.col("kept").cast("double").alias("value"))
        grouped = self._apply_rare(df, rare.select("column_name", "level", "encoded"), texts)
        freq = encode.fit_frequencies(grouped, texts)
        freq_rows = freq.select(F.lit("frequency").alias("step"), "column_name", "level", F.col("share").alias("value"))
        encoded = encode.apply_lookup(grouped, freq, texts, "share", out_type="double")
        edges = features.fit_quantile_edges(encoded, self.BIN_COLUMNS, self.q_bins)
        edge_rows = [("bin_edge", c, str(i), float(e)) for c in self.BIN_COLUMNS for i, e in enumerate(edges[c])]
        binned = encoded.withColumns({f"{c}_bin": features.quantile_code(F.col(c), edges[c]).cast("double")
                                      for c in self.BIN_COLUMNS})
        numeric = [c for c in binned.columns if c != self.label]
        const = clean.constant_columns(binned, numeric).where("is_constant").select("column_name").collect()
        dropped = [r["column_name"] for r in const]
        kept = [c for c in numeric if c not in dropped]
        mom = features.fit_moments(binned, kept)
        fixed = edge_rows + [("dropped", c, None, 1.0) for c in dropped]
        fixed += [("mean", c, None, mom[c]["mean"]) for c in kept] + [("std", c, None, mom[c]["std"]) for c in kept]
        schema = "step string, column_name string, level string, value double"
        self.state = rare_rows.unionByName(freq_rows).unionByName(spark.createDataFrame(fixed, schema))
        return self

    @staticmethod
    def _apply_rare(df: DataFrame, mapping: DataFrame, cols: list[str]) -> DataFrame:
        return encode.apply_lookup(df, mapping.withColumnRenamed("encoded", "value"), cols, "value")

    def save(self, path: str) -> None:
        self.state.write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, **kw) -> "CensusEncodingChain":
        chain = cls(**kw)
        chain.state = spark.read.parquet(path)
        return chain

    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the fitted state: rare grouping, frequencies, bins, drops and scaling."""
        st = self.state
        small = st.where(F.col("step").isin("bin_edge", "dropped", "mean", "std")).collect()
        edges: dict[str, list] = {}
        dropped, means, stds = set(), {}, {}
        for r in small:
            if r["step"] == "bin_edge":
                edges.setdefault(r["column_name"], []).append((int(r["level"]), r["value"]))
            elif r["step"] == "dropped":
                dropped.add(r["column_name"])
            elif r["step"] == "mean":
                means[r["column_name"]] = r["value"]
            else:
                stds[r["column_name"]] = r["value"]
        texts = [c for c in clean.string_columns(df) if c != self.label]
        rare = st.where(F.col("step") == "rare").select(
            "column_name", "level", F.when(F.col("value") > 0, F.col("level")).otherwise(F.lit("Rare")).alias("value"))
        grouped = encode.apply_lookup(df, rare, texts, "value")
        freq = st.where(F.col("step") == "frequency").select("column_name", "level", F.col("value").alias("share"))
        encoded = encode.apply_lookup(grouped, freq, texts, "share", out_type="double")
        bin_cols = [c for c in self.BIN_COLUMNS if c in edges] + sorted(c for c in edges if c not in self.BIN_COLUMNS)
        binned = encoded.withColumns({f"{c}_bin": features.quantile_code(F.col(c), [e for _, e in sorted(edges[c])]).cast("double")
                                      for c in bin_cols})
        binned = binned.drop(*[c for c in dropped if c in binned.columns])
        return binned.withColumns({c: features.standardize(F.col(c), means[c], stds[c]) for c in means if c in binned.columns})


def census_encoding_chain(spark: SparkSession, folder: str) -> DataFrame:
    return CensusEncodingChain().fit(chain_input(raw(spark, folder))).state
