"""How far the features of one table depart from those of another, before scores on one are trusted for the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.functions.running import running_sum
from tabforge.plans.common import load


def _value_counts(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """How often each table holds each value of each column; missing values are left out."""
    value = lambda df, c: F.nanvl(F.col(f"`{c}`"), F.lit(None).cast("double")) if dict(df.dtypes)[c] == "double" else F.col(f"`{c}`")
    def long(df: DataFrame, n_train: int) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), value(df, c).alias("value")) for c in columns]))
        return df.select(pairs.alias("x")).select("x.*", F.lit(n_train).alias("train"), F.lit(1 - n_train).alias("test")).where("value is not null")
    return long(train, 1).union(long(test, 0)).groupBy("column_name", "value").agg(F.sum("train").alias("train"), F.sum("test").alias("test"))


def table_drift(train: DataFrame, test: DataFrame, key: str = "id") -> DataFrame:
    """One row per double or string column that both tables have.

    The distance is the largest gap between the cumulative shares of numbers (Kolmogorov-Smirnov), and half
    the summed gaps between the shares of text levels (total variation). All values count, without bins.
    """
    spark, types = train.sparkSession, dict(train.dtypes)
    shared = [c for c in train.columns if c != key and types[c] in ("double", "string") and (c, types[c]) in test.dtypes]
    kinds = {kind: [c for c in shared if types[c] == t] for kind, t in (("numeric", "double"), ("text", "string"))}
    there = lambda df: df.agg(F.count("*"), *[F.count_if(F.col(f"`{c}`").isNotNull() & (~F.isnan(f"`{c}`") if types[c] == "double" else F.lit(True)))
                                              for c in shared]).first()
    (n_train, *train_there), (n_test, *test_there) = there(train), there(test)
    rows = [(c, "numeric" if types[c] == "double" else "text", 1 - a / n_train if n_train else None, 1 - b / n_test if n_test else None, a, b)
            for c, a, b in zip(shared, train_there, test_there)]
    table = spark.createDataFrame(rows, "column_name string, kind string, train_missing double, test_missing double, n_train long, n_test long")
    found = []
    if kinds["numeric"]:
        upto = running_sum(_value_counts(train, test, kinds["numeric"]), "value", ["train", "test"], ["column_name"])
        gap = F.abs(F.try_divide("cum_train", "n_train") - F.try_divide("cum_test", "n_test"))
        found.append(upto.join(F.broadcast(table), "column_name").groupBy("column_name").agg(F.max(gap).alias("distance"), F.lit(None).cast("double").alias("unseen_share")))
    if kinds["text"]:
        gap = F.abs(F.try_divide("train", "n_train") - F.try_divide("test", "n_test"))
        unseen = F.try_divide(F.sum(F.when(F.col("train") == 0, F.col("test")).otherwise(0)), F.max("n_test"))
        found.append(_value_counts(train, test, kinds["text"]).join(F.broadcast(table), "column_name").groupBy("column_name")
                     .agg((F.sum(gap) / 2).alias("distance"), unseen.alias("unseen_share")))
    if not found:
        return table.select("column_name", "kind", "train_missing", "test_missing", F.lit(None).cast("double").alias("distance"), F.lit(None).cast("double").alias("unseen_share"))
    both = found[0] if len(found) == 1 else found[0].union(found[1])
    return table.join(both, "column_name", "left").select("column_name", "kind", "train_missing", "test_missing", "distance", "unseen_share")


def irrigation_train_test_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Drift of each feature between the training and the test fields."""
    return table_drift(load(spark, folder, "irrigation_train"), load(spark, folder, "irrigation_test"))
