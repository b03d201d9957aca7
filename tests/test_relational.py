"""Relational helpers and search utilities on small tables built in the tests."""

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tabforge.operators import relational as R


def test_row_totals_and_casts(spark):
    df = spark.createDataFrame([(1.0, None, "3"), (None, None, "x")], "a double, b double, c string")
    out = R.cast_columns(R.row_totals(df, ["a", "b"], mean=True), {"c": "int"}).collect()
    assert out[0].total == 1.0 and out[1].total is None and out[0].c == 3 and out[1].c is None


def test_lookup_take_rows_diff_and_union(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "z")], "id int, k string")
    table = spark.createDataFrame([("a", 10), ("b", 20)], "k string, v int")
    got = {r.id: r.v for r in R.lookup(df, table, "k", "v", default=-1).collect()}
    assert got == {1: 10, 2: 20, 3: -1}
    keys = spark.createDataFrame([(2,), (2,), (3,)], "id int")
    assert sorted(r.id for r in R.take_rows(df, keys, "id").collect()) == [2, 3]
    feats = spark.createDataFrame([("x",), ("y",), ("x",)], "feature string")
    kept = spark.createDataFrame([("y",)], "feature string")
    assert [r.feature for r in R.feature_set_diff(feats, kept).collect()] == ["x"]
    assert R.union_rows([df, df]).count() == 6


def test_shuffle_order_is_a_permutation(spark):
    df = spark.createDataFrame([(i,) for i in range(50)], "id long")
    ranks = sorted(r.shuffle_rank for r in R.shuffle_order(df, "id", 7).collect())
    assert ranks == list(range(1, 51))


def test_function_stage_in_pipeline(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    stage = R.FunctionStage(fn=lambda d: d.withColumn("y", F.col("x") * 2))
    out = Pipeline(stages=[stage]).fit(df).transform(df)
    assert [r.y for r in out.collect()] == [2, 4]
