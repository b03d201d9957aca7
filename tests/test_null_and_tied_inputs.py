"""Inputs that are null or tied count as the rules say, on rows worked out by hand."""
from tabforge.operators.models import index_categoricals, training_frame, tree_bins
from tabforge.operators.profile import box_stats, describe_numeric
from tabforge.plans.campaign import rule_prediction
from tabforge.plans.occupancy_models import interval_frame, utilization_forest_regressor


def test_missing_outcome_is_no_success(spark):
    df = spark.createDataFrame([(20.0, None, 0.0, 1.0), (20.0, "success", 0.0, 1.0), (1.0, None, 0.0, 1.0)], "m double, o string, e double, a double")
    assert [r.p for r in df.select(rule_prediction(df.m, df.o, df.e, df.a).alias("p")).collect()] == [1, 1, 0]


def test_training_partitions_follow_the_rows(spark):
    few, many = training_frame(spark.range(100, numPartitions=6)), training_frame(spark.range(100), rows=20)
    assert (few.rdd.getNumPartitions(), many.rdd.getNumPartitions()) == (1, 5)
    again = training_frame(spark.range(100, numPartitions=3).repartition(4), rows=20)
    assert many.collect() == again.collect()  # the same rows in the same order, however they came
    for frame in (few, many, again):
        frame.unpersist()


def test_columns_without_values_stay_in_profiles(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", 3.0, float("nan")), ("b", None, None)], "y string, v double, w double")
    got = {r.column_name: r for r in describe_numeric(df, ["v", "w"]).collect()}
    assert (got["v"]["count"], got["v"]["mean"], got["v"]["median"]) == (2, 2.0, 2.0)
    assert (got["w"]["count"], got["w"]["mean"], got["w"]["max"], got["w"]["q25"]) == (0, None, None, None)
    boxes = {(r.column_name, r.y): (r.median, r.whisker_hi, r.n_outliers) for r in box_stats(df, "y", ["v", "w"]).collect()}
    assert boxes == {("v", "a"): (2.0, 3.0, 0), ("v", "b"): (None, None, 0), ("w", "a"): (None, None, 0), ("w", "b"): (None, None, 0)}


def test_trees_have_a_bin_for_every_level(spark):
    df = spark.range(50).selectExpr("cast(id as string) as level")
    assert tree_bins(index_categoricals(df, ["level"]).fit(df).transform(df), ["level_idx"]) == 51


def test_forest_predicts_every_later_interval(spark, small_dir):
    rows = utilization_forest_regressor(spark, small_dir).collect()
    frame = interval_frame(spark, small_dir)
    assert len(rows) == len({(r.location, r.interval_start) for r in rows}) == frame.where("split = 'test'").count() > 0
    low, high, mean = frame.where("split = 'train'").selectExpr("min(avg_utilization)", "max(avg_utilization)", "avg(avg_utilization)").first()
    assert all(low <= r.predicted <= high for r in rows)
    known = [r for r in rows if r.actual is not None]
    assert sum((r.actual - r.predicted) ** 2 for r in known) < sum((r.actual - mean) ** 2 for r in known)
