"""Model-layer behaviour on small synthetic tables built in the tests."""

import pytest
from pyspark.sql import functions as F

from tabforge.operators import models


def _frame(spark, n=300):
    # made-up rows: three classes separated by the first feature
    rows = [(float(i % 7), float((i * 13) % 11), ["a", "b", "c"][(i % 7) // 3 if i % 7 < 6 else 2]) for i in range(n)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, y string")
    return models.assemble(df, ["x1", "x2"])


def test_unsupported_boosting_setting_is_refused():
    with pytest.raises(ValueError):
        models.boosting_params({"num_leaves": 31})
    with pytest.raises(ValueError):
        models.boosting_params({"no_such_setting": 1})
    assert models.boosting_params({"n_estimators": 5, "learning_rate": 0.2}) == {"maxIter": 5, "stepSize": 0.2}


def test_one_vs_rest_probabilities_sum_to_one(spark):
    df = _frame(spark)
    booster = models.OneVsRestBoosting(["a", "b", "c"], "y", {"n_estimators": 3, "max_depth": 2}).fit(df)
    out = booster.transform(df)
    bad = out.where(F.abs(F.col("p_a") + F.col("p_b") + F.col("p_c") - 1) > 1e-9).count()
    assert bad == 0 and out.where(F.col("prediction_label").isNull()).count() == 0
