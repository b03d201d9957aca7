"""Occupancy forecasting models on clean intervals: regressors against the seasonal baseline,
usage-band classifiers and a forest regressor scored on the later period.

Features: location (indexed, nominal), weekday, hour, half hour, month and a
weekend flag from the interval start; label `avg_utilization`. Training rows
are intervals before the cut-off, test rows the later ones.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import metrics, models
from tabforge.plans.occupancy import (HIGH_BAND, LOW_BAND, TRAIN_CUTOFF, add_calendar, band, clean_intervals, exports,
                                      seasonal_baseline, time_split)

CALENDAR = ["weekday", "hour", "half_hour", "month", "weekend"]
BANDS = ["low", "medium", "high"]


def interval_frame(spark: SparkSession, folder: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    ci = time_split(clean_intervals(exports(spark, folder)), cutoff)
    return add_calendar(ci).withColumn("weekend", F.col("is_weekend").cast("double")).persist()


def design(train: DataFrame, one_hot: bool, calendar: list[str] = CALENDAR):
    """Location index (nominal for trees, one-hot for linear models) plus calendar columns."""
    idx = StringIndexer(inputCol="location", outputCol="location_idx", handleInvalid="keep").fit(train)
    enc = OneHotEncoder(inputCols=["location_idx"], outputCols=["location_vec"], handleInvalid="keep").fit(idx.transform(train)) \
        if one_hot else None

    def apply(df: DataFrame) -> DataFrame:
        out = idx.transform(df.withColumns({c: F.col(c).cast("double") for c in calendar}))
        loc = "location_idx"
        if enc is not None:
            out = enc.transform(out)
            loc = "location_vec"
        return VectorAssembler(inputCols=[loc] + calendar, outputCol=models.FEATURES).transform(out)
    return apply


def fit_regressor(kind: str, train: DataFrame, calendar: list[str] = CALENDAR):
    apply = design(train, one_hot=(kind == "linear"), calendar=calendar)
    data = models.training_frame(apply(train).withColumn("label", F.col("avg_utilization")))
    bins = models.tree_bins(data, ["location_idx"])
    if kind == "linear":
        est = LinearRegression(featuresCol=models.FEATURES, labelCol="label")
    elif kind == "forest":
        est = RandomForestRegressor(featuresCol=models.FEATURES, labelCol="label", numTrees=100, maxDepth=8, maxBins=bins, seed=42)
    else:
        est = GBTRegressor(featuresCol=models.FEATURES, labelCol="label", maxIter=40, maxDepth=4, stepSize=0.1, maxBins=bins,
                           seed=42)
    return apply, est.fit(data)


def utilization_forest_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Forest prediction of average utilization for every later interval, also where the actual value is missing."""
    df = interval_frame(spark, folder)
    train, test = df.where((F.col("split") == "train") & F.col("avg_utilization").isNotNull()), df.where(F.col("split") == "test")
    apply, model = fit_regressor("forest", train, ["hour", "weekday", "month", "weekend"])
    return model.transform(apply(test)).select("location", "interval_start", F.col("avg_utilization").alias("actual"),
                                               F.col("prediction").alias("predicted"))


def occupancy_forecast_compare(spark: SparkSession, folder: str) -> DataFrame:
    """Test RMSE, MAE and R2 of the seasonal baseline and three regressors on the same test rows."""
    df = interval_frame(spark, folder)
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    base = seasonal_baseline(df).select("location", "interval_start", "actual", "predicted")
    parts = [metrics.regression_metrics(base, "actual", "predicted").select(F.lit("baseline").alias("model"), "*")]
    fit_rows = train.where(F.col("avg_utilization").isNotNull())
    for kind in ("linear", "forest", "boosted"):
        apply, model = fit_regressor(kind, fit_rows)
        scored = model.transform(apply(test)).select(F.col("avg_utilization").alias("actual"), F.col("prediction").alias("predicted"))
        parts.append(metrics.regression_metrics(scored, "actual", "predicted").select(F.lit(kind).alias("model"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model", F.col("n").alias("n_test"), "rmse", "mae", "r2")


def occupancy_band_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Tree and logistic classifiers of the usage band; recall per class and balanced accuracy on test rows."""
    df = interval_frame(spark, folder).where(F.col("avg_utilization").isNotNull())
    df = df.withColumn("band", band(F.col("avg_utilization"), LOW_BAND, HIGH_BAND)).withColumn(
        "label", (F.array_position(F.array(*[F.lit(b) for b in BANDS]), F.col("band")) - 1).cast("double"))
    train, test = df.where(F.col("split") == "train"), df.where(F.col("split") == "test")
    rows = []
    for kind in ("tree", "logistic"):
        apply = design(train, one_hot=(kind == "logistic"))
        data = models.training_frame(apply(train))
        est = DecisionTreeClassifier(featuresCol=models.FEATURES, labelCol="label", maxDepth=6, seed=42,
                                     maxBins=models.tree_bins(data, ["location_idx"])) if kind == "tree" \
            else LogisticRegression(featuresCol=models.FEATURES, labelCol="label", family="multinomial", maxIter=200)
        scored = est.fit(data).transform(apply(test))
        rec = scored.groupBy("label").agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("r")).collect()
        recalls = {BANDS[int(r["label"])]: r["r"] for r in rec}
        rows += [(kind, b, recalls[b]) for b in BANDS if b in recalls]
        rows.append((kind, "all", sum(recalls.values()) / len(recalls) if recalls else None))
    return spark.createDataFrame(rows, "model string, class string, value double")
