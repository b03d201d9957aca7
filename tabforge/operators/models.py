"""Model fitting and scoring on `pyspark.ml`.

Learners are MLlib estimators; this module maps the tabular-ML vocabulary
(C, n_estimators, learning_rate, ...) onto their parameters, refuses settings
MLlib has no equivalent for, and adds what MLlib lacks: multiclass boosting as
one binary GBT per class with normalised probabilities, fold-wise fitting on a
fold column, and early stopping for the neural classifier.

Training inputs are persisted while a learner iterates over them and released
afterwards.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.classification import (GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier,
                                       RandomForestClassifier)
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.operators.metrics import argmax_label

FEATURES = "features"


# Rows of one partition of a training input. A learner starts a task per partition in every iteration.
TRAINING_ROWS = 100_000


def training_frame(df: DataFrame, rows: int = TRAINING_ROWS, count: int | None = None) -> DataFrame:
    """Training input, persisted on as many partitions as its rows fill; unpersist it after the fit.

    Rows are dealt and sorted by a hash of their values, so a seeded learner repeats its result whatever
    the partitions of `df`. `count` is the number of rows, where it is known.
    """
    n = max(1, math.ceil((df.count() if count is None else count) / rows))
    keyed = df.withColumn("_deal", F.xxhash64(*df.columns))
    return keyed.repartition(n, "_deal").sortWithinPartitions("_deal").drop("_deal").persist()


def fit(estimator, df: DataFrame):
    """Fit on a training frame of `df`, released afterwards."""
    data = training_frame(df)
    try:
        return estimator.fit(data)
    finally:
        data.unpersist()


def fit_all(pairs: list[tuple], max_workers: int = 8) -> list:
    """Fit several (estimator, DataFrame) pairs concurrently; Spark runs their jobs side by side."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        return list(pool.map(lambda p: p[0].fit(p[1]), pairs))


def assemble(df: DataFrame, cols: list[str], out: str = FEATURES) -> DataFrame:
    """Dense feature vector from named double columns (nulls must be imputed first)."""
    return VectorAssembler(inputCols=cols, outputCol=out, handleInvalid="error").transform(df)


def tree_bins(df: DataFrame, indexed: list[str], least: int = 32) -> int:
    """Bins that trees need for these indexed columns: one for each level, or `least`."""
    return max([least, *(len(df.schema[c].metadata["ml_attr"]["vals"]) for c in indexed)])


def p_one(col: str = "probability") -> Column:
    """Probability of class 1 from a probability vector."""
    return vector_to_array(F.col(col))[1]


# ---------------------------------------------------------------- parameter mapping

# Boosting settings with an MLlib equivalent, and where they go.
BOOSTING_PARAMS = {
    "n_estimators": "maxIter", "iterations": "maxIter", "learning_rate": "stepSize", "max_depth": "maxDepth",
    "depth": "maxDepth", "subsample": "subsamplingRate", "colsample_bytree": "featureSubsetStrategy",
    "min_child_samples": "minInstancesPerNode", "min_samples_leaf": "minInstancesPerNode", "border_count": "maxBins",
    "max_bins": "maxBins", "seed": "seed",
}
# Settings of other boosting libraries that MLlib cannot honour.
UNSUPPORTED_BOOSTING = {"num_leaves", "reg_alpha", "reg_lambda", "l2_leaf_reg", "bagging_temperature",
                        "random_strength", "min_child_weight", "gamma"}


def boosting_params(params: dict) -> dict:
    """Map boosting settings onto GBT parameters; unsupported ones raise instead of being ignored."""
    out = {}
    for k, v in params.items():
        if k in UNSUPPORTED_BOOSTING:
            raise ValueError(f"boosting setting {k!r} has no equivalent in the gradient-boosted trees learner")
        if k not in BOOSTING_PARAMS:
            raise ValueError(f"unknown boosting setting {k!r}")
        target = BOOSTING_PARAMS[k]
        if target == "featureSubsetStrategy" and isinstance(v, float):
            v = str(v) if v < 1.0 else "all"
        out[target] = v
    return out


def logistic(C: float = 1.0, penalty: str = "l2", n_rows: float | None = None, weight_col: str | None = None,
             multinomial: bool = False, max_iter: int = 200, label: str = "label") -> LogisticRegression:
    """Logistic regression with inverse strength C on the summed loss (regParam = 1 / (C * n))."""
    reg = 1.0 / (C * n_rows) if n_rows else 1.0 / C
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=label, regParam=reg,
                            elasticNetParam=1.0 if penalty == "l1" else 0.0, standardization=False, maxIter=max_iter,
                            family="multinomial" if multinomial else "auto")
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def forest(n_trees: int = 100, max_depth: int = 12, min_leaf: int = 1, subset: str = "sqrt", seed: int = 42,
           weight_col: str | None = None, bootstrap: bool = True, label: str = "label") -> RandomForestClassifier:
    rf = RandomForestClassifier(featuresCol=FEATURES, labelCol=label, numTrees=n_trees, maxDepth=min(max_depth, 30),
                                minInstancesPerNode=min_leaf, featureSubsetStrategy=subset, seed=seed,
                                bootstrap=bootstrap)
    if weight_col:
        rf.setWeightCol(weight_col)
    return rf


def boosted(params: dict | None = None, weight_col: str | None = None, label: str = "label") -> GBTClassifier:
    """Boosted trees; every 10 iterations are checkpointed, so a lost executor never replays them all."""
    mapped = {"maxIter": 50, "maxDepth": 4, "stepSize": 0.1, "seed": 42, "checkpointInterval": 10}
    mapped.update(boosting_params(params or {}))
    gbt = GBTClassifier(featuresCol=FEATURES, labelCol=label, **mapped)
    if weight_col:
        gbt.setWeightCol(weight_col)
    return gbt


def mlp(n_features: int, hidden: tuple = (64, 32), n_classes: int = 2, max_iter: int = 100, seed: int = 42,
        label: str = "label", block_size: int = 128) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(featuresCol=FEATURES, labelCol=label,
                                          layers=[n_features, *hidden, n_classes], maxIter=max_iter, seed=seed,
                                          blockSize=block_size)


# ---------------------------------------------------------------- multiclass boosting

class OneVsRestBoosting:
    """Multiclass boosting: one binary GBT per class, probabilities normalised to sum to 1.

    MLlib's GBT is binary only and `OneVsRest` has no probability output, so the
    per-class models are kept here.
    """

    def __init__(self, classes: list[str], label: str, params: dict | None = None, balanced: bool = True):
        self.classes, self.label, self.params, self.balanced = classes, label, params or {}, balanced
        self.models = {}

    def fit(self, df: DataFrame) -> "OneVsRestBoosting":
        """One binary model per class; with `balanced`, each class's rows weigh (others / members) so a
        rare class is not drowned out (the normalised probabilities then target balanced accuracy)."""
        data = training_frame(df.select(self.label, FEATURES))
        counts = {r[0]: r[1] for r in data.groupBy(self.label).count().collect()} if self.balanced else {}
        total = sum(counts.values())
        pairs = []
        for k in self.classes:
            frame = data.withColumn("_bin", (F.col(self.label) == F.lit(k)).cast("double"))
            weight_col = None
            if self.balanced and counts.get(k):
                pos_w = (total - counts[k]) / counts[k]
                frame = frame.withColumn("_w", F.when(F.col("_bin") == 1.0, F.lit(pos_w)).otherwise(F.lit(1.0)))
                weight_col = "_w"
            pairs.append((boosted(self.params, weight_col=weight_col, label="_bin"), frame))
        for k, m in zip(self.classes, fit_all(pairs, max_workers=len(self.classes))):
            self.models[k] = m
        data.unpersist()
        return self

    def transform(self, df: DataFrame, prefix: str = "p_") -> DataFrame:
        out = df
        for k in self.classes:
            m = self.models[k]
            out = (m.setPredictionCol(f"_pred_{k}").setProbabilityCol(f"_prob_{k}").setRawPredictionCol(f"_raw_{k}")
                     .transform(out).withColumn(f"_p_{k}", p_one(f"_prob_{k}"))
                     .drop(f"_pred_{k}", f"_prob_{k}", f"_raw_{k}"))
        total = sum([F.col(f"_p_{k}") for k in self.classes], F.lit(0.0))
        out = out.withColumns({f"{prefix}{k.lower()}": F.col(f"_p_{k}") / total for k in self.classes})
        out = out.drop(*[f"_p_{k}" for k in self.classes])
        return out.withColumn("prediction_label", argmax_label([F.col(f"{prefix}{k.lower()}") for k in self.classes],
                                                               self.classes))

    def importances(self) -> list[float]:
        """Per-feature importance summed over the class models, normalised to sum to 1."""
        total = None
        for m in self.models.values():
            v = m.featureImportances.toArray()
            total = v if total is None else total + v
        s = float(total.sum()) if total is not None else 0.0
        return [float(x) / s if s else 0.0 for x in total]


def balanced_accuracy(df: DataFrame, actual: str, predicted: str) -> float:
    """Mean recall over the classes present, from one grouped aggregate."""
    r = (df.groupBy(F.col(actual).alias("y")).agg((F.count_if(F.col(actual) == F.col(predicted)) / F.count(F.lit(1))).alias("rec"))
           .agg(F.avg("rec")).first()[0])
    return float(r) if r is not None else float("nan")


def index_categoricals(train: DataFrame, cols: list[str], suffix: str = "_idx") -> Pipeline:
    """String indexers (sorted order) that keep unseen levels as an extra index."""
    stages = [StringIndexer(inputCol=c, outputCol=c + suffix, stringOrderType="alphabetAsc", handleInvalid="keep")
              for c in cols]
    return Pipeline(stages=stages)
