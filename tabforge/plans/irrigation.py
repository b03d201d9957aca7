"""Irrigation-need jobs: profiling, fitted transforms and encoders, and multiclass evaluation.

`irrigation_train` holds field observations with the label `Irrigation_Need`
(Low, Medium or High, High being rare); `irrigation_test` has the same
measurements without the label. Fitted transforms learn on the training table
only and are applied to the test table.

The evaluation jobs use a fixed stand-in model driven by soil moisture, so the
metric operators can be checked exactly without a model fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import bayes, clean, encode, features, metrics, profile, split
from tabforge.operators.clean import q
from tabforge.plans.common import load

LABEL = "Irrigation_Need"
# Label classes in sorted order (also the tie order of the argmax).
CLASSES = ["High", "Low", "Medium"]
# The eleven soil, weather and field measurements, in table order.
MEASUREMENTS = ["Soil_pH", "Soil_Moisture", "Organic_Carbon", "Electrical_Conductivity", "Temperature_C", "Humidity",
                "Rainfall_mm", "Sunlight_Hours", "Wind_Speed_kmh", "Field_Area_hectare", "Previous_Irrigation_mm"]
# The eight categorical columns, in table order.
CATEGORICALS = ["Soil_Type", "Crop_Type", "Crop_Growth_Stage", "Season", "Irrigation_Type", "Water_Source",
                "Mulching_Used", "Region"]


def train_table(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "irrigation_train")


def test_table(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "irrigation_test")


# ---------------------------------------------------------------- stand-in probabilities

def stand_in_probabilities(df: DataFrame) -> DataFrame:
    """Moisture-driven probabilities: t = clip((45 - moisture) / 45), High t^2, Medium 2t(1-t), Low (1-t)^2."""
    t = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.lit(45.0) - F.coalesce(F.col("Soil_Moisture"), F.lit(30.0))) / F.lit(45.0)))
    out = df.withColumn("_t", t).withColumns({
        "p_high": F.col("_t") * F.col("_t"),
        "p_medium": F.lit(2.0) * F.col("_t") * (F.lit(1.0) - F.col("_t")),
        "p_low": (F.lit(1.0) - F.col("_t")) * (F.lit(1.0) - F.col("_t")),
    }).drop("_t")
    return out.withColumn("predicted", metrics.argmax_label([F.col("p_high"), F.col("p_low"), F.col("p_medium")], CLASSES))


def irrigation_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    df = stand_in_probabilities(train_table(spark, folder))
    return metrics.confusion_matrix(df, LABEL, "predicted", CLASSES)


def irrigation_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    df = stand_in_probabilities(train_table(spark, folder))
    return metrics.classification_report(df, LABEL, "predicted", CLASSES)


def irrigation_log_loss(spark: SparkSession, folder: str) -> DataFrame:
    df = stand_in_probabilities(train_table(spark, folder))
    return metrics.multiclass_log_loss(df, LABEL, {"High": F.col("p_high"), "Low": F.col("p_low"),
                                                   "Medium": F.col("p_medium")})


def irrigation_misclassified(spark: SparkSession, folder: str, n: int = 25) -> DataFrame:
    df = stand_in_probabilities(train_table(spark, folder))
    p_pred = F.when(F.col("predicted") == "High", F.col("p_high")).when(F.col("predicted") == "Low", F.col("p_low")) \
              .otherwise(F.col("p_medium"))
    return metrics.misclassified(df.withColumn("p_predicted", p_pred), "id", LABEL, "predicted", n,
                                 extra=[F.col("p_predicted")])


def irrigation_predict_label(spark: SparkSession, folder: str) -> DataFrame:
    df = stand_in_probabilities(test_table(spark, folder))
    arr = F.array(F.col("p_high"), F.col("p_low"), F.col("p_medium"))
    return df.select("id", arr.alias("probabilities"), metrics.argmax_label([F.col("p_high"), F.col("p_low"), F.col("p_medium")],
                                                                           CLASSES).alias("label"))


def focus_threshold_table(df: DataFrame, label: str, p_focus: str, base_pred: str, focus: str, classes: list[str],
                          k_lo: int, k_hi: int, denom: int) -> list[dict]:
    """Override the base prediction with `focus` when p_focus >= k / denom; metrics per cut-off.

    One aggregate counts rows by (label, base prediction, cut-off bucket of p_focus);
    the small count table is enough to evaluate every cut-off.
    """
    rows = df.where(F.col(label).isNotNull()).select(
        F.col(label).alias("y"), F.col(base_pred).alias("b"),
        metrics.grid_index(F.col(p_focus), k_lo, k_hi, denom).alias("j"))
    counts = rows.groupBy("y", "b", "j").agg(F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in counts)
    out = []
    for i, k in enumerate(range(k_lo, k_hi + 1), start=1):
        tp = pred_f = sup_f = 0
        correct = {c: 0 for c in classes}
        support = {c: 0 for c in classes}
        for r in counts:
            pred = focus if r["j"] >= i else r["b"]
            if r["y"] in support:
                support[r["y"]] += r["n"]
                if pred == r["y"]:
                    correct[r["y"]] += r["n"]
            if pred == focus:
                pred_f += r["n"]
                if r["y"] == focus:
                    tp += r["n"]
            if r["y"] == focus:
                sup_f += r["n"]
        rec = tp / sup_f if sup_f else 0.0
        prec = tp / pred_f if pred_f else 0.0
        f1 = 2 * prec * rec / (prec + rec) if prec + rec else 0.0
        recalls = [correct[c] / support[c] for c in classes if support[c]]
        out.append({"threshold": k / denom, "recall": rec, "precision": prec, "f1": f1,
                    "share": pred_f / total if total else None,
                    "balanced_accuracy": sum(recalls) / len(recalls) if recalls else None})
    return out


def irrigation_focus_threshold(spark: SparkSession, folder: str) -> DataFrame:
    df = stand_in_probabilities(train_table(spark, folder))
    rows = focus_threshold_table(df, LABEL, "p_high", "predicted", "High", CLASSES, 1, 10, 20)
    return spark.createDataFrame(
        [(r["threshold"], r["recall"], r["precision"], r["f1"], r["share"], r["balanced_accuracy"]) for r in rows],
        "threshold double, high_recall double, high_precision double, high_f1 double, "
        "predicted_high_share double, balanced_accuracy double")


# ---------------------------------------------------------------- profiling

def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(train_table(spark, folder), LABEL)


def class_means(spark: SparkSession, folder: str) -> DataFrame:
    return profile.class_means(train_table(spark, folder), LABEL, MEASUREMENTS)


def crosstab_share(spark: SparkSession, folder: str) -> DataFrame:
    return profile.crosstab_share(train_table(spark, folder), "Soil_Type", LABEL, ["Low", "Medium", "High"])


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe_numeric(train_table(spark, folder), MEASUREMENTS)


def column_overview(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_overview(train_table(spark, folder))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profile.box_stats(train_table(spark, folder), LABEL, MEASUREMENTS)


# ---------------------------------------------------------------- fitted transforms

def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    medians = clean.fit_medians(train_table(spark, folder), MEASUREMENTS)
    return clean.impute_constant(test_table(spark, folder), medians).select("id", *MEASUREMENTS)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    mom = features.fit_moments(train_table(spark, folder), MEASUREMENTS)
    return test_table(spark, folder).select(
        "id", *[features.standardize(q(c), mom[c]["mean"], mom[c]["std"]).alias(c) for c in MEASUREMENTS])


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    mom = features.fit_moments(train_table(spark, folder), MEASUREMENTS)
    return test_table(spark, folder).select(
        "id", *[features.minmax(q(c), mom[c]["min"], mom[c]["max"]).alias(c) for c in MEASUREMENTS])


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    codes = encode.fit_label_codes(train_table(spark, folder), CATEGORICALS)
    out = encode.apply_lookup(test_table(spark, folder), codes, CATEGORICALS, "code", default=-1, out_type="int")
    return out.select("id", *CATEGORICALS)


def frequency_encode(spark: SparkSession, folder: str) -> DataFrame:
    freq = encode.fit_frequencies(train_table(spark, folder), CATEGORICALS)
    out = encode.apply_lookup(test_table(spark, folder), freq, CATEGORICALS, "share", out_type="double")
    return out.select("id", *CATEGORICALS)


def bin_quantile(spark: SparkSession, folder: str, q_bins: int = 5) -> DataFrame:
    edges = features.fit_quantile_edges(train_table(spark, folder), ["Field_Area_hectare", "Rainfall_mm"], q_bins)
    return test_table(spark, folder).select(
        "id", features.quantile_code(F.col("Field_Area_hectare"), edges["Field_Area_hectare"]).alias("field_area_bin"),
        features.quantile_code(F.col("Rainfall_mm"), edges["Rainfall_mm"]).alias("rainfall_bin"))


def quantile_flags(spark: SparkSession, folder: str) -> DataFrame:
    from tabforge.functions.quantiles import fit_quantiles
    train = train_table(spark, folder)
    qs = fit_quantiles(train, ["Humidity", "Temperature_C", "Soil_Moisture"], [0.25, 0.5, 0.75])
    return test_table(spark, folder).select(
        "id", features.threshold_flag(F.col("Humidity"), ">=", qs["Humidity"][0.5]).alias("high_humidity"),
        features.threshold_flag(F.col("Temperature_C"), ">=", qs["Temperature_C"][0.75]).alias("hot_temp"),
        features.threshold_flag(F.col("Soil_Moisture"), "<=", qs["Soil_Moisture"][0.25]).alias("low_soil_moisture"))


def cross_categories(spark: SparkSession, folder: str) -> DataFrame:
    df = train_table(spark, folder)
    pairs = [("Crop_Type", "Crop_Growth_Stage"), ("Soil_Type", "Crop_Type"), ("Crop_Type", "Soil_Type")]
    items = [F.struct(F.lit(f"{a}__{b}").alias("pair"), features.cross(F.col(a), F.col(b)).alias("level")) for a, b in pairs]
    long = df.select(F.explode(F.array(*items)).alias("x")).select("x.*")
    total = df.count()
    return long.groupBy("pair", "level").agg(F.count(F.lit(1)).alias("n")).select(
        "pair", "level", F.col("n").cast("bigint"), (F.col("n") / F.lit(float(total))).alias("share"))


def add_domain_features(df: DataFrame) -> DataFrame:
    """Water balance, heat dryness, per-hectare rates, logs, squares, products and crossed categories."""
    c = F.col
    return df.withColumns({
        "Water_Available": c("Rainfall_mm") + c("Previous_Irrigation_mm"),
    }).withColumns({
        "Moisture_Deficit": c("Water_Available") - c("Soil_Moisture"),
        "Heat_Dryness": c("Temperature_C") * (F.lit(100.0) - c("Humidity")),
        "Rainfall_per_Hectare": features.safe_ratio(c("Rainfall_mm"), c("Field_Area_hectare")),
        "Previous_Irrigation_per_Hectare": features.safe_ratio(c("Previous_Irrigation_mm"), c("Field_Area_hectare")),
        "log_Rainfall_mm": features.log1p_clipped(c("Rainfall_mm")),
        "log_Previous_Irrigation_mm": features.log1p_clipped(c("Previous_Irrigation_mm")),
        "temp_sq": c("Temperature_C") * c("Temperature_C"),
        "humidity_x_temp": c("Humidity") * c("Temperature_C"),
        "moisture_x_temp": c("Soil_Moisture") * c("Temperature_C"),
        "Crop_Stage": features.cross(c("Crop_Type"), c("Crop_Growth_Stage")),
        "Soil_Crop": features.cross(c("Soil_Type"), c("Crop_Type")),
    })


DOMAIN_FEATURES = ["Water_Available", "Moisture_Deficit", "Heat_Dryness", "Rainfall_per_Hectare",
                   "Previous_Irrigation_per_Hectare", "log_Rainfall_mm", "log_Previous_Irrigation_mm", "temp_sq",
                   "humidity_x_temp", "moisture_x_temp"]


def irrigation_domain_features(spark: SparkSession, folder: str) -> DataFrame:
    return add_domain_features(train_table(spark, folder)).select("id", *DOMAIN_FEATURES, "Crop_Stage", "Soil_Crop")


def polynomial_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.to_long(train_table(spark, folder), "id", features.polynomial_items(MEASUREMENTS, 2))


def multiclass_target_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold class shares for training rows (fold = id mod 5), full-train shares for test rows."""
    cols = ["Crop_Type", "Soil_Type"]
    train = train_table(spark, folder).withColumn("_fold", F.pmod(F.col("id"), F.lit(5)))
    oof = encode.oof_class_shares(train, cols, LABEL, CLASSES, "_fold", "id")
    lookup, prior = encode.full_class_shares(train, cols, LABEL, CLASSES)
    test = test_table(spark, folder)
    long = test.select("id", F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), q(c).cast("string").alias("level"))
                                                 for c in cols])).alias("x")).select("id", "x.*")
    prior_map = F.create_map(*[x for k in CLASSES for x in (F.lit(k), F.lit(prior[k]))])
    test_enc = long.select("*", F.explode(F.array(*[F.lit(k) for k in CLASSES])).alias("class"))
    test_enc = test_enc.join(lookup, ["column_name", "level", "class"], "left").select(
        "id", "column_name", "class", F.coalesce(F.col("value"), F.element_at(prior_map, F.col("class"))).alias("value"))
    both = oof.unionByName(test_enc)
    return both.select("id", F.concat(F.col("column_name"), F.lit("__target_"), F.col("class"), F.lit("_te")).alias("encoded_column"),
                       "value")


# ---------------------------------------------------------------- splits

def assign_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    return split.assign_folds(train_table(spark, folder).select("id", LABEL), ["id"], k, LABEL, seed).select("id", "fold")


def stratified_sample(spark: SparkSession, folder: str, n: int = 50000, seed: int = 42) -> DataFrame:
    return split.stratified_sample(train_table(spark, folder).select("id", LABEL), ["id"], LABEL, n, seed)


# ---------------------------------------------------------------- Gaussian naive Bayes

def gaussian_nb_fit(spark: SparkSession, folder: str) -> DataFrame:
    model = bayes.fit_gaussian_nb(train_table(spark, folder), LABEL, MEASUREMENTS, CLASSES)
    return spark.createDataFrame(model.rows(), "Irrigation_Need string, feature string, prior double, mean double, variance double")


def gaussian_nb_score(spark: SparkSession, folder: str) -> DataFrame:
    model = bayes.fit_gaussian_nb(train_table(spark, folder), LABEL, MEASUREMENTS, CLASSES)
    scored = model.posterior_columns(test_table(spark, folder))
    pred = metrics.argmax_label([F.col("p_high"), F.col("p_low"), F.col("p_medium")], CLASSES)
    return scored.select("id", "p_high", "p_low", "p_medium", pred.alias("prediction"))


def irrigation_bayes_cross_validate(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Balanced accuracy per fold (fold = id mod k) of models fitted on the other folds, one pass to fit."""
    train = bayes.complete_rows(train_table(spark, folder), LABEL, MEASUREMENTS).withColumn(
        "_fold", F.pmod(F.col("id"), F.lit(k)).cast("int"))
    models = bayes.fit_leave_group_out(train, LABEL, MEASUREMENTS, CLASSES, F.col("_fold"))
    scored = bayes.posterior_by_group(train, models, F.col("_fold"), CLASSES)
    pred = metrics.argmax_label([F.col("p_high"), F.col("p_low"), F.col("p_medium")], CLASSES)
    per = (scored.select("_fold", F.col(LABEL).alias("y"), pred.alias("p"))
                 .groupBy("_fold", "y").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("y") == F.col("p")).alias("ok")))
    folds = per.groupBy(F.col("_fold").alias("fold")).agg(F.sum("n").alias("n"), F.avg(F.col("ok") / F.col("n")).alias("balanced_accuracy"))
    folds = folds.select(F.col("fold").cast("int"), F.col("n").cast("bigint"), "balanced_accuracy",
                         F.lit(None).cast("double").alias("spread"))
    summary = folds.agg(F.lit(-1).alias("fold"), F.sum("n").cast("bigint").alias("n"),
                        F.avg("balanced_accuracy").alias("balanced_accuracy"),
                        F.stddev_pop("balanced_accuracy").alias("spread"))
    return folds.unionByName(summary)


def irrigation_rare_class_bayes(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Naive Bayes on 80% (stratified), then lower the cut-off at which High overrides the argmax."""
    rows = bayes.complete_rows(train_table(spark, folder), LABEL, MEASUREMENTS)
    parts = split.stratified_split(rows, ["id"], LABEL, {"holdout": 0.2}, seed, col="_part", rest="fit").persist()
    model = bayes.fit_gaussian_nb(parts.where(F.col("_part") == "fit"), LABEL, MEASUREMENTS, CLASSES)
    held = model.posterior_columns(parts.where(F.col("_part") == "holdout"))
    # tie order of the base prediction for this report: Low, Medium, High
    base = metrics.argmax_label([F.col("p_low"), F.col("p_medium"), F.col("p_high")], ["Low", "Medium", "High"])
    held = held.withColumn("_base", base)
    table = focus_threshold_table(held, LABEL, "p_high", "_base", "High", CLASSES, 1, 10, 20)
    parts.unpersist()
    return spark.createDataFrame(
        [(r["threshold"], r["recall"], r["precision"], r["f1"], r["share"], r["balanced_accuracy"]) for r in table],
        "cutoff double, high_recall double, high_precision double, high_f1 double, "
        "predicted_high_share double, balanced_accuracy double")
