"""Classification and regression metrics as aggregates.

Every metric is computed from conditional counts in one aggregate pass over
the scored rows; sweeps over many cut-offs bucket each score once against the
grid and suffix-sum the small count table, instead of rescanning per cut-off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabforge.functions.running import running_sum


def safe_div(a: Column, b: Column) -> Column:
    """a / b, 0 when b is 0 (the 0-on-0/0 convention of classification reports)."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def binary_metric_columns(tp: Column, fp: Column, tn: Column, fn: Column) -> dict[str, Column]:
    """Accuracy, precision, recall, F1 of class 1 and balanced accuracy from the four counts.

    Balanced accuracy averages the recalls of the classes present in the labels.
    """
    pos = tp + fn
    neg = tn + fp
    n = pos + neg
    precision = safe_div(tp, tp + fp)
    recall = safe_div(tp, pos)
    f1 = safe_div(2 * precision * recall, precision + recall)
    rec0 = safe_div(tn, neg)
    n_cls = F.when(pos > 0, 1).otherwise(0) + F.when(neg > 0, 1).otherwise(0)
    bal = F.try_divide(F.when(pos > 0, recall).otherwise(0.0) + F.when(neg > 0, rec0).otherwise(0.0), n_cls)
    return {
        "accuracy": F.try_divide((tp + tn).cast("double"), n),
        "precision": precision,
        "recall": recall,
        "f1": f1,
        "balanced_accuracy": bal,
    }


def binary_counts(df: DataFrame, label: str, score: str, threshold: float) -> DataFrame:
    """One row: n, tp, fp, tn, fn with prediction 1 when score >= threshold."""
    y = F.col(label)
    pred = F.col(score) >= F.lit(float(threshold))
    return df.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((y == 1) & pred).alias("tp"),
        F.count_if((y == 0) & pred).alias("fp"),
        F.count_if((y == 0) & ~pred).alias("tn"),
        F.count_if((y == 1) & ~pred).alias("fn"),
    )


def classification_metrics(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1 and balanced accuracy of `score >= threshold`."""
    counts = binary_counts(df, label, score, threshold)
    m = binary_metric_columns(F.col("tp"), F.col("fp"), F.col("tn"), F.col("fn"))
    return counts.select(F.lit(float(threshold)).alias("threshold"), "n", *[v.alias(k) for k, v in m.items()])


def grid_index(score: Column, k_lo: int, k_hi: int, denom: int) -> Column:
    """Number of cut-offs t_k = k / denom (k_lo <= k <= k_hi) with t_k <= score.

    Computed arithmetically, then corrected by comparing against the exact double
    of each neighbouring cut-off so the result agrees with `score >= k / denom`.
    """
    raw = F.floor(score * F.lit(float(denom))).cast("bigint")
    k = F.when(score >= (raw + 1) / F.lit(float(denom)), raw + 1) \
         .when(score < raw / F.lit(float(denom)), raw - 1).otherwise(raw)
    clipped = F.least(F.greatest(k, F.lit(k_lo - 1)), F.lit(k_hi))
    return F.when(score.isNull(), F.lit(0)).otherwise(clipped - F.lit(k_lo - 1)).cast("int")


def threshold_sweep(df: DataFrame, label: str, score: str, k_lo: int, k_hi: int, denom: int) -> DataFrame:
    """Binary metrics at every cut-off k / denom for k in [k_lo, k_hi], from one aggregate.

    Each row lands in the bucket of how many cut-offs it reaches; a row counts as
    predicted positive at cut-off index i when its bucket is greater than i.
    """
    spark = df.sparkSession
    y = F.col(label)
    counts = (df.select(grid_index(F.col(score), k_lo, k_hi, denom).alias("j"), y.alias("y"))
                .groupBy("j").agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")))
    grid = spark.range(k_lo, k_hi + 1).select((F.col("id") - (k_lo - 1)).cast("int").alias("i"),
                                              (F.col("id") / F.lit(float(denom))).alias("threshold"))
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = int(totals["P"] or 0), int(totals["N"] or 0)
    # predicted positive at cut-off index i (1-based) when the bucket j >= i: a suffix sum over i
    suffix = Window.orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = (grid.join(counts, grid["i"] == counts["j"], "left")
                .select("i", "threshold", F.coalesce("pos", F.lit(0)).alias("pos"), F.coalesce("neg", F.lit(0)).alias("neg"))
                .select("i", "threshold", F.sum("pos").over(suffix).alias("tp"), F.sum("neg").over(suffix).alias("fp"),
                        F.lit(P).alias("P"), F.lit(N).alias("N")))
    m = binary_metric_columns(F.col("tp"), F.col("fp"), F.col("N") - F.col("fp"), F.col("P") - F.col("tp"))
    return base.select("threshold", *[v.alias(k) for k, v in m.items()]).orderBy("threshold")


def best_threshold(sweep: DataFrame, default: float = 0.5) -> DataFrame:
    """Rows 'best' (max F1, then balanced accuracy, then lowest cut-off) and 'default' of a sweep."""
    order = Window.orderBy(F.col("f1").desc(), F.col("balanced_accuracy").desc(), F.col("threshold").asc())
    ranked = sweep.withColumn("_r", F.row_number().over(order))
    best = ranked.where("_r = 1").withColumn("choice", F.lit("best"))
    dflt = ranked.where(F.abs(F.col("threshold") - F.lit(default)) < 1e-12).withColumn("choice", F.lit("default"))
    cols = ["choice", "threshold", "f1", "balanced_accuracy", "precision", "recall"]
    return best.select(*cols).unionByName(dflt.select(*cols))


def score_label_counts(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Distinct scores (per group) with their positive and negative counts; null scores dropped."""
    y = F.col(label)
    return (df.where(F.col(score).isNotNull() & y.isin(0, 1))
              .groupBy(*(by or []), F.col(score).cast("double").alias("s"))
              .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))


def roc_auc(df: DataFrame, label: str, score: str, by: list[str] | None = None) -> DataFrame:
    """Exact area under the ROC curve, ties counting one half: (by...,) n_pos, n_neg, auc.

    Equals the Mann-Whitney statistic: for each distinct score, positives there
    beat the negatives scored lower and tie with the negatives scored equal.
    """
    by = list(by or [])
    per = running_sum(score_label_counts(df, label, score, by), "s", ["neg"], keys=by, inclusive=False)
    grouped = per.groupBy(*by) if by else per.groupBy()
    agg = grouped.agg(F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"),
                      F.sum(F.col("pos") * (F.col("cum_neg") + 0.5 * F.col("neg"))).alias("_u"))
    return agg.select(*by, F.coalesce("n_pos", F.lit(0)).cast("bigint").alias("n_pos"),
                      F.coalesce("n_neg", F.lit(0)).cast("bigint").alias("n_neg"),
                      F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                             F.col("_u") / (F.col("n_pos").cast("double") * F.col("n_neg"))).alias("auc"))


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """False and true positive rate at each distinct score threshold, plus a first row at +inf."""
    counts = score_label_counts(df, label, score)
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N")).first()
    P, N = float(totals["P"] or 0), float(totals["N"] or 0)
    per = running_sum(counts, "s", ["pos", "neg"], descending=True, inclusive=True)
    spark = df.sparkSession
    rate = lambda c, d: F.lit(None).cast("double") if d == 0 else (F.col(c) / F.lit(d))
    curve = per.select(F.col("s").alias("threshold"), rate("cum_neg", N).alias("fpr"), rate("cum_pos", P).alias("tpr"))
    start = spark.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(curve)


def argmax_label(prob_cols: list[Column], classes: list[str]) -> Column:
    """Label of the first largest probability, in the given class order."""
    arr = F.array(*[c.cast("double") for c in prob_cols])
    idx = F.array_position(arr, F.array_max(arr))
    return F.when(F.array_max(arr).isNull(), F.lit(None).cast("string")) \
            .otherwise(F.element_at(F.array(*[F.lit(c) for c in classes]), idx.cast("int")))


def confusion_matrix(df: DataFrame, actual: str, predicted: str, classes: list[str]) -> DataFrame:
    """Counts for every (actual, predicted) cell of the class grid, zero cells included."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual string, predicted string")
    counts = (df.where(F.col(actual).isNotNull())
                .groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted"))
                .agg(F.count(F.lit(1)).alias("count")))
    return (grid.join(counts, ["actual", "predicted"], "left")
                .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def classification_report(df: DataFrame, actual: str, predicted: str, classes: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted averages."""
    cm = confusion_matrix(df, actual, predicted, classes)
    spark = df.sparkSession
    cls = spark.createDataFrame([(c,) for c in classes], "class string")
    per = cm.groupBy(F.col("actual").alias("class")).agg(
        F.sum(F.when(F.col("actual") == F.col("predicted"), F.col("count")).otherwise(0)).alias("tp"),
        F.sum("count").alias("support"))
    pred = cm.groupBy(F.col("predicted").alias("class")).agg(F.sum("count").alias("n_pred"))
    rows = cls.join(per, "class", "left").join(pred, "class", "left").select(
        "class", F.coalesce("tp", F.lit(0)).alias("tp"), F.coalesce("support", F.lit(0)).alias("support"),
        F.coalesce("n_pred", F.lit(0)).alias("n_pred"))
    p = safe_div(F.col("tp"), F.col("n_pred"))
    r = safe_div(F.col("tp"), F.col("support"))
    rows = rows.select("class", p.alias("precision"), r.alias("recall"), "support")
    rows = rows.withColumn("f1", safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")))
    total = F.sum("support")
    macro = rows.agg(F.lit("macro avg").alias("class"), F.avg("precision").alias("precision"),
                     F.avg("recall").alias("recall"), F.avg("f1").alias("f1"), total.alias("support"))
    weighted = rows.agg(F.lit("weighted avg").alias("class"),
                        safe_div(F.sum(F.col("precision") * F.col("support")), total).alias("precision"),
                        safe_div(F.sum(F.col("recall") * F.col("support")), total).alias("recall"),
                        safe_div(F.sum(F.col("f1") * F.col("support")), total).alias("f1"),
                        total.alias("support"))
    cols = ["class", "precision", "recall", "f1", "support"]
    return (rows.select(*cols).unionByName(macro.select(*cols)).unionByName(weighted.select(*cols))
                .withColumn("support", F.col("support").cast("bigint")))


def multiclass_log_loss(df: DataFrame, actual: str, prob_by_class: dict[str, Column], eps: float = 1e-15,
                        overall: str = "all") -> DataFrame:
    """Mean clipped cross-entropy per true class and overall: class, n, log_loss."""
    classes = list(prob_by_class)
    p_true = F.coalesce(*[F.when(F.col(actual) == F.lit(c), prob_by_class[c]) for c in classes])
    loss = -F.log(F.greatest(F.lit(eps), F.least(F.lit(1 - eps), p_true)))
    rows = df.where(F.col(actual).isin(*classes)).select(F.col(actual).alias("class"), loss.alias("loss"))
    by_class = rows.groupBy("class").agg(F.count(F.lit(1)).alias("n"), F.avg("loss").alias("log_loss"))
    all_rows = rows.agg(F.lit(overall).alias("class"), F.count(F.lit(1)).alias("n"), F.avg("loss").alias("log_loss"))
    return by_class.unionByName(all_rows)


def regression_metrics(df: DataFrame, actual: str, predicted: str, by: str | None = None,
                       overall_label: str = "all") -> DataFrame:
    """n, MSE, RMSE, MAE and R2 (null when the label has no spread) per group and overall."""
    rows = df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    y, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    aggs = [F.count(F.lit(1)).alias("n"), F.sum((y - p) * (y - p)).alias("_sse"), F.sum(F.abs(y - p)).alias("_sae"),
            F.sum(y).alias("_sy"), F.sum(y * y).alias("_syy"), F.var_pop(y).alias("_vp")]
    per = rows.groupBy(F.col(by).alias(by)).agg(*aggs) if by else None
    whole = rows.agg(*aggs)
    if by:
        whole = whole.select(F.lit(overall_label).alias(by), "*")

    def finish(t: DataFrame) -> DataFrame:
        sst = F.col("_vp") * F.col("n")
        return t.select(*([by] if by else []), F.col("n").cast("bigint").alias("n"),
                        (F.col("_sse") / F.col("n")).alias("mse"), F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
                        (F.col("_sae") / F.col("n")).alias("mae"),
                        F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"))
    return finish(per).unionByName(finish(whole)) if by else finish(whole)


def misclassified(df: DataFrame, key: str, actual: str, predicted: str, n: int, extra: list[Column] | None = None):
    """The n wrongly predicted rows with the smallest key, ranked 1..n (a top-k report)."""
    wrong = df.where(F.col(actual).isNotNull() & (F.col(actual) != F.col(predicted)))
    top = wrong.orderBy(F.col(key)).limit(n)
    return top.select(F.col(key), F.col(actual).alias("actual"), F.col(predicted).alias("predicted"),
                      *(extra or []), F.row_number().over(Window.orderBy(F.col(key))).cast("int").alias("rank"))
