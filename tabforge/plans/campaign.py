"""Campaign-response jobs: profiling, cleaning, encoding and scoring of outreach data.

`campaign_history` holds contacted customers with the 0/1 label
`accepted_offer`; `campaign_targets` are the customers to score. Sentinels:
the token 'unknown' in six categorical columns and 999 in
`days_since_prior_contact` (never contacted before).

Several jobs evaluate fixed stand-in scorers (simple formulas of the raw
columns) so the metric, threshold and explanation operators can be checked
exactly, independent of any model fit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from tabforge.functions.hashing import hash32
from tabforge.functions.ranks import exact_rank
from tabforge.functions.running import running_sum
from tabforge.operators import clean, encode, ensemble, features, metrics, profile, split
from tabforge.operators.clean import q
from tabforge.plans.common import load

LABEL = "accepted_offer"
UNKNOWN = "unknown"
NEVER_CONTACTED = 999
# Categorical columns where the token 'unknown' stands for a missing value.
UNKNOWN_COLUMNS = ["occupation_type", "relationship_status", "education_background", "has_credit_issue",
                   "mortgage_status", "personal_loan_status"]
# Calendar order of the contact-month codes.
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
# Weekday codes of contact days.
WEEKDAYS = ["mon", "tue", "wed", "thu", "fri"]
# Macro indicators recorded at contact time.
MACRO_COLUMNS = ["economic_activity_change", "consumer_price_index", "consumer_confidence_index",
                 "reference_interest_rate", "employment_level_index"]
# Inputs of the degree-three interaction step, in this order.
INTERACTION_INPUTS = ["customer_age", "contact_time_minutes", "contact_attempt_count", "prior_contact_count",
                      "economic_activity_change", "consumer_price_index", "consumer_confidence_index",
                      "reference_interest_rate", "employment_level_index"]

# The data dictionary of the campaign tables.
CAMPAIGN_SCHEMA = StructType([
    StructField("id", LongType()), StructField("customer_age", IntegerType()),
    StructField("occupation_type", StringType()), StructField("relationship_status", StringType()),
    StructField("education_background", StringType()), StructField("has_credit_issue", StringType()),
    StructField("mortgage_status", StringType()), StructField("personal_loan_status", StringType()),
    StructField("last_contact_month", StringType()), StructField("day_of_week", StringType()),
    StructField("contact_time_minutes", DoubleType()), StructField("contact_attempt_count", IntegerType()),
    StructField("days_since_prior_contact", IntegerType()), StructField("prior_contact_count", IntegerType()),
    StructField("prior_outcome_status", StringType()), StructField("economic_activity_change", DoubleType()),
    StructField("consumer_price_index", DoubleType()), StructField("consumer_confidence_index", DoubleType()),
    StructField("reference_interest_rate", DoubleType()), StructField("employment_level_index", DoubleType()),
    StructField("accepted_offer", IntegerType()), StructField("is_repeat_customer", IntegerType()),
    StructField("recent_contact_flag", IntegerType()),
])


def history(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "campaign_history")


def targets(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "campaign_targets")


# ---------------------------------------------------------------- stand-in scorers

def minutes_score() -> Column:
    """s1 = m / (m + 5) with m the contact minutes (missing as 0)."""
    m = F.coalesce(F.col("contact_time_minutes"), F.lit(0.0))
    return F.try_divide(m, m + F.lit(5.0))


def prior_score() -> Column:
    """s2 = 0.6 for customers contacted before, else 0.1."""
    return F.when(F.col("days_since_prior_contact") < NEVER_CONTACTED, F.lit(0.6)).otherwise(F.lit(0.1))


def economy_score() -> Column:
    """s3 = 1 / (1 + exp(economic_activity_change))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.col("economic_activity_change")))


def vote_score() -> Column:
    return (minutes_score() + prior_score() + F.lit(2.0) * economy_score()) / F.lit(4.0)


def scored(spark: SparkSession, folder: str) -> DataFrame:
    return history(spark, folder).select("id", F.col(LABEL), minutes_score().alias("s"))


# ---------------------------------------------------------------- cleaning and features

def sentinels_to_null(df: DataFrame) -> DataFrame:
    """999 days and 'unknown' tokens become null; no_prior_contact flags the 999 rows."""
    out = df.withColumn("no_prior_contact", F.coalesce((F.col("days_since_prior_contact") == NEVER_CONTACTED).cast("int"), F.lit(0)))
    out = out.withColumn("days_since_prior_contact",
                         F.when(F.col("days_since_prior_contact") == NEVER_CONTACTED, F.lit(None).cast("int"))
                          .otherwise(F.col("days_since_prior_contact")))
    out = out.withColumn("contact_time_minutes", clean.nan_to_null(F.col("contact_time_minutes")))
    for c in UNKNOWN_COLUMNS:
        out = out.withColumn(c, F.when(F.col(c) == UNKNOWN, F.lit(None).cast("string")).otherwise(F.col(c)))
    return out


def campaign_sentinels_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return sentinels_to_null(history(spark, folder)).select(
        "id", "days_since_prior_contact", "no_prior_contact", "contact_time_minutes", *UNKNOWN_COLUMNS)


def add_campaign_features(df: DataFrame) -> DataFrame:
    """no_prior_contact, days_since_prior_contact_clean, contact_time_log1p, attempts_per_prior_contact."""
    days = F.col("days_since_prior_contact")
    attempts, prior = F.col("contact_attempt_count"), F.col("prior_contact_count")
    per = F.when(attempts.isNull() | prior.isNull(), F.lit(None).cast("double")) \
           .when(prior + 1 == 0, F.lit(0.0)) \
           .otherwise(attempts.cast("double") / (prior + 1).cast("double"))
    return df.withColumns({
        "no_prior_contact": F.coalesce((days == NEVER_CONTACTED).cast("int"), F.lit(0)),
        "days_since_prior_contact_clean": F.when(days == NEVER_CONTACTED, F.lit(None).cast("int")).otherwise(days),
        "contact_time_log1p": features.log1p_clipped(F.col("contact_time_minutes")),
        "attempts_per_prior_contact": per,
    })


def campaign_features(spark: SparkSession, folder: str) -> DataFrame:
    return add_campaign_features(history(spark, folder)).select(
        "id", "no_prior_contact", "days_since_prior_contact_clean", "contact_time_log1p", "attempts_per_prior_contact")


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Missing ('unknown' or null) categoricals of targets filled with the history mode."""
    modes = clean.fit_modes(history(spark, folder), UNKNOWN_COLUMNS, missing=(UNKNOWN,))
    out = clean.impute_modes(targets(spark, folder), modes, missing=(UNKNOWN,))
    return out.select("id", *UNKNOWN_COLUMNS)


def drop_constant(spark: SparkSession, folder: str) -> DataFrame:
    df = history(spark, folder)
    cols = [c for c in df.columns if c not in ("id", LABEL)]
    return clean.constant_columns(df, cols)


def interaction_features(spark: SparkSession, folder: str) -> DataFrame:
    df = history(spark, folder)
    return features.to_long(df, "id", features.interaction_items(INTERACTION_INPUTS, 3))


def one_hot(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["occupation_type", "relationship_status", "education_background", "prior_outcome_status"]
    vocab = encode.fit_vocabulary(history(spark, folder), cols)
    return encode.one_hot_long(targets(spark, folder), "id", vocab)


def target_encode(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["occupation_type", "education_background"]
    lookup, prior = encode.fit_target_smoothing(history(spark, folder), cols, LABEL)
    out = encode.apply_lookup(targets(spark, folder), lookup, cols, "encoding", default=prior, suffix="_te")
    return out.select("id", "occupation_type_te", "education_background_te")


def oof_target_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Out-of-fold level means for history rows; full-history means for targets."""
    col, out_col = "occupation_type", "occupation_type_oof"
    hist = history(spark, folder).withColumn("_fold", F.pmod(F.col("id"), F.lit(5)))
    encoded = encode.oof_mean_encode(hist, col, LABEL, "_fold", out_col)
    lookup, prior = encode.fit_level_means(hist, col, LABEL)
    tgt = encode.apply_lookup(targets(spark, folder), lookup, [col], "mean", default=prior, suffix="_oof")
    return (encoded.select("id", F.lit("history").alias("source"), out_col)
                   .unionByName(tgt.select("id", F.lit("targets").alias("source"), F.col(out_col))))


def random_split(spark: SparkSession, folder: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    return split.random_split(history(spark, folder).select("id"), "id", test_size, seed)


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    return split.class_weights(history(spark, folder).select("id", LABEL), LABEL)


def sentinel_summary(spark: SparkSession, folder: str) -> DataFrame:
    df = history(spark, folder)
    return profile.token_summary(df, clean.string_columns(df), UNKNOWN)


def target_rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return profile.target_rate_by(history(spark, folder), "last_contact_month", LABEL, MONTHS)


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    df = history(spark, folder)
    return profile.target_correlation(df, LABEL, clean.numeric_columns(df, exclude=("id", LABEL)))


def class_histogram(spark: SparkSession, folder: str, bins: int = 40) -> DataFrame:
    return profile.class_histogram(history(spark, folder), "contact_time_minutes", LABEL, bins)


# ---------------------------------------------------------------- intake

def intake_checks(df: DataFrame) -> DataFrame:
    """Validate rows against the data dictionary: first failing check is the reason."""
    def flag_bad(c):
        return ~F.coalesce(F.col(c).isin(0, 1), F.lit(False))
    checks = [
        ("null_id", F.col("id").isNull()),
        ("age_out_of_range", F.col("customer_age").isNotNull() & ~F.col("customer_age").between(17, 100)),
        ("bad_flag", flag_bad(LABEL) | flag_bad("is_repeat_customer") | flag_bad("recent_contact_flag")),
        ("negative_count", F.coalesce(F.col("contact_attempt_count") < 0, F.lit(False))
         | F.coalesce(F.col("prior_contact_count") < 0, F.lit(False))),
        ("bad_month", ~F.coalesce(F.col("last_contact_month").isin(*MONTHS), F.lit(False))),
        ("bad_day", ~F.coalesce(F.col("day_of_week").isin(*WEEKDAYS), F.lit(False))),
    ]
    reason = None
    for name, cond in checks:
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    n_unknown = sum([F.coalesce((F.col(c) == UNKNOWN).cast("int"), F.lit(0)) for c in UNKNOWN_COLUMNS], F.lit(0))
    return df.withColumns({
        "reason": reason.otherwise(F.lit(None).cast("string")),
        "n_unknown": n_unknown.cast("int"),
        "prior_missing": F.coalesce(F.col("days_since_prior_contact") == NEVER_CONTACTED, F.lit(False)),
    }).withColumn("valid", F.col("reason").isNull())


def read_campaign(spark: SparkSession, path: str) -> DataFrame:
    """Read a campaign table with the declared dictionary schema (CSV or Parquet)."""
    from tabforge.sources.io import read_table
    return read_table(spark, path, CAMPAIGN_SCHEMA)


def run_intake(spark: SparkSession, source: str, valid_out: str, quarantine_out: str) -> DataFrame:
    """Read, check and write valid rows (sentinels normalised) and quarantined rows with their reason."""
    checked = intake_checks(read_campaign(spark, source)).persist()
    valid = sentinels_to_null(checked.where("valid")).drop("reason", "valid")
    valid.write.mode("errorifexists").parquet(valid_out)
    checked.where(~F.col("valid")).write.mode("errorifexists").parquet(quarantine_out)
    report = checked.select("id", "valid", "reason", "n_unknown", "prior_missing")
    return report


def campaign_intake(spark: SparkSession, folder: str) -> DataFrame:
    from tabforge.sources.io import table_path
    return intake_checks(read_campaign(spark, table_path(folder, "campaign_history"))).select(
        "id", "valid", "reason", "n_unknown", "prior_missing")


# ---------------------------------------------------------------- metrics on the stand-in score

def campaign_classification_metrics(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    return metrics.classification_metrics(scored(spark, folder), LABEL, "s", threshold)


def campaign_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.threshold_sweep(scored(spark, folder), LABEL, "s", 2, 18, 20)


def campaign_best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    sweep = metrics.threshold_sweep(scored(spark, folder), LABEL, "s", 10, 190, 200)
    return metrics.best_threshold(sweep, 0.5)


def campaign_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_auc(scored(spark, folder), LABEL, "s")


def campaign_roc_curve(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_curve(scored(spark, folder), LABEL, "s")


def stand_in_scores(df: DataFrame) -> DataFrame:
    return df.select("id", F.col(LABEL), minutes_score().alias("s1"), prior_score().alias("s2"),
                     economy_score().alias("s3"))


def campaign_model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """AUC and accuracy of the named scorers, ranked, with gap to best and gain over 'prior'."""
    sc = stand_in_scores(history(spark, folder)).withColumn(
        "vote", (F.col("s1") + F.col("s2") + 2 * F.col("s3")) / 4)
    named = {"minutes": "s1", "prior": "s2", "economy": "s3", "vote": "vote"}
    long = sc.select(F.col(LABEL), F.explode(F.array(*[F.struct(F.lit(k).alias("model"), F.col(v).cast("double").alias("s"))
                                                        for k, v in named.items()])).alias("x")).select(LABEL, "x.*")
    auc = metrics.roc_auc(long, LABEL, "s", by=["model"])
    acc = long.groupBy("model").agg(F.avg(((F.col("s") >= 0.5).cast("int") == F.col(LABEL)).cast("double")).alias("accuracy"))
    board = auc.join(acc, "model").select("model", "auc", "accuracy")
    rank = F.row_number().over(Window.orderBy(F.col("auc").desc(), F.col("accuracy").desc(), F.col("model").asc()))
    best = F.max("auc").over(Window.partitionBy())
    base = F.max(F.when(F.col("model") == "prior", F.col("auc"))).over(Window.partitionBy())
    return board.select("model", "auc", "accuracy", rank.cast("int").alias("rank"), (best - F.col("auc")).alias("gap_to_best"),
                        (F.col("auc") - base).alias("gain_over_baseline")).withColumn("is_winner", F.col("rank") == 1)


def campaign_soft_vote(spark: SparkSession, folder: str, weights=(1.0, 1.0, 2.0)) -> DataFrame:
    sc = stand_in_scores(history(spark, folder))
    voted = ensemble.soft_vote([F.col("s1"), F.col("s2"), F.col("s3")], list(weights))
    return sc.select("id", voted.alias("voted")).withColumn("label", (F.col("voted") >= 0.5).cast("int"))


def campaign_blend_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Weight chosen on training rows (id mod 5 != 0), reported on validation rows (id mod 5 = 0)."""
    sc = stand_in_scores(history(spark, folder)).withColumn(
        "_part", F.when(F.pmod(F.col("id"), 5) == 0, "valid").otherwise("train"))
    acc = ensemble.blend_weight_accuracy(sc, "s1", "s2", LABEL, "_part", steps=100, cut=0.5)
    wide = acc.groupBy("weight").pivot("part", ["train", "valid"]).agg(F.first("accuracy")) \
              .toDF("weight", "train_accuracy", "valid_accuracy")
    pick = F.row_number().over(Window.orderBy(F.col("train_accuracy").desc_nulls_last(), F.col("weight").asc()))
    return wide.select("weight", "train_accuracy", "valid_accuracy", (pick == 1).alias("chosen"))


def campaign_trial_report(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Top trials of a weight x cut-off grid, with grid-edge notes for the winner."""
    weights = [0.0, 0.25, 0.5, 0.75, 1.0]
    cutoffs = [0.3, 0.4, 0.5]
    sc = stand_in_scores(history(spark, folder))
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, w in enumerate(weights):
        for j, t in enumerate(cutoffs):
            pred = ((F.lit(w) * F.col("s1") + (F.lit(1.0) - F.lit(w)) * F.col("s2")) >= F.lit(t)).cast("int")
            aggs.append(F.count_if(pred == F.col(LABEL)).alias(f"c{i}_{j}"))
    r = sc.agg(*aggs).first()
    trials = [(w, t, r[f"c{i}_{j}"] / r["n"]) for i, w in enumerate(weights) for j, t in enumerate(cutoffs)]
    trials.sort(key=lambda x: (-x[2], x[0], x[1]))
    top = trials[:n]
    rows = []
    for rank, (w, t, acc) in enumerate(top, start=1):
        note = None
        if rank == 1:
            notes = []
            for name, val, grid in (("weight", w, weights), ("cutoff", t, cutoffs)):
                if val == min(grid):
                    notes.append(f"{name}=min")
                elif val == max(grid):
                    notes.append(f"{name}=max")
            note = ", ".join(notes) if notes else None
        rows.append((rank, w, t, acc, note))
    return spark.createDataFrame(rows, "rank int, weight double, cutoff double, accuracy double, on_edge string")


# ---------------------------------------------------------------- explanation of a fixed scoring rule

PERM_FEATURES = ["contact_time_minutes", "prior_outcome_status", "economic_activity_change", "customer_age"]


def rule_prediction(minutes: Column, outcome: Column, economy: Column, age: Column) -> Column:
    """Stand-in rule: 0.3 m + 1.5 [success] - 0.5 economy - 3 >= 0 (age has weight 0)."""
    z = (F.lit(0.3) * F.coalesce(minutes, F.lit(0.0)) + F.lit(1.5) * F.coalesce(outcome == "success", F.lit(False)).cast("double")
         - F.lit(0.5) * F.coalesce(economy, F.lit(0.0)) - F.lit(3.0))
    return F.coalesce((z >= 0).cast("int"), F.lit(0))


def permutation_importance(df: DataFrame, key: str, label: str, feats: list[str], predict, repeats: int = 5) -> DataFrame:
    """Mean and population std of the accuracy drop when one feature is shuffled.

    Repeat r pairs the row at position i in key order with the row at position
    i in md5(r:key) order. Positions are exact distributed ranks; every
    repeat and feature is scored in one join and one aggregate.
    """
    ones = df.select(q(key), F.lit(1).alias("_one"))
    by_key = running_sum(ones, key, ["_one"]).select(q(key), F.col("cum__one").cast("bigint").alias("_pos"))
    base = df.join(by_key, key)
    # all repeats ranked in one pipeline: rank by md5(r:key) within each repeat r
    reps = df.select(q(key), *[q(c) for c in feats], F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))).alias("_rep"))
    drawn = (reps.withColumn("_h", hash32(F.col("_rep"), key))
                 .withColumn("_md5", F.md5(F.concat(F.col("_rep").cast("string"), F.lit(":"), q(key).cast("string")))))
    shuffled = exact_rank(drawn, ["_rep"], "_h", ["_md5"], rank_col="_pos").select(
        "_rep", "_pos", *[F.col(c).alias(f"_sh_{c}") for c in feats])
    joined = base.join(shuffled, "_pos")
    aggs = [F.count(F.lit(1)).alias("_n"), F.count_if(predict({c: q(c) for c in feats}) == q(label)).alias("_base")]
    for c in feats:
        cols = {f: (F.col(f"_sh_{f}") if f == c else q(f)) for f in feats}
        aggs.append(F.count_if(predict(cols) == q(label)).alias(f"_ok_{c}"))
    per_rep = joined.groupBy("_rep").agg(*aggs)
    long = per_rep.select("_rep", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), ((F.col("_base") - F.col(f"_ok_{c}")) / F.col("_n")).alias("drop"))
        for c in feats])).alias("x")).select("_rep", "x.*")
    out = long.groupBy("feature").agg(F.avg("drop").alias("importance_mean"), F.stddev_pop("drop").alias("importance_std"))
    rank = F.row_number().over(Window.orderBy(F.col("importance_mean").desc(), F.col("feature").asc()))
    return out.select("feature", "importance_mean", "importance_std", rank.cast("int").alias("rank"))


def _rule(cols: dict) -> Column:
    return rule_prediction(cols["contact_time_minutes"], cols["prior_outcome_status"],
                           cols["economic_activity_change"], cols["customer_age"])


def campaign_permutation_importance(spark: SparkSession, folder: str, repeats: int = 5) -> DataFrame:
    df = history(spark, folder).select("id", LABEL, *PERM_FEATURES)
    return permutation_importance(df, "id", LABEL, PERM_FEATURES, _rule, repeats)


def average_rank(value: str, name: str) -> Column:
    """Descending rank with ties averaged (9, 5, 5, 1 give 1, 2.5, 2.5, 4); for small result tables."""
    w = Window.orderBy(F.col(value).desc())
    ties = F.count(F.lit(1)).over(Window.partitionBy(value))
    return (F.rank().over(w) + (ties - 1) / 2.0).cast("double").alias(name)


def campaign_combined_feature_rank(spark: SparkSession, folder: str, keep: int = 2) -> DataFrame:
    df = history(spark, folder)
    coef = {"contact_time_minutes": 0.3, "prior_outcome_status": 1.5, "economic_activity_change": 0.5, "customer_age": 0.0}
    inputs = {
        "contact_time_minutes": F.coalesce(F.col("contact_time_minutes"), F.lit(0.0)),
        "prior_outcome_status": F.coalesce(F.col("prior_outcome_status") == "success", F.lit(False)).cast("double"),
        "economic_activity_change": F.coalesce(F.col("economic_activity_change"), F.lit(0.0)),
        "customer_age": F.col("customer_age").cast("double"),
    }
    stds = df.agg(*[F.stddev_pop(v).alias(k) for k, v in inputs.items()]).first()
    native = spark.createDataFrame([(k, abs(coef[k]) * (stds[k] or 0.0)) for k in coef], "feature string, native double")
    perm = campaign_permutation_importance(spark, folder).select("feature", F.col("importance_mean").alias("perm"))
    joined = native.join(perm, "feature").select("feature", average_rank("native", "native_rank"),
                                                 average_rank("perm", "perm_rank"))
    joined = joined.withColumn("combined", (F.col("native_rank") + F.col("perm_rank")) / 2)
    sel = F.row_number().over(Window.orderBy(F.col("combined").asc(), F.col("feature").asc())) <= keep
    return joined.select("feature", "native_rank", "perm_rank", "combined", sel.alias("selected"))


def campaign_shapley_values(spark: SparkSession, folder: str) -> DataFrame:
    """Exact Shapley values of a linear score against an all-rows background."""
    df = history(spark, folder)
    w = {"contact_time_minutes": 0.3, "prior_outcome_status": 1.5, "economic_activity_change": -0.5}
    x = {"contact_time_minutes": F.coalesce(F.col("contact_time_minutes"), F.lit(0.0)),
         "prior_outcome_status": F.coalesce(F.col("prior_outcome_status") == "success", F.lit(False)).cast("double"),
         "economic_activity_change": F.coalesce(F.col("economic_activity_change"), F.lit(0.0))}
    x["prior_outcome_status"] = F.coalesce(x["prior_outcome_status"], F.lit(0.0))
    means = df.agg(*[F.avg(v).alias(k) for k, v in x.items()]).first()
    intercept = -3.0
    base = intercept + sum(w[k] * means[k] for k in w)
    z = sum([F.lit(w[k]) * x[k] for k in w], F.lit(intercept))
    items = [F.struct(F.lit(k).alias("feature"), (F.lit(w[k]) * (x[k] - F.lit(means[k]))).alias("contribution")) for k in w]
    items.append(F.struct(F.lit("base").alias("feature"), F.lit(base).alias("contribution")))
    return df.select("id", z.alias("score"), F.explode(F.array(*items)).alias("c")).select(
        "id", "c.feature", "c.contribution", "score")


# ---------------------------------------------------------------- preprocessing

class CampaignPreprocessor:
    """Fitted campaign preprocessing: derived features, median and mode imputation,
    standard scaling of numerics and one-hot indicators of categoricals.

    `fit` runs a handful of aggregates on the training rows; `transform` is a
    single projection over any table (wide output) or long output.
    """

    def __init__(self, label: str = LABEL, key: str = "id"):
        self.label, self.key = label, key

    def prepare(self, df: DataFrame) -> DataFrame:
        out = add_campaign_features(df)
        for c in clean.string_columns(out):
            out = out.withColumn(c, F.when(F.col(c) == UNKNOWN, F.lit(None).cast("string")).otherwise(F.col(c)))
        return out

    def fit(self, train: DataFrame) -> "CampaignPreprocessor":
        """Three independent aggregates, submitted together: medians, numeric moments and level counts."""
        from concurrent.futures import ThreadPoolExecutor
        prep = self.prepare(train)
        self.numeric = clean.numeric_columns(prep, exclude=(self.key, self.label))
        self.categorical = clean.string_columns(prep)
        with ThreadPoolExecutor(max_workers=3) as pool:
            medians = pool.submit(clean.fit_medians, prep, self.numeric)
            sums = pool.submit(features.fit_sums, prep, self.numeric)
            levels = pool.submit(encode.fit_level_counts, prep, self.categorical)
            self.medians, raw_sums, counts = medians.result(), sums.result(), levels.result()
        # moments of the median-imputed columns, from the non-null sums and the number of filled cells
        self.moments = {c: features.imputed_moments(raw_sums[c], self.medians[c]) for c in self.numeric}
        self.modes = {c: encode.mode_of(counts[c]) for c in self.categorical}
        self.vocab = {c: sorted(counts[c]) for c in self.categorical}
        return self

    def feature_items(self, df: DataFrame) -> list[tuple[str, Column]]:
        items = []
        for c in self.numeric:
            v = F.coalesce(F.col(c).cast("double"), F.lit(self.medians[c]).cast("double"))
            items.append((c, features.standardize(v, self.moments[c]["mean"], self.moments[c]["std"])))
        for c in self.categorical:
            filled = F.coalesce(F.col(c), F.lit(self.modes[c]))
            for lv in self.vocab[c]:
                items.append((f"{c}_{lv}", F.coalesce((filled == F.lit(lv)).cast("double"), F.lit(0.0))))
        return items

    def feature_names(self) -> list[str]:
        return [c for c in self.numeric] + [f"{c}_{lv}" for c in self.categorical for lv in self.vocab[c]]

    def transform_long(self, df: DataFrame) -> DataFrame:
        prep = self.prepare(df)
        return features.to_long(prep, self.key, self.feature_items(prep))

    def column_names(self) -> list[str]:
        """Positional column names of the wide output (feature names may hold dots or blanks)."""
        return [f"_f{i}" for i in range(len(self.feature_names()))]

    def transform(self, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Wide output: kept columns plus one double column per feature, named by `column_names()`."""
        prep = self.prepare(df)
        keep = [c for c in (keep or [self.key, self.label]) if c in prep.columns]
        return prep.select(*[F.col(c) for c in keep],
                           *[e.alias(n) for n, (_, e) in zip(self.column_names(), self.feature_items(prep))])


def campaign_preprocess(spark: SparkSession, folder: str) -> DataFrame:
    pre = CampaignPreprocessor().fit(history(spark, folder))
    return pre.transform_long(targets(spark, folder))
