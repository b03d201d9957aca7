"""Choosing a census-income model: an adaptive search over boosted trees and automatic selection among learners.

Both split the cleaned rows 80/20 by class and choose on five folds of the larger part; the smaller part is
scored once, by the model chosen.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from itertools import combinations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.operators import boosting, encode, models, split, tuning
from tabforge.plans.census_models import CATEGORICAL, NUMERIC, TARGET, labelled_rows
from tabforge.session import ensure_checkpoint_dir

FOLDS = 5
TREE_SPACE = {"max_depth": (3, 10), "n_trees": (100, 200), "learning_rate": ("float", 0.01, 0.2), "row_share": ("float", 0.7, 0.9),
              "column_share": ("float", 0.7, 0.9)}


def parts(rows: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """The training part with its fold, and the test part."""
    dealt = split.stratified_split(rows, ["row_id"], TARGET, {"test": 0.2}, seed).persist()
    train = split.assign_folds(dealt.where("split = 'train'").drop("split"), ["row_id"], FOLDS, TARGET, seed).persist()
    return train, dealt.where("split = 'test'").drop("split")


# ---------------------------------------------------------------- adaptive search

def f1(scored: DataFrame, probability: Column) -> float:
    """F1 of label 1 at a cut-off of one half; 0 where it is undefined."""
    said, is_one = probability >= 0.5, F.col(TARGET) == 1
    r = scored.agg(F.count_if(said & is_one).alias("hits"), F.count_if(said).alias("said"), F.count_if(is_one).alias("ones")).first()
    return 2 * r["hits"] / (r["said"] + r["ones"]) if r["hits"] else 0.0


def adaptive_tree_search(rows: DataFrame, trials: int = 30, seed: int = 42, space: dict = TREE_SPACE) -> list[tuple]:
    """(trial, setting..., cv_f1, best_so_far, test_f1) of boosted trees; only the best trial is scored on the test part."""
    train, test = parts(rows, seed)
    codes = encode.fit_label_codes(train, CATEGORICAL)
    inputs = NUMERIC + CATEGORICAL

    def coded(df: DataFrame) -> DataFrame:
        """Numbers and level codes; missing values and unseen levels stay null."""
        known = encode.apply_lookup(df, codes, CATEGORICAL, "code", out_type="double")
        return known.select(*[F.col(c).cast("double").alias(c) for c in [*inputs, TARGET]])

    def fit(data: DataFrame, setting: dict) -> boosting.Trees:
        return boosting.fit_prepared(data, inputs, TARGET, 2, boosting.TreeSettings(
            rounds=setting["n_trees"], depth=setting["max_depth"], learning_rate=setting["learning_rate"],
            row_share=setting["row_share"], column_share=setting["column_share"], seed=seed))

    folds = [(boosting.tree_frame(coded(train.where(F.col("fold") != k))), coded(train.where(F.col("fold") == k)).persist())
             for k in range(FOLDS)]

    def cv_f1(setting: dict) -> float:
        with ThreadPoolExecutor(FOLDS) as pool:
            found = list(pool.map(lambda fold: f1(fold[1], fit(fold[0], setting).probability()[1]), folds))
        return sum(found) / len(found)

    found = tuning.adaptive_search(space, cv_f1, trials, seed=seed)
    best = max(range(len(found)), key=lambda i: (found[i]["score"], -i))
    data = boosting.tree_frame(coded(train))
    test_f1 = f1(coded(test), fit(data, found[best]).probability()[1])
    for frame in (data, train, *(side for fold in folds for side in fold)):
        frame.unpersist()
    out, top = [], 0.0
    for i, t in enumerate(found):
        top = max(top, t["score"])
        out.append((i + 1, *(t[c] for c in space), t["score"], top, test_f1 if i == best else None))
    return out


def census_adaptive_search(spark: SparkSession, folder: str) -> DataFrame:
    """Thirty trials of boosted trees, each after the first eight proposed from the scores before it."""
    return spark.createDataFrame(adaptive_tree_search(labelled_rows(spark, folder)),
                                 "trial int, max_depth int, n_trees int, learning_rate double, row_share double, column_share double, "
                                 "cv_f1 double, best_so_far double, test_f1 double")


# ---------------------------------------------------------------- automatic selection

# Starting settings of each learner, and those that tuning tries besides.
LEARNERS = {
    "logistic": ({"regParam": 0.01, "maxIter": 50}, [{"regParam": 0.001}, {"regParam": 0.1}]),
    "decision_tree": ({"rounds": 1, "average": True, "depth": 5, "l2": 0.0}, [{"depth": 3}, {"depth": 4}, {"depth": 8}]),
    "random_forest": ({"rounds": 100, "average": True, "depth": 8, "l2": 0.0, "row_share": 0.63, "tried": 4}, [{"depth": 5}, {"depth": 12}, {"tried": 7}]),
    "boosted_trees": ({"rounds": 60, "depth": 4}, [{"depth": 2}, {"depth": 3, "rounds": 120}, {"learning_rate": 0.05, "rounds": 120}]),
}


class TreeLearner:
    """Trees on numbers and level codes. Missing values and levels unseen in the fit are missing inputs."""

    def __init__(self, levels: dict[str, list[str]], trees: boosting.Trees):
        self.levels, self.trees = levels, trees

    @staticmethod
    def coded(df: DataFrame, levels: dict[str, list[str]], keep: list[str]) -> DataFrame:
        code = lambda c: F.array_position(F.array(*map(F.lit, levels[c])).cast("array<string>"), F.col(c))
        return df.select(*keep, *[F.col(c).cast("double").alias(f"_{c}") for c in NUMERIC],
                         *[F.when(code(c) > 0, code(c)).cast("double").alias(f"_{c}") for c in CATEGORICAL])

    @classmethod
    def fit(cls, rows: DataFrame, setting: dict) -> TreeLearner:
        levels = encode.fit_vocabulary(rows, CATEGORICAL)
        inputs = [f"_{c}" for c in NUMERIC + CATEGORICAL]
        return cls(levels, boosting.fit_trees(cls.coded(rows, levels, ["label"]), inputs, "label", 2, boosting.TreeSettings(**setting)))

    def score(self, df: DataFrame, out: str) -> DataFrame:
        return self.coded(df, self.levels, df.columns).select(*df.columns, self.trees.probability()[1].alias(out))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame(list(self.levels.items()), "column_name string, levels array<string>").write.parquet(f"{path}/levels")
        self.trees.save(spark, f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TreeLearner:
        return cls(dict(map(tuple, spark.read.parquet(f"{path}/levels").collect())), boosting.Trees.load(spark, f"{path}/trees"))


class LogisticLearner:
    """Logistic regression on imputed, one-hot encoded and scaled columns, or on the probabilities of other learners."""

    def __init__(self, model: PipelineModel):
        self.model = model

    @classmethod
    def fit(cls, rows: DataFrame, setting: dict, inputs: list[str] | None = None) -> LogisticLearner:
        """Missing and unseen levels are a level of their own; missing numbers take the median."""
        stages = [VectorAssembler(inputCols=inputs, outputCol="_features")] if inputs else [
            Imputer(inputCols=NUMERIC, outputCols=[f"_{c}" for c in NUMERIC], strategy="median"),
            StringIndexer(inputCols=CATEGORICAL, outputCols=[f"_{c}" for c in CATEGORICAL], stringOrderType="alphabetAsc", handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"_{c}" for c in CATEGORICAL], outputCols=[f"_{c}_flags" for c in CATEGORICAL], dropLast=False),
            VectorAssembler(inputCols=[*(f"_{c}" for c in NUMERIC), *(f"_{c}_flags" for c in CATEGORICAL)], outputCol="_all"),
            StandardScaler(inputCol="_all", outputCol="_features")]
        return cls(models.fit(Pipeline(stages=[*stages, LogisticRegression(featuresCol="_features", labelCol="label", **setting)]), rows))

    def score(self, df: DataFrame, out: str) -> DataFrame:
        return self.model.transform(df).select(*df.columns, models.p_one().alias(out))

    def save(self, spark: SparkSession, path: str) -> None:
        self.model.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticLearner:
        return cls(PipelineModel.load(path))


def fit_learner(name: str, rows: DataFrame, setting: dict | None = None) -> TreeLearner | LogisticLearner:
    return (LogisticLearner if name == "logistic" else TreeLearner).fit(rows, {**LEARNERS[name][0], **(setting or {})})


def fit_stack(rows: DataFrame) -> LogisticLearner:
    return LogisticLearner.fit(rows, {"regParam": 0.001}, [f"p_{n}" for n in LEARNERS])


class SelectedModel:
    """The winner: one or several fitted learners, and the stack on their probabilities, if any; without one they are averaged."""

    def __init__(self, bases: dict[str, TreeLearner | LogisticLearner], stack: LogisticLearner | None = None):
        self.bases, self.stack = bases, stack

    def score(self, df: DataFrame) -> DataFrame:
        """The rows with `probability` of label 1."""
        out = df
        for name, model in self.bases.items():
            out = model.score(out, f"p_{name}")
        if self.stack:
            return self.stack.score(out, "probability").select(*df.columns, "probability")
        return out.select(*df.columns, (sum((F.col(f"p_{n}") for n in self.bases), F.lit(0.0)) / len(self.bases)).alias("probability"))

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(list(self.bases), self.stack is not None)], "bases array<string>, stacked boolean").write.parquet(f"{path}/parts")
        for name, model in self.bases.items():
            model.save(spark, f"{path}/{name}")
        if self.stack:
            self.stack.save(spark, f"{path}/stack")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SelectedModel:
        names, stacked = spark.read.parquet(f"{path}/parts").first()
        kind = lambda n: LogisticLearner if n == "logistic" else TreeLearner
        return cls({n: kind(n).load(spark, f"{path}/{n}") for n in names}, LogisticLearner.load(spark, f"{path}/stack") if stacked else None)


def accuracy(scored: DataFrame, p: Column) -> float:
    return scored.agg(F.avg(((p >= 0.5) == (F.col("label") == 1)).cast("double"))).first()[0]


def auto_select(rows: DataFrame, seed: int = 42, workers: int = 8) -> tuple[list[tuple], SelectedModel]:
    """(candidate, stage, cv_accuracy, rank, test_accuracy) of all candidates, and the winner fitted on the training part.

    The stack is judged on nested folds: for each fold it learns from probabilities of models that saw neither that
    fold nor the rows they score. A model without folds f and g serves both f and g.
    """
    train, test = parts(rows.withColumn("label", F.col(TARGET).cast("double")), seed)
    ensure_checkpoint_dir(rows.sparkSession)
    names = list(LEARNERS)

    def scores(job: tuple[str, tuple[int, ...]]) -> DataFrame:
        """Probabilities of the rows of the folds left out."""
        name, out = job
        model = fit_learner(name, train.where(~F.col("fold").isin(*out)))
        held = model.score(train.where(F.col("fold").isin(*out)), "p")
        judged = sum(out) - F.col("fold") if len(out) > 1 else F.col("fold")
        return held.select("row_id", "fold", "label", F.lit(name).alias("name"), judged.alias("judged"), "p").checkpoint()

    jobs = [(n, out) for n in names for size in (1, 2) for out in combinations(range(FOLDS), size)]
    with ThreadPoolExecutor(workers) as pool:
        found = list(pool.map(scores, jobs))  # checkpointed, so that their union stays a small plan
    every = found[0]
    for part in found[1:]:
        every = every.union(part)
    # judged = fold: a row's own scores; otherwise what the stack for the fold `judged` learns from
    wide = every.groupBy("row_id", "fold", "label", "judged").pivot("name", names).agg(F.first("p"))
    wide = wide.select("row_id", "fold", "label", "judged", *[F.col(n).alias(f"p_{n}") for n in names]).persist()
    own = wide.where("judged = fold")

    def by_fold(p: Column) -> float:
        right = F.avg(((p >= 0.5) == (F.col("label") == 1)).cast("double"))
        return own.groupBy("fold").agg(right.alias("a")).agg(F.avg("a")).first()[0]

    mean = sum([F.col(f"p_{n}") for n in names[1:]], F.col(f"p_{names[0]}")) / len(names)
    cv = {n: by_fold(F.col(f"p_{n}")) for n in names}
    best = max(names, key=lambda n: (cv[n], n))

    def tuned(setting: dict) -> float:
        def one(k: int) -> float:
            model = fit_learner(best, train.where(F.col("fold") != k), setting)
            return accuracy(model.score(train.where(F.col("fold") == k), "p"), F.col("p"))
        with ThreadPoolExecutor(workers) as pool:
            return sum(pool.map(one, range(FOLDS))) / FOLDS

    settings = [({}, cv[best]), *((s, tuned(s)) for s in LEARNERS[best][1])]
    setting, cv["tuned"] = max(settings, key=lambda s: s[1])
    cv["blend"] = by_fold(mean)

    def stacked(k: int) -> float:
        stack = fit_stack(wide.where((F.col("judged") == k) & (F.col("fold") != k)))
        return accuracy(stack.score(own.where(F.col("fold") == k), "p"), F.col("p"))
    with ThreadPoolExecutor(workers) as pool:
        cv["stack"] = sum(pool.map(stacked, range(FOLDS))) / FOLDS

    ranked = sorted(cv, key=lambda n: (-cv[n], n))
    winner = ranked[0]
    if winner in ("blend", "stack"):
        model = SelectedModel({n: fit_learner(n, train) for n in names}, fit_stack(own) if winner == "stack" else None)
    else:
        model = SelectedModel({best: fit_learner(best, train, setting)} if winner == "tuned" else {winner: fit_learner(winner, train)})
    reached = accuracy(model.score(test), F.col("probability"))
    for frame in (wide, train):
        frame.unpersist()
    stage = {"tuned": "tune", "blend": "blend", "stack": "stack"}
    return [(n, stage.get(n, "compare"), cv[n], i + 1, reached if i == 0 else None) for i, n in enumerate(ranked)], model


def census_auto_select(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated accuracy of four learners, the best one tuned, their blend and their stack; the winner's test accuracy."""
    return spark.createDataFrame(auto_select(labelled_rows(spark, folder))[0],
                                 "candidate string, stage string, cv_accuracy double, rank int, test_accuracy double")
