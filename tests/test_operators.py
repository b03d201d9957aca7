"""Operator edge cases and properties on small tables built in the tests."""

import math

import pytest
from pyspark.sql import functions as F

from tabforge.functions.quantiles import exact_quantiles
from tabforge.operators import clean, encode, features, metrics, split
from tabforge.plans.campaign import average_rank


def test_right_closed_bins(spark):
    df = spark.createDataFrame([(25.0,), (30.0,), (35.0,), (0.0,), (101.0,), (None,)], "x double")
    b, lo, hi = features.fixed_bins(F.col("x"), [0, 25, 35, 100])
    got = [tuple(r) for r in df.select(b, lo, hi).collect()]
    assert got == [(0, 0.0, 25.0), (1, 25.0, 35.0), (1, 25.0, 35.0), (None, None, None), (None, None, None),
                   (None, None, None)]


@pytest.mark.parametrize("limit", [None, 10**9])
def test_interpolated_quantiles_both_paths(spark, limit):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", 10.0), ("b", 5.0), ("a", None)], "k string, v double")
    got = {round(r.p, 6): r.q for r in exact_quantiles(df, ["k"], "v", [0.2, 0.5], in_memory_limit=limit).where("k = 'a'").collect()}
    assert got[0.2] == pytest.approx(1.6) and got[0.5] == pytest.approx(2.5)


def test_distributed_quantiles_match_sorting(spark):
    rows = [(i % 3, float((i * 7919) % 1000) / 7.0) for i in range(3000)] + [(0, 42.0)] * 500  # a heavy value
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {(r.g, round(r.p, 6)): r.q for r in exact_quantiles(df, ["g"], "v", probs, n_buckets=8, in_memory_limit=None).collect()}
    for g in range(3):
        vals = sorted(v for gg, v in rows if gg == g)
        for p in probs:
            pos = p * (len(vals) - 1)
            lo, hi = math.floor(pos), math.ceil(pos)
            want = vals[lo] + (pos - lo) * (vals[hi] - vals[lo])
            assert got[(g, p)] == pytest.approx(want, abs=1e-12)


def test_mode_tie_takes_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "v string")
    assert clean.fit_modes(df, ["v"]) == {"v": "a"}


def test_population_scaling(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    m = features.fit_moments(df, ["x"])["x"]
    got = [r[0] for r in df.select(features.standardize(F.col("x"), m["mean"], m["std"])).collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_safe_ratio(spark):
    df = spark.createDataFrame([(5.0, 0.0), (5.0, None), (6.0, 3.0)], "a double, b double")
    assert [r[0] for r in df.select(features.safe_ratio(F.col("a"), F.col("b"))).collect()] == [0.0, 0.0, 2.0]


def test_tied_auc(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "y int, s double")
    assert metrics.roc_auc(df, "y", "s").first()["auc"] == pytest.approx(0.875)


def test_inclusive_cutoff_and_never_predicted_class(spark):
    df = spark.createDataFrame([(1, 0.5)], "y int, s double")
    assert metrics.classification_metrics(df, "y", "s", 0.5).first()["recall"] == 1.0
    df2 = spark.createDataFrame([(0, 0.1), (1, 0.2)], "y int, s double")
    r = metrics.classification_metrics(df2, "y", "s", 0.5).first()
    assert r["precision"] == 0.0 and r["f1"] == 0.0 and r["balanced_accuracy"] == 0.5


def test_sweep_matches_single_cutoffs(spark):
    rows = [(i % 2, (i * 37 % 100) / 100.0) for i in range(200)]
    df = spark.createDataFrame(rows, "y int, s double")
    sweep = {round(r.threshold, 6): r for r in metrics.threshold_sweep(df, "y", "s", 2, 18, 20).collect()}
    for k in (2, 7, 10, 18):
        single = metrics.classification_metrics(df, "y", "s", k / 20).first()
        assert sweep[round(k / 20, 6)]["f1"] == pytest.approx(single["f1"])
        assert sweep[round(k / 20, 6)]["balanced_accuracy"] == pytest.approx(single["balanced_accuracy"])


def test_average_rank_descending(spark):
    df = spark.createDataFrame([("a", 9.0), ("b", 5.0), ("c", 5.0), ("d", 1.0)], "f string, v double")
    got = {r.f: r.rk for r in df.select("f", average_rank("v", "rk")).collect()}
    assert got == {"a": 1.0, "b": 2.5, "c": 2.5, "d": 4.0}


def test_level_in_one_fold_only(spark):
    df = spark.createDataFrame([(1, "a", 0, 1), (2, "b", 0, 0), (3, "a", 1, 0), (4, "c", 1, 0)],
                               "id int, lvl string, fold int, y int")
    got = {r.id: r.enc for r in encode.oof_mean_encode(df, "lvl", "y", "fold", "enc").collect()}
    assert got == {1: 0.0, 2: 0.0, 3: 1.0, 4: 0.5}


def test_oof_encoding_ignores_own_label(spark):
    base = [(i, "abc"[i % 3], i % 5, (i * 7) % 2) for i in range(60)]
    df = spark.createDataFrame(base, "id int, lvl string, fold int, y int")
    flipped = spark.createDataFrame([(i, l, f, 1 - y if i == 7 else y) for i, l, f, y in base], df.schema)
    a = {r.id: r.enc for r in encode.oof_mean_encode(df, "lvl", "y", "fold", "enc").collect()}
    b = {r.id: r.enc for r in encode.oof_mean_encode(flipped, "lvl", "y", "fold", "enc").collect()}
    assert a[7] == b[7]


def test_splits_exact_and_partition_independent(spark):
    rows = [(i, "x" if i % 10 else "y") for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "id long, c string")
    s1 = split.stratified_split(df, ["id"], "c", {"test": 0.2, "valid": 0.12}, seed=3)
    s2 = split.stratified_split(df.repartition(7), ["id"], "c", {"test": 0.2, "valid": 0.12}, seed=3)
    a = {r.id: r.split for r in s1.collect()}
    assert a == {r.id: r.split for r in s2.collect()}
    for cls, n in (("x", 900), ("y", 100)):
        members = [i for i, c in rows if c == cls]
        assert sum(a[i] == "test" for i in members) == round(0.2 * n)
        assert sum(a[i] == "valid" for i in members) == round(0.12 * n)
    folds = {r.id: r.fold for r in split.assign_folds(df, ["id"], 3, "c", seed=1).collect()}
    for cls in ("x", "y"):
        sizes = [sum(1 for i, c in rows if c == cls and folds[i] == f) for f in range(3)]
        assert max(sizes) - min(sizes) <= 1


def test_random_split_seed_changes_membership(spark):
    df = spark.createDataFrame([(i,) for i in range(500)], "id long")
    a = {r.id for r in split.random_split(df, "id", 0.2, 1).where("split = 'test'").collect()}
    b = {r.id for r in split.random_split(df, "id", 0.2, 2).where("split = 'test'").collect()}
    assert len(a) == len(b) == 100 and a != b


def test_occurrence_numbers_copies(spark):
    df = spark.createDataFrame([("a", 1)] * 5 + [("b", 2)] * 2 + [("c", 3)], "s string, n int")
    got = sorted((r.s, r.occurrence) for r in split.with_occurrence(df).collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("a", 4), ("a", 5), ("b", 1), ("b", 2), ("c", 1)]


def test_unify_case_majority_spelling(spark):
    # made-up text cells with case variants
    df = spark.createDataFrame([("Private",), ("private",), ("Private",), ("PRIVATE",), ("Self",)], "w string")
    assert sorted(r.w for r in clean.unify_case(df, ["w"]).collect()) == ["Private"] * 4 + ["Self"]


def test_yeo_johnson_lambda_near_maximiser(spark):
    vals = [float(x) for x in [1, 2, 2, 3, 3, 3, 4, 10, 20, 50, 0, -1]]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    lam = features.fit_yeo_johnson(df, ["x"])["x"]

    def yj(x, l):
        if x >= 0:
            return math.log1p(x) if abs(l) < 1e-12 else ((x + 1) ** l - 1) / l
        return -math.log1p(-x) if abs(l - 2) < 1e-12 else -((1 - x) ** (2 - l) - 1) / (2 - l)

    def ll(l):
        t = [yj(x, l) for x in vals]
        m = sum(t) / len(t)
        v = sum((a - m) ** 2 for a in t) / len(t)
        return -len(t) / 2 * math.log(v) + (l - 1) * sum(math.copysign(math.log1p(abs(x)), x) for x in vals)
    best = max((ll(-5 + i / 1000), -5 + i / 1000) for i in range(10001))[1]
    assert abs(lam - best) < 0.01 or abs(ll(lam) - ll(best)) <= 1e-6 * abs(ll(best))
