"""Properties of whole jobs on the small tables."""

import pytest
from pyspark.sql import functions as F

from tabforge.plans import campaign, census, irrigation, occupancy
from tabforge.streaming import intervals


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [campaign.campaign_roc_auc, campaign.campaign_preprocess, irrigation.multiclass_target_encode,
                                 irrigation.box_stats, census.census_clean, occupancy.space_interval_utilization,
                                 occupancy.occupancy_late_merge])
def test_no_python_udf_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_late_merge_equals_recompute(spark, small_dir, tmp_path):
    s, sp = occupancy.samples(spark, small_dir), occupancy.spaces(spark, small_dir)
    occupancy.late_merge(s, sp, str(tmp_path))
    merged = intervals.stored_intervals(spark, str(tmp_path))
    written = [spark.read.parquet(f).count() for f in intervals.committed(spark, str(tmp_path))]
    assert len(written) == 2 and written[1] < merged.count()  # the second change holds what late samples touched
    full = intervals.interval_table(s, sp)
    a = {(r.space_id, r.interval_start): (r.n_samples, r.total_occupancy, r.peak_occupancy) for r in merged.collect()}
    b = {(r.space_id, r.interval_start): (r.n_samples, r.total_occupancy, r.peak_occupancy) for r in full.collect()}
    assert a == b


def test_shapley_values_add_up(spark, small_dir):
    df = campaign.campaign_shapley_values(spark, small_dir)
    sums = df.groupBy("id").agg(F.sum("contribution").alias("s"), F.first("score").alias("z"))
    assert sums.where(F.abs(F.col("s") - F.col("z")) > 1e-9).count() == 0


def test_permutation_importance_of_unused_feature_is_zero(spark, small_dir):
    r = campaign.campaign_permutation_importance(spark, small_dir).where("feature = 'customer_age'").first()
    assert r.importance_mean == 0.0 and r.importance_std == 0.0


def test_class_shares_sum_to_one(spark, small_dir):
    df = irrigation.multiclass_target_encode(spark, small_dir)
    per = df.withColumn("src", F.split("encoded_column", "__target_")[0]).groupBy("id", "src").agg(F.sum("value").alias("s"))
    assert per.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_sweep_recall_non_increasing(spark, small_dir):
    rows = campaign.campaign_threshold_sweep(spark, small_dir).orderBy("threshold").collect()
    assert all(a.recall >= b.recall for a, b in zip(rows, rows[1:]))


def test_roc_curve_ends(spark, small_dir):
    rows = campaign.campaign_roc_curve(spark, small_dir).orderBy(F.col("threshold").desc()).collect()
    assert rows[0].fpr == 0.0 and rows[0].tpr == 0.0 and rows[-1].fpr == 1.0 and rows[-1].tpr == 1.0


def test_census_cleaning_is_idempotent(spark, small_dir):
    once = census.clean_census(census.raw(spark, small_dir)).drop("income_label")
    twice = census.clean_census(once).drop("income_label")
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_encoding_chain_state_reloads(spark, small_dir, tmp_path):
    chain = census.CensusEncodingChain().fit(census.chain_input(census.raw(spark, small_dir)))
    chain.save(str(tmp_path / "state"))
    again = census.CensusEncodingChain.load(spark, str(tmp_path / "state"))
    df = census.chain_input(census.raw(spark, small_dir))
    a = sorted(map(tuple, chain.transform(df).collect()), key=str)
    b = sorted(map(tuple, again.transform(df).collect()), key=str)
    assert a == b


def test_gaussian_nb_posteriors_sum_to_one(spark, small_dir):
    df = irrigation.gaussian_nb_score(spark, small_dir).where(F.col("p_high").isNotNull())
    assert df.where(F.abs(F.col("p_high") + F.col("p_low") + F.col("p_medium") - 1) > 1e-9).count() == 0


def test_intake_writes_valid_and_quarantined(spark, small_dir, tmp_path):
    from tabforge.sources.io import table_path
    report = campaign.run_intake(spark, table_path(small_dir, "campaign_history"), str(tmp_path / "valid"),
                                 str(tmp_path / "quarantine"))
    n_valid = spark.read.parquet(str(tmp_path / "valid")).count()
    n_bad = spark.read.parquet(str(tmp_path / "quarantine")).count()
    assert n_valid + n_bad == report.count() and n_valid == report.where("valid").count()
