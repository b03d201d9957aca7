"""Facility-occupancy jobs: clean interval loading, utilization profiles and forecasting baselines.

Two sources: vendor exports (`occupancy_exports`, 30-minute rows per location
from overlapping files, two timestamp formats, re-exported duplicates) and raw
sensor samples (`occupancy_samples`, redelivered copies, late arrivals and
faulty readings) with the room catalogue `spaces`.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.operators import clean, metrics
from tabforge.operators.clean import strip_blanks
from tabforge.plans.common import load
from tabforge.session import ensure_checkpoint_dir
from tabforge.streaming import intervals

# Export timestamp formats: ISO and US month/day.
TIMESTAMP_FORMATS = ["yyyy-MM-dd HH:mm:ss", "M/d/yyyy H:mm"]
TRAIN_CUTOFF = "2025-06-01 00:00:00"
LOW_BAND, HIGH_BAND = 0.3, 0.6


def exports(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "occupancy_exports")


def parse_timestamp(c: Column) -> Column:
    """First format that parses; null when none does."""
    return F.coalesce(*[F.try_to_timestamp(c, F.lit(fmt)).cast("timestamp_ntz") for fmt in TIMESTAMP_FORMATS])


def normalized_exports(df: DataFrame) -> DataFrame:
    """Trimmed, case-unified location and parsed interval start; unparsable rows dropped."""
    out = df.withColumn("location", strip_blanks(F.col("location")))
    out = clean.unify_case(out, ["location"])
    return out.withColumn("interval_start", parse_timestamp(F.col("timestamp_text"))).where(F.col("interval_start").isNotNull())


def clean_intervals(df: DataFrame) -> DataFrame:
    """One row per (location, interval_start): the copy from the file sorting last, then the largest average.

    Resolved with one aggregate (max of a struct ordered by file, then average),
    so duplicates are combined map-side rather than sorted per key.
    """
    norm = normalized_exports(df)
    pick = F.max(F.struct(F.col("export_file"), F.col("average_occupancy"), F.col("peak_occupancy"), F.col("capacity"),
                          F.col("average_utilization"), F.col("peak_utilization"))).alias("k")
    best = norm.groupBy("location", "interval_start").agg(pick)
    return best.select(
        "location", "interval_start", F.col("k.capacity").alias("capacity"),
        F.col("k.average_occupancy").alias("avg_occupancy"), F.col("k.peak_occupancy").alias("peak_occupancy"),
        F.col("k.average_utilization").alias("avg_utilization"), F.col("k.peak_utilization").alias("peak_utilization"),
        (F.col("k.average_utilization") > 1).alias("over_capacity"), F.col("k.export_file").alias("source_file"))


def occupancy_clean_load(spark: SparkSession, folder: str) -> DataFrame:
    return clean_intervals(exports(spark, folder))


def write_clean_intervals(spark: SparkSession, folder: str, out_path: str) -> dict:
    """Write the clean interval table and report how many duplicate pairs were resolved."""
    raw = exports(spark, folder)
    pairs = occupancy_duplicate_pairs(spark, folder).agg(F.count(F.lit(1)).alias("pairs"),
                                                        F.sum(F.col("copies") - 1).alias("removed")).first()
    clean_intervals(raw).write.mode("errorifexists").parquet(out_path)
    return {"duplicate_pairs": pairs["pairs"], "rows_removed": pairs["removed"] or 0}


def occupancy_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    norm = normalized_exports(exports(spark, folder))
    agg = norm.groupBy("location", "interval_start").agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("export_file").alias("n_files"),
        F.count_distinct(F.struct("average_occupancy", "peak_occupancy")).alias("_variants"))
    return agg.where(F.col("copies") >= 2).select(
        "location", "interval_start", F.col("copies").cast("bigint"), F.col("n_files").cast("bigint"),
        (F.col("_variants") > 1).alias("conflicting"))


def occupancy_over_capacity(spark: SparkSession, folder: str) -> DataFrame:
    ci = clean_intervals(exports(spark, folder))
    return ci.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_intervals"), F.count_if(F.col("avg_utilization") > 1).alias("n_avg_over"),
        F.count_if(F.col("peak_utilization") > 1).alias("n_peak_over"),
        F.max("avg_utilization").alias("max_avg_utilization"), F.max("peak_utilization").alias("max_peak_utilization"),
        F.avg("avg_utilization").alias("mean_avg_utilization")).select(
        "location", F.col("n_intervals").cast("bigint"), F.col("n_avg_over").cast("bigint"),
        F.col("n_peak_over").cast("bigint"), "max_avg_utilization", "max_peak_utilization", "mean_avg_utilization")


def add_calendar(df: DataFrame, ts: str = "interval_start") -> DataFrame:
    """year, month, ISO week, weekday (1 = Monday), hour, half hour and weekend flag from the timestamp."""
    t = F.col(ts)
    weekday = F.pmod(F.dayofweek(t) + 5, F.lit(7)) + 1
    return df.withColumns({
        "year": F.year(t), "month": F.month(t), "iso_week": F.weekofyear(t), "weekday": weekday.cast("int"),
        "hour": F.hour(t), "half_hour": F.when(F.minute(t) >= 30, F.lit(30)).otherwise(F.lit(0)),
    }).withColumn("is_weekend", F.col("weekday").isin(6, 7))


def occupancy_calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    ci = add_calendar(clean_intervals(exports(spark, folder)))
    return ci.select("location", "interval_start", "year", "month", "iso_week", "weekday", "hour", "half_hour", "is_weekend")


def occupancy_usage_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean utilization by several groupings in one long table (one grouping-sets aggregate)."""
    ci = add_calendar(clean_intervals(exports(spark, folder))).withColumns({
        "_month": F.date_format("interval_start", "yyyy-MM"),
        "_wh": F.concat(F.col("weekday").cast("string"), F.lit("-"), F.col("hour").cast("string"))})
    ci.createOrReplaceTempView("_usage_intervals")
    spark = ci.sparkSession
    out = spark.sql("""
        SELECT CASE WHEN grouping(hour) = 0 THEN 'hour'
                    WHEN grouping(weekday) = 0 THEN 'weekday'
                    WHEN grouping(location) = 0 THEN 'location'
                    WHEN grouping(_month) = 0 THEN 'month'
                    ELSE 'weekday_hour' END AS grouping,
               CAST(coalesce(CAST(hour AS STRING), CAST(weekday AS STRING), location, _month, _wh) AS STRING) AS group_value,
               count(1) AS n, avg(avg_utilization) AS mean_utilization
        FROM _usage_intervals
        GROUP BY GROUPING SETS ((hour), (weekday), (location), (_month), (_wh))
    """)
    return out.select("grouping", "group_value", F.col("n").cast("bigint"), "mean_utilization")


def band(c: Column, low: float = LOW_BAND, high: float = HIGH_BAND) -> Column:
    return F.when(c < low, "low").when(c > high, "high").otherwise("medium")


def occupancy_best_times(spark: SparkSession, folder: str, low: float = LOW_BAND, high: float = HIGH_BAND,
                         top: int = 3) -> DataFrame:
    ci = add_calendar(clean_intervals(exports(spark, folder)))
    slots = ci.groupBy("location", "weekday", "hour").agg(F.avg("avg_utilization").alias("mean_utilization"))
    order = Window.partitionBy("location").orderBy(F.col("mean_utilization").asc_nulls_last(), F.col("weekday"), F.col("hour"))
    ranked = slots.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= top)
    return ranked.select("location", "rank", F.col("weekday").cast("int"), F.col("hour").cast("int"), "mean_utilization",
                         band(F.col("mean_utilization"), low, high).alias("band"))


def time_split(df: DataFrame, cutoff: str = TRAIN_CUTOFF, ts: str = "interval_start") -> DataFrame:
    return df.withColumn("split", F.when(F.col(ts) < F.lit(cutoff).cast("timestamp_ntz"), "train").otherwise("test"))


def occupancy_time_split(spark: SparkSession, folder: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    return time_split(clean_intervals(exports(spark, folder)), cutoff).select("location", "interval_start", "split")


def seasonal_baseline(intervals: DataFrame) -> DataFrame:
    """Test rows predicted by the training mean of (location, weekday, hour), then location, then all."""
    cal = add_calendar(intervals)
    train = cal.where(F.col("split") == "train")
    test = cal.where(F.col("split") == "test")
    slot = train.groupBy("location", "weekday", "hour").agg(F.avg("avg_utilization").alias("_slot"))
    loc = train.groupBy("location").agg(F.avg("avg_utilization").alias("_loc"))
    overall = train.agg(F.avg("avg_utilization")).first()[0]
    joined = test.join(slot, ["location", "weekday", "hour"], "left").join(loc, "location", "left")
    pred = F.coalesce(F.col("_slot"), F.col("_loc"), F.lit(overall))
    level = F.when(F.col("_slot").isNotNull(), "slot").when(F.col("_loc").isNotNull(), "location").otherwise("global")
    return joined.select("location", "interval_start", F.col("avg_utilization").alias("actual"), pred.alias("predicted"),
                         level.alias("level"))


def occupancy_seasonal_baseline(spark: SparkSession, folder: str) -> DataFrame:
    return seasonal_baseline(time_split(clean_intervals(exports(spark, folder))))


def seasonal_baseline_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Test-period RMSE, MAE and R2 of the seasonal baseline."""
    base = occupancy_seasonal_baseline(spark, folder)
    return metrics.regression_metrics(base, "actual", "predicted").select("n", "rmse", "mae", "r2")


def utilization_regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    df = exports(spark, folder).withColumn("_pred", F.lit(0.6) * F.col("peak_utilization"))
    return metrics.regression_metrics(df, "average_utilization", "_pred", by="export_file")


def least_squares(df: DataFrame, y: str, xs: list[str]) -> np.ndarray:
    """OLS coefficients (intercept first) from the normal equations, accumulated in one aggregate."""
    terms = [F.lit(1.0)] + [F.col(x).cast("double") for x in xs]
    k = len(terms)
    aggs = [F.sum(terms[i] * terms[j]).alias(f"a{i}_{j}") for i in range(k) for j in range(i, k)]
    aggs += [F.sum(terms[i] * F.col(y)).alias(f"b{i}") for i in range(k)]
    r = df.agg(*aggs).first()
    a = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            a[i, j] = a[j, i] = r[f"a{i}_{j}"] or 0.0
    b = np.array([r[f"b{i}"] or 0.0 for i in range(k)])
    return np.linalg.lstsq(a, b, rcond=None)[0]


def utilization_linear_fit(spark: SparkSession, folder: str, cutoff: str = TRAIN_CUTOFF) -> DataFrame:
    df = exports(spark, folder).select(
        F.col("average_utilization").alias("y"), F.col("hour_of_day").cast("double").alias("hour_of_day"),
        F.col("capacity").cast("double").alias("capacity"),
        F.when(F.col("day_of_week").isin(1, 7), 1.0).when(F.col("day_of_week").isNotNull(), 0.0).alias("weekend"),
        parse_timestamp(F.col("timestamp_text")).alias("ts"))
    df = df.na.drop(subset=["y", "hour_of_day", "capacity", "weekend", "ts"])
    df = df.withColumn("part", F.when(F.col("ts") < F.lit(cutoff).cast("timestamp_ntz"), "train").otherwise("test"))
    xs = ["hour_of_day", "capacity", "weekend"]
    beta = least_squares(df.where(F.col("part") == "train"), "y", xs)
    pred = F.lit(float(beta[0])) + sum([F.lit(float(beta[i + 1])) * F.col(x) for i, x in enumerate(xs)], F.lit(0.0))
    err = df.withColumn("pred", pred).groupBy("part").agg(
        F.avg((F.col("y") - F.col("pred")) ** 2).alias("mse"),
        (F.sum((F.col("y") - F.col("pred")) ** 2) / (F.var_pop("y") * F.count(F.lit(1)))).alias("_rel")).collect()
    stats = {r["part"]: (r["mse"], (1 - r["_rel"]) if r["_rel"] is not None else None) for r in err}
    tr, te = stats.get("train", (None, None)), stats.get("test", (None, None))
    rows = [(t, float(c), tr[0], te[0], tr[1], te[1]) for t, c in zip(["intercept"] + xs[:2] + ["weekend"], beta)]
    return spark.createDataFrame(rows, "term string, coefficient double, train_mse double, test_mse double, "
                                       "train_r2 double, test_r2 double")


# ---------------------------------------------------------------- sensor samples

def samples(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "occupancy_samples")


def spaces(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "spaces")


def space_interval_utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and peak utilization per room and half hour, with over-capacity flags and capped values."""
    table = intervals.finish(intervals.interval_table(samples(spark, folder), spaces(spark, folder)))
    return table.select(
        *intervals.KEYS, "mean_utilization", "peak_utilization",
        (F.col("mean_utilization") > 1).alias("over_capacity"), (F.col("peak_utilization") > 1).alias("peak_over"),
        F.least(F.col("mean_utilization"), F.lit(1.0)).alias("mean_capped"),
        F.least(F.col("peak_utilization"), F.lit(1.0)).alias("peak_capped"))


LATE_CUTOFF = "2026-01-01 00:00:00"


def late_merge(all_samples: DataFrame, catalogue: DataFrame, table_dir: str, cutoff: str = LATE_CUTOFF) -> None:
    """Store the interval table of the samples that arrived before `cutoff` (version 0), then merge later arrivals into it.

    A sample counts where it arrived first, so a redelivered copy changes nothing. The samples are grouped once.
    """
    valid = intervals.valid_samples(all_samples, catalogue).repartition(*intervals.KEYS)
    once = valid.groupBy(*intervals.KEYS, "sample_id").agg(F.first("occupancy").alias("occupancy"), F.first("capacity").alias("capacity"),
                                                         (F.min("received_at") >= F.lit(cutoff).cast("timestamp_ntz")).alias("late"))
    sums = intervals.partials(once, "late").persist()
    intervals.write_changes(table_dir, sums.where("not late"), 0)
    intervals.upsert_delta(table_dir, sums.where("late").drop("late"), 1)
    sums.unpersist()


def occupancy_late_merge(spark: SparkSession, folder: str, cutoff: str = LATE_CUTOFF) -> DataFrame:
    """Intervals whose statistics changed when late samples were merged into the stored table."""
    table_dir = f"{ensure_checkpoint_dir(spark)}/intervals-{uuid.uuid4().hex}"
    late_merge(samples(spark, folder), spaces(spark, folder), table_dir, cutoff)
    b = intervals.finish(intervals.stored_intervals(spark, table_dir, before=1)).alias("b")
    a = intervals.read_interval_table(spark, table_dir).alias("a")
    joined = a.join(b, intervals.KEYS, "left")
    changed = (F.col("b.n_samples").isNull() | (F.col("a.n_samples") != F.col("b.n_samples"))
               | (F.col("a.mean_occupancy") != F.col("b.mean_occupancy"))
               | (F.col("a.peak_occupancy") != F.col("b.peak_occupancy")))
    return joined.where(changed).select(
        *intervals.KEYS, F.coalesce(F.col("b.n_samples"), F.lit(0)).cast("bigint").alias("n_before"),
        F.col("a.n_samples").alias("n_after"), F.col("b.mean_occupancy").alias("mean_before"),
        F.col("a.mean_occupancy").alias("mean_after"), F.col("b.n_samples").isNull().alias("is_new"))


# ---------------------------------------------------------------- calendar and the week ahead

PERIOD_FLAGS = {"in_term": "term", "is_break": "break", "is_finals": "finals", "is_summer": "summer"}


def add_periods(df: DataFrame, periods: DataFrame, ts: str = "interval_start") -> DataFrame:
    """Flag each row by the kinds of calendar period that cover its date; periods may overlap, and no row is repeated or lost.

    Periods are spelled out by day and gathered per day first, so rows meet at most one entry.
    """
    days = periods.where("starts_on <= ends_on").select("period_kind", F.explode(F.sequence("starts_on", "ends_on")).alias("_day"))
    flags = days.groupBy("_day").agg(*[F.bool_or(F.col("period_kind") == k).alias(f"_{c}") for c, k in PERIOD_FLAGS.items()])
    joined = df.join(flags, F.to_date(ts) == F.col("_day"), "left")
    return joined.select(*df.columns, *[F.coalesce(f"_{c}", F.lit(False)).alias(c) for c in PERIOD_FLAGS])


def occupancy_calendar_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Term, break, finals and summer flags of each clean interval."""
    ci = clean_intervals(exports(spark, folder)).select("location", "interval_start")
    return add_periods(ci, load(spark, folder, "calendar_periods"))


def week_ahead(clean_table: DataFrame, top: int = 3) -> DataFrame:
    """Predicted utilization of every location for each half hour (06:00 to 23:30) of the seven days after the last interval.

    The prediction is the mean of the same location, weekday and hour, else of the location, else of all; the `top` quietest
    slots of a day are its best times. Values within 1e-9 count as equal.
    """
    cal = add_calendar(clean_table)
    slot = cal.groupBy("location", "weekday", "hour").agg(F.avg("avg_utilization").alias("_slot"))
    places = cal.groupBy("location").agg(F.avg("avg_utilization").alias("_own"), F.max("interval_start").alias("_last"),
                                         F.sum("avg_utilization").alias("_sum"), F.count("avg_utilization").alias("_n")).persist()
    last, mean = places.agg(F.max("_last"), F.try_divide(F.sum("_sum"), F.sum("_n"))).first()
    midnight = F.lit(last and str(last.date())).cast("timestamp_ntz")
    days = places.select("location", "_own", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("_day"))
    slots = days.select("*", F.explode(F.sequence(F.lit(0), F.lit(35))).alias("_half"))
    start = midnight + F.make_dt_interval("_day", F.lit(6), F.col("_half") * 30)
    grid = add_calendar(slots.select("location", "_own", start.alias("interval_start")))
    p = F.coalesce("_slot", "_own", F.lit(mean).cast("double"))
    out = grid.join(slot, ["location", "weekday", "hour"], "left").select("location", "interval_start", p.alias("predicted_utilization"))
    quiet = Window.partitionBy("location", F.to_date("interval_start")).orderBy(F.round("predicted_utilization", 9), "interval_start")
    known = F.col("predicted_utilization").isNotNull()
    return out.select("*", F.when(known, band(F.col("predicted_utilization"), LOW_BAND - 1e-9, HIGH_BAND + 1e-9)).alias("band"),
                      (known & (F.row_number().over(quiet) <= top)).alias("best_time"))


def occupancy_week_ahead(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast and best times of each location for the week after the last export."""
    return week_ahead(clean_intervals(exports(spark, folder)))
