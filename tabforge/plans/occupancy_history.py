"""Past usage of rooms: features of earlier intervals, and the seasonal forecast replayed week by week.

Both work on the interval table (one row per room and half hour), so a room has 48 rows a day
at most, however many samples its sensors send.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabforge.plans.occupancy import samples, spaces
from tabforge.streaming import intervals

WEEK = 7 * 48  # half hours


def utilization(spark: SparkSession, folder: str) -> DataFrame:
    """Mean utilization per room and half hour, with the day and half hour counted from 1970; rooms without capacity are left out."""
    table = intervals.finish(intervals.interval_table(samples(spark, folder), spaces(spark, folder).where("capacity != 0")))
    day = F.datediff(F.to_date("interval_start"), F.lit("1970-01-01").cast("date"))
    half = day * 48 + F.hour("interval_start") * 2 + F.floor(F.minute("interval_start") / 30)
    return table.select(*intervals.KEYS, "mean_utilization", day.alias("day"), half.cast("long").alias("half"))


def history_features(table: DataFrame) -> DataFrame:
    """Each interval with what earlier intervals of its room tell; null where there are none."""
    same_slot = Window.partitionBy("space_id", F.col("half") % WEEK).orderBy("half")
    by_day = Window.partitionBy("space_id").orderBy("day")
    in_order = Window.partitionBy("space_id").orderBy("half")
    mean = F.avg("mean_utilization")
    return table.select(
        *intervals.KEYS, "mean_utilization", mean.over(same_slot.rangeBetween(-WEEK, -WEEK)).alias("week_ago"),
        mean.over(same_slot.rangeBetween(-4 * WEEK, -WEEK)).alias("four_week_mean"),
        mean.over(by_day.rangeBetween(-1, -1)).alias("previous_day_mean"), F.lag("mean_utilization").over(in_order).alias("latest"),
        ((F.col("half") - F.lag("half").over(in_order)) / 2).alias("hours_since_latest"))


def rolling_backtest(table: DataFrame) -> DataFrame:
    """Errors per week of a forecast by the mean of all earlier weeks: of the same room, weekday and hour, else of the room, else of all rooms."""
    monday = F.trunc(F.to_date("interval_start"), "week")
    table = table.withColumn("week_start", monday).withColumn("week", F.datediff("week_start", F.lit("1970-01-01").cast("date")))
    before = lambda *keys: Window.partitionBy(*keys).orderBy("week").rangeBetween(Window.unboundedPreceding, -1)
    mean = F.avg("mean_utilization")
    # all rooms: one row per week, so a single task sums up a few hundred rows
    weekly = table.groupBy("week").agg(F.sum("mean_utilization").alias("total"), F.count("*").alias("rows"))
    overall = weekly.select("week", (F.sum("total").over(before()) / F.sum("rows").over(before())).alias("overall"))
    forecast = F.coalesce(mean.over(before("space_id", F.col("half") % WEEK - F.col("half") % 2)), mean.over(before("space_id")), "overall")
    actual = F.col("mean_utilization")
    error = actual - F.col("forecast")
    spread = F.var_pop(actual) * F.count("*")
    return (table.join(overall, "week").withColumn("forecast", forecast).groupBy("week_start")
            .agg(F.count("*").alias("n"), F.count("forecast").alias("n_forecast"), F.sqrt(F.avg(error * error)).alias("rmse"), F.avg(F.abs(error)).alias("mae"),
                 F.when(F.max(actual) - F.min(actual) > 1e-9, 1 - F.sum(error * error) / spread).alias("r2")))


def occupancy_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """Past usage as forecasting features of every room and half hour."""
    return history_features(utilization(spark, folder))


def occupancy_rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How well earlier weeks would have forecast each week."""
    return rolling_backtest(utilization(spark, folder))
