"""The aligned matrix and feature ranking of fields, and calendar flags and forecasts of rooms."""
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from tabforge.plans import occupancy
from tabforge.plans.irrigation import CATEGORICALS, LABEL, MEASUREMENTS


def fields(spark, rows, label=True):
    """Made-up fields: the same values in all columns but soil and region."""
    names = ["id", *MEASUREMENTS, *CATEGORICALS] + ([LABEL] if label else [])
    data = [(i, *[None if i == 2 else float(i)] * len(MEASUREMENTS), *[soil if c == "Soil_Type" else "same" for c in CATEGORICALS]) + ((need,) if label else ())
            for i, soil, need in rows]
    kinds = {"id": "long", **{c: "double" for c in MEASUREMENTS}}
    return spark.createDataFrame(data, ", ".join(f"{c} {kinds.get(c, 'string')}" for c in names))


def test_overlapping_periods_repeat_no_row(spark):
    day = lambda d: date(2025, 1, d)
    periods = spark.createDataFrame([("term", day(1), day(10)), ("term", day(5), day(12)), ("finals", day(10), day(10)), ("break", day(9), day(3)),
                                     ("Break", day(1), day(31))], "period_kind string, starts_on date, ends_on date")
    rows = spark.createDataFrame([("x", datetime(2025, 1, d, 23, 30)) for d in (1, 7, 10, 12, 13)] * 2, "location string, interval_start timestamp_ntz")
    got = occupancy.add_periods(rows, periods).collect()
    assert sorted((r.interval_start.day, r.in_term, r.is_break, r.is_finals, r.is_summer) for r in got) == sorted(
        [(d, d <= 12, False, d == 10, False) for d in (1, 7, 10, 12, 13)] * 2)


def test_week_ahead_covers_every_slot(spark):
    at = datetime(2025, 3, 7, 8, 30)  # a Friday
    rows = [("x", at, 0.9), ("x", at - timedelta(days=7), 0.5), ("x", at.replace(hour=9), 0.1), ("y", at, None)]
    got = occupancy.week_ahead(spark.createDataFrame(rows, "location string, interval_start timestamp_ntz, avg_utilization double")).collect()
    assert len(got) == 2 * 7 * 36 and len({(r.location, r.interval_start) for r in got}) == len(got)
    by = {(r.location, r.interval_start): r for r in got}
    friday = at + timedelta(days=7)
    assert by["x", friday].predicted_utilization == pytest.approx(0.7) and by["x", friday].band == "high"
    assert by["x", friday.replace(hour=9)].predicted_utilization == pytest.approx(0.1) and by["x", friday.replace(hour=9)].best_time
    assert by["x", friday.replace(hour=20)].predicted_utilization == by["y", friday].predicted_utilization == pytest.approx(0.5)  # means of the room and of all
    assert [r.interval_start.strftime("%H:%M") for r in sorted(got, key=lambda r: r.interval_start) if r.best_time and r.location == "y"][:3] == ["06:00", "06:30", "07:00"]
    none = occupancy.week_ahead(spark.createDataFrame(rows[3:], "location string, interval_start timestamp_ntz, avg_utilization double"))
    assert none.where("predicted_utilization is null and band is null and not best_time").count() == 252


def test_no_rooms(spark):
    assert occupancy.week_ahead(spark.createDataFrame([], "location string, interval_start timestamp_ntz, avg_utilization double")).select(F.col("band")).count() == 0
