"""Shared pieces of the job definitions: table loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabforge.sources.io import read_named


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table `name` of a data folder (`<folder>/<name>.parquet`)."""
    return read_named(spark, folder, name)
