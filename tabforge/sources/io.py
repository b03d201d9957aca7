"""Reading and writing tables.

CSV with a header is the exchange format of tabular contest data; Parquet is
the format of stored tables. Reads accept a declared schema so column types are
frozen rather than inferred from a sample. Writers refuse an existing target
unless the caller asks for another save mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str | None = None) -> DataFrame:
    """Read a Parquet or header CSV table; a schema, when given, is enforced."""
    kind = fmt or ("csv" if path.endswith(".csv") else "parquet")
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if kind == "csv":
        opts = {"header": "true", "mode": "PERMISSIVE"}
        if schema is None:
            opts["inferSchema"] = "true"
        return reader.options(**opts).csv(path)
    return reader.parquet(path)


def read_named(spark: SparkSession, folder: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read table `name` stored as `<folder>/<name>.parquet`."""
    return read_table(spark, table_path(folder, name), schema)


def from_records(spark: SparkSession, rows, schema=None) -> DataFrame:
    """Literal table from dicts or tuples."""
    return spark.createDataFrame(rows, schema)


def write_predictions(df: DataFrame, id_col: str, pred_col: str, path: str, out_name: str | None = None,
                      mode: str = "errorifexists") -> None:
    """Write an `id,prediction` CSV with a header, one file per task (no funnel through one task)."""
    (df.select(F.col(id_col), F.col(pred_col).alias(out_name or pred_col))
       .write.mode(mode).option("header", "true").csv(path))


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
