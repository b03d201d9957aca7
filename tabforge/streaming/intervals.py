"""Thirty-minute occupancy intervals from sensor samples, in batch and as a stream.

A sample counts once per `sample_id` (redeliveries are exact copies); samples
with a missing or negative count, or from a space missing from the catalogue,
are ignored. Interval statistics are kept as mergeable partials
(n, sum, max) so late samples can be folded into an existing table and a
merged table equals a full recompute.

The streaming job reads sample files as they land, deduplicates by
`sample_id` in checkpointed state, aggregates per (space, interval) in
update mode and adds the intervals that a micro-batch changed to a stored table.
Changes are Parquet folders with the micro-batch id as their version (one folder
per attempt), and a reader takes the newest row of each interval. A restarted
query that replays a batch writes the same rows again: nothing is lost or counted
twice, and nothing is overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

# Declared schema of sensor sample files.
SAMPLE_SCHEMA = StructType([
    StructField("sample_id", LongType()), StructField("device_id", LongType()), StructField("space_id", LongType()),
    StructField("sampled_at", TimestampNTZType()), StructField("received_at", TimestampNTZType()),
    StructField("occupancy", IntegerType()), StructField("firmware", StringType()),
])

KEYS = ["space_id", "interval_start"]
STATISTICS = ["n_samples", "total_occupancy", "peak_occupancy", "capacity"]
STORED_SCHEMA = ("space_id bigint, interval_start timestamp_ntz, n_samples bigint, total_occupancy bigint, peak_occupancy int, "
                 "capacity int")
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def interval_start(ts: Column) -> Column:
    """Start of the half hour containing `ts`."""
    return F.window(ts, "30 minutes").start


def catalogue(spaces: DataFrame) -> DataFrame:
    """(space_id, capacity) of the room catalogue; a fixed, small table joined by broadcast."""
    return F.broadcast(spaces.select("space_id", "capacity"))


def valid_samples(samples: DataFrame, spaces: DataFrame) -> DataFrame:
    """Samples with a usable count in a catalogued space, tagged with their interval and capacity."""
    usable = samples.where(F.col("occupancy").isNotNull() & (F.col("occupancy") >= 0))
    return (usable.join(catalogue(spaces), "space_id", "inner")
                  .withColumn("interval_start", interval_start(F.col("sampled_at"))))


def partials(samples: DataFrame, *by: str) -> DataFrame:
    """Mergeable interval partials (n_samples, total_occupancy, peak_occupancy) per (space, interval) and `by`."""
    return samples.groupBy(*KEYS, *by).agg(
        F.count(F.lit(1)).alias("n_samples"), F.sum("occupancy").cast("bigint").alias("total_occupancy"),
        F.max("occupancy").alias("peak_occupancy"), F.first("capacity").alias("capacity"))


def finish(table: DataFrame) -> DataFrame:
    """Derived interval statistics from partials."""
    mean = F.col("total_occupancy") / F.col("n_samples")
    return table.select(
        *KEYS, F.col("n_samples").cast("bigint"), mean.alias("mean_occupancy"), F.col("peak_occupancy").cast("int"),
        F.col("capacity").cast("int"), (mean / F.col("capacity")).alias("mean_utilization"),
        (F.col("peak_occupancy") / F.col("capacity")).alias("peak_utilization"))


def dedup_samples(samples: DataFrame) -> DataFrame:
    """One row per sample_id (copies are identical)."""
    return samples.dropDuplicates(["sample_id"])


def interval_table(samples: DataFrame, spaces: DataFrame) -> DataFrame:
    """Full batch computation: partials over deduplicated valid samples.

    Copies of a sample are identical, so they share (space, interval): the rows
    are shuffled once by that key, and both the per-sample deduplication and the
    interval aggregate run on that one partitioning (no shuffle by sample_id).
    """
    valid = valid_samples(samples, spaces).repartition(*KEYS)
    once = valid.groupBy(*KEYS, "sample_id").agg(F.first("occupancy").alias("occupancy"),
                                                F.first("capacity").alias("capacity"))
    return partials(once)


def merge_partials(table: DataFrame, delta: DataFrame) -> DataFrame:
    """Fold delta partials into a partial table (full outer join on the interval key)."""
    a, b = table.alias("a"), delta.alias("b")
    joined = a.join(b, KEYS, "full_outer")
    z = F.lit(0)
    return joined.select(
        *KEYS,
        (F.coalesce(F.col("a.n_samples"), z) + F.coalesce(F.col("b.n_samples"), z)).alias("n_samples"),
        (F.coalesce(F.col("a.total_occupancy"), z) + F.coalesce(F.col("b.total_occupancy"), z)).alias("total_occupancy"),
        F.greatest(F.col("a.peak_occupancy"), F.col("b.peak_occupancy")).alias("peak_occupancy"),
        F.coalesce(F.col("a.capacity"), F.col("b.capacity")).alias("capacity"))


# ---------------------------------------------------------------- streaming job

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed(spark: SparkSession, table_dir: str) -> list[str]:
    """Folders of the changes written in full; each is `change=<version>-<attempt>` with a _SUCCESS marker."""
    fs, root = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    marker = lambda folder: spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    folders = [st.getPath() for st in fs.listStatus(root) if st.isDirectory() and st.getPath().getName().startswith("change=")]
    return sorted(f.toString() for f in folders if fs.exists(marker(f)))


def write_changes(table_dir: str, changed: DataFrame, version: int) -> None:
    """Add rows that replace those of the same interval in lower versions. Nothing is rewritten or deleted;
    a repeated attempt of a version adds the same rows again, which changes nothing."""
    rows = changed.select(*KEYS, *STATISTICS, F.lit(version).cast("long").alias("version"))
    rows.write.mode("errorifexists").parquet(f"{table_dir.rstrip('/')}/change={version:012d}-{uuid.uuid4().hex[:12]}")


def stored_intervals(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame:
    """Partials of the stored table: of each interval the row of the highest version, or of the highest one below `before`."""
    folders = committed(spark, table_dir)
    if not folders:
        return spark.createDataFrame([], STORED_SCHEMA)
    rows = spark.read.schema(STORED_SCHEMA + ", version bigint").parquet(*folders)
    if before is not None:
        rows = rows.where(F.col("version") < before)
    newest = rows.groupBy(*KEYS).agg(F.max_by(F.struct(*STATISTICS), "version").alias("row"))
    return newest.select(*KEYS, "row.*")


def upsert_delta(table_dir: str, delta: DataFrame, version: int) -> None:
    """Fold partials of further samples into the stored table; only the intervals that they touch are written."""
    touched = stored_intervals(delta.sparkSession, table_dir).join(delta.select(*KEYS), KEYS, "left_semi")
    write_changes(table_dir, merge_partials(touched, delta), version)


def start_interval_stream(spark: SparkSession, source_dir: str, spaces: DataFrame, table_dir: str,
                          checkpoint: str, max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the streaming interval job; returns the StreamingQuery.

    State (seen sample ids and running interval partials) lives in the
    checkpoint, so the query can be stopped and restarted at any point.
    """
    # seen sample ids and interval partials grow with the data: keep them in RocksDB, not in the JVM heap
    # (the provider is recorded in the checkpoint, so restarts keep using it)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    stream = (spark.readStream.schema(SAMPLE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
                   .parquet(source_dir))
    deduped = stream.dropDuplicates(["sample_id"])
    agg = partials(valid_samples(deduped, spaces))
    writer = (agg.writeStream.outputMode("update").foreachBatch(lambda batch, i: write_changes(table_dir, batch, i))
                 .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_interval_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The interval table as of the last change written in full."""
    return finish(stored_intervals(spark, table_dir))
