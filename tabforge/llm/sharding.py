"""Spread texts over shards of near-equal size, with equal texts kept together.

Groups of equal texts are placed largest first, each on the shard that holds the
least so far (longest processing time first). Only large groups are placed one by
one; the many small ones are bundled by hash before, so that the heap sees a few
thousand entries whatever the size of the corpus.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabforge.llm.flat import checkpointed

BUNDLES_PER_SHARD = 256
LARGE = 0.002  # a group over this share of a shard's fair part is placed on its own
ROWS_PER_CELL = 50_000


def place(sizes: list[tuple[int, int]], shards: int) -> dict[int, int]:
    """Shard of each (key, size): largest first, to the least loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    out = {}
    for key, size in sorted(sizes, key=lambda x: (-x[1], x[0])):
        load, out[key] = heapq.heappop(heap)
        heapq.heappush(heap, (load + size, out[key]))
    return out


def shard_texts(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 8) -> DataFrame:
    """One row per input row: id, size (UTF-8 bytes plus `overhead`), text_crc32, shard and slot (0, 1, ... in each shard).

    Equal texts share a shard; a null text counts as empty. Slots follow no order that means anything, but are
    the same on every run. Rows that repeat an id get slots of their own. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = checkpointed(docs.select(F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
                                    F.crc32(text).alias("text_crc32"), F.xxhash64(text, F.lit(1)).alias("group")))
    bundles = shards * BUNDLES_PER_SHARD
    rows = rows.withColumn("bundle", F.pmod("group", F.lit(bundles)))
    by_bundle = rows.groupBy("bundle").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    limit = LARGE * sum(r["size"] for r in by_bundle) / shards
    heavy = [r.bundle for r in by_bundle if r["size"] > limit]
    # groups over the limit: fewer than shards / LARGE
    large = (rows.where(F.col("bundle").isin(heavy)).groupBy("bundle", "group").agg(F.sum("size").alias("size"), F.count("*").alias("n"))
             .where(F.col("size") > limit).collect()) if heavy else []
    units = {r.bundle: [r["size"], r.n] for r in by_bundle}
    for r in large:
        units[r.bundle][0] -= r["size"]
        units[r.bundle][1] -= r.n
    keys = [(b, None, size, n) for b, (size, n) in units.items()] + [(r.bundle, r["group"], r["size"], r.n) for r in large]
    shard = place([(i, k[2]) for i, k in enumerate(keys)], shards)
    spark = docs.sparkSession
    plan = spark.createDataFrame([(i, b, g, shard[i], max(1, -(-n // ROWS_PER_CELL))) for i, (b, g, _, n) in enumerate(keys)],
                                 "unit int, b long, g long, shard int, cells long")
    alone = F.broadcast(plan.where("g is not null").select("unit", "g"))
    unit = rows.join(alone, F.col("group") == F.col("g"), "left").drop("g").withColumnRenamed("unit", "own")
    bundled = F.broadcast(plan.where("g is null").select(F.col("unit").alias("shared"), "b"))
    unit = unit.join(bundled, F.col("bundle") == F.col("b")).withColumn("unit", F.coalesce("own", "shared")).drop("own", "shared", "b")
    unit = unit.join(F.broadcast(plan.select("unit", "shard", "cells")), "unit")
    unit = unit.withColumn("cell", F.pmod(F.xxhash64("id"), F.col("cells")))
    before = Window.partitionBy("shard").orderBy("unit", "cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (unit.groupBy("shard", "unit", "cell").agg(F.count("*").alias("n"))
              .select("unit", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy("unit", "cell").orderBy("id", "group")
    return (unit.withColumn("place", F.row_number().over(inside) - 1).join(starts, ["unit", "cell"])
            .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot")))
