"""Mark exact copies of texts; only rows whose hash may repeat are shuffled.

Every text is hashed once. A first pass counts hashes by slot of a large bit filter
and keeps the slots met more than once; a second pass does the same, with other
bits of the hash, for the rows that the first one left. A text that is alone in its
slot in either pass has no copy and goes straight to the result. The rest are
grouped by the whole hash.

The filters have a fixed number of slots. Far more texts than slots fill them, and
then all rows are grouped: slower, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.flat import checkpointed

FILTER_BITS = 26


def _slots(seed: int) -> tuple[Column, Column]:
    """Word of the filter and bit in it."""
    h = f"xxhash64(sha, {seed})"
    return F.expr(f"shiftrightunsigned({h}, {64 - FILTER_BITS + 6})"), F.expr(f"shiftleft(1L, int({h} & 63))")


def _maybe_repeated(rows: DataFrame, seed: int, name: str) -> DataFrame:
    """The rows with a column that tells whether another row is in the same slot."""
    word, bit = _slots(seed)
    slots = rows.select(word.alias("word"), bit.alias("bit")).groupBy("word", "bit").agg(F.count("*").alias("n")).where("n > 1")
    repeated = slots.groupBy("word").agg(F.bit_or("bit").alias("bits"))  # 2^20 rows of two numbers at most
    return (rows.withColumns({"own": word, "bit": bit}).join(F.broadcast(repeated), F.col("own") == F.col("word"), "left")
            .withColumn(name, F.coalesce(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.lit(False))).drop("own", "bit", "word", "bits"))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: id, keep_id, group_size, kept and text_sha256.

    Texts are equal if all their characters are; null counts as empty. The largest id of equal texts stays, and a
    null id only if there is no other. Rows that repeat that id and its text all stay. Other columns are ignored.
    """
    rows = checkpointed(docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("sha")))
    first = _maybe_repeated(rows, 1, "maybe")
    second = _maybe_repeated(first.where("maybe").drop("maybe"), 2, "maybe")
    alone = first.where("not maybe").union(second.where("not maybe")).select("id", "sha", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    rest = second.where("maybe").select("id", "sha")
    groups = rest.groupBy("sha").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = rest.join(groups, "sha").select("id", "sha", "keep_id", "group_size")
    return alone.union(grouped).select(F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                                       F.lower(F.hex("sha")).alias("text_sha256"))
