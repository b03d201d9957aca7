"""Remove boilerplate: lines that many different sites share.

How far a line has spread is the number of different sites it is on, not how often
it occurs. Copies of one document on many sites, edited ones too, count as one site, or
else all its lines would be boilerplate and its content lost. Lines are hashed, and each hash gets
a HyperLogLog sketch of its sites, built where the rows are and merged by aggregation.
Where the estimate lies near the threshold, the sites are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabforge.llm.flat import checkpointed
from tabforge.llm.similarity_join import similar_texts

MIN_SITES = 10
NEAR = 0.2  # estimates this close to the threshold, as a share of it, are counted exactly
SKETCH_BITS = 12  # a standard error of about 1.6 %


def _line(x: Column) -> Column:
    return F.btrim(x, F.lit(" \t\r"))


def _widespread(lines: DataFrame, min_sites: int) -> DataFrame:
    """The lines with `min_sites` different sites or more."""
    spread = (lines.groupBy("line").agg(F.count("*").alias("n"), F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"))
              .where(F.col("n") >= min_sites))
    near = spread.where(F.abs(F.col("sites") - min_sites) <= NEAR * min_sites).select("line")
    # each site once before the join, so that a line that one site repeats everywhere weighs little
    exact = (lines.select("line", "site").distinct().join(near, "line").groupBy("line").agg(F.count("*").alias("sites"))
             .where(F.col("sites") >= min_sites).select("line"))
    return spread.where(F.col("sites") > min_sites * (1 + NEAR)).select("line").union(exact)


def remove_boilerplate(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source",
                       min_sites: int = MIN_SITES) -> DataFrame:
    """The rows of `docs` with boilerplate lines taken out of the text; all columns and rows stay.

    A line is boilerplate on `min_sites` different sites or more, compared without blanks at its ends, if there are
    still so many when all copies of a document (the same lines, or near duplicates by `similar_texts`) count as one
    site. Pages that differ in little but a shared frame are such copies, so they alone don't make it boilerplate.
    Null ids are ids like others. Empty lines stay, and null sites count as one site. Null and empty texts stay as they are; a text may become empty.
    """
    row = F.xxhash64(F.col(id_col), F.col(text_col))
    found = F.array_distinct(F.transform(F.split(F.col(text_col), "\n"), lambda x: _line(x)))
    rows = checkpointed(docs.where(F.col(text_col).isNotNull())
                        .select(row.alias("row"), F.xxhash64(F.coalesce(F.col(site_col).cast("string"), F.lit(""))).alias("site"),
                                F.transform(F.filter(found, lambda x: x != ""), lambda x: F.xxhash64(x)).alias("lines"))
                        .withColumn("document", F.xxhash64("lines")))
    lines = rows.select("row", "site", F.explode("lines").alias("line"))
    wide = checkpointed(_widespread(lines, min_sites))
    holders = lines.join(wide, "line", "left_semi").select("row").distinct()
    near = similar_texts(docs.select(row.alias("row"), F.col(text_col).alias("text")).join(holders, "row", "left_semi"), "row", "text")
    marked = checkpointed(rows.join(near.where("n_links > 0").select("row", "class_id"), "row", "left")
                          .select("site", "lines", F.coalesce("class_id", "document").alias("document")))
    copied = marked.groupBy("document").agg(F.min("site").alias("a"), F.max("site").alias("b")).where("a != b").select("document", F.col("document").alias("copies"))
    once = marked.join(copied, "document", "left").select(F.coalesce("copies", "site").alias("site"), F.explode("lines").alias("line"))
    boilerplate = _widespread(once.join(wide, "line", "left_semi"), min_sites)
    gone = lines.select("row", "line").join(boilerplate, "line").groupBy("row").agg(F.collect_set("line").alias("lines"))

    kept = F.array_join(F.filter(F.split(F.col("d.text"), "\n"), lambda x: ~F.array_contains(F.col("g.lines"), F.xxhash64(_line(x)))), "\n")
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("all"), F.col(text_col).alias("text"), row.alias("row"))
    text = F.when(F.col("g.lines").isNull(), F.col("d.text")).otherwise(kept)
    return (named.alias("d").join(gone.alias("g"), F.col("d.row") == F.col("g.row"), "left")
            .select(*[(text.alias(c) if c == text_col else F.col(f"d.all.`{c}`").alias(c)) for c in docs.columns]))
