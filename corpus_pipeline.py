"""Clean a corpus in stages: each reads what the one before it wrote.

STAGES lists (name, function); a function takes (spark, docs, folder) and returns the
documents that go on. The last returns their tokens instead. `folder` holds the
tables `labels` and `benchmark`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm.decontaminate import leaked_items
from tabforge.llm.jobs import table
from tabforge.llm.line_dedup import remove_boilerplate
from tabforge.llm.piece_codec import encode_texts
from tabforge.llm.similarity_join import similar_texts
from tabforge.llm.toxicity import fit_toxicity, score_toxicity
from tabforge.session import ensure_checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, fitted on the labelled ones, doesn't find toxic."""
    scored = score_toxicity(docs, fit_toxicity(docs, table(spark, folder, "labels")))
    return docs.join(scored.where("predicted = 1").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines that many sites share; n_chars follows the text."""
    return remove_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each class of near duplicates, the document with the smallest id."""
    others = similar_texts(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any item of the benchmark."""
    leaks = leaked_items(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return encode_texts(docs).select("doc_id", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table `documents`; what each returns is written to a new folder in spark.checkpoint.dir."""
    out = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
