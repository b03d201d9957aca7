"""The text operators applied to the tables of a folder, one job each.

Each job takes (spark, folder), where the folder holds the tables as <name>.parquet,
and returns a compact result: ids, counts and digests instead of whole texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabforge.llm import license_scan
from tabforge.llm.decontaminate import leaked_items
from tabforge.llm.exact_dedup import mark_copies
from tabforge.llm.line_dedup import remove_boilerplate
from tabforge.llm.piece_codec import encode_texts
from tabforge.llm.sharding import shard_texts
from tabforge.llm.similarity_join import similar_texts
from tabforge.llm.spelling import count_words, spelling_variants
from tabforge.llm.substring_dedup import remove_repeated_spans
from tabforge.llm.toxicity import fit_toxicity, score_toxicity
from tabforge.llm.url_rules import judge_urls
from tabforge.llm.vector_codes import encode_vectors, fit_codebooks, with_group_error
from tabforge.llm.vector_links import near_vectors

SHARDS = 24


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of each document, and with how many documents it is linked."""
    return similar_texts(table(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document in 24 shards of near-equal bytes."""
    shards = shard_texts(table(spark, folder, "documents"), SHARDS)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return mark_copies(table(spark, folder, "documents"))


def boilerplate_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return remove_boilerplate(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block for the url of each page."""
    return judge_urls(table(spark, folder, "pages"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licence labels of each document, and where the phrases that name a licence stand."""
    found = license_scan.scan_licenses(table(spark, folder, "documents"))
    phrases = F.filter("matches", lambda m: m["template"] < len(license_scan.PHRASES))
    joined = lambda m: F.array_join(F.array_sort(F.array_distinct(F.transform(m, lambda x: x["label"]))), ",")
    starts = F.transform(phrases, lambda m: m["start"])
    longest = F.array_max(F.transform("matches", lambda m: m["mandatory"]))
    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), joined(phrases).alias("base_labels"), joined(F.col("matches")).alias("labels"),
                        F.coalesce(1 - 1 / (1 + longest), F.lit(0.0)).alias("score"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's tokens, and of the text that they decode to."""
    ids = encode_texts(table(spark, folder, "documents"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                      F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_spans_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document, how many lie in passages of 35 words found elsewhere too, and a digest of the rest."""
    kept = remove_repeated_spans(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a third of the ids is never learned from, to measure accuracy."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    machine = fit_toxicity(docs.where(~held_out), table(spark, folder, "labels"))
    scored = score_toxicity(docs, machine)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or edited."""
    return leaked_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def spelling_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the documents, each with the more frequent word that it is a variant of; one run in 97 is misprinted first."""
    counts = count_words(table(spark, folder, "documents"), misprints=97)
    return spelling_variants(counts).select("word", "form", "root", "n", "n_near", "form_n")


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code of 16 bytes for each embedding, and how far it is from the vector."""
    vectors = table(spark, folder, "embeddings")
    books = fit_codebooks(vectors)
    if books is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = with_group_error(encode_vectors(vectors, books))
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", F.col("group_error").alias("label_error"),
                        F.lit(books.digest()).alias("codebooks_sha256"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links of each embedding with a cosine of 0.9 or more; of each connected group, the smallest id is kept."""
    found = near_vectors(table(spark, folder, "embeddings"))
    return found.select("*", (F.col("vec_id") == F.col("component_id")).alias("kept"))
