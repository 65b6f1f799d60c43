"""Ready-made corpus jobs: functions of (spark, folder of Parquet tables) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm import (
    decontamination,
    language_model,
    main_text,
    near_duplicates,
    nearest,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    sharding,
)
from touchcredit.llm.common import read


def rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    return quality_rules.ledger(read(spark, folder, "documents")).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"),
        quality_rules.passes().alias("kept"), "n_upper", "n_lines", "failures")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal bytes, copies kept together."""
    return sharding.shard_documents(read(spark, folder, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a test item of ``benchmark``, with the edits and the place."""
    return decontamination.contaminated(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 2048."""
    return packing.pack(read(spark, folder, "documents"), size=2048)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their 3-word shingles."""
    return near_duplicates.near_duplicates(read(spark, folder, "documents"), size=3, percent=85)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.page_texts(read(spark, folder, "pages"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    machine = quality_model.train(docs, read(spark, folder, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"),
                        quality_model.quality(F.col("text"), machine).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: strict spans counted and digested, and all spans."""
    docs = read(spark, folder, "documents")
    found = personal_data.find(docs, personal_data.train(docs))
    strict = list(personal_data.STRICT)
    return found.select(
        "document.doc_id", *(F.size(k).cast("bigint").alias(f"n_{k}") for k in strict),
        F.sha2(personal_data.listed(strict), 256).alias("base_sha256"),
        personal_data.listed([*strict, *personal_data.LOOSE]).alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of nine tenths of them."""
    docs = read(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    model, words = language_model.train(docs.filter(~held_out))
    scored = language_model.score(docs, model, words)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of every 50th vector, among all."""
    vectors = read(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.filter("vec_id % 50 = 0"))
