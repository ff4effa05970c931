"""The operators of this package, each over its whole table of a folder.

Every function takes a session and the folder that holds ``<table>.parquet``. Tokenizer
files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import (
    golay_simhash,
    language_id as languages,
    license_scan as licenses,
    line_frequency,
    pivot_search,
    repeated_spans,
    role_repair,
    sequence_packing,
    source_budget,
    token_alignment,
    token_files,
    toxic_terms,
)
from stratum.sources.storage import shared_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of every document, and whether the base rules and its share of boilerplate let it pass."""
    return line_frequency.judge_documents(table(spark, source_dir, "documents")).drop("clean_text")


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document, words removed as repeated elsewhere, and a checksum of what is left."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return repeated_spans.remove_repeated_spans(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def chat_formatting(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every turn with its repaired role and its part of the rendered conversation."""
    return role_repair.repair_roles(table(spark, source_dir, "conversations"))


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is kept out of learning."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    filters = languages.learn_languages(docs.where(~languages.is_held_out()))
    return languages.identify_languages(docs.drop("lang"), filters).select(
        "doc_id", languages.is_held_out().alias("held_out"), "lang_pred", "score"
    )


def token_id_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token-id files and read back where each document lies."""
    path = token_files.new_path(shared_dir(spark))
    token_files.write_token_files(table(spark, source_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).withColumnRenamed("id", "doc_id")


def text_form(words: str) -> Column:
    """Short, medium or long form, by a document's number of words."""
    return F.when(F.col(words) < 200, "short").when(F.col(words) < 2000, "medium").otherwise("long")


def source_mix(docs: DataFrame) -> DataFrame:
    """Four fifths of all words, shared out over text forms, their languages and their sources."""
    n_words = F.size(line_frequency.words_of(F.coalesce("text", F.lit(""))))
    levels = {"domain": text_form("n_words"), "language": F.col("lang"), "source": F.col("source")}
    return source_budget.mix_sources(docs.withColumn("n_words", n_words), levels, F.col("n_words"))


def source_mixing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents chosen to bring text forms, languages and sources nearer to each other."""
    return source_mix(table(spark, source_dir, "documents")).select("doc_id", "leaf.*", "n_words", "epoch")


def packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return sequence_packing.pack_documents(table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def vector_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty vectors with the highest inner product for every twentieth vector."""
    vectors = pivot_search.whole_vectors(table(spark, source_dir, "embeddings"), "vec_id", "embedding", 64)
    return pivot_search.top_inner_products(vectors, vectors.where(F.col("id") % 20 == 0))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every license notice found in the documents."""
    return licenses.scan_licenses(table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id among its near duplicates."""
    found = golay_simhash.near_duplicates(table(spark, source_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def cross_tokenizer_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary overlap in every document."""
    docs = table(spark, source_dir, "documents")
    return token_alignment.align_tokenizers(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents is kept out of learning."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    labelled = docs.where(~languages.is_held_out()).join(table(spark, source_dir, "labels").select("doc_id", "toxic"), "doc_id")
    scored = toxic_terms.score_toxicity(docs, toxic_terms.learn_terms(labelled))
    return scored.select("doc_id", languages.is_held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
