"""From raw documents to packed training sequences, in five stages.

Each stage takes all documents that the one before kept, and is written as Parquet before
the next one starts, so that a lost executor never costs more than one stage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import golay_simhash, language_id, queries, repeated_spans, sequence_packing
from stratum.sources.storage import shared_dir

#: Share of n-grams that a known language's filter must contain; less is no language.
LEAST_SCORE = 0.2


#: Columns that the stages read or change; all others pass through.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def _set_aside(docs: DataFrame) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``docs`` with other columns under names that no operator uses, and a way back to their own."""
    held = {c: c if c in DOCUMENT else f"__other_{k}" for k, c in enumerate(docs.columns)}
    return docs.toDF(*held.values()), lambda rows: rows.select(*(F.col(h).alias(c) for c, h in held.items()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language and label the others with the language found.

    Texts that are NULL, empty or without a letter are in no language.
    """
    docs, restore = _set_aside(docs)
    found = language_id.identify_languages(docs, language_id.learn_languages(docs))
    known = found.where((F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_SCORE))
    return restore(known.withColumn("lang", F.col("lang_pred")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Repeated rows are kept once; all texts without a word are duplicates of each other.
    """
    docs, restore = _set_aside(docs)
    return restore(golay_simhash.drop_near_duplicates(docs))


def remove_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take repeated passages out of the texts; a document that has nothing else goes."""
    docs, restore = _set_aside(docs)
    cleaned = repeated_spans.remove_repeated_spans(docs)
    changed = F.col("n_removed") > 0
    return restore(
        cleaned.where(~changed | (F.col("n_removed") < F.col("n_words")))
        .withColumn("text", F.when(changed, F.col("kept_text")).otherwise(F.col("text")))
        .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that text forms, languages and sources come nearer to each other."""
    docs, restore = _set_aside(docs)
    return restore(queries.source_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return sequence_packing.pack_documents(docs, queries.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_spans),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = queries.table(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
