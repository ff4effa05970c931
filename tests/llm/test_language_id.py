"""Language identification: accuracy on held-out documents and odd texts."""

import random

from pyspark.sql import functions as F

from stratum.llm.language_id import identify_languages, is_held_out, learn_languages


def test_held_out_accuracy(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    filters = learn_languages(docs.where(~is_held_out()))
    result = identify_languages(docs, filters).where(is_held_out() & F.col("lang").isNotNull())
    right, n = result.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 200 and right > 0.97


def test_odd_texts(spark):
    known = [(k, text, lang, 1.0) for k, (text, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 20 + [("der Hund", "de")])]
    odd = [(100, None, "en", None), (101, "", None, None), (102, "123 !? \n", "de", None), (103, "И", "en", None), (105, "Привет мир", None, None), (106, "xyzzy", None, None), (None, "the dog", None, None), (104, "der und die " * 9999, None, None)]
    schema = "doc_id long, text string, lang string, score double"
    filters = learn_languages(spark.createDataFrame(known, schema))
    got = identify_languages(spark.createDataFrame(odd + odd[:1], schema), filters).select("doc_id", "lang_pred").collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(100, "und"), (100, "und"), (101, "und"), (102, "und"), (103, "de"), (105, "de"), (106, "de"), (None, "en"), (104, "de")], key=str
    )


def test_any_number_of_languages_of_one_document(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12))
    rows = [(k, " ".join(word() for _ in range(20)), f"l{k:03}") for k in range(150)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(docs, learn_languages(docs)).collect()
    assert len(got) == 150 and all(r["lang_pred"] == r["lang"] for r in got)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    filters = learn_languages(none)
    assert filters.languages == []
    assert identify_languages(none, filters).count() == 0
    assert identify_languages(spark.createDataFrame([(1, "word")], "doc_id long, text string"), filters).first()["lang_pred"] == "und"
