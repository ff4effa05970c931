"""The corpus pipeline, stage by stage and as a whole, on small texts made up for the test."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars int, score string, n_words string, "
    "kept_text string, leaf string, epoch string, fingerprint string, lang_pred string, id string"
)
OTHERS = ("own",) * 8
STAGE = dict(STAGES)
WORDS = {
    "en": "the and of house with water from their which people about would morning there these".split(),
    "de": "der und die Haus mit Wasser von ihre welche Leute über würde Morgen dort diese".split(),
}


def row(key, text, lang="en", source="a"):
    return key, text, lang, source, None if text is None else len(text), *OTHERS


def prose(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + (f" {rng.choice('abcdefghijklm')}{rng.choice('aeiou')}" if rng.random() < 0.4 else "") for _ in range(n))


@pytest.fixture()
def corpus():
    """Clean texts, a near copy, a passage shared by two texts, and odd rows."""
    rng = random.Random(8)
    rows = [row(k, prose(rng, lang, 150), lang, "ab"[k % 3 == 0]) for k in range(40) for lang in [("en", "de")[k % 2]]]
    shared = prose(rng, "en", 60)
    rows += [row(100, f"{prose(rng, 'en', 150)} {shared}"), row(101, f"{shared} {prose(rng, 'en', 150)}", None, None)]
    rows += [row(200, rows[0][1] + " more"), rows[1], row(201, None), row(202, ""), row(203, "12 34 !", None), row(204, "the water " * 9000)]
    return rows


def test_stages_keep_clean_documents_and_all_columns(spark, corpus):
    docs = spark.createDataFrame(corpus, SCHEMA)
    for name, stage in STAGES[:-1]:
        before = {r["doc_id"]: r for r in docs.collect()}
        docs = stage(spark, docs, "").checkpoint()
        after = docs.collect()
        assert [f.name for f in docs.schema] == [f.split()[0] for f in SCHEMA.split(", ")], name
        assert all(tuple(r)[5:] == OTHERS for r in after), name
        gone = before.keys() - {r["doc_id"] for r in after}
        if name == "language_id":
            assert gone == {201, 202, 203}
        if name == "near_dedup":
            assert gone == {200} and len(after) == len(before) - 1
        if name == "substring_dedup":
            assert gone == {204}
            changed = {r["doc_id"] for r in after if r["text"] != before[r["doc_id"]]["text"]}
            assert changed == {100, 101} and all(r["n_chars"] == len(r["text"]) for r in after)


@pytest.mark.parametrize("name", [name for name, _ in STAGES])
def test_stages_take_odd_and_empty_tables(spark, name):
    odd = [row(None, None, None, None), row(None, "", None, None), row(1, None), row(1, None), row(2, "x" * 200_000), row(3, "the house"), row(3, "the house")]
    assert STAGE[name](spark, spark.createDataFrame([], SCHEMA), "").count() == 0
    rows = STAGE[name](spark, spark.createDataFrame(odd, SCHEMA), "")
    if name == "packing":  # every row is packed, in one or more pieces
        assert rows.where("piece = 0").count() == len(odd)
    else:
        assert rows.count() <= len(odd)


def test_whole_run(spark, corpus, tmp_path):
    documents = spark.createDataFrame(corpus, SCHEMA).select(*corpus_pipeline.DOCUMENT)
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} <= {r[0] for r in corpus} - {200, 201, 202, 203, 204}
    assert len({r["doc_id"] for r in pieces}) > 25
