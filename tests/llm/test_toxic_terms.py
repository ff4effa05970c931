"""Toxicity: the automaton against edit distances, and accuracy on documents kept out of learning.

All insults and texts below are made up for the test.
"""

import random

from pyspark.sql import functions as F

from stratum.llm.language_id import is_held_out
from stratum.llm.toxic_terms import TermAutomaton, ToxicTerms, edits_allowed, learn_terms, score_toxicity


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def by_hand(word, terms):
    """The nearest term: whole words by their distance, beginnings by that to any beginning of the word."""
    near = []
    for term in terms:
        own = term.rstrip("$")
        others = [word] if term.endswith("$") else [word[:k] for k in range(1, len(word) + 1)]
        edits = min(distance(own[1:], other[1:]) if own[0] == other[0] else 9 for other in others)
        if edits <= edits_allowed(term):
            near.append((edits, -len(term), term))
    return (min(near)[2], min(near)[0]) if near else None


def test_automaton_equals_edit_distance():
    rng = random.Random(9)
    word = lambda low, high: "".join(rng.choices("abc", k=rng.randint(low, high)))
    for _ in range(30):
        terms = {word(3, 10) + rng.choice(["$", ""]): 1.0 for _ in range(12)}
        automaton = TermAutomaton(terms)
        for w in {word(1, 12) for _ in range(150)}:
            assert automaton.match(w) == by_hand(w, terms), (w, terms)


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    terms = learn_terms(docs.where(~is_held_out()))
    scored = score_toxicity(docs.where(is_held_out()), terms).select("toxic", (F.col("score") >= 0.7).alias("found"))
    counts = {(r["toxic"], r["found"]): r["count"] for r in scored.groupBy("toxic", "found").count().collect()}
    assert counts[1, True] > 0.85 * (counts[1, True] + counts.get((1, False), 0))
    assert counts.get((0, True), 0) < 0.02 * counts[0, False]


def test_spelling_and_quotation(spark):
    terms = ToxicTerms({"numbskull$": 6.0, "blorp": 5.0}, frozenset(["numbskull$"]), -2.0)
    texts = ["you numbskull", "you NUMBSKUL!", "you nubskul", "He said “numbskull” and left", '"numbskull" he said. You numbskull!', "blorpish", "blarpish", "a fine day", "", None]
    rows = [(k, x, "own") for k, x in enumerate(texts)] + [(0, texts[0], "own"), (99, "fine " * 200_000 + "numbskull", "own")]
    got = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score string"), terms)
    assert got.columns == ["doc_id", "text", "score"]
    assert sorted(r["doc_id"] for r in got.where("score >= 0.7").collect()) == [0, 0, 1, 2, 4, 5, 99]


def test_nothing_to_learn(spark):
    schema = "doc_id long, text string, toxic int"
    for rows in ([], [(1, None, 1), (2, "word", None), (3, "word", 7)], [(4, "word", 1)]):
        terms = learn_terms(spark.createDataFrame(rows, schema))
        assert terms.weights == {}
        scores = [r["score"] for r in score_toxicity(spark.createDataFrame(rows, schema), terms).collect()]
        assert len(scores) == len(rows) and all(0 <= x <= 1 for x in scores)
