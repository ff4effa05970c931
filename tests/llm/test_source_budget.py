"""Mixing to target weights: parts, shortages and prefixes on small tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stratum.llm.source_budget import mix_sources

SCHEMA = "doc_id long, text string, lang string, source string, epoch int"


def mixed(spark, rows, **options):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    got = mix_sources(spark.createDataFrame(rows, SCHEMA), levels, F.size(F.split("text", " ")), **options).collect()
    return got, Counter(r["source"] for r in got)


def rows_of(*sources):
    """``n`` one-word documents for each (language, source, n)."""
    return [(100_000 * k + i, "w", lang, source, None) for k, (lang, source, n) in enumerate(sources) for i in range(n)]


def test_shortage_goes_to_siblings_first(spark):
    rows = rows_of(("en", "a", 10), ("en", "b", 900), ("de", "c", 900))
    equal = {"lang": {"en": 1.0, "de": 1.0}, "source": {"a": 1.0, "b": 1.0, "c": 1.0}}
    _, n = mixed(spark, rows, weights=equal, budget_share=400 / 1810)
    assert n == {"a": 10, "b": 190, "c": 200}


def test_shortage_of_a_branch_rises(spark):
    rows = rows_of(("en", "a", 10), ("en", "b", 20), ("de", "c", 900))
    equal = {"lang": {"en": 1.0, "de": 1.0}, "source": {"a": 1.0, "b": 1.0}}
    _, n = mixed(spark, rows, weights=equal, budget_share=400 / 930)
    assert n == {"a": 10, "b": 20, "c": 370}


def test_epochs_repeat_small_sources(spark):
    rows = rows_of(("en", "a", 40), ("en", "b", 400))
    got, n = mixed(spark, rows, weights={"source": {"a": 1.0, "b": 1.0}}, budget_share=200 / 440, max_epochs=4)
    assert n == {"a": 100, "b": 100}
    epochs = Counter(r["epoch"] for r in got if r["source"] == "a")
    assert epochs == {0: 40, 1: 40, 2: 20}


def test_sources_of_one_document_meet_the_budget(spark):
    equal = [(k, "w " * 99 + "w", "en", f"host{k}", None) for k in range(500)]
    assert len(mixed(spark, equal, flatten=1.0)[0]) == 400
    assert len(mixed(spark, equal[:1])[0]) == 1
    sizes = [10 + k * 37 % 991 for k in range(1500)]
    varied = [(k, "w " * (n - 1) + "w", "en", f"host{k}", None) for k, n in enumerate(sizes)]
    got, _ = mixed(spark, varied)
    assert abs(sum(sizes[r["doc_id"]] for r in got) / sum(sizes) - 0.8) < 0.02


@pytest.mark.parametrize("share", [0.0, 0.5, 1.0])
def test_odd_rows(spark, share):
    rows = rows_of(("en", "a", 50)) + [(1, None, None, None, 3), (2, "", None, "a", 3), (None, "x y", None, None, None)] + [(9, "r", "en", "a", 0)] * 5
    got, _ = mixed(spark, rows, budget_share=share)
    assert len({r["doc_id"] for r in got}) <= len(rows) and (share < 1 or len(got) == len(rows))
    assert [r["doc_id"] for r in got if r["text"] is None] in ([1], [])


def test_empty_table(spark):
    assert mixed(spark, [])[0] == []
