"""Toxicity of documents, by terms learned from labelled ones and found although misspelled.

The lexicon holds whole words and word beginnings that toxic documents have far more often
than others. It is a trie; the automaton that accepts everything within a few edits of a term
walks it along with the letters of a word. Sets of trie nodes reached that way become states
that are worked out once, so most words are turned down after two or three letters. What
stands around a term decides how much it counts: within quotation marks it is reported speech.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from stratum.llm.batches import text_slices, with_columns

#: Labelled documents learned from, the ones with the smallest hash of their id.
SAMPLE_DOCS = 20_000
#: A term occurs in at least this many toxic documents of the sample,
LEAST_DOCS = 6
#: and its log odds between toxic and other documents are at least this.
LEAST_WEIGHT = 4.0
#: Terms kept, the most frequent ones among toxic documents.
MOST_TERMS = 20_000
#: Lengths of word beginnings that can be terms.
BEGINNINGS = range(3, 10)
#: A misspelled term counts this part of a well spelled one, a quoted term this part of a plain one.
MISSPELLED, QUOTED = 0.8, 0.2
#: Share of other documents that may hold a term's misspellings; beyond, they are words of their own.
MOST_CHANCE = 0.001
#: Characters that a quotation may have.
QUOTE_WINDOW = 300

_WORD = re.compile(r"[^\W\d_]+")
_QUOTE = re.compile(rf"[\"“„«”][^\"“„«”»\n]{{1,{QUOTE_WINDOW}}}[\"“”»«]")
#: Marks a term that is a whole word.
_END = "$"


def edits_allowed(term: str) -> int:
    """Short terms must be spelled right: too many other words are near them."""
    n = len(term.rstrip(_END))
    return 0 if n < 5 else 1 if n < 9 else 2


@dataclass
class TermAutomaton:
    """Finds the term that a word spells, with the number of edits; the first letter must be right."""

    terms: dict[str, float]
    _children: list[dict[str, int]] = field(default_factory=lambda: [{}])
    _term: list[str | None] = field(default_factory=lambda: [None])
    _bound: list[int] = field(default_factory=lambda: [0])

    def __post_init__(self):
        for term in sorted(self.terms):
            node, allowed = 0, edits_allowed(term)
            for letter in term:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                    self._term.append(None)
                    self._bound.append(0)
                node = self._children[node][letter]
                self._bound[node] = max(self._bound[node], allowed)
            self._term[node] = term
        self._steps: dict[tuple[int, str], int] = {}
        self._states: list[frozenset[tuple[int, int]]] = [frozenset([(0, 0)])]
        self._number = {self._states[0]: 0}
        self._found: list[tuple[int, int, str] | None] = [None]

    def match(self, word: str) -> tuple[str, int] | None:
        """The term with the fewest edits, the longest among these; None if no term is near."""
        state, best = 0, None
        for letter in word + _END:
            step = self._steps.get((state, letter))
            state = self._step(state, letter) if step is None else step
            if state < 0:
                break
            found = self._found[state]
            if found and (best is None or found < best):
                best = found
        return (best[2], best[0]) if best else None

    def _step(self, state: int, letter: str) -> int:
        reached: dict[int, int] = {}

        def reach(node: int, edits: int) -> None:
            if edits > self._bound[node] or edits >= reached.get(node, 9):
                return
            reached[node] = edits
            for other, child in self._children[node].items():
                if other != _END:
                    reach(child, edits + 1)  # a letter of the term is missing

        for node, edits in self._states[state]:
            for other, child in self._children[node].items():
                if other == letter:
                    reach(child, edits)
                elif _END not in (other, letter) and node:
                    reach(child, edits + 1)
            if node and letter != _END:
                reach(node, edits + 1)
        key = frozenset(reached.items())
        if key and key not in self._number:
            self._number[key] = len(self._states)
            self._states.append(key)
            ends = [(e, -len(t), t) for n, e in key if (t := self._term[n]) and e <= edits_allowed(t)]
            self._found.append(min(ends, default=None))
        self._steps[state, letter] = self._number[key] if key else -1
        return self._steps[state, letter]


@dataclass(frozen=True)
class ToxicTerms:
    """Log odds of each term, the terms whose misspellings count, and the log odds of toxicity without any."""

    weights: dict[str, float]
    misspelled: frozenset[str]
    prior: float


def learn_terms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample_docs: int = SAMPLE_DOCS) -> ToxicTerms:
    """Learn the lexicon from at most ``sample_docs`` documents with a label of 0 or 1.

    Rows without a text or label are left out; equal texts count once.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(label_col).isin(0, 1))
    rows = labelled.select(F.xxhash64(F.col(id_col), F.xxhash64(text_col)).alias("place"), F.xxhash64(text_col).alias("sign"), F.col(label_col).cast("int").alias("toxic"), F.col(text_col).alias("text"))
    chosen = rows.select("place").orderBy("place").limit(sample_docs).distinct()  # bounded by sample_docs
    sample = rows.join(F.broadcast(chosen), "place").dropDuplicates(["sign"]).select("toxic", "text").checkpoint()
    sizes = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    counts = sample.mapInArrow(_term_counts, "term string, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    weight = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("other") + 0.5) / (other + 1))
    counts = counts.where(F.col("toxic") >= LEAST_DOCS).withColumn("weight", weight).where(F.col("weight") >= LEAST_WEIGHT)
    found = counts.orderBy(F.desc("toxic"), "term").limit(MOST_TERMS).collect()
    weights = _shortest_terms({r["term"]: (r["toxic"], r["weight"]) for r in found})
    prior = math.log((toxic + 0.5) / (other + 0.5))
    # Other documents that hold something near a term tell which misspellings are words of their own.
    near = sample.where("toxic = 0").mapInArrow(lambda batches: _near_terms(batches, weights), "term string, n long")
    chance = {r["term"]: r["n"] for r in near.groupBy("term").agg(F.sum("n").alias("n")).collect()}  # one row per term
    return ToxicTerms(weights, frozenset(t for t in weights if chance.get(t, 0) <= MOST_CHANCE * other), prior)


def score_toxicity(docs: DataFrame, terms: ToxicTerms, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``score``, the probability from 0 to 1 that the text is toxic.

    The weights of all different terms found add up, each where it counts most. NULL, empty
    and termless texts get the score that documents without any term have.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(terms)  # at most MOST_TERMS terms
    schema = StructType([*docs.schema.fields]).add("score", DoubleType())
    return docs.mapInArrow(lambda batches: _scored(batches, shared.value, text_col), schema)


def _terms_of(text: str) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {w + _END for w in words if len(w) >= BEGINNINGS[0]} | {w[:k] for w in words for k in BEGINNINGS if len(w) >= k}


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        counts = (Counter(), Counter())
        for label, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
            counts[label].update(_terms_of(text))
        terms = list(counts[0] | counts[1])
        columns = [pa.array(terms, pa.string()), *(pa.array([c[t] for t in terms], pa.int64()) for c in (counts[1], counts[0]))]
        yield pa.RecordBatch.from_arrays(columns, names=["term", "toxic", "other"])


def _shortest_terms(found: dict[str, tuple[int, float]]) -> dict[str, float]:
    """Leave out terms that begin with another one as telling; spell out beginnings that nearly always go on alike."""
    kept: dict[str, float] = {}
    for term in sorted(found, key=len):
        if not any(found[term[:k]][1] >= found[term][1] - 0.7 for k in range(BEGINNINGS[0], len(term)) if term[:k] in found):
            kept[term] = found[term][1]
    longer: dict[str, str] = {}
    for term in sorted(found, key=len):
        for k in range(BEGINNINGS[0], len(term)):
            if term[:k] in kept and found[term][0] >= 0.9 * found[term[:k]][0]:
                longer[term[:k]] = term
    return {longer.get(term, term): weight for term, weight in kept.items()}


def _near_terms(batches: Iterator[pa.RecordBatch], weights: dict[str, float]) -> Iterator[pa.RecordBatch]:
    automaton = TermAutomaton(weights)
    for batch in text_slices(batches, "text"):
        near = Counter()
        for text in batch.column("text").to_pylist():
            hits = map(automaton.match, set(_WORD.findall(text.lower())))
            near.update({hit[0] for hit in hits if hit and hit[1]})
        yield pa.RecordBatch.from_arrays([pa.array(list(near), pa.string()), pa.array(list(near.values()), pa.int64())], names=["term", "n"])


def _scored(batches: Iterator[pa.RecordBatch], terms: ToxicTerms, text_col: str) -> Iterator[pa.RecordBatch]:
    automaton = TermAutomaton(terms.weights)
    for batch in text_slices(batches, text_col):
        seen: set[str] = set()
        telling: dict[str, tuple[str, float]] = {}
        scores = np.full(batch.num_rows, terms.prior)
        for k, text in enumerate(batch.column(text_col).to_pylist()):
            if not text:
                continue
            text = text.lower()
            words = set(_WORD.findall(text))
            for word in words - seen:
                hit = automaton.match(word)
                if hit and (hit[1] == 0 or hit[0] in terms.misspelled):
                    telling[word] = hit[0], terms.weights[hit[0]] * MISSPELLED ** hit[1]
            seen |= words
            if found := words & telling.keys():
                scores[k] += _evidence(text, {word: telling[word] for word in found})
        yield with_columns(batch, [], score=pa.array(1 / (1 + np.exp(-np.clip(scores, -30, 30)))))


def _evidence(text: str, found: dict[str, tuple[str, float]]) -> float:
    """The sum over all terms of the most that one of its places counts."""
    plain = set(_WORD.findall(_QUOTE.sub(" ", text)))
    best: dict[str, float] = {}
    for word, (term, weight) in found.items():
        best[term] = max(best.get(term, 0), weight if word in plain else QUOTED * weight)
    return sum(best.values())
