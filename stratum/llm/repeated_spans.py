"""Removal of long word sequences that occur more than once in a corpus.

The corpus is seen as a de Bruijn graph whose edges are short word sequences.
Storing every edge would cost several times the text, so the graph is kept
compacted: each window of ``window`` words is represented by the edge with the
smallest hash inside it, and all successive windows that share that edge form one
*path*, a single row. Equal windows always have the same edge, so grouping paths by
edge finds every repetition:

* a path that occurs twice is repeated as a whole (a nonbranching stretch);
* an edge with several different paths is a branching point; only there are the
  single windows compared, read again from the text at the paths' coordinates;
* everything else is unique and leaves the graph after one shuffle.

Copies are first settled inside each task, and one witness per task and sequence goes
on, so that a passage found in a third of all documents makes no hot key. The same holds
for branching: a task that sees several paths of an edge sends on two of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stratum.llm.batches import text_slices, texts_as_bytes, whole_groups, with_columns
from stratum.llm.hashing import Sequences, mix, short_sequences, word_hashes

#: Words of an edge of the graph.
EDGE_WORDS = 8
#: Rows whose copies a task settles at once.
POOL_ROWS = 1_000_000

#: What is known of a row, as bits: it repeats; other rows stand for it; its edge branches.
REPEATED, STOOD_FOR, BRANCHING = 1, 2, 4

_SIGN, _MARKS, _SPANS = "__text_hash", "__marks", "__spans"


def remove_repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35
) -> DataFrame:
    """Remove every word covered by a window of ``window`` words found anywhere else.

    Words are the stretches between ASCII white space, compared byte by byte. A window is
    repeated if its word sequence starts at any other place of the corpus, the same
    document included; all windows are judged on the input.

    Returns all columns of ``docs`` with ``n_words``, ``n_removed`` and ``kept_text`` (the
    remaining words joined by one space); input columns of these names are replaced. NULL
    and empty texts have no words and an empty ``kept_text``. Rows may repeat: equal rows
    are copies of each other. An empty table gives an empty result.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text")
    keyed = docs.withColumn(_SIGN, F.xxhash64(F.col(text_col)))
    id_field = keyed.schema[id_col]
    place = [StructField("id", id_field.dataType), StructField("sign", LongType())]
    numbers = lambda *names: [StructField(n, LongType()) for n in names]

    paths = keyed.select(F.col(id_col).alias("id"), F.col(_SIGN).alias("sign"), F.col(text_col).alias("text"))
    paths = paths.mapInArrow(
        lambda batches: _paths(batches, window),
        StructType(place + numbers("edge", "sequence", "start", "count", "known")),
    )
    marks = _dealt(paths, "edge").mapInArrow(
        _judge_paths, StructType(place + numbers("start", "count", "known", "branching"))
    )
    marks = marks.groupBy("id", "sign").agg(
        F.collect_list(F.struct("start", "count", "known", "branching")).alias(_MARKS)
    )
    windows = _attach(keyed, marks, id_col).mapInArrow(
        lambda batches: _windows(batches, id_col, text_col, window),
        StructType(place + numbers("edge", "sequence", "start", "stop", "known")),
    )
    spans = _dealt(windows, "edge", "sequence").mapInArrow(
        _judge_windows, StructType(place + numbers("start", "stop"))
    )
    spans = spans.groupBy("id", "sign").agg(F.collect_list(F.struct("start", "stop")).alias(_SPANS))
    result = StructType(
        docs.schema.fields + numbers("n_words", "n_removed") + [StructField("kept_text", StringType())]
    )
    return _attach(keyed, spans, id_col).mapInArrow(lambda batches: _remove(batches, text_col), result)


def _dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring equal keys together, sorted so that equal sequences are neighbours."""
    return rows.repartition(*keys).sortWithinPartitions("edge", "sequence")


def _attach(docs: DataFrame, lists: DataFrame, id_col: str) -> DataFrame:
    """Both uses join the same documents on the same keys, so Spark shuffles the texts once."""
    on: Column = docs[id_col].eqNullSafe(lists["id"]) & (docs[_SIGN] == lists["sign"])
    return docs.join(lists, on, "left").drop(lists["id"]).drop(lists["sign"])


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(counts)))


def _paths(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    edge = min(EDGE_WORDS, window)
    low = np.uint64((1 << 28) - 1)

    def found() -> Iterator[dict]:
        for batch in text_slices(batches, "text"):
            split = [x.split() for x in texts_as_bytes(batch, "text")]
            counts = np.array([len(x) for x in split], np.int64)
            words = word_hashes([w for x in split for w in x])
            if len(words) < window:
                continue
            first = _starts(counts)
            edges = short_sequences(words, edge)
            ranked = (edges & ~low) | np.arange(len(edges), dtype=np.uint64)
            chosen = (_sliding_min(ranked, window - edge + 1) & low).astype(np.int64)
            doc = np.repeat(np.arange(len(counts)), counts)[: len(chosen)]
            inside = np.arange(len(chosen)) + window <= first[doc + 1]
            begins = inside.copy()
            begins[1:] &= ~inside[:-1] | (chosen[1:] != chosen[:-1])
            ends = inside.copy()
            ends[:-1] &= ~inside[1:] | begins[1:]
            start, stop = np.flatnonzero(begins), np.flatnonzero(ends) + 1
            own = doc[start]
            yield {
                "id": batch.column("id").take(pa.array(own)),
                "sign": batch.column("sign").take(pa.array(own)),
                "edge": edges[chosen[start]],
                "sequence": Sequences(words).hash(start, stop + window - 1),
                "start": start - first[own],
                "count": stop - start,
                "known": np.zeros(len(start), np.int64),
            }

    yield from _settled(found(), paths=True)


def _settled(parts: Iterator[dict], paths: bool) -> Iterator[pa.RecordBatch]:
    """Settle what one task can see: all rows but one per sequence, and of paths all but two
    per edge, are sent anywhere."""
    held: list[dict] = []
    rows = 0

    def flush() -> pa.RecordBatch:
        out = {
            k: pa.concat_arrays([p[k] for p in held]) if isinstance(held[0][k], pa.Array) else np.concatenate([p[k] for p in held])
            for k in held[0]
        }
        order = np.lexsort((out["sequence"], out["edge"]))
        edge, sequence = out["edge"][order], out["sequence"][order]
        same = (edge[1:] == edge[:-1]) & (sequence[1:] == sequence[:-1])
        again, witness = order[1:][same], order[:-1][same]
        out["known"][witness] |= REPEATED
        out["known"][again] = REPEATED | STOOD_FOR
        if paths:
            one_each = order[np.concatenate(([True], ~same))]
            edge = out["edge"][one_each]
            third = one_each[2:][edge[2:] == edge[:-2]]
            out["known"][third] |= STOOD_FOR | BRANCHING
            again = np.concatenate((again, third))
        out["edge"][again] = mix(out["edge"][again] + again.astype(np.uint64))
        out["edge"], out["sequence"] = out["edge"].view(np.int64), out["sequence"].view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(v) if isinstance(v, np.ndarray) else v for v in out.values()], names=list(out))

    for part in parts:
        held.append(part)
        rows += len(part["edge"])
        if rows >= POOL_ROWS:
            yield flush()
            held, rows = [], 0
    if rows:
        yield flush()


def _judged(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per row: what is known, whether it repeats, and the number of its edge and sequence."""
    edge, sequence, known = (batch.column(c).to_numpy() for c in ("edge", "sequence", "known"))
    new_edge = np.concatenate(([True], edge[1:] != edge[:-1]))
    new = new_edge | np.concatenate(([True], sequence[1:] != sequence[:-1]))
    number = np.cumsum(new) - 1
    n = np.bincount(number, weights=known & STOOD_FOR == 0)
    return known, (known & REPEATED > 0) | (n[number] > 1), np.cumsum(new_edge) - 1, number


def _judge_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, ["edge"]):
        if not batch.num_rows:
            continue
        known, repeated, edge, sequence = _judged(batch)
        stands = np.flatnonzero(known & STOOD_FOR == 0)
        one_each = stands[np.unique(sequence[stands], return_index=True)[1]]
        ways = np.bincount(edge[one_each], minlength=edge[-1] + 1)
        branching = (known & BRANCHING > 0).astype(np.int64)
        branching[one_each] |= ways[edge[one_each]] > 1
        keep = pa.array(np.flatnonzero(repeated | (branching > 0)))
        out = with_columns(
            batch, ["edge", "sequence"], known=pa.array(repeated.astype(np.int64)), branching=pa.array(branching)
        ).take(keep)
        yield out.select(["id", "sign", "start", "count", "known", "branching"])


def _windows(batches: Iterator[pa.RecordBatch], id_col: str, text_col: str, window: int) -> Iterator[pa.RecordBatch]:
    """The repeated paths as spans, and every window of the branching ones."""

    def found() -> Iterator[dict]:
        for whole in text_slices(batches, text_col):
            batch = whole.filter(whole.column(_MARKS).is_valid())
            if not batch.num_rows:
                continue
            split = [x.split() for x in texts_as_bytes(batch, text_col)]
            first = _starts(np.array([len(x) for x in split], np.int64))
            marks = batch.column(_MARKS)
            sizes = np.diff(marks.offsets.to_numpy())
            doc = np.repeat(np.arange(batch.num_rows), sizes)
            start, count, known, branching = (marks.flatten().field(k).to_numpy() for k in range(4))
            start = start + first[doc]

            # Repeated paths that touch are joined to one span.
            mine = np.flatnonzero(known > 0)
            mine = mine[np.argsort(start[mine], kind="stable")]
            stop = start[mine] + count[mine] + window - 1
            reach = np.maximum.accumulate(stop) if len(stop) else stop
            opens = np.ones(len(mine), bool)
            opens[1:] = (start[mine][1:] > reach[:-1]) | (doc[mine][1:] != doc[mine][:-1])
            heads = np.flatnonzero(opens)
            tails = np.concatenate((heads[1:], [len(mine)])) - 1 if len(heads) else heads
            span_doc, span_start, span_stop = doc[mine][heads], start[mine][heads], reach[tails]

            at = np.flatnonzero(branching > 0)
            each = count[at]
            places = np.arange(each.sum()) - np.repeat(_starts(each)[:-1], each) + np.repeat(start[at], each)
            of = np.repeat(at, each)
            edges = hashes = np.zeros(0, np.uint64)
            if len(at):
                words = word_hashes([w for x in split for w in x])
                edges = short_sequences(words, min(EDGE_WORDS, window))[places]
                hashes = Sequences(words).hash(places, places + window)
            own = np.concatenate((span_doc, doc[of]))
            begin = np.concatenate((span_start, places)) - first[own]
            end = np.concatenate((span_stop, places + window)) - first[own]
            anywhere = mix(np.arange(len(heads), dtype=np.uint64) + np.uint64(int(first[-1])))
            yield {
                "id": batch.column(id_col).take(pa.array(own)),
                "sign": batch.column(_SIGN).take(pa.array(own)),
                "edge": np.concatenate((anywhere, edges)),
                "sequence": np.concatenate((mix(anywhere + begin[: len(heads)].astype(np.uint64)), hashes)),
                "start": begin,
                "stop": end,
                "known": np.concatenate((np.full(len(heads), REPEATED | STOOD_FOR), np.where(known[of] > 0, REPEATED, 0))),
            }

    yield from _settled(found(), paths=False)


def _judge_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in whole_groups(batches, ["edge", "sequence"]):
        if batch.num_rows:
            rows = pa.array(np.flatnonzero(_judged(batch)[1]))
            yield batch.select(["id", "sign", "start", "stop"]).take(rows)


def _remove(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, text_col):
        total, gone, kept = [], [], []
        for text, spans in zip(texts_as_bytes(batch, text_col), batch.column(_SPANS)):
            words = text.split()
            total.append(len(words))
            if spans.is_valid:
                edges = np.zeros(len(words) + 1, np.int64)
                np.add.at(edges, spans.values.field("start").to_numpy(), 1)
                np.add.at(edges, spans.values.field("stop").to_numpy(), -1)
                words = [words[k] for k in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
            gone.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield with_columns(
            batch,
            [_SIGN, _SPANS],
            n_words=pa.array(total, pa.int64()),
            n_removed=pa.array(gone, pa.int64()),
            kept_text=pa.array(kept, pa.binary()).cast(pa.string()),
        )
