"""Packing tokenised documents into as few fixed-length sequences as possible.

Which documents share a sequence depends only on their lengths, and there are at most
``capacity`` different lengths. The packing is therefore solved on the histogram of lengths,
a small table however large the corpus is, as a list of *patterns*: sets of lengths, each
used a number of times. Spark then numbers the pieces of each length and looks up the
pattern that the number falls into.

The solver works in two steps. Martello and Toth's dominance criterion fixes sets that are
provably at least as good as every other set for their longest piece and takes them out of
the instance. Best fit, longest piece first, packs the rest.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from stratum.llm.batches import text_slices
from stratum.llm.token_ids import SLICE_BYTES, with_end, word_tokenizer

END_ID = 0


def pack_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", capacity: int = 2048
) -> DataFrame:
    """One row per piece: the id column, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``, ``offset``.

    A document is its token ids and a final id 0; NULL counts as empty. Only documents longer
    than ``capacity`` are cut, into full pieces and a shorter last one. Repeated rows are packed
    once each. An empty table gives an empty result.
    """
    schema = StructType(
        [StructField("id", docs.schema[id_col].dataType), StructField("piece", IntegerType())]
        + [StructField(n, LongType()) for n in ("start", "length", "ids_crc32", "task", "place")]
    )
    pieces = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(lambda batches: _pieces(batches, tokenizer_path, capacity), schema)
        .checkpoint()  # the numbering below must not change when a task runs again
    )
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n")).checkpoint()
    histogram = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots = Slots(pack_lengths(histogram, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    numbered = pieces.join(bases, ["length", "task"]).withColumn("number", F.col("place") + F.col("base"))
    shared = docs.sparkSession.sparkContext.broadcast(slots)  # bounded by the square of the capacity, not by the data
    out = StructType(schema.fields[:5] + [StructField("sequence_id", LongType()), StructField("offset", LongType())])
    placed = numbered.select("id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        lambda batches: (shared.value.place(b) for b in batches), out
    )
    return placed.withColumnRenamed("id", id_col)


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    for batch in text_slices(batches, "text", SLICE_BYTES):
        ids, stops = with_end(*word_tokenizer(path).encode(batch.column("text")), END_ID)
        pieces = -(-np.diff(stops) // capacity)
        doc = np.repeat(np.arange(batch.num_rows), pieces)
        piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = piece * capacity
        first = stops[doc] + start
        length = np.minimum(stops[doc + 1] - first, capacity)
        crc = [zlib.crc32(ids[a : a + n]) for a, n in zip(first.tolist(), length.tolist())]
        place = np.zeros(len(doc), np.int64)
        for k, size in enumerate(length.tolist()):
            place[k] = seen[size]
            seen[size] += 1
        columns = [pa.array(x, pa.int64()) for x in (start, length, crc, np.full(len(doc), task), place)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(doc)), pa.array(piece, pa.int32()), *columns],
            names=["id", "piece", "start", "length", "ids_crc32", "task", "place"],
        )


Pattern = tuple[int, list[tuple[int, int]]]


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns as (times used, [(length, pieces of it), ...]) that use up the histogram."""
    left = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    patterns: list[Pattern] = []

    def take(*lengths: int) -> None:
        """Use the set as often as its pieces last."""
        values, need = np.unique(lengths, return_counts=True)
        times = int((left[values] // need).min())
        left[values] -= times * need
        patterns.append((times, [(int(v), int(n)) for v, n in zip(values[::-1], need[::-1])]))

    _take_dominant(left, capacity, take)
    for longest in range(capacity, 0, -1):
        while left[longest]:
            take(*_best_fit(left, longest, capacity))
    return patterns


def _largest(left: np.ndarray, room: int) -> int:
    """The longest remaining piece of at most ``room`` tokens, or 0."""
    found = np.flatnonzero(left[1 : room + 1])
    return int(found[-1]) + 1 if len(found) else 0


def _take_dominant(left: np.ndarray, capacity: int, take) -> None:
    """Fix sets that dominate every other feasible set holding their longest piece.

    With ``partner`` the longest piece that still fits beside it, the pair dominates if it
    fills the sequence, or if no two further pieces fit, or if any two that fit together are
    no longer than the partner and no three fit. Alone, a piece dominates if nothing fits.
    """
    for longest in range(capacity, 0, -1):
        while left[longest]:
            room = capacity - longest
            left[longest] -= 1
            partner = _largest(left, room)
            smallest = np.flatnonzero(left[1 : room + 1])[:3] + 1
            few = np.repeat(smallest, np.minimum(left[smallest], 3))[:3]
            dominant = partner == 0 or partner == room or len(few) < 2 or few[:2].sum() > room
            if not dominant and (len(few) < 3 or few.sum() > room):
                dominant = _best_pair(left, room) <= partner
            left[longest] += 1
            if not dominant:
                break
            take(*((longest, partner) if partner else (longest,)))


def _best_pair(left: np.ndarray, room: int) -> int:
    """The largest total of two remaining pieces that fit into ``room``."""
    lengths = np.flatnonzero(left[: room + 1])
    other = np.searchsorted(lengths, room - lengths, side="right") - 1
    total = [a + lengths[k] for a, k in zip(lengths, other) if k >= 0 and (lengths[k] != a or left[a] > 1)]
    below = [a + lengths[k - 1] for a, k in zip(lengths, other) if k >= 1 and lengths[k] == a and left[a] == 1]
    return max([*total, *below], default=0)


def _best_fit(left: np.ndarray, longest: int, capacity: int) -> list[int]:
    """The longest piece and, again and again, the one that leaves least room."""
    chosen, room, used = [longest], capacity - longest, {longest: 1}
    lengths = np.flatnonzero(left).tolist()
    at = bisect_right(lengths, room) - 1
    while at >= 0:
        length = lengths[at]
        if left[length] > used.get(length, 0):
            chosen.append(length)
            used[length] = used.get(length, 0) + 1
            room -= length
            at = min(at, bisect_right(lengths, room) - 1)
        else:
            at -= 1
    return chosen


class Slots:
    """Where the n-th piece of each length goes."""

    def __init__(self, patterns: list[Pattern]):
        rows, sequence, used = [], 0, {}
        for times, parts in patterns:
            offset = 0
            for length, n in parts:
                first = used.get(length, 0)
                rows.append((length, first, n, sequence, offset))
                used[length] = first + times * n
                offset += length * n
            sequence += times
        table = np.array(sorted(rows), np.int64).reshape(-1, 5)
        self.length, self.first, self.each, self.sequence, self.offset = table.T
        self.sequences = sequence

    def place(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
        row = np.zeros(len(length), np.int64)
        for value in np.unique(length):
            low, high = np.searchsorted(self.length, [value, value + 1])
            mine = length == value
            row[mine] = low + np.searchsorted(self.first[low:high], number[mine], side="right") - 1
        turn, within = np.divmod(number - self.first[row], self.each[row])
        return pa.RecordBatch.from_arrays(
            batch.columns[:5] + [pa.array(self.sequence[row] + turn), pa.array(self.offset[row] + within * length)],
            names=batch.schema.names[:5] + ["sequence_id", "offset"],
        )
