"""How two tokenizers cut the same texts, and which of their tokens stand for each other.

Both token sequences of a text cover the same bytes. Merging the two sorted lists of token
ends yields one step per pair of overlapping tokens, and ends found in both lists cut the
tokens into groups. Binary searches along diagonals divide the merging of all texts of a
slice into pieces with equally many ends, however long or short the texts are. Each piece is
merged on its own; running sums over the pieces then join the groups that cross their edges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from stratum.llm.batches import text_slices
from stratum.llm.token_ids import gather, piece_tokenizer, text_bytes, word_tokenizer

#: Bytes of text aligned together.
SLICE_BYTES = 2_500_000
#: Token ends that one piece merges.
PIECE_ENDS = 1 << 16
#: Pairs of ids whose counts every worker gets; the counts of rarer pairs are joined.
SHARED_PAIRS = 1_000_000
#: Bits of a token id; a pair of ids is one number of twice as many bits.
ID_BITS = 20
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def align_tokenizers(
    docs: DataFrame, word_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text", shared_pairs: int = SHARED_PAIRS
) -> DataFrame:
    """Per row: the id column, token, group and link counts, ``n_best``, ``count_sum`` and ``groups_sha256``.

    ``word_path`` names a byte-level file of the tokenizers library, ``piece_path`` a
    sentencepiece model; both encode the text after one space. A link is a pair of tokens that
    share bytes. The count of two ids is the number of rows that hold them linked; ``count_sum``
    adds up the counts of a row's links and ``n_best`` counts the links with the highest count
    of their first id. Texts that are NULL, empty or not given back whole by both tokenizers
    have no tokens. Repeated rows count each.
    """
    name = docs.schema[id_col].dataType
    schema = StructType([StructField("row", LongType()), StructField("id", name)])
    schema = StructType(schema.fields + [StructField(c, LongType()) for c in _COUNTS] + [StructField("groups_sha256", StringType()), StructField("links", BinaryType())])
    aligned = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(lambda batches: _aligned(batches, word_path, piece_path), schema)
        .checkpoint()  # row numbers must stay as they are
    )
    pairs = aligned.select("n_links", "links").mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    pairs = pairs.checkpoint()
    first = F.shiftright("pair", ID_BITS)
    highest = pairs.groupBy(first.alias("first")).agg(F.max("n").alias("most"))  # at most one row per id of the vocabulary
    pairs = pairs.withColumn("first", first).join(highest, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    # The lowest power of two that few enough pairs reach.
    sizes = pairs.groupBy(F.length(F.bin("n")).alias("bits")).agg(F.count("*").alias("n")).collect()
    least = next(1 << k for k in range(64) if sum(r["n"] for r in sizes if r["bits"] > k) <= shared_pairs)
    known = pairs.where(F.col("n") >= least).orderBy("pair").toArrow()  # at most shared_pairs rows
    shared = docs.sparkSession.sparkContext.broadcast([known[c].to_numpy() for c in ("pair", "n", "best")])
    out = StructType(schema.fields[:-1] + [StructField("n_best", LongType()), StructField("count_sum", LongType())])
    result = aligned.mapInArrow(lambda batches: _summed(batches, shared.value), out)
    if least > 1:
        links = aligned.select("row", "n_links", "links").mapInArrow(lambda batches: _other_links(batches, shared.value[0]), "row long, pair long, links long")
        rare = links.join(pairs, "pair").groupBy("row").agg(
            F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more_sum")
        )
        result = result.join(rare, "row", "left").withColumns(
            {"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))}
        )
    return result.select(F.col("id").alias(id_col), *_COUNTS, "n_best", "count_sum", "groups_sha256")


def merge_path(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Cut two rising lists at the same places into pieces of about ``size`` ends together.

    Returns the places in ``a`` and in ``b``; an end that both lists hold is never cut apart.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), size), len(a) + len(b))
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        # On or below the path: this end of ``a`` comes before its opposite in ``b``.
        before = np.zeros(len(diagonal), bool)
        before[open_] = a[middle[open_]] <= b[(diagonal - 1 - middle)[open_]]
        low, high = np.where(open_ & before, middle + 1, low), np.where(open_ & ~before, middle, high)
    i, j = low, diagonal - low
    inside = np.flatnonzero((i > 0) & (j < len(b)))
    j[inside] += a[i[inside] - 1] == b[j[inside]]
    return i, j


def overlaps(a: np.ndarray, b: np.ndarray, piece_ends: int = PIECE_ENDS) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All overlapping tokens of two sequences with the token ends ``a`` and ``b``, in text order.

    Returns the tokens of both sides per overlap, and for each side which tokens end a group.
    """
    links, close_a, close_b = [], np.zeros(len(a), bool), np.zeros(len(b), bool)
    i, j = merge_path(a, b, piece_ends)
    for i0, i1, j0, j1 in zip(i, i[1:], j, j[1:]):
        own_a, own_b = a[i0:i1], b[j0:j1]
        # The token that covers another one's end; for the last ends it may start in the next piece.
        over_a, over_b = np.searchsorted(own_b, own_a), np.searchsorted(own_a, own_b)
        both = np.append(own_b, -1)[over_a] == own_a
        close_a[i0:i1] = both
        close_b[j0 + over_a[both]] = True
        alone = np.flatnonzero(~close_b[j0:j1])
        before = np.concatenate(([0], np.cumsum(~close_b[j0:j1])))
        pair = np.empty((2, len(own_a) + len(alone)), np.int64)
        at_a, at_b = np.arange(len(own_a)) + before[over_a], over_b[alone] + np.arange(len(alone))
        pair[:, at_a] = i0 + np.arange(len(own_a)), j0 + over_a
        pair[:, at_b] = i0 + over_b[alone], j0 + alone
        links.append(pair)
    left, right = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
    return left, right, close_a, close_b


@lru_cache(maxsize=1)
def _token_bytes(word_path: str, piece_path: str) -> tuple[pa.Array, pa.Array]:
    """The bytes that every token id of both tokenizers stands for."""
    # Byte-level files write each byte as a letter: printable ones as themselves, the others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(c): c for c in plain} | {chr(256 + k): c for k, c in enumerate(sorted(set(range(256)) - set(plain)))}
    vocabulary = word_tokenizer(word_path, True).vocabulary()
    words = [b""] * (max(vocabulary.values()) + 1)
    for token, k in vocabulary.items():
        words[k] = bytes(map(byte.get, token)) if all(c in byte for c in token) else token.encode()
    model = piece_tokenizer(piece_path).model
    pieces = [model.id_to_piece(k) for k in range(model.vocab_size())]
    pieces = [bytes([int(x[3:5], 16)]) if model.is_byte(k) else x.replace("▁", " ").encode() for k, x in enumerate(pieces)]
    return pa.array(words, pa.large_binary()), pa.array(pieces, pa.large_binary())


@lru_cache(maxsize=1)
def _numbers(n: int) -> pa.Array:
    """Every number below ``n`` before a comma, a bar and a semicolon."""
    return pa.array([f"{k}{mark}" for mark in ",|;" for k in range(n)], pa.large_string())


def _given_back(ids: np.ndarray, stops: np.ndarray, spelled: pa.Array, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each text, whether its tokens' bytes are its own."""
    joined, ends = text_bytes(spelled.take(pa.array(ids)))
    at = ends[stops]
    if np.array_equal(at, starts) and np.array_equal(joined, data):
        return np.ones(len(starts) - 1, bool)
    return np.array([np.array_equal(joined[p:q], data[s:t]) for p, q, s, t in zip(at, at[1:], starts, starts[1:])], bool)


def _aligned(batches: Iterator[pa.RecordBatch], word_path: str, piece_path: str) -> Iterator[pa.RecordBatch]:
    row = TaskContext.get().partitionId() << 36
    for batch in text_slices(batches, "text", SLICE_BYTES):
        texts = batch.column("text").cast(pa.large_string())
        texts = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string()))
        data, starts = text_bytes(texts)
        spelled = _token_bytes(word_path, piece_path)
        sides, whole = [], np.diff(starts) > 1
        for tokenizer, own in zip((word_tokenizer(word_path, True), piece_tokenizer(piece_path)), spelled):
            ids, stops = tokenizer.encode(texts)
            whole &= _given_back(ids, stops, own, data, starts)
            sides.append((ids, stops))
        kept = np.flatnonzero(whole)
        (ids_a, stops_a), (ids_b, stops_b) = (
            (gather(ids, stops, kept), np.concatenate(([0], np.cumsum(np.diff(stops)[kept])))) for ids, stops in sides
        )
        ends_a, ends_b = (np.cumsum(pc.binary_length(own).to_numpy()[ids]) for own, ids in zip(spelled, (ids_a, ids_b)))
        left, right, close_a, close_b = overlaps(ends_a, ends_b)
        links = np.stack([ids_a[left], ids_b[right]])
        link_stops = np.searchsorted(left, stops_a)
        groups = np.concatenate(([0], np.cumsum(close_a)))[stops_a]
        counts = np.zeros((4, batch.num_rows), np.int64)
        counts[:, kept] = [np.diff(x) for x in (stops_a, stops_b, groups, link_stops)]
        digests, packed = [""] * batch.num_rows, [b""] * batch.num_rows
        if links.max(initial=0) < 1 << 16:
            links = links.astype("<u2")
        text, cuts = _group_text(ids_a, ids_b, close_a, close_b, stops_a + stops_b)
        for n, k in enumerate(kept.tolist()):
            digests[k] = hashlib.sha256(text[cuts[n] : cuts[n + 1] - 1]).hexdigest()
            packed[k] = links[:, link_stops[n] : link_stops[n + 1]].tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array(row + np.arange(batch.num_rows)), batch.column("id"), *map(pa.array, counts), pa.array(digests), pa.array(packed, pa.binary())],
            names=["row", "id", *_COUNTS, "groups_sha256", "links"],
        )
        row += batch.num_rows


def _group_text(ids_a, ids_b, close_a, close_b, stops) -> tuple[np.ndarray, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2,b3;`` and where the text of each document starts."""
    starts_a, starts_b = (np.concatenate(([0], np.flatnonzero(x) + 1)) for x in (close_a, close_b))
    group_a, group_b = np.cumsum(close_a) - close_a, np.cumsum(close_b) - close_b
    size = int(max(ids_a.max(initial=0), ids_b.max(initial=0))) + 1
    size = 1 << size.bit_length()
    numbers = np.empty(len(ids_a) + len(ids_b), np.int64)
    numbers[np.arange(len(ids_a)) + starts_b[group_a]] = ids_a + size * close_a
    numbers[np.arange(len(ids_b)) + starts_a[group_b + 1]] = ids_b + 2 * size * close_b
    text, ends = text_bytes(_numbers(size).take(pa.array(numbers)))
    return text, ends[stops]


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Pieces of the batches with the linked pairs of all their rows, and how many each row has."""
    for batch in text_slices(batches, "links", SLICE_BYTES):
        counts = batch.column("n_links").to_numpy()
        sides = ([np.zeros(0, "<u2")], [np.zeros(0, "<u2")])
        for n, packed in zip(counts.tolist(), batch.column("links").to_pylist()):
            if n:
                halves = np.frombuffer(packed, f"<u{len(packed) // (2 * n)}")
                sides[0].append(halves[:n])
                sides[1].append(halves[n:])
        first, second = map(np.concatenate, sides)
        yield batch, first.astype(np.int64) << ID_BITS | second, counts


def _distinct(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, pair and number of links of all different pairs of each row."""
    found, n = np.unique(np.repeat(np.arange(len(counts)) << 2 * ID_BITS, counts) | pairs, return_counts=True)
    return found >> 2 * ID_BITS, found & (1 << 2 * ID_BITS) - 1, n


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, links, counts in _links(batches):
        pairs, n = np.unique(_distinct(links, counts)[1], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], names=["pair", "n"])


def _summed(batches: Iterator[pa.RecordBatch], shared: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    # Pairs that are not shared count nothing here.
    pairs, n, best = (np.append(x, end) for x, end in zip(shared, (1 << 62, 0, False)))
    for batch, links, counts in _links(batches):
        at = np.searchsorted(pairs, links)
        at[pairs[at] != links] = len(pairs) - 1
        stops = np.concatenate(([0], np.cumsum(counts)))
        sums = [np.diff(np.concatenate(([0], np.cumsum(x[at], dtype=np.int64)))[stops]) for x in (best, n)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, sums)], names=[*batch.schema.names[:-1], "n_best", "count_sum"])


def _other_links(batches: Iterator[pa.RecordBatch], pairs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Links of pairs that are not shared."""
    for batch, links, counts in _links(batches):
        row, pair, n = _distinct(links, counts)
        other = ~np.isin(pair, pairs)
        rows = batch.column("row").to_numpy()[row[other]]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (rows, pair[other], n[other]))), names=["row", "pair", "links"])
