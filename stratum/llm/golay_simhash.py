"""Near-duplicate texts by SimHash, with the binary Golay code as a fuzzy key.

A 64-bit fingerprint is cut into three segments of at most 23 bits. Every 23-bit word lies
within three bits of exactly one codeword of the Golay code, so two segments that differ
in one bit share a codeword if one side looks it up within three bits and the other
within four: one key on one side, one or six on the other.

Two fingerprints at most three bits apart differ in one of two ways:

* some segment is equal and another differs in at most one bit (six ordered choices of the
  two segments; the key is the equal segment and the codeword of the other);
* each segment differs in exactly one bit (the key is all three codewords).

Keys thus have 35 or 36 bits and stay selective for billions of texts. Fingerprints that
share a key are compared and only linked within the allowed distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stratum.llm.batches import text_slices, texts_as_bytes, whole_groups
from stratum.llm.components import connected_components

#: Lowest bit and width of the three segments.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: The distance that the keys above are built for.
MAX_DISTANCE = 3
#: Generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and 64-bit ``fingerprint`` of each row.

    A-Z is lower-cased, words are the stretches between ASCII white space, and every run of
    ``shingle`` words counts as often as it occurs, hashed by XXH64 with seed 42. A shorter
    text is one shingle; a NULL or empty one has fingerprint zero.
    """
    schema = StructType([StructField("id", docs.schema[id_col].dataType), StructField("fingerprint", LongType())])
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: _fingerprints(batches, shingle), schema
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = MAX_DISTANCE
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of each row.

    Rows are linked if their fingerprints differ in at most ``distance`` bits (three at most);
    ``component_id`` is the smallest id that a row reaches over any number of links. NULL ids
    are never the smallest; a component of NULL ids alone has none. Repeated rows are kept.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must lie between 0 and {MAX_DISTANCE}")
    rows = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    classes = rows.groupBy("fingerprint").agg(F.min("id").alias("least"))
    keys = classes.select("fingerprint").mapInArrow(_keys, "key long, fingerprint long")
    links = (
        keys.repartition("key")
        .sortWithinPartitions("key", "fingerprint")
        .mapInArrow(lambda batches: _links(batches, distance), "a long, b long")
    )
    roots = connected_components(links).withColumnRenamed("node", "fingerprint")
    classes = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = classes.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(classes.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "id", "fingerprint", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The row with the smallest id of each group of near duplicates, with all columns of ``docs``.

    Repeated rows are kept once. Rows with a NULL id cannot be chosen between and stay, once per text.
    """
    chosen = near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col, **options)
    chosen = chosen.where("id = component_id").select(F.col("id").alias("__chosen")).distinct()
    kept = docs.join(chosen, docs[id_col] == chosen["__chosen"], "left").where(F.col("__chosen").isNotNull() | F.col(id_col).isNull())
    return kept.withColumn("__text", F.xxhash64(text_col)).dropDuplicates([id_col, "__text"]).drop("__chosen", "__text")


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    digest = xxhash.xxh64_intdigest
    for batch in text_slices(batches, "text"):
        out = np.zeros(batch.num_rows, np.uint64)
        for k, text in enumerate(texts_as_bytes(batch, "text")):
            words = text.lower().split()
            if not words:
                continue
            runs = zip(*(words[i:] for i in range(shingle))) if len(words) > shingle else [words]
            hashes = np.array([digest(b" ".join(run), 42) for run in runs], np.uint64)
            ones = np.zeros(64, np.int64)
            for at in range(0, len(hashes), 1 << 16):
                part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
                ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
            out[k] = np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out.view(np.int64))], names=["id", "fingerprint"])


def _remainder(word: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial; zero for codewords."""
    for bit in range(22, 10, -1):
        word = np.where(word >> bit & 1, word ^ (GENERATOR << (bit - 11)), word)
    return word


@cache
def _near_errors() -> np.ndarray:
    """Per remainder, the error patterns that lead to a codeword: first the nearest one, of at
    most three bits, then those of four bits (-1: none)."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(5) for bits in combinations(range(23), n)], np.int64)
    rest = _remainder(patterns)
    order = np.argsort(rest, kind="stable")
    rest, patterns = rest[order], patterns[order]
    place = np.arange(len(rest)) - np.searchsorted(rest, rest)
    table = np.full((2048, place.max() + 1), -1, np.int64)
    table[rest, place] = patterns
    return table


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 20_000):
            values = whole.column(0).slice(at, 20_000).to_numpy().view(np.uint64)
            exact = [(values >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
            errors = [_near_errors()[_remainder(x)] for x in exact]
            # The upper twelve bits of a codeword identify it.
            codes = [np.where(e < 0, -1, (x[:, None] ^ e) >> 11) for x, e in zip(exact, errors)]
            rows, keys = [], []

            def add(family: int, parts: list[np.ndarray]) -> None:
                key, valid = np.full((len(values), 1), family, np.int64), np.ones((len(values), 1), bool)
                for part, bits in parts:
                    key = (key[:, :, None] << bits | part[:, None, :]).reshape(len(values), -1)
                    valid = (valid[:, :, None] & (part >= 0)[:, None, :]).reshape(len(values), -1)
                row, column = np.nonzero(valid)
                rows.append(row)
                keys.append(key[row, column])

            for family, (a, b) in enumerate(permutations(range(3), 2)):
                add(family, [(exact[a][:, None], 23), (codes[b], 12)])
            # All three: one side widens the first segment, the other side the two others.
            add(6, [(codes[0], 12), (codes[1][:, :1], 12), (codes[2][:, :1], 12)])
            add(6, [(codes[0][:, :1], 12), (codes[1], 12), (codes[2], 12)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys)), pa.array(values[np.concatenate(rows)].view(np.int64))],
                names=["key", "fingerprint"],
            )


def _links(batches: Iterator[pa.RecordBatch], distance: int) -> Iterator[pa.RecordBatch]:
    """Star-shaped links of the fingerprints that hang together within each key."""
    for batch in whole_groups(batches, ["key"]):
        if not batch.num_rows:
            continue
        key, value = batch.column("key").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)
        new = np.concatenate(([True], (key[1:] != key[:-1]) | (value[1:] != value[:-1])))
        key, value = key[new], value[new]
        first = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        size = np.diff(np.concatenate((first, [len(key)])))
        pairs = first[size == 2]
        near = np.bitwise_count(value[pairs] ^ value[pairs + 1]) <= distance
        heads, others = [value[pairs[near]]], [value[pairs[near] + 1]]
        for start, n in zip(first[size > 2].tolist(), size[size > 2].tolist()):
            left = value[start : start + n]
            while len(left) > 1:
                root, wave, left = left[0], left[:1], left[1:]
                while len(wave) and len(left):
                    # What is linked leaves the list, so a dense group costs few comparisons.
                    close = np.bitwise_count(left ^ wave[0]) <= distance
                    wave = np.concatenate((wave[1:], left[close]))
                    heads.append(np.full(close.sum(), root))
                    others.append(left[close])
                    left = left[~close]
        columns = [pa.array(np.concatenate(x).view(np.int64)) for x in (heads, others)]
        yield pa.RecordBatch.from_arrays(columns, names=["a", "b"])
