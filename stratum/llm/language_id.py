"""Language identification with one Bloom filter per language, read side by side.

The filters of all languages share their hash functions and are stored bit-sliced: each
slot holds a bit per language, in as many integers as the languages need. Looking up an n-gram means combining a few
slots with AND; the result names every language whose filter contains it. A text's
language is the one whose filter contains the largest share of the text's n-grams, after
taking out the share that its filter would contain by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from stratum.llm.batches import text_slices, texts_as_bytes, with_columns

#: Documents learned from per language, the ones with the smallest hash of their id.
SAMPLE_DOCS = 1000
#: An n-gram belongs to a language if at least this share of its sampled documents has it.
LEAST_SHARE = 0.01
#: Slots of the filters (a power of two) and hash functions.
SLOT_BITS = 20
MULTIPLIERS = (0x1E35A7BD, 0x27D4EB2F, 0x165667B1)
#: Languages that share one integer of a slot.
GROUP = 63
UNKNOWN = "und"

# Letters in lower case, other ASCII characters as spaces; bytes of other letters stay.
_PLAIN = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())


@dataclass(frozen=True)
class LanguageFilters:
    """``slots[g][s]`` has bit ``k`` set if slot ``s`` of the filter of ``languages[GROUP * g + k]`` is set.

    ``usual`` is the index of the language with the most sampled documents.
    """

    languages: list[str]
    slots: list[np.ndarray]
    usual: int = 0

    def chance(self) -> np.ndarray:
        """Per language, the probability that its filter contains an n-gram it never saw."""
        filled = [(self.slots[k // GROUP] >> k % GROUP & 1).mean() for k in range(len(self.languages))]
        return np.array(filled) ** len(MULTIPLIERS)


def learn_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS
) -> LanguageFilters:
    """Build the filters from at most ``sample_docs`` labelled documents per language.

    Rows without a language or text are left out. The number of languages is open.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    ids = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"))
    # First within shards of a language, so that no task ranks all documents of a common one.
    sample = ids.withColumn("shard", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(64)))
    for keys in (("lang", "shard"), ("lang",)):
        by_hash = Window.partitionBy(*keys).orderBy(F.xxhash64("id"))
        sample = sample.withColumn("rank", F.row_number().over(by_hash)).where(F.col("rank") <= sample_docs)
    sample = sample.select("id", "lang").distinct().checkpoint()
    sizes = {r["lang"]: r["n"] for r in sample.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageFilters([], [])
    small = F.broadcast if len(languages) <= GROUP else lambda x: x  # at most sample_docs ids each
    chosen = labelled.join(
        small(sample), labelled[id_col].eqNullSafe(sample["id"]) & (labelled[lang_col] == sample["lang"])
    ).select(sample["lang"], labelled[text_col].alias("text"))
    grams = chosen.mapInArrow(_document_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    # In two documents at least, unless the language has only one.
    places = [(name, float(max(min(2, sizes[name]), LEAST_SHARE * sizes[name])), k // GROUP, 1 << k % GROUP) for k, name in enumerate(languages)]
    places = docs.sparkSession.createDataFrame(places, "lang string, least double, part int, mask long")
    slot = lambda m: F.shiftrightunsigned((F.col("gram") * m).bitwiseAND(0xFFFFFFFF), 32 - SLOT_BITS)
    filled = (
        grams.join(F.broadcast(places), "lang")
        .where("n >= least")
        .select("part", "mask", F.explode(F.array(*map(slot, MULTIPLIERS))).alias("slot"))
        .groupBy("part", "slot")
        .agg(F.bit_or("mask").alias("mask"))
        .toArrow()  # one row per slot and part at most
    )
    part, at, mask = (filled[c].to_numpy() for c in ("part", "slot", "mask"))
    slots = []
    for g in range(0, len(languages), GROUP):
        own = np.zeros(1 << SLOT_BITS, np.int64)
        own[at[part == g // GROUP]] = mask[part == g // GROUP]
        slots.append(own.astype(np.min_scalar_type(1 << min(GROUP, len(languages) - g))))
    return LanguageFilters(languages, slots, max(range(len(languages)), key=lambda k: sizes[languages[k]]))


def identify_languages(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score``; columns of these names are replaced.

    ``score`` is the share of the text's n-grams that the language's filter contains, between
    0 and 1. A NULL text or one without a letter is ``und`` with score 0. A text with letters
    of which no filter knows an n-gram gets the language with the most sampled documents, with
    score 0. Equal scores go to the alphabetically first language.
    """
    docs = docs.drop("lang_pred", "score")
    schema = StructType([*docs.schema.fields]).add("lang_pred", StringType()).add("score", DoubleType())
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    return docs.mapInArrow(lambda batches: _predict(batches, shared.value, text_col), schema)


def is_held_out(id_col: str = "doc_id", folds: int = 3, fold: int = 1) -> Column:
    """Whether a document belongs to the part kept out of learning."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds == fold, F.lit(False))


def _padded(text: bytes) -> bytes:
    return b"  " + text.translate(_PLAIN) + b"  "


def _codes(text: bytes) -> np.ndarray:
    """Every run of four bytes as one integer."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint32)
    return raw[:-3] | raw[1:-2] << np.uint32(8) | raw[2:-1] << np.uint32(16) | raw[3:] << np.uint32(24)


def _document_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        names = batch.column("lang").to_pylist()
        found: dict[str, list[np.ndarray]] = {}
        for name, text in zip(names, texts_as_bytes(batch, "text")):
            found.setdefault(name, []).append(np.unique(_codes(_padded(text))))
        for name, grams in found.items():
            values, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(values)), pa.array(values.astype(np.int64)), pa.array(n.astype(np.int64))],
                names=["lang", "gram", "n"],
            )


def _has_letter(text: bytes) -> bool:
    return bool(text.translate(_PLAIN).strip()) and (text.translate(None, bytes(range(128, 256))).translate(_PLAIN).strip() != b"" or any(map(str.isalpha, text.decode())))


def _predict(batches: Iterator[pa.RecordBatch], filters: LanguageFilters, text_col: str) -> Iterator[pa.RecordBatch]:
    chance = filters.chance()
    names = np.array([*filters.languages, UNKNOWN], object)
    for batch in text_slices(batches, text_col):
        texts = texts_as_bytes(batch, text_col)
        padded = [_padded(x) for x in texts]
        stop = np.cumsum([len(x) for x in padded])
        start = stop - [len(x) for x in padded]
        codes = _codes(b"".join(padded))
        score = np.zeros((batch.num_rows, len(names)))
        for g, slots in enumerate(filters.slots):
            mask = np.full(len(codes), -1).astype(slots.dtype)
            for m in MULTIPLIERS:
                mask &= slots[codes * np.uint32(m) >> np.uint32(32 - SLOT_BITS)]
            for k in range(GROUP * g, min(GROUP * (g + 1), len(chance))):
                hits = np.concatenate(([0], np.cumsum(mask >> k % GROUP & 1, dtype=np.int64)))
                share = (hits[stop - 3] - hits[start]) / (stop - 3 - start)
                score[:, k] = np.clip((share - chance[k]) / max(1 - chance[k], 1e-9), 0, 1)
        bare = [k for k, x in enumerate(texts) if not _has_letter(x)]
        score[bare] = 0
        best = score.argmax(axis=1)
        top = score[np.arange(len(best)), best]
        best[top == 0] = filters.usual
        best[bare] = len(chance)
        yield with_columns(batch, [], lang_pred=pa.array(names[best], pa.string()), score=pa.array(top))
