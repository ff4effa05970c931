"""Token-id files: one long id array in document order, with compact document boundaries.

A file set is a Parquet folder, so that it can lie on any storage that Spark reaches and
only whole, committed files are ever seen. Each row is a *shard*: the ids of successive
documents as packed little-endian integers of 16 or 32 bits, and the documents' ends as an
Elias-Fano sequence. Shards are numbered in document order; the position of a document in
the whole array is its shard's start plus the end of the document before it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from stratum.llm.batches import text_slices
from stratum.llm.elias_fano import EliasFano
from stratum.llm.token_ids import SLICE_BYTES, with_end, word_tokenizer

END_ID = 0
#: A shard is closed once it holds this many ids.
SHARD_IDS = 1_000_000
_CODE = ("low_bits", "low", "high", "samples")


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all texts, each followed by id 0, in ascending order of ``id_col``.

    NULL counts as an empty text; NULL ids come first; rows with equal ids keep any order.
    """
    schema = StructType(
        [StructField("task", IntegerType()), StructField("shard", IntegerType()), StructField("width", IntegerType())]
        + [StructField("n_ids", LongType()), StructField("documents", ArrayType(docs.schema[id_col].dataType))]
        + [StructField("low_bits", IntegerType())]
        + [StructField(n, BinaryType()) for n in ("low", "high", "samples", "ids")]
    )
    ordered = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).repartitionByRange("id")
    shards = ordered.sortWithinPartitions("id").mapInArrow(lambda batches: _shards(batches, tokenizer_path, schema), schema)
    shards.write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document of a file set."""
    shards = spark.read.parquet(path)
    tasks = shards.groupBy("task").agg(F.sum("n_ids").alias("n"))
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per writing task, then one per shard of a task.
    tasks = tasks.select("task", F.coalesce(F.sum("n").over(before.orderBy("task")), F.lit(0)).alias("base"))
    starts = shards.select("task", "shard", "n_ids").join(tasks, "task").select(
        "task", "shard", (F.col("base") + F.coalesce(F.sum("n_ids").over(before.partitionBy("task").orderBy("shard")), F.lit(0))).alias("start")
    )
    schema = StructType([StructField("id", shards.schema["documents"].dataType.elementType)])
    for name in ("start", "n_tokens", "ids_crc32"):
        schema.add(name, LongType())
    per_shard = shards.mapInArrow(_documents, StructType([*schema.fields, StructField("task", IntegerType()), StructField("shard", IntegerType())]))
    return per_shard.join(starts.withColumnRenamed("start", "first"), ["task", "shard"]).select(
        "id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"
    )


def read_document(spark: SparkSession, path: str, key: object) -> list[list[int]]:
    """The ids of every document named ``key``, with the end id.

    Only the shards that hold one are read, and of their boundaries only its own two are decoded.
    """
    shards = spark.read.parquet(path)
    place = F.explode(F.expr("filter(sequence(0, size(documents) - 1), i -> documents[i] <=> wanted)")).alias("place")
    holding = shards.withColumn("wanted", F.lit(key).cast(shards.schema["documents"].dataType.elementType))
    found = holding.select("task", "shard", "width", F.size("documents").alias("n"), *_CODE, "ids", place)
    rows = []
    for r in found.orderBy("task", "shard", "place").toLocalIterator():
        code = EliasFano(r["n"], *(bytes(r[c]) if c != "low_bits" else r[c] for c in _CODE))
        start = code.select(r["place"] - 1) if r["place"] else 0
        stop = code.select(r["place"])
        rows.append(np.frombuffer(r["ids"], f"<u{r['width']}", stop - start, start * r["width"]).tolist())
    return rows


def new_path(folder: str) -> str:
    return f"{folder}/token-files-{uuid.uuid4().hex[:12]}"


def _shards(batches: Iterator[pa.RecordBatch], tokenizer_path: str, schema: StructType) -> Iterator[pa.RecordBatch]:
    task, shard = TaskContext.get().partitionId(), 0
    documents, sizes, ids, total = [], [], [], 0

    def close() -> pa.RecordBatch:
        code = EliasFano.encode(np.cumsum(np.concatenate(sizes)))
        values = np.concatenate(ids)
        width = 2 if values.max() < 1 << 16 else 4
        names = pa.concat_arrays(documents)
        row = [task, shard, width, total, None, *(getattr(code, c) for c in _CODE), values.astype(f"<u{width}").tobytes()]
        kinds = [pa.int32()] * 3 + [pa.int64(), None, pa.int32()] + [pa.binary()] * 4
        arrays = [x if k is None else pa.array([x], k) for x, k in zip(row, kinds)]
        arrays[4] = pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names)
        return pa.RecordBatch.from_arrays(arrays, names=schema.names)

    for batch in text_slices(batches, "text", SLICE_BYTES):
        own, stops = with_end(*word_tokenizer(tokenizer_path).encode(batch.column("text")), END_ID)
        first = 0
        while first < batch.num_rows:
            last = min(int(np.searchsorted(stops, stops[first] + SHARD_IDS - total)), batch.num_rows)
            documents.append(batch.column("id").slice(first, last - first))
            sizes.append(np.diff(stops[first : last + 1]))
            ids.append(own[stops[first] : stops[last]])
            total, first = total + len(ids[-1]), last
            if total >= SHARD_IDS:
                yield close()
                documents, sizes, ids, total, shard = [], [], [], 0, shard + 1
    if ids:
        yield close()


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            one = batch.slice(row, 1)
            get = lambda name: one.column(name)[0].as_py()
            documents = one.column("documents").flatten()
            ends = EliasFano(len(documents), *map(get, _CODE)).decode()
            starts = np.concatenate(([0], ends[:-1]))
            ids = np.frombuffer(get("ids"), f"<u{get('width')}").astype("<u4")
            crc = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]
            here = [pa.array(np.full(len(documents), get(c), np.int32)) for c in ("task", "shard")]
            yield pa.RecordBatch.from_arrays(
                [documents, pa.array(starts), pa.array(ends - starts), pa.array(crc, pa.int64()), *here],
                names=["id", "start", "n_tokens", "ids_crc32", "task", "shard"],
            )
