"""Helpers for operators that work on Arrow record batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer document is handled alone.
SLICE_BYTES = 4_000_000


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of each piece stays near ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        part = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def texts_as_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The column's UTF-8 bytes; NULL becomes empty."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by ``keys`` so that no group is split between two of them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        same = np.ones(batch.num_rows, dtype=bool)
        for key in keys:
            values = batch.column(key).to_numpy(zero_copy_only=False)
            same &= values == values[-1]
        rest = np.flatnonzero(~same)
        cut = int(rest[-1]) + 1 if len(rest) else 0
        if held and cut == 0:
            last = held[-1]
            if all(last.column(k)[-1].as_py() == batch.column(k)[0].as_py() for k in keys):
                held.append(batch)
                continue
        if held or cut:
            yield _joined([*held, batch.slice(0, cut)])
        held = [batch.slice(cut)]
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(batches).combine_chunks()
    return table.to_batches()[0] if table.num_rows else batches[0].slice(0, 0)


def with_columns(batch: pa.RecordBatch, drop: list[str], **columns: pa.Array) -> pa.RecordBatch:
    """The batch without ``drop`` and any replaced column, followed by the new columns."""
    gone = {*drop, *columns}
    names = [n for n in batch.schema.names if n not in gone]
    return pa.RecordBatch.from_arrays(
        [batch.column(n) for n in names] + list(columns.values()), names=names + list(columns)
    )
