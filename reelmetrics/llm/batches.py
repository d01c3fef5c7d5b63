"""Arrow batches inside tasks: results built from arrays, and groups read from sorted rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_ROWS = 2000


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, to bound the memory of what is computed from each."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column holding the values between consecutive bounds."""
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [
        None, pa.py_buffer((bounds * data.itemsize).astype(np.int32)), pa.py_buffer(data)])


def flat(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The values of a binary column in a row, and the bounds of each row's values."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    size = np.dtype(kind).itemsize
    raw = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.empty(0, np.uint8)
    return np.frombuffer(raw.tobytes(), kind), (bounds - bounds[0]) // size


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The groups of equal ``keys`` in rows that arrive sorted by them; one group is held at a time."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        change = np.zeros(batch.num_rows, bool)
        for key in keys:
            values = batch[key].to_numpy(zero_copy_only=False)
            change[1:] |= values[1:] != values[:-1]
        first = tuple(batch[key][0].as_py() for key in keys)
        starts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        if rest and first != last:
            yield pa.Table.from_batches(rest)
            rest = []
        for start, end in zip(starts[:-2], starts[1:-1], strict=True):
            yield pa.Table.from_batches([*rest, batch.slice(start, end - start)])
            rest = []
        rest.append(batch.slice(starts[-2]))
        last = tuple(batch[key][batch.num_rows - 1].as_py() for key in keys)
    if rest:
        yield pa.Table.from_batches(rest)
