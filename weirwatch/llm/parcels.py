"""Pack small values with the same shuffle key into one binary blob instead of separate rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack_by_key(
    keys: np.ndarray, *columns: np.ndarray
) -> tuple[pa.Array, list[pa.Array]]:
    """Return the key of each run of equal keys and, for each column, one binary blob per run."""
    if not len(keys):
        return pa.array([], pa.int64()), [pa.array([], pa.binary()) for _ in columns]
    run_starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    run_bounds = np.append(run_starts, len(keys))

    def pack_column(values: np.ndarray) -> pa.Array:
        offsets = pa.array(run_bounds * values.itemsize, pa.int32()).buffers()[1]
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
        return pa.Array.from_buffers(pa.binary(), len(run_starts), buffers)

    return pa.array(keys[run_starts].astype(np.int64)), [
        pack_column(values) for values in columns
    ]


def unpack_values(blobs: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Concatenate the blobs in order and decode them as one array of ``dtype``."""
    return np.frombuffer(b"".join(blobs.to_pylist()), dtype)
