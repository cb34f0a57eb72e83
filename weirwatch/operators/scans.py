"""Prefix scan over sorted slices for ``mapInArrow``, which no built-in aggregate can express.

A partition is processed one Arrow batch at a time, with at most one slice in memory. The module is
pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle


def compose_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compose each run's updates into exclusive (``before``) and inclusive (``after``) prefixes.

    Each ``update`` is a 2D affine transform stored as a flattened 2x3 matrix, and ``starts_run``
    marks the first row of a run. The segmented scan doubles the prefix length on each pass.
    """
    carry = np.eye(3)
    for batch in filter(len, batches):
        is_run_start = batch["starts_run"].to_numpy(zero_copy_only=False)
        after = np.tile(np.eye(3), (len(batch), 1, 1))
        after[:, :2] = batch["update"].flatten().to_numpy().reshape(-1, 2, 3)
        index = np.arange(len(batch))
        index_in_run = index - np.maximum.accumulate(np.where(is_run_start, index, 0))
        if not is_run_start[0]:
            after[0] = after[0] @ carry
        for bit in range(int(index_in_run.max()).bit_length()):
            active_rows = np.flatnonzero(index_in_run >> bit)
            after[active_rows] = after[active_rows] @ after[active_rows - (1 << bit)]
        before = np.concatenate([carry[np.newaxis], after[:-1]])
        before[is_run_start] = np.eye(3)
        carry = after[-1]
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * 6
        for name, matrices in (("before", before), ("after", after)):
            batch = batch.append_column(
                name, pa.ListArray.from_arrays(offsets, matrices[:, :2].ravel())
            )
        yield batch.drop_columns(["update", "starts_run"])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
