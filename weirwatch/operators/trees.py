"""Train a regression forest on a long history, one level of all trees per Spark job.

MLlib stores every row's bootstrap count for every tree (a kilobyte per row) and traverses each tree
once per row. Here the counts are derived from the row's hash instead of being stored. Rows are
sorted by *cell*, the combination of their feature bins. No split can divide a cell, so its rows are
aggregated per tree and traverse it together. Each row is still sampled independently for each tree.

The module is pickled by value, so executors need NumPy and PyArrow but not this package.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# A task holds a histogram for every node of a level, so memory use doubles with each level.
MAX_DEPTH = 8

# As in MLlib, bin edges are the quantiles of a sample of this size.
EDGE_SAMPLE_ROWS = 10_000

_ROWS_PER_DRAW = 512
_CELLS_PER_CHUNK = 4096
_SPLIT = (
    "tree long, node long, feature long, bin long, gain double, "
    "left_count double, left_sum double, right_count double, right_sum double"
)


@dataclass(frozen=True)
class BinGrid:
    """Bin edges for each feature. A value equal to an edge falls in the lower bin."""

    edges: list[np.ndarray]

    @classmethod
    def of(cls, sample: pa.Table, max_bins: int) -> BinGrid:
        """Fit up to ``max_bins`` quantile bins per feature, with edges midway between values."""
        edges = []
        for column in _features(sample):
            values, counts = np.unique(column, return_counts=True)
            edge_indices = np.arange(len(values) - 1)
            if len(values) > max_bins:
                quantile_ranks = np.arange(1, max_bins) * len(column) / max_bins
                midranks = (counts.cumsum() - counts / 2)[1:-1]
                edge_indices = np.unique(
                    np.searchsorted(midranks, quantile_ranks, side="right")
                )
            edges.append(values[edge_indices] / 2 + values[edge_indices + 1] / 2)
        return cls(edges)

    @property
    def shape(self) -> tuple[int, ...]:
        """The number of bins per feature."""
        return tuple(len(edges) + 1 for edges in self.edges)

    def cells(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return each row's cell ID, the flattened index of its feature bins."""
        bin_indices = tuple(map(np.searchsorted, self.edges, _features(rows)))
        return np.ravel_multi_index(bin_indices, self.shape)


def _features(rows: pa.Table | pa.RecordBatch) -> list[np.ndarray]:
    return [column.to_numpy() for column in rows.drop_columns(["key", "label"]).columns]


def _cell_sort_keys(cells: np.ndarray, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Return sort keys that salt the cell ID with the row key, so a skewed cell can span tasks."""
    return cells + rows["key"].to_numpy() % 65_536 / 65_536


def bin_and_partition(
    df: DataFrame, max_bins: int, tasks: int
) -> tuple[DataFrame, BinGrid]:
    """Replace the features with their ``cell`` ID and range-partition the rows evenly by cell.

    ``df`` must contain only a 64-bit hash ``key``, the ``label`` and finite features. Partitioning
    depends only on the data, so the summation order is the same on any cluster.
    """
    sample = df.orderBy("key").limit(EDGE_SAMPLE_ROWS).toArrow()
    grid = BinGrid.of(sample, max_bins)
    bounds = np.quantile(
        _cell_sort_keys(grid.cells(sample), sample), np.arange(1, tasks) / tasks
    )

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = grid.cells(batch)
            partition_ids = np.searchsorted(
                bounds, _cell_sort_keys(cells, batch)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    "task": partition_ids,
                    "cell": cells,
                    "key": batch["key"],
                    "label": batch["label"],
                }
            )

    binned_df = df.mapInArrow(
        assign_partitions, "task int, cell long, key long, label double"
    )
    partitioned_df = binned_df.repartitionById(tasks, "task").drop("task")
    return partitioned_df.sortWithinPartitions("cell", "key"), grid


def grow_trees(
    cells: DataFrame,
    grid: BinGrid,
    trees: int,
    depth: int,
    features_per_split: int,
    seed: int,
) -> list[dict[int, dict]]:
    """Train the forest and return each tree's splits, keyed by node ID.

    The root is 1, and node n has children 2n and 2n + 1. A split sends the bins of ``feature`` up
    to and including ``bin`` to the left, and records the bootstrap-weighted row count and label sum
    on each side. A node whose split has zero ``gain`` is a leaf.
    """
    rng = np.random.default_rng(seed % 2**64)
    shuffled_features = rng.random((trees, 1 << depth, len(grid.shape))).argsort(axis=2)
    candidates = shuffled_features[:, :, :features_per_split]
    # Until a node is split, all its rows go left.
    split_features = np.zeros((trees, 1 << depth), int)
    split_bins = np.full_like(split_features, max(grid.shape))
    forest = [{} for _ in range(trees)]
    for level_index in range(depth):
        level = _TreeLevel(grid, level_index, candidates, split_features, split_bins)
        histograms_df = cells.mapInArrow(
            partial(_build_histograms, level), "tree long, histogram binary"
        )
        splits_df = histograms_df.groupBy("tree").applyInArrow(
            lambda rows: _find_best_splits(level, rows), _SPLIT
        )
        for split in splits_df.toArrow().to_pylist():
            tree, node = split["tree"], split["node"]
            if node == 1 or forest[tree].get(node // 2, {}).get("gain"):
                forest[tree][node] = split
                if split["gain"]:
                    split_features[tree, node], split_bins[tree, node] = (
                        split["feature"],
                        split["bin"],
                    )
    return forest


@dataclass(frozen=True)
class _TreeLevel:
    """The level being split, with candidate features and existing splits by tree and node."""

    grid: BinGrid
    number: int
    candidates: np.ndarray
    features: np.ndarray
    last_bins: np.ndarray

    @property
    def shape(self) -> tuple[int, int, int, int]:
        """The shape of one tree's histogram: (count or sum, candidate feature, node, bin)."""
        return 2, self.candidates.shape[2], 1 << self.number, max(self.grid.shape)


def _poisson_quantiles() -> np.ndarray:
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(16)])
    return np.searchsorted(cdf, (np.arange(65_536) + 0.5) / 65_536).astype(np.uint8)


_POISSON_QUANTILES = _poisson_quantiles()


def bootstrap_counts(keys: np.ndarray, trees: int) -> np.ndarray:
    """Return Poisson(1) bootstrap counts per row and tree, from SplitMix64 seeded by row key."""
    steps = np.arange(1, math.ceil(trees / 4) + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = keys.astype(np.uint64)[:, None] + steps
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        state ^= state >> np.uint64(shift)
        state *= np.uint64(multiplier)
    state ^= state >> np.uint64(31)
    return _POISSON_QUANTILES.take(state.view(np.uint16)[:, :trees])


def _iter_cell_stats(
    batches: Iterator[pa.RecordBatch], trees: int
) -> Iterator[list[np.ndarray]]:
    """Yield chunks of cell IDs with their bootstrap-weighted counts and label sums per tree."""
    buffer, buffered_cells = [], 0
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_DRAW):
            rows = batch.slice(offset, _ROWS_PER_DRAW)
            cells, keys, labels = (
                rows[name].to_numpy() for name in ("cell", "key", "label")
            )
            cell_starts = np.flatnonzero(np.diff(cells, prepend=-1))
            weights = bootstrap_counts(keys, trees).astype(float)
            counts = np.add.reduceat(weights, cell_starts)
            weights *= labels[:, None]
            buffer.append(
                (cells[cell_starts], counts, np.add.reduceat(weights, cell_starts))
            )
            buffered_cells += len(cell_starts)
            if buffered_cells >= _CELLS_PER_CHUNK:
                yield [np.concatenate(column) for column in zip(*buffer)]
                buffer, buffered_cells = [], 0
    if buffer:
        yield [np.concatenate(column) for column in zip(*buffer)]


def _build_histograms(
    level: _TreeLevel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build each tree's partial histogram from one partition."""
    num_trees, (_, _, num_nodes, num_bins) = len(level.features), level.shape
    totals = np.zeros((num_trees, *level.shape[:2], num_nodes * num_bins))
    for cells, counts, sums in _iter_cell_stats(batches, num_trees):
        bins = np.stack(np.unravel_index(cells, level.grid.shape), axis=1)
        offsets = np.arange(len(cells)) * bins.shape[1]
        for tree, tree_stats in enumerate(zip(counts.T.copy(), sums.T.copy())):
            node = np.ones(len(cells), int)
            for _ in range(level.number):
                feature_bins = bins.take(offsets + level.features[tree].take(node))
                node = 2 * node + (feature_bins > level.last_bins[tree].take(node))
            for candidate, features in enumerate(level.candidates[tree].T):
                indices = (node - num_nodes) * num_bins + bins.take(
                    offsets + features.take(node)
                )
                for stat, weights in enumerate(tree_stats):
                    totals[tree, stat, candidate] += np.bincount(
                        indices, weights, num_nodes * num_bins
                    )
    histograms = [histogram.tobytes() for histogram in totals]
    yield pa.record_batch({"tree": np.arange(num_trees), "histogram": histograms})


def _find_best_splits(level: _TreeLevel, partials: pa.Table) -> pa.Table:
    """Find the split with the largest variance reduction for each node in one tree's level."""
    _, _, num_nodes, num_bins = level.shape
    # Sort first so the floating-point sum does not depend on arrival order.
    histogram = sum(map(np.frombuffer, sorted(partials["histogram"].to_pylist())))
    left = histogram.reshape(level.shape).cumsum(axis=3)
    stats = (
        np.concatenate([left, left[..., -1:] - left])
        .swapaxes(1, 2)
        .reshape(4, num_nodes, -1)
    )
    left_count, left_sum, right_count, right_sum = stats
    mean_diff = left_sum / left_count.clip(1) - right_sum / right_count.clip(1)
    gains = (
        left_count * right_count * (mean_diff / (left_count + right_count).clip(1)) ** 2
    )
    tree = partials["tree"][0].as_py()
    node_idx = np.arange(num_nodes)
    best_idx = gains.argmax(axis=1)
    return pa.table(
        {
            "tree": np.full(num_nodes, tree),
            "node": num_nodes + node_idx,
            "feature": level.candidates[
                tree, num_nodes + node_idx, best_idx // num_bins
            ],
            "bin": best_idx % num_bins,
            "gain": gains[node_idx, best_idx],
        }
        | dict(
            zip(
                ("left_count", "left_sum", "right_count", "right_sum"),
                stats[:, node_idx, best_idx],
            )
        )
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
