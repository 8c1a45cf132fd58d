"""Executor-side random forest routines. ``forest`` distributes the blocks, trees and nodes across tasks."""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from areastat.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Each (row, tree) pair gets a polynomial hash modulo this prime. The row is sampled once per threshold that its hash
# reaches, which gives Poisson bootstrap counts that do not depend on partitioning.
MODULUS = 2**31 - 1
POISSON_THRESHOLDS = tuple(
    int(MODULUS * sum(1 / math.factorial(k) for k in range(n + 1)) / math.e)
    for n in range(10)
)
# A relative difference in means below this is rounding error and does not justify a split.
MIN_SPLIT_CONTRAST = 1e-9

# The binary columns are packed arrays: a block's distinct feature vectors (patterns), the (pattern, forest) pairs to
# predict, the non-empty (pattern, group) cells, and the bootstrap row counts and sums per tree and cell.
SAMPLES_SCHEMA = "task int, block int, width int, patterns binary, asked binary, cells binary, rows binary, sums binary"
BLOCK_PREDICTIONS_SCHEMA = "block int, trees array<int>, total array<double>"

_POOLS_PER_BATCH = 100_000
_STEPS_PER_BATCH = 4
# Above this many bins in one level, use binary search instead of a lookup table.
_LOOKUP_BINS = 4_000_000
# Maximum number of value combinations when bundling features.
_BUNDLE_SIZE = 200
# Bundling is faster until a level's nodes have this many combinations per aggregated pool.
_COMBINATIONS_PER_POOL = 8
# Row counts are packed into the high 32 bits and pool counts into the low 32, so one pass sums both.
_ROW = 2**32


def sample_block(
    block: pa.Table, trees_by_task: Sequence[range]
) -> Iterator[pa.RecordBatch]:
    """Yield one ``SAMPLES_SCHEMA`` row per task from a block of training rows and patterns to predict."""
    train_rows = block.filter(block["target"].is_valid())
    query_rows = block.filter(block["position"].is_valid()).sort_by("position")
    patterns, pattern_idx = _unique_rows(
        _to_matrix(pa.concat_tables([train_rows, query_rows])["features"])
    )
    cells, cell_idx = _unique_rows(
        np.c_[pattern_idx[: len(train_rows)], train_rows["group"].to_numpy()].astype(
            np.int32
        )
    )
    queries = np.c_[
        pattern_idx[len(train_rows) :], query_rows["forest"].to_numpy()
    ].astype(np.int32)
    bootstrap = _Bootstrap(train_rows, cell_idx)
    for task, trees in enumerate(trees_by_task):
        counts, sums = map(np.stack, zip(*map(bootstrap.draw, trees), strict=True))
        arrays = {
            "patterns": patterns,
            "asked": queries,
            "cells": cells,
            "rows": counts,
            "sums": sums,
        }
        scalars = {
            "task": task,
            "block": block["block"][0].as_py(),
            "width": patterns.shape[1],
        }
        columns = {
            name: pa.array([value], pa.int32()) for name, value in scalars.items()
        }
        yield pa.record_batch(
            columns | {name: [values.tobytes()] for name, values in arrays.items()}
        )


def fit_predict_trees(
    samples: pa.Table, trees: int, train_mask: np.ndarray, min_rows: int
) -> pa.Table:
    """Fit one task's trees on its ``SAMPLES_SCHEMA`` rows and return ``BLOCK_PREDICTIONS_SCHEMA`` rows.

    ``train_mask`` marks the groups that each forest may train on.
    """
    samples = samples.sort_by("block")

    def unpack_column(name: str, dtype: type, *shape: int) -> list[np.ndarray]:
        return [
            np.frombuffer(value.as_buffer(), dtype).reshape(shape)
            for value in samples[name]
        ]

    patterns_by_block = unpack_column(
        "patterns", np.float64, -1, samples["width"][0].as_py()
    )
    patterns, pattern_idx = _unique_rows(np.concatenate(patterns_by_block))
    index_maps = np.split(
        pattern_idx, np.cumsum([len(block) for block in patterns_by_block])[:-1]
    )

    def unpack_pairs(name: str) -> np.ndarray:
        blocks = zip(index_maps, unpack_column(name, np.int32, -1, 2), strict=True)
        return np.hstack(
            [[index_map[pairs[:, 0]], pairs[:, 1]] for index_map, pairs in blocks]
        )

    (query_pattern, query_forest), (cell_pattern, cell_group) = unpack_pairs(
        "asked"
    ), unpack_pairs("cells")
    train_idx, pool_idx = np.unique(cell_pattern, return_inverse=True)
    pools = _FeaturePools(patterns[train_idx], min_rows)
    counts = unpack_column("rows", np.int32, trees, -1)
    sums = unpack_column("sums", np.complex128, trees, -1)
    tree_counts = np.zeros(len(query_pattern), np.int32)
    prediction_sums = np.zeros(len(query_pattern))
    cells_by_group = [
        np.flatnonzero(cell_group == group) for group in range(train_mask.shape[1])
    ]
    queries_by_forest = {
        forest: np.flatnonzero(query_forest == forest)
        for forest in np.unique(query_forest)
    }
    for tree_batch in np.array_split(
        np.arange(trees),
        min(trees, math.ceil(trees * len(patterns) / _POOLS_PER_BATCH)),
    ):
        batch_stats = [
            np.hstack([block[tree_batch] for block in blocks])
            for blocks in (counts, sums)
        ]
        flat_idx = np.arange(len(tree_batch))[:, None] * len(train_idx) + pool_idx
        group_stats = {
            group: [
                array.take(cell_idx, axis=1).ravel()
                for array in (flat_idx, *batch_stats)
            ]
            for group, cell_idx in enumerate(cells_by_group)
        }
        zero_totals = [
            np.zeros((len(tree_batch), len(train_idx)), stat.dtype)
            for stat in batch_stats
        ]
        for forest, totals in _iter_forest_training_sums(
            list(queries_by_forest), train_mask, group_stats, zero_totals
        ):
            if (has_rows := totals[0].any(axis=1)).any():
                query_idx = queries_by_forest[forest]
                prediction_sums[query_idx] += pools.predict(
                    totals[0][has_rows],
                    totals[1][has_rows],
                    patterns.take(query_pattern[query_idx], axis=0),
                )
                tree_counts[query_idx] += has_rows.sum()
    offsets = pa.array(
        np.cumsum([0, *map(len, unpack_column("asked", np.int32, -1, 2))]), pa.int32()
    )
    predictions = [
        pa.ListArray.from_arrays(offsets, values)
        for values in (tree_counts, prediction_sums)
    ]
    return pa.table([samples["block"], *predictions], ["block", "trees", "total"])


def fit_predict_subtree(node: pa.Table, min_rows: int) -> pa.Table:
    """Fit a subtree on a node's sampled rows and return its patterns with a ``trees`` count and predicted ``total``."""
    train_rows = node.filter(node["target"].is_valid())
    query_rows = node.filter(node["target"].is_null())
    prediction_sums = np.zeros(len(query_rows))
    tree_count = 0
    if len(train_rows) and len(query_rows):
        features, pool_idx = _unique_rows(_to_matrix(train_rows["features"]))
        counts, sums = _Bootstrap(train_rows, pool_idx).draw(node["tree"][0].as_py())
        prediction_sums = _FeaturePools(features, min_rows).predict(
            counts[None], sums[None], _to_matrix(query_rows["features"])
        )
        tree_count = 1
    predictions = query_rows.select(["forest", "features"]).append_column(
        "trees", [np.full(len(query_rows), tree_count)]
    )
    return predictions.append_column("total", [prediction_sums])


def _iter_forest_training_sums(
    forests: Sequence[int],
    train_mask: np.ndarray,
    group_stats: dict[int, list[np.ndarray]],
    base_totals: Sequence[np.ndarray],
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each forest with its per-pool row counts and sums.

    ``group_stats`` holds the indices, row counts and sums not yet added to ``base_totals``. Groups shared by several
    forests are added once for all of them. Nothing is ever subtracted, so a held-out group cannot leak into a forest
    even through rounding error.
    """
    is_shared = train_mask[forests].all(axis=0)
    totals = [total.copy() for total in base_totals]
    remaining = dict(group_stats)
    for group in group_stats:
        if is_shared[group]:
            flat_idx, *stats = remaining.pop(group)
            for total, stat in zip(totals, stats, strict=True):
                np.add.at(total.reshape(-1), flat_idx, stat)
    if len(forests) == 1:
        yield forests[0], totals
    elif forests:
        for half in (forests[: len(forests) // 2], forests[len(forests) // 2 :]):
            yield from _iter_forest_training_sums(half, train_mask, remaining, totals)


def _to_matrix(arrays: pa.ChunkedArray) -> np.ndarray:
    return arrays.combine_chunks().flatten().to_numpy().reshape(len(arrays), -1)


def _unique_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows and the inverse indices. Several times as fast as ``np.unique``."""
    order = np.lexsort(matrix.T[::-1])
    sorted_rows = matrix[order]
    is_first = np.ones(len(matrix), bool)
    inverse = np.empty(len(matrix), np.intp)
    is_first[1:] = (sorted_rows[1:] != sorted_rows[:-1]).any(axis=1)
    inverse[order] = is_first.cumsum() - 1
    return sorted_rows[is_first], inverse


def _take_flat(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return the values at the given flat indices. ``take`` is twice as fast in wrap mode."""
    return values.take(places, mode="wrap")


def _sum_by_index(places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sum ``values`` grouped by the indices in ``places``."""
    totals = np.zeros(size, values.dtype)
    np.add.at(totals, places, values)
    return totals


class _Bootstrap:
    """Bootstrap sampler for rows grouped into cells. Sums in hash coefficient (``dice``) order, not input order."""

    def __init__(self, rows: pa.Table, cell_idx: np.ndarray):
        hash_coefs = rows["dice"].combine_chunks().flatten().to_numpy().reshape(-1, 3).T
        order = np.lexsort(hash_coefs)
        self._dice = hash_coefs.take(order, axis=1)
        self._cell = cell_idx[order]
        self._cells = cell_idx.max(initial=-1) + 1
        self._weight, self._target = (
            rows[name].to_numpy()[order] for name in ("weight", "target")
        )

    def draw(self, tree: int) -> tuple[np.ndarray, np.ndarray]:
        """Draw a tree's bootstrap sample and return the distinct row count and sums per cell.

        Sums are complex numbers, so one pass adds both the weight (real) and the weighted target (imaginary).
        """
        a, b, c = self._dice
        hashes = a * (tree * tree % MODULUS) + b * tree + c
        # In numpy, division and comparison are several times as fast as modulo and search.
        hashes = (hashes - hashes // MODULUS * MODULUS).astype(np.int32)
        sample_counts = sum(
            (hashes >= threshold).view(np.int8) for threshold in POISSON_THRESHOLDS
        )
        sums = np.empty(len(hashes), np.complex128)
        sums.real = sample_counts * self._weight
        sums.imag = sums.real * self._target
        return _sum_by_index(
            self._cell, (sample_counts > 0).astype(np.int32), self._cells
        ), _sum_by_index(self._cell, sums, self._cells)


class _Histogram(NamedTuple):
    """Row counts and sums for the non-empty bins of a set of nodes, sorted by node and bin."""

    node: np.ndarray
    bin: np.ndarray
    rows: np.ndarray
    sums: np.ndarray

    def where(self, mask: np.ndarray) -> "_Histogram":
        indices = np.flatnonzero(mask)
        return self._make(_take_flat(field, indices) for field in self)


class _FeatureBundle(NamedTuple):
    """A group of features with ``size`` distinct value combinations, and each pool's ``combination`` index.

    ``members`` is an indicator matrix of the combinations in each of the ``bins``, or None for a single feature.
    """

    size: int
    combination: np.ndarray
    bins: np.ndarray
    members: np.ndarray | None


def _bundles(bins: np.ndarray) -> Iterator[_FeatureBundle]:
    """Bundle adjacent features, given a matrix of bin indices by feature and pool."""
    while len(bins):
        num_features, (_, first_idx, combination) = 1, np.unique(
            bins[0], return_index=True, return_inverse=True
        )
        for feature_bins in bins[1:]:
            _, *joint = np.unique(
                combination * (int(feature_bins.max()) + 1) + feature_bins,
                return_index=True,
                return_inverse=True,
            )
            if len(joint[0]) > _BUNDLE_SIZE:
                break
            num_features, (first_idx, combination) = num_features + 1, joint
        combination_bins = bins[:num_features, first_idx]
        bins = bins[num_features:]
        bundle_bins = np.unique(combination_bins)
        members = (
            (combination_bins == bundle_bins[:, None, None]).any(axis=1).astype(float)
            if num_features > 1
            else None
        )
        yield _FeatureBundle(
            len(first_idx),
            combination.astype(np.min_scalar_type(len(first_idx))),
            bundle_bins,
            members,
        )


class _FeaturePools:
    """Regression tree builder over pools, which are groups of rows with identical features.

    No split can divide a pool, so a tree needs only per-pool sums. Each distinct feature value has its own bin, so
    every threshold is considered.
    """

    def __init__(self, features: np.ndarray, min_rows: int):
        unique_values, ranks = zip(
            *(np.unique(column, return_inverse=True) for column in features.T),
            strict=True,
        )
        cardinalities = [len(values) for values in unique_values]
        self._values = np.concatenate(unique_values)
        self._feature = np.repeat(np.arange(len(cardinalities)), cardinalities)
        self._bins = (
            np.stack(ranks) + np.cumsum([0, *cardinalities[:-1]])[:, None]
        ).astype(np.min_scalar_type(sum(cardinalities)))
        # Stack ascending and descending bin indices, so either side of a split can be selected with a greater-than test.
        self._both_ways = np.vstack([self._bins, ~self._bins])
        self._bundles = list(
            _bundles(self._bins[np.argsort(cardinalities, kind="stable")])
        )
        self._min_rows = max(min_rows, 1) * _ROW

    def predict(
        self, counts: np.ndarray, sums: np.ndarray, patterns: np.ndarray
    ) -> np.ndarray:
        """Fit one tree per row of ``counts`` and ``sums``, and sum their predictions for each pattern."""
        feature, threshold, children, leaf_sums = self._grow(counts, sums)
        node, pattern_idx = np.divmod(
            np.arange(len(counts) * len(patterns)), len(patterns)
        )
        prediction_sums = np.zeros(len(patterns))
        while len(node):
            row_offset = pattern_idx * patterns.shape[1]
            for _ in range(_STEPS_PER_BATCH):
                node = _take_flat(
                    children,
                    2 * node
                    + (
                        _take_flat(patterns, row_offset + _take_flat(feature, node))
                        > _take_flat(threshold, node)
                    ),
                )
            is_leaf = _take_flat(children, 2 * node) == node
            node_sums = _take_flat(leaf_sums, node[is_leaf])
            np.add.at(
                prediction_sums, pattern_idx[is_leaf], node_sums.imag / node_sums.real
            )
            node = node[~is_leaf]
            pattern_idx = pattern_idx[~is_leaf]
        return prediction_sums

    def _grow(self, counts: np.ndarray, sums: np.ndarray) -> tuple:
        """Grow the trees and return each node's feature, threshold, children and leaf sums. A leaf is its own child.

        Nodes are numbered level by level. Within a level, the larger children come first, then their siblings.
        A node's pools share a slot. The larger child reuses it, so only the smaller child's pools are reassigned.
        """
        (num_trees, num_pools), sampled_idx = counts.shape, np.flatnonzero(counts > 0)
        slot, pool_idx = np.divmod(sampled_idx, num_pools)
        counts, sums = _take_flat(counts, sampled_idx).astype(
            np.int64
        ) * _ROW + 1, _take_flat(sums, sampled_idx)
        node_sizes = _sum_by_index(slot, counts, num_trees)
        no_split = np.iinfo(self._bins.dtype).max
        max_leaves = min(
            len(sampled_idx), num_trees + int((node_sizes // self._min_rows).sum())
        )
        feature = np.zeros(2 * max_leaves, np.intp)
        threshold = np.zeros(2 * max_leaves)
        node_to_slot = np.zeros(2 * max_leaves, np.intp)
        children = np.arange(4 * max_leaves).reshape(-1, 2) // 2
        leaf_sums = np.zeros(max_leaves, sums.dtype)
        (feature_offset, slot_to_pair), bin_threshold = np.zeros(
            (2, max_leaves), np.intp
        ), np.full(max_leaves, no_split, self._bins.dtype)
        all_bins = np.divmod(
            np.arange(num_trees * len(self._values)), len(self._values)
        )
        histogram = self._divisible(
            self._counted(*all_bins, slot, pool_idx, counts, sums), node_sizes
        )
        node_to_slot[:num_trees], num_slots, level_start = (
            np.arange(num_trees),
            num_trees,
            0,
        )
        while len(histogram.node):
            best_idx, left_rows = self._best_cuts(histogram, node_sizes)
            if not len(best_idx):
                break
            split_nodes = _take_flat(histogram.node, best_idx)
            split_bins = _take_flat(histogram.bin, best_idx)
            low = _take_flat(self._values, split_bins)
            high = _take_flat(self._values, _take_flat(histogram.bin, best_idx + 1))
            parent = level_start + split_nodes
            level_start = level_start + len(node_sizes)
            parent_rows = _take_flat(node_sizes, split_nodes)
            feature[parent] = _take_flat(self._feature, split_bins)
            threshold[parent] = np.where((low + high) / 2 < high, (low + high) / 2, low)
            left_smaller = 2 * (left_rows % _ROW) < parent_rows % _ROW
            pair_ids = np.arange(len(split_nodes))
            children[parent, 0] = (
                level_start + pair_ids + len(split_nodes) * left_smaller
            )
            children[parent, 1] = (
                level_start + pair_ids + len(split_nodes) * ~left_smaller
            )

            parent_slots = _take_flat(node_to_slot, parent)
            node_to_slot[level_start : level_start + 2 * len(split_nodes)] = (
                np.concatenate([parent_slots, num_slots + pair_ids])
            )
            feature_offset[parent_slots], slot_to_pair[parent_slots] = (
                _take_flat(feature, parent) + len(self._bins) * left_smaller
            ) * num_pools, pair_ids
            bin_threshold[parent_slots] = np.where(
                left_smaller, no_split - split_bins - 1, split_bins
            )
            if 2 * (parent_rows % _ROW).sum() < len(slot):
                in_leaf = _take_flat(bin_threshold, slot) == no_split
                finished_idx, active_idx = np.flatnonzero(in_leaf), np.flatnonzero(
                    ~in_leaf
                )
                np.add.at(
                    leaf_sums,
                    _take_flat(slot, finished_idx),
                    _take_flat(sums, finished_idx),
                )
                slot, pool_idx, counts, sums = (
                    _take_flat(array, active_idx)
                    for array in (slot, pool_idx, counts, sums)
                )
            moved_idx = np.flatnonzero(
                _take_flat(self._both_ways, _take_flat(feature_offset, slot) + pool_idx)
                > _take_flat(bin_threshold, slot)
            )
            moved_pair_ids = _take_flat(slot_to_pair, _take_flat(slot, moved_idx))
            slot[moved_idx], bin_threshold[parent_slots], num_slots = (
                num_slots + moved_pair_ids,
                no_split,
                num_slots + len(split_nodes),
            )

            # Histogram subtraction: aggregate only the child with fewer pools and derive its sibling from the parent.
            node_to_pair = np.full(len(node_sizes), -1)
            node_to_pair[split_nodes] = pair_ids
            entry_pair_ids = _take_flat(node_to_pair, histogram.node)
            parent_hist = histogram._replace(node=entry_pair_ids).where(
                entry_pair_ids >= 0
            )
            small_hist = self._counted(
                parent_hist.node,
                parent_hist.bin,
                moved_pair_ids,
                *(_take_flat(array, moved_idx) for array in (pool_idx, counts, sums)),
            )
            large_hist = parent_hist._replace(
                rows=parent_hist.rows - small_hist.rows,
                sums=parent_hist.sums - small_hist.sums,
            )
            small_rows = np.where(left_smaller, left_rows, parent_rows - left_rows)
            node_sizes = np.concatenate([parent_rows - small_rows, small_rows])
            child_fields = zip(
                large_hist,
                small_hist._replace(node=small_hist.node + len(split_nodes)),
                strict=True,
            )
            histogram = self._divisible(
                _Histogram(*map(np.concatenate, child_fields)), node_sizes
            )
        np.add.at(leaf_sums, slot, sums)
        return (
            feature,
            threshold,
            children,
            _take_flat(leaf_sums, node_to_slot[: level_start + len(node_sizes)]),
        )

    def _counted(
        self,
        owner: np.ndarray,
        bin_idx: np.ndarray,
        node: np.ndarray,
        pool_idx: np.ndarray,
        *stats: np.ndarray,
    ) -> _Histogram:
        """Aggregate pool row counts and sums (``stats``) for the given (``owner``, ``bin_idx``) node-bin pairs only."""
        num_combinations = (owner[-1] + 1) * sum(
            bundle.size for bundle in self._bundles
        )
        use_bundles = num_combinations <= min(
            _COMBINATIONS_PER_POOL * len(pool_idx), _LOOKUP_BINS
        )
        aggregate = self._by_bundle if use_bundles else self._by_feature
        return _Histogram(
            owner, bin_idx, *aggregate(owner, bin_idx, node, pool_idx, stats)
        )

    def _by_bundle(
        self,
        owner: np.ndarray,
        bin_idx: np.ndarray,
        node: np.ndarray,
        pool_idx: np.ndarray,
        stats: Sequence[np.ndarray],
    ) -> list[np.ndarray]:
        """Aggregate the pools in one pass per bundle, then roll up the combination totals to bin totals."""
        num_nodes = owner[-1] + 1
        totals = [
            np.empty((len(self._values), num_nodes), stat.dtype) for stat in stats
        ]
        for size, combination, bins, members in self._bundles:
            flat_idx = _take_flat(combination, pool_idx) * num_nodes + node
            for total, stat, component_dtype in zip(
                totals, stats, (np.int32, np.float64), strict=True
            ):
                joint_totals = (
                    _sum_by_index(flat_idx, stat, size * num_nodes)
                    .reshape(size, num_nodes)
                    .view(component_dtype)
                )
                total.view(component_dtype)[bins] = (
                    joint_totals if members is None else members @ joint_totals
                )
        return [_take_flat(total, bin_idx * num_nodes + owner) for total in totals]

    def _by_feature(
        self,
        owner: np.ndarray,
        bin_idx: np.ndarray,
        node: np.ndarray,
        pool_idx: np.ndarray,
        stats: Sequence[np.ndarray],
    ) -> list[np.ndarray]:
        """Aggregate the pools in one pass per feature, allocating totals for the requested bins only."""
        num_bins = len(self._values)
        requested_keys = owner * num_bins + bin_idx
        node_offset = node * num_bins
        lookup_size = (owner[-1] + 1) * num_bins
        if lookup_size <= _LOOKUP_BINS:
            lookup = np.full(lookup_size, len(requested_keys))
            lookup[requested_keys] = np.arange(len(requested_keys))
            find_indices = partial(_take_flat, lookup)
        else:

            def find_indices(keys: np.ndarray) -> np.ndarray:
                positions = np.searchsorted(requested_keys, keys)
                return np.where(
                    requested_keys.take(positions, mode="clip") == keys,
                    positions,
                    len(requested_keys),
                )

        totals = [np.zeros(len(requested_keys) + 1, stat.dtype) for stat in stats]
        for feature_bins in self._bins:
            indices = find_indices(node_offset + _take_flat(feature_bins, pool_idx))
            for total, stat in zip(totals, stats, strict=True):
                np.add.at(total, indices, stat)
        return [total[:-1] for total in totals]

    def _divisible(self, histogram: _Histogram, node_sizes: np.ndarray) -> _Histogram:
        """Drop empty bins, nodes too small to split, and features that are constant within a node."""
        limit = _take_flat(
            np.where(node_sizes >= 2 * self._min_rows, node_sizes, 0), histogram.node
        )
        return histogram.where((histogram.rows > 0) & (histogram.rows < limit))

    def _best_cuts(
        self, histogram: _Histogram, node_sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the histogram index of the last left bin and the left row count for each node's best split.

        Nodes with no positive gain are omitted. Ties go to the first feature and the lowest value.
        """
        is_run_start = _run_start_mask(histogram.node) | _run_start_mask(
            _take_flat(self._feature, histogram.bin)
        )
        run_starts = np.flatnonzero(is_run_start)
        run_idx = is_run_start.cumsum() - 1
        parent_rows = _take_flat(node_sizes, _take_flat(histogram.node, run_starts))
        parent_sums = _sum_by_index(run_idx, histogram.sums, len(run_starts))
        counts = histogram.rows.copy()
        sums = histogram.sums.copy()
        counts[run_starts[1:]] -= parent_rows[:-1]
        sums[run_starts[1:]] -= parent_sums[:-1]
        left_rows = counts.cumsum(dtype=counts.dtype)
        candidates = np.flatnonzero(
            np.minimum(left_rows, _take_flat(parent_rows, run_idx) - left_rows)
            >= self._min_rows
        )
        left_sums = _take_flat(sums.cumsum(), candidates)
        parent_sums = _take_flat(parent_sums, _take_flat(run_idx, candidates))
        candidate_nodes = _take_flat(histogram.node, candidates)
        right_sums = parent_sums - left_sums
        with np.errstate(divide="ignore", invalid="ignore"):
            mean_diff = (
                left_sums.imag / left_sums.real - right_sums.imag / right_sums.real
            )
            left_fraction = left_sums.real / parent_sums.real
            is_valid = np.isfinite(mean_diff) & (
                abs(mean_diff)
                > MIN_SPLIT_CONTRAST * abs(parent_sums.imag / parent_sums.real)
            )
            gain = np.where(
                is_valid, mean_diff**2 * left_fraction * (1 - left_fraction), 0
            ).astype(np.float32)
        max_gain = np.zeros(len(node_sizes), np.float32)
        np.maximum.at(max_gain, candidate_nodes, gain)
        max_gain_idx = np.flatnonzero(
            (gain > 0) & (gain == _take_flat(max_gain, candidate_nodes))
        )
        best_idx = _take_flat(
            candidates,
            max_gain_idx[_run_start_mask(_take_flat(candidate_nodes, max_gain_idx))],
        )
        return best_idx, _take_flat(left_rows, best_idx)


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start
