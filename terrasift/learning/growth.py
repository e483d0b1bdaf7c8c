"""Level-wise training of tree ensembles on binned rows, with one Spark job per level for all active trees.

Tasks aggregate their cached blocks into histograms. Counts are integers and residuals are rounded to fixed point, so
all sums are exact: a model depends neither on the number of tasks nor on which other models are trained with it.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from functools import partial
from typing import NamedTuple

import numpy as np
from py4j.protocol import Py4JError
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.sql import SparkSession

from terrasift import filesystem
from terrasift.learning import working_copies
from terrasift.learning.binning import Block, by_row, batch_by_size
from terrasift.learning.row_sets import (
    bitset_to_mask,
    mask_to_bitset,
    bitset_to_indices,
    make_rows_above_fn,
)
from terrasift.learning.trees import SplitRule, Tree
from terrasift.learning.workers import settle_worker
from terrasift.learning.working_copies import WorkingCopy
from terrasift.session import tuned_for_many_jobs

# Launching a task costs more than aggregating a block, so use one task per core until tasks would exceed this size.
MAX_TASK_ROWS = 4_000_000
# Boosting does little work per row in each job, so smaller tasks are not worth the overhead.
MIN_TASK_ROWS = 200_000
# A forest task builds and sends one histogram per tree regardless of its size, so aim for at least this many rows.
MIN_FOREST_TASK_ROWS = 100_000
# Aggregate blocks in groups of about this many rows to amortize numpy call overhead.
GROUP_ROWS = 250_000
# Number of past boosting rounds sent with each job, so that a stale working copy can catch up.
ROUNDS_PER_UPDATE = 6
# Up to this many tasks, histograms are collected directly to the driver, which saves one stage per level.
MAX_DIRECT_RESULTS = 64

_ROWS, _FEATURES = range(2)
# Lookup table from 16 random bits to a row's bootstrap sample count: the quantiles of a Poisson(1) distribution.
_BOOTSTRAP_DRAWS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)
_BOOTSTRAP_WEIGHTS = _BOOTSTRAP_DRAWS.astype(float)
_FIRST_NONZERO_DRAW_INDEX = int(np.searchsorted(_BOOTSTRAP_DRAWS, 1))

# Up to this many open leaves, a forest tree tracks leaf membership with bitsets. Above it, rows are routed to leaves.
_MAX_LEAVES_AS_SETS = 128
# Leaves with more than this fraction of the rows are aggregated individually; smaller ones are batched.
_LARGE_FRACTION = 0.02
# Above this fraction, zero-weighting the other rows is faster than gathering the leaf's rows.
_DOMINANT_FRACTION = 0.6
# Approximate number of forest leaves whose histograms a task holds in memory at once.
_LEAVES_PER_BATCH = 16_384
# Up to this many splits, comparing all rows against each split is faster than looking up each row's split.
_MAX_COMPARED_CUTS = 32
# Sentinel used instead of a fit index to key the list of partitions that have no working copy.
_MISSING_COPY_KEY = -1


class GrowthConfig(NamedTuple):
    """Training settings for one fit. All random sampling is deterministic given ``seed`` and the tree index."""

    rule: SplitRule
    n_trees: int
    n_rows: int
    n_bins: int
    n_features: int
    n_tried: int
    seed: int
    bootstrap: bool = False
    subsample: float = 1.0
    learning_rate: float = 1.0

    def tried_features(self, tree_index: int, tree: Tree) -> np.ndarray:
        """Sample the candidate features for each open leaf."""
        sort_keys = self._random(_FEATURES, tree_index, tree.routes.depth).random(
            (len(tree.open), self.n_features)
        )
        return np.sort(sort_keys.argsort(axis=1)[:, : self.n_tried], axis=1)

    def row_draws(self, tree_index: int, block: Block) -> np.ndarray:
        """Return the number of times each row is sampled for a tree."""
        n_rows = block.cells.shape[1]
        if not self.bootstrap and self.subsample == 1:
            return np.ones(n_rows, np.uint8)
        if self.bootstrap:
            return _BOOTSTRAP_DRAWS.take(self.row_lots(tree_index, block))
        return (
            self._random(_ROWS, tree_index, *block.name).random(n_rows) < self.subsample
        ).view(np.uint8)

    def row_lots(self, tree_index: int, block: Block) -> np.ndarray:
        """Return ``row_draws`` as indices into ``_BOOTSTRAP_DRAWS``, so only the aggregated rows need a lookup."""
        if not self.bootstrap:
            return (
                self.row_draws(tree_index, block).astype(np.uint16)
                * _FIRST_NONZERO_DRAW_INDEX
            )
        n_rows = block.cells.shape[1]
        rng = self._random(_ROWS, tree_index, *block.name)
        return rng.bit_generator.random_raw(n_rows // 4 + 1).view(np.uint16)[:n_rows]

    def tree_weight(self, tree_index: int) -> float:
        return self.learning_rate if tree_index else 1.0

    def _random(self, *stream_key: int) -> np.random.Generator:
        return np.random.default_rng([self.seed % 2**64, *stream_key])


def grow_forest(
    spark: SparkSession, rows: RDD[Block], growth: GrowthConfig
) -> list[Tree]:
    """Train a random forest. Histograms are shuffled by tree and split on the executors; only trees are collected."""
    blocks = (
        _deal([rows], [growth], MIN_FOREST_TASK_ROWS)
        .values()
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    n_tasks = min(
        spark.sparkContext.defaultParallelism, blocks.getNumPartitions(), growth.n_trees
    )
    trees = dict.fromkeys(range(growth.n_trees), Tree.seedling())
    try:
        while active_trees := {
            tree_index: tree for tree_index, tree in trees.items() if len(tree.open)
        }:
            broadcast_trees = spark.sparkContext.broadcast(active_trees)
            # Each task emits one histogram per tree, so a map-side combine would only hold them all in memory.
            counts = blocks.mapPartitions(
                partial(_compute_forest_histograms, growth, broadcast_trees)
            ).partitionBy(n_tasks)
            totals = counts.reduceByKey(partial(np.add, dtype=float), n_tasks)
            trees.update(
                totals.map(
                    partial(_split_forest_tree, growth, broadcast_trees)
                ).collect()
            )
            broadcast_trees.destroy()
    finally:
        blocks.unpersist()
    return list(trees.values())


def boost(
    spark: SparkSession, rows: Sequence[RDD[Block]], growths: Sequence[GrowthConfig]
) -> list[list[Tree]]:
    """Train several boosted models, each on its own ``rows``. Each task returns one histogram per fit and level."""
    boosters = [_Booster(growth) for growth in growths]
    n_recent_steps = ROUNDS_PER_UPDATE * max(
        1, *(growth.rule.max_depth for growth in growths)
    )
    blocks = _deal(rows, growths, MIN_TASK_ROWS)
    run_id = working_copies.new_run_id()
    n_steps = 0
    with (
        tuned_for_many_jobs(spark),
        _colocated_placeholder_rdd(spark, blocks, run_id) as placeholder_rdd,
    ):
        while running := {
            fit: booster
            for fit, booster in enumerate(boosters)
            if not booster.is_finished
        }:
            n_steps += 1
            recent_history = _StepHistory.of(
                run_id, running, range(max(n_steps - n_recent_steps, 0), n_steps)
            )
            sums = _total(
                placeholder_rdd.mapPartitionsWithIndex(
                    partial(_compute_histograms_from_copy, recent_history)
                )
            )
            if missing := sums.pop(_MISSING_COPY_KEY, None):
                recompute = partial(
                    _compute_histograms_from_new_copy,
                    _StepHistory.of(run_id, running, range(n_steps)),
                    set(missing),
                )
                sums = _sum_histograms(
                    [
                        *sums.items(),
                        *_total(blocks.mapPartitionsWithIndex(recompute)).items(),
                    ]
                )
            for fit, booster in running.items():
                booster.split(sums[fit])
    return [booster.trees for booster in boosters]


class _BoostingStep(NamedTuple):
    """Row state changes to apply before computing the histograms for a level of tree ``number``.

    Each row stores its leaf as a slot. Each split in ``cuts`` holds a slot, a feature, the last cell of the left child,
    and whether the right child is the smaller one. The larger child keeps the slot; smaller children get new slots
    starting at ``first_slot``. If the step completes a tree, ``updates`` holds the margin increment for each slot.
    """

    number: int
    first_slot: int
    cuts: Sequence[tuple[int, int, int, int]]
    updates: Sequence[float] | None


class _Booster:
    """State of a running boosted fit. Only the smaller sibling is aggregated; the other uses histogram subtraction."""

    def __init__(self, growth: GrowthConfig):
        self.growth = growth
        self.trees: list[Tree] = []
        self.steps = [_BoostingStep(0, 1, [], [0.0])]
        self._plant()

    @property
    def is_finished(self) -> bool:
        return len(self.trees) >= self.growth.n_trees

    def split(self, sums: np.ndarray) -> None:
        """Grow the current tree by one level, given the output of ``_apply_steps`` summed over all rows."""
        tree = self._tree
        growth = self.growth
        tree_index = len(self.trees)
        histograms = _reshape_by_label(sums, growth.n_bins)
        if tree.routes.depth:
            sibling_histograms = np.concatenate(
                [histograms, self._of_parents - histograms], axis=2
            )
            histograms = sibling_histograms.take(
                np.append(self._counted, self._counted ^ 1).argsort(), axis=2
            )
        candidates = growth.tried_features(tree_index, tree)
        new_tree = tree.split(
            histograms[:, :, np.arange(len(candidates))[:, None], candidates],
            candidates,
            growth.rule,
        )

        routes = new_tree.routes
        first_slot = int(self._slots.max()) + 1
        is_split = routes.left[tree.open] != tree.open
        parents = tree.open[is_split]
        smaller_side = (
            new_tree.totals[0]
            .sum(axis=0)[len(self._slots) :]
            .reshape(-1, 2)
            .argmin(axis=1)
        )
        self._counted, slots = 2 * np.arange(len(parents)) + smaller_side, self._slots[
            parents
        ].repeat(2)
        slots[self._counted] = first_slot + np.arange(len(parents))
        self._slots = np.append(self._slots, slots)
        columns = (
            self._slots[parents],
            routes.feature[parents],
            routes.last_cell[parents],
            smaller_side,
        )
        splits = list(zip(*(column.tolist() for column in columns)))
        updates = None
        if len(new_tree.open):
            self._tree, self._of_parents = new_tree, histograms.compress(
                is_split, axis=2
            )
        else:
            leaves = np.flatnonzero(routes.left == np.arange(len(routes.left)))
            node_updates = growth.rule.mean_residual(
                new_tree.totals
            ) * growth.tree_weight(tree_index)
            updates = node_updates[leaves[self._slots[leaves].argsort()]].tolist()
            self.trees.append(new_tree)
            self._plant()
        self.steps.append(_BoostingStep(len(self.trees), first_slot, splits, updates))

    def _plant(self) -> None:
        self._tree, self._slots, self._of_parents, self._counted = (
            Tree.seedling(),
            np.zeros(1, int),
            None,
            None,
        )


class _StepHistory(NamedTuple):
    """The config of each running fit, together with its steps in ``span``."""

    run: str
    span: range
    fits: Mapping[int, tuple[GrowthConfig, Sequence[_BoostingStep]]]

    @classmethod
    def of(
        cls, run: str, boosters: Mapping[int, _Booster], span: range
    ) -> _StepHistory:
        return cls(
            run,
            span,
            {
                fit: (booster.growth, booster.steps[span.start :])
                for fit, booster in boosters.items()
            },
        )


class _SparseHistogram:
    """Serialization wrapper for boosting histograms. Pickles only non-empty cells and unpickles as a dense array."""

    def __init__(self, sums: np.ndarray):
        self._sums = sums

    def __reduce__(self) -> tuple:
        is_nonempty = self._sums[0].ravel() != 0
        return _densify_histogram, (
            self._sums.shape,
            mask_to_bitset(is_nonempty),
            self._sums.reshape(2, -1).compress(is_nonempty, axis=1),
        )


def _densify_histogram(
    shape: tuple[int, ...], used: np.ndarray, measures: np.ndarray
) -> np.ndarray:
    sums = np.zeros(shape)
    indices = bitset_to_indices(used, share=1)
    for measure_sums, values in zip(sums.reshape(2, -1), measures):
        measure_sums[indices] = values
    return sums


@contextmanager
def _colocated_placeholder_rdd(
    spark: SparkSession, blocks: RDD, run: str
) -> Iterator[RDD]:
    """Yield a small cached placeholder RDD whose tasks Spark schedules on the executors that hold ``blocks``.

    The blocks are checkpointed to shared storage. On exit, the checkpoint and the working copies of ``run`` are deleted.
    """
    blocks.persist(StorageLevel.DISK_ONLY).checkpoint()
    placeholder_rdd = blocks.mapPartitions(_emit_placeholder).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        yield placeholder_rdd
    finally:
        with suppress(Py4JError):
            if blocks.isCheckpointed():
                placeholder_rdd.foreach(lambda _: working_copies.discard(run))
        placeholder_rdd.unpersist()
        blocks.unpersist()
        if path := blocks.getCheckpointFile():
            fs, hadoop_path = filesystem.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def _emit_placeholder(blocks: Iterator) -> Iterator[bytes]:
    # Drain the iterator: Spark only reuses a Python worker that has consumed all its input.
    for _ in blocks:
        pass
    yield b""


def _deal(
    rows: Sequence[RDD[Block]], growths: Sequence[GrowthConfig], min_rows: int
) -> RDD[tuple[int, Block]]:
    """Repartition ``(fit index, block)`` pairs evenly across full waves of tasks, with few fits per partition."""
    sc = rows[0].context
    n_cores = sc.defaultParallelism
    n_rows = sum(growth.n_rows for growth in growths)
    partition_counts = [blocks.getNumPartitions() for blocks in rows]
    n_tasks = min(
        n_cores * math.ceil(n_rows / (n_cores * MAX_TASK_ROWS)),
        sum(partition_counts),
        math.ceil(n_rows / min_rows),
    )
    loads = np.repeat(
        [
            growth.n_rows * growth.n_features / count
            for growth, count in zip(growths, partition_counts)
        ],
        partition_counts,
    )
    task_ids = np.split(
        ((loads.cumsum() - loads / 2) / loads.sum() * n_tasks).astype(int),
        np.cumsum(partition_counts),
    )
    keyed_rdds = [
        blocks.map(partial(_key_block_by_task, fit, task_ids[fit].tolist()))
        for fit, blocks in enumerate(rows)
    ]
    return sc.union(keyed_rdds).partitionBy(n_tasks).values()


def _key_block_by_task(
    fit: int, tasks: Sequence[int], block: Block
) -> tuple[int, tuple[int, Block]]:
    return tasks[block.name[0]], (fit, block)


def _total(sums: RDD[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Sum the histograms from all tasks by fit. With many tasks, pre-aggregate on the executors first."""
    n_tasks = sums.getNumPartitions()
    if n_tasks > MAX_DIRECT_RESULTS:
        n_reducers = math.isqrt(n_tasks)
        keyed_rdd = sums.mapPartitionsWithIndex(
            lambda task_id, partials: (
                (task_id // n_reducers, pair) for pair in partials
            )
        )
        sums = (
            keyed_rdd.partitionBy(n_reducers)
            .values()
            .mapPartitions(lambda partials: _sum_histograms(partials).items())
        )
    return _sum_histograms(sums.collect())


def _sum_histograms(
    partials: Iterable[tuple[int, np.ndarray]],
) -> dict[int, np.ndarray]:
    totals = {}
    for key, histogram in partials:
        totals[key] = totals[key] + histogram if key in totals else histogram
    return totals


def _reshape_by_label(sums: np.ndarray, n_bins: int) -> np.ndarray:
    """Reshape ``sums`` from (measure, feature, leaf * cell) to the layout that ``Tree.split`` expects."""
    return np.ascontiguousarray(
        sums.reshape(*sums.shape[:2], -1, n_bins, 2).transpose(0, 4, 2, 1, 3)
    )


def _compute_forest_histograms(
    growth: GrowthConfig, trees: Broadcast, blocks: Iterator[Block]
) -> Iterator[tuple[int, np.ndarray]]:
    settle_worker()
    if not (groups := list(_group_blocks(blocks))):
        return
    for batch in batch_by_size(
        trees.value.items(), lambda item: len(item[1].open), _LEAVES_PER_BATCH
    ):
        candidates = {
            tree_index: growth.tried_features(tree_index, tree)
            for tree_index, tree in batch
        }
        partials = (
            pair
            for group in groups
            for pair in _compute_group_histograms(
                growth, trees.value, candidates, group
            )
        )
        for tree_index, counts in _sum_histograms(partials).items():
            yield tree_index, counts.astype(np.min_scalar_type(int(counts.max())))


def _compute_group_histograms(
    growth: GrowthConfig,
    trees: Mapping[int, Tree],
    candidates: Mapping[int, np.ndarray],
    blocks: Sequence[Block],
) -> Iterator[tuple[int, np.ndarray]]:
    """For each tree in ``candidates``, yield sampled row counts with shape (candidate feature, open leaf * cell)."""
    cells = np.concatenate([block.cells for block in blocks], axis=1)
    n_bins = growth.n_bins
    rows_above = make_rows_above_fn(cells)
    row_cells = by_row(cells)

    def build_leaf_histograms(
        leaf_bitset: np.ndarray,
        fraction: float,
        features: np.ndarray,
        draw_indices: np.ndarray,
    ) -> np.ndarray:
        if fraction > _DOMINANT_FRACTION:
            weights = _BOOTSTRAP_WEIGHTS.take(
                draw_indices * bitset_to_mask(leaf_bitset, len(draw_indices))
            )
            return _build_cell_histograms(
                [cells[feature] for feature in features], weights, n_bins
            )
        rows = bitset_to_indices(leaf_bitset, fraction)
        leaf_cells = row_cells.take(rows, axis=0)
        weights = _BOOTSTRAP_WEIGHTS.take(draw_indices.take(rows))
        return _build_cell_histograms(
            [leaf_cells[:, feature] for feature in features], weights, n_bins
        )

    for tree_index, features in candidates.items():
        tree, draw_indices = trees[tree_index], np.concatenate(
            [growth.row_lots(tree_index, block) for block in blocks]
        )
        is_sampled = draw_indices >= _FIRST_NONZERO_DRAW_INDEX
        counts = np.zeros((growth.n_tried, len(tree.open), 2 * n_bins))
        if len(tree.open) > _MAX_LEAVES_AS_SETS:
            rows, leaf_indices = tree.routes.rows_at(cells, tree.open, is_sampled)
        else:
            bitsets, fractions = (
                tree.routes.sets_at(rows_above, tree.open, mask_to_bitset(is_sampled)),
                tree.open_shares(),
            )
            for leaf in np.flatnonzero(fractions > _LARGE_FRACTION):
                counts[:, leaf] = build_leaf_histograms(
                    bitsets[leaf], fractions[leaf], features[leaf], draw_indices
                )
            small_leaves = np.flatnonzero(fractions <= _LARGE_FRACTION)
            bit_indices = bitset_to_indices(
                np.array([bitsets[leaf] for leaf in small_leaves], np.uint64).ravel()
            )
            leaf_indices = bit_indices // (64 * len(bitsets[0]))
            rows, leaf_indices = bit_indices - leaf_indices * (
                64 * len(bitsets[0])
            ), small_leaves.take(leaf_indices)
        counts = counts.reshape(growth.n_tried, -1)
        weights, cell_offsets = _BOOTSTRAP_WEIGHTS.take(
            draw_indices.take(rows)
        ), leaf_indices * (2 * n_bins)
        for histogram, feature_offsets in zip(counts, features.T * len(draw_indices)):
            histogram += np.bincount(
                cell_offsets + cells.take(feature_offsets.take(leaf_indices) + rows),
                weights,
                len(histogram),
            )
        yield tree_index, counts


def _split_forest_tree(
    growth: GrowthConfig, trees: Broadcast, counted: tuple[int, np.ndarray]
) -> tuple[int, Tree]:
    tree_index, counts = counted
    tree = trees.value[tree_index]
    return tree_index, tree.split(
        _reshape_by_label(counts[None], growth.n_bins),
        growth.tried_features(tree_index, tree),
        growth.rule,
    )


def _group_blocks(blocks: Iterable[Block]) -> Iterator[list[Block]]:
    return batch_by_size(blocks, lambda block: block.cells.shape[1], GROUP_ROWS)


def _compute_histograms_from_copy(
    history: _StepHistory, partition: int, tickets: Iterator[bytes]
) -> Iterator[tuple[int, _SparseHistogram | list]]:
    settle_worker()
    for _ in tickets:
        working_copy = WorkingCopy.take(history.run, partition, history.span)
        yield from (
            _compute_boosted_histograms(history, working_copy)
            if working_copy
            else [(_MISSING_COPY_KEY, [partition])]
        )


def _compute_histograms_from_new_copy(
    history: _StepHistory,
    missing: set[int],
    partition: int,
    blocks: Iterator[tuple[int, Block]],
) -> list[tuple[int, _SparseHistogram]]:
    settle_worker()
    blocks = list(blocks)
    if partition not in missing:
        return []
    records = (
        _init_row_state(fit, growth, group)
        for fit, (growth, _) in history.fits.items()
        for group in _group_blocks(
            block for block_fit, block in blocks if block_fit == fit
        )
    )
    return _compute_boosted_histograms(
        history, WorkingCopy.create(history.run, partition, records)
    )


def _compute_boosted_histograms(
    history: _StepHistory, working_copy: WorkingCopy
) -> list[tuple[int, _SparseHistogram]]:
    def apply_pending_steps(record: np.ndarray) -> tuple[int, np.ndarray]:
        growth, steps = history.fits[fit := int(record["fit"])]
        return fit, _apply_steps(
            record, growth, steps[working_copy.n_steps - history.span.start :]
        )

    sums = _sum_histograms(
        apply_pending_steps(record)
        for record in working_copy.records()
        if int(record["fit"]) in history.fits
    )
    working_copy.hand_on(history.span.stop)
    return [(fit, _SparseHistogram(fit_sums)) for fit, fit_sums in sums.items()]


def _init_row_state(
    fit: int, growth: GrowthConfig, blocks: Sequence[Block]
) -> np.ndarray:
    """Build the initial boosting state for the rows of ``blocks`` as a structured array."""
    cells = np.concatenate([block.cells for block in blocks], axis=1)
    fields = {
        "fit": np.array(fit),
        "blocks": np.array([(*block.name, block.cells.shape[1]) for block in blocks]),
        "root_counts": np.zeros((len(cells), 2 * growth.n_bins)),
        "margins": np.zeros(cells.shape[1]),
        "residuals": np.zeros(cells.shape[1]),
        "slots": np.zeros(
            cells.shape[1], np.min_scalar_type(2**growth.rule.max_depth - 1)
        ),
        "is_drawn": np.ones(cells.shape[1], bool),
        "cells": cells,
        "by_row": by_row(cells),
    }
    record_dtype = np.dtype(
        [(name, array.dtype, array.shape) for name, array in fields.items()], align=True
    )
    return np.array(tuple(fields.values()), record_dtype)


def _apply_steps(
    record: np.ndarray, growth: GrowthConfig, steps: Sequence[_BoostingStep]
) -> np.ndarray:
    """Apply ``steps`` in place. Return row counts and residual sums, each shaped (feature, aggregated leaf * cell)."""
    margins = record["margins"]
    slots = record["slots"]
    for step in steps:
        rows, split_indices = _apply_splits(record["cells"], slots, step)
        if step.updates:
            margins += np.take(step.updates, slots)
            slots[:] = 0
    if any(applied_step.updates for applied_step in steps):
        _start_tree(record, growth, step.number)
    if step.updates:
        return np.stack(
            [
                record["root_counts"],
                _build_cell_histograms(
                    record["cells"], record["residuals"], growth.n_bins
                ),
            ]
        )

    if growth.subsample < 1:
        is_sampled = record["is_drawn"].take(rows)
        rows = rows[is_sampled]
        split_indices = split_indices[is_sampled]
    # Pack the row count into the real part and the residual into the imaginary part to sum both in one pass.
    measures = np.ones(len(rows), complex)
    cell_offsets = split_indices * (2 * growth.n_bins)
    measures.imag = record["residuals"].take(rows)
    sums = np.zeros((growth.n_features, len(step.cuts) * 2 * growth.n_bins), complex)
    for histogram, cells in zip(sums, record["by_row"].take(rows, axis=0).T):
        np.add.at(histogram, cell_offsets + cells, measures)
    return np.stack([sums.real, sums.imag])


def _apply_splits(
    cells: np.ndarray, slots: np.ndarray, step: _BoostingStep
) -> tuple[np.ndarray, np.ndarray]:
    """Move the rows of each split's smaller child to a new slot. Return the moved rows and their split indices."""
    # Indexed by slot. Slots without a split keep their rows, since no cell exceeds 255, the maximum byte value.
    split_table = np.tile([0, 0, 255, 1], (step.first_slot, 1))
    for split_index, (slot, *split) in enumerate(step.cuts):
        split_table[slot] = split_index, *split
    split_indices, features, last_cells, smaller_sides = split_table.T
    if len(step.cuts) > _MAX_COMPARED_CUTS:
        should_move = (
            cells[features.take(slots), np.arange(len(slots))] > last_cells.take(slots)
        ) == smaller_sides.take(slots)
    else:
        should_move = np.zeros(len(slots), bool)
        for slot, feature, last_cell, is_right_smaller in step.cuts:
            should_move |= (slots == slot) & (
                cells[feature] > last_cell
                if is_right_smaller
                else cells[feature] <= last_cell
            )
    rows = np.flatnonzero(should_move)
    split_indices = split_indices.take(slots.take(rows))
    slots[rows] = (split_indices + step.first_slot).astype(slots.dtype)
    return rows, split_indices


def _start_tree(record: np.ndarray, growth: GrowthConfig, tree_index: int) -> None:
    """Set the residuals and row sample for a new tree.

    As in MLlib, the first tree fits the label as -1 or 1, and later trees fit the negative gradient of the log loss.
    """
    cells = record["cells"]
    residuals = signed_labels = (cells[0] & 1) * 2.0 - 1
    if tree_index:
        # Residuals are at most 4 in magnitude, so multiples of this unit sum exactly in a double's 53-bit significand.
        unit = 2.0 ** (growth.n_rows.bit_length() - 51)
        with np.errstate(over="ignore"):
            residuals = (
                np.rint(
                    4
                    / unit
                    * signed_labels
                    / (1 + np.exp(2 * signed_labels * record["margins"]))
                )
                * unit
            )
    if growth.subsample < 1:
        names = record["blocks"][:, :2].tolist()
        sizes = record["blocks"][:, 2]
        blocks = map(Block, names, np.split(cells, sizes.cumsum()[:-1], axis=1))
        record["is_drawn"] = np.concatenate(
            [growth.row_draws(tree_index, block) for block in blocks]
        )
        residuals = residuals * record["is_drawn"]
    if growth.subsample < 1 or not record["root_counts"].any():
        record["root_counts"] = _build_cell_histograms(
            cells, record["is_drawn"].astype(float), growth.n_bins
        )
    record["residuals"] = residuals


def _build_cell_histograms(
    feature_cells: Sequence[np.ndarray], weights: np.ndarray, n_bins: int
) -> np.ndarray:
    """Build one weighted histogram per feature. For large inputs, count two features at once in a joint histogram."""
    sums = np.empty((len(feature_cells), 2 * n_bins))
    n_paired = len(feature_cells) // 2 * 2 if len(weights) > 4 * n_bins**2 else 0
    for i in range(0, n_paired, 2):
        joint_cells = feature_cells[i].astype(np.uint16) * n_bins + (
            feature_cells[i + 1].astype(np.uint16) >> 1
        )
        joint_histogram = np.bincount(joint_cells, weights, 2 * n_bins**2).reshape(
            n_bins, 2, n_bins
        )
        sums[i], sums[i + 1] = (
            joint_histogram.sum(axis=2).ravel(),
            joint_histogram.sum(axis=0).T.ravel(),
        )
    for j in range(n_paired, len(feature_cells)):
        sums[j] = np.bincount(feature_cells[j], weights, 2 * n_bins)
    return sums
