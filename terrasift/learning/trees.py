"""Decision trees over binned features, grown level by level from histograms aggregated by Spark.

Each feature value is encoded as a one-byte cell: ``2 * bin + label``. Histograms are indexed by statistic, label,
node, feature and bin. The first statistic is the row count; boosting adds a second, the sum of residuals.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from terrasift.learning.row_sets import RowsAboveFn

# Up to this depth, evaluating each node's split on all rows is faster than a per-row node lookup.
_COMPARED_LEVELS = 5
_LAST_CELL = 255
# Smaller gains are floating-point rounding error.
_MIN_GAIN = np.finfo(float).eps


class RoutingTable(NamedTuple):
    """Nodes in level order. Cells <= ``last_cell`` go to ``left``, others to ``left + 1``. Leaves point to themselves."""

    feature: np.ndarray
    last_cell: np.ndarray
    left: np.ndarray
    depth: int

    def sets_at(
        self, rows_above: RowsAboveFn, leaves: np.ndarray, row_set: np.ndarray
    ) -> list[np.ndarray]:
        """Return the subset of ``row_set`` routed to each of ``leaves``."""
        left_children = self.left.tolist()
        path_nodes = set(leaves.tolist())
        for node, left in reversed(list(enumerate(left_children))):
            if left != node and (left in path_nodes or left + 1 in path_nodes):
                path_nodes.add(node)
        rows_by_node = {0: row_set}
        for node in sorted(path_nodes):
            if (left := left_children[node]) != node:
                rows = rows_by_node.pop(node)
                rows_by_node[left + 1] = rows & rows_above(
                    self.feature.item(node), self.last_cell.item(node)
                )
                rows_by_node[left] = rows ^ rows_by_node[left + 1]
        return [rows_by_node[leaf] for leaf in leaves.tolist()]

    def rows_at(
        self, cells: np.ndarray, leaves: np.ndarray, row_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows in ``row_mask`` that reach one of ``leaves``, and each row's index into ``leaves``."""
        leaf_idx = np.full(len(self.left), -1)
        leaf_idx[leaves] = np.arange(len(leaves))
        is_on_path = leaf_idx >= 0
        right = self.left + (self.left != np.arange(len(leaf_idx)))
        for _ in range(_COMPARED_LEVELS, self.depth):
            is_on_path = is_on_path[self.left] | is_on_path[right]
        nodes = self._compare(cells)
        rows = np.flatnonzero(is_on_path.take(nodes) & row_mask)
        leaf_idx = leaf_idx.take(self._look_up(cells, rows, nodes.take(rows)))
        return (
            (rows[leaf_idx >= 0], leaf_idx[leaf_idx >= 0])
            if self.depth > _COMPARED_LEVELS
            else (rows, leaf_idx)
        )

    def _compare(self, cells: np.ndarray) -> np.ndarray:
        nodes = np.zeros(cells.shape[1], np.uint8)
        level = [0]
        for _ in range(min(self.depth, _COMPARED_LEVELS)):
            parents, level = level, []
            for parent in parents:
                if (left := self.left.item(parent)) != parent:
                    offsets = (
                        cells[self.feature.item(parent)] > self.last_cell.item(parent)
                    ).view(np.uint8)
                    offsets += left - parent
                    offsets *= (nodes == parent).view(np.uint8)
                    nodes += offsets
                    level += [left, left + 1]
        return nodes

    def _look_up(
        self, cells: np.ndarray, rows: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        feature_offsets = self.feature.astype(np.intp) * cells.shape[1]
        left = self.left.astype(np.intp)
        for _ in range(_COMPARED_LEVELS, self.depth):
            nodes = left.take(nodes) + (
                cells.take(feature_offsets.take(nodes) + rows)
                > self.last_cell.take(nodes)
            )
        return nodes


class SplitRule(NamedTuple):
    """MLlib's split criterion for the given ``impurity``, and the constraints that both children must satisfy."""

    impurity: str
    weights: tuple[float, float]
    max_depth: int
    min_rows: int
    min_weight_share: float
    min_gain: float

    def weighted(self, stats_by_label: np.ndarray) -> np.ndarray:
        return stats_by_label[0] * self.weights[0] + stats_by_label[1] * self.weights[1]

    def mean_residual(self, totals: np.ndarray) -> np.ndarray:
        weight = self.weighted(totals[0])
        return self.weighted(totals[1]) / np.where(weight > 0, weight, 1)

    def class_impurity(self, totals: np.ndarray) -> np.ndarray:
        weight = self.weighted(totals[0])
        positive_rate = totals[0, 1] * self.weights[1] / np.where(weight > 0, weight, 1)
        if self.impurity == "gini":
            return 2 * positive_rate * (1 - positive_rate)
        return -sum(
            p * np.log2(np.where(p > 0, p, 1))
            for p in (positive_rate, 1 - positive_rate)
        )

    def gains(
        self, left: np.ndarray, right: np.ndarray, root: np.ndarray
    ) -> np.ndarray:
        """Return the impurity decrease of each candidate split, or 0 where the split violates a constraint."""
        left_weight = self.weighted(left[0])
        right_weight = self.weighted(right[0])
        min_child_weight = np.minimum(left_weight, right_weight)
        left_frac = left_weight / np.where(
            min_child_weight > 0, left_weight + right_weight, 1
        )
        if self.impurity == "variance":
            gains = (
                left_frac
                * (1 - left_frac)
                * (self.mean_residual(left) - self.mean_residual(right)) ** 2
            )
        else:
            child_impurity = left_frac * self.class_impurity(left) + (
                1 - left_frac
            ) * self.class_impurity(right)
            gains = self.class_impurity(left[..., -1:]) - child_impurity
        has_min_rows = (
            np.minimum(left[0].sum(axis=0), right[0].sum(axis=0)) >= self.min_rows
        )
        has_min_weight = (min_child_weight > 0) & (
            min_child_weight >= self.min_weight_share * self.weighted(root[0])
        )
        return np.where(
            has_min_rows & has_min_weight & (gains >= self.min_gain), gains, 0
        )


class Tree(NamedTuple):
    """A decision tree. ``totals`` is indexed by statistic, label and node; ``open`` lists the splittable leaves."""

    routes: RoutingTable
    gains: np.ndarray
    totals: np.ndarray
    open: np.ndarray

    @classmethod
    def seedling(cls) -> Tree:
        root = np.zeros(1, np.int32)
        return cls(
            RoutingTable(root, np.full(1, _LAST_CELL, np.uint8), root, 0),
            np.zeros(1),
            np.zeros(0),
            root,
        )

    def top_levels(self, depth: int) -> Tree:
        """Return this fully grown tree truncated to ``depth``."""
        routes, n_nodes = self.routes, 1
        is_internal = routes.left != np.arange(len(routes.left))
        for _ in range(depth):
            n_nodes = 1 + 2 * np.count_nonzero(is_internal[:n_nodes])

        def prune(values: np.ndarray, leaf_values: np.ndarray | int) -> np.ndarray:
            return np.where(
                routes.left[:n_nodes] < n_nodes, values[:n_nodes], leaf_values
            ).astype(values.dtype)

        splits = (
            prune(routes.feature, 0),
            prune(routes.last_cell, _LAST_CELL),
            prune(routes.left, np.arange(n_nodes)),
        )
        routes = RoutingTable(*splits, min(routes.depth, depth))
        return Tree(routes, prune(self.gains, 0), self.totals[..., :n_nodes], self.open)

    def open_shares(self) -> np.ndarray:
        """Return the fraction of the tree's rows in each open leaf."""
        if not self.routes.depth:
            return np.ones(1)
        row_counts = self.totals[0].sum(axis=0)
        return row_counts[self.open] / row_counts[0]

    def split(
        self, histograms: np.ndarray, candidate_features: np.ndarray, rule: SplitRule
    ) -> Tree:
        """Split each open leaf at its best bin. ``histograms`` cover each leaf's ``candidate_features``."""
        routes, n_open = self.routes, len(self.open)
        left_stats = np.ascontiguousarray(histograms, float).cumsum(axis=-1)
        right_stats = left_stats[..., -1:] - left_stats
        totals = self.totals if routes.depth else left_stats[..., 0, -1]
        gains = rule.gains(left_stats, right_stats, totals[..., 0]).reshape(n_open, -1)
        to_split = np.flatnonzero(
            (gains.max(axis=1) > _MIN_GAIN) & (routes.depth < rule.max_depth)
        )
        feature_idx, last_bin = np.divmod(
            gains[to_split].argmax(axis=1), histograms.shape[-1]
        )
        child_stats = np.stack(
            [
                s[:, :, to_split, feature_idx, last_bin]
                for s in (left_stats, right_stats)
            ],
            axis=-1,
        )
        child_stats = child_stats.reshape(*child_stats.shape[:2], 2 * len(to_split))

        parents = self.open[to_split]
        children = np.arange(2 * len(to_split), dtype=np.int32) + len(self.gains)

        def add_children(
            values: np.ndarray,
            parent_values: np.ndarray,
            child_values: np.ndarray | int,
        ) -> np.ndarray:
            values = np.append(
                values, np.full(len(children), child_values, values.dtype)
            )
            values[parents] = parent_values
            return values

        routes = RoutingTable(
            add_children(routes.feature, candidate_features[to_split, feature_idx], 0),
            add_children(routes.last_cell, 2 * last_bin + 1, _LAST_CELL),
            add_children(routes.left, children[::2], children),
            routes.depth + 1,
        )
        is_open = (child_stats[0].all(axis=0) | (rule.impurity == "variance")) & (
            routes.depth < rule.max_depth
        )
        best_gains = add_children(self.gains, gains[to_split].max(axis=1), 0)
        return Tree(
            routes,
            best_gains,
            np.concatenate([totals, child_stats], axis=-1),
            children[is_open],
        )
