"""Fitted random forest model: scoring, feature importance, and persistence to `forest_trees`."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from kerbside.models.blocks import Block
from kerbside.models.inference import Classifier, Outputs, to_list_array
from kerbside.models.scaler import Scaler
from kerbside.models.storage import read_model_table
from kerbside.models.training_set import TrainingSet
from kerbside.sources.tables import table_path

LEAF = -1
_TABLE = "forest_trees"
_PATHS_PER_BATCH = 1 << 15


class Trees(NamedTuple):
    """The nodes of all trees in level order, so the first `count` nodes are the roots.

    A row goes to node `left` if its `feature` is at most `threshold`, otherwise to `left + 1`.
    A leaf has an infinite threshold and is its own left child, so further steps are no-ops.
    """

    count: int
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray

    def descend(
        self, roots: np.ndarray, x: np.ndarray, row_indices: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf index per root and row of `x`, optionally limited to `row_indices`."""
        values = x.ravel()
        row_offsets = (
            np.arange(len(x)) if row_indices is None else row_indices
        ) * x.shape[1]
        node = np.repeat(roots[:, None], len(row_offsets), axis=1)
        for _ in range(self.depth):
            goes_right = values[row_offsets + self.feature[node]] > self.threshold[node]
            node = (self.left[node] + goes_right).astype(np.intp)
        return node

    def root_batches(self, n_rows: int) -> list[np.ndarray]:
        """Split the roots into batches whose paths for `n_rows` rows fit in the CPU cache."""
        batch_size = max(1, _PATHS_PER_BATCH // n_rows)
        return np.split(
            np.arange(self.count), range(batch_size, self.count, batch_size)
        )

    def splits_by_level(self) -> list[np.ndarray]:
        levels, nodes = [], np.arange(self.count)
        for _ in range(self.depth):
            levels.append(nodes[self.feature[nodes] != LEAF])
            nodes = (self.left[levels[-1], None] + (0, 1)).ravel()
        return levels

    def tree_of_nodes(self) -> np.ndarray:
        tree_ids = np.arange(len(self.feature))
        for splits in self.splits_by_level():
            tree_ids[self.left[splits]] = tree_ids[self.left[splits] + 1] = tree_ids[
                splits
            ]
        return tree_ids


@dataclass(frozen=True, eq=False)
class Forest(Classifier):
    """Random forest that averages per-tree class probabilities. Expects unscaled features."""

    features: tuple[str, ...]
    classes: tuple[int, ...]
    trees: Trees
    class_weights: np.ndarray

    def evaluate(self, x: np.ndarray) -> Outputs:
        probability_sum = np.zeros((len(x), len(self.classes)))
        for roots in self.trees.root_batches(len(x)):
            weights = self.class_weights.take(self.trees.descend(roots, x), axis=0)
            probability_sum += (weights / np.einsum("trc->tr", weights)[..., None]).sum(
                axis=0
            )
        return self._most_probable(probability_sum / self.trees.count)

    def importances(self) -> dict[str, float]:
        """Return each feature's Gini importance, normalised per tree and averaged over trees."""
        splits = np.flatnonzero(self.trees.feature != LEAF)
        left = self.trees.left[splits]
        gains = np.zeros((self.trees.count, len(self.features)))
        np.add.at(
            gains,
            (self.trees.tree_of_nodes()[splits], self.trees.feature[splits]),
            gini_gain(self.class_weights[left].T, self.class_weights[left + 1].T),
        )
        gains = gains[gains.any(axis=1)]
        importances = (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            1, len(gains)
        )
        return dict(zip(self.features, importances.tolist(), strict=True))

    def importances_on(self, data: TrainingSet) -> dict[str, float]:
        """Recompute the importances on `data` using the fitted trees and balanced class weights."""
        if not data.n_rows:
            return dict.fromkeys(self.features, 0.0)
        trees = self.trees
        shape = self.class_weights.shape

        def count_leaf_classes(block: Block) -> np.ndarray:
            counts = np.zeros(shape).ravel()
            class_indices = block["class_no"].astype(int)
            for roots in trees.root_batches(len(block)):
                flat_indices = trees.descend(roots, block.x) * shape[1] + class_indices
                np.add.at(
                    counts, flat_indices.ravel(), np.tile(block["n_rows"], len(roots))
                )
            return counts

        blocks = data.pack(data.cells, data.n_cells, grain=1024)
        counts = blocks.sum_blocks(count_leaf_classes).reshape(shape)
        for splits in reversed(trees.splits_by_level()):
            counts[splits] = counts[trees.left[splits]] + counts[trees.left[splits] + 1]
        return replace(self, class_weights=counts * data.class_weights).importances()

    def truncated(self, n_trees: int, max_depth: int) -> "Forest":
        """Return a forest of the first `n_trees` trees, pruned to `max_depth`."""
        _, _, feature, threshold, left = self.trees
        pruned, node_indices = _to_level_order(
            np.arange(n_trees), feature, threshold, left, left + 1, max_depth
        )
        return replace(
            self, trees=pruned, class_weights=self.class_weights[node_indices]
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        model_dir: str,
        features: Sequence[str],
        classes: Sequence[int],
    ) -> "Forest":
        table = read_model_table(spark, model_dir, _TABLE, "tree_id", compress=True)
        node_lists = table["nodes"].combine_chunks()
        sizes = node_lists.value_lengths().to_numpy()
        roots = sizes.cumsum() - sizes
        feature, threshold, left, right, weights = node_lists.flatten().flatten()
        left, right = (
            child.to_numpy() + np.repeat(roots, sizes) for child in (left, right)
        )
        feature = feature.to_numpy()
        threshold = threshold.to_numpy()
        trees, node_indices = _to_level_order(
            roots, feature, threshold, left, right, max_depth=sizes.max()
        )
        weights = weights.flatten().to_numpy().reshape(len(feature), len(classes))
        return cls(tuple(features), tuple(classes), trees, weights[node_indices])

    @classmethod
    def restore(
        cls, spark: SparkSession, model_dir: str, scaler: Scaler, classes: Sequence[int]
    ) -> "Forest":
        return cls.load(spark, model_dir, scaler.features, classes)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        tree_ids = self.trees.tree_of_nodes()
        order = tree_ids.argsort(kind="stable")
        offsets = np.searchsorted(tree_ids[order], np.arange(self.trees.count + 1))
        index_in_tree = order.argsort() - offsets[tree_ids]
        is_leaf = self.trees.feature[order] == LEAF
        left = index_in_tree[self.trees.left[order]]
        fields = {
            "feature_no": self.trees.feature[order].astype(np.int32),
            "threshold": np.where(is_leaf, 0.0, self.trees.threshold[order]),
            "left_node": np.where(is_leaf, LEAF, left).astype(np.int32),
            "right_node": np.where(is_leaf, LEAF, left + 1).astype(np.int32),
            "class_weights": to_list_array(self.class_weights[order]),
        }
        nodes = pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
        table = pa.table({"tree_id": np.arange(self.trees.count), "nodes": nodes})
        spark.createDataFrame(table).write.parquet(table_path(model_dir, _TABLE))


def gini_gain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a split's weighted Gini impurity decrease, given class weights along axis 0.

    Computed from the distance between the children's class proportions, so it is never negative.
    """
    left_total = left.sum(axis=0)
    right_total = right.sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        distance = ((left / left_total - right / right_total) ** 2).sum(axis=0)
        gain = distance * left_total * right_total / (left_total + right_total)
    # Equal proportions can differ by rounding error, and an empty child produces NaN.
    return np.where(distance > 1e-28, gain, 0.0)


def _to_level_order(
    roots: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    max_depth: int,
) -> tuple[Trees, np.ndarray]:
    """Return the nodes down to `max_depth` as level-order `Trees`, with their original indices."""
    levels = [roots]
    while (
        len(levels) <= max_depth
        and (splits := levels[-1][feature[levels[-1]] != LEAF]).size
    ):
        levels.append(np.stack([left[splits], right[splits]], axis=1).ravel())
    node_indices = np.concatenate(levels)
    is_split = feature[node_indices] != LEAF
    is_split[len(node_indices) - len(levels[-1]) :] = False
    first_child = len(roots) + 2 * (is_split.cumsum() - 1)
    trees = Trees(
        count=len(roots),
        depth=len(levels) - 1,
        feature=np.where(is_split, feature[node_indices], LEAF).astype(np.int32),
        threshold=np.where(is_split, threshold[node_indices], np.inf),
        left=np.where(is_split, first_child, np.arange(len(node_indices))).astype(
            np.int32
        ),
    )
    return trees, node_indices
