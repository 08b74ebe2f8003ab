"""Vectorized batch inference for a fitted random forest.

Spark's model re-sums a leaf's class counts for every row and tree, which dominates the cost of scoring. This module
normalizes the counts once per leaf and finds a row's leaves in all trees at once, with one lookup per feature.
The votes have the same values and are summed in the same order, so the predictions match Spark's.
"""

import sys
from functools import reduce
from operator import iadd, iand
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Pickle the scoring code by value so executors don't need this module installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Small enough for a batch's leaves and votes to fit in the CPU cache.
_BATCH_SIZE = 256
_WORD_BITS = 64


class BitvectorForest(NamedTuple):
    """A forest encoded as bitvectors with one bit per leaf, padded so that no two trees share a word.

    ``cuts`` holds each feature's split thresholds across all trees. For each bin between thresholds, ``reachable``
    holds a bitmask of the leaves that a value in that bin can reach. ANDing a row's masks yields one leaf per tree.
    """

    cuts: list[np.ndarray]
    reachable: list[np.ndarray]
    shares: np.ndarray

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each row of ``features`` reaches in each tree."""
        masks = (
            bin_masks[cuts.searchsorted(values)]
            for cuts, bin_masks, values in zip(self.cuts, self.reachable, features.T)
        )
        leaf_mask = reduce(iand, masks)
        word_indices = np.flatnonzero(leaf_mask != 0)
        _, bit_lengths = np.frexp(leaf_mask.take(word_indices).astype(np.float32))
        return (
            word_indices % leaf_mask.shape[1] * _WORD_BITS + bit_lengths - 1
        ).reshape(len(features), -1)

    def winners(self, features: np.ndarray) -> np.ndarray:
        """Return the class with the most votes for each row of ``features``. Ties go to the lowest class index."""
        return reduce(
            iadd,
            (self.shares.take(leaves, axis=0) for leaves in self.leaves(features).T),
        ).argmax(axis=1)


def _compute_node_bounds(
    roots: np.ndarray, children: np.ndarray, feature: np.ndarray, threshold: np.ndarray
) -> np.ndarray:
    """Compute, per node and feature, the ``(lower, upper]`` interval of values that can reach the node."""
    bounds = np.tile([-np.inf, np.inf], (len(feature), feature.max() + 1, 1))
    level = roots
    while len(level := level[children[level, 0] >= 0]):
        (left, right), split_feature = children[level].T, feature[level]
        bounds[left] = bounds[right] = bounds[level]
        bounds[left, split_feature, 1] = np.minimum(
            bounds[level, split_feature, 1], threshold[level]
        )
        bounds[right, split_feature, 0] = np.maximum(
            bounds[level, split_feature, 0], threshold[level]
        )
        level = children[level].ravel()
    return bounds


def read_forest(spark: SparkSession, path: str) -> BitvectorForest:
    """Load a saved ``RandomForestClassificationModel`` with continuous features as a ``BitvectorForest``."""
    nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID",
        "nodeData.id",
        "nodeData.leftChild",
        "nodeData.rightChild",
        "greatest(nodeData.split.featureIndex, 0) AS feature",
        "coalesce(get(nodeData.split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "nodeData.impurityStats",
    )
    nodes = nodes_df.toArrow().sort_by([("treeID", "ascending"), ("id", "ascending")])
    tree_id, node_id, left, right, feature, threshold = (
        column.to_numpy() for column in nodes.columns[:-1]
    )
    node_indices = np.arange(len(nodes))
    is_leaf = left < 0
    children = np.stack(
        [
            np.where(is_leaf, -1, node_indices - node_id + child)
            for child in (left, right)
        ],
        axis=1,
    )
    bounds = _compute_node_bounds(
        node_indices[node_id == 0], children, feature, threshold
    )

    # Pad each tree to a word boundary. Padding bits don't correspond to any leaf.
    leaves_by_tree = np.split(
        node_indices[is_leaf], np.flatnonzero(np.diff(tree_id[is_leaf])) + 1
    )
    leaves = np.concatenate(
        [
            np.pad(tree_leaves, (0, -len(tree_leaves) % _WORD_BITS), constant_values=-1)
            for tree_leaves in leaves_by_tree
        ]
    )
    cuts = [
        np.unique(threshold[~is_leaf & (feature == feature_index)])
        for feature_index in range(bounds.shape[1])
    ]

    def build_leaf_masks(feature_index: int) -> np.ndarray:
        bin_edges, (lower, upper) = (
            np.append(cuts[feature_index], np.inf)[:, None],
            bounds[leaves, feature_index].T,
        )
        bits = np.packbits(
            (leaves >= 0) & (lower < bin_edges) & (bin_edges <= upper),
            axis=1,
            bitorder="little",
        )
        return np.ascontiguousarray(bits).view("<u8")

    class_counts = _to_matrix(nodes["impurityStats"].combine_chunks())[leaves]
    class_probabilities = class_counts / np.maximum(
        class_counts.sum(axis=1, keepdims=True), 1
    )
    return BitvectorForest(
        cuts,
        [build_leaf_masks(feature_index) for feature_index in range(len(cuts))],
        class_probabilities,
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def predict_class(
    spark: SparkSession, model: BitvectorForest, features: Column
) -> Column:
    """Return the predicted class index for an array column of numeric features."""
    broadcast_model = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("int")
    def soft_vote(rows: pa.Array) -> pa.Array:
        forest = BitvectorForest(*broadcast_model.value)
        predictions = np.empty(len(rows), np.int32)
        for start in range(0, len(rows), _BATCH_SIZE):
            predictions[start : start + _BATCH_SIZE] = forest.winners(
                _to_matrix(rows.slice(start, _BATCH_SIZE))
            )
        return pa.array(predictions)

    # Mark the UDF nondeterministic so a filter on its result doesn't evaluate it twice per row.
    return soft_vote.asNondeterministic()(features.cast("array<double>"))
