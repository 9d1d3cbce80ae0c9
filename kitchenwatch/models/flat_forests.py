"""Fitted regression forests flattened into arrays for vectorized batch scoring.

MLlib scores row by row. For every row and forest it unpacks the feature vector again and acquires
a lock shared by all tasks on the executor.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NODE = re.compile(r"(?:If \(feature (\d+) <=|Predict:) ([^)\s]+)")


class CategoricalSplitError(ValueError):
    """Raised when a tree has a categorical split, which cannot be expressed as a threshold."""


@dataclass(frozen=True)
class FlatForest:
    """The nodes of all trees in a forest, stored as flat arrays.

    Attributes:
        trees: Each tree's root index and depth.
        axes: The index of the feature that each node splits on.
        values: The threshold of a split, or the prediction of a leaf.
        children: Interleaved left and right child indices. For a leaf, both point to itself.
    """

    trees: list[tuple[int, int]]
    axes: np.ndarray
    values: np.ndarray
    children: np.ndarray

    @classmethod
    def of(cls, model: RandomForestRegressionModel) -> FlatForest:
        """Parse the model's debug string, which lists nodes depth-first at full precision."""
        debug_string = model.toDebugString
        if " in {" in debug_string:
            raise CategoricalSplitError(model.uid)
        depths = {}
        axes = []
        values = []
        children = []
        split_stack = []
        root = depth = 0
        for node, (axis, value) in enumerate(_NODE.findall(debug_string)):
            axes.append(int(axis or 0))
            values.append(float(value))
            children += (node + bool(axis), node)
            if axis:
                depth += 1
                split_stack.append((node, depth))
                continue
            depths[root] = max(depths.get(root, 0), depth)
            if split_stack:
                parent, depth = split_stack.pop()
                children[2 * parent + 1] = node + 1
            else:
                root, depth = node + 1, 0
        return cls(
            list(depths.items()), np.int32(axes), np.array(values), np.int32(children)
        )

    def predict(self, samples: np.ndarray) -> np.ndarray:
        """Return the mean tree prediction for each row of ``samples``."""
        offsets = np.arange(len(samples)) * samples.shape[1]
        total = np.zeros(len(samples))
        for root, depth in self.trees:
            nodes = np.full(len(samples), root)
            for _ in range(depth):
                is_right = samples.take(
                    offsets + self.axes.take(nodes)
                ) > self.values.take(nodes)
                nodes[:] = self.children.take(2 * nodes + is_right)
            total += self.values.take(nodes)
        return total / len(self.trees)


def add_predictions(
    votes: Column,
    models: Sequence[RandomForestRegressionModel],
    features: Sequence[str],
) -> Column:
    """Add each model's prediction to ``votes``, in order. Fails on null or NaN features."""
    forests = [FlatForest.of(model) for model in models]

    @arrow_udf("double")
    def sum_predictions(initial: pa.Array, *columns: pa.Array) -> pa.Array:
        samples = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in columns]
        )
        if np.isnan(samples).any():
            raise ValueError("a feature is null or NaN")
        return pa.array(
            sum((forest.predict(samples) for forest in forests), initial.to_numpy())
        )

    return sum_predictions(votes, *[col(name).cast("double") for name in features])
