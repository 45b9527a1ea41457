"""The array arithmetic that tasks run on each Arrow batch to apply and explain a sum of decision trees.

Written as SQL, three hundred trees would be thousands of nested CASE expressions, too large for the JVM to compile.
"""

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle

NONE = -1

# Tasks receive this module's code with their closure, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class Forest:
    """The nodes of all trees as parallel arrays. A leaf's `feature` and a root's `parent` are `NONE`."""

    feature: np.ndarray
    threshold: np.ndarray
    null_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    parent: np.ndarray
    cover: np.ndarray
    leaf_value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The sum of the leaves that each row reaches. Trees are added in order, so equal rows tie exactly."""
        goes_left = self.splitter(rows)

        def leaf_reached(node: int, root: int) -> np.ndarray:
            if self.feature[node] == NONE:
                return np.int16(node - root)
            left = leaf_reached(self.left[node], root)
            right = leaf_reached(self.right[node], root)
            return right + goes_left(node) * (left - right)

        total = np.zeros(len(rows))
        for root in np.flatnonzero(self.parent == NONE):
            total += self.leaf_value[root:].take(leaf_reached(root, root))
        return total

    def splitter(self, rows: np.ndarray) -> Callable[[int], np.ndarray]:
        """A function that tells, for a node, which rows go left. NaN goes where the node's `null_left` says."""
        columns = np.ascontiguousarray(rows.T)
        filled = {
            side: np.where(np.isnan(columns), -np.inf if side else np.inf, columns)
            for side in (False, True)
        }
        return (
            lambda node: filled[self.null_left[node]][self.feature[node]]
            <= self.threshold[node]
        )

    def paths(self) -> np.ndarray:
        """One row per leaf: the leaf, its parent and so on up to the root, padded with `NONE`."""
        steps = [np.flatnonzero(self.feature == NONE)]
        while (
            above := np.where(steps[-1] == NONE, NONE, self.parent[steps[-1]])
        ).max() != NONE or len(steps) == 1:
            steps.append(above)
        return np.stack(steps, axis=1)

    def expected_value(self) -> float:
        """The mean prediction over the training rows, to which all Shapley values are added."""
        roots = np.maximum.accumulate(
            np.where(self.parent == NONE, np.arange(len(self.parent)), 0)
        )
        return float(self.leaf_value @ (self.cover / self.cover[roots]))

    def table_cells(self) -> int:
        """How many numbers it takes to build the `ShapleyTables` of these trees."""
        leaves, path_length = self.paths().shape
        return leaves * (path_length - 1) * 2 ** (path_length - 1)

    def groups(self, max_cells: int) -> Iterator["Forest"]:
        """Runs of whole trees, halved until each has at most so many `table_cells` or is a single tree."""
        roots = np.flatnonzero(self.parent == NONE)
        if len(roots) == 1 or self.table_cells() <= max_cells:
            yield self
            return
        for start, end in pairwise([0, roots[len(roots) // 2], len(self.parent)]):
            part = {name: values[start:end] for name, values in vars(self).items()}
            for link in ("left", "right", "parent"):
                part[link] = np.where(part[link] == NONE, NONE, part[link] - start)
            yield from Forest(**part).groups(max_cells)


@dataclass(frozen=True)
class ShapleyTables:
    """Exact path-dependent Shapley values (Lundberg, Erion and Lee, arXiv:1802.03888) by table lookup.

    What a leaf credits to the features on its path depends only on which way a row goes at each node of that path.
    `credits[table_of[node], slot, turns]` holds it for the leaves directly below a node and for the feature in
    `features[table_of[node], slot]`. Bit j of `turns` is set if the row goes left j levels above the node.
    """

    forest: Forest
    table_of: dict[int, int]
    features: np.ndarray
    credits: np.ndarray

    @classmethod
    def build(cls, forest: Forest) -> "ShapleyTables":
        paths = forest.paths()
        below, splits = paths[:, :-1], paths[:, 1:]
        depth, is_split = splits.shape[1], splits != NONE
        values = forest.leaf_value[paths[:, 0]]

        # A feature that occurs twice on a path is one player, seated in the slot of its first occurrence.
        feature = np.where(is_split, forest.feature[splits], NONE)
        same = (feature[:, :, None] == feature[:, None, :]) & is_split[:, None, :]
        is_seated = is_split & (same.argmax(axis=2) == np.arange(depth))
        owns = same & is_seated[:, :, None]

        # The share of a leaf's weight that a player lets through when absent, and when present for each set of turns.
        absent = np.where(
            owns, (forest.cover[below] / forest.cover[splits])[:, None, :], 1.0
        ).prod(axis=2)[:, :, None]
        bits = 1 << np.arange(depth)
        wrong_turns = (
            np.arange(1 << depth)
            ^ ((forest.left[splits] == below) @ bits)[:, None, None]
        )
        gain = ((wrong_turns & (owns @ bits)[:, :, None]) == 0) - absent

        # A Shapley value is the mean marginal gain when the others are each present with probability t, over t in
        # 0..1 (Owen, 1972). That is a polynomial in t, which Gauss-Legendre quadrature integrates exactly.
        others = np.zeros_like(gain)
        for point, weight in zip(*np.polynomial.legendre.leggauss(depth // 2 + 1)):
            passing = absent + (point + 1) / 2 * gain
            others += weight / 2 * passing.prod(axis=1, keepdims=True) / passing

        nodes, first_leaf, table = np.unique(
            splits[:, 0], return_index=True, return_inverse=True
        )
        credits = np.zeros((len(nodes), depth, 1 << depth))
        np.add.at(credits, table, values[:, None, None] * gain * others)
        table_of = {node: number for number, node in enumerate(nodes.tolist())}
        return cls(
            forest, table_of, np.where(is_seated, feature, NONE)[first_leaf], credits
        )

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """One value per row and feature. With the forest's expected value, a row's values add up to its prediction."""
        forest = self.forest
        goes_left = self.forest.splitter(rows)
        totals = np.zeros(rows.shape[::-1])
        pending = [
            (root, np.uint16(0)) for root in np.flatnonzero(forest.parent == NONE)
        ]
        while pending:
            node, turns_above = pending.pop()
            if forest.feature[node] == NONE:
                continue
            turns = turns_above * 2 + goes_left(node)
            pending += (forest.left[node], turns), (forest.right[node], turns)
            if (table := self.table_of.get(node)) is not None:
                places = turns.astype(np.intp)
                for feature, credit in zip(
                    self.features[table].tolist(), self.credits[table]
                ):
                    if feature != NONE:
                        totals[feature] += credit.take(places)
        return totals.T


class TreeShapExplainer:
    """Adds up the Shapley values of groups of trees, so that a model of any size is explained in bounded memory.

    A task keeps the tables of the first `kept_groups` for its later batches, and builds the others again each time.
    """

    def __init__(self, groups: list[Forest], kept_groups: int):
        self.groups = groups
        self.kept_groups = kept_groups
        self._kept: dict[int, ShapleyTables] = {}

    def contributions(self, rows: np.ndarray) -> np.ndarray:
        """One value per row and feature."""
        return sum(
            self._tables(number).contributions(rows)
            for number in range(len(self.groups))
        )

    def _tables(self, number: int) -> ShapleyTables:
        tables = self._kept.get(number) or ShapleyTables.build(self.groups[number])
        if number < self.kept_groups:
            self._kept[number] = tables
        return tables
