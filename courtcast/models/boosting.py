"""Boosted trees for logistic loss, grown level by level from sums over all rows.

Rows lie in blocks of bin numbers. For each level of a tree, tasks add up the residuals of every node, column and
bin; the best splits follow from these sums, whose size doesn't depend on the number of rows. Each tree comes with the
validation loss up to it, so that no round is trained twice, whatever rule ends the training.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.session import shared_dir

BINS = 32
SAMPLED_ROWS = 10_000  # from which the borders of bins are taken, as in MLlib's trees; sums are over all rows
ROWS_PER_TASK = 50_000  # at least, as short tasks cost more than they save
CHECKPOINT_ROUNDS = 50
UNSPLIT = 255  # above every bin, so that all rows of the node go left


class Tree:
    """A full binary tree, root first and level by level; below an unsplit node, its left child repeats it."""

    def __init__(self, depth: int) -> None:
        inner = 2**depth - 1
        self.column = np.zeros(inner, int)
        self.last_left = np.full(inner, UNSPLIT)  # the highest bin that goes left
        self.gain = np.zeros(inner)
        self.stats = np.zeros((2 * inner + 1, 3))  # rows, sum and sum of squares of the residuals

    def values(self) -> np.ndarray:
        """Mean residual of each node."""
        return self.stats[:, 1] / np.maximum(self.stats[:, 0], 1)


def bin_borders(values: np.ndarray, bins: int = BINS) -> np.ndarray:
    """Borders halfway between neighbouring values: all of them, or those that give bins about equal shares."""
    distinct, counts = np.unique(values, return_counts=True)
    halfway, seen = (distinct[:-1] + distinct[1:]) / 2, np.cumsum(counts)
    if len(halfway) < bins:
        return halfway
    share = len(values) / bins
    borders: list[float] = []
    for border, before, after in zip(halfway, seen[:-1], seen[1:], strict=True):
        target = share * (len(borders) + 1)
        if abs(before - target) < abs(after - target):
            borders.append(border)
    return np.array(borders)


# Functions that run in tasks are made inside others: Spark then sends them whole, and executors need no copy of this package.


def _blocks(rows: DataFrame, borders: list[np.ndarray]) -> RDD:
    """(bins by column, labels as -1 or 1, margins, residuals, whether held out) for each batch of rows."""

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy().reshape(-1, len(borders))
            bins = np.empty((len(borders), len(values)), np.uint8)
            for column, border in enumerate(borders):
                bins[column] = np.searchsorted(border, values[:, column])
            signs = np.where(batch.column("label").to_numpy() > 0, 1, -1).astype(np.int8)
            held_out = batch.column("held_out").to_numpy(zero_copy_only=False)
            for held in (False, True):
                some = held_out == held
                if some.any():
                    cells = [[bins[:, some].tobytes()], [signs[some].tobytes()], [held]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in cells], ["bins", "signs", "held_out"])

    def block(row):
        signs = np.frombuffer(row.signs, np.int8)
        bins = np.frombuffer(row.bins, np.uint8).reshape(-1, len(signs))
        return bins, signs, np.zeros(len(signs)), signs.astype(float), row.held_out

    return rows.mapInArrow(binned, "bins BINARY, signs BINARY, held_out BOOLEAN").rdd.map(block)


def _make_nodes(tree: Tree, levels: int) -> Callable[[np.ndarray], np.ndarray]:
    column, last_left = tree.column, tree.last_left

    def nodes(bins: np.ndarray) -> np.ndarray:
        """The node that each row of a block reaches after so many levels."""
        cells, row = bins.ravel(), np.arange(bins.shape[1])
        node = np.zeros(len(row), int)
        for _ in range(levels):
            right = cells.take((column * len(row)).take(node) + row) > last_left.take(node)
            node = 2 * node + 1 + right
        return node

    return nodes


def _with_tree(blocks: RDD, tree: Tree, weight: float, depth: int) -> RDD:
    """The blocks with a tree added to their margins, and the residuals that it leaves."""
    nodes, values = _make_nodes(tree, depth), tree.values() * weight

    def add(block):
        bins, signs, margins, _, held_out = block
        margins = margins + values.take(nodes(bins))
        return bins, signs, margins, 4.0 * signs / (1.0 + np.exp(2.0 * signs * margins)), held_out

    return blocks.map(add)


def _sums(blocks: RDD, tree: Tree, level: int, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows, residuals and their squares by column, node of the level and bin; rows and log loss of held-out rows."""
    nodes, n_nodes, n_bins = _make_nodes(tree, level), 2**level, BINS

    def add_up(some):
        n_cells = n_nodes * n_bins
        sums, held = np.zeros((3, n_columns, n_cells)), np.zeros(2)
        for bins, signs, margins, residuals, held_out in some:
            if held_out:
                if n_nodes == 1:
                    held += len(signs), np.logaddexp(0.0, -2.0 * signs * margins).sum()
                continue
            first = (nodes(bins) - (n_nodes - 1)) * n_bins
            squares = residuals * residuals
            for column in range(n_columns):
                cell = first + bins[column]
                for total, weights in zip(sums, (None, residuals, squares), strict=True):
                    total[column] += np.bincount(cell, weights, n_cells)
        yield sums, held

    parts = blocks.mapPartitions(add_up).collect()
    sums, held = (sum(part[i] for part in parts) for i in (0, 1))
    return sums.reshape(3, n_columns, n_nodes, n_bins), held


def _variance(stats: np.ndarray) -> np.ndarray:
    n = np.maximum(stats[0], 1)
    return (stats[2] - stats[1] ** 2 / n) / n


def _split_level(tree: Tree, level: int, sums: np.ndarray) -> None:
    """Split each node of a level where the variance of residuals falls most, if it falls at all."""
    left = sums.cumsum(axis=3)
    whole, left = left[..., -1:], left[..., :-1]
    right, n = whole - left, np.maximum(whole[0], 1)
    gains = _variance(whole) - left[0] / n * _variance(left) - right[0] / n * _variance(right)
    gains = np.where((left[0] > 0) & (right[0] > 0), gains, -np.inf)
    for i in range(2**level):
        node = 2**level - 1 + i
        c, b = np.unravel_index(gains[:, i].argmax(), gains[:, i].shape)
        tree.stats[node] = tree.stats[2 * node + 1] = whole[:, 0, i, 0]
        if gains[c, i, b] > 0 and _variance(tree.stats[node]) > np.finfo(float).eps:
            tree.column[node], tree.last_left[node], tree.gain[node] = c, b, gains[c, i, b]
            tree.stats[2 * node + 1], tree.stats[2 * node + 2] = left[:, c, i, b], right[:, c, i, b]


class Boosting:
    """Boosted trees of ``train``, grown one by one, with the loss on ``val``.

    Both have a ``label`` (0 or 1) and a vector ``features``. The trees are those of MLlib's ``GBTClassifier``.
    """

    def __init__(self, train: DataFrame, val: DataFrame, settings: GBTClassifier) -> None:
        self.settings, self.trees = settings, []
        context = train.sparkSession.sparkContext
        shared_dir(train.sparkSession)
        flagged = train.withColumn("held_out", F.lit(False)).unionByName(val.withColumn("held_out", F.lit(True)))
        self.rows = flagged.select("label", vector_to_array("features").alias("features"), "held_out").cache()
        known = self.rows.where(~F.col("held_out")).select("features")
        n_all, n_train = self.rows.count(), known.count()
        if not n_train:
            raise ValueError("boosted trees need at least one row to learn from")
        self.n_val = n_all - n_train
        sampled = known if n_train <= SAMPLED_ROWS else known.sample(SAMPLED_ROWS / n_train, settings.getSeed())
        values = np.array([r.features for r in sampled.collect()])
        self.borders = [bin_borders(column, min(BINS, n_train)) for column in values.T]
        self.n_tasks = max(1, min(-(-n_all // ROWS_PER_TASK), context.defaultParallelism))

    def rounds(self) -> Iterator[float]:
        """Grow a tree and give the mean log loss on validation rows, again and again."""
        depth, n_columns = self.settings.getMaxDepth(), len(self.borders)
        blocks = _blocks(self.rows.repartition(self.n_tasks), self.borders).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            sums, _ = _sums(blocks, Tree(depth), 0, n_columns)
            while True:
                tree = Tree(depth)
                for level in range(depth):
                    _split_level(tree, level, sums if level == 0 else _sums(blocks, tree, level, n_columns)[0])
                before = blocks
                blocks = _with_tree(before, tree, self.settings.getStepSize() if self.trees else 1.0, depth)
                blocks.persist(StorageLevel.MEMORY_AND_DISK)
                self.trees.append(tree)
                if len(self.trees) % CHECKPOINT_ROUNDS == 0:
                    blocks.checkpoint()
                sums, (n_val, loss) = _sums(blocks, tree, 0, n_columns)
                before.unpersist()
                yield loss / n_val if n_val else float("nan")
        finally:
            blocks.unpersist()
            self.rows.unpersist()

    def model(self) -> GBTClassificationModel:
        """All trees grown so far as an MLlib model."""
        gateway, jvm = SparkContext._gateway, SparkContext._active_spark_context._jvm
        ml, calculator = jvm.org.apache.spark.ml, jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator

        def node(tree: Tree, values: np.ndarray, i: int):
            numbers = gateway.new_array(jvm.double, 3)
            for k in range(3):
                numbers[k] = float(tree.stats[i, k])
            about = calculator(numbers, int(tree.stats[i, 0]))
            value, spread = float(values[i]), float(_variance(tree.stats[i]))
            if i >= len(tree.column) or tree.last_left[i] == UNSPLIT:
                return ml.tree.LeafNode(value, spread, about)
            column = int(tree.column[i])
            split = ml.tree.ContinuousSplit(column, float(self.borders[column][tree.last_left[i]]))
            below = [node(tree, values, 2 * i + side) for side in (1, 2)]
            return ml.tree.InternalNode(value, spread, float(tree.gain[i]), *below, split, about)

        trees = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(self.trees))
        weights = gateway.new_array(jvm.double, len(self.trees))
        for i, tree in enumerate(self.trees):
            trees[i] = ml.regression.DecisionTreeRegressionModel(node(tree, tree.values(), 0), len(self.borders))
            weights[i] = self.settings.getStepSize() if i else 1.0
        java = self.settings._to_java()
        grown = ml.classification.GBTClassificationModel(java.uid(), trees, weights, len(self.borders))
        return GBTClassificationModel(java.copyValues(grown, ml.param.ParamMap.empty()))
