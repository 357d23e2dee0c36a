"""A feed-forward win classifier on flattened recent-form tensors (MLlib).

This is a multilayer perceptron, not the convolution-and-attention network;
that network is scored by :mod:`courtcast.models.attention`. Tasks add up the loss and its gradient
over blocks of rows; one L-BFGS run, whose state doesn't depend on the number of rows, follows them down.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import MultilayerPerceptronClassificationModel, MultilayerPerceptronClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions import log_loss_term
from courtcast.operators.prep import exact_medians
from courtcast.operators.sequences import CHANNELS, N_GAMES

SEED = 42
LAYERS = [N_GAMES * len(CHANNELS), 32, 16, 2]
ROWS_PER_TASK = 10_000  # at least, as short tasks cost more than they save

Loss = Callable[[np.ndarray], tuple[float, np.ndarray]]


def fit_channel_medians(train: DataFrame) -> DataFrame:
    """Exact median of each channel that is constant over the steps, from one value per training row.

    Only these can be null: margin and points come from the games themselves.
    """
    constant = {name: i for i, name in enumerate(CHANNELS) if name not in ("pt_diff", "pts")}
    last = train.select(*[F.element_at("tensor", -1)[i].alias(name) for name, i in constant.items()])
    return exact_medians(last, list(constant))


def flattened(df: DataFrame, medians: DataFrame, col: str = "tensor") -> DataFrame:
    """Fill nulls with the channel medians and flatten steps oldest-first into a vector."""
    row = medians.agg(
        *[F.max(F.when(F.col("feature") == name, F.col("median"))).alias(f"_med{i}") for i, name in enumerate(CHANNELS)]
    )
    joined = df.crossJoin(F.broadcast(row))
    filled = F.transform(
        F.col(col),
        lambda step: F.array(*[F.coalesce(step[i], F.col(f"_med{i}")) for i in range(len(CHANNELS))]),
    )
    out = joined.withColumn("features", array_to_vector(F.flatten(filled)))
    return out.drop(*[f"_med{i}" for i in range(len(CHANNELS))])


@dataclass
class SequenceNetFit:
    medians: DataFrame
    model: MultilayerPerceptronClassificationModel

    def predict(self, df: DataFrame, keep: list[str], out: str = "p") -> DataFrame:
        scored = self.model.transform(flattened(df, self.medians))
        return scored.select(*keep, vector_to_array("probability")[1].alias(out))


def _network(
    data: DataFrame, seed: int = SEED, weights: np.ndarray | None = None
) -> MultilayerPerceptronClassificationModel:
    """An untrained network with the given weights, or with random ones."""
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", layers=LAYERS, maxIter=0, seed=seed)
    return (mlp if weights is None else mlp.setInitialWeights(Vectors.dense(weights))).fit(data)


# Functions that run in tasks are made inside others: Spark then sends them whole, and executors need no copy of this package.


def _blocks(data: DataFrame) -> RDD:
    """(inputs by row, labels) for each batch of rows; single precision halves what every pass has to read."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                inputs = batch.column("features").flatten().to_numpy().astype(np.float32)
                labels = batch.column("label").to_numpy()
                cells = [pa.array([inputs.tobytes()]), pa.array([labels.tobytes()])]
                yield pa.RecordBatch.from_arrays(cells, ["inputs", "labels"])

    def block(row):
        labels = np.frombuffer(row.labels)
        return np.frombuffer(row.inputs, np.float32).reshape(len(labels), -1), labels.astype(int)

    arrays = data.select(vector_to_array("features").alias("features"), "label")
    return arrays.mapInArrow(packed, "inputs BINARY, labels BINARY").rdd.map(block)


def log_loss_of(blocks: RDD, layers: list[int]) -> Loss:
    """The mean log loss over all rows, and its gradient, as a function of the network's weights."""
    sizes = list(zip(layers[:-1], layers[1:], strict=True))

    def add_up(some, weights):
        borders = np.cumsum([(n_in + 1) * n_out for n_in, n_out in sizes])[:-1]
        n, loss, gradient = 0, 0.0, np.zeros(len(weights))
        for inputs, labels in some:
            parts = np.split(weights.astype(inputs.dtype), borders)
            matrices = [part.reshape(-1, n_out) for part, (_, n_out) in zip(parts, sizes, strict=True)]  # last row: bias
            values, rows = [inputs], np.arange(len(labels))
            with np.errstate(over="ignore"):  # an infinite power gives the right limit, 0
                for matrix in matrices[:-1]:
                    values.append(1 / (1 + np.exp(-(values[-1] @ matrix[:-1] + matrix[-1]))))
            out = values[-1] @ matrices[-1][:-1] + matrices[-1][-1]
            out -= out.max(axis=1, keepdims=True)
            out -= np.log(np.exp(out).sum(axis=1, keepdims=True))
            n, loss = n + len(labels), loss - out[rows, labels].sum(dtype=float)
            error, parts = np.exp(out), []
            error[rows, labels] -= 1
            for i in range(len(matrices) - 1, -1, -1):
                parts += [error.sum(axis=0), (values[i].T @ error).ravel()]
                if i:
                    error = error @ matrices[i][:-1].T * values[i] * (1 - values[i])
            gradient += np.concatenate(parts[::-1])
        yield n, loss, gradient

    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        parts = blocks.mapPartitions(lambda some: add_up(some, weights)).collect()
        n, total, gradient = (sum(part[i] for part in parts) for i in range(3))
        return total / max(n, 1), gradient / max(n, 1)

    return loss


def _step(loss: Loss, x: np.ndarray, value: float, slope: float, way: np.ndarray, size: float):
    """A point along ``way`` where the loss has fallen enough and falls less steeply (the weak Wolfe conditions)."""
    low, high = 0.0, np.inf
    for _ in range(30):
        there = x + size * way
        new_value, gradient = loss(there)
        if not new_value <= value + 1e-4 * size * slope:
            high = size
        elif gradient @ way < 0.9 * slope:
            low = size
        else:
            return there, new_value, gradient
        size = (low + high) / 2 if high < np.inf else 2 * low
    return None


def descend(loss: Loss, x: np.ndarray, memory: int = 10, tolerance: float = 1e-6) -> Iterator[np.ndarray]:
    """The weights after each L-BFGS iteration, until ten of them hardly lower the loss."""
    value, gradient = loss(x)
    changes: deque = deque(maxlen=memory)
    values = deque([value], maxlen=11)
    while np.linalg.norm(gradient) > 1e-8:
        way, shares = -gradient, []
        for dx, dg in reversed(changes):
            shares.append(dx @ way / (dx @ dg))
            way = way - shares[-1] * dg
        if changes:
            dx, dg = changes[-1]
            way = way * (dx @ dg) / (dg @ dg)
        for (dx, dg), share in zip(changes, reversed(shares), strict=True):
            way = way + (share - dg @ way / (dx @ dg)) * dx
        found = _step(loss, x, value, gradient @ way, way, 1.0 if changes else 1 / np.linalg.norm(gradient))
        if found is None:
            return
        changes.append((found[0] - x, found[2] - gradient))
        x, value, gradient = found
        values.append(value)
        yield x
        if len(values) == values.maxlen and values[0] - value <= tolerance * abs(value):
            return


def fit_sequence_net(
    train: DataFrame,
    val: DataFrame | None = None,
    max_iter: int = 256,
    patience: int = 2,
    seed: int = SEED,
) -> SequenceNetFit:
    """Train the network; with ``val`` rows, stop early on validation log loss.

    Training pauses after 4, 8, 16, ... iterations and keeps the weights with the lowest
    validation log loss, stopping after ``patience`` pauses without improvement. It goes on
    from each pause as if there had been none.
    """
    medians = fit_channel_medians(train)
    data = flattened(train, medians).select("features", F.col("target").cast("double").alias("label"))
    n_tasks = max(1, min(-(-train.count() // ROWS_PER_TASK), train.sparkSession.sparkContext.defaultParallelism))
    some = data.limit(1).cache()
    model = _network(some, seed)
    blocks = _blocks(data.repartition(n_tasks)).persist(StorageLevel.MEMORY_AND_DISK)
    weights = descend(log_loss_of(blocks, LAYERS), model.weights.toArray())
    try:
        if val is None or val.isEmpty():
            last = deque(islice(weights, max_iter), maxlen=1)
            return SequenceNetFit(medians, _network(some, seed, last[0]) if last else model)
        val_rows = flattened(val, medians).select("features", "target").cache()
        best_model, best_loss, misses, done, pause = model, float("inf"), 0, 0, 4
        while pause <= max_iter and misses < patience:
            last = deque(islice(weights, pause - done), maxlen=1)
            if not last and done:
                break
            model = _network(some, seed, last[0]) if last else model
            scored = model.transform(val_rows).select("target", vector_to_array("probability")[1].alias("p"))
            loss = scored.agg(F.avg(log_loss_term(F.col("target"), F.col("p")))).first()[0]
            if loss < best_loss:
                best_model, best_loss, misses = model, loss, 0
            else:
                misses += 1
            done, pause = pause, 2 * pause
        val_rows.unpersist()
        return SequenceNetFit(medians, best_model)
    finally:
        blocks.unpersist()
        some.unpersist()
