from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import functions as F

from courtcast.models import sequence_net
from courtcast.operators.sequences import CHANNELS, N_GAMES


def made_up_rows(spark, n, seed):
    """Random tensors; the mean of the first channel decides the winner more often than not."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, N_GAMES, len(CHANNELS)))
    x[:, :, 2:] = x[:, :1, 2:]
    wins = rng.random(n) < 1 / (1 + np.exp(-6 * x[:, :, 0].mean(axis=1)))
    return spark.createDataFrame([(int(won), t.tolist()) for won, t in zip(wins, x, strict=True)], "target INT, tensor ARRAY<ARRAY<DOUBLE>>")


def test_pauses_do_not_change_training(spark):
    """A validation table on which the loss falls all the time: the weights are those of training without it."""
    train = made_up_rows(spark, 400, 1).cache()
    paused, straight = (sequence_net.fit_sequence_net(train, val, max_iter=16) for val in (train, None))
    assert paused.model.weights.toArray() == pytest.approx(straight.model.weights.toArray(), abs=1e-6)


def test_loss_and_gradient(spark):
    """The loss is that of MLlib's network with the same weights, and its gradient that of small differences."""
    train = made_up_rows(spark, 60, 2)
    rows = sequence_net.flattened(train, sequence_net.fit_channel_medians(train)).select("features", F.col("target").cast("double").alias("label")).cache()
    model = MultilayerPerceptronClassifier(layers=sequence_net.LAYERS, maxIter=3, seed=5).fit(rows)
    blocks = sequence_net._blocks(rows.repartition(3)).map(lambda block: (block[0].astype(float), block[1])).cache()
    loss, w = sequence_net.log_loss_of(blocks, sequence_net.LAYERS), model.weights.toArray()
    value, gradient = loss(w)
    assert value == pytest.approx(-np.mean([np.log(r.probability[int(r.label)]) for r in model.transform(rows).collect()]), rel=1e-5)
    for i in (0, 40, 2405, 2440, 2950, len(w) - 1):
        step = np.eye(1, len(w), i)[0] * 1e-5
        assert gradient[i] == pytest.approx((loss(w + step)[0] - loss(w - step)[0]) / 2e-5, rel=1e-4, abs=1e-9)


def test_descent_finds_the_minimum():
    scales = np.array([1.0, 10.0, 100.0])
    found = list(sequence_net.descend(lambda x: (1 + scales @ (x - 1) ** 2, 2 * scales * (x - 1)), np.zeros(3)))
    assert found[-1] == pytest.approx(np.ones(3), abs=1e-3)
