from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.models import attention
from courtcast.plans import models


def test_each_league_has_its_own_network(spark):
    networks = {1: attention.seeded_weights(1), 2: attention.seeded_weights(2)}
    columns = ["LeagueID", *attention.WEIGHT_COLUMNS.values()]
    rows = [(i, *[w[k].ravel().tolist() for k in attention.WEIGHT_COLUMNS]) for i, w in networks.items()]
    weights = spark.createDataFrame(rows, columns)
    x = np.random.default_rng(4).normal(size=(6, 15, 5))
    tensors = spark.createDataFrame([(i, i % 3 + 1, t.tolist()) for i, t in enumerate(x)], "id int, league_id long, tensor array<array<double>>")
    found = {r.id: r.p for r in attention.score_by_league(tensors, weights, ["id"]).collect()}
    for i, t in enumerate(x):
        league = i % 3 + 1
        assert found[i] == (pytest.approx(attention.forward(t[None], networks[league])[0]) if league in networks else None)


def test_trained_networks_beat_a_coin(spark, sf001):
    scored = models.attention_scores(spark, sf001)
    loss = F.avg(-F.log(F.when(F.col("target") == 1, F.col("p")).otherwise(1 - F.col("p"))))
    found = scored.agg(F.count("*").alias("n"), F.count("p").alias("scored"), loss.alias("loss")).first()
    assert found.n == found.scored > 0 and found.loss < 0.6
