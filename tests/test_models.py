from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.models import attention
from courtcast.models.tabular import fit_logistic, patience_stop
from courtcast.operators.profiles import DIFF_COLUMNS

LN2 = math.log(2.0)


def test_patience_rule():
    losses = [5, 4, 3, 3.5, 3.2, 3.1, 3.3]
    assert patience_stop(losses, 3) == (6, 3)
    assert patience_stop([3, 2, 1], 2) is None
    # A tie is not an improvement.
    assert patience_stop([1, 1, 1], 2) == (3, 1)


def test_logistic_matches_newton_solution(spark):
    """Small made-up table: MLlib's fit equals a direct Newton solve of the same objective."""
    rng = np.random.default_rng(7)
    n, c = 400, 1.0
    x = rng.normal(size=(n, len(DIFF_COLUMNS)))
    true_w = rng.normal(size=len(DIFF_COLUMNS))
    y = (rng.uniform(size=n) < 1 / (1 + np.exp(-(x @ true_w * 0.5 + 0.3)))).astype(int)
    rows = [(f"g{i}", int(y[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, ["game_id", "target", *DIFF_COLUMNS])
    fit = fit_logistic(df, c=c)
    # Newton on standardised features: sum log loss + ||w||^2 / (2C), intercept unpenalised.
    mu, sd = x.mean(axis=0), x.std(axis=0)
    z = np.hstack([(x - mu) / sd, np.ones((n, 1))])
    beta = np.zeros(z.shape[1])
    penalty = np.eye(z.shape[1]) / c
    penalty[-1, -1] = 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ beta))
        grad = z.T @ (p - y) + penalty @ beta
        hess = z.T @ (z * (p * (1 - p))[:, None]) + penalty
        beta -= np.linalg.solve(hess, grad)
    expected = 1 / (1 + np.exp(-z @ beta))
    got = {r.game_id: r.p for r in fit.predict(df, ["game_id"]).collect()}
    worst = max(abs(got[f"g{i}"] - expected[i]) for i in range(n))
    assert worst < 1e-4


def _loop_forward(t, w):
    """Plain-loop forward pass of the attention network for one 15 x 5 tensor."""
    steps, ch = len(t), len(t[0])
    f = w["conv_kernel"].shape[2]
    h = []
    for s in range(steps):
        row = []
        for o in range(f):
            acc = w["conv_bias"][o]
            for k in range(3):
                src = s + k - 1
                if 0 <= src < steps:
                    for c in range(ch):
                        acc += t[src][c] * w["conv_kernel"][k][c][o]
            row.append(max(acc, 0.0))
        h.append(row)
    heads, kd = w["query_kernel"].shape[1], w["query_kernel"].shape[2]

    def proj(kern, bias, s, hd):
        return [bias[hd][j] + sum(h[s][d] * kern[d][hd][j] for d in range(f)) for j in range(kd)]

    att = [[w["output_bias"][o] for o in range(f)] for _ in range(steps)]
    for hd in range(heads):
        q = [proj(w["query_kernel"], w["query_bias"], s, hd) for s in range(steps)]
        k = [proj(w["key_kernel"], w["key_bias"], s, hd) for s in range(steps)]
        v = [proj(w["value_kernel"], w["value_bias"], s, hd) for s in range(steps)]
        for s in range(steps):
            sc = [sum(q[s][j] * k[u][j] for j in range(kd)) / math.sqrt(kd) for u in range(steps)]
            m = max(sc)
            e = [math.exp(a - m) for a in sc]
            tot = sum(e)
            mix = [sum(e[u] / tot * v[u][j] for u in range(steps)) for j in range(kd)]
            for o in range(f):
                att[s][o] += sum(mix[j] * w["output_kernel"][hd][j][o] for j in range(kd))
    pooled = [0.0] * f
    for s in range(steps):
        y = [h[s][o] + att[s][o] for o in range(f)]
        mean = sum(y) / f
        var = sum((a - mean) ** 2 for a in y) / f
        for o in range(f):
            pooled[o] += ((y[o] - mean) / math.sqrt(var + 1e-6) * w["norm_gamma"][o] + w["norm_beta"][o]) / steps
    dense = [
        max(w["dense_bias"][j] + sum(pooled[o] * w["dense_kernel"][o][j] for o in range(f)), 0.0)
        for j in range(len(w["dense_bias"]))
    ]
    logit = w["out_bias"][0] + sum(dense[j] * w["out_kernel"][j][0] for j in range(len(dense)))
    return 1 / (1 + math.exp(-logit))


def test_attention_batch_scoring_matches_loop(spark):
    w = attention.seeded_weights(3)
    w["conv_bias"] = np.linspace(-0.1, 0.1, 32)
    w["norm_beta"] = np.linspace(-0.2, 0.2, 32)
    rng = np.random.default_rng(1)
    tensors = [rng.normal(size=(15, 5)).tolist() for _ in range(4)]
    tensors[1][3][2] = None
    df = spark.createDataFrame([(i, t) for i, t in enumerate(tensors)], "id INT, tensor ARRAY<ARRAY<DOUBLE>>")
    scorer = attention.attention_scorer(w, batch_size=3)
    got = {r.id: r.p for r in df.select("id", scorer(attention.flat_tensor(F.col("tensor"))).alias("p")).collect()}
    for i, t in enumerate(tensors):
        filled = [[0.0 if v is None else v for v in step] for step in t]
        assert got[i] == pytest.approx(_loop_forward(filled, w), abs=1e-12)
        assert got[i] == pytest.approx(attention.forward(np.array([filled]), w)[0], abs=1e-12)


def test_model_comparison_quality(spark, sf001):
    from courtcast.plans import models

    rows = {r.model: r for r in models.model_comparison(spark, sf001).collect()}
    assert set(rows) == {"logistic_regression", "random_forest", "boosted_trees", "sequence_network"}
    for r in rows.values():
        assert r.log_loss < LN2, r
        assert 0.0 <= r.accuracy <= 1.0
    assert rows["logistic_regression"].n_rows == rows["random_forest"].n_rows == rows["boosted_trees"].n_rows
    assert rows["sequence_network"].n_rows <= rows["logistic_regression"].n_rows


def test_tournament_forecast_laws(spark, sf001):
    from courtcast.plans import models

    odds = models.tournament_forecast(spark, sf001).cache()
    sums = odds.groupBy("model", "season", "league_id", "round").agg(F.sum("p").alias("s")).collect()
    assert {r.model for r in sums} == {"logistic_regression", "random_forest", "boosted_trees", "sequence_network"}
    for r in sums:
        assert r.s == pytest.approx(64 / 2 ** r.round, abs=1e-9)
    assert odds.where(F.col("team_name").isNull()).count() == 0
    assert odds.where((F.col("p") < 0) | (F.col("p") > 1)).count() == 0


def test_calibration_buckets(spark):
    from courtcast.operators.metrics import calibration

    df = spark.createDataFrame(
        [("m", 1, 0.05), ("m", 0, 0.07), ("m", 1, 0.95), ("m", 1, 1.0), ("m", 0, 0.5)], "model STRING, target INT, p DOUBLE"
    )
    rows = {r.bucket: r for r in calibration(df, ["model"]).collect()}
    assert set(rows) == {0, 5, 9}
    assert rows[0].n_rows == 2 and rows[0].win_share == 0.5 and rows[0].mean_p == pytest.approx(0.06)
    assert rows[9].n_rows == 2 and rows[9].win_share == 1.0


def test_forecast_leaderboard_ranks_every_team(spark, sf001):
    from courtcast.plans import models

    board = models.forecast_leaderboard(spark, sf001).cache()
    champions = board.where("round = 6").orderBy("model", "season", "league_id", "position").collect()
    per_bracket = {}
    for r in champions:
        per_bracket.setdefault((r.model, r.season, r.league_id), []).append(r)
    assert len({k[0] for k in per_bracket}) == 4
    for rows in per_bracket.values():
        assert [r.position for r in rows] == list(range(1, 65))
        assert all(a.p >= b.p - 1e-12 for a, b in zip(rows, rows[1:]))
        assert all(r.pct.endswith("%") for r in rows)


def test_model_odds_backtest(spark, sf001, sf0001):
    from courtcast.plans import models

    rows = models.model_odds_backtest(spark, sf001).collect()
    assert {r.model for r in rows} == {"logistic_regression", "random_forest", "boosted_trees", "sequence_network"}
    assert len({r.season for r in rows}) == 1
    for r in rows:
        assert r.n_teams == 64
        assert r.expected_winners == pytest.approx(64 / 2**r.round, abs=1e-9)
        assert 0 <= r.actual_winners <= 64 / 2**r.round
        assert 0.0 <= r.brier <= 1.0
    # The smallest tables hold a single played season: nothing to backtest.
    assert models.model_odds_backtest(spark, sf0001).count() == 0
