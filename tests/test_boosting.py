from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel

from courtcast.models import boosting
from courtcast.models.tabular import _assembled, _gbt, fit_boosted
from courtcast.operators.profiles import DIFF_COLUMNS


def made_up_rows(spark, n, seed):
    """Random differences, of which the first two decide the winner more often than not."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(DIFF_COLUMNS)))
    x[:, 1] = rng.integers(-6, 7, n)
    wins = rng.random(n) < 1 / (1 + np.exp(-x[:, 0] - 0.4 * x[:, 1] * (x[:, 2] > 0)))
    rows = [(int(won), *map(float, values)) for won, values in zip(wins, x, strict=True)]
    return spark.createDataFrame(rows, ["target", *DIFF_COLUMNS]).repartition(3)


def test_trees_and_losses_equal_mllibs(spark, monkeypatch):
    monkeypatch.setattr(boosting, "ROWS_PER_TASK", 500)
    train, val = (_assembled(made_up_rows(spark, n, n)).select("features", "label").cache() for n in (1100, 400))
    settings = _gbt(8, 2, 0.05, 42)
    want, grown = settings.fit(train), boosting.Boosting(train, val, settings)
    rounds = grown.rounds()
    losses = [next(rounds) for _ in range(8)]
    rounds.close()
    got = grown.model()
    assert losses == pytest.approx([loss / 2 for loss in want.evaluateEachIteration(val)], rel=1e-9)
    p = [[r.probability[1] for r in m.transform(val).orderBy("features").collect()] for m in (want, got)]
    assert p[0] == pytest.approx(p[1], rel=1e-9)
    assert list(got.featureImportances) == pytest.approx(list(want.featureImportances), rel=1e-6)


def test_every_round_is_trained_once(spark):
    """Slow learning needs more than 50 rounds; jobs must not exceed what these rounds need."""
    train, val = made_up_rows(spark, 1500, 1).cache(), made_up_rows(spark, 600, 2).cache()
    context = spark.sparkContext
    context.setJobGroup("boosting", "boosted trees")
    fit = fit_boosted(train, val, max_rounds=60, rate=0.01, depth=2)
    jobs = len(context.statusTracker().getJobIdsForGroup("boosting"))
    context.setJobGroup("other", "other tests")
    assert fit.rounds_trained == fit.best_round == fit.model.getNumTrees == 60
    assert jobs <= 2 * 60 + 15


def test_without_validation_rows_all_rounds_are_kept(spark):
    train = made_up_rows(spark, 300, 3)
    fit = fit_boosted(train, train.limit(0), max_rounds=23, depth=2)
    assert (fit.rounds_trained, fit.best_round, fit.model.getNumTrees) == (23, 23, 23)
    assert np.isnan(fit.best_log_loss)


def test_saved_trees_give_the_same_probabilities(spark, tmp_path):
    train = made_up_rows(spark, 200, 4).cache()
    model = fit_boosted(train, train, max_rounds=3, depth=2).model
    model.write().save(f"{tmp_path}/model")
    rows, loaded = _assembled(train), GBTClassificationModel.load(f"{tmp_path}/model")
    assert [r.probability for r in loaded.transform(rows).collect()] == [r.probability for r in model.transform(rows).collect()]
