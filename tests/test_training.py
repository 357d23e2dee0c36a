from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtcast.operators.profiles import DIFF_COLUMNS
from courtcast.plans import training as jobs
from tests.conftest import assert_frames_match, duck, spark_rows

PAIR_KEY = ["game_id", "target"]
CASES = [
    ("mirrored_pairs", jobs.mirrored_pairs, jobs.MIRRORED_PAIRS_SQL, PAIR_KEY),
    ("train_val_split", jobs.train_val_split, jobs.TRAIN_VAL_SPLIT_SQL, PAIR_KEY),
    ("shuffled_rows", jobs.shuffled_rows, jobs.SHUFFLED_ROWS_SQL, PAIR_KEY),
    ("matchup_features", jobs.matchup_features, jobs.MATCHUP_FEATURES_SQL, PAIR_KEY),
    ("feature_medians", jobs.feature_medians, jobs.FEATURE_MEDIANS_SQL, ["feature"]),
    ("tabular_training_set", jobs.tabular_training_set, jobs.TABULAR_TRAINING_SET_SQL, PAIR_KEY),
    ("feature_scaler", jobs.feature_scaler, jobs.FEATURE_SCALER_SQL, ["feature"]),
    ("standardized_features", jobs.standardized_features, jobs.STANDARDIZED_FEATURES_SQL, PAIR_KEY),
    ("prediction_metrics", jobs.prediction_metrics, jobs.PREDICTION_METRICS_SQL, None),
    ("baseline_pick_accuracy", jobs.baseline_pick_accuracy, jobs.BASELINE_PICK_ACCURACY_SQL, ["season", "predictor"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    actual = spark_rows(job(spark, sf001))
    expected = duck(sf001, sql)
    # Medians and means of mirrored columns are 0 up to float rounding.
    tol = 1e-7 if name in ("feature_medians", "feature_scaler", "standardized_features") else 1e-9
    assert_frames_match(actual, expected, key, tol=tol)


def test_approx_medians_within_rank_error(spark, sf001):
    features = jobs.matchup_features(spark, sf001).cache()
    approx = {r.feature: r.approx_median for r in jobs.approx_feature_medians(spark, sf001).collect()}
    for col in DIFF_COLUMNS:
        vals = sorted(v[0] for v in features.select(col).where(F.col(col).isNotNull()).collect())
        n = len(vals)
        m = approx[col]
        assert m in vals
        lo = vals.index(m) + 1
        hi = n - vals[::-1].index(m)
        slack = max(1, 0.001 * n)
        assert lo - slack <= n / 2 <= hi + slack, (col, lo, hi, n)


def test_mirrors_negate_and_split_keeps_games_together(spark, sf001):
    feats = jobs.matchup_features(spark, sf001)
    a = feats.where("target = 1").alias("a")
    b = feats.where("target = 0").alias("b")
    j = a.join(b, "game_id")
    for c in DIFF_COLUMNS:
        bad = j.where(~F.col(f"a.{c}").eqNullSafe(-F.col(f"b.{c}"))).count()
        assert bad == 0, c
    split = jobs.train_val_split(spark, sf001)
    per_game = split.groupBy("game_id").agg(F.countDistinct("is_val").alias("k"))
    assert per_game.where("k > 1").count() == 0
    share = split.agg(F.avg(F.col("is_val").cast("double"))).first()[0]
    assert 0.15 < share < 0.25


def test_metric_golden(spark):
    from courtcast.operators.metrics import prediction_metrics

    df = spark.createDataFrame([(1, 0.9), (0, 0.2), (1, 0.5), (0, 0.6)], "target INT, p DOUBLE")
    row = prediction_metrics(df).first()
    assert row.n_rows == 4
    assert row.log_loss == pytest.approx(0.484485, abs=1e-6)
    assert row.accuracy == pytest.approx(0.5)


def test_exact_medians_even_odd_and_empty(spark):
    from courtcast.operators.prep import exact_medians

    df = spark.createDataFrame(
        [(1.0, 5.0, None), (3.0, None, None), (2.0, 1.0, None), (10.0, 2.0, None)],
        "x DOUBLE, y DOUBLE, z DOUBLE",
    )
    got = {r.feature: r.median for r in exact_medians(df, ["x", "y", "z"]).collect()}
    assert got == {"x": 2.5, "y": 2.0, "z": None}


def test_positions_survive_repartitioning(spark):
    from courtcast.operators.ordering import positions

    df = spark.range(0, 2000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7919 % 2000).alias("v"))
    for parts in (1, 7):
        got = positions(df.repartition(parts), ["g"], [F.col("v").desc()], name="pos")
        rows = got.collect()
        by_group = {}
        for r in rows:
            by_group.setdefault(r.g, []).append((r.pos, r.v))
        for g, items in by_group.items():
            items.sort()
            assert [p for p, _ in items] == list(range(1, len(items) + 1))
            assert [v for _, v in items] == sorted([v for _, v in items], reverse=True)
