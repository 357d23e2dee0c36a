from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courtcast.plans import sequences as jobs
from tests.conftest import assert_frames_match, duck, spark_rows

PAIR_KEY = ["game_id", "target"]
TEAM_KEY = ["season", "team_id"]
CASES = [
    ("per_game_scores", jobs.per_game_scores, jobs.PER_GAME_SCORES_SQL, None),
    ("ordered_team_games", jobs.ordered_team_games, jobs.ORDERED_TEAM_GAMES_SQL, ["season", "team_id", "game_index"]),
    ("recent_games", jobs.recent_games, jobs.RECENT_GAMES_SQL, ["season", "team_id", "step"]),
    ("team_sequences", jobs.team_sequences, jobs.TEAM_SEQUENCES_SQL, TEAM_KEY),
    ("padded_sequences", jobs.padded_sequences, jobs.PADDED_SEQUENCES_SQL, TEAM_KEY),
    ("sequence_pairs", jobs.sequence_pairs, jobs.SEQUENCE_PAIRS_SQL, PAIR_KEY),
    ("sequence_differences", jobs.sequence_differences, jobs.SEQUENCE_DIFFERENCES_SQL, PAIR_KEY),
    ("raw_pair_tensors", jobs.raw_pair_tensors, jobs.RAW_PAIR_TENSORS_SQL, PAIR_KEY),
    ("tensor_scaler", jobs.tensor_scaler, jobs.TENSOR_SCALER_SQL, ["channel"]),
    ("sequence_training_set", jobs.sequence_training_set, jobs.SEQUENCE_TRAINING_SET_SQL, PAIR_KEY),
    ("scaled_team_tensors", jobs.scaled_team_tensors, jobs.SCALED_TEAM_TENSORS_SQL, TEAM_KEY),
    ("field_pair_tensors", jobs.field_pair_tensors, jobs.FIELD_PAIR_TENSORS_SQL, ["season", "league_id", "slot_a", "slot_b"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    actual = spark_rows(job(spark, sf001))
    expected = duck(sf001, sql)
    assert_frames_match(actual, expected, key, tol=1e-7)


def test_golden_sequence_and_padding(spark):
    from courtcast.operators import sequences as ops

    scores = spark.createDataFrame(
        [
            (2026, 10, 1, 80, 70, 10, 1),
            (2026, 20, 1, 60, 65, -5, 0),
            (2026, 30, 1, 90, 60, 30, 1),
        ],
        "season INT, day_num INT, team_id BIGINT, pts INT, opp_pts INT, pt_diff INT, win INT",
    )
    two = ops.team_sequences(ops.recent_games(ops.ordered_team_games(scores), n_games=2)).first()
    assert two.sequence == [[-5, 60], [30, 90]] and two.n_steps == 2
    seq = ops.team_sequences(ops.recent_games(ops.ordered_team_games(scores), n_games=4))
    padded = ops.padded_sequences(seq, n_games=4).first().padded
    assert padded == [[0, 0], [10, 80], [-5, 60], [30, 90]]


def test_same_day_games_order_wins_first(spark):
    from courtcast.operators import sequences as ops

    scores = spark.createDataFrame(
        [(2026, 5, 1, 50, 60, -10, 0), (2026, 5, 1, 70, 60, 10, 1), (2026, 5, 1, 65, 60, 5, 1)],
        "season INT, day_num INT, team_id BIGINT, pts INT, opp_pts INT, pt_diff INT, win INT",
    )
    rows = sorted(ops.ordered_team_games(scores).collect(), key=lambda r: r.game_index)
    assert [(r.win, r.pts) for r in rows] == [(1, 65), (1, 70), (0, 50)]


def test_tensor_laws(spark, sf001):
    raw = jobs.raw_pair_tensors(spark, sf001)
    assert raw.where(F.size("tensor") != 15).count() == 0
    assert raw.where(F.exists("tensor", lambda s: F.size(s) != 5)).count() == 0
    a = raw.where("target = 1").alias("a")
    b = raw.where("target = 0").alias("b")
    joined = a.join(b, "game_id")
    neg = F.zip_with("a.tensor", "b.tensor", lambda x, y: F.zip_with(x, y, lambda u, v: F.coalesce(u + v, F.lit(0.0))))
    worst = joined.select(F.flatten(neg).alias("s")).select(F.explode("s").alias("v")).agg(F.max(F.abs("v"))).first()[0]
    assert worst == 0.0
    scaler = {r.name: r.mean for r in jobs.tensor_scaler(spark, sf001).collect()}
    for name, mean in scaler.items():
        assert abs(mean) < 1e-9, name
