from __future__ import annotations

import pytest

from courtcast.plans import bracket, profiles, sequences, training
from tests.conftest import assert_frames_match, spark_rows

PLAN_JOBS = [
    profiles.season_stats,
    profiles.target_season_profiles,
    profiles.adjusted_strength_leaderboard,
    training.matchup_features,
    training.tabular_training_set,
    bracket.advancement_odds,
    bracket.odds_leaderboard,
    sequences.sequence_training_set,
    sequences.field_pair_tensors,
]


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for op in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct"):
        assert op not in plan, op


def test_ranking_filters_reach_the_scan(spark, sf0001):
    plan = _plan(profiles.target_season_profiles(spark, sf0001))
    assert "GreaterThanOrEqual(RankingDayNum,128)" in plan
    assert "EqualTo(SystemName,POM)" in plan and "EqualTo(RankingDayNum,133)" in plan
    assert "EqualTo(Season,2026)" in plan


def test_games_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(profiles.season_stats(spark, sf0001))
    schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert "WFGM3" not in schema and "ReportedAt" not in schema and "WFGM" in schema


@pytest.mark.parametrize(
    "job,key",
    [
        (profiles.season_stats, ["season", "team_id"]),
        (profiles.adjusted_strength_leaderboard, ["season", "team_id"]),
        (bracket.advancement_odds, ["season", "league_id", "round", "slot"]),
        (sequences.team_sequences, ["season", "team_id"]),
    ],
    ids=["season_stats", "leaderboard", "advancement_odds", "team_sequences"],
)
def test_results_do_not_depend_on_partitioning(spark, sf001, job, key):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = spark_rows(job(spark, sf001))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        many = spark_rows(job(spark, sf001))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_frames_match(few, many, key, tol=1e-12)
