from __future__ import annotations

import pytest
from pyspark.sql import types as T

from courtcast.plans import profiles as jobs
from tests.conftest import assert_frames_match, duck, spark_rows

CASES = [
    ("team_games", jobs.team_games, jobs.TEAM_GAMES_SQL, None),
    ("season_stats", jobs.season_stats, jobs.SEASON_STATS_SQL, ["season", "team_id"]),
    ("late_season_rankings", jobs.late_season_rankings, jobs.LATE_SEASON_RANKINGS_SQL, None),
    ("consensus_rank", jobs.consensus_rank, jobs.CONSENSUS_RANK_SQL, ["season", "team_id"]),
    ("conference_members_ranked", jobs.conference_members_ranked, jobs.CONFERENCE_MEMBERS_RANKED_SQL, ["season", "team_id"]),
    ("conference_average_rank", jobs.conference_average_rank, jobs.CONFERENCE_AVERAGE_RANK_SQL, ["season", "conf_abbrev"]),
    ("conference_strength", jobs.conference_strength, jobs.CONFERENCE_STRENGTH_SQL, ["season", "team_id"]),
    ("ranking_snapshot", jobs.ranking_snapshot, jobs.RANKING_SNAPSHOT_SQL, ["season", "team_id"]),
    ("parsed_seeds", jobs.parsed_seeds, jobs.PARSED_SEEDS_SQL, ["season", "team_id"]),
    ("team_profiles", jobs.team_profiles, jobs.TEAM_PROFILES_SQL, ["season", "team_id"]),
    ("target_season_profiles", jobs.target_season_profiles, jobs.TARGET_SEASON_PROFILES_SQL, ["season", "team_id"]),
    (
        "adjusted_strength_leaderboard",
        jobs.adjusted_strength_leaderboard,
        jobs.ADJUSTED_STRENGTH_LEADERBOARD_SQL,
        ["season", "team_id"],
    ),
    ("profile_coverage", jobs.profile_coverage, jobs.PROFILE_COVERAGE_SQL, ["season"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    actual = spark_rows(job(spark, sf001))
    expected = duck(sf001, sql)
    assert_frames_match(actual, expected, key)


def test_odd_tables_match_sql(spark):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    actual = spark_rows(jobs.team_profiles(spark, odd))
    assert_frames_match(actual, duck(odd, jobs.TEAM_PROFILES_SQL), ["season", "team_id"])


def _games_df(spark, rows):
    from courtcast.sources.tables import SCHEMAS

    schema = SCHEMAS["games"]
    full = []
    for day, w, ws, l, ls, wfgm, lfgm, wfga, lfga, wto, lto in rows:
        rec = {f.name: None for f in schema.fields}
        rec.update(
            Season=2026, DayNum=day, WTeamID=w, WScore=ws, LTeamID=l, LScore=ls,
            WFGM=wfgm, LFGM=lfgm, WFGA=wfga, LFGA=lfga, WTO=wto, LTO=lto, NumOT=0,
        )
        full.append(tuple(rec[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_golden_profiles(spark):
    """Hand-sized example: four games, two conferences, three seeds."""
    from courtcast.operators import conferences as c
    from courtcast.operators import profiles as p
    from courtcast.operators import rankings as r
    from courtcast.operators import results as res
    from courtcast.operators import seeds as s

    games = _games_df(
        spark,
        [
            (10, 1, 80, 2, 70, 30, 25, 60, 60, 10, 12),
            (20, 3, 65, 1, 60, 24, 22, 50, 55, 8, 14),
            (30, 1, 90, 4, 60, 35, 20, 65, 50, 9, 15),
            (40, 2, 75, 3, 72, 28, 27, 56, 60, 11, 10),
        ],
    )
    conferences = spark.createDataFrame(
        [(2026, 1, "east"), (2026, 2, "east"), (2026, 3, "east"), (2026, 4, "west")],
        "Season INT, TeamID BIGINT, ConfAbbrev STRING",
    )
    rankings = spark.createDataFrame(
        [(2026, 128, "SAG", 1, 10), (2026, 133, "POM", 1, 20), (2026, 133, "POM", 2, 45), (2026, 127, "POM", 3, 5)],
        "Season INT, RankingDayNum INT, SystemName STRING, TeamID BIGINT, OrdinalRank INT",
    )
    seeds = spark.createDataFrame(
        [(2026, 1, "W01", 1), (2026, 1, "W16a", 2), (2026, 1, "X08", 3)],
        "Season INT, LeagueID BIGINT, Seed STRING, TeamID BIGINT",
    )
    consensus = r.consensus_rank(r.late_season_rankings(rankings))
    members = c.conference_members_ranked(conferences, consensus)
    prof = p.team_profiles(
        res.season_stats(games), c.conference_strength(members), s.parsed_seeds(seeds), r.ranking_snapshot(rankings)
    )
    got = {row.team_id: row for row in prof.collect()}
    assert got[1].total_games == 3 and got[1].total_wins == 2
    assert got[1].avg_points == pytest.approx(76.666667, abs=1e-6)
    assert got[2].fg_pct == pytest.approx(0.456897, abs=1e-6)
    # East: mean of team means (15 and 45), not of the three ranking rows.
    assert got[1].conf_strength_index == pytest.approx(335.0)
    assert got[3].conf_strength_index == pytest.approx(335.0)
    assert got[4].conf_strength_index is None and got[4].adj_point_diff is None
    assert [got[t].seed for t in (1, 2, 3, 4)] == [1, 16, 8, 17]
    assert [got[t].rank for t in (1, 2, 3, 4)] == [20, 45, 362, 362]
    assert got[1].adj_point_diff == pytest.approx(3908.333333, abs=1e-6)
    assert got[2].adj_win_pct == pytest.approx(167.5)


def test_zero_attempts_and_null_box_scores(spark):
    from courtcast.operators import results as res

    games = _games_df(spark, [(10, 1, 50, 2, 40, 0, None, 0, None, 5, None)])
    rows = {r.team_id: r for r in res.season_stats(games).collect()}
    assert rows[1].fg_pct is None and rows[1].avg_fga == 0.0
    assert rows[2].avg_fgm is None and rows[2].fg_pct is None and rows[2].avg_points == 40.0


def test_seed_without_digit_fails(spark):
    from courtcast.operators import seeds as s

    bad = spark.createDataFrame([(2026, 1, "Wxx", 7)], "Season INT, LeagueID BIGINT, Seed STRING, TeamID BIGINT")
    with pytest.raises(Exception, match="no digit"):
        s.parsed_seeds(bad).collect()


def test_null_conference_gets_null_index(spark):
    from courtcast.operators import conferences as c

    members = spark.createDataFrame(
        [(2026, 1, None, 10.0), (2026, 2, None, 20.0), (2026, 3, "a", 30.0)],
        T.StructType(
            [
                T.StructField("season", T.IntegerType()),
                T.StructField("team_id", T.LongType()),
                T.StructField("conf_abbrev", T.StringType()),
                T.StructField("consensus_rank", T.DoubleType()),
            ]
        ),
    )
    got = {r.team_id: r.conf_strength_index for r in c.conference_strength(members).collect()}
    assert got == {1: None, 2: None, 3: 335.0}
