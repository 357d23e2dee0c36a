from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from courtcast.operators import bracket as ops
from courtcast.plans import bracket as jobs
from tests.conftest import assert_frames_match, duck, spark_rows

BRACKET_KEY = ["season", "league_id", "slot_a", "slot_b"]
CASES = [
    ("tournament_field", jobs.tournament_field, jobs.TOURNAMENT_FIELD_SQL, ["season", "league_id", "slot"]),
    ("bracket_pairs", jobs.bracket_pairs, jobs.BRACKET_PAIRS_SQL, BRACKET_KEY),
    ("field_team_names", jobs.field_team_names, jobs.FIELD_TEAM_NAMES_SQL, ["season", "league_id", "slot"]),
    ("field_pair_features", jobs.field_pair_features, jobs.FIELD_PAIR_FEATURES_SQL, BRACKET_KEY),
    ("scaled_field_pair_features", jobs.scaled_field_pair_features, jobs.SCALED_FIELD_PAIR_FEATURES_SQL, BRACKET_KEY),
    ("matchup_probabilities", jobs.matchup_probabilities, jobs.MATCHUP_PROBABILITIES_SQL, BRACKET_KEY),
    ("advancement_counts", jobs.advancement_counts, jobs.ADVANCEMENT_COUNTS_SQL, ["league_id", "round", "team_id"]),
]


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, sf001, name, job, sql, key):
    actual = spark_rows(job(spark, sf001))
    expected = duck(sf001, sql)
    assert_frames_match(actual, expected, key, tol=1e-7)


def _field(spark, n):
    return spark.createDataFrame([(1, s, 100 + s) for s in range(n)], "b INT, slot INT, team_id BIGINT")


def _probs(spark, p):
    rows = [(1, a, b, (a ^ b).bit_length(), v) for (a, b), v in p.items()]
    return spark.createDataFrame(rows, "b INT, slot_a INT, slot_b INT, round INT, p_a DOUBLE")


def test_four_slot_golden(spark):
    p = {(0, 1): 0.8, (2, 3): 0.6, (0, 2): 0.7, (0, 3): 0.9, (1, 2): 0.4, (1, 3): 0.5}
    odds = ops.advancement_odds(_field(spark, 4), _probs(spark, p), ["b"])
    got = {(r.round, r.slot): (r.p, r.round_label) for r in odds.collect()}
    assert [round(got[(1, s)][0], 9) for s in range(4)] == [0.8, 0.2, 0.6, 0.4]
    assert [round(got[(2, s)][0], 9) for s in range(4)] == [0.624, 0.088, 0.216, 0.072]
    assert got[(1, 0)][1] == "Championship" and got[(2, 0)][1] == "Champion"


def test_odds_match_enumeration(spark):
    n = 8
    p = {(a, b): 0.05 + 0.9 * (((a * 7 + b * 13) % 17) / 16.0) for a in range(n) for b in range(a + 1, n)}
    odds = ops.advancement_odds(_field(spark, n), _probs(spark, p), ["b"])
    got = {(r.round, r.slot): r.p for r in odds.collect()}
    # Enumerate with full-outcome probabilities (all games of the bracket).
    exp = {k: 0.0 for k in got}
    slots = list(range(n))
    for outcome in itertools.product([0, 1], repeat=n - 1):
        alive, prob, it, r, path = slots, 1.0, iter(outcome), 0, []
        while len(alive) > 1:
            r += 1
            nxt = []
            for i in range(0, len(alive), 2):
                a, b = alive[i], alive[i + 1]
                if next(it) == 0:
                    prob *= p[(a, b)]
                    nxt.append(a)
                else:
                    prob *= 1 - p[(a, b)]
                    nxt.append(b)
            path.append((r, nxt))
            alive = nxt
        for r, winners in path:
            for s in winners:
                exp[(r, s)] += prob
    for k, v in exp.items():
        assert got[k] == pytest.approx(v, abs=1e-12), k


def test_not_power_of_two_fails(spark):
    p = {(a, b): 0.5 for a in range(3) for b in range(a + 1, 3)}
    with pytest.raises(Exception, match="power of two"):
        ops.advancement_odds(_field(spark, 3), _probs(spark, p), ["b"]).collect()


def test_missing_profile_fails(spark):
    pairs = spark.createDataFrame([(2026, 1, 0, 1, 5, 6, 1)], "season INT, league_id BIGINT, slot_a INT, slot_b INT, team_a BIGINT, team_b BIGINT, round INT")
    profiles = spark.createDataFrame(
        [(2026, 5)], "season INT, team_id BIGINT"
    )
    from courtcast.operators.profiles import FEATURES

    for f in FEATURES:
        profiles = profiles.withColumn(f, F.lit(1.0))
    with pytest.raises(Exception, match="team 6"):
        ops.pair_feature_differences(pairs, profiles, ["season", "league_id"]).collect()


def test_odds_laws_at_sf(spark, sf001):
    odds = jobs.advancement_odds(spark, sf001).cache()
    sums = odds.groupBy("season", "league_id", "round").agg(F.sum("p").alias("s")).collect()
    assert sums
    for r in sums:
        assert r.s == pytest.approx(64 / 2 ** r.round, abs=1e-9)
    w = odds.alias("a").join(
        odds.alias("b"),
        (F.col("a.season") == F.col("b.season"))
        & (F.col("a.league_id") == F.col("b.league_id"))
        & (F.col("a.slot") == F.col("b.slot"))
        & (F.col("b.round") == F.col("a.round") + 1),
    )
    assert w.where(F.col("b.p") > F.col("a.p") + 1e-12).count() == 0
    assert odds.count() == sums.__len__() * 64


def test_standin_odds_and_leaderboard(spark, sf001):
    standin = jobs.standin_bracket_odds(spark, sf001)
    sums = standin.groupBy("season", "bracket_no", "round").agg(F.sum("p").alias("s"), F.count("*").alias("n"))
    for r in sums.collect():
        assert r.n == 64
        assert r.s == pytest.approx(64 / 2 ** r.round, abs=1e-9)
    board = jobs.odds_leaderboard(spark, sf001)
    rows = board.where("round = 6").orderBy("season", "league_id", "position").limit(3).collect()
    assert rows[0].position == 1 and rows[0].pct.endswith("%")
    assert board.count() == jobs.advancement_odds(spark, sf001).count()


def test_backtest_on_a_made_up_bracket(spark):
    """Four made-up slots: slot 0 beats 1 on day 136, slot 2 beats 3, then slot 0 wins the final."""
    p = {(0, 1): 0.8, (2, 3): 0.6, (0, 2): 0.7, (0, 3): 0.9, (1, 2): 0.4, (1, 3): 0.5}
    field = spark.createDataFrame([(2025, s, 100 + s) for s in range(4)], "season INT, slot INT, team_id BIGINT")
    probs = spark.createDataFrame(
        [(2025, a, b, (a ^ b).bit_length(), v) for (a, b), v in p.items()],
        "season INT, slot_a INT, slot_b INT, round INT, p_a DOUBLE",
    )
    odds = ops.advancement_odds(field, probs, ["season"])
    tourney = spark.createDataFrame(
        [(2025, 136, 100, 101), (2025, 137, 102, 103), (2025, 138, 100, 102)],
        "Season INT, DayNum INT, WTeamID BIGINT, LTeamID BIGINT",
    )
    rows = {r.round: r for r in ops.odds_backtest(odds, tourney, ["season"]).collect()}
    assert rows[1].actual_winners == 2 and rows[1].expected_winners == pytest.approx(2.0)
    assert rows[1].brier == pytest.approx(((0.8 - 1) ** 2 + 0.2**2 + (0.6 - 1) ** 2 + 0.4**2) / 4)
    assert rows[2].actual_winners == 1
    assert rows[2].brier == pytest.approx(((0.624 - 1) ** 2 + 0.088**2 + 0.216**2 + 0.072**2) / 4)


def test_backtest_laws_at_sf(spark, sf001):
    rows = jobs.standin_odds_backtest(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.n_teams == 64
        assert r.expected_winners == pytest.approx(64 / 2**r.round, abs=1e-9)
        assert 0 <= r.actual_winners <= 64 / 2**r.round
        assert 0.0 <= r.brier <= 1.0


def test_field_orders_labels_by_code_point_and_keeps_64(spark):
    from courtcast.operators.seeds import tournament_field

    labels = [f"{r}{n:02d}" for r in "WXYZ" for n in range(1, 17)] + ["W11a", "W11b", "Z16a", "Z16b"]
    labels.remove("W11")
    labels.remove("Z16")
    # Made-up seeds: 66 labels for one league, 4 for another.
    rows = [(2026, 1, lab, 1000 + i) for i, lab in enumerate(labels)] + [(2026, 2, f"W0{i}", 2000 + i) for i in range(1, 5)]
    field = tournament_field(spark.createDataFrame(rows, "Season INT, LeagueID BIGINT, Seed STRING, TeamID BIGINT"))
    one = [r.seed_label for r in sorted(field.where("league_id = 1").collect(), key=lambda r: r.slot)]
    assert len(one) == 64 and one[:3] == ["W01", "W02", "W03"]
    assert one.index("W11a") + 1 == one.index("W11b") and one.index("W11b") + 1 == one.index("W12")
    assert one[-1] == "Z15"  # 66 labels: Z16a and Z16b sort last and are left out
    small = field.where("league_id = 2").collect()
    assert sorted(r.slot for r in small) == [0, 1, 2, 3]


def test_small_bracket_round_labels(spark):
    n = 8
    p = {(a, b): 0.6 for a in range(n) for b in range(a + 1, n)}
    odds = ops.advancement_odds(_field(spark, n), _probs(spark, p), ["b"])
    labels = {r.round: r.round_label for r in odds.collect()}
    assert labels == {1: "Final Four", 2: "Championship", 3: "Champion"}


def test_a_field_of_128_plays_seven_rounds(spark):
    field = spark.range(128).select(F.lit(1).alias("season"), F.col("id").cast("int").alias("slot"), F.col("id").alias("team_id"))
    pairs = ops.bracket_pairs(field, ["season"])
    assert pairs.count() == 128 * 127 // 2
    odds = ops.advancement_odds(field, pairs.withColumn("p_a", F.lit(0.75)), ["season"])
    sums = {r["round"]: r["total"] for r in odds.groupBy("round").agg(F.sum("p").alias("total")).collect()}
    assert sums == pytest.approx({r: 128 / 2**r for r in range(1, 8)})
