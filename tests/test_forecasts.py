"""Draws, saved models, predictions for all pairs, network forecasts, published files and ratings."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.operators import bracket, draws, ratings
from courtcast.plans import forecasts, models, reports
from courtcast.sources import open_tables, read_csv, write_csv

MODELS = {"logistic_regression", "random_forest", "boosted_trees", "sequence_network"}
KEYS = ["model", "season", "league_id"]


@pytest.fixture(scope="module")
def saved(spark, sf001, tmp_path_factory):
    """Scores of reloaded models, and where they were saved."""
    path = str(tmp_path_factory.mktemp("models") / "saved")
    return models.reloaded_model_scores(spark, sf001, path).collect(), path


def test_saved_models_give_the_same_probabilities(spark, sf001, saved):
    rows, path = saved
    assert {r.model for r in rows} == MODELS
    assert all(r.n_changed == 0 and r.log_loss < np.log(2) and r.n_matchups % 2016 == 0 and r.n_matchups for r in rows)
    again = {r.model: r for r in models.model_comparison(spark, sf001, path).collect()}
    for r in rows:
        assert again[r.model].n_rows == r.n_val
        assert again[r.model].log_loss == pytest.approx(r.log_loss, abs=1e-12)


def test_regional_draw_has_play_in_games(spark, sf001, saved, tmp_path):
    odds = forecasts.own_draw_forecast(spark, sf001, out_path=str(tmp_path / "odds"), models_path=saved[1])
    sums = odds.groupBy(*KEYS, "round").agg(F.sum("p").alias("p"), F.count("p").alias("n")).collect()
    assert {r.model for r in sums} == MODELS and {r.round for r in sums} == set(range(7))
    assert all(r.n == 68 and r.p == pytest.approx(64 / 2**r.round) for r in sums)
    rows = odds.where("model = 'random_forest'").orderBy("team_id", "round").collect()
    assert all(b.p <= a.p + 1e-12 for a, b in zip(rows, rows[1:]) if a.team_id == b.team_id)
    first = odds.where("model = 'random_forest' AND round = 0").groupBy("place").agg(F.count("p").alias("n"), F.sum("p").alias("p"))
    assert sorted(r.n for r in first.collect()) == [1] * 60 + [2] * 4
    assert all(r.p == pytest.approx(1) for r in first.collect())


def test_callers_draw_of_four_places(spark, sf001, saved, tmp_path):
    field = open_tables(spark, sf001).seeds.where("Season = 2026").orderBy("LeagueID", "Seed").limit(5).collect()
    places = [0, 1, 1, 2, 3]
    draw = spark.createDataFrame([(2026, r.LeagueID, p, r.TeamID) for r, p in zip(field, places)], "season INT, league_id BIGINT, place INT, team_id BIGINT")
    odds = forecasts.own_draw_forecast(spark, sf001, draw, str(tmp_path / "odds"), saved[1])
    assert {(r.round, r.round_label) for r in odds.collect()} == {(0, "Final Four"), (1, "Championship"), (2, "Champion")}
    sums = odds.groupBy("model", "round").agg(F.sum("p").alias("p")).collect()
    assert all(r.p == pytest.approx(4 / 2**r.round) for r in sums)
    for wrong in ("place != 0", "place != 3"):
        with pytest.raises(Exception, match="is empty|not a power of two"):
            forecasts.own_draw_forecast(spark, sf001, draw.where(wrong), str(tmp_path / wrong[-1]), saved[1])


def test_knockout_with_a_shared_place():
    wins = np.array([[np.nan, 0.5, 0.8], [0.5, np.nan, 0.6], [0.2, 0.4, np.nan]])
    took, won = bracket.knockout(np.array([0, 0, 1]), wins)
    assert took.tolist() == [0.5, 0.5, 1.0]
    assert won == pytest.approx([0.4, 0.3, 0.3])
    with pytest.raises(ValueError, match="no probability"):
        bracket.knockout(np.array([0, 1]), np.full((2, 2), np.nan))
    with pytest.raises(ValueError, match="more than two"):
        bracket.knockout(np.array([0, 0, 0, 1]), np.full((4, 4), 0.5))


def test_unknown_seed_label_has_no_place(spark):
    seeds = spark.createDataFrame([(2026, 1, "Q01", 5)], "Season INT, LeagueID BIGINT, Seed STRING, TeamID BIGINT")
    with pytest.raises(Exception, match="no place in the draw for seed Q01"):
        draws.regional_draw(seeds).collect()


def test_every_pair_of_a_league_is_predicted_once(spark, sf001, saved, tmp_path):
    found = forecasts.all_pair_predictions(spark, sf001, str(tmp_path / "pairs"), saved[1])
    tables = open_tables(spark, sf001)
    profiles = models.build_profiles(tables).where("season = 2026").select("team_id")
    sizes = {r.LeagueID: r["count"] for r in tables.teams.join(profiles, tables.teams.TeamID == profiles.team_id).groupBy("LeagueID").count().collect()}
    counts = found.groupBy("model", "league_id").agg(F.count("id").alias("n"), F.countDistinct("id").alias("ids"), F.min("p").alias("low"), F.max("p").alias("high"))
    counts = counts.collect()
    assert {r.model for r in counts} == MODELS and {r.league_id for r in counts} == set(sizes)
    assert all(r.n == r.ids == sizes[r.league_id] * (sizes[r.league_id] - 1) // 2 and 0 <= r.low <= r.high <= 1 for r in counts)
    assert found.where("team_a >= team_b OR id != concat_ws('_', 2026, team_a, team_b)").count() == 0
    written = spark.read.option("header", True).csv(str(tmp_path / "pairs" / "model=random_forest"))
    assert written.columns == ["id", "p"] and written.count() == sum(r.n for r in counts if r.model == "random_forest")


def test_network_forecast(spark, sf001, tmp_path):
    odds = forecasts.attention_forecast(spark, sf001, str(tmp_path / "out"))
    sums = odds.groupBy("season", "league_id", "round").agg(F.sum("p").alias("p"), F.count("p").alias("n")).collect()
    assert sums and all(r.n == 64 and r.p == pytest.approx(64 / 2**r.round) for r in sums)


def test_full_run_from_published_files(spark, sf001, tmp_path):
    found = forecasts.full_run_from_csv(spark, sf001, str(tmp_path / "run"))
    sums = found.groupBy(*KEYS).agg(F.sum("p").alias("p"), F.max("position").alias("last"), F.countDistinct("position").alias("n"))
    rows = sums.collect()
    assert {r.model for r in rows} == MODELS and all(r.p == pytest.approx(1) and r.last == r.n == 64 for r in rows)
    assert spark.read.parquet(str(tmp_path / "run/results/odds")).select("round").distinct().count() == 6
    assert spark.read.parquet(str(tmp_path / "run/results/comparison")).count() == 4


def test_any_text_survives_csv(spark, tmp_path):
    names = ['a\nb', "\r\n", "\\n", "\\", "\\\\e", "\\e", "", None, ' "quoted", ', "é,ü;'", "tab\t", '"', "end\\", "\\\n"]
    teams = spark.createDataFrame([(i, name) for i, name in enumerate(names)], "TeamID BIGINT, TeamName STRING")
    write_csv(teams.coalesce(1), str(tmp_path / "teams"))
    read = read_csv(spark, str(tmp_path / "teams"), "teams", ["TeamID", "TeamName"])
    assert [r.TeamName for r in read.orderBy("TeamID").collect()] == names


GAMES = "Season INT, DayNum INT, WTeamID BIGINT, WScore INT, LTeamID BIGINT, LScore INT"


def _games(spark, rows):
    columns = [F.lit(None).cast("int").alias(side + stat) for side in "WL" for stat in ("FGM", "FGA", "TO")]
    return spark.createDataFrame(rows, GAMES).select("*", *columns)


def test_ratings_golden(spark):
    found = ratings.opponent_adjusted_ratings(_games(spark, [(2020, 1, 1, 80, 2, 70), (2020, 2, 2, 75, 3, 70)]))
    assert {r.team_id: r.rating for r in found.collect()} == pytest.approx({1: 8.75, 2: -1.25, 3: -6.25})


def test_ratings_equal_a_direct_solution(spark):
    rng = np.random.default_rng(1)
    rows = []
    for group, size in ((0, 40), (100, 7), (200, 60)):  # made up: two dense groups and a long chain
        for k in range(size * 6 if group < 200 else size - 1):
            a, b = rng.choice(size, 2, replace=False) if group < 200 else (k, k + 1)
            rows.append((2021 if group else 2020, int(rng.integers(100)), int(group + a), 70 + int(rng.integers(30)), int(group + b), 60))
    rows.append(rows[0])  # delivered twice
    found = {(r.season, r.team_id): r for r in ratings.opponent_adjusted_ratings(_games(spark, rows)).collect()}
    teams = sorted({(r[0], t) for r in rows for t in (r[2], r[4])})
    at = {team: i for i, team in enumerate(teams)}
    system, total = np.zeros((len(teams), len(teams))), np.zeros(len(teams))
    for season, _, winner, won, loser, lost in rows:
        for a, b, margin in ((winner, loser, won - lost), (loser, winner, lost - won)):
            a, b = at[season, a], at[season, b]
            system[a, a] += 1
            system[a, b] -= 1
            total[a] += margin
    rating = np.linalg.lstsq(system, total, rcond=None)[0]
    assert set(found) == set(teams)
    for low, high in ((0, 100), (100, 200), (200, 300)):
        group = [i for team, i in at.items() if low <= team[1] < high]
        rating[group] -= np.average(rating[group], weights=np.diag(system)[group])
    for team, i in at.items():
        r = found[team]
        assert r.n_games == system[i, i] and r.rating == pytest.approx(rating[i], abs=1e-6)
        assert r.rating == pytest.approx(r.avg_margin + r.schedule)


def test_ratings_of_all_teams(spark, sf001):
    found = reports.opponent_adjusted_ratings(spark, sf001)
    stats = open_tables(spark, sf001).games
    teams = stats.selectExpr("Season", "WTeamID t").union(stats.selectExpr("Season", "LTeamID t")).distinct().count()
    assert found.count() == teams and found.where("abs(rating - avg_margin - schedule) > 1e-5").count() == 0
