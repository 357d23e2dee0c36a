"""Report jobs: upsets by seed gap, conference strength over time, accuracy of rating systems and similar past teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators import conferences as conf_ops
from courtcast.operators import metrics as metric_ops
from courtcast.operators import rankings as rank_ops
from courtcast.operators import ratings as rating_ops
from courtcast.operators import seeds as seed_ops
from courtcast.operators.bracket import ROUND_DAYS, round_of_day
from courtcast.operators.profiles import FEATURES
from courtcast.operators.similar import similar_teams
from courtcast.plans.profiles import (
    CONFERENCE_MEMBERS_RANKED_SQL,
    PARSED_SEEDS_SQL,
    TARGET_SEASON,
    TEAM_PROFILES_SQL,
    build_profiles,
)
from courtcast.session import materialize
from courtcast.sources import open_tables


def upset_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and seed gap, how often the worse seed won a tournament game."""
    tables = open_tables(spark, data_dir)
    return metric_ops.upset_rates(tables.tourney_games, seed_ops.parsed_seeds(tables.seeds))


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and team, how strong it was once its opponents' strength is counted."""
    return rating_ops.opponent_adjusted_ratings(open_tables(spark, data_dir).games)


def conference_strength_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per conference and season: membership, ranked share, strength and its change."""
    tables = open_tables(spark, data_dir)
    consensus = rank_ops.consensus_rank(rank_ops.late_season_rankings(tables.rankings))
    return conf_ops.conference_strength_history(conf_ops.conference_members_ranked(tables.conferences, consensus))


def ranking_system_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and rating system, how often the team it ranked better before the tournament won."""
    tables = open_tables(spark, data_dir)
    return metric_ops.ranking_system_accuracy(tables.tourney_games, rank_ops.pre_tournament_ranks(tables.rankings))


def similar_past_teams(spark: SparkSession, data_dir: str, season: int = TARGET_SEASON) -> DataFrame:
    """For every tournament team of ``season``, the five most similar earlier ones and how far each of them went."""
    tables = open_tables(spark, data_dir)
    entrants = tables.seeds.selectExpr("Season AS season", "TeamID AS team_id")
    teams = materialize(build_profiles(tables).join(entrants, ["season", "team_id"], "left_semi"))
    won = tables.tourney_games.where(F.col("Season") < season)
    past = teams.join(F.broadcast(won.selectExpr("Season AS season").distinct()), "season", "left_semi")  # a row for each season
    found = similar_teams(teams.where(F.col("season") == season), past, FEATURES)
    rounds = won.groupBy(F.col("Season").alias("past_season"), F.col("WTeamID").alias("past_team_id")).agg(
        F.max(round_of_day(F.col("DayNum"))).alias("_round")
    )
    reached = F.coalesce("_round", F.lit(0)).cast("int").alias("rounds_won")
    return found.join(rounds, ["past_season", "past_team_id"], "left").select(
        "team_id", "position", "past_season", "past_team_id", "distance", reached
    )


UPSET_RATES_SQL = f"""
WITH s AS ({PARSED_SEEDS_SQL}),
g AS (
  SELECT t.Season AS season, sw.seed AS seed_w, sl.seed AS seed_l
  FROM tourney_games t
  JOIN s sw ON sw.season = t.Season AND sw.team_id = t.WTeamID
  JOIN s sl ON sl.season = t.Season AND sl.team_id = t.LTeamID
  WHERE sw.seed <> sl.seed
)
SELECT season, CAST(abs(seed_w - seed_l) AS INTEGER) AS seed_gap, COUNT(*)::BIGINT AS n_games,
       SUM(CASE WHEN seed_w > seed_l THEN 1 ELSE 0 END)::BIGINT AS n_upsets,
       SUM(CASE WHEN seed_w > seed_l THEN 1 ELSE 0 END)::DOUBLE / COUNT(*) AS upset_rate
FROM g GROUP BY season, abs(seed_w - seed_l)
"""

CONFERENCE_STRENGTH_HISTORY_SQL = f"""
WITH p AS (
  SELECT conf_abbrev, season, COUNT(*)::BIGINT AS n_members, COUNT(consensus_rank)::BIGINT AS n_ranked,
         AVG(consensus_rank) AS conf_average_rank, 365 - AVG(consensus_rank) AS conf_strength_index
  FROM ({CONFERENCE_MEMBERS_RANKED_SQL}) WHERE conf_abbrev IS NOT NULL GROUP BY conf_abbrev, season
)
SELECT *, conf_strength_index - LAG(conf_strength_index) OVER (PARTITION BY conf_abbrev ORDER BY season)
       AS strength_change
FROM p
"""

RANKING_SYSTEM_ACCURACY_SQL = """
WITH named AS (
  SELECT Season, upper(trim(SystemName)) AS system_name, TeamID, RankingDayNum, OrdinalRank
  FROM rankings WHERE RankingDayNum <= 133 AND OrdinalRank IS NOT NULL
),
r AS (
  SELECT * FROM named
  QUALIFY row_number() OVER (PARTITION BY Season, system_name, TeamID ORDER BY RankingDayNum DESC, OrdinalRank) = 1
),
n AS (SELECT Season, COUNT(*) AS n_played FROM tourney_games GROUP BY Season)
SELECT t.Season AS season, w.system_name, COUNT(*)::BIGINT AS n_games,
       COUNT(*) FILTER (w.OrdinalRank < l.OrdinalRank)::BIGINT AS correct,
       COUNT(*) FILTER (w.OrdinalRank < l.OrdinalRank)::DOUBLE / COUNT(*) AS accuracy,
       COUNT(*)::DOUBLE / any_value(n_played) AS coverage
FROM tourney_games t
JOIN r w ON w.Season = t.Season AND w.TeamID = t.WTeamID
JOIN r l ON l.Season = t.Season AND l.TeamID = t.LTeamID AND l.system_name = w.system_name
JOIN n ON n.Season = t.Season
WHERE w.OrdinalRank <> l.OrdinalRank
GROUP BY t.Season, w.system_name
"""

_ROUND_SQL = " ".join(f"WHEN DayNum IN ({', '.join(map(str, days))}) THEN {r}" for r, days in ROUND_DAYS.items())
_STANDARDISED = ", ".join(
    f"COALESCE(({f} - AVG({f}) OVER ()) / COALESCE(NULLIF(STDDEV_POP({f}) OVER (), 0), 1), 0) AS {f}" for f in FEATURES
)

SIMILAR_PAST_TEAMS_SQL = f"""
WITH t AS (
  SELECT p.season, p.team_id, {_STANDARDISED}
  FROM ({TEAM_PROFILES_SQL}) p SEMI JOIN seeds s ON s.Season = p.season AND s.TeamID = p.team_id
  WHERE p.season = 2026 OR (p.season < 2026 AND p.season IN (SELECT Season FROM tourney_games))
),
pairs AS (
  SELECT a.team_id, b.season AS past_season, b.team_id AS past_team_id,
         ROUND(SQRT({" + ".join(f"(a.{f} - b.{f}) ** 2" for f in FEATURES)}), 9) AS distance
  FROM t a JOIN t b ON a.season = 2026 AND b.season < 2026
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY team_id ORDER BY distance, past_season, past_team_id)::INTEGER AS position FROM pairs
)
SELECT r.team_id, r.position, r.past_season, r.past_team_id, r.distance,
       COALESCE((SELECT MAX(CASE {_ROUND_SQL} END) FROM tourney_games g
                 WHERE g.Season = r.past_season AND g.WTeamID = r.past_team_id), 0)::INTEGER AS rounds_won
FROM ranked r WHERE r.position <= 5
"""
