"""Profile jobs: from raw results, rankings, conferences and seeds to team profiles.

Each job takes a session and the folder holding the input relations and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over the relations (registered as views under their own names); the
tests run them in DuckDB and compare.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators import conferences as conf_ops
from courtcast.operators import profiles as profile_ops
from courtcast.operators import rankings as rank_ops
from courtcast.operators import results as result_ops
from courtcast.operators import seeds as seed_ops
from courtcast.operators.ordering import positions
from courtcast.session import fresh_path, materialize
from courtcast.sources import Tables, open_tables

TARGET_SEASON = 2026


@dataclass
class ProfileParts:
    """The season statistics and the three dimensions a profile is built from."""

    stats: DataFrame
    strength: DataFrame
    seeds: DataFrame
    snapshot: DataFrame

    def profiles(self) -> DataFrame:
        return profile_ops.team_profiles(self.stats, self.strength, self.seeds, self.snapshot)

    def materialized(self) -> ProfileParts:
        """The same parts written once to the shared folder.

        Each part has one row per team-season, far smaller than the results
        and rankings it is built from, so jobs that read the parts several
        times write them once instead of re-aggregating the raw tables.
        """
        return ProfileParts(
            materialize(self.stats), materialize(self.strength), materialize(self.seeds), materialize(self.snapshot)
        )


def profile_parts(tables: Tables) -> ProfileParts:
    consensus = rank_ops.consensus_rank(rank_ops.late_season_rankings(tables.rankings))
    members = conf_ops.conference_members_ranked(tables.conferences, consensus)
    return ProfileParts(
        stats=result_ops.season_stats(tables.games),
        strength=conf_ops.conference_strength(members),
        seeds=seed_ops.parsed_seeds(tables.seeds),
        snapshot=rank_ops.ranking_snapshot(tables.rankings),
    )


def build_profiles(tables: Tables) -> DataFrame:
    return profile_parts(tables).profiles()


# --- jobs -----------------------------------------------------------------


def team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each regular-season game as a winner row and a loser row with own and opponent figures."""
    return result_ops.team_games(open_tables(spark, data_dir).games)


def season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-season: games, wins, mean figures, win share, shooting share and margin."""
    return result_ops.season_stats(open_tables(spark, data_dir).games)


def late_season_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranking rows published on day 128 or later, from every system."""
    return rank_ops.late_season_rankings(open_tables(spark, data_dir).rankings)


def consensus_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-season, the mean ordinal rank over all late-season ranking rows."""
    return rank_ops.consensus_rank(late_season_rankings(spark, data_dir))


def conference_members_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conference membership row with the member's consensus rank (null when unranked)."""
    tables = open_tables(spark, data_dir)
    consensus = rank_ops.consensus_rank(rank_ops.late_season_rankings(tables.rankings))
    return conf_ops.conference_members_ranked(tables.conferences, consensus)


def conference_average_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per conference and season, the mean of its ranked members' consensus ranks."""
    return conf_ops.conference_average_rank(conference_members_ranked(spark, data_dir))


def conference_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per membership row, the conference strength index: 365 minus the conference average rank."""
    return conf_ops.conference_strength(conference_members_ranked(spark, data_dir))


def ranking_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team's rank from one system on one day (POM, day 133), no fallback."""
    return rank_ops.ranking_snapshot(open_tables(spark, data_dir).rankings)


def parsed_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seed number of every seed label (its first run of digits)."""
    return seed_ops.parsed_seeds(open_tables(spark, data_dir).seeds)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new path and return the written table."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def team_profiles(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Whole job: build every team-season profile and write it as a table.

    ``out_path`` defaults to a new folder under the shared work folder.
    """
    profiles = build_profiles(open_tables(spark, data_dir))
    return write_table(profiles, out_path or fresh_path(spark, "team_profiles"))


def target_season_profiles(spark: SparkSession, data_dir: str, season: int = TARGET_SEASON) -> DataFrame:
    """Profiles of one season.

    Every profile figure is computed within a season, so the season filter is
    applied to each relation at its scan, below all joins and windows.
    """
    return build_profiles(open_tables(spark, data_dir).for_seasons(season))


def adjusted_strength_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams of each season ranked by conference-adjusted point difference.

    A season holds every team of every league, so the numbering uses the
    distributed :func:`positions` rather than a one-task-per-season window.
    """
    ranked = build_profiles(open_tables(spark, data_dir)).where(F.col("adj_point_diff").isNotNull())
    ranked = ranked.select("season", "team_id", "adj_point_diff", "adj_win_pct", "conf_strength_index")
    numbered = positions(
        ranked,
        ["season"],
        [F.round("adj_point_diff", 6).desc(), F.col("team_id").asc()],
        name="position",
    )
    return numbered.select(
        "season",
        F.col("position").cast("int").alias("position"),
        "team_id",
        "adj_point_diff",
        "adj_win_pct",
        "conf_strength_index",
    )


def profile_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, profiles lacking strength, rank or seed, and short or long seasons."""
    parts = profile_parts(open_tables(spark, data_dir))
    return profile_ops.profile_coverage(parts.stats, parts.strength, parts.seeds, parts.snapshot)


# --- reference SQL --------------------------------------------------------

TEAM_GAMES_SQL = """
SELECT Season AS season, DayNum AS day_num, WTeamID AS team_id, LTeamID AS opp_team_id,
       WScore AS points, LScore AS opp_points, WFGM AS fgm, LFGM AS opp_fgm, WFGA AS fga, LFGA AS opp_fga,
       WTO AS turnovers, LTO AS opp_turnovers, 1 AS win
FROM games
UNION ALL
SELECT Season, DayNum, LTeamID, WTeamID, LScore, WScore, LFGM, WFGM, LFGA, WFGA, LTO, WTO, 0
FROM games
"""

SEASON_STATS_SQL = f"""
WITH tg AS ({TEAM_GAMES_SQL})
SELECT season, team_id, COUNT(*)::BIGINT AS total_games, SUM(win)::BIGINT AS total_wins,
       AVG(points) AS avg_points, AVG(opp_points) AS avg_opp_points, AVG(fgm) AS avg_fgm,
       AVG(fga) AS avg_fga, AVG(turnovers) AS avg_to,
       SUM(win)::DOUBLE / COUNT(*) AS win_pct,
       CASE WHEN AVG(fga) = 0 THEN NULL ELSE AVG(fgm) / AVG(fga) END AS fg_pct,
       AVG(points) - AVG(opp_points) AS point_diff
FROM tg GROUP BY season, team_id
"""

LATE_SEASON_RANKINGS_SQL = """
SELECT Season AS season, RankingDayNum AS ranking_day_num, SystemName AS system_name,
       TeamID AS team_id, OrdinalRank AS ordinal_rank
FROM rankings WHERE RankingDayNum >= 128
"""

CONSENSUS_RANK_SQL = f"""
SELECT season, team_id, AVG(ordinal_rank) AS consensus_rank
FROM ({LATE_SEASON_RANKINGS_SQL}) GROUP BY season, team_id
"""

CONFERENCE_MEMBERS_RANKED_SQL = f"""
SELECT c.Season AS season, c.TeamID AS team_id, c.ConfAbbrev AS conf_abbrev, r.consensus_rank
FROM conferences c LEFT JOIN ({CONSENSUS_RANK_SQL}) r ON c.Season = r.season AND c.TeamID = r.team_id
"""

CONFERENCE_AVERAGE_RANK_SQL = f"""
SELECT season, conf_abbrev, AVG(consensus_rank) AS conf_average_rank
FROM ({CONFERENCE_MEMBERS_RANKED_SQL}) WHERE conf_abbrev IS NOT NULL GROUP BY season, conf_abbrev
"""

CONFERENCE_STRENGTH_SQL = f"""
SELECT m.season, m.team_id, m.conf_abbrev, 365 - a.conf_average_rank AS conf_strength_index
FROM ({CONFERENCE_MEMBERS_RANKED_SQL}) m
LEFT JOIN ({CONFERENCE_AVERAGE_RANK_SQL}) a ON m.season = a.season AND m.conf_abbrev = a.conf_abbrev
"""

RANKING_SNAPSHOT_SQL = """
SELECT Season AS season, TeamID AS team_id, MAX(OrdinalRank) AS rank
FROM rankings WHERE SystemName = 'POM' AND RankingDayNum = 133 GROUP BY Season, TeamID
"""

PARSED_SEEDS_SQL = r"""
SELECT Season AS season, LeagueID AS league_id, TeamID AS team_id, Seed AS seed_label,
       CAST(regexp_extract(Seed, '(\d+)', 1) AS INTEGER) AS seed
FROM seeds
"""

TEAM_PROFILES_SQL = f"""
SELECT s.*, cs.conf_strength_index,
       COALESCE(ps.seed, 17) AS seed, COALESCE(rs.rank, 362) AS rank,
       s.point_diff * cs.conf_strength_index AS adj_point_diff,
       s.win_pct * cs.conf_strength_index AS adj_win_pct
FROM ({SEASON_STATS_SQL}) s
LEFT JOIN ({CONFERENCE_STRENGTH_SQL}) cs ON s.season = cs.season AND s.team_id = cs.team_id
LEFT JOIN ({PARSED_SEEDS_SQL}) ps ON s.season = ps.season AND s.team_id = ps.team_id
LEFT JOIN ({RANKING_SNAPSHOT_SQL}) rs ON s.season = rs.season AND s.team_id = rs.team_id
"""

TARGET_SEASON_PROFILES_SQL = f"SELECT * FROM ({TEAM_PROFILES_SQL}) WHERE season = 2026"

ADJUSTED_STRENGTH_LEADERBOARD_SQL = f"""
SELECT season,
       CAST(ROW_NUMBER() OVER (PARTITION BY season ORDER BY ROUND(adj_point_diff, 6) DESC, team_id) AS INTEGER)
           AS position,
       team_id, adj_point_diff, adj_win_pct, conf_strength_index
FROM ({TEAM_PROFILES_SQL}) WHERE adj_point_diff IS NOT NULL
"""

PROFILE_COVERAGE_SQL = f"""
SELECT s.season, COUNT(*)::BIGINT AS n_profiles,
       COUNT(*) FILTER (WHERE cs.conf_strength_index IS NULL)::BIGINT AS n_null_strength,
       COUNT(*) FILTER (WHERE rs.rank IS NULL)::BIGINT AS n_no_rank,
       COUNT(*) FILTER (WHERE ps.seed IS NULL)::BIGINT AS n_unseeded,
       COUNT(*) FILTER (WHERE s.total_games < 15)::BIGINT AS n_short,
       COUNT(*) FILTER (WHERE s.total_games > 15)::BIGINT AS n_long
FROM ({SEASON_STATS_SQL}) s
LEFT JOIN ({CONFERENCE_STRENGTH_SQL}) cs ON s.season = cs.season AND s.team_id = cs.team_id
LEFT JOIN ({PARSED_SEEDS_SQL}) ps ON s.season = ps.season AND s.team_id = ps.team_id
LEFT JOIN ({RANKING_SNAPSHOT_SQL}) rs ON s.season = rs.season AND s.team_id = rs.team_id
GROUP BY s.season
"""
