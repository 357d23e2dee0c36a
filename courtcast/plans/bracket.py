"""Bracket jobs: the field, every possible matchup, exact odds and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions import standin_win_probability
from courtcast.operators import bracket as bracket_ops
from courtcast.operators import prep
from courtcast.operators import seeds as seed_ops
from courtcast.operators.ordering import positions
from courtcast.operators.profiles import DIFF_COLUMNS
from courtcast.plans.profiles import TEAM_PROFILES_SQL, build_profiles
from courtcast.plans.training import MATCHUP_FEATURES_SQL, TABULAR_TRAINING_SET_SQL, tabular_set
from courtcast.session import materialize
from courtcast.sources import Tables, open_tables

BRACKET = ["season", "league_id"]
STANDIN_BRACKET = ["season", "bracket_no"]


def field_pairs(tables: Tables) -> DataFrame:
    return bracket_ops.bracket_pairs(seed_ops.tournament_field(tables.seeds), BRACKET)


def field_pair_differences(
    tables: Tables, profiles: DataFrame | None = None, pairs: DataFrame | None = None
) -> DataFrame:
    profiles = profiles if profiles is not None else build_profiles(tables)
    return bracket_ops.pair_feature_differences(pairs if pairs is not None else field_pairs(tables), profiles, BRACKET)


def standin_probabilities(differences: DataFrame) -> DataFrame:
    return differences.select(
        *BRACKET,
        "slot_a",
        "slot_b",
        "team_a",
        "team_b",
        "round",
        standin_win_probability(F.col("seed_diff"), F.col("rank_diff")).alias("p_a"),
    )


def standin_odds(tables: Tables) -> DataFrame:
    probs = materialize(standin_probabilities(field_pair_differences(tables)))
    return bracket_ops.advancement_odds(seed_ops.tournament_field(tables.seeds), probs, BRACKET)


# --- jobs -----------------------------------------------------------------


def tournament_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per league and season, the first 64 seed rows in label order with their bracket slots."""
    return seed_ops.tournament_field(open_tables(spark, data_dir).seeds)


def bracket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of field slots of each bracket with the round in which they would meet."""
    return field_pairs(open_tables(spark, data_dir))


def field_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display name of every field team, the id as text when the name is unknown."""
    tables = open_tables(spark, data_dir)
    names = bracket_ops.team_names(seed_ops.tournament_field(tables.seeds), tables.teams)
    return names.select(*BRACKET, "slot", "team_id", "team_name")


def field_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven profile differences for every possible bracket matchup, nulls kept."""
    return field_pair_differences(open_tables(spark, data_dir))


def scaled_field_pair_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bracket differences with training medians filled in, then standardised with
    the training table's statistics (never the field's own)."""
    tables = open_tables(spark, data_dir)
    profiles = build_profiles(tables)
    training = tabular_set(tables, profiles)
    scaler = prep.fit_scaler(training.filled, DIFF_COLUMNS)
    filled = prep.fill_nulls(field_pair_differences(tables, profiles), training.medians, DIFF_COLUMNS)
    return prep.standardize(filled, scaler, DIFF_COLUMNS)


def matchup_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(earlier slot wins) for every bracket matchup from the fixed seed-and-rank scorer."""
    return standin_probabilities(field_pair_differences(open_tables(spark, data_dir)))


def advancement_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact odds of reaching each round for every field team, under the fixed seed-and-rank scorer."""
    return standin_odds(open_tables(spark, data_dir))


def standin_bracket_odds(spark: SparkSession, data_dir: str, size: int = 64) -> DataFrame:
    """Odds at scale: each season's profiles cut by team id into full brackets of ``size``.

    Numbering by id within a season uses the distributed :func:`positions`;
    an incomplete last bracket is dropped.
    """
    profiles = build_profiles(open_tables(spark, data_dir)).select("season", "team_id", "seed", "rank")
    numbered = positions(profiles, ["season"], [F.col("team_id").asc()], name="_n")
    per_season = numbered.groupBy(F.col("season").alias("_season")).agg(F.count(F.lit(1)).alias("_total"))
    field = (
        numbered.join(F.broadcast(per_season), numbered["season"] == per_season["_season"])
        .where(F.floor((F.col("_n") - 1) / size) < F.floor(F.col("_total") / size))
        .select(
            "season",
            F.floor((F.col("_n") - 1) / size).cast("long").alias("bracket_no"),
            ((F.col("_n") - 1) % size).cast("int").alias("slot"),
            "team_id",
            "seed",
            "rank",
        )
    )
    field = materialize(field)
    pairs = bracket_ops.bracket_pairs(field.drop("seed", "rank"), STANDIN_BRACKET)
    a = field.select(*STANDIN_BRACKET, F.col("slot").alias("slot_a"), F.col("seed").alias("seed_a"), F.col("rank").alias("rank_a"))
    b = field.select(*STANDIN_BRACKET, F.col("slot").alias("slot_b"), F.col("seed").alias("seed_b"), F.col("rank").alias("rank_b"))
    probs = (
        pairs.join(a, [*STANDIN_BRACKET, "slot_a"])
        .join(b, [*STANDIN_BRACKET, "slot_b"])
        .select(
            *STANDIN_BRACKET,
            "slot_a",
            "slot_b",
            "round",
            standin_win_probability(
                (F.col("seed_a") - F.col("seed_b")).cast("double"), (F.col("rank_a") - F.col("rank_b")).cast("double")
            ).alias("p_a"),
        )
    )
    return bracket_ops.advancement_odds(field.select(*STANDIN_BRACKET, "slot", "team_id"), probs, STANDIN_BRACKET)


def advancement_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each team won a game of each knockout round, per league, from played tournaments."""
    tables = open_tables(spark, data_dir)
    return bracket_ops.advancement_counts(tables.tourney_games, tables.seeds)


def odds_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advancement odds ranked, named and formatted per bracket and round."""
    tables = open_tables(spark, data_dir)
    names = bracket_ops.team_names(seed_ops.tournament_field(tables.seeds), tables.teams)
    return bracket_ops.odds_leaderboard(standin_odds(tables), names, BRACKET)


def standin_odds_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per played league-season and round, how well the seed-and-rank odds foresaw the winners."""
    tables = open_tables(spark, data_dir)
    return bracket_ops.odds_backtest(standin_odds(tables), tables.tourney_games, BRACKET)


# --- reference SQL --------------------------------------------------------

TOURNAMENT_FIELD_SQL = """
SELECT season, league_id, slot, team_id, seed_label FROM (
  SELECT Season AS season, LeagueID AS league_id, TeamID AS team_id, Seed AS seed_label,
         CAST(ROW_NUMBER() OVER (PARTITION BY Season, LeagueID ORDER BY Seed COLLATE "C", TeamID) - 1 AS INTEGER) AS slot
  FROM seeds
) WHERE slot < 64
"""

BRACKET_PAIRS_SQL = f"""
SELECT a.season, a.league_id, a.slot AS slot_a, b.slot AS slot_b, a.team_id AS team_a, b.team_id AS team_b,
       CAST(floor(log2(xor(a.slot, b.slot))) + 1 AS INTEGER) AS round
FROM ({TOURNAMENT_FIELD_SQL}) a JOIN ({TOURNAMENT_FIELD_SQL}) b
  ON a.season = b.season AND a.league_id = b.league_id AND a.slot < b.slot
"""

FIELD_TEAM_NAMES_SQL = f"""
SELECT f.season, f.league_id, f.slot, f.team_id, COALESCE(t.TeamName, CAST(f.team_id AS VARCHAR)) AS team_name
FROM ({TOURNAMENT_FIELD_SQL}) f LEFT JOIN teams t ON t.TeamID = f.team_id
"""

_PAIR_DIFFS = ",\n       ".join(
    f"CAST(pa.{c[:-5]} AS DOUBLE) - CAST(pb.{c[:-5]} AS DOUBLE) AS {c}" for c in DIFF_COLUMNS
)

FIELD_PAIR_FEATURES_SQL = f"""
SELECT bp.season, bp.league_id, bp.slot_a, bp.slot_b, bp.team_a, bp.team_b, bp.round,
       {_PAIR_DIFFS}
FROM ({BRACKET_PAIRS_SQL}) bp
JOIN ({TEAM_PROFILES_SQL}) pa ON pa.season = bp.season AND pa.team_id = bp.team_a
JOIN ({TEAM_PROFILES_SQL}) pb ON pb.season = bp.season AND pb.team_id = bp.team_b
"""

_SCALED_PAIRS = ",\n       ".join(
    f"(COALESCE(f.{c}, st.med_{c}) - st.mean_{c}) / st.scale_{c} AS {c}" for c in DIFF_COLUMNS
)
_TRAIN_STATS = ", ".join(
    f"quantile_cont(m.{c}, 0.5) AS med_{c}" for c in DIFF_COLUMNS
)
_FILLED_STATS = ", ".join(
    f"AVG({c}) AS mean_{c}, CASE WHEN STDDEV_POP({c}) = 0 THEN 1.0 ELSE STDDEV_POP({c}) END AS scale_{c}"
    for c in DIFF_COLUMNS
)

SCALED_FIELD_PAIR_FEATURES_SQL = f"""
WITH st AS (
  SELECT * FROM (SELECT {_FILLED_STATS} FROM ({TABULAR_TRAINING_SET_SQL}))
  CROSS JOIN (SELECT {_TRAIN_STATS} FROM ({MATCHUP_FEATURES_SQL}) m)
)
SELECT f.season, f.league_id, f.slot_a, f.slot_b, f.team_a, f.team_b, f.round,
       {_SCALED_PAIRS}
FROM ({FIELD_PAIR_FEATURES_SQL}) f CROSS JOIN st
"""

MATCHUP_PROBABILITIES_SQL = f"""
SELECT season, league_id, slot_a, slot_b, team_a, team_b, round,
       1.0 / (1.0 + exp(0.1 * seed_diff + 0.002 * rank_diff)) AS p_a
FROM ({FIELD_PAIR_FEATURES_SQL})
"""

ADVANCEMENT_COUNTS_SQL = """
WITH o AS (
  SELECT g.Season AS season, g.WTeamID AS team_id, s.LeagueID AS league_id,
         CASE WHEN g.DayNum IN (136, 137) THEN 1 WHEN g.DayNum IN (138, 139) THEN 2
              WHEN g.DayNum IN (143, 144) THEN 3 WHEN g.DayNum IN (145, 146) THEN 4
              WHEN g.DayNum = 152 THEN 5 WHEN g.DayNum = 154 THEN 6 END AS round
  FROM tourney_games g LEFT JOIN seeds s ON s.Season = g.Season AND s.TeamID = g.WTeamID
), k AS (SELECT * FROM o WHERE round IS NOT NULL),
r AS (SELECT league_id, COUNT(DISTINCT season)::BIGINT AS runs FROM k GROUP BY league_id),
c AS (SELECT league_id, round, team_id, COUNT(*)::BIGINT AS n FROM k GROUP BY league_id, round, team_id)
SELECT c.league_id, CAST(c.round AS INTEGER) AS round,
       CASE 64 >> c.round WHEN 32 THEN 'Round of 32' WHEN 16 THEN 'Sweet 16' WHEN 8 THEN 'Elite Eight'
            WHEN 4 THEN 'Final Four' WHEN 2 THEN 'Championship' WHEN 1 THEN 'Champion' END AS round_label,
       c.team_id, c.n, r.runs, c.n::DOUBLE / r.runs AS share
FROM c LEFT JOIN r ON c.league_id IS NOT DISTINCT FROM r.league_id
"""
