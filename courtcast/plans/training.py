"""Tabular training-set jobs: mirrored tournament pairs, feature differences,
median fill, scaling, the train/validation split and metric checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.functions import standin_win_probability
from courtcast.operators import metrics as metric_ops
from courtcast.operators import pairs as pair_ops
from courtcast.operators import prep
from courtcast.operators.profiles import DIFF_COLUMNS
from courtcast.plans.profiles import (
    PARSED_SEEDS_SQL,
    RANKING_SNAPSHOT_SQL,
    TEAM_PROFILES_SQL,
    build_profiles,
    profile_parts,
    write_table,
)
from courtcast.session import fresh_path, materialize
from courtcast.sources import Tables, open_tables


@dataclass
class TabularSet:
    """The feature table and the statistics fitted on all of its rows."""

    features: DataFrame
    medians: DataFrame
    filled: DataFrame


def tabular_set(tables: Tables, profiles: DataFrame | None = None, medians: DataFrame | None = None) -> TabularSet:
    """The training table; ``medians`` fitted earlier are used in place of its own."""
    profiles = profiles if profiles is not None else build_profiles(tables)
    # The feature table is read by the median fit and by the fill: write it once
    # instead of rebuilding the profiles from the raw tables for each read.
    features = materialize(pair_ops.matchup_features(tables.tourney_games, profiles))
    medians = medians if medians is not None else prep.exact_medians(features, DIFF_COLUMNS)
    return TabularSet(features, medians, prep.fill_nulls(features, medians, DIFF_COLUMNS))


# --- jobs -----------------------------------------------------------------


def mirrored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tournament game as a winner-first row (target 1) and a loser-first row (target 0)."""
    return pair_ops.mirrored_pairs(open_tables(spark, data_dir).tourney_games)


def train_val_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training/validation flag per mirrored row, both mirrors of a game together."""
    return pair_ops.train_val_split(mirrored_pairs(spark, data_dir))


def shuffled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible, seeded shuffle position for every mirrored tournament row."""
    return pair_ops.shuffled_rows(mirrored_pairs(spark, data_dir))


def matchup_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven team-A-minus-team-B profile differences per mirrored tournament row."""
    tables = open_tables(spark, data_dir)
    return pair_ops.matchup_features(tables.tourney_games, build_profiles(tables))


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of each of the eleven feature differences over all mirrored tournament rows."""
    return prep.exact_medians(materialize(matchup_features(spark, data_dir)), DIFF_COLUMNS)


def approx_feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based medians of the eleven feature differences, within a 0.1% rank error."""
    return prep.approx_medians(matchup_features(spark, data_dir), DIFF_COLUMNS)


def tabular_training_set(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Whole job: the median-filled eleven-feature training table, written as a table."""
    filled = tabular_set(open_tables(spark, data_dir)).filled
    return write_table(filled, out_path or fresh_path(spark, "tabular_training_set"))


def feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each feature difference over the whole training table."""
    filled = tabular_set(open_tables(spark, data_dir)).filled
    return prep.fit_scaler(filled, DIFF_COLUMNS)


def standardized_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table with every feature difference standardised."""
    filled = materialize(tabular_set(open_tables(spark, data_dir)).filled)
    return prep.standardize(filled, prep.fit_scaler(filled, DIFF_COLUMNS), DIFF_COLUMNS)


def prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the fixed seed-and-rank scorer on the validation rows."""
    tables = open_tables(spark, data_dir)
    features = pair_ops.matchup_features(tables.tourney_games, build_profiles(tables))
    val = features.where(pair_ops.validation_flag(F.col("game_id")))
    scored = val.select("target", standin_win_probability(F.col("seed_diff"), F.col("rank_diff")).alias("p"))
    return metric_ops.prediction_metrics(scored)


def baseline_pick_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, how often the better seed and the better snapshot rank won a tournament game."""
    tables = open_tables(spark, data_dir)
    parts = profile_parts(tables)
    return metric_ops.baseline_pick_accuracy(tables.tourney_games, parts.seeds, parts.snapshot)


# --- reference SQL --------------------------------------------------------

_FEATURES = [c[: -len("_diff")] for c in DIFF_COLUMNS]

MIRRORED_PAIRS_SQL = """
SELECT CAST(Season AS VARCHAR) || '_' || CAST(WTeamID AS VARCHAR) || '_' || CAST(LTeamID AS VARCHAR) AS game_id,
       Season AS season, WTeamID AS team_a, LTeamID AS team_b, 1 AS target FROM tourney_games
UNION ALL
SELECT CAST(Season AS VARCHAR) || '_' || CAST(WTeamID AS VARCHAR) || '_' || CAST(LTeamID AS VARCHAR),
       Season, LTeamID, WTeamID, 0 FROM tourney_games
"""

# Validation membership: first 8 hex digits of md5('42:' || game_id), modulo 10000, below 2000.
_IS_VAL_SQL = "(CAST(('0x' || substr(md5('42:' || game_id), 1, 8)) AS UBIGINT) % 10000) < 2000"

TRAIN_VAL_SPLIT_SQL = f"""
SELECT game_id, season, team_a, team_b, target, {_IS_VAL_SQL} AS is_val FROM ({MIRRORED_PAIRS_SQL})
"""

SHUFFLED_ROWS_SQL = f"""
SELECT game_id, target,
       ROW_NUMBER() OVER (ORDER BY md5('42:' || game_id || ':' || CAST(target AS VARCHAR)))::BIGINT AS shuffle_pos
FROM ({MIRRORED_PAIRS_SQL})
"""

_DIFF_SELECT = ",\n       ".join(f"CAST(pa.{f} AS DOUBLE) - CAST(pb.{f} AS DOUBLE) AS {f}_diff" for f in _FEATURES)

MATCHUP_FEATURES_SQL = f"""
SELECT m.game_id, m.season, m.team_a, m.team_b, m.target,
       {_DIFF_SELECT}
FROM ({MIRRORED_PAIRS_SQL}) m
JOIN ({TEAM_PROFILES_SQL}) pa ON pa.season = m.season AND pa.team_id = m.team_a
JOIN ({TEAM_PROFILES_SQL}) pb ON pb.season = m.season AND pb.team_id = m.team_b
"""

FEATURE_MEDIANS_SQL = f"""
WITH mf AS ({MATCHUP_FEATURES_SQL})
{" UNION ALL ".join(f"SELECT '{c}' AS feature, quantile_cont({c}, 0.5) AS median FROM mf" for c in DIFF_COLUMNS)}
"""

_FILLED_SELECT = ",\n       ".join(f"COALESCE(mf.{c}, md.{c}) AS {c}" for c in DIFF_COLUMNS)
_MEDIAN_ROW = ", ".join(f"quantile_cont({c}, 0.5) AS {c}" for c in DIFF_COLUMNS)

TABULAR_TRAINING_SET_SQL = f"""
WITH mf AS ({MATCHUP_FEATURES_SQL}), md AS (SELECT {_MEDIAN_ROW} FROM mf)
SELECT mf.game_id, mf.season, mf.team_a, mf.team_b, mf.target,
       {_FILLED_SELECT}
FROM mf CROSS JOIN md
"""

FEATURE_SCALER_SQL = f"""
WITH t AS ({TABULAR_TRAINING_SET_SQL})
{" UNION ALL ".join(
    f"SELECT '{c}' AS feature, AVG({c}) AS mean, "
    f"CASE WHEN STDDEV_POP({c}) = 0 THEN 1.0 ELSE STDDEV_POP({c}) END AS scale FROM t"
    for c in DIFF_COLUMNS
)}
"""

_SCALED_SELECT = ",\n       ".join(
    f"({c} - AVG({c}) OVER ()) / CASE WHEN STDDEV_POP({c}) OVER () = 0 THEN 1.0 ELSE STDDEV_POP({c}) OVER () END AS {c}"
    for c in DIFF_COLUMNS
)

STANDARDIZED_FEATURES_SQL = f"""
SELECT game_id, season, team_a, team_b, target,
       {_SCALED_SELECT}
FROM ({TABULAR_TRAINING_SET_SQL})
"""

PREDICTION_METRICS_SQL = f"""
WITH v AS (
  SELECT target, 1.0 / (1.0 + exp(0.1 * seed_diff + 0.002 * rank_diff)) AS p
  FROM ({MATCHUP_FEATURES_SQL}) WHERE {_IS_VAL_SQL}
), c AS (SELECT target, p, LEAST(GREATEST(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16) AS q FROM v)
SELECT COUNT(*)::BIGINT AS n_rows,
       AVG(-(target * ln(q) + (1 - target) * ln(1 - q))) AS log_loss,
       AVG(CASE WHEN (p > 0.5) = (target = 1) THEN 1.0 ELSE 0.0 END) AS accuracy
FROM c
"""

BASELINE_PICK_ACCURACY_SQL = f"""
WITH g AS (SELECT Season AS season, WTeamID AS w, LTeamID AS l FROM tourney_games),
s AS ({PARSED_SEEDS_SQL}), r AS ({RANKING_SNAPSHOT_SQL}),
picks AS (
  SELECT g.season, 'seed' AS predictor, sw.seed AS vw, sl.seed AS vl FROM g
  LEFT JOIN s sw ON sw.season = g.season AND sw.team_id = g.w
  LEFT JOIN s sl ON sl.season = g.season AND sl.team_id = g.l
  UNION ALL
  SELECT g.season, 'rank', rw.rank, rl.rank FROM g
  LEFT JOIN r rw ON rw.season = g.season AND rw.team_id = g.w
  LEFT JOIN r rl ON rl.season = g.season AND rl.team_id = g.l
)
SELECT season, predictor, COUNT(*)::BIGINT AS n_games,
       SUM(CASE WHEN vw < vl THEN 1 ELSE 0 END)::BIGINT AS correct,
       SUM(CASE WHEN vw < vl THEN 1 ELSE 0 END)::DOUBLE / COUNT(*) AS accuracy
FROM picks WHERE vw IS NOT NULL AND vl IS NOT NULL AND vw <> vl
GROUP BY season, predictor
"""
