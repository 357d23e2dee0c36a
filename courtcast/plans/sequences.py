"""Sequence jobs: recent-form sequences, matchup tensors and their scaling."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.operators import results as result_ops
from courtcast.operators import sequences as seq_ops
from courtcast.plans.bracket import BRACKET, BRACKET_PAIRS_SQL, field_pairs
from courtcast.plans.profiles import (
    CONFERENCE_STRENGTH_SQL,
    PARSED_SEEDS_SQL,
    RANKING_SNAPSHOT_SQL,
    TARGET_SEASON,
    ProfileParts,
    profile_parts,
    write_table,
)
from courtcast.plans.training import MIRRORED_PAIRS_SQL
from courtcast.session import fresh_path, materialize
from courtcast.sources import Tables, open_tables

PAIR_OUT = ["game_id", "season", "team_a", "team_b", "target"]


def padded_table(tables: Tables) -> DataFrame:
    recent = seq_ops.recent_games(result_ops.per_game_scores(tables.games))
    return seq_ops.padded_sequences(seq_ops.team_sequences(recent))


@dataclass
class SequenceSet:
    """Kept mirrored rows with unscaled tensors, and the channel statistics fitted on them."""

    parts: ProfileParts
    padded: DataFrame
    raw: DataFrame
    scaler: DataFrame


def sequence_set(tables: Tables, parts: ProfileParts | None = None, scaler: DataFrame | None = None) -> SequenceSet:
    """The kept rows; a ``scaler`` fitted earlier is used in place of their own."""
    parts = parts if parts is not None else profile_parts(tables)
    padded = padded_table(tables)
    dims = seq_ops.sequence_dimensions(padded, parts.strength, parts.seeds, parts.snapshot)
    pairs = seq_ops.sequence_pairs(tables.tourney_games, dims)
    raw = materialize(seq_ops.with_raw_tensor(seq_ops.with_differences(pairs)).drop("padded_a", "padded_b"))
    return SequenceSet(parts, padded, raw, scaler if scaler is not None else seq_ops.tensor_scaler(raw))


def training_tensors(seqs: SequenceSet) -> DataFrame:
    return seq_ops.scale_tensors(seqs.raw, seqs.scaler).select(*PAIR_OUT, "tensor")


def team_tensors(seqs: SequenceSet, season: int = TARGET_SEASON) -> DataFrame:
    padded = seqs.padded.where(F.col("season") == season)
    raw = seq_ops.team_raw_tensors(padded, seqs.parts.strength, seqs.parts.seeds, seqs.parts.snapshot)
    return seq_ops.scale_tensors(raw, seqs.scaler)


def bracket_tensors(
    tables: Tables, seqs: SequenceSet, season: int = TARGET_SEASON, pairs: DataFrame | None = None
) -> DataFrame:
    pairs = pairs if pairs is not None else field_pairs(tables).where(F.col("season") == season)
    return seq_ops.pair_tensor_differences(pairs, team_tensors(seqs, season), BRACKET)


# --- jobs -----------------------------------------------------------------


def per_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One score row per team and game: points, points against, margin and result."""
    return result_ops.per_game_scores(open_tables(spark, data_dir).games)


def ordered_team_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team-season's games numbered in play order, same-day games by a fixed rule."""
    return seq_ops.ordered_team_games(per_game_scores(spark, data_dir))


def recent_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each team-season's last fifteen games, numbered oldest first."""
    return seq_ops.recent_games(per_game_scores(spark, data_dir))


def team_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team-season, the [margin, points] steps of its last fifteen games, oldest first."""
    return seq_ops.team_sequences(recent_games(spark, data_dir))


def padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent-form sequences left-padded with zero steps to fifteen steps."""
    return padded_table(open_tables(spark, data_dir))


def _kept_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = open_tables(spark, data_dir)
    parts = profile_parts(tables)
    dims = seq_ops.sequence_dimensions(padded_table(tables), parts.strength, parts.seeds, parts.snapshot)
    return seq_ops.sequence_pairs(tables.tourney_games, dims)


def sequence_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirrored tournament rows whose teams have a sequence, conference row, seed and snapshot row."""
    return _kept_pairs(spark, data_dir).drop("padded_a", "padded_b")


def sequence_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step-by-step difference of the two teams' padded sequences per kept row."""
    return seq_ops.with_differences(_kept_pairs(spark, data_dir)).select("game_id", "target", "diff")


def raw_pair_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unscaled 15-by-5 tensor per kept mirrored tournament row."""
    pairs = seq_ops.with_raw_tensor(seq_ops.with_differences(_kept_pairs(spark, data_dir)))
    return pairs.select("game_id", "target", "tensor")


def tensor_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tensor channel, mean and population deviation over all kept rows and steps."""
    return sequence_set(open_tables(spark, data_dir)).scaler


def sequence_training_set(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Whole job: scaled 15-by-5 tensors with labels for every kept mirrored row, written as a table."""
    tensors = training_tensors(sequence_set(open_tables(spark, data_dir)))
    return write_table(tensors, out_path or fresh_path(spark, "sequence_training_set"))


def scaled_team_tensors(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Whole job: each target-season team's scaled tensor, written as a table."""
    tensors = team_tensors(sequence_set(open_tables(spark, data_dir)))
    return write_table(tensors, out_path or fresh_path(spark, "scaled_team_tensors"))


def field_pair_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team A's scaled tensor minus team B's for every possible target-season bracket matchup."""
    tables = open_tables(spark, data_dir)
    return bracket_tensors(tables, sequence_set(tables)).drop("round")


# --- reference SQL --------------------------------------------------------

PER_GAME_SCORES_SQL = """
SELECT Season AS season, DayNum AS day_num, WTeamID AS team_id, WScore AS pts, LScore AS opp_pts,
       WScore - LScore AS pt_diff, 1 AS win FROM games
UNION ALL
SELECT Season, DayNum, LTeamID, LScore, WScore, LScore - WScore, 0 FROM games
"""

ORDERED_TEAM_GAMES_SQL = f"""
SELECT season, team_id,
       CAST(ROW_NUMBER() OVER (PARTITION BY season, team_id ORDER BY day_num, win DESC, pts, opp_pts) AS INTEGER)
           AS game_index,
       day_num, pts, opp_pts, pt_diff, win
FROM ({PER_GAME_SCORES_SQL})
"""

RECENT_GAMES_SQL = f"""
SELECT season, team_id, CAST(game_index - GREATEST(n - 15, 0) AS INTEGER) AS step, day_num, pts, opp_pts, pt_diff
FROM (SELECT *, COUNT(*) OVER (PARTITION BY season, team_id) AS n FROM ({ORDERED_TEAM_GAMES_SQL}))
WHERE game_index > n - 15
"""

TEAM_SEQUENCES_SQL = f"""
SELECT season, team_id, list([pt_diff, pts] ORDER BY step) AS sequence, CAST(COUNT(*) AS INTEGER) AS n_steps
FROM ({RECENT_GAMES_SQL}) GROUP BY season, team_id
"""

PADDED_SEQUENCES_SQL = f"""
SELECT season, team_id,
       list_concat(list_transform(range(15 - n_steps), lambda x: [0, 0]), sequence) AS padded
FROM ({TEAM_SEQUENCES_SQL})
"""

_DIMS_SQL = f"""
SELECT p.season, p.team_id, p.padded, cs.conf_strength_index AS conf, ps.seed, COALESCE(rs.rank, 362) AS rank
FROM ({PADDED_SEQUENCES_SQL}) p
JOIN ({CONFERENCE_STRENGTH_SQL}) cs ON cs.season = p.season AND cs.team_id = p.team_id
JOIN ({PARSED_SEEDS_SQL}) ps ON ps.season = p.season AND ps.team_id = p.team_id
JOIN ({RANKING_SNAPSHOT_SQL}) rs ON rs.season = p.season AND rs.team_id = p.team_id
"""

_KEPT_SQL = f"""
SELECT m.game_id, m.season, m.team_a, m.team_b, m.target,
       a.conf AS conf_a, b.conf AS conf_b, a.seed AS seed_a, b.seed AS seed_b, a.rank AS rank_a, b.rank AS rank_b,
       a.padded AS padded_a, b.padded AS padded_b
FROM ({MIRRORED_PAIRS_SQL}) m
JOIN ({_DIMS_SQL}) a ON a.season = m.season AND a.team_id = m.team_a
JOIN ({_DIMS_SQL}) b ON b.season = m.season AND b.team_id = m.team_b
"""

SEQUENCE_PAIRS_SQL = f"""
SELECT game_id, season, team_a, team_b, target, conf_a, conf_b, seed_a, seed_b, rank_a, rank_b FROM ({_KEPT_SQL})
"""

_DIFF_EXPR = (
    "list_transform(range(15), lambda k: [padded_a[k + 1][1] - padded_b[k + 1][1], "
    "padded_a[k + 1][2] - padded_b[k + 1][2]])"
)

SEQUENCE_DIFFERENCES_SQL = f"SELECT game_id, target, {_DIFF_EXPR} AS diff FROM ({_KEPT_SQL})"

_RAW_SQL = f"""
SELECT *, list_transform(diff, lambda x: [CAST(x[1] AS DOUBLE), CAST(x[2] AS DOUBLE), conf_a - conf_b,
                                     CAST(seed_a - seed_b AS DOUBLE), CAST(rank_a - rank_b AS DOUBLE)]) AS tensor
FROM (SELECT *, {_DIFF_EXPR} AS diff FROM ({_KEPT_SQL}))
"""

RAW_PAIR_TENSORS_SQL = f"SELECT game_id, target, tensor FROM ({_RAW_SQL})"

_CHANNEL_NAMES = ["pt_diff", "pts", "conf_strength_index", "seed", "rank"]

TENSOR_SCALER_SQL = f"""
WITH s AS (SELECT unnest(tensor) AS v FROM ({_RAW_SQL}))
{" UNION ALL ".join(
    f"SELECT {i} AS channel, '{n}' AS name, AVG(v[{i + 1}]) AS mean, "
    f"CASE WHEN STDDEV_POP(v[{i + 1}]) = 0 THEN 1.0 ELSE STDDEV_POP(v[{i + 1}]) END AS scale FROM s"
    for i, n in enumerate(_CHANNEL_NAMES)
)}
"""

_STAT_ROW_SQL = f"""
SELECT {", ".join(f"MAX(CASE WHEN channel = {i} THEN mean END) AS m{i}, MAX(CASE WHEN channel = {i} THEN scale END) AS s{i}" for i in range(5))}
FROM ({TENSOR_SCALER_SQL})
"""

_SCALE_EXPR = (
    "list_transform(tensor, lambda x: ["
    + ", ".join(f"(x[{i + 1}] - st.m{i}) / st.s{i}" for i in range(5))
    + "])"
)

SEQUENCE_TRAINING_SET_SQL = f"""
SELECT r.game_id, r.season, r.team_a, r.team_b, r.target, {_SCALE_EXPR.replace("tensor,", "r.tensor,")} AS tensor
FROM ({_RAW_SQL}) r CROSS JOIN ({_STAT_ROW_SQL}) st
"""

_TEAM_RAW_SQL = f"""
SELECT p.season, p.team_id,
       list_transform(p.padded, lambda x: [CAST(x[1] AS DOUBLE), CAST(x[2] AS DOUBLE),
           CAST(COALESCE(cs.conf_strength_index, 0) AS DOUBLE), CAST(COALESCE(ps.seed, 17) AS DOUBLE),
           CAST(COALESCE(rs.rank, 362) AS DOUBLE)]) AS tensor
FROM ({PADDED_SEQUENCES_SQL}) p
LEFT JOIN ({CONFERENCE_STRENGTH_SQL}) cs ON cs.season = p.season AND cs.team_id = p.team_id
LEFT JOIN ({PARSED_SEEDS_SQL}) ps ON ps.season = p.season AND ps.team_id = p.team_id
LEFT JOIN ({RANKING_SNAPSHOT_SQL}) rs ON rs.season = p.season AND rs.team_id = p.team_id
WHERE p.season = 2026
"""

SCALED_TEAM_TENSORS_SQL = f"""
SELECT t.season, t.team_id, {_SCALE_EXPR.replace("tensor,", "t.tensor,")} AS tensor
FROM ({_TEAM_RAW_SQL}) t CROSS JOIN ({_STAT_ROW_SQL}) st
"""

FIELD_PAIR_TENSORS_SQL = f"""
SELECT bp.season, bp.league_id, bp.slot_a, bp.slot_b, bp.team_a, bp.team_b,
       list_transform(range(15), lambda k: list_transform(range(5), lambda c: ta.tensor[k + 1][c + 1] - tb.tensor[k + 1][c + 1]))
           AS tensor
FROM ({BRACKET_PAIRS_SQL}) bp
JOIN ({SCALED_TEAM_TENSORS_SQL}) ta ON ta.season = bp.season AND ta.team_id = bp.team_a
JOIN ({SCALED_TEAM_TENSORS_SQL}) tb ON tb.season = bp.season AND tb.team_id = bp.team_b
WHERE bp.season = 2026
"""
