"""Tournament games as labelled, mirrored team pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions import md5_unit_bucket
from courtcast.operators.ordering import positions
from courtcast.operators.profiles import DIFF_COLUMNS, FEATURES

SPLIT_SEED = 42
VALIDATION_SHARE = 0.2

PAIR_COLUMNS = ["game_id", "season", "team_a", "team_b", "target"]


def game_id(season, winner, loser):
    """'<season>_<winner>_<loser>': unique per tournament game."""
    return F.concat_ws("_", season.cast("string"), winner.cast("string"), loser.cast("string"))


def mirrored_pairs(tourney: DataFrame) -> DataFrame:
    """Each game as a winner-first row (target 1) and a loser-first row (target 0)."""
    gid = game_id(F.col("Season"), F.col("WTeamID"), F.col("LTeamID"))
    win = F.struct(
        gid.alias("game_id"),
        F.col("Season").alias("season"),
        F.col("WTeamID").alias("team_a"),
        F.col("LTeamID").alias("team_b"),
        F.lit(1).alias("target"),
    )
    loss = F.struct(
        gid.alias("game_id"),
        F.col("Season").alias("season"),
        F.col("LTeamID").alias("team_a"),
        F.col("WTeamID").alias("team_b"),
        F.lit(0).alias("target"),
    )
    return tourney.select(F.inline(F.array(win, loss)))


def validation_flag(game: F.Column, seed: int = SPLIT_SEED, share: float = VALIDATION_SHARE) -> F.Column:
    """True for about ``share`` of games, from a hash of the seeded game id.

    A hash of the game key (not ``rand``) keeps both mirrors together and
    makes the split independent of row order and partitioning.
    """
    text = F.concat(F.lit(f"{seed}:"), game)
    return md5_unit_bucket(text, 10000) < int(round(share * 10000))


def train_val_split(pairs: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    return pairs.select(*PAIR_COLUMNS, validation_flag(F.col("game_id"), seed).alias("is_val"))


def shuffled_rows(pairs: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """A reproducible shuffle: position of each row when sorted by a seeded md5 of its key."""
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("game_id"), F.lit(":"), F.col("target").cast("string")))
    keyed = pairs.select("game_id", "target", key.alias("_shuffle_key"))
    numbered = positions(keyed, [], [F.col("_shuffle_key").asc()], name="shuffle_pos")
    return numbered.select("game_id", "target", F.col("shuffle_pos").cast("long"))


def _profile_side(profiles: DataFrame, tag: str) -> DataFrame:
    return profiles.select(
        F.col("season"),
        F.col("team_id").alias(f"team_{tag}"),
        *[F.col(f).cast("double").alias(f"{f}_{tag}") for f in FEATURES],
    )


def matchup_features(tourney: DataFrame, profiles: DataFrame) -> DataFrame:
    """Eleven team-A-minus-team-B profile differences per mirrored row.

    Games whose two teams both have a profile are joined once, winner first;
    the loser-first mirror takes the same difference the other way round, so the profile joins read
    each game once rather than twice.
    """
    games = tourney.select(
        game_id(F.col("Season"), F.col("WTeamID"), F.col("LTeamID")).alias("game_id"),
        F.col("Season").alias("season"),
        F.col("WTeamID").alias("team_w"),
        F.col("LTeamID").alias("team_l"),
    )
    joined = games.join(_profile_side(profiles, "w"), ["season", "team_w"], "inner").join(
        _profile_side(profiles, "l"), ["season", "team_l"], "inner"
    )
    diffs = {f: F.col(f"{f}_w") - F.col(f"{f}_l") for f in FEATURES}
    win = F.struct(
        F.col("game_id"),
        F.col("season"),
        F.col("team_w").alias("team_a"),
        F.col("team_l").alias("team_b"),
        F.lit(1).alias("target"),
        *[diffs[f].alias(f"{f}_diff") for f in FEATURES],
    )
    loss = F.struct(
        F.col("game_id"),
        F.col("season"),
        F.col("team_l").alias("team_a"),
        F.col("team_w").alias("team_b"),
        F.lit(0).alias("target"),
        *[(F.col(f"{f}_l") - F.col(f"{f}_w")).alias(f"{f}_diff") for f in FEATURES],
    )
    return joined.select(F.inline(F.array(win, loss))).select(*PAIR_COLUMNS, *DIFF_COLUMNS)
