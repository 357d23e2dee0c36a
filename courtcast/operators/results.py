"""Regular-season results: per-team unpivots and season statistics.

Season statistics are kept as exact running sums and non-null counts (the
"sums" table) and turned into means only at the end, so batch builds,
incremental merges and streaming updates all share one mergeable state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions import ratio

KEY = ["season", "team_id"]

# Own/opponent columns of a team row and the W/L source column suffix.
_SIDE_COLUMNS = [
    ("points", "opp_points", "Score"),
    ("fgm", "opp_fgm", "FGM"),
    ("fga", "opp_fga", "FGA"),
    ("turnovers", "opp_turnovers", "TO"),
]

# Mean columns of season_stats and the team_games column each averages.
_MEANS = [
    ("avg_points", "points"),
    ("avg_opp_points", "opp_points"),
    ("avg_fgm", "fgm"),
    ("avg_fga", "fga"),
    ("avg_to", "turnovers"),
]

STATS_COLUMNS = [
    "season",
    "team_id",
    "total_games",
    "total_wins",
    "avg_points",
    "avg_opp_points",
    "avg_fgm",
    "avg_fga",
    "avg_to",
    "win_pct",
    "fg_pct",
    "point_diff",
]


def _side(own: str, opp: str, win: int):
    cols = [
        F.col("Season").alias("season"),
        F.col("DayNum").alias("day_num"),
        F.col(f"{own}TeamID").alias("team_id"),
        F.col(f"{opp}TeamID").alias("opp_team_id"),
    ]
    for mine, theirs, src in _SIDE_COLUMNS:
        cols.append(F.col(f"{own}{src}").alias(mine))
        cols.append(F.col(f"{opp}{src}").alias(theirs))
    cols.append(F.lit(win).alias("win"))
    return F.struct(*cols)


def team_games(games: DataFrame) -> DataFrame:
    """Two rows per game, winner then loser, each with own and opponent figures.

    One scan: both rows come from a two-element array exploded in place, not
    from a union that would read the games twice.
    """
    return games.select(F.inline(F.array(_side("W", "L", 1), _side("L", "W", 0))))


def per_game_scores(games: DataFrame) -> DataFrame:
    """Two score rows per game: own points, opponent points, margin and result."""
    rows = team_games(games)
    return rows.select(
        "season",
        "day_num",
        "team_id",
        F.col("points").alias("pts"),
        F.col("opp_points").alias("opp_pts"),
        (F.col("points") - F.col("opp_points")).alias("pt_diff"),
        "win",
    )


def season_sums(team_rows: DataFrame) -> DataFrame:
    """Exact mergeable state per team-season: row and win counts, and per mean
    column its sum and its non-null count."""
    aggs = [F.count(F.lit(1)).alias("n_games"), F.sum("win").cast("long").alias("n_wins")]
    for out, src in _MEANS:
        aggs.append(F.sum(F.col(src).cast("long")).alias(f"sum_{src}"))
        aggs.append(F.count(src).alias(f"cnt_{src}"))
    return team_rows.groupBy(*KEY).agg(*aggs)


def merge_season_sums(*parts: DataFrame) -> DataFrame:
    """Combine sums tables: counts and sums add, so the merge is exact."""
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    value_cols = [c for c in merged.columns if c not in KEY]
    return merged.groupBy(*KEY).agg(*[F.sum(c).cast("long").alias(c) for c in value_cols])


def finalize_season_stats(sums: DataFrame) -> DataFrame:
    """Means, shares and margins from the sums table."""
    means = {out: ratio(F.col(f"sum_{src}"), F.col(f"cnt_{src}")) for out, src in _MEANS}
    stats = sums.select(
        "season",
        "team_id",
        F.col("n_games").alias("total_games"),
        F.col("n_wins").alias("total_wins"),
        *[expr.alias(out) for out, expr in means.items()],
    )
    return stats.select(
        *STATS_COLUMNS[:9],
        ratio(F.col("total_wins"), F.col("total_games")).alias("win_pct"),
        ratio(F.col("avg_fgm"), F.col("avg_fga")).alias("fg_pct"),
        (F.col("avg_points") - F.col("avg_opp_points")).alias("point_diff"),
    )


def season_stats(games: DataFrame) -> DataFrame:
    """Per team and season: games, wins, mean figures, win share, shooting share and margin.

    Every delivered report counts as a game, repeats included. Partial
    aggregation runs before the shuffle, so a team with many rows costs one
    partial row per input partition.
    """
    return finalize_season_stats(season_sums(team_games(games)))
