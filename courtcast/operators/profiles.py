"""Team-season profiles: season statistics enriched with strength, seed and rank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.results import STATS_COLUMNS

UNSEEDED = 17
UNRANKED = 362

PROFILE_COLUMNS = STATS_COLUMNS + ["conf_strength_index", "seed", "rank", "adj_point_diff", "adj_win_pct"]

# The eleven profile figures compared between two teams, in model order.
FEATURES = [
    "adj_win_pct",
    "fg_pct",
    "adj_point_diff",
    "avg_points",
    "avg_opp_points",
    "avg_fgm",
    "avg_fga",
    "avg_to",
    "conf_strength_index",
    "seed",
    "rank",
]
DIFF_COLUMNS = [f"{f}_diff" for f in FEATURES]


def team_profiles(
    stats: DataFrame,
    strength: DataFrame,
    seeds: DataFrame,
    snapshot: DataFrame,
    unseeded: int = UNSEEDED,
    unranked: int = UNRANKED,
) -> DataFrame:
    """One row per season_stats row with conference strength, seed and rank attached.

    All three dimensions are keyed by (season, team_id), the key the
    statistics are already partitioned by, so the left joins add no shuffle
    of the statistics side. Missing seeds and ranks take fixed fill values;
    a missing strength stays null and nulls the adjusted figures.
    """
    key = ["season", "team_id"]
    profile = (
        stats.join(strength.select(*key, "conf_strength_index"), key, "left")
        .join(seeds.select(*key, "seed"), key, "left")
        .join(snapshot.select(*key, "rank"), key, "left")
    )
    return profile.select(
        *STATS_COLUMNS,
        "conf_strength_index",
        F.coalesce(F.col("seed"), F.lit(unseeded)).cast("int").alias("seed"),
        F.coalesce(F.col("rank"), F.lit(unranked)).cast("int").alias("rank"),
        (F.col("point_diff") * F.col("conf_strength_index")).alias("adj_point_diff"),
        (F.col("win_pct") * F.col("conf_strength_index")).alias("adj_win_pct"),
    )


def profile_coverage(
    stats: DataFrame, strength: DataFrame, seeds: DataFrame, snapshot: DataFrame, n_games: int = 15
) -> DataFrame:
    """Per season: profiles lacking strength, rank or seed, and short or long ones."""
    key = ["season", "team_id"]
    marked = (
        stats.select(*key, "total_games")
        .join(strength.select(*key, "conf_strength_index"), key, "left")
        .join(seeds.select(*key, F.lit(1).alias("_seeded")), key, "left")
        .join(snapshot.select(*key, "rank"), key, "left")
    )

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("long")

    return marked.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_profiles"),
        n(F.col("conf_strength_index").isNull()).alias("n_null_strength"),
        n(F.col("rank").isNull()).alias("n_no_rank"),
        n(F.col("_seeded").isNull()).alias("n_unseeded"),
        n(F.col("total_games") < n_games).alias("n_short"),
        n(F.col("total_games") > n_games).alias("n_long"),
    )
