"""Ordinal rankings: late-season window, consensus rank and a single-system snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LATE_SEASON_DAY = 128
SNAPSHOT_SYSTEM = "POM"
SNAPSHOT_DAY = 133


def _snake(rankings: DataFrame) -> DataFrame:
    return rankings.select(
        F.col("Season").alias("season"),
        F.col("RankingDayNum").alias("ranking_day_num"),
        F.col("SystemName").alias("system_name"),
        F.col("TeamID").alias("team_id"),
        F.col("OrdinalRank").alias("ordinal_rank"),
    )


def late_season_rankings(rankings: DataFrame, min_day: int = LATE_SEASON_DAY) -> DataFrame:
    """Rows published on ``min_day`` or later by any system, post-season included.

    The day filter is a plain comparison on a scan column, so it reaches the
    Parquet reader as a pushed filter.
    """
    return _snake(rankings.where(F.col("RankingDayNum") >= min_day))


def consensus_rank(late: DataFrame) -> DataFrame:
    """Mean ordinal rank per team-season, each ranking row weighted once."""
    return late.groupBy("season", "team_id").agg(F.avg("ordinal_rank").alias("consensus_rank"))


def ranking_snapshot(
    rankings: DataFrame, system: str = SNAPSHOT_SYSTEM, day: int = SNAPSHOT_DAY
) -> DataFrame:
    """Each team's rank from one system on one day, exact spelling, no fallback.

    Exactly repeated rows collapse to one; a null rank stays null.
    """
    picked = rankings.where((F.col("SystemName") == system) & (F.col("RankingDayNum") == day))
    return picked.groupBy(F.col("Season").alias("season"), F.col("TeamID").alias("team_id")).agg(
        F.max("OrdinalRank").alias("rank")
    )


def pre_tournament_ranks(rankings: DataFrame, last_day: int = SNAPSHOT_DAY) -> DataFrame:
    """Each system's latest rank of every team up to ``last_day``; the lowest if that day holds several.

    Null ranks are ignored. System names are compared, and returned, in upper case without outer spaces.
    """
    ranked = _snake(rankings.where((F.col("RankingDayNum") <= last_day) & F.col("OrdinalRank").isNotNull()))
    latest = F.max(F.struct("ranking_day_num", (-F.col("ordinal_rank")).alias("closeness")))
    return (
        ranked.groupBy("season", F.upper(F.trim("system_name")).alias("system_name"), "team_id")
        .agg(latest.alias("latest"))
        .select("season", "system_name", "team_id", (-F.col("latest.closeness")).alias("rank"))
    )
