"""Conference strength: a mean of member means, turned into an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STRENGTH_BASE = 365.0


def conference_members_ranked(conferences: DataFrame, consensus: DataFrame) -> DataFrame:
    """Every membership row with the member's consensus rank, unranked members kept."""
    members = conferences.select(
        F.col("Season").alias("season"), F.col("TeamID").alias("team_id"), F.col("ConfAbbrev").alias("conf_abbrev")
    )
    return members.join(consensus, ["season", "team_id"], "left").select(
        "season", "team_id", "conf_abbrev", "consensus_rank"
    )


def conference_average_rank(members: DataFrame) -> DataFrame:
    """Mean of ranked members' consensus ranks per conference and season.

    Each team counts once, however many ranking rows it had; rows without a
    conference are left out.
    """
    return (
        members.where(F.col("conf_abbrev").isNotNull())
        .groupBy("season", "conf_abbrev")
        .agg(F.avg("consensus_rank").alias("conf_average_rank"))
    )


def conference_strength(members: DataFrame, base: float = STRENGTH_BASE) -> DataFrame:
    """Per membership row: ``base`` minus its conference's average rank.

    The average is a partial-then-final aggregate joined back on (season,
    conference), so a very large conference is split across tasks (adaptive
    skew handling applies to the join) rather than held in one window
    partition. Rows without a conference match nothing and get a null index.
    """
    averages = conference_average_rank(members)
    joined = members.join(averages, ["season", "conf_abbrev"], "left")
    return joined.select(
        "season", "team_id", "conf_abbrev", (F.lit(base) - F.col("conf_average_rank")).alias("conf_strength_index")
    )


def conference_strength_history(members: DataFrame, base: float = STRENGTH_BASE) -> DataFrame:
    """Per conference and season: members, ranked members, average rank, index,
    and the change of the index from the conference's previous season.

    The change looks back along one conference's seasons, a group bounded by
    the number of seasons.
    """
    per_season = (
        members.where(F.col("conf_abbrev").isNotNull())
        .groupBy("conf_abbrev", "season")
        .agg(
            F.count(F.lit(1)).alias("n_members"),
            F.count("consensus_rank").alias("n_ranked"),
            F.avg("consensus_rank").alias("conf_average_rank"),
        )
        .withColumn("conf_strength_index", F.lit(base) - F.col("conf_average_rank"))
    )
    prev = Window.partitionBy("conf_abbrev").orderBy("season")
    return per_season.select(
        "conf_abbrev",
        "season",
        "n_members",
        "n_ranked",
        "conf_average_rank",
        "conf_strength_index",
        (F.col("conf_strength_index") - F.lag("conf_strength_index").over(prev)).alias("strength_change"),
    )
