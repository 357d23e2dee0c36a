"""Turns delivered game reports into one sound row per game."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.sources.tables import BOX_SCORE

BOX_COLUMNS = [side + stat for side in "WL" for stat in BOX_SCORE]


def checked_games(games: DataFrame) -> DataFrame:
    """One row per game with ``Deliveries``, its number of reports, and ``reason``, why it can't be right.

    A box score without any value above 0 was never recorded, so all its values become null. Reports that
    then differ only in their time of delivery are one game, which keeps the earliest time. ``reason`` is
    null for sound games. Repeated reports are merged before the shuffle as well as after it.
    """
    recorded = reduce(lambda a, b: a | b, [F.coalesce(F.col(c) > 0, F.lit(False)) for c in BOX_COLUMNS])
    keys = [c for c in games.columns if c != "ReportedAt"]
    blanked = games.withColumn("_recorded", recorded).select(
        *[F.when(F.col("_recorded"), F.col(c)).alias(c) if c in BOX_COLUMNS else F.col(c) for c in keys], "ReportedAt"
    )
    merged = blanked.groupBy(*keys).agg(F.min("ReportedAt").alias("ReportedAt"), F.count(F.lit(1)).alias("Deliveries"))

    def differs(side: str):
        points = 2 * F.col(f"{side}FGM") + F.col(f"{side}FGM3") + F.col(f"{side}FTM")
        return points != F.col(f"{side}Score")  # null, so no reason, where a part is unknown

    reason = (
        F.when(~F.coalesce(F.col("WScore") > F.col("LScore"), F.lit(False)), "the winner has no more points than the loser")
        .when(F.col("WTeamID") == F.col("LTeamID"), "a team plays itself")
        .when(differs("W") | differs("L"), "the box score doesn't add up to the score")
    )
    return merged.select(*games.columns, "Deliveries", reason.alias("reason"))
