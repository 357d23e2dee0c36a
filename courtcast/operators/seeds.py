"""Tournament seeds: parsed seed numbers and the knockout field."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions import seed_number

FIELD_SIZE = 64
BRACKET = ["season", "league_id"]


def parsed_seeds(seeds: DataFrame) -> DataFrame:
    """Seed number per seeds row: the first run of digits in the label."""
    return seeds.select(
        F.col("Season").alias("season"),
        F.col("LeagueID").alias("league_id"),
        F.col("TeamID").alias("team_id"),
        F.col("Seed").alias("seed_label"),
        seed_number(F.col("Seed")).alias("seed"),
    )


def tournament_field(seeds: DataFrame, size: int = FIELD_SIZE) -> DataFrame:
    """Per (season, league): the first ``size`` seed rows in label order, slot from 0.

    Labels compare by code point (Spark compares UTF-8 bytes, which preserves
    code-point order). A bracket holds at most a few dozen seed rows, so the
    window partition is bounded; the top-k filter becomes a group limit.
    """
    w = Window.partitionBy("Season", "LeagueID").orderBy(F.col("Seed").asc(), F.col("TeamID").asc())
    ranked = seeds.select("Season", "LeagueID", "Seed", "TeamID", F.row_number().over(w).alias("_n"))
    # Filtering on the row number itself lets Spark cut each bracket to
    # ``size`` rows on every input partition before the shuffle.
    return ranked.where(F.col("_n") <= size).select(
        F.col("Season").alias("season"),
        F.col("LeagueID").alias("league_id"),
        (F.col("_n") - 1).cast("int").alias("slot"),
        F.col("TeamID").alias("team_id"),
        F.col("Seed").alias("seed_label"),
    )
