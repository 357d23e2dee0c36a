"""Tournament draws: which team starts at which place of a bracket.

A draw has one row per team, with the bracket's columns, its ``place`` from 0 and its ``team_id``.
Neighbouring places meet first. Two teams may share a place and then play for it before round 1.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions import bit_length, seed_number

REGIONS = ["W", "X", "Y", "Z"]
SEED_LINES = [1, 16, 8, 9, 5, 12, 4, 13, 6, 11, 3, 14, 7, 10, 2, 15]  # within a region, neighbours meet


def regional_draw(seeds: DataFrame) -> DataFrame:
    """The usual draw: the regions in order, and the seed lines of each so that the best meet last.

    Teams ``a`` and ``b`` of a seed line share its place. A label without a known region and line fails the job.
    """
    label = F.col("Seed")
    region = F.array_position(F.array(*map(F.lit, REGIONS)), F.substring(label, 1, 1))
    line = F.array_position(F.array(*map(F.lit, SEED_LINES)), seed_number(label).cast("int"))
    place = (region - 1) * len(SEED_LINES) + line - 1
    unknown = F.raise_error(F.concat(F.lit("no place in the draw for seed "), F.coalesce(label, F.lit("null"))))
    return seeds.select(
        F.col("Season").alias("season"),
        F.col("LeagueID").alias("league_id"),
        F.when((region > 0) & (line > 0), place).otherwise(unknown.cast("long")).cast("int").alias("place"),
        label.alias("entry"),
        F.col("TeamID").alias("team_id"),
    )


def numbered(draw: DataFrame, bracket_cols: list[str]) -> DataFrame:
    """Add ``slot``, every team's own number from 0: by place, then by ``entry`` where the draw has it, then by id."""
    order = ["place", *(["entry"] if "entry" in draw.columns else []), "team_id"]
    slot = F.row_number().over(Window.partitionBy(*bracket_cols).orderBy(*order)) - 1
    return draw.select(*bracket_cols, slot.alias("slot"), "place", "team_id")


def draw_pairs(slots: DataFrame, bracket_cols: list[str]) -> DataFrame:
    """Every two teams of a bracket, the earlier one first, with the round in which they can meet.

    Round 0 is the game for a shared place. Every pair of teams can meet, so all pairs are results.
    """
    def side(tag: str) -> DataFrame:
        return slots.select(*bracket_cols, *[F.col(c).alias(f"{n}_{tag}") for c, n in (("slot", "slot"), ("place", "place"), ("team_id", "team"))])

    pairs = side("a").join(side("b"), bracket_cols).where("slot_a < slot_b")
    meet = bit_length(F.col("place_a").bitwiseXOR(F.col("place_b")))
    return pairs.select(*bracket_cols, "slot_a", "slot_b", "team_a", "team_b", meet.alias("round"))
