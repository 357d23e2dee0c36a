"""Prediction quality and simple pick-the-favourite baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.functions import correct_pick, log_loss_term


def prediction_metrics(scored: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Row count, mean clipped log loss and strict-threshold accuracy of (target, p) rows."""
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(log_loss_term(F.col("target"), F.col("p"))).alias("log_loss"),
        F.avg(correct_pick(F.col("target"), F.col("p")).cast("double")).alias("accuracy"),
    ]
    if group_cols:
        return scored.groupBy(*group_cols).agg(*aggs)
    return scored.agg(*aggs)


def baseline_pick_accuracy(tourney: DataFrame, seeds: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per season, how often the better (lower) seed and the better snapshot rank won.

    Only games where both teams have the value and the values differ count;
    fill values (unseeded, unranked) are never used.
    """
    games = tourney.select(
        F.col("Season").alias("season"), F.col("WTeamID").alias("w"), F.col("LTeamID").alias("l")
    )
    seed_w = seeds.select("season", F.col("team_id").alias("w"), F.col("seed").alias("seed_w"))
    seed_l = seeds.select("season", F.col("team_id").alias("l"), F.col("seed").alias("seed_l"))
    rank_w = snapshot.select("season", F.col("team_id").alias("w"), F.col("rank").alias("rank_w"))
    rank_l = snapshot.select("season", F.col("team_id").alias("l"), F.col("rank").alias("rank_l"))
    joined = (
        games.join(seed_w, ["season", "w"], "left")
        .join(seed_l, ["season", "l"], "left")
        .join(rank_w, ["season", "w"], "left")
        .join(rank_l, ["season", "l"], "left")
    )
    picks = F.array(
        F.struct(F.lit("seed").alias("predictor"), F.col("seed_w").alias("vw"), F.col("seed_l").alias("vl")),
        F.struct(F.lit("rank").alias("predictor"), F.col("rank_w").alias("vw"), F.col("rank_l").alias("vl")),
    )
    rows = joined.select("season", F.inline(picks)).where(
        F.col("vw").isNotNull() & F.col("vl").isNotNull() & (F.col("vw") != F.col("vl"))
    )
    counted = rows.groupBy("season", "predictor").agg(
        F.count(F.lit(1)).alias("n_games"),
        F.sum(F.when(F.col("vw") < F.col("vl"), 1).otherwise(0)).cast("long").alias("correct"),
    )
    return counted.select(
        "season", "predictor", "n_games", "correct", (F.col("correct") / F.col("n_games")).alias("accuracy")
    )


def upset_rates(tourney: DataFrame, seeds: DataFrame) -> DataFrame:
    """Per season and seed gap: tournament games between differently seeded
    teams, and how many the worse (higher-numbered) seed won."""
    games = tourney.select(
        F.col("Season").alias("season"), F.col("WTeamID").alias("w"), F.col("LTeamID").alias("l")
    )
    seed_w = seeds.select("season", F.col("team_id").alias("w"), F.col("seed").alias("seed_w"))
    seed_l = seeds.select("season", F.col("team_id").alias("l"), F.col("seed").alias("seed_l"))
    seeded = games.join(seed_w, ["season", "w"]).join(seed_l, ["season", "l"])
    gaps = seeded.where(F.col("seed_w") != F.col("seed_l")).select(
        "season",
        F.abs(F.col("seed_w") - F.col("seed_l")).cast("int").alias("seed_gap"),
        (F.col("seed_w") > F.col("seed_l")).cast("int").alias("upset"),
    )
    counted = gaps.groupBy("season", "seed_gap").agg(
        F.count(F.lit(1)).alias("n_games"), F.sum("upset").cast("long").alias("n_upsets")
    )
    return counted.select("season", "seed_gap", "n_games", "n_upsets", (F.col("n_upsets") / F.col("n_games")).alias("upset_rate"))


def calibration(scored: DataFrame, group_cols: list[str], buckets: int = 10) -> DataFrame:
    """Reliability of probabilities: rows bucketed by predicted p into ``buckets``
    equal-width bins, with the mean prediction and the observed win share per bin."""
    bucket = F.least(F.floor(F.col("p") * buckets), F.lit(buckets - 1)).cast("int")
    return (
        scored.withColumn("bucket", bucket)
        .groupBy(*group_cols, "bucket")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("p").alias("mean_p"),
            F.avg(F.col("target").cast("double")).alias("win_share"),
        )
        .select(
            *group_cols,
            "bucket",
            (F.col("bucket") / buckets).alias("p_low"),
            ((F.col("bucket") + 1) / buckets).alias("p_high"),
            "n_rows",
            "mean_p",
            "win_share",
        )
    )


def ranking_system_accuracy(tourney_games: DataFrame, ranks: DataFrame) -> DataFrame:
    """Per season and rating system, how often the team that it ranked better won a tournament game.

    Counts the games whose teams the system ranks differently; ``coverage`` is their share of the
    season's games. The seasons' totals have one row per season and are broadcast.
    """
    games = tourney_games.select(F.col("Season").alias("season"), F.col("WTeamID").alias("winner"), F.col("LTeamID").alias("loser"))
    winners = ranks.select("season", "system_name", F.col("team_id").alias("winner"), F.col("rank").alias("winner_rank"))
    losers = ranks.select("season", "system_name", F.col("team_id").alias("loser"), F.col("rank").alias("loser_rank"))
    judged = (
        games.join(winners, ["season", "winner"])
        .join(losers, ["season", "system_name", "loser"])
        .where("winner_rank != loser_rank")
        .groupBy("season", "system_name")
        .agg(F.count("*").alias("n_games"), F.count_if(F.col("winner_rank") < F.col("loser_rank")).alias("correct"))
    )
    totals = games.groupBy("season").agg(F.count("*").alias("n_played"))
    return judged.join(F.broadcast(totals), "season").select(
        "season",
        "system_name",
        "n_games",
        "correct",
        (F.col("correct") / F.col("n_games")).alias("accuracy"),
        (F.col("n_games") / F.col("n_played")).alias("coverage"),
    )
