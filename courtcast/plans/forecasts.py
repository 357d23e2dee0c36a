"""Forecast jobs beyond the usual field: own draws, all pairs of teams, other networks and published files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.models import attention
from courtcast.operators import bracket as bracket_ops
from courtcast.operators import draws as draw_ops
from courtcast.operators import metrics as metric_ops
from courtcast.operators import picks as pick_ops
from courtcast.operators import seeds as seed_ops
from courtcast.plans.bracket import BRACKET
from courtcast.plans.models import (
    MODEL_NAMES,
    PAIR_KEYS,
    all_matchup_probabilities,
    forecast_odds,
    save_models,
    train_all,
    trained_models,
)
from courtcast.plans.profiles import TARGET_SEASON, write_table
from courtcast.plans.sequences import bracket_tensors, sequence_set
from courtcast.session import fresh_path, materialize
from courtcast.sources import PUBLISHED_FILES, Tables, open_tables, write_csv

PAIR_BLOCKS = 8  # parts of a league that are paired with all of it


def own_draw_forecast(
    spark: SparkSession,
    data_dir: str,
    draw: DataFrame | None = None,
    out_path: str | None = None,
    models_path: str | None = None,
    season: int = TARGET_SEASON,
) -> DataFrame:
    """Whole job: every team's odds in a draw of the caller's, by default the season's regional draw.

    ``draw`` has ``season``, ``league_id``, ``place`` (from 0, neighbours meet first) and ``team_id``.
    Two teams may share a place: round 0 is their game for it. Brackets may have any power of two of
    places; an empty place or another size fails the job. The table is written and returned as read back.
    """
    tables = open_tables(spark, data_dir)
    draw = draw if draw is not None else draw_ops.regional_draw(tables.seeds.where(F.col("Season") == season))
    slots = materialize(draw_ops.numbered(draw, BRACKET))
    pairs = draw_ops.draw_pairs(slots, BRACKET)
    probs = all_matchup_probabilities(tables, trained_models(tables, models_path), season, pairs)
    per_model = slots.select(F.explode(F.array(*map(F.lit, MODEL_NAMES))).alias("model"), "*")
    odds = bracket_ops.draw_odds(per_model, probs, ["model", *BRACKET])
    named = bracket_ops.team_names(odds, tables.teams)
    columns = ["model", *BRACKET, "round", "round_label", "place", "team_id", "team_name", "p"]
    return write_table(named.select(columns), out_path or fresh_path(spark, "own_draw_forecast"))


def bracket_picks(
    spark: SparkSession,
    data_dir: str,
    points: Sequence[float] | None = None,
    out_path: str | None = None,
    models_path: str | None = None,
) -> DataFrame:
    """Whole job: for each model and bracket, the sheet of winners to pick for the most expected points.

    ``points`` are those for a right pick in round 1, 2 and so on, by default 1, 2, 4 and so on. The
    table is written and returned as read back.
    """
    odds = own_draw_forecast(spark, data_dir, models_path=models_path)
    sheets = pick_ops.best_sheets(odds, ["model", *BRACKET], points)
    named = bracket_ops.team_names(sheets, open_tables(spark, data_dir).teams)
    columns = ["model", *BRACKET, "round", "round_label", "game", "team_id", "team_name", "p", "sheet_points"]
    return write_table(named.select(columns), out_path or fresh_path(spark, "bracket_picks"))


def league_pairs(teams: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every two teams of a league that have a profile, the smaller id first.

    A league's pairs are made in several blocks of first teams, so that a large league isn't one task's work.
    """
    known = profiles.select("season", "team_id").join(
        teams.selectExpr("TeamID AS team_id", "LeagueID AS league_id").where("league_id IS NOT NULL"), "team_id"
    )
    first = known.select("season", "league_id", F.col("team_id").alias("team_a"), F.pmod(F.xxhash64("team_id"), F.lit(PAIR_BLOCKS)).alias("_block"))
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PAIR_BLOCKS - 1).cast("long"))).alias("_block")
    second = known.select("season", "league_id", F.col("team_id").alias("team_b"), blocks)
    return first.join(second, ["season", "league_id", "_block"]).where("team_a < team_b").drop("_block")


def all_pair_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, models_path: str | None = None, season: int = TARGET_SEASON
) -> DataFrame:
    """Whole job: each model's win probability for every possible game within a league, as files to hand in.

    Writes ``id`` and ``p`` as header CSV under ``out_dir``, a folder for each model.
    """
    tables = open_tables(spark, data_dir)
    trained = trained_models(tables, models_path)
    pairs = league_pairs(tables.teams, trained.tabular.profiles.where(F.col("season") == season))
    unplaced = [F.lit(0).alias(name) for name in PAIR_KEYS if name not in pairs.columns]  # these pairs have no bracket
    scored = all_matchup_probabilities(tables, trained, season, materialize(pairs.select("*", *unplaced)))
    game = F.concat_ws("_", F.col("season"), "team_a", "team_b").alias("id")
    found = scored.select("model", game, "league_id", "team_a", "team_b", F.col("p_a").alias("p"))
    path = out_dir or fresh_path(spark, "all_pair_predictions")
    found.select("model", "id", "p").write.partitionBy("model").option("header", True).csv(path)
    return found


def attention_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, season: int = TARGET_SEASON
) -> DataFrame:
    """Whole job: every team's odds from its league's trained convolution and attention network.

    Brackets of leagues without a network are left out. The matchup probabilities and the odds are
    written under ``out_dir``, and the odds returned as read back.
    """
    tables = open_tables(spark, data_dir)
    path = (out_dir or fresh_path(spark, "attention_forecast")).rstrip("/")
    weights = spark.read.parquet(f"{data_dir.rstrip('/')}/network_weights.parquet")
    tensors = materialize(bracket_tensors(tables, sequence_set(tables), season))
    scored = attention.score_by_league(tensors, weights, PAIR_KEYS).where("p IS NOT NULL").withColumnRenamed("p", "p_a")
    probs = write_table(scored, f"{path}/matchup_probabilities")
    field = seed_ops.tournament_field(tables.seeds).where(F.col("season") == season)
    field = field.join(weights.select(F.col("LeagueID").alias("league_id")), "league_id", "left_semi")
    named = bracket_ops.team_names(bracket_ops.advancement_odds(field, probs, BRACKET), tables.teams)
    columns = [*BRACKET, "round", "round_label", "slot", "team_id", "team_name", "p"]
    return write_table(named.select(columns), f"{path}/odds")


def write_published(tables: Tables, out_dir: str) -> None:
    """Write the six relations as header CSV under the names in PUBLISHED_FILES, with the columns listed there."""
    for relation, (name, columns) in PUBLISHED_FILES.items():
        write_csv(tables[relation].select(columns.split()), f"{out_dir.rstrip('/')}/{name}")


def published_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, season: int = TARGET_SEASON) -> DataFrame:
    """Whole job from the published CSV files: train the models once, compare them and rank the title odds.

    ``data_dir`` holds the files in PUBLISHED_FILES; the seeds need a ``LeagueID`` too. The models, their
    comparison and the odds of every round are written under ``out_dir``.
    """
    path = (out_dir or fresh_path(spark, "published_run")).rstrip("/")
    tables = open_tables(spark, data_dir, "published")
    trained = train_all(tables)
    save_models(trained, f"{path}/models")
    write_table(metric_ops.prediction_metrics(trained.validation_predictions(), ["model"]), f"{path}/comparison")
    odds = write_table(forecast_odds(tables, trained, season), f"{path}/odds")
    title = odds.where("round_label = 'Champion'")
    ranked = bracket_ops.rank_odds(title, ["model", *BRACKET])
    return ranked.select("model", *BRACKET, "position", "team_id", "team_name", "p")


def full_run_from_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: write the tables as the published CSV files, then run everything from these files alone."""
    path = (out_dir or fresh_path(spark, "full_run")).rstrip("/")
    write_published(open_tables(spark, data_dir), f"{path}/files")
    return published_run(spark, f"{path}/files", f"{path}/results")
