"""Model jobs: train the win-probability models, compare them on validation
games, score every possible bracket matchup and turn the scores into odds."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtcast.models import attention
from courtcast.models.sequence_net import SequenceNetFit, fit_sequence_net
from courtcast.models.tabular import BoostedFit, LogisticFit, fit_boosted, fit_forest, fit_logistic, predict_model
from courtcast.operators import bracket as bracket_ops
from courtcast.operators import metrics as metric_ops
from courtcast.operators import prep
from courtcast.operators import seeds as seed_ops
from courtcast.operators.pairs import validation_flag
from courtcast.operators.profiles import DIFF_COLUMNS
from courtcast.plans.bracket import BRACKET, field_pair_differences
from courtcast.plans.profiles import TARGET_SEASON, ProfileParts, build_profiles, profile_parts
from courtcast.plans.sequences import SequenceSet, bracket_tensors, padded_table, sequence_set, training_tensors
from courtcast.plans.training import tabular_set
from courtcast.session import fresh_path, materialize, run_concurrently
from courtcast.sources import Tables, open_tables

ROW_KEYS = ["game_id", "season", "team_a", "team_b", "target"]
PAIR_KEYS = [*BRACKET, "slot_a", "slot_b", "team_a", "team_b", "round"]
TABULAR_MODELS = ["logistic_regression", "random_forest", "boosted_trees"]
SEQUENCE_MODEL = "sequence_network"
MODEL_NAMES = [*TABULAR_MODELS, SEQUENCE_MODEL]


@dataclass
class TabularData:
    train: DataFrame
    val: DataFrame
    medians: DataFrame
    profiles: DataFrame


def tabular_data(tables: Tables, parts: ProfileParts | None = None, medians: DataFrame | None = None) -> TabularData:
    """The median-filled training table, split by game into training and validation rows."""
    profiles = parts.profiles() if parts is not None else build_profiles(tables)
    data = tabular_set(tables, profiles, medians)
    flagged = materialize(data.filled.withColumn("is_val", validation_flag(F.col("game_id"))))
    return TabularData(
        flagged.where(~F.col("is_val")).drop("is_val"),
        flagged.where(F.col("is_val")).drop("is_val"),
        data.medians,
        profiles,
    )


@dataclass
class SequenceData:
    seqs: SequenceSet
    train: DataFrame
    val: DataFrame


def sequence_data(tables: Tables, parts: ProfileParts | None = None, scaler: DataFrame | None = None) -> SequenceData:
    seqs = sequence_set(tables, parts, scaler)
    flagged = materialize(training_tensors(seqs).withColumn("is_val", validation_flag(F.col("game_id"))))
    return SequenceData(seqs, flagged.where(~F.col("is_val")).drop("is_val"), flagged.where(F.col("is_val")).drop("is_val"))


@dataclass
class TrainedModels:
    """All four models, each trained once on training games only."""

    tabular: TabularData
    sequence: SequenceData
    logistic: LogisticFit
    forest: object
    boosted: BoostedFit
    network: SequenceNetFit

    def validation_predictions(self) -> DataFrame:
        val, seq_val = self.tabular.val, self.sequence.val
        parts = [
            self.logistic.predict(val, ROW_KEYS).withColumn("model", F.lit("logistic_regression")),
            predict_model(self.forest, val, ROW_KEYS).withColumn("model", F.lit("random_forest")),
            predict_model(self.boosted.model, val, ROW_KEYS).withColumn("model", F.lit("boosted_trees")),
            self.network.predict(seq_val, ROW_KEYS).withColumn("model", F.lit(SEQUENCE_MODEL)),
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def train_all(tables: Tables, parts: ProfileParts | None = None) -> TrainedModels:
    """Prepare both training sets and fit all four models; independent steps
    are submitted from separate threads so their Spark jobs run side by side."""
    parts = parts if parts is not None else profile_parts(tables).materialized()
    tab, seq = run_concurrently(lambda: tabular_data(tables, parts), lambda: sequence_data(tables, parts))
    logistic, forest, boosted, network = run_concurrently(
        lambda: fit_logistic(tab.train),
        lambda: fit_forest(tab.train),
        lambda: fit_boosted(tab.train, tab.val),
        lambda: fit_sequence_net(seq.train, seq.val),
    )
    return TrainedModels(tab, seq, logistic, forest, boosted, network)


def save_models(trained: TrainedModels, path: str) -> None:
    """Write every model to a folder of its own, with the medians, means and scales that its input needs."""
    path = path.rstrip("/")
    spark = trained.tabular.medians.sparkSession
    boosted = trained.boosted
    medians, scaler = trained.tabular.medians, trained.logistic.scaler
    rounds = [(boosted.rounds_trained, boosted.best_round, float(boosted.best_log_loss))]
    fits = {
        "logistic_regression": (trained.logistic.model, {"medians": medians, "scaler": scaler}),
        "random_forest": (trained.forest, {"medians": medians}),
        "boosted_trees": (
            boosted.model,
            {"medians": medians, "rounds": spark.createDataFrame(rounds, "rounds_trained INT, best_round INT, best_log_loss DOUBLE")},
        ),
        SEQUENCE_MODEL: (trained.network.model, {"medians": trained.network.medians, "scaler": trained.sequence.seqs.scaler}),
    }
    for name, (model, statistics) in fits.items():
        model.write().save(f"{path}/{name}/model")
        for statistic, table in statistics.items():
            table.coalesce(1).write.parquet(f"{path}/{name}/{statistic}")


def load_models(tables: Tables, path: str, parts: ProfileParts | None = None) -> TrainedModels:
    """The models that :func:`save_models` wrote, ready to score the teams and games of ``tables``.

    Nothing is fitted: all medians, means and scales come from the files.
    """
    path = path.rstrip("/")

    def saved(name: str) -> DataFrame:
        return tables.spark.read.parquet(f"{path}/{name}")

    parts = parts if parts is not None else profile_parts(tables).materialized()
    tab, seq = run_concurrently(
        lambda: tabular_data(tables, parts, saved("logistic_regression/medians")),
        lambda: sequence_data(tables, parts, saved(f"{SEQUENCE_MODEL}/scaler")),
    )
    boosted = GBTClassificationModel.load(f"{path}/boosted_trees/model")
    return TrainedModels(
        tab,
        seq,
        LogisticFit(saved("logistic_regression/scaler"), LogisticRegressionModel.load(f"{path}/logistic_regression/model")),
        RandomForestClassificationModel.load(f"{path}/random_forest/model"),
        BoostedFit(boosted, *saved("boosted_trees/rounds").first()),
        SequenceNetFit(
            saved(f"{SEQUENCE_MODEL}/medians"), MultilayerPerceptronClassificationModel.load(f"{path}/{SEQUENCE_MODEL}/model")
        ),
    )


def trained_models(tables: Tables, models_path: str | None = None) -> TrainedModels:
    """Models saved earlier, or new ones if no path is given."""
    return load_models(tables, models_path) if models_path else train_all(tables)


def tabular_matchup_probabilities(
    tables: Tables, tab: TabularData, models: dict[str, object], season: int = TARGET_SEASON, pairs: DataFrame | None = None
) -> DataFrame:
    """P(slot_a wins) per tabular model for every bracket pair of ``season``, or for other ``pairs`` of it;
    nulls take the training medians, and each model sees the input it was trained on."""
    differences = field_pair_differences(tables, tab.profiles, pairs).where(F.col("season") == season)
    filled = materialize(prep.fill_nulls(differences, tab.medians, DIFF_COLUMNS))
    parts = []
    for name, model in models.items():
        if isinstance(model, LogisticFit):
            scored = model.predict(filled, PAIR_KEYS)
        else:
            scored = predict_model(model, filled, PAIR_KEYS)
        parts.append(scored.select(F.lit(name).alias("model"), *PAIR_KEYS, F.col("p").alias("p_a")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def network_matchup_probabilities(
    tables: Tables, seq: SequenceData, net: SequenceNetFit, season: int = TARGET_SEASON, pairs: DataFrame | None = None
) -> DataFrame:
    tensors = bracket_tensors(tables, seq.seqs, season, pairs)
    return net.predict(tensors, PAIR_KEYS, out="p_a")


def all_matchup_probabilities(
    tables: Tables, trained: TrainedModels, season: int = TARGET_SEASON, pairs: DataFrame | None = None
) -> DataFrame:
    """P(slot_a wins) from each of the four models, written once, for every bracket pair or for other ``pairs``."""
    tab_models = {
        "logistic_regression": trained.logistic,
        "random_forest": trained.forest,
        "boosted_trees": trained.boosted.model,
    }
    tabular = tabular_matchup_probabilities(tables, trained.tabular, tab_models, season, pairs)
    network = network_matchup_probabilities(tables, trained.sequence, trained.network, season, pairs)
    return materialize(tabular.unionByName(network.select(F.lit(SEQUENCE_MODEL).alias("model"), *PAIR_KEYS, "p_a")))


# --- jobs -----------------------------------------------------------------


def logistic_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation win probabilities from an L2 logistic regression on standardised features."""
    tab = tabular_data(open_tables(spark, data_dir))
    return fit_logistic(tab.train).predict(tab.val, ROW_KEYS)


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation win probabilities from a 200-tree random forest on the unscaled features."""
    tab = tabular_data(open_tables(spark, data_dir))
    return predict_model(fit_forest(tab.train), tab.val, ROW_KEYS)


def boosted_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation win probabilities from boosted trees stopped early on validation log loss."""
    tab = tabular_data(open_tables(spark, data_dir))
    return predict_model(fit_boosted(tab.train, tab.val).model, tab.val, ROW_KEYS)


def boosting_best_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounds fitted, the round count early stopping keeps, and its validation log loss."""
    tab = tabular_data(open_tables(spark, data_dir))
    fit = fit_boosted(tab.train, tab.val)
    return spark.createDataFrame(
        [(fit.rounds_trained, fit.best_round, float(fit.best_log_loss))],
        "rounds_trained INT, best_round INT, best_log_loss DOUBLE",
    )


def sequence_mlp_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation win probabilities from the feed-forward network on flattened tensors."""
    seq = sequence_data(open_tables(spark, data_dir))
    return fit_sequence_net(seq.train, seq.val).predict(seq.val, ROW_KEYS)


def attention_scores(spark: SparkSession, data_dir: str, weights_path: str | None = None) -> DataFrame:
    """Score every kept tournament row's scaled tensor with its league's trained attention network.

    ``weights_path`` names an ``.npz`` of trained weights to use for all leagues instead.
    """
    tables = open_tables(spark, data_dir)
    tensors = training_tensors(sequence_set(tables))
    if weights_path:
        scorer = attention.attention_scorer(attention.load_weights(weights_path))
        return tensors.select(*ROW_KEYS, scorer(attention.flat_tensor(F.col("tensor"))).alias("p"))
    leagues = tables.seeds.selectExpr("Season AS season", "TeamID AS team_a", "LeagueID AS league_id").distinct()
    weights = spark.read.parquet(f"{data_dir.rstrip('/')}/network_weights.parquet")
    return attention.score_by_league(tensors.join(leagues, ["season", "team_a"], "left"), weights, ROW_KEYS)


def sequence_matchup_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(earlier slot wins) for every target-season bracket matchup from the sequence network."""
    tables = open_tables(spark, data_dir)
    seq = sequence_data(tables)
    return network_matchup_probabilities(tables, seq, fit_sequence_net(seq.train, seq.val))


def model_matchup_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """P(earlier slot wins) for every target-season bracket matchup from each tabular model."""
    tables = open_tables(spark, data_dir)
    tab = tabular_data(tables)
    logistic, forest, boosted = run_concurrently(
        lambda: fit_logistic(tab.train), lambda: fit_forest(tab.train), lambda: fit_boosted(tab.train, tab.val)
    )
    models = {"logistic_regression": logistic, "random_forest": forest, "boosted_trees": boosted.model}
    return tabular_matchup_probabilities(tables, tab, models)


def model_comparison(spark: SparkSession, data_dir: str, models_path: str | None = None) -> DataFrame:
    """Whole job: train the four models, or load saved ones, and compare validation log loss and accuracy."""
    trained = trained_models(open_tables(spark, data_dir), models_path)
    metrics = metric_ops.prediction_metrics(trained.validation_predictions(), ["model"])
    return metrics.select("model", "n_rows", "log_loss", "accuracy")


def model_calibration(spark: SparkSession, data_dir: str, models_path: str | None = None) -> DataFrame:
    """Per model and probability decile: validation rows, mean prediction and observed win share."""
    trained = trained_models(open_tables(spark, data_dir), models_path)
    return metric_ops.calibration(trained.validation_predictions(), ["model"])


def forecast_odds(tables: Tables, trained: TrainedModels | None = None, season: int = TARGET_SEASON) -> DataFrame:
    """Per model and ``season`` bracket, every team's odds of reaching each round, named.

    Each matchup is scored once per model; the model name joins the bracket
    key, so one odds recurrence serves all four models.
    """
    trained = trained or train_all(tables)
    probs = all_matchup_probabilities(tables, trained, season)
    field = seed_ops.tournament_field(tables.seeds).where(F.col("season") == season)
    names = bracket_ops.team_names(field, tables.teams)
    per_model_field = field.select(F.explode(F.array(*map(F.lit, MODEL_NAMES))).alias("model"), *BRACKET, "slot", "team_id")
    odds = bracket_ops.advancement_odds(per_model_field, probs, ["model", *BRACKET])
    named = odds.join(names.select(*BRACKET, "slot", "team_name"), [*BRACKET, "slot"], "left")
    return named.select("model", *BRACKET, "round", "round_label", "slot", "team_id", "team_name", "p")


def tournament_forecast(
    spark: SparkSession, data_dir: str, out_path: str | None = None, models_path: str | None = None
) -> DataFrame:
    """Whole job: per model and target-season bracket, every team's odds of reaching each round.

    The table is written partitioned by model and returned as read back.
    """
    tables = open_tables(spark, data_dir)
    result = forecast_odds(tables, trained_models(tables, models_path))
    path = out_path or fresh_path(spark, "tournament_forecast")
    result.write.mode("errorifexists").partitionBy("model").parquet(path)
    back = spark.read.parquet(path)
    return back.select("model", *BRACKET, "round", "round_label", "slot", "team_id", "team_name", "p")


def forecast_leaderboard(spark: SparkSession, data_dir: str, models_path: str | None = None) -> DataFrame:
    """The forecast as a report: per model, bracket and round, teams ranked by odds, named, as percentages."""
    tables = open_tables(spark, data_dir)
    return bracket_ops.rank_odds(forecast_odds(tables, trained_models(tables, models_path)), ["model", *BRACKET])


def reloaded_model_scores(spark: SparkSession, data_dir: str, models_path: str | None = None) -> DataFrame:
    """Whole job: train and save the four models, load them again, and check that no probability changed.

    The models go to ``models_path``, from where later jobs can load them, with the loaded models'
    matchup probabilities beside them.
    """
    tables = open_tables(spark, data_dir)
    path = (models_path or fresh_path(spark, "models")).rstrip("/")
    parts = profile_parts(tables).materialized()
    trained = train_all(tables, parts)
    save_models(trained, path)
    loaded = load_models(tables, path, parts)
    all_matchup_probabilities(tables, loaded).write.parquet(f"{path}/matchup_probabilities")
    validation = materialize(loaded.validation_predictions())
    matchups = spark.read.parquet(f"{path}/matchup_probabilities")

    def changed(before: DataFrame, after: DataFrame, keys: list[str], p: str) -> DataFrame:
        both = before.select("model", *keys, F.col(p).alias("_before")).join(after, ["model", *keys], "full")
        differs = F.coalesce(F.abs(F.col("_before") - F.col(p)) > 1e-9, F.lit(True))
        return both.groupBy("model").agg(F.count(p).alias("n"), F.count_if(differs).alias("n_changed"))

    rows = changed(trained.validation_predictions(), validation, ["game_id", "target"], "p").withColumnRenamed("n", "n_val")
    pairs = changed(all_matchup_probabilities(tables, trained), matchups, [*BRACKET, "slot_a", "slot_b"], "p_a")
    metrics = metric_ops.prediction_metrics(validation, ["model"]).select("model", "log_loss", "accuracy")
    joined = rows.join(pairs.select("model", F.col("n").alias("n_matchups"), F.col("n_changed").alias("_pairs")), "model", "left").join(metrics, "model")
    n_matchups, n_changed = F.coalesce("n_matchups", F.lit(0)), F.col("n_changed") + F.coalesce("_pairs", F.lit(0))
    return joined.select(
        "model", "n_val", n_matchups.alias("n_matchups"), "log_loss", "accuracy", n_changed.alias("n_changed")
    )


BACKTEST_SCHEMA = (
    "model STRING, season INT, league_id BIGINT, round INT, round_label STRING, n_teams BIGINT, "
    "expected_winners DOUBLE, actual_winners BIGINT, brier DOUBLE, log_loss DOUBLE"
)


def model_odds_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest played tournament with models that never saw it, and score the odds.

    The target is the latest season with played tournament games that has an
    earlier played season. All four models, and every statistic they use
    (medians, scalers), are fitted on the earlier seasons only; the target
    season's bracket is then scored with its own profiles and recent form,
    and the odds are compared with the rounds teams actually won. Without an
    earlier played season the result is empty.
    """
    tables = open_tables(spark, data_dir)
    played = sorted(r[0] for r in tables.tourney_games.select("Season").distinct().collect())
    if len(played) < 2:
        return spark.createDataFrame([], BACKTEST_SCHEMA)
    target, earlier = played[-1], played[:-1]
    trained = train_all(tables.for_seasons(*earlier))
    target_tables = tables.for_seasons(target)
    target_parts = profile_parts(target_tables)
    scoring = replace(
        trained,
        tabular=replace(trained.tabular, profiles=target_parts.profiles()),
        sequence=replace(
            trained.sequence,
            seqs=replace(trained.sequence.seqs, parts=target_parts, padded=padded_table(target_tables)),
        ),
    )
    odds = forecast_odds(target_tables, scoring, target)
    return bracket_ops.odds_backtest(odds, target_tables.tourney_games, ["model", *BRACKET]).select(
        "model", *BRACKET, "round", "round_label", "n_teams", "expected_winners", "actual_winners", "brier", "log_loss"
    )
