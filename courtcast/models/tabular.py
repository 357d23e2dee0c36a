"""Win-probability models on the eleven tabular feature differences.

Training and scoring are MLlib jobs; features are assembled into a vector
only at the model boundary, and probabilities leave the model as a plain
``p`` column. Every model's statistics (scaling) come from training rows only.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import SparkContext
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.models.boosting import Boosting
from courtcast.operators import prep
from courtcast.operators.profiles import DIFF_COLUMNS

SEED = 42


def _assembled(df: DataFrame, columns: list[str] = DIFF_COLUMNS) -> DataFrame:
    vec = VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="error")
    return vec.transform(df.withColumn("label", F.col("target").cast("double")) if "target" in df.columns else df)


def _positive_probability(model, df: DataFrame, keep: list[str]) -> DataFrame:
    scored = model.transform(_assembled(df))
    return scored.select(*keep, vector_to_array("probability")[1].alias("p"))


# --- logistic regression ---------------------------------------------------


@dataclass
class LogisticFit:
    """An L2 logistic regression with the training-row scaler it expects."""

    scaler: DataFrame
    model: LogisticRegressionModel

    def predict(self, df: DataFrame, keep: list[str]) -> DataFrame:
        scaled = prep.standardize(df, self.scaler, DIFF_COLUMNS)
        return _positive_probability(self.model, scaled, keep)


def fit_logistic(train: DataFrame, c: float = 1.0, max_iter: int = 500, tol: float = 1e-8) -> LogisticFit:
    """Minimise summed log loss + ||w||^2 / (2C) with an unpenalised intercept.

    MLlib minimises mean loss + regParam/2 ||w||^2, so regParam = 1 / (C n).
    Features are standardised here with training-row statistics, so MLlib's
    own standardisation is off.
    """
    scaler = prep.fit_scaler(train, DIFF_COLUMNS)
    scaled = prep.standardize(train, scaler, DIFF_COLUMNS)
    n_train = scaled.count()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=1.0 / (c * n_train),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
    )
    return LogisticFit(scaler, lr.fit(_assembled(scaled)))


# --- random forest ---------------------------------------------------------


def fit_forest(
    train: DataFrame,
    num_trees: int = 200,
    max_depth: int = 7,
    min_rows_per_leaf: int = 10,
    features_per_split: int = 3,
    seed: int = SEED,
) -> RandomForestClassificationModel:
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_rows_per_leaf,
        featureSubsetStrategy=str(features_per_split),
        seed=seed,
        maxMemoryInMB=1024,
        cacheNodeIds=True,
    )
    return rf.fit(_assembled(train))


def predict_model(model, df: DataFrame, keep: list[str]) -> DataFrame:
    return _positive_probability(model, df, keep)


# --- boosted trees with patience ------------------------------------------


@dataclass
class BoostedFit:
    model: GBTClassificationModel
    rounds_trained: int
    best_round: int
    best_log_loss: float


def patience_stop(losses: list[float], patience: int) -> tuple[int, int] | None:
    """(stop_round, best_round) for the first round at which ``patience`` rounds
    have passed without a strictly lower loss; None if that never happens."""
    best, best_round = float("inf"), 0
    for t, loss in enumerate(losses, start=1):
        if loss < best:
            best, best_round = loss, t
        elif t - best_round >= patience:
            return t, best_round
    return None


def _gbt(rounds: int, depth: int, rate: float, seed: int) -> GBTClassifier:
    return GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxIter=rounds,
        maxDepth=depth,
        stepSize=rate,
        lossType="logistic",
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        seed=seed,
    )


def first_trees(model: GBTClassificationModel, n: int) -> GBTClassificationModel:
    """The boosted ensemble after its first ``n`` rounds."""
    jvm = SparkContext._active_spark_context._jvm
    trees, weights = model._java_obj.trees(), model._java_obj.treeWeights()
    if n >= len(trees):
        return model
    some = SparkContext._gateway.new_array(jvm.org.apache.spark.ml.regression.DecisionTreeRegressionModel, n)
    their_weights = SparkContext._gateway.new_array(jvm.double, n)
    for i in range(n):
        some[i], their_weights[i] = trees[i], weights[i]
    shorter = jvm.org.apache.spark.ml.classification.GBTClassificationModel(model.uid, some, their_weights)
    return GBTClassificationModel(model._java_obj.copyValues(shorter, jvm.org.apache.spark.ml.param.ParamMap.empty()))


def fit_boosted(
    train: DataFrame,
    val: DataFrame,
    max_rounds: int = 500,
    patience: int = 20,
    depth: int = 4,
    rate: float = 0.05,
    seed: int = SEED,
) -> BoostedFit:
    """Boosted trees for logistic loss, keeping the round count with the lowest
    validation log loss once ``patience`` rounds pass without improvement.

    Every round is trained once. Trees do not depend on the total round count,
    so the first ``best_round`` trees are the model that this many rounds give.
    ``rounds_trained`` is the round at which patience ran out, or ``max_rounds``.
    Without validation rows, all rounds are trained and kept.
    """
    train, val = (_assembled(df).select("features", "label") for df in (train, val))
    boosting = Boosting(train, val, _gbt(max_rounds, depth, rate, seed))
    losses: list[float] = []
    rounds = boosting.rounds()
    while len(losses) < max_rounds and (not boosting.n_val or patience_stop(losses, patience) is None):
        losses.append(next(rounds))
    rounds.close()
    best_round = losses.index(min(losses)) + 1 if boosting.n_val else len(losses)
    return BoostedFit(first_trees(boosting.model(), best_round), len(losses), best_round, losses[best_round - 1])
