"""Finds the past teams whose profiles are most like those of given teams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtcast.operators import prep

PAST_ROWS = 4096  # rows of a block; two blocks are compared at a time
TEAM_ROWS = 512


def _blocks(teams: DataFrame, features: list[str], rows: int) -> DataFrame:
    """The teams in blocks of at most ``rows``: ids and all figures as arrays."""

    def packed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for start in range(0, len(part), rows):
                some = part.iloc[start : start + rows].sort_values(["season", "team_id"])
                figures = some[features].to_numpy(dtype=float).ravel()
                yield pd.DataFrame({"season": [some["season"].to_numpy()], "team_id": [some["team_id"].to_numpy()], "figures": [figures]})

    columns = "season array<int>, team_id array<long>, figures array<double>"
    return teams.select("season", "team_id", *features).mapInPandas(packed, columns)


def similar_teams(current: DataFrame, past: DataFrame, features: list[str], k: int = 5) -> DataFrame:
    """The ``k`` nearest past teams of every current one, by Euclidean distance over standardised figures.

    Means and deviations come from all teams together; an unknown figure counts as average. Ties, after
    rounding to nine decimals, go to the earlier season and then to the smaller id. Blocks of both tables
    meet, so memory is bounded, and each pair of blocks sends on only its ``k`` best for every team.
    """
    both = current.select("season", "team_id", *features).unionByName(past.select("season", "team_id", *features))
    scaler = prep.fit_scaler(both, features)

    def scaled(teams: DataFrame) -> DataFrame:
        return prep.standardize(teams.select("season", "team_id", *features), scaler, features).fillna(0.0, features)

    n_features = len(features)

    def closest(teams: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row pairs of each team's ``k`` nearest others and their distances, ties to the earlier row.

        One matrix product gives all distances up to rounding errors; only those within ``slack`` of the
        ``k``-th smallest are then taken exactly and put in order.
        """
        sizes, other_sizes = (teams**2).sum(axis=1), (others**2).sum(axis=1)
        squares = other_sizes - 2 * teams @ others.T  # each row lacks the team's own size
        if len(others) > k:
            slack = 1e-8 * (1 + sizes + other_sizes.max())  # more than rounding to nine decimals can change
            team, other = np.nonzero(squares <= (np.partition(squares, k - 1, axis=1)[:, k - 1] + slack)[:, None])
        else:
            team, other = (at.ravel() for at in np.indices(squares.shape))
        exact = np.zeros(len(team))
        for a, b in zip(teams.T, others.T):
            exact += (a[team] - b[other]) ** 2
        distance = np.sqrt(exact).round(9)
        order = np.lexsort((other, distance, team))
        team, other, distance = team[order], other[order], distance[order]
        first = np.arange(len(team)) - np.searchsorted(team, team) < k
        return team[first], other[first], distance[first]

    def nearest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples(index=False):
                teams, others = (np.asarray(x).reshape(-1, n_features) for x in (row.figures, row.past_figures))
                team, other, distance = closest(teams, others)  # a block lies in order of season and id
                yield pd.DataFrame(
                    {
                        "team_id": np.asarray(row.team_id)[team],
                        "past_season": np.asarray(row.past_season)[other],
                        "past_team_id": np.asarray(row.past_team_id)[other],
                        "distance": distance,
                    }
                )

    others = _blocks(scaled(past), features, PAST_ROWS).select(
        F.col("season").alias("past_season"), F.col("team_id").alias("past_team_id"), F.col("figures").alias("past_figures")
    )
    pairs = _blocks(scaled(current), features, TEAM_ROWS).crossJoin(others)
    found = pairs.mapInPandas(nearest, "team_id long, past_season int, past_team_id long, distance double")
    order = Window.partitionBy("team_id").orderBy("distance", "past_season", "past_team_id")
    ranked = found.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return ranked.select("team_id", "position", "past_season", "past_team_id", "distance")
