"""Team ratings that count how strong the opponents were.

A team's rating is its mean margin plus the mean rating of its opponents. For all teams that games
link, directly or through others, this is one system of linear equations with one free constant.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtcast.operators.components import connected_components
from courtcast.operators.results import team_games


def _make_solve():
    """Build the function inside another one, so that Spark sends it to executors by value."""

    def solve(team: np.ndarray, opponent: np.ndarray, n: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, ...]:
        """Games, mean margin, schedule and rating of each team, from its games against each opponent.

        Conjugate gradients, scaled by the teams' games, need at most about as many steps as there are
        teams; repeated averaging could swing forever instead.
        """
        games, total = np.bincount(team, n), np.bincount(team, margin)

        def opponents(x: np.ndarray) -> np.ndarray:
            return np.bincount(team, n * x[opponent], len(games))

        x, rest = np.zeros(len(games)), total.astype(float)
        step = rest / games
        size = first = rest @ step
        for _ in range(2 * len(games) + 10):
            if size <= 1e-26 * first:
                break
            moved = games * step - opponents(step)
            length = size / (step @ moved)
            x, rest = x + length * step, rest - length * moved
            before, size = size, rest @ (rest / games)
            step = rest / games + size / before * step
        x -= games @ x / games.sum()
        schedule = opponents(x) / games
        return games, total / games, schedule, total / games + schedule

    return solve


def opponent_adjusted_ratings(games: DataFrame) -> DataFrame:
    """Per season and team: games, mean margin, mean rating of its opponents, and rating.

    Every delivered report counts. Each group of linked teams is solved by itself, from one row per
    team and opponent, and the mean of its ratings, weighted by games, is 0.
    """
    margin = F.sum(F.col("points") - F.col("opp_points"))
    met = team_games(games).groupBy("season", "team_id", "opp_team_id").agg(F.count(F.lit(1)).alias("n"), margin.alias("margin"))
    team, opponent = (F.struct("season", F.col(c).alias("team_id")) for c in ("team_id", "opp_team_id"))
    groups = connected_components(met.select(team.alias("a"), opponent.alias("b")))
    groups = groups.select("a.*", F.col("root.team_id").alias("linked_to"))
    # The lowest team stands for its group, and links to none.
    grouped = met.join(groups, ["season", "team_id"], "left").withColumn("linked_to", F.coalesce("linked_to", "team_id"))

    solve = _make_solve()

    def rate(rows: pd.DataFrame) -> pd.DataFrame:
        teams, team = np.unique(rows["team_id"], return_inverse=True)
        opponent = np.searchsorted(teams, rows["opp_team_id"])
        games, margin, schedule, rating = solve(team, opponent, rows["n"].to_numpy(), rows["margin"].to_numpy())
        found = {"season": rows["season"].iloc[0], "team_id": teams, "n_games": games.astype(int), "avg_margin": margin}
        return pd.DataFrame(found | {"schedule": schedule, "rating": rating})

    schema = "season INT, team_id BIGINT, n_games BIGINT, avg_margin DOUBLE, schedule DOUBLE, rating DOUBLE"
    return grouped.groupBy("season", "linked_to").applyInPandas(rate, schema)
