"""Fills in bracket sheets: which winner to pick in every game."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TASKS_PER_CORE = 2


def best_sheets(odds: DataFrame, bracket_cols: list[str], points: Sequence[float] | None = None) -> DataFrame:
    """The sheet with the most expected points for every bracket, a row for each pick.

    ``odds`` has each team's ``place`` and its chance ``p`` to win through every ``round``; ``points`` are
    those for a right pick in round 1, 2 and so on, by default 1, 2, 4 and so on. A team picked in a
    round is also picked in all earlier ones. The best sheet in which a team wins a part of the bracket
    consists of the best one in which it wins its own half, and the best of any winner of the other half.
    So each bracket, which is small, is solved in one place from its first round up.
    """
    worth = list(points) if points is not None else None

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        teams = rows.drop_duplicates("team_id").sort_values(["place", "team_id"])
        places, ids = teams["place"].to_numpy(), teams["team_id"].to_numpy()
        played = rows[rows["round"] > 0]
        labels = dict(zip(played["round"], played["round_label"]))
        chances = {r: part.set_index("team_id")["p"].loc[ids].to_numpy() for r, part in played.groupby("round")}
        best, rivals = np.zeros(len(ids)), {}
        for r in sorted(chances):
            part = places >> (r - 1)
            meets = part[:, None] ^ 1 == part[None, :]
            rivals[r] = np.where(meets, best[None, :], -np.inf).argmax(axis=1)
            best = best + best[rivals[r]] + chances[r] * (2.0 ** (r - 1) if worth is None else worth[r - 1])
        champion, picks = int(best.argmax()), []
        open_parts = [(max(chances), champion)] if chances else []
        while open_parts:
            r, winner = open_parts.pop()
            picks.append((r, winner))
            if r > 1:
                open_parts += [(r - 1, winner), (r - 1, int(rivals[r][winner]))]
        picked_rounds = np.array([r for r, _ in picks], dtype=int)
        winners = np.array([i for _, i in picks], dtype=int)
        sheet = {name: np.repeat(rows[name].to_numpy()[:1], len(picks)) for name in bracket_cols}
        sheet |= {"round": picked_rounds, "round_label": [labels[r] for r, _ in picks], "team_id": ids[winners]}
        sheet |= {"p": [chances[r][i] for r, i in picks], "game": places[winners] >> picked_rounds}
        return pd.DataFrame(sheet).assign(sheet_points=best[champion])[columns]

    given = [*bracket_cols, "round", "round_label", "team_id", "p"]
    types = {name: odds.schema[name].dataType.simpleString() for name in given}
    types |= {"game": "int", "sheet_points": "double"}
    columns = list(types)
    # Odds are few bytes for the work they give, so by size alone Spark would put all brackets into one task.
    tasks = TASKS_PER_CORE * odds.sparkSession.sparkContext.defaultParallelism
    spread = odds.select(*given, "place").repartition(tasks, *bracket_cols)
    picked = spread.groupBy(*bracket_cols).applyInPandas(fill, ", ".join(f"{n} {t}" for n, t in types.items()))
    return picked.select(*bracket_cols, "round", "round_label", "game", "team_id", "p", "sheet_points")
