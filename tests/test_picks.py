from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtcast.operators.picks import best_sheets

SCHEMA = "bracket int, round int, round_label string, place int, team_id long, p double"


def _odds(chances: dict[int, list[float]], places: list[int]) -> list[tuple]:
    return [(1, r, f"round {r}", place, 10 + i, p[i]) for r, p in chances.items() for i, place in enumerate(places)]


def test_four_places(spark):
    odds = {1: [0.55, 0.45, 0.6, 0.4], 2: [0.275, 0.405, 0.192, 0.128]}
    rows = best_sheets(spark.createDataFrame(_odds(odds, [0, 1, 2, 3]), SCHEMA), ["bracket"]).collect()
    assert {(r["round"], r.game, r.team_id) for r in rows} == {(1, 0, 11), (1, 1, 12), (2, 0, 11)}
    assert all(r.sheet_points == pytest.approx(1.86) for r in rows)


@pytest.mark.parametrize("points", [None, [3.0, 1.0, 10.0]])
def test_no_valid_sheet_is_better(spark, points):
    """Every sheet for eight places, two teams sharing the first, against the one returned."""
    places = [0, 0, 1, 2, 3, 4, 5, 6, 7]
    p = np.random.default_rng(5).random((4, len(places)))
    worth = points or [1.0, 2.0, 4.0]
    rows = best_sheets(spark.createDataFrame(_odds({r: p[r].tolist() for r in range(4)}, places), SCHEMA), ["bracket"], points).collect()

    def sheets(r: int, game: int) -> list[tuple[int, float]]:
        if r == 0:
            return [(i, 0.0) for i, place in enumerate(places) if place == game]
        halves = product(sheets(r - 1, 2 * game), sheets(r - 1, 2 * game + 1))
        return [(w, x + y + p[r][w] * worth[r - 1]) for (a, x), (b, y) in halves for w in (a, b)]

    best = max(total for _, total in sheets(3, 0))
    assert len(rows) == 7 and rows[0].sheet_points == pytest.approx(best)
    assert sum(r.p * worth[r["round"] - 1] for r in rows) == pytest.approx(best)
    picked = {(r["round"], r.game): r.team_id for r in rows}
    assert all(r == 1 or team in (picked[r - 1, 2 * g], picked[r - 1, 2 * g + 1]) for (r, g), team in picked.items())


def test_brackets_are_spread_over_tasks(spark):
    """Odds are small, but filling in many sheets isn't one task's work."""
    odds = [(bracket, *row[1:]) for bracket in range(60) for row in _odds({1: [0.7, 0.3]}, [0, 1])]
    sheets = best_sheets(spark.createDataFrame(odds, SCHEMA), ["bracket"])
    rows = sheets.select("*", F.spark_partition_id().alias("task")).collect()
    assert sorted((r.bracket, r.team_id) for r in rows) == [(bracket, 10) for bracket in range(60)]
    assert len({r.task for r in rows}) > 1
