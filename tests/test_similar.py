from __future__ import annotations

import numpy as np

from courtcast.operators.similar import similar_teams


def test_nearest_among_copies_and_near_ties(spark):
    """The five nearest equal a search through all distances, with copies, ties and far outliers among the teams."""
    rng = np.random.default_rng(3)
    figures = rng.integers(0, 4, (400, 3)).astype(float)
    figures[:40] = figures[0]
    figures[40:60] += 1e-11
    figures[60] = 1e6
    rows = [(2020 + i % 5, i, *map(float, x)) for i, x in enumerate(figures)]
    teams = spark.createDataFrame(rows, "season int, team_id long, a double, b double, c double")
    current, past = teams.where("season = 2024"), teams.where("season < 2024")
    found = {(r.team_id, r.position): (r.past_season, r.past_team_id) for r in similar_teams(current, past, ["a", "b", "c"]).collect()}

    scaled = (figures - figures.mean(axis=0)) / figures.std(axis=0)
    expected = {}
    for season, team, *_ in rows:
        if season == 2024:
            others = [(np.linalg.norm(scaled[team] - scaled[i]).round(9), s, i) for s, i, *_ in rows if s < 2024]
            expected |= {(team, n): other[1:] for n, other in enumerate(sorted(others)[:5], start=1)}
    assert found == expected
