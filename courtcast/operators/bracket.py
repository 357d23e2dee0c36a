"""Knockout brackets: possible matchups, exact advancement odds and reports.

A bracket is any set of key columns (for example season and league) plus a
slot per team; neighbouring slots meet first, so slots ``i`` and ``j`` can
only meet in round ``bit_length(i XOR j)``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.functions import bit_length, log_loss_term, percent_text, round_label, teams_left
from courtcast.operators.profiles import DIFF_COLUMNS, FEATURES

TOURNAMENT_FIELD = 64

# Tournament days of each knockout round (play-in days 134-135 carry no round).
ROUND_DAYS = {1: (136, 137), 2: (138, 139), 3: (143, 144), 4: (145, 146), 5: (152,), 6: (154,)}


def bracket_pairs(field: DataFrame, bracket_cols: list[str]) -> DataFrame:
    """Every slot pair ``slot_a < slot_b`` of each bracket, with teams and meeting round.

    Fields may have any size. The join is on the bracket alone, since nearly half of a bracket's slot
    pairs are rows of the result anyway.
    """
    a_side = field.select(*bracket_cols, F.col("slot").alias("slot_a"), F.col("team_id").alias("team_a"))
    b_side = field.select(*bracket_cols, F.col("slot").alias("slot_b"), F.col("team_id").alias("team_b"))
    pairs = a_side.join(b_side, bracket_cols).where(F.col("slot_a") < F.col("slot_b"))
    return pairs.select(
        *bracket_cols,
        F.col("slot_a").cast("int").alias("slot_a"),
        F.col("slot_b").cast("int").alias("slot_b"),
        "team_a",
        "team_b",
        bit_length(F.col("slot_a").bitwiseXOR(F.col("slot_b"))).alias("round"),
    )


def _missing(what: str, bracket_cols: list[str], team: Column) -> Column:
    parts = [F.lit(f"{what} missing for bracket (")]
    for i, c in enumerate(bracket_cols):
        parts += ([F.lit(", ")] if i else []) + [F.col(c).cast("string")]
    parts += [F.lit(") team "), team.cast("string")]
    return F.raise_error(F.concat(*parts))


def pair_feature_differences(
    pairs: DataFrame, profiles: DataFrame, bracket_cols: list[str], season_col: str = "season"
) -> DataFrame:
    """Eleven profile differences (team A minus team B) for every bracket pair.

    A field team without a profile that season fails the job with its bracket
    and id. Nulls stay null.
    """
    def side(tag: str) -> DataFrame:
        return profiles.select(
            F.col("season").alias(season_col),
            F.col("team_id").alias(f"team_{tag}"),
            F.lit(True).alias(f"_has_{tag}"),
            *[F.col(f).cast("double").alias(f"{f}_{tag}") for f in FEATURES],
        )

    joined = pairs.join(side("a"), [season_col, "team_a"], "left").join(side("b"), [season_col, "team_b"], "left")
    checked = joined.withColumn(
        "_ok",
        F.when(F.col("_has_a").isNull(), _missing("profile", bracket_cols, F.col("team_a")))
        .when(F.col("_has_b").isNull(), _missing("profile", bracket_cols, F.col("team_b")))
        .otherwise(F.lit(True)),
    )
    return checked.where(F.col("_ok")).select(
        *pairs.columns, *[(F.col(f"{f}_a") - F.col(f"{f}_b")).alias(d) for f, d in zip(FEATURES, DIFF_COLUMNS)]
    )


def _make_knockout():
    """Build the function inside another one, so that Spark sends it to executors by value."""

    def knockout(places: np.ndarray, wins: np.ndarray) -> list[np.ndarray]:
        """Each team's odds to take its place, then to win through round 1, 2 and so on.

        ``wins[i, j]`` is the chance that team i beats team j. Neighbouring places meet and winners keep the
        order. Two teams that share a place first play for it. An empty place, a number of places that isn't
        a power of two, and a matchup without a probability are errors.
        """
        size = int(places.max()) + 1
        teams_at = np.bincount(places, minlength=size)
        if not teams_at.all():
            raise ValueError(f"place {int(np.argmin(teams_at))} of the bracket is empty")
        if size & (size - 1):
            raise ValueError(f"bracket size is not a power of two: {size}")
        if teams_at.max() > 2:
            raise ValueError(f"more than two teams share place {int(np.argmax(teams_at))} of the bracket")
        unknown = np.argwhere(np.isnan(wins) & ~np.eye(len(places), dtype=bool))
        if len(unknown):
            raise ValueError(f"no probability for the matchup of places {places[unknown[0]].tolist()}")
        wins = np.where(np.eye(len(places), dtype=bool), 0.0, wins)
        shares = (places[:, None] == places[None, :]) & ~np.eye(len(places), dtype=bool)
        reach = np.where(shares.any(axis=1), np.where(shares, wins, 0.0).sum(axis=1), 1.0)
        rounds = [reach]
        for r in range(1, size.bit_length()):
            half = places >> (r - 1)
            meets = half[:, None] ^ 1 == half[None, :]
            reach = reach * (np.where(meets, wins, 0.0) @ reach)
            rounds.append(reach)
        return rounds

    return knockout


knockout = _make_knockout()


def _odds(field: DataFrame, probabilities: DataFrame, bracket_cols: list[str], places: str, first_round: int) -> DataFrame:
    """Play every bracket in one place: it is no larger than its own pairs, which are shuffled once."""
    keys = [f"{name} {field.schema[name].dataType.simpleString()}" for name in bracket_cols]
    team = field.schema["team_id"].dataType.simpleString()

    def play(teams: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        if teams.empty:
            raise ValueError("there are matchups for a bracket without teams")
        teams = teams.sort_values("slot")
        index = pd.Series(range(len(teams)), index=teams["slot"])
        wins = np.full((len(teams), len(teams)), np.nan)
        a, b, p = index[pairs["slot_a"]].to_numpy(), index[pairs["slot_b"]].to_numpy(), pairs["p_a"].to_numpy(dtype=float)
        wins[a, b], wins[b, a] = p, 1 - p
        at = teams["place"].to_numpy()
        rounds = [teams.assign(round=r, size=at.max() + 1, p=p) for r, p in enumerate(knockout(at, wins)) if r >= first_round]
        return pd.concat(rounds) if rounds else teams.head(0).assign(round=0, size=0, p=0.0)

    slots = field.select(*bracket_cols, F.col("slot").cast("int").alias("slot"), F.col(places).cast("int").alias("place"), "team_id")
    same = [f"_{name}" for name in bracket_cols]  # names of their own, as both inputs may come from one field
    matchups = probabilities.select(*[F.col(c).alias(n) for c, n in zip(bracket_cols, same)], "slot_a", "slot_b", "p_a")
    columns = [*keys, "slot int", "place int", f"team_id {team}", "round int", "size int", "p double"]
    played = slots.groupBy(*bracket_cols).cogroup(matchups.groupBy(*same)).applyInPandas(play, ", ".join(columns))
    return played.select(
        *bracket_cols,
        "round",
        round_label(teams_left(F.col("size"), F.col("round"))).alias("round_label"),
        "slot",
        "place",
        "team_id",
        "p",
    )


def advancement_odds(field: DataFrame, probabilities: DataFrame, bracket_cols: list[str]) -> DataFrame:
    """Exact probability that each field team wins through each round.

    ``probabilities`` holds P(slot_a beats slot_b) as ``p_a`` for each pair
    with ``slot_a < slot_b``. With w(i, j) = p_a(i, j) for i < j and
    1 - p_a(j, i) otherwise, reach(0, i) = 1 and

        reach(r, i) = reach(r-1, i) * sum_j reach(r-1, j) * w(i, j)

    over the slots j that i can meet in round r.

    A bracket is self-contained and no larger than its own pairs, so field and
    probabilities are shuffled once, by bracket, and all its rounds are played
    there, as many as its size gives. A field whose size is not a power of two
    fails the job, and so does a pair without a probability.
    """
    return _odds(field, probabilities, bracket_cols, "slot", 1).drop("place")


def draw_odds(draw: DataFrame, probabilities: DataFrame, bracket_cols: list[str]) -> DataFrame:
    """The same for a draw in which two teams may share a ``place`` and first play for it.

    Round 0 holds the odds to take the place: 1 without a rival. See :func:`knockout` for what fails the job.
    """
    return _odds(draw, probabilities, bracket_cols, "place", 0)


def team_names(field: DataFrame, teams: DataFrame) -> DataFrame:
    """Display name per field row: the stored name, or the id as text."""
    names = teams.select(F.col("TeamID").alias("team_id"), F.col("TeamName").alias("_name"))
    joined = field.join(names, "team_id", "left")
    return joined.select(
        *[c for c in field.columns if c != "team_id"],
        "team_id",
        F.coalesce(F.col("_name"), F.col("team_id").cast("string")).alias("team_name"),
    )


def round_of_day(day: Column) -> Column:
    expr = None
    for rnd, days in ROUND_DAYS.items():
        cond = day.isin(*days)
        expr = F.when(cond, F.lit(rnd)) if expr is None else expr.when(cond, F.lit(rnd))
    return expr


def advancement_counts(tourney: DataFrame, seeds: DataFrame, field_size: int = TOURNAMENT_FIELD) -> DataFrame:
    """How often each team won a game of each knockout round, per league.

    ``runs`` counts the seasons with outcomes in the league and ``share`` is
    ``n / runs``. Zero counts have no row.
    """
    outcomes = tourney.select(
        F.col("Season").alias("season"),
        round_of_day(F.col("DayNum")).alias("round"),
        F.col("WTeamID").alias("team_id"),
    ).where(F.col("round").isNotNull())
    league = seeds.select(
        F.col("Season").alias("season"), F.col("TeamID").alias("team_id"), F.col("LeagueID").alias("league_id")
    )
    tagged = outcomes.join(league, ["season", "team_id"], "left")
    counts = tagged.groupBy("league_id", "round", "team_id").agg(F.count(F.lit(1)).alias("n"))
    runs = tagged.groupBy(F.col("league_id").alias("_league")).agg(F.countDistinct("season").alias("runs"))
    joined = counts.join(runs, counts["league_id"].eqNullSafe(runs["_league"]), "left")
    return joined.select(
        "league_id",
        F.col("round").cast("int").alias("round"),
        round_label(teams_left(F.lit(field_size), F.col("round"))).alias("round_label"),
        "team_id",
        "n",
        "runs",
        (F.col("n") / F.col("runs")).alias("share"),
    )


def rank_odds(named: DataFrame, bracket_cols: list[str]) -> DataFrame:
    """Rank named odds within each bracket and round and format them as percentages.

    Position follows p rounded to 9 decimals, descending, then team id; every
    team of every round keeps its row, zero odds included.
    """
    w = Window.partitionBy(*bracket_cols, "round").orderBy(F.round("p", 9).desc(), F.col("team_id").asc())
    return named.select(
        *bracket_cols,
        "round",
        "round_label",
        F.row_number().over(w).cast("int").alias("position"),
        "team_id",
        "team_name",
        "p",
        percent_text(F.col("p")).alias("pct"),
    )


def odds_leaderboard(odds: DataFrame, names: DataFrame, bracket_cols: list[str]) -> DataFrame:
    """Odds ranked within each bracket and round, named and formatted as percentages."""
    named = odds.join(names.select(*bracket_cols, "slot", "team_name"), [*bracket_cols, "slot"], "left")
    return rank_odds(named, bracket_cols)


def odds_backtest(odds: DataFrame, tourney: DataFrame, bracket_cols: list[str]) -> DataFrame:
    """Score advancement odds against played tournaments, per bracket and round.

    A team "reached" round r when it won a game of round r. Only brackets whose
    season has played knockout games are scored. Per bracket and round:
    field teams, expected winners (sum of p), actual winners among the field,
    Brier score and clipped log loss of p against the outcome.
    """
    won = tourney.select(
        F.col("Season").alias("season"),
        F.col("WTeamID").alias("team_id"),
        round_of_day(F.col("DayNum")).alias("round"),
    ).where(F.col("round").isNotNull())
    played = won.select("season").distinct()
    outcomes = won.distinct().withColumn("reached", F.lit(1))
    scored = (
        odds.join(F.broadcast(played), "season", "left_semi")  # a row for each season
        .join(outcomes, ["season", "team_id", "round"], "left")
        .withColumn("y", F.coalesce(F.col("reached"), F.lit(0)))
    )
    return scored.groupBy(*bracket_cols, "round", "round_label").agg(
        F.count(F.lit(1)).alias("n_teams"),
        F.sum("p").alias("expected_winners"),
        F.sum("y").cast("long").alias("actual_winners"),
        F.avg((F.col("p") - F.col("y")) ** 2).alias("brier"),
        F.avg(log_loss_term(F.col("y"), F.col("p"))).alias("log_loss"),
    )
