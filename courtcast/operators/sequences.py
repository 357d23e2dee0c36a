"""Recent-form sequences and the 15-by-5 matchup tensors built from them.

A team's form is the margin and points of its last ``n_games`` games, oldest
first, left-padded with zero steps. Matchups compare two teams step by step
(aligned by recency, not by date) and add three constant channels: strength,
seed and rank differences. All array work stays in Spark's higher-order
functions; the only shuffle is by (season, team_id), and every group is capped
at ``n_games`` rows before it is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtcast.operators.pairs import game_id

N_GAMES = 15
CHANNELS = ["pt_diff", "pts", "conf_strength_index", "seed", "rank"]
KEY = ["season", "team_id"]

# Fill values on the scoring path, where a team lacks a dimension row.
MISSING_STRENGTH = 0.0
UNSEEDED = 17
UNRANKED = 362


def _play_order() -> list[Column]:
    """Day first; same-day games: wins first, then points, then points against."""
    return [F.col("day_num").asc(), F.col("win").desc(), F.col("pts").asc(), F.col("opp_pts").asc()]


def _latest_first() -> list[Column]:
    return [F.col("day_num").desc(), F.col("win").asc(), F.col("pts").desc(), F.col("opp_pts").desc()]


def ordered_team_games(scores: DataFrame) -> DataFrame:
    """Number each team-season's games 1..n in play order; a team plays a few dozen games a season."""
    index = F.row_number().over(Window.partitionBy(*KEY).orderBy(*_play_order()))
    return scores.select(*KEY, index.cast("int").alias("game_index"), "day_num", "pts", "opp_pts", "pt_diff", "win")


def recent_games(scores: DataFrame, n_games: int = N_GAMES) -> DataFrame:
    """Each team-season's last ``n_games`` games, renumbered 1.. oldest first.

    Games are numbered backwards from the latest and cut at ``n_games``; Spark
    runs that cut as a group limit on each input partition before the
    shuffle, so no team ever sends more than ``n_games`` rows per partition.
    The kept rows are exactly those with play-order index above n - n_games.
    """
    back = F.row_number().over(Window.partitionBy(*KEY).orderBy(*_latest_first()))
    kept = scores.withColumn("_back", back).where(F.col("_back") <= n_games)
    n_kept = F.count(F.lit(1)).over(Window.partitionBy(*KEY))
    return kept.select(
        *KEY,
        (n_kept - F.col("_back") + 1).cast("int").alias("step"),
        "day_num",
        "pts",
        "opp_pts",
        "pt_diff",
    )


def team_sequences(recent: DataFrame) -> DataFrame:
    """Per team-season: the list of [pt_diff, pts] steps, oldest first, and its length."""
    steps = F.sort_array(F.collect_list(F.struct("step", F.array("pt_diff", "pts").alias("v"))))
    grouped = recent.groupBy(*KEY).agg(steps.alias("_steps"))
    seq = F.transform(F.col("_steps"), lambda s: s["v"])
    return grouped.select(*KEY, seq.alias("sequence"), F.size(seq).cast("int").alias("n_steps"))


def padded_sequences(sequences: DataFrame, n_games: int = N_GAMES) -> DataFrame:
    """Left-pad with [0, 0] steps to exactly ``n_games`` steps."""
    pad = F.array_repeat(F.array(F.lit(0), F.lit(0)), F.lit(n_games) - F.col("n_steps"))
    return sequences.select(*KEY, F.concat(pad, F.col("sequence")).alias("padded"))


def sequence_dimensions(padded: DataFrame, strength: DataFrame, seeds: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Teams that have a sequence, a conference row, a seed and a snapshot row.

    Inner joins on (season, team_id): a team missing any of the four drops
    out. A null strength stays null; a null snapshot rank becomes UNRANKED.
    """
    return (
        padded.join(strength.select(*KEY, F.col("conf_strength_index").alias("conf")), KEY, "inner")
        .join(seeds.select(*KEY, "seed"), KEY, "inner")
        .join(snapshot.select(*KEY, F.coalesce(F.col("rank"), F.lit(UNRANKED)).alias("rank")), KEY, "inner")
    )


def _step_diff(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.array(x[0] - y[0], x[1] - y[1]))


def sequence_pairs(tourney: DataFrame, dims: DataFrame) -> DataFrame:
    """Mirrored tournament rows whose two teams both have all sequence inputs.

    Each game is joined once (winner, loser) and then mirrored, so a game is
    kept with both rows or dropped with both. Carries both padded sequences
    for the step differences.
    """
    games = tourney.select(
        game_id(F.col("Season"), F.col("WTeamID"), F.col("LTeamID")).alias("game_id"),
        F.col("Season").alias("season"),
        F.col("WTeamID").alias("w"),
        F.col("LTeamID").alias("l"),
    )

    def side(tag: str) -> DataFrame:
        return dims.select(
            "season",
            F.col("team_id").alias(tag),
            F.col("padded").alias(f"padded_{tag}"),
            F.col("conf").cast("double").alias(f"conf_{tag}"),
            F.col("seed").cast("int").alias(f"seed_{tag}"),
            F.col("rank").cast("int").alias(f"rank_{tag}"),
        )

    joined = games.join(side("w"), ["season", "w"], "inner").join(side("l"), ["season", "l"], "inner")

    def row(a: str, b: str, target: int) -> Column:
        return F.struct(
            F.col("game_id"),
            F.col("season"),
            F.col(a).alias("team_a"),
            F.col(b).alias("team_b"),
            F.lit(target).alias("target"),
            F.col(f"conf_{a}").alias("conf_a"),
            F.col(f"conf_{b}").alias("conf_b"),
            F.col(f"seed_{a}").alias("seed_a"),
            F.col(f"seed_{b}").alias("seed_b"),
            F.col(f"rank_{a}").alias("rank_a"),
            F.col(f"rank_{b}").alias("rank_b"),
            F.col(f"padded_{a}").alias("padded_a"),
            F.col(f"padded_{b}").alias("padded_b"),
        )

    return joined.select(F.inline(F.array(row("w", "l", 1), row("l", "w", 0))))


def with_differences(pairs: DataFrame) -> DataFrame:
    """Add ``diff``: team A's padded sequence minus team B's, step by step."""
    return pairs.withColumn("diff", _step_diff(F.col("padded_a"), F.col("padded_b")))


def raw_tensor(diff: Column, conf: Column, seed: Column, rank: Column) -> Column:
    """15 steps of [pt_diff, pts, conf, seed, rank]; the last three repeat on every step."""
    return F.transform(
        diff,
        lambda x: F.array(x[0].cast("double"), x[1].cast("double"), conf.cast("double"), seed.cast("double"), rank.cast("double")),
    )


def with_raw_tensor(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "tensor",
        raw_tensor(
            F.col("diff"),
            F.col("conf_a") - F.col("conf_b"),
            F.col("seed_a") - F.col("seed_b"),
            F.col("rank_a") - F.col("rank_b"),
        ),
    )


def tensor_scaler(tensors: DataFrame, channels: list[str] = CHANNELS) -> DataFrame:
    """Per channel: mean and population deviation over all rows and all steps
    (padded steps included, nulls skipped); scale 1 when the deviation is 0."""
    steps = tensors.select(F.explode("tensor").alias("_s"))
    aggs = []
    for i in range(len(channels)):
        aggs += [F.avg(F.col("_s")[i]).alias(f"m{i}"), F.stddev_pop(F.col("_s")[i]).alias(f"s{i}")]
    row = steps.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("channel"),
                F.lit(name).alias("name"),
                F.col(f"m{i}").alias("mean"),
                F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
            )
            for i, name in enumerate(channels)
        ]
    )
    return row.select(F.inline(cells))


def scale_tensors(df: DataFrame, scaler: DataFrame, n_channels: int = len(CHANNELS), col: str = "tensor") -> DataFrame:
    """Replace each value x of channel c by (x - mean_c) / scale_c; nulls stay null.

    The fitted statistics become one broadcast row (2 values per channel).
    """
    stats = scaler.agg(
        *[F.max(F.when(F.col("channel") == i, F.col("mean"))).alias(f"_m{i}") for i in range(n_channels)],
        *[F.max(F.when(F.col("channel") == i, F.col("scale"))).alias(f"_s{i}") for i in range(n_channels)],
    )
    joined = df.crossJoin(F.broadcast(stats))
    scaled = F.transform(
        F.col(col),
        lambda step: F.array(*[(step[i] - F.col(f"_m{i}")) / F.col(f"_s{i}") for i in range(n_channels)]),
    )
    return joined.withColumn(col, scaled).drop(*[f"_m{i}" for i in range(n_channels)], *[f"_s{i}" for i in range(n_channels)])


def team_raw_tensors(padded: DataFrame, strength: DataFrame, seeds: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per team: its own 15-by-5 tensor for scoring, with missing inputs filled
    (strength 0, seed UNSEEDED, rank UNRANKED)."""
    joined = (
        padded.join(strength.select(*KEY, "conf_strength_index"), KEY, "left")
        .join(seeds.select(*KEY, "seed"), KEY, "left")
        .join(snapshot.select(*KEY, "rank"), KEY, "left")
    )
    conf = F.coalesce(F.col("conf_strength_index"), F.lit(MISSING_STRENGTH))
    seed = F.coalesce(F.col("seed"), F.lit(UNSEEDED))
    rank = F.coalesce(F.col("rank"), F.lit(UNRANKED))
    return joined.select(*KEY, raw_tensor(F.col("padded"), conf, seed, rank).alias("tensor"))


def pair_tensor_differences(pairs: DataFrame, team_tensors: DataFrame, bracket_cols: list[str]) -> DataFrame:
    """Team A's tensor minus team B's for each bracket pair; a missing team fails the job."""
    def side(tag: str) -> DataFrame:
        return team_tensors.select(
            "season", F.col("team_id").alias(f"team_{tag}"), F.col("tensor").alias(f"tensor_{tag}")
        )

    joined = pairs.join(side("a"), ["season", "team_a"], "left").join(side("b"), ["season", "team_b"], "left")

    def missing(team: str) -> Column:
        parts = [F.lit("team tensor missing for bracket (")]
        for i, c in enumerate(bracket_cols):
            parts += ([F.lit(", ")] if i else []) + [F.col(c).cast("string")]
        return F.raise_error(F.concat(*parts, F.lit(") team "), F.col(team).cast("string")))

    checked = joined.withColumn(
        "_ok",
        F.when(F.col("tensor_a").isNull(), missing("team_a"))
        .when(F.col("tensor_b").isNull(), missing("team_b"))
        .otherwise(F.lit(True)),
    )
    diff = F.zip_with("tensor_a", "tensor_b", lambda x, y: F.zip_with(x, y, lambda u, v: u - v))
    return checked.where(F.col("_ok")).select(*pairs.columns, diff.alias("tensor"))
