"""Column expressions shared by the operators; all stay inside Spark's codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Machine epsilon of a double: the clip applied to probabilities before a log.
PROB_EPS = 2.220446049250313e-16


def seed_number(label: Column) -> Column:
    """First run of decimal digits in a seed label ('W16a' -> 16); no digit fails the job."""
    digits = F.regexp_extract(label, r"(\d+)", 1)
    return F.when(
        digits == "",
        F.raise_error(F.concat(F.lit("seed label has no digit: "), F.coalesce(label, F.lit("NULL")))),
    ).otherwise(digits.cast("int"))


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when den is null or zero."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def round_label(teams_left: Column) -> Column:
    """Name of a round by the number of teams left after it."""
    return (
        F.when(teams_left == 32, "Round of 32")
        .when(teams_left == 16, "Sweet 16")
        .when(teams_left == 8, "Elite Eight")
        .when(teams_left == 4, "Final Four")
        .when(teams_left == 2, "Championship")
        .when(teams_left == 1, "Champion")
        .otherwise(F.concat(F.lit("Round of "), teams_left.cast("string")))
    )


def teams_left(size: Column, rnd: Column) -> Column:
    """Teams still in after round ``rnd`` of a bracket of ``size`` (size / 2^rnd)."""
    return (size.cast("double") / F.pow(F.lit(2.0), rnd.cast("double"))).cast("long")


def percent_text(p: Column) -> Column:
    """Probability as a percentage with one decimal, rounded half up: 0.624 -> '62.4%'."""
    return F.format_string("%.1f%%", F.round(p * 100.0, 1))


def md5_unit_bucket(text: Column, modulo: int = 10000) -> Column:
    """First 8 hex digits of md5(text) as an unsigned integer, modulo ``modulo``."""
    return F.pmod(F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long"), F.lit(modulo))


def bit_length(x: Column) -> Column:
    """Number of bits needed to write a positive integer (0 for 0)."""
    return F.when(x == 0, F.lit(0)).otherwise(F.length(F.bin(x))).cast("int")


def standin_win_probability(seed_diff: Column, rank_diff: Column) -> Column:
    """Fixed seed-and-rank scorer used in place of a trained model."""
    return 1.0 / (1.0 + F.exp(0.1 * seed_diff + 0.002 * rank_diff))


def clipped(p: Column, eps: float = PROB_EPS) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def log_loss_term(target: Column, p: Column) -> Column:
    """Per-row binary cross-entropy with the probability clipped away from 0 and 1."""
    q = clipped(p)
    return -(target * F.log(q) + (1 - target) * F.log(1.0 - q))


def correct_pick(target: Column, p: Column) -> Column:
    """1 when (p > 0.5) agrees with target = 1; exactly 0.5 predicts a loss."""
    return ((p > 0.5) == (target == 1)).cast("int")
