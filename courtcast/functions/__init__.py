"""Scalar column functions."""

from courtcast.functions.columns import (
    PROB_EPS,
    bit_length,
    clipped,
    correct_pick,
    log_loss_term,
    md5_unit_bucket,
    percent_text,
    ratio,
    round_label,
    seed_number,
    standin_win_probability,
    teams_left,
)

__all__ = [
    "PROB_EPS",
    "bit_length",
    "clipped",
    "correct_pick",
    "log_loss_term",
    "md5_unit_bucket",
    "percent_text",
    "ratio",
    "round_label",
    "seed_number",
    "standin_win_probability",
    "teams_left",
]
