"""Column expressions shared by the operators: exact score arithmetic, text rules, keyed draws."""

from scorelens.functions.draws import keyed_uniform, pick
from scorelens.functions.scores import (
    SUM_COLUMNS,
    exact_mean,
    merge_sums,
    rounded_mean,
    round_half_up,
    sample_stddev,
    score_sums,
)
from scorelens.functions.text import WHITESPACE_RUN, strip_spaces, word_count

__all__ = [
    "SUM_COLUMNS",
    "WHITESPACE_RUN",
    "exact_mean",
    "keyed_uniform",
    "merge_sums",
    "pick",
    "round_half_up",
    "rounded_mean",
    "sample_stddev",
    "score_sums",
    "strip_spaces",
    "word_count",
]
