"""Column-level helpers: metrics, text normalisation, dates."""

from clickreef.functions.metrics import (
    int_div,
    percent,
    ratio_percent,
    round_half_up,
    whole_percent,
)
from clickreef.functions.text import (
    blank_to_null,
    casefold_rtrim,
    day_first_date,
    is_blank,
    label_normal_form,
)

__all__ = [
    "int_div",
    "percent",
    "ratio_percent",
    "round_half_up",
    "whole_percent",
    "blank_to_null",
    "casefold_rtrim",
    "day_first_date",
    "is_blank",
    "label_normal_form",
]
