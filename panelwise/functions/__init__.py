"""Column expressions shared by the operators: exact rounding, safe division, text parsing."""

from panelwise.functions.numeric import (
    percentage,
    rounded_mean,
    rounded_percentage,
    rounded_ratio,
    safe_divide,
)
from panelwise.functions.text import (
    PLAIN_NUMBER,
    blank_to_null,
    is_blank,
    is_plain_number,
    parse_count,
    parse_decimal,
    unreadable,
)

__all__ = [
    "PLAIN_NUMBER",
    "blank_to_null",
    "is_blank",
    "is_plain_number",
    "parse_count",
    "parse_decimal",
    "percentage",
    "rounded_mean",
    "rounded_percentage",
    "rounded_ratio",
    "safe_divide",
    "unreadable",
]
