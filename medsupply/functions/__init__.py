"""Column expressions shared by every stage: code cleaning, measures, months."""

from medsupply.functions.numbers import (
    MEASURE_TYPE,
    MONTH_PATTERN,
    parse_measure,
    parse_month,
    pct,
    valid_month,
    zero_measure,
)
from medsupply.functions.text import (
    NULL_CODE_TEXTS,
    clean_code,
    compact_form,
    is_missing_text,
    lower_form,
    norm_level,
    pad_code,
    strip_ws,
    upper_form,
)

__all__ = [
    "MEASURE_TYPE",
    "MONTH_PATTERN",
    "NULL_CODE_TEXTS",
    "clean_code",
    "compact_form",
    "is_missing_text",
    "lower_form",
    "norm_level",
    "pad_code",
    "parse_measure",
    "parse_month",
    "pct",
    "strip_ws",
    "upper_form",
    "valid_month",
    "zero_measure",
]
