"""Scalar column functions: text, numbers, resource requests, run stamps."""

from martkit.functions.numbers import (
    is_decimal_numeral,
    parse_decimal_comma,
    parse_number,
    round_half_away,
)
from martkit.functions.resources import cpu_millicores, memory_mib
from martkit.functions.runs import Run, new_run
from martkit.functions.text import trim_text

__all__ = [
    "Run",
    "cpu_millicores",
    "is_decimal_numeral",
    "memory_mib",
    "new_run",
    "parse_decimal_comma",
    "parse_number",
    "round_half_away",
    "trim_text",
]
