"""Column expressions: time parsing and formatting, text cleaning, number checks."""

from metropulse.functions.timefmt import (
    day_text,
    parse_wall_clock,
    shift_hours,
    time_text,
    truncate_to_hour,
)
from metropulse.functions.values import blank_to_null, is_decimal_text, is_integer_text

__all__ = [
    "blank_to_null",
    "day_text",
    "is_decimal_text",
    "is_integer_text",
    "parse_wall_clock",
    "shift_hours",
    "time_text",
    "truncate_to_hour",
]
