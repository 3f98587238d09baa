"""Column expressions shared by the operators and jobs."""

from rivulet.functions.text import inclusive_range, integer_text, space_tokens
from rivulet.functions.times import month_start, utc_date, wall_clock_date, wall_clock_ts

__all__ = [
    "inclusive_range",
    "integer_text",
    "month_start",
    "space_tokens",
    "utc_date",
    "wall_clock_date",
    "wall_clock_ts",
]
