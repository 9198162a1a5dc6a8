"""Column expressions shared by the operators; all are built-in Spark functions."""

from eventlens.functions.calendar import month_index, month_label, week_label
from eventlens.functions.numeric import percent_text, round_half_even, safe_ratio
from eventlens.functions.text import lower_text, stage_type, step_position
from eventlens.functions.timeparse import TIME_TEXT_PATTERN, parse_event_time

__all__ = [
    "TIME_TEXT_PATTERN",
    "lower_text",
    "month_index",
    "month_label",
    "parse_event_time",
    "percent_text",
    "round_half_even",
    "safe_ratio",
    "stage_type",
    "step_position",
    "week_label",
]
