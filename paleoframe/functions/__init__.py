"""Column expressions shared by the operators; all are built-in Spark SQL functions."""

from paleoframe.functions.columns import (
    cell_lat,
    cell_lng,
    is_known,
    is_placeholder,
    nan_to_null,
    period_group,
    period_rank,
    round_half_away,
    round_half_even,
    safe_share,
    timeline_bin,
    trim_whitespace,
)

__all__ = [
    "cell_lat",
    "cell_lng",
    "is_known",
    "is_placeholder",
    "nan_to_null",
    "period_group",
    "period_rank",
    "round_half_away",
    "round_half_even",
    "safe_share",
    "timeline_bin",
    "trim_whitespace",
]
