"""Reusable DataFrame operators: day selection, cubes, distinct counting, ranking."""

from admart.operators.cube import cube_with_grouping_id, exact_distinct_cube, grouping_sets_all
from admart.operators.days import (
    calendar_days,
    day_range_bounds,
    filter_day,
    filter_day_range,
    filter_stage,
)
from admart.operators.rank import top_k_per_group

__all__ = [
    "calendar_days",
    "cube_with_grouping_id",
    "exact_distinct_cube",
    "day_range_bounds",
    "filter_day",
    "filter_day_range",
    "filter_stage",
    "grouping_sets_all",
    "top_k_per_group",
]
