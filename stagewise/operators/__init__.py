"""Generic DataFrame operators: keys and rules are arguments, not domain knowledge."""

from stagewise.operators.relational import (
    audit_columns,
    band_join,
    first_per_key,
    keep_live,
    last_per_key,
    union_tagged,
)
from stagewise.operators.running import bucketed_neighbour, bucketed_row_number, bucketed_running_sum
from stagewise.operators.temporal import stage_milestones, stage_transitions, status_changes

__all__ = [
    "audit_columns",
    "band_join",
    "bucketed_neighbour",
    "bucketed_row_number",
    "bucketed_running_sum",
    "first_per_key",
    "keep_live",
    "last_per_key",
    "stage_milestones",
    "stage_transitions",
    "status_changes",
    "union_tagged",
]
