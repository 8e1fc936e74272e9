"""Generic DataFrame operators: event projection, record picks, temporal joins,
bucketed timeline windows and grouped statistics."""

from histolog.operators.emit import (
    emit_event,
    emit_rules,
    event_columns,
    event_struct,
    union_logs,
)
from histolog.operators.joins import attach_batch_bounds, attach_group_latest, earliest_preceding, exclude_matching
from histolog.operators.pick import extreme_time, order_key, pick_record
from histolog.operators.stats import rows_at_rank
from histolog.operators.timeline import gap_to_next, neighbour, neighbours, previous_action, running_total, sessionize

__all__ = [
    "attach_batch_bounds",
    "gap_to_next",
    "previous_action",
    "sessionize",
    "attach_group_latest",
    "earliest_preceding",
    "emit_event",
    "emit_rules",
    "event_columns",
    "event_struct",
    "exclude_matching",
    "extreme_time",
    "neighbour",
    "neighbours",
    "order_key",
    "pick_record",
    "rows_at_rank",
    "running_total",
    "union_logs",
]
