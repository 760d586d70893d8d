"""Reusable relational operators built from DataFrame primitives."""

from isobar.operators.keys import composite_id, dense_keys
from isobar.operators.latest import (
    latest_per_key,
    newest_first,
    newest_issue_flag,
    newest_row_struct,
    newest_rows_tied,
)
from isobar.operators.lineage import cut_lineage
from isobar.operators.lookup import DEFAULT_MAX_BROADCAST_ROWS, broadcast_if_small
from isobar.operators.sequence import consecutive_date_runs, previous_value

__all__ = [
    "DEFAULT_MAX_BROADCAST_ROWS",
    "broadcast_if_small",
    "composite_id",
    "consecutive_date_runs",
    "cut_lineage",
    "dense_keys",
    "latest_per_key",
    "newest_first",
    "newest_issue_flag",
    "newest_row_struct",
    "newest_rows_tied",
    "previous_value",
]
