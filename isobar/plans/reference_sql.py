"""Reference SQL: what each job returns, stated in plain SQL for DuckDB.

Each ``<job>.sql`` file beside this module states one job's result over the
feed tables registered as views (daily_forecasts, hourly_forecasts,
three_hourly_forecasts). The tests run both sides on the same tables and
compare the rows.
"""

from __future__ import annotations

from pathlib import Path


def reference_sql_all() -> dict[str, str]:
    """Every job with a reference statement, by job name."""
    return {p.stem: p.read_text() for p in sorted(Path(__file__).parent.glob("*.sql"))}
