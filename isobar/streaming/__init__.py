"""Structured Streaming jobs that keep forecast tables current."""

from isobar.streaming.changelog import ChangeLog
from isobar.streaming.sources import feed_stream
from isobar.streaming.tables import (
    arrival_counts,
    current_fog_alerts,
    maintain_arrival_counts,
    maintain_daily_avg_temperature,
    maintain_fog_alerts,
    maintain_latest,
    maintain_latest_daily,
    maintain_latest_hourly,
    maintain_lead_time_monitor,
    maintain_star,
)

__all__ = [
    "ChangeLog",
    "arrival_counts",
    "current_fog_alerts",
    "feed_stream",
    "maintain_arrival_counts",
    "maintain_daily_avg_temperature",
    "maintain_fog_alerts",
    "maintain_latest",
    "maintain_latest_daily",
    "maintain_latest_hourly",
    "maintain_lead_time_monitor",
    "maintain_star",
]
