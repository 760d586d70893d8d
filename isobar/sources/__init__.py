"""Feed readers and the versioned table store."""

from isobar.sources.feeds import (
    FEEDS,
    feed_path,
    publish_staging,
    read_feed,
    read_raw,
    stage,
    stage_daily,
    stage_hourly,
    stage_three_hourly,
    write_table,
)
from isobar.sources.store import TableStore

__all__ = [
    "FEEDS",
    "TableStore",
    "feed_path",
    "publish_staging",
    "read_feed",
    "read_raw",
    "stage",
    "stage_daily",
    "stage_hourly",
    "stage_three_hourly",
    "write_table",
]
