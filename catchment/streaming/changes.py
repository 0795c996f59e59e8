"""Change data capture (CDC) from a database binlog."""

from pyspark.sql import DataFrame

from catchment.operators.binlog import change_records, filter_subscribed_changes
from catchment.sources.base import DeduplicatedFeed
from catchment.storage.folders import Folder
from catchment.storage.seen import SeenRangeStore


def change_feed(
    binlog_entries: DataFrame, job_folder: Folder, subscription: str = ".*"
) -> DeduplicatedFeed:
    """Return a feed of the changes selected by `filter_subscribed_changes` as raw records, deduplicated across replays."""
    seen_store = SeenRangeStore(
        job_folder / "seen", "db_host string, log_file string, log_offset bigint"
    )
    return DeduplicatedFeed(
        filter_subscribed_changes(binlog_entries, subscription),
        seen_store,
        change_records,
    )
