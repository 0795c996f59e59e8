"""Change data capture (CDC) jobs over the `binlog_entries` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, from_json, inline

from catchment.analytics import changes
from catchment.functions.json_text import JSON_OPTIONS
from catchment.jobs.site import wrap_collected
from catchment.operators import binlog
from catchment.operators.portions import split_loads
from catchment.plans.job import Job
from catchment.sinks.remote import Topic
from catchment.sources.landing import Landing
from catchment.storage.folders import job_folder
from catchment.storage.state_table import StateTable
from catchment.streaming.changes import change_feed
from catchment.streaming.triggers import for_each_batch

_CHANGE_RECORD_SCHEMA = (
    "db_host string, log_file string, log_offset bigint, db_name string, tbl_name string, event_type string, "
    "row_count int, row_json string"
)


def binlog_to_topic(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    subscription: str = r"assets\..*,helpdesk\.tickets",
    topic: Topic = Topic("changes"),
    interval: float | None = None,
) -> DataFrame:
    """Publish the change stream of the subscribed tables to a topic as normalized change records."""
    job_dir = job_folder(spark, "binlog_to_topic", work_dir)
    sink = topic.sink(job_dir)
    feed = change_feed(
        Landing(spark, data_dir).stream("binlog_entries"), job_dir, subscription
    )
    Job("change_feed", job_dir, feed, [sink], [wrap_collected]).run(interval)
    return sink.read("message string").select(
        inline(array(from_json("message", _CHANGE_RECORD_SCHEMA, JSON_OPTIONS)))
    )


def binlog_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode binlog before and after images into one row per column, flagging the columns that changed."""
    return binlog.explode_column_changes(_entries(spark, data_dir))


def binlog_replica_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, steps: int = 3
) -> DataFrame:
    """Merge binlog inserts, updates, deletes and truncations into a persisted replica in batches."""
    job_dir = job_folder(spark, "binlog_replica_merge", work_dir)
    replica = StateTable(
        job_dir / "replica", binlog.ROW_STATE_SCHEMA, binlog.latest_row_states
    )
    for entries, batch_id in split_loads(
        Landing(spark, data_dir).loads("binlog_entries", job_dir), "executed_at", steps
    ):
        events = binlog.to_row_events(entries).unionByName(
            binlog.extract_truncate_events(entries), allowMissingColumns=True
        )
        replica.merge(events, batch_id)
    live_rows = binlog.filter_live_rows(replica.read())
    return live_rows.select(
        *binlog.TABLE_KEY,
        "row_key",
        "col_names",
        "col_values",
        "log_file",
        "log_offset",
    )


def stream_binlog_latest_state(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    interval: float | None = None,
) -> DataFrame:
    """Maintain the latest state of each changed row from a stream with late, duplicate and out-of-order events.

    Deleted rows are kept as tombstones, so that an older event cannot reinsert them.
    """
    job_dir = job_folder(spark, "stream_binlog_latest_state", work_dir)
    state_table = StateTable(
        job_dir / "states", binlog.ROW_STATE_SCHEMA, binlog.latest_row_states
    )
    events = binlog.to_row_events(Landing(spark, data_dir).stream("binlog_entries"))
    for_each_batch(
        events, job_dir / "checkpoint", state_table.merge, interval
    ).awaitTermination()
    return state_table.read().select(
        *binlog.TABLE_KEY, "row_key", "deleted", "col_values", "log_file", "log_offset"
    )


def binlog_row_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each changed row, with a validity interval for each version."""
    return changes.build_row_history(_entries(spark, data_dir))


def binlog_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group binlog entries by transaction and flag uncommitted transactions."""
    return changes.summarize_transactions(_entries(spark, data_dir))


def binlog_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace rows through one or more primary key changes back to their original key."""
    return changes.trace_key_lineage(_entries(spark, data_dir))


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read("binlog_entries")
