"""Jobs that monitor the ingestion pipeline: throughput counters, run totals and run status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from catchment.analytics import runs
from catchment.analytics.devices import compute_size_quantiles
from catchment.analytics.forecast import forecast_last_day
from catchment.analytics.offsets import find_offset_rewinds
from catchment.operators.counters import (
    RETENTION_SECONDS,
    InputCounters,
    WindowedCounters,
    outcome_increments,
    create_sum_table,
    window_increments,
)
from catchment.operators.envelope import wrap_records
from catchment.operators.framing import frame_datagrams
from catchment.operators.portions import split_loads
from catchment.operators.transforms import discard_matches
from catchment.plans.validation import get_sender_types
from catchment.sinks.warehouse import Warehouse
from catchment.sources.landing import DEFAULT_BATCH_BYTES, Landing
from catchment.storage.folders import job_folder
from catchment.storage.run_log import RunLog
from catchment.streaming.triggers import for_each_batch, iter_late_row_counts

OUTCOME_SCHEMA = "job_name string, hour_start timestamp, records_in bigint, blank bigint, discarded bigint, records_out bigint"
RUN_LOG_SCHEMA = "report_id bigint, job_name string, instance_id string, reported_at timestamp, is_warning boolean, log_text string"


def hourly_input_counters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    steps: int = 3,
    retention_seconds: int = RETENTION_SECONDS,
) -> DataFrame:
    """Incrementally count input records per job and hour in a persisted table, and expire old counters."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "hourly_input_counters", work_dir)
    counters = InputCounters(folder / "counters")
    for messages, batch_id in split_loads(
        landing.loads("socket_messages", folder), "msg_id", steps
    ):
        counters.add(messages, batch_id)
    counters.expire(retention_seconds)
    return counters.read()


def hourly_output_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the delivered record counts per job, sink type and hour."""
    return runs.aggregate_hourly_output(_read_reports(spark, data_dir))


def stream_hourly_counters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    noise: str = "heartbeat",
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    interval: float | None = None,
) -> DataFrame:
    """Maintain running hourly counts of the records that each job's stream reads, rejects and delivers.

    Each micro-batch is merged into a persisted table instead of a watermarked window, so late records still count.
    """
    folder = job_folder(spark, "stream_hourly_counters", work_dir)
    counters = create_sum_table(
        folder / "counters", OUTCOME_SCHEMA, ["job_name", "hour_start"]
    )
    datagrams = frame_datagrams(
        Landing(spark, data_dir).stream("socket_messages", batch_bytes)
    )
    increments = outcome_increments(discard_matches(wrap_records(datagrams), noise))
    for_each_batch(
        increments, folder / "checkpoint", counters.merge, interval
    ).awaitTermination()
    return counters.read()


def stream_input_counters(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    retention_seconds: int = RETENTION_SECONDS,
    interval: float | None = None,
) -> DataFrame:
    """Count streaming records per job and hour within the retention period.

    Records that arrive after their hourly counter has expired are dropped; the run log reports how often this happens.
    """
    folder = job_folder(spark, "stream_input_counters", work_dir)
    counters = WindowedCounters(folder / "counters", retention_seconds)
    log = RunLog(folder / "runs", "input_counters")
    counts = counters.running_counts(Landing(spark, data_dir).stream("socket_messages"))
    with log.closing("success" if interval is None else "stopped"):
        query = for_each_batch(
            counts, folder / "checkpoint", counters.table.merge, interval, "update"
        )
        for dropped_count in iter_late_row_counts(query):
            log.warn(
                f"{dropped_count} partial counts came after their hour's counter had expired"
            )
    return counters.read()


def stream_timer_batches(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batch_seconds: int = 5,
    batch_len: int = 1000,
    continuous: bool = False,
    bytes_per_pass: int | None = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Group the datagram stream into tumbling windows and compute the number of delivery batches per window.

    Processes the available data once or, if `continuous`, triggers every `batch_seconds` until stopped.
    """
    folder = job_folder(spark, "stream_timer_batches", work_dir)
    schema = (
        "job_name string, window_start timestamp, records bigint, body_bytes bigint"
    )
    windows = create_sum_table(folder / "windows", schema, ["job_name", "window_start"])
    records = frame_datagrams(
        Landing(spark, data_dir).stream("socket_messages", bytes_per_pass)
    )
    increments = window_increments(records, batch_seconds)
    interval = batch_seconds if continuous else None
    for_each_batch(
        increments, folder / "checkpoint", windows.merge, interval
    ).awaitTermination()
    return windows.read().withColumn(
        "batches", expr(f"(records + {batch_len - 1}) DIV {batch_len}")
    )


def run_totals_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, *, steps: int = 3
) -> DataFrame:
    """Incrementally merge the count reports from all hosts into persisted running totals per job."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "run_totals_merge", work_dir)
    totals = runs.RunTotals(folder / "totals")
    for reports, batch_id in split_loads(
        landing.loads("run_reports", folder), "reported_at", steps
    ):
        totals.merge(reports, batch_id)
    return totals.read()


def run_final_status(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append all log entries to a run log table, and summarise each run with its final status code."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "run_final_status", work_dir)
    table = Warehouse.inside(folder).table("run_log", RUN_LOG_SCHEMA)
    for reports, load_id in landing.loads("run_reports", folder):
        table.write(
            runs.deduplicate_reports(reports, "log").join(
                table.read(), "report_id", "left_anti"
            ),
            load_id,
        )
    return runs.summarize_run_status(landing.read("run_reports"))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's input count with the count delivered to each of its configured sinks."""
    return runs.reconcile_deliveries(
        _read_reports(spark, data_dir),
        get_sender_types(Landing(spark, data_dir).read("job_configs")),
    )


def ledger_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound an offset, causing a job to redeliver part of its input."""
    return find_offset_rewinds(Landing(spark, data_dir).read("offset_ledger"))


def approx_message_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate record size percentiles per job to help tune batch and record size limits."""
    return compute_size_quantiles(frame_datagrams(_read_messages(spark, data_dir)))


def learned_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each job's baseline hourly input volume and forecast the last day to reveal drops and spikes."""
    return forecast_last_day(_read_messages(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read("socket_messages")


def _read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read("run_reports")
