"""Jobs that report on the devices that produce the collected data."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from catchment.analytics import devices
from catchment.analytics.device_types import (
    MESSAGE_SENTINEL,
    DeviceTypeModel,
    count_words_by_sender,
)
from catchment.analytics.patterns import mine_log_patterns
from catchment.functions.text import is_blank
from catchment.jobs.site import ALERT_REGEX
from catchment.operators.framing import frame_datagrams
from catchment.operators.transforms import add_device_details, tag_matches
from catchment.session import ensure_parallelism
from catchment.sources.landing import Landing
from catchment.storage.folders import job_folder, materialize
from catchment.storage.state_table import StateTable
from catchment.streaming.triggers import for_each_batch


def device_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inventory devices that send no messages and senders missing from the device inventory."""
    return devices.coverage(
        _read_records(spark, data_dir), Landing(spark, data_dir).read("devices")
    )


def device_silence_gaps(
    spark: SparkSession, data_dir: str, *, hours: int = 6
) -> DataFrame:
    """Find the periods in which a sending device was inactive for longer than `hours`."""
    return devices.find_inactivity_gaps(_read_records(spark, data_dir), hours * 3600)


def syslog_severity_by_vendor(
    spark: SparkSession, data_dir: str, *, regex: str = ALERT_REGEX
) -> DataFrame:
    """Count framed, tagged and enriched log lines per day, vendor, device type and severity."""
    lines = tag_matches(_read_records(spark, data_dir, split_lines=True), regex)
    return devices.count_severity_by_vendor(
        lines, Landing(spark, data_dir).read("devices")
    )


def approx_noisy_senders(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Find daily heavy hitters: devices that send at least `min_share` of the day's messages."""
    return devices.find_noisy_senders(_read_records(spark, data_dir), min_share)


def stream_multi_source_status(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    interval: float | None = None
) -> DataFrame:
    """Maintain one current status row per device from the union of the log, flow and SNMP streams."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "stream_multi_source_status", work_dir)
    streams = [
        devices.to_status_rows(landing.stream("socket_messages"), "peer", "socket"),
        devices.to_status_rows(landing.stream("flow_packets"), "exporter", "flow"),
        devices.to_status_rows(landing.stream("snmp_pdus"), "agent", "snmp"),
    ]
    status = StateTable(folder / "status", devices.STATUS_SCHEMA, devices.merge_status)
    for_each_batch(
        reduce(DataFrame.union, streams), folder / "checkpoint", status.merge, interval
    ).awaitTermination()
    return status.read()


def learned_device_type(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train a device type classifier on the logs of inventory devices and predict a type for every sender.

    Labelled senders whose address ends in 0 or 5 are held out as 'test' to evaluate the predictions.
    The model is saved in the work folder, and later runs in that folder score without retraining.
    """
    records = (
        _read_records(spark, data_dir)
        .filter("origin <> ''")
        .filter(~is_blank("message"))
    )
    counts = materialize(count_words_by_sender(ensure_parallelism(records)))
    role_expr = """CASE WHEN dev_type IS NULL THEN 'unlabelled'
        WHEN right(eqpt_ip, 1) IN ('0', '5') THEN 'test' ELSE 'train' END"""
    senders = add_device_details(
        counts.filter(col("word") == MESSAGE_SENTINEL),
        Landing(spark, data_dir).read("devices"),
        ["dev_type"],
    ).withColumn("role", expr(role_expr))
    model = DeviceTypeModel(
        job_folder(spark, "learned_device_type", work_dir) / "model"
    )
    model.train(counts, senders.filter("role = 'train'").select("eqpt_ip", "dev_type"))
    return senders.join(model.predict(counts), "eqpt_ip", "left").selectExpr(
        "eqpt_ip", "messages", "dev_type AS listed_type", "role", "predicted_type"
    )


def learned_log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine and count recurring log patterns as candidates for tag and discard rules."""
    return mine_log_patterns(
        ensure_parallelism(_read_records(spark, data_dir, split_lines=True))
    )


def _read_records(
    spark: SparkSession, data_dir: str, split_lines: bool = False
) -> DataFrame:
    return frame_datagrams(
        Landing(spark, data_dir).read("socket_messages"), split_lines
    )
