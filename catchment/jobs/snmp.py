"""Jobs that process the SNMP polls and traps in `snmp_pdus`."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, from_json

from catchment.analytics.interfaces import (
    INTERFACE_TABLE,
    SYS_NAME,
    compute_interface_rates,
    find_link_outages,
)
from catchment.functions.json_text import JSON_OPTIONS
from catchment.functions.text import extract_host, is_blank
from catchment.functions.times import DAY_SECONDS
from catchment.jobs.site import EXAMPLE_ENTERPRISE, wrap_collected
from catchment.operators.framing import frame_datagrams
from catchment.operators.snmp import (
    SnmpField,
    SnmpTable,
    extract_scalar_rows,
    table_rows,
    traps_to_records,
)
from catchment.plans.job import Job
from catchment.sinks.folders import FolderSink
from catchment.sinks.remote import Topic
from catchment.sinks.warehouse import Warehouse
from catchment.sources.base import Feed
from catchment.sources.landing import Landing
from catchment.storage.folders import job_folder
from catchment.streaming.correlation import IntervalJoin

_ENTERPRISE_OID = f".1.3.6.1.4.1.{EXAMPLE_ENTERPRISE}"

OPTICAL_INTERFACES = replace(
    INTERFACE_TABLE,
    fields=[
        *INTERFACE_TABLE.fields,
        SnmpField("rx_power", f"{_ENTERPRISE_OID}.2.1", "number(2)", ".0"),
    ],
)
DEVICE_SCALARS = (
    SnmpField("sys_name", SYS_NAME),
    SnmpField("temperature", f"{_ENTERPRISE_OID}.1.1.0", "float(1)"),
    SnmpField("sessions", f"{_ENTERPRISE_OID}.1.2.0", "int"),
    SnmpField("mgmt_ip", f"{_ENTERPRISE_OID}.1.3.0", "ipaddr"),
)


def snmp_poll_collect(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    table: SnmpTable = OPTICAL_INTERFACES,
) -> DataFrame:
    """Pivot polled varbinds to one row per index and load them into a warehouse table named after the SNMP table."""
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "snmp_poll_collect", work_dir)
    to_table_rows = partial(table_rows, table=table)
    schema = to_table_rows(landing.read("snmp_pdus")).schema.toNullable().toDDL()
    sink = Warehouse.inside(folder).table(table.name, schema, to_table_rows)
    for pdus, load_id in landing.loads("snmp_pdus", folder):
        sink.write(pdus, load_id)
    return sink.read()


def snmp_value_conversion(
    spark: SparkSession, data_dir: str, *, fields: Sequence[SnmpField] = DEVICE_SCALARS
) -> DataFrame:
    """Build one row of scalars per poll, converting values to strings, scaled floats, integers and addresses."""
    return extract_scalar_rows(_read_pdus(spark, data_dir), fields).drop(
        "agent_host", "polled_at"
    )


def snmp_trap_collect(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    topic: Topic = Topic("traps"),
    interval: float | None = None,
) -> DataFrame:
    """Publish the trap stream as flat JSON records. Returns one row per key-value pair of each published trap."""
    folder = job_folder(spark, "snmp_trap_collect", work_dir)
    sink = topic.sink(folder)
    traps = Feed(traps_to_records(Landing(spark, data_dir).stream("snmp_pdus")))
    Job("traps", folder, traps, [sink], [wrap_collected]).run(interval)
    entries = explode(from_json("message", "map<string,string>", JSON_OPTIONS))
    return sink.read("pdu_id bigint, message string").select(
        "pdu_id", entries.alias("entry_name", "entry_value")
    )


def snmp_interface_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic rates from polled interface counters, handling counter wraparound and reboots."""
    return compute_interface_rates(_read_pdus(spark, data_dir))


def trap_link_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages per interface by pairing link-down and link-up traps."""
    return find_link_outages(_read_pdus(spark, data_dir))


def stream_trap_log_context(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    within_seconds: int = 10,
    lateness_seconds: int = 2 * DAY_SECONDS,
    interval: float | None = None,
) -> DataFrame:
    """Match each trap to its device's log messages within `within_seconds`, using a stream-stream interval join.

    Rows are evicted from state once they are `lateness_seconds` behind the latest event time. Rows that arrive
    behind this watermark are counted in the run log.
    """
    landing = Landing(spark, data_dir)
    folder = job_folder(spark, "stream_trap_log_context", work_dir)
    # Files may arrive out of event-time order, so each micro-batch reads all pending files.
    pdus, messages = (
        landing.stream(name, batch_bytes=None)
        for name in ("snmp_pdus", "socket_messages")
    )
    traps = pdus.filter("pdu_kind = 'trap'").select(
        "pdu_id", "received_at", extract_host("agent").alias("eqpt_ip")
    )
    logs = frame_datagrams(messages).selectExpr(
        "msg_id", "received_at", "origin AS eqpt_ip", "message"
    )
    streams = traps.filter("eqpt_ip <> ''"), logs.filter(~is_blank("message"))
    joined = IntervalJoin(
        folder / "recent",
        *streams,
        "eqpt_ip",
        "received_at",
        within_seconds,
        lateness_seconds,
    )
    sink = FolderSink(folder / "pairs")
    Job("trap_context", folder, joined, [sink], stages=()).run(interval)
    return sink.read(
        "pdu_id bigint, msg_id bigint, eqpt_ip string, lag_micros bigint, message string"
    )


def _read_pdus(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read("snmp_pdus")
