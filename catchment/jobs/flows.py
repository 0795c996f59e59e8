"""Jobs that process the NetFlow and IPFIX packets in `flow_packets`."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, lit

from catchment.analytics import flows
from catchment.analytics.interfaces import extract_interface_names
from catchment.functions.times import to_utc_date
from catchment.jobs.site import EXAMPLE_ENTERPRISE
from catchment.operators.fixed_flows import (
    get_invalid_packets,
    decode_fixed_flow_records,
    parse_fixed_packets,
)
from catchment.operators.flow_fields import (
    TYPE_SIZES,
    build_element_dictionary,
    explode_record_fields,
    decode_field_values,
)
from catchment.operators.template_flows import (
    attach_templates,
    extract_record_values,
    get_rejected_parts,
    split_packets,
)
from catchment.operators.transforms import add_device_details
from catchment.plans.job import Job
from catchment.session import in_parallel
from catchment.sinks.folders import FolderSink, Quarantine
from catchment.sinks.warehouse import Warehouse
from catchment.sources.base import Feed
from catchment.sources.landing import DEFAULT_BATCH_BYTES, Landing
from catchment.storage.folders import Folder, held, job_folder, materialize_if_large
from catchment.storage.state_table import StateTable
from catchment.streaming.flows import (
    TemplateFlowFeed,
    fixed_flows_and_faults,
    get_template_table,
)

FIXED_FLOW_TABLE = (
    "packet_id bigint, record_no int, eqpt_ip string, version int, export_time timestamp, flow_sequence bigint, "
    "src_ip string, dst_ip string, next_hop string, in_if int, out_if int, packets bigint, octets bigint, "
    "first_ms bigint, last_ms bigint, src_port int, dst_port int, protocol int, tos int, tcp_flags int, "
    "src_as int, dst_as int, src_mask int, dst_mask int, router_ip string"
)
V9_FLOW_TABLE = (
    "packet_id bigint, set_no int, record_no int, exporter string, template_id int, src_ip string, dst_ip string, "
    "src_port int, dst_port int, protocol int, octets decimal(20,0), packets decimal(20,0)"
)
IPFIX_FLOW_TABLE = f"{V9_FLOW_TABLE}, flow_start timestamp, app_name string"

# The example enterprise has one element of each type, numbered from 1 in the standard order.
EXAMPLE_ELEMENTS = tuple(
    (EXAMPLE_ENTERPRISE, number, name) for number, name in enumerate(TYPE_SIZES, 1)
)


def flow_fixed_collect(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode NetFlow v1, v5, v6 and v7 into a flow table partitioned by day, and quarantine invalid packets."""
    folder = job_folder(spark, "flow_fixed_collect", work_dir)
    feed = Feed(Landing(spark, data_dir).stream("flow_packets"), fixed_flows_and_faults)
    return _collect_flows(folder, feed, "fixed_flows", FIXED_FLOW_TABLE)


def flow_v9_collect(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode NetFlow v9 using the templates in effect for each packet, and persist the templates for the next run."""
    folder = job_folder(spark, "flow_v9_collect", work_dir)
    feed = TemplateFlowFeed(Landing(spark, data_dir), folder, [9])
    return _collect_flows(folder, feed, "v9_flows", V9_FLOW_TABLE)


def flow_ipfix_collect(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Decode IPFIX, including enterprise and variable-length fields, and persist the templates for the next run."""
    folder = job_folder(spark, "flow_ipfix_collect", work_dir)
    feed = TemplateFlowFeed(Landing(spark, data_dir), folder, [10])
    return _collect_flows(folder, feed, "ipfix_flows", IPFIX_FLOW_TABLE)


def stream_flow_templates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    interval: float | None = None,
) -> DataFrame:
    """Decode a NetFlow v9 and IPFIX stream, persisting each exporter's templates across batches and restarts.

    Returns per-template statistics: definitions, changes, sets decoded, sets that preceded the template, and totals.
    """
    folder = job_folder(spark, "stream_flow_templates", work_dir)
    feed = TemplateFlowFeed(
        Landing(spark, data_dir), folder, batch_bytes=batch_bytes, count_activity=True
    )
    Job("flows", folder, feed, [FolderSink(folder / "flows")], stages=()).run(interval)
    return feed.activity()


def flow_field_typing(
    spark: SparkSession,
    data_dir: str,
    *,
    elements: Iterable[tuple[int, int, str]] = EXAMPLE_ELEMENTS,
) -> DataFrame:
    """Decode IPFIX fields into typed values using a user-supplied dictionary of (enterprise, element, type).

    Returns every field of the enterprises that the dictionary covers.
    """
    elements = list(elements)
    dictionary = build_element_dictionary(spark, elements)
    enterprises = sorted({entry[0] for entry in elements})
    data_sets = attach_templates(
        materialize_if_large(split_packets(_read_packets(spark, data_dir), [10]))
    )
    matching_sets = data_sets.filter(
        arrays_overlap("layout.enterprise", lit(enterprises).cast("array<bigint>"))
    )
    fields = explode_record_fields(extract_record_values(matching_sets)).filter(
        col("enterprise").isin(enterprises)
    )
    value_columns = [
        f"{kind}_value" for kind in ("int", "float", "text", "time", "raw")
    ]
    return decode_field_values(fields, dictionary).select(
        "packet_id", "set_no", "record_no", "field_no", "type_name", *value_columns
    )


def flow_packet_rejects(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine and return every packet and data set that cannot be decoded, with its rejection reason."""
    folder = job_folder(spark, "flow_packet_rejects", work_dir)
    quarantine = Quarantine(folder / "quarantine")
    templates = get_template_table(folder)
    for packets, load_id in Landing(spark, data_dir).loads("flow_packets", folder):
        with held(split_packets(packets)) as parts:
            set_errors = get_rejected_parts(
                attach_templates(parts, templates.read(before=load_id))
            )
            header_errors = get_invalid_packets(packets).withColumn("set_no", lit(0))
            errors = set_errors.unionByName(header_errors, allowMissingColumns=True)
            in_parallel(
                spark,
                [
                    partial(quarantine.write, errors, load_id),
                    partial(templates.merge, parts, load_id),
                ],
            )
    rejects = quarantine.read(
        "packet_id bigint, set_no int, exporter string, error string, rejected_bytes binary"
    )
    return rejects.selectExpr(
        "packet_id",
        "set_no",
        "exporter",
        "error AS reason",
        "length(rejected_bytes) AS lost_bytes",
    )


def flow_top_talkers(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """Rank the top source addresses by bytes sent, per exporting device and day."""
    ranked = flows.rank_top_talkers(_read_flow_records(spark, data_dir), places)
    enriched = add_device_details(
        ranked, Landing(spark, data_dir).read("devices"), ["eqpt_name"]
    )
    return enriched.select(
        "eqpt_ip",
        "flow_day",
        "talker_rank",
        "src_ip",
        "octets",
        "packets",
        "flows",
        "eqpt_name",
    )


def flow_sequence_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the flow records lost in transit per exporter from header sequence numbers."""
    return flows.compute_sequence_loss(
        parse_fixed_packets(_read_packets(spark, data_dir))
    )


def flow_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flow records into daily bidirectional conversations."""
    return flows.conversations(_read_flow_records(spark, data_dir))


def flow_interface_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate flow traffic per device interface and day, using the latest SNMP interface name as of each flow."""
    return flows.aggregate_interface_traffic(
        _read_flow_records(spark, data_dir),
        extract_interface_names(Landing(spark, data_dir).read("snmp_pdus")),
    )


def flow_host_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of hosts linked by remote administration traffic."""
    return flows.find_host_components(_read_flow_records(spark, data_dir))


def approx_distinct_destinations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Estimate each device's distinct destination count, per day and overall, from persisted sketches.

    Sketches of new input are merged into the existing ones, so earlier packets are not reread.
    """
    folder = job_folder(spark, "approx_distinct_destinations", work_dir)
    sketches = StateTable(
        folder / "sketches", flows.SKETCH_SCHEMA, flows.merge_sketches
    )
    for packets, load_id in Landing(spark, data_dir).loads("flow_packets", folder):
        sketches.merge(
            flows.build_destination_sketches(decode_fixed_flow_records(packets)),
            load_id,
        )
    return flows.estimate_distinct_destinations(sketches.read())


def _read_packets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Landing(spark, data_dir).read("flow_packets")


def _read_flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_fixed_flow_records(_read_packets(spark, data_dir))


def _collect_flows(folder: Folder, feed: Feed, name: str, schema: str) -> DataFrame:
    def add_flow_day(records: DataFrame) -> DataFrame:
        return records.withColumn("flow_day", to_utc_date("received_at"))

    table = Warehouse.inside(folder).table(
        name, f"{schema}, flow_day date", add_flow_day, ["flow_day"]
    )
    Job("flows", folder, feed, [table], stages=()).run()
    return table.read().drop("flow_day")
