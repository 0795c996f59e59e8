"""Traffic reports over decoded flow packets and records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    row_number,
)

from catchment.functions.times import to_utc_date
from catchment.functions.wire import format_ipv4
from catchment.operators.graphs import connected_components
from catchment.operators.joins import lookup_join
from catchment.operators.ordered import OrderedGroups
from catchment.storage.folders import materialize

TCP = 6
# SSH, SMB and RDP.
ADMINISTRATION_PORTS = (22, 445, 3389)

# 2^14 registers give a standard error of about 0.8% in at most 16 KiB.
SKETCH_BITS = 14
SKETCH_SCHEMA = "eqpt_ip string, flow_day date, flows bigint, sketch binary"


def rank_top_talkers(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top source addresses by bytes sent, per device and day. Ties are broken lexicographically by IP.

    Spark keeps only each group's `top_n` rows per task before the shuffle for the window.
    """
    totals = records.groupBy(
        "eqpt_ip", to_utc_date("received_at").alias("flow_day"), "src_addr"
    ).agg(
        expr("sum(octets) AS octets"),
        expr("sum(packets) AS packets"),
        expr("count(*) AS flows"),
    )
    with_src_ip = totals.selectExpr(
        "* EXCEPT (src_addr)", f"{format_ipv4('src_addr')} AS src_ip"
    )
    rank = row_number().over(
        Window.partitionBy("eqpt_ip", "flow_day").orderBy(desc("octets"), "src_ip")
    )
    return with_src_ip.withColumn("talker_rank", rank).filter(f"talker_rank <= {top_n}")


def conversations(records: DataFrame) -> DataFrame:
    """Aggregate bidirectional traffic per day, protocol and endpoint pair. `a` is the lower (address, port)."""
    normalised_flows = records.withColumns(
        {
            "flow_day": to_utc_date("received_at"),
            "forward": expr("array(src_addr, src_port) <= array(dst_addr, dst_port)"),
        }
    ).selectExpr(
        "flow_day",
        "protocol",
        "if(forward, src_addr, dst_addr) AS a_ip",
        "if(forward, src_port, dst_port) AS a_port",
        "if(forward, dst_addr, src_addr) AS b_ip",
        "if(forward, dst_port, src_port) AS b_port",
        "forward",
        "octets",
    )
    totals = normalised_flows.groupBy(
        "flow_day", "protocol", "a_ip", "a_port", "b_ip", "b_port"
    ).agg(
        expr("count_if(forward) AS forward_flows"),
        expr("count_if(NOT forward) AS reverse_flows"),
        expr("sum(if(forward, octets, 0)) AS forward_octets"),
        expr("sum(if(forward, 0, octets)) AS reverse_octets"),
    )
    return totals.withColumns(
        {column: expr(format_ipv4(column)) for column in ("a_ip", "b_ip")}
    )


def compute_sequence_loss(packets: DataFrame) -> DataFrame:
    """Count lost flow records per exporter from gaps in its 32-bit sequence numbers.

    A delta of 2^31 or more is treated as a backward step, caused by a duplicate packet or a restart.
    """
    sequenced_packets = packets.filter("version > 1").select(
        "exporter", "received_at", "packet_id", "flow_sequence", "record_count"
    )
    ordered_packets = OrderedGroups(
        sequenced_packets, ["exporter"], ["received_at", "packet_id"]
    )
    sequence_deltas = ordered_packets.with_previous(
        "expected", expr("flow_sequence + record_count")
    ).selectExpr(
        "exporter", "record_count", f"pmod(flow_sequence - expected, {2**32}) AS jump"
    )
    is_gap = f"jump BETWEEN 1 AND {2**31 - 1}"
    return sequence_deltas.groupBy("exporter").agg(
        expr("count(*) AS packet_count"),
        expr("sum(record_count) AS flows_received"),
        expr(f"count_if({is_gap}) AS gaps"),
        expr(f"sum(if({is_gap}, jump, 0)) AS flows_lost"),
        expr(f"count_if(jump >= {2**31}) AS steps_back"),
    )


def aggregate_interface_traffic(
    records: DataFrame, interface_names: DataFrame
) -> DataFrame:
    """Aggregate flows and bytes per device, day and inbound interface, with an as-of join to the interface name.

    `interface_names` has the columns agent_host, if_index, polled_at, pdu_id and if_name. The name
    defaults to '' if none was known at the time of the flow.
    """
    flow_events = records.selectExpr(
        "eqpt_ip",
        "string(in_if) AS if_index",
        "received_at",
        "true AS is_flow",
        "packet_id AS id",
        "octets",
    )
    name_events = interface_names.filter("if_name IS NOT NULL").selectExpr(
        "agent_host AS eqpt_ip",
        "if_index",
        "polled_at AS received_at",
        "false AS is_flow",
        "pdu_id AS id",
        "if_name",
    )
    ordered_events = OrderedGroups(
        flow_events.unionByName(name_events, allowMissingColumns=True),
        ["eqpt_ip", "if_index"],
        [
            "received_at",
            "is_flow",
            "id",
        ],
    )
    enriched_flows = ordered_events.with_previous("name", col("if_name")).filter(
        "is_flow"
    )
    return enriched_flows.groupBy(
        "eqpt_ip",
        to_utc_date("received_at").alias("flow_day"),
        expr("int(if_index)").alias("in_if"),
        expr("ifnull(name, '')").alias("if_name"),
    ).agg(expr("count(*) AS flows"), expr("sum(octets) AS octets"))


def find_host_components(
    records: DataFrame, ports: Sequence[int] = ADMINISTRATION_PORTS
) -> DataFrame:
    """Find connected components of hosts linked by TCP traffic to `ports`, each labelled by its lowest address."""
    admin_flows = records.filter(f"protocol = {TCP} AND src_addr <> dst_addr").filter(
        col("dst_port").isin(*ports)
    )
    edges = materialize(
        admin_flows.selectExpr(
            "least(src_addr, dst_addr) AS a", "greatest(src_addr, dst_addr) AS b"
        ).distinct()
    )
    components = connected_components(edges)
    endpoints = edges.selectExpr("explode(array(a, b)) AS node")
    hosts = (
        components.unionByName(endpoints, allowMissingColumns=True)
        .groupBy("node")
        .agg(expr("min(component) AS component"), expr("count(*) - 1 AS neighbours"))
    )
    component_sizes = components.groupBy("component").agg(
        expr("count(*) AS group_size")
    )
    return lookup_join(hosts, component_sizes, ["component"]).selectExpr(
        f"{format_ipv4('node')} AS host_ip",
        f"{format_ipv4('component')} AS group_ip",
        "group_size",
        "neighbours",
    )


def build_destination_sketches(records: DataFrame) -> DataFrame:
    """Return the flow count and a HyperLogLog sketch of destination addresses per device and day."""
    return records.groupBy("eqpt_ip", to_utc_date("received_at").alias("flow_day")).agg(
        count("*").alias("flows"),
        hll_sketch_agg("dst_addr", SKETCH_BITS).alias("sketch"),
    )


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str] = ("eqpt_ip", "flow_day")
) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("flows").alias("flows"), hll_union_agg("sketch").alias("sketch")
    )


def estimate_distinct_destinations(sketches: DataFrame) -> DataFrame:
    """Estimate each device's distinct destinations from daily sketches, per day and overall (period 'all')."""
    period_sketches = sketches.withColumn(
        "period", expr("explode(array(string(flow_day), 'all'))")
    )
    return merge_sketches(period_sketches, ["eqpt_ip", "period"]).selectExpr(
        "eqpt_ip",
        "period",
        "flows",
        "least(flows, greatest(1, hll_sketch_estimate(sketch))) AS destinations",
    )
