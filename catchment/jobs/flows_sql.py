"""DuckDB reference queries for the fixed-layout flow jobs with their default settings."""

from catchment.jobs.shared_sql import DEVICES, host, to_utc
from catchment.jobs.snmp_sql import VARBINDS


def _number(hex_expr: str, offset: int, size: int) -> str:
    return f"try_cast('0x' || substr({hex_expr}, {2 * offset + 1}, {2 * size}) AS {'BIGINT' if size == 4 else 'INT'})"


def _format_ipv4(int_expr: str) -> str:
    return " || '.' || ".join(
        f"(({int_expr} >> {shift}) & 255)" for shift in (24, 16, 8, 0)
    )


_PACKETS = f"""(SELECT * FROM (
    SELECT packet_id, exporter, {host("exporter")} AS eqpt_ip, received_at, {to_utc("received_at")}::DATE AS flow_day,
           hex(payload) AS p, {_number("p", 0, 2)} AS version, {_number("p", 2, 2)} AS record_count,
           if(version = 1, 16, 24) AS header_size, if(version IN (1, 5), 48, 52) AS record_size,
           if(version = 1, NULL, {_number("p", 16, 4)}) AS flow_sequence
    FROM flow_packets)
    WHERE version IN (1, 5, 6, 7) AND record_count BETWEEN 1 AND 32
      AND length(p) >= 2 * (header_size + record_count * record_size))"""

_RECORDS = f"""(SELECT *, substr(p, 2 * (header_size + (record_no - 1) * record_size) + 1, 2 * record_size) AS r,
           {_number("r", 0, 4)} AS src, {_number("r", 4, 4)} AS dst, {_number("r", 12, 2)} AS in_if,
           {_number("r", 16, 4)} AS packets, {_number("r", 20, 4)} AS octets, {_number("r", 32, 2)} AS src_port,
           {_number("r", 34, 2)} AS dst_port, {_number("r", 38, 1)} AS protocol
    FROM (SELECT *, unnest(range(1, record_count + 1))::INT AS record_no FROM {_PACKETS}))"""

FLOW_FIXED_COLLECT = f"""
SELECT packet_id, record_no, eqpt_ip, version,
       make_timestamp({_number("p", 8, 4)} * 1000000 + {_number("p", 12, 4)} // 1000) AS export_time, flow_sequence,
       {_format_ipv4("src")} AS src_ip, {_format_ipv4("dst")} AS dst_ip, {_format_ipv4(_number("r", 8, 4))} AS next_hop,
       in_if, {_number("r", 14, 2)} AS out_if, packets, octets, {_number("r", 24, 4)} AS first_ms,
       {_number("r", 28, 4)} AS last_ms, src_port, dst_port, protocol, {_number("r", 39, 1)} AS tos,
       if(version = 1, {_number("r", 40, 1)}, {_number("r", 37, 1)}) AS tcp_flags,
       if(version = 1, NULL, {_number("r", 40, 2)}) AS src_as, if(version = 1, NULL, {_number("r", 42, 2)}) AS dst_as,
       if(version = 1, NULL, {_number("r", 44, 1)}) AS src_mask,
       if(version = 1, NULL, {_number("r", 45, 1)}) AS dst_mask,
       if(version = 7, {_format_ipv4(_number("r", 48, 4))}, NULL) AS router_ip
FROM {_RECORDS}
"""

FLOW_TOP_TALKERS = f"""
SELECT eqpt_ip, flow_day,
       (row_number() OVER (PARTITION BY eqpt_ip, flow_day ORDER BY octets DESC, src_ip))::INT AS talker_rank,
       src_ip, octets, packets, flows, eqpt_name
FROM (SELECT eqpt_ip, flow_day, {_format_ipv4("src")} AS src_ip, sum(octets)::BIGINT AS octets,
             sum(packets)::BIGINT AS packets, count(*) AS flows
      FROM {_RECORDS} GROUP BY 1, 2, 3)
LEFT JOIN {DEVICES} USING (eqpt_ip) QUALIFY talker_rank <= 10
"""

FLOW_SEQUENCE_LOSS = f"""
SELECT exporter, count(*) AS packet_count, sum(record_count)::BIGINT AS flows_received,
       count(*) FILTER (jump BETWEEN 1 AND 2147483647) AS gaps,
       coalesce(sum(jump) FILTER (jump <= 2147483647), 0)::BIGINT AS flows_lost,
       count(*) FILTER (jump > 2147483647) AS steps_back
FROM (SELECT *, (flow_sequence - lag(flow_sequence + record_count) OVER w) & 4294967295 AS jump
      FROM {_PACKETS} WHERE version > 1 WINDOW w AS (PARTITION BY exporter ORDER BY received_at, packet_id))
GROUP BY 1
"""

FLOW_CONVERSATIONS = f"""
SELECT flow_day, protocol, {_format_ipv4("a >> 16")} AS a_ip, (a & 65535)::INT AS a_port,
       {_format_ipv4("b >> 16")} AS b_ip, (b & 65535)::INT AS b_port,
       count(*) FILTER (source = a) AS forward_flows, count(*) FILTER (source <> a) AS reverse_flows,
       sum(if(source = a, octets, 0))::BIGINT AS forward_octets,
       sum(if(source = a, 0, octets))::BIGINT AS reverse_octets
FROM (SELECT *, src * 65536 + src_port AS source, dst * 65536 + dst_port AS target,
             least(source, target) AS a, greatest(source, target) AS b
      FROM {_RECORDS})
GROUP BY flow_day, protocol, a, b
"""

FLOW_INTERFACE_TRAFFIC = f"""
WITH names AS (
    SELECT agent_host, oid, received_at AS named_at, decode(last(bytes_value ORDER BY pdu_id)) AS name
    FROM {VARBINDS}
    WHERE pdu_kind = 'poll' AND starts_with(oid, '.1.3.6.1.2.1.2.2.1.2.') AND bytes_value <> ''::BLOB
    GROUP BY 1, 2, 3)
SELECT eqpt_ip, flow_day, in_if, coalesce(name, '') AS if_name, count(*) AS flows, sum(octets)::BIGINT AS octets
FROM {_RECORDS} ASOF LEFT JOIN names
    ON eqpt_ip = agent_host AND '.1.3.6.1.2.1.2.2.1.2.' || in_if = oid AND received_at >= named_at
GROUP BY 1, 2, 3, 4
"""

# The exact counts that `approx_distinct_destinations` estimates.
EXACT_DISTINCT_DESTINATIONS = f"""
SELECT eqpt_ip, coalesce(flow_day::VARCHAR, 'all') AS period, count(*) AS flows, count(DISTINCT dst) AS destinations
FROM {_RECORDS} GROUP BY GROUPING SETS ((eqpt_ip, flow_day), (eqpt_ip))
"""

# The graph edges from which `flow_host_groups` computes connected components.
ADMINISTRATION_LINKS = f"""
SELECT DISTINCT src, dst FROM {_RECORDS} WHERE protocol = 6 AND dst_port IN (22, 445, 3389) AND src <> dst
"""
