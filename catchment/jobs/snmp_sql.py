"""DuckDB SQL for the expected results of the SNMP jobs with default settings."""

from catchment.jobs.shared_sql import is_not_blank, host

# Deduplicate varbinds, keeping the last occurrence of each OID per PDU.
VARBINDS = f"""(SELECT * FROM (
    SELECT pdu_id, pdu_kind, {host("agent")} AS agent_host, received_at, unnest(varbinds, recursive := true),
           generate_subscripts(varbinds, 1) AS n
    FROM snmp_pdus)
    QUALIFY row_number() OVER (PARTITION BY pdu_id, oid ORDER BY n DESC) = 1)"""

SNMP_POLL_COLLECT = rf"""
WITH polled AS (SELECT *, nullif(bytes_value, ''::BLOB) AS content FROM {VARBINDS} WHERE pdu_kind = 'poll'),
cells AS (
    SELECT *, regexp_extract(oid, '^\.1\.3\.6\.1\.2\.1\.2\.2\.1\.(2|6|8|10|16)\.((?s).+)$', ['field', 'index']) AS cell
    FROM polled
    UNION ALL
    SELECT *, regexp_extract(oid, '^\.1\.3\.6\.1\.4\.1\.(32473)\.2\.1\.((?s).+)\.0$', ['field', 'index']) FROM polled),
names AS (SELECT pdu_id, decode(content) AS sys_name FROM polled WHERE oid = '.1.3.6.1.2.1.1.5.0')
SELECT pdu_id, cell.index AS if_index, agent_host, received_at AS polled_at, sys_name,
       decode(max(content) FILTER (cell.field = '2')) AS if_name,
       rtrim(regexp_replace(lower(hex(max(content) FILTER (cell.field = '6'))), '..', '\0:', 'g'), ':') AS mac,
       max(num_value) FILTER (cell.field = '8') AS oper_status,
       max(num_value) FILTER (cell.field = '10') AS in_octets,
       max(num_value) FILTER (cell.field = '16') AS out_octets,
       max(num_value) FILTER (cell.field = '32473') / 100 AS rx_power
FROM cells LEFT JOIN names USING (pdu_id) WHERE cell.index <> '' GROUP BY 1, 2, 3, 4, 5
"""

SNMP_INTERFACE_RATES = rf"""
WITH uptimes AS (SELECT pdu_id, num_value AS uptime FROM {VARBINDS} WHERE oid = '.1.3.6.1.2.1.1.3.0'),
readings AS (
    SELECT agent_host, regexp_extract(oid, '^\.1\.3\.6\.1\.2\.1\.2\.2\.1\.10\.((?s).+)$', 1) AS if_index,
           received_at, num_value, uptime
    FROM {VARBINDS} LEFT JOIN uptimes USING (pdu_id)
    WHERE pdu_kind = 'poll' AND if_index <> '' AND num_value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY agent_host, if_index, received_at ORDER BY pdu_id DESC) = 1),
steps AS (
    SELECT *, coalesce(uptime < lag(uptime) OVER w, false) AS rebooted, num_value - lag(num_value) OVER w AS rise,
           epoch_us(received_at) - lag(epoch_us(received_at)) OVER w AS micros
    FROM readings WINDOW w AS (PARTITION BY agent_host, if_index ORDER BY received_at))
SELECT agent_host, if_index, received_at AS polled_at, rebooted,
       if(rebooted, NULL, if(rise < 0, rise + 4294967296, rise)) AS delta_octets,
       8 * delta_octets / (micros / 1e6) AS bits_per_second
FROM steps WHERE micros IS NOT NULL
"""

TRAP_LINK_OUTAGES = f"""
WITH traps AS (
    SELECT pdu_id, agent_host, received_at,
           max(bytes_value) FILTER (oid = '.1.3.6.1.6.3.1.1.4.1.0')::VARCHAR AS kind,
           last(num_value ORDER BY n) FILTER (starts_with(oid, '.1.3.6.1.2.1.2.2.1.1.')) AS if_index
    FROM {VARBINDS} WHERE pdu_kind = 'trap' GROUP BY 1, 2, 3),
spells AS (
    SELECT *, kind = '.1.3.6.1.6.3.1.1.5.4' AS is_up,
           count(*) FILTER (kind = '.1.3.6.1.6.3.1.1.5.4') OVER (
               PARTITION BY agent_host, if_index ORDER BY received_at, pdu_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS spell
    FROM traps WHERE kind IN ('.1.3.6.1.6.3.1.1.5.3', '.1.3.6.1.6.3.1.1.5.4') AND if_index IS NOT NULL)
SELECT first(pdu_id ORDER BY received_at, pdu_id) AS pdu_id, agent_host, if_index, min(received_at) AS down_at,
       max(received_at) FILTER (is_up) AS up_at, (epoch_us(up_at) - epoch_us(down_at)) // 1000000 AS down_seconds,
       count(*) FILTER (NOT is_up) AS down_traps
FROM spells GROUP BY agent_host, if_index, spell HAVING down_traps > 0
"""

STREAM_TRAP_LOG_CONTEXT = f"""
SELECT pdu_id, msg_id, {host("agent")} AS eqpt_ip, epoch_us(m.received_at) - epoch_us(t.received_at) AS lag_micros,
       body AS message
FROM snmp_pdus t JOIN socket_messages m ON {host("agent")} = {host("peer")}
WHERE pdu_kind = 'trap' AND eqpt_ip <> '' AND abs(lag_micros) <= 10000000 AND {is_not_blank("body")}
"""
