"""DuckDB reference queries for the device reports with their default settings."""

from catchment.jobs.shared_sql import DEVICES, LINES, host, to_utc

_SENT = f"(SELECT {host('peer')} AS eqpt_ip, received_at FROM socket_messages WHERE eqpt_ip <> '')"

DEVICE_COVERAGE = f"""
WITH heard AS (SELECT eqpt_ip, count(*) AS sent, max(received_at) AS last_seen FROM {_SENT} GROUP BY 1),
     listed AS (SELECT eqpt_ip, count(*) AS entries, last(eqpt_name ORDER BY entry_no) AS eqpt_name
                FROM devices WHERE eqpt_ip <> '' GROUP BY 1)
SELECT eqpt_ip, CASE WHEN sent IS NULL THEN 'silent' WHEN entries IS NULL THEN 'unlisted' ELSE 'active' END
           AS status,
       coalesce(sent, 0) AS messages, last_seen, coalesce(entries, 0) AS list_entries, eqpt_name
FROM heard FULL JOIN listed USING (eqpt_ip)
"""

DEVICE_SILENCE_GAPS = f"""
SELECT eqpt_ip, received_at AS silent_from,
       coalesce(resumed, latest) AS silent_to,
       (epoch_us(silent_to) - epoch_us(received_at)) // 1000000 AS silent_seconds, resumed IS NULL AS ongoing
FROM (SELECT *, lead(received_at) OVER (PARTITION BY eqpt_ip ORDER BY received_at) AS resumed,
             (SELECT max(received_at) FROM socket_messages) AS latest
      FROM {_SENT})
WHERE epoch_us(silent_to) - epoch_us(received_at) > 21600000000
"""

SYSLOG_SEVERITY_BY_VENDOR = f"""
SELECT {to_utc("received_at")}::DATE AS collect_day, coalesce(vendor, 'unknown') AS vendor,
       coalesce(dev_type, 'unknown') AS dev_type, if(priority <= 191, priority % 8, -1) AS severity,
       count(*) AS line_count, count(*) FILTER (regexp_matches(message, 'denied|failed')) AS tagged,
       count(DISTINCT nullif(eqpt_ip, '')) AS senders
FROM (SELECT *, try_cast(regexp_extract(message, '^<([0-9]{{1,3}})>', 1) AS INT) AS priority FROM {LINES})
LEFT JOIN {DEVICES} USING (eqpt_ip) GROUP BY 1, 2, 3, 4
"""

APPROX_NOISY_SENDERS = f"""
SELECT *, (sum(messages) OVER (PARTITION BY collect_day))::BIGINT AS day_total
FROM (SELECT {to_utc("received_at")}::DATE AS collect_day, eqpt_ip, count(*) AS messages FROM {_SENT} GROUP BY 1, 2)
QUALIFY messages * 100 >= day_total
"""

STREAM_MULTI_SOURCE_STATUS = f"""
SELECT {host("address")} AS eqpt_ip, count(*) FILTER (source = 'socket') AS message_count,
       count(*) FILTER (source = 'flow') AS packet_count, count(*) FILTER (source = 'snmp') AS pdu_count,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       first(source ORDER BY received_at DESC, source) AS last_source
FROM (SELECT peer AS address, received_at, 'socket' AS source FROM socket_messages
      UNION ALL SELECT exporter, received_at, 'flow' FROM flow_packets
      UNION ALL SELECT agent, received_at, 'snmp' FROM snmp_pdus)
WHERE eqpt_ip <> '' GROUP BY 1
"""
