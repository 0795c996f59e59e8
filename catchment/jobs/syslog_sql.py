"""DuckDB SQL for the expected results of the datagram and HTTP response jobs with default settings."""

from catchment.jobs.shared_sql import DEVICES, LINES, is_not_blank, host, to_utc

_TIME_TEXT = f"strftime({to_utc('received_at')}, '%Y-%m-%d %H:%M:%S')"
_TAG_TEXT = "if(regexp_matches(body, 'denied|failed'), '1', '0')"

SOCKET_TO_TOPIC = f"""
SELECT msg_id, line_no, epoch_us(received_at) // 1000 AS collect_time, collect_ip, eqpt_ip,
       regexp_matches(message, 'denied|failed') AS expmatch, message,
       vendor, dev_type, product, eqpt_name, eqpt_device_type
FROM {LINES} LEFT JOIN {DEVICES} USING (eqpt_ip)
"""

SOCKET_TO_WAREHOUSE_TABLE = f"""
SELECT {to_utc("received_at")}::DATE AS collect_day, date_trunc('second', {to_utc("received_at")}) AS collect_time,
       coalesce(collect_ip, '') AS collect_ip, coalesce({host("peer")}, '') AS eqpt_ip,
       NOT contains(body, 'heartbeat') AS expmatch, body AS message
FROM socket_messages WHERE {is_not_blank("body")}
"""

FAN_OUT_WITH_RESTART = f"""
SELECT unnest(['archive', 'mirror', 'warehouse']) AS sink, * FROM (
    SELECT job_name, count(*) AS records, count(DISTINCT msg_id) AS distinct_ids,
           sum(strlen(body))::BIGINT AS body_bytes
    FROM socket_messages WHERE {is_not_blank("body")} GROUP BY job_name)
"""

ENVELOPE_PREFIX_LABELS = f"""
SELECT msg_id, body AS raw_message, epoch_us(received_at) // 1000 AS raw_collect_time,
       {host("peer")} AS eqpt_ip, true AS expmatch, 'dmz' AS env, 'netops' AS team, 'dmz' AS zone, 'dmz' AS tier
FROM socket_messages WHERE {is_not_blank("body")}
"""

ERROR_SPLIT_REPORT = f"""
SELECT msg_id, job_name, error, body,
       count(*) FILTER (error IS NULL) OVER job AS job_good, count(error) OVER job AS job_bad
FROM (SELECT *, CASE WHEN NOT {is_not_blank("body")} THEN 'Data is Space'
                     WHEN NOT regexp_matches(body, '^<[0-9]{{1,3}}>') THEN 'discarded' END AS error
      FROM socket_messages)
WINDOW job AS (PARTITION BY job_name) QUALIFY error IS NOT NULL
"""

BATCH_ASSIGNMENT = """
SELECT msg_id, job_name, n // 1000 AS batch_no, (n % 1000)::INT AS batch_index,
       (count(*) OVER (PARTITION BY job_name, n // 1000))::INT AS batch_rows
FROM (SELECT *, row_number() OVER (PARTITION BY job_name ORDER BY received_at, msg_id) - 1 AS n
      FROM socket_messages)
"""

DELIMITED_COLLECTION_LOAD = f"""
SELECT msg_id,
       concat({_TIME_TEXT}, '|', collect_ip, '|', {host("peer")}, '|', {_TAG_TEXT}, '|', body) AS load_line,
       regexp_matches(concat(collect_ip, {host("peer")}, body), '[|\\n\\r]') AS unsafe
FROM socket_messages WHERE {is_not_blank("body")}
"""

JSON_COLLECTION_TABLE = f"""
SELECT {_TIME_TEXT} AS collect_time, coalesce(collect_ip, '') AS collect_ip,
       coalesce({host("peer")}, '') AS eqpt_ip, {_TAG_TEXT} AS expmatch, body AS message
FROM socket_messages WHERE {is_not_blank("body")}
"""

HTTP_BODIES_COLLECT = f"""
SELECT page_id, url, coalesce(strlen(html), 0) AS body_bytes,
       CASE WHEN body_bytes > 8192 THEN 'oversize' WHEN {is_not_blank("html")} THEN 'delivered' ELSE 'blank' END
           AS outcome,
       if(outcome = 'delivered', html, NULL) AS message
FROM pages
"""
