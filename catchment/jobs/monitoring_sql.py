"""DuckDB SQL for the expected results of the monitoring jobs with default settings."""

from catchment.jobs.shared_sql import is_not_blank, to_utc

_COUNTS = "(SELECT DISTINCT * FROM run_reports WHERE report_kind = 'counts')"
_SENT = f"""(SELECT * FROM (
    SELECT job_name, instance_id, reported_at, unnest(sender_cnts, recursive := true) FROM {_COUNTS})
    WHERE sink_type IS NOT NULL)"""

HOURLY_INPUT_COUNTERS = f"""
SELECT job_name, strftime({to_utc("received_at")}, '%Y%m%d%H') AS hour_key, count(*) AS records_in
FROM socket_messages GROUP BY 1, 2
HAVING epoch_us(min(received_at)) + 604800000000 > (SELECT epoch_us(max(received_at)) FROM socket_messages)
"""

HOURLY_OUTPUT_COUNTERS = f"""
SELECT job_name, sink_type, strftime({to_utc("reported_at")}, '%Y%m%d%H') AS hour_key,
       sum(sent)::BIGINT AS records_out
FROM {_SENT} WHERE sent > 0 GROUP BY 1, 2, 3
"""

STREAM_HOURLY_COUNTERS = f"""
SELECT job_name, date_trunc('hour', {to_utc("received_at")}) AS hour_start, count(*) AS records_in,
       count(*) FILTER (NOT {is_not_blank("body")}) AS blank, count(*) FILTER (contains(body, 'heartbeat')) AS discarded,
       records_in - blank - discarded AS records_out
FROM socket_messages GROUP BY 1, 2
"""

STREAM_TIMER_BATCHES = """
SELECT job_name, make_timestamp(epoch_us(received_at) // 5000000 * 5000000) AS window_start, count(*) AS records,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes, (count(*) + 999) // 1000 AS batches
FROM socket_messages GROUP BY 1, 2
"""

RUN_TOTALS_MERGE = f"""
WITH senders AS (
    SELECT job_name, list_sort(list(sink_type || '=' || total)) AS totals
    FROM (SELECT job_name, sink_type, coalesce(sum(sent), 0) AS total FROM {_SENT} GROUP BY 1, 2) GROUP BY 1)
SELECT job_name, coalesce(sum(reader_cnt), 0)::BIGINT AS reader_total,
       coalesce(sum(parser_cnt), 0)::BIGINT AS parser_total, coalesce(any_value(totals), []) AS sender_totals,
       list_sort(list_distinct(list(service_host))) AS hosts, max(reported_at) AS last_reported_at
FROM {_COUNTS} LEFT JOIN senders USING (job_name) GROUP BY 1
"""

RUN_FINAL_STATUS = """
SELECT *, CASE outcome WHEN 'success' THEN 4 WHEN 'failure' THEN 5 END AS status FROM (
    SELECT job_name, instance_id, min(reported_at) AS first_at, max(reported_at) AS last_at,
           count(*) FILTER (report_kind = 'log') AS log_entries,
           count(*) FILTER (report_kind = 'log' AND is_warning) AS warnings,
           last(log_text ORDER BY reported_at, report_id) FILTER (report_kind = 'log' AND is_warning)
               AS last_warning,
           last(outcome ORDER BY reported_at, report_id) FILTER (report_kind = 'close') AS outcome
    FROM (SELECT DISTINCT * FROM run_reports) WHERE instance_id IS NOT NULL GROUP BY 1, 2)
"""

DELIVERY_RECONCILIATION = f"""
WITH runs AS (SELECT job_name, instance_id, coalesce(sum(reader_cnt), 0)::BIGINT AS records_read
              FROM {_COUNTS} WHERE instance_id IS NOT NULL GROUP BY 1, 2),
     types AS (SELECT job_name, unnest(try_cast(config_json AS JSON) ->> '$.senders[*].type') AS sink_type
               FROM job_configs),
     configured AS (SELECT job_name, instance_id, sink_type, count(*) AS configured
                    FROM runs JOIN types USING (job_name) WHERE sink_type IS NOT NULL GROUP BY 1, 2, 3),
     delivered AS (SELECT job_name, instance_id, sink_type, sum(sent) AS total FROM {_SENT} GROUP BY 1, 2, 3)
SELECT job_name, instance_id, sink_type, coalesce(configured, 0)::INT AS senders, records_read,
       coalesce(total, 0)::BIGINT AS records_sent, records_read * senders - records_sent AS shortfall,
       CASE WHEN senders = 0 THEN 'unconfigured' WHEN shortfall > 0 THEN 'short'
            WHEN shortfall = 0 THEN 'even' ELSE 'surplus' END AS verdict
FROM (SELECT * FROM configured FULL JOIN delivered USING (job_name, instance_id, sink_type))
JOIN runs USING (job_name, instance_id)
"""

STREAM_INPUT_COUNTERS = f"""
SELECT job_name, date_trunc('hour', {to_utc("received_at")}) AS hour_start, count(*) AS records_in
FROM socket_messages GROUP BY 1, 2
HAVING hour_start + INTERVAL 1 HOUR > (SELECT max({to_utc("received_at")}) FROM socket_messages) - INTERVAL 7 DAY
"""

LEDGER_REWINDS = """
SELECT job_name, resource_name, commit_id, saved_at, read_offset,
       lag(read_offset) OVER (PARTITION BY job_name, resource_name ORDER BY commit_id) AS previous_offset,
       previous_offset - read_offset AS rewound
FROM (SELECT DISTINCT * FROM offset_ledger) QUALIFY rewound > 0
"""
