"""DuckDB SQL for the expected output of the topic offset audit with default settings."""

from catchment.jobs.shared_sql import saves

TOPIC_OFFSET_AUDIT = f"""
WITH offsets AS (
    SELECT topic, partition_no, msg_offset, count(*) AS copies,
           msg_offset - 1 - lag(msg_offset) OVER (PARTITION BY topic, partition_no ORDER BY msg_offset) AS skipped
    FROM topic_messages GROUP BY 1, 2, 3)
SELECT topic, partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS messages,
       sum(copies - 1)::BIGINT AS redelivered, coalesce(sum(skipped), 0)::BIGINT AS missing,
       count(*) FILTER (skipped > 0) AS gaps, max(read_offset) AS saved_offset,
       count(*) FILTER (read_offset IS NULL OR msg_offset >= read_offset) AS backlog
FROM offsets LEFT JOIN {saves("relay")} ON resource_name = topic || ':' || partition_no GROUP BY 1, 2
"""
