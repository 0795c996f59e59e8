"""DuckDB SQL for the expected results of the NoSQL store jobs with default settings."""

from catchment.jobs.shared_sql import is_not_blank, saves

_ALERTS = "(SELECT *, try_cast(text_value AS JSON) AS document FROM store_entries WHERE container = 'alerts')"

SEARCH_INDEX_TIME_RANGE_COLLECT = f"""
WITH timed AS (SELECT *, document ->> '$.ts' AS ts, try_strptime(ts, '%Y-%m-%d %H:%M:%S') AS doc_time FROM {_ALERTS})
SELECT entry_key, row_number() OVER (ORDER BY doc_time, entry_key) AS hit_no, doc_time, text_value AS message,
       count(*) OVER () AS range_total
FROM timed LEFT JOIN {saves("index_sync")} ON resource_name = container
WHERE strftime(doc_time, '%Y-%m-%d %H:%M:%S') = ts
  AND doc_time BETWEEN TIMESTAMP '2024-02-27 12:00:00' AND TIMESTAMP '2024-03-04 12:00:00'
QUALIFY hit_no > coalesce(read_offset, 0)
"""

SEARCH_INDEX_KEY_COLLECT = f"""
SELECT entry_key, try_cast(document ->> '$.epoch' AS BIGINT) AS doc_key, text_value AS message
FROM {_ALERTS} LEFT JOIN {saves("index_key_sync")} ON resource_name = container
WHERE json_type(document, '$.epoch') IN ('BIGINT', 'UBIGINT') AND (doc_key > last_key OR last_key IS NULL)
"""

SEARCH_INDEX_RESCAN = f"""
SELECT container, entry_key, text_value AS message, count(*) OVER (PARTITION BY container) AS doc_count
FROM store_entries LEFT JOIN {saves("index_rescan")} ON resource_name = container
WHERE container IN ('alerts', 'tickets')
QUALIFY doc_count > coalesce(read_offset, 0) AND {is_not_blank("text_value")}
"""

WIDE_COLUMN_UNSEEN_COLLECT = f"""
SELECT entry_key, list_sort([concat(m.field_name, '=', m.item) FOR m IN coalesce(members, [])]) AS cells,
       len(coalesce(members, []))::INT AS cell_count
FROM store_entries ANTI JOIN {saves("profile_scan")} ON resource_name = entry_key WHERE container = 'profiles'
"""

KEY_VALUE_SNAPSHOT_COLLECT = f"""
WITH keys AS (
    SELECT store_entries.* FROM store_entries LEFT JOIN {saves("cache_scan")} ON resource_name = entry_key
    WHERE container = 'cache' AND starts_with(entry_key, 'session:') AND coalesce(read_offset, 0) = 0
      AND entry_type IN ('string', 'list', 'set', 'hash', 'zset')),
sorted AS (
    SELECT entry_key, list(DISTINCT item ORDER BY item NULLS FIRST) AS set_items,
           list(field_name ORDER BY field_name NULLS FIRST) AS hash_fields,
           list(item ORDER BY field_name NULLS FIRST, item NULLS FIRST) AS hash_items,
           list(item ORDER BY score NULLS FIRST, item NULLS FIRST) AS ranked_items,
           list(score ORDER BY score NULLS FIRST) AS ranked_scores
    FROM (SELECT entry_key, unnest(members, recursive := true) FROM keys) GROUP BY 1)
SELECT entry_key, entry_type, if(entry_type = 'hash', coalesce(hash_fields, []), NULL) AS fields,
       coalesce(CASE entry_type WHEN 'string' THEN [text_value] WHEN 'list' THEN [m.item FOR m IN members]
                WHEN 'set' THEN set_items WHEN 'hash' THEN hash_items ELSE ranked_items END, []) AS items,
       if(entry_type = 'zset', coalesce(ranked_scores, []), NULL) AS scores
FROM keys LEFT JOIN sorted USING (entry_key)
"""
