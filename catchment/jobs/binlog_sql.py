"""DuckDB reference queries for the binlog jobs with their default settings."""

_ENTRIES = "(SELECT DISTINCT ON (db_host, log_file, log_offset) * FROM binlog_entries)"
_TABLE_ENTRIES = f"(SELECT * FROM {_ENTRIES} WHERE entry_type = 'ROWDATA' AND db_name || tbl_name IS NOT NULL)"


def _key(row_image: str) -> str:
    key_values = f"[coalesce(c.col_value, '') FOR c IN {row_image} IF c.is_key]"
    return f"if(len({key_values}) > 0, array_to_string({key_values}, '|'), NULL)"


_CHANGES = f"""(SELECT *, {_key("change.before_cols")} AS old_key, {_key("change.after_cols")} AS new_key,
           [c.col_name FOR c IN change.after_cols] AS col_names, [c.col_value FOR c IN change.after_cols] AS col_values
    FROM (SELECT * EXCLUDE (row_changes), unnest(row_changes) AS change,
                 generate_subscripts(row_changes, 1)::INT AS change_no
          FROM {_TABLE_ENTRIES}))"""

_EVENTS = f"""(SELECT *, new_key AS row_key, false AS deleted FROM {_CHANGES}
    WHERE event_code IN (1, 2) AND new_key IS NOT NULL
    UNION ALL
    SELECT *, old_key, true FROM {_CHANGES}
    WHERE old_key IS NOT NULL AND (event_code = 3 OR event_code = 2 AND old_key IS DISTINCT FROM new_key))"""

_LAST_EVENTS = f"""(SELECT * FROM {_EVENTS} QUALIFY row_number() OVER (
    PARTITION BY db_host, db_name, tbl_name, row_key ORDER BY log_file DESC, log_offset DESC, change_no DESC) = 1)"""

_TRUNCATIONS = f"(SELECT * FROM {_TABLE_ENTRIES} WHERE event_code IN (6, 8))"
_LATER_IN_TABLE = """t.db_host = e.db_host AND t.db_name = e.db_name AND t.tbl_name = e.tbl_name
    AND (t.log_file, t.log_offset) > (e.log_file, e.log_offset)"""

BINLOG_COLUMN_CHANGES = f"""
WITH changes AS (
    SELECT *, unnest(row_changes) AS change, generate_subscripts(row_changes, 1)::INT AS change_no FROM {_ENTRIES}
    WHERE entry_type NOT IN ('TRANSACTIONBEGIN', 'TRANSACTIONEND')),
images AS (
    SELECT *, 'before' AS side, change.before_cols AS image FROM changes WHERE event_code <> 1
    UNION ALL SELECT *, 'after', change.after_cols FROM changes WHERE event_code <> 3)
SELECT db_host, log_file, log_offset, change_no, side, col_no, db_name, tbl_name, event_code,
       cell.col_name, cell.col_value, cell.updated
FROM (SELECT *, unnest(image) AS cell, generate_subscripts(image, 1)::INT AS col_no FROM images)
"""

BINLOG_REPLICA_MERGE = f"""
SELECT db_host, db_name, tbl_name, row_key, col_names, col_values, log_file, log_offset FROM {_LAST_EVENTS} e
WHERE NOT deleted AND NOT EXISTS (SELECT 1 FROM {_TRUNCATIONS} t WHERE {_LATER_IN_TABLE})
"""

STREAM_BINLOG_LATEST_STATE = f"""
SELECT db_host, db_name, tbl_name, row_key, deleted, if(deleted, NULL, col_values) AS col_values, log_file, log_offset
FROM {_LAST_EVENTS}
"""

BINLOG_ROW_HISTORY = f"""
WITH followed AS (
    SELECT *, lead({{'file': log_file, 'offset': log_offset, 'at': executed_at,
                    'why': CASE WHEN NOT deleted THEN 'replaced'
                                WHEN event_code = 2 THEN 'rekeyed' ELSE 'deleted' END}})
              OVER (PARTITION BY db_host, db_name, tbl_name, row_key
                    ORDER BY log_file, log_offset, change_no) AS touched
    FROM {_EVENTS}),
ended AS (
    SELECT *, least(touched, (
        SELECT min({{'file': t.log_file, 'offset': t.log_offset, 'at': t.executed_at, 'why': 'truncated'}})
        FROM {_TRUNCATIONS} t WHERE {_LATER_IN_TABLE})) AS ending
    FROM followed e WHERE NOT deleted)
SELECT db_host, log_file, log_offset, change_no, db_name, tbl_name, row_key, col_values, executed_at AS valid_from,
       ending['at'] AS valid_to, ending.why AS ended_by
FROM ended
"""

BINLOG_TRANSACTIONS = f"""
WITH stretches AS (
    SELECT *, count(*) FILTER (entry_type <> 'ROWDATA')
              OVER (PARTITION BY db_host ORDER BY log_file, log_offset) AS stretch
    FROM {_ENTRIES} WHERE entry_type IN ('TRANSACTIONBEGIN', 'ROWDATA', 'TRANSACTIONEND')),
contents AS (
    SELECT db_host, stretch, count(*) AS n, sum(len(row_changes)) AS changed,
           count(DISTINCT [db_name, tbl_name]) FILTER (db_name || tbl_name IS NOT NULL) AS touched
    FROM stretches WHERE entry_type = 'ROWDATA' GROUP BY 1, 2),
ends AS (SELECT db_host, stretch - 1 AS stretch, executed_at AS ended_at FROM stretches
         WHERE entry_type = 'TRANSACTIONEND')
SELECT db_host, log_file, log_offset, executed_at AS began_at, ended_at, ended_at IS NOT NULL AS committed,
       coalesce(n, 0) AS entries, coalesce(changed, 0)::BIGINT AS changed_rows, coalesce(touched, 0) AS table_count
FROM stretches LEFT JOIN contents USING (db_host, stretch) LEFT JOIN ends USING (db_host, stretch)
WHERE entry_type = 'TRANSACTIONBEGIN'
"""

BINLOG_KEY_LINEAGE = f"""
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT db_host, log_file, log_offset, change_no, db_name, tbl_name, old_key, new_key,
           row_number() OVER (ORDER BY db_host, log_file, log_offset, change_no) AS n
    FROM {_CHANGES} WHERE event_code = 2 AND old_key <> new_key),
links AS MATERIALIZED (
    SELECT m.n, m.old_key, p.n AS parent FROM moves m ASOF LEFT JOIN moves p
    ON m.db_host = p.db_host AND m.db_name = p.db_name AND m.tbl_name = p.tbl_name
       AND m.old_key = p.new_key AND m.n > p.n),
chains AS (
    SELECT n, old_key AS first_key, 1 AS hops FROM links WHERE parent IS NULL
    UNION ALL SELECT links.n, first_key, hops + 1 FROM links JOIN chains ON links.parent = chains.n)
SELECT * EXCLUDE (n) FROM moves JOIN chains USING (n)
"""
