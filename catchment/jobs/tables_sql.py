"""DuckDB SQL for the expected output of the table jobs with default settings."""

from catchment.jobs.shared_sql import saves

_UNREAD = f"""(SELECT source_rows.*, coalesce(read_offset, 0) AS saved,
           row_number() OVER (PARTITION BY tbl_name ORDER BY row_id) AS n
    FROM source_rows LEFT JOIN {saves("table_sync")} ON resource_name = tbl_name QUALIFY n > saved)"""
_REQUESTED = "['access_audit', 'vpn_sessions', 'badge_swipes', 'print_jobs']"


def _build_family_query(
    prefix: str, date_format: str, start: str, step: int, unit: str
) -> str:
    periods = f"range(TIMESTAMP '{start}', date_trunc('{unit}', TIMESTAMP '2024-03-05'), INTERVAL {step} {unit})"
    return f"""SELECT '{prefix}' || strftime(p, '{date_format}') AS tbl_name, '{prefix}' AS family,
        p::DATE AS period_start FROM {periods} t(p)"""


_COLLECTED_FAMILIES = (
    _build_family_query("login_", "%Y%m%d", "2024-02-26", 1, "day"),
    _build_family_query("billing_", "%Y_%m", "2023-12-01", 1, "month"),
    _build_family_query("archive_", "%Y", "2021-01-01", 1, "year"),
)
_KNOWN_FAMILIES = (
    _build_family_query("login_", "%Y%m%d", "2024-02-25", 1, "day"),
    _build_family_query("login_", "%Y-%m-%d", "2024-02-25", 2, "day"),
    _build_family_query("login_", "%Y_%m_%d", "2024-02-27", 7, "day"),
    _build_family_query("billing_", "%Y_%m", "2023-11-01", 1, "month"),
    _build_family_query("billing_", "%Y%m", "2023-10-01", 2, "month"),
    _build_family_query("billing_", "%Y-%m", "2024-01-01", 1, "month"),
    _build_family_query("archive_", "%Y", "2021-01-01", 1, "year"),
)

TABLE_SYNC_INCREMENTAL = f"""
SELECT tbl_name AS src_table, row_id AS src_id, account AS user_name, eqpt_ip AS device_ip, remark AS note,
       '192.0.2.11' AS collected_by, NULL::VARCHAR AS badge
FROM {_UNREAD} WHERE list_contains({_REQUESTED}, tbl_name)
"""

TABLE_SYNC_BY_KEY = f"""
SELECT tbl_name, row_id, concat(row_id, '|192.0.2.50||', account, '|', amount, '|', remark) AS load_line
FROM source_rows LEFT JOIN {saves("key_sync")} ON resource_name = tbl_name
WHERE tbl_name IN ('access_audit', 'vpn_sessions', 'badge_swipes') AND (last_key IS NULL OR row_id > last_key)
"""

DATED_TABLES_TO_WAREHOUSE = f"""
SELECT tbl_name, row_id, family, period_start, account, amount
FROM {_UNREAD} JOIN ({" UNION ALL ".join(_COLLECTED_FAMILIES)}) USING (tbl_name)
"""

QUERY_TEMPLATE_COPY = """
SELECT o_orderkey AS order_id, o_custkey AS customer_id, o_orderstatus AS status, o_totalprice AS total,
       strftime(o_orderdate, '%Y-%m-%d %H:%M:%S') AS ordered_at
FROM orders WHERE o_orderstatus <> 'P'
"""

COLLECTION_WORK_LIST = f"""
SELECT tbl_name, coalesce(n, 0) AS row_count, coalesce(read_offset, 0) AS saved_offset,
       CASE WHEN NOT list_contains({_REQUESTED}, tbl_name) THEN 'not_requested' WHEN n IS NULL THEN 'missing'
            WHEN saved_offset < n THEN 'pending' ELSE 'done' END AS status,
       if(status = 'pending', n - saved_offset, 0) AS pending_rows
FROM (SELECT * FROM (SELECT tbl_name, count(*) AS n FROM source_rows GROUP BY 1)
      FULL JOIN (SELECT unnest({_REQUESTED}) AS tbl_name) USING (tbl_name))
LEFT JOIN {saves("table_sync")} ON resource_name = tbl_name
"""

ROW_NUMBER_PAGES = f"""
SELECT tbl_name, (n - saved - 1) // 100 AS page_no, min(n) - 1 AS start_offset, count(*) AS row_count,
       min(row_id) AS first_row_id, max(row_id) AS last_row_id
FROM {_UNREAD} GROUP BY 1, 2
"""

KEY_RANGE_SLICES = """
SELECT range_start, range_start + 100 AS range_end, count(*) AS row_count, min(key) AS min_key,
       max(key) AS max_key, count(*) FILTER (key = range_start) AS boundary_rows
FROM (SELECT l_orderkey AS key, key - (key % 100 + 100) % 100 AS range_start FROM lineitem) GROUP BY 1
"""

DATED_TABLE_PLAN = f"""
SELECT tbl_name, period_start, count(row_id) > 0 AS found, count(row_id) AS row_count
FROM ({" UNION ALL ".join(_KNOWN_FAMILIES)}) LEFT JOIN source_rows USING (tbl_name) GROUP BY 1, 2
"""

SCHEMA_HINT_COERCION = r"""
WITH parsed AS (
    SELECT tbl_name, row_id, coalesce(account, '') AS name,
           CASE WHEN attempts IS NULL THEN 0
                WHEN regexp_full_match(attempts, '[+-]?[0-9]+') THEN try_cast(attempts AS BIGINT) END AS whole,
           CASE WHEN amount IS NULL THEN 0
                WHEN regexp_full_match(amount, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE) END AS number
    FROM source_rows)
SELECT tbl_name, row_id, whole AS attempts, number AS amount, name AS account,
       list_concat(if(number IS NULL, ['amount'], []), if(whole IS NULL, ['attempts'], [])) AS bad_fields
FROM parsed
"""

KEYLESS_TABLE_COLLECT = "SELECT * FROM lineitem"
