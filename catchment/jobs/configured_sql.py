"""DuckDB reference queries for the configuration-driven jobs with their default settings."""

from catchment.jobs.shared_sql import is_not_blank

CUSTOM_STAGE_JOB = rf"""
SELECT msg_id, regexp_replace(body, '[0-9]+(\.[0-9]+){{3}}', 'x.x.x.x', 'g') AS message,
       contains(body, '198.18.') AS expmatch
FROM socket_messages WHERE {is_not_blank("body")} AND NOT contains(message, 'src=x.x.x.x dst=')
"""

LEDGER_UPSERT = """
WITH cleaned AS (
    SELECT job_name FROM (SELECT job_name, try_cast(config_json AS JSON) AS config FROM job_configs)
    WHERE json_type(config) = 'OBJECT' AND (config -> 'isclean')::VARCHAR IS DISTINCT FROM 'false')
SELECT job_name, resource_name, commit_id, read_offset, last_key, saved_at,
       count(*) OVER (PARTITION BY job_name, resource_name) AS saves
FROM (SELECT DISTINCT * FROM offset_ledger) ANTI JOIN cleaned USING (job_name)
QUALIFY row_number() OVER (PARTITION BY job_name, resource_name ORDER BY commit_id DESC) = 1
"""
