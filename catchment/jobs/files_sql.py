"""DuckDB reference queries for the file jobs that need no parser, with their default settings."""

from catchment.jobs.shared_sql import saves

FILE_DISCOVERY = rf"""
WITH files AS (
    SELECT file_path, octet_length(file_bytes) AS file_size, coalesce(read_offset, 0) AS saved_offset,
           CASE WHEN NOT regexp_matches(file_path, '\.(log|txt)$') THEN 'ignored'
                WHEN file_size > 1048576 THEN 'too_large' WHEN saved_offset >= file_size THEN 'done' END AS settled
    FROM landed_files LEFT JOIN {saves("log_files")} ON resource_name = file_path)
SELECT file_path, file_size, saved_offset,
       coalesce(settled, if(row_number() OVER (PARTITION BY settled ORDER BY file_path) <= 1000,
                            'selected', 'deferred')) AS status,
       if(settled IS NULL, file_size - saved_offset, 0) AS pending_bytes
FROM files
"""

BINARY_FILES_CHUNK_TRANSFER = f"""
SELECT file_path, (start_offset // 4096)::INT AS chunk_no, ((file_size + 4095) // 4096)::INT AS chunk_count,
       file_size, start_offset, least(start_offset + 4096, file_size) AS end_offset,
       to_base64(file_bytes[start_offset + 1 : start_offset + 4096]) AS chunk_base64
FROM (SELECT file_path, file_bytes, octet_length(file_bytes) AS file_size,
             unnest(range(coalesce(read_offset, 0), octet_length(file_bytes), 4096)) AS start_offset
      FROM landed_files LEFT JOIN {saves("blobs")} ON resource_name = file_path
      WHERE ends_with(file_path, '.bin'))
"""
