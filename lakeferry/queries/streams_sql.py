"""DuckDB reference SQL for the final results of :mod:`lakeferry.queries.streams`."""

from lakeferry.queries.terms_sql import COMMON_CTES

STREAM_VALIDATE_ROWS_SQL = f"""{COMMON_CTES},
known AS (SELECT DISTINCT table_schema, table_name, true AS is_known FROM info_columns),
judged AS (
    SELECT *, [found.fault FOR found IN faults] AS kinds
    FROM checked_rows LEFT JOIN known USING (table_schema, table_name)
)
SELECT table_schema, table_name,
       CASE WHEN is_known IS NULL THEN 'unknown_table' WHEN fields IS NULL THEN 'broken_payload'
            WHEN list_contains(kinds, 'null_required') THEN 'null_required'
            WHEN list_contains(kinds, 'malformed') THEN 'malformed'
            WHEN list_contains(kinds, 'overflow') THEN 'overflow' ELSE 'accepted' END AS outcome,
       count(*) AS row_count, max(modified_at) AS last_modified
FROM judged GROUP BY ALL
"""

STREAM_COPY_PROGRESS_SQL = f"""{COMMON_CTES}
SELECT table_schema, table_name, count(row_key) AS loaded_count, stated_rows AS expected_count,
       max(loaded_at) AS last_loaded,
       CASE WHEN stated_rows IS NULL THEN 'unknown' WHEN loaded_count = stated_rows THEN 'complete'
            WHEN loaded_count = 0 THEN 'waiting' WHEN loaded_count < stated_rows THEN 'partial'
            ELSE 'over' END AS state
FROM entries LEFT JOIN lake_rows USING (schema_dir, table_dir)
GROUP BY table_schema, table_name, stated_rows
"""

STREAM_LOAD_THROUGHPUT_SQL = """
SELECT schema_dir, date_trunc('hour', loaded_at) AS hour_start, count(*) AS row_count,
       count(DISTINCT table_dir) AS table_count,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM lake_rows GROUP BY schema_dir, hour_start
"""

STREAM_VERIFY_FINISHED_TABLES_SQL = f"""{COMMON_CTES}
SELECT table_schema, table_name, modified_at AS finished_at, source_count,
       lake_count AS destination_count, source_count = lake_count AS is_match
FROM counted JOIN mount_files ON entry_path = folder || '_SUCCESS'
"""
