"""DuckDB SQL equivalents of the queries in :mod:`lakeferry.queries.integrity`."""

from lakeferry.queries.catalog_sql import SAMPLING_CTES_TEMPLATE
from lakeferry.queries.terms_sql import COMMON_CTES, target_name

VERIFY_MIGRATION_SAMPLE_SQL = f"""{COMMON_CTES}, {SAMPLING_CTES_TEMPLATE.format(seed=25, percents=[40])}
SELECT table_schema, table_name, source_count, destination_count,
       abs(source_count - coalesce(destination_count, 0)) AS missing_count,
       coalesce(source_count = destination_count, false) AS is_match
FROM counted JOIN sampled_tables USING (table_schema, table_name)
"""

SOURCE_COUNTS_SQL = (
    f"{COMMON_CTES} SELECT table_schema, table_name, source_count FROM counted"
)

DESTINATION_COUNTS_SQL = (
    f"{COMMON_CTES} SELECT table_schema, table_name, destination_count FROM counted"
)

RECONCILE_COUNTS_SQL = f"""{COMMON_CTES}
SELECT table_schema, table_name, source_count, destination_count,
       abs(source_count - coalesce(destination_count, 0)) AS missing_count,
       CASE sign(destination_count - source_count) WHEN 0 THEN 'match' WHEN -1 THEN 'short'
            WHEN 1 THEN 'surplus' ELSE 'absent' END AS status
FROM counted
"""

RECONCILE_TOTALS_SQL = f"""{COMMON_CTES}
SELECT table_schema, count(*) AS table_count, count(*) FILTER (NOT is_listed) AS absent_tables,
       count(*) FILTER (source_count <> destination_count) AS mismatched_tables,
       coalesce(sum(source_count), 0)::BIGINT AS source_total,
       coalesce(sum(destination_count), 0)::BIGINT AS destination_total,
       coalesce(sum(abs(source_count - coalesce(destination_count, 0))), 0)::BIGINT AS missing_total
FROM counted GROUP BY ROLLUP (table_schema)
"""

INTEGRITY_REPORT_SQL = f"""{COMMON_CTES},
published AS (
    SELECT table_schema, table_name, source_count, destination_count FROM counted WHERE is_listed
),
lines AS (
    SELECT 'table' AS kind, * FROM published
    UNION ALL SELECT 'mismatch', * FROM published WHERE source_count <> destination_count
    UNION ALL SELECT 'total', NULL, NULL, coalesce(sum(source_count), 0)::BIGINT,
                     coalesce(sum(destination_count), 0)::BIGINT FROM published
)
SELECT row_number() OVER (ORDER BY table_schema NULLS LAST, table_name, kind DESC) AS line_no, *,
       if(kind = 'mismatch',
          printf('WARNING: %s.%s has %d rows too %s', table_schema, table_name,
                 abs(source_count - destination_count),
                 if(destination_count < source_count, 'few', 'many')),
          printf('%s: %d rows in the source, %d published',
                 coalesce(table_schema || '.' || table_name, 'Total'), source_count,
                 destination_count)) AS line
FROM lines
"""

INTEGRITY_PAYLOAD_SQL = f"""{COMMON_CTES},
folders AS (
    SELECT table_schema, table_dir, sum(source_count)::BIGINT AS in_source,
           any_value(destination_count) AS in_lake
    FROM counted GROUP BY table_schema, table_dir
),
schemas AS (
    SELECT table_schema,
           map_from_entries(list((table_dir, in_source) ORDER BY table_dir)) AS in_source,
           map_from_entries(list((table_dir, in_lake) ORDER BY table_dir)) AS in_lake
    FROM folders GROUP BY table_schema
)
SELECT table_schema,
       json_object('source_data', json_object(table_schema, in_source),
                   'destination_data', json_object(table_schema, in_lake))::VARCHAR AS document
FROM schemas
"""

RECONCILE_KEYS_SQL = f"""{COMMON_CTES},
in_source AS (
    SELECT table_schema, table_name, row_key, count(*) AS s FROM source_rows GROUP BY ALL
),
in_lake AS (
    SELECT table_schema, table_name, row_key, count(*) AS d
    FROM lake_rows JOIN entries USING (schema_dir, table_dir) GROUP BY ALL
)
SELECT table_schema, table_name, row_key, coalesce(s, 0) AS source_count,
       coalesce(d, 0) AS destination_count,
       CASE WHEN d IS NULL THEN 'missing' WHEN s IS NULL THEN 'extra' WHEN d > s THEN 'doubled'
            ELSE 'short' END AS kind
FROM (FROM in_source FULL JOIN in_lake USING (table_schema, table_name, row_key))
JOIN entries USING (table_schema, table_name)
WHERE is_listed AND s IS DISTINCT FROM d
"""

RECONCILE_CONTENT_SQL = f"""{COMMON_CTES},
names AS (
    SELECT table_schema, table_name, schema_dir, table_dir,
           coalesce(list({{'old': column_name, 'new': target_name}} ORDER BY column_name)
                        FILTER (is_plain), []) AS names
    FROM entries LEFT JOIN described USING (table_schema, table_name)
    GROUP BY table_schema, table_name, schema_dir, table_dir
),
paired AS (
    SELECT table_schema, table_name, row_key, [fields[name.old] FOR name IN names.names] AS texts
    FROM source_decoded JOIN names USING (table_schema, table_name) WHERE fields IS NOT NULL
    INTERSECT ALL
    SELECT table_schema, table_name, row_key, [fields[name.new] FOR name IN names.names]
    FROM lake_decoded JOIN names USING (schema_dir, table_dir) WHERE fields IS NOT NULL
)
SELECT table_schema, table_name, source_count, destination_count, count(row_key) AS matched_count,
       source_count - matched_count AS source_only,
       destination_count - matched_count AS destination_only,
       source_only + destination_only = 0 AS is_identical
FROM counted LEFT JOIN paired USING (table_schema, table_name)
WHERE is_listed GROUP BY table_schema, table_name, source_count, destination_count
"""

BROKEN_REFERENCES_SQL = f"""{COMMON_CTES},
ends AS (
    SELECT constraint_id, unnest([true, false]) AS is_referring,
           unnest([referring_object_id, referenced_object_id]) AS object_id,
           unnest([referring_column, referenced_column]) AS column_name
    FROM sys_foreign_keys
),
named AS (
    SELECT constraint_id, is_referring, column_name, table_schema, table_name,
           {target_name("column_name")} AS target_name
    FROM ends JOIN objects USING (object_id) QUALIFY count(*) OVER (PARTITION BY constraint_id) = 2
),
found AS (
    SELECT constraint_id, is_referring, true AS in_source, fields[column_name] AS v
    FROM named JOIN source_decoded USING (table_schema, table_name)
    UNION ALL
    SELECT constraint_id, is_referring, false, fields[target_name]
    FROM named JOIN lake_decoded ON schema_dir = table_schema AND table_dir = lower(table_name)
),
by_value AS (
    SELECT constraint_id, in_source, v, count(*) FILTER (is_referring) AS n,
           bool_and(is_referring) AS is_orphan
    FROM found WHERE v IS NOT NULL GROUP BY ALL
)
SELECT constraint_id, coalesce(sum(n) FILTER (in_source), 0)::BIGINT AS source_checked,
       coalesce(sum(n) FILTER (in_source AND is_orphan), 0)::BIGINT AS source_orphans,
       coalesce(sum(n) FILTER (NOT in_source), 0)::BIGINT AS lake_checked,
       coalesce(sum(n) FILTER (NOT in_source AND is_orphan), 0)::BIGINT AS lake_orphans
FROM named LEFT JOIN by_value USING (constraint_id) WHERE is_referring GROUP BY constraint_id
"""

RECOPY_MISMATCHED_TABLES_SQL = f"""{COMMON_CTES}
SELECT table_schema, table_name, source_count, lake_count AS count_before,
       if(source_count = lake_count, 'kept', 'recopied') AS action, source_count AS count_after,
       if(source_count = lake_count,
          (SELECT count(DISTINCT row_key) FROM lake_rows l
           WHERE l.schema_dir = c.schema_dir AND l.table_dir = c.table_dir),
          (SELECT count(DISTINCT row_key) FROM source_rows s
           WHERE s.table_schema = c.table_schema AND s.table_name = c.table_name)) AS keys_after
FROM counted c WHERE is_listed AND NOT shares_folder
"""

_FOLDER_CONTENTS_CTE = """
contents AS (
    SELECT split_part(f.entry_path, '/', 4) AS schema_dir,
           split_part(f.entry_path, '/', 5) AS table_dir,
           substr(m.entry_path, length(f.entry_path) + 1) AS rest, m.size_bytes, m.modified_at,
           NOT ends_with(m.entry_path, '/') AS is_file,
           ends_with(rest, '.parquet') AND NOT contains(rest, '/')
               AND rest[1] NOT IN ('.', '_') AS is_data
    FROM mount_files f
    JOIN mount_files m ON regexp_extract(m.entry_path, '^/mnt/lake/[^/]+/[^/]+/') = f.entry_path
)"""

MOUNT_INVENTORY_SQL = f"""WITH {_FOLDER_CONTENTS_CTE}
SELECT schema_dir, table_dir, count(*) FILTER (is_data) AS data_files,
       coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
       count(*) FILTER (is_data AND size_bytes = 0) AS empty_files,
       coalesce(sum(size_bytes) FILTER (is_file AND NOT is_data), 0)::BIGINT AS other_bytes,
       max(modified_at) FILTER (is_data) AS last_written, bool_or(rest = '_SUCCESS') AS is_finished
FROM contents GROUP BY schema_dir, table_dir
"""

ORPHAN_FOLDERS_SQL = f"""{COMMON_CTES}, {_FOLDER_CONTENTS_CTE}
SELECT schema_dir, table_dir,
       if(schema_dir IN (SELECT table_schema FROM info_tables), 'table_gone', 'schema_gone')
           AS reason,
       sum(size_bytes)::BIGINT AS total_bytes,
       (SELECT count(*) FROM lake_rows l
        WHERE l.schema_dir = c.schema_dir AND l.table_dir = c.table_dir) AS row_count
FROM contents c ANTI JOIN entries USING (schema_dir, table_dir) GROUP BY c.schema_dir, c.table_dir
"""

OUTDATED_TABLES_SQL = f"""{COMMON_CTES},
loads AS (
    SELECT table_schema, table_name, min(loaded_at) AS load_began
    FROM entries JOIN lake_rows USING (schema_dir, table_dir) GROUP BY ALL
)
SELECT table_schema, table_name, load_began,
       count(*) FILTER (modified_at > load_began) AS changed_rows,
       coalesce(modify_date > load_began, false) AS is_altered,
       max(modified_at) FILTER (modified_at > load_began) AS last_change
FROM loads LEFT JOIN objects USING (table_schema, table_name)
LEFT JOIN source_rows USING (table_schema, table_name)
GROUP BY table_schema, table_name, load_began, modify_date HAVING changed_rows > 0 OR is_altered
"""

SCHEMA_DRIFT_SQL = f"""{COMMON_CTES},
payloads AS (
    SELECT table_schema, table_name, fields
    FROM (SELECT DISTINCT table_schema, table_name FROM info_columns)
    JOIN lake_decoded ON schema_dir = table_schema AND table_dir = lower(table_name)
    WHERE fields IS NOT NULL
),
published AS (
    SELECT table_schema, table_name, unnest(map_keys(fields)) AS target_name,
           unnest(map_values(fields)) AS v
    FROM payloads
)
SELECT DISTINCT table_schema, table_name, target_name, 'added' AS change,
       0::BIGINT AS published_values
FROM described SEMI JOIN payloads USING (table_schema, table_name)
ANTI JOIN published USING (table_schema, table_name, target_name) WHERE is_plain
UNION ALL
SELECT table_schema, table_name, target_name, 'dropped', count(v)
FROM published ANTI JOIN described USING (table_schema, table_name, target_name) GROUP BY ALL
"""

EXACT_DISTINCT_COUNTS = f"""{COMMON_CTES},
in_source AS (
    SELECT table_schema, table_name, column_name, count(v) AS n, count(DISTINCT v) AS d
    FROM cells GROUP BY ALL
)
SELECT table_schema, table_name, column_name, coalesce(n, 0), count(fields[target_name]),
       coalesce(d, 0), count(DISTINCT fields[target_name])
FROM described LEFT JOIN in_source USING (table_schema, table_name, column_name)
JOIN lake_decoded ON schema_dir = table_schema AND table_dir = lower(table_name)
WHERE is_plain GROUP BY ALL
"""
"""Exact values of the distinct counts that ``approx_distinct_reconcile`` estimates."""

EXACT_MISSING_KEYS = """
SELECT table_schema, table_name, s.row_key, count(*) FROM source_rows s
SEMI JOIN lake_rows t ON t.schema_dir = table_schema AND t.table_dir = lower(table_name)
ANTI JOIN lake_rows l
  ON l.schema_dir = table_schema AND l.table_dir = lower(table_name) AND l.row_key = s.row_key
GROUP BY ALL
"""
"""Exact set of missing keys; ``approx_missing_keys`` may omit a few of them."""

KNOWN_SIZES = f"""{COMMON_CTES}, {_FOLDER_CONTENTS_CTE},
sizes AS (
    SELECT table_schema, table_name, object_id,
           nullif(sum(size_bytes) FILTER (is_data AND is_marked), 0) AS actual_bytes
    FROM entries JOIN objects USING (table_schema, table_name)
    LEFT JOIN contents USING (schema_dir, table_dir) WHERE stated_rows > 0 GROUP BY ALL
)
SELECT table_schema, table_name,
       CASE WHEN actual_bytes IS NULL THEN 'predict' WHEN object_id % 5 = 0 THEN 'test'
            ELSE 'train' END AS role,
       actual_bytes
FROM sizes
"""
"""The result of ``forecast_published_size`` without its predictions."""

REPUBLISH_ALL_OR_NOTHING_SQL = f"""{COMMON_CTES},
usable AS (
    SELECT table_schema, table_name, count(DISTINCT lower(target_name)) = count(*) AS names_differ
    FROM described WHERE is_plain GROUP BY table_schema, table_name
),
exported AS (
    SELECT table_schema, table_name, count(*) FILTER (is_rejected) AS faulty,
           max(modified_at) AS newest
    FROM checked_rows GROUP BY ALL
),
published AS (SELECT schema_dir, table_dir, max(modified_at) AS former FROM lake_rows GROUP BY ALL)
SELECT table_schema, table_name,
       CASE WHEN names_differ IS NOT TRUE THEN 'blocked' WHEN faulty > 0 THEN 'failed'
            ELSE 'replaced' END AS outcome,
       source_count, coalesce(faulty, 0) AS faulty_count, lake_count AS count_before,
       if(outcome = 'replaced', source_count, lake_count) AS count_after,
       if(outcome = 'replaced', newest, former) AS last_modified
FROM counted LEFT JOIN usable USING (table_schema, table_name)
LEFT JOIN exported USING (table_schema, table_name)
LEFT JOIN published USING (schema_dir, table_dir)
WHERE is_listed AND NOT shares_folder
"""

BACKFILL_ADDED_COLUMNS_SQL = f"""{COMMON_CTES},
published AS (FROM lake_decoded WHERE fields IS NOT NULL),
present AS (SELECT schema_dir, table_dir, unnest(map_keys(fields)) AS target_name FROM published),
added AS (
    SELECT table_schema, table_name, schema_dir, table_dir, column_name, target_name
    FROM (FROM described WHERE is_plain
          QUALIFY count(*) OVER (PARTITION BY table_schema, table_name, lower(target_name)) = 1)
    JOIN entries USING (table_schema, table_name)
    ANTI JOIN present USING (schema_dir, table_dir, target_name)
    WHERE NOT shares_folder
),
donors AS (
    SELECT table_schema, table_name, row_key, fields AS given
    FROM source_decoded WHERE fields IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_schema, table_name, row_key
                               ORDER BY modified_at DESC NULLS LAST, payload DESC) = 1
)
SELECT table_schema, table_name, row_key, target_name, given[column_name] AS filled_value,
       given IS NOT NULL AS has_donor
FROM added JOIN published USING (schema_dir, table_dir)
LEFT JOIN donors USING (table_schema, table_name, row_key)
"""
