"""DuckDB reference SQL for :mod:`lakeferry.queries.quality`."""

from lakeferry.queries.terms_sql import COMMON_CTES

CONFORM_TABLE_SQL = f"""{COMMON_CTES},
kept AS (
    SELECT row_key, map_from_entries(list((target_name, if(fault IS NULL, v, NULL)))) AS good,
           count(*) FILTER (fault IN ('malformed', 'overflow'))::INT AS lost_values
    FROM checked_cells WHERE table_schema = 'Ventas' AND table_name = 'Movimientos'
    GROUP BY row_no, row_key
)
SELECT row_key, good['id']::BIGINT AS id, good['clienteid']::BIGINT AS clienteid,
       good['ano']::SMALLINT AS ano, good['dia']::DATE AS dia,
       good['registrado']::TIMESTAMP AS registrado, good['codigo'] AS codigo,
       good['descripcion'] AS descripcion, good['cantidad']::INT AS cantidad,
       good['importe']::DECIMAL(14, 2) AS importe, good['tasa']::FLOAT AS tasa,
       good['prioridad']::TINYINT AS prioridad, good['anulado'] = '1' AS anulado,
       unhex(good['firma']) AS firma, good['C_2019']::DECIMAL(14, 2) AS "C_2019", lost_values
FROM kept
"""

CONTRACT_VIOLATIONS_SQL = f"""{COMMON_CTES}
SELECT table_schema, table_name, column_name, count(row_no) AS checked_count,
       count(*) FILTER (fault = 'null_required') AS null_violations,
       count(*) FILTER (fault = 'malformed') AS malformed_count,
       count(*) FILTER (fault = 'overflow') AS overflow_count, count(fault) = 0 AS is_clean
FROM described d LEFT JOIN checked_cells USING (table_schema, table_name, column_name)
WHERE d.is_plain GROUP BY table_schema, table_name, column_name
"""

QUARANTINE_ROWS_SQL = f"""{COMMON_CTES},
known AS (SELECT DISTINCT table_schema, table_name, true AS is_known FROM info_columns)
SELECT table_schema, table_name, row_key,
       CASE WHEN is_known IS NULL THEN 'unknown_table' WHEN fields IS NULL THEN 'broken_payload'
            ELSE faults[1].fault END AS reason,
       faults[1].column_name AS column_name, faults[1].v AS bad_value,
       len(faults)::INT AS fault_count
FROM checked_rows LEFT JOIN known USING (table_schema, table_name)
WHERE is_rejected OR is_known IS NULL
"""

UNSUPPORTED_TYPE_IMPACT_SQL = f"""{COMMON_CTES},
usage AS (
    SELECT table_schema, table_name, column_name, count(v) AS n, sum(strlen(v)) AS bytes
    FROM cells GROUP BY ALL
)
SELECT data_type, count(*) AS column_count,
       count(DISTINCT (table_schema, table_name)) AS table_count,
       count(*) FILTER (is_required) AS required_columns,
       coalesce(sum(n), 0)::BIGINT AS value_count, coalesce(sum(bytes), 0)::BIGINT AS value_bytes,
       count(*) FILTER (coalesce(n, 0) = 0) AS unused_columns
FROM described LEFT JOIN usage USING (table_schema, table_name, column_name)
WHERE NOT is_plain GROUP BY data_type
"""

NARROWING_LOSS_AUDIT_SQL = f"""{COMMON_CTES},
numbers AS (
    SELECT table_schema, table_name, column_name, try_cast(v AS DOUBLE) AS number,
           if(data_type = 'tinyint', number > 127,
              try_cast(number AS FLOAT)::DOUBLE IS DISTINCT FROM number) AS is_lost
    FROM checked_cells WHERE is_formed AND data_type IN ('tinyint', 'float')
)
SELECT table_schema, table_name, column_name, data_type, count(number) AS value_count,
       count(*) FILTER (is_lost) AS lost_count, max(abs(number)) FILTER (is_lost) AS largest_lost
FROM info_columns LEFT JOIN numbers USING (table_schema, table_name, column_name)
WHERE data_type IN ('tinyint', 'float') GROUP BY ALL
"""

COLUMN_PROFILE_SQL = f"""{COMMON_CTES}
SELECT table_schema, table_name, column_name, count(row_no) AS row_count,
       count(row_no) - count(v) AS null_count, count(*) FILTER (v = '') AS empty_count,
       count(DISTINCT v) AS distinct_count, max(length(v))::INT AS max_length,
       row_count > 0 AND row_count = distinct_count AS is_candidate_key
FROM info_columns LEFT JOIN cells USING (table_schema, table_name, column_name)
GROUP BY table_schema, table_name, column_name
"""

STALE_ROW_STATISTICS_SQL = f"""{COMMON_CTES}
SELECT table_schema, table_name, stated_rows, count(row_key) AS actual_rows,
       actual_rows - stated_rows AS difference,
       CASE WHEN stated_rows = 0 THEN 'false_empty' WHEN actual_rows = 0 THEN 'false_filled'
            ELSE 'off' END AS verdict
FROM stated LEFT JOIN source_rows USING (table_schema, table_name)
GROUP BY table_schema, table_name, stated_rows HAVING count(row_key) <> stated_rows
"""

PARTITION_SKEW_PREVIEW_SQL = f"""{COMMON_CTES},
pieces AS (
    SELECT table_schema, table_name,
           trim(unnest(string_split(partition_columns, ',')), ' ') AS piece
    FROM partition_specs
),
unambiguous AS (
    SELECT table_schema, table_name, target_name AS piece, min(column_name) AS column_name
    FROM described WHERE is_plain GROUP BY ALL HAVING count(*) = 1
),
settings AS (
    SELECT table_schema, table_name, list(column_name) AS names
    FROM pieces LEFT JOIN unambiguous USING (table_schema, table_name, piece)
    GROUP BY ALL HAVING count(DISTINCT column_name) = count(*)
),
parts AS (
    SELECT table_schema, table_name, [coalesce(fields[name], '') FOR name IN names] AS part,
           count(*) AS n
    FROM settings JOIN source_decoded USING (table_schema, table_name)
    WHERE fields IS NOT NULL GROUP BY ALL
)
SELECT table_schema, table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       count(n) AS partition_count, coalesce(max(n), 0) AS largest_count,
       count(*) FILTER (n = 1) AS single_row_partitions,
       coalesce(sum(n) FILTER (list_contains(part, '')), 0)::BIGINT AS null_rows
FROM settings LEFT JOIN parts USING (table_schema, table_name) GROUP BY table_schema, table_name
"""

READ_RANGE_PLAN_SQL = """
WITH extents AS (
    SELECT table_schema, table_name, min(row_key)::HUGEINT AS lo, max(row_key)::HUGEINT AS hi,
           if(count(*) >= 100, 8, 1) AS k, (hi - lo + k) // k AS width
    FROM source_rows GROUP BY table_schema, table_name
),
placed AS (
    SELECT *, (row_key - lo) // width AS place
    FROM source_rows JOIN extents USING (table_schema, table_name)
)
SELECT table_schema, table_name, place::INT AS range_no,
       (lo + place * width)::BIGINT AS lower_bound,
       least(lo + place * width + width - 1, hi)::BIGINT AS upper_bound, count(*) AS row_count
FROM placed GROUP BY ALL
"""

QUARANTINE_ORPHANS_SQL = f"""{COMMON_CTES},
known_rows AS (
    SELECT object_id, fields, is_rejected
    FROM checked_rows JOIN objects USING (table_schema, table_name)
    SEMI JOIN info_columns USING (table_schema, table_name)
),
parents AS (
    SELECT constraint_id, fields[referenced_column] AS v, bool_and(is_rejected) AS is_lost
    FROM sys_foreign_keys JOIN known_rows ON object_id = referenced_object_id GROUP BY ALL
),
children AS (
    SELECT constraint_id, fields[referring_column] AS v
    FROM sys_foreign_keys JOIN known_rows ON object_id = referring_object_id WHERE NOT is_rejected
)
SELECT constraint_id, count(v) AS accepted_count, count(*) FILTER (is_lost) AS orphaned_count,
       count(DISTINCT v) FILTER (is_lost) AS parents_to_mend
FROM sys_foreign_keys LEFT JOIN children USING (constraint_id)
LEFT JOIN parents USING (constraint_id, v)
WHERE referring_object_id IN (SELECT object_id FROM objects)
  AND referenced_object_id IN (SELECT object_id FROM objects)
GROUP BY constraint_id
"""

KEY_VERSION_CONFLICTS_SQL = """
WITH versions AS (
    SELECT *, rank() OVER (PARTITION BY table_schema, table_name, row_key
                           ORDER BY modified_at DESC NULLS LAST) = 1 AS is_newest
    FROM source_rows
),
keys AS (
    SELECT table_schema, table_name, row_key, count(*) AS n, count(DISTINCT [payload]) AS payloads,
           count(DISTINCT [payload]) FILTER (is_newest) AS newest_payloads
    FROM versions GROUP BY ALL
)
SELECT table_schema, table_name, sum(n)::BIGINT AS row_count, count(*) AS key_count,
       count(*) FILTER (n > 1) AS repeated_keys, count(*) FILTER (payloads > 1) AS changed_keys,
       count(*) FILTER (newest_payloads > 1) AS ambiguous_keys, max(n) AS most_versions
FROM keys GROUP BY table_schema, table_name
"""

SUGGEST_PARTITION_COLUMNS_SQL = f"""{COMMON_CTES},
parts AS (
    SELECT table_schema, table_name, ordinal_position, column_name, target_name,
           coalesce(v, '') AS part, count(*) AS n
    FROM cells WHERE spelled_type IN ('string', 'boolean', 'date') OR spelled_type LIKE '%int'
    GROUP BY ALL
)
SELECT table_schema, table_name, target_name AS partition_columns, sum(n)::BIGINT AS row_count,
       count(*) AS partition_count, max(n) AS largest_count
FROM parts SEMI JOIN info_tables USING (table_schema, table_name)
SEMI JOIN (SELECT table_schema, table_name FROM described WHERE is_plain GROUP BY ALL
           HAVING count(DISTINCT target_name) > 1) USING (table_schema, table_name)
WHERE regexp_full_match(target_name, '[^, ]([^,]*[^, ])?')
GROUP BY table_schema, table_name, ordinal_position, column_name, target_name
HAVING count(*) >= 2 AND sum(n) >= 50 * count(*)
QUALIFY row_number() OVER (PARTITION BY table_schema, table_name
                           ORDER BY max(n) / avg(n) * greatest(avg(n) / 1e6, 1e6 / avg(n)),
                                    ordinal_position, column_name) = 1
"""

FREQUENT_VALUES = f"""{COMMON_CTES}
SELECT table_schema, table_name, column_name, v, count(*) AS n,
       sum(count(*)) OVER (PARTITION BY table_schema, table_name, column_name) AS total
FROM cells WHERE is_plain GROUP BY table_schema, table_name, column_name, v
QUALIFY v IS NOT NULL AND total >= 100 AND 100 * n >= 8 * total
"""
"""All values ``approx_hot_values`` may return, with exact value counts and table row counts."""

KNOWN_FAMILIES = f"""{COMMON_CTES},
exported AS (
    SELECT table_schema, table_name, unnest(map_keys(fields)) AS column_name,
           unnest(map_values(fields)) AS v
    FROM source_decoded
)
SELECT DISTINCT table_schema, table_name, column_name,
       CASE WHEN data_type IS NULL THEN 'predict'
            WHEN md5(table_schema || '|' || table_name)[1] IN ('0', '1', '2', '3') THEN 'test'
            ELSE 'train' END AS role,
       CASE WHEN spelled_type = 'string' THEN 'text' WHEN data_type LIKE '%int' THEN 'integer'
            WHEN data_type = 'numeric' THEN 'decimal' ELSE data_type END AS known_family
FROM exported LEFT JOIN described USING (table_schema, table_name, column_name)
WHERE v IS NOT NULL AND is_plain IS NOT FALSE
"""
"""Expected output of ``infer_column_types``, excluding the predictions."""
