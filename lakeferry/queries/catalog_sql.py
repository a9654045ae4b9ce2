"""DuckDB SQL equivalents of the queries in :mod:`lakeferry.queries.catalog`."""

from lakeferry.queries.terms_sql import COMMON_CTES

DISCOVER_CATALOG_SQL = f"""{COMMON_CTES}
SELECT table_schema, table_name, column_name, ordinal_position, data_type, target_name, definition
FROM entries JOIN described USING (table_schema, table_name)
WHERE table_schema <> 'RRHH' AND NOT starts_with(table_name, 'tmp')
  AND stated_rows IS DISTINCT FROM 0 AND data_type NOT IN ('image', 'xml')
"""

FILTER_SCHEMAS_SQL = """
WITH schemas AS (SELECT table_schema, count(*) AS table_count FROM info_tables GROUP BY ALL)
SELECT 'all' AS filter_name, * FROM schemas
UNION ALL SELECT 'in_list', * FROM schemas
          WHERE table_schema IN ('Ventas', 'almacen', 'contabilidad', 'D''Vex')
UNION ALL SELECT 'in_one', * FROM schemas WHERE table_schema = 'RRHH'
UNION ALL SELECT 'not_in', * FROM schemas WHERE table_schema NOT IN ('dbo', 'RRHH')
UNION ALL SELECT 'equal', * FROM schemas WHERE table_schema = 'Ventas'
UNION ALL SELECT 'not_equal', * FROM schemas WHERE table_schema <> 'dbo'
UNION ALL SELECT 'like', * FROM schemas WHERE table_schema LIKE '_uc_%a_1%'
UNION ALL SELECT 'not_like', * FROM schemas WHERE table_schema NOT LIKE 'suc%'
"""

FILTER_TABLES_SQL = """
WITH chosen AS (SELECT * FROM info_tables WHERE table_schema <> 'dbo')
SELECT 'all' AS filter_name, * FROM chosen
UNION ALL SELECT 'in_list', * FROM chosen
          WHERE table_name IN ('Pedidos', 'Facturas', 'Bitacora', 'Guías de Envío')
UNION ALL SELECT 'not_in', * FROM chosen
          WHERE table_name NOT IN ('Pedidos', 'Facturas', 'Bitacora', 'Guías de Envío')
UNION ALL SELECT 'like', * FROM chosen WHERE table_name LIKE 'tmp_%'
UNION ALL SELECT 'except_pairs', * FROM chosen
          WHERE NOT (table_schema = 'Ventas' AND table_name = 'Facturas')
            AND NOT (table_schema = 'RRHH' AND table_name = 'Clientes')
"""

CATALOG_COLUMNS_SQL = """
SELECT table_schema, table_name, column_name,
       row_number() OVER (PARTITION BY table_schema, table_name
                          ORDER BY ordinal_position, column_name)::INT AS select_position,
       data_type, CASE is_nullable WHEN 'NO' THEN 'not null' END AS is_null,
       character_maximum_length, numeric_precision, numeric_scale
FROM info_columns JOIN info_tables USING (table_schema, table_name)
WHERE data_type NOT IN ('image', 'xml', 'text', 'ntext')
"""

EMPTY_TABLES_SQL = f"""{COMMON_CTES}
SELECT table_schema, table_name, partition_count FROM stated
WHERE stated_rows = 0 AND table_schema <> 'RRHH'
  AND table_schema IN (SELECT table_schema FROM info_tables)
"""

DROP_EMPTY_TABLES_SQL = f"""{COMMON_CTES}
SELECT table_schema, table_name, table_type FROM entries WHERE stated_rows IS DISTINCT FROM 0
"""

NEW_SCHEMAS_SQL = f"""{COMMON_CTES}
SELECT table_schema, count(*) AS table_count, coalesce(sum(stated_rows), 0)::BIGINT AS stated_rows
FROM entries WHERE NOT schema_is_stored GROUP BY table_schema
"""

NEW_TABLES_SQL = f"""{COMMON_CTES}
SELECT table_schema, table_name, folder, schema_is_stored FROM entries WHERE NOT is_listed
"""

CATALOG_PROGRESS_SQL = """
SELECT table_schema, count(*) AS table_count,
       string_agg(table_name, ', ' ORDER BY table_name) AS table_names,
       count(*) OVER () AS total_schemas, (sum(count(*)) OVER ())::BIGINT AS total_tables
FROM info_tables GROUP BY table_schema
"""

NORMALIZE_COLUMN_NAMES_SQL = f"""{COMMON_CTES}
SELECT column_name, count(*) AS column_count, target_name,
       if(starts_with(target_name, 'C_'), target_name,
          lower(column_name).replace('ñ', 'ni').replace(' ', '_').replace('(', '_')
                            .replace(')', '').replace('%', 'pct').replace('__', '_')) AS custom_name
FROM described GROUP BY column_name, target_name
"""

COLUMN_NAME_COLLISIONS_SQL = f"""{COMMON_CTES}
SELECT table_schema, table_name, column_name, lower(target_name) AS shared_name,
       count(*) OVER namesakes AS group_size, first(column_name) OVER namesakes AS first_column
FROM described
WINDOW namesakes AS (PARTITION BY table_schema, table_name, lower(target_name)
                     ORDER BY ordinal_position, column_name
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY group_size > 1
"""

MAP_COLUMN_TYPES_WIDE_SQL = f"""{COMMON_CTES}
SELECT table_schema, table_name, column_name, data_type,
       CASE WHEN data_type = 'tinyint' THEN 'smallint'
            WHEN data_type = 'float' THEN 'double'
            WHEN is_plain THEN replace(spelled_type, 'numeric', 'decimal')
            WHEN data_type IN ('nchar', 'text', 'ntext', 'xml', 'uniqueidentifier') THEN 'string'
            WHEN data_type IN ('datetime2', 'smalldatetime') THEN 'timestamp'
            WHEN data_type = 'real' THEN 'float'
            WHEN data_type = 'money' THEN 'decimal(19,4)'
            WHEN data_type = 'smallmoney' THEN 'decimal(10,4)'
            WHEN data_type IN ('image', 'binary') THEN 'binary' END AS target_type,
       CASE WHEN data_type IN ('tinyint', 'float') THEN 'widened' WHEN is_plain THEN 'standard'
            WHEN target_type IS NULL THEN 'unsupported' ELSE 'added' END AS status,
       is_required
FROM described
"""

_PARTITION_SETTINGS_CTE = """
settings AS (
    SELECT *, [trim(piece, ' ') FOR piece IN string_split(partition_columns, ',')] AS pieces
    FROM partition_specs
),
layouts AS (
    SELECT table_schema, table_name, list(target_name) AS names,
           count(DISTINCT lower(target_name)) < count(*) AS collides,
           string_agg('`' || replace(target_name, '`', '``') || '` ' || definition, ', '
                      ORDER BY ordinal_position, column_name) AS clauses
    FROM described WHERE is_plain GROUP BY table_schema, table_name
)"""

TARGET_DDL_SQL = f"""{COMMON_CTES}, {_PARTITION_SETTINGS_CTE}
SELECT table_schema, table_name,
       CASE WHEN NOT collides THEN
           'create table if not exists `' || replace(table_schema, '`', '``') || '`.`'
           || replace(table_name, '`', '``') || '` (' || clauses || ') using delta'
           || CASE WHEN list_unique(pieces) = len(pieces) AND list_has_all(names, pieces)
                    AND len(pieces) < len(names)
                   THEN ' partitioned by ('
                        || array_to_string(['`' || replace(p, '`', '``') || '`' FOR p IN pieces],
                                           ', ')
                        || ')'
                   ELSE '' END
       END AS statement
FROM info_tables JOIN layouts USING (table_schema, table_name)
LEFT JOIN settings USING (table_schema, table_name)
"""

VALIDATE_PARTITION_SPECS_SQL = f"""{COMMON_CTES}, {_PARTITION_SETTINGS_CTE},
judged AS (
    SELECT table_schema, table_name,
           [p FOR p IN pieces IF NOT list_contains(coalesce(names, []), p)][1] AS unknown_piece,
           [p FOR p IN pieces IF len([q FOR q IN pieces IF q = p]) > 1][1] AS repeated_piece,
           CASE WHEN table_type IS NULL THEN 'unknown_table'
                WHEN pieces IS NULL OR pieces = [''] THEN 'blank'
                WHEN unknown_piece IS NOT NULL THEN 'unknown_column'
                WHEN repeated_piece IS NOT NULL THEN 'repeated_column'
                WHEN list_has_all(pieces, names) THEN 'no_data_column'
                ELSE 'ok' END AS verdict
    FROM settings LEFT JOIN info_tables USING (table_schema, table_name)
    LEFT JOIN layouts USING (table_schema, table_name)
)
SELECT table_schema, table_name, verdict,
       CASE verdict WHEN 'unknown_column' THEN unknown_piece
                    WHEN 'repeated_column' THEN repeated_piece END AS bad_piece
FROM judged
"""

MIGRATION_READINESS_SQL = f"""{COMMON_CTES},
flagged AS (
    SELECT *, count(*) OVER (PARTITION BY table_schema, table_name, lower(target_name)) > 1
                  AS collides
    FROM described
)
SELECT table_schema, table_name, count(column_name) AS column_count,
       count(*) FILTER (NOT is_plain) AS opaque_columns,
       count(*) FILTER (collides) AS colliding_columns,
       count(*) FILTER (NOT regexp_full_match(target_name, '[A-Za-z_][A-Za-z0-9_]*'))
           AS quoted_columns,
       NOT (regexp_full_match(table_schema, '[A-Za-z0-9_]+')
            AND regexp_full_match(table_name, '[A-Za-z0-9_]+')) AS unsafe_name,
       shares_folder,
       column_count > 0 AND opaque_columns + colliding_columns = 0
           AND NOT (unsafe_name OR shares_folder) AS is_ready
FROM entries LEFT JOIN flagged USING (table_schema, table_name)
GROUP BY table_schema, table_name, shares_folder
"""

SAMPLING_CTES_TEMPLATE = """
schema_ranks AS (
    SELECT table_schema, count(*) AS table_count, count(*) OVER () AS schema_count,
           row_number() OVER (ORDER BY md5('{seed}|' || table_schema), table_schema) AS schema_rank
    FROM info_tables GROUP BY table_schema
),
sampled_schemas AS (
    SELECT * FROM (SELECT *, unnest({percents}) AS pct FROM schema_ranks)
    WHERE schema_count < 2 OR (schema_rank - 1) * 100 < schema_count * pct
),
sampled_tables AS (
    SELECT pct, table_schema, table_name, schema_rank,
           row_number() OVER (PARTITION BY pct, table_schema ORDER BY
               md5('{seed}|' || table_schema || '|' || table_name), table_name) AS table_rank
    FROM info_tables JOIN sampled_schemas USING (table_schema)
    QUALIFY table_count < 2 OR (table_rank - 1) * 100 < table_count * pct
)"""

_SAMPLING_CTES = SAMPLING_CTES_TEMPLATE.format(seed=7, percents=[0, 1, 28, 50, 150])

SAMPLE_SCHEMAS_SQL = f"""WITH {_SAMPLING_CTES}
SELECT pct, table_schema, schema_rank, table_count FROM sampled_schemas
"""

SAMPLE_TABLES_SQL = f"""WITH {_SAMPLING_CTES}
SELECT *, lower(table_name) AS table_dir FROM sampled_tables
"""

_FOREIGN_KEY_EDGES_CTE = """
WITH RECURSIVE links AS (
    SELECT referring_object_id AS tail, referenced_object_id AS head, is_disabled
    FROM sys_foreign_keys
    WHERE referring_object_id IN (SELECT object_id FROM sys_tables)
      AND referenced_object_id IN (SELECT object_id FROM sys_tables)
)"""

LOAD_ORDER_WAVES_SQL = f"""{_FOREIGN_KEY_EDGES_CTE},
reach AS (
    SELECT object_id AS origin, object_id AS reached FROM sys_tables
    UNION
    SELECT origin, head FROM reach JOIN links ON tail = reached WHERE NOT is_disabled
),
members AS (
    SELECT a.origin AS object_id, min(a.reached) AS group_id, count(*) AS group_size
    FROM reach a JOIN reach b ON a.origin = b.reached AND a.reached = b.origin
    GROUP BY a.origin
),
group_links AS (
    SELECT a.group_id AS tail, b.group_id AS head
    FROM links JOIN members a ON a.object_id = links.tail JOIN members b ON b.object_id = links.head
    WHERE NOT is_disabled AND a.group_id <> b.group_id
),
depths AS (
    SELECT group_id, 0 AS depth FROM members
    UNION
    SELECT tail, depth + 1 FROM depths JOIN group_links ON head = group_id
)
SELECT object_id, group_id, group_size, max(depth) AS wave
FROM members JOIN depths USING (group_id) GROUP BY ALL
"""

DEPENDENCY_CLOSURE_SQL = f"""{_FOREIGN_KEY_EDGES_CTE},
walks (object_id, needed_by, hops) USING KEY (object_id, needed_by) AS (
    SELECT object_id, object_id, 0 FROM sys_tables
    WHERE table_name IN ('Asientos', 'Cobros', 'Reclamos', 'Renglones')
    UNION ALL
    SELECT DISTINCT head, w.needed_by, w.hops + 1
    FROM walks w JOIN links ON tail = w.object_id
    ANTI JOIN recurring.walks seen ON seen.object_id = head AND seen.needed_by = w.needed_by
)
SELECT object_id, table_name, hops, needed_by FROM walks JOIN sys_tables USING (object_id)
QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY hops, needed_by) = 1
"""

MIGRATION_GROUPS_SQL = f"""{_FOREIGN_KEY_EDGES_CTE},
both_ways AS (SELECT tail, head FROM links UNION ALL SELECT head, tail FROM links),
reach AS (
    SELECT object_id AS origin, object_id FROM sys_tables
    UNION
    SELECT origin, head FROM reach JOIN both_ways ON tail = object_id WHERE head > origin
),
members AS (SELECT object_id, min(origin) AS group_id FROM reach GROUP BY ALL),
stated AS (
    SELECT object_id, sum(row_count) AS n FROM sys_partitions WHERE index_id IN (0, 1) GROUP BY ALL
)
SELECT object_id, group_id, count(*) OVER whole AS group_tables,
       count(DISTINCT schema_id) OVER whole AS group_schemas,
       coalesce(sum(n) OVER whole, 0)::BIGINT AS group_rows
FROM members JOIN sys_tables USING (object_id) LEFT JOIN stated USING (object_id)
WINDOW whole AS (PARTITION BY group_id)
"""

TABLE_WEIGHTS = f"""{COMMON_CTES}
SELECT table_schema, table_name, 100 + coalesce(stated_rows, 0) AS weight FROM entries
"""
"""Per-table weights that ``balanced_copy_batches`` distributes across batches."""
