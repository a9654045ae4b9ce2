"""CTEs and expressions shared by the DuckDB reference queries.

They favor readability over performance and share no code with the Spark implementation.
"""

from __future__ import annotations


def target_name(name_expr: str) -> str:
    """Return SQL that normalizes the column name given by ``name_expr`` to its target name."""
    return f"""CASE WHEN regexp_full_match(lower({name_expr}), ' *[+-]?[0-9]+(_[0-9]+)* *')
                    THEN 'C_' || lower({name_expr})
                    ELSE translate(lower({name_expr}), 'áéíóúäëïöüñ', 'aeiouaeioun') END"""


def _build_decode_sql(table: str) -> str:
    return f"""
    SELECT * EXCLUDE (document), row_number() OVER () AS row_no,
           CASE WHEN json_type(document) = 'OBJECT'
                 AND list_unique(json_keys(document)) = len(json_keys(document))
                 AND list_has_all(['VARCHAR', 'NULL'], json_type(document, '$.*'))
                THEN CAST(document AS MAP(VARCHAR, VARCHAR)) END AS fields
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
          FROM {table})"""


HEAD_OFFICE_PREDICATE = (
    "table_schema IN ('Ventas', 'Contabilidad', 'almacen', 'RRHH', 'dbo')"
)

COMMON_CTES = rf"""
WITH RECURSIVE
described AS (
    SELECT *, {target_name("column_name")} AS target_name, is_nullable = 'NO' AS is_required,
           CASE WHEN data_type IN ('char', 'varchar', 'nvarchar') THEN 'string'
                WHEN data_type = 'bit' THEN 'boolean'
                WHEN data_type = 'datetime' THEN 'timestamp'
                WHEN data_type = 'varbinary' THEN 'binary'
                WHEN data_type IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'date')
                THEN data_type
                WHEN data_type IN ('numeric', 'decimal') AND numeric_precision BETWEEN 1 AND 38
                 AND numeric_scale BETWEEN 0 AND numeric_precision
                THEN data_type || '(' || numeric_precision || ',' || numeric_scale || ')'
           END AS spelled_type,
           spelled_type IS NOT NULL AS is_plain,
           spelled_type || if(is_required, ' not null', '') AS definition
    FROM info_columns
),
objects AS (
    SELECT schema_name AS table_schema, t.* FROM sys_tables t JOIN sys_schemas USING (schema_id)
),
stated AS (
    SELECT table_schema, table_name, sum(row_count)::BIGINT AS stated_rows,
           count(*) AS partition_count
    FROM objects JOIN sys_partitions USING (object_id)
    WHERE index_id IN (0, 1)
    GROUP BY ALL
),
entries AS (
    SELECT t.*, stated_rows, table_schema AS schema_dir, lower(table_name) AS table_dir,
           '/mnt/lake/' || table_schema || '/' || lower(table_name) || '/' AS folder,
           folder IN (SELECT entry_path FROM mount_files) AS is_listed,
           folder || '_SUCCESS' IN (SELECT entry_path FROM mount_files) AS is_marked,
           '/mnt/lake/' || table_schema || '/' IN (SELECT entry_path FROM mount_files)
               AS schema_is_stored,
           count(*) OVER (PARTITION BY table_schema, lower(table_name)) > 1 AS shares_folder
    FROM info_tables t LEFT JOIN stated USING (table_schema, table_name)
),
counted AS (
    SELECT *, CASE WHEN is_listed THEN lake_count END AS destination_count
    FROM (SELECT e.*,
                 (SELECT count(*) FROM source_rows s
                  WHERE s.table_schema = e.table_schema AND s.table_name = e.table_name)
                     AS source_count,
                 (SELECT count(*) FROM lake_rows l
                  WHERE l.schema_dir = e.schema_dir AND l.table_dir = e.table_dir) AS lake_count
          FROM entries e)
),
source_decoded AS MATERIALIZED ({_build_decode_sql("source_rows")}),
lake_decoded AS MATERIALIZED ({_build_decode_sql("lake_rows")}),
cells AS (
    SELECT c.*, row_no, row_key, fields[column_name] AS v
    FROM source_decoded JOIN described c USING (table_schema, table_name)
    WHERE fields IS NOT NULL
),
checked_cells AS (
    SELECT *,
           coalesce(CASE
               WHEN spelled_type = 'string' THEN true
               WHEN data_type = 'bit' THEN v IN ('0', '1')
               WHEN data_type = 'varbinary' THEN regexp_full_match(v, '([0-9a-fA-F][0-9a-fA-F])*')
               WHEN data_type LIKE '%int' THEN regexp_full_match(v, '-?\d+') AND CASE data_type
                   WHEN 'tinyint' THEN try_cast(v AS BIGINT) BETWEEN 0 AND 255
                   WHEN 'smallint' THEN try_cast(v AS BIGINT) BETWEEN -32768 AND 32767
                   WHEN 'int' THEN try_cast(v AS BIGINT) BETWEEN -2147483648 AND 2147483647
                   ELSE try_cast(v AS BIGINT) IS NOT NULL END
               WHEN data_type IN ('numeric', 'decimal') THEN regexp_full_match(v, '-?\d+(\.\d+)?')
                   AND len(regexp_extract(v, '^-?0*(\d*)', 1)) <= numeric_precision - numeric_scale
                   AND len(split_part(v, '.', 2)) <= numeric_scale
               WHEN data_type = 'float' THEN regexp_full_match(v, '-?\d+(\.\d+)?([eE][+-]?\d+)?')
                   AND isfinite(try_cast(v AS DOUBLE))
               WHEN data_type = 'date' THEN regexp_full_match(v, '\d\d\d\d-\d\d-\d\d')
                   AND v >= '0001' AND try_cast(v AS DATE) IS NOT NULL
               WHEN data_type = 'datetime' THEN
                   regexp_full_match(v, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){{2}}\.\d\d\d')
                   AND v >= '0001' AND try_cast(split_part(v, ' ', 1) AS DATE) IS NOT NULL
           END, false) AS is_formed,
           CASE WHEN v IS NULL THEN if(is_required, 'null_required', NULL)
                WHEN NOT is_formed THEN 'malformed'
                WHEN data_type = 'tinyint' AND try_cast(v AS INT) > 127 THEN 'overflow'
           END AS fault
    FROM cells
    WHERE is_plain
),
checked_rows AS (
    SELECT r.*, coalesce(faults, []) AS faults, fields IS NULL OR faults IS NOT NULL AS is_rejected
    FROM source_decoded r
    LEFT JOIN (SELECT row_no,
                      list({{'fault': fault, 'column_name': column_name, 'v': v}}
                           ORDER BY ordinal_position, column_name) AS faults
               FROM checked_cells WHERE fault IS NOT NULL GROUP BY row_no) USING (row_no)
)"""
"""Shared ``WITH`` clause. Additional CTEs can be appended, each preceded by a comma."""
