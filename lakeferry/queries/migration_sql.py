"""DuckDB reference SQL for :mod:`lakeferry.queries.migration`."""

from lakeferry.queries.terms_sql import HEAD_OFFICE_PREDICATE, COMMON_CTES

_LOAD_CTES = f"""{COMMON_CTES},
layouts AS (
    SELECT table_schema, table_name,
           bool_or(NOT is_plain AND data_type NOT IN ('image', 'xml')) AS has_opaque,
           bool_or(is_plain) AND count(DISTINCT lower(target_name)) FILTER (is_plain)
                                 = count(*) FILTER (is_plain) AS plain_columns_fit
    FROM described GROUP BY table_schema, table_name
),
outcomes AS (
    SELECT table_schema, table_name, count(*) FILTER (is_rejected) AS rejects
    FROM checked_rows GROUP BY ALL
),
loads AS (
    SELECT counted.*, coalesce(rejects, 0) AS rejected, source_count - rejected AS accepted,
           coalesce(plain_columns_fit AND NOT shares_folder, false) AS fits,
           NOT fits OR has_opaque AS is_blocked,
           CASE WHEN stated_rows = 0 THEN 'empty' WHEN is_blocked THEN 'blocked'
                ELSE 'copied' END AS status,
           CASE WHEN status = 'copied' THEN accepted END AS published_count,
           CASE WHEN status = 'copied' THEN rejected END AS rejected_count
    FROM counted LEFT JOIN layouts USING (table_schema, table_name)
    LEFT JOIN outcomes USING (table_schema, table_name)
)"""

MIGRATE_DATABASE_SQL = f"""{_LOAD_CTES}
SELECT table_schema, table_name, status, source_count, published_count, rejected_count,
       published_count = source_count AS is_match
FROM loads WHERE {HEAD_OFFICE_PREDICATE}
"""

MIGRATE_ALL_SCHEMAS_SQL = f"""{_LOAD_CTES},
fates AS (
    SELECT *, CASE WHEN stated_rows = 0 THEN 'empty' WHEN fits THEN 'copied' ELSE 'blocked' END fate
    FROM loads
)
SELECT table_schema, table_name, fate AS status, source_count,
       CASE WHEN fate = 'copied' THEN rejected END AS rejected_count,
       CASE WHEN fate = 'copied' THEN schema_dir || '/' || table_dir END AS folder,
       CASE WHEN fate = 'copied' THEN accepted END AS published_count,
       CASE WHEN fate = 'copied' THEN rejected = 0 END AS is_match
FROM fates
"""

MIGRATE_NEW_SCHEMAS_SQL = f"""{_LOAD_CTES}
SELECT table_schema, table_name, status, published_count, rejected_count
FROM loads WHERE {HEAD_OFFICE_PREDICATE} AND NOT schema_is_stored
"""

MIGRATE_NEW_TABLES_SQL = f"""{_LOAD_CTES}
SELECT table_schema, table_name, status, published_count, rejected_count
FROM loads WHERE {HEAD_OFFICE_PREDICATE} AND schema_is_stored AND NOT is_listed
"""

RESUME_MIGRATION_SQL = f"""{_LOAD_CTES}
SELECT table_schema, table_name,
       CASE WHEN is_listed AND is_marked THEN 'kept' WHEN is_blocked THEN 'blocked'
            WHEN is_listed THEN 'redone' ELSE 'added' END AS action,
       CASE action WHEN 'kept' THEN lake_count WHEN 'blocked' THEN NULL ELSE accepted END
           AS row_count
FROM loads WHERE {HEAD_OFFICE_PREDICATE}
"""

_STORED_CELLS_CTE = """
stored AS (
    SELECT table_schema, table_name, column_name, v FROM checked_cells
    WHERE row_no IN (SELECT row_no FROM checked_rows WHERE NOT is_rejected)
)"""

REPLICATE_DATABASE_SQL = f"""{_LOAD_CTES}, {_STORED_CELLS_CTE}
SELECT table_schema, table_name, target_name,
       replace(spelled_type, 'numeric', 'decimal') AS target_type, accepted AS row_count,
       count(*) FILTER (v <> '') AS filled_count
FROM loads JOIN described USING (table_schema, table_name)
LEFT JOIN stored USING (table_schema, table_name, column_name)
WHERE {HEAD_OFFICE_PREDICATE} AND fits AND is_plain GROUP BY ALL
"""

REPLICATE_ALL_SCHEMAS_SQL = f"""{_LOAD_CTES}, {_STORED_CELLS_CTE}
SELECT table_schema, table_name, if(fits, 'copied', 'blocked') AS status,
       CASE WHEN fits THEN accepted END AS written_count,
       CASE WHEN fits THEN count(v) END AS value_count,
       CASE WHEN fits THEN rejected END AS rejected_count
FROM loads LEFT JOIN stored USING (table_schema, table_name)
GROUP BY table_schema, table_name, fits, accepted, rejected
"""

_TYPED_TABLES = """
    geo.region geo.nation sales.customer sales.orders sales.lineitem inventory.part
    inventory.supplier web.events web.pages corpus.documents corpus.embeddings corpus.benchmark
    corpus.labels corpus.conversations""".split()

_TYPED_COLUMNS_TEMPLATE = r"""
SELECT '{0}' AS table_schema, '{1}' AS table_name, column_name, place::INT AS ordinal_position,
       if(regexp_matches(column_type, '\]$|^STRUCT|^MAP'), 'unsupported', 'copied') AS status,
       (SELECT count(*) FROM {1}) AS source_count, (SELECT count(*) FROM {1}) AS published_count,
       CASE WHEN status = 'copied' THEN missing END AS null_count
FROM (SELECT *, row_number() OVER () AS place FROM (DESCRIBE {1}))
JOIN (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) AS "\0" FROM {1})
      ON COLUMNS(*) INTO NAME column_name VALUE missing) USING (column_name)
"""

MIGRATE_TYPED_DATABASE_SQL = "UNION ALL".join(
    _TYPED_COLUMNS_TEMPLATE.format(*name.split(".")) for name in _TYPED_TABLES
)

CONSISTENT_LIVE_SNAPSHOT_SQL = """
SELECT table_schema, table_name, (SELECT max(modified_at) FROM source_rows) AS snapshot_at,
       count(DISTINCT row_key) AS row_count, count(row_key) - row_count AS superseded_count,
       0::BIGINT AS deferred_count, 0::BIGINT AS unknown_count
FROM info_tables LEFT JOIN source_rows USING (table_schema, table_name)
GROUP BY table_schema, table_name
"""
