"""DuckDB SQL equivalents of the queries in :mod:`lakeferry.queries.ledger`."""

_VALUE_COLUMNS = """
    account_id branch_code fiscal_year booked_on modified_at amount fx_rate risk_level is_posted
    memo voucher""".split()

_NULLIFY_EMPTY_BRANCH = "SELECT * REPLACE (nullif(branch_code, '') AS branch_code) FROM"

SNAPSHOT_OVERWRITE_SQL = "SELECT * FROM ledger_source"

SNAPSHOT_COPY_PARTITIONED_SQL = f"{_NULLIFY_EMPTY_BRANCH} ledger_source"

SNAPSHOT_COPY_FORMATS_SQL = """
SELECT unnest(['parquet', 'orc', 'json', 'csv']) AS file_format, * EXCLUDE (voucher)
FROM ledger_source
"""

INCREMENTAL_UPSERT_SQL = """
WITH mark AS (SELECT max(modified_at) FROM ledger_copy),
taken AS (SELECT * FROM ledger_source WHERE (FROM mark) IS NULL OR modified_at >= (FROM mark))
SELECT *, if(entry_id IN (SELECT entry_id FROM ledger_copy), 'updated', 'inserted') AS origin
FROM taken
UNION ALL
SELECT *, 'kept' FROM ledger_copy ANTI JOIN taken USING (entry_id)
"""

_MISMATCHED_COLUMNS_EXPR = ", ".join(
    f"CASE WHEN s.{name} IS DISTINCT FROM c.{name} THEN '{name}' END"
    for name in _VALUE_COLUMNS
)

_ROW_PAIRS_CTE = f"""
WITH pairs AS (
    SELECT entry_id, s.entry_id IS NOT NULL AS in_source, c.entry_id IS NOT NULL AS in_copy,
           concat_ws(',', {_MISMATCHED_COLUMNS_EXPR}) AS differing
    FROM ledger_source s FULL JOIN ledger_copy c USING (entry_id)
)"""

SYNC_COPY_SQL = f"""{_ROW_PAIRS_CTE}
SELECT entry_id,
       CASE WHEN NOT in_copy THEN 'inserted' WHEN NOT in_source THEN 'deleted'
            WHEN count(*) > 1 THEN 'collapsed' WHEN max(differing) <> '' THEN 'updated'
            ELSE 'unchanged' END AS action,
       if(in_copy, count(*), 0) AS rows_before, in_source::BIGINT AS rows_after
FROM pairs GROUP BY entry_id, in_source, in_copy
"""

REPAIR_PARTITIONS_SQL = f"""
WITH s AS ({_NULLIFY_EMPTY_BRANCH} ledger_source), c AS ({_NULLIFY_EMPTY_BRANCH} ledger_copy),
distinct_rows AS (
    SELECT * EXCLUDE (side), count(*) FILTER (side = 's') AS in_source,
           count(*) FILTER (side = 'c') AS in_copy
    FROM (SELECT *, 's' AS side FROM s UNION ALL SELECT *, 'c' FROM c) GROUP BY ALL
)
SELECT fiscal_year, branch_code, sum(in_source)::BIGINT AS source_count,
       sum(in_copy)::BIGINT AS count_before,
       CASE WHEN count_before = 0 THEN 'added' WHEN source_count = 0 THEN 'removed'
            WHEN bool_and(in_source = in_copy) THEN 'kept' ELSE 'rewritten' END AS action,
       source_count AS count_after
FROM distinct_rows GROUP BY fiscal_year, branch_code
"""

ROW_DIFF_SQL = f"""{_ROW_PAIRS_CTE}
SELECT entry_id,
       CASE WHEN NOT in_copy THEN 'missing' WHEN NOT in_source THEN 'extra'
            ELSE 'changed' END AS kind,
       CASE WHEN kind = 'changed' THEN differing END AS changed_columns
FROM pairs WHERE NOT (in_source AND in_copy AND differing = '')
"""

_COLUMN_MISMATCH_TEMPLATE = """
SELECT s.fiscal_year, '{0}' AS column_name, count(*) AS pair_count,
       count(*) FILTER (s.{0} IS NOT NULL AND c.{0} IS NULL) AS became_null,
       count(*) FILTER (s.{0} IS NULL AND c.{0} IS NOT NULL) AS became_filled,
       count(*) FILTER (s.{0} <> c.{0}) AS changed_count,
       min(entry_id) FILTER (s.{0} IS DISTINCT FROM c.{0}) AS first_entry_id
FROM ledger_source s JOIN ledger_copy c USING (entry_id) GROUP BY s.fiscal_year
"""

COLUMN_MISMATCH_SUMMARY_SQL = "UNION ALL".join(
    map(_COLUMN_MISMATCH_TEMPLATE.format, _VALUE_COLUMNS)
)

LOCATE_MISMATCH_RANGES_SQL = """
WITH unequal AS (
    (FROM ledger_source EXCEPT ALL FROM ledger_copy)
    UNION ALL (FROM ledger_copy EXCEPT ALL FROM ledger_source)
),
ids AS (
    SELECT *, entry_id IN (SELECT entry_id FROM unequal) AS differs,
           unnest([0, 1, 2, 3, 4]) AS level
    FROM (SELECT entry_id, true AS in_source FROM ledger_source
          UNION ALL SELECT entry_id, false FROM ledger_copy)
)
SELECT level, entry_id & (-(1::BIGINT << (36 - 8 * level))) AS range_start,
       count(*) FILTER (in_source) AS source_count, count(*) FILTER (NOT in_source) AS copy_count
FROM ids GROUP BY ALL HAVING bool_or(differs)
"""

CONTROL_TOTALS = f"""
SELECT side, fiscal_year, count(*) AS row_count, count(DISTINCT entry_id) AS id_count,
       sum(amount) AS amount_sum, min(modified_at) AS first_modified,
       max(modified_at) AS last_modified,
       {" + ".join(f"count(*) - count({name})" for name in _VALUE_COLUMNS)} AS null_values
FROM (SELECT *, 'source' AS side FROM ledger_source UNION ALL SELECT *, 'copy' FROM ledger_copy)
GROUP BY side, fiscal_year
"""
"""The result of ``table_fingerprint`` without the digest, which uses Spark's hash function."""
