"""Validate user-defined partition specs, preview their skew, and suggest partition columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.payloads import decode_payload
from lakeferry.keys import TABLE_KEY
from lakeferry.operators.unpivot import unpivot_payload_values
from lakeferry.plans.columns import describe_columns, plain, collect_supported_columns
from lakeferry.plans.settings import DEFAULT_RULES, Rules
from lakeferry.runtime.joins import Lookup
from lakeferry.sources.catalog import Catalog

PARTITION_FAMILIES = ["text", "bit", "integer", "date"]

_SPLIT_PARTITION_COLUMNS_EXPR = (
    "transform(split(partition_columns, ','), piece -> trim(piece)) AS pieces"
)


def validate_specs(
    specs: DataFrame, catalog: Catalog, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each spec's ``verdict``, with any unknown or duplicate column as ``bad_piece``."""
    known_tables = catalog.tables.selectExpr(*TABLE_KEY, "true AS is_known")
    enriched_specs = _with_table_columns(specs, catalog.columns, rules).join(
        known_tables, TABLE_KEY, "left"
    )
    return _with_verdict(enriched_specs).selectExpr(
        *TABLE_KEY,
        "if(is_known, verdict, 'unknown_table') AS verdict",
        "if(is_known AND verdict <> 'blank', bad_piece, NULL) AS bad_piece",
    )


def with_partitioning(tables: DataFrame, specs: DataFrame | None) -> DataFrame:
    """Add ``partition_by`` to tables with ``columns``; it is empty if there is no valid spec."""
    empty_array_expr = "CAST(array() AS array<string>)"
    if specs is None:
        return tables.selectExpr("*", f"{empty_array_expr} AS partition_by")
    validated = _with_verdict(tables.join(specs, TABLE_KEY, "left"))
    return validated.selectExpr(
        *tables.columns,
        f"if(verdict = 'ok', pieces, {empty_array_expr}) AS partition_by",
    )


def preview_skew(
    specs: DataFrame,
    columns: DataFrame,
    source_rows: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute the partition count and skew statistics for each unambiguous spec.

    Nulls and empty strings count as one value because they share a partition directory.
    """
    matched_columns_expr = "transform(pieces, piece -> filter(columns, one -> one.target_name = piece)) AS named"
    spec_lookup = Lookup(
        _with_table_columns(specs, columns, rules)
        .selectExpr(*TABLE_KEY, "columns", _SPLIT_PARTITION_COLUMNS_EXPR)
        .selectExpr(*TABLE_KEY, "pieces", matched_columns_expr)
        .filter(
            "array_distinct(pieces) = pieces AND forall(named, found -> size(found) = 1)"
        )
        .selectExpr(*TABLE_KEY, "flatten(named).column_name AS names"),
        TABLE_KEY,
    )
    partition_sizes = (
        spec_lookup.join(source_rows)
        .withColumn(
            "part",
            decode_payload("transform(names, name -> coalesce(fields[name], ''))"),
        )
        .filter("part IS NOT NULL")
        .groupBy(*TABLE_KEY, "part")
        .agg(F.expr("count(*) AS size"))
    )
    skew_stats = partition_sizes.groupBy(*TABLE_KEY).agg(
        F.expr("sum(size) AS row_count"),
        F.expr("count(*) AS partition_count"),
        F.expr("max(size) AS largest_count"),
        F.expr("count_if(size = 1) AS single_row_partitions"),
        F.expr("sum(if(array_contains(part, ''), size, 0)) AS null_rows"),
    )
    return (
        spec_lookup.facts.select(*TABLE_KEY)
        .join(skew_stats, TABLE_KEY, "left")
        .fillna(0)
    )


def suggest_specs(
    catalog: Catalog,
    source_rows: DataFrame,
    least_rows: int,
    target_rows: int = 1_000_000,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the best partition column, as ``partition_columns``, for each table with a candidate.

    A candidate must be a valid spec and yield at least two partitions averaging ``least_rows`` rows
    or more. Its score is the factor by which the mean partition size differs from ``target_rows``,
    times the skew ratio (largest / mean). The lowest score wins; ordinal position breaks ties.
    """
    row_counts = source_rows.groupBy(*TABLE_KEY).count()
    candidates = (
        plain(catalog.columns, rules)
        .filter(F.col("family").isin(PARTITION_FAMILIES))
        .join(
            row_counts.filter(F.col("count") >= 2 * least_rows), TABLE_KEY, "left_semi"
        )
        .join(catalog.tables, TABLE_KEY, "left_semi")
        .withColumnsRenamed({"column_name": "key", "target_name": "partition_columns"})
        .select(*TABLE_KEY, "key", "ordinal_position", "partition_columns")
    )
    validated = _with_verdict(_with_table_columns(candidates, catalog.columns, rules))
    is_valid = "verdict = 'ok' AND pieces = array(partition_columns)"
    candidates = validated.filter(is_valid).select(*candidates.columns)
    indexed_candidates, values = unpivot_payload_values(
        candidates, TABLE_KEY, source_rows
    )
    partition_stats = (
        values.groupBy("column_no", F.expr("coalesce(value, '') AS value"))
        .agg(F.expr("count(*) AS size"))
        .groupBy("column_no")
        .agg(
            F.expr("sum(size) AS row_count"),
            F.expr("count(*) AS partition_count"),
            F.expr("max(size) AS largest_count"),
        )
        .filter(f"partition_count BETWEEN 2 AND row_count div {least_rows}")
        .selectExpr("*", "row_count / partition_count AS mean")
    )
    score_expr = (
        f"largest_count / mean * greatest(mean / {target_rows}, {target_rows} / mean)"
    )
    ranking_fields = f"""{score_expr}, ordinal_position, key, partition_columns, row_count, partition_count,
                 largest_count"""
    candidates_by_table = indexed_candidates.join(partition_stats, "column_no").groupBy(
        *TABLE_KEY
    )
    return candidates_by_table.agg(
        F.expr(f"min(struct({ranking_fields})) AS best")
    ).selectExpr(
        *TABLE_KEY,
        "best.partition_columns",
        "best.row_count",
        "best.partition_count",
        "best.largest_count",
    )


def _with_table_columns(
    specs: DataFrame, columns: DataFrame, rules: Rules
) -> DataFrame:
    """Add ``columns``: the source and target name of each supported column in the spec's table."""
    table_columns = describe_columns(columns.join(specs, TABLE_KEY, "left_semi"), rules)
    column_names = table_columns.groupBy(*TABLE_KEY).agg(
        collect_supported_columns("struct(column_name, target_name)", "columns")
    )
    return specs.join(column_names, TABLE_KEY, "left")


def _with_verdict(specs: DataFrame) -> DataFrame:
    """Validate specs against ``columns``, adding ``pieces``, ``verdict`` and ``bad_piece``."""
    return (
        specs.selectExpr(
            "*",
            _SPLIT_PARTITION_COLUMNS_EXPR,
            "coalesce(columns.target_name, array()) AS names",
        )
        .selectExpr(
            "*",
            "get(array_except(pieces, names), 0) AS unknown_piece",
            """get(filter(pieces, piece -> size(array_remove(pieces, piece)) < size(pieces) - 1), 0)
               AS repeated_piece""",
        )
        .selectExpr(
            "*",
            "coalesce(unknown_piece, repeated_piece) AS bad_piece",
            """CASE WHEN coalesce(trim(partition_columns), '') = '' THEN 'blank'
                    WHEN unknown_piece IS NOT NULL THEN 'unknown_column'
                    WHEN repeated_piece IS NOT NULL THEN 'repeated_column'
                    WHEN size(array_except(names, pieces)) = 0 THEN 'no_data_column'
                    ELSE 'ok' END AS verdict""",
        )
    )
