"""Format row count comparisons as a text report or a JSON document."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeferry.functions.names import with_folder_columns
from lakeferry.keys import TABLE_KEY
from lakeferry.runtime import files
from lakeferry.runtime.ordering import with_running_totals

# Maps each section of the JSON document to its count column.
SECTIONS = {"source_data": "source_count", "destination_data": "destination_count"}


def build_report_lines(comparison_df: DataFrame) -> DataFrame:
    """Build numbered report lines: one per table, a warning per mismatch, and a final total."""
    numbered_df = with_running_totals(
        comparison_df.selectExpr("*", "if(status = 'match', 1, 2) AS line_count"),
        TABLE_KEY,
        last_line=F.col("line_count"),
    )
    name_expr = "table_schema || '.' || table_name"
    table_lines = numbered_df.selectExpr(
        "*",
        "posexplode(slice(array('table', 'mismatch'), 1, line_count)) AS (place, kind)",
    ).selectExpr(
        "last_line - line_count + place + 1 AS line_no",
        "kind",
        *TABLE_KEY,
        "source_count",
        "destination_count",
        f"""CASE WHEN kind = 'table'
                 THEN concat({name_expr}, ': ', source_count, ' rows in the source, ',
                             coalesce(destination_count, 0), ' published')
                 WHEN status = 'absent' THEN concat('WARNING: ', {name_expr}, ' has no published folder')
                 ELSE concat('WARNING: ', {name_expr}, ' has ', missing_count, ' rows too ',
                             if(status = 'short', 'few', 'many'))
            END AS line""",
    )
    total_line = numbered_df.selectExpr(
        "coalesce(sum(line_count), 0) + 1 AS line_no",
        "coalesce(sum(source_count), 0) AS source_count",
        "coalesce(sum(destination_count), 0) AS destination_count",
    ).selectExpr(
        "*",
        "'total' AS kind",
        """concat('Total: ', source_count, ' rows in the source, ', destination_count, ' published')
           AS line""",
    )
    return table_lines.unionByName(total_line, allowMissingColumns=True)


def write_report(lines: DataFrame, path: str) -> None:
    """Write the lines as text part files that form the report when read in filename order."""
    lines.orderBy("line_no").select("line").write.text(path)


def build_schema_documents(counts_df: DataFrame) -> DataFrame:
    """Build one JSON ``document`` per schema, with both counts keyed by lowercase table name."""
    sections = [
        _counts_by_schema(count_col).alias(section)
        for section, count_col in SECTIONS.items()
    ]
    folder_expr = f"struct(table_dir, {', '.join(SECTIONS.values())})"
    return (
        _aggregate_by_folder(counts_df)
        .groupBy("table_schema")
        .agg(F.expr(f"sort_array(collect_list({folder_expr})) AS folders"))
        .select("table_schema", F.to_json(F.struct(*sections)).alias("document"))
    )


def write_document(counts_df: DataFrame, path: str) -> None:
    """Write the counts of all schemas as one JSON document.

    Each section has one line per table, and a schema's first and last lines include its braces.
    This allows writing in parallel: the part files form the document when read in filename order.
    """
    folder_counts = _aggregate_by_folder(counts_df)
    schema_bounds = folder_counts.groupBy("table_schema").agg(
        F.expr("min(table_dir) AS first_dir"), F.expr("max(table_dir) AS last_dir")
    )
    count_cols = ", ".join(SECTIONS.values())
    schema_prefix = f"if(table_schema = first_schema, '', ',') || {_json_string_expr('table_schema')} || ':{{'"
    table_lines = (
        folder_counts.join(schema_bounds, "table_schema")
        .withColumn("first_schema", counts_df.selectExpr("min(table_schema)").scalar())
        .selectExpr("*", f"posexplode(array({count_cols})) AS (section, number)")
        .selectExpr(
            "2 * section + 1 AS part",
            "table_schema",
            "table_dir",
            f"""concat(if(table_dir = first_dir, {schema_prefix}, ','), {_json_string_expr("table_dir")}, ':',
                       coalesce(string(number), 'null'), if(table_dir = last_dir, '}}', ''))
                AS line""",
        )
    )
    source_section, destination_section = SECTIONS
    delimiter_lines = counts_df.sparkSession.sql(
        f"""VALUES (0, '', '', '{{"{source_section}":{{'), (2, '', '', '}},"{destination_section}":{{'),
                   (4, '', '', '}}}}')"""
    )
    lines = table_lines.union(delimiter_lines).orderBy(
        "part", "table_schema", "table_dir"
    )
    lines.select("line").write.text(path)


def read_part_files(spark: SparkSession, path: str) -> Iterator[str]:
    """Lazily read the part files of a report or document in partition order."""
    part_files = [
        name for name in files.list_child_names(spark, path) if name.startswith("part-")
    ]
    part_files.sort(key=lambda name: int(name.split("-")[1]))
    return (files.read_text(spark, files.join(path, name)) for name in part_files)


def _aggregate_by_folder(counts_df: DataFrame) -> DataFrame:
    """Aggregate row counts by folder, combining tables that map to the same folder."""
    return (
        with_folder_columns(counts_df)
        .groupBy("table_schema", "table_dir")
        .agg(
            F.expr("sum(source_count) AS source_count"),
            F.expr("max(destination_count) AS destination_count"),
        )
    )


def _json_string_expr(expr: str) -> str:
    return f"btrim(to_json(array({expr})), '[]')"


def _counts_by_schema(count_col: str) -> Column:
    return F.expr(
        f"map(table_schema, map_from_arrays(folders.table_dir, folders.{count_col}))"
    )
