"""Reload tables or backfill new columns in a lake that stores rows as text.

The ``target`` of these jobs has the schema of an export's lake rows, partitioned by folder. Each
job ends in one atomic commit, so an interruption or error leaves every table unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.names import with_folder_columns
from lakeferry.functions.payloads import cells, decode_payload, rename_keys_to_target
from lakeferry.keys import FOLDER_KEY, TABLE_KEY
from lakeferry.operators import counts
from lakeferry.operators.validation import validate_rows_with_texts
from lakeferry.plans.columns import plain, collect_supported_columns
from lakeferry.plans.settings import DEFAULT_RULES, Rules
from lakeferry.plans.tables import SHARES_FOLDER_EXPR, Plan
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import materialize
from lakeferry.sinks.versioned import VersionedTable
from lakeferry.sources.export import Export


def reload_mismatched_tables(target: VersionedTable, export: Export) -> DataFrame:
    """Reload, as text, the listed tables whose row count in ``target`` differs from the source.

    Folders shared by multiple tables are skipped. Returns each checked table's counts, its
    ``action``, and its row and distinct key counts read back after the merge.
    """
    counts_df = counts.with_lake_count(
        export.with_source_count(_get_listed_tables(export)), target.read()
    )
    actions_df = materialize(
        with_folder_columns(counts_df)
        .withColumnRenamed("destination_count", "count_before")
        .selectExpr(
            "*", "if(source_count = count_before, 'kept', 'recopied') AS action"
        )
    )
    mismatched_lookup = Lookup(
        actions_df.filter("action = 'recopied'").select(*TABLE_KEY, *FOLDER_KEY),
        TABLE_KEY,
    )
    source_df = mismatched_lookup.join(export.spread_table("source_rows")).withColumn(
        "fields", decode_payload()
    )
    renamed_payload = F.coalesce(
        F.to_json(rename_keys_to_target(F.col("fields"))), "payload"
    )
    target.merge(
        mismatched_lookup.facts.select(*FOLDER_KEY),
        lambda _: _to_lake_rows(source_df, renamed_payload, target),
    )
    counts_after_df = (
        target.read()
        .groupBy(*FOLDER_KEY)
        .agg(
            F.expr("count(*) AS count_after"),
            F.expr("count(DISTINCT row_key) AS keys_after"),
        )
    )
    return (
        actions_df.join(counts_after_df, FOLDER_KEY, "left").drop(*FOLDER_KEY).fillna(0)
    )


def republish(
    target: VersionedTable, export: Export, plan: Plan, report_path: str
) -> DataFrame:
    """Overwrite each planned, listed table with its source rows, provided they are all valid.

    Returns each table's ``outcome`` (``'replaced'``, ``'failed'`` or ``'blocked'``), its
    ``source_count`` and ``faulty_count``, and its row counts before and after. Tables that aren't
    replaced are reported with a ``reason`` in ``report_path``, which must not already exist.
    """
    tables_df = with_folder_columns(
        plan.tables.join(_get_listed_tables(export), TABLE_KEY, "left_semi")
    ).selectExpr(
        *TABLE_KEY,
        *FOLDER_KEY,
        "obstacle",
        "coalesce(checks, array()) AS checks",
        "columns.target_name AS names",
    )
    plan_lookup = Lookup(tables_df, TABLE_KEY)
    is_publishable = F.isnull("reason") & F.isnull("obstacle")
    payload = F.when(
        is_publishable, F.to_json(F.map_from_arrays("names", "texts"))
    ).alias("payload")
    validation_error = F.expr(
        "nvl2(reason, concat_ws(' in ', reason, column_name), NULL) AS fault"
    )
    validated_df = validate_rows_with_texts(
        plan_lookup.join(export.spread_table("source_rows"))
    )
    staged_df = materialize(
        validated_df.select(
            *FOLDER_KEY, "row_key", "modified_at", payload, validation_error
        )
    )
    validation_stats_df = staged_df.groupBy(*FOLDER_KEY).agg(
        F.expr("count(*) AS source_count"),
        F.expr("count(fault) AS faulty_count"),
        F.expr("min(fault) AS fault"),
    )
    counts_before_df = (
        target.read().groupBy(*FOLDER_KEY).agg(F.expr("count(*) AS count_before"))
    )
    outcomes_df = materialize(
        plan_lookup.facts.select(*TABLE_KEY, *FOLDER_KEY, "obstacle")
        .join(validation_stats_df, FOLDER_KEY, "left")
        .join(counts_before_df, FOLDER_KEY, "left")
        .fillna(0)
        .selectExpr(
            "*",
            """CASE WHEN obstacle IS NOT NULL THEN 'blocked' WHEN faulty_count > 0 THEN 'failed'
                    ELSE 'replaced' END AS outcome""",
        )
    )
    skipped_df = outcomes_df.filter("outcome <> 'replaced'")
    skipped_df.selectExpr(
        *TABLE_KEY, "outcome", "coalesce(obstacle, fault) AS reason"
    ).write.parquet(report_path)
    replaced_lookup = Lookup(
        outcomes_df.filter("outcome = 'replaced'").select(*FOLDER_KEY), FOLDER_KEY
    )
    replacement_df = _to_lake_rows(
        replaced_lookup.join(staged_df), F.col("payload"), target
    )
    target.merge(replaced_lookup.facts, lambda _: replacement_df)
    stats_after_df = (
        target.read()
        .groupBy(*FOLDER_KEY)
        .agg(
            F.expr("count(*) AS count_after"),
            F.expr("max(modified_at) AS last_modified"),
        )
    )
    metric_columns = [
        "source_count",
        "faulty_count",
        "count_before",
        "count_after",
        "last_modified",
    ]
    return (
        outcomes_df.join(stats_after_df, FOLDER_KEY, "left")
        .fillna(0)
        .select(*TABLE_KEY, "outcome", *metric_columns)
    )


def backfill(
    target: VersionedTable, export: Export, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Backfill from the source the plain columns missing from all published rows of a table.

    Values come from the latest well-formed source row with the same key, or are null if none
    exists. Malformed rows and existing values are preserved. Returns each backfilled row's stored
    ``filled_value`` per added ``target_name``, and whether a source row matched (``has_donor``).
    """
    added_columns_lookup = Lookup(
        _find_added_columns(target.read(), export, rules), FOLDER_KEY
    )
    join_keys = [*FOLDER_KEY, "row_key"]
    latest_values_df = materialize(
        Lookup(added_columns_lookup.facts, TABLE_KEY)
        .join(export.spread_table("source_rows"))
        .withColumn(
            "given",
            decode_payload("transform(added.column_name, name -> fields[name])"),
        )
        .filter("given IS NOT NULL")
        .groupBy("row_key", *FOLDER_KEY)
        .agg(F.expr("max(struct(modified_at, payload, given)).given AS given"))
    )

    def with_added_columns(existing_df: DataFrame) -> DataFrame:
        new_fields_expr = "map_from_arrays(added.target_name, coalesce(given, transform(added, one -> NULL)))"
        merged_payload = decode_payload(
            f"to_json(map_concat(fields, {new_fields_expr}))"
        )
        backfilled_df = (
            added_columns_lookup.join(existing_df)
            .join(latest_values_df, join_keys, "left")
            .withColumn("wider", merged_payload)
        )
        return backfilled_df.withColumn(
            "payload", F.coalesce("wider", "payload")
        ).select(*existing_df.columns)

    folders_df = added_columns_lookup.facts.select(*FOLDER_KEY)
    target.merge(folders_df, with_added_columns)
    added_values = decode_payload(
        "transform(added.target_name, name -> struct(name, fields[name]))"
    )
    return (
        added_columns_lookup.join(target.matching(folders_df))
        .select(*join_keys, *TABLE_KEY, added_values.alias("cells"))
        .join(
            latest_values_df.selectExpr(*join_keys, "true AS is_given"),
            join_keys,
            "left",
        )
        .selectExpr(
            *TABLE_KEY,
            "row_key",
            "inline(cells) AS (target_name, filled_value)",
            "is_given IS NOT NULL AS has_donor",
        )
    )


def _get_tables_with_unique_folder(export: Export) -> DataFrame:
    return export.catalog.tables.selectExpr(*TABLE_KEY, SHARES_FOLDER_EXPR).filter(
        "NOT shares_folder"
    )


def _get_listed_tables(export: Export) -> DataFrame:
    flagged_df = export.listing().flag(
        _get_tables_with_unique_folder(export), "is_listed"
    )
    return flagged_df.filter("is_listed").select(*TABLE_KEY)


def _to_lake_rows(df: DataFrame, payload: Column, target: VersionedTable) -> DataFrame:
    return df.select(
        "row_key",
        *FOLDER_KEY,
        F.lit(f"load-{target.latest().number + 1}").alias("file_name"),
        "modified_at",
        F.expr("convert_timezone('UTC', localtimestamp()) AS loaded_at"),
        payload.alias("payload"),
    )


def _find_added_columns(lake_df: DataFrame, export: Export, rules: Rules) -> DataFrame:
    """Return source and target names of ``added`` columns per table with well-formed lake rows."""
    payload_keys_df = materialize(
        cells(lake_df, FOLDER_KEY, mark_rows=True).select(*FOLDER_KEY, "key").distinct()
    )
    target_name_count = F.count("*").over(
        Window.partitionBy(*TABLE_KEY, F.lower("target_name"))
    )
    return (
        with_folder_columns(plain(export.catalog.columns, rules))
        .withColumn("namesakes", target_name_count)
        .filter("namesakes = 1")
        .join(_get_tables_with_unique_folder(export), TABLE_KEY, "left_semi")
        .join(payload_keys_df.filter("key IS NULL"), FOLDER_KEY, "left_semi")
        .join(
            payload_keys_df.withColumnRenamed("key", "target_name"),
            [*FOLDER_KEY, "target_name"],
            "left_anti",
        )
        .groupBy(*TABLE_KEY, *FOLDER_KEY)
        .agg(collect_supported_columns("struct(column_name, target_name)", "added"))
    )
