"""Validate foreign keys against the data, since neither an export nor a lake enforces them.

Each payload is decoded once to extract both its parent (referenced) and child (referring) key
values. Both are aggregated by value before they are matched, so a heavily skewed key is already
reduced to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.names import target_name
from lakeferry.functions.payloads import decode_payload
from lakeferry.keys import TABLE_KEY
from lakeferry.operators.sides import (
    LOCATION_COLUMNS,
    explode_table_locations,
    union_source_and_lake,
)
from lakeferry.operators.validation import decode_and_validate
from lakeferry.plans.columns import describe_columns, build_table_checks
from lakeferry.plans.settings import DEFAULT_RULES, Rules
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import materialize
from lakeferry.sources.catalog import Catalog

# The list size is bounded by the source database's limits on columns and foreign keys per table.
_KEY_ROLES_EXPR = "collect_list(struct(key, target_no, link_no)) AS roles"

# A row's key value for each role. A composite key is a JSON array, or null if any part is null.
_KEY_VALUES_EXPR = """transform(roles.key, names -> CASE
    WHEN size(names) = 1 THEN fields[names[0]]
    WHEN forall(names, name -> fields[name] IS NOT NULL)
    THEN to_json(transform(names, name -> fields[name])) END)"""


def count_foreign_key_violations(
    catalog: Catalog,
    source_df: DataFrame,
    lake_df: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the checked and orphaned values of each foreign key in the source and the lake."""
    constraints = _index_constraints(catalog)
    target_key = F.transform("key", lambda name: target_name(name, rules.replacements))
    key_roles = (
        explode_table_locations(_build_key_roles(constraints))
        .withColumn(
            "key", F.when(F.col("in_source"), F.col("key")).otherwise(target_key)
        )
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.expr(_KEY_ROLES_EXPR))
    )
    df = Lookup(key_roles, LOCATION_COLUMNS).join(
        union_source_and_lake(source_df, lake_df, "payload")
    )
    value_window = Window.partitionBy("value", "target_no", "in_source")
    metrics = (
        _count_key_values(
            df.withColumn("texts", decode_payload(_KEY_VALUES_EXPR)), "in_source"
        )
        .withColumn("is_offered", F.expr("bool_or(link_no IS NULL)").over(value_window))
        .groupBy("link_no")
        .agg(
            F.expr("sum(if(in_source, times, 0)) AS source_checked"),
            F.expr("sum(if(in_source AND NOT is_offered, times, 0)) AS source_orphans"),
            F.expr("sum(if(in_source, 0, times)) AS lake_checked"),
            F.expr("sum(if(in_source OR is_offered, 0, times)) AS lake_orphans"),
        )
    )
    return _join_constraint_metrics(constraints, metrics)


def count_rows_orphaned_by_rejects(
    catalog: Catalog, source_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each foreign key, count the valid rows orphaned because their parents are rejected.

    ``accepted_count`` counts accepted rows with a non-null foreign key. ``orphaned_count`` counts
    those whose parent exists only among rejected rows. ``parents_to_mend`` is the number of source
    rows that must be fixed to resolve all of these orphans.
    """
    constraints = _index_constraints(catalog)
    key_roles = (
        _build_key_roles(constraints).groupBy(*TABLE_KEY).agg(F.expr(_KEY_ROLES_EXPR))
    )
    lookup = Lookup(
        key_roles.join(
            build_table_checks(describe_columns(catalog.columns, rules)), TABLE_KEY
        ),
        TABLE_KEY,
    )
    result_fields = (
        f"{_KEY_VALUES_EXPR} AS texts, array_max(verdicts) IS NULL AS is_accepted"
    )
    df = lookup.join(source_df).select(
        "roles", decode_and_validate(f"struct({result_fields})").alias("found")
    )
    value_window = Window.partitionBy("value", "target_no")
    parent_accepted = F.expr("bool_or(if(link_no IS NULL, is_accepted, NULL))").over(
        value_window
    )
    metrics = (
        _count_key_values(df.select("roles", "found.*"), "is_accepted")
        .withColumn("parent_survives", parent_accepted)
        .filter("is_accepted")
        .groupBy("link_no")
        .agg(
            F.expr("sum(times) AS accepted_count"),
            F.expr("sum(if(NOT parent_survives, times, 0)) AS orphaned_count"),
            F.expr("count_if(NOT parent_survives) AS parents_to_mend"),
        )
    )
    return _join_constraint_metrics(constraints, metrics)


def _index_constraints(catalog: Catalog) -> DataFrame:
    """Return foreign keys with their ``referring`` and ``referenced`` table and column names.

    Constraints referencing the same key share a ``target_no``; duplicates share a ``link_no``.
    """
    pairs_expr = "sort_array(collect_list(struct(referenced_column, referring_column)))"
    indexed_df = foreign_keys = catalog.foreign_keys.groupBy(
        "constraint_id", "referring_object_id", "referenced_object_id"
    ).agg(
        *[
            F.expr(f"{pairs_expr}.{side}_column AS {side}_column")
            for side in ("referring", "referenced")
        ]
    )
    target_cols = ["referenced_object_id", "referenced_column"]
    link_cols = ["referring_object_id", "referring_column", *target_cols]
    id_groups = {"target_no": target_cols, "link_no": link_cols}
    sides = ("referring", "referenced")
    for id_col, group_cols in id_groups.items():
        indexed_df = indexed_df.join(
            foreign_keys.groupBy(*group_cols).agg(F.min("constraint_id").alias(id_col)),
            group_cols,
        )
    for side in sides:
        tables = catalog.named_objects.selectExpr(
            f"object_id AS {side}_object_id", *TABLE_KEY
        )
        indexed_df = indexed_df.join(tables, f"{side}_object_id").selectExpr(
            "* EXCEPT (table_schema, table_name)",
            f"struct(table_schema, table_name, {side}_column AS key) AS {side}",
        )
    return materialize(indexed_df.select("constraint_id", *id_groups, *sides))


def _build_key_roles(constraints: DataFrame) -> DataFrame:
    """Return the distinct child and parent keys. ``link_no`` is null for parent keys."""
    child_keys = constraints.selectExpr("referring.*", "target_no", "link_no")
    parent_keys = constraints.selectExpr("referenced.*", "target_no", "NULL AS link_no")
    return child_keys.unionByName(parent_keys).distinct()


def _count_key_values(df: DataFrame, flag_col: str) -> DataFrame:
    """Count each non-null key value by role and ``flag_col``. Requires ``roles`` and ``texts``."""
    return (
        df.selectExpr(flag_col, "texts", "posexplode(roles) AS (place, role)")
        .selectExpr(flag_col, "role.target_no", "role.link_no", "texts[place] AS value")
        .filter("value IS NOT NULL")
        .groupBy("value", "target_no", "link_no", flag_col)
        .agg(F.expr("count(*) AS times"))
    )


def _join_constraint_metrics(constraints: DataFrame, metrics: DataFrame) -> DataFrame:
    joined_df = constraints.select("constraint_id", "link_no").join(
        metrics, "link_no", "left"
    )
    return joined_df.drop("link_no").fillna(0)
