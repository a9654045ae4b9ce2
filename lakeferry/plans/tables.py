"""Determine which tables can be copied and define their target schemas."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import quoted
from lakeferry.functions.types import definition
from lakeferry.functions.values import COLUMN_CHECK_EXPR
from lakeferry.keys import TABLE_KEY
from lakeferry.plans import discovery
from lakeferry.plans.columns import (
    COLUMN_ORDER,
    describe_columns,
    plain,
    collect_supported_columns,
)
from lakeferry.plans.partitioning import with_partitioning
from lakeferry.plans.settings import SELECT_ALL, DEFAULT_RULES, Rules, Selection
from lakeferry.plans.specs import SPEC_FIELDS, TableSpec
from lakeferry.runtime.scratch import materialize
from lakeferry.sources.catalog import Catalog

logger = logging.getLogger(__name__)

_STATUS_LABELS = {
    "copied": "to copy",
    "blocked": "blocked",
    "empty": "skipped as empty",
}

SHARES_FOLDER_EXPR = (
    "count(*) OVER (PARTITION BY table_schema, lower(table_name)) > 1 AS shares_folder"
)
_NAME_COLLISION_EXPR = "size(array_distinct(transform(columns.target_name, name -> lower(name)))) < size(columns)"


@dataclass(frozen=True)
class Plan:
    """A migration plan with one row per selected table, materialized for consistency across steps.

    ``status`` is ``'empty'``, ``'blocked'`` or ``'copied'``; ``obstacle`` is the reason a table is
    blocked. ``columns``, ``checks``, ``partition_by`` and ``table_no`` describe the target table.
    """

    tables: DataFrame
    selection: Selection = SELECT_ALL
    rules: Rules = DEFAULT_RULES

    def to_copy(self) -> DataFrame:
        """Return the plan rows for the tables to copy."""
        return self.tables.filter("status = 'copied'")

    def specs(self) -> Iterator[TableSpec]:
        """Iterate over the specs of the tables to copy, fetching one plan partition at a time."""
        return map(TableSpec.planned, self.to_copy().toLocalIterator())

    def narrowed(self, tables: DataFrame) -> Plan:
        """Return a copy of this plan restricted to ``tables``, a subset of its rows."""
        return replace(self, tables=tables)

    def log(self) -> None:
        """Log schema and table counts, then table names grouped by schema and status."""
        if not logger.isEnabledFor(logging.INFO):
            return
        count_exprs = (
            "count(DISTINCT table_schema)",
            "count(*)",
            "count_if(status = 'empty')",
        )
        counts = self.tables.selectExpr(*count_exprs).first()
        logger.info("Found %d schemas and %d tables, %d empty", *counts)
        log_columns = ["table_schema", "status", "table_name"]
        sorted_rows = (
            self.tables.select(*log_columns).orderBy(*log_columns).toLocalIterator()
        )
        for (schema, status), group in groupby(sorted_rows, lambda row: row[:2]):
            names = [row.table_name for row in group]
            logger.info(
                "%s: %d %s: %s",
                schema,
                len(names),
                _STATUS_LABELS[status],
                ", ".join(names),
            )


def plan_tables(
    catalog: Catalog,
    selection: Selection = SELECT_ALL,
    rules: Rules = DEFAULT_RULES,
    partition_specs: DataFrame | None = None,
) -> Plan:
    """Plan the migration of the selected tables.

    A table is blocked if copying it would silently lose data: it has no remaining columns, an
    unmapped column type, a target name collision, or the same target folder as another table. This
    applies even if the other table is not selected, since a later run could overwrite this one.
    """
    column_expr = f"struct(struct({', '.join(SPEC_FIELDS)}) AS spec, {COLUMN_CHECK_EXPR} AS checked_by)"
    table_columns = (
        describe_columns(selection.of_columns(catalog.columns), rules)
        .groupBy(*TABLE_KEY)
        .agg(
            collect_supported_columns(column_expr, "kept"),
            F.expr("bool_or(target_type IS NULL) AS has_opaque"),
        )
        .selectExpr(
            *TABLE_KEY,
            "kept.spec AS columns",
            "kept.checked_by AS checks",
            "has_opaque",
        )
    )
    catalog_tables = selection.of_schemas(catalog.tables).selectExpr(
        "*", SHARES_FOLDER_EXPR
    )
    selected = discovery.with_skip_flag(
        discovery.select_tables(catalog_tables, selection, rules), catalog, rules
    )
    validated = selected.join(table_columns, TABLE_KEY, "left").selectExpr(
        *TABLE_KEY,
        "columns",
        "checks",
        "is_skipped",
        f"""CASE WHEN is_skipped THEN NULL
                 WHEN has_opaque AND NOT {rules.drop_opaque} THEN 'opaque_column'
                 WHEN columns IS NULL OR size(columns) = 0 THEN 'no_columns'
                 WHEN {_NAME_COLLISION_EXPR} THEN 'name_collision'
                 WHEN shares_folder THEN 'shared_folder' END AS obstacle""",
    )
    plan_df = with_partitioning(validated, partition_specs).selectExpr(
        "* EXCEPT (is_skipped)",
        """CASE WHEN is_skipped THEN 'empty'
                WHEN obstacle IS NULL THEN 'copied'
                ELSE 'blocked' END AS status""",
        "monotonically_increasing_id() AS table_no",
    )
    return Plan(materialize(plan_df), selection, rules)


def assess_readiness(catalog: Catalog, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Report each table's migration blockers and whether it ``is_ready`` as is (a dry run)."""
    name_stats = (
        describe_columns(catalog.columns, rules)
        .groupBy(*TABLE_KEY, F.lower("target_name"))
        .agg(
            F.expr("count(*) AS namesakes"),
            F.expr("count_if(target_type IS NULL) AS opaque"),
            F.expr(
                r"count_if(target_name NOT RLIKE r'\A[A-Za-z_][A-Za-z0-9_]*\z') AS quoted"
            ),
        )
    )
    table_stats = name_stats.groupBy(*TABLE_KEY).agg(
        F.expr("sum(namesakes) AS column_count"),
        F.expr("sum(opaque) AS opaque_columns"),
        F.expr("sum(if(namesakes > 1, namesakes, 0)) AS colliding_columns"),
        F.expr("sum(quoted) AS quoted_columns"),
    )
    safe_name_check = r"RLIKE r'\A[A-Za-z0-9_]+\z'"
    catalog_tables = catalog.tables.selectExpr(
        *TABLE_KEY,
        f"NOT (table_schema {safe_name_check} AND table_name {safe_name_check}) AS unsafe_name",
        SHARES_FOLDER_EXPR,
    )
    return (
        catalog_tables.join(table_stats, TABLE_KEY, "left")
        .fillna(0)
        .selectExpr(
            *table_stats.columns,
            "unsafe_name",
            "shares_folder",
            """column_count > 0 AND opaque_columns = 0 AND colliding_columns = 0
               AND NOT unsafe_name AND NOT shares_folder AS is_ready""",
        )
    )


def build_create_statements(
    catalog: Catalog,
    partition_specs: DataFrame | None = None,
    file_format: str = "delta",
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build each table's DDL ``statement`` from its supported columns; null if names collide."""
    column_ddl = F.concat_ws(" ", quoted("target_name"), definition()).alias("clause")
    sorted_columns = F.sort_array(
        F.collect_list(F.struct(*COLUMN_ORDER, "target_name", column_ddl))
    )
    table_columns = (
        plain(catalog.columns, rules)
        .groupBy(*TABLE_KEY)
        .agg(sorted_columns.alias("columns"))
    )
    tables = with_partitioning(
        table_columns.join(catalog.tables, TABLE_KEY, "left_semi"), partition_specs
    )
    partition_names = F.array_join(F.transform("partition_by", quoted), ", ")
    statement = F.format_string(
        "create table if not exists %s.%s (%s) using %s%s",
        quoted("table_schema"),
        quoted("table_name"),
        F.array_join("columns.clause", ", "),
        F.lit(file_format),
        F.when(F.size("partition_by") == 0, "").otherwise(
            F.format_string(" partitioned by (%s)", partition_names)
        ),
    )
    return tables.select(
        *TABLE_KEY, F.when(~F.expr(_NAME_COLLISION_EXPR), statement).alias("statement")
    )
