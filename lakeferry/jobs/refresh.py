"""Incrementally refresh published data without a full reload."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import quote
from lakeferry.operators.diff import compare_groups, compare_by_key
from lakeferry.plans.specs import TableSpec
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import materialize
from lakeferry.sinks.versioned import VersionedTable
from lakeferry.sinks.warehouse import Warehouse

# Maps a key's comparison result to the action that sync reports for it.
SYNC_ACTIONS = {
    "missing": "inserted",
    "extra": "deleted",
    "doubled": "collapsed",
    "changed": "updated",
    "equal": "unchanged",
}


def upsert_changes(
    target: VersionedTable,
    source_df: DataFrame,
    key_columns: Sequence[str],
    watermark_column: str,
) -> DataFrame:
    """Upsert source rows changed since the target's high watermark, and return the target rows.

    The watermark is inclusive, since an earlier load may have seen only some rows at that time.
    The filter is pushed down to the source scan. Deletes aren't detected; use :func:`sync` instead.
    Each returned row has an ``origin``: ``'updated'``, ``'inserted'`` or ``'kept'``.
    """
    before_df = target.read()
    watermark = before_df.agg(F.max(watermark_column).cast("string")).first()[0]
    if watermark is not None:
        watermark_type = source_df.schema[watermark_column].dataType
        source_df = source_df.filter(
            F.col(watermark_column) >= F.lit(watermark).cast(watermark_type)
        )
    changes_df = materialize(source_df)
    target.merge(changes_df.select(*key_columns), lambda _: changes_df)
    changes_lookup = Lookup(
        changes_df.select(*map(quote, key_columns), F.lit(True).alias("_taken")),
        key_columns,
    )
    matched_keys_df = changes_lookup.join(
        before_df.select(*key_columns), "left_semi"
    ).distinct()
    origins_df = changes_lookup.facts.join(
        matched_keys_df.selectExpr("*", "true AS _known"), list(key_columns), "left"
    )
    origin_expr = "CASE WHEN _known THEN 'updated' WHEN _taken THEN 'inserted' ELSE 'kept' END AS origin"
    after_df = Lookup(origins_df, key_columns).join(target.read(), "left")
    return after_df.select(*map(quote, before_df.columns), F.expr(origin_expr))


def sync(
    target: VersionedTable, source_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Apply inserts, updates and deletes so that the target matches the source.

    Returns each key's ``action``, ``rows_before`` and ``rows_after`` (read back after the merge).
    """
    diff_df = materialize(compare_by_key(source_df, target.read(), key_columns))
    changed_keys_df = diff_df.filter("verdict <> 'equal'").select(*key_columns)
    target.merge(
        changed_keys_df,
        lambda _: source_df.join(changed_keys_df, list(key_columns), "left_semi"),
    )
    counts_after_df = target.read().groupBy(*key_columns).count()
    when_clauses = " ".join(
        f"WHEN '{status}' THEN '{action}'" for status, action in SYNC_ACTIONS.items()
    )
    return diff_df.join(counts_after_df, list(key_columns), "left").selectExpr(
        *map(quote, key_columns),
        f"CASE verdict {when_clauses} END AS action",
        "copy_count AS rows_before",
        "coalesce(count, 0) AS rows_after",
    )


def repair_partitions(
    warehouse: Warehouse, table: TableSpec, source_df: DataFrame
) -> DataFrame:
    """Overwrite, add or drop only the partitions of a table that differ from the source.

    Returns each partition's ``source_count``, ``count_before``, ``action`` and ``count_after``.
    """
    partition_columns = [quote(name) for name in table.partition_by]
    # Join on a struct for null-safe equality; plain join keys never match on null.
    partition_key = F.struct(*partition_columns).alias("_partition")
    actions_df = materialize(
        compare_groups(
            source_df, warehouse.read(*table.key), [partition_key]
        ).selectExpr(
            "_partition",
            "source_count",
            "copy_count AS count_before",
            """CASE WHEN copy_count = 0 THEN 'added' WHEN source_count = 0 THEN 'removed'
                    WHEN is_equal THEN 'kept' ELSE 'rewritten' END AS action""",
        )
    )
    stale_lookup = Lookup(
        actions_df.filter("action IN ('added', 'rewritten')"), ["_partition"]
    )
    replacement_df = stale_lookup.join(
        source_df.select("*", partition_key), "left_semi"
    ).drop("_partition")
    warehouse.overwrite_partitions(table, replacement_df)
    warehouse.drop_partitions(
        table, actions_df.filter("action = 'removed'").select("_partition.*")
    )
    counts_after_df = warehouse.read(*table.key).groupBy(*partition_columns).count()
    return actions_df.join(
        counts_after_df.select(partition_key, "count"), "_partition", "left"
    ).selectExpr(
        "_partition.*",
        "source_count",
        "count_before",
        "action",
        "coalesce(count, 0) AS count_after",
    )
