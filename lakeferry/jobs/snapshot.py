"""Take a point-in-time snapshot of all tables in an export that is still being written."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.keys import TABLE_KEY
from lakeferry.operators.versions import get_latest_versions
from lakeferry.sinks.versioned import VersionedTable
from lakeferry.sources.export import Export

SNAPSHOT_SCHEMA = """
    table_schema string, table_name string, row_key bigint, modified_at timestamp_ntz,
    payload string"""


def snapshot_as_of(
    export: Export, target: VersionedTable, as_of: datetime | None = None
) -> DataFrame:
    """Overwrite ``target`` with each key's latest version at or before ``as_of``, for all tables.

    Copying tables sequentially reads each at a different time, which can leave orphaned child rows.
    This job lists the export's files once and writes all tables in a single commit. ``as_of``
    defaults to the latest change in those files, so every key is included.

    A snapshot at an earlier ``as_of`` (UTC) can't be exact: a key with only later versions may have
    been either inserted or updated since. Such keys are excluded and counted in ``unknown_count``.

    Returns each table's ``snapshot_at``, post-write ``row_count`` and counts of excluded rows:
    older versions and duplicates (``superseded_count``), and later changes (``deferred_count``).
    """
    source_df = export.table("source_rows")
    as_of = as_of or source_df.agg(F.max("modified_at")).first()[0]
    cutoff = F.lit(as_of and as_of.isoformat()).cast("timestamp_ntz")
    is_after_cutoff = (F.col("modified_at") > cutoff).eqNullSafe(True)
    target.overwrite(get_latest_versions(source_df.filter(~is_after_cutoff)))
    version_counts_df = source_df.groupBy("row_key", *TABLE_KEY).agg(
        F.count_if(~is_after_cutoff).alias("earlier"),
        F.count_if(is_after_cutoff).alias("later"),
    )
    source_counts_df = version_counts_df.groupBy(*TABLE_KEY).agg(
        F.expr("sum(earlier) AS versions"),
        F.expr("sum(later) AS deferred_count"),
        F.expr("count_if(earlier = 0) AS unknown_count"),
    )
    target_counts_df = (
        target.read().groupBy(*TABLE_KEY).agg(F.expr("count(*) AS row_count"))
    )
    return (
        export.catalog.tables.join(source_counts_df, TABLE_KEY, "left")
        .join(target_counts_df, TABLE_KEY, "left")
        .fillna(0)
        .select(
            *TABLE_KEY,
            cutoff.alias("snapshot_at"),
            "row_count",
            F.expr("versions - row_count AS superseded_count"),
            "deferred_count",
            "unknown_count",
        )
    )
