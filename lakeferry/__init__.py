"""Migrate a relational database to a data lake with Spark, and verify that the copy is complete."""

from lakeferry.functions.filters import NameFilter
from lakeferry.functions.types import LOSSLESS_TYPES, SPARK_TYPES, STANDARD_TYPES
from lakeferry.jobs.bulk import BulkMigration
from lakeferry.jobs.migration import Migration, publish, replicate
from lakeferry.jobs.verification import reconcile, verify
from lakeferry.plans.settings import Rules, Selection
from lakeferry.runtime.fanout import TablesFailed
from lakeferry.runtime.scratch import scratch_scope
from lakeferry.session import build_session
from lakeferry.sinks.mount import Mount
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.export import Export

__all__ = [
    "LOSSLESS_TYPES",
    "SPARK_TYPES",
    "STANDARD_TYPES",
    "BulkMigration",
    "Export",
    "Migration",
    "Mount",
    "NameFilter",
    "Rules",
    "Selection",
    "TablesFailed",
    "Warehouse",
    "build_session",
    "publish",
    "reconcile",
    "replicate",
    "scratch_scope",
    "verify",
]
