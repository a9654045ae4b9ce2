"""Protocols for migration sources and for the destinations that are validated against them."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from lakeferry.plans.specs import TableSpec
from lakeferry.plans.tables import Plan
from lakeferry.sinks.quarantine import Quarantine
from lakeferry.sources.catalog import Catalog

TableReader = Callable[[TableSpec], DataFrame]
"""A callable that returns a planned table's valid rows with their target column names and types."""


class Source(Protocol):
    """A database to migrate."""

    spark: SparkSession
    catalog: Catalog

    def extract(
        self, plan: Plan, quarantine: Quarantine
    ) -> AbstractContextManager[TableReader]:
        """Open the planned tables for reading, sending invalid rows to ``quarantine``."""

    def note_loaded(self, table: TableSpec) -> None:
        """Record that all of a table's extracted rows were written by the tasks that read them."""

    def with_source_count(self, tables_df: DataFrame) -> DataFrame:
        """Add ``source_count``, the actual row count of each table."""

    def only(self, tables_df: DataFrame) -> Source:
        """Return a source scoped to a few tables, so read cost depends only on their rows."""


class Destination(Protocol):
    """A location that tables were published to."""

    def with_destination_count(self, tables_df: DataFrame) -> DataFrame:
        """Add ``destination_count``: the published row count, or null if there is no directory."""

    def only(self, tables_df: DataFrame) -> Destination:
        """Return a destination scoped to a few tables, so read cost depends only on their rows."""
