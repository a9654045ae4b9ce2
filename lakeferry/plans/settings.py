"""Migration settings: source selection filters and conversion rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from lakeferry.functions.filters import NameFilter
from lakeferry.functions.types import STANDARD_TYPES, TypeMap


@dataclass(frozen=True)
class Selection:
    """Filters on schema names, table names and column types. Selects everything by default."""

    schemas: NameFilter = NameFilter()
    tables: NameFilter = NameFilter()
    types: NameFilter = NameFilter()

    def of_schemas(self, df: DataFrame) -> DataFrame:
        """Filter rows by ``table_schema``."""
        return df.filter(self.schemas.on("table_schema")) if self.schemas.names else df

    def of_tables(self, df: DataFrame) -> DataFrame:
        """Filter rows by ``table_schema`` and ``table_name``."""
        df = self.of_schemas(df)
        if not self.tables.names:
            return df
        return df.filter(self.tables.on("table_name", within="table_schema"))

    def of_columns(self, columns: DataFrame) -> DataFrame:
        """Filter catalog columns by ``table_schema``, ``table_name`` and ``data_type``."""
        columns = self.of_tables(columns)
        return (
            columns.filter(self.types.on("data_type")) if self.types.names else columns
        )


@dataclass(frozen=True)
class Rules:
    """Rules for converting the selected source tables to target tables.

    Attributes:
        type_map: Mapping from source types to Spark types.
        replacements: Ordered replacements for column names; defaults to accent removal if empty.
        skip_empty: Skip tables that are empty according to the source statistics.
        drop_opaque: Drop columns with unmapped types instead of blocking their table.
        include_views: Treat views like tables.
    """

    type_map: TypeMap = field(default_factory=lambda: STANDARD_TYPES)
    replacements: Mapping[str, str] = field(default_factory=dict)
    skip_empty: bool = True
    drop_opaque: bool = False
    include_views: bool = True


SELECT_ALL = Selection()
DEFAULT_RULES = Rules()
