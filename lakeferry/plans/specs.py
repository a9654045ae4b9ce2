"""Target table and column specs, used by steps that process one table at a time."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lakeferry.functions.names import quote, sql_string_literal
from lakeferry.functions.values import cast_to_target_type


class NameCollisionError(ValueError):
    """Raised when two columns in a table map to the same target name."""


@dataclass(frozen=True)
class ColumnSpec:
    """Mapping from a source column to its target name and type."""

    ordinal_position: int
    column_name: str
    target_name: str
    target_type: str
    is_required: bool = False


SPEC_FIELDS = [field.name for field in fields(ColumnSpec)]


@dataclass(frozen=True)
class TableSpec:
    """A table identified by its source schema and name. ``number`` is its ID within the plan."""

    schema: str
    name: str
    columns: tuple[ColumnSpec, ...]
    partition_by: tuple[str, ...] = ()
    number: int = 0

    def __post_init__(self) -> None:
        renames = [(column.column_name, column.target_name) for column in self.columns]
        check_name_collisions(str(self), renames)

    def __str__(self) -> str:
        return f"{self.schema}.{self.name}"

    @property
    def dtypes(self) -> dict[str, str]:
        """Target column names mapped to their types, in source order."""
        return {column.target_name: column.target_type for column in self.columns}

    @property
    def key(self) -> tuple[str, str]:
        """The table's schema and name."""
        return self.schema, self.name

    @classmethod
    def planned(cls, row: Row) -> TableSpec:
        """Build a spec from a plan row."""
        columns = tuple(ColumnSpec(**column.asDict()) for column in row.columns)
        return cls(
            row.table_schema,
            row.table_name,
            columns,
            tuple(row.partition_by),
            row.table_no,
        )

    @classmethod
    def like(
        cls, df: DataFrame, schema: str, name: str, partition_by: Sequence[str] = ()
    ) -> TableSpec:
        """Build a spec with the same column names and types as ``df``."""
        columns = tuple(
            ColumnSpec(position, column, column, spark_type)
            for position, (column, spark_type) in enumerate(df.dtypes, start=1)
        )
        return cls(schema, name, columns, tuple(partition_by))

    def typed_columns(self, unless_in: str | None = None) -> list[Column]:
        """Cast the validated values in ``texts``, which are in column order, to target columns.

        ``unless_in`` is an array of a row's invalid source column names; those are set to null.
        """
        cast_columns = []
        for index, spec in enumerate(self.columns):
            value_expr = f"texts[{index}]"
            if unless_in:
                is_invalid = f"array_contains({unless_in}, {sql_string_literal(spec.column_name)})"
                value_expr = f"if({is_invalid}, NULL, {value_expr})"
            cast_columns.append(
                cast_to_target_type(F.expr(value_expr), spec.target_type).alias(
                    spec.target_name
                )
            )
        return cast_columns

    def in_order(self, df: DataFrame) -> DataFrame:
        """Select the target columns in source order, since storage puts partition columns last."""
        return df.select(*map(quote, self.dtypes))


def check_name_collisions(table: str, renames: Iterable[tuple[str, str]]) -> None:
    """Raise if two ``(source name, target name)`` pairs share a target name, ignoring case."""
    sources_by_target: dict[str, list[str]] = {}
    for source, target in renames:
        sources_by_target.setdefault(target.lower(), []).append(source)
    collisions = [
        f"{names} all become {name!r}"
        for name, names in sources_by_target.items()
        if len(names) > 1
    ]
    if collisions:
        raise NameCollisionError(f"columns of {table} collide: {'; '.join(collisions)}")
