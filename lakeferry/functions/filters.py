"""User-supplied name filters for selecting schemas, tables and types."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, ge, gt, le, lt, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

Name = str | tuple[str, str]

_COMPARISON_OPERATORS = {"<": lt, "<=": le, ">": gt, ">=": ge}
_NEGATED_CONDITIONS = ("not in", "<>", "!=", "not like")
_SINGLE_NAME_CONDITIONS = ("=", "<>", "!=", *_COMPARISON_OPERATORS)
CONDITIONS = ("in", "not in", "like", "not like", *_SINGLE_NAME_CONDITIONS)


@dataclass(frozen=True)
class NameFilter:
    """A filter condition on one name or a list of names. An empty list matches everything.

    Names are compared exactly and ordered by code point. In a ``like`` pattern, ``%`` matches any
    sequence of characters, ``_`` matches exactly one, and there is no escape character. A table
    filter may include ``(schema, table)`` pairs, which apply only within that exact schema.
    """

    condition: str = "in"
    names: str | Sequence[Name] = ()

    def __post_init__(self) -> None:
        condition = " ".join(self.condition.lower().split())
        names = (self.names,) if isinstance(self.names, str) else tuple(self.names)
        if condition not in CONDITIONS:
            raise ValueError(
                f"unknown condition {self.condition!r}; use one of {CONDITIONS}"
            )
        if condition in _SINGLE_NAME_CONDITIONS and len(names) > 1:
            raise ValueError(
                f"condition {condition!r} takes one name, not {len(names)}"
            )
        object.__setattr__(self, "condition", condition)
        object.__setattr__(self, "names", names)

    def on(self, column: str, within: str | None = None) -> Column:
        """Build the predicate on ``column``. A pair's schema is matched against ``within``."""
        if not self.names:
            return F.lit(True)
        names_by_schema: dict[str | None, list[str]] = {}
        for entry in self.names:
            schema, name = (None, entry) if isinstance(entry, str) else entry
            if schema is not None and within is None:
                raise ValueError(
                    f"{column} can't be filtered by pairs such as {entry!r}"
                )
            names_by_schema.setdefault(schema, []).append(name)
        predicates = []
        for schema, names in names_by_schema.items():
            schema_predicates = [] if schema is None else [F.col(within) == schema]
            predicates.append(
                reduce(and_, [*schema_predicates, self._matches(column, names)])
            )
        matches = reduce(or_, predicates)
        return ~matches if self.condition in _NEGATED_CONDITIONS else matches

    def _matches(self, column: str, names: list[str]) -> Column:
        if self.condition.endswith("like"):
            return reduce(
                or_, [F.col(column).like(name.replace("\\", "\\\\")) for name in names]
            )
        if self.condition in _COMPARISON_OPERATORS:
            return _COMPARISON_OPERATORS[self.condition](F.col(column), names[0])
        return F.col(column).isin(names)
