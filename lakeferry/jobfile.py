"""Load migration settings from a TOML job file. See the README for a complete example."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.filters import NameFilter
from lakeferry.functions.types import LOSSLESS_TYPES, SPARK_TYPES, STANDARD_TYPES
from lakeferry.jobs.bulk import BulkMigration
from lakeferry.jobs.migration import Migration
from lakeferry.plans.settings import Rules, Selection
from lakeferry.runtime.fanout import to_dataframe
from lakeferry.sinks.formats import DEFAULT_FORMAT
from lakeferry.sinks.warehouse import Warehouse
from lakeferry.sources.base import Source
from lakeferry.sources.export import SCHEMAS, Export
from lakeferry.sources.jdbc import Connection, JdbcDatabase
from lakeferry.sources.typed import FileTables

Section = Mapping[str, Any]

TYPE_MAPS = {
    "standard": STANDARD_TYPES,
    "lossless": LOSSLESS_TYPES,
    "spark": SPARK_TYPES,
}


class JobFileError(ValueError):
    """Raised when a job file has a missing, unknown or invalid setting."""


def load_migration(spark: SparkSession, path: str | Path) -> Migration:
    """Build a migration from a job file. Unknown settings raise an error."""
    config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
    optional = "format bulk select rules partitions"
    _validate_section_keys(
        config, "the job", "source mount warehouse quarantine", optional
    )
    if config.get("bulk") and "export" not in config["source"]:
        raise JobFileError("bulk needs an export as its source")
    file_format = config.get("format", DEFAULT_FORMAT)
    migration_cls = BulkMigration if config.get("bulk") else Migration
    return migration_cls(
        _source(spark, config["source"]),
        config["mount"],
        selection=_parse_selection(config.get("select", {})),
        rules=_parse_rules(config.get("rules", {})),
        file_format=file_format,
        partition_specs=_parse_partition_specs(spark, config.get("partitions", {})),
        warehouse=Warehouse(spark, config["warehouse"], file_format),
        quarantine_root=config["quarantine"],
    )


def _source(spark: SparkSession, section: Section) -> Source:
    if "export" in section:
        _validate_section_keys(section, "[source]", "export")
        return Export(spark, section["export"])
    if "tables" in section:
        _validate_section_keys(section, "[source]", "tables", "format")
        return FileTables(spark, section["tables"], section.get("format", "parquet"))
    connection_keys = "host port database user password_variable"
    tuning_keys = "rows_per_range max_ranges split_by"
    _validate_section_keys(
        section, "[source]", connection_keys, f"options {tuning_keys}"
    )
    settings = dict(section)
    tuning_options = {
        name: settings.pop(name) for name in tuning_keys.split() if name in settings
    }
    env_var = settings.pop("password_variable")
    if env_var not in os.environ:
        raise JobFileError(f"the environment variable {env_var} must hold the password")
    return JdbcDatabase(
        spark, Connection(password=os.environ[env_var], **settings), **tuning_options
    )


def _parse_selection(section: Section) -> Selection:
    _validate_section_keys(section, "[select]", optional="schemas tables types")
    filters = {}
    for key, conditions in section.items():
        if not isinstance(conditions, Mapping) or len(conditions) != 1:
            raise JobFileError(
                f'{key} takes one condition, such as {{ in = ["a", "b"] }}'
            )
        [(condition, names)] = conditions.items()
        filters[key] = NameFilter(condition, names)
    return Selection(**filters)


def _parse_rules(section: Section) -> Rules:
    _validate_section_keys(
        section,
        "[rules]",
        optional="types replacements skip_empty drop_opaque include_views",
    )
    settings = dict(section)
    type_map_name = settings.pop("types", "standard")
    if type_map_name not in TYPE_MAPS:
        raise JobFileError(
            f"unknown types {type_map_name!r}; use one of {list(TYPE_MAPS)}"
        )
    return Rules(type_map=TYPE_MAPS[type_map_name], **settings)


def _parse_partition_specs(spark: SparkSession, section: Section) -> DataFrame:
    rows = [
        (schema, *spec) for schema, tables in section.items() for spec in tables.items()
    ]
    return to_dataframe(spark, rows, SCHEMAS["partition_specs"])


def _validate_section_keys(
    section: Section, name: str, required: str = "", optional: str = ""
) -> None:
    if missing := [key for key in required.split() if not section.get(key)]:
        raise JobFileError(f"{name} lacks {', '.join(missing)}")
    if unknown := sorted(section.keys() - {*required.split(), *optional.split()}):
        raise JobFileError(f"{name} has the unknown settings {', '.join(unknown)}")
