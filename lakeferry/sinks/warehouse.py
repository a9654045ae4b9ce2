"""Manage schemas and typed tables in the Spark catalog, addressed by their source names."""

from __future__ import annotations

import hashlib
import logging
import re
import threading
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import chain, islice

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.names import encode_folder_name, quote, sql_string_literal
from lakeferry.plans.specs import TableSpec
from lakeferry.runtime import files
from lakeferry.runtime.scratch import register_cleanup, new_scratch_path
from lakeferry.sinks import exact
from lakeferry.sinks.formats import DEFAULT_FORMAT, cluster_for_write, resolve_format

logger = logging.getLogger(__name__)

PARTITIONS_PER_STATEMENT = 200


class Warehouse:
    """Managed tables stored under ``root``. Catalog schema names are prefixed with ``prefix``.

    Unlike source names, catalog names are always case-insensitive and limited to ASCII letters,
    digits and underscores. A name that is invalid, or that collides with another schema, gets a
    hash suffix. Each schema records its location, so a warehouse only touches schemas that it owns.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = DEFAULT_FORMAT,
        prefix: str = "",
    ):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.format = resolve_format(spark, file_format)
        self._prefix = prefix
        self._known_schemas: dict[str, str] = {}
        self._schema_lock = threading.RLock()

    @classmethod
    def private(
        cls, spark: SparkSession, file_format: str = DEFAULT_FORMAT
    ) -> Warehouse:
        """Create a warehouse in scratch storage, with a unique prefix to avoid name collisions.

        Its schemas are dropped from the catalog when the enclosing ``scratch_scope`` exits.
        """
        root = new_scratch_path(spark, "warehouse")
        warehouse = cls(
            spark, root, file_format, prefix=f"lakeferry_{_hash_suffix(root)}_"
        )
        register_cleanup(spark, warehouse._drop_own_schemas)
        return warehouse

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession, file_format: str) -> Iterator[Warehouse]:
        """Yield a private warehouse and drop its schemas on exit."""
        warehouse = cls.private(spark, file_format)
        try:
            yield warehouse
        finally:
            warehouse._drop_own_schemas()

    def create_schema(self, schema: str) -> None:
        """Create a schema if it doesn't exist."""
        with self._schema_lock:
            if self._find_schema(schema):
                return
            base_name, suffixed_name = self._schema_names(schema)
            name = (
                suffixed_name
                if self.spark.catalog.databaseExists(quote(base_name))
                else base_name
            )
            location = sql_string_literal(self._schema_folder(schema))
            self.spark.sql(
                f"CREATE SCHEMA {quote(name)} COMMENT {location} LOCATION {location}"
            )
            self._known_schemas[schema] = name

    def create_table(self, table: TableSpec) -> None:
        """Create a table and its schema if they don't exist.

        Without a metastore, the catalog loses its tables when the session ends. If such a table
        left a directory behind, it is reused as the table location.
        """
        self.create_schema(table.schema)
        partition_columns = exact.get_stored_partition_columns(
            table.dtypes, table.partition_by
        )
        # Spark doesn't enforce NOT NULL on partition values, but would still assume that it holds.
        required_columns = {
            column.target_name for column in table.columns if column.is_required
        } - set(partition_columns)
        stored_dtypes = table.dtypes | {
            name: "string" for name in partition_columns if name not in table.dtypes
        }
        columns_ddl = ", ".join(
            f"{quote(name)} {dtype}{' NOT NULL' * (name in required_columns)}"
            for name, dtype in stored_dtypes.items()
        )
        clauses = [
            f"USING {self.format.name}",
            f"COMMENT {sql_string_literal(table.name)}",
        ]
        # The catalog parses partition values in the session time zone, regardless of table options.
        options = {
            name: value
            for name, value in self.format.options.items()
            if name != "timeZone"
        }
        properties = self.format.table_properties(
            [column.target_name for column in table.columns]
        )
        for keyword, settings in (("OPTIONS", options), ("TBLPROPERTIES", properties)):
            if settings:
                settings_sql = ", ".join(
                    f"'{name}' = {sql_string_literal(settings[name])}"
                    for name in settings
                )
                clauses.append(f"{keyword} ({settings_sql})")
        if table.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quote, partition_columns))})"
            )
        location = self._table_folder(table)
        if files.exists(self.spark, location):
            clauses.append(f"LOCATION {sql_string_literal(location)}")
        name = self.identifier(*table.key)
        self._run(
            f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) {' '.join(clauses)}"
        )

    def overwrite(self, table: TableSpec, df: DataFrame) -> None:
        """Overwrite the entire table. Columns are matched by name, never by position."""
        self._insert(table, df, "static")

    def overwrite_partitions(self, table: TableSpec, df: DataFrame) -> None:
        """Overwrite or add the partitions present in ``df``, leaving all others untouched."""
        self._insert(table, df, "dynamic")

    def load(self, table: TableSpec, df: DataFrame) -> None:
        """Create a table if it doesn't exist and overwrite it with ``df``."""
        self.create_table(table)
        self.overwrite(table, df)

    def drop_partitions(self, table: TableSpec, partitions_df: DataFrame) -> None:
        """Drop the partitions listed in ``partitions_df``. Partition values may be null."""
        name = self.identifier(*table.key)
        columns = list(
            map(
                quote,
                exact.get_stored_partition_columns(table.dtypes, table.partition_by),
            )
        )
        stored_df = exact.to_stored(
            partitions_df, table.partition_by, self.format
        ).select(*columns)
        partition_iter = stored_df.toLocalIterator()
        while batch := list(islice(partition_iter, PARTITIONS_PER_STATEMENT)):
            if self.format.name == "delta":
                clauses = [" AND ".join(f"{column} <=> ?" for column in columns)] * len(
                    batch
                )
                statement = f"DELETE FROM {name} WHERE {' OR '.join(clauses)}"
            else:
                partition_spec = ", ".join(f"{column} = ?" for column in columns)
                clauses = [f"PARTITION ({partition_spec})"] * len(batch)
                statement = f"ALTER TABLE {name} DROP IF EXISTS {', '.join(clauses)}"
            self._run(statement, list(chain.from_iterable(batch)))

    def has_table(self, schema: str, table: str) -> bool:
        """Return whether a table exists."""
        if not self._find_schema(schema):
            return False
        return self.spark.catalog.tableExists(self.identifier(schema, table))

    def read(self, schema: str, table: str) -> DataFrame:
        """Read a table, with its partition columns last."""
        return exact.from_stored(self.read_stored(schema, table))

    def read_stored(self, schema: str, table: str) -> DataFrame:
        """Read a table as external readers see it; see :mod:`lakeferry.sinks.exact`."""
        return self.spark.table(self.identifier(schema, table))

    def portable_folder(self, table: TableSpec) -> str | None:
        """Return the table's directory if copying its files reproduces the table, otherwise None.

        This requires a self-describing file format, at least one data file, and no timestamp
        partition columns, whose values the catalog writes in the session time zone.
        """
        has_timestamp_partition = any(
            table.dtypes[name] == "timestamp" for name in table.partition_by
        )
        if has_timestamp_partition or self.format.name not in ("parquet", "orc"):
            return None
        location = self._table_folder(table)
        return (
            location
            if files.has_file_with_suffix(self.spark, location, f".{self.format.name}")
            else None
        )

    def table_names(self, schema: str) -> Iterator[str]:
        """Yield the original names of the tables in a schema."""
        catalog_schema = quote(self._existing_schema(schema))
        for entry in self.spark.sql(f"SHOW TABLES IN {catalog_schema}").collect():
            if not entry.isTemporary:
                metadata = self.spark.catalog.getTable(
                    f"{catalog_schema}.{quote(entry.tableName)}"
                )
                original_name = metadata.description or ""
                matches_catalog_name = (
                    _to_catalog_name(original_name.lower()) == entry.tableName
                )
                yield original_name if matches_catalog_name else entry.tableName

    def spec(self, schema: str, table: str) -> TableSpec:
        """Return a stored table's columns and partitioning."""
        describe_rows = self.spark.sql(
            f"DESCRIBE TABLE {self.identifier(schema, table)}"
        ).collect()
        stored_df = self.read_stored(schema, table)
        df = exact.from_stored(stored_df)
        logical_names = dict(
            zip(
                exact.get_stored_partition_columns(dict(df.dtypes), df.columns),
                df.columns,
            )
        )
        # DESCRIBE TABLE lists all columns, then repeats the partition columns.
        trailing_names = [
            row.col_name for row in describe_rows[len(stored_df.columns) :]
        ]
        return TableSpec.like(
            df,
            schema,
            table,
            [logical_names[name] for name in trailing_names if name in logical_names],
        )

    def reset(self, schemas: Iterable[str], confirmed: bool = False) -> None:
        """Drop any existing ``schemas`` and all their tables, but only if ``confirmed``."""
        if not confirmed:
            logger.warning("Reset isn't confirmed; nothing was dropped")
            return
        with self._schema_lock:
            for schema in schemas:
                if name := self._find_schema(schema):
                    self.spark.sql(f"DROP SCHEMA IF EXISTS {quote(name)} CASCADE")
                    del self._known_schemas[schema]

    def identifier(self, schema: str, table: str) -> str:
        """Return the qualified Spark SQL identifier of a table. The schema must exist."""
        return f"{quote(self._existing_schema(schema))}.{quote(_to_catalog_name(table.lower()))}"

    def _insert(self, table: TableSpec, df: DataFrame, overwrite_mode: str) -> None:
        self.format.check(df)
        name = self.identifier(*table.key)
        target_df = self.spark.table(name)
        expected_dtypes = dict(exact.from_stored(target_df).dtypes)
        actual_dtypes = dict(df.dtypes)
        if expected_dtypes != actual_dtypes:
            raise ValueError(
                f"{name} has the columns {expected_dtypes}, not {actual_dtypes}; reset it first"
            )
        existing_columns = set(target_df.columns)
        stored_df = exact.to_stored(
            df, table.partition_by, self.format, existing_columns
        )
        new_columns = [
            f"{quote(column)} {dtype}"
            for column, dtype in stored_df.dtypes
            if column not in existing_columns
        ]
        if new_columns:
            self._run(f"ALTER TABLE {name} ADD COLUMNS ({', '.join(new_columns)})")
            target_df = self.spark.table(name)
        partition_columns = exact.get_stored_partition_columns(
            actual_dtypes, table.partition_by
        )
        self.spark.sql(
            f"""INSERT OVERWRITE {name} WITH (partitionOverwriteMode = '{overwrite_mode}')
                SELECT * FROM {{rows}}""",
            rows=cluster_for_write(
                stored_df.select(*map(quote, target_df.columns)), partition_columns
            ),
        )

    def _run(self, statement: str, params: list | None = None) -> None:
        """Run a SQL statement, escaping column names that would trigger variable substitution."""
        if (
            "${" in statement
            and self.spark.conf.get("spark.sql.variable.substitute") == "true"
        ):
            # Spark substitutes only once and expands unset variables to an empty string.
            statement = statement.replace("${", "$${lakeferry.unset}{")
        self.spark.sql(statement, params)

    def _drop_own_schemas(self) -> None:
        self.reset(list(self._known_schemas), confirmed=True)

    def _table_folder(self, table: TableSpec) -> str:
        return files.join(
            self._schema_folder(table.schema), _to_catalog_name(table.name.lower())
        )

    def _schema_folder(self, schema: str) -> str:
        return files.join(self.root, f"{encode_folder_name(schema)}.db")

    def _schema_names(self, schema: str) -> tuple[str, str]:
        base_name = _to_catalog_name(self._prefix + schema)
        return base_name, f"{base_name}_{_hash_suffix(self._schema_folder(schema))}"

    def _find_schema(self, schema: str) -> str | None:
        with self._schema_lock:
            if schema not in self._known_schemas:
                for name in self._schema_names(schema):
                    if self._recorded_folder(name) == self._schema_folder(schema):
                        self._known_schemas[schema] = name
            return self._known_schemas.get(schema)

    def _recorded_folder(self, name: str) -> str | None:
        if not self.spark.catalog.databaseExists(quote(name)):
            return None
        return self.spark.catalog.getDatabase(quote(name)).description

    def _existing_schema(self, schema: str) -> str:
        if name := self._find_schema(schema):
            return name
        raise LookupError(f"the warehouse at {self.root} has no schema {schema!r}")


def _to_catalog_name(name: str) -> str:
    sanitized = re.sub(r"[^A-Za-z0-9_]", "_", name)
    return (
        sanitized.lower()
        if sanitized == name and name
        else f"{sanitized.lower()}_{_hash_suffix(name)}"
    )


def _hash_suffix(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:10]
