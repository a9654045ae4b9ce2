"""Find source schemas and tables that do not yet exist in the target directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.keys import TABLE_KEY
from lakeferry.sources.catalog import Catalog
from lakeferry.sources.listing import Listing


def new_schemas(catalog: Catalog, listing: Listing) -> DataFrame:
    """Return schemas that have no target folder, with their ``table_count`` and ``stated_rows``."""
    schemas = (
        catalog.with_stated_rows(catalog.tables)
        .groupBy("table_schema")
        .agg(
            F.expr("count(*) AS table_count"),
            F.expr("coalesce(sum(stated_rows), 0) AS stated_rows"),
        )
    )
    flagged_schemas = listing.flag(schemas, "schema_is_stored")
    return flagged_schemas.filter("NOT schema_is_stored").drop("schema_is_stored")


def new_tables(catalog: Catalog, listing: Listing) -> DataFrame:
    """Return tables whose target ``folder`` is missing, and whether their schema folder exists."""
    missing_tables = listing.flag(catalog.tables, "is_listed").filter("NOT is_listed")
    return listing.flag(missing_tables, "schema_is_stored").select(
        *TABLE_KEY, listing.table_folder().alias("folder"), "schema_is_stored"
    )
