"""Write any number of small tables as standard Parquet directories in a single Spark job.

Spark's native writer needs one job per schema. For a fifty-row table, that overhead is a thousand
times the cost of writing the data. Instead, Spark casts the values and shuffles each table's rows
to a single task, which only has to write the files.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from decimal import Decimal
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from lakeferry.keys import TABLE_KEY
from lakeferry.runtime import files, workers
from lakeferry.runtime.scratch import materialize
from lakeferry.sinks import exact
from lakeferry.sinks.mount import SCHEMA_FILE, Mount
from lakeferry.sources.listing import SUCCESS_MARKER

# Types that need a cast because tasks receive them widened or in the session time zone.
_SPARK_TO_ARROW_TYPES = {
    "tinyint": pa.int8(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_DRAFTS_SCHEMA = pa.schema([(name, pa.string()) for name in [*TABLE_KEY, "draft"]])


def write_drafts(tables_df: DataFrame, packed_df: DataFrame, mount: Mount) -> DataFrame:
    """Write planned tables from their packed rows and return each table's ``draft`` path.

    ``tables_df`` must include ``places``. Tables partitioned by a floating-point or binary column,
    or by a column that can't be used in directory names, are left to Spark's native writer and
    omitted from the result.
    """
    workers.ship_library(mount.spark)
    layouts_df = tables_df.select(
        "table_no", *TABLE_KEY, "columns", "places", "partition_by"
    )
    cogrouped = layouts_df.groupBy("table_no").cogroup(packed_df.groupBy("table_no"))
    write_fn = partial(_write_table, mount.work_folder("drafts"))
    return materialize(
        cogrouped.applyInArrow(write_fn, from_arrow_schema(_DRAFTS_SCHEMA))
    )


def _write_table(drafts: str, layout: pa.Table, packed: pa.Table) -> pa.Table:
    [table_layout] = layout.to_pylist()
    rows = _preserve_partition_values(
        _unpack_rows(table_layout, packed), table_layout["partition_by"]
    )
    partitions = _split_partitions(rows, table_layout["partition_by"])
    if partitions is None:
        return _DRAFTS_SCHEMA.empty_table()
    draft_uri = files.join(drafts, uuid.uuid4().hex)
    fs, path = workers.resolve_arrow_filesystem(draft_uri)
    for folders, partition_rows in partitions:
        fs.create_dir(files.join(path, *folders))
        with fs.open_output_stream(
            files.join(path, *folders, _generate_file_name())
        ) as stream:
            pq.write_table(partition_rows, stream, store_schema=False)
    schema_json = from_arrow_schema(rows.schema).json()
    for name, content in ((SCHEMA_FILE, schema_json), (SUCCESS_MARKER, "")):
        with fs.open_output_stream(files.join(path, name)) as stream:
            stream.write(content.encode())
    return pa.Table.from_pylist([table_layout | {"draft": draft_uri}], _DRAFTS_SCHEMA)


def _generate_file_name() -> str:
    return f"part-00000-{uuid.uuid4()}.snappy.parquet"


def _unpack_rows(table_layout: dict, packed: pa.Table) -> pa.Table:
    values_by_position = {
        position: pc.list_element(packed[array_name], element_index).combine_chunks()
        for array_name, positions in table_layout["places"].items()
        for element_index, position in enumerate(positions)
    }
    typed_columns = {}
    for position, column in enumerate(table_layout["columns"]):
        type_name, _, type_params = column["target_type"].rstrip(")").partition("(")
        values = values_by_position[position]
        if type_name == "decimal":
            values = values.view(pa.decimal128(*map(int, type_params.split(","))))
        typed_columns[column["target_name"]] = values.cast(
            _SPARK_TO_ARROW_TYPES.get(type_name, values.type)
        )
    return pa.table(typed_columns)


def _preserve_partition_values(rows: pa.Table, partition_by: list[str]) -> pa.Table:
    """Copy partition strings that need a surrogate into the columns that ``exact`` reads back."""
    for field in rows.select(partition_by).schema:
        if field.type in (pa.string(), pa.large_string()):
            values = rows[field.name].to_pylist()
            unsafe_values = [
                None if exact.get_partition_folder(field.name, value) else value
                for value in values
            ]
            if any(value is not None for value in unsafe_values):
                exact_values = pa.array(unsafe_values, field.type)
                rows = rows.append_column(exact.EXACT_PREFIX + field.name, exact_values)
    return rows


def _split_partitions(
    rows: pa.Table, partition_by: list[str]
) -> list[tuple[tuple, pa.Table]] | None:
    """Return each partition's directory names and rows, or None if a directory can't be named.

    An empty table is written as a single file with all columns.
    """
    if not partition_by or not len(rows):
        return [((), rows)]
    indices_by_key: dict[tuple, list[int]] = {}
    for index, key in enumerate(
        zip(*rows.select(partition_by).to_pydict().values(), strict=True)
    ):
        indices_by_key.setdefault(key, []).append(index)
    partitions = [
        (tuple(map(_folder, partition_by, key)), indices)
        for key, indices in indices_by_key.items()
    ]
    if any(None in folders for folders, _ in partitions):
        return None
    return [
        (folders, rows.drop_columns(partition_by).take(indices))
        for folders, indices in partitions
    ]


def _folder(name: str, value: object) -> str | None:
    match value:
        case bytes() | float():
            return None
        case str():
            return exact.get_partition_folder(
                name, value
            ) or exact.get_surrogate_folder(name, value)
        case bool():
            return exact.get_partition_folder(name, str(value).lower())
        case Decimal():
            return exact.get_partition_folder(name, f"{value:f}")
        case datetime():
            return exact.get_partition_folder(
                name, value.replace(tzinfo=None).isoformat(" ")
            )
        case _:
            return exact.get_partition_folder(
                name, None if value is None else str(value)
            )
