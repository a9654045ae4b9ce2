"""A copy-on-write Parquet table that supports safe merges when no table format is installed.

Spark can't overwrite files that it is reading, and a job that fails mid-overwrite loses both the
old and the new rows. The table is therefore split by key into *buckets* with immutable directories.
A merge reads only the buckets that contain its keys, rewrites them, and then commits a manifest of
each bucket's current directory. Readers see the previous version until the manifest is committed.
Concurrent writers are not supported, and the directories of old versions are never removed.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeferry.functions.names import quote
from lakeferry.runtime import files
from lakeferry.runtime.fanout import to_dataframe
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import new_scratch_path

SINGLE_BUCKET_EXPR = "0"
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 32
RANGES_PER_BUCKET = 4

_BUCKET_COLUMN = "lakeferry_part"

# A merge stages the rows it replaces in this bucket, which never appears in a manifest.
_RESERVED_BUCKET_ID = str(-(2**63))


def build_bucket_expr(
    together: Sequence[str] = (), ranged: str | None = None, expected_rows: int = 0
) -> str:
    """Build a SQL expression that assigns rows to buckets, sized for about ``expected_rows`` rows.

    Rows with equal values in the ``together`` columns and nearby values in the integer column
    ``ranged`` share a bucket. Changes to one table, or to the latest keys of a few tables,
    therefore touch few buckets.
    """
    num_buckets = max(MIN_BUCKETS, expected_rows // ROWS_PER_BUCKET)
    range_width = max(
        1, (expected_rows // num_buckets or ROWS_PER_BUCKET) // RANGES_PER_BUCKET
    )
    hash_keys = [
        *map(quote, together),
        *([f"{quote(ranged)} div {range_width}"] if ranged else []),
    ]
    return f"pmod(xxhash64({', '.join(hash_keys)}), {num_buckets})"


@dataclass(frozen=True)
class TableVersion:
    """A version's manifest: the write ID of each bucket and the last committed streaming batch."""

    part_by: str
    number: int = 0
    writes: dict[str, str] = field(default_factory=dict)
    batch_id: int = -1


class SharedKeys:
    """Join keys reused across reads and merges, computed once per bucket expression."""

    def __init__(self, keys_df: DataFrame):
        self._keys = keys_df
        self._lookups: dict[str, Lookup] = {}

    def lookup(self, bucket_expr: str) -> Lookup:
        """Return a lookup of the distinct keys, with their bucket IDs in ``totals["parts"]``."""
        if bucket_expr not in self._lookups:
            buckets = F.collect_set(F.expr(bucket_expr))
            self._lookups[bucket_expr] = Lookup(
                self._keys.distinct(), self._keys.columns, parts=buckets
            )
        return self._lookups[bucket_expr]


class VersionedTable:
    """A versioned table at ``root``, which is empty until the first write.

    ``bucket_expr`` is a SQL expression that maps the key to an integer bucket ID; see
    :func:`build_bucket_expr`. A table keeps the expression that it was first written with.

    With ``unique_keys``, a merge replaces at most one row per key. It then stages the matched rows
    while copying the unmatched ones, which avoids a second scan of the buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        bucket_expr: str = SINGLE_BUCKET_EXPR,
        unique_keys: bool = False,
    ):
        self.spark = spark
        self.root = root
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._part_by = bucket_expr
        self._unique_keys = unique_keys

    @classmethod
    def holding(
        cls,
        df: DataFrame,
        root: str | None = None,
        together: Sequence[str] = (),
        ranged: str | None = None,
    ) -> VersionedTable:
        """Create a table from ``df`` at ``root`` or in a scratch directory.

        See :func:`build_bucket_expr` for how ``together`` and ``ranged`` control bucketing.
        """
        spark = df.sparkSession
        bucket_expr = (
            build_bucket_expr(together, ranged, df.count())
            if together or ranged
            else SINGLE_BUCKET_EXPR
        )
        table = cls(
            spark, root or new_scratch_path(spark, "table"), df.schema, bucket_expr
        )
        table.overwrite(df)
        return table

    def latest(self) -> TableVersion:
        """Return the latest committed version."""

        def is_missing(number: int) -> bool:
            return not files.exists(self.spark, self._version_path(number))

        # Use exponential search: versions are contiguous, and streaming creates too many to list.
        upper_bound = next(2**power for power in count() if is_missing(2**power))
        number = bisect_left(range(1, upper_bound), True, key=is_missing)
        if not number:
            return TableVersion(self._part_by)
        return TableVersion(
            **json.loads(files.read_text(self.spark, self._version_path(number)))
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the latest version. Later merges don't affect the result."""
        version = self.latest()
        return self._read(version, version.writes)

    def matching(self, keys: DataFrame | SharedKeys) -> DataFrame:
        """Return the rows that match ``keys``, scanning only the buckets for those keys."""
        version = self.latest()
        key_lookup, buckets = _locate_buckets(keys, version)
        return key_lookup.join(self._read(version, buckets), "left_semi")

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows."""
        version = self.latest()
        self._commit(version, version.writes, df, None)

    def merge(
        self,
        keys: DataFrame | SharedKeys,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Replace the rows that match ``keys`` with the result of applying ``merge_fn`` to them.

        ``merge_fn`` may also insert rows by returning them for new keys, or delete rows by omitting
        them. Keys must be non-null and include all bucketing columns. Merging a ``batch_id`` that
        is already committed is a no-op.
        """
        version = self.latest()
        if batch_id is not None and batch_id <= version.batch_id:
            return
        if not version.writes:
            self._commit(version, [], merge_fn(self._read(version, [])), batch_id)
            return
        key_lookup, buckets = _locate_buckets(keys, version)
        affected_df = self._read(version, buckets)
        write_id = uuid.uuid4().hex
        if self._unique_keys:
            merged_df = merge_fn(
                self._copy_unmatched(affected_df, key_lookup, version.part_by, write_id)
            )
        else:
            replacements_df = merge_fn(key_lookup.join(affected_df, "left_semi"))
            merged_df = key_lookup.join(affected_df, "left_anti").unionByName(
                replacements_df
            )
        self._commit(version, buckets, merged_df, batch_id, write_id)

    def _copy_unmatched(
        self, df: DataFrame, key_lookup: Lookup, bucket_expr: str, write_id: str
    ) -> DataFrame:
        """Copy unmatched rows to the uncommitted write ``write_id`` and return the matched rows."""
        if key_lookup.fits_broadcast:
            joined_df = key_lookup.join(df, "left")
        else:
            # Unique keys can't be skewed, so skip the scan for hot keys.
            joined_df = df.join(key_lookup.facts, key_lookup.keys, "left")
        is_matched = key_lookup.facts[quote(key_lookup.keys[0])].isNotNull()
        bucket = (
            F.when(is_matched, int(_RESERVED_BUCKET_ID))
            .otherwise(F.expr(bucket_expr))
            .alias(_BUCKET_COLUMN)
        )
        written_buckets = self._write(
            joined_df.select(*map(quote, df.columns), bucket), write_id
        )
        return self._read(
            TableVersion(bucket_expr, writes=written_buckets),
            written_buckets.keys() & {_RESERVED_BUCKET_ID},
        )

    def _read(self, version: TableVersion, buckets: Iterable[str]) -> DataFrame:
        folders = [
            self._folder(version.writes[bucket], f"{_BUCKET_COLUMN}={bucket}")
            for bucket in buckets
        ]
        if not folders:
            return to_dataframe(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _write(self, bucketed_df: DataFrame, write_id: str) -> dict[str, str]:
        """Append rows to an uncommitted write and return a map of its buckets to ``write_id``."""
        writer = (
            bucketed_df.hint("rebalance", _BUCKET_COLUMN)
            .write.mode("append")
            .options(**files.NO_SUCCESS_MARKER_OPTIONS)
        )
        writer.partitionBy(_BUCKET_COLUMN).parquet(self._folder(write_id))
        folders = files.list_child_names(self.spark, self._folder(write_id))
        return {name.removeprefix(f"{_BUCKET_COLUMN}="): write_id for name in folders}

    def _commit(
        self,
        version: TableVersion,
        replaced_buckets: Iterable[str],
        df: DataFrame,
        batch_id: int | None,
        write_id: str | None = None,
    ) -> None:
        bucketed_df = df.to(self.schema.toNullable()).withColumn(
            _BUCKET_COLUMN, F.expr(version.part_by)
        )
        written_buckets = self._write(bucketed_df, write_id or uuid.uuid4().hex)
        written_buckets.pop(_RESERVED_BUCKET_ID, None)
        unchanged_buckets = {
            bucket: version.writes[bucket]
            for bucket in version.writes.keys() - set(replaced_buckets)
        }
        if unchanged_buckets.keys() & written_buckets:
            raise ValueError("a merge returned rows that belong to none of its keys")
        next_version = TableVersion(
            version.part_by,
            version.number + 1,
            unchanged_buckets | written_buckets,
            version.batch_id if batch_id is None else batch_id,
        )
        path = self._version_path(next_version.number)
        files.create_text_file(self.spark, path, json.dumps(asdict(next_version)))

    def _folder(self, *names: str) -> str:
        return files.join(self.root, "data", *names)

    def _version_path(self, number: int) -> str:
        return files.join(self.root, "versions", f"{number:012}.json")


def _locate_buckets(
    keys: DataFrame | SharedKeys, version: TableVersion
) -> tuple[Lookup, list[str]]:
    """Return a lookup of the distinct keys and the existing buckets that they map to."""
    shared_keys = keys if isinstance(keys, SharedKeys) else SharedKeys(keys)
    key_lookup = shared_keys.lookup(version.part_by)
    return key_lookup, sorted(
        version.writes.keys() & map(str, key_lookup.totals["parts"])
    )
