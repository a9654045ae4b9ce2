"""Verify a migration by reconciling source and destination row counts for all or sampled tables."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from lakeferry.keys import TABLE_KEY
from lakeferry.operators import counts, reports
from lakeferry.plans.sampling import sample_tables
from lakeferry.runtime import files
from lakeferry.runtime.scratch import materialize, new_scratch_path
from lakeferry.sources.base import Destination, Source


@dataclass(frozen=True)
class VerificationResult:
    """The reconciled ``tables``, and the paths of the text report and JSON document."""

    tables: DataFrame
    report_path: str
    document_path: str

    def report(self) -> Iterator[str]:
        """Yield the report lines: one per table, a warning per mismatch and the totals."""
        for part in reports.read_part_files(self.tables.sparkSession, self.report_path):
            yield from part.split("\n")[:-1]

    def document(self) -> Iterator[str]:
        """Yield JSON in chunks: ``source_data`` and ``destination_data`` by schema and table."""
        for part in reports.read_part_files(
            self.tables.sparkSession, self.document_path
        ):
            yield part.replace("\n", "")

    def passed(self) -> bool:
        """Return whether source and destination row counts match for every checked table."""
        return self.tables.filter("status <> 'match'").isEmpty()


def reconcile(
    source: Source, destination: Destination, tables_df: DataFrame
) -> DataFrame:
    """Compare source and destination row counts. Missing folders are reported without raising."""
    counts_df = destination.with_destination_count(
        source.with_source_count(tables_df.select(*TABLE_KEY))
    )
    return counts.compare_counts(counts_df)


def verify(
    source: Source,
    destination: Destination,
    percent: int = 100,
    seed: int = 0,
    tables_df: DataFrame | None = None,
    output: str | None = None,
) -> VerificationResult:
    """Reconcile ``percent`` of the schemas and of their tables, from ``tables_df`` or the catalog.

    The report and JSON document are written under ``output`` and must not already exist.
    """
    sample_df = source.catalog.tables if tables_df is None else tables_df
    if percent < 100:
        sample_df = materialize(sample_tables(sample_df, [percent], seed))
        source = source.only(sample_df)
        destination = destination.only(sample_df)
    reconciled_df = materialize(reconcile(source, destination, sample_df))
    output = output or new_scratch_path(source.spark, "verification")
    result = VerificationResult(
        reconciled_df, files.join(output, "report"), files.join(output, "counts")
    )
    reports.write_report(reports.build_report_lines(reconciled_df), result.report_path)
    reports.write_document(reconciled_df, result.document_path)
    return result
