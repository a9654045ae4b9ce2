"""The writer of many small tables gives the same folders as Spark's own."""

from __future__ import annotations

import json
from pathlib import Path

from lakeferry import BulkMigration, Export, Migration, Warehouse
from tests.samples import EDGE_CASE_STRINGS
from tests.support import to_multiset, data_files, write_export


def test_texts_that_cannot_name_a_folder_cost_no_job_per_table(
    spark, tmp_path, monkeypatch
):
    texts = [*EDGE_CASE_STRINGS, "", None, "x" * 300, "~0123456789abcdef"]
    rows = [{"p": text, "n": str(n), "q": texts[-n]} for n, text in enumerate(texts)]
    folder = write_export(
        tmp_path / "export",
        info_tables=[("s", "t", "BASE TABLE")],
        info_columns=[
            ("s", "t", name, place, "nvarchar", "YES", None, None, None)
            for place, name in enumerate("pnq", start=1)
        ],
        partition_specs=[("s", "t", "q, p")],
        source_rows=[
            (n, "s", "t", None, json.dumps(row)) for n, row in enumerate(rows)
        ],
    )
    export = Export(spark, folder)

    def published(kind: type[Migration]) -> tuple:
        specs = export.table("partition_specs")
        job = kind(export, str(tmp_path / kind.__name__), partition_specs=specs)
        assert job.run().first().is_match
        table = job.mount.read("s", "t")
        own = Path(job.mount.folder("s", "t"))
        assert to_multiset(table) == to_multiset([row.values() for row in rows])
        return table.dtypes, {path.parent.relative_to(own) for path in data_files(own)}

    expected = published(Migration)
    monkeypatch.delattr(Warehouse, "load")
    assert published(BulkMigration) == expected
