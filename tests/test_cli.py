"""Tests for the CLI and job file loading."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from lakeferry.cli import main
from lakeferry.jobfile import JobFileError, load_migration
from tests.support import data_files, write_export, write_table

JOB_OPTIONS_TOML = """
[select]
schemas = { like = "cli%" }
tables = { "not in" = [["cli_shop", "Drafts"]] }

[rules]
types = "lossless"
replacements = { " " = "_" }

[partitions.cli_shop]
Orders = "risk_level"
"""

# The host and credentials are dummy test values.
DATABASE_TOML = """
host = "db.invalid"
port = 1433
database = "erp"
user = "reader"
password_variable = "MADE_UP_PASSWORD"
"""


def write_job_config(folder: Path, source_toml: str, extra_toml: str = "") -> str:
    paths_toml = "".join(
        f'{key} = "{folder / key}"\n' for key in ("mount", "warehouse", "quarantine")
    )
    (folder / "job.toml").write_text(
        f"{paths_toml}[source]\n{source_toml}\n{extra_toml}"
    )
    return str(folder / "job.toml")


@pytest.fixture
def source(spark, tmp_path) -> str:
    tables = [("cli_shop", "Orders"), ("cli_shop", "Drafts"), ("other", "Orders")]
    columns = [("Id", 1, "int"), ("Risk Level", 2, "tinyint")]
    folder = write_export(
        tmp_path / "export",
        info_tables=[(*name, "BASE TABLE") for name in tables],
        info_columns=[
            (*name, *column, "NO", None, None, None)
            for name in tables
            for column in columns
        ],
        source_rows=[
            (1, *name, None, '{"Id":"1","Risk Level":"200"}') for name in tables
        ],
    )
    return f'export = "{folder}"'


def test_job_lifecycle_from_plan_to_reset(source, tmp_path, capsys):
    job_path = write_job_config(tmp_path, source, JOB_OPTIONS_TOML)
    assert main(["plan", job_path]) == 0
    assert not (tmp_path / "mount").exists()
    assert main(["verify", job_path]) == 1
    assert main(["migrate", job_path]) == 0
    assert (tmp_path / "mount" / "cli_shop" / "orders" / "risk_level=200").is_dir()
    assert main(["resume", job_path]) == main(["publish", job_path]) == 0
    capsys.readouterr()
    assert main(["verify", job_path, "--json"]) == 0
    assert json.loads(capsys.readouterr().out)["destination_data"] == {
        "cli_shop": {"orders": 1}
    }
    assert main(["reset", job_path]) == 1
    assert data_files(tmp_path / "warehouse")
    assert main(["reset", job_path, "--confirm"]) == 0
    assert data_files(tmp_path / "mount") and not data_files(tmp_path / "warehouse")


def test_rejected_rows_fail_run_and_are_quarantined(spark, source, tmp_path):
    output_path = str(tmp_path / "outcome")
    assert (
        main(["migrate", write_job_config(tmp_path, source), "--output", output_path])
        == 1
    )
    assert [
        row.rejected_count for row in spark.read.parquet(output_path).collect()
    ] == [1, 1, 1]
    assert data_files(tmp_path / "quarantine")
    assert main(["resume", write_job_config(tmp_path, source)]) == 1


def test_prints_all_incomplete_tables_first_and_persists_outcome(
    spark, tmp_path, capsys
):
    names = ["a_sound_one", *[f"without_columns_{i:02}" for i in range(60)]]
    folder = write_export(
        tmp_path / "export",
        info_tables=[("many", name, "BASE TABLE") for name in names],
        info_columns=[("many", names[0], "Id", 1, "int", "NO", None, None, None)],
    )
    assert main(["migrate", write_job_config(tmp_path, f'export = "{folder}"')]) == 1
    printed_names = [
        line.split("\t")[1] for line in capsys.readouterr().out.splitlines()[1:]
    ]
    assert printed_names == [*names[1:], names[0]]
    assert spark.read.parquet(f"{tmp_path}/mount/_lakeferry/outcomes/*").count() == len(
        names
    )


def test_migrates_typed_files(spark, tmp_path):
    write_table(tmp_path / "t.parquet", [(1,)], "`Año` int")
    source_toml = f'tables.files.T = "{tmp_path}/t.parquet"'
    assert (
        main(
            [
                "migrate",
                write_job_config(tmp_path, source_toml, '[rules]\ntypes = "spark"'),
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/mount/files/t").first().asDict() == {
        "ano": 1
    }


def test_reads_password_from_environment(spark, tmp_path, monkeypatch):
    job_path = write_job_config(tmp_path, DATABASE_TOML)
    with pytest.raises(JobFileError, match="MADE_UP_PASSWORD"):
        load_migration(spark, job_path)
    monkeypatch.setenv("MADE_UP_PASSWORD", "made-up")
    assert (
        load_migration(spark, job_path).source.connection.properties["password"]
        == "made-up"
    )


@pytest.mark.parametrize(
    ("rest", "complaint"),
    [
        ("[selection]", "unknown settings selection"),
        ("[rules]\nskip_emtpy = false", "unknown settings skip_emtpy"),
        ('[rules]\ntypes = "wide"', "unknown types"),
        ('[select]\nschemas = ["a"]', "takes one condition"),
    ],
)
def test_invalid_job_file_raises_descriptive_error(spark, tmp_path, rest, complaint):
    with pytest.raises(JobFileError, match=complaint):
        load_migration(spark, write_job_config(tmp_path, 'export = "anywhere"', rest))


def test_lists_and_runs_queries(spark, odd_folder, capsys):
    assert main(["queries"]) == 0
    assert "reconcile_totals" in capsys.readouterr().out
    assert main(["query", "reconcile_totals", odd_folder]) == 0
    assert "Ventas" in capsys.readouterr().out
