"""Tests for column name normalization, folder name encoding and name filters."""

from __future__ import annotations

import pytest

from lakeferry import NameFilter
from lakeferry.functions.names import encode_folder_name, target_name
from lakeferry.plans.columns import rename_columns
from lakeferry.plans.specs import NameCollisionError
from lakeferry.runtime.fanout import to_dataframe

TARGET_NAMES = {
    "AÑO": "ano",
    "Precio Único": "precio unico",
    "PingÜino": "pinguino",
    "Àmbit": "àmbit",
    "e\u0301": "e\u0301",
    "2019": "C_2019",
    "007": "C_007",
    "-5": "C_-5",
    "1_000": "C_1_000",
    " 12 ": "C_ 12 ",
    "1E3": "1e3",
    "1.0": "1.0",
    "1__0": "1__0",
    "12\n": "12\n",
    "٣": "٣",
    "": "",
}
TABLES = [("a", "x"), ("a", "X"), ("b", "x"), ("b", "x_1"), ("b", "o'\\k")]


def collect_target_names(spark, names, replacements=None) -> dict[str, str]:
    df = to_dataframe(spark, [(name,) for name in names], "name string")
    return dict(df.select("name", target_name("name", replacements)).collect())


@pytest.mark.parametrize("replacements", [None, {}])
def test_default_name_normalization(spark, replacements):
    assert collect_target_names(spark, TARGET_NAMES, replacements) == TARGET_NAMES


def test_custom_replacements_override_defaults_and_apply_in_order(spark):
    actual = collect_target_names(
        spark, ["Año  É", " 1"], {"ñ": "n i", " ": "_", "__": "_"}
    )
    assert actual == {"Año  É": "an_io_é", " 1": "C_ 1"}


def test_renames_dataframe_columns(spark):
    df = spark.sql("SELECT 1 AS `Año`, 2 AS `2019`, 3 AS `a.B`")
    assert rename_columns(df).columns == ["ano", "C_2019", "a.b"]


@pytest.mark.parametrize("names", [("AÑO", "ano"), ("2019", "c_2019")])
def test_name_collision_error_lists_colliding_columns(spark, names):
    with pytest.raises(NameCollisionError, match=".*".join(names)):
        rename_columns(spark.sql("SELECT 1, 2").toDF(*names))


def test_encoded_folder_names_are_unique_and_prevent_path_traversal():
    names = [
        "",
        ".",
        "..",
        "a/b",
        "a%2Fb",
        "../x",
        "*",
        "{a,b}",
        "a:b",
        "%--",
        "Guías de Envío",
    ]
    folders = [encode_folder_name(name) for name in names]
    assert len(set(folders)) == len(names)
    assert not {"", ".", ".."} & set(folders)
    assert not set("/*{:") & set("".join(folders))
    assert folders[-1] == "Guías de Envío"


@pytest.mark.parametrize(
    ("condition", "names", "passing"),
    [
        ("in", [], [0, 1, 2, 3, 4]),
        ("not in", [], [0, 1, 2, 3, 4]),
        ("in", "x", [0, 2]),
        ("in", ["o'\\k"], [4]),
        ("NOT  IN", ["x", "X"], [3, 4]),
        ("=", "X", [1]),
        ("<>", "x", [1, 3, 4]),
        ("like", "x_%", [3]),
        ("like", "%\\k", [4]),
        ("not like", ["x%", "o%"], [1]),
        ("not in", [("a", "x"), "x_1"], [1, 2, 4]),
        ("<", "x", [1, 4]),
        (">=", "x", [0, 2, 3]),
    ],
)
def test_filter_conditions(spark, condition, names, passing):
    tables_df = to_dataframe(spark, TABLES, "owner string, name string")
    actual = tables_df.filter(
        NameFilter(condition, names).on("name", within="owner")
    ).collect()
    assert actual == [TABLES[index] for index in passing]


@pytest.mark.parametrize(("condition", "names"), [("; drop", "x"), ("=", ["x", "y"])])
def test_rejects_invalid_filters(condition, names):
    with pytest.raises(ValueError, match="condition"):
        NameFilter(condition, names)
