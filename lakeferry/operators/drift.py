"""Detect schema drift: source columns added, dropped or renamed since a table was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeferry.functions.names import with_folder_columns
from lakeferry.functions.payloads import cells, decode_payload
from lakeferry.keys import FOLDER_KEY, ROW_KEY, TABLE_KEY
from lakeferry.operators.sides import (
    LOCATION_COLUMNS,
    explode_table_locations,
    union_source_and_lake,
)
from lakeferry.plans.columns import describe_columns
from lakeferry.plans.settings import DEFAULT_RULES, Rules
from lakeferry.runtime.joins import Lookup
from lakeferry.runtime.scratch import materialize

NAME_PREFIX_LENGTH = 3
NAME_WEIGHT = 0.3
MIN_RENAME_SCORE = 0.55


def detect_column_changes(
    columns: DataFrame, lake_rows: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the target names of columns ``'added'`` or ``'dropped'`` since a table was published.

    A table's published columns are the keys of its valid payloads. Added columns include their
    source ``column_name``, and dropped columns their non-null count, ``published_values``.
    """
    published = (
        cells(lake_rows, FOLDER_KEY, mark_rows=True)
        .groupBy(*FOLDER_KEY, F.expr("key AS target_name"))
        .agg(F.expr("count(value) AS published_values"))
    )
    tables = with_folder_columns(columns.select(*TABLE_KEY).distinct())
    published = materialize(published.join(tables, FOLDER_KEY).drop(*FOLDER_KEY))
    expected = (
        describe_columns(columns, rules)
        .join(published.filter("target_name IS NULL"), TABLE_KEY, "left_semi")
        .groupBy(*TABLE_KEY, "target_name")
        .agg(F.expr("min(if(target_type IS NULL, NULL, column_name)) AS column_name"))
        .selectExpr("*", "true AS is_expected")
    )
    return (
        expected.join(
            published.filter("target_name IS NOT NULL"),
            [*TABLE_KEY, "target_name"],
            "full",
        )
        .filter(
            "is_expected IS NULL OR (published_values IS NULL AND column_name IS NOT NULL)"
        )
        .selectExpr(
            *TABLE_KEY,
            "target_name",
            "if(is_expected, 'added', 'dropped') AS change",
            "coalesce(published_values, 0) AS published_values",
            "column_name",
        )
    )


def match_renames(
    columns: DataFrame,
    source_rows: DataFrame,
    lake_rows: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Match each added source column to the dropped column it was most likely renamed from, if any.

    A renamed column has the same values for the same row keys, so only pairs that match in at
    least one row are candidates. ``value_agreement`` is the fraction of matching values over the
    keys present on both sides, smoothed by adding one to the denominator so that a chance match in
    a tiny table isn't conclusive. ``score`` is its weighted average with name similarity. A pair
    is proposed if it reaches ``MIN_RENAME_SCORE`` and is a mutual best match.
    """
    changes = materialize(detect_column_changes(columns, lake_rows, rules))
    added = changes.filter("change = 'added'").select(
        *TABLE_KEY, "column_name", "target_name"
    )
    candidates = (
        _score_value_agreement(_drifted_values(changes, source_rows, lake_rows))
        .join(added, [*TABLE_KEY, "column_name"])
        .withColumn(
            "name_likeness",
            _name_similarity("lower(target_name)", "lower(published_name)"),
        )
        .selectExpr(
            "*",
            f"{1 - NAME_WEIGHT}D * value_agreement + {NAME_WEIGHT}D * name_likeness AS score",
        )
        .filter(F.col("score") >= MIN_RENAME_SCORE)
    )
    rank_order = [F.desc("score"), "column_name", "published_name"]
    ranks = {
        f"{name}_place": F.row_number().over(
            Window.partitionBy(*TABLE_KEY, name).orderBy(*rank_order)
        )
        for name in ("column_name", "published_name")
    }
    best_matches = candidates.withColumns(ranks).filter(
        " AND ".join(f"{name} = 1" for name in ranks)
    )
    return added.join(best_matches, added.columns, "left").selectExpr(
        *added.columns,
        "if(published_name IS NULL, 'new', 'renamed') AS verdict",
        "published_name",
        "agreeing_values",
        "value_agreement",
        "name_likeness",
        "score",
    )


def _name_similarity(left: str, right: str) -> Column:
    """Return Levenshtein similarity (0 to 1). A common prefix halves the distance, for abbreviations."""
    distance = (
        f"levenshtein({left}, {right}) / greatest(length({left}), length({right}))"
    )
    has_common_prefix = (
        f"left({left}, {NAME_PREFIX_LENGTH}) = left({right}, {NAME_PREFIX_LENGTH})"
    )
    return F.expr(f"1 - {distance} / if({has_common_prefix}, 2, 1)")


def _drifted_values(
    changes: DataFrame, source_rows: DataFrame, lake_rows: DataFrame
) -> DataFrame:
    """Return hashed ``added`` source values and ``dropped`` lake values for keys on both sides.

    Uses the oldest version of each key, since it is the most likely to have been published.
    """
    changed_names = (
        changes.groupBy(*TABLE_KEY)
        .agg(
            F.expr("sort_array(collect_list(column_name)) AS added"),
            F.expr(
                "sort_array(collect_list(if(change = 'added', NULL, target_name))) AS dropped"
            ),
        )
        .filter("size(added) > 0 AND size(dropped) > 0")
    )
    side_names_expr = "if(in_source, added, dropped) AS names"
    locations = explode_table_locations(changed_names).selectExpr(
        *LOCATION_COLUMNS, *TABLE_KEY, side_names_expr
    )
    rows = union_source_and_lake(
        source_rows, lake_rows, "row_key", "modified_at", "payload"
    )
    hashed_cells_expr = """transform(filter(names, name -> fields[name] IS NOT NULL),
                          name -> named_struct('name', name, 'value', xxhash64(fields[name])))"""
    return materialize(
        Lookup(locations, LOCATION_COLUMNS)
        .join(rows)
        .withColumn("cells", decode_payload(hashed_cells_expr))
        .filter("cells IS NOT NULL")
        .selectExpr(*ROW_KEY, "in_source", "struct(modified_at, cells) AS version")
        .groupBy(*ROW_KEY)
        .agg(
            F.expr("min(if(in_source, version, NULL)).cells AS added"),
            F.expr("min(if(in_source, NULL, version)).cells AS dropped"),
        )
        .filter("added IS NOT NULL AND dropped IS NOT NULL")
    )


def _score_value_agreement(values: DataFrame) -> DataFrame:
    added = values.selectExpr(*ROW_KEY, "inline(added) AS (column_name, value)")
    dropped = values.selectExpr(*ROW_KEY, "inline(dropped) AS (published_name, value)")
    pairs = (
        added.join(dropped, [*ROW_KEY, "value"])
        .groupBy(*TABLE_KEY, "column_name", "published_name")
        .agg(F.expr("count(*) AS agreeing_values"))
    )
    for side, name in ((added, "column_name"), (dropped, "published_name")):
        value_counts = side.groupBy(*TABLE_KEY, name).agg(
            F.expr(f"count(*) AS {name}_values")
        )
        pairs = pairs.join(value_counts, [*TABLE_KEY, name])
    max_count = "greatest(column_name_values, published_name_values)"
    return pairs.selectExpr(
        "*", f"agreeing_values / ({max_count} + 1) AS value_agreement"
    )
