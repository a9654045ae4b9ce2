"""Infer types for exported columns that are missing from the catalog."""

from __future__ import annotations

import logging
from itertools import count

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions import values
from lakeferry.functions.payloads import cells
from lakeferry.keys import COLUMN_KEY, TABLE_KEY
from lakeferry.plans.columns import describe_columns
from lakeferry.runtime.scratch import materialize_observed

logger = logging.getLogger(__name__)

# A value is categorized by the first regex it matches, then by the first of that regex's conditions
# it satisfies. The mapping from patterns to types is learned, not hard-coded.
VALUE_PATTERNS = {
    values.FLOAT_PATTERN: (
        "value IN ('0', '1')",
        "contains(value, '.') AND endswith(value, '0')",
        "contains(value, '.') AND octet_length(substring_index(value, '.', -1)) % 2 = 0",
        "contains(value, '.') OR contains(lower(value), 'e')",
        "startswith(value, '0')",
        "octet_length(value) <= 4",
    ),
    f"(?:{values.DATE_PATTERN}|{values.TIMESTAMP_PATTERN})": ("contains(value, ':')",),
    values.HEX_PATTERN: ("value = ''",),
}


def infer_type_families(columns: DataFrame, source_rows: DataFrame) -> DataFrame:
    """Return ``role``, ``known_family`` and ``predicted_family`` per payload key with non-null values.

    A naive Bayes model is trained on the value pattern frequencies of catalogued columns; column
    names are not used as features. A quarter of the tables are held out, and the accuracy on them
    is logged. Columns with unsupported types are excluded.
    """
    examples, train_metrics = materialize_observed(
        _build_examples(columns, source_rows),
        families=F.expr(
            "sort_array(collect_set(if(role = 'train', known_family, NULL)))"
        ),
    )
    families = list(train_metrics["families"])
    if families:
        predictions = _predict_families(examples, families)
    else:
        predictions = examples.selectExpr("*", "string(NULL) AS predicted_family")
    result, test_metrics = materialize_observed(
        predictions.select(*COLUMN_KEY, "role", "known_family", "predicted_family"),
        accuracy=F.expr(
            "avg(if(role = 'test', int(predicted_family <=> known_family), NULL))"
        ),
        columns=F.expr("count_if(role = 'test')"),
    )
    logger.info(
        "Type inference: accuracy %(accuracy)s on %(columns)d held-out columns",
        test_metrics,
    )
    return result


def _build_examples(columns: DataFrame, source_rows: DataFrame) -> DataFrame:
    pattern_id_expr, pattern_count = _build_pattern_id_expr()
    frequency_exprs = ", ".join(
        f"count_if(shape = {index}) / count(*)" for index in range(pattern_count)
    )
    pattern_frequencies = (
        cells(source_rows, TABLE_KEY)
        .filter("value IS NOT NULL")
        .selectExpr(*TABLE_KEY, "key AS column_name", f"{pattern_id_expr} AS shape")
        .groupBy(*COLUMN_KEY)
        .agg(F.expr(f"array({frequency_exprs}) AS shares"))
    )
    return (
        pattern_frequencies.join(describe_columns(columns), COLUMN_KEY, "left")
        .filter("data_type IS NULL OR target_type IS NOT NULL")
        .selectExpr(
            *COLUMN_KEY,
            """CASE WHEN family IS NULL THEN 'predict'
                    WHEN md5(table_schema || '|' || table_name) < '4' THEN 'test'
                    ELSE 'train' END AS role""",
            "family AS known_family",
            "shares",
        )
    )


def _build_pattern_id_expr() -> tuple[str, int]:
    """Return a SQL expression that maps ``value`` to a pattern ID, and the number of IDs."""
    pattern_ids, cases = count(), []
    for pattern, conditions in VALUE_PATTERNS.items():
        when_clauses = " ".join(
            f"WHEN {condition} THEN {next(pattern_ids)}" for condition in conditions
        )
        is_match = values.matches_pattern("value", pattern)
        cases.append(
            f"WHEN {is_match} THEN CASE {when_clauses} ELSE {next(pattern_ids)} END"
        )
    return f"CASE {' '.join(cases)} ELSE {next(pattern_ids)} END", next(pattern_ids)


def _predict_families(examples: DataFrame, families: list[str]) -> DataFrame:
    # Scale every column to the same sample size, large enough for its values to outweigh the class
    # prior. Round to whole numbers so that the model doesn't depend on summation order.
    scaled_counts = F.expr("transform(shares, share -> double(bround(100 * share)))")
    features_df = examples.withColumn("features", array_to_vector(scaled_counts))
    label = F.array_position(F.lit(families), F.col("known_family")) - 1
    model = NaiveBayes().fit(
        features_df.filter("role = 'train'").withColumn("label", label)
    )
    predicted_family = F.get(F.lit(families), F.col("prediction").cast("int"))
    return model.transform(features_df).withColumn("predicted_family", predicted_family)
