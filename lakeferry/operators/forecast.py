"""Predict the storage size of unpublished tables from the sizes of published ones."""

from __future__ import annotations

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.names import with_folder_columns
from lakeferry.functions.types import TYPE_FAMILIES
from lakeferry.keys import FOLDER_KEY, TABLE_KEY
from lakeferry.operators.inventory import summarize_table_folders
from lakeferry.plans.columns import plain
from lakeferry.runtime.scratch import materialize_observed
from lakeferry.sources.catalog import Catalog
from lakeferry.sources.listing import Listing

logger = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
RIDGE_PENALTY = 0.01
REWEIGHTED_FITS = 2
TYPICAL_LOG_ERROR = 0.05

# Baseline estimates, which the model corrects: bytes per value by type family, and per empty file.
VALUE_BYTES = dict.fromkeys(TYPE_FAMILIES, 8) | {
    "text": 16,
    "varbinary": 16,
    "date": 4,
    "bit": 1,
}
FILE_OVERHEADS = (300, 3_000)


def forecast_sizes(catalog: Catalog, listing: Listing) -> DataFrame:
    """Return ``role``, ``actual_bytes`` (if known) and ``predicted_bytes`` where ``stated_rows > 0``.

    The model is trained on finished folders, with a fifth held out to log the test error. It is fit
    in log space, so a table of ten rows has the same weight as one of ten billion. Iterative
    reweighting then downweights outliers, which mostly have stale row count statistics.
    """
    examples, metrics = materialize_observed(
        _build_examples(catalog, listing), training=F.expr("count_if(role = 'train')")
    )
    train_df = examples.filter("role = 'train'")
    correction = F.lit(0.0)
    sample_weight = F.lit(1.0)
    for _ in range(1 + REWEIGHTED_FITS if metrics["training"] else 0):
        correction = _fit_log_correction(train_df, sample_weight, metrics["training"])
        clipped_residual = F.greatest(
            F.abs(F.col("label") - correction), F.lit(TYPICAL_LOG_ERROR)
        )
        sample_weight = TYPICAL_LOG_ERROR / clipped_residual
    predicted_bytes = (F.col("guess") * F.exp(correction)).alias("predicted_bytes")
    forecast = examples.select(*TABLE_KEY, "role", "actual_bytes", predicted_bytes)
    logger.info(
        "Size forecast: mean log error %s on %d held-out tables",
        *held_out_error(forecast),
    )
    return forecast


def held_out_error(forecast: DataFrame) -> tuple[float | None, int]:
    """Return the mean of ``|ln(predicted / actual)|`` over the test tables, and their count."""
    test_df = forecast.filter("role = 'test'")
    error_expr = "avg(abs(ln(predicted_bytes / actual_bytes)))"
    return tuple(test_df.selectExpr(error_expr, "count(*)").first())


def _build_examples(catalog: Catalog, listing: Listing) -> DataFrame:
    width_cases = " ".join(
        f"WHEN '{family}' THEN {size}" for family, size in VALUE_BYTES.items()
    )
    schema_stats = (
        plain(catalog.columns)
        .groupBy(*TABLE_KEY)
        .agg(
            F.expr("count(*) AS column_count"),
            F.expr(f"sum(CASE family {width_cases} END) AS row_bytes"),
            *[
                F.expr(f"avg(int(family = '{family}')) AS {family}_share")
                for family in TYPE_FAMILIES
            ],
        )
    )
    folder_sizes = summarize_table_folders(listing).filter(
        "is_finished AND data_bytes > 0"
    )
    table_stats = catalog.statistics.filter("stated_rows > 0").join(
        catalog.tables, TABLE_KEY, "left_semi"
    )
    low_overhead, high_overhead = FILE_OVERHEADS
    features = [
        f"ln(guess / ({high_overhead} + data))",
        "data / guess",
        f"data / ({high_overhead} + data)",
    ]
    # Column count matters when file overhead dominates; column types matter when data dominates.
    features.append(
        f"ln(1 + column_count) * {high_overhead} / ({high_overhead} + data)"
    )
    features += [
        f"{family}_share * data / ({high_overhead} + data)" for family in TYPE_FAMILIES
    ]
    return (
        with_folder_columns(table_stats.join(schema_stats, TABLE_KEY, "left").fillna(0))
        .join(
            folder_sizes.selectExpr(*FOLDER_KEY, "data_bytes AS actual_bytes"),
            FOLDER_KEY,
            "left",
        )
        .selectExpr("*", "double(stated_rows) * row_bytes AS data")
        .selectExpr("*", f"{low_overhead} + data AS guess")
        .selectExpr(
            *TABLE_KEY,
            f"""CASE WHEN actual_bytes IS NULL THEN 'predict'
                     WHEN object_id % {HOLDOUT_MODULUS} = 0 THEN 'test'
                     ELSE 'train' END AS role""",
            "actual_bytes",
            "guess",
            "ln(actual_bytes / guess) AS label",
            f"array({', '.join(features)}) AS features",
        )
    )


def _fit_log_correction(
    train_df: DataFrame, sample_weight: Column, table_count: int
) -> Column:
    """Fit ``ln(actual_bytes / guess)`` and return the model as an expression over ``features``."""
    labelled = train_df.select(
        array_to_vector("features").alias("features"),
        "label",
        sample_weight.alias("importance"),
    )
    # Regularize more strongly with fewer tables, shrinking the fit towards the intercept.
    penalty = RIDGE_PENALTY + 1 / table_count
    regression = LinearRegression(
        solver="normal", regParam=penalty, weightCol="importance"
    )
    model = regression.fit(labelled)
    # Round to six decimals to remove floating-point noise that depends on task completion order.
    coefficients = enumerate(model.coefficients)
    terms = [
        f"{coefficient:.6f}D * features[{index}]" for index, coefficient in coefficients
    ]
    return F.expr(" + ".join([f"{model.intercept:.6f}D", *terms]))
