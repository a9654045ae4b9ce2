"""Materialize intermediate results in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the
optimizer accurate size statistics for planning the next join.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lakeferry.runtime import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SCOPE_KEY = "spark.lakeferry.scratchScope"

_cleanups: dict[str, ExitStack] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch directory shared by all executors. Only local mode may leave it unset."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if root:
        return root
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lakeferry-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    parent = spark.conf.get(_SCOPE_KEY, None) or files.join(
        get_scratch_root(spark), "lakeferry"
    )
    return files.join(parent, f"{label}-{uuid.uuid4().hex}")


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary directory path and delete the directory on exit."""
    path = new_scratch_path(spark, label)
    try:
        yield path
    finally:
        fs, hadoop_path = files.locate(spark, path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate results that the session created within the block.

    DataFrames returned by the library may depend on them, so consume or save those in the block.
    """
    outer_scope = spark.conf.get(_SCOPE_KEY, "")
    with temporary_folder(spark, "run") as scope_dir, ExitStack() as cleanups:
        _cleanups[scope_dir] = cleanups
        spark.conf.set(_SCOPE_KEY, scope_dir)
        try:
            yield
        finally:
            spark.conf.set(_SCOPE_KEY, outer_scope)
            del _cleanups[scope_dir]


def register_cleanup(spark: SparkSession, cleanup: Callable[[], None]) -> None:
    """Register ``cleanup`` to run when the current :func:`scratch_scope` exits, if there is one."""
    if cleanups := _cleanups.get(spark.conf.get(_SCOPE_KEY, "")):
        cleanups.callback(cleanup)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly write ``frame`` to shared storage as Parquet and read it back."""
    spark = frame.sparkSession
    path = new_scratch_path(spark, "step")
    frame.write.options(**files.NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_observed(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``frame`` and compute aggregate ``metrics`` in the same pass."""
    observed_df, observation = _attach_observation(frame, metrics)
    return materialize(observed_df), observation.get


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame``. Faster than :func:`materialize`, but lacks accurate size statistics."""
    context = frame.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_scratch_root(frame.sparkSession))
    return frame.checkpoint()


def checkpoint_with_metrics(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``frame`` and compute aggregate ``metrics`` in the same pass."""
    observed_df, observation = _attach_observation(frame, metrics)
    return checkpoint(observed_df), observation.get


def _attach_observation(
    frame: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return frame.observe(observation, *metric_exprs), observation
