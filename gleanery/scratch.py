"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Results that are read more than once, or that feed the next iteration of a loop, are written as Parquet. This
truncates their lineage, survives executor loss and gives the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from gleanery.session import is_single_process
from gleanery.sources.folders import TemporaryFolder

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_app_scratch_folders: dict[str, TemporaryFolder] = {}
_scratch_scope: ContextVar[TemporaryFolder] = ContextVar("scratch_scope")
_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). In local mode, default to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gleanery-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in a scratch folder that is private to this application and deleted when it exits."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _app_scratch_folders:
            _app_scratch_folders[app_id] = TemporaryFolder(
                spark, get_checkpoint_dir(spark)
            )
    return f"{_scratch_scope.get(_app_scratch_folders[app_id]).path}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created in the block on exit, so that streaming jobs do not accumulate them."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark))
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def materialize(rows: DataFrame, path: str | None = None, **options: str) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a DataFrame that reads the result.

    ``path``, if given, must not already exist. ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "rows")
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, path: str | None = None, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute global aggregates in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        path,
    )
    return materialized_df, observation.get


def materialize_counted(
    rows: DataFrame, path: str | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count."""
    materialized_df, metrics = materialize_with_metrics(rows, path, n_rows=count("*"))
    return materialized_df, metrics["n_rows"]


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> tuple[DataFrame, int]:
    """Like :func:`materialize_counted` for a multi-step job, keeping only the final result on disk.

    Each step is materialized, so Spark is configured to delete shuffle files immediately rather than wait for
    garbage collection.
    """
    path = new_scratch_path(spark, "rows")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            return materialize_counted(compute(), path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
