"""Replay stored tables through a streaming job to backfill its output or test it on historical data."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from gleanery.scratch import new_scratch_path
from gleanery.session import run_concurrently
from gleanery.sources.folders import Folder
from gleanery.streaming.files import read_landing_stream

StreamStarter = Callable[[Mapping[str, DataFrame], str], StreamingQuery]
"""Takes streams keyed by table name and a checkpoint path, and starts a query that stops once it has caught up."""


def replay(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    start_query: StreamStarter,
    order_by: str | None = None,
    n_deliveries: int = 3,
) -> None:
    """Replay all rows of ``tables``, unchanged, in ``n_deliveries`` batches, resuming from the checkpoint for each.

    If ``order_by`` is set, rows are range-partitioned on that numeric column and delivered in ascending order, with
    equal values in the same delivery. Otherwise they are hash-partitioned, with no ordering guarantee.
    """
    root = new_scratch_path(spark, "replay")

    def stage_table(name: str) -> None:
        delivery = _assign_delivery_number(tables[name], order_by, n_deliveries)
        tables[name].withColumn("delivery", delivery).write.partitionBy(
            "delivery"
        ).parquet(f"{root}/staged/{name}")

    run_concurrently(spark, [partial(stage_table, name) for name in tables])
    landing_dirs = {
        name: Folder(spark, f"{root}/landed/{name}").make() for name in tables
    }
    streams = {
        name: read_landing_stream(spark, landing_dir.path, name)
        for name, landing_dir in landing_dirs.items()
    }
    for delivery_number in range(n_deliveries):
        for name, landing_dir in landing_dirs.items():
            staging_dir = Folder(
                spark, f"{root}/staged/{name}/delivery={delivery_number}"
            )
            if staging_dir.exists():
                landing_dir.move_in(staging_dir.path, f"delivery-{delivery_number}")
        start_query(streams, f"{root}/checkpoint").awaitTermination()


def _assign_delivery_number(
    df: DataFrame, order_by: str | None, n_deliveries: int
) -> Column:
    if order_by is None:
        return pmod(xxhash64(*df.columns), n_deliveries)
    quantiles = [i / n_deliveries for i in range(1, n_deliveries + 1)]
    upper_bounds = df.agg(percentile_approx(order_by, quantiles, 100)).first()[0] or []
    return sum(
        ((col(order_by) > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
