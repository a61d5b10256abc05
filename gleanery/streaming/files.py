"""Read a landing directory as a stream and process each micro-batch with a batch job."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gleanery.schemas import TABLES
from gleanery.scratch import scratch_scope
from gleanery.sources.tables import Store


def read_landing_stream(
    spark: SparkSession, folder: str, table_name: str, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``folder``, using the schema of ``table_name``.

    Producers should move a completed directory into place, so that all of its files fall into one micro-batch.
    ``max_files`` limits the files per micro-batch; leave it unset if a run's pages must be processed together.
    """
    reader = spark.readStream.schema(TABLES[table_name].ddl).option(
        "recursiveFileLookup", "true"
    )
    # By default, Spark ignores files that are more than a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(folder)


def start_foreach_batch(
    stream: DataFrame,
    batch_fn: Callable[[DataFrame], object],
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs ``batch_fn`` on the available data, once or at an ``interval`` such as ``"1 hour"``.

    The last micro-batch may be replayed after a restart, so ``batch_fn`` must be idempotent.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(stream.sparkSession):
            batch_fn(batch)

    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(process_batch).start()


def start_micro_batch_load(
    stream: DataFrame,
    load_fn: Callable[[DataFrame], object],
    store: Store,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Like :func:`start_foreach_batch`, but compact ``store`` after ``load_fn`` writes each micro-batch to it."""

    def load_and_compact(batch: DataFrame) -> None:
        load_fn(batch)
        store.merge_small_versions()

    return start_foreach_batch(stream, load_and_compact, checkpoint, interval)
